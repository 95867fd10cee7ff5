"""Shards of nearly equal size by sampled splitters.

A size-weighted sample of the keys gives quantile boundaries, the records are
partitioned by the ranges between them, and a range that overfills its shard is
cut where the shard is full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.columns import column, with_computed
from cohortlens.session import checkpoint_root

#: Ranges for each shard, at the least; more are made so that none expects more than RANGE_ROWS rows.
RANGES_PER_SHARD = 8
RANGE_ROWS = 1_000_000

#: Keys sampled for each range; the sample is all that reaches the driver.
SAMPLED_PER_RANGE = 40

ROW_BYTES = 8
LOW_BITS = (1 << 24) - 1


def shard_documents(df: DataFrame, shards: int = 24, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every row, shards being nearly equal in bytes.

    ``size`` is the UTF-8 length of the text plus 8 for the row; a null text has no
    bytes, and the checksum of an empty text. The key orders rows by a hash of the text,
    then of the id, so equal texts lie in one shard or in neighbours, and a text that
    fills many shards is still divided. ``slot`` counts the rows of a shard from 0
    without gaps. Null ids and repeated rows are placed like any other row.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    whole = F.coalesce(column(text), F.lit(""))
    by_text, by_id = F.xxhash64(whole), F.xxhash64(column(doc_id))
    sized = df.select(
        column(doc_id).alias("doc_id"),
        (F.octet_length(whole) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(whole).alias("text_crc32"),
        by_text.bitwiseAND(~LOW_BITS).bitwiseOR(by_id.bitwiseAND(LOW_BITS)).alias("key"),
    ).checkpoint()
    rows, total = sized.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(1))).first()

    ranges = shards * RANGES_PER_SHARD + rows // RANGE_ROWS
    chance = F.pmod(F.xxhash64(F.lit("sample"), "key", "doc_id"), F.lit(1 << 40)) / float(1 << 40)
    sample = sized.where(chance < F.col("size") * (ranges * SAMPLED_PER_RANGE / total)).select("key")
    keys = np.sort(np.array([row.key for row in sample.toLocalIterator()], np.int64))
    splitters = np.unique(keys[np.arange(1, ranges) * len(keys) // ranges]) if len(keys) else keys

    def place(keys: pa.Array):
        return [pa.array(np.searchsorted(splitters, keys.to_numpy(zero_copy_only=False), side="right").astype(np.int32))]

    placed = with_computed(sized, ["key"], "range int", place)
    in_range = Window.partitionBy("range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range.
    offsets = placed.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    offsets = offsets.select(
        "range", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"), F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before")
    )
    lined_up = (
        placed.withColumn("end", F.sum("size").over(in_range))
        .withColumn("row", F.count("*").over(in_range))
        .join(F.broadcast(offsets), "range")
        .withColumn("middle_x2", 2 * (F.col("bytes_before") + F.col("end")) - F.col("size"))
        .withColumn("shard", F.least(F.lit(shards - 1), F.floor(F.col("middle_x2") * (shards / (2.0 * total)))).cast("int"))
        .select("doc_id", "size", "text_crc32", "shard", (F.col("rows_before") + F.col("row")).alias("place"))
    )
    first = lined_up.groupBy("shard").agg(F.min("place").alias("first"))
    return lined_up.join(F.broadcast(first), "shard").select("doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))
