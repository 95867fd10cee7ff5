"""Drawing documents that resemble a target corpus, by importance resampling.

Words and runs of words are counted in hashed buckets, once over the whole corpus and
once over the target. A bucket's gain is the logarithm of how much more often the target
uses it; a document's weight is the mean gain of its features. Adding Gumbel noise to the
weights and taking the highest sums draws documents without replacement, each with a
probability that follows its weight.

Features are counted over many texts at once: the texts of a batch are joined, one regular
expression finds all words, and runs that would reach from one text into the next are masked.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.columns import column, with_computed, without
from cohortlens.session import checkpoint_root, ship_package

#: ASCII letters (lower-cased before) and digits, and all bytes of other characters.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

#: Stands between texts; no word holds it.
SEPARATOR = b"\n"

#: Texts are joined up to this many bytes; a longer text is a batch of its own.
BATCH_BYTES = 1 << 20

#: A gain of one natural logarithm in the integer units of gains, weights and scores.
UNIT = 1000


def joined_batches(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """(start, stop) ranges of texts that are read as one batch."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > BATCH_BYTES:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def batch_features(texts: list[bytes], longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text number, bucket) of all runs of 1, 2, ... ``longest`` words, one pair of arrays for each length."""
    joined = SEPARATOR.join(texts).lower()
    offsets = np.cumsum([0] + [len(text) + len(SEPARATOR) for text in texts[:-1]])
    words, starts = [], []
    for found in WORD.finditer(joined):
        words.append(found.group())
        starts.append(found.start())
    owner = np.searchsorted(offsets, starts, side="right") - 1
    hashes = list(map(crc32, words))
    for length in range(1, longest + 1):
        if length > 1:  # a checksum continues from that of the run without its last word
            hashes = list(map(crc32, words[length - 1 :], map(crc32, repeat(b" "), hashes)))
        first, last = owner[: len(hashes)], owner[length - 1 :]
        inside = first == last
        yield first[inside], np.array(hashes, np.int64)[inside] % buckets


def bucket_counts(df: DataFrame, text: str, longest: int, buckets: int) -> DataFrame:
    """(bucket, n) over all texts of ``df``; each task adds up its own texts first."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            texts = [value or b"" for value in batch.column(0).cast(pa.binary()).to_pylist()]
            for start, stop in joined_batches(texts):
                for _, found in batch_features(texts[start:stop], longest, buckets):
                    counts += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])

    counted = df.select(column(text)).mapInArrow(run, "bucket bigint, n bigint")
    return counted.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(df: DataFrame, target: DataFrame, text: str = "text", target_text: str = "text", longest: int = 2, buckets: int = 10_000) -> list[int]:
    """The gain of every bucket: a table of fixed size, whatever the corpus."""
    counts = bucket_counts(df, text, longest, buckets).select("bucket", F.col("n").alias("corpus"), F.lit(0).cast("long").alias("target"))
    wanted = bucket_counts(target, target_text, longest, buckets).select("bucket", F.lit(0).cast("long").alias("corpus"), F.col("n").alias("target"))
    both = counts.unionByName(wanted).groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target"))
    both = df.sparkSession.range(buckets).withColumnRenamed("id", "bucket").join(both, "bucket", "left").fillna(0)
    everything = Window.partitionBy()
    smoothed = lambda name: (F.col(name) + 1).cast("double")
    total = lambda name: (F.sum(name).over(everything) + buckets).cast("double")
    ratio = smoothed("target") * total("corpus") / (smoothed("corpus") * total("target"))
    rows = both.select("bucket", F.floor(F.lit(float(UNIT)) * F.ln(ratio)).alias("gain")).collect()
    return [row.gain for row in sorted(rows, key=lambda row: row.bucket)]


def weigh(df: DataFrame, gains: list[int], text: str = "text", longest: int = 2, keep: Sequence[str] | None = None) -> DataFrame:
    """``df`` with n_words, n_features and weight, the floored mean gain of a text's features.

    ``keep`` names the columns to carry along (default: all). Null and empty texts have
    no features and weight 0. Repeated rows stay.
    """
    table = np.array(gains, np.int64)

    def compute(values: pa.Array):
        texts = [value or b"" for value in values.cast(pa.binary()).to_pylist()]
        words, features, sums = (np.zeros(len(texts), np.int64) for _ in range(3))
        for start, stop in joined_batches(texts):
            size = stop - start
            for length, (owner, found) in enumerate(batch_features(texts[start:stop], longest, len(table)), 1):
                n = np.bincount(owner, minlength=size)
                if length == 1:
                    words[start:stop] = n
                features[start:stop] += n
                edges = np.searchsorted(owner, np.arange(size + 1))
                running = np.r_[0, np.cumsum(table[found])]
                sums[start:stop] += running[edges[1:]] - running[edges[:-1]]
        return [pa.array(words), pa.array(features), pa.array(sums // np.maximum(features, 1))]

    return with_computed(df, [text], "n_words bigint, n_features bigint, weight bigint", compute, keep)


def rank_draw(weighed: DataFrame, doc_id: str = "doc_id", percent: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
    """``weighed`` with score, the weight plus seeded noise, and rank, 1 for the first document drawn.

    Of the rows with at least ``min_words`` words, ``percent`` are drawn, highest scores first,
    smaller ids first on ties; the rank of the others is null. Rows with a null id have no
    score and are never drawn. Rows that repeat an id share its noise.
    """
    digits = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), column(doc_id).cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(F.lit(-float(UNIT)) * F.ln(-F.ln((digits.cast("double") + 0.5) / float(1 << 32))))
    scored = weighed.withColumn("score", F.col("weight") + noise)
    checkpoint_root(weighed.sparkSession)
    scored = scored.checkpoint()
    can_win = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    # Scores are integers within a few ten thousand of 0, so this table is small at any size of the corpus.
    highest_first = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    by_score = scored.where(can_win).groupBy("score").agg(F.count("*").alias("here"))
    by_score = by_score.withColumn("before", F.sum("here").over(highest_first) - F.col("here"))
    places = by_score.withColumn("drawn", F.floor(F.sum("here").over(Window.partitionBy()) * percent / 100))
    places = places.select(F.col("score").alias("__score"), "before", "drawn")
    in_score = F.row_number().over(Window.partitionBy("score").orderBy(column(doc_id)))
    placed = scored.where(can_win).withColumn("rank", in_score).join(F.broadcast(places), F.col("score") == F.col("__score"))
    placed = placed.withColumn("rank", F.col("before") + F.col("rank"))
    placed = placed.withColumn("rank", F.when(F.col("rank") <= F.col("drawn"), F.col("rank"))).drop("__score", "before", "drawn")
    others = scored.where(~F.coalesce(can_win, F.lit(False))).withColumn("rank", F.lit(None).cast("long"))
    return placed.unionByName(others)


def resample(df: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text", target_text: str = "text", percent: int = 25) -> DataFrame:
    """The rows of ``df`` drawn to resemble ``target``, with all their columns (see :func:`rank_draw`)."""
    keyed = df.select(column(doc_id).alias("__id"), column(text).alias("__text"), F.struct(*map(column, df.columns)).alias("__row"))
    ranked = rank_draw(weigh(keyed, bucket_gains(df, target, text, target_text), "__text", keep=["__id", "__row"]), "__id", percent)
    return ranked.where("rank is not null").select(*(F.col("__row")[name].alias(name) for name in without(df, [])))
