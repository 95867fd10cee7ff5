"""Adding columns that Python computes from whole Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens.session import ship_package

#: Rows turned into Python objects at once, so that memory follows a few texts and not a batch.
SLICE_ROWS = 256


def column(name: str) -> Column:
    """The column of exactly this name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def without(df: DataFrame, names: Sequence[str]) -> list[str]:
    """The columns of ``df`` other than ``names`` (compared as Spark does, without case)."""
    taken = {name.lower() for name in names}
    return [name for name in df.columns if name.lower() not in taken]


def row_key(first: str, *others: str) -> Column:
    """A key that orders rows by ``first``, null last, and tells rows that share it apart by ``others``.

    Rows with the same key are copies of each other in all these columns.
    """
    others_hashes = [F.xxhash64(F.lit(seed), *map(column, others)).alias(f"hash_{seed}") for seed in (1, 2)]
    return F.struct(column(first).isNull().alias("is_null"), column(first).alias("value"), *others_hashes)


def with_computed(
    df: DataFrame,
    inputs: Sequence[str],
    outputs: str,
    compute: Callable[..., Sequence[pa.Array]],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """``df`` with the columns ``outputs`` (a DDL string), which ``compute`` makes from ``inputs``.

    ``compute`` gets one Arrow array per input and returns one per output. Columns
    of ``df`` that bear an output's name are replaced. ``keep`` names the columns
    carried along (default: all others); what is left out never reaches Python.
    """
    ship_package(df.sparkSession)
    made = StructType.fromDDL(outputs)
    carried = [name for name in without(df, made.names) if keep is None or name in keep]
    rows = df.select(*map(column, carried), *(column(name).alias(f"__input_{i}") for i, name in enumerate(inputs)))
    schema = StructType([*(df.schema[name] for name in carried), *made])
    width, names = len(carried), schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                arrays = compute(*part.columns[width:])
                yield pa.RecordBatch.from_arrays([*part.columns[:width], *arrays], names=names)

    return rows.mapInArrow(run, schema)
