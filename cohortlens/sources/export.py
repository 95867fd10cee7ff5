"""Export of the standard tables as delimited text with 'na' for missing cells.

Each table is one folder of CSV part files with a header row.  Visit dates
are written as the UTC instant of local midnight in a given zone.  Lab and
event names become columns in first-appearance order; names that differ
only by case stay separate columns, and a name that both sources carry becomes
``NAME.x`` (lab) and ``NAME.y`` (event).  Numbers are plain decimals that lose no digit.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import DEFAULT_ZONE, date_to_instant_text
from ..functions.numbers import plain_decimal
from ..session import path_join
from .delimited import QUOTING

MISSING = "na"


@contextmanager
def case_sensitive_names(spark: SparkSession, needed: bool):
    """Let column names that differ only by case be written side by side."""
    if not needed:
        yield
        return
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)


def wide(df: DataFrame, map_cols: list[tuple[str, dict[str, str]]], front: list[str], zone: str) -> DataFrame:
    """Spread map entries into one column each, after the ``front`` columns; each map comes with its names and their headers."""
    kinds = dict(df.dtypes)
    cols = []
    for c in front:
        value = date_to_instant_text(F.col(c), zone) if c == "RecordTime" else plain_decimal(F.col(c)) if kinds[c] == "double" else F.col(c)
        cols.append(value.alias(c))
    for m, names in map_cols:
        cols += [plain_decimal(F.try_element_at(m, F.lit(n))).alias(header) for n, header in names.items()]
    return df.select(*cols)


def write_table(df: DataFrame, folder: str) -> int:
    """Write one table; returns its number of rows, counted as they are written."""
    names = [c.lower() for c in df.columns]
    written = Observation()
    with case_sensitive_names(df.sparkSession, len(set(names)) < len(names)):
        counted = df.observe(written, F.count(F.lit(1)).alias("rows"))
        counted.write.mode("overwrite").options(**QUOTING, header=True, nullValue=MISSING, emptyValue="").csv(folder)
    return written.get["rows"]


def merged_headers(lab_names: list[str], event_names: list[str]) -> tuple[dict[str, str], dict[str, str]]:
    """Lab and event names of the merged table with their headers; lab Age and event Sex have columns of their own."""
    shared = set(lab_names) & set(event_names) | {"Sex", "Age"}
    labs = {n: f"{n}.x" if n in shared else n for n in lab_names if n != "Age"}
    return labs, {n: f"{n}.y" if n in shared else n for n in event_names if n != "Sex"}


def export_standard_tables(
    out: str,
    lab_wide: tuple[DataFrame, list[str]],
    event_wide: tuple[DataFrame, list[str]],
    targets: DataFrame,
    visits: DataFrame,
    zone: str = DEFAULT_ZONE,
) -> list[tuple[str, int, int]]:
    """Write labtest, events, target and merged tables below ``out``; return (table, rows, columns)."""
    lab_df, lab_names = lab_wide
    ev_df, ev_names = event_wide
    keys = ["PatientID", "RecordTime"]
    merged_labs, merged_events = merged_headers(lab_names, ev_names)
    tables = {
        "labtest": wide(lab_df, [("values", dict(zip(lab_names, lab_names)))], keys, zone),
        "events": wide(ev_df, [("values", dict(zip(ev_names, ev_names)))], keys, zone),
        "target": wide(targets, [], keys + ["Outcome", "LOS"], zone),
        "merged": wide(visits, [("labs", merged_labs), ("events", merged_events)],
                       keys + ["Outcome", "LOS", "Sex", "Age"], zone),
    }
    return [(name, write_table(df, path_join(out, name)), len(df.columns)) for name, df in tables.items()]
