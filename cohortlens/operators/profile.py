"""Column profiles: count, missing share, mean, extremes, median and standard deviation.

Columns are unpivoted to (name, value) rows and profiled by one grouped
aggregation.  Partial aggregation runs before the shuffle, so each task
sends one small buffer per column name.  Exact medians come from distributed
histogram refinement (:mod:`cohortlens.functions.quantiles`); with
``approx=True`` a quantile sketch answers in the same single pass instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.quantiles import exact_medians

APPROX_ACCURACY = 10_000
PROFILE_COLUMNS = ["name", "count", "missing", "missing_pct", "mean", "max", "min", "median", "std"]


def percent_text(pct: Column) -> Column:
    """A percentage rounded to 2 decimals (halves to even) in shortest form, with '%'."""
    fixed = F.bround(pct, 2).cast("decimal(20,2)").cast("string")
    return F.concat(F.regexp_replace(fixed, r"\.?0+$", ""), F.lit("%"))


def _entries(*pairs: tuple[str, Column]) -> Column:
    return F.array(*[F.struct(F.lit(n).alias("name"), v.cast("double").alias("value"), F.lit(i).alias("order")) for i, (n, v) in enumerate(pairs)])


def profile_long(long: DataFrame, rows: Column | None = None, approx: bool = False, text: tuple[str, ...] = ()) -> DataFrame:
    """Profile (name, value) rows.

    ``long`` has ``name``, ``value`` (double) and ``present`` (1 for a row of the
    table, 0 for an extra entry row that must not count as a table row); the
    row count of the table is the count of present rows of the name with the
    most rows, so entries missing from a map count as nulls.
    """
    v = F.col("value")
    aggs = [
        F.count(v).cast("long").alias("count"),
        F.sum("present").alias("_rows"),
        F.avg(v).alias("mean"), F.max(v).alias("max"), F.min(v).alias("min"),
        F.stddev_samp(v).alias("std"), F.min("order").alias("_order"),
    ]
    if approx:
        stats = long.groupBy("name").agg(*aggs, F.percentile_approx(v, 0.5, APPROX_ACCURACY).alias("median"))
    else:
        medians = exact_medians(long.where(~F.col("name").isin(list(text))) if text else long)
        table = long.sparkSession.createDataFrame(list(medians.items()), "name string, median double")
        # One row per column name: a small, bounded table.
        stats = long.groupBy("name").agg(*aggs).join(F.broadcast(table), "name", "left")
    # One row per column name: this window spans a small table.
    total = F.max("_rows").over(Window.partitionBy())
    pct = F.lit(100.0) * (total - F.col("count")) / total
    is_text = F.col("name").isin(list(text)) if text else F.lit(False)

    def stat(c: str, rounded: bool = True) -> Column:
        x = F.bround(F.col(c), 2) if rounded else F.col(c)
        return F.when(is_text, F.lit(None).cast("double")).otherwise(x).alias(c)

    return stats.select(
        "name", "count", percent_text(pct).alias("missing"), F.bround(pct, 2).alias("missing_pct"),
        stat("mean"), stat("max"), stat("min"), stat("median", rounded=not approx), stat("std"),
    )


def visit_profile_rows(visits: DataFrame) -> DataFrame:
    """The merged visit table as (name, value, present) rows: fixed columns and map entries."""
    fixed = visits.select(
        F.inline(_entries(("PatientID", F.col("PatientID")), ("Outcome", F.col("Outcome")), ("LOS", F.col("LOS")),
                          ("Sex", F.col("Sex")), ("Age", F.col("Age")))),
        F.lit(1).alias("present"),
    )
    # A name that a visit has in both maps counts once, with its lab value.
    labs = F.coalesce("labs", F.create_map().cast("map<string,double>"))
    others = F.map_filter("events", lambda name, _: ~F.map_contains_key(labs, name))
    both = F.map_concat(labs, F.coalesce(others, F.create_map().cast("map<string,double>")))
    entries = visits.select(F.explode(both).alias("name", "value")).select(
        "name", F.col("value").cast("double").alias("value"), F.lit(10).alias("order"), F.lit(0).alias("present")
    )
    return fixed.unionByName(entries)


def profile_visits(visits: DataFrame, approx: bool = False) -> DataFrame:
    """Profile every column of the merged visit table but RecordTime, and every lab and event name."""
    return profile_long(visit_profile_rows(visits), approx=approx).select(*PROFILE_COLUMNS)


def profile_sheet(typed: DataFrame, numeric: tuple[str, ...], text: tuple[str, ...]) -> DataFrame:
    """Profile a typed sheet: every column but RecordTime; text columns get counts only."""
    pairs = [("PatientID", F.col("PatientID").cast("double"))]
    for c in typed.columns:
        if c in ("PatientID", "RecordTime"):
            continue
        if c in numeric:
            pairs.append((c, F.col(c)))
    numeric_rows = typed.select(F.inline(_entries(*pairs)), F.lit(1).alias("present"))
    long = numeric_rows
    if text:
        # Text cells count as present or missing; their values carry no statistics.
        text_rows = typed.select(
            F.inline(F.array(*[F.struct(F.lit(c).alias("name"), F.when(F.col(c).isNotNull(), F.lit(0.0)).alias("value"),
                                        F.lit(100 + i).alias("order")) for i, c in enumerate(text)])),
            F.lit(1).alias("present"),
        )
        long = long.unionByName(text_rows)
    return profile_long(long, text=text).select(*PROFILE_COLUMNS)
