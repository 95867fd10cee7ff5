"""Model inputs from the visit table: the feature catalogue, z-scores and vectors.

The feature catalogue (distinct lab and event names) is metadata: it is read
once and becomes an array constant, so building a visit's vector is a projection
with no join and no shuffle, and its plan is as small for a thousand names as for
ten.  No name is ever dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.arrays import constant_array
from .prepare import EVENTS, LABTEST


def catalogue_order(features: DataFrame) -> list[str]:
    """Model input order: Sex, Age, lab names, then event names, from a list_features table."""
    rows = (
        features.where(F.col("source").isin(LABTEST, EVENTS))
        .where(~((F.col("source") == LABTEST) & (F.col("name") == "Age")))
        .where(~((F.col("source") == EVENTS) & (F.col("name") == "Sex")))
        .groupBy("name")
        .agg(F.min(F.struct(F.when(F.col("source") == LABTEST, 0).otherwise(1).alias("source"), "position")).alias("place"))
        .orderBy("place")
        .collect()
    )
    return ["Sex", "Age"] + [r.name for r in rows if r.name not in ("Sex", "Age")]


def visit_feature_names(visits: DataFrame) -> list[str]:
    """Sex, Age and every lab and event name present in the visit table, in name order."""
    keys = (
        visits.select(F.explode(F.array_union(F.map_keys("labs"), F.map_keys("events"))).alias("name"))
        .distinct()
        .orderBy("name")
        .collect()
    )
    return ["Sex", "Age"] + [r.name for r in keys if r.name not in ("Sex", "Age")]


def input_values(names: list[str]) -> Column:
    """A visit's values of the named inputs, in their order; null where unobserved."""

    def value(name: Column) -> Column:
        observed = F.coalesce(F.try_element_at("labs", name), F.try_element_at("events", name))
        return F.when(name == "Sex", F.col("Sex")).when(name == "Age", F.col("Age")).otherwise(observed)

    return F.transform(constant_array(names, "string"), value)


def z_scores(values: Column, stats: list[tuple[float | None, float | None]]) -> Column:
    """``(x - mean) / std`` per position, 0 where x is missing or std is 0 or null."""
    fitted = constant_array([{"mean": m, "std": s or None} for m, s in stats], "struct<mean:double,std:double>")
    return F.zip_with(values, fitted, lambda x, f: F.coalesce((x - f["mean"]) / f["std"], F.lit(0.0)))


def assemble_features(visits: DataFrame, names: list[str], label: str = "Outcome") -> DataFrame:
    """The labelled feature vector of every labelled visit; ids and labels are never features."""
    labelled = visits.where(F.col(label).isNotNull())
    return labelled.select(
        "PatientID", "RecordTime", F.col(label).cast("double").alias("label"), input_values(names).alias("features")
    )


def fit_statistics(visits: DataFrame, names: list[str]) -> DataFrame:
    """Mean and sample standard deviation of each feature's non-null values: (feature, mean, std)."""
    cells = visits.select(F.posexplode(input_values(names)).alias("i", "value"))
    stats = cells.groupBy("i").agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"))
    return stats.select(F.element_at(constant_array(names, "string"), F.col("i") + 1).alias("feature"), "mean", "std")


def standardize(visits: DataFrame, names: list[str], stats: list[tuple[str, float | None, float | None]]) -> DataFrame:
    """One row per visit and feature: value, mean, std, z (0 when missing or std is 0/null) and missing."""
    lookup = {n: (m, s) for n, m, s in stats}
    fitted = [lookup.get(n, (None, None)) for n in names]
    inputs = constant_array(
        [{"feature": n, "mean": m, "std": s} for n, (m, s) in zip(names, fitted)], "struct<feature:string,mean:double,std:double>"
    )
    rows = visits.select("PatientID", "RecordTime", input_values(names).alias("value"))
    cells = F.arrays_zip(inputs.alias("input"), F.col("value"), z_scores(F.col("value"), fitted).alias("z"))
    return rows.select("PatientID", "RecordTime", F.explode(cells).alias("c")).select(
        "PatientID", "RecordTime", "c.input.feature", "c.value", "c.input.mean", "c.input.std", "c.z",
        F.isnull("c.value").alias("missing"),
    )
