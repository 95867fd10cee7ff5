"""One spelling for each lab name, and readings in one unit."""

from __future__ import annotations

from math import sqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import clean_value
from ..functions.quantiles import exact_medians

#: How much too large a reading is that was given in the next smaller unit.
SLIP = 1000.0


def spellings(readings: DataFrame) -> DataFrame:
    """(old_name, new_name): names that agree in letters and numbers, whatever their case, get the most used spelling."""
    letters = F.regexp_replace(F.lower("Name"), r"[^\p{L}\p{N}]", "")
    counted = readings.groupBy("Name").agg(F.count("*").alias("n")).withColumn("key", F.when(letters != "", letters))
    # Names without letters stay as they are: each is a group of its own.
    group = Window.partitionBy(F.coalesce("key", F.concat(F.lit("="), "Name")))
    best = F.first("Name").over(group.orderBy(F.desc("n"), "Name"))
    return counted.select(F.col("Name").alias("old_name"), best.alias("new_name"))


def clean_lab_tests(labs: DataFrame, names: DataFrame) -> DataFrame:
    """``labs`` with new_name and new_value beside Name and Value; ``names`` comes from :func:`spellings`.

    A value nearer, in ratio, to a thousand medians of its name than to one is divided by a thousand.
    Names whose median is not positive keep their values, and NaN counts as missing.
    """
    named = labs.join(names, F.col("Name") == F.col("old_name"), "left").drop("old_name")
    readings = named.where("Name is not null").dropDuplicates(["batch_id", "line_no"])
    medians = exact_medians(readings.select(F.col("new_name").alias("name"), clean_value("Value").alias("value")).where("value is not null"))
    table = labs.sparkSession.createDataFrame([(n, m * sqrt(SLIP)) for n, m in medians.items() if m and m > 0], "measured string, most double")
    limited = named.join(table, F.col("new_name") == F.col("measured"), "left").drop("measured")
    slipped = clean_value("Value") > F.col("most")
    return limited.withColumn("new_value", F.when(slipped, F.col("Value") / SLIP).otherwise(F.col("Value"))).drop("most")


def changed_readings(cleaned: DataFrame) -> DataFrame:
    """One row for each reading whose name or value cleaning changed."""
    old, new = clean_value("Value"), clean_value("new_value")
    changed = cleaned.where((F.col("Name") != F.col("new_name")) | (old != new)).dropDuplicates(["batch_id", "line_no"])
    return changed.select("batch_id", "line_no", "PatientID", F.col("Name").alias("old_name"), "new_name", old.alias("old_value"), new.alias("new_value"))
