"""Monthly checks of scorer inputs against the statistics that the scorers were trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.arrays import constant_array
from .features import input_values


def monitor_scorer_inputs(visits: DataFrame, model_features: DataFrame) -> DataFrame:
    """One row per scorer feature and month with a visit: visits, missing_pct, mean, std, shift and spread.

    ``shift`` is the distance of the month's mean from the stored one, in stored standard
    deviations; ``spread`` is the ratio of the deviations. One pass over the visits serves all
    scorers: each name is summed up once per month, and undated visits are a month of their own.
    """
    # Scorers are metadata: the names they read become an array constant.
    names = [row.feature for row in model_features.select("feature").distinct().orderBy("feature").collect()]
    cells = visits.select(F.trunc("RecordTime", "month").alias("month"), F.posexplode(input_values(names)).alias("i", "value"))
    monthly = cells.groupBy("month", "i").agg(
        F.count("*").alias("visits"), F.count("value").alias("measured"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std")
    )
    monthly = monthly.withColumn("feature", F.element_at(constant_array(names, "string"), F.col("i") + 1))
    stored = model_features.dropDuplicates(["model_id", "position"]).select(
        "model_id", "position", "feature", F.col("mean").alias("_mean"), F.nullif("std", F.lit(0.0)).alias("_std")
    )
    return monthly.join(stored, "feature").select(
        "model_id", "position", "feature", "month", "visits",
        (100.0 * (F.col("visits") - F.col("measured")) / F.col("visits")).alias("missing_pct"), "mean", "std",
        ((F.col("mean") - F.col("_mean")) / F.col("_std")).alias("shift"), (F.col("std") / F.col("_std")).alias("spread"),
    )
