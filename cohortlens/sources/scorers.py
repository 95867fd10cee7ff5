"""Saving linear scorers in the form of the deployed ones."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import SparkSession

from ..operators.scoring import LinearScorer
from ..session import path_join
from .tables import SCHEMAS


def save_scorer(spark: SparkSession, folder: str, scorer: LinearScorer) -> None:
    """Write ``risk_models`` and ``model_features`` with this one scorer below ``folder``."""
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    model = (scorer.model_id, scorer.name, scorer.task, scorer.main_metric, scorer.risk_bias, scorer.los_bias, now)
    features = [(scorer.model_id, f.position, f.name, f.mean, f.std, f.risk_weight, f.los_weight) for f in scorer.features]
    for name, rows in (("risk_models", [model]), ("model_features", features)):
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(path_join(folder, f"{name}.parquet"))
