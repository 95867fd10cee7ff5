"""Deployed scorers: z-scores, risk, predicted stay, contributions and attention.

A linear scorer is a row of ``risk_models`` and its rows of ``model_features``.
Its parameters are a model, not data: they are read once and become array
constants, so scoring is a few array expressions over each visit, as many for a
thousand features as for ten, with no Python and no join.

For feature f at position i: ``z = (x - mean) / std`` (0 when x is missing or
std is 0 or null), ``c = w_risk * z`` (``w_los * z`` without a risk head),
``risk = sigmoid(b_risk + sum(w_risk * z))``, ``los_pred = b_los + sum(w_los * z)``,
``embedding = [c]`` and ``attention = softmax(|c|)``.  The attention of a linear
scorer is the share of each feature's contribution.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.arrays import bind, constant_array, sigmoid, sum_of
from .features import input_values, z_scores

OUTCOME, LOS, MULTITASK = "outcome", "los", "multitask"

SCORED_COLUMNS = [
    "PatientID", "RecordTime", "visit_index", "Outcome", "LOS", "z", "missing",
    "risk", "los_pred", "embedding", "attention",
]


@dataclass(frozen=True)
class Feature:
    position: int
    name: str
    mean: float
    std: float | None
    risk_weight: float | None
    los_weight: float | None


class NamedInputs:
    """What explanations need to know of a scorer: the names and scales of its ``features``."""

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.features]

    @property
    def stats(self) -> list[tuple[float | None, float | None]]:
        return [(f.mean, f.std) for f in self.features]

    def names_array(self) -> Column:
        return constant_array(self.names, "string")

    def inputs_array(self) -> Column:
        """One struct per feature: 0-based position ``i``, ``feature``, ``mean`` and ``std``."""
        items = [{"i": i, "feature": f.name, "mean": f.mean, "std": f.std} for i, f in enumerate(self.features)]
        return constant_array(items, "struct<i:int,feature:string,mean:double,std:double>")

    def denormalized(self, z: Column) -> Column:
        """z-scores back to original units: ``z * std + mean`` per position."""
        return F.zip_with(z, self.inputs_array(), lambda a, f: a * f["std"] + f["mean"])


@dataclass(frozen=True)
class LinearScorer(NamedInputs):
    model_id: int
    name: str
    task: str
    main_metric: str
    risk_bias: float | None
    los_bias: float | None
    features: tuple[Feature, ...]

    @property
    def has_risk(self) -> bool:
        return self.task in (OUTCOME, MULTITASK)

    @property
    def has_los(self) -> bool:
        return self.task in (LOS, MULTITASK)

    @classmethod
    def load(cls, risk_models: DataFrame, model_features: DataFrame, model_id: int | None = None) -> "LinearScorer":
        """Read one scorer; by default the 'multitask' scorer with the smallest id."""
        models = risk_models
        if model_id is None:
            models = models.where(F.col("task") == MULTITASK).orderBy("model_id").limit(1)
        else:
            models = models.where(F.col("model_id") == F.lit(model_id))
        head = models.collect()
        if not head:
            raise ValueError(f"no scorer {model_id!r}")
        m = head[0]
        feats = (
            model_features.where(F.col("model_id") == F.lit(m.model_id))
            .dropDuplicates(["model_id", "position"])
            .orderBy("position")
            .collect()
        )
        features = tuple(
            Feature(r.position, r.feature, r.mean, r.std, r.risk_weight, r.los_weight) for r in feats
        )
        return cls(m.model_id, m.model_name, m.task, m.main_metric, m.risk_bias, m.los_bias, features)

    def risk_weights(self) -> list[float]:
        return [f.risk_weight or 0.0 for f in self.features]

    def los_weights(self) -> list[float]:
        return [f.los_weight or 0.0 for f in self.features]

    def contributions(self, z: Column, weights: list[float]) -> Column:
        return F.zip_with(z, constant_array([float(w) for w in weights], "double"), lambda a, w: w * a)

    def risk_logit(self, z: Column) -> Column:
        return sum_of(self.contributions(z, self.risk_weights()), self.risk_bias or 0.0)

    def stay(self, z: Column) -> Column:
        return sum_of(self.contributions(z, self.los_weights()), self.los_bias or 0.0)

    def score(self, numbered: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """Score numbered visits; ``keep`` names extra visit columns to carry along."""
        labels = [F.col(c).cast("double").alias(c) for c in ("Outcome", "LOS")]
        visit = ["PatientID", "RecordTime", "visit_index", "Outcome", "LOS"]
        values = numbered.select(*visit[:3], *labels, input_values(self.names).alias("_x"), *keep)
        inputs = values.select(
            *visit, z_scores(F.col("_x"), self.stats).alias("z"), F.transform("_x", F.isnull).alias("missing"), *keep
        )
        z, none = F.col("z"), F.lit(None).cast("double")
        scored = inputs.select(
            *visit, "z", "missing",
            (sigmoid(self.risk_logit(z)) if self.has_risk else none).alias("risk"),
            (self.stay(z) if self.has_los else none).alias("los_pred"),
            self.contributions(z, self.risk_weights() if self.has_risk else self.los_weights()).alias("embedding"),
            *keep,
        )
        return scored.select(*SCORED_COLUMNS[:-1], softmax(F.transform("embedding", F.abs)).alias("attention"), *keep)

    def risks_at(self, rows: DataFrame) -> DataFrame:
        """Add ``risks``: the risk of ``z`` with its element ``i`` (0-based) replaced by each value of ``grid``."""
        weight = F.element_at(constant_array(self.risk_weights(), "double"), F.col("i") + 1)
        fixed = F.struct(weight.alias("w"), (self.risk_logit(F.col("z")) - weight * F.col("z")[F.col("i")]).alias("rest"))
        return rows.withColumn(
            "risks", bind(fixed, lambda p: F.transform("grid", lambda value: sigmoid(p["rest"] + p["w"] * value)))
        )


def softmax(values: Column) -> Column:
    """Shares that sum to 1; empty for an empty array."""

    def shares(given: Column) -> Column:
        powers = bind(F.array_max(given), lambda top: F.transform(given, lambda v: F.exp(v - top)))
        return bind(powers, lambda e: bind(sum_of(e), lambda total: F.transform(e, lambda v: v / total)))

    return bind(values, shares)
