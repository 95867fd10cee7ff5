"""Model pipelines over the visit table: classifiers, stay regressors and the gated multitask scorer.

Rows are visits; inputs are the visit's feature vector in catalogue order
(Sex, Age, labs, events), standardized with statistics fitted on the
training split only; identifiers and labels are never inputs.  Patients are
split whole (train, val, test) so no patient's visits inform both sides.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import metrics
from ..operators.features import input_values, z_scores
from ..operators.scoring import SCORED_COLUMNS, Feature, NamedInputs
from ..operators.split import split_visits
from ..session import ship_package, stored
from .network import NetworkSpec, forward
from .recurrent import RecurrentSpec
from .recurrent import fit as fit_recurrent
from .recurrent import init_params as init_recurrent
from .recurrent import predict
from .trainer import Z_CLIP, DataParallelTrainer, fit_input_statistics, load_model, score

#: Rows whose inputs are varied at once, which bounds the arrays made of them.
TRIED_ROWS = 500

# Network shapes by model type.  "GRU" is accepted as another name for the
# dropout network; the network is feed-forward, not recurrent.
MODEL_TYPES = {
    "MLP": {"hidden": (50, 50), "dropout": 0.0},
    "dropout_mlp": {"hidden": (50, 50, 50), "dropout": 0.5},
    "GRU": {"hidden": (50, 50, 50), "dropout": 0.5},
}


def network_spec(
    model_type: str, n_in: int, activation: str = "relu", dropout: float | None = None, lr: float = 1e-3,
    risk_head: bool = True, los_head: bool = False, names: tuple[str, ...] = (), seed: int = 7,
) -> NetworkSpec:
    if model_type not in MODEL_TYPES:
        raise ValueError(f"unknown model type {model_type!r}; use one of {sorted(MODEL_TYPES)}")
    shape = MODEL_TYPES[model_type]
    return NetworkSpec(
        n_in=n_in, hidden=shape["hidden"], activation=activation,
        dropout=shape["dropout"] if dropout is None else dropout, lr=lr,
        risk_head=risk_head, los_head=los_head, names=names, seed=seed,
    )


def visit_rows(visits: DataFrame, names: list[str], splits: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every visit with its feature vector, labels, its patient's split and the columns ``keep``."""
    feats = visits.select(
        "PatientID", "RecordTime", "Outcome", "LOS", *keep,
        input_values(names).alias("features"),
    )
    return split_visits(feats, splits)


def with_inputs(rows: DataFrame, stats) -> DataFrame:
    """Add ``x`` (standardized features) and ``missing`` flags."""
    return rows.withColumn("x", z_scores(F.col("features"), stats)).withColumn(
        "missing", F.transform("features", lambda v: v.isNull())
    )


def los_scale(train: DataFrame) -> tuple[float, float]:
    r = train.where(F.col("LOS").isNotNull()).agg(F.avg("LOS").alias("m"), F.stddev_samp("LOS").alias("s")).first()
    m = r["m"] if r["m"] is not None else 0.0
    s = r["s"] if r["s"] else 1.0
    return float(m), float(s)


def training_frame(rows: DataFrame, risk: bool, los: bool, los_mean: float, los_std: float) -> DataFrame:
    y_risk = F.col("Outcome").cast("double") if risk else F.lit(None).cast("double")
    y_los = ((F.col("LOS") - F.lit(los_mean)) / F.lit(los_std)) if los else F.lit(None).cast("double")
    return rows.select("PatientID", "RecordTime", "x", y_risk.alias("y_risk"), y_los.alias("y_los"))


class FittedNetwork:
    """A trained network with its input statistics and stay scaling."""

    def __init__(self, spec: NetworkSpec, params: dict, stats, los_mean: float = 0.0, los_std: float = 1.0):
        self.spec, self.params, self.stats = spec, params, stats
        self.los_mean, self.los_std = los_mean, los_std

    def transform(self, rows: DataFrame) -> DataFrame:
        """Score rows holding ``features``: adds x, missing, risk, los_pred, embedding, attention."""
        return self._in_days(score(with_inputs(rows, self.stats), self.spec, self.params))

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add risk and los_pred alone to rows holding standardized inputs ``x``."""
        return self._in_days(score(rows, self.spec, self.params, heads_only=True))

    def _in_days(self, scored: DataFrame) -> DataFrame:
        return scored.withColumn("los_pred", F.col("los_out") * F.lit(self.los_std) + F.lit(self.los_mean)).drop("los_out")

    def extra(self) -> dict:
        return {"stats": self.stats, "los_mean": self.los_mean, "los_std": self.los_std}


def varied_risks(spec: NetworkSpec, params: dict, rows: pd.DataFrame) -> list[np.ndarray]:
    """Per row, the risks of ``z`` with its element ``i`` replaced by each value of ``grid``; one pass for all rows."""
    sizes = rows["grid"].str.len().to_numpy()
    tried = np.repeat(np.stack(rows["z"].to_numpy()).astype(float), sizes, axis=0)
    tried[np.arange(len(tried)), np.repeat(rows["i"].to_numpy(), sizes)] = np.concatenate(rows["grid"].to_numpy())
    return np.split(forward(spec, params, np.clip(tried, -Z_CLIP, Z_CLIP))[0]["risk"], np.cumsum(sizes)[:-1])


class NetworkScorer(NamedInputs):
    """A saved attention-gated network in the place of a linear scorer: same scored columns, same explanations."""

    model_id = "network"

    def __init__(self, fitted: FittedNetwork):
        spec = fitted.spec
        if not spec.gate:
            raise ValueError("explanations need a network with attention, as train_multitask saves")
        self.fitted = fitted
        self.has_risk, self.has_los = spec.risk_head, spec.los_head
        self.features = tuple(Feature(i + 1, n, m, s, None, None) for i, (n, (m, s)) in enumerate(zip(spec.names, fitted.stats)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NetworkScorer:
        spec, params, extra = load_model(spark, path)
        return cls(FittedNetwork(spec, params, [tuple(s) for s in extra["stats"]], extra["los_mean"], extra["los_std"]))

    def score(self, numbered: DataFrame, keep: tuple[str, ...] = (), values: bool = False) -> DataFrame:
        """Score numbered visits; ``keep`` names extra visit columns to carry along, ``values`` adds each visit's own inputs."""
        labels = [F.col(c).cast("double").alias(c) for c in ("Outcome", "LOS")]
        rows = numbered.select(
            "PatientID", "RecordTime", "visit_index", *labels, input_values(self.names).alias("features"), *keep
        )
        own = [F.col("features").alias("values")] if values else []
        return self.fitted.transform(rows).withColumnRenamed("x", "z").select(*SCORED_COLUMNS, *own, *keep)

    def risks_at(self, rows: DataFrame) -> DataFrame:
        """Add ``risks``: the risk of ``z`` with its element ``i`` (0-based) replaced by each value of ``grid``."""
        spec, params = self.fitted.spec, self.fitted.params
        ship_package(rows.sparkSession)

        def run(z: pd.Series, i: pd.Series, grid: pd.Series) -> pd.Series:
            tried = pd.DataFrame({"z": z, "i": i, "grid": grid})
            parts = [varied_risks(spec, params, tried.iloc[s : s + TRIED_ROWS]) for s in range(0, len(tried), TRIED_ROWS)]
            return pd.Series([risks for part in parts for risks in part], dtype=object)

        return rows.withColumn("risks", F.pandas_udf(run, "array<double>").asNondeterministic()("z", "i", "grid"))


def fit_network(
    rows: DataFrame, spec: NetworkSpec, epochs: int = 20, train_split: str = "train", on_epoch=None
) -> FittedNetwork:
    """Fit on the training split: statistics, stay scaling and weights all come from train rows only.

    Input statistics cover every train row, labelled or not.  Labelled 'val' rows,
    where there are any, pick the epoch whose weights are kept; with ``on_epoch`` the
    caller does that and is given the epoch, its network, and the 'val' rows' labels with
    that network's predictions.  The rows are read several times, so they are stored first.
    """
    rows = stored(rows.where(F.col("split").isin(train_split, "val")), "training-rows")
    train = rows.where(F.col("split") == train_split)
    stats = fit_input_statistics(train)
    label = None
    if spec.risk_head and not spec.los_head:
        label = F.col("Outcome").isNotNull()
    elif spec.los_head and not spec.risk_head:
        label = F.col("LOS").isNotNull()
    else:
        label = F.col("Outcome").isNotNull() | F.col("LOS").isNotNull()
    train = train.where(label)
    spec = replace(spec, n_in=len(stats))
    los_mean, los_std = los_scale(train) if spec.los_head else (0.0, 1.0)
    frame = training_frame(with_inputs(train, stats), spec.risk_head, spec.los_head, los_mean, los_std)
    held_out = None
    if on_epoch is None and train_split == "train":
        val = with_inputs(rows.where((F.col("split") == "val") & label), stats)
        held_out = training_frame(val, spec.risk_head, spec.los_head, los_mean, los_std)
    fitted, trainer = FittedNetwork(spec, None, stats, los_mean, los_std), DataParallelTrainer(spec, epochs=epochs)
    if on_epoch is None:
        fitted.params = trainer.fit(frame, held_out=held_out)
        return fitted
    # Judged after every epoch: only what that takes is kept at hand for the whole fit.
    judged = with_inputs(rows.where(F.col("split") == "val"), stats).select("Outcome", "LOS", "x").cache()

    def report(epoch, params):
        fitted.params = params
        on_epoch(epoch, fitted, fitted.predict(judged))

    try:
        fitted.params = trainer.fit(frame, on_epoch=report)
    finally:
        judged.unpersist()
    return fitted


class FittedRecurrent:
    """A recurrent network with its input statistics and stay scaling."""

    def __init__(self, spec: RecurrentSpec, params: dict, stats, los_mean: float = 0.0, los_std: float = 1.0):
        self.spec, self.params, self.stats = spec, params, stats
        self.los_mean, self.los_std = los_mean, los_std

    def transform(self, rows: DataFrame) -> DataFrame:
        """Every visit of ``rows`` with risk, los_pred and embedding; ``rows`` hold whole histories with visit_index."""
        keep = "PatientID bigint, RecordTime date, visit_index int, split string, Outcome double, LOS double"
        given = rows.withColumn("Outcome", F.col("Outcome").cast("double"))
        scored = predict(with_inputs(given, self.stats), self.spec, self.params, keep)
        return scored.withColumn("los_pred", F.col("los_out") * self.los_std + self.los_mean).drop("los_out")

    def extra(self) -> dict:
        return {"stats": self.stats, "los_mean": self.los_mean, "los_std": self.los_std}


def fit_recurrent_network(rows: DataFrame, names: list[str], spec: RecurrentSpec, main_metric: str, epochs: int = 20) -> FittedRecurrent:
    """Fit on whole histories of 'train' patients and keep the epoch that is best by ``main_metric`` on 'val' patients.

    Without labelled 'val' visits, the last epoch is kept.  The rows are read several times, so they are stored first.
    """
    rows = stored(rows.where(F.col("split").isin("train", "val")), "training-rows")
    train = rows.where(F.col("split") == "train")
    stats = fit_input_statistics(train) or [(None, None)] * len(names)
    los_mean, los_std = los_scale(train)
    y_los = (F.col("LOS") - los_mean) / los_std
    frame = with_inputs(train, stats).select(
        "PatientID", "visit_index", "x", "missing", F.col("Outcome").cast("double").alias("y_risk"), y_los.alias("y_los")
    )
    val = rows.where(F.col("split") == "val").cache()
    fitted = FittedRecurrent(replace(spec, n_in=2 * len(stats)), None, stats, los_mean, los_std)
    values: list[tuple[int, float | None]] = []
    kept = {}

    def on_epoch(epoch: int, params: dict) -> None:
        fitted.params = params
        value = epoch_metric(fitted.transform(val), main_metric)
        values.append((epoch, value))
        if value is None or best_epoch(values, main_metric) == epoch:
            kept["params"] = params

    try:
        fit_recurrent(frame, fitted.spec, epochs, on_epoch)
    finally:
        val.unpersist()
    fitted.params = kept.get("params") or init_recurrent(fitted.spec)
    return fitted


def epoch_metric(scored: DataFrame, main_metric: str) -> float | None:
    """One validation metric of a scored frame: areas from the risk head, errors from the stay head."""
    if main_metric in ("auprc", "auroc"):
        rows = metrics.evaluate_outcome(scored).where(F.col("metric") == main_metric).collect()
    elif main_metric in ("mse", "mae", "rmse"):
        rows = metrics.evaluate_los(scored).where(F.col("metric") == main_metric).collect()
    else:
        raise ValueError(f"unknown main metric {main_metric!r}")
    return rows[0]["value"] if rows else None


def best_epoch(values: list[tuple[int, float | None]], main_metric: str) -> int | None:
    """The epoch with the greatest area or least error; the earliest on ties."""
    usable = [(e, v) for e, v in values if v is not None and not np.isnan(v)]
    if not usable:
        return values[0][0] if values else None
    if main_metric in ("auprc", "auroc"):
        return max(usable, key=lambda ev: (ev[1], -ev[0]))[0]
    return min(usable, key=lambda ev: (ev[1], ev[0]))[0]
