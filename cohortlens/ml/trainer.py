"""Data-parallel training and scoring of :mod:`cohortlens.ml.network` models on Spark.

Each epoch broadcasts the current weights; every shard of the cached training
frame gets one local pass of mini-batch AdamW in NumPy (``mapInPandas``) and its
weights are scaled by its row count; the scaled weights are summed by
``Summarizer`` (a tree aggregation) and divided by the total count (federated
averaging, McMahan et al., 2017).  Only one weight vector per epoch reaches the
driver, whatever the data size.  Rows are dealt to shards by a hash of their visit
key and sorted within them, so runs repeat.  A task holds many shards and trains
them side by side, so that large tables don't need a task for each.  Held-out rows
lie in the same partitions: the pass that trains an epoch also measures the weights
it starts from, so an epoch stays one Spark job.

Scoring broadcasts the weights and runs the forward pass over Arrow batches.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import asdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from .network import NetworkSpec, flatten, forward, init_params, local_epoch, mean_loss, unflatten

#: Rows of one averaged shard.  The number of shards follows from the data alone, so the same data and
#: seed give the same model on any cluster.
ROWS_PER_TASK = 2_000

#: Shards that one task trains, side by side.
SHARDS_PER_TASK = 16

#: Standardized inputs beyond this many standard deviations count as this many, in fitting and scoring:
#: some lab values are recorded a thousand times too large.
Z_CLIP = 5.0


def fit_input_statistics(train: DataFrame, column: str = "features") -> list[tuple[float | None, float | None]]:
    """Per-position mean and sample std of the non-null values of an array column (train rows only)."""
    cells = train.select(F.posexplode(column).alias("pos", "value"))
    rows = cells.groupBy("pos").agg(F.avg("value").alias("m"), F.stddev_samp("value").alias("s")).collect()
    stats = {r.pos: (r.m, r.s) for r in rows}
    width = max(stats) + 1 if stats else 0
    return [stats.get(i, (None, None)) for i in range(width)]


def _arrays(pdf: pd.DataFrame, n_in: int):
    x = np.stack(pdf["x"].to_numpy()).astype(float) if len(pdf) else np.zeros((0, n_in))
    x = np.clip(x, -Z_CLIP, Z_CLIP)
    yr = pdf["y_risk"].to_numpy(dtype=float, na_value=np.nan)
    yl = pdf["y_los"].to_numpy(dtype=float, na_value=np.nan)
    mr = (~np.isnan(yr)).astype(float)
    ml = (~np.isnan(yl)).astype(float)
    return x, np.nan_to_num(yr), mr, np.nan_to_num(yl), ml


def _whole_shards(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """About ``rows`` rows at a time, cut between shards; only a shard with more rows than that is cut itself."""
    held, count = [], 0
    for pdf in batches:
        held.append(pdf)
        count += len(pdf)
        if count < rows:
            continue
        found = pd.concat(held, ignore_index=True)
        last = (found["shard"] == found["shard"].iloc[-1]).to_numpy()
        cut = 0 if last.all() else int(last.sum())
        yield found.iloc[: count - cut]
        held, count = [found.iloc[count - cut :]], cut
    if count:
        yield pd.concat(held, ignore_index=True)


class DataParallelTrainer:
    """Fits a network on a frame of ``x array<double>, y_risk double, y_los double`` rows."""

    def __init__(self, spec: NetworkSpec, epochs: int = 20, rows_per_task: int = ROWS_PER_TASK):
        self.spec = spec
        self.epochs = epochs
        self.rows_per_task = rows_per_task

    def fit(
        self,
        frame: DataFrame,
        keys: tuple[str, ...] = ("PatientID", "RecordTime"),
        on_epoch: Callable[[int, dict], None] | None = None,
        held_out: DataFrame | None = None,
    ) -> dict[str, np.ndarray]:
        """The weights after the last epoch or, with ``held_out`` rows, those of the epoch with the least loss on them."""
        spark = frame.sparkSession
        ship_package(spark)
        shards = max(1, math.ceil(frame.count() / self.rows_per_task))
        tasks = math.ceil(shards / SHARDS_PER_TASK)
        columns = [*keys, "x", "y_risk", "y_los"]
        rows = frame.select(*columns, F.lit(False).alias("held_out"))
        if held_out is not None:
            rows = rows.unionByName(held_out.select(*columns, F.lit(True).alias("held_out")))
        dealt = rows.withColumn("shard", F.pmod(F.hash(*keys), F.lit(shards)))
        data = dealt.repartitionById(tasks, F.col("shard") % tasks).sortWithinPartitions("shard", *keys).cache()
        at_once = self.rows_per_task * SHARDS_PER_TASK
        spec = self.spec
        params = init_params(spec)
        template = {k: v.copy() for k, v in params.items()}
        best, least = None, math.inf
        try:
            for epoch in range(1, self.epochs + 1):
                weights = spark.sparkContext.broadcast(flatten(params))

                def run(batches: Iterator[pd.DataFrame], epoch=epoch, weights=weights) -> Iterator[pd.DataFrame]:
                    start, total = unflatten(template, weights.value), np.zeros(len(weights.value))
                    rows, checked, loss = 0, 0, 0.0
                    for pdf in _whole_shards(batches, at_once):
                        held = pdf["held_out"].to_numpy(dtype=bool)
                        own, check = pdf[~held], pdf[held]
                        if len(own):
                            numbers, sizes = np.unique(own["shard"], return_counts=True)
                            rngs = [np.random.default_rng([spec.seed, epoch, int(i)]) for i in numbers]
                            total += local_epoch(spec, start, *_arrays(own, spec.n_in), sizes, rngs)
                            rows += len(own)
                        if len(check) and epoch > 1:  # the weights that the last epoch left
                            loss += mean_loss(spec, start, *_arrays(check, spec.n_in)) * len(check)
                            checked += len(check)
                    if rows or checked:
                        yield pd.DataFrame({"w": [total], "n": [rows], "loss": [loss], "checked": [checked]})

                local = data.mapInPandas(run, "w array<double>, n long, loss double, checked long")
                total = local.select(
                    Summarizer.sum(array_to_vector("w")).alias("w"), F.sum("n").alias("n"),
                    F.sum("loss").alias("loss"), F.sum("checked").alias("checked"),
                ).first()
                weights.unpersist()
                if total is None or not total["n"]:
                    break
                if total["checked"] and total["loss"] / total["checked"] < least:
                    best, least = params, total["loss"] / total["checked"]
                params = unflatten(template, np.asarray(total["w"].toArray()) / total["n"])
                if on_epoch is not None:
                    on_epoch(epoch, params)
            if best is not None:
                last = _held_out_loss(data.where("held_out"), spec, params)
                best = params if last is not None and last < least else best
        finally:
            data.unpersist()
        return params if best is None else best


def _held_out_loss(rows: DataFrame, spec: NetworkSpec, params: dict[str, np.ndarray]) -> float | None:
    """Mean loss of ``x, y_risk, y_los`` rows under fixed weights; null without rows."""
    weights = rows.sparkSession.sparkContext.broadcast(flatten(params))
    template = {k: np.zeros_like(v) for k, v in params.items()}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        p = unflatten(template, weights.value)
        for pdf in batches:
            if len(pdf):
                yield pd.DataFrame({"loss": [mean_loss(spec, p, *_arrays(pdf, spec.n_in)) * len(pdf)], "n": [len(pdf)]})

    total = rows.mapInPandas(run, "loss double, n long").agg(F.sum("loss").alias("loss"), F.sum("n").alias("n")).first()
    weights.unpersist()
    return total["loss"] / total["n"] if total["n"] else None


def _as_lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel()))


def score(frame: DataFrame, spec: NetworkSpec, params: dict[str, np.ndarray], x: str = "x", heads_only: bool = False) -> DataFrame:
    """Add ``risk``, ``los_out`` and, unless ``heads_only``, ``embedding`` and ``attention`` (null without gate) to every row.

    Only the inputs go to Python and only the outputs come back; a row's other columns stay where they are.
    """
    spark = frame.sparkSession
    ship_package(spark)
    weights = spark.sparkContext.broadcast(flatten(params))
    template = {k: np.zeros_like(v) for k, v in params.items()}
    found = {"risk": "double", "los_out": "double"} | ({} if heads_only else {"embedding": "array<double>", "attention": "array<double>"})

    def run(inputs: pa.Array) -> pa.Array:
        rows = len(inputs)
        given = inputs.flatten().to_numpy().reshape(rows, -1 if rows else spec.n_in)
        out, _ = forward(spec, unflatten(template, weights.value), np.clip(given, -Z_CLIP, Z_CLIP))
        columns = [pa.array(out[head]) if head in out else pa.nulls(rows, pa.float64()) for head in ("risk", "los")]
        if not heads_only:
            columns += [_as_lists(out[c]) if c in out else pa.nulls(rows, pa.list_(pa.float64())) for c in ("embedding", "attention")]
        return pa.StructArray.from_arrays(columns, names=list(found))

    # Filters on the outputs would otherwise be moved ahead of them, and the network would run twice.
    outputs = F.arrow_udf(run, ", ".join(f"{name} {kind}" for name, kind in found.items())).asNondeterministic()
    return frame.withColumn("_out", outputs(x)).select(*frame.columns, "_out.*")


def save_model(spark: SparkSession, path: str, spec: NetworkSpec, params: dict[str, np.ndarray], extra: dict | None = None) -> None:
    """Write the weights (one row per tensor) and the spec as a small Parquet table."""
    rows = [(k, list(v.shape), v.ravel().astype(float).tolist()) for k, v in sorted(params.items())]
    meta = json.dumps({"spec": asdict(spec), **(extra or {})}, default=list)
    df = spark.createDataFrame(rows, "name string, shape array<int>, values array<double>")
    df.withColumn("meta", F.lit(meta)).coalesce(1).write.mode("overwrite").parquet(path)


def load_tensors(spark: SparkSession, path: str) -> tuple[dict, dict[str, np.ndarray], dict]:
    """The fields of a saved model's spec, its weights, and what was saved beside them."""
    rows = spark.read.parquet(path).collect()
    meta = json.loads(rows[0]["meta"])
    params = {r["name"]: np.asarray(r["values"], dtype=float).reshape(r["shape"]) for r in rows}
    return meta.pop("spec"), params, meta


def load_model(spark: SparkSession, path: str) -> tuple[NetworkSpec, dict[str, np.ndarray], dict]:
    fields, params, extra = load_tensors(spark, path)
    if "gate" not in fields:
        raise ValueError(f"{path} holds no feed-forward network")
    return NetworkSpec(**fields | {"hidden": tuple(fields["hidden"]), "names": tuple(fields["names"])}), params, extra
