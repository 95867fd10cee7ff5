"""Refitting a deployed linear scorer on current visits.

Both heads are fitted by Newton's method. Each pass over the visits adds up the gradient and
the curvature at the current weights, two arrays whose size follows the scorer's features and
never the data, so a handful of passes gives weights to many digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .features import input_values, z_scores
from .scoring import LinearScorer

#: Passes over the visits at most; a few usually do.
MAX_PASSES = 60

#: The fit ends when no weight moves by more than this share of itself (or of 1).
TOLERANCE = 1e-9


def current_statistics(values: DataFrame, scorer: LinearScorer) -> LinearScorer:
    """``scorer`` with the mean and sample deviation of each feature's values in ``values(x)``; the stored ones below two values."""
    cells = values.select(F.posexplode("x").alias("i", "value")).where("value is not null")
    rows = cells.groupBy("i").agg(F.count("*").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std")).collect()
    found = {row.i: row for row in rows if row.n >= 2}
    features = (replace(f, mean=found[i].mean, std=found[i].std) if i in found else f for i, f in enumerate(scorer.features))
    return replace(scorer, features=tuple(features))


def loss_terms(z: np.ndarray, y: np.ndarray, weights: np.ndarray, logistic: bool) -> np.ndarray:
    """Number, loss, gradient and curvature of the rows at ``weights``, the bias last, as one array that adds up over rows."""
    x = np.concatenate([z, np.ones((len(z), 1))], axis=1)
    out = x @ weights
    if logistic:
        p = 1 / (1 + np.exp(-np.clip(out, -700, 700)))
        loss, slope, bend = np.logaddexp(0, out) - y * out, p - y, p * (1 - p)
    else:
        loss, slope, bend = (out - y) ** 2 / 2, out - y, np.ones(len(y))
    return np.concatenate([[len(y), loss.sum()], x.T @ slope, (x.T @ (x * bend[:, None])).ravel()])


def add_up(sums: DataFrame) -> np.ndarray:
    """The sum of the arrays ``sums`` of all rows, added up in the tasks."""
    return sums.select(Summarizer.sum(array_to_vector("sums"))).first()[0].toArray()


class HeadFit:
    """Newton's method for one head: the mean loss plus ``penalty`` / 2 times the squared weights falls with every step.

    A step that makes the loss larger is halved until it does not.
    """

    def __init__(self, width: int, penalty: float):
        self.ridge = np.r_[np.full(width, float(penalty)), 0.0]
        self.weights, self.done = np.zeros(width + 1), False
        self._best, self._least = None, np.inf

    def advance(self, terms: np.ndarray) -> None:
        """Move on from ``terms``, the summed :func:`loss_terms` at the present weights."""
        n, width = terms[0], len(self.weights)
        if n == 0:
            self.done = True
            return
        mean = terms[1:] / n
        loss = mean[0] + (self.ridge * self.weights**2).sum() / 2
        if self._best is not None and loss > self._least + 1e-12 * abs(self._least):
            self.weights = (self.weights + self._best) / 2
            return
        self._best, self._least = self.weights, loss
        gradient, curvature = mean[1 : 1 + width], mean[1 + width :].reshape(width, width)
        step = np.linalg.lstsq(curvature + np.diag(self.ridge), gradient + self.ridge * self.weights, rcond=None)[0]
        self.weights = self.weights - step
        self.done = bool(np.all(np.abs(step) <= TOLERANCE * np.maximum(np.abs(self.weights), 1)))

    def result(self) -> np.ndarray | None:
        """The fitted weights, the bias last; none without rows."""
        return self.weights if self.done and self._best is not None else self._best


def fit_head(rows: DataFrame, width: int, penalty: float, logistic: bool) -> np.ndarray | None:
    """Weights and, last, the bias of a head fitted on ``rows(z, y)``; without rows there is nothing to fit."""
    ship_package(rows.sparkSession)
    fit = HeadFit(width, penalty)
    for _ in range(MAX_PASSES):
        weights = fit.weights

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(2 + len(weights) + len(weights) ** 2)
            for pdf in batches:
                if len(pdf):
                    z = np.stack(pdf["z"].to_numpy()).reshape(len(pdf), width)
                    total += loss_terms(z, pdf["y"].to_numpy(), weights, logistic)
            yield pd.DataFrame({"sums": [total]})

        fit.advance(add_up(rows.mapInPandas(run, "sums array<double>")))
        if fit.done:
            break
    return fit.result()


def refit_scorer(visits: DataFrame, scorer: LinearScorer, penalty: float = 0.01) -> LinearScorer:
    """``scorer`` with statistics, weights and biases fitted on ``visits``.

    The risk head uses visits with Outcome 0 or 1, the stay head those with a stay. A head
    that the scorer lacks, that has no such visits or, for risk, only one kind of outcome has
    null weights. Features that are never measured or constant get weight 0.
    """
    values = visits.select("Outcome", "LOS", input_values(scorer.names).alias("x")).cache()
    try:
        scorer = current_statistics(values, scorer)
        inputs = values.select("Outcome", "LOS", z_scores(F.col("x"), scorer.stats).alias("z"))
        heads: dict[str, np.ndarray | None] = {"risk": None, "los": None}
        labelled = inputs.where(F.col("Outcome").isin(0, 1)).select("z", F.col("Outcome").cast("double").alias("y"))
        if scorer.has_risk and labelled.agg(F.countDistinct("y")).first()[0] == 2:
            heads["risk"] = fit_head(labelled, len(scorer.features), penalty, logistic=True)
        if scorer.has_los:
            stays = inputs.where("LOS is not null").select("z", F.col("LOS").alias("y"))
            heads["los"] = fit_head(stays, len(scorer.features), penalty, logistic=False)
    finally:
        values.unpersist()
    weight = lambda head, i: None if heads[head] is None else float(heads[head][i])
    features = (replace(f, risk_weight=weight("risk", i), los_weight=weight("los", i)) for i, f in enumerate(scorer.features))
    return replace(scorer, risk_bias=weight("risk", -1), los_bias=weight("los", -1), features=tuple(features))
