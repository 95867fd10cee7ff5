"""Backtesting a linear scorer: refit it at every quarter's start and test it on that quarter's new patients.

What was known of a visit changes only when rows of it arrive, or another Sex carries over to it.
A visit is therefore built once for each quarter that brought such rows, and stands until the next
such quarter, rather than once for every quarter. All quarters' scorers are fitted side by side: each pass over the
visits adds up the loss terms of every quarter in which a visit stood.

Quarters are numbered: four times the year plus the quarter, from 1 to 4.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.arrays import sigmoid, sum_of
from ..functions.ranking import bucketed_prefix_sums
from ..session import checkpoint_root, ship_package
from . import prepare
from .features import input_values, z_scores
from .metrics import squared_error
from .refit import MAX_PASSES, HeadFit, add_up, loss_terms
from .scoring import LinearScorer

REPORT_SCHEMA = (
    "quarter date, train_visits bigint, test_visits bigint, positives bigint, "
    "auroc_refit double, mse_refit double, auroc_deployed double, mse_deployed double"
)


def quarter_number(day: Column | str) -> Column:
    return F.year(day) * 4 + F.quarter(day)


def first_day(number: int) -> date:
    return date((number - 1) // 4, 3 * ((number - 1) % 4) + 1, 1)


def rows_by_quarter(labs: DataFrame, events: DataFrame, targets: DataFrame, first: int, last: int, whole: bool = False) -> DataFrame:
    """Usable rows with the quarter at whose start they were first ``known``, the one after their arrival.

    All that was known before the ``first`` quarter counts for it. What came too late for the ``last`` is left out
    or, with ``whole``, counts for the last.
    """

    def tagged(raw: DataFrame) -> DataFrame:
        known = F.greatest(quarter_number("received_at") + 1, F.lit(first))
        kept = raw if whole else raw.where(known <= last)
        return kept.withColumn("PatientID", F.struct("PatientID", F.least(known, F.lit(last)).alias("known")))

    rows = prepare.usable_rows(prepare.raw_rows(tagged(labs), tagged(events), tagged(targets)))
    return rows.select("PatientID.*", *[c for c in rows.columns if c != "PatientID"])


def visits_over_time(rows: DataFrame, last: int) -> DataFrame:
    """Every visit as it stood from quarter ``since`` until before quarter ``until``.

    ``rows`` are those of :func:`rows_by_quarter`. A visit table at one quarter's start is the visits that stood then.
    Rows are shuffled once, by visit, so that a patient with very many rows is spread over tasks; only finished visits
    are then gathered by patient, to carry Sex forward.
    """
    known = rows.repartition(*prepare.VISIT_KEY)
    changes = known.withColumn("_changes", F.collect_set("known").over(Window.partitionBy(*prepare.VISIT_KEY)))
    standing = changes.withColumn("since", F.explode(F.filter("_changes", lambda q: q >= F.col("known"))))
    later = F.array_min(F.filter("_changes", lambda q: q > F.col("since")))
    standing = standing.withColumn("until", F.coalesce(later, F.lit(last + 1)))
    span = ("since", "until")
    return _carry_sex(prepare.gather_visits(prepare.merge_first_rows(standing, span), span))


def _carry_sex(visits: DataFrame) -> DataFrame:
    """Give each visit the patient's last Sex up to it, among the visits that stood at the same time.

    A visit is cut in two only where that Sex changes.
    """
    reading = F.when(F.col("Sex").isNotNull(), F.struct("RecordTime", "since", "until", "Sex"))
    no_later = lambda r: F.coalesce(r["RecordTime"] <= F.col("RecordTime"), r["RecordTime"].isNull())
    read = visits.repartition("PatientID").withColumn("_all", F.collect_list(reading).over(Window.partitionBy("PatientID")))
    read = read.withColumn("_readings", F.filter("_all", no_later)).drop("_all")
    ends = F.array_distinct(F.concat("_readings.since", "_readings.until"))
    cuts = F.array_sort(F.concat(F.array("since"), F.filter(ends, lambda q: (q > F.col("since")) & (q < F.col("until")))))

    def sex_at(q: Column) -> Column:
        stood = F.filter("_readings", lambda r: (r["since"] <= q) & (q < r["until"]))
        return F.struct(q.alias("since"), F.array_max(stood)["Sex"].alias("Sex"))

    known = read.withColumn("_known", F.transform(cuts, sex_at)).drop("_readings")
    is_new = lambda k, i: (i == 0) | ~k["Sex"].eqNullSafe(F.get("_known", i - 1)["Sex"])
    parts = known.withColumn("_parts", F.filter("_known", is_new)).select("*", F.posexplode("_parts").alias("_i", "_part"))
    end = F.coalesce(F.get("_parts", F.col("_i") + 1)["since"], F.col("until"))
    return parts.select(
        *[F.col("_part.Sex").alias(c) if c == "Sex" else F.col(c) for c in prepare.VISIT_COLUMNS],
        F.col("_part.since").alias("since"), end.alias("until"),
    )


def _statistics(values: DataFrame, scorer: LinearScorer, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and sample deviation of each quarter's values (quarter, feature); the stored ones below two values."""
    cells = values.select("since", "until", F.posexplode("x").alias("i", "value")).where("value is not null")
    groups = cells.groupBy("since", "until", "i").agg(F.count("*").alias("n"), F.avg("value").alias("mean"), F.var_pop("value").alias("var"))
    n, mean, squares = np.zeros((3, last - first + 1, len(scorer.features)))
    for row in groups.collect():  # a few numbers per feature and pair of quarters
        at = slice(row.since - first, row.until - first), row.i
        total, apart = n[at] + row.n, row["mean"] - mean[at]
        squares[at] += row["var"] * row.n + apart**2 * n[at] * row.n / total
        mean[at] += apart * row.n / total
        n[at] = total
    stored = np.array([(f.mean, f.std) for f in scorer.features], dtype=float).reshape(-1, 2)
    deviation = np.sqrt(squares / np.maximum(n - 1, 1))
    return np.where(n >= 2, mean, stored[:, 0]), np.where(n >= 2, deviation, stored[:, 1])


def _standardized(x: np.ndarray, mean: np.ndarray, deviation: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(np.isnan(x) | ~(deviation != 0), 0.0, np.nan_to_num((x - mean) / deviation, posinf=0.0, neginf=0.0))


def _fit_quarters(labelled: DataFrame, mean: np.ndarray, deviation: np.ndarray, fits: dict[int, HeadFit], first: int) -> None:
    """Fit the risk heads of all quarters at once on ``labelled(since, until, x, y)``."""
    ship_package(labelled.sparkSession)
    width = mean.shape[1]
    size = 2 + (width + 1) + (width + 1) ** 2
    for _ in range(MAX_PASSES):
        weights = {quarter: fit.weights for quarter, fit in fits.items() if not fit.done}
        if not weights:
            return

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((len(weights), size))
            for pdf in batches:
                if len(pdf) == 0:
                    continue
                x, y = np.stack(pdf["x"].to_numpy()).reshape(len(pdf), width), pdf["y"].to_numpy()
                since, until = pdf["since"].to_numpy(), pdf["until"].to_numpy()
                for i, (quarter, at) in enumerate(weights.items()):
                    stood = (since <= quarter) & (quarter < until)
                    z = _standardized(x[stood], mean[quarter - first], deviation[quarter - first])
                    total[i] += loss_terms(z, y[stood], at, logistic=True)
            yield pd.DataFrame({"sums": [total.ravel()]})

        terms = add_up(labelled.mapInPandas(run, "sums array<double>")).reshape(len(weights), size)
        for quarter, sums in zip(weights, terms):
            fits[quarter].advance(sums)


def _by_quarter(tests: DataFrame, score: str) -> dict[int, tuple[float | None, float]]:
    """Ranking area (ties count half) and mean squared error of ``tests(quarter, y, <score>)`` per quarter."""
    y, s = F.col("y"), F.col(score)
    same = tests.where(s.isNotNull()).groupBy("quarter", s.alias("s")).agg(
        F.sum(y).alias("pos"), F.sum(1 - y).alias("neg"), F.sum(squared_error(y, s)).alias("se")
    )
    # One order for all quarters: scores lie between 0 and 1. What earlier quarters add to the running sum is taken off below.
    ordered = bucketed_prefix_sums(same.withColumn("_key", F.col("quarter") * 2 + F.col("s")), "_key", ["neg"], order=[F.col("quarter"), F.col("s")])
    sums = ordered.groupBy("quarter").agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg"), F.sum("se").alias("se"),
        F.sum(F.col("pos") * (F.col("neg_cum") - F.col("neg") / 2)).alias("below"),
    )
    found, before = {}, 0.0
    for r in sorted(sums.collect(), key=lambda r: r.quarter):  # one row per quarter
        area = (r.below - r.pos * before) / (r.pos * r.neg) if r.pos and r.neg else None
        found[r.quarter] = area, r.se / (r.pos + r.neg)
        before += r.neg
    return found


def backtest_scorer(visits: DataFrame, over_time: DataFrame, scorer: LinearScorer, first: int, last: int, penalty: float = 0.01) -> DataFrame:
    """One row per quarter from ``first`` to ``last``: how a scorer refitted at its start and the deployed one do on new patients.

    ``visits`` is the visit table from all rows and ``over_time`` that of :func:`visits_over_time`. Test visits are
    those dated in the quarter, with Outcome 0 or 1, of patients without a visit in what was known at its start.
    """
    spark, is_labelled = visits.sparkSession, F.col("Outcome").isin(0, 1)
    quarters = range(first, last + 1)
    values = over_time.select("since", "until", "Outcome", input_values(scorer.names).alias("x"))
    mean, deviation = _statistics(values, scorer, first, last)

    known = np.zeros((len(quarters), 2), dtype=int)  # labelled visits by outcome
    for row in values.where(is_labelled).groupBy("since", "until", "Outcome").count().collect():
        known[row.since - first : row.until - first, int(row.Outcome)] += row["count"]
    fits = {q: HeadFit(len(scorer.features), penalty) for q in quarters if known[q - first].all()}
    numbers = F.transform("x", lambda v: F.coalesce(v, F.lit(float("nan"))))
    labelled = values.where(is_labelled).select("since", "until", numbers.alias("x"), F.col("Outcome").cast("double").alias("y"))
    _fit_quarters(labelled, mean, deviation, fits, first)

    refitted = [
        (q, [(float(m), float(s) if s > 0 else None, float(w)) for m, s, w in zip(mean[q - first], deviation[q - first], fit.result())], float(fit.result()[-1]))
        for q, fit in fits.items()
    ]
    scorers = spark.createDataFrame(refitted, "quarter int, inputs array<struct<mean:double,std:double,weight:double>>, bias double")
    arrival = over_time.groupBy("PatientID").agg(F.min("since").alias("_arrival"))
    tests = visits.where(is_labelled & F.col("RecordTime").isNotNull()).withColumn("quarter", quarter_number("RecordTime"))
    tests = tests.join(arrival, "PatientID", "left").where("_arrival is null or _arrival > quarter")
    tests = tests.select("quarter", F.col("Outcome").cast("double").alias("y"), input_values(scorer.names).alias("x"))
    parts = F.zip_with("x", "inputs", lambda v, f: f["weight"] * F.coalesce((v - f["mean"]) / f["std"], F.lit(0.0)))
    checkpoint_root(spark)
    tests = tests.join(F.broadcast(scorers), "quarter", "left").select(  # one scorer per quarter
        "quarter", "y", sigmoid(sum_of(parts) + F.col("bias")).alias("refit"),
        sigmoid(scorer.risk_logit(z_scores(F.col("x"), scorer.stats))).alias("deployed"),
    ).checkpoint()
    counts = {r.quarter: (r.n, int(r.positives)) for r in tests.groupBy("quarter").agg(F.count("*").alias("n"), F.sum("y").alias("positives")).collect()}
    refit, deployed = _by_quarter(tests, "refit"), _by_quarter(tests, "deployed")
    none = None, None
    report = [(first_day(q), int(known[q - first].sum()), *counts.get(q, (0, 0)), *refit.get(q, none), *deployed.get(q, none)) for q in quarters]
    return spark.createDataFrame(report, REPORT_SCHEMA)
