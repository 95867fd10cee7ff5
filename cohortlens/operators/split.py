"""Reproducible splits and draws of patients and visits.

Every random choice is a hash of a seed and a key
(:func:`cohortlens.functions.random.uniform`), so a split does not change
when the data is partitioned differently.  Exact-size cuts rank rows by that
number with bucketed windows, never in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.random import uniform
from ..functions.ranking import bucketed_rank
from .visits import patient_outcome

TRAIN, VAL, TEST, VALID = "train", "val", "test", "valid"


def check_sizes(train_size: float, val_size: float, test_size: float) -> None:
    if min(train_size, val_size, test_size) < 0 or abs(train_size + val_size + test_size - 100) > 1e-9:
        raise ValueError(
            f"split sizes must be non-negative percentages summing to 100, got {train_size}, {val_size}, {test_size}"
        )


def patient_strata(visits: DataFrame) -> DataFrame:
    """(PatientID, stratum): the first labelled Outcome as '0' or '1', or 'none'."""
    outcome = patient_outcome(visits)
    return outcome.select(
        "PatientID", F.coalesce(F.col("Outcome").cast("string"), F.lit("none")).alias("stratum")
    )


def split_patients(
    visits: DataFrame, train_size: float = 70, val_size: float = 10, test_size: float = 20, seed: int = 42
) -> DataFrame:
    """Assign each patient to train, val or test, stratified by first labelled outcome.

    In a stratum of n patients, round(n·train/100) train and round(n·val/100)
    val (halves to even); the rest test.
    """
    check_sizes(train_size, val_size, test_size)
    strata = patient_strata(visits).withColumn("_u", uniform(seed, "PatientID"))
    ranked = bucketed_rank(strata, "_u", ["PatientID"], strata=["stratum"], out="_rank", total_out="_n")
    n = F.col("_n").cast("double")
    train_cut = F.bround(n * train_size / 100.0, 0)
    val_cut = train_cut + F.bround(n * val_size / 100.0, 0)
    split = F.when(F.col("_rank") <= train_cut, TRAIN).when(F.col("_rank") <= val_cut, VAL).otherwise(TEST)
    return ranked.select("PatientID", "stratum", split.alias("split"))


def split_visits(visits: DataFrame, patient_splits: DataFrame) -> DataFrame:
    """Every visit with its patient's split."""
    # Stored visits compress so well that their files look small enough to broadcast; the rows are not.
    return visits.hint("merge").join(patient_splits.select("PatientID", "split"), "PatientID")


def split_rows(rows: DataFrame, ratio: float = 0.8, seed: int = 123, keys=("PatientID", "RecordTime")) -> DataFrame:
    """Each row independently 'train' with probability ``ratio``, else 'valid'."""
    return rows.withColumn("split", F.when(uniform(seed, *keys) < ratio, TRAIN).otherwise(VALID))


def split_rows_exact(rows: DataFrame, ratio: float = 0.8, seed: int = 123, keys=("PatientID", "RecordTime")) -> DataFrame:
    """Exactly floor(ratio·n) rows 'train', every row equally likely; the rest 'valid'."""
    keyed = rows.withColumn("_u", uniform(seed, *keys))
    ranked = bucketed_rank(keyed, "_u", list(keys), out="_rank", total_out="_n")
    cut = F.floor(F.col("_n").cast("double") * ratio)
    return ranked.withColumn("split", F.when(F.col("_rank") <= cut, TRAIN).otherwise(VALID)).drop("_u", "_rank", "_n")


def weighted_patient_sample(
    visits: DataFrame, n: int | None = None, seed: int = 42, share: float = 0.7
) -> DataFrame:
    """Draw ``n`` distinct patients without replacement, weighted by first labelled Outcome.

    Weights are the patient's Outcome (null as 0); weight-0 patients are never
    drawn.  Each positive-weight patient gets the key ``u^(1/w)`` and the n
    largest keys are drawn (Efraimidis and Spirakis, 2006).  Default n is
    round(share · patients with positive weight), halves to even.
    """
    weights = patient_outcome(visits).select(
        "PatientID", F.coalesce(F.col("Outcome").cast("double"), F.lit(0.0)).alias("_w")
    )
    positive = weights.where(F.col("_w") > 0).count()
    if n is None:
        n = round(positive * share)
    if positive < n:
        raise ValueError(f"cannot draw {n} patients: only {positive} have positive weight")
    keyed = weights.where(F.col("_w") > 0).withColumn(
        "_k", F.lit(1.0) - F.exp(F.log(uniform(seed, "PatientID")) / F.col("_w"))
    )
    ranked = bucketed_rank(keyed, "_k", ["PatientID"], out="_rank")
    return ranked.where(F.col("_rank") <= n).select("PatientID")


def cohort_difference(visits: DataFrame, drawn: DataFrame) -> DataFrame:
    """Patients of the visit table that a draw left out."""
    return visits.select("PatientID").distinct().join(drawn, "PatientID", "left_anti")
