"""Jobs over a folder of patient-record tables.

Each function takes a SparkSession and the folder holding the tables
(``lab_tests``, ``patient_events``, ``visit_targets``, ``visit_sheet``,
``risk_models``, ``model_features`` as Parquet) and returns a lazy DataFrame.
Parameters have the defaults a user would expect; pass others by keyword.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import DEFAULT_ZONE, instant_to_date
from ..ml import pipelines as ml_pipelines
from ..ml.network import NetworkSpec
from ..ml.recurrent import RecurrentSpec
from ..ml.trainer import save_model
from ..operators import embedding as embedding_ops
from ..operators import backtest, clean, explain, intervals, metrics, monitor, prepare, refit, replay
from ..operators import features as feature_ops
from ..operators import histories as history_ops
from ..operators import neighbours as neighbour_ops
from ..operators import profile as profile_ops
from ..operators import split as split_ops
from ..operators import validate as validate_ops
from ..operators import visits as visit_ops
from ..operators.scoring import LOS as LOS_TASK
from ..operators.scoring import MULTITASK as MULTITASK_TASK
from ..operators.scoring import OUTCOME as OUTCOME_TASK
from ..operators.scoring import SCORED_COLUMNS, LinearScorer
from ..session import files_state, new_output_dir, path_exists, path_join, stored
from ..sources import delimited, scorers
from ..sources import export as export_ops
from ..sources import sheet as sheet_ops
from ..sources.tables import RawTables, quoted, read_table
from ..streaming import visits as streaming_visits
from ..streaming.store import VisitStore


def _raw(spark: SparkSession, root: str) -> RawTables:
    return RawTables.load(spark, root)


# Written tables by application, data folder and the state of the input files.
_VISITS: dict[tuple, str] = {}

RAW_TABLES = ("lab_tests", "patient_events", "visit_targets")
SCORER_TABLES = ("risk_models", "model_features")


def _inputs(spark: SparkSession, root: str, tables: tuple[str, ...]) -> tuple:
    return spark.sparkContext.applicationId, root, *(files_state(spark, path_join(root, f"{name}.parquet")) for name in tables)


def build_visit_table(spark: SparkSession, root: str) -> DataFrame:
    """The merged visit table of ``root`` as a lazy plan (nothing written)."""
    raw = _raw(spark, root)
    return prepare.build_visits(raw.labs, raw.events, raw.targets)


def write_visit_table(spark: SparkSession, root: str, out: str | None = None) -> str:
    """Build the merged visit table and write it; returns its folder.

    Within one session the written table is reused by every later job, which
    also cuts their lineage, until a file of the raw tables changes. It holds each visit's number
    and the patient's first age too, which cost nothing while a patient's visits lie together in order.
    """
    key = _inputs(spark, root, RAW_TABLES)
    if out is None and key in _VISITS:
        return _VISITS[key]
    target = out or new_output_dir(spark, "visits")
    visits = build_visit_table(spark, root)
    (visit_ops.with_first_age(visit_ops.number_visits(visits)) if out is None else visits).write.mode("overwrite").parquet(target)
    if out is None:
        _VISITS[key] = target
    return target


def visit_table(spark: SparkSession, root: str) -> DataFrame:
    """The written merged visit table of ``root``."""
    return numbered_visits(spark, root).select(*prepare.VISIT_COLUMNS)


def numbered_visits(spark: SparkSession, root: str) -> DataFrame:
    """The written visit table with each visit's ``visit_index`` and its patient's ``visit_count`` and ``first_age``."""
    return spark.read.parquet(write_visit_table(spark, root))


# Preparation -----------------------------------------------------------------


def read_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """All raw lab, event and target rows under one long schema, tagged by source; repeats kept."""
    raw = _raw(spark, root)
    return prepare.read_raw_tables(raw.labs, raw.events, raw.targets)


def parse_record_time(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw RecordTime text with the visit date it denotes (null when unusable)."""
    raw = _raw(spark, root)
    return prepare.parse_record_times(raw.labs, raw.events, raw.targets)


def dedup_target(spark: SparkSession, root: str) -> DataFrame:
    """The first target row of every visit in input order, with the batch_id and line_no kept."""
    return prepare.dedup_target(_raw(spark, root).targets)


def _source(raw: RawTables, source: str) -> DataFrame:
    if source in ("lab_tests", prepare.LABTEST):
        return raw.labs
    if source in ("patient_events", prepare.EVENTS):
        return raw.events
    raise ValueError(f"unknown source {source!r}; use 'lab_tests' or 'patient_events'")


def dedup_observations(spark: SparkSession, root: str, source: str = "lab_tests") -> DataFrame:
    """The first reading per visit and name of one source in input order, even a null one."""
    return prepare.dedup_observations(_source(_raw(spark, root), source))


def pivot_observations(spark: SparkSession, root: str, source: str = "lab_tests") -> DataFrame:
    """One row per visit of one source with a name -> first value map."""
    return prepare.pivot_observations(prepare.dedup_observations(_source(_raw(spark, root), source)))


def list_features(spark: SparkSession, root: str) -> DataFrame:
    """Names per source in order of first appearance, and the target's label columns."""
    raw = _raw(spark, root)
    return prepare.list_features(raw.labs, raw.events)


def merge_tables(spark: SparkSession, root: str) -> DataFrame:
    """Labs, events and targets joined per visit, keeping visits found in any of them; nothing filled."""
    raw = _raw(spark, root)
    return prepare.merge_tables(
        prepare.dedup_observations(raw.labs),
        prepare.dedup_observations(raw.events),
        prepare.dedup_target(raw.targets),
    )


def forward_fill(spark: SparkSession, root: str) -> DataFrame:
    """Each visit's Sex after carrying the patient's last known value forward."""
    return prepare.forward_fill(merge_tables(spark, root)).select("PatientID", "RecordTime", "Sex")


def build_visits(spark: SparkSession, root: str) -> DataFrame:
    """The merged visit table: dates parsed, first values kept, sources joined, Sex filled; written once for unchanged inputs."""
    return visit_table(spark, root)


def number_visits(spark: SparkSession, root: str) -> DataFrame:
    """Each visit's 1-based position in its patient's history (null date first) and the patient's visit count."""
    return numbered_visits(spark, root).select(
        "PatientID", "RecordTime", "visit_index", "visit_count"
    )


def visit_at(spark: SparkSession, root: str, time_index: int = -1) -> DataFrame:
    """One visit per patient at ``time_index`` (1 first, -1 last)."""
    numbered = numbered_visits(spark, root)
    return visit_ops.visit_at(numbered, time_index).select("PatientID", "RecordTime", "visit_index")


def visit_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days between consecutive visits of each patient, from the merged visit table."""
    return visit_ops.visit_gaps(visit_table(spark, root))


def patient_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's Outcome at their earliest labelled visit, for stratified splits."""
    return visit_ops.patient_outcome(visit_table(spark, root))


def select_patient(
    spark: SparkSession, root: str, patient_id: int | None = None, patient_index: int | None = None
) -> DataFrame:
    """All numbered visits of one patient, chosen by id or by position among ids."""
    numbered = numbered_visits(spark, root)
    picked = visit_ops.select_patient(numbered, patient_id=patient_id, patient_index=patient_index)
    return picked.select(
        "PatientID", "RecordTime", "visit_index", "Outcome", "LOS", "Sex", "Age", "labs", "events"
    )


def cohort_visits(spark: SparkSession, root: str) -> DataFrame:
    """Visits of the patients of a previously exported visit sheet."""
    chosen = read_table(spark, root, "visit_sheet").select("PatientID")
    return visit_ops.cohort_visits(visit_table(spark, root), chosen)


# Scoring and explanation --------------------------------------------------------

_SCORED: dict[tuple, str] = {}


Scorer = LinearScorer | ml_pipelines.NetworkScorer


def load_scorer(spark: SparkSession, root: str, model_id: int | str | None = None) -> Scorer:
    """One scorer: a deployed one by id (default: the 'multitask' scorer with the smallest id), or a refitted one or a network by folder."""
    if isinstance(model_id, str) and path_exists(spark, path_join(model_id, "model_features.parquet")):
        return load_scorer(spark, model_id, read_table(spark, model_id, "risk_models").first().model_id)
    if isinstance(model_id, str):
        return ml_pipelines.NetworkScorer.load(spark, model_id)
    return LinearScorer.load(read_table(spark, root, "risk_models"), read_table(spark, root, "model_features"), model_id)


def score(spark: SparkSession, root: str, scorer: Scorer, keep: tuple[str, ...] = ()) -> DataFrame:
    """Score every visit of ``root`` lazily (no table written)."""
    numbered = numbered_visits(spark, root)
    return scorer.score(numbered, keep=keep)


def scored_table(spark: SparkSession, root: str, model_id: int | str | None = None) -> tuple[DataFrame, Scorer]:
    """The scored table of ``root`` for one scorer, and the scorer.

    The table is written with ``first_age`` beside the scored columns, for the
    projections that report age, and ``visit_count``, which tells last visits.  Within one session it is reused until a file
    of the raw tables, the scorer tables or the saved network changes.
    """
    scorer = load_scorer(spark, root, model_id)
    network = files_state(spark, model_id) if isinstance(model_id, str) else scorer.model_id
    key = (*_inputs(spark, root, RAW_TABLES + SCORER_TABLES), network)
    if key not in _SCORED:
        target = new_output_dir(spark, "scored")
        score(spark, root, scorer, keep=("Age", "first_age", "visit_count")).write.parquet(target)
        _SCORED[key] = target
    return spark.read.parquet(_SCORED[key]), scorer


def score_visits(spark: SparkSession, root: str, model_id: int | str | None = None) -> DataFrame:
    """Every visit scored by a deployed linear scorer: z, missing flags, risk, stay, contributions, attention."""
    scored, _ = scored_table(spark, root, model_id)
    return scored.select(*SCORED_COLUMNS)


def denormalize(spark: SparkSession, root: str, model_id: int | str | None = None) -> DataFrame:
    """Scorer z-scores back in original units, one row per visit and feature."""
    scored, scorer = scored_table(spark, root, model_id)
    return explain.denormalize(scored, scorer)


def adaptive_feature_importance(spark: SparkSession, root: str, model_id: int | str | None = None) -> DataFrame:
    """Attention of every scorer feature at every visit."""
    scored, scorer = scored_table(spark, root, model_id)
    return explain.adaptive_feature_importance(scored, scorer)


def feature_importance(spark: SparkSession, root: str, model_id: int | str | None = None) -> DataFrame:
    """Per patient, lab features ranked by last-visit attention, with their attention series."""
    scored, scorer = scored_table(spark, root, model_id)
    return explain.feature_importance(scored, scorer)


def risk_curve(spark: SparkSession, root: str, model_id: int | str | None = None) -> DataFrame:
    """Per patient and lab feature: risk over visits, values in original units, attention and missing flags."""
    scored, scorer = scored_table(spark, root, model_id)
    return explain.risk_curve(scored, scorer)


def top_features(spark: SparkSession, root: str, model_id: int | str | None = None, k: int = 3, time_index: int = -1) -> DataFrame:
    """Each patient's k most attended features at one visit."""
    scored, scorer = scored_table(spark, root, model_id)
    return explain.top_features(scored, scorer, k=k, time_index=time_index)


def counterfactual_advice(
    spark: SparkSession, root: str, model_id: int | str | None = None, direction: str = "min", time_index: int = -1
) -> DataFrame:
    """For the top three attended features at one visit, the in-range change that most lowers risk."""
    scored, scorer = scored_table(spark, root, model_id)
    return explain.counterfactual_advice(scored, scorer, direction=direction, time_index=time_index)


def bin_values(spark: SparkSession, root: str, model_id: int | str | None = None, feature: str = "Age") -> DataFrame:
    """Risk band, value bin and attention bin of every visit where ``feature`` is observed."""
    scored, scorer = scored_table(spark, root, model_id)
    binned, _, _ = explain.bin_values(scored, scorer, feature)
    return binned.select("PatientID", "RecordTime", "value", "band", "value_bin", "value_upper", "attention_bin")


def risk_value_histogram(spark: SparkSession, root: str, model_id: int | str | None = None, feature: str = "Age") -> DataFrame:
    """Visit counts of one feature by risk band and value bin, empty cells included."""
    scored, scorer = scored_table(spark, root, model_id)
    binned, lo, hi = explain.bin_values(scored, scorer, feature)
    return explain.risk_value_histogram(binned, lo, hi)


def attention_by_value(spark: SparkSession, root: str, model_id: int | str | None = None, feature: str = "Age") -> DataFrame:
    """Mean attention (percent) of one feature per value bin."""
    scored, scorer = scored_table(spark, root, model_id)
    binned, lo, hi = explain.bin_values(scored, scorer, feature)
    return explain.attention_by_value(binned, lo, hi)


def risk_value_attention_histogram(
    spark: SparkSession, root: str, model_id: int | str | None = None, feature: str = "Age"
) -> DataFrame:
    """Visit counts of one feature by risk band, value bin and attention bin (non-empty cells)."""
    scored, scorer = scored_table(spark, root, model_id)
    binned, _, _ = explain.bin_values(scored, scorer, feature)
    return explain.risk_value_attention_histogram(binned)


def static_dynamic_split(spark: SparkSession, root: str, model_id: int | str | None = None, demo_dim: int = 2) -> DataFrame:
    """Static inputs from each patient's first visit and dynamic inputs from each visit."""
    scored, _ = scored_table(spark, root, model_id)
    return explain.static_dynamic_split(scored, demo_dim)


def to_sequences(spark: SparkSession, root: str, model_id: int | str | None = None) -> DataFrame:
    """Each patient's visits as one padded, time-ordered sequence with its length and mask."""
    scored, _ = scored_table(spark, root, model_id)
    return explain.to_sequences(scored)


def unpad_sequences(spark: SparkSession, root: str, model_id: int | str | None = None) -> DataFrame:
    """Padded sequences cut back to one row per real visit."""
    return explain.unpad_sequences(to_sequences(spark, root, model_id))


def task_loss(spark: SparkSession, root: str, model_id: int | str | None = None) -> DataFrame:
    """Mean loss per task the scorer has heads for."""
    scored, scorer = scored_table(spark, root, model_id)
    return metrics.task_loss(scored, metrics.scorer_tasks(scorer))


def evaluate_outcome(spark: SparkSession, root: str, model_id: int | str | None = None) -> DataFrame:
    """Ranking areas, probability errors and best-F1 confusion counts of the scorer's risk."""
    scored, _ = scored_table(spark, root, model_id)
    return metrics.evaluate_outcome(scored)


def evaluate_los(spark: SparkSession, root: str, model_id: int | str | None = None) -> DataFrame:
    """Errors of the scorer's predicted stay in days."""
    scored, _ = scored_table(spark, root, model_id)
    return metrics.evaluate_los(scored)


def variable_importance(spark: SparkSession, root: str, model_id: int | None = None) -> DataFrame:
    """Rise in the main-task loss of a linear scorer when each feature is held at its mean."""
    linear_scorer(spark, root, model_id)
    scored, scorer = scored_table(spark, root, model_id)
    return metrics.variable_importance(scored, scorer)


def los_info(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, std, median, min and max of remaining stay over labelled visits."""
    return metrics.los_info(visit_table(spark, root))


# Scorers in use -------------------------------------------------------------------


def linear_scorer(spark: SparkSession, root: str, model_id: int | str | None, needs_risk: bool = False) -> LinearScorer:
    """One linear scorer, with a risk head where the job needs one."""
    scorer = load_scorer(spark, root, model_id)
    if not isinstance(scorer, LinearScorer):
        raise ValueError(f"{model_id} is a network, not a linear scorer")
    if needs_risk and not scorer.has_risk:
        raise ValueError(f"scorer {scorer.model_id} has no risk head")
    return scorer


def refit_scorer(
    spark: SparkSession, root: str, model_id: int | str | None = None, penalty: float = 0.01, out: str | None = None
) -> DataFrame:
    """Fit a linear scorer anew on the current visits and save it; its features with statistics, weights and biases.

    Scoring jobs take the folder ``out`` as their ``model_id``.
    """
    fitted = refit.refit_scorer(visit_table(spark, root), linear_scorer(spark, root, model_id), penalty)
    target = out or new_output_dir(spark, "scorer")
    scorers.save_scorer(spark, target, fitted)
    return read_table(spark, target, "model_features").select(
        "position", "feature", "mean", "std", "risk_weight", "los_weight",
        F.lit(fitted.risk_bias).cast("double").alias("risk_bias"), F.lit(fitted.los_bias).cast("double").alias("los_bias"),
    )


def replay_scores(spark: SparkSession, root: str, model_id: int | str | None = None, days: int = 3) -> DataFrame:
    """Each dated visit's risk from the rows received within ``days`` of it, beside its risk from all rows."""
    scored, scorer = scored_table(spark, root, model_id)
    if not scorer.has_risk:
        raise ValueError("replays need a scorer with a risk head")
    raw = _raw(spark, root)
    then = replay.visits_then(raw.labs, raw.events, raw.targets, days).withColumn("visit_index", F.lit(1))
    return replay.replay_scores(scored, scorer.score(then))


def backtest_scorer(spark: SparkSession, root: str, model_id: int | str | None = None, penalty: float = 0.01) -> DataFrame:
    """Per quarter, how a scorer refitted on what was known at its start does on new patients, beside the deployed one."""
    scorer = linear_scorer(spark, root, model_id, needs_risk=True)
    raw = _raw(spark, root)
    dates = prepare.usable_rows(prepare.raw_rows(raw.labs, raw.events, raw.targets)).agg(F.min("RecordTime").alias("first"), F.max("RecordTime").alias("last"))
    first, last = dates.select(backtest.quarter_number("first"), backtest.quarter_number("last")).first()
    if first is None:
        return spark.createDataFrame([], backtest.REPORT_SCHEMA)
    # One table holds the visits at every quarter's start and, as of the quarter after the last, those from all rows.
    final = last + 1
    target = new_output_dir(spark, "backtest")
    rows = backtest.rows_by_quarter(raw.labs, raw.events, raw.targets, first, final, whole=True)
    backtest.visits_over_time(rows, final).write.parquet(target)
    stored = spark.read.parquet(target)
    visits = stored.where(F.col("until") > final).drop("since", "until")
    over_time = stored.where(F.col("since") < final).withColumn("until", F.least("until", F.lit(final)))
    return backtest.backtest_scorer(visits, over_time, scorer, first, last, penalty)


def metric_intervals(
    spark: SparkSession, root: str, model_id: int | str | None = None, replicates: int = 1000, seed: int = 42
) -> DataFrame:
    """The scorer's metrics with 95% intervals over resamples of patients."""
    scored, scorer = scored_table(spark, root, model_id)
    return intervals.metric_intervals(scored, scorer.has_risk, scorer.has_los, replicates, seed)


def monitor_scorer_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Every month's values of every scorer's inputs against the statistics stored with the scorer."""
    return monitor.monitor_scorer_inputs(visit_table(spark, root), read_table(spark, root, "model_features"))


# Visit sheets ---------------------------------------------------------------------


def _sheet(spark: SparkSession, root: str) -> DataFrame:
    return sheet_ops.read_standard_tables(read_table(spark, root, "visit_sheet"))


def typed_sheet(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> tuple[DataFrame, sheet_ops.SheetTypes]:
    """The saved sheet with 'na' as null, numeric columns cast and dates restored, and the typing used."""
    reloaded = _sheet(spark, root)
    types = sheet_ops.decide_types(reloaded)
    return sheet_ops.type_sheet(reloaded, types, zone), types


def read_standard_tables(spark: SparkSession, root: str) -> DataFrame:
    """The saved sheet with exactly 'na' read as null; all other text kept."""
    return _sheet(spark, root)


def visit_date(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Each distinct saved RecordTime with the visit date it denotes in ``zone``."""
    texts = read_table(spark, root, "visit_sheet").select("RecordTime").distinct()
    return texts.select("RecordTime", instant_to_date("RecordTime", zone).alias("visit_date"))


def infer_numeric_columns(spark: SparkSession, root: str, pattern: str = sheet_ops.NUMERIC_PATTERN) -> DataFrame:
    """Per sheet column: whether it is numeric by the pattern, its non-null cells and cells lost to the cast."""
    return sheet_ops.infer_numeric_columns(_sheet(spark, root), pattern)


def _first_targets(spark: SparkSession, root: str) -> DataFrame:
    return prepare.dedup_target(read_table(spark, root, "visit_targets"))


def attach_target(spark: SparkSession, root: str) -> DataFrame:
    """Sheet rows whose Outcome and LOS agree with the visit's target row."""
    typed, _ = typed_sheet(spark, root)
    kept = sheet_ops.attach_target(sheet_ops.labels_as_numbers(typed), _first_targets(spark, root))
    return kept.select("PatientID", "RecordTime", "Outcome", "LOS")


def append_target_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every sheet row with its visit's target Outcome and LOS beside it."""
    typed, _ = typed_sheet(spark, root)
    return sheet_ops.append_target_columns(sheet_ops.labels_as_numbers(typed), _first_targets(spark, root))


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every column of the typed sheet but RecordTime."""
    typed, types = typed_sheet(spark, root)
    return profile_ops.profile_sheet(typed, types.numeric, types.text)


def _column_map(columns: list[str], value_type: str):
    """A map from column name to value over ``columns`` (empty when there are none)."""
    if not columns:
        return F.create_map().cast(f"map<string,{value_type}>")
    return F.map_from_arrays(F.array(*[F.lit(c) for c in columns]), F.array(*[F.col(quoted(c)) for c in columns]))


def prepare_training_data(spark: SparkSession, root: str, ratio: float = 0.8, seed: int = 123) -> DataFrame:
    """Saved sheet to labelled, typed rows split 80/20 into train and valid."""
    typed, types = typed_sheet(spark, root)
    kept = sheet_ops.attach_target(sheet_ops.labels_as_numbers(typed), _first_targets(spark, root))
    skip = {"PatientID", "RecordTime", "Outcome", "LOS"}
    numeric = [c for c in types.numeric if c not in skip]
    text = [c for c in types.text if c not in skip]
    feats = _column_map(numeric, "double")
    texts = _column_map(text, "string")
    # Rows saved twice draw their splits apart, by their number among the copies.
    copy = F.row_number().over(Window.partitionBy("PatientID", "RecordTime").orderBy("PatientID"))
    rows = kept.select(
        "PatientID", "RecordTime", "Outcome", "LOS", feats.alias("features"), texts.alias("text_features"), copy.alias("_copy")
    )
    return split_ops.split_rows(rows, ratio=ratio, seed=seed, keys=("PatientID", "RecordTime", "_copy")).drop("_copy")


# Profiles and splits ------------------------------------------------------------


def profile_visits(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every column and lab or event name of the visit table, with exact medians."""
    return profile_ops.profile_visits(visit_table(spark, root))


def approx_profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Profile of the visit table with a sketch-based median."""
    return profile_ops.profile_visits(visit_table(spark, root), approx=True)


def split_patients(
    spark: SparkSession, root: str, train_size: float = 70, val_size: float = 10, test_size: float = 20, seed: int = 42
) -> DataFrame:
    """Each patient's train, val or test split, stratified by first labelled outcome."""
    return split_ops.split_patients(visit_table(spark, root), train_size, val_size, test_size, seed)


def split_visit_dataset(
    spark: SparkSession, root: str, train_size: float = 70, val_size: float = 10, test_size: float = 20,
    seed: int = 42, out: str | None = None,
) -> DataFrame:
    """Visits with their patient's split, written as train, val and test tables (one folder per split)."""
    split_ops.check_sizes(train_size, val_size, test_size)
    visits = visit_table(spark, root)
    splits = split_ops.split_patients(visits, train_size, val_size, test_size, seed)
    target = out or new_output_dir(spark, "split-visits")
    split_ops.split_visits(visits, splits).write.mode("overwrite").partitionBy("split").parquet(target)
    return spark.read.parquet(target).select("PatientID", "RecordTime", "split")


def split_rows(spark: SparkSession, root: str, ratio: float = 0.8, seed: int = 123) -> DataFrame:
    """Each visit independently train (probability ``ratio``) or valid, seeded."""
    return split_ops.split_rows(visit_table(spark, root), ratio, seed).select("PatientID", "RecordTime", "split")


def split_rows_exact(spark: SparkSession, root: str, ratio: float = 0.8, seed: int = 123) -> DataFrame:
    """Exactly floor(ratio * n) visits train and the rest valid, seeded."""
    return split_ops.split_rows_exact(visit_table(spark, root), ratio, seed).select("PatientID", "RecordTime", "split")


def weighted_patient_sample(spark: SparkSession, root: str, n: int | None = None, seed: int = 42) -> DataFrame:
    """A seeded draw of ``n`` patients without replacement, weighted by first labelled outcome."""
    return split_ops.weighted_patient_sample(visit_table(spark, root), n=n, seed=seed)


def cohort_difference(spark: SparkSession, root: str, n: int | None = None, seed: int = 42) -> DataFrame:
    """The patients a draw left out."""
    visits = visit_table(spark, root)
    return split_ops.cohort_difference(visits, split_ops.weighted_patient_sample(visits, n=n, seed=seed))


# Features -----------------------------------------------------------------------


def feature_catalogue(spark: SparkSession, root: str) -> list[str]:
    """Model input names: Sex, Age, lab names and event names in first-appearance order."""
    raw = _raw(spark, root)
    return feature_ops.catalogue_order(prepare.list_features(raw.labs, raw.events))


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """The labelled feature vector of every labelled visit; no ids or labels among the features."""
    return feature_ops.assemble_features(visit_table(spark, root), feature_catalogue(spark, root))


def standardize(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """z-scores of every visit and feature; the fitted statistics are written beside the job's output."""
    visits = visit_table(spark, root)
    names = feature_ops.visit_feature_names(visits)
    stats_df = feature_ops.fit_statistics(visits, names)
    target = out or new_output_dir(spark, "standardize")
    stats_df.write.mode("overwrite").parquet(path_join(target, "statistics"))
    stats = [(r.feature, r.mean, r.std) for r in spark.read.parquet(path_join(target, "statistics")).collect()]
    return feature_ops.standardize(visits, names, stats)


# Export and validation -----------------------------------------------------------


def export_standard_tables(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE, out: str | None = None) -> DataFrame:
    """Write the standard labtest, events, target and merged tables as CSV; one report row per table."""
    raw = _raw(spark, root)
    # The catalogue becomes the export's columns.
    catalogue = prepare.list_features(raw.labs, raw.events).collect()
    lab_names = [r.name for r in sorted(catalogue, key=lambda r: r.position) if r.source == prepare.LABTEST]
    ev_names = [r.name for r in sorted(catalogue, key=lambda r: r.position) if r.source == prepare.EVENTS]
    # First readings are found once and stored; all four tables are made from them.
    first = {"labs": prepare.dedup_observations(raw.labs), "events": prepare.dedup_observations(raw.events), "targets": prepare.dedup_target(raw.targets)}
    stored = new_output_dir(spark, "first-readings")
    for name, df in first.items():
        df.write.parquet(path_join(stored, name))
    labs, events, targets = (spark.read.parquet(path_join(stored, name)) for name in first)
    report = export_ops.export_standard_tables(
        out or new_output_dir(spark, "standard-tables"), (prepare.pivot_observations(labs), lab_names), (prepare.pivot_observations(events), ev_names),
        targets.drop("batch_id", "line_no"), prepare.forward_fill(prepare.merge_tables(labs, events, targets)), zone,
    )
    return spark.createDataFrame(report, "table_name string, row_count bigint, column_count int")


def prepare_exported_training_data(
    spark: SparkSession, root: str, ratio: float = 0.8, seed: int = 123, zone: str = DEFAULT_ZONE, out: str | None = None
) -> DataFrame:
    """Export the standard tables as text, read them back with every column, and split the labelled visits into train and valid."""
    target = out or new_output_dir(spark, "standard-tables")
    export_standard_tables(spark, root, zone, target)
    merged, names = delimited.read_exported(spark, path_join(target, "merged"), front=4)
    labelled, _ = delimited.read_exported(spark, path_join(target, "target"), front=4)
    visits, labelled = delimited.typed_visits(merged, zone), delimited.typed_visits(labelled, zone)
    same_visit = (visits["PatientID"] == labelled["PatientID"]) & visits["RecordTime"].eqNullSafe(labelled["RecordTime"])
    rows = delimited.cells_by_type(visits.join(labelled, same_visit, "left_semi"), names, sheet_ops.NUMERIC_PATTERN)
    return split_ops.split_rows(rows, ratio=ratio, seed=seed)


def build_visits_from_text(
    spark: SparkSession, labs: str | list[str], events: str | list[str], targets: str | list[str], out: str | None = None
) -> DataFrame:
    """The visit table from delimited text files of labs, events and targets, whose lines are in input order; it is written."""
    table = prepare.build_visits(
        delimited.read_deliveries(spark, labs, delimited.OBSERVATION_COLUMNS),
        delimited.read_deliveries(spark, events, delimited.OBSERVATION_COLUMNS),
        delimited.read_deliveries(spark, targets, delimited.TARGET_COLUMNS),
    )
    target = out or new_output_dir(spark, "visits-from-text")
    table.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def validate_raw_inputs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Report unusable raw rows; the report is written as a quarantine table."""
    raw = _raw(spark, root)
    target = out or new_output_dir(spark, "quarantine")
    validate_ops.validate_raw_inputs(raw.labs, raw.events, raw.targets).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def clean_lab_tests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Give lab names one spelling and undo thousandfold unit slips; returns the changed readings.

    The cleaned table, in the form of the raw one, is written as ``lab_tests.parquet`` below ``out``.
    """
    target = out or new_output_dir(spark, "clean-labs")
    labs = read_table(spark, root, "lab_tests")
    named = labs.where("Name is not null").dropDuplicates(["batch_id", "line_no"])
    clean.spellings(named).write.mode("overwrite").parquet(path_join(target, "spellings"))
    cleaned = clean.clean_lab_tests(labs, spark.read.parquet(path_join(target, "spellings")))
    as_raw = cleaned.withColumns({"Name": F.col("new_name"), "Value": F.col("new_value")}).select(*labs.columns)
    as_raw.write.mode("overwrite").parquet(path_join(target, "lab_tests.parquet"))
    return clean.changed_readings(cleaned)


def delivery_lateness(spark: SparkSession, root: str, max_days: int = validate_ops.DEFAULT_LATE_DAYS) -> DataFrame:
    """Per source and delivery, rows received more than ``max_days`` after their visit date."""
    raw = _raw(spark, root)
    return validate_ops.delivery_lateness(raw.labs, raw.events, raw.targets, max_days)


# Models -----------------------------------------------------------------------------


def _model_rows(spark: SparkSession, root: str, keep: tuple[str, ...] = ()) -> tuple[DataFrame, list[str]]:
    """Every visit with its inputs, labels, split and the columns ``keep``, and the inputs' names."""
    visits = numbered_visits(spark, root)
    names = feature_catalogue(spark, root)
    splits = stored(split_ops.split_patients(visits), "patient-splits")
    return ml_pipelines.visit_rows(visits, names, splits, keep), names


def train_mlp(
    spark: SparkSession, root: str, model_type: str = "MLP", activation: str = "relu", epochs: int = 20,
    out: str | None = None,
) -> DataFrame:
    """Fit an outcome network on train patients; risk of every labelled test visit. The model is saved."""
    rows, names = _model_rows(spark, root)
    spec = ml_pipelines.network_spec(model_type, len(names), activation, names=tuple(names))
    fitted = ml_pipelines.fit_network(rows, spec, epochs)
    save_model(spark, out or new_output_dir(spark, f"model-{model_type}"), fitted.spec, fitted.params, fitted.extra())
    test = rows.where((F.col("split") == split_ops.TEST) & F.col("Outcome").isNotNull())
    return fitted.transform(test).select("PatientID", "RecordTime", "risk")


def train_dropout_mlp(
    spark: SparkSession, root: str, activation: str = "relu", dropout: float = 0.5, lr: float = 1e-3,
    epochs: int = 20, out: str | None = None,
) -> DataFrame:
    """Fit the 50-50-50 dropout network for outcome; risk of every labelled test visit."""
    rows, names = _model_rows(spark, root)
    spec = ml_pipelines.network_spec("dropout_mlp", len(names), activation, dropout=dropout, lr=lr, names=tuple(names))
    fitted = ml_pipelines.fit_network(rows, spec, epochs)
    save_model(spark, out or new_output_dir(spark, "model-dropout-mlp"), fitted.spec, fitted.params, fitted.extra())
    test = rows.where((F.col("split") == split_ops.TEST) & F.col("Outcome").isNotNull())
    return fitted.transform(test).select("PatientID", "RecordTime", "risk")


def train_regressor(
    spark: SparkSession, root: str, label: str = "LOS", model_type: str = "MLP", epochs: int = 20,
    out: str | None = None,
) -> DataFrame:
    """Fit a stay regressor (linear output) on train patients; prediction for every test visit with a label."""
    rows, names = _model_rows(spark, root)
    if label != "LOS":
        rows = rows.drop("LOS").withColumnRenamed(label, "LOS")
    spec = ml_pipelines.network_spec(model_type, len(names), risk_head=False, los_head=True, names=tuple(names))
    fitted = ml_pipelines.fit_network(rows, spec, epochs)
    save_model(spark, out or new_output_dir(spark, f"model-regressor-{model_type}"), fitted.spec, fitted.params, fitted.extra())
    test = rows.where((F.col("split") == split_ops.TEST) & F.col("LOS").isNotNull())
    return fitted.transform(test).select("PatientID", "RecordTime", "los_pred")


def _multitask_spec(names: list[str], task: str) -> NetworkSpec:
    if task not in (OUTCOME_TASK, LOS_TASK, MULTITASK_TASK):
        raise ValueError(f"unknown task {task!r}")
    return NetworkSpec(
        n_in=len(names), hidden=(32,), activation="relu", gate=True,
        risk_head=task in (OUTCOME_TASK, MULTITASK_TASK), los_head=task in (LOS_TASK, MULTITASK_TASK),
        lr=1e-3, weight_decay=0.01, names=tuple(names),
    )


def train_multitask(
    spark: SparkSession, root: str, task: str = "multitask", epochs: int = 20, out: str | None = None
) -> DataFrame:
    """Fit the attention-gated network; write and return the scored table of every visit."""
    rows, names = _model_rows(spark, root)
    fitted = ml_pipelines.fit_network(rows, _multitask_spec(names, task), epochs)
    target = out or new_output_dir(spark, f"model-multitask-{task}")
    save_model(spark, path_join(target, "model"), fitted.spec, fitted.params, fitted.extra())
    scored = score(spark, root, ml_pipelines.NetworkScorer(fitted))
    scored.write.mode("overwrite").parquet(path_join(target, "scored"))
    return spark.read.parquet(path_join(target, "scored"))


def train_recurrent_network(
    spark: SparkSession, root: str, task: str = MULTITASK_TASK, lr: float = 1e-3, epochs: int = 20, out: str | None = None
) -> DataFrame:
    """Fit a recurrent network on whole histories; risk, stay and state after every visit of every split. The model is saved.

    A prediction depends on its visit and earlier ones of the same patient only.
    """
    if task not in (OUTCOME_TASK, LOS_TASK, MULTITASK_TASK):
        raise ValueError(f"unknown task {task!r}")
    rows, names = _model_rows(spark, root, keep=("visit_index",))
    spec = RecurrentSpec(n_in=0, risk_head=task != LOS_TASK, los_head=task != OUTCOME_TASK, lr=lr, names=tuple(names))
    fitted = ml_pipelines.fit_recurrent_network(rows, names, spec, "mse" if task == LOS_TASK else "auprc", epochs)
    target = out or new_output_dir(spark, f"model-recurrent-{task}")
    save_model(spark, path_join(target, "model"), fitted.spec, fitted.params, fitted.extra())
    scored = fitted.transform(rows).select(
        "PatientID", "RecordTime", "visit_index", "split", "risk", "los_pred", "embedding"
    )
    scored.write.mode("overwrite").parquet(path_join(target, "scored"))
    return spark.read.parquet(path_join(target, "scored"))


def explain_network(spark: SparkSession, root: str, model: str | None = None, out: str | None = None) -> DataFrame:
    """Advice of a saved multitask network (folder ``model``; without one, a network is trained first).

    Every other explanation takes the same folder as its ``model_id``.
    """
    if model is None:
        target = out or new_output_dir(spark, "model-multitask")
        train_multitask(spark, root, out=target)
        model = path_join(target, "model")
    return counterfactual_advice(spark, root, model)


def explain_saved_network(spark: SparkSession, root: str, model: str | None = None, out: str | None = None) -> DataFrame:
    """Score every visit with a saved network and write its scores, importance, risk curves and advice; returns the curves.

    ``model`` is the folder of a network with a risk head; without one, a network is trained and saved first.
    Visits may carry other names than the network was trained on: what it doesn't know is ignored, and what
    the visits lack is missing.
    """
    target = out or new_output_dir(spark, "explain-network")
    if model is None:
        train_multitask(spark, root, out=target)
        model = path_join(target, "model")
    scorer = ml_pipelines.NetworkScorer.load(spark, model)
    if not scorer.has_risk:
        raise ValueError(f"the network in {model} has no risk head")
    scorer.score(numbered_visits(spark, root), keep=("visit_count",), values=True).write.mode("overwrite").parquet(path_join(target, "explained-scores"))
    scored = spark.read.parquet(path_join(target, "explained-scores"))
    reports = {
        "feature_importance": explain.feature_importance(scored, scorer),
        "risk_curves": explain.observed_risk_curve(scored, scorer),
        "advice": explain.counterfactual_advice(scored, scorer),
    }
    for name, report in reports.items():
        report.write.mode("overwrite").parquet(path_join(target, name))
    return spark.read.parquet(path_join(target, "risk_curves"))


def select_best_epoch(
    spark: SparkSession, root: str, main_metric: str = "auprc", task: str = "multitask", epochs: int = 20,
    out: str | None = None,
) -> DataFrame:
    """Validate after every epoch on 'val' patients and keep the model of the best epoch."""
    if main_metric not in ("auprc", "auroc", "mse", "mae"):
        raise ValueError(f"unknown main metric {main_metric!r}")
    rows, names = _model_rows(spark, root)
    values: list[tuple[int, float | None]] = []
    kept: dict = {}

    def on_epoch(epoch, fitted, predicted):
        value = ml_pipelines.epoch_metric(predicted, main_metric)
        values.append((epoch, value))
        if ml_pipelines.best_epoch(values, main_metric) == epoch:
            kept["fitted"] = (fitted.spec, {k: v.copy() for k, v in fitted.params.items()}, fitted.extra())

    ml_pipelines.fit_network(rows, _multitask_spec(names, task), epochs, on_epoch=on_epoch)
    best = ml_pipelines.best_epoch(values, main_metric)
    if "fitted" in kept:
        spec, params, extra = kept["fitted"]
        save_model(spark, out or new_output_dir(spark, "model-best-epoch"), spec, params, {**extra, "epoch": best})
    return spark.createDataFrame(
        [(e, v, e == best) for e, v in values], "epoch int, value double, best boolean"
    )


def _sheet_training_rows(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    prepared = prepare_training_data(spark, root)
    names = sorted(r[0] for r in prepared.select(F.explode(F.map_keys("features"))).distinct().collect())
    rows = prepared.select(
        "PatientID", "RecordTime", "Outcome", "LOS", "split",
        F.array(*[F.col("features")[n] for n in names]).cast("array<double>").alias("features"),
    )
    return rows, names


def _train_and_evaluate(spark, root, model_type, activation, dropout, lr, epochs, out):
    rows, names = _sheet_training_rows(spark, root)
    spec = ml_pipelines.network_spec(model_type, len(names), activation, dropout=dropout, lr=lr, names=tuple(names))
    fitted = ml_pipelines.fit_network(rows, spec, epochs, train_split=split_ops.TRAIN)
    save_model(spark, out or new_output_dir(spark, f"model-sheet-{model_type}"), fitted.spec, fitted.params, fitted.extra())
    valid = rows.where((F.col("split") == split_ops.VALID) & F.col("Outcome").isNotNull())
    report = metrics.evaluate_outcome(fitted.transform(valid))
    keep = ["auroc", "auprc", "gini", "logloss", "mse", "rmse", "mean_per_class_error"]
    return report.where(F.col("metric").isin(keep))


def train_and_evaluate_mlp(
    spark: SparkSession, root: str, activation: str = "relu", epochs: int = 20, out: str | None = None
) -> DataFrame:
    """From the saved sheet: fit a 50-50 network on train rows, report metrics on valid rows."""
    return _train_and_evaluate(spark, root, "MLP", activation, None, 1e-3, epochs, out)


def train_and_evaluate_dropout_mlp(
    spark: SparkSession, root: str, act: str = "relu", dropout: float = 0.5, lr: float = 1e-3,
    epochs: int = 20, out: str | None = None,
) -> DataFrame:
    """From the saved sheet: fit a 50-50-50 dropout network on train rows, report metrics on valid rows."""
    return _train_and_evaluate(spark, root, "dropout_mlp", act, dropout, lr, epochs, out)


# Embedding projections -------------------------------------------------------------


def embedding_pca(spark: SparkSession, root: str, model_id: int | str | None = None, dimension: int = 2, target: str = "outcome") -> DataFrame:
    """Each patient's visit embeddings on that patient's own principal axes."""
    scored, _ = scored_table(spark, root, model_id)
    return embedding_ops.embedding_pca(scored, dimension, target)


def cohort_embedding_pca(spark: SparkSession, root: str, model_id: int | str | None = None, dimension: int = 2, target: str = "outcome") -> DataFrame:
    """All visit embeddings on the cohort's shared principal axes."""
    scored, _ = scored_table(spark, root, model_id)
    return embedding_ops.cohort_embedding_pca(scored, dimension, target)


def embedding_tsne(spark: SparkSession, root: str, model_id: int | str | None = None, dimension: int = 2, target: str = "outcome") -> DataFrame:
    """Each patient's visit embeddings mapped by a per-patient t-SNE."""
    scored, _ = scored_table(spark, root, model_id)
    return embedding_ops.embedding_tsne(scored, dimension, target)


def cohort_embedding_tsne(
    spark: SparkSession, root: str, model_id: int | str | None = None, dimension: int = 2, target: str = "outcome", seed: int = 42
) -> DataFrame:
    """All visits of the cohort on one shared t-SNE map."""
    scored, _ = scored_table(spark, root, model_id)
    return embedding_ops.cohort_embedding_tsne(scored, dimension, target, seed)


# Incremental visit table -------------------------------------------------------------


def upsert_visit_batches(
    spark: SparkSession, root: str, store_root: str | None = None, max_deliveries: int | None = None,
    max_runs: int | None = None,
) -> DataFrame:
    """Merge pending deliveries into a saved visit table, run after run, and return the table.

    Each run merges up to ``max_deliveries`` pending deliveries; runs repeat
    until nothing is pending (or ``max_runs`` is reached).
    """
    raw = _raw(spark, root)
    target = store_root or new_output_dir(spark, "visit-store")
    runs = 0
    while max_runs is None or runs < max_runs:
        runs += 1
        if streaming_visits.upsert_visit_batches(spark, raw.labs, raw.events, raw.targets, target, max_deliveries) == 0:
            break
    return VisitStore(spark, target).visits()


# Neighbours ---------------------------------------------------------------------------


def nearest_patients(spark: SparkSession, root: str, model_id: int | str | None = None, topk: int = 6) -> DataFrame:
    """For each patient, the ``topk`` patients with the closest last-visit embeddings."""
    scored, _ = scored_table(spark, root, model_id)
    return neighbour_ops.nearest_patients(neighbour_ops.last_embeddings(scored), topk)


def similar_patients(
    spark: SparkSession, root: str, model_id: int | str | None = None, n_clu: int = 10, topk: int = 6
) -> DataFrame:
    """KMeans clusters of last-visit embeddings and each patient's nearest others in its cluster."""
    scored, _ = scored_table(spark, root, model_id)
    return neighbour_ops.similar_patients(scored, n_clu, topk)


def similar_histories(spark: SparkSession, root: str, model_id: int | str | None = None, topk: int = 6) -> DataFrame:
    """For each patient, the ``topk`` patients whose whole course of visits ran most alike, at whatever pace."""
    scored, _ = scored_table(spark, root, model_id)
    return history_ops.similar_histories(scored, topk)


# Whole-cohort explanation ----------------------------------------------------------------


def explain_cohort(spark: SparkSession, root: str, model_id: int | str | None = None, out: str | None = None) -> DataFrame:
    """Score every patient once and write importance, risk curves, advice and projections.

    Every report reads the same written scored table.  Returns one row per
    written report with its folder and row count.
    """
    scored, scorer = scored_table(spark, root, model_id)
    target = out or new_output_dir(spark, "explain-cohort")
    reports = {
        "feature_importance": explain.feature_importance(scored, scorer),
        "risk_curve": explain.risk_curve(scored, scorer),
        "top_features": explain.top_features(scored, scorer),
        "embedding_pca": embedding_ops.embedding_pca(scored),
    }
    if scorer.has_risk:
        reports["counterfactual_advice"] = explain.counterfactual_advice(scored, scorer)
    written = []
    for name, df in reports.items():
        folder = path_join(target, name)
        df.write.mode("overwrite").parquet(folder)
        written.append((name, folder, spark.read.parquet(folder).count()))
    return spark.createDataFrame(written, "report string, path string, row_count bigint")
