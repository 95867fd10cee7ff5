"""Every job with reference SQL, on the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from cohortlens.operators import profile_sql, scoring_sql, visit_sql
from cohortlens.plans import jobs
from cohortlens.sources import sheet_sql

from .compare import assert_same, duck

CASES = [
    ("read_raw_tables", jobs.read_raw_tables, visit_sql.READ_RAW_TABLES_SQL),
    ("parse_record_time", jobs.parse_record_time, visit_sql.PARSE_RECORD_TIME_SQL),
    ("dedup_observations", jobs.dedup_observations, visit_sql.DEDUP_LAB_OBSERVATIONS_SQL),
    ("pivot_observations", jobs.pivot_observations, visit_sql.PIVOT_LAB_OBSERVATIONS_SQL),
    ("list_features", jobs.list_features, visit_sql.LIST_FEATURES_SQL),
    ("build_visits", jobs.build_visits, visit_sql.BUILD_VISITS_SQL),
    ("number_visits", jobs.number_visits, visit_sql.NUMBER_VISITS_SQL),
    ("patient_outcome", jobs.patient_outcome, visit_sql.PATIENT_OUTCOME_SQL),
    ("select_patient", jobs.select_patient, visit_sql.SELECT_FIRST_PATIENT_SQL),
    ("cohort_visits", jobs.cohort_visits, visit_sql.SHEET_COHORT_VISITS_SQL),
    ("score_visits", jobs.score_visits, scoring_sql.SCORE_VISITS_SQL),
    ("feature_importance", jobs.feature_importance, scoring_sql.FEATURE_IMPORTANCE_SQL),
    ("risk_curve", jobs.risk_curve, scoring_sql.RISK_CURVE_SQL),
    ("top_features", jobs.top_features, scoring_sql.TOP_FEATURES_SQL),
    ("counterfactual_advice", jobs.counterfactual_advice, scoring_sql.COUNTERFACTUAL_ADVICE_SQL),
    ("bin_values", jobs.bin_values, scoring_sql.BIN_VALUES_SQL),
    ("risk_value_histogram", jobs.risk_value_histogram, scoring_sql.RISK_VALUE_HISTOGRAM_SQL),
    ("task_loss", jobs.task_loss, scoring_sql.TASK_LOSS_SQL),
    ("evaluate_outcome", jobs.evaluate_outcome, scoring_sql.EVALUATE_OUTCOME_SQL),
    ("evaluate_los", jobs.evaluate_los, scoring_sql.EVALUATE_LOS_SQL),
    ("variable_importance", jobs.variable_importance, scoring_sql.VARIABLE_IMPORTANCE_SQL),
    ("los_info", jobs.los_info, scoring_sql.LOS_INFO_SQL),
    ("nearest_patients", jobs.nearest_patients, scoring_sql.NEAREST_PATIENTS_SQL),
    ("read_standard_tables", jobs.read_standard_tables, sheet_sql.READ_STANDARD_TABLES_SQL),
    ("infer_numeric_columns", jobs.infer_numeric_columns, sheet_sql.INFER_NUMERIC_COLUMNS_SQL),
    ("attach_target", jobs.attach_target, sheet_sql.ATTACH_TARGET_SQL),
    ("append_target_columns", jobs.append_target_columns, sheet_sql.APPEND_TARGET_COLUMNS_SQL),
    ("profile_columns", jobs.profile_columns, sheet_sql.PROFILE_COLUMNS_SQL),
    ("profile_visits", jobs.profile_visits, profile_sql.PROFILE_VISITS_SQL),
    ("assemble_features", jobs.assemble_features, profile_sql.ASSEMBLE_FEATURES_SQL),
    ("validate_raw_inputs", jobs.validate_raw_inputs, profile_sql.VALIDATE_RAW_INPUTS_SQL),
    ("delivery_lateness", jobs.delivery_lateness, profile_sql.DELIVERY_LATENESS_SQL),
    ("visit_gaps", jobs.visit_gaps, visit_sql.VISIT_GAPS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_tables_match_reference_sql(spark, data_root, name, job, sql):
    odd = os.path.join(data_root, "odd")
    assert_same(job(spark, odd), duck(odd), sql)
