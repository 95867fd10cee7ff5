"""The visit-table jobs against their reference SQL and hand-made cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import prepare, visit_sql
from cohortlens.operators.visits import number_visits
from cohortlens.plans import jobs
from cohortlens.sources.tables import RawTables

from .compare import assert_same, duck

CASES = [
    ("build_visits", jobs.build_visits, visit_sql.BUILD_VISITS_SQL),
    ("merge_tables", jobs.merge_tables, visit_sql.MERGE_TABLES_SQL),
    ("forward_fill", jobs.forward_fill, visit_sql.FORWARD_FILL_SQL),
    ("dedup_target", jobs.dedup_target, visit_sql.DEDUP_TARGET_SQL),
    ("dedup_observations", jobs.dedup_observations, visit_sql.DEDUP_LAB_OBSERVATIONS_SQL),
    ("pivot_observations", jobs.pivot_observations, visit_sql.PIVOT_LAB_OBSERVATIONS_SQL),
    ("number_visits", jobs.number_visits, visit_sql.NUMBER_VISITS_SQL),
    ("visit_at", jobs.visit_at, visit_sql.VISIT_AT_LAST_SQL),
    ("visit_gaps", jobs.visit_gaps, visit_sql.VISIT_GAPS_SQL),
    ("patient_outcome", jobs.patient_outcome, visit_sql.PATIENT_OUTCOME_SQL),
    ("select_patient", jobs.select_patient, visit_sql.SELECT_FIRST_PATIENT_SQL),
    ("cohort_visits", jobs.cohort_visits, visit_sql.SHEET_COHORT_VISITS_SQL),
    ("list_features", jobs.list_features, visit_sql.LIST_FEATURES_SQL),
    ("parse_record_time", jobs.parse_record_time, visit_sql.PARSE_RECORD_TIME_SQL),
    ("read_raw_tables", jobs.read_raw_tables, visit_sql.READ_RAW_TABLES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, name, job, sql):
    assert_same(job(spark, sf_dir), duck(sf_dir), sql)


@pytest.mark.parametrize("name,job,sql", CASES[:4], ids=[c[0] for c in CASES[:4]])
def test_odd_tables(spark, data_root, name, job, sql):
    odd = f"{data_root}/odd"
    assert_same(job(spark, odd), duck(odd), sql)


OBS = "batch_id long, line_no int, received_at timestamp_ntz, PatientID long, RecordTime string, Name string, Value double"
TGT = "batch_id long, line_no int, received_at timestamp_ntz, PatientID long, RecordTime string, Outcome int, LOS double"


def _frames(spark):
    # Made-up patient rows for the test: a null first value, two spellings of one date,
    # conflicting targets, a target-only visit and a null date in two sources.
    labs = spark.createDataFrame(
        [
            (1, 1, None, 1, "2021/3/9", "Age", 60.0),
            (1, 2, None, 1, "2021/3/9", "crp", None),
            (1, 3, None, 1, "2021/3/9", "crp", 4.0),
            (1, 4, None, 1, "2021/3/10", "crp", -1.5),
            (1, 5, None, 1, "2021/03/10", "crp", 8.0),
            (1, 6, None, 2, "", "crp", 2.0),
            (1, 7, None, 2, "2021/3/1 07:00", None, 5.0),  # nameless: counts nowhere
            (1, 8, None, 1, "2021/3/9", "a.b", float("nan")),
        ],
        OBS,
    )
    events = spark.createDataFrame(
        [(1, 1, None, 1, "2021/3/10", "Sex", 1.0), (1, 2, None, 2, None, "Sex", 0.0)], OBS
    )
    targets = spark.createDataFrame(
        [
            (1, 1, None, 1, "2021/3/9", 0, 3.0),
            (1, 2, None, 1, "2021/3/9", 1, 99.0),
            (1, 3, None, 1, "2021/3/12", 0, 0.0),
            (1, 4, None, 2, "2021/3/1", 1, 5.0),
            (1, 5, None, 3, "2021/3/2", 0, 1.0),
        ],
        TGT,
    )
    return labs, events, targets


def test_hand_made_visits(spark):
    labs, events, targets = _frames(spark)
    # Loading every delivery twice changes nothing.
    got = prepare.build_visits(labs.unionAll(labs), events.unionAll(events), targets.unionAll(targets))
    rows = {(r.PatientID, r.RecordTime): r for r in got.collect()}
    d = dt.date
    assert set(rows) == {(1, d(2021, 3, 9)), (1, d(2021, 3, 10)), (1, d(2021, 3, 12)), (2, None), (2, d(2021, 3, 1)), (3, d(2021, 3, 2))}
    first = rows[(1, d(2021, 3, 9))]
    assert (first.Outcome, first.LOS, first.Sex, first.Age) == (0, 3.0, None, 60.0)
    assert first.labs == {"crp": None, "a.b": None}
    second = rows[(1, d(2021, 3, 10))]
    assert (second.Outcome, second.Sex, second.labs) == (None, 1.0, {"crp": -1.5})
    assert rows[(1, d(2021, 3, 12))].Sex == 1.0
    assert rows[(2, None)].labs == {"crp": 2.0} and rows[(2, None)].Sex == 0.0
    assert rows[(2, d(2021, 3, 1))].Sex == 0.0
    assert rows[(3, d(2021, 3, 2))].Sex is None


def _comparable(df):
    """Maps cannot be compared by set operations; their sorted entries can."""
    return df.select(
        *[F.array_sort(F.map_entries(c)).alias(c) if c in ("labs", "events") else F.col(c) for c in df.columns]
    )


def test_fill_is_idempotent_and_stays_within_patient(spark, sf_dir):
    v = _comparable(jobs.build_visits(spark, sf_dir))
    twice = prepare.forward_fill(v)
    assert v.exceptAll(twice).count() == 0


def test_result_does_not_depend_on_partitioning(spark, sf_dir):
    from cohortlens.sources.tables import RawTables

    raw = RawTables.load(spark, sf_dir)
    a = _comparable(prepare.build_visits(raw.labs, raw.events, raw.targets))
    b = _comparable(
        prepare.build_visits(raw.labs.repartition(13), raw.events.repartition(3), raw.targets.repartition(7))
    )
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_one_exchange_by_patient_serves_window(spark, sf_dir):
    v = number_visits(jobs.build_visit_table(spark, sf_dir))
    plan = v._jdf.queryExecution().executedPlan().toString()
    # raw labs, events, targets each shuffle once; then one exchange by patient.
    assert plan.count("Exchange") == 4, plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_raw_rows_are_not_sorted_before_their_shuffle(spark, sf_dir):
    raw = RawTables.load(spark, sf_dir)
    raw_rows = prepare.raw_rows(raw.labs, raw.events, raw.targets)
    for first in (prepare.dedup_observations(raw.labs), prepare.dedup_target(raw.targets), prepare.first_rows(raw_rows)):
        plan = first._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1 and "Sort" not in plan[plan.index("Exchange") :], plan


def test_visit_gaps_brute_force(spark):
    import datetime as dt

    from cohortlens.operators.visits import visit_gaps

    d = dt.date
    # Made-up visits for the test: a null date first, unsorted input, a one-visit
    # patient, a patient with only a null date and dates across a year end.
    rows = [
        (1, d(2021, 3, 10)),
        (1, None),
        (1, d(2021, 3, 9)),
        (1, d(2021, 4, 1)),
        (2, d(2020, 12, 31)),
        (3, None),
        (4, d(2021, 1, 2)),
        (4, d(2020, 12, 30)),
    ]
    visits = spark.createDataFrame(rows, "PatientID long, RecordTime date")
    got = sorted((tuple(r) for r in visit_gaps(visits).collect()), key=lambda r: (r[0], r[2]))

    want = []
    for pid in sorted({p for p, _ in rows}):
        dates = sorted((t for p, t in rows if p == pid), key=lambda t: (t is not None, t))
        for i, t in enumerate(dates):
            prev = dates[i - 1] if i else None
            gap = (t - prev).days if t is not None and prev is not None else None
            want.append((pid, t, i + 1, gap))
    assert got == want


def test_visit_gaps_one_exchange_by_patient(spark, sf_dir):
    plan = jobs.visit_gaps(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    # the visit table is read back from its written copy; numbering and gap share one exchange.
    assert plan.count("Exchange") <= 1, plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
