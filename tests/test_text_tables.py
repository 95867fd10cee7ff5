"""Delimited text: names and numbers survive, and line order is input order."""

from __future__ import annotations

import csv
import math
from collections import Counter

from pyspark.sql import functions as F

from cohortlens.functions.numbers import plain_decimal
from cohortlens.operators import prepare
from cohortlens.plans import jobs

# Made-up names that are hard to keep in a text file.
NAMES = [
    "CRP", "crp", " crp", "crp ", "a,b", 'say "hi"', "two\nlines", "dos\r\nlines", "back\\slash", "caf\u00e9 \u4f53\u6e29", "a.b", "`tick`", "na", "", "#note", None, "Age", "Sex",
    "x" * 400,
]
NUMBERS = [0.1, 1e-7, 1.2e-4, 12345678.9, 1e22, 123456789012345.6, -3.5, -1e-9, 5e-324, 1.7976931348623157e308, 0.0, 29.0, None, math.nan]


def rows_of(source, seed):
    rows = [(1, i, 1 + i % 2, ["2021/3/9", "2021/03/09 08:15", "N/A", "", None][(i * seed) % 5], name, NUMBERS[(i * seed) % len(NUMBERS)]) for i, name in enumerate(NAMES * 4)]
    return [(b, i, p, d, n, v) for b, i, p, d, n, v in rows if source == "labs" or n in (None, "Sex", "Age", "CRP", "a,b", "")]


def raw_tables(spark):
    columns = "batch_id long, line_no int, PatientID long, RecordTime string, Name string, Value double"
    targets = [(1, 1, 1, "2021/3/9", 1, 2.5), (1, 2, 2, None, None, 1e-5), (1, 3, 1, "2021/3/9", 0, 9.0), (1, 4, 7, "2021/3/9", 0, None)]
    return (
        spark.createDataFrame(rows_of("labs", 3), columns), spark.createDataFrame(rows_of("events", 7), columns),
        spark.createDataFrame(targets, "batch_id long, line_no int, PatientID long, RecordTime string, Outcome int, LOS double"),
    )


def comparable(df):
    return Counter(tuple(tuple(sorted(v.items())) if isinstance(v, dict) else v for v in row) for row in df.collect())


def write_csv(path, rows, header, pieces):
    """Files as another program writes them: columns in another order, numbers in shortest form, missing cells bare."""
    path.mkdir()
    cell = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"' if isinstance(v, str) else repr(v).replace("nan", "NaN")
    size = -(-len(rows) // pieces)
    for k in range(pieces):
        lines = [",".join(reversed(header))] + [",".join(map(cell, reversed(row[2:]))) for row in rows[k * size : (k + 1) * size]]
        (path / f"part-{k:03}.csv").write_text("\n".join(lines) + "\n", newline="")
    return str(path)


def test_visits_from_text_equal_those_of_the_tables(spark, tmp_path):
    raw = raw_tables(spark)
    want = comparable(prepare.build_visits(*raw))
    for pieces in (1, 5):
        folder = tmp_path / str(pieces)
        folder.mkdir()
        paths = [write_csv(folder / str(i), [tuple(r) for r in df.collect()], df.columns[2:], pieces if i < 2 else 1) for i, df in enumerate(raw)]
        assert comparable(jobs.build_visits_from_text(spark, *paths)) == want


def test_plain_decimals_read_back(spark):
    numbers = [v for v in NUMBERS if v is not None and not math.isnan(v)] + [s * m * 10.0**e for s in (1, -1) for m in (1, 1.5, 9.87654321) for e in range(-12, 25)]
    found = spark.createDataFrame([(v,) for v in numbers], "v double").select("v", plain_decimal(F.col("v")).alias("text")).collect()
    assert all(float(r.text) == r.v and not set(r.text) & set("eE") for r in found)


def test_exported_names_and_numbers_return(spark, tmp_path):
    raw = raw_tables(spark)
    received = F.lit("2021-04-01").cast("timestamp_ntz").alias("received_at")
    for name, df in zip(("lab_tests", "patient_events", "visit_targets"), raw):
        df.select("batch_id", "line_no", received, *df.columns[2:]).write.parquet(str(tmp_path / f"{name}.parquet"))
    found = {(r.PatientID, r.RecordTime): r for r in jobs.prepare_exported_training_data(spark, str(tmp_path)).collect()}
    visits = {(r.PatientID, r.RecordTime): r for r in jobs.build_visits(spark, str(tmp_path)).collect()}
    labelled = {(r.PatientID, r.RecordTime) for r in prepare.dedup_target(raw[2]).collect()}
    assert set(found) == set(visits) & labelled
    both = {"CRP", "a,b", "", "Sex", "Age"}
    for key, row in found.items():
        visit = visits[key]
        assert (row.Outcome, row.LOS) == (visit.Outcome, visit.LOS)
        want = {"Sex": visit.Sex, "Age": visit.Age}
        for source, end in ((visit.labs, ".x"), (visit.events, ".y")):
            want |= {n + end if n in both else n: v for n, v in source.items()}
        got = row.features | {n: None if v is None else float(v) for n, v in row.text_features.items()}
        assert {n: v for n, v in got.items() if v is not None} == {n: v for n, v in want.items() if v is not None}
        assert set(got) == {"Sex", "Age", "Sex.x", "Age.y"} | {n + e for n in both - {"Sex", "Age"} for e in (".x", ".y")} | (set(NAMES) - both - {None})
