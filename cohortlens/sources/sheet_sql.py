"""Reference SQL (DuckDB dialect) for the visit-sheet reload jobs.

Standalone queries over the views ``visit_sheet`` and ``visit_targets``; the
tests run them beside the Spark jobs and compare the rows.
"""

from ..operators.visit_sql import _PREPARED
# The columns of the sheets that these queries read, in their saved order.
SHEET_COLUMNS = [
    "PatientID", "RecordTime", "Outcome", "LOS", "Sex", "Age", "crp", "wbc",
    "lactate", "creatinine", "glucose", "base_excess", "ward_code", "bmi",
]

_TEXT = [c for c in SHEET_COLUMNS if c not in ("PatientID", "RecordTime")]

READ_STANDARD_TABLES_SQL = (
    "SELECT PatientID, "
    + ", ".join(f"nullif({c}, 'na') AS {c}" for c in SHEET_COLUMNS[1:])
    + " FROM visit_sheet"
)

VISIT_DATE_SQL = r"""
SELECT RecordTime,
       CAST(try_strptime(RecordTime, '%Y-%m-%dT%H:%M:%SZ') + INTERVAL 8 HOUR AS DATE) AS visit_date
FROM (SELECT DISTINCT RecordTime FROM visit_sheet)
"""

INFER_NUMERIC_COLUMNS_SQL = "WITH s AS (" + READ_STANDARD_TABLES_SQL + ")\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
       coalesce(bool_and(regexp_matches({c}, '^[0-9.]+$')), true) AS numeric,
       count({c}) AS non_null,
       CASE WHEN coalesce(bool_and(regexp_matches({c}, '^[0-9.]+$')), true)
            THEN count(*) FILTER (WHERE regexp_matches({c}, '^[0-9.]+$') AND TRY_CAST({c} AS DOUBLE) IS NULL)
            ELSE 0 END AS lost
FROM s"""
    for c in _TEXT
)

_TYPED = (
    "sheet AS (" + READ_STANDARD_TABLES_SQL + "),\n"
    "typed AS (SELECT PatientID, CAST(try_strptime(RecordTime, '%Y-%m-%dT%H:%M:%SZ') + INTERVAL 8 HOUR AS DATE) AS RecordTime,\n"
    "  CAST(TRY_CAST(Outcome AS DOUBLE) AS INTEGER) AS Outcome, TRY_CAST(LOS AS DOUBLE) AS LOS FROM sheet)\n"
)

ATTACH_TARGET_SQL = (
    "WITH " + _PREPARED + ",\n" + _TYPED
    + """SELECT s.PatientID, s.RecordTime, s.Outcome, s.LOS FROM typed s
    WHERE EXISTS (SELECT 1 FROM target_first t WHERE t.PatientID = s.PatientID
                  AND t.RecordTime IS NOT DISTINCT FROM s.RecordTime
                  AND t.Outcome IS NOT DISTINCT FROM s.Outcome AND t.LOS IS NOT DISTINCT FROM s.LOS)"""
)

APPEND_TARGET_COLUMNS_SQL = (
    "WITH " + _PREPARED + ",\n" + _TYPED
    + """SELECT s.PatientID, s.RecordTime, s.Outcome, s.LOS, t.Outcome AS target_outcome, t.LOS AS target_los
    FROM typed s LEFT JOIN target_first t
      ON t.PatientID = s.PatientID AND t.RecordTime IS NOT DISTINCT FROM s.RecordTime"""
)

_DECIDE = ", ".join(f"coalesce(bool_and(regexp_matches({c}, '^[0-9.]+$')), true) AS {c}" for c in _TEXT)

PROFILE_COLUMNS_SQL = (
    "WITH s AS (" + READ_STANDARD_TABLES_SQL + "),\n"
    "d AS (SELECT " + _DECIDE + " FROM s),\n"
    "long AS (\n  SELECT 'PatientID' AS name, CAST(PatientID AS DOUBLE) AS value, true AS numeric_, PatientID IS NOT NULL AS cell FROM s\n"
    + "".join(
        f"  UNION ALL SELECT '{c}', CASE WHEN d.{c} THEN TRY_CAST(s.{c} AS DOUBLE) END, d.{c}, s.{c} IS NOT NULL FROM s CROSS JOIN d\n"
        for c in _TEXT
    )
    + r"""),
stats AS (
  SELECT name, bool_and(numeric_) AS num, count(*) AS rows_,
         CASE WHEN bool_and(numeric_) THEN count(value) ELSE count(*) FILTER (WHERE cell) END AS count,
         avg(value) AS mean, max(value) AS max, min(value) AS min, median(value) AS median, stddev_samp(value) AS std
  FROM long GROUP BY name)
SELECT name, count,
       regexp_replace(CAST(CAST(round_even(100.0 * (rows_ - count) / rows_, 2) AS DECIMAL(20, 2)) AS VARCHAR), '\.?0+$', '') || '%' AS missing,
       round_even(100.0 * (rows_ - count) / rows_, 2) AS missing_pct,
       CASE WHEN num THEN round_even(mean, 2) END AS mean, CASE WHEN num THEN round_even(max, 2) END AS max,
       CASE WHEN num THEN round_even(min, 2) END AS min, CASE WHEN num THEN round_even(median, 2) END AS median,
       CASE WHEN num THEN round_even(std, 2) END AS std
FROM stats"""
)
