"""Reference SQL (DuckDB dialect) for profiles, feature tables and arrival checks."""

from .visit_sql import _PREPARED

_PROFILE_TAIL = r"""
stats AS (
  SELECT name, count(value) AS count, sum(present) AS rows_, avg(value) AS mean, max(value) AS max, min(value) AS min,
         median(value) AS median, stddev_samp(value) AS std
  FROM long GROUP BY name),
tot AS (SELECT max(rows_) AS n FROM stats)
SELECT name, count,
       regexp_replace(CAST(CAST(round_even(100.0 * (n - count) / n, 2) AS DECIMAL(20, 2)) AS VARCHAR), '\.?0+$', '') || '%' AS missing,
       round_even(100.0 * (n - count) / n, 2) AS missing_pct,
       round_even(mean, 2) AS mean, round_even(max, 2) AS max, round_even(min, 2) AS min,
       round_even(median, 2) AS median, round_even(std, 2) AS std
FROM stats CROSS JOIN tot
"""

PROFILE_VISITS_SQL = (
    "WITH " + _PREPARED + r""",
long AS (
  SELECT 'PatientID' AS name, CAST(PatientID AS DOUBLE) AS value, 1 AS present FROM visits
  UNION ALL SELECT 'Outcome', Outcome, 1 FROM visits
  UNION ALL SELECT 'LOS', LOS, 1 FROM visits
  UNION ALL SELECT 'Sex', Sex, 1 FROM visits
  UNION ALL SELECT 'Age', Age, 1 FROM visits
  UNION ALL SELECT e.key, e.value, 0 FROM (SELECT unnest(map_entries(labs)) AS e FROM visits)
  UNION ALL SELECT e.key, e.value, 0 FROM (SELECT unnest(map_entries(events)) AS e FROM visits)),
""" + _PROFILE_TAIL
)

_NAMES = r"""
names AS (
  SELECT 'Sex' AS feature UNION SELECT 'Age'
  UNION SELECT unnest(map_keys(labs)) FROM visits UNION SELECT unnest(map_keys(events)) FROM visits),
cells AS (
  SELECT v.PatientID, v.RecordTime, n.feature,
         CASE WHEN n.feature = 'Sex' THEN v.Sex WHEN n.feature = 'Age' THEN v.Age
              ELSE coalesce(v.labs[n.feature], v.events[n.feature]) END AS value
  FROM visits v CROSS JOIN names n),
stats AS (SELECT feature, avg(value) AS mean, stddev_samp(value) AS std FROM cells GROUP BY feature)
"""

STANDARDIZE_SQL = (
    "WITH " + _PREPARED + "," + _NAMES
    + """SELECT c.PatientID, c.RecordTime, c.feature, c.value, s.mean, s.std,
       CASE WHEN c.value IS NULL OR s.std IS NULL OR s.std = 0 THEN 0.0 ELSE (c.value - s.mean) / s.std END AS z,
       c.value IS NULL AS missing
    FROM cells c JOIN stats s USING (feature)"""
)

ASSEMBLE_FEATURES_SQL = (
    "WITH " + _PREPARED + r""",
firsts AS (
  SELECT 0 AS src, Name AS name, min((batch_id, line_no)) AS f FROM lab_tests WHERE Name IS NOT NULL AND Name <> 'Age' GROUP BY Name
  UNION ALL
  SELECT 1, Name, min((batch_id, line_no)) FROM patient_events WHERE Name IS NOT NULL AND Name <> 'Sex' GROUP BY Name),
catalogue AS (
  SELECT 'Sex' AS name, -2 AS ord UNION ALL SELECT 'Age', -1
  UNION ALL SELECT name, row_number() OVER (ORDER BY src, f, name) FROM firsts
  WHERE name NOT IN ('Sex', 'Age') OR src = 0 AND name <> 'Age')
SELECT v.PatientID, v.RecordTime, CAST(v.Outcome AS DOUBLE) AS label,
       list(CASE WHEN c.name = 'Sex' THEN v.Sex WHEN c.name = 'Age' THEN v.Age
                 ELSE coalesce(v.labs[c.name], v.events[c.name]) END ORDER BY c.ord) AS features
FROM visits v CROSS JOIN catalogue c
WHERE v.Outcome IS NOT NULL
GROUP BY v.PatientID, v.RecordTime, v.Outcome"""
)

_TIME_CHECKS = r"""
  CASE WHEN RecordTime IS NULL OR trim(RecordTime) = '' THEN 'missing_time'
       WHEN try_strptime(nullif(regexp_extract(RecordTime, '^(\d{4}/\d{1,2}/\d{1,2})( |$)', 1), ''), '%Y/%m/%d') IS NULL THEN 'bad_time' END
"""

VALIDATE_RAW_INPUTS_SQL = (
    "WITH checks AS (\n"
    "SELECT 'labtest' AS source, batch_id, line_no, PatientID, RecordTime, [" + _TIME_CHECKS + """,
         CASE WHEN Name IS NULL THEN 'missing_name' END,
         CASE WHEN Value IS NULL OR isnan(Value) THEN 'missing_value' END] AS reasons FROM lab_tests
UNION ALL
SELECT 'events', batch_id, line_no, PatientID, RecordTime, [""" + _TIME_CHECKS + """,
         CASE WHEN Name IS NULL THEN 'missing_name' END,
         CASE WHEN Value IS NULL OR isnan(Value) THEN 'missing_value' END] FROM patient_events
UNION ALL
SELECT 'target', batch_id, line_no, PatientID, RecordTime, [""" + _TIME_CHECKS + """,
         CASE WHEN Outcome IS NULL OR LOS IS NULL THEN 'missing_label' END] FROM visit_targets)
SELECT DISTINCT source, batch_id, line_no, PatientID, RecordTime, reason
FROM (SELECT source, batch_id, line_no, PatientID, RecordTime, unnest(reasons) AS reason FROM checks)
WHERE reason IS NOT NULL"""
)

_VISIT_DATE = r"try_strptime(nullif(regexp_extract(RecordTime, '^(\d{4}/\d{1,2}/\d{1,2})( |$)', 1), ''), '%Y/%m/%d')::DATE"

# Rows per source and delivery received more than seven days after their visit date.
DELIVERY_LATENESS_SQL = (
    "WITH once AS (\n"
    "SELECT DISTINCT 'labtest' AS source, batch_id, line_no, received_at, CAST(received_at AS DATE) - " + _VISIT_DATE + " AS days_late FROM lab_tests\n"
    "UNION ALL SELECT DISTINCT 'events', batch_id, line_no, received_at, CAST(received_at AS DATE) - " + _VISIT_DATE + " FROM patient_events\n"
    "UNION ALL SELECT DISTINCT 'target', batch_id, line_no, received_at, CAST(received_at AS DATE) - " + _VISIT_DATE + " FROM visit_targets)\n"
    "SELECT source, batch_id, min(received_at) AS received_at, count(*) AS row_count, count(days_late) AS dated_row_count, "
    "count(*) FILTER (WHERE days_late > 7) AS late_row_count, CAST(max(days_late) AS INTEGER) AS max_days_late "
    "FROM once GROUP BY source, batch_id"
)
