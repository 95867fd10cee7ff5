"""Reference SQL (DuckDB dialect) stating what the preparation jobs return.

Each constant is a standalone query over the raw tables registered as views
``lab_tests``, ``patient_events``, ``visit_targets`` and ``visit_sheet``.  The
tests run it next to the Spark job on the same files and compare the rows.
"""

# Visit date of a raw RecordTime text, and the first row per visit and name.
_PREPARED = r"""
lab_rows AS (
  SELECT PatientID,
         try_strptime(nullif(regexp_extract(RecordTime, '^(\d{4}/\d{1,2}/\d{1,2})( |$)', 1), ''), '%Y/%m/%d')::DATE AS RecordTime,
         Name, CASE WHEN isnan(Value) THEN NULL ELSE Value END AS Value, batch_id, line_no
  FROM lab_tests WHERE Name IS NOT NULL),
event_rows AS (
  SELECT PatientID,
         try_strptime(nullif(regexp_extract(RecordTime, '^(\d{4}/\d{1,2}/\d{1,2})( |$)', 1), ''), '%Y/%m/%d')::DATE AS RecordTime,
         Name, CASE WHEN isnan(Value) THEN NULL ELSE Value END AS Value, batch_id, line_no
  FROM patient_events WHERE Name IS NOT NULL),
target_rows AS (
  SELECT PatientID,
         try_strptime(nullif(regexp_extract(RecordTime, '^(\d{4}/\d{1,2}/\d{1,2})( |$)', 1), ''), '%Y/%m/%d')::DATE AS RecordTime,
         Outcome, CASE WHEN isnan(LOS) THEN NULL ELSE LOS END AS LOS, batch_id, line_no
  FROM visit_targets),
lab_first AS (
  SELECT PatientID, RecordTime, Name, Value FROM lab_rows
  QUALIFY row_number() OVER (PARTITION BY PatientID, RecordTime, Name ORDER BY batch_id, line_no) = 1),
event_first AS (
  SELECT PatientID, RecordTime, Name, Value FROM event_rows
  QUALIFY row_number() OVER (PARTITION BY PatientID, RecordTime, Name ORDER BY batch_id, line_no) = 1),
target_first AS (
  SELECT PatientID, RecordTime, Outcome, LOS, batch_id, line_no FROM target_rows
  QUALIFY row_number() OVER (PARTITION BY PatientID, RecordTime ORDER BY batch_id, line_no) = 1),
visit_keys AS (
  SELECT PatientID, RecordTime FROM lab_first UNION
  SELECT PatientID, RecordTime FROM event_first UNION
  SELECT PatientID, RecordTime FROM target_first),
merged AS (
  SELECT k.PatientID, k.RecordTime, t.Outcome, t.LOS,
         (SELECT e.Value FROM event_first e WHERE e.PatientID = k.PatientID AND e.RecordTime IS NOT DISTINCT FROM k.RecordTime AND e.Name = 'Sex') AS Sex,
         (SELECT l.Value FROM lab_first l WHERE l.PatientID = k.PatientID AND l.RecordTime IS NOT DISTINCT FROM k.RecordTime AND l.Name = 'Age') AS Age,
         coalesce((SELECT map_from_entries(list(struct_pack(k := l.Name, v := l.Value) ORDER BY l.Name))
                   FROM lab_first l WHERE l.PatientID = k.PatientID AND l.RecordTime IS NOT DISTINCT FROM k.RecordTime AND l.Name <> 'Age'), MAP {}) AS labs,
         coalesce((SELECT map_from_entries(list(struct_pack(k := e.Name, v := e.Value) ORDER BY e.Name))
                   FROM event_first e WHERE e.PatientID = k.PatientID AND e.RecordTime IS NOT DISTINCT FROM k.RecordTime AND e.Name <> 'Sex'), MAP {}) AS events
  FROM visit_keys k
  LEFT JOIN target_first t ON t.PatientID = k.PatientID AND t.RecordTime IS NOT DISTINCT FROM k.RecordTime),
visits AS (
  SELECT PatientID, RecordTime, Outcome, LOS,
         last_value(Sex IGNORE NULLS) OVER (PARTITION BY PatientID ORDER BY RecordTime ASC NULLS FIRST
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS Sex,
         Age, labs, events
  FROM merged)
"""

BUILD_VISITS_SQL = "WITH " + _PREPARED + "SELECT * FROM visits"

MERGE_TABLES_SQL = "WITH " + _PREPARED + "SELECT * FROM merged"

FORWARD_FILL_SQL = "WITH " + _PREPARED + "SELECT PatientID, RecordTime, Sex FROM visits"

DEDUP_TARGET_SQL = "WITH " + _PREPARED + "SELECT * FROM target_first"

DEDUP_LAB_OBSERVATIONS_SQL = "WITH " + _PREPARED + "SELECT * FROM lab_first"

PIVOT_LAB_OBSERVATIONS_SQL = (
    "WITH " + _PREPARED
    + "SELECT PatientID, RecordTime, map_from_entries(list(struct_pack(k := Name, v := Value) ORDER BY Name)) AS \"values\" "
    "FROM lab_first GROUP BY PatientID, RecordTime"
)

NUMBER_VISITS_SQL = (
    "WITH " + _PREPARED
    + "SELECT PatientID, RecordTime, "
    "CAST(row_number() OVER (PARTITION BY PatientID ORDER BY RecordTime ASC NULLS FIRST) AS INTEGER) AS visit_index, "
    "CAST(count(*) OVER (PARTITION BY PatientID) AS INTEGER) AS visit_count FROM visits"
)

VISIT_AT_LAST_SQL = (
    "WITH " + _PREPARED
    + ", numbered AS (SELECT PatientID, RecordTime, "
    "CAST(row_number() OVER (PARTITION BY PatientID ORDER BY RecordTime ASC NULLS FIRST) AS INTEGER) AS visit_index, "
    "count(*) OVER (PARTITION BY PatientID) AS visit_count FROM visits) "
    "SELECT PatientID, RecordTime, visit_index FROM numbered WHERE visit_index = visit_count"
)

VISIT_GAPS_SQL = (
    "WITH " + _PREPARED
    + "SELECT PatientID, RecordTime, "
    "CAST(row_number() OVER w AS INTEGER) AS visit_index, "
    "CAST(RecordTime - lag(RecordTime) OVER w AS INTEGER) AS days_since_previous "
    "FROM visits WINDOW w AS (PARTITION BY PatientID ORDER BY RecordTime ASC NULLS FIRST)"
)

PATIENT_OUTCOME_SQL = (
    "WITH " + _PREPARED
    + "SELECT PatientID, arg_min(Outcome, (RecordTime IS NOT NULL, RecordTime)) FILTER (WHERE Outcome IS NOT NULL) AS Outcome "
    "FROM visits GROUP BY PatientID"
)

SELECT_FIRST_PATIENT_SQL = (
    "WITH " + _PREPARED
    + "SELECT PatientID, RecordTime, "
    "CAST(row_number() OVER (PARTITION BY PatientID ORDER BY RecordTime ASC NULLS FIRST) AS INTEGER) AS visit_index, "
    "Outcome, LOS, Sex, Age, labs, events FROM visits WHERE PatientID = (SELECT min(PatientID) FROM visits)"
)

SHEET_COHORT_VISITS_SQL = (
    "WITH " + _PREPARED
    + "SELECT * FROM visits WHERE PatientID IN (SELECT PatientID FROM visit_sheet)"
)

LIST_FEATURES_SQL = r"""
WITH firsts AS (
  SELECT 'labtest' AS source, Name AS name, min((batch_id, line_no)) AS f FROM lab_tests WHERE Name IS NOT NULL GROUP BY Name
  UNION ALL
  SELECT 'events', Name, min((batch_id, line_no)) FROM patient_events WHERE Name IS NOT NULL GROUP BY Name)
SELECT source, name, CAST(row_number() OVER (PARTITION BY source ORDER BY f, name) AS INTEGER) AS position FROM firsts
UNION ALL SELECT 'target', 'Outcome', 1
UNION ALL SELECT 'target', 'LOS', 2
"""

PARSE_RECORD_TIME_SQL = r"""
SELECT RecordTime,
       try_strptime(nullif(regexp_extract(RecordTime, '^(\d{4}/\d{1,2}/\d{1,2})( |$)', 1), ''), '%Y/%m/%d')::DATE AS visit_date
FROM (SELECT RecordTime FROM lab_tests UNION SELECT RecordTime FROM patient_events UNION SELECT RecordTime FROM visit_targets)
"""

READ_RAW_TABLES_SQL = r"""
SELECT 'labtest' AS source, batch_id, line_no, PatientID, RecordTime, Name, CASE WHEN isnan(Value) THEN NULL ELSE Value END AS Value FROM lab_tests
UNION ALL
SELECT 'events', batch_id, line_no, PatientID, RecordTime, Name, CASE WHEN isnan(Value) THEN NULL ELSE Value END FROM patient_events
UNION ALL
SELECT 'target', batch_id, line_no, PatientID, RecordTime, 'Outcome', CAST(Outcome AS DOUBLE) FROM visit_targets
UNION ALL
SELECT 'target', batch_id, line_no, PatientID, RecordTime, 'LOS', CASE WHEN isnan(LOS) THEN NULL ELSE LOS END FROM visit_targets
"""
