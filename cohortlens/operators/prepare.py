"""Raw deliveries to the visit table.

A visit is one (PatientID, calendar date of RecordTime) pair; a null date is
one visit of its own.  Input order is ascending (batch_id, line_no), and rows
that agree on those two are copies of one delivered row, so "the first row"
of anything is the row with the least (batch_id, line_no) and a delivery
loaded twice changes nothing.

Plan shape, chosen for very large and skewed inputs:

* Deduplication shuffles raw rows by (PatientID, date, Name) and sorts them only
  then, in parts that fit in memory.  A patient with millions of readings is reduced
  to one row per day and name before anything is shuffled by patient.
* The deduplicated labs, events and target rows are unioned and shuffled once
  by PatientID.  That single exchange serves both the per-visit aggregation
  (clustered by PatientID is clustered by visit) and the per-patient Sex
  window, so the whole job has one exchange per source plus one by patient.
  After deduplication a patient holds at most one row per visit date and
  name, which bounds every per-patient task by the calendar, not the data.
* Lab and event values stay in ``map<string, double>`` columns, so names are
  never collected to the driver and the schema does not depend on the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import clean_value, visit_date

LABTEST = "labtest"
EVENTS = "events"
TARGET = "target"

VISIT_KEY = ["PatientID", "RecordTime"]
VISIT_COLUMNS = ["PatientID", "RecordTime", "Outcome", "LOS", "Sex", "Age", "labs", "events"]


def patient_window() -> Window:
    """A patient's visits in time order, the null date first."""
    return Window.partitionBy("PatientID").orderBy(F.asc_nulls_first("RecordTime"))


def observations(raw: DataFrame) -> DataFrame:
    """Named lab or event rows with their visit date; NaN values read as null."""
    return raw.where(F.col("Name").isNotNull()).select(
        "PatientID",
        visit_date("RecordTime").alias("RecordTime"),
        "Name",
        clean_value("Value").alias("Value"),
        "batch_id",
        "line_no",
    )


def _dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` shuffled by the keys they are about to be grouped by.

    Finding first rows takes a sort. Few raw rows repeat a key, so sorting each input file before the
    shuffle as well would hardly shrink it, and large files don't fit in memory for that.
    """
    return rows.repartition(*keys)


def dedup_observations(raw: DataFrame) -> DataFrame:
    """The first reading per visit and name in input order, even a null one.

    Names compare exactly: ``CRP``, ``crp`` and `` crp`` are three names.
    """
    first = _dealt(observations(raw), *VISIT_KEY, "Name").groupBy("PatientID", "RecordTime", "Name").agg(
        F.min(F.struct("batch_id", "line_no", "Value")).alias("_first")
    )
    return first.select("PatientID", "RecordTime", "Name", F.col("_first.Value").alias("Value"))


def dedup_target(targets: DataFrame) -> DataFrame:
    """The first target row of every visit in input order, whole.

    Returns PatientID, RecordTime (date), Outcome, LOS, batch_id, line_no.
    """
    rows = targets.select(
        "PatientID",
        visit_date("RecordTime").alias("RecordTime"),
        "Outcome",
        clean_value("LOS").alias("LOS"),
        "batch_id",
        "line_no",
    )
    first = _dealt(rows, *VISIT_KEY).groupBy("PatientID", "RecordTime").agg(
        F.min(F.struct("batch_id", "line_no", "Outcome", "LOS")).alias("_first")
    )
    return first.select(
        "PatientID",
        "RecordTime",
        F.col("_first.Outcome").alias("Outcome"),
        F.col("_first.LOS").alias("LOS"),
        F.col("_first.batch_id").alias("batch_id"),
        F.col("_first.line_no").alias("line_no"),
    )


def _entries_map(cond: Column) -> Column:
    """A name-sorted map of the (Name, Value) entries of the rows matching ``cond``."""
    entries = F.collect_list(F.when(cond, F.struct("Name", "Value")))
    return F.map_from_entries(F.array_sort(entries))


def pivot_observations(first: DataFrame) -> DataFrame:
    """One row per visit with a named row: ``values`` maps each name to its first value."""
    return first.groupBy("PatientID", "RecordTime").agg(
        _entries_map(F.lit(True)).alias("values")
    )


def _long_rows(lab_first: DataFrame, event_first: DataFrame, target_first: DataFrame) -> DataFrame:
    null_d = F.lit(None).cast("double")
    labs = lab_first.select(
        "PatientID", "RecordTime", F.lit(0).alias("_src"), "Name", "Value",
        F.lit(None).cast("int").alias("Outcome"), null_d.alias("LOS"),
    )
    events = event_first.select(
        "PatientID", "RecordTime", F.lit(1).alias("_src"), "Name", "Value",
        F.lit(None).cast("int").alias("Outcome"), null_d.alias("LOS"),
    )
    target = target_first.select(
        "PatientID", "RecordTime", F.lit(2).alias("_src"), F.lit(None).cast("string").alias("Name"),
        null_d.alias("Value"), "Outcome", "LOS",
    )
    return labs.unionByName(events).unionByName(target)


def merge_tables(lab_first: DataFrame, event_first: DataFrame, target_first: DataFrame) -> DataFrame:
    """Join per-visit labs, events and targets, keeping visits found in any of them.

    Inputs are the outputs of :func:`dedup_observations` (labs and events) and
    :func:`dedup_target`.  Null dates of one patient match each other.  The
    result is hash-partitioned by PatientID and nothing is filled.
    """
    return visits_from_first_rows(_long_rows(lab_first, event_first, target_first))


def visits_from_first_rows(rows: DataFrame) -> DataFrame:
    """Per-visit aggregation of first readings (``_src`` 0 lab, 1 event, 2 target).

    ``rows`` holds PatientID, RecordTime, _src, Name, Value, Outcome, LOS with
    one row per visit, source and name.  The result is hash-partitioned by
    PatientID and nothing is filled.
    """
    return gather_visits(rows.repartition("PatientID"))


def gather_visits(rows: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """One row per visit and values of ``also``, without shuffling rows that already lie together by patient or visit."""
    src, name = F.col("_src"), F.col("Name")
    return rows.groupBy(*VISIT_KEY, *also).agg(
        F.max(F.when(src == 2, F.col("Outcome"))).alias("Outcome"),
        F.max(F.when(src == 2, F.col("LOS"))).alias("LOS"),
        F.max(F.when((src == 1) & (name == "Sex"), F.col("Value"))).alias("Sex"),
        F.max(F.when((src == 0) & (name == "Age"), F.col("Value"))).alias("Age"),
        _entries_map((src == 0) & (name != "Age")).alias("labs"),
        _entries_map((src == 1) & (name != "Sex")).alias("events"),
    ).select(*VISIT_COLUMNS, *also)


def forward_fill(visits: DataFrame, cols: tuple[str, ...] = ("Sex",)) -> DataFrame:
    """Carry each patient's last known value of ``cols`` forward in time.

    Gaps before the first known value stay null; nothing crosses patients, and
    filling twice changes nothing.
    """
    w = patient_window().rowsBetween(Window.unboundedPreceding, 0)
    out = visits
    for c in cols:
        out = out.withColumn(c, F.last(c, ignorenulls=True).over(w))
    return out


def build_visits(labs: DataFrame, events: DataFrame, targets: DataFrame) -> DataFrame:
    """Three raw delivery tables to one row per patient visit.

    Columns: PatientID, RecordTime (date), Outcome, LOS, Sex, Age, labs, events.
    """
    merged = merge_tables(dedup_observations(labs), dedup_observations(events), dedup_target(targets))
    return forward_fill(merged).select(*VISIT_COLUMNS)


def list_features(labs: DataFrame, events: DataFrame) -> DataFrame:
    """Feature names per source in order of first appearance, and the target's labels.

    Returns source ('labtest', 'events', 'target'), name and 1-based position.
    """
    def firsts(raw: DataFrame, source: str) -> DataFrame:
        return (
            raw.where(F.col("Name").isNotNull())
            .groupBy("Name")
            .agg(F.min(F.struct("batch_id", "line_no")).alias("_first"))
            .select(F.lit(source).alias("source"), F.col("Name").alias("name"), "_first")
        )

    names = firsts(labs, LABTEST).unionByName(firsts(events, EVENTS))
    # One row per distinct name: the catalogue is small next to the readings.
    w = Window.partitionBy("source").orderBy("_first", "name")
    ranked = names.select("source", "name", F.row_number().over(w).cast("int").alias("position"))
    spark = labs.sparkSession
    labels = spark.createDataFrame(
        [(TARGET, "Outcome", 1), (TARGET, "LOS", 2)], "source string, name string, position int"
    )
    return ranked.unionByName(labels)


def parse_record_times(*raws: DataFrame) -> DataFrame:
    """One row per distinct RecordTime text across ``raws``, with its visit date."""
    texts = None
    for raw in raws:
        t = raw.select("RecordTime")
        texts = t if texts is None else texts.unionByName(t)
    distinct = texts.distinct()
    return distinct.select("RecordTime", visit_date("RecordTime").alias("visit_date"))


def raw_rows(labs: DataFrame, events: DataFrame, targets: DataFrame) -> DataFrame:
    """All raw rows in one shape for incremental merging: ``_src`` 0 lab, 1 event, 2 target."""
    null_d = F.lit(None).cast("double")
    cols = ["batch_id", "line_no", "PatientID", "RecordTime"]
    obs = [
        df.select(F.lit(i).alias("_src"), *cols, "Name", "Value", F.lit(None).cast("int").alias("Outcome"), null_d.alias("LOS"))
        for i, df in ((0, labs), (1, events))
    ]
    tgt = targets.select(F.lit(2).alias("_src"), *cols, F.lit(None).cast("string").alias("Name"), null_d.alias("Value"), "Outcome", "LOS")
    return obs[0].unionByName(obs[1]).unionByName(tgt)


def first_rows(raw: DataFrame) -> DataFrame:
    """First reading per visit, source and name (target: per visit) of :func:`raw_rows` rows.

    The result has one row per key with its ``batch_id`` and ``line_no``, so
    it can be merged again with later rows: the minimum of minimums is the
    minimum, and replaying rows changes nothing.
    """
    return merge_first_rows(usable_rows(raw))


def usable_rows(raw: DataFrame) -> DataFrame:
    """The :func:`raw_rows` rows that belong to a visit, with its date and with NaN values read as null."""
    return raw.where((F.col("_src") == 2) | F.col("Name").isNotNull()).select(
        "PatientID", visit_date("RecordTime").alias("RecordTime"), "_src", "Name",
        "batch_id", "line_no", clean_value("Value").alias("Value"), "Outcome", clean_value("LOS").alias("LOS"),
    )


def merge_first_rows(rows: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Keep the least (batch_id, line_no) row per (PatientID, RecordTime, _src, Name) and values of ``also``.

    Rows grouped by ``also`` lie together by patient or visit already and are not shuffled again.
    """
    dealt = rows if also else _dealt(rows, *VISIT_KEY, "_src", "Name")
    first = dealt.groupBy(*VISIT_KEY, *also, "_src", "Name").agg(
        F.min(F.struct("batch_id", "line_no", "Value", "Outcome", "LOS")).alias("_f")
    )
    return first.select(
        *VISIT_KEY, *also, "_src", "Name", F.col("_f.batch_id").alias("batch_id"),
        F.col("_f.line_no").alias("line_no"), F.col("_f.Value").alias("Value"),
        F.col("_f.Outcome").alias("Outcome"), F.col("_f.LOS").alias("LOS"),
    )


def read_raw_tables(labs: DataFrame, events: DataFrame, targets: DataFrame) -> DataFrame:
    """All raw rows under one long schema, tagged by source, repeats included.

    A target row becomes two rows, ``Outcome`` and ``LOS``.  Text is kept byte
    for byte; NaN values read as null.
    """
    cols = ["batch_id", "line_no", "PatientID", "RecordTime"]
    lab_rows = labs.select(F.lit(LABTEST).alias("source"), *cols, "Name", clean_value("Value").alias("Value"))
    event_rows = events.select(F.lit(EVENTS).alias("source"), *cols, "Name", clean_value("Value").alias("Value"))
    pairs = F.array(
        F.struct(F.lit("Outcome").alias("Name"), F.col("Outcome").cast("double").alias("Value")),
        F.struct(F.lit("LOS").alias("Name"), clean_value("LOS").alias("Value")),
    )
    target_rows = targets.select(F.lit(TARGET).alias("source"), *cols, F.inline(pairs))
    return lab_rows.unionByName(event_rows).unionByName(target_rows)
