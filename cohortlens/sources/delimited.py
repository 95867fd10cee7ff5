"""Delimited text that keeps every name and number: raw deliveries and exported tables.

Text is quoted as spreadsheets do it: a quote within quotes is doubled, and a quoted cell may
hold commas and line breaks. Since such a file can only be read from its start, one task
reads each file; large tables are best handed over in many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.arrays import constant_array
from ..functions.dates import DEFAULT_ZONE, instant_to_date

#: How quotes and spaces are written and read.
QUOTING = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

#: Reads cells with line breaks, and any number of columns that a table of names can have.
READING = {**QUOTING, "multiLine": True, "maxColumns": 200_000}

#: Stands for a cell without anything in it, not even quotes; it holds a character that text files don't.
NOTHING = "\x00missing"

OBSERVATION_COLUMNS = {"PatientID": "bigint", "RecordTime": "string", "Name": "string", "Value": "double"}
TARGET_COLUMNS = {"PatientID": "bigint", "RecordTime": "string", "Outcome": "int", "LOS": "double"}


def read_deliveries(spark: SparkSession, path: str | list[str], columns: dict[str, str]) -> DataFrame:
    """Raw rows of delimited text, with ``batch_id`` and ``line_no`` from their places: files by name, then lines.

    Columns are found by the header of each file, which all files of one call share. An empty cell is
    missing, a quoted empty one is empty text. A number that can't be read is missing, a patient id
    that can't is an error.
    """
    rows = spark.read.options(**READING, header=True, enforceSchema=False, nullValue=NOTHING, emptyValue="").csv(path)
    cells = [
        (F.col(name) if kind == "string" else F.col(name).cast(kind) if name == "PatientID" else F.col(name).try_cast(kind)).alias(name)
        for name, kind in columns.items()
    ]
    # One task reads a file from start to end, so that these numbers rise with its lines.
    return rows.select(F.col("_metadata.file_name").alias("batch_id"), F.monotonically_increasing_id().alias("line_no"), *cells)


def read_exported(spark: SparkSession, folder: str, front: int, missing: str = "na") -> tuple[DataFrame, list[str]]:
    """An exported table as (front columns, ``cells``), and the names of the cells after the first ``front`` columns.

    Names come from the header as they are: two that differ only by case stay two.
    """
    rows = spark.read.options(**READING, header=False).csv(folder)
    is_header = F.col("_c0") == "PatientID"
    header = [name or "" for name in rows.where(is_header).first()]
    cell = lambda i: F.nullif(F.col(f"_c{i}"), F.lit(missing))
    cells = F.array(*(cell(i) for i in range(front, len(header)))).cast("array<string>")
    return rows.where(~is_header).select(*(cell(i).alias(header[i]) for i in range(front)), cells.alias("cells")), header[front:]


def typed_visits(table: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The key and labels of an exported table in their types; its other columns stay."""
    kinds = {"PatientID": F.col("PatientID").cast("bigint"), "RecordTime": instant_to_date("RecordTime", zone)}
    return table.withColumns({**kinds, "Outcome": F.col("Outcome").cast("int"), "LOS": F.col("LOS").cast("double")})


def cells_by_type(table: DataFrame, names: list[str], pattern: str) -> DataFrame:
    """``cells`` as two maps: features (names whose cells all match ``pattern``, as numbers) and text_features (the others)."""
    found = table.select(F.posexplode("cells").alias("i", "cell")).where("cell is not null and not cell rlike '" + pattern + "'")
    text = {row.i for row in found.select("i").distinct().collect()}

    def entries(chosen: list[int], kind: str):
        values = F.transform(constant_array(chosen, "int"), lambda i: F.get("cells", i).try_cast(kind))
        return F.map_from_arrays(constant_array([names[i] for i in chosen], "string"), values)

    numeric = [i for i in range(len(names)) if i not in text]
    return table.withColumns({"features": entries(numeric, "double"), "text_features": entries(sorted(text), "string")}).drop("cells")
