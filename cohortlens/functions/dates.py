"""Visit dates from typed text and from saved instants."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Leading year/month/day separated by '/', month and day of one or two
# digits, followed by the end of the text or a space (and anything after it).
DATE_PREFIX = r"^(\d{4}/\d{1,2}/\d{1,2})(?: |\z)"

# The text form of a saved visit instant: UTC, second precision.
INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"
INSTANT_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"

# Default zone a visit sheet's local midnights were written from.
DEFAULT_ZONE = "+08:00"


def visit_date(text: Column | str) -> Column:
    """Calendar date of a raw RecordTime text, or null when unusable.

    Unpadded and zero-padded months and days both parse; a time after a space
    is ignored; empty, unreadable and impossible dates (``2022/2/29``) are null.
    """
    prefix = F.regexp_extract(F.col(text) if isinstance(text, str) else text, DATE_PREFIX, 1)
    return F.try_to_date(F.nullif(prefix, F.lit("")), "yyyy/M/d")


def _session_zone() -> str:
    spark = SparkSession.getActiveSession()
    return spark.conf.get("spark.sql.session.timeZone") if spark is not None else "UTC"


def instant_to_date(text: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Calendar date in ``zone`` of an instant saved as ``yyyy-MM-ddTHH:mm:ssZ``.

    Any other text, such as the missing marker, gives null.  The result does
    not depend on the session time zone.
    """
    c = F.col(text) if isinstance(text, str) else text
    instant = F.try_to_timestamp(F.when(c.rlike(INSTANT_PATTERN), c), F.lit(INSTANT_FORMAT))
    session_wall = instant.cast("timestamp_ntz")
    return F.to_date(F.convert_timezone(F.lit(_session_zone()), F.lit(zone), session_wall))


def date_to_instant_text(d: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Text of the UTC instant of local midnight of date ``d`` in ``zone``, whatever the session zone."""
    c = F.col(d) if isinstance(d, str) else d
    utc_wall = F.convert_timezone(F.lit(zone), F.lit("UTC"), c.cast("timestamp_ntz"))
    return F.date_format(utc_wall, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def clean_value(v: Column | str) -> Column:
    """A measured value with NaN read as missing."""
    c = F.col(v) if isinstance(v, str) else v
    return F.nanvl(c, F.lit(None).cast("double"))
