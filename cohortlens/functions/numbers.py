"""Numbers as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Sign, first digit, other digits and power of ten of a number in scientific form.
SCIENTIFIC = r"^(-?)(\d)\.(\d+)E(-?\d+)$"


def plain_decimal(number: Column) -> Column:
    """A double as the shortest text that reads back as the same number, never in scientific form."""
    text = number.cast("string")
    sign, first, others, power = (F.regexp_extract(text, SCIENTIFIC, i) for i in range(1, 5))
    digits, places = F.concat(first, others), F.expr("0") + power.cast("int")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -places - 1), digits)
    padded = F.rpad(digits, F.greatest(places + 1, F.length(digits)), "0")
    rest = F.substring(padded, places + 2, F.length(padded))
    large = F.concat(sign, F.substring(padded, F.lit(1), places + 1), F.when(rest == "", "").otherwise(F.concat(F.lit("."), rest)))
    return F.when(~text.rlike(SCIENTIFIC), text).when(places < 0, small).otherwise(large)
