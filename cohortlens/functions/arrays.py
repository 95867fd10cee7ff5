"""Array expressions whose size does not grow with the array."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant_array(values: Sequence, item: str) -> Column:
    """An array constant of ``item`` type; one expression, however long the array (dictionaries make structs)."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{item}>")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with value computed once, however often (or in whatever lambda) the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def sum_of(values: Column, start: float = 0.0) -> Column:
    """``start`` plus the elements, added in order."""
    return F.aggregate(values, F.lit(float(start)), lambda total, v: total + v)


def sigmoid(logit: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-logit))
