"""Seeded, partition-independent random numbers.

``randomSplit`` and ``rand`` depend on how rows are partitioned, so a split
would change when the cluster changes.  Here a row's random number is a hash
of the seed and the row's key, so the same seed gives the same split under any
partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def uniform(seed: int, *keys: Column | str) -> Column:
    """A number in [0, 1) that depends only on ``seed`` and the key columns."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), *cols)
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(_TWO_53)
