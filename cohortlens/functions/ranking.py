"""Exact global ranks without a single-task window.

A window with no partition, or partitioned by a low-cardinality column such as
an outcome stratum, runs in one task per partition value.  Here rows are first
spread over ``buckets`` ranges of the sort key; bucket sizes are counted (a
table of at most ``strata × buckets`` rows, broadcast), turned into running
offsets, and each row's rank is its rank within its bucket plus the bucket's
offset.  The per-bucket windows run in parallel across the cluster.

Keys known to be uniform on [0, 1) (seeded hashes) use equal-width buckets.
Any other key (scores that pile up near 0 or 1, ids with outliers) uses
equal-count buckets from approximate quantiles (``QuantileDiscretizer``: one
sketching pass, then a binary search per row on the JVM), so no bucket holds
much more than its share of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 4096


def with_buckets(df: DataFrame, key: str, buckets: int, uniform: bool) -> DataFrame:
    """Add ``_bucket``, an int that never decreases as ``key`` grows."""
    if uniform:
        return df.withColumn("_bucket", F.least(F.floor(F.col(key) * buckets), F.lit(buckets - 1)).cast("int"))
    if df.where(F.col(key).isNotNull()).isEmpty():
        return df.withColumn("_bucket", F.lit(0))  # nothing to take quantiles of
    discretizer = QuantileDiscretizer(
        numBuckets=buckets, inputCol=key, outputCol="_bucket_d", relativeError=1.0 / (4 * buckets), handleInvalid="keep"
    )
    model = discretizer.fit(df.select(F.col(key).cast("double").alias(key)))
    return model.transform(df).withColumn("_bucket", F.col("_bucket_d").cast("int")).drop("_bucket_d")


def bucketed_rank(
    df: DataFrame,
    key: str,
    tiebreak: Sequence[str],
    strata: Sequence[str] = (),
    buckets: int = DEFAULT_BUCKETS,
    out: str = "rank",
    total_out: str | None = None,
    uniform: bool = True,
) -> DataFrame:
    """Add ``out``: the 1-based rank of each row by ``(key, *tiebreak)`` within its stratum.

    With ``uniform`` the key must lie in [0, 1) and be spread evenly;
    otherwise any numeric key works.  Ranks are exact and do not depend on
    partitioning.  With ``total_out``, also add the stratum's row count.
    """
    tagged = with_buckets(df, key, buckets, uniform)
    counts = tagged.groupBy(*strata, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*strata).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    extra = [F.sum("_n").over(Window.partitionBy(*strata)).alias(total_out)] if total_out else []
    offsets = counts.select(
        *strata, "_bucket", (F.sum("_n").over(running) - F.col("_n")).alias("_offset"), *extra
    )
    within = Window.partitionBy(*strata, "_bucket").orderBy(key, *tiebreak)
    return (
        tagged.join(F.broadcast(offsets), [*strata, "_bucket"])
        .withColumn(out, (F.row_number().over(within) + F.col("_offset")).cast("long"))
        .drop("_bucket", "_offset")
    )


def bucketed_prefix_sums(
    df: DataFrame,
    key: str,
    sums: Sequence[str],
    order: Sequence[Column] | None = None,
    buckets: int = DEFAULT_BUCKETS,
    uniform: bool = False,
) -> DataFrame:
    """Add ``<c>_cum`` (inclusive running sum of ``c`` in ``order``) for each of ``sums``.

    ``key`` never decreases along ``order`` (by default ``key`` itself, which
    must then be unique per row); it only assigns buckets, while ``order``
    sorts rows within a bucket.  Bucket totals (at most ``buckets`` rows) are
    broadcast as offsets, so the running sums are computed by many parallel
    windows instead of one.
    """
    tagged = with_buckets(df, key, buckets, uniform)
    totals = tagged.groupBy("_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in sums])
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # The totals table has one row per non-empty bucket, so this window is small.
    offsets = totals.select(
        "_bucket", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sums]
    )
    within = Window.partitionBy("_bucket").orderBy(*(order or [F.col(key)])).rowsBetween(Window.unboundedPreceding, 0)
    out = tagged.join(F.broadcast(offsets), "_bucket")
    for c in sums:
        out = out.withColumn(f"{c}_cum", F.sum(c).over(within) + F.col(f"_o_{c}"))
    return out.drop("_bucket", *[f"_o_{c}" for c in sums])
