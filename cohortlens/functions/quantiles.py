"""Exact medians without gathering a column into one task.

Spark's exact ``median`` keeps a count per distinct value and merges them in
one task per group, which grows with the data for columns such as ids.
Here each column's middle ranks are found by histogram refinement: every
pass counts the values of the still-open interval in ``BUCKETS`` equal-width
buckets (one distributed aggregation returning at most columns x 2 x BUCKETS
rows) and keeps the bucket that holds the rank, narrowed to the least and
greatest value inside it.  A pass ends a rank when its bucket holds a single
distinct value, or few enough values to sort directly.  Bucket numbers are
monotone in the value, so the narrowed interval holds exactly the bucket's
values and the result is exact.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1024
SMALL = 10_000
MAX_PASSES = 64


def exact_medians(long: DataFrame, name: str = "name", value: str = "value") -> dict[str, float | None]:
    """Median of ``value`` per ``name`` over non-null values (mean of the two middle values for even counts)."""
    # Every pass reads these two columns again: keep them (spilling to disk if needed).
    vals = (
        long.where(F.col(value).isNotNull())
        .select(F.col(name).alias("_n"), F.col(value).cast("double").alias("_v"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        return _select_medians(vals)
    finally:
        vals.unpersist()


def _select_medians(vals: DataFrame) -> dict[str, float | None]:
    spark = vals.sparkSession
    stats = vals.groupBy("_n").agg(F.count("_v").alias("c"), F.min("_v").alias("lo"), F.max("_v").alias("hi")).collect()
    # (name, rank) -> [lower, upper, count below lower]; ranks are 1-based.
    open_: dict[tuple[str, int], list] = {}
    found: dict[tuple[str, int], float] = {}
    counts = {}
    for r in stats:
        n = r["c"]
        counts[r["_n"]] = n
        for rank in {(n + 1) // 2, n // 2 + 1}:
            if r["lo"] == r["hi"]:
                found[(r["_n"], rank)] = r["lo"]
            else:
                open_[(r["_n"], rank)] = [r["lo"], r["hi"], 0]
    passes = 0
    while open_ and passes < MAX_PASSES:
        passes += 1
        frame = spark.createDataFrame(
            [(k[0], k[1], float(v[0]), float(v[1])) for k, v in open_.items()], "_n string, _rank long, _l double, _u double"
        )
        inside = vals.join(F.broadcast(frame), "_n").where((F.col("_v") >= F.col("_l")) & (F.col("_v") <= F.col("_u")))
        width = F.col("_u") - F.col("_l")
        bucket = F.least(F.floor((F.col("_v") - F.col("_l")) / width * BUCKETS), F.lit(BUCKETS - 1)).cast("int")
        hist = (
            inside.groupBy("_n", "_rank", bucket.alias("_b"))
            .agg(F.count(F.lit(1)).alias("k"), F.min("_v").alias("mn"), F.max("_v").alias("mx"))
            .collect()
        )
        by_key: dict[tuple[str, int], list] = {}
        for h in hist:
            by_key.setdefault((h["_n"], h["_rank"]), []).append(h)
        small: dict[tuple[str, int], list] = {}
        for key, (lo, hi, below) in list(open_.items()):
            running = below
            for h in sorted(by_key.get(key, []), key=lambda x: x["_b"]):
                if running + h["k"] >= key[1]:
                    if h["mn"] == h["mx"]:
                        found[key] = h["mn"]
                        del open_[key]
                    elif h["k"] <= SMALL:
                        small[key] = [h["mn"], h["mx"], running]
                        del open_[key]
                    else:
                        open_[key] = [h["mn"], h["mx"], running]
                    break
                running += h["k"]
        if small:
            frame = spark.createDataFrame(
                [(k[0], k[1], float(v[0]), float(v[1])) for k, v in small.items()], "_n string, _rank long, _l double, _u double"
            )
            # Each selected bucket holds at most SMALL values: read them and sort.
            rows = (
                vals.join(F.broadcast(frame), "_n")
                .where((F.col("_v") >= F.col("_l")) & (F.col("_v") <= F.col("_u")))
                .groupBy("_n", "_rank").agg(F.sort_array(F.collect_list("_v")).alias("xs"))
                .collect()
            )
            for r in rows:
                key = (r["_n"], r["_rank"])
                found[key] = r["xs"][key[1] - small[key][2] - 1]
    out: dict[str, float | None] = {}
    for nm, n in counts.items():
        if n == 0:
            out[nm] = None
            continue
        a, b = found[(nm, (n + 1) // 2)], found[(nm, n // 2 + 1)]
        out[nm] = a + (b - a) * 0.5
    return out
