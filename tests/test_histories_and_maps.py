"""Similar courses of visits against plain brute force, and the shared map of all visits."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from cohortlens.operators.visits import with_first_age
from cohortlens.plans import jobs

SCORED = "PatientID long, visit_index int, embedding array<double>"


def plain_distance(a, b):
    best = {}
    for i in range(len(a)):
        for j in range(len(b)):
            d = float(np.linalg.norm(np.subtract(a[i], b[j])))
            ways = [best[p] + w * d for p, w in (((i - 1, j), 1), ((i, j - 1), 1), ((i - 1, j - 1), 2)) if p in best]
            best[i, j] = min(ways) if ways else 2 * d
    return round(best[len(a) - 1, len(b) - 1] / (len(a) + len(b)), 9)


def brute_force(courses, k):
    out = {}
    for p, a in courses.items():
        for rank, (d, q) in enumerate(sorted((plain_distance(a, b), q) for q, b in courses.items() if q != p)[:k], 1):
            out[p, rank] = (q, d)
    return out


def mean_distance_on_map(embs, coords):
    """Median over visits of the mean embedding distance to the ten nearest others on the map."""
    means = []
    for i in range(0, len(coords), 5):
        apart = np.square(coords - coords[i]).sum(1)
        apart[i] = np.inf
        means.append(np.linalg.norm(embs[np.argpartition(apart, 10)[:10]] - embs[i], axis=1).mean())
    return np.median(means)


@pytest.mark.parametrize("dimension", [2, 3])
def test_shared_map_keeps_neighbours_better_than_principal_axes(spark, small_dir, dimension):
    key = ["PatientID", "RecordTime"]
    table = jobs.score_visits(spark, small_dir).select(*key, "embedding")
    for name, job in (("map", jobs.cohort_embedding_tsne), ("axes", jobs.cohort_embedding_pca)):
        coords = job(spark, small_dir, dimension=dimension).select(F.col("PatientID").alias("p"), F.col("RecordTime").alias("t"), F.col("coords").alias(name))
        table = table.join(coords, (F.col("PatientID") == F.col("p")) & F.col("RecordTime").eqNullSafe(F.col("t"))).drop("p", "t")
    rows = table.collect()
    assert len(rows) == jobs.score_visits(spark, small_dir).count()
    embs, on_map, on_axes = (np.array([r[c] for r in rows]) for c in ("embedding", "map", "axes"))
    assert np.isfinite(on_map).all() and on_map.shape[1] == dimension
    assert mean_distance_on_map(embs, on_map) < mean_distance_on_map(embs, on_axes)


@pytest.mark.parametrize("project", [jobs.cohort_embedding_pca, jobs.cohort_embedding_tsne])
def test_shared_maps_shuffle_no_visits(spark, small_dir, project):
    assert "Exchange" not in project(spark, small_dir)._jdf.queryExecution().executedPlan().toString()


def test_first_age_is_that_of_the_first_visit(spark):
    rows = [(1, None, None), (1, "2020-01-01", 50.0), (2, "2020-03-01", 41.0), (2, "2020-01-01", 40.0)]
    visits = spark.createDataFrame(rows, "PatientID long, RecordTime string, Age double")
    found = with_first_age(visits).select("PatientID", "first_age").collect()
    assert sorted(map(tuple, found), key=str) == [(1, None), (1, None), (2, 40.0), (2, 40.0)]
