"""Cohort-wide explanations of a scored visit table.

Every function reads a scored table (see :mod:`cohortlens.operators.scoring`)
and explains all patients at once.  Per-patient results gather one patient's
visits into arrays with a single shuffle by PatientID; a patient's visits are
bounded by their distinct visit dates, so no group grows with the cohort.
Per-visit results (top features, counterfactual search, bins) are pure
row-wise array expressions and need no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.arrays import bind
from .scoring import NamedInputs

N_VALUE_BINS = 51
N_BANDS = 5
N_ATTENTION_BINS = 100
ADVICE_STEPS = 40


def adaptive_feature_importance(scored: DataFrame, scorer: NamedInputs) -> DataFrame:
    """Attention of every feature at every visit: (PatientID, visit_index, feature, attention)."""
    names = scorer.names_array()
    exploded = scored.select("PatientID", "visit_index", F.posexplode("attention").alias("_pos", "attention"))
    return exploded.select(
        "PatientID", "visit_index", F.element_at(names, F.col("_pos") + 1).alias("feature"), "attention"
    )


def denormalize(scored: DataFrame, scorer: NamedInputs) -> DataFrame:
    """Scorer z-scores in original units, one row per visit and feature."""
    names = scorer.names_array()
    values = scored.select("PatientID", "RecordTime", F.posexplode(scorer.denormalized(F.col("z"))).alias("_pos", "value"))
    return values.select("PatientID", "RecordTime", F.element_at(names, F.col("_pos") + 1).alias("feature"), "value")


def with_visit_count(scored: DataFrame) -> DataFrame:
    """``scored`` with its patients' ``visit_count``, found by a shuffle only where it is not stored."""
    if "visit_count" in scored.columns:
        return scored
    return scored.withColumn("visit_count", F.max("visit_index").over(Window.partitionBy("PatientID")))


def at_time_index(scored: DataFrame, time_index: int = -1) -> DataFrame:
    """The scored rows of one visit per patient (1 first, -1 last)."""
    if time_index == 0:
        raise ValueError("time_index counts from 1 or from -1; 0 names no visit")
    if time_index > 0:
        return scored.where(F.col("visit_index") == time_index)
    counted = with_visit_count(scored)
    return counted.where(F.col("visit_index") == F.col("visit_count") + 1 + time_index).drop("visit_count")


def _ranked_by_attention(scorer: NamedInputs, attention: Column) -> Column:
    """Features sorted by attention descending, position ascending: struct(k, i, feature, mean, std, attention)."""

    def item(a: Column, f: Column) -> Column:
        return F.struct((-a).alias("k"), *[f[c].alias(c) for c in ("i", "feature", "mean", "std")], a.alias("attention"))

    return F.array_sort(F.zip_with(attention, scorer.inputs_array(), item))


def top_features(scored: DataFrame, scorer: NamedInputs, k: int = 3, time_index: int = -1) -> DataFrame:
    """Each patient's k most attended features at one visit, demographics included."""
    if k < 1 or not scorer.names:
        return scored.sparkSession.createDataFrame([], "PatientID long, rank int, feature string, attention double")
    picked = at_time_index(scored, time_index)
    top = F.slice(_ranked_by_attention(scorer, F.col("attention")), 1, k)
    rows = picked.select("PatientID", F.posexplode(top).alias("_pos", "_f"))
    return rows.select(
        "PatientID", (F.col("_pos") + 1).cast("int").alias("rank"), F.col("_f.feature").alias("feature"),
        F.col("_f.attention").alias("attention"),
    )


def counterfactual_advice(
    scored: DataFrame, scorer: NamedInputs, direction: str = "min", time_index: int = -1, k: int = 3
) -> DataFrame:
    """For each of the top-k attended features at one visit, the in-range change that most lowers risk.

    Candidates are 41 evenly spaced z values in ``[max(-3, c-1), min(3, c+1)]``
    where c is the current z clamped to [-3, 3]; only that feature at that visit
    changes.  Ties prefer the smallest move, then the smallest z.
    """
    if not scorer.has_risk:
        raise ValueError(f"scorer {scorer.model_id} has no risk head")
    if direction not in ("min", "max"):
        raise ValueError("direction is 'min' or 'max'")
    sign = 1.0 if direction == "min" else -1.0
    picked = at_time_index(scored, time_index)
    top = F.slice(_ranked_by_attention(scorer, F.col("attention")), 1, k)
    rows = picked.select("PatientID", "z", "risk", F.posexplode(top).alias("pos", "f"))
    z0 = F.col("z0")
    c = F.least(F.greatest(z0, F.lit(-3.0)), F.lit(3.0))
    lo, hi = F.greatest(F.lit(-3.0), c - 1), F.least(F.lit(3.0), c + 1)
    steps = F.sequence(F.lit(0), F.lit(ADVICE_STEPS))
    grid = bind(
        F.struct(lo.alias("lo"), hi.alias("hi")),
        lambda r: F.transform(steps, lambda j: r["lo"] + j.cast("double") * (r["hi"] - r["lo"]) / F.lit(float(ADVICE_STEPS))),
    )
    staged = rows.select(
        "PatientID", "z", "risk", "pos", F.col("f.i").alias("i"), F.col("f.feature").alias("feature"),
        F.col("f.mean").alias("mean"), F.col("f.std").alias("std"), F.col("z")[F.col("f.i")].alias("z0"),
    ).withColumn("grid", grid)

    def candidate(value: Column, risk: Column) -> Column:
        return F.struct((F.lit(sign) * risk).alias("key"), F.abs(value - z0).alias("move"), value.alias("z"), risk.alias("risk"))

    best = scorer.risks_at(staged).withColumn("best", F.array_min(F.zip_with("grid", "risks", candidate)))
    b = F.col("best")
    return best.select(
        "PatientID",
        (F.col("pos") + 1).cast("int").alias("rank"),
        "feature",
        (z0 * F.col("std") + F.col("mean")).alias("old_value"),
        (b["z"] * F.col("std") + F.col("mean")).alias("new_value"),
        F.col("risk").alias("old_risk"),
        b["risk"].alias("new_risk"),
    )


def patient_histories(scored: DataFrame, *fields: str) -> DataFrame:
    """One row per patient: ``v``, the named fields of the patient's visits sorted by visit_index."""
    return scored.groupBy("PatientID").agg(F.array_sort(F.collect_list(F.struct("visit_index", *fields))).alias("v"))


def _lab_features(scorer: NamedInputs) -> Column:
    """Features after Sex and Age, ranked by their attention at the last visit of ``v``."""
    ranked = _ranked_by_attention(scorer, F.element_at("v", -1)["attention"])
    return F.filter(ranked, lambda f: f["i"] >= 2)


def feature_importance(scored: DataFrame, scorer: NamedInputs) -> DataFrame:
    """Per patient and lab feature (after Sex and Age): last-visit attention, series and rank."""

    def report(f: Column) -> Column:
        series = F.transform("v", lambda e: e["attention"][f["i"]])
        return F.struct(f["feature"].alias("feature"), f["attention"].alias("last_attention"), series.alias("series"))

    reports = F.transform(_lab_features(scorer), report)
    rows = patient_histories(scored, "attention").select("PatientID", F.posexplode(reports).alias("pos", "f"))
    return rows.select("PatientID", "f.*", (F.col("pos") + 1).cast("int").alias("rank"))


def risk_curve(scored: DataFrame, scorer: NamedInputs) -> DataFrame:
    """Per patient and lab feature: dates, risks, values in original units, attention and missing flags."""

    def report(f: Column) -> Column:
        return F.struct(
            f["feature"].alias("feature"),
            F.transform("v", lambda e: e["z"][f["i"]] * f["std"] + f["mean"]).alias("values"),
            F.transform("v", lambda e: e["attention"][f["i"]]).alias("attention"),
            F.transform("v", lambda e: e["missing"][f["i"]]).alias("missing"),
            f["attention"].alias("importance"),
        )

    hist = patient_histories(scored, "RecordTime", "risk", "z", "missing", "attention")
    rows = hist.select(
        "PatientID", F.col("v.RecordTime").alias("times"), F.col("v.risk").alias("risk"),
        F.posexplode(F.transform(_lab_features(scorer), report)).alias("pos", "f"),
    )
    return rows.select(
        "PatientID", "f.feature", "times", "risk", "f.values", "f.attention", "f.missing", "f.importance",
        (F.col("pos") + 1).cast("int").alias("rank"), F.lit("").alias("unit"),
    )


def observed_risk_curve(scored: DataFrame, scorer: NamedInputs) -> DataFrame:
    """Risk curves with each visit's own ``values`` (the training mean where missing) instead of restored z-scores."""

    def report(f: Column) -> Column:
        return F.struct(
            f["feature"].alias("feature"),
            F.transform("v", lambda e: F.coalesce(e["values"][f["i"]], f["mean"])).alias("values"),
            F.transform("v", lambda e: e["attention"][f["i"]]).alias("attention"),
            F.transform("v", lambda e: e["missing"][f["i"]]).alias("missing"),
            f["attention"].alias("importance"),
        )

    hist = patient_histories(scored, "RecordTime", "risk", "values", "missing", "attention")
    rows = hist.select(
        "PatientID", F.col("v.RecordTime").alias("times"), F.col("v.risk").alias("risk"),
        F.posexplode(F.transform(_lab_features(scorer), report)).alias("pos", "f"),
    )
    return rows.select(
        "PatientID", "f.feature", "times", "risk", "f.values", "f.attention", "f.missing", "f.importance",
        (F.col("pos") + 1).cast("int").alias("rank"),
    )


def static_dynamic_split(scored: DataFrame, demo_dim: int = 2) -> DataFrame:
    """Static inputs from the patient's first visit, dynamic inputs from each visit."""
    first_static = F.first(F.when(F.col("visit_index") == 1, F.slice("z", 1, demo_dim)), ignorenulls=True)
    rest = F.greatest(F.size("z") - demo_dim, F.lit(0))
    return scored.select(
        "PatientID",
        "RecordTime",
        first_static.over(Window.partitionBy("PatientID")).alias("static"),
        F.slice("z", demo_dim + 1, rest).alias("dynamic"),
    )


# Cohort histograms of one feature -------------------------------------------


def _feature_index(scorer: NamedInputs, feature: str) -> int:
    if feature not in scorer.names:
        raise ValueError(f"scorer {scorer.model_id} has no feature {feature!r}")
    return scorer.names.index(feature)


def bin_values(scored: DataFrame, scorer: NamedInputs, feature: str = "Age") -> tuple[DataFrame, float | None, float | None]:
    """Risk band, value bin and attention bin of each visit where ``feature`` is observed.

    Returns the binned rows and the value range (least, greatest); the range is
    one small aggregate, read once so that the bin edges are constants.
    """
    i = _feature_index(scorer, feature)
    f = scorer.features[i]
    std = f.std if f.std is not None else None
    counted = scored.where(~F.col("missing")[i]).select(
        "PatientID", "RecordTime", "risk",
        (F.col("z")[i] * F.lit(std).cast("double") + F.lit(float(f.mean))).alias("value"),
        F.col("attention")[i].alias("_att"),
    )
    bounds = counted.agg(F.min("value").alias("lo"), F.max("value").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    risk = F.col("risk")
    band = (
        F.when(risk <= 0.2, 1).when(risk <= 0.4, 2).when(risk <= 0.6, 3).when(risk <= 0.8, 4)
        .when(risk.isNotNull(), 5)
    )
    if lo is None or hi is None or hi == lo:
        vbin = F.lit(1)
    else:
        vbin = F.least(F.floor((F.col("value") - F.lit(lo)) / F.lit(hi - lo) * N_VALUE_BINS) + 1, F.lit(N_VALUE_BINS))
    abin = F.least(F.floor(F.col("_att") * 100) + 1, F.lit(N_ATTENTION_BINS))
    out = counted.select(
        "PatientID", "RecordTime", "value", band.cast("int").alias("band"), vbin.cast("int").alias("value_bin"),
        abin.cast("int").alias("attention_bin"), "_att",
    ).withColumn("value_upper", value_upper(F.col("value_bin"), lo, hi))
    return out, lo, hi


def value_upper(bin_col: Column, lo: float | None, hi: float | None) -> Column:
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    return F.lit(lo) + bin_col.cast("double") * F.lit(hi - lo) / F.lit(float(N_VALUE_BINS))


def _grid(spark, *axes: tuple[str, int]) -> DataFrame:
    """All cells of a small dense grid, generated from one row without a join."""
    grid = spark.range(1).select()
    for name, n in axes:
        grid = grid.withColumn(name, F.explode(F.sequence(F.lit(1), F.lit(n))))
    return grid


def risk_value_histogram(binned: DataFrame, lo, hi) -> DataFrame:
    counts = binned.groupBy("band", "value_bin").agg(F.count(F.lit(1)).alias("visits"))
    grid = _grid(binned.sparkSession, ("band", N_BANDS), ("value_bin", N_VALUE_BINS))
    return grid.join(counts, ["band", "value_bin"], "left").select(
        "band", "value_bin", value_upper(F.col("value_bin"), lo, hi).alias("value_upper"),
        F.coalesce("visits", F.lit(0)).cast("long").alias("visits"),
    )


def attention_by_value(binned: DataFrame, lo, hi) -> DataFrame:
    means = binned.groupBy("value_bin").agg(F.avg(F.col("_att") * 100).alias("mean_attention"))
    grid = _grid(binned.sparkSession, ("value_bin", N_VALUE_BINS))
    return grid.join(means, "value_bin", "left").select(
        "value_bin", value_upper(F.col("value_bin"), lo, hi).alias("value_upper"), "mean_attention"
    )


def risk_value_attention_histogram(binned: DataFrame) -> DataFrame:
    return binned.groupBy("band", "value_bin", "attention_bin").agg(F.count(F.lit(1)).alias("visits"))


# Sequences --------------------------------------------------------------------


def to_sequences(scored: DataFrame) -> DataFrame:
    """Each patient's visits as one time-ordered sequence padded to the longest stay.

    The pad length is the cohort's largest visit count, read once as a scalar.
    """
    longest = scored.agg(F.max("visit_index")).first()[0] or 0
    width = scored.select(F.size("z")).limit(1).collect()
    n_feat = width[0][0] if width else 0
    steps = scored.groupBy("PatientID").agg(
        F.array_sort(F.collect_list(F.struct("visit_index", "RecordTime", "z", "Outcome"))).alias("_v")
    )
    lens = F.size("_v")
    pad = F.lit(longest) - lens
    zeros = F.array_repeat(F.lit(0.0), n_feat) if n_feat else F.array().cast("array<double>")
    return steps.select(
        "PatientID",
        F.concat(F.transform("_v", lambda e: e["RecordTime"]), F.array_repeat(F.lit(None).cast("date"), pad)).alias("times"),
        F.concat(F.transform("_v", lambda e: e["z"]), F.array_repeat(zeros, pad)).alias("x"),
        F.concat(F.transform("_v", lambda e: e["Outcome"]), F.array_repeat(F.lit(None).cast("double"), pad)).alias("y"),
        lens.cast("int").alias("lens"),
        F.transform(F.sequence(F.lit(1), F.greatest(F.lit(longest), F.lit(1))), lambda s: s <= lens).alias("mask")
        if longest
        else F.array().cast("array<boolean>").alias("mask"),
    )


def unpad_sequences(sequences: DataFrame) -> DataFrame:
    """Cut padded sequences back to their true length: one row per real step."""
    steps = sequences.select(
        "PatientID", F.posexplode(F.slice(F.arrays_zip("x", "y"), 1, F.col("lens"))).alias("_pos", "_s")
    )
    return steps.select(
        "PatientID", (F.col("_pos") + 1).cast("int").alias("visit_index"), F.col("_s.x").alias("z"),
        F.col("_s.y").alias("Outcome"),
    )
