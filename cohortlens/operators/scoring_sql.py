"""Reference SQL (DuckDB dialect) for the scorer and the jobs that read its output.

Each constant is a standalone query over the raw tables and the scorer tables
(``risk_models``, ``model_features``), scoring with the default scorer: the
'multitask' scorer with the smallest id.
"""

from .visit_sql import _PREPARED

_SCORED = _PREPARED + r""",
numbered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY PatientID ORDER BY RecordTime ASC NULLS FIRST) AS INTEGER) AS visit_index
  FROM visits),
scorer AS (SELECT * FROM risk_models WHERE task = 'multitask' ORDER BY model_id LIMIT 1),
feats AS (SELECT DISTINCT f.* FROM model_features f JOIN scorer s USING (model_id)),
cells AS (
  SELECT n.PatientID, n.RecordTime, n.visit_index, f.position, f.feature, f.mean, f.std,
         coalesce(f.risk_weight, 0) AS rw, coalesce(f.los_weight, 0) AS lw,
         CASE WHEN f.feature = 'Sex' THEN n.Sex WHEN f.feature = 'Age' THEN n.Age
              ELSE coalesce(n.labs[f.feature], n.events[f.feature]) END AS x
  FROM numbered n CROSS JOIN feats f),
zs AS (
  SELECT *, CASE WHEN x IS NULL OR std IS NULL OR std = 0 THEN 0.0 ELSE (x - mean) / std END AS z FROM cells),
contrib AS (
  SELECT zs.*, CASE WHEN s.task IN ('outcome', 'multitask') THEN rw * z ELSE lw * z END AS c FROM zs CROSS JOIN scorer s),
scored AS (
  SELECT c.PatientID, c.RecordTime, c.visit_index,
         CAST(n.Outcome AS DOUBLE) AS Outcome, n.LOS,
         list(c.z ORDER BY c.position) AS z,
         list(c.x IS NULL ORDER BY c.position) AS missing,
         CASE WHEN s.task IN ('outcome', 'multitask') THEN 1 / (1 + exp(-(s.risk_bias + sum(c.rw * c.z)))) END AS risk,
         CASE WHEN s.task IN ('los', 'multitask') THEN s.los_bias + sum(c.lw * c.z) END AS los_pred,
         list(c.c ORDER BY c.position) AS embedding,
         list(abs(c.c) ORDER BY c.position) AS _a
  FROM contrib c
  JOIN numbered n ON n.PatientID = c.PatientID AND n.visit_index = c.visit_index
  CROSS JOIN scorer s
  GROUP BY c.PatientID, c.RecordTime, c.visit_index, n.Outcome, n.LOS, s.task, s.risk_bias, s.los_bias),
scored_visits AS (
  SELECT PatientID, RecordTime, visit_index, Outcome, LOS, z, missing, risk, los_pred, embedding,
         list_transform(_a, lambda a: exp(a - list_max(_a)) / list_sum(list_transform(_a, lambda b: exp(b - list_max(_a))))) AS attention
  FROM scored)
"""

SCORE_VISITS_SQL = "WITH " + _SCORED + "SELECT * FROM scored_visits"

ADAPTIVE_FEATURE_IMPORTANCE_SQL = (
    "WITH " + _SCORED
    + """SELECT PatientID, visit_index, f.feature, attention[f.position] AS attention
    FROM scored_visits CROSS JOIN feats f"""
)

DENORMALIZE_SQL = (
    "WITH " + _SCORED
    + """SELECT PatientID, RecordTime, f.feature, z[f.position] * f.std + f.mean AS value
    FROM scored_visits CROSS JOIN feats f"""
)

TOP_FEATURES_SQL = (
    "WITH " + _SCORED
    + """, last_visits AS (
      SELECT * FROM scored_visits
      QUALIFY visit_index = max(visit_index) OVER (PARTITION BY PatientID)),
    ranked AS (
      SELECT PatientID, f.feature, attention[f.position] AS attention,
             CAST(row_number() OVER (PARTITION BY PatientID ORDER BY attention[f.position] DESC, f.position) AS INTEGER) AS rank
      FROM last_visits CROSS JOIN feats f)
    SELECT PatientID, rank, feature, attention FROM ranked WHERE rank <= 3"""
)

FEATURE_IMPORTANCE_SQL = (
    "WITH " + _SCORED
    + """, per_feature AS (
      SELECT PatientID, f.feature, f.position,
             arg_max(attention[f.position], visit_index) AS last_attention,
             list(attention[f.position] ORDER BY visit_index) AS series
      FROM scored_visits CROSS JOIN feats f WHERE f.position > 2
      GROUP BY PatientID, f.feature, f.position)
    SELECT PatientID, feature, last_attention, series,
           CAST(row_number() OVER (PARTITION BY PatientID ORDER BY last_attention DESC, position) AS INTEGER) AS rank
    FROM per_feature"""
)

TASK_LOSS_SQL = (
    "WITH " + _SCORED
    + """, l AS (
      SELECT Outcome, LOS, risk, los_pred,
             -(Outcome * ln(least(greatest(risk, 1e-7), 1 - 1e-7)) + (1 - Outcome) * ln(1 - least(greatest(risk, 1e-7), 1 - 1e-7))) AS ce,
             (los_pred - LOS) * (los_pred - LOS) AS se
      FROM scored_visits)
    SELECT 'outcome' AS task, count(ce) AS visits, avg(ce) AS loss FROM l
    UNION ALL SELECT 'los', count(se), avg(se) FROM l
    UNION ALL SELECT 'multitask', count(ce + se), avg(ce + se) FROM l"""
)

EVALUATE_LOS_SQL = (
    "WITH " + _SCORED
    + """, r AS (SELECT LOS AS y, los_pred AS p FROM scored_visits WHERE LOS IS NOT NULL AND los_pred IS NOT NULL),
    m AS (SELECT avg((p - y) * (p - y)) AS mse, avg(abs(p - y)) AS mae,
                 CASE WHEN sum(CASE WHEN y < -1 OR p < -1 THEN 1 ELSE 0 END) = 0
                      THEN sqrt(avg(power(ln(1 + p) - ln(1 + y), 2))) END AS rmsle FROM r)
    SELECT 'mse' AS metric, mse AS value FROM m UNION ALL SELECT 'rmse', sqrt(mse) FROM m
    UNION ALL SELECT 'mae', mae FROM m UNION ALL SELECT 'rmsle', rmsle FROM m"""
)

EVALUATE_OUTCOME_SQL = (
    "WITH " + _SCORED
    + """, r AS (SELECT Outcome AS y, risk AS s FROM scored_visits WHERE Outcome IS NOT NULL AND risk IS NOT NULL),
    per_score AS (SELECT s, sum(y) AS pos, sum(1 - y) AS neg,
                         sum(-(y * ln(least(greatest(s, 1e-15), 1 - 1e-15)) + (1 - y) * ln(1 - least(greatest(s, 1e-15), 1 - 1e-15)))) AS ll,
                         sum((s - y) * (s - y)) AS se
                  FROM r GROUP BY s),
    tot AS (SELECT sum(pos) AS P, sum(neg) AS N FROM per_score),
    cum AS (SELECT s, pos, neg, ll, se,
                   sum(pos) OVER (ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
                   sum(neg) OVER (ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp
            FROM per_score),
    pts AS (SELECT cum.*, P, N, tp - pos AS tp0, fp - neg AS fp0, tp / (tp + fp) AS prec,
                   2 * tp / (2 * tp + fp + (P - tp)) AS f1
            FROM cum CROSS JOIN tot),
    best AS (SELECT s AS t, tp, fp, N - fp AS tn, P - tp AS fn FROM pts ORDER BY f1 DESC, s DESC LIMIT 1),
    m AS (SELECT CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * (tp0 + 0.5 * pos)) / (max(P) * max(N)) END AS auroc,
                 CASE WHEN max(P) > 0 AND max(N) > 0 THEN
                      sum(pos / P * (prec + CASE WHEN tp0 + fp0 > 0 THEN tp0 / (tp0 + fp0) ELSE prec END) / 2) END AS auprc,
                 sum(ll) / (max(P) + max(N)) AS logloss, sum(se) / (max(P) + max(N)) AS mse
          FROM pts)
    SELECT 'auroc' AS metric, auroc AS value FROM m UNION ALL SELECT 'auprc', auprc FROM m
    UNION ALL SELECT 'gini', 2 * auroc - 1 FROM m UNION ALL SELECT 'logloss', logloss FROM m
    UNION ALL SELECT 'mse', mse FROM m UNION ALL SELECT 'rmse', sqrt(mse) FROM m
    UNION ALL SELECT 'threshold', t FROM best UNION ALL SELECT 'tp', tp FROM best
    UNION ALL SELECT 'fp', fp FROM best UNION ALL SELECT 'tn', tn FROM best UNION ALL SELECT 'fn', fn FROM best
    UNION ALL SELECT 'mean_per_class_error', (fn / (tp + fn) + fp / (fp + tn)) / 2 FROM best"""
)

LOS_INFO_SQL = (
    "WITH " + _PREPARED
    + """SELECT count(LOS) AS count, avg(LOS) AS mean, stddev_samp(LOS) AS std, median(LOS) AS median,
              min(LOS) AS min, max(LOS) AS max FROM visits WHERE LOS IS NOT NULL"""
)

STATIC_DYNAMIC_SPLIT_SQL = (
    "WITH " + _SCORED
    + """SELECT PatientID, RecordTime,
         first(CASE WHEN visit_index = 1 THEN z[1:2] END) OVER (PARTITION BY PatientID ORDER BY visit_index) AS static,
         z[3:] AS dynamic
    FROM scored_visits"""
)

# Bins of the default feature, Age (position 2 of the default scorer).
_BINNED = _SCORED + r""",
age AS (SELECT f.mean, f.std FROM feats f WHERE f.feature = 'Age'),
counted AS (
  SELECT s.PatientID, s.RecordTime, s.risk, s.z[2] * a.std + a.mean AS value, s.attention[2] AS att
  FROM scored_visits s CROSS JOIN age a WHERE NOT s.missing[2]),
range_ AS (SELECT min(value) AS lo, max(value) AS hi FROM counted),
binned AS (
  SELECT c.PatientID, c.RecordTime, c.value,
         CASE WHEN risk <= 0.2 THEN 1 WHEN risk <= 0.4 THEN 2 WHEN risk <= 0.6 THEN 3 WHEN risk <= 0.8 THEN 4
              WHEN risk IS NOT NULL THEN 5 END AS band,
         CASE WHEN r.hi = r.lo THEN 1 ELSE CAST(least(floor((c.value - r.lo) / (r.hi - r.lo) * 51) + 1, 51) AS INTEGER) END AS value_bin,
         CAST(least(floor(c.att * 100) + 1, 100) AS INTEGER) AS attention_bin, c.att, r.lo, r.hi
  FROM counted c CROSS JOIN range_ r)
"""

BIN_VALUES_SQL = (
    "WITH " + _BINNED
    + "SELECT PatientID, RecordTime, value, band, value_bin, lo + value_bin * (hi - lo) / 51.0 AS value_upper, attention_bin FROM binned"
)

RISK_VALUE_HISTOGRAM_SQL = (
    "WITH " + _BINNED
    + """SELECT b.band, v.value_bin, r.lo + v.value_bin * (r.hi - r.lo) / 51.0 AS value_upper,
           (SELECT count(*) FROM binned x WHERE x.band = b.band AND x.value_bin = v.value_bin) AS visits
    FROM range(1, 6) b(band) CROSS JOIN range(1, 52) v(value_bin) CROSS JOIN range_ r"""
)

ATTENTION_BY_VALUE_SQL = (
    "WITH " + _BINNED
    + """SELECT v.value_bin, r.lo + v.value_bin * (r.hi - r.lo) / 51.0 AS value_upper,
           (SELECT avg(100 * x.att) FROM binned x WHERE x.value_bin = v.value_bin) AS mean_attention
    FROM range(1, 52) v(value_bin) CROSS JOIN range_ r"""
)

RISK_VALUE_ATTENTION_HISTOGRAM_SQL = (
    "WITH " + _BINNED + "SELECT band, value_bin, attention_bin, count(*) AS visits FROM binned GROUP BY ALL"
)

RISK_CURVE_SQL = (
    "WITH " + _SCORED
    + """, per_feature AS (
      SELECT s.PatientID, f.feature, f.position,
             list(s.RecordTime ORDER BY s.visit_index) AS times,
             list(s.risk ORDER BY s.visit_index) AS risk,
             list(s.z[f.position] * f.std + f.mean ORDER BY s.visit_index) AS "values",
             list(s.attention[f.position] ORDER BY s.visit_index) AS attention,
             list(s.missing[f.position] ORDER BY s.visit_index) AS missing,
             arg_max(s.attention[f.position], s.visit_index) AS importance
      FROM scored_visits s CROSS JOIN feats f WHERE f.position > 2
      GROUP BY s.PatientID, f.feature, f.position)
    SELECT PatientID, feature, times, risk, "values", attention, missing, importance,
           CAST(row_number() OVER (PARTITION BY PatientID ORDER BY importance DESC, position) AS INTEGER) AS rank,
           '' AS unit
    FROM per_feature"""
)

COUNTERFACTUAL_ADVICE_SQL = (
    "WITH " + _SCORED
    + r""", last_visits AS (
      SELECT * FROM scored_visits QUALIFY visit_index = max(visit_index) OVER (PARTITION BY PatientID)),
    ranked AS (
      SELECT l.PatientID, l.risk, f.feature, f.position, f.mean, f.std, coalesce(f.risk_weight, 0) AS w,
             l.z[f.position] AS z0,
             ln(l.risk / (1 - l.risk)) AS logit,
             row_number() OVER (PARTITION BY l.PatientID ORDER BY l.attention[f.position] DESC, f.position) AS rank
      FROM last_visits l CROSS JOIN feats f),
    top AS (
      SELECT *, greatest(-3.0, least(greatest(z0, -3.0), 3.0) - 1) AS lo, least(3.0, least(greatest(z0, -3.0), 3.0) + 1) AS hi
      FROM ranked WHERE rank <= 3),
    cand AS (
      SELECT t.*, t.lo + j * (t.hi - t.lo) / 40.0 AS zc FROM top t CROSS JOIN range(0, 41) g(j)),
    scored_c AS (
      SELECT *, 1 / (1 + exp(-(s.risk_bias + (SELECT sum(coalesce(f2.risk_weight, 0) * CASE WHEN f2.position = c.position THEN c.zc ELSE lv.z[f2.position] END)
                                                       FROM feats f2)))) AS r
      FROM cand c JOIN last_visits lv USING (PatientID) CROSS JOIN scorer s),
    best AS (
      SELECT PatientID, rank, feature, mean, std, z0, risk, arg_min(zc, (r, abs(zc - z0), zc)) AS zb, min(r) AS rb
      FROM scored_c GROUP BY ALL)
    SELECT PatientID, CAST(rank AS INTEGER) AS rank, feature, z0 * std + mean AS old_value, zb * std + mean AS new_value,
           risk AS old_risk, rb AS new_risk
    FROM best"""
)

VARIABLE_IMPORTANCE_SQL = (
    "WITH " + _SCORED
    + r""", rows_ AS (SELECT * FROM scored_visits WHERE Outcome IS NOT NULL AND risk IS NOT NULL AND LOS IS NOT NULL AND los_pred IS NOT NULL),
    per AS (
      SELECT f.feature, f.position,
             avg(
               -(r.Outcome * ln(least(greatest(1 / (1 + exp(-(s.risk_bias + list_sum(list_transform(list_zip(r.z, (SELECT list(coalesce(risk_weight, 0) ORDER BY position) FROM feats)), lambda p, i: CASE WHEN i = f.position THEN 0 ELSE p[1] * p[2] END)))) ), 1e-7), 1 - 1e-7))
                 + (1 - r.Outcome) * ln(1 - least(greatest(1 / (1 + exp(-(s.risk_bias + list_sum(list_transform(list_zip(r.z, (SELECT list(coalesce(risk_weight, 0) ORDER BY position) FROM feats)), lambda p, i: CASE WHEN i = f.position THEN 0 ELSE p[1] * p[2] END)))) ), 1e-7), 1 - 1e-7)))
               + power(s.los_bias + list_sum(list_transform(list_zip(r.z, (SELECT list(coalesce(los_weight, 0) ORDER BY position) FROM feats)), lambda p, i: CASE WHEN i = f.position THEN 0 ELSE p[1] * p[2] END)) - r.LOS, 2)
             ) AS loss
      FROM rows_ r CROSS JOIN feats f CROSS JOIN scorer s GROUP BY f.feature, f.position),
    base AS (
      SELECT avg(-(Outcome * ln(least(greatest(risk, 1e-7), 1 - 1e-7)) + (1 - Outcome) * ln(1 - least(greatest(risk, 1e-7), 1 - 1e-7)))
                 + (los_pred - LOS) * (los_pred - LOS)) AS loss FROM rows_)
    SELECT feature, position, per.loss - base.loss AS importance,
           CAST(row_number() OVER (ORDER BY per.loss - base.loss DESC, position) AS INTEGER) AS rank
    FROM per CROSS JOIN base"""
)


UNPAD_SEQUENCES_SQL = "WITH " + _SCORED + "SELECT PatientID, visit_index, z, Outcome FROM scored_visits"

NEAREST_PATIENTS_SQL = (
    "WITH " + _SCORED
    + """, last_e AS (SELECT PatientID, arg_max(embedding, visit_index) AS e FROM scored_visits GROUP BY PatientID),
    pairs AS (
      SELECT a.PatientID, b.PatientID AS neighbour,
             sqrt(list_sum(list_transform(list_zip(a.e, b.e), lambda p: (p[1] - p[2]) * (p[1] - p[2])))) AS distance
      FROM last_e a JOIN last_e b ON a.PatientID <> b.PatientID)
    SELECT PatientID, CAST(rank AS INTEGER) AS rank, neighbour, distance
    FROM (SELECT *, row_number() OVER (PARTITION BY PatientID ORDER BY distance, neighbour) AS rank FROM pairs)
    WHERE rank <= 6"""
)

TO_SEQUENCES_SQL = (
    "WITH " + _SCORED
    + """, per AS (
      SELECT PatientID, list(RecordTime ORDER BY visit_index) AS times, list(z ORDER BY visit_index) AS x,
             list(Outcome ORDER BY visit_index) AS y, CAST(count(*) AS INTEGER) AS lens
      FROM scored_visits GROUP BY PatientID),
    longest AS (SELECT max(lens) AS t FROM per),
    width AS (SELECT (SELECT count(*) FROM feats) AS f)
    SELECT PatientID, list_resize(times, t) AS times,
           list_resize(x, t, list_resize([]::DOUBLE[], f, 0.0)) AS x,
           list_resize(y, t) AS y, lens,
           list_transform(range(1, t + 1), lambda i: i <= lens) AS mask
    FROM per CROSS JOIN longest CROSS JOIN width"""
)
