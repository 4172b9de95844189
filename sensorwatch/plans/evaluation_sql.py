"""Reference SQL (DuckDB dialect) for the evaluation jobs on the stand-in score.

Plain windows over the whole curve and over each turbine's series: the direct
single-machine statement of each metric.
"""

from sensorwatch.plans.features_sql import LABELED_CTE


# Labeled rows with the stand-in score.
STAND_IN_SCORED_CTE = LABELED_CTE + """,
scored AS (
  SELECT reading_id, turbine_id, site_code, "timestamp", anomaly AS label,
         CAST(floor((theoretical_power_curve_kwh - power_rolling_mean_1h) / 10.0) AS DOUBLE) AS score
  FROM labeled)"""


def _scored(group: str, scored_cte: str = STAND_IN_SCORED_CTE) -> str:
    """CTEs from a ``scored`` relation (reading_id, turbine_id, site_code, timestamp, label, score) to the metrics."""
    g = f"{group}, " if group else ""
    part = f"PARTITION BY {group} " if group else ""
    join = f"USING ({group})" if group else "ON true"
    return f"""{scored_cte},
pts AS (
  SELECT {g}score AS threshold, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
  FROM scored GROUP BY {g}score),
tot AS (SELECT {g}sum(pos) AS P, sum(neg) AS N FROM pts {"GROUP BY " + group if group else ""}),
curve AS (
  SELECT pts.*, P, N,
    sum(pos) OVER ({part}ORDER BY threshold DESC ROWS UNBOUNDED PRECEDING) AS tp,
    sum(neg) OVER ({part}ORDER BY threshold DESC ROWS UNBOUNDED PRECEDING) AS fp
  FROM pts JOIN tot {join}),
rates AS (
  SELECT *, tp / (tp + fp) AS precision, CASE WHEN P > 0 THEN tp / P END AS recall FROM curve),
f1s AS (
  SELECT *, coalesce(2 * precision * recall / (precision + recall + 1e-8), 0.0) AS f1 FROM rates),
ranked AS (
  SELECT {g}arg_max(threshold, (f1, -threshold)) AS best_threshold, max(f1) AS best_f1,
    CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(pos * precision) / max(P) END AS pr_auc,
    CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(pos * (N - fp + neg / 2.0)) / (max(P) * max(N)) END AS roc_auc
  FROM f1s {"GROUP BY " + group if group else ""}),
flagged AS (
  SELECT scored.*, CASE WHEN score > best_threshold THEN 1 ELSE 0 END AS flag,
         CASE WHEN score >= best_threshold THEN 1 ELSE 0 END AS flag_at
  FROM scored JOIN ranked {join}),
indexed AS (
  SELECT *, row_number() OVER (PARTITION BY turbine_id ORDER BY "timestamp", reading_id) - 1 AS i,
    sum(CASE WHEN label = 1 THEN 0 ELSE 1 END) OVER (PARTITION BY turbine_id ORDER BY "timestamp", reading_id
                                                   ROWS UNBOUNDED PRECEDING) AS z,
    count(*) OVER (PARTITION BY turbine_id) AS n
  FROM flagged),
runs AS (
  SELECT {g}turbine_id, z, min(i) AS start_idx, max(i) + 1 AS end_idx, count(*) AS length,
    arg_min(reading_id, i) AS start_reading_id, arg_min("timestamp", i) AS start_ts, arg_max("timestamp", i) AS end_ts,
    max(flag) = 1 AS detected, min(CASE WHEN flag = 1 THEN i END) - min(i) AS latency,
    max(flag_at) = 1 AS detected_at, min(CASE WHEN flag_at = 1 THEN i END) - min(i) AS latency_at,
    max(i) < max(n) - 1 AS closed
  FROM indexed WHERE label = 1 GROUP BY {g}turbine_id, z),
adjusted AS (
  SELECT indexed.*,
    CASE WHEN runs.closed AND runs.detected THEN 1 ELSE flag END AS adjusted_flag,
    CASE WHEN runs.detected THEN 1 ELSE flag END AS adjusted_flag_ct,
    CASE WHEN runs.closed AND runs.detected_at THEN 1 ELSE flag_at END AS adjusted_flag_at
  FROM indexed LEFT JOIN runs ON indexed.turbine_id = runs.turbine_id AND indexed.z = runs.z AND indexed.label = 1),
pa AS (
  SELECT {g}count(*) FILTER (WHERE label = 1 AND adjusted_flag = 1) AS tp,
    count(*) FILTER (WHERE label <> 1 AND adjusted_flag = 1) AS fp,
    count(*) FILTER (WHERE label = 1 AND adjusted_flag = 0) AS fn,
    count(*) FILTER (WHERE label = 1 AND adjusted_flag_ct = 1) AS tp_ct,
    count(*) FILTER (WHERE label <> 1 AND adjusted_flag_ct = 1) AS fp_ct,
    count(*) FILTER (WHERE label = 1 AND adjusted_flag_ct = 0) AS fn_ct,
    count(*) FILTER (WHERE label = 1 AND adjusted_flag_at = 1) AS tp_at,
    count(*) FILTER (WHERE label <> 1 AND adjusted_flag_at = 1) AS fp_at,
    count(*) FILTER (WHERE label = 1 AND adjusted_flag_at = 0) AS fn_at
  FROM adjusted {"GROUP BY " + group if group else ""}),
lat AS (
  SELECT {g}count(*) FILTER (WHERE closed) AS n_segments,
    count(*) FILTER (WHERE closed AND detected) AS n_detected,
    coalesce(avg(latency) FILTER (WHERE closed AND detected), 'inf'::DOUBLE) AS avg_detection_latency_steps,
    count(*) AS n_segments_ct,
    coalesce(avg(latency) FILTER (WHERE detected), 'inf'::DOUBLE) AS latency_ct,
    coalesce(avg(latency_at) FILTER (WHERE closed AND detected_at), 'inf'::DOUBLE) AS latency_at
  FROM runs {"GROUP BY " + group if group else ""})"""


def _f1(tp: str, fp: str, fn: str) -> str:
    return f"CASE WHEN 2 * {tp} + {fp} + {fn} > 0 THEN 2.0 * {tp} / (2 * {tp} + {fp} + {fn}) ELSE 0.0 END"


PR_CURVE_SQL = f"WITH {_scored('')}\nSELECT threshold, tp, fp, precision, recall FROM rates"
AVERAGE_PRECISION_SQL = f"""WITH {_scored('')}
SELECT CASE WHEN max(P) > 0 THEN sum(pos * precision) / max(P) END AS pr_auc FROM rates"""
ROC_AUC_SQL = f"WITH {_scored('')}\nSELECT roc_auc FROM ranked"
BEST_F1_THRESHOLD_SQL = f"WITH {_scored('')}\nSELECT best_f1, best_threshold FROM ranked"
THRESHOLD_FLAGS_SQL = f"WITH {_scored('')}\nSELECT reading_id, score, flag FROM flagged"
ANOMALY_SEGMENTS_SQL = f"""WITH {_scored('')}
SELECT turbine_id, start_idx, end_idx, length, start_reading_id, start_ts FROM runs WHERE closed"""
POINT_ADJUST_SQL = f"WITH {_scored('')}\nSELECT reading_id, flag, adjusted_flag FROM adjusted"
POINT_ADJUSTED_F1_SQL = f"""WITH {_scored('')}
SELECT tp, fp, fn, {_f1('tp', 'fp', 'fn')} AS point_adjusted_f1 FROM pa"""
DETECTION_LATENCY_SQL = f"WITH {_scored('')}\nSELECT n_segments, n_detected, avg_detection_latency_steps FROM lat"
SEGMENT_DETECTION_SQL = f"""WITH {_scored('')}
SELECT turbine_id, start_idx, length, start_ts, end_ts, detected, CASE WHEN detected THEN latency END AS latency
FROM runs WHERE closed"""
EVALUATION_REPORT_SQL = f"""WITH {_scored('')}
SELECT pr_auc, roc_auc, best_f1, best_threshold, {_f1('tp', 'fp', 'fn')} AS point_adjusted_f1,
  avg_detection_latency_steps FROM ranked, pa, lat"""
EVALUATION_REPORT_BY_TURBINE_SQL = f"""WITH {_scored('turbine_id')}
SELECT turbine_id, pr_auc, roc_auc, best_f1, best_threshold, {_f1('tp', 'fp', 'fn')} AS point_adjusted_f1,
  coalesce(avg_detection_latency_steps, 'inf'::DOUBLE) AS avg_detection_latency_steps
FROM ranked JOIN pa USING (turbine_id) LEFT JOIN lat USING (turbine_id)"""
EVALUATION_REPORT_BY_SITE_SQL = f"""WITH {_scored('site_code')}
SELECT site_code, pr_auc, roc_auc, best_f1, best_threshold, {_f1('tp', 'fp', 'fn')} AS point_adjusted_f1,
  coalesce(avg_detection_latency_steps, 'inf'::DOUBLE) AS avg_detection_latency_steps
FROM ranked JOIN pa USING (site_code) LEFT JOIN lat USING (site_code)"""
EVALUATION_MODES_SQL = f"""WITH {_scored('')}
SELECT 'default' AS mode, n_segments, {_f1('tp', 'fp', 'fn')} AS point_adjusted_f1,
  avg_detection_latency_steps FROM pa, lat
UNION ALL
SELECT 'close_trailing', n_segments_ct, {_f1('tp_ct', 'fp_ct', 'fn_ct')}, latency_ct FROM pa, lat
UNION ALL
SELECT 'inclusive', n_segments, {_f1('tp_at', 'fp_at', 'fn_at')}, latency_at FROM pa, lat"""


def scored_report_sql(scored_cte: str, recursive: bool = False) -> str:
    """The pooled six-metric report over a ``scored`` relation defined by ``scored_cte``."""
    return f"""WITH {"RECURSIVE " if recursive else ""}{_scored('', scored_cte)}
SELECT pr_auc, roc_auc, best_f1, best_threshold, {_f1('tp', 'fp', 'fn')} AS point_adjusted_f1,
  avg_detection_latency_steps FROM ranked, pa, lat"""
