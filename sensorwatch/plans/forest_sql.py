"""Reference SQL (DuckDB dialect) for scoring with the saved production forest.

Every labeled row walks every tree with a recursive CTE, one step per level: the
direct relational statement of isolation-forest scoring.
"""

from sensorwatch.plans.evaluation_sql import scored_report_sql
from sensorwatch.plans.features_sql import LABELED_CTE

_C = "(CASE WHEN {m} > 2 THEN 2 * (ln({m} - 1) + 0.5772156649) - 2.0 * ({m} - 1) / {m} WHEN {m} = 2 THEN 1.0 ELSE 0.0 END)"

FOREST_SCORES_CTE = LABELED_CTE + f""",
model AS (
  SELECT model_id, sample_size, threshold FROM detector_models
  WHERE kind = 'isolation_forest' AND stage = 'production'),
scaler AS (
  SELECT DISTINCT s.feature_index, s.feature_name, s.mean, s.scale FROM feature_scalers s JOIN model USING (model_id)),
nodes AS (
  SELECT DISTINCT n.tree_id, n.node_id, n.depth, n.feature_index, n.split, n.n_rows
  FROM forest_nodes n JOIN model USING (model_id)),
long_x AS (
  UNPIVOT (SELECT reading_id, CAST(wind_speed_m_s AS DOUBLE) AS wind_speed_m_s,
                  CAST(lv_activepower_kw AS DOUBLE) AS lv_activepower_kw,
                  CAST(theoretical_power_curve_kwh AS DOUBLE) AS theoretical_power_curve_kwh,
                  CAST(power_deviation AS DOUBLE) AS power_deviation, CAST(capacity_factor AS DOUBLE) AS capacity_factor,
                  CAST(power_rolling_mean_1h AS DOUBLE) AS power_rolling_mean_1h,
                  CAST(power_rolling_std_1h AS DOUBLE) AS power_rolling_std_1h,
                  CAST(power_delta AS DOUBLE) AS power_delta, CAST(hour AS DOUBLE) AS hour,
                  CAST(month AS DOUBLE) AS month FROM labeled)
  ON wind_speed_m_s, lv_activepower_kw, theoretical_power_curve_kwh, power_deviation, capacity_factor,
     power_rolling_mean_1h, power_rolling_std_1h, power_delta, hour, month
  INTO NAME feature_name VALUE x),
z AS (SELECT reading_id, feature_index, (x - mean) / scale AS z FROM long_x JOIN scaler USING (feature_name)),
walk AS (
  SELECT l.reading_id, t.tree_id, CAST(1 AS BIGINT) AS node_id
  FROM labeled l CROSS JOIN (SELECT DISTINCT tree_id FROM nodes) t
  UNION ALL
  SELECT w.reading_id, w.tree_id, CASE WHEN z.z <= n.split THEN 2 * w.node_id ELSE 2 * w.node_id + 1 END
  FROM walk w
  JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id AND n.feature_index IS NOT NULL
  JOIN z ON z.reading_id = w.reading_id AND z.feature_index = n.feature_index),
paths AS (
  SELECT w.reading_id, avg(n.depth + {_C.format(m="n.n_rows")}) AS mean_path_length
  FROM walk w JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id AND n.feature_index IS NULL
  GROUP BY w.reading_id),
forest_scores AS (
  SELECT l.*, p.mean_path_length,
    pow(2.0, -p.mean_path_length / {_C.format(m="(SELECT sample_size FROM model)")}) AS score
  FROM labeled l JOIN paths p USING (reading_id))"""

IFOREST_SCORE_SQL = f"WITH RECURSIVE {FOREST_SCORES_CTE}\nSELECT reading_id, mean_path_length, score FROM forest_scores"

SCORE_RECORDS_SQL = f"""WITH RECURSIVE {FOREST_SCORES_CTE}
SELECT reading_id, turbine_id, score, CASE WHEN score > (SELECT threshold FROM model) THEN 1 ELSE 0 END AS flag
FROM forest_scores"""

CONTAMINATION_FLAG_SQL = f"""WITH RECURSIVE {FOREST_SCORES_CTE},
cut AS (SELECT quantile_cont(score, 0.95) AS threshold FROM forest_scores)
SELECT reading_id, score, threshold, CASE WHEN score > threshold THEN 1 ELSE 0 END AS flag FROM forest_scores, cut"""

TOP_ANOMALIES_PER_SITE_SQL = f"""WITH RECURSIVE {FOREST_SCORES_CTE},
ranked AS (SELECT site_code, CAST(row_number() OVER (PARTITION BY site_code ORDER BY score DESC, reading_id) AS INTEGER)
             AS rank, reading_id, turbine_id, "timestamp", score FROM forest_scores)
SELECT * FROM ranked WHERE rank <= 10"""

IFOREST_EVALUATION_REPORT_SQL = scored_report_sql(
    FOREST_SCORES_CTE + """,
scored AS (SELECT reading_id, turbine_id, site_code, "timestamp", anomaly AS label, score FROM forest_scores)""",
    recursive=True,
)

_FEATURE_ORDER = ", ".join(
    f"({i}, '{n}')" for i, n in enumerate([
        "wind_speed_m_s", "lv_activepower_kw", "theoretical_power_curve_kwh", "power_deviation", "capacity_factor",
        "power_rolling_mean_1h", "power_rolling_std_1h", "power_delta", "hour", "month"])
)

SCALER_FIT_SQL = f"""WITH {LABELED_CTE},
long_x AS (
  UNPIVOT (SELECT reading_id, CAST(wind_speed_m_s AS DOUBLE) AS wind_speed_m_s,
                  CAST(lv_activepower_kw AS DOUBLE) AS lv_activepower_kw,
                  CAST(theoretical_power_curve_kwh AS DOUBLE) AS theoretical_power_curve_kwh,
                  CAST(power_deviation AS DOUBLE) AS power_deviation, CAST(capacity_factor AS DOUBLE) AS capacity_factor,
                  CAST(power_rolling_mean_1h AS DOUBLE) AS power_rolling_mean_1h,
                  CAST(power_rolling_std_1h AS DOUBLE) AS power_rolling_std_1h,
                  CAST(power_delta AS DOUBLE) AS power_delta, CAST(hour AS DOUBLE) AS hour,
                  CAST(month AS DOUBLE) AS month FROM labeled)
  ON wind_speed_m_s, lv_activepower_kw, theoretical_power_curve_kwh, power_deviation, capacity_factor,
     power_rolling_mean_1h, power_rolling_std_1h, power_delta, hour, month
  INTO NAME feature_name VALUE x),
names AS (SELECT * FROM (VALUES {_FEATURE_ORDER}) t(feature_index, feature_name))
SELECT CAST(feature_index AS INTEGER) AS feature_index, feature_name, avg(x) AS mean,
  CASE WHEN stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END AS scale
FROM long_x JOIN names USING (feature_name) GROUP BY feature_index, feature_name"""

_LONG_FEATURES_CTE = SCALER_FIT_SQL[: SCALER_FIT_SQL.index("\nSELECT CAST(feature_index")]

# Every labeled row's model features, one row per (reading, feature position).
FEATURE_VECTOR_VALUES_SQL = f"""{_LONG_FEATURES_CTE}
SELECT reading_id, CAST(feature_index AS INTEGER) AS feature_index, x AS value
FROM long_x JOIN names USING (feature_name)"""

# The same values standardised by the scaler fitted on all labeled rows.
SCALED_VECTOR_VALUES_SQL = f"""{_LONG_FEATURES_CTE},
fit AS (SELECT feature_name, avg(x) AS mean,
               CASE WHEN stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END AS scale
        FROM long_x GROUP BY feature_name)
SELECT reading_id, CAST(feature_index AS INTEGER) AS feature_index, (x - mean) / scale AS value
FROM long_x JOIN names USING (feature_name) JOIN fit USING (feature_name)"""

FOREST_SCORE_BY_SITE_DAILY_SQL = f"""WITH RECURSIVE {FOREST_SCORES_CTE}
SELECT site_code, CAST("timestamp" AS DATE) AS day, count(*) AS n_rows, avg(score) AS mean_score,
  quantile_cont(score, 0.95) AS p95_score
FROM forest_scores GROUP BY ALL"""

FEATURE_DRIFT_DAILY_SQL = f"""WITH RECURSIVE {FOREST_SCORES_CTE},
daily AS (
  SELECT CAST("timestamp" AS DATE) AS day, feature_name, count(*) AS n_rows, avg(x) AS m, stddev_pop(x) AS std
  FROM long_x JOIN labeled USING (reading_id) GROUP BY ALL)
SELECT day, feature_index, feature_name, n_rows, m AS mean, std, (m - mean) / scale AS mean_shift, std / scale AS scale_ratio
FROM daily JOIN scaler USING (feature_name)"""
