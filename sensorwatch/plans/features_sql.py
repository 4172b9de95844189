"""Reference SQL (DuckDB dialect) for the feature and labelling jobs.

The statements use plain per-turbine windows over the whole series, the obvious
single-machine formulation, and serve as an independent statement of what the
Spark jobs return. Each runs over views named after the tables.
"""

# Readings with a parseable logger time, as the series of each turbine.
SERIES_CTE = """
series AS (
  SELECT reading_id, turbine_id, site_code,
         CAST(try_strptime(date_time, '%d %m %Y %H:%M') AS TIMESTAMP) AS "timestamp",
         wind_speed_m_s, lv_activepower_kw, theoretical_power_curve_kwh
  FROM scada_readings
  WHERE regexp_full_match(date_time, '[0-9]{2} [0-9]{2} [0-9]{4} [0-9]{2}:[0-9]{2}')
    AND try_strptime(date_time, '%d %m %Y %H:%M') IS NOT NULL
)"""

# Every series row with its feature columns, nothing dropped.
FRAMED_CTE = SERIES_CTE + """,
framed AS (
  SELECT *,
    avg(lv_activepower_kw) OVER (PARTITION BY turbine_id ORDER BY "timestamp", reading_id
                                 ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS power_rolling_mean_1h,
    stddev_samp(lv_activepower_kw) OVER (PARTITION BY turbine_id ORDER BY "timestamp", reading_id
                                 ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS power_rolling_std_1h,
    avg(wind_speed_m_s) OVER (PARTITION BY turbine_id ORDER BY "timestamp", reading_id
                                 ROWS BETWEEN 144 PRECEDING AND CURRENT ROW) AS wind_rolling_mean_24h,
    lv_activepower_kw - theoretical_power_curve_kwh AS power_deviation,
    lv_activepower_kw / 3600.0 AS capacity_factor,
    CAST(hour("timestamp") AS INTEGER) AS hour,
    CAST(dayofweek("timestamp") + 1 AS INTEGER) AS day_of_week,
    CAST(month("timestamp") AS INTEGER) AS month,
    lag(lv_activepower_kw) OVER (PARTITION BY turbine_id ORDER BY "timestamp", reading_id) AS power_lag_1,
    lv_activepower_kw - lag(lv_activepower_kw) OVER (PARTITION BY turbine_id ORDER BY "timestamp", reading_id)
      AS power_delta
  FROM series
)"""

_COMPLETE = " AND ".join(
    f"{c} IS NOT NULL" + ("" if c in ("hour", "day_of_week", "month") else f" AND NOT isnan({c})")
    for c in (
        "wind_speed_m_s", "lv_activepower_kw", "theoretical_power_curve_kwh", "power_rolling_mean_1h",
        "power_rolling_std_1h", "wind_rolling_mean_24h", "power_deviation", "capacity_factor", "hour",
        "day_of_week", "month", "power_lag_1", "power_delta",
    )
)

# The labeled feature table, with the site carried along for reports.
LABELED_CTE = FRAMED_CTE + f""",
labeled AS (
  SELECT *,
    CASE WHEN power_deviation < -500 OR lv_activepower_kw < -10 OR power_delta < -1000 THEN 1 ELSE 0 END AS anomaly
  FROM framed
  WHERE {_COMPLETE}
)"""

_TABLE_COLUMNS = """reading_id, turbine_id, "timestamp", wind_speed_m_s, lv_activepower_kw,
  theoretical_power_curve_kwh, power_rolling_mean_1h, power_rolling_std_1h, wind_rolling_mean_24h,
  power_deviation, capacity_factor, hour, day_of_week, month, power_lag_1, power_delta"""

FEATURE_TABLE_SQL = f"WITH {LABELED_CTE}\nSELECT {_TABLE_COLUMNS} FROM labeled"
LABELED_FEATURE_TABLE_SQL = f"WITH {LABELED_CTE}\nSELECT {_TABLE_COLUMNS}, anomaly FROM labeled"

RULE_LABELS_SQL = f"""WITH {LABELED_CTE}
SELECT reading_id, turbine_id, "timestamp",
  power_deviation < -500 AS deviation_rule,
  lv_activepower_kw < -10 AS negative_power_rule,
  power_delta < -1000 AS sudden_drop_rule
FROM labeled WHERE anomaly = 1"""

RULE_FIRE_COUNTS_SQL = f"""WITH {LABELED_CTE}
SELECT turbine_id, count(*) AS n_rows, count(*) FILTER (WHERE anomaly = 1) AS n_anomalies,
  count(*) FILTER (WHERE power_deviation < -500) AS n_deviation,
  count(*) FILTER (WHERE lv_activepower_kw < -10) AS n_negative_power,
  count(*) FILTER (WHERE power_delta < -1000) AS n_sudden_drop
FROM labeled GROUP BY turbine_id"""

SITE_DAILY_ANOMALY_RATE_SQL = f"""WITH {LABELED_CTE}
SELECT site_code, CAST("timestamp" AS DATE) AS day, count(*) AS n_rows,
  count(*) FILTER (WHERE anomaly = 1) AS n_anomalies,
  count(*) FILTER (WHERE anomaly = 1) / count(*) AS anomaly_rate
FROM labeled GROUP BY site_code, CAST("timestamp" AS DATE)"""


def _series_column_sql(name: str) -> str:
    return f'WITH {FRAMED_CTE}\nSELECT reading_id, turbine_id, "timestamp", {name} FROM framed'


ROLLING_POWER_MEAN_SQL = _series_column_sql("power_rolling_mean_1h")
ROLLING_POWER_STD_SQL = _series_column_sql("power_rolling_std_1h")
ROLLING_WIND_MEAN_SQL = _series_column_sql("wind_rolling_mean_24h")
POWER_LAG_SQL = _series_column_sql("power_lag_1")
POWER_DELTA_SQL = _series_column_sql("power_delta")

_NULL_COLUMNS = ", ".join(
    f"CASE WHEN {c} IS NULL" + ("" if c in ("hour", "day_of_week", "month") else f" OR isnan({c})") + f" THEN '{c}' END"
    for c in (
        "wind_speed_m_s", "lv_activepower_kw", "theoretical_power_curve_kwh", "power_rolling_mean_1h",
        "power_rolling_std_1h", "wind_rolling_mean_24h", "power_deviation", "capacity_factor", "hour",
        "day_of_week", "month", "power_lag_1", "power_delta",
    )
)
DROP_INCOMPLETE_SQL = f"""WITH {FRAMED_CTE}
SELECT reading_id, turbine_id, "timestamp", list_filter([{_NULL_COLUMNS}], lambda x: x IS NOT NULL) AS null_columns
FROM framed WHERE NOT ({_COMPLETE})"""

POWER_DEVIATION_SQL = """SELECT reading_id, lv_activepower_kw - theoretical_power_curve_kwh AS power_deviation
FROM scada_readings"""

CAPACITY_FACTOR_SQL = "SELECT reading_id, lv_activepower_kw / 3600.0 AS capacity_factor FROM scada_readings"

_PARSED = """CASE WHEN regexp_full_match(date_time, '[0-9]{2} [0-9]{2} [0-9]{4} [0-9]{2}:[0-9]{2}')
  THEN CAST(try_strptime(date_time, '%d %m %Y %H:%M') AS TIMESTAMP) END"""

PARSE_TIMESTAMP_SQL = f'SELECT reading_id, date_time, {_PARSED} AS "timestamp" FROM scada_readings'

CALENDAR_FEATURES_SQL = f"""WITH p AS (SELECT reading_id, {_PARSED} AS ts FROM scada_readings)
SELECT reading_id, CAST(hour(ts) AS INTEGER) AS hour, CAST(dayofweek(ts) + 1 AS INTEGER) AS day_of_week,
  CAST(month(ts) AS INTEGER) AS month FROM p"""

UNPARSED_TIMESTAMPS_SQL = f"""SELECT reading_id, turbine_id, source_file, date_time FROM scada_readings
WHERE ({_PARSED}) IS NULL"""

def _differs_sql(c: str) -> str:
    return (f"(coalesce(min({c}) <> max({c}), false) OR (count({c}) > 0 AND count({c}) < count(*)))")


TIMESTAMP_TIES_SQL = f"""WITH {SERIES_CTE}
SELECT turbine_id, "timestamp", count(*) AS n_rows,
  {_differs_sql("wind_speed_m_s")} OR {_differs_sql("lv_activepower_kw")}
  OR {_differs_sql("theoretical_power_curve_kwh")} AS conflicting
FROM series GROUP BY turbine_id, "timestamp" HAVING count(*) >= 2"""

TURBINE_POWER_CURVE_SQL = f"""WITH {LABELED_CTE}
SELECT model_code, floor(wind_speed_m_s * 2) / 2 AS wind_bin, count(*) AS n_rows, median(lv_activepower_kw) AS median_power_kw
FROM labeled JOIN turbines USING (turbine_id) WHERE model_code IS NOT NULL AND NOT isinf(wind_speed_m_s) GROUP BY ALL"""

TELEMETRY_QUALITY_REPORT_SQL = f"""WITH r AS (
  SELECT *, {_PARSED} AS ts, CAST(floor(epoch({_PARSED}) / 600) AS BIGINT) AS slot FROM scada_readings),
filled AS (SELECT DISTINCT turbine_id, slot FROM r WHERE slot IS NOT NULL),
gaps AS (SELECT turbine_id, lead(slot) OVER (PARTITION BY turbine_id ORDER BY slot) - slot - 1 AS gap FROM filled),
holes AS (SELECT turbine_id, sum(gap) AS missing, max(gap) AS longest FROM gaps GROUP BY turbine_id),
counts AS (
  SELECT turbine_id, count(*) AS n, count(*) - count(ts) AS unparsed, count(ts) - count(DISTINCT ts) AS repeated,
    count(*) FILTER (wind_speed_m_s IS NULL OR isnan(wind_speed_m_s) OR lv_activepower_kw IS NULL OR isnan(lv_activepower_kw)
      OR theoretical_power_curve_kwh IS NULL OR isnan(theoretical_power_curve_kwh)) AS incomplete
  FROM r GROUP BY turbine_id)
SELECT turbine_id, coalesce(n, 0) AS n_readings, coalesce(unparsed, 0) AS n_unparsed, coalesce(incomplete, 0) AS n_incomplete,
  coalesce(repeated, 0) AS n_repeated, CAST(coalesce(missing, 0) AS BIGINT) AS n_missing_slots, coalesce(longest, 0) AS longest_gap_slots
FROM (SELECT turbine_id FROM turbines UNION SELECT turbine_id FROM r) LEFT JOIN counts USING (turbine_id) LEFT JOIN holes USING (turbine_id)"""
