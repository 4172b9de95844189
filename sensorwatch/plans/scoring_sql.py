"""Reference SQL (DuckDB dialect) for flattening and checking scoring requests."""

FEATURES = [
    "wind_speed_m_s", "lv_activepower_kw", "theoretical_power_curve_kwh", "power_deviation", "capacity_factor",
    "power_rolling_mean_1h", "power_rolling_std_1h", "power_delta", "hour", "month",
]

_NUMERIC = "('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"

# Requests whose body is valid JSON with a data array, one row per element.
ELEMENTS_CTE = """
valid AS (
  SELECT request_id, client_id, body FROM score_requests WHERE json_valid(body)),
with_data AS (
  SELECT request_id, client_id, CAST(body AS JSON) -> '$.data' AS d FROM valid
  WHERE json_type(CAST(body AS JSON), '$.data') = 'ARRAY'),
elements AS (
  SELECT request_id, client_id, CAST(p AS INTEGER) AS position, d -> CAST(p AS INTEGER) AS e
  FROM with_data, range(CAST(json_array_length(d) AS BIGINT)) r(p))"""


def _number(key: str) -> str:
    return (f"CASE WHEN json_type(e, '$.{key}') IN {_NUMERIC} "
            f"THEN CAST(json_extract(e, '$.{key}') AS DOUBLE) END")


_COMPLETE = " AND ".join(f"coalesce(json_type(e, '$.{k}') IN {_NUMERIC}, false)" for k in FEATURES)

JSON_RECORDS_SQL = f"""WITH {ELEMENTS_CTE}
SELECT request_id, position, {", ".join(f"{_number(k)} AS {k}" for k in FEATURES)}
FROM elements"""

REQUEST_QUARANTINE_SQL = f"""WITH {ELEMENTS_CTE},
counts AS (
  SELECT request_id, count(*) AS n_records, count(*) FILTER (WHERE NOT ({_COMPLETE})) AS n_incomplete
  FROM elements GROUP BY request_id),
status AS (
  SELECT r.request_id, r.client_id,
    CASE WHEN NOT json_valid(r.body) THEN 'malformed'
         WHEN w.request_id IS NULL THEN 'no_data'
         WHEN coalesce(c.n_records, 0) = 0 THEN 'empty'
         WHEN c.n_incomplete > 0 THEN 'incomplete'
         ELSE 'sound' END AS status,
    CAST(coalesce(c.n_records, 0) AS INTEGER) AS n_records,
    CAST(coalesce(c.n_incomplete, 0) AS INTEGER) AS n_incomplete
  FROM score_requests r
  LEFT JOIN with_data w ON w.request_id = r.request_id
  LEFT JOIN counts c ON c.request_id = r.request_id)
SELECT * FROM status WHERE status <> 'sound'"""

_C = "(CASE WHEN {m} > 2 THEN 2 * (ln({m} - 1) + 0.5772156649) - 2.0 * ({m} - 1) / {m} WHEN {m} = 2 THEN 1.0 ELSE 0.0 END)"

# Score and flag of every complete request record under the production forest, one row per
# (request_id, position): the relational form of the per-request answer arrays.
REQUEST_RECORD_SCORES_SQL = f"""WITH RECURSIVE {ELEMENTS_CTE},
complete AS (SELECT request_id, position, e FROM elements WHERE {_COMPLETE}),
model AS (
  SELECT model_id, sample_size, threshold FROM detector_models
  WHERE kind = 'isolation_forest' AND stage = 'production'),
scaler AS (
  SELECT DISTINCT s.feature_index, s.feature_name, s.mean, s.scale FROM feature_scalers s JOIN model USING (model_id)),
nodes AS (
  SELECT DISTINCT n.tree_id, n.node_id, n.depth, n.feature_index, n.split, n.n_rows
  FROM forest_nodes n JOIN model USING (model_id)),
z AS (
  SELECT c.request_id, c.position, s.feature_index,
         (CAST(json_extract(c.e, '$.' || s.feature_name) AS DOUBLE) - s.mean) / s.scale AS z
  FROM complete c, scaler s),
walk AS (
  SELECT c.request_id, c.position, t.tree_id, CAST(1 AS BIGINT) AS node_id
  FROM complete c, (SELECT DISTINCT tree_id FROM nodes) t
  UNION ALL
  SELECT w.request_id, w.position, w.tree_id,
         CASE WHEN z.z <= n.split THEN 2 * w.node_id ELSE 2 * w.node_id + 1 END
  FROM walk w
  JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id AND n.feature_index IS NOT NULL
  JOIN z ON z.request_id = w.request_id AND z.position = w.position AND z.feature_index = n.feature_index),
paths AS (
  SELECT w.request_id, w.position, avg(n.depth + {_C.format(m="n.n_rows")}) AS h
  FROM walk w JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id AND n.feature_index IS NULL
  GROUP BY w.request_id, w.position),
scored AS (
  SELECT request_id, position, pow(2.0, -h / {_C.format(m="(SELECT sample_size FROM model)")}) AS score FROM paths)
SELECT request_id, position,
  CAST(CASE WHEN score > (SELECT threshold FROM model) THEN 1 ELSE 0 END AS INTEGER) AS anomaly, score
FROM scored"""
