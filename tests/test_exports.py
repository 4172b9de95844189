import csv
import io
import math
import os
import re

from sensorwatch.functions.timeparse import LOGGER_TIME_PATTERN
from sensorwatch.plans.exports import with_model_curve
from sensorwatch.sources import exports as X
from sensorwatch.streaming.exports import run_export_stream

REQUIRED = ["date_time", "wind_speed_m_s", "lv_activepower_kw", "theoretical_power_curve_kwh"]


def _norm(h):
    return h.strip().lower().replace(" ", "_").replace("/", "_").replace("(", "").replace(")", "")


def _lines(content):
    lines = content.split("\n")
    if lines and lines[-1] == "":
        lines = lines[:-1]
    return [l[:-1] if l.endswith("\r") else l for l in lines]


def _num(v):
    v = v.strip()
    if v.lower() == "nan":
        return float("nan")
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", v):
        return float(v)
    return None


def _expected(exports):
    """Brute-force load of every export with Python's csv module."""
    names, types, checks, rows = {}, {}, {}, []
    for r in exports:
        lines = _lines(r["content"])
        parsed = [next(csv.reader(io.StringIO(l))) if l else [""] for l in lines]
        header = parsed[0]
        cols = [_norm(h) for h in header]
        for p, (h, c) in enumerate(zip(header, cols)):
            names[(r["file_id"], p)] = (h, c)
            vals = [row[p] for row in parsed[1:] if p < len(row) and row[p] != ""]
            if vals and all(re.fullmatch(r"-?[0-9]+", v) and -2**31 <= int(v) < 2**31 for v in vals):
                t = "int"
            elif vals and all(re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", v) or v == "NaN" for v in vals):
                t = "double"
            else:
                t = "string"
            types[(r["file_id"], p)] = t
        missing = sorted(x for x in REQUIRED if x not in cols)
        colliding = sorted({c for c in cols if cols.count(c) > 1})
        checks[r["file_id"]] = (missing, colliding)
        if missing or colliding:
            continue
        for i, row in enumerate(parsed[1:], start=1):
            get = lambda name: row[cols.index(name)] if cols.index(name) < len(row) else None
            dt = get("date_time")
            rows.append((r["file_id"], i, dt, bool(dt and re.match(LOGGER_TIME_PATTERN, dt)),
                         *[_num(get(m)) if get(m) is not None else None for m in REQUIRED[1:]]))
    return names, types, checks, rows


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


def test_exports_match_python_csv(spark, data_dir):
    df = spark.read.parquet(os.path.join(data_dir, "odd", "scada_exports.parquet"))
    names, types, checks, rows = _expected(df.collect())
    got_names = {(r["file_id"], r["position"]): (r["header"], r["column_name"]) for r in X.header_fields(df).collect()}
    assert got_names == names
    got_types = {(r["file_id"], r["position"]): r["inferred_type"] for r in X.column_types(df).collect()}
    assert got_types == types
    got_checks = {r["file_id"]: (list(r["missing_columns"]), list(r["colliding_columns"]))
                  for r in X.schema_check(df).collect()}
    assert got_checks == checks
    got_rows = sorted(X.typed_rows(df).collect(), key=lambda r: (r["file_id"], r["line_no"]))
    assert len(got_rows) == len(rows)
    for g, e in zip(got_rows, sorted(rows)):
        assert (g["file_id"], g["line_no"], g["date_time"]) == e[:3]
        assert (g["timestamp"] is not None) <= e[3]
        for got, exp in zip((g["wind_speed_m_s"], g["lv_activepower_kw"], g["theoretical_power_curve_kwh"]), e[4:]):
            assert _same(got, exp), (g, e)


def test_export_stream_equals_batch_after_restart(spark, data_dir, scratch):
    df = spark.read.parquet(os.path.join(data_dir, "odd", "scada_exports.parquet"))
    source = os.path.join(scratch, "exports")
    df.filter("file_id <= 6").repartition(2).write.parquet(source)
    out = os.path.join(scratch, "out")
    run_export_stream(spark, source, "*.parquet", out, max_files_per_trigger=1)
    df.filter("file_id > 6").write.mode("append").parquet(source)
    run_export_stream(spark, source, "*.parquet", out)
    run_export_stream(spark, source, "*.parquet", out)
    got = sorted(tuple(r) for r in spark.read.parquet(os.path.join(out, "rows")).collect())
    want = sorted(tuple(r) for r in X.typed_rows(df).collect())
    assert len(got) == len(want) and all(all(_same(a, b) for a, b in zip(x, y)) for x, y in zip(got, want))
    quarantined = spark.read.parquet(os.path.join(out, "quarantine")).select("file_id").collect()
    assert sorted(r[0] for r in quarantined) == sorted(
        r["file_id"] for r in X.schema_check(df).filter("status = 'rejected'").collect())


def test_an_empty_file_is_rejected_and_stops_no_other(spark):
    good = "Date/Time,Wind Speed m/s,LV ActivePower kW,Theoretical Power Curve kWh\n01 03 2024 00:00,5,1,2\n"
    raw = spark.createDataFrame([(1, 7, "a.csv", ""), (2, 7, "b.csv", good), (3, 7, "c.csv", "\n")], "file_id long, turbine_id long, file_name string, content string")
    assert {r.file_id: (r.status, r.missing_columns) for r in X.schema_check(raw).collect()} == {1: ("rejected", sorted(REQUIRED)), 2: ("ok", []), 3: ("rejected", sorted(REQUIRED))}
    assert [r.file_id for r in X.typed_rows(raw).collect()] == [2]
    assert X.header_fields(raw).where("file_id <> 2").count() == X.column_types(raw).where("file_id <> 2").count() == 2


def test_curveless_files_take_their_power_from_the_model_curve(spark):
    head = "Wind Speed m/s,Date/Time,LV ActivePower kW"
    files = [(1, 7, f"{head}\n5.2,01 03 2024 00:00,1\n5.2,bad,\nNaN,,3\n-0.2,,4\n9,,5"), (2, 8, f"{head}\n5.4,,1"), (3, 9, f"{head}\n5.4,,1"),
             (4, 7, f"{head},lv activepower kw\n5,,1,1"), (5, 7, f"{head},Theoretical Power Curve kWh\n5,,1,1"), (6, 7, "Wind Speed m/s,Date/Time\n5,")]
    raw = spark.createDataFrame([(i, t, "x.csv", c) for i, t, c in files], "file_id long, turbine_id long, file_name string, content string")
    turbines = spark.createDataFrame([(7, "M1"), (8, None)], "turbine_id long, model_code string")
    curve = spark.createDataFrame([("M1", 5.0, 410.0), ("M1", -0.5, 0.0), ("M2", 9.0, 1.0)], "model_code string, wind_bin double, median_power_kw double")
    rows = with_model_curve(X.typed_rows(X.curveless(raw), REQUIRED[:3]), turbines, curve)
    assert rows.columns == X.typed_rows(raw).columns
    found = {(r.file_id, r.line_no): r.theoretical_power_curve_kwh for r in rows.collect()}
    assert found == {(1, 1): 410.0, (1, 2): 410.0, (1, 3): None, (1, 4): 0.0, (1, 5): None, (2, 1): None, (3, 1): None}
