"""CSV exports built at random (made up for the test) parsed by Spark and by Python's csv module."""

import csv
import io
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sensorwatch.sources import exports as X

HEADERS = {
    "date_time": ["Date/Time", " DATE/TIME ", "date/time"],
    "wind_speed_m_s": ["Wind Speed m/s", "Wind Speed (m/s)", "WIND SPEED M/S"],
    "lv_activepower_kw": ["LV ActivePower kW", "LV ActivePower (kW)"],
    "theoretical_power_curve_kwh": ["Theoretical Power Curve kWh", "Theoretical Power Curve (kWh)"],
    "comment": ["Comment"],
}
CELLS = st.one_of(
    st.floats(-5000, 5000, allow_nan=False).map(lambda v: repr(round(v, 3))),
    st.integers(-100, 100).map(str),
    st.sampled_from(["", "NaN", "n/a", "bad", "01 03 2024 00:10", "29 02 2024 23:50", "31 02 2024 00:00",
                     '"restart, see log"', '"say ""stop"", now"']),
)


def _quote(v):
    return v if not v or v.startswith('"') else (f'"{v}"' if "," in v or '"' in v else v)


@st.composite
def exports(draw):
    names = draw(st.permutations(list(HEADERS)))
    header = [draw(st.sampled_from(HEADERS[n])) for n in names]
    n_lines = draw(st.integers(0, 6))
    lines = [",".join(_quote(draw(CELLS)) for _ in names) for _ in range(n_lines)]
    ending = draw(st.sampled_from(["", "\n"]))
    return "\n".join([",".join(header), *lines]) + ending


def _num(v):
    import re

    v = v.strip()
    if v.lower() == "nan":
        return float("nan")
    return float(v) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", v) else None


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(exports(), min_size=1, max_size=4))
def test_random_exports_parse_like_python_csv(spark, contents):
    df = spark.createDataFrame([(i, 7, f"f{i}.csv", c) for i, c in enumerate(contents)],
                               "file_id long, turbine_id long, file_name string, content string")
    got = {(r["file_id"], r["line_no"]): r for r in X.typed_rows(df).collect()}
    want = {}
    for i, c in enumerate(contents):
        rows = list(csv.reader(io.StringIO(c)))
        cols = [h.strip().lower().replace(" ", "_").replace("/", "_").replace("(", "").replace(")", "")
                for h in rows[0]]
        for j, row in enumerate(rows[1:], start=1):
            want[(i, j)] = {k: row[cols.index(k)] for k in cols}
    assert set(got) == set(want)
    for key, exp in want.items():
        g = got[key]
        assert g["date_time"] == exp["date_time"]
        for m in ("wind_speed_m_s", "lv_activepower_kw", "theoretical_power_curve_kwh"):
            e, a = _num(exp[m]), g[m]
            assert (e is None and a is None) or (e is not None and a is not None and (
                (math.isnan(e) and math.isnan(a)) or e == a)), (key, m, exp[m], a)
