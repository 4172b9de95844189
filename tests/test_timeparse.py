import datetime as dt

from sensorwatch.functions.timeparse import parse_logger_time, utc_day_of_week, utc_hour, utc_month


def test_logger_time_strict(spark):
    rows = [
        ("07 01 2024 00:10", dt.datetime(2024, 1, 7, 0, 10)),
        ("29 02 2024 23:50", dt.datetime(2024, 2, 29, 23, 50)),
        ("bad", None),
        ("", None),
        (None, None),
        ("31 02 2024 00:00", None),
        ("07 01 2024 00:10:30", None),
        ("7 1 2024 0:00", None),
        ("2024-02-25 10:10", None),
        ("07 01 2024 24:00", None),
        ("07 01 2024 23:60", None),
        (" 07 01 2024 00:10", None),
        ("07  01 2024 00:10", None),
    ]
    df = spark.createDataFrame(rows, "text string, expected timestamp")
    got = df.select("text", "expected", parse_logger_time("text").alias("ts")).collect()
    for r in got:
        assert r["ts"] == r["expected"], r


def test_calendar_fields_are_utc(spark):
    df = spark.createDataFrame([("25 02 2024 13:10",), ("07 01 2024 00:00",)], "text string")
    ts = parse_logger_time("text")
    out = df.select(utc_hour(ts).alias("h"), utc_day_of_week(ts).alias("d"), utc_month(ts).alias("m")).collect()
    assert (out[0]["h"], out[0]["d"], out[0]["m"]) == (13, 1, 2)
    assert (out[1]["h"], out[1]["d"], out[1]["m"]) == (0, 1, 1)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        again = df.select(utc_hour(ts).alias("h")).collect()
        assert [r["h"] for r in again] == [13, 0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
