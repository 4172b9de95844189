"""CSV files loaded from a path: columns by each file's own header, long files in pieces, bad files apart."""

import os

from sensorwatch.sources.csvfiles import file_headers, load_csv_path, read_rows, write_lines

HEAD = "Date/Time,Wind Speed m/s,LV ActivePower kW,Theoretical Power Curve kWh"


def write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(text)


def test_columns_follow_each_files_header(spark, scratch):
    files = {
        "turbine_id=1/a.csv": f"{HEAD}\n01 03 2024 00:10,5.5,100,110\n01 03 2024 00:10,5.5,100,110\n,NaN,n/a,\n",
        "2/deep [1].csv": 'LV ActivePower kW, WIND SPEED (m/s) ,"Note, free",Theoretical Power Curve kWh,Date/Time\r\n7,8,"a, b",9,02 03 2024 01:00\r\n1\r\n',
        "2/only-header.csv": HEAD,
        "3/empty.csv": "",
        "3/short.csv": "Date/Time,Wind Speed m/s\n01 03 2024 00:10,5\n",
        "3/twice.csv": f"{HEAD},wind speed (m/s)\n,1,2,3,4\n",
        "elsewhere/b.csv": f"{HEAD}\n2024-03-01,1e3,-0.5,inf\n",
    }
    for name, text in files.items():
        write(f"{scratch}/in", name, text)
    rows = load_csv_path(spark, f"{scratch}/in", f"{scratch}/out")
    found = sorted(([r.turbine_id, r.date_time, r.timestamp is not None, *map(repr, r[3:])] for r in rows.collect()), key=str)
    assert found == sorted([
        [1, "01 03 2024 00:10", True, "5.5", "100.0", "110.0"], [1, "01 03 2024 00:10", True, "5.5", "100.0", "110.0"], [1, None, False, "nan", "None", "None"],
        [2, "02 03 2024 01:00", True, "8.0", "7.0", "9.0"], [2, None, False, "None", "1.0", "None"], [None, "2024-03-01", False, "1000.0", "-0.5", "None"],
    ], key=str)
    bad = {os.path.basename(r.path): (len(r.missing_columns), r.colliding_columns) for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()}
    assert bad == {"empty.csv": (4, []), "short.csv": (2, []), "twice.csv": (0, ["wind_speed_m_s"])}


def test_a_long_file_is_read_in_pieces(spark, scratch):
    write(scratch, "12/long.csv", HEAD + "\n" + "".join(f"01 03 2024 00:10,{i},{i}.5,0\n" for i in range(5000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        rows = load_csv_path(spark, f"{scratch}/12/long.csv", f"{scratch}/out")
        assert len(os.listdir(f"{scratch}/out/rows")) > 10
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.turbine_id, r.wind_speed_m_s, r.lv_activepower_kw) for r in rows.collect()) == [(12, float(i), i + 0.5) for i in range(5000)]


def test_nothing_but_bad_files(spark, scratch):
    write(scratch, "in/1/a.csv", "")
    assert load_csv_path(spark, f"{scratch}/in", f"{scratch}/out").count() == 0


def test_each_file_is_opened_once(spark, scratch):
    write(scratch, "in/1/a.csv", f"{HEAD}\n\n01 03 2024 00:10, 5.5 ,100,\n{HEAD}\n")
    write(scratch, "in/2/b.csv", f"{HEAD}\n01 03 2024 00:20,1,2,3\n")
    files, lines = write_lines(spark, f"{scratch}/in", f"{scratch}/lines")
    for name in ("1/a.csv", "2/b.csv"):
        os.remove(f"{scratch}/in/{name}")
    rows = read_rows(lines, file_headers(files, lines).where("status = 'ok'"))
    found = sorted((r.turbine_id, r.date_time, *r[3:]) for r in rows.collect())
    assert found == [(1, "01 03 2024 00:10", 5.5, 100.0, None), (1, "Date/Time", None, None, None), (2, "01 03 2024 00:20", 1.0, 2.0, 3.0)]
