"""Energy lost to faults, worked out by hand."""

import pytest

from sensorwatch.plans.features import energy_loss


def test_only_the_newest_reading_of_a_time_counts(spark):
    power = [1200.0, 1200.0, 1200.0, 0.0, 1260.0]
    rows = [(10 + i, 1, f"01 03 2024 00:{i}0", 9.0, p, 1200.0) for i, p in enumerate(power)]
    rows += [(1, 1, "01 03 2024 00:20", 9.0, -500.0, 1200.0), (2, 1, "bad", 9.0, -500.0, 1200.0)]
    readings = spark.createDataFrame(rows, "reading_id long, turbine_id long, date_time string, wind_speed_m_s double, lv_activepower_kw double, theoretical_power_curve_kwh double")
    row, = energy_loss(readings).collect()
    # The first row has no reading before it and is incomplete; the fourth is 1,200 kW short for ten minutes.
    assert (row.turbine_id, str(row.day), row.n_rows, row.n_fault_rows) == (1, "2024-03-01", 4, 1)
    assert row[4:] == pytest.approx((610.0, 800.0, 200.0))
    again = spark.createDataFrame([(99, *rows[3][1:])], readings.schema)
    assert energy_loss(readings.union(again)).collect() == [row]
