"""Forecasts judged on days that they haven't seen."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tagseries.operators.forecast import forecast_daily_means
from tests.conftest import data_dir
from tests.helpers import duckdb_answer

FIRST = dt.date(2024, 3, 22)
# What came to pass, and the plain guess: the mean seven days earlier, else that of
# all earlier readings.
TRUTH_SQL = """
WITH days AS (SELECT tbname, CAST(ts AS DATE) AS day, avg(voltage) AS v FROM meters WHERE voltage IS NOT NULL GROUP BY ALL),
past AS (SELECT tbname, avg(voltage) AS v FROM meters WHERE ts < TIMESTAMPTZ '2024-03-22 00:00:00+00' AND voltage IS NOT NULL GROUP BY ALL)
SELECT t.tbname, t.day, t.v AS truth, coalesce(w.v, p.v) AS plain
FROM days t JOIN past p USING (tbname) LEFT JOIN days w ON w.tbname = t.tbname AND w.day = t.day - 7
WHERE t.day BETWEEN DATE '2024-03-22' AND DATE '2024-03-28'
"""


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_beats_the_value_of_a_week_ago(spark, sf):
    readings = spark.read.parquet(f"{data_dir(sf)}/meters.parquet")
    found = {(r.tbname, r.day): r.forecast_voltage for r in forecast_daily_means(readings, FIRST).collect()}
    series = readings.where((F.col("ts") < F.lit("2024-03-22").cast("timestamp")) & F.col("voltage").isNotNull())
    assert len(found) == 7 * series.select("tbname").distinct().count()
    truth = duckdb_answer(TRUTH_SQL, data_dir(sf), ["meters"])
    guess = [found[r.tbname, r.day.date()] for r in truth.itertuples()]
    assert (truth.truth - guess).abs().mean() <= 0.9 * (truth.truth - truth.plain).abs().mean()


def test_learns_levels_and_weekdays(spark):
    rng = random.Random(3)
    expected = lambda series, day: 200 + 5 * series + (8 if day.weekday() >= 5 else 0)
    days = [FIRST - dt.timedelta(days=i) for i in range(1, 29)]
    rows = [(f"d{s}", dt.datetime(d.year, d.month, d.day, h, tzinfo=dt.timezone.utc), expected(s, d) + rng.gauss(0, 1)) for s in range(12) for d in days for h in (0, 12)]
    rows += [("late", dt.datetime(2024, 3, 22, tzinfo=dt.timezone.utc), 1.0), ("d0", rows[0][1], None), ("d0", rows[0][1], float("nan"))]
    table = spark.createDataFrame(rows, "tbname string, ts timestamp, voltage double")
    found = forecast_daily_means(table, FIRST).collect()
    assert len(found) == 12 * 7
    assert all(abs(r.forecast_voltage - expected(int(r.tbname[1:]), r.day)) < 1 for r in found)


def test_no_or_little_history(spark):
    schema = "tbname string, ts timestamp, voltage int"
    assert forecast_daily_means(spark.createDataFrame([], schema), FIRST).collect() == []
    one = spark.createDataFrame([("a", dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc), 220)], schema)
    assert {r.forecast_voltage for r in forecast_daily_means(one, FIRST).collect()} == {220.0}
