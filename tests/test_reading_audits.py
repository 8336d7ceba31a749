"""Outages, outliers and daily growth against DuckDB and plain Python."""

import datetime as dt
import random
from collections import defaultdict
from statistics import median

import pytest

from tagseries.operators import catalog, energy, outliers, silence
START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def skewed(spark):
    """One busy series, some quiet ones, and repeated times."""
    rng = random.Random(7)
    rows = [("busy", rng.randrange(4_000), rng.choice([219, 220, 221, 222, 300])) for _ in range(3_000)]
    rows += [(f"q{i}", rng.randrange(4_000), rng.randint(210, 230)) for i in range(40) for _ in range(rng.randint(1, 8))]
    rows += rows[::50] + [("nulls", 5, None), ("flat", 1, 220), ("flat", 2, 220), ("flat", 3, 500)]
    table = [(k, START + dt.timedelta(minutes=m), v) for k, m, v in rows]
    return rows, spark.createDataFrame(table, "tbname string, ts timestamp, voltage int").repartition(5)


@pytest.mark.parametrize("minutes", [1, 45, 600])
def test_silences_of_any_length(spark, skewed, minutes):
    rows, table = skewed
    times = defaultdict(set)
    for k, m, _ in rows:
        times[k].add(m)
    end, want = max(max(t) for t in times.values()), set()
    for k, own in times.items():
        own = sorted(own)
        want |= {(k, a, b) for a, b in zip(own, own[1:]) if b - a >= minutes}
        want |= {(k, own[-1], None)} if end - own[-1] >= minutes else set()
    known = spark.createDataFrame([("busy",), ("never",), ("never",), (None,)], "tbname string")
    got = silence.meter_outages(table, known, dt.timedelta(minutes=minutes)).selectExpr(
        "tbname", "(unix_seconds(silent_from) - 1709251200) / 60", "(unix_seconds(silent_until) - 1709251200) / 60"
    )
    assert sorted(map(str, (tuple(r) for r in got.collect()))) == sorted(map(str, [(k, float(a), b and float(b)) for k, a, b in want] + [("never", None, None)]))


def test_exact_medians(skewed):
    rows, table = skewed
    series = defaultdict(list)
    for k, _, v in rows:
        series[k] += [v] if v is not None else []
    want = []
    for k, values in series.items():
        middle = median(values) if values else 0
        spread = median(abs(v - middle) for v in values) if values else 0
        want += [(k, v, middle, spread) for v in values if spread and abs(0.6745 * (v - middle) / spread) > 2]
    got = outliers.value_outliers(table, limit=2).select("tbname", "voltage", "median_voltage", "deviation").collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_energy_across_gaps_and_midnights(spark):
    at = lambda hours: START + dt.timedelta(hours=hours)
    # Constant load over a gap of days, a slope that ends at midnight, one lone time.
    rows = [("flat", at(12), 2.0, 100), ("flat", at(84), 2.0, 100), ("slope", at(0), 0.0, 100), ("slope", at(24), 1.0, 100), ("lone", at(1), 1.0, 1)]
    rows += [("flat", at(12), 2.0, 100), ("slope", at(5), float("nan"), 100), ("slope", at(6), 9.0, None)]
    found = energy.daily_energy(spark.createDataFrame(rows, "tbname string, ts timestamp, current float, voltage int"))
    got = {(r.tbname, r.day.day): (round(r.watt_hours, 6), r.n_times) for r in found.collect()}
    assert got == {("flat", 1): (2400, 1), ("flat", 2): (4800, 0), ("flat", 3): (4800, 0), ("flat", 4): (2400, 1), ("slope", 1): (1200, 1)}
