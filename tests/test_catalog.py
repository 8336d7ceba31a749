import datetime as dt

import pytest

from tagseries.operators import catalog as C
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, duckdb_answer

TABLES = ["meters", "meter_series", "name_checks"]


def _load(spark, sf, name):
    return spark.read.parquet(f"{data_dir(sf)}/{name}.parquet")


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("max_rows", [1_000_000, 5])
def test_register_new_series(spark, sf, max_rows):
    got = C.register_new_series(_load(spark, sf, "meters"), _load(spark, sf, "meter_series"), max_broadcast_rows=max_rows)
    cols = ["tbname", "groupid", "location", "first_ts", "n_readings"]
    assert got.columns == cols
    assert_same_rows(got, duckdb_answer(C.REGISTER_NEW_SERIES_SQL, data_dir(sf), TABLES), cols)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_attach_tags(spark, sf):
    got = C.attach_tags(_load(spark, sf, "meters"), _load(spark, sf, "meter_series"))
    cols = ["tbname", "ts", "current", "voltage", "phase", "groupid", "location"]
    assert got.columns == cols
    assert_same_rows(got, duckdb_answer(C.ATTACH_TAGS_SQL, data_dir(sf), TABLES), cols)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_series_exists_count(spark, sf):
    got = C.series_exists_count(_load(spark, sf, "name_checks"), _load(spark, sf, "meter_series"))
    cols = ["check_id", "tbname", "n_tables"]
    assert got.columns == cols
    assert_same_rows(got, duckdb_answer(C.SERIES_EXISTS_COUNT_SQL, data_dir(sf), TABLES), cols)


def test_format_series_names(spark):
    got = C.format_series_names(_load(spark, "sf0.01", "meters"))
    cols = ["groupid", "tbname", "location"]
    assert_same_rows(got, duckdb_answer(C.FORMAT_SERIES_NAMES_SQL, data_dir("sf0.01"), TABLES), cols)
    neg = spark.createDataFrame([(-5,), (0,), (7,), (None,)], "groupid int")
    assert sorted(r.tbname for r in C.format_series_names(neg).collect()) == ["d-5", "d0", "d7"]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_tag_conflicts(spark, sf):
    got = C.tag_conflicts(_load(spark, sf, "meters"), _load(spark, sf, "meter_series"))
    cols = ["tbname", "groupid", "location", "catalog_groupid", "catalog_location", "n_readings", "first_ts", "last_ts"]
    assert got.columns == cols
    assert_same_rows(got, duckdb_answer(C.TAG_CONFLICTS_SQL, data_dir(sf), TABLES), cols)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_duplicate_readings(spark, sf):
    got = C.duplicate_readings(_load(spark, sf, "meters"))
    cols = ["tbname", "ts", "n_rows", "n_versions"]
    assert got.columns == cols
    assert_same_rows(got, duckdb_answer(C.DUPLICATE_READINGS_SQL, data_dir(sf), TABLES), cols)


def test_first_tags_prefers_non_null_then_smallest(spark):
    t0 = dt.datetime(2024, 3, 1)
    rows = [
        ("a", t0, None, "zeta"),
        ("a", t0, 3, "beta"),
        ("a", t0, 3, "alpha"),
        ("a", t0 + dt.timedelta(seconds=-1), None, None),
        ("b", t0, 2, None),
        ("b", t0, 2, "x"),
    ]
    df = spark.createDataFrame(rows, "tbname string, ts timestamp, groupid int, location string")
    got = {r.tbname: (r.groupid, r.location, r.n_readings) for r in C.first_tags(df).collect()}
    assert got == {"a": (None, None, 4), "b": (2, "x", 2)}
