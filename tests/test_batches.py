import pytest

from tagseries.plans import jobs
from tagseries.sources import batches as B
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, duckdb_answer

COLS = ["tbname", "ts", "current", "voltage", "phase", "groupid", "location"]
TABLES = ["meter_batches", "meter_series"]


def _t(spark, sf, name):
    return spark.read.parquet(f"{data_dir(sf)}/{name}.parquet")


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_rejects(spark, sf):
    got = B.batch_rejects(_t(spark, sf, "meter_batches"))
    assert got.columns == ["batch_id", "row_no", "reason"]
    assert_same_rows(got, duckdb_answer(B.BATCH_REJECTS_SQL, data_dir(sf), TABLES), got.columns)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_ingested_readings(spark, sf):
    got = B.ingested_readings(_t(spark, sf, "meter_batches"), _t(spark, sf, "meter_series"))
    assert got.columns == COLS
    assert_same_rows(got, duckdb_answer(B.INGESTED_READINGS_SQL, data_dir(sf), TABLES), COLS)


def test_reasons_in_rule_order(spark):
    # Made-up raw rows, one per rule, plus a valid one.
    rows = [
        (1, 0, "", "1", "x", "1709251200000", "10.1", "220", "1.0"),
        (1, 1, "d1", "1", "x", " ", "10.1", "220", "1.0"),
        (1, 2, "d1", "1", "x", "17O9", "n/a", "220", "1.0"),
        (1, 3, "d1", "1", "x", "1709251200000", "10.1", "221.5", "1.0"),
        (1, 4, "d1", "1", "x" * 25, "1709251200000", "10.1", "220", "1.0"),
        (1, 5, "d1", " 7\t", "x", "\t1709251200000 ", " 10.1 ", "  ", ""),
        (2, 0, "d2", "3", "y", "1709251200000", "10.1", "220", "1.0"),
    ]
    schema = "batch_id bigint, row_no int, tbname string, groupid string, location string, ts string, current string, voltage string, phase string"
    raw = spark.createDataFrame(rows, schema).selectExpr("*", "timestamp'2024-03-01 00:00:00' AS sent_at")
    got = {(r.batch_id, r.row_no): r.reason for r in B.batch_rejects(raw).collect()}
    assert got == {
        (1, 0): "missing_tbname",
        (1, 1): "missing_ts",
        (1, 2): "bad_ts",
        (1, 3): "bad_number",
        (1, 4): "location_too_long",
        (1, 5): None,
    }
    out = B.ingested_readings(raw, spark.createDataFrame([], "tbname string, groupid int, location string"))
    assert [(r.tbname, r.groupid, r.voltage) for r in out.collect()] == [("d2", 3, 220)]


RAW = "batch_id bigint, row_no int, tbname string, groupid string, location string, ts string, current string, voltage string, phase string"


def _raw(spark, *rows):
    # Made-up raw rows: batch, position, time in days and voltage.
    full = [(b, n, f"d{b}", "1", "x", str(day * 86_400_000), "1.5", volts, "0.5") for b, n, day, volts in rows]
    return spark.createDataFrame(full, RAW).selectExpr("*", "timestamp'2024-03-01 00:00:00' AS sent_at")


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_recovered_batches(spark, sf):
    got = jobs.recover_rejected_batches(spark, data_dir(sf), f"t_recovered_{sf.replace('.', '')}")
    assert got.columns == COLS
    assert_same_rows(got, duckdb_answer(B.RECOVERED_READINGS_SQL, data_dir(sf), TABLES), COLS)
