import datetime as dt

from pyspark.sql import functions as F

from tagseries.plans import jobs
from tests.conftest import data_dir

SCHEMA = "tbname string, ts timestamp, current float, voltage int, phase float, groupid int, location string"


def test_topic_query_over_readings(spark):
    d = data_dir("sf0.01")
    got = jobs.topic_query(spark, d)
    want = spark.read.parquet(f"{d}/meters.parquet").where(F.col("voltage") >= 220).select("ts", "voltage", "location")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_demo_run_scans_and_drains_the_written_readings(spark):
    got = jobs.meter_demo_run(spark, data_dir("sf0.001"), name="t_demo")
    assert got.count() == spark.table("t_demo").count() > 0
