"""Live reports over logs that are cut, repeated and resumed in any way."""

import random
import time

import pytest
from pyspark.sql import functions as F

from tagseries.session import new_run_dir
from tagseries.streaming import live
from tagseries.streaming.positions import POSITIONS_SCHEMA, SPAN, advanced, unread
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, duckdb_answer

TOPIC = "topic_meters"


def _messages(spark, sf):
    return spark.read.parquet(f"{data_dir(sf)}/meter_messages.parquet")


def _deliver(messages, log):
    messages.coalesce(1).write.mode("append").parquet(log)


def test_odd_messages(spark):
    for report, sql in [(live.SERIES_STATUS, live.SERIES_STATUS_SQL), (live.GROUP_HOURS, live.GROUP_HOURS_SQL)]:
        found = live.caught_up(spark, f"{data_dir('odd')}/meter_messages.parquet", TOPIC, new_run_dir(spark, "live"), report)
        assert_same_rows(found, duckdb_answer(sql, data_dir("odd"), ["meter_messages"]), found.columns)


def test_old_versions_go(spark, monkeypatch):
    monkeypatch.setattr(live, "KEPT_VERSIONS", 2)
    messages, root = _messages(spark, "sf0.001").limit(60), new_run_dir(spark, "live")
    for part in range(5):
        _deliver(messages.where(F.col("msg_offset") % 5 == part), f"{root}/log")
    live.caught_up(spark, f"{root}/log", TOPIC, f"{root}/group", live.SERIES_STATUS, "0 seconds", max_files_per_trigger=1)
    versions = spark.read.parquet(f"{root}/group/totals").select("version").distinct().collect()
    assert sorted(r.version for r in versions) == [3, 4]


def test_positions_in_any_order(spark):
    rng = random.Random(4)
    offsets = {0: list(range(2 * SPAN)), 1: [*range(SPAN + 5), *range(SPAN + 9, SPAN + 40)], 2: [3, 4, 5 * SPAN]}
    log = [(v, o) for v, own in offsets.items() for o in own]
    rng.shuffle(log)
    positions, read = spark.createDataFrame([], POSITIONS_SCHEMA), []
    for part in (log[:50_000], log[40_000:], log[:100]):
        new = unread(spark.createDataFrame([("t", *m) for m in part], "topic string, vgroup int, msg_offset bigint"), positions)
        read += [(r.vgroup, r.msg_offset) for r in new.collect()]
        positions = spark.createDataFrame(advanced(positions, new).collect(), POSITIONS_SCHEMA)
    assert sorted(read) == sorted(log)
    got = {r.vgroup: r.position for r in positions.collect()}
    assert got == {0: 2 * SPAN, 1: SPAN + 5, 2: 0}
    assert positions.where("vgroup = 0").count() == 1
