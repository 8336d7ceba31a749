"""Single odd values, made up for these tests, neither fail nor slip through."""

import datetime as dt

import pytest
from tagseries.sources.batches import batch_rejects

READING = "tbname string, ts timestamp, current float, voltage int, phase float, groupid int, location string"


def test_batches_with_odd_values(spark):
    base = {"sent_at": dt.datetime(2024, 3, 1), "tbname": "d1", "groupid": "1", "location": "x", "current": "10", "phase": "1"}
    odd = [("1709251200000", "220\n"), ("9223372036854775807", "220"), ("1709251200000\n", "220"), ("1709251200000", " 220\t")]
    rows = [base | {"batch_id": i, "row_no": 0, "ts": ts, "voltage": v} for i, (ts, v) in enumerate(odd)]
    raw = spark.createDataFrame(rows, "batch_id long, row_no int, sent_at timestamp, tbname string, groupid string, location string, ts string, current string, voltage string, phase string")
    assert {(r.batch_id, r.reason) for r in batch_rejects(raw).collect()} == {(0, "bad_number"), (1, "bad_ts"), (2, "bad_ts")}
