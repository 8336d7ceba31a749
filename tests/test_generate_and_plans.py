import re

import pytest

from tagseries.operators import catalog
from tagseries.plans import jobs
from tagseries.sources.generate import generate_readings
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, duckdb_answer

# The generator's rows stated as DuckDB SQL.
GENERATED_SQL = """
SELECT 'd' || (id // 21) AS tbname,
       CAST(id // 21 AS INT) AS groupid,
       'location' || (id // 21) AS location,
       epoch_ms(1700000000001 + id % 21) AS ts,
       CAST(10 + CAST('0x' || substr(md5('42:current:' || id), 1, 8) AS BIGINT) % 100 * 1e-2 AS FLOAT) AS "current",
       CAST(210 + CAST('0x' || substr(md5('42:voltage:' || id), 1, 8) AS BIGINT) % 20 AS INT) AS voltage,
       CAST(1 + CAST('0x' || substr(md5('42:phase:' || id), 1, 8) AS BIGINT) % 100 * 1e-4 AS FLOAT) AS phase
FROM range(2100) t(id)
"""
COLS = ["tbname", "groupid", "location", "ts", "current", "voltage", "phase"]


def test_generated_readings_match_sql_at_any_partitioning(spark):
    want = duckdb_answer(GENERATED_SQL, data_dir("sf0.001"), [])
    for parts in (1, 7):
        assert_same_rows(generate_readings(spark, 100, 21, num_partitions=parts), want, COLS)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_series_filter_reaches_the_scan(spark):
    plan = _plan(jobs.series_filter(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(tbname), EqualTo(tbname,d0)]" in plan


def test_catalog_joins_broadcast_the_catalog(spark):
    d = data_dir("sf0.01")
    plan = _plan(catalog.attach_tags(spark.read.parquet(f"{d}/meters.parquet"), spark.read.parquet(f"{d}/meter_series.parquet")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize(
    "name",
    ["weekly_growth_rate", "measure_percent_change", "register_new_series", "attach_tags", "tag_conflicts",
     "duplicate_readings", "consumer_group_lag", "batch_rejects", "series_exists_count"],
)
def test_no_python_in_plans(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas", plan)
