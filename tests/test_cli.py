import pyarrow.parquet as pq

from tagseries.__main__ import job_names, main
from tests.conftest import data_dir


def test_every_job_is_runnable_by_name():
    names = job_names()
    assert {"weekly_growth_rate", "ingest_meter_batches", "drain_meter_topic", "consumer_group_lag"} <= set(names)
    assert "table" not in names


def test_cli_writes_the_result(spark, tmp_path):
    out = str(tmp_path / "growth")
    main(["format_series_names", data_dir("sf0.001"), out])
    assert pq.read_table(out).column_names == ["groupid", "tbname", "location"]


def test_shuffle_partitions_follow_input_size():
    from tagseries.session import shuffle_partitions_for

    assert shuffle_partitions_for(0) == 200
    assert shuffle_partitions_for(20 * 2**40) == 20 * 2**40 // (256 * 2**20)
    assert shuffle_partitions_for(10**18) == 100_000
