"""Run one job over a folder of meter tables and write its result.

    python -m tagseries JOB TABLES_DIR OUTPUT [--master URL] [--conf KEY=VALUE ...]

JOB is a function of ``tagseries.plans.jobs`` (for example
``weekly_growth_rate`` or ``ingest_meter_batches``); OUTPUT receives the
result as Parquet. The session's ``spark.checkpoint.dir`` names the shared
folder for tables, sinks and checkpoints the job writes.
"""

from __future__ import annotations

import argparse
import inspect

from tagseries.plans import jobs
from tagseries.session import build_session


def job_names() -> list[str]:
    """Names of the runnable jobs: public functions of (spark, tables_dir)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_") or name == "table":
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tagseries", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir")
    parser.add_argument("output")
    parser.add_argument("--master", default=None)
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    args = parser.parse_args(argv)
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(args.master, f"tagseries-{args.job}", **conf)
    getattr(jobs, args.job)(spark, args.tables_dir).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
