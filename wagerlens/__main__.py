"""Command-line runner: ``python -m wagerlens list`` or ``python -m wagerlens run JOB ...``.

``run`` reads the source tables of ``--base`` (a folder of
``<table>.parquet``), runs the job as of ``--now`` (local wall-clock time)
and writes the result as Parquet to ``--out``, or prints a sample when no
output folder is given.
"""

from __future__ import annotations

import argparse
import sys

from wagerlens.plans import (
    account_jobs,
    daily_jobs,
    ingest_jobs,
    ledger_jobs,
    model_jobs,
    pipeline,
    review_jobs,
    study_jobs,
    upkeep_jobs,
)
from wagerlens.plans.common import NOW_SETTING
from wagerlens.session import build_session
from wagerlens.sources.tables import JOBS_SETTING

MODULES = (daily_jobs, ledger_jobs, account_jobs, review_jobs, ingest_jobs, model_jobs, study_jobs, upkeep_jobs, pipeline)


def jobs() -> dict:
    """Every runnable job by name (the function name without ``_job``)."""
    found = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_job") and not attr.startswith("_"):
                found[attr[: -len("_job")]] = getattr(module, attr)
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wagerlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--base", required=True, help="folder holding <table>.parquet source tables")
    run.add_argument("--out", help="write the result here as Parquet (replacing it)")
    run.add_argument("--now", help="reporting moment, local wall-clock time, e.g. '2024-07-01 09:00:00'")
    run.add_argument("--jobs-dir", help="shared folder in which jobs keep their tables from run to run")
    run.add_argument("--master", help="Spark master, when not set by spark-submit")
    run.add_argument("--shuffle-partitions", type=int)
    args = parser.parse_args(argv)

    table = jobs()
    if args.command == "list":
        for name, fn in table.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in table:
        print(f"unknown job {args.job!r}; see `python -m wagerlens list`", file=sys.stderr)
        return 2
    settings = {NOW_SETTING: args.now, JOBS_SETTING: args.jobs_dir}
    extra = {name: value for name, value in settings.items() if value}
    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions, extra=extra)
    result = table[args.job](spark, args.base)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
