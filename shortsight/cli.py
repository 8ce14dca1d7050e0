"""Command line: list the jobs, run one, or run the hourly build.

    python -m shortsight list
    python -m shortsight run short_daily_gains --source /data/raw --out /data/marts/gains
    python -m shortsight hourly --source /data/raw --state /data/state
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shortsight.plans import (
    brand_report,
    build,
    changes,
    channels,
    checks,
    clip_age,
    comments,
    gains,
    metrics,
    videos,
    youtube,
)
from shortsight.session import build_session
from shortsight.streaming import jobs as streaming_jobs

_MODULES = (videos, metrics, gains, clip_age, youtube, channels, comments, checks, build, changes, brand_report,
            streaming_jobs)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ``run_<name>`` job of the package, by name."""
    found = {}
    for module in _MODULES:
        for attr in dir(module):
            if attr.startswith("run_"):
                found[attr[4:]] = getattr(module, attr)
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shortsight", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master; the cluster's when omitted")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("name")
    run.add_argument("--source", required=True, help="folder holding <table>.parquet for each raw table")
    run.add_argument("--out", help="write the result here as Parquet instead of showing it")
    hourly = sub.add_parser("hourly", help="history snapshot, every mart, every check")
    hourly.add_argument("--source", required=True)
    hourly.add_argument("--state", help="state folder; one below spark.checkpoint.dir by default")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in jobs().items():
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    spark = build_session(args.master)
    if args.command == "run":
        result = jobs()[args.name](spark, args.source)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(20, truncate=False)
        return 0
    report = build.hourly_build(spark, args.source, args.state)
    rows = report.collect()
    for r in rows:
        print(f"{r['check_name']:36s} {r['failing_rows']:>10d} {'pass' if r['passed'] else 'FAIL'}")
    return 0 if all(r["passed"] for r in rows) else 1
