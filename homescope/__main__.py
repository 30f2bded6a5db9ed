"""Run one job from the command line.

    python -m homescope list
    python -m homescope <job> <source_dir> [--out PATH] [--show N] [--master URL] [--cluster]
                        [--state PATH]

The job reads the tables under ``source_dir``; its result is written as
Parquet to ``--out`` (which must not exist yet) and/or its first rows shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from homescope import jobs
from homescope.session import CLUSTER_CONF, get_spark


def job_names() -> list[str]:
    """Public functions of ``homescope.jobs`` taking (spark, source_dir)."""
    out = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]:
            out.append(name)
    return sorted(out)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m homescope")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("source_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=0, help="print the first N rows")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--cluster", action="store_true",
                        help="apply the large-cluster settings of homescope.session.CLUSTER_CONF")
    parser.add_argument("--state", help="folder in which streams and stores keep what they have "
                        "read; name it again to go on from there")
    args = parser.parse_args(argv)
    names = job_names()
    if args.job == "list":
        for name in names:
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in names or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing source_dir; try 'list'")
    job = getattr(jobs, args.job)
    if args.state and "state_dir" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} keeps no state")
    owned = SparkSession.getActiveSession() is None
    if args.cluster:
        spark = get_spark(args.master, shuffle_partitions=None, extra=CLUSTER_CONF)
    else:
        spark = get_spark(args.master)
    df = job(spark, args.source_dir, **({"state_dir": args.state} if args.state else {}))
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(df.count())
    if owned:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
