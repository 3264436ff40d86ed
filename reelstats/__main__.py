"""Command-line runner: ``python -m reelstats JOB FOLDER [--out DIR] [--show N]``.

Runs one job over a folder of Parquet tables, or of delimited text files, and either writes its result as Parquet to
``--out`` or prints the first rows.  ``python -m reelstats --list`` lists the jobs."""

from __future__ import annotations

import argparse
import inspect

from reelstats.plans import catalog, files, logs, messages, models, profiles, reports, snapshots, streams
from reelstats.session import build_session

MODULES = [reports, profiles, catalog, files, logs, snapshots, messages, streams, models]


def jobs() -> dict:
    """Every job of the plan modules that needs no more than a session and a folder."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            needed = [p.name for p in inspect.signature(fn).parameters.values() if p.default is p.empty]
            if fn.__module__ == module.__name__ and needed in (["spark", "tables_dir"], ["spark", "root"]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one job."""
    parser = argparse.ArgumentParser(prog="reelstats", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?", help="folder of tables, or of log files for the jobs that read these")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--partitions", type=int, default=200, help="spark.sql.shuffle.partitions")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing FOLDER; use --list")
    spark = build_session(args.master, shuffle_partitions=args.partitions)
    result = available[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
