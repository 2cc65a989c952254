"""Command line: run one job over a folder of input tables and show or save its result.

    python -m tripyard daily_trends /data/trips
    python -m tripyard backfill_months /data/trips --output /data/out/backfill --format parquet
    python -m tripyard --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tripyard import jobs
from tripyard.session import build_session


def available_jobs() -> dict:
    """Jobs of ``tripyard.jobs`` that take (spark, folder), by name."""
    found = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", None) != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "folder"]:
            found[name] = fn
    return found


def main(argv=None) -> int:
    """Parse arguments, run one job and show or write its result; returns the exit status."""
    parser = argparse.ArgumentParser(prog="tripyard", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding the input tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--output", help="write the result to this new folder instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--rows", type=int, default=50, help="rows to show")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if not args.job or not args.folder or args.job not in registry:
        parser.print_usage()
        return 2
    spark = build_session(f"tripyard-{args.job}")
    result = registry[args.job](spark, args.folder)
    if args.output:
        writer = result.write.mode("errorifexists").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.save(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
