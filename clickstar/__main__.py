"""Run one job from the command line.

    python -m clickstar list
    python -m clickstar run top_products /data/shop --day 2025-02-14 --show 20
    python -m clickstar run fact_event /data/shop --out /data/out/facts

``--out`` writes the result as Parquet (overwriting that folder); otherwise
the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from clickstar.plans import jobs, load_jobs


def available_jobs() -> dict:
    found = {}
    for module in (jobs, load_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                found[name[: -len("_job")]] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m clickstar")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--day", help="report day yyyy-MM-dd, or 'today'")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    fn = registry[args.job]
    kwargs = {}
    if args.day is not None:
        if "day" not in inspect.signature(fn).parameters:
            parser.error(f"{args.job} takes no day")
        kwargs["day"] = None if args.day == "today" else args.day

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"clickstar-{args.job}").getOrCreate()
    result = fn(spark, args.tables_dir, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
