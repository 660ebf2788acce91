"""Run one job over a data folder and write its result as Parquet.

    python -m streamlens list
    python -m streamlens run daily_item_leaderboard /data/events /data/out/leaderboard
"""

from __future__ import annotations

import argparse
import inspect
import sys

from streamlens.plans import (
    bands, cars, changes, colors, feeds, guitars, lines, mileage, purchase_lines, purchases, sales, topics,
)

_MODULES = [purchases, changes, sales, purchase_lines, lines, colors, cars, mileage, bands, guitars, feeds, topics]


def jobs() -> dict:
    """Public ``job(spark, data_dir)`` functions of the plan modules, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith(("_", "start_")):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="streamlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding <table>.parquet files")
    run.add_argument("out", help="Parquet folder for the result")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(jobs().items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"streamlens-{args.job}").getOrCreate()
    jobs()[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
