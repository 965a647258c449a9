"""Run one ready-made job and write its result as Parquet.

    python -m quoteloom JOB TABLES_DIR OUTPUT_DIR
    python -m quoteloom --list

JOB is a function of ``quoteloom.plans.jobs`` taking (spark, tables_dir).
The session comes from ``SparkSession.builder.getOrCreate()``, so
``spark-submit`` options and cluster settings apply as usual.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from quoteloom.plans import jobs


def available_jobs() -> dict[str, object]:
    return {
        name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quoteloom", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    if args.job not in registry or not args.tables_dir or not args.output_dir:
        parser.error("give a job from --list, a tables folder and an output folder")
    spark = SparkSession.builder.appName(f"quoteloom-{args.job}").getOrCreate()
    registry[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.output_dir)


if __name__ == "__main__":
    main()
