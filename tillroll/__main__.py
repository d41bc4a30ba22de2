"""Run one job from the command line.

    python -m tillroll JOB DATA_DIR [--out PATH] [--show N]
    spark-submit --py-files tillroll.zip -m tillroll ...   (or a wrapper script)

JOB is the name of a job function in ``tillroll.jobs`` (``python -m tillroll
--list`` prints them). The result is written as Parquet to ``--out`` or its
first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import tillroll.jobs


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    found = {}
    for info in pkgutil.iter_modules(tillroll.jobs.__path__):
        module = importlib.import_module(f"tillroll.jobs.{info.name}")
        for name, fn in vars(module).items():
            if (
                inspect.isfunction(fn)
                and fn.__module__ == module.__name__
                and not name.startswith("_")
                and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
            ):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillroll", description="Run one tillroll job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--ui", action="store_true", help="serve the Spark web UI while the job runs")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            print(f"{name:40s} {(jobs[name].__doc__ or '').strip().splitlines()[0] if jobs[name].__doc__ else ''}")
        return
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR; use --list")
    builder = SparkSession.builder.appName(f"tillroll-{args.job}")
    spark = builder.config("spark.ui.enabled", "true" if args.ui else "false").getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
