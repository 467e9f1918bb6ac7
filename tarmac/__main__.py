"""Run one job from the command line.

    python -m tarmac <job> <table_folder> [--out FOLDER] [--show N] [--write FOLDER] [--master URL]

Lists the jobs with ``python -m tarmac --list``.  ``--write`` stores the
result as Parquet; ``--show`` prints the first rows.
"""

from __future__ import annotations

import argparse
import inspect

from tarmac import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tarmac", description="Run a tarmac job on a folder of raw tables.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet datasets")
    parser.add_argument("--out", help="folder for the job's own output, where it writes any")
    parser.add_argument("--write", help="store the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list or not args.job:
        for name in sorted(found):
            doc = (found[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return
    if args.job not in found or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing table folder; see --list")

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"tarmac-{args.job}").config("spark.sql.session.timeZone", "UTC")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    fn = found[args.job]
    kwargs = {"out": args.out} if args.out and "out" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.tables, **kwargs)
    if args.write:
        result.write.mode("overwrite").parquet(args.write)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
