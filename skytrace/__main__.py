"""Run one job from the command line.

    python -m skytrace <job> <tables_dir> [--output PATH] [--show N] [--master URL]

``job`` is the name of a function in ``skytrace.plans`` (feed_reports,
position_reports, receiver_reports, stream_reports or operator_jobs) taking
``(spark, tables_dir)``.  The result is written as Parquet to ``--output``
when given, else its first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from skytrace.plans import feed_reports, operator_jobs, position_reports, receiver_reports, stream_reports
from skytrace.session import build_session

MODULES = (feed_reports, position_reports, receiver_reports, stream_reports, operator_jobs)


def find_job(name: str):
    """The job function called ``name``, or None."""
    for module in MODULES:
        fn = getattr(module, name, None)
        if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_"):
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]:
                return fn
    return None


def job_names() -> list[str]:
    return sorted(name for module in MODULES for name, _ in inspect.getmembers(module, inspect.isfunction)
                  if find_job(name) is not None)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m skytrace", description="Run one skytrace job.")
    parser.add_argument("job", help="job name, e.g. category_counts; 'list' prints all")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--output", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(job_names()))
        return 0
    job = find_job(args.job)
    if job is None or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; run with 'list' to see the jobs")
    spark = build_session(app_name=f"skytrace-{args.job}", master=args.master)
    result = job(spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
