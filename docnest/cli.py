"""Command line: list the jobs, or run one over a folder of tables.

    python -m docnest list
    python -m docnest run top_courses --tables /data/university --show 20
    python -m docnest run monthly_enrollments --tables /data/university --out /data/reports/monthly

A job reads ``<table>.parquet`` files from ``--tables`` and runs with its default
parameters; the result is shown, or written as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from docnest import streaming
from docnest.plans import (
    analytics,
    approximate,
    audiences,
    collections,
    copies,
    generate,
    graph,
    layout,
    migrate,
    migration,
    people,
    quality,
    recommend,
    reports,
)

_MODULES = (migrate, migration, analytics, collections, layout, copies, quality, people, recommend, reports, graph, approximate,
            audiences, generate, streaming.enrollments)


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ``<name>_job(spark, tables_dir)`` function, by name."""
    jobs = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                jobs[name[: -len("_job")]] = fn
    return dict(sorted(jobs.items()))


def describe(name: str, job: Callable) -> str:
    """First sentence of the job's docstring, or of the function it wraps."""
    module = sys.modules[job.__module__]
    for fn in (job, getattr(module, name, None)):
        doc = inspect.getdoc(fn) if fn is not None else None
        if doc:
            paragraph = " ".join(doc.split("\n\n")[0].split())
            end = paragraph.find(". ")
            return paragraph if end < 0 else paragraph[: end + 1]
    return ""


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="docnest", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--out", help="write the result here as Parquet instead of showing it")
    run.add_argument("--show", type=int, default=20, help="rows to show")
    run.add_argument("--master", default=None, help="Spark master; default: the session's")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            print(f"{name:36s} {describe(name, fn)}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see 'docnest list'", file=sys.stderr)
        return 2
    from docnest.session import build_session

    active = SparkSession.getActiveSession()
    spark = active if active is not None and not args.master else build_session(args.master or "local[*]")
    result = jobs[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0
