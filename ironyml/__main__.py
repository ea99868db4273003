"""Run one job from the command line.

    python -m ironyml <job> <table_root> [--output PATH] [--show N]

``<job>`` is any function of ``ironyml.jobs`` (``audits``, ``corpus``, ``features``,
``models`` or ``ingest``), for example ``train_select_evaluate`` or
``score_new_text``. With ``--output`` the result is written as Parquet to a
new folder at PATH (an existing folder is never replaced); otherwise the
first N rows are shown. The Spark session comes from the environment, so the
same command works under ``spark-submit``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from ironyml.jobs import audits, corpus, features, ingest, models

JOB_MODULES = (audits, corpus, features, ingest, models)


def _is_job(module, name: str, f) -> bool:
    """Public functions of a job module that return a DataFrame."""
    if name.startswith("_") or not inspect.isfunction(f) or f.__module__ != module.__name__:
        return False
    return inspect.signature(f).return_annotation in ("DataFrame", DataFrame)


def job_names() -> list[str]:
    return sorted(n for m in JOB_MODULES for n, f in vars(m).items() if _is_job(m, n, f))


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and name in job_names():
            return job
    raise SystemExit(f"unknown job {name!r}; jobs: {', '.join(job_names())}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ironyml", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. train_select_evaluate")
    parser.add_argument("table_root", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"ironyml {args.job}").getOrCreate()
    result = job(spark, args.table_root)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
