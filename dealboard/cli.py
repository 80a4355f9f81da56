"""Run one job from the command line, e.g. under ``spark-submit``.

    python -m dealboard daily_deal_fact --tables /data/merchant \\
        --set day=2024-01-19 --set zone=Asia/Ho_Chi_Minh --set store_dir=/warehouse/daily_deal_facts \\
        --output /exports/daily_deal_fact

Every job takes the session and the tables folder; ``--set name=value`` fills
its other parameters (whole numbers become integers). The result is written as
Parquet to ``--output``, or its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from dealboard.plans import (
    check_jobs,
    fact_jobs,
    load_jobs,
    merchant_jobs,
    publication_jobs,
    repair_jobs,
    report_jobs,
    stream_jobs,
    summary_jobs,
)
from dealboard.session import build_session

JOB_MODULES = (
    fact_jobs, repair_jobs, report_jobs, publication_jobs, merchant_jobs, summary_jobs, check_jobs, load_jobs, stream_jobs,
)


def available_jobs() -> dict:
    """Public job functions: those whose first two parameters are the session and tables folder."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"] and all(
                p.default is not inspect.Parameter.empty
                for p in list(inspect.signature(fn).parameters.values())[2:]
            ):
                jobs[name] = fn
    return jobs


def parse_value(text: str):
    if text.lower() == "none":
        return None
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="dealboard", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--cluster", action="store_true", help="apply the large-cluster settings")
    parser.add_argument("--explain", action="store_true", help="print the formatted plan of the result")
    args = parser.parse_args(argv)
    params = {}
    for item in args.set:
        name, _, value = item.partition("=")
        params[name] = parse_value(value)
    spark = build_session(cluster=args.cluster)
    result = jobs[args.job](spark, args.tables, **params)
    if args.explain:
        result.explain("formatted")
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
