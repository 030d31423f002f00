"""Command line: build the reports, or run one named job.

    python -m lotshift reports TABLES_DIR [--preset script|notebook] [--borough MN] [--stock-year 2017]
                              [--focus-zone NAME ...]
    python -m lotshift job NAME TABLES_DIR [--show N]

Uses the active Spark configuration (``spark-submit`` options or
``PYSPARK_SUBMIT_ARGS``); tables are written to the session catalog.
"""

from __future__ import annotations

import argparse
import inspect

from lotshift import jobs
from lotshift.config import preset
from lotshift.session import build_session

# Helpers of the jobs module that are not jobs themselves.
_NOT_JOBS = {"raw_panel", "lot_panel", "zone_layer", "updates", "listed"}


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in _NOT_JOBS and params[:2] == ["spark", "tables_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lotshift", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    reports = sub.add_parser("reports", help="build and write the four reports")
    reports.add_argument("tables_dir")
    reports.add_argument("--preset", default="script", choices=["script", "notebook"])
    reports.add_argument("--borough")
    reports.add_argument("--stock-year", type=int)
    reports.add_argument("--focus-zone", action="append", metavar="NAME", help="neighborhood to report on; repeat for several")
    one = sub.add_parser("job", help="run one named job and show its first rows")
    one.add_argument("name", choices=job_names())
    one.add_argument("tables_dir")
    one.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "reports":
        changes = {}
        if args.borough:
            changes["borough"] = args.borough
        if args.stock_year:
            changes["stock_year"] = args.stock_year
        if args.focus_zone:
            changes["focus_zones"] = tuple(args.focus_zone)
        rules = preset(args.preset).with_(**changes)
        jobs.run_all_reports(spark, args.tables_dir, rules).show(truncate=False)
    else:
        getattr(jobs, args.name)(spark, args.tables_dir).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
