"""Command line: list the jobs, or run one over a folder of raw tables and write its result.

    python -m creatorlens list
    python -m creatorlens run top_campaigns --input /data/raw --output /data/reports/top_campaigns
    spark-submit --master yarn -m creatorlens run dashboard_refresh --input /data/raw --output /data/manifest

The session comes from the environment (``spark-submit`` settings or a local
default); results are written as Parquet or headed CSV to a new folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from creatorlens.plans import jobs

_HELPERS = {"warehouse", "export", "executive_view", "campaign_view", "value_view", "audience_view", "growth_view"}


def job_names() -> list[str]:
    """Every job in ``creatorlens.plans.jobs`` that takes (spark, folder)."""
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in _HELPERS
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="creatorlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the available jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job", choices=job_names())
    run.add_argument("--input", required=True, help="folder holding <table>.parquet or <table>.csv for the five raw tables")
    run.add_argument("--input-format", choices=("parquet", "csv"), default="parquet")
    run.add_argument("--output", required=True, help="new folder for the result")
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0

    from creatorlens.session import build_session
    from creatorlens.sources import INPUT_FORMAT, export_csv, write_parquet

    spark = build_session(app_name=f"creatorlens-{args.job}")
    spark.conf.set(INPUT_FORMAT, args.input_format)
    result = getattr(jobs, args.job)(spark, args.input)
    if args.format == "csv":
        export_csv(result, args.output)
    else:
        write_parquet(result, args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
