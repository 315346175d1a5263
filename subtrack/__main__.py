"""Command-line entry points for the scheduled jobs.

    python -m subtrack weekly --tables DIR --run-date 2026-12-28 [--start rolling_35_day|DATE]
                              [--end DATE] --target-root DIR [--env dev|prod]
    python -m subtrack transitions --tables DIR [--out DIR]
    python -m subtrack last-touch --tables DIR [--out DIR]
    python -m subtrack portfolio --tables DIR [--out DIR]
    python -m subtrack retention --tables DIR [--out DIR]

Each command runs on the active Spark session (``spark-submit`` provides one).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from subtrack.plans import last_touch, orders, portfolio, retention, weekly
from subtrack.session import configure


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="subtrack")
    sub = p.add_subparsers(dest="job", required=True)
    w = sub.add_parser("weekly", help="weekly channel attribution run")
    w.add_argument("--tables", required=True)
    w.add_argument("--run-date", required=True)
    w.add_argument("--start", default="rolling_35_day")
    w.add_argument("--end", help="last day of the run, for backfills")
    w.add_argument("--env", default="dev", choices=weekly.ENVIRONMENTS)
    w.add_argument("--target-root", required=True)
    for name in ("transitions", "last-touch", "portfolio", "retention"):
        r = sub.add_parser(name, help=f"full rebuild of the {name} tables")
        r.add_argument("--tables", required=True)
        r.add_argument("--out")
    args = p.parse_args(argv)
    spark = configure(SparkSession.builder.getOrCreate())
    if args.job == "weekly":
        run = weekly.run_with_status(spark, args.tables, args.run_date, args.target_root,
                                     args.start, args.env, end=args.end)
        print(f"run {run.run_date}: status {run.status}, snapshot {run.snapshot}")
        for row in run.reconciliation.select("line").collect():
            print(row.line)
        print("slices without a model:")
        run.skipped.show(1000, truncate=False)
        return 0
    builds = {"transitions": orders.order_transitions_build,
              "last-touch": last_touch.last_touch_by_order_build,
              "portfolio": portfolio.portfolio_cross_sell_build,
              "retention": retention.retention_island_rebuild}
    builds[args.job](spark, args.tables, out_dir=args.out)
    if args.job == "last-touch":
        last_touch.last_touch_by_action_build(spark, args.tables, out_dir=args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
