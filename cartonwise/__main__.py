"""Command line: run the weekly jobs for one run date.

    python -m cartonwise predict --input /data/parcels/current --as-of 2025-06-16
    python -m cartonwise costs   --input /data/parcels/current
    python -m cartonwise drift   --input /data/parcels/current
    python -m cartonwise predict --database jdbc:sqlserver://host --option user=etl --reports /data/drop

Outputs go to a folder per input data set under the session's ``spark.checkpoint.dir`` (pass
``--conf spark.checkpoint.dir=...`` to spark-submit), or under ``--output`` when given.
"""

from __future__ import annotations

import argparse

from cartonwise.config import RunConfig, add_months, as_date
from cartonwise.plans import runs
from cartonwise.plans.workspace import workspace
from cartonwise.session import build_session
from cartonwise.sources.database import Database
from cartonwise.sources.tables import InputTables
from cartonwise.sources.xlsx import report_files

JOBS = {
    "predict": runs.weekly_prediction_run,
    "costs": runs.weekly_cost_run,
    "drift": runs.weekly_drift_run,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cartonwise", description="Weekly parcel weight and box jobs")
    parser.add_argument("job", choices=sorted(JOBS))
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--input", help="folder holding the input tables as <name>.parquet")
    source.add_argument("--database", help="JDBC address of the database holding the input tables")
    parser.add_argument("--option", action="append", default=[], metavar="NAME=VALUE", help="database option, such as user or driver")
    parser.add_argument("--reports", help="drop folder of postage workbooks (with --database)")
    parser.add_argument("--as-of", default=None, help="run date, YYYY-MM-DD (default 2025-06-16)")
    parser.add_argument("--output", default=None, help="job folder (default: under spark.checkpoint.dir)")
    args = parser.parse_args(argv)

    spark = build_session()
    cfg = RunConfig(as_of=as_date(args.as_of))
    folder = args.output or workspace(spark, args.input or args.database, "weekly")
    inputs = InputTables(spark, args.input or "")
    if args.database:
        first_day = add_months(cfg.as_of, -cfg.order_months)
        inputs.database = Database(args.database, dict(o.split("=", 1) for o in args.option), first_day=first_day, last_day=cfg.as_of)
    if args.reports:
        inputs = inputs.with_table("usps_report_files", report_files(spark, args.reports))
    rows = JOBS[args.job](inputs, folder, cfg).count()
    print(f"{args.job}: {rows} rows for {cfg.as_of.isoformat()} in {folder}")


if __name__ == "__main__":
    main()
