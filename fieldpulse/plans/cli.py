"""Command line: one batch run over a landing area.

    python -m fieldpulse.plans.cli --raw_dir RAW --processed_dir STORE \\
        --report_path REPORT [--ledger_path LEDGER] [--tables]

RAW is a directory of landed Parquet files, or, with ``--tables``, a folder
holding the ``landing_files`` and ``readings`` tables. The ledger defaults to
``<processed_dir>/_ledger``. Prints the numbers of stored rows and accepted
files, and each new file that failed with its reason.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from fieldpulse.plans.batch import run_batch
from fieldpulse.session import use_utc
from fieldpulse.sources.directory import catalog_directory
from fieldpulse.sources.landing import landing_from_tables
from fieldpulse.sources.ledger import read_ledger


def parse_args(argv=None) -> argparse.Namespace:
    p = argparse.ArgumentParser(description="Ingest, transform, report on and store new landed readings.")
    p.add_argument("--raw_dir", required=True)
    p.add_argument("--processed_dir", required=True)
    p.add_argument("--report_path", required=True)
    p.add_argument("--ledger_path", default=None)
    p.add_argument("--tables", action="store_true", help="raw_dir holds landing_files and readings tables")
    return p.parse_args(argv)


def main(argv=None) -> int:
    args = parse_args(argv)
    spark = use_utc(SparkSession.builder.appName("fieldpulse-batch").getOrCreate())
    ledger = args.ledger_path or f"{args.processed_dir.rstrip('/')}/_ledger"
    if args.tables:
        area = landing_from_tables(spark, args.raw_dir)
    else:
        area = catalog_directory(spark, args.raw_dir, read_ledger(spark, ledger))
    result = run_batch(spark, area, ledger, args.processed_dir, args.report_path)
    print(f"Processed rows: {result.rows_stored}")
    print(f"Files accepted: {result.files_accepted}")
    for name, reason in result.failed.orderBy("file_name").toLocalIterator():
        print(f"Failed: {name} ({reason})")
    print(f"Report: {args.report_path}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
