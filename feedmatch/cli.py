"""Command line: reconcile two landed feeds and write the result sets.

    python -m feedmatch.cli --processor PROC --ledger LEDG --out DIR \
        [--amount-tolerance 0.05] [--date-window 2] [--money double|decimal] \
        [--one-to-one] [--null-safe-keys] \
        [--date-columns settled_at,posting_date] [--date-format iso --date-format dd/MM/yyyy] \
        [--compression none|gzip]

Feeds may be parquet or CSV with a header (every column read as text).  The
run fails, naming the columns, when a feed lacks a required column.  DIR gets
``matched``, ``exceptions``, ``unmatched_processor`` and ``unmatched_ledger``
as CSV folders and ``summary.json``; a rerun replaces them.  Columns that the
reconciliation doesn't know are carried from the feeds into all four.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from feedmatch.plans.reconcile import reconcile
from feedmatch.rules import Rules
from feedmatch.sources import sinks
from feedmatch.sources.feeds import Dates, load_ledger, load_processor


def run(spark: SparkSession, processor_path: str, ledger_path: str, out_dir: str,
        amount_tolerance: float = 0.05, date_window: int = 2, dates: Dates = Dates(), compression: str = "none", **options) -> dict[str, str]:
    """Reconcile the feeds at the given paths and write every output under ``out_dir``."""
    rules = Rules(amount_tolerance, date_window, **options)
    p = load_processor(spark, processor_path, rules.money, dates)
    l = load_ledger(spark, ledger_path, rules.money, dates)
    return sinks.export_run(reconcile(p, l, rules), out_dir, compression)


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    ap.add_argument("--processor", required=True)
    ap.add_argument("--ledger", required=True)
    ap.add_argument("--out", required=True)
    ap.add_argument("--amount-tolerance", type=float, default=0.05)
    ap.add_argument("--date-window", type=int, default=2)
    ap.add_argument("--money", choices=("double", "decimal"), default="double")
    ap.add_argument("--one-to-one", action="store_true")
    ap.add_argument("--null-safe-keys", action="store_true")
    ap.add_argument("--date-columns", type=lambda x: tuple(x.split(",")), help="columns read as dates; all others stay text")
    ap.add_argument("--date-format", action="append", help="iso or a pattern such as dd/MM/yyyy; repeat it to try several in order")
    ap.add_argument("--compression", choices=("none", "gzip"), default="none", help="of the CSV files written")
    a = ap.parse_args(argv)
    spark = SparkSession.builder.appName("feedmatch").getOrCreate()
    paths = run(spark, a.processor, a.ledger, a.out, a.amount_tolerance, a.date_window, Dates(a.date_columns, tuple(a.date_format or ["iso"])), a.compression, money=a.money,
                one_to_one=a.one_to_one, null_safe_keys=a.null_safe_keys)
    summary = sinks.read_summary_json(spark, paths["summary"]).first()
    print(summary.asDict())


if __name__ == "__main__":
    main()
