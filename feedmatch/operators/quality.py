"""Data-quality checks on the raw feeds, before any matching.

All are single aggregations (map-side partial aggregation), so a hot key or a
large group of identical rows costs one partial result per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmatch.functions import parsing
from feedmatch.sources.feeds import LEDGER_REQUIRED, PROCESSOR_REQUIRED

_TYPED = {"amount", "created_at", "settled_at", "posting_date"}


def _readable(name: str):
    """True when the raw cell is present and readable by the reading rules."""
    c = F.col(name)
    if name == "amount":
        ok = parsing.amount_double(c.cast("string")).isNotNull()
    elif name in ("created_at", "settled_at", "posting_date"):
        ok = parsing.timestamp_ntz(c.cast("string")).isNotNull()
    elif name == "received_at":
        ok = c.isNotNull()
    else:
        ok = ~parsing.is_missing(c.cast("string"))
    return ok


def _profile_column(raw: DataFrame, name: str, table_name: str) -> DataFrame:
    c = F.col(name)
    missing = c.isNull() if name == "received_at" else parsing.is_missing(c.cast("string"))
    ok = _readable(name)
    unreadable = ~missing & ~ok if name in _TYPED else F.lit(False)
    return raw.agg(F.count(F.lit(1)).alias("rows"), F.count_if(missing).alias("missing"), F.count_if(unreadable).alias("unreadable"),
                   F.count_distinct(F.when(ok, c)).alias("distinct_values")).select(
        F.lit(table_name).alias("table_name"), F.lit(name).alias("column_name"), "rows", "missing", "unreadable", "distinct_values")


def profile(raw: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, missing cells, unreadable cells and distinct readable values.

    Each column is counted on its own, so a task holds the distinct values of one
    column at a time, and a columnar feed is still read only once in all.
    """
    return reduce(DataFrame.unionByName, [_profile_column(raw, name, table_name) for name in raw.columns])


def bad_required(raw: DataFrame, required: tuple[str, ...]):
    """';'-joined names of required columns that are missing or unreadable (empty when none)."""
    checks = []
    for c in required:
        text = F.col(c).cast("string")
        if c == "amount":
            bad = parsing.amount_double(text).isNull()
        elif c in ("settled_at", "posting_date"):
            bad = parsing.timestamp_ntz(text).isNull()
        else:
            bad = parsing.is_missing(text)
        checks.append(F.when(bad, F.lit(c)))
    return F.concat_ws(";", *checks)


def quarantine(raw: DataFrame, processor: bool) -> DataFrame:
    """Raw rows with a required value missing or unreadable, plus ``bad_columns``.

    The rows stay whole and raw; they are set aside for review and still take
    part in reconciliation.
    """
    required = PROCESSOR_REQUIRED if processor else LEDGER_REQUIRED
    return raw.select("*", bad_required(raw, required).alias("bad_columns")).where(F.col("bad_columns") != "")


def quarantine_report(quarantined: DataFrame, table_name: str, id_column: str) -> DataFrame:
    return quarantined.select(F.lit(table_name).alias("table_name"), F.col(id_column).cast("string").alias("record_id"),
                              "received_at", "bad_columns")


def conflicting_resends(raw: DataFrame) -> DataFrame:
    """Processor ids received more than once whose copies differ apart from received_at."""
    content = [c for c in raw.columns if c not in ("received_at",)]
    latest = F.struct((-F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"),
                                         F.col("received_at"))).alias("k"),
                      F.col("status").isNull().alias("n"), F.col("status").alias("s"))
    g = raw.where(F.col("txn_id").isNotNull()).groupBy("txn_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct(*[F.col(c) for c in content if c != "txn_id"])).alias("versions"),
        F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"),
        F.min(latest).alias("_latest"))
    return g.where(F.col("versions") > 1).select("txn_id", "copies", "versions", "first_received", "last_received",
                                                 F.col("_latest.s").alias("latest_status"))


def exact_duplicate_rows(raw: DataFrame, table_name: str, id_column: str) -> DataFrame:
    """Row contents (all columns, received_at included) delivered more than once."""
    g = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return g.select(F.lit(table_name).alias("table_name"), F.col(id_column).alias("record_id"), "received_at",
                    "copies")
