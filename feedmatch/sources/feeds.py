"""Reading the two raw feeds and typing them by column name.

Feeds land as text.  They are read by header name (never by position), the
columns reconciliation needs are checked up front, and each value is coerced by
the reading rules in ``feedmatch.functions.parsing``.  A value that cannot be
read becomes null; it never drops its row and never raises.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmatch.functions import parsing

PROCESSOR = "processor_txns"
LEDGER = "ledger_postings"
PRESETS = "rule_presets"

# Columns each feed must carry, by exact name, and the other documented columns.
PROCESSOR_REQUIRED = ("txn_id", "user_id", "amount", "currency", "settled_at")
PROCESSOR_OPTIONAL = ("merchant", "created_at", "status", "received_at")
LEDGER_REQUIRED = ("external_id", "user_id", "amount", "currency", "posting_date")
LEDGER_OPTIONAL = ("entry_id", "account", "status", "received_at")

# Typed column order of each feed.
PROCESSOR_COLUMNS = ("txn_id", "user_id", "merchant", "amount", "currency",
                     "created_at", "settled_at", "status", "received_at")
LEDGER_COLUMNS = ("entry_id", "external_id", "user_id", "amount", "currency",
                  "posting_date", "account", "status", "received_at")

# Name fragments that mark a column as a date when it is not a documented column.
DATE_NAME_HINTS = ("date", "created", "settled", "posting")

_TIMESTAMP_COLUMNS = {"created_at", "settled_at", "posting_date"}


@dataclass(frozen=True)
class Dates:
    """Which columns of the feeds hold dates, and how these are written.

    columns: names read as dates; all others stay text, whatever they are called.
        None reads the documented date columns and those whose names say so.
    formats: tried in order on the whole text: "iso" or patterns such as dd/MM/yyyy.
    """

    columns: tuple[str, ...] | None = None
    formats: tuple[str, ...] = ("iso",)

    def hold(self, name: str) -> bool:
        if self.columns is not None:
            return name in self.columns
        return name in _TIMESTAMP_COLUMNS or any(x in name.lower() for x in DATE_NAME_HINTS)

    def read(self, raw: Column) -> Column:
        return parsing.timestamp_in_formats(raw, self.formats)


class MissingColumnsError(ValueError):
    """A feed lacks columns that reconciliation needs."""

    def __init__(self, feed: str, missing: list[str]):
        self.feed = feed
        self.missing = missing
        super().__init__(f"{feed} is missing required columns: {', '.join(missing)}")


def table_path(folder: str, name: str) -> str:
    """Path of a named table inside a folder of parquet tables."""
    return os.path.join(folder, f"{name}.parquet")


def read_raw(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read a landed feed as it is: parquet, or CSV with a header as all-text columns."""
    fmt = fmt or ("csv" if path.rstrip("/").lower().endswith(".csv") else "parquet")
    if fmt == "csv":
        # Quotes inside a field are doubled, and quoted fields may hold line breaks.
        return spark.read.options(header=True, escape='"', multiLine=True).csv(path)
    return spark.read.format(fmt).load(path)


def schema_report(columns: list[str], required: tuple[str, ...], optional: tuple[str, ...]):
    """(missing required names, extra names) in table order, exact case."""
    present = set(columns)
    missing = [c for c in required if c not in present]
    known = set(required) | set(optional)
    extra = [c for c in columns if c not in known]
    return missing, extra


def require_columns(df: DataFrame, required: tuple[str, ...], feed: str) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(feed, missing)


def _received_at(df: DataFrame) -> Column:
    if "received_at" not in df.columns:
        return F.lit(None).cast("timestamp_ntz")
    dtype = df.schema["received_at"].dataType
    if isinstance(dtype, T.StringType):
        return parsing.timestamp_ntz(parsing.text(F.col("received_at")))
    return F.col("received_at").cast("timestamp_ntz")


def _typed(df: DataFrame, name: str, money: str, dates: Dates) -> Column:
    if name == "received_at":
        return _received_at(df).alias(name)
    raw = F.col(name).cast("string") if name in df.columns else F.lit(None).cast("string")
    if name == "amount":
        value = parsing.amount_decimal(raw) if money == "decimal" else parsing.amount_double(raw)
    elif dates.hold(name):
        value = dates.read(raw)
    else:
        value = parsing.text(raw)
    return value.alias(name)


def _typed_feed(raw: DataFrame, feed: str, required: tuple[str, ...], documented: tuple[str, ...], day: str, money: str, keep_extra: bool, dates: Dates) -> DataFrame:
    require_columns(raw, required, feed)
    if not dates.hold(day):
        raise ValueError(f"{day} must be among the date columns, as records are matched by it")
    columns = [_typed(raw, c, money, dates) for c in documented]
    for name in raw.columns if keep_extra else ():
        if name not in documented:
            text = F.col(f"`{name}`").cast("string")
            columns.append((dates.read(text) if dates.hold(name) else parsing.text(text)).alias(name))
    return raw.select(*columns)


def type_processor(raw: DataFrame, money: str = "double", keep_extra: bool = True, dates: Dates = Dates()) -> DataFrame:
    """Typed processor feed: one row per received row, documented columns first, then any others."""
    return _typed_feed(raw, PROCESSOR, PROCESSOR_REQUIRED, PROCESSOR_COLUMNS, "settled_at", money, keep_extra, dates)


def type_ledger(raw: DataFrame, money: str = "double", keep_extra: bool = True, dates: Dates = Dates()) -> DataFrame:
    """Typed ledger feed: one row per received row, documented columns first, then any others."""
    return _typed_feed(raw, LEDGER, LEDGER_REQUIRED, LEDGER_COLUMNS, "posting_date", money, keep_extra, dates)


def load_processor(spark: SparkSession, path: str, money: str = "double", dates: Dates = Dates()) -> DataFrame:
    return type_processor(read_raw(spark, path), money, dates=dates)


def load_ledger(spark: SparkSession, path: str, money: str = "double", dates: Dates = Dates()) -> DataFrame:
    return type_ledger(read_raw(spark, path), money, dates=dates)


def load_feeds(spark: SparkSession, folder: str, money: str = "double", dates: Dates = Dates()) -> tuple[DataFrame, DataFrame]:
    """Typed (processor, ledger) from a folder holding processor_txns and ledger_postings."""
    return (load_processor(spark, table_path(folder, PROCESSOR), money, dates),
            load_ledger(spark, table_path(folder, LEDGER), money, dates))


def load_presets(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, PRESETS))
