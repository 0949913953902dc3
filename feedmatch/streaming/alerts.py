"""Streaming controls over the arriving feeds.

- ``duplicate_alerts``: a processor txn_id arriving a second time.
- ``unposted_alerts``: a payment with no posting received within three days of settlement.
- ``daily_control_totals``: ledger totals per posting day and currency, with late
  postings (past a three-day allowance) set apart in a late-arrivals table.

Each job reads landing folders as streams (``streaming.landing``), keeps its
state in the stream checkpoint or in tables beside it, and writes its result as a keyed change log
(``streaming.changelog``) so a restart resumes after the last completed batch
without repeating or losing anything.  The result does not depend on how the
arrivals are cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmatch.sources.feeds import type_ledger, type_processor
from feedmatch.streaming import changelog
from feedmatch.streaming.landing import read_landing, run_available


# Duplicate arrivals ---------------------------------------------------------------

_ARRIVALS = "txn_id string, received_at timestamp_ntz"
_ALERTS = "txn_id string, copies long, first_received timestamp_ntz, second_received timestamp_ntz"


def _repeated(arrivals: DataFrame) -> DataFrame:
    """Ids that arrived more than once: copies and the two earliest arrival times (ties counted)."""
    copies = Window.partitionBy("txn_id")
    in_order = copies.orderBy(F.col("received_at").asc_nulls_last())
    return (arrivals.select("txn_id", F.count(F.lit(1)).over(copies).alias("copies"), F.col("received_at").alias("first_received"),
                            F.lead("received_at").over(in_order).alias("second_received"), F.row_number().over(in_order).alias("_place"))
            .where("_place = 1 and copies > 1").drop("_place"))


def duplicate_alerts(spark: SparkSession, processor_landing: str, out: str, files_per_batch: int = 1) -> DataFrame:
    """Run the duplicate-arrival stream to the end of the landed files; return current alerts.

    Each batch adds its ids and arrival times to a table in its own partition (a
    retried batch replaces them) and looks up earlier arrivals of the same ids there.
    """
    rows = type_processor(read_landing(spark, processor_landing, files_per_batch))
    keyed = rows.where(F.col("txn_id").isNotNull()).select("txn_id", "received_at")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/arrivals/batch_id={batch_id}")
        # A later batch that was begun and not completed may have left rows; only batches up to this one count.
        arrivals = spark.read.schema(f"{_ARRIVALS}, batch_id long").parquet(f"{out}/arrivals").where(F.col("batch_id") <= batch_id)
        new = arrivals.where(F.col("batch_id") == batch_id).select("txn_id")
        alerts = _repeated(arrivals.join(new, "txn_id", "left_semi"))
        changelog.write_batch(alerts, alerts, f"{out}/alerts", batch_id, ["txn_id"])

    run_available(keyed.writeStream.foreachBatch(sink), f"{out}/_checkpoint")
    return changelog.current(spark, f"{out}/alerts", ["txn_id"], _ALERTS).select("txn_id", "copies", "first_received", "second_received")


# Payments without a timely posting -----------------------------------------------

UNPOSTED_DAYS = 3


def unposted_alerts(spark: SparkSession, processor_landing: str, ledger_landing: str, out: str,
                    files_per_batch: int = 1) -> DataFrame:
    """Run the settlement/posting stream to the end; return payments still unposted by their due time."""
    p = type_processor(read_landing(spark, processor_landing, files_per_batch))
    l = type_ledger(read_landing(spark, ledger_landing, files_per_batch))
    events = (p.where(F.col("txn_id").isNotNull())
              .select(F.col("txn_id").alias("id"), F.col("settled_at"), F.lit(None).cast("timestamp_ntz").alias("posted"))
              .unionByName(l.where(F.col("external_id").isNotNull())
                           .select(F.col("external_id").alias("id"), F.lit(None).cast("timestamp_ntz").alias("settled_at"),
                                   F.col("received_at").alias("posted"))))
    state = events.groupBy("id").agg(F.min("settled_at").alias("settled_at"), F.min("posted").alias("first_posted"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(batch, batch, f"{out}/state", batch_id, ["id"])

    run_available(state.writeStream.outputMode("update").foreachBatch(sink), f"{out}/_checkpoint")
    cur = changelog.current(spark, f"{out}/state", ["id"],
                            "id string, settled_at timestamp_ntz, first_posted timestamp_ntz")
    due = F.timestamp_add("DAY", F.lit(UNPOSTED_DAYS), F.col("settled_at"))
    return (cur.where(F.col("settled_at").isNotNull() & (F.col("first_posted").isNull() | (F.col("first_posted") > due)))
            .select(F.col("id").alias("txn_id"), "settled_at", due.alias("alert_at")))


# Daily ledger control totals ------------------------------------------------------

ALLOWANCE_DAYS = 3


def on_time(received_at, posting_day) -> F.Column:
    """A posting is on time when it arrives before its posting day's midnight plus allowance + 1 days."""
    deadline = F.timestamp_add("DAY", F.lit(ALLOWANCE_DAYS + 1), posting_day.cast("timestamp_ntz"))
    return received_at < deadline


def daily_control_totals(spark: SparkSession, ledger_landing: str, out: str, files_per_batch: int = 1) -> DataFrame:
    """Run the posting stream to the end; return per-day totals and late counts.

    Each batch adds its partial sums to an additive log and its late rows to the
    late-arrivals table, both in the batch's own partition (a retried batch
    replaces its own output).  As soon as the latest arrival passes the end of a
    day's allowance, the batch emits that day (see ``emitted_days``).
    """
    l = type_ledger(read_landing(spark, ledger_landing, files_per_batch))

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("posting_date").isNotNull() & F.col("currency").isNotNull())
        rows = rows.withColumn("posting_day", F.to_date("posting_date"))
        rows = rows.withColumn("_on_time", on_time(F.col("received_at"), F.col("posting_day")))
        rows.where(~F.col("_on_time")).drop("_on_time").write.mode("overwrite").parquet(
            f"{out}/late_arrivals/batch_id={batch_id}")
        part = rows.groupBy("posting_day", "currency").agg(
            F.count_if(F.col("_on_time")).alias("postings"),
            F.sum(F.when(F.col("_on_time"), F.col("amount"))).alias("amount"),
            F.count_if(~F.col("_on_time")).alias("late_rows"),
            F.max("received_at").alias("clock"))
        part.write.mode("overwrite").parquet(f"{out}/partials/batch_id={batch_id}")
        _emit_due_days(spark, out, batch_id)

    run_available(l.writeStream.foreachBatch(sink), f"{out}/_checkpoint")
    return totals_from_partials(spark, out)


def _totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy("posting_day", "currency").agg(
        F.sum("postings").cast("bigint").alias("postings"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"),
        F.sum("late_rows").cast("bigint").alias("late_rows"))


def _emit_due_days(spark: SparkSession, out: str, batch_id: int) -> None:
    """Write the days that fell due with this batch.

    A day is due in the one batch that moves the latest arrival past its deadline, so
    it is emitted once, and a retried batch emits the same days again in its own place.
    """
    parts = spark.read.parquet(f"{out}/partials").where(F.col("batch_id") <= batch_id)
    before, now = parts.agg(F.max(F.when(F.col("batch_id") < batch_id, F.col("clock"))), F.max("clock")).first()
    deadline = F.timestamp_add("DAY", F.lit(ALLOWANCE_DAYS + 1), F.col("posting_day").cast("timestamp_ntz"))
    due = parts.where(deadline <= F.lit(now).cast("timestamp_ntz"))
    if before is not None:
        due = due.where(deadline > F.lit(before).cast("timestamp_ntz"))
    _totals(due).where("postings > 0").drop("late_rows").write.mode("overwrite").parquet(f"{out}/emitted/batch_id={batch_id}")


def totals_from_partials(spark: SparkSession, out: str) -> DataFrame:
    schema = "posting_day date, currency string, postings bigint, amount double, late_rows bigint, clock timestamp_ntz"
    return _totals(spark.read.parquet(f"{out}/partials") if changelog.exists(spark, f"{out}/partials")
                   else spark.createDataFrame([], schema))


def emitted_days(spark: SparkSession, out: str) -> DataFrame:
    """(posting_day, currency, postings, amount, batch_id): on-time totals of each day, emitted when its allowance had passed."""
    return spark.read.parquet(f"{out}/emitted")
