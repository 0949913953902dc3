"""Controls that look for mistakes around the reconciliation itself.

They take the typed feeds (see ``sources.feeds``) and find numbers missing from
the processor feed, payments charged twice, refunds left on the books, and
ledger references that a repair would match.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmatch.functions.money import epoch_micros, round_cents, within_tolerance

NUMBERS_PER_RANGE = 1_000_000
DAY_MICROS = 86_400_000_000
LAST = 2**63 - 1


def _numbers(rows: DataFrame, column: str, paid: bool) -> DataFrame:
    digits = F.regexp_extract(column, r"\A *T([0-9]{12}) *\z", 1)
    return rows.select(F.when(digits != "", digits.cast("bigint")).alias("number"), F.lit(paid).alias("paid")).where("number is not null")


def missing_transaction_numbers(p: DataFrame, l: DataFrame) -> DataFrame:
    """Runs of transaction numbers that the processor feed lacks, and how many of each the ledger posted.

    Numbers are put in order within ranges of NUMBERS_PER_RANGE.  Only the greatest
    number of each range, a million rows at most for 12 digits, is ordered as a whole.
    """
    numbers = (_numbers(p, "txn_id", True).unionByName(_numbers(l, "external_id", False))
               .groupBy("number").agg(F.max("paid").alias("paid"))
               .withColumn("range", F.floor(F.col("number") / NUMBERS_PER_RANGE)))
    paid = F.when(F.col("paid"), F.col("number"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = numbers.groupBy("range").agg(F.max(paid).alias("top")).select("range", F.max("top").over(earlier).alias("carried"))
    inside = Window.partitionBy("range").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    runs = (numbers.withColumn("before", F.max(paid).over(inside)).join(carried, "range")
            .groupBy(F.coalesce("before", "carried").alias("before"))
            .agg(F.min(paid).alias("after"), F.count_if(~F.col("paid")).alias("posted_count"))
            .where(F.col("after") > F.col("before") + 1))
    as_id = lambda number: F.concat(F.lit("T"), F.lpad(number.cast("string"), 12, "0"))
    return runs.select(as_id(F.col("before") + 1).alias("first_missing"), as_id(F.col("after") - 1).alias("last_missing"),
                       (F.col("after") - F.col("before") - 1).alias("missing_count"), "posted_count")


def possible_double_charges(p: DataFrame) -> DataFrame:
    """Equal payments of one user to one merchant, each within 24 hours of the one before, under several ids."""
    same = ["user_id", "merchant", "currency", "amount"]
    rows = (p.select("txn_id", "user_id", "merchant", "currency", round_cents(F.col("amount")).alias("amount"), "created_at")
            .dropna().distinct().withColumn("at", epoch_micros(F.col("created_at"))))
    ordered = Window.partitionBy(*same).orderBy("at")
    apart = F.coalesce(F.col("at") - F.lag("at").over(ordered) > DAY_MICROS, F.lit(False)).cast("int")
    groups = rows.withColumn("apart", apart).withColumn("part", F.sum("apart").over(ordered)).groupBy(*same, "part").agg(
        F.min("created_at").alias("first_created"), F.max("created_at").alias("last_created"),
        F.count_distinct("txn_id").alias("payments"))
    return groups.where("payments > 1").select(*same, "first_created", "last_created", "payments",
                                               ((F.col("payments") - 1) * F.col("amount")).alias("excess_amount"))


def refunds_still_booked(p: DataFrame, l: DataFrame) -> DataFrame:
    """Postings of payments whose latest status is refunded, where none of them was reversed."""
    newest = F.struct(F.coalesce(-epoch_micros(F.col("received_at")), F.lit(LAST)), F.col("status").isNull(), F.col("status").alias("status"))
    refunded = (p.where("txn_id is not null").groupBy("txn_id").agg(F.min(newest)["status"].alias("latest"), F.max("received_at").alias("last_received"))
                .where("latest = 'refunded'").select("txn_id", "last_received"))
    postings = l.withColumnRenamed("external_id", "txn_id")
    booked = refunded.join(postings.where("status = 'reversed'").select("txn_id"), "txn_id", "left_anti")
    return booked.join(postings.drop("received_at"), "txn_id").select(
        "txn_id", "last_received", "entry_id", "amount", "currency", "posting_date", "account", "status").distinct()


def _plain(name: str) -> Column:
    """An id without outer spaces, letter case and one leading EXT."""
    upper = F.translate(F.trim(name), string.ascii_lowercase, string.ascii_uppercase)
    return F.regexp_replace(upper, r"\AEXT", "")


def reference_repairs(p: DataFrame, l: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Ledger references without a payment, each with the transaction ids it probably means."""
    payments = p.where("txn_id is not null").groupBy("txn_id").agg(F.count(F.lit(1)).alias("payments"))
    postings = l.where("external_id is not null").groupBy("external_id").agg(F.count(F.lit(1)).alias("postings"))
    lost = postings.join(payments, F.col("external_id") == F.col("txn_id"), "left_anti").withColumn("plain", _plain("external_id"))
    pairs = lost.where("plain != ''").join(payments.withColumn("plain", _plain("txn_id")), "plain").drop("plain")
    posted = postings.select(F.col("external_id").alias("txn_id"), F.lit(True).alias("already_posted"))
    amounts = lambda rows, key, name: rows.select(key, "currency", F.col("amount").alias(name)).dropna().distinct()
    agreeing = (pairs.select("external_id", "txn_id").join(amounts(l, "external_id", "amount_l"), "external_id")
                .join(amounts(p, "txn_id", "amount_p"), ["txn_id", "currency"])
                .where(within_tolerance(F.col("amount_p"), F.col("amount_l"), tolerance))
                .select("external_id", "txn_id", F.lit(True).alias("amounts_agree")).distinct())
    return (pairs.join(posted, "txn_id", "left").join(agreeing, ["external_id", "txn_id"], "left")
            .select("external_id", "txn_id", "postings", "payments", F.coalesce("already_posted", F.lit(False)).alias("already_posted"),
                    F.coalesce("amounts_agree", F.lit(False)).alias("amounts_agree")))
