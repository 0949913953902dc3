"""Breakdowns and checks over a reconciled table.

Every function takes the reconciled rows (``plans.reconcile.reconcile``) and
returns a DataFrame; all are single aggregations or filters, so each costs one
pass over the reconciled rows with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmatch.functions.money import day_gap, rate_pct, signed_day_lag, within_tolerance
from feedmatch.operators.columns import RECONCILED_COLS
from feedmatch.operators.verdict import reason_list
from feedmatch.rules import DEFAULT, Rules


def matched(r: DataFrame) -> DataFrame:
    return r.where(F.col("match_flag"))


def exceptions(r: DataFrame) -> DataFrame:
    return r.where(~F.col("match_flag"))


def unmatched_processor(r: DataFrame) -> DataFrame:
    """Exceptions without any posting after both passes (defined by the null id, not ``_merge``)."""
    return r.where(~F.col("match_flag") & F.col("external_id").isNull())


def unmatched_ledger(r: DataFrame) -> DataFrame:
    """Exceptions with no processor record by id, including postings that pass two used."""
    return r.where(~F.col("match_flag") & F.col("txn_id").isNull())


RESULT_SETS = {
    "matched": matched,
    "exceptions": exceptions,
    "unmatched_processor": unmatched_processor,
    "unmatched_ledger": unmatched_ledger,
}


def exception_reasons(r: DataFrame, rules: Rules = DEFAULT) -> DataFrame:
    """Exceptions with ``exception_reasons``: every failed check's code joined by ';'."""
    return exceptions(r).select(*RECONCILED_COLS, reason_list(rules).alias("exception_reasons"))


def exception_reason_counts(r: DataFrame, rules: Rules = DEFAULT) -> DataFrame:
    return (exception_reasons(r, rules).groupBy("exception_reasons")
            .agg(F.count(F.lit(1)).alias("n")))


def top_exception_reasons(r: DataFrame, rules: Rules = DEFAULT, k: int = 5) -> DataFrame:
    """The k most frequent reason combinations; ties go to the smaller text."""
    top = exception_reason_counts(r, rules).orderBy(F.col("n").desc(), F.col("exception_reasons")).limit(k)
    # The window runs over at most k rows, after the top-k has been taken.
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("exception_reasons")))
    return top.select(rank.cast("int").alias("rank"), "exception_reasons", "n")


def exceptions_by_type(r: DataFrame, rules: Rules = DEFAULT) -> DataFrame:
    """Exceptions per single reason code; a row with several codes counts under each."""
    codes = exception_reasons(r, rules).select(F.explode(F.split("exception_reasons", ";")).alias("exception_type"))
    return codes.where(F.col("exception_type") != "").groupBy("exception_type").agg(F.count(F.lit(1)).alias("count"))


def out_of_balance_pairs(r: DataFrame, rules: Rules = DEFAULT) -> DataFrame:
    """Pairs whose amounts differ by more than the tolerance, with the signed difference."""
    both = (F.col("txn_id").isNotNull() & F.col("external_id").isNotNull()
            & F.col("amount_p").isNotNull() & F.col("amount_l").isNotNull())
    over = ~within_tolerance(F.col("amount_p"), F.col("amount_l"), rules.amount_tolerance, rules.money)
    return r.where(both & over).select(
        "txn_id", "external_id", "entry_id", "user_id_p", "currency_p", "currency_l", "amount_p", "amount_l",
        F.round(F.col("amount_p") - F.col("amount_l"), 2).alias("amount_diff"))


def outcome_counts(r: DataFrame) -> DataFrame:
    return r.agg(F.count_if(F.col("match_flag")).alias("matched"),
                 F.count_if(~F.col("match_flag")).alias("exceptions"))


def currency_mismatch_pairs(r: DataFrame) -> DataFrame:
    cond = (F.col("txn_id").isNotNull() & F.col("external_id").isNotNull() & F.col("currency_p").isNotNull()
            & F.col("currency_l").isNotNull() & (F.col("currency_p") != F.col("currency_l")))
    return r.where(cond).select("txn_id", "external_id", "entry_id", "currency_p", "currency_l", "amount_p", "amount_l")


def late_postings(r: DataFrame, rules: Rules = DEFAULT) -> DataFrame:
    gap = day_gap(F.col("settled_at"), F.col("posting_date"))
    cond = (F.col("txn_id").isNotNull() & F.col("external_id").isNotNull() & F.col("settled_at").isNotNull()
            & F.col("posting_date").isNotNull() & (gap > F.lit(rules.date_window)))
    return r.where(cond).select("txn_id", "external_id", "entry_id", "settled_at", "posting_date",
                                gap.cast("bigint").alias("gap_days"))


def matched_by_pass(r: DataFrame) -> DataFrame:
    """Matches from the id pass (1) and from the heuristic pass (2), both always present."""
    m = matched(r)
    agg = m.agg(F.count_if(F.col("_merge") != "left_only").alias("p1"),
                F.count_if(F.col("_merge") == "left_only").alias("p2"))
    return agg.select(F.explode(F.array(
        F.struct(F.lit(1).alias("pass"), F.col("p1").alias("matched_rows")),
        F.struct(F.lit(2).alias("pass"), F.col("p2").alias("matched_rows")))).alias("s")).select("s.*")


def _processor_side(r: DataFrame) -> DataFrame:
    return r.where(F.col("txn_id").isNotNull())


def match_rate_by_currency(r: DataFrame) -> DataFrame:
    g = _processor_side(r).groupBy(F.col("currency_p").alias("currency")).agg(
        F.count(F.lit(1)).alias("processor_rows"), F.count_if(F.col("match_flag")).alias("matched_rows"))
    return g.withColumn("match_rate_pct", F.round(F.lit(100.0) * F.col("matched_rows") / F.col("processor_rows"), 2))


def exceptions_by_merchant(r: DataFrame) -> DataFrame:
    failed = ~F.col("match_flag")
    return _processor_side(r).groupBy("merchant").agg(
        F.count(F.lit(1)).alias("processor_rows"),
        F.count_if(F.col("match_flag")).alias("matched_rows"),
        F.count_if(failed).alias("exception_rows"),
        F.coalesce(F.sum(F.when(failed, F.col("amount_p"))), F.lit(0.0)).alias("exception_amount"))


def exceptions_by_user(r: DataFrame) -> DataFrame:
    rows = _processor_side(exceptions(r))
    return rows.groupBy(F.col("user_id_p").alias("user_id")).agg(
        F.count(F.lit(1)).alias("exception_rows"),
        F.coalesce(F.sum("amount_p"), F.lit(0.0)).alias("exception_amount"))


def daily_match_rate(r: DataFrame) -> DataFrame:
    g = _processor_side(r).groupBy(F.to_date("settled_at").alias("settle_day")).agg(
        F.count(F.lit(1)).alias("processor_rows"), F.count_if(F.col("match_flag")).alias("matched_rows"))
    return g.withColumn("match_rate_pct", F.round(F.lit(100.0) * F.col("matched_rows") / F.col("processor_rows"), 2))


def unreconciled_amount_by_currency(r: DataFrame) -> DataFrame:
    return unmatched_processor(r).groupBy(F.col("currency_p").alias("currency")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("amount_p"), F.lit(0.0)).alias("amount"),
        F.count_if(F.col("amount_p").isNull()).alias("rows_without_amount"))


def posting_lag_distribution(r: DataFrame) -> DataFrame:
    lag = signed_day_lag(F.col("settled_at"), F.col("posting_date")).cast("bigint")
    return matched(r).groupBy(lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("pairs"))


AGE_BUCKETS = (("0-2", 2), ("3-7", 7), ("8-30", 30))


def unmatched_aging(r: DataFrame, as_of) -> DataFrame:
    """Unmatched processor rows bucketed by whole days from settlement to ``as_of`` (a column)."""
    age = signed_day_lag(F.col("settled_at"), as_of)
    bucket = F.when(F.col("settled_at").isNull(), F.lit("unknown"))
    for name, top in AGE_BUCKETS:
        bucket = bucket.when(age <= top, F.lit(name))
    bucket = bucket.otherwise(F.lit("31+"))
    return unmatched_processor(r).groupBy(bucket.alias("age_bucket")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount_p").alias("amount"))


def audit_sample(r: DataFrame, per_day: int = 20, seed: int = 17) -> DataFrame:
    """Up to ``per_day`` matched rows per settlement day, each equally likely, without replacement.

    A matched row's txn_id is its own, so a hash of it and the seed is a uniform key
    that stays the same however the rows are partitioned.  The lowest ``per_day`` keys per day
    are kept.  Spark plans the per-day limit as a group limit applied before and
    after the shuffle, so a busy day never ships more than ``per_day`` rows per
    task to the final ranking.
    """
    m = matched(r).withColumn("_u", F.xxhash64(F.lit(seed), "txn_id"))
    w = Window.partitionBy(F.to_date("settled_at")).orderBy("_u", "txn_id")
    return m.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= per_day).select(*RECONCILED_COLS)
