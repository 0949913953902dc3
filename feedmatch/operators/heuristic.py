"""Pass two: pair leftover processor records with leftover postings.

A leftover processor record (txn_id present, no posting by id, txn_id not
repeated) takes, among leftover postings with an external_id and the same user,
currency and cent-rounded amount whose whole-day gap to settlement is within
the window, the one with the least external_id, then posting_date, then amount.
Nothing is consumed: several records may take the same posting, and the posting
keeps its own ledger-only row.

Plan shape.  To list all candidates, the gap condition becomes an equi-join key:
timestamps are put in buckets of window+1 days and each processor timestamp probes
its own and the two neighbouring buckets, followed by the exact gap filter.  The
choice itself needs no list.  Postings are reduced to their least (external_id,
amount) per exact posting time, and each distinct settlement time takes the least of
those around it by running minimums (see ``feedmatch.operators.sliding``), so a user
with many equal payments costs no more than as many users with one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmatch.functions.money import band_bucket, day_gap, round_cents
from feedmatch.operators.sliding import aggregate_nearby

A_KEYS = ("user_id_p", "currency_p", "amt_round")
B_KEYS = ("user_id_l", "currency_l", "amt_round")
TIME_KEYS = (*A_KEYS, "settled_at")


def processor_leftovers(pass1: DataFrame, money: str = "double") -> DataFrame:
    """Pass-one rows with a txn_id and no external_id, reduced to the matching fields."""
    return (pass1.where(F.col("txn_id").isNotNull() & F.col("external_id").isNull())
            .select("txn_id", "user_id_p", "amount_p", "currency_p", "settled_at",
                    round_cents(F.col("amount_p"), money).alias("amt_round")))


def ledger_leftovers(pass1: DataFrame, money: str = "double") -> DataFrame:
    """Pass-one rows with an external_id and no txn_id, reduced to the matching fields."""
    return (pass1.where(F.col("external_id").isNotNull() & F.col("txn_id").isNull())
            .select("external_id", "user_id_l", "amount_l", "currency_l", "posting_date",
                    round_cents(F.col("amount_l"), money).alias("amt_round")))


def eligible_processor(pass1: DataFrame, money: str = "double") -> DataFrame:
    """Processor leftovers that may take part in pass two (their txn_id is not repeated)."""
    rows = pass1.where(F.col("txn_id").isNotNull() & F.col("external_id").isNull()
                       & ~F.coalesce(F.col("dup_flag_p"), F.lit(False)))
    return rows.select("txn_id", "user_id_p", "amount_p", "currency_p", "settled_at",
                       round_cents(F.col("amount_p"), money).alias("amt_round"))


def eligible_ledger(pass1: DataFrame, money: str = "double", unique_only: bool = False) -> DataFrame:
    """Ledger leftovers that may be chosen; with ``unique_only`` repeated references drop out."""
    rows = pass1.where(F.col("external_id").isNotNull() & F.col("txn_id").isNull())
    if unique_only:
        rows = rows.where(~F.coalesce(F.col("dup_flag_l"), F.lit(False)))
    return rows


def _complete(cols) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _probe(a: DataFrame, window: int) -> DataFrame:
    b = band_bucket(F.col("settled_at"), window)
    return a.withColumn("_b", F.explode(F.array(b - 1, b, b + 1)))


def _same_keys() -> Column:
    """Join condition between frames aliased ``a`` (processor) and ``b`` (ledger)."""
    return ((F.col("a.user_id_p") == F.col("b.user_id_l")) & (F.col("a.currency_p") == F.col("b.currency_l"))
            & (F.col("a.amt_round") == F.col("b.amt_round")) & (F.col("a._b") == F.col("b._b")))


def candidates(a: DataFrame, b: DataFrame, window: int) -> DataFrame:
    """Every (processor leftover, posting leftover) pair that pass two may choose.

    ``a`` holds eligible processor leftovers, ``b`` ledger leftovers with
    ``amt_round``.  Repeated rows multiply.
    """
    a2 = _probe(a.where(_complete(A_KEYS + ("settled_at",))), window).alias("a")
    b2 = (b.where(_complete(B_KEYS + ("posting_date",)))
          .withColumn("_b", band_bucket(F.col("posting_date"), window))).alias("b")
    gap = day_gap(F.col("a.settled_at"), F.col("b.posting_date"))
    return (a2.join(b2, _same_keys()).where(gap <= window)
            .select("a.txn_id", "b.external_id", "b.user_id_l", "b.amount_l", "b.currency_l",
                    "b.posting_date", gap.cast("bigint").alias("gap_days")))


def best_postings(a: DataFrame, b: DataFrame, windows: list[int]) -> DataFrame:
    """The posting to choose for each user, currency, amount and settlement time in ``a``.

    Output: those four columns plus, for each window w, a struct ``_c{w}`` of
    (external_id, posting_date, amount_l), null when no candidate exists.
    """
    times = (b.where(_complete(B_KEYS + ("posting_date",)))
             .select(F.col("user_id_l").alias("user_id_p"), F.col("currency_l").alias("currency_p"), "amt_round", F.col("posting_date").alias("at"), "external_id", "amount_l")
             .groupBy(*A_KEYS, "at").agg(F.min(F.struct("external_id", "amount_l")).alias("_m"))
             .select(*A_KEYS, "at", F.struct("_m.external_id", F.col("at").alias("posting_date"), "_m.amount_l").alias("_least")))
    asked = a.where(_complete(TIME_KEYS)).select(*A_KEYS, F.col("settled_at").alias("at")).distinct()
    near = aggregate_nearby(asked, times, list(A_KEYS), windows, {"_least": F.min})
    return near.groupBy(*A_KEYS, F.col("at").alias("settled_at")).agg(
        *[F.min(F.when(F.col("days") == w, F.col("_least"))).alias(f"_c{w}") for w in windows])


def with_choices(left_only: DataFrame, b: DataFrame, windows: list[int], money: str = "double") -> DataFrame:
    """Every processor-only row with its choice ``_c{w}`` under each window w.

    Only rows that may take part are joined; null and repeated ids pass by.
    """
    free = F.col("txn_id").isNotNull() & ~F.coalesce(F.col("dup_flag_p"), F.lit(False))
    a = left_only.where(free).withColumn("amt_round", round_cents(F.col("amount_p"), money))
    given = a.join(best_postings(a, b, windows), list(TIME_KEYS), "left").drop("amt_round")
    return given.unionByName(left_only.where(~free), allowMissingColumns=True)


def choice_rows(chosen: DataFrame, window: int) -> DataFrame:
    """One row per processor record with a choice: the posting fields it receives.

    The user and currency of a choice equal the processor's, as exact text.
    """
    c = F.col(f"_c{window}")
    return (chosen.where(c.isNotNull())
            .select("txn_id", c["external_id"].alias("external_id"), F.col("user_id_p").alias("user_id_l"),
                    c["amount_l"].alias("amount_l"), F.col("currency_p").alias("currency_l"),
                    c["posting_date"].alias("posting_date")))
