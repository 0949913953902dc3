"""Reconcile as the books stood at each month-end, in one pass over both feeds.

A payment's verdict at a month-end depends on the rows received by then.  It only
changes with the month in which its first or second record, or its first or second
posting, arrived, so these four months give the spans in which the id pass decides.
While a payment has one record and no posting, pass two decides: it matches in the
months in which some unclaimed posting of the same user, currency, amount and days
was there, from the month the posting arrived until a record with its own id did.

Sets of months are bits of whole numbers, so they add up in any order.  Payments with
the same months are counted together before anything is worked out month by month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmatch.functions.money import round_cents
from feedmatch.operators.heuristic import A_KEYS
from feedmatch.operators.sliding import aggregate_nearby
from feedmatch.operators.verdict import match_flag
from feedmatch.rules import DEFAULT, Rules
from feedmatch.sources.workdir import stored

BITS = 62  # months held by one number


def _span(start: Column, end: Column, n: int) -> list[Column]:
    """The months from ``start`` up to ``end``, not included, out of ``n``, as bits."""
    def before(month: Column, first: int) -> Column:
        bits = F.least(F.greatest(month - first, F.lit(0)), F.lit(BITS)).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), bits)

    return [F.greatest(before(end, first) - before(start, first), F.lit(0).cast("long")) for first in range(0, n, BITS)]


def _first_two(rows: DataFrame, key: str, fields: list[str], n: int) -> DataFrame:
    """(id, first, second, fields) per id: months of its first and second row, ``n`` if none, and the first row's fields.

    Rows are counted by id and month before they meet, so a busy id brings one row a month.
    """
    monthly = rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("id"), "month").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(*fields)).alias("row"))
    seen = monthly.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("month", "n", "row"))).alias("seen"))
    second = F.when(F.col("seen")[0]["n"] > 1, F.col("seen")[0]["month"]).otherwise(F.coalesce(F.get("seen", F.lit(1))["month"], F.lit(n)))
    return seen.select("id", F.col("seen")[0]["month"].alias("first"), second.alias("second"), F.col("seen")[0]["row"].alias("row"))


def _listed_months(p: DataFrame, l: DataFrame) -> list:
    """First days of the calendar months in which rows of either feed arrived."""
    arrived = p.select("received_at").unionByName(l.select("received_at")).where("received_at is not null")
    return sorted(x.month for x in arrived.select(F.trunc(F.col("received_at").cast("date"), "month").alias("month")).distinct().collect())


def _unclaimed(postings: DataFrame, payments: DataFrame, n: int) -> DataFrame:
    """(A_KEYS, at, m0, m1, ...): months in which a posting that no payment's id claims could be chosen."""
    complete = " and ".join(f"{x} is not null" for x in ("external_id", "user_id", "currency", "amount", "posting_date"))
    earliest = (postings.where(complete).groupBy("external_id", "user_id", "currency", round_cents(F.col("amount")).alias("amt_round"), "posting_date")
                .agg(F.min("month").alias("month")))
    claimed = payments.select(F.col("id").alias("external_id"), F.col("first").alias("claimed"))
    free = earliest.join(claimed, "external_id", "left").withColumn("claimed", F.coalesce("claimed", F.lit(n))).where("claimed > month")
    spans = {f"m{k}": x for k, x in enumerate(_span(F.col("month"), F.col("claimed"), n))}
    return (free.select(F.col("user_id").alias("user_id_p"), F.col("currency").alias("currency_p"), "amt_round", F.col("posting_date").alias("at"), *[x.alias(k) for k, x in spans.items()])
            .groupBy(*A_KEYS, "at").agg(*[F.bit_or(k).alias(k) for k in spans]))


def matched_months(p: DataFrame, l: DataFrame, months: list, rules: Rules = DEFAULT) -> DataFrame:
    """(txn_id, first, m0, m1, ...): each payment's first month, and those at whose end it is matched, as bits.

    ``first`` counts from 0 along ``months``, and so do the bits, BITS to a number.
    """
    if rules.amount_tolerance <= 0.01 or rules.money != "double" or rules.one_to_one or rules.null_safe_keys:
        raise ValueError("months can be told apart only under a tolerance above 0.01, in doubles, with shared postings and missing ids apart")
    n = len(months)
    dated = F.array_position(F.array(*[F.lit(x) for x in months]), F.trunc(F.col("received_at").cast("date"), "month")).cast("int") - 1
    p, l = (x.where("received_at is not null").withColumn("month", dated) for x in (p, l))
    payments = stored(_first_two(p, "txn_id", ["user_id", "amount", "currency", "settled_at"], n), "payments")
    posted = _first_two(l, "external_id", ["amount", "currency", "posting_date"], n)
    row = F.col("row")
    both = payments.join(posted.select("id", F.col("first").alias("posted"), F.col("second").alias("posted_again"), F.col("row").alias("posting")), "id", "left").select(
        F.col("id").alias("txn_id"), "first", "second", F.coalesce("posted", F.lit(n)).alias("posted"), "posted_again",
        row["user_id"].alias("user_id_p"), row["amount"].alias("amount_p"), row["currency"].alias("currency_p"), row["settled_at"].alias("settled_at"),
        F.when(F.col("posted").isNotNull(), F.col("id")).alias("external_id"), *[F.col(f"posting.{a}").alias(b) for a, b in (("amount", "amount_l"), ("currency", "currency_l"), ("posting_date", "posting_date"))],
        F.lit(False).alias("dup_flag_p"), F.lit(False).alias("dup_flag_l"), round_cents(row["amount"]).alias("amt_round"))
    paired = _span(F.greatest("first", "posted"), F.least("second", "posted_again"), n)
    alone = _span(F.col("first"), F.least("second", "posted"), n)
    names = [f"m{k}" for k in range(len(paired))]
    none = F.lit(0).cast("long")
    rows = stored(both.select(
        "txn_id", "first", *A_KEYS, "settled_at", *[F.when(match_flag(rules), x).otherwise(none).alias(k) for k, x in zip(names, paired, strict=True)],
        *[x.alias(f"alone_{k}") for k, x in zip(names, alone, strict=True)],
        ((F.least("second", "posted") > F.col("first")) & F.greatest(*[F.col(x).isNull().cast("int") for x in (*A_KEYS, "settled_at")]).eqNullSafe(0)).alias("seeks")), "payment-months")
    seeking = rows.where("seeks").withColumnRenamed("settled_at", "at")
    near = aggregate_nearby(seeking.select(*A_KEYS, "at"), _unclaimed(l, payments, n), list(A_KEYS), [rules.date_window], {k: F.bit_or for k in names})
    helped = seeking.join(near.select(*A_KEYS, "at", *[F.col(k).alias(f"near_{k}") for k in names]), [*A_KEYS, "at"], "left").select(
        "txn_id", "first", *[F.col(k).bitwiseOR(F.coalesce(f"near_{k}", none).bitwiseAND(F.col(f"alone_{k}"))).alias(k) for k in names])
    return rows.where("not seeks").select("txn_id", "first", *names).unionByName(helped)


def month_end_rollforward(p: DataFrame, l: DataFrame, rules: Rules = DEFAULT) -> DataFrame:
    """Matched and open payments at the end of each month in which rows arrived, and what changed since the month before.

    ``p`` and ``l`` are typed feeds.  Rows without an arrival time are left out.
    Returns month (its first day), matched_items, open_items, new_items (open now, not
    received before), cleared_items (open before, matched now) and reopened_items
    (matched before, open now).  The open items of one month plus the next one's new
    and reopened ones, less its cleared ones, are the next one's open items.
    """
    spark = p.sparkSession
    months = _listed_months(p, l)
    figures = ("matched_items", "open_items", "new_items", "cleared_items", "reopened_items")
    if not months:
        return spark.createDataFrame([], f"month date, {', '.join(f'{x} bigint' for x in figures)}")
    found = matched_months(p, l, months, rules)
    words = [x for x in found.columns if x not in ("txn_id", "first")]
    alike = found.groupBy("first", *words).agg(F.count(F.lit(1)).alias("n"))
    at = alike.withColumn("at", F.explode(F.sequence(F.col("first"), F.lit(len(months) - 1))))
    matched = lambda month: F.call_function("shiftright", F.get(F.array(*words), F.floor(month / BITS).cast("int")), (month % BITS).cast("int")).bitwiseAND(1) == 1
    now, old = matched(F.col("at")), F.col("at") > F.col("first")
    before = old & matched(F.col("at") - 1)
    kinds = (now, ~now, ~now & ~old, now & old & ~before, ~now & before)
    counted = at.groupBy("at").agg(*[F.sum(F.when(kind, F.col("n")).otherwise(0)).alias(name) for kind, name in zip(kinds, figures, strict=True)])
    listed = spark.createDataFrame(list(enumerate(months)), "at int, month date")
    return listed.join(counted, "at", "left").select("month", *[F.coalesce(x, F.lit(0)).cast("bigint").alias(x) for x in figures])
