"""The two-pass reconciliation and its summary.

``reconcile(p, l, rules)`` returns the reconciled table: one row per
processor/ledger pair from the id pass or per unpaired row, with the heuristic
pass's fills and a never-null ``match_flag``.  Pass one is stored under the
checkpoint folder; the rest is a lazy plan over it, which callers that read it
several times should store too (see ``sources.sinks``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmatch.functions.money import rate_pct
from feedmatch.operators import heuristic
from feedmatch.operators.columns import L_COLS, RECONCILED_COLS, quoted
from feedmatch.operators.id_pass import PassOne, id_pass_parts
from feedmatch.operators.verdict import match_flag
from feedmatch.rules import DEFAULT, Rules
from feedmatch.sources.workdir import stored

SUMMARY_COLS = ("total_processor_rows", "total_ledger_rows", "matched_rows", "match_rate_pct", "exceptions_rows")


def heuristic_inputs(parts: PassOne, rules: Rules) -> tuple[DataFrame, DataFrame]:
    """(eligible processor leftovers, ledger leftovers with amt_round) for pass two."""
    a = heuristic.eligible_processor(parts.left_only, rules.money)
    b = heuristic.ledger_leftovers(
        heuristic.eligible_ledger(parts.right_only, rules.money, unique_only=rules.one_to_one), rules.money)
    return a, b


def heuristic_choice(parts: PassOne, rules: Rules) -> DataFrame:
    """One row per eligible processor leftover with a candidate: the posting it takes."""
    _, b = heuristic_inputs(parts, rules)
    chosen = heuristic.with_choices(parts.left_only, b, [rules.date_window], rules.money)
    return heuristic.choice_rows(chosen, rules.date_window)


def _shared(parts: PassOne, rules: Rules) -> DataFrame:
    """Processor-only rows, each with the five matching fields of the posting it chose."""
    _, b = heuristic_inputs(parts, rules)
    rows = heuristic.with_choices(parts.left_only, b, [rules.date_window], rules.money)
    c = F.col(f"_c{rules.date_window}")
    return rows.withColumns({
        "external_id": c["external_id"], "amount_l": c["amount_l"], "posting_date": c["posting_date"],
        "user_id_l": F.when(c.isNotNull(), F.col("user_id_p")),
        "currency_l": F.when(c.isNotNull(), F.col("currency_p"))}).drop(c)


def _one_to_one(parts: PassOne, rules: Rules) -> DataFrame:
    """Unpaired rows of both sides after each chosen posting went to the least txn_id that chose it."""
    winners = stored(heuristic_choice(parts, rules).groupBy("external_id").agg(F.min("txn_id").alias("_winner")), "winners")
    once = F.col("external_id").isNotNull() & ~F.coalesce(F.col("dup_flag_l"), F.lit(False))
    postings = parts.right_only.where(once)
    ledger = [*L_COLS, *parts.ledger_extra]
    given = postings.join(winners, "external_id").select("_winner", *quoted(ledger))
    free = F.col("txn_id").isNotNull() & ~F.coalesce(F.col("dup_flag_p"), F.lit(False))
    filled = parts.left_only.where(free).drop(*ledger).join(given, F.col("txn_id") == F.col("_winner"), "left").drop("_winner")
    return (filled.unionByName(parts.left_only.where(~free)).unionByName(parts.right_only.where(~once))
            .unionByName(postings.join(winners, "external_id", "left_anti")))


def fill_pass_two(parts: PassOne, rules: Rules) -> DataFrame:
    """All rows after pass two.

    Shared (default): each choice's five matching fields are copied into its
    processor row; the posting keeps its own row.  One-to-one: each posting goes
    to the least txn_id that chose it, with all ledger columns, and its own
    ledger-only row is removed.
    """
    if rules.one_to_one:
        return parts.both.unionByName(_one_to_one(parts, rules))
    return parts.both.unionByName(_shared(parts, rules)).unionByName(parts.right_only)


def with_verdicts(parts: PassOne, rules: Rules) -> DataFrame:
    """Reconciled rows from those of pass one: pass two's fills and the match flag added."""
    extra = [c for c in parts.both.columns if c not in RECONCILED_COLS]
    return fill_pass_two(parts, rules).withColumn("match_flag", match_flag(rules)).select(*RECONCILED_COLS, *quoted(extra))


def reconcile(p: DataFrame, l: DataFrame, rules: Rules = DEFAULT) -> DataFrame:
    """Reconciled rows of typed feeds ``p`` and ``l`` under ``rules``.

    Undocumented columns of either feed follow the documented ones.
    """
    return with_verdicts(id_pass_parts(p, l, null_safe=rules.null_safe_keys), rules)


def summary_columns(matched: Column, processor_rows: Column, ledger_rows: Column, rows: Column) -> list[Column]:
    return [processor_rows.cast("bigint").alias("total_processor_rows"),
            ledger_rows.cast("bigint").alias("total_ledger_rows"),
            matched.cast("bigint").alias("matched_rows"),
            rate_pct(matched, processor_rows).alias("match_rate_pct"),
            (rows - matched).cast("bigint").alias("exceptions_rows")]


def summarize(reconciled: DataFrame) -> DataFrame:
    """The five headline numbers of a reconciled table (one row, zeros when empty)."""
    agg = reconciled.agg(F.count("txn_id").alias("_tp"), F.count("external_id").alias("_tl"),
                         F.count_if(F.col("match_flag")).alias("_m"), F.count(F.lit(1)).alias("_n"))
    return agg.select(*summary_columns(F.col("_m"), F.col("_tp"), F.col("_tl"), F.col("_n")))
