"""Match verdict and reason codes of a reconciled row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmatch.functions.money import day_gap, within_tolerance
from feedmatch.rules import Rules

# Reason codes, in output order.  The last four apply only when both ids are present.
REASON_CODES = ("missing_in_ledger", "missing_in_processor", "duplicate_processor", "duplicate_ledger",
                "currency_mismatch", "missing_date", "date_out_of_window", "amount_mismatch")


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def match_flag(rules: Rules, external_id="external_id", amount_l="amount_l", currency_l="currency_l",
               posting_date="posting_date", dup_flag_l="dup_flag_l") -> Column:
    """True when both ids, equal currencies, both dates, gap within the window,
    amounts within the tolerance, and no duplicate flag; never null."""
    cols = {k: F.col(v) if isinstance(v, str) else v for k, v in dict(
        external_id=external_id, amount_l=amount_l, currency_l=currency_l,
        posting_date=posting_date, dup_flag_l=dup_flag_l).items()}
    ok = (F.col("txn_id").isNotNull() & cols["external_id"].isNotNull()
          & (F.col("currency_p") == cols["currency_l"])
          & F.col("settled_at").isNotNull() & cols["posting_date"].isNotNull()
          & (day_gap(F.col("settled_at"), cols["posting_date"]) <= F.lit(rules.date_window))
          & within_tolerance(F.col("amount_p"), cols["amount_l"], rules.amount_tolerance, rules.money)
          & ~_flag(F.col("dup_flag_p")) & ~_flag(cols["dup_flag_l"]))
    return F.coalesce(ok, F.lit(False))


def reason_list(rules: Rules) -> Column:
    """Codes of every failed check, joined by ';' (empty text for a match)."""
    both_ids = F.col("txn_id").isNotNull() & F.col("external_id").isNotNull()
    dates = F.col("settled_at").isNotNull() & F.col("posting_date").isNotNull()
    in_tol = within_tolerance(F.col("amount_p"), F.col("amount_l"), rules.amount_tolerance, rules.money)
    checks = [
        F.col("external_id").isNull(),
        F.col("txn_id").isNull(),
        _flag(F.col("dup_flag_p")),
        _flag(F.col("dup_flag_l")),
        both_ids & ~_flag(F.col("currency_p") == F.col("currency_l")),
        both_ids & ~dates,
        both_ids & dates & (day_gap(F.col("settled_at"), F.col("posting_date")) > F.lit(rules.date_window)),
        both_ids & ~_flag(in_tol),
    ]
    return F.concat_ws(";", *[F.when(c, F.lit(code)) for c, code in zip(checks, REASON_CODES)])
