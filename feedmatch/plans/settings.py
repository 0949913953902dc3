"""Reconciliation under many settings at once.

Pass one does not depend on the settings, so it runs once.  Pass two depends
only on the window: one candidate join at the widest window records each pair's
gap, and one aggregation picks, for every window, the least candidate within it.
The amounts' difference is computed once per window, and the matches of every
(tolerance, window) setting are counted in a single aggregation of comparisons.
A sweep over 36 settings therefore costs about one reconciliation, not 36.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmatch.functions.money import rate_pct
from feedmatch.operators import heuristic
from feedmatch.operators.id_pass import id_pass_parts
from feedmatch.operators.verdict import match_flag
from feedmatch.plans.reconcile import SUMMARY_COLS, heuristic_inputs
from feedmatch.rules import DEFAULT, Rules
from feedmatch.sources.workdir import stored

TOGETHER = 200  # settings counted in one aggregation


def _differences(p: DataFrame, l: DataFrame, windows: list[int]) -> DataFrame:
    """Reconciled rows under every window at once.

    Columns: txn_id and, for each window w, ``_id{w}`` (the external_id after
    pass two) and ``_d{w}``: the amounts' difference where a row passes all other
    checks of a match, else null.
    """
    parts = id_pass_parts(p, l)
    _, b = heuristic_inputs(parts, DEFAULT)
    rows = (heuristic.with_choices(parts.left_only, b, windows)
            .unionByName(parts.both, allowMissingColumns=True).unionByName(parts.right_only, allowMissingColumns=True))
    out = []
    for w in windows:
        f = _filled(w)
        ok = match_flag(Rules(float("inf"), w), **f)
        out += [f["external_id"].alias(f"_id{w}"), F.when(ok, F.abs(F.col("amount_p") - f["amount_l"])).alias(f"_d{w}")]
    return rows.select("txn_id", *out)


def _filled(w: int) -> dict[str, Column]:
    c = F.col(f"_c{w}")
    return dict(external_id=F.coalesce(F.col("external_id"), c["external_id"]),
                amount_l=F.coalesce(F.col("amount_l"), c["amount_l"]),
                currency_l=F.coalesce(F.col("currency_l"), F.when(c.isNotNull(), F.col("currency_p"))),
                posting_date=F.coalesce(F.col("posting_date"), c["posting_date"]))


def _matches(r: Rules) -> Column:
    return F.count_if(F.col(f"_d{r.date_window}") <= F.lit(float(r.amount_tolerance)))


def settings_list(settings) -> list[Rules]:
    return [s if isinstance(s, Rules) else Rules(float(s[0]), int(s[1])) for s in settings]


def summaries(p: DataFrame, l: DataFrame, settings, labels: list[str] | None = None) -> DataFrame:
    """One summary row per setting: amount_tolerance, date_window and the five numbers.

    With ``labels`` each row also carries its setting's label in ``label``.
    """
    rules = settings_list(settings)
    rows = _differences(p, l, sorted({r.date_window for r in rules}))
    if len(rules) > TOGETHER:
        rows = stored(rows, "differences")
    groups = [_summaries(rows, rules[at : at + TOGETHER], labels and labels[at : at + TOGETHER])
              for at in range(0, len(rules), TOGETHER)]
    return reduce(DataFrame.unionByName, groups)


def _summaries(rows: DataFrame, rules: list[Rules], labels: list[str] | None) -> DataFrame:
    aggs = [F.count("txn_id").alias("_tp"), F.count(F.lit(1)).alias("_n")]
    aggs += [F.count(f"_id{w}").alias(f"_tl{w}") for w in sorted({r.date_window for r in rules})]
    agg = rows.agg(*aggs, *[_matches(r).alias(f"_m{i}") for i, r in enumerate(rules)])
    structs = []
    for i, r in enumerate(rules):
        m, tp, tl = F.col(f"_m{i}"), F.col("_tp"), F.col(f"_tl{r.date_window}")
        label = [F.lit(labels[i]).alias("label")] if labels else []
        structs.append(F.struct(
            *label, F.lit(float(r.amount_tolerance)).alias("amount_tolerance"), F.lit(int(r.date_window)).alias("date_window"),
            tp.alias("total_processor_rows"), tl.alias("total_ledger_rows"), m.alias("matched_rows"),
            rate_pct(m, tp).alias("match_rate_pct"), (F.col("_n") - m).alias("exceptions_rows")))
    return agg.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def matches_per_txn(p: DataFrame, l: DataFrame, settings) -> DataFrame:
    """Per non-null txn_id, the number of matched rows under each setting (``_m{i}``)."""
    rules = settings_list(settings)
    rows = _differences(p, l, sorted({r.date_window for r in rules}))
    return (rows.where(F.col("txn_id").isNotNull()).groupBy("txn_id")
            .agg(*[_matches(r).alias(f"_m{i}") for i, r in enumerate(rules)]))


def presets_from_table(presets: DataFrame) -> list[tuple[str, Rules]]:
    """Named settings from a preset table, which is configuration: a few rows that people wrote."""
    rows = presets.select("preset", "amount_tolerance", "date_window").collect()
    return [(r["preset"], Rules(float(r["amount_tolerance"]), int(r["date_window"]))) for r in rows]


def preset_summaries(p: DataFrame, l: DataFrame, presets: DataFrame) -> DataFrame:
    """One summary row per named preset."""
    named = presets_from_table(presets)
    if not named:
        schema = ("preset string, total_processor_rows bigint, total_ledger_rows bigint, matched_rows bigint, "
                  "match_rate_pct double, exceptions_rows bigint")
        return p.sparkSession.createDataFrame([], schema)
    s = summaries(p, l, [r for _, r in named], labels=[n for n, _ in named])
    return s.select("label", *SUMMARY_COLS).withColumnRenamed("label", "preset")
