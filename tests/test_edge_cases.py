"""Reconciliation rules on tiny hand-written feeds (made-up rows), one case per rule."""

import pytest
from pyspark.sql import functions as F

from feedmatch.plans import analysis
from feedmatch.plans.reconcile import reconcile, summarize
from feedmatch.rules import DEFAULT
from feedmatch.sources.feeds import MissingColumnsError, type_ledger, type_processor
from tests.feeds import frames, lrow, prow


def run(spark, p_rows, l_rows, rules=DEFAULT):
    p, l = frames(spark, p_rows, l_rows)
    return reconcile(type_processor(p, rules.money), type_ledger(l, rules.money), rules)


def flags(df):
    return sorted((r["txn_id"], r["external_id"], r["match_flag"]) for r in df.collect())


def test_drift_of_five_cents_on_large_amount_matches(spark):
    r = run(spark, [prow("T1", "100.00")], [lrow("T1", "100.05")])
    assert flags(r) == [("T1", "T1", True)]


def test_exact_five_cents_fails_in_doubles_but_passes_as_decimals(spark):
    p, l = [prow("T1", "10.00")], [lrow("T1", "10.05")]
    assert flags(run(spark, p, l)) == [("T1", "T1", False)]
    assert flags(run(spark, p, l, DEFAULT.with_(money="decimal"))) == [("T1", "T1", True)]


def test_changed_id_matches_in_pass_two_and_posting_stays_unmatched(spark):
    r = run(spark, [prow("T1")], [lrow("EXTT1")])
    rows = {(x["txn_id"], x["_merge"]): x for x in r.collect()}
    filled = rows[("T1", "left_only")]
    assert filled["external_id"] == "EXTT1" and filled["entry_id"] is None and filled["match_flag"]
    assert analysis.unmatched_ledger(r).count() == 1


def test_repeated_ids_multiply_and_all_copies_are_exceptions(spark):
    r = run(spark, [prow("T1"), prow("T1")], [lrow("T1", entry_id=f"L{i}") for i in range(3)])
    s = summarize(r).first()
    assert (s.total_processor_rows, s.total_ledger_rows, s.matched_rows, s.exceptions_rows) == (6, 6, 0, 6)


def test_duplicated_ledger_orphan_can_still_match(spark):
    r = run(spark, [prow("T1")], [lrow("EXTT1"), lrow("EXTT1")])
    assert analysis.matched(r).count() == 1
    assert analysis.unmatched_ledger(r).count() == 2


def test_first_candidate_is_the_least_reference_not_the_nearest(spark):
    r = run(spark, [prow("T1", settled="2025-05-03")],
            [lrow("A1", posting="2025-05-01"), lrow("B1", posting="2025-05-03")])
    filled = r.where(F.col("txn_id") == "T1").first()
    assert filled["external_id"] == "A1"


def test_shared_candidate_and_one_to_one(spark):
    p = [prow("T1"), prow("T2")]
    l = [lrow("X1")]
    shared = run(spark, p, l)
    assert sorted(x["txn_id"] for x in analysis.matched(shared).collect()) == ["T1", "T2"]
    consumed = run(spark, p, l, DEFAULT.with_(one_to_one=True))
    assert [x["txn_id"] for x in analysis.matched(consumed).collect()] == ["T1"]
    assert analysis.unmatched_ledger(consumed).count() == 0
    assert consumed.where(F.col("txn_id") == "T1").first()["entry_id"] == "L-X1"


def test_pass_two_needs_equal_rounded_amounts(spark):
    r = run(spark, [prow("T1", "10.00")], [lrow("X1", "10.03")])
    assert analysis.unmatched_processor(r).count() == 1 and analysis.unmatched_ledger(r).count() == 1


def test_users_are_not_compared_in_pass_one(spark):
    assert flags(run(spark, [prow("T1", user="U1")], [lrow("T1", user="U2")])) == [("T1", "T1", True)]


def test_failed_id_pair_is_not_retried_in_pass_two(spark):
    r = run(spark, [prow("T1", settled="2025-05-01")], [lrow("T1", posting="2025-05-06"), lrow("X9")])
    row = r.where(F.col("txn_id") == "T1").first()
    assert row["external_id"] == "T1" and not row["match_flag"]


def test_currency_mismatch_is_an_exception_in_neither_unmatched_set(spark):
    r = run(spark, [prow("T1", currency="USD")], [lrow("T1", currency="EUR")])
    assert flags(r) == [("T1", "T1", False)]
    assert analysis.unmatched_processor(r).count() == 0 and analysis.unmatched_ledger(r).count() == 0


@pytest.mark.parametrize("posting,ok", [
    ("2025-05-03 23:00:00", True), ("2025-05-04 00:00:00", False),
    ("2025-04-28 01:00:00", True), ("2025-04-28 00:00:00", False)])
def test_whole_day_gap_truncates(spark, posting, ok):
    r = run(spark, [prow("T1", settled="2025-05-01 00:00:00")], [lrow("T1", posting=posting)])
    assert flags(r) == [("T1", "T1", ok)]


@pytest.mark.parametrize("p,l", [
    (prow("T1", amount="$10.00"), lrow("T1")), (prow("T1", settled="01/05/2025"), lrow("T1")),
    (prow("T1", currency="NA"), lrow("T1"))])
def test_unreadable_values_give_false_never_null(spark, p, l):
    assert flags(run(spark, [p], [l])) == [("T1", "T1", False)]


def test_null_ids_never_join_unless_null_safe(spark):
    p, l = [prow(None)], [lrow(None)]
    r = run(spark, p, l)
    assert r.count() == 2
    assert analysis.unmatched_processor(r).count() == 2 and analysis.unmatched_ledger(r).count() == 2
    safe = run(spark, p, l, DEFAULT.with_(null_safe_keys=True))
    assert safe.count() == 1 and safe.first()["_merge"] == "both" and not safe.first()["match_flag"]


def test_repeated_id_without_partner_skips_pass_two(spark):
    r = run(spark, [prow("T1"), prow("T1")], [lrow("X1")])
    assert analysis.unmatched_processor(r).count() == 2 and analysis.unmatched_ledger(r).count() == 1


def test_cent_rounding_uses_the_binary_value(spark):
    r = run(spark, [prow("T1", "1.015")], [lrow("X1", "1.01")])
    assert analysis.matched(r).count() == 1


def test_ids_stay_text_and_date_named_extras_become_timestamps(spark):
    p, _ = frames(spark, [prow("007")], [])
    p = p.withColumn("updated_by", F.lit("alice"))
    typed = type_processor(p, keep_extra=True).first()
    assert typed["txn_id"] == "007" and typed["updated_by"] is None


def test_empty_feeds_give_zero_summary(spark):
    s = summarize(run(spark, [], [])).first()
    assert tuple(s) == (0, 0, 0, 0.0, 0)
    s = summarize(run(spark, [prow("T1")], [])).first()
    assert (s.matched_rows, s.match_rate_pct) == (0, 0.0)


def test_missing_required_column_is_named(spark):
    p, _ = frames(spark, [prow("T1")], [])
    with pytest.raises(MissingColumnsError, match="settled_at"):
        type_processor(p.drop("settled_at"))


def test_matched_and_exceptions_partition_rows_and_reasons_empty_only_on_match(spark):
    p = [prow("T1"), prow("T2", "5.00"), prow("T3", currency="EUR"), prow(None)]
    l = [lrow("T1"), lrow("T2", "5.20"), lrow("T3"), lrow("EXTT4")]
    r = run(spark, p, l)
    assert analysis.matched(r).count() + analysis.exceptions(r).count() == r.count()
    reasons = analysis.exception_reasons(r)
    assert reasons.where(F.col("exception_reasons") == "").count() == 0
    assert reasons.count() == analysis.exceptions(r).count()


def test_larger_tolerance_never_loses_a_match(spark):
    p = [prow(f"T{i}", f"{10 + i}.00") for i in range(6)]
    l = [lrow(f"T{i}", f"{10 + i}.0{i}") for i in range(6)]
    counts = [analysis.matched(run(spark, p, l, DEFAULT.with_(amount_tolerance=t))).count()
              for t in (0.0, 0.01, 0.02, 0.05, 0.1)]
    assert counts == sorted(counts)
