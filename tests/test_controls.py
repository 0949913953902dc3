"""Controls around the reconciliation.  All ids, users and amounts are made up for the tests."""

import datetime

from feedmatch.plans import controls
from feedmatch.sources.feeds import type_ledger, type_processor
from tests.feeds import frames, lrow, prow

LATER = datetime.datetime(2025, 5, 9)


def typed(spark, p_rows, l_rows):
    p, l = frames(spark, p_rows, l_rows)
    return type_processor(p), type_ledger(l)


def number(n):
    return f"T{n:012d}"


def test_runs_of_missing_numbers_also_across_ranges(spark):
    paid = [3, 4, 4, 7, 2_500_000, 2_500_002]
    posted = [1, 5, 5, 6, 8, 1_700_000, 2_500_001, 2_600_000]
    p, l = typed(spark, [prow(f" {number(n)}") for n in paid] + [prow("T12"), prow(None)], [lrow(number(n)) for n in posted])
    assert sorted(map(tuple, controls.missing_transaction_numbers(p, l).collect())) == [
        (number(5), number(6), 2, 2), (number(8), number(2_499_999), 2_499_992, 2), (number(2_500_001), number(2_500_001), 1, 1)]


def test_double_charges_split_after_more_than_a_day(spark):
    p, _ = typed(spark, [prow("a", settled="2025-05-01"), prow("a", settled="2025-05-01"), prow("b", settled="2025-05-02"),
                         prow("c", settled="2025-05-03 00:00:01"), prow("d", amount="11", settled="2025-05-01"),
                         prow("e", user=None), prow("f", user=None)], [])
    found = controls.possible_double_charges(p).collect()
    assert [tuple(x) for x in found] == [("U1", "M", "USD", 10.0, datetime.datetime(2025, 5, 1), datetime.datetime(2025, 5, 2), 2, 10.0)]


def test_refunds_count_by_their_latest_status_and_reversals_clear_them(spark):
    p, l = typed(spark,
                 [prow("a"), prow("a", status="refunded", received=LATER), prow("b", status="refunded"), prow("b", received=LATER),
                  prow("c", status="refunded"), prow("d", status="refunded"), prow("e", status="refunded"), prow("e", status=None)],
                 [lrow("a"), lrow("a"), lrow("b"), lrow("c"), lrow("c", status="reversed"), lrow("e")])
    assert sorted((x.txn_id, x.last_received) for x in controls.refunds_still_booked(p, l).collect()) == [
        ("a", LATER), ("e", datetime.datetime(2025, 5, 3, 12))]


def test_references_are_repaired_despite_prefix_case_and_spaces(spark):
    p, l = typed(spark, [prow("T1"), prow("T1"), prow("T2", amount="7"), prow("T3")],
                 [lrow("EXTT1"), lrow(" t2"), lrow("T2"), lrow("T3"), lrow("EXT"), lrow(None), lrow("EXTEXTT3")])
    assert sorted(map(tuple, controls.reference_repairs(p, l).collect())) == [
        (" t2", "T2", 1, 1, True, False), ("EXTT1", "T1", 1, 2, False, True)]


def test_controls_of_empty_feeds(spark):
    p, l = typed(spark, [], [])
    assert controls.possible_double_charges(p).count() == 0
    for control in (controls.missing_transaction_numbers, controls.refunds_still_booked, controls.reference_repairs):
        assert control(p, l).count() == 0
