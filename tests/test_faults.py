"""Planted faults and what the reconciliation shows of them.  All rows are made up for the tests."""

from feedmatch.operators import faults
from feedmatch.plans import analysis
from feedmatch.plans.reconcile import reconcile
from feedmatch.sources.feeds import type_ledger, type_processor
from tests.feeds import frames, lrow, prow


def test_a_fault_is_detected_only_by_its_own_reason(spark):
    kinds = list(faults.FAULT_REASONS)
    # A withheld payment, a changed reference that pass two repairs, one that it can't, a drift, and a delay without effect.
    p, l = frames(spark, [prow("a", user="U1"), prow("b", user="U2"), prow("c", user="U3"), prow("d"), prow("e")],
                  [lrow("EXTb", user="U2"), lrow("EXTc", user="U3", amount="99"), lrow("d", amount="12"), lrow("e", amount="13")])
    planted = {"a": ("a", "withheld_payment"), "b": ("EXTb", "changed_reference"), "c": ("EXTc", "changed_reference"),
               "d": ("d", "amount_drift"), "e": ("e", "delayed_posting")}
    plants = spark.createDataFrame([(t, ext, *[k == kind for k in kinds]) for t, (ext, kind) in planted.items()],
                                   ", ".join(["txn_id string", "ext_id string", *[f"{k} boolean" for k in kinds]]))
    reasons = analysis.exception_reasons(reconcile(type_processor(p), type_ledger(l)))
    found = {x.fault_kind: (x.planted, x.flagged, x.flagged_pct) for x in faults.detected_faults(plants, reasons).collect()}
    assert found == {"duplicate_processor": (0, 0, 0.0), "withheld_payment": (1, 1, 100.0), "changed_reference": (2, 1, 50.0),
                     "amount_drift": (1, 1, 100.0), "delayed_posting": (1, 0, 0.0), "duplicate_ledger": (0, 0, 0.0)}


def test_derived_postings_change_only_as_asked(spark):
    feed = type_processor(frames(spark, [prow(f"T{k}") for k in range(400)], [])[0])
    ledger = faults.derive_ledger(feed)
    before = {x.external_id: x for x in ledger.collect()}
    assert len(before) == len({x.entry_id for x in before.values()}) == 400
    moved = {x.external_id: (x.posting_date - before[x.external_id].posting_date).days for x in faults.delay_postings(ledger).collect()}
    assert set(moved.values()) <= {0, 3, 4, 5} and 0 < sum(x > 0 for x in moved.values()) < 60
    drifts = {round(x.amount - before[x.external_id].amount, 2) for x in faults.drift_amounts(ledger).collect()}
    assert drifts <= {0.0, *faults.DRIFTS} and len(drifts) > 1
    changed = [x.external_id for x in faults.rewrite_external_ids(ledger).collect() if x.external_id not in before]
    assert 0 < len(changed) < 60 and all(x[:3] == "EXT" and x[3:] in before for x in changed)
