"""Jobs over a folder of small feeds with known answers.  All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from feedmatch import jobs
from tests.feeds import ARRIVED, frames, lrow, prow


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("feeds"))
    p, l = frames(spark, [
        prow("t1"), prow("t2", "20.00"), prow("t3", "30.00"), prow("t4", "40.00"), prow("t5", "40.00", "2025-05-02"),
        prow("t6", "much", "2025-04-01"), prow("t7", "5.00", None),
    ], [
        lrow("t1"), lrow("t2", "20.03"), lrow("t3", "30.00", "2025-05-04"), lrow("x9", "40.00", "2025-05-02"),
    ])
    p.write.parquet(f"{path}/processor_txns.parquet")
    l.withColumn("note", F.lit("n")).write.parquet(f"{path}/ledger_postings.parquet")
    presets = [("default", 0.05, 2), ("strict", 0.01, 1), ("loose", 0.1, 3)]
    spark.createDataFrame(presets, "preset string, amount_tolerance double, date_window int").write.parquet(f"{path}/rule_presets.parquet")
    return path


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_schema_check_names_undocumented_columns(spark, folder):
    assert rows(jobs.feed_schema_check(spark, folder)) == [("ledger_postings", "", "note", True), ("processor_txns", "", "", True)]


def test_quality_profile_counts_missing_unreadable_and_distinct_cells(spark, folder):
    found = {x[:2]: x[2:] for x in rows(jobs.feed_quality_profile(spark, folder))}
    assert found["processor_txns", "amount"] == (7, 0, 1, 5)
    assert found["processor_txns", "settled_at"] == (7, 1, 0, 3)
    assert found["ledger_postings", "external_id"] == (4, 0, 0, 4)
    assert len(found) == 19


def test_quality_profile_never_holds_values_of_several_columns_at_once(spark, folder):
    plan = jobs.feed_quality_profile(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Expand" not in plan


def test_rows_with_unreadable_required_values_are_set_aside(spark, folder):
    assert rows(jobs.quarantine_unreadable_rows(spark, folder)) == [
        ("processor_txns", "t6", ARRIVED, "amount"), ("processor_txns", "t7", ARRIVED, "settled_at")]


def test_unmatched_payments_by_age(spark, folder):
    assert rows(jobs.unmatched_aging(spark, folder)) == [("31+", 1, None), ("unknown", 1, 5.0)]


def test_a_posting_taken_twice_keeps_its_own_row(spark, folder):
    assert rows(jobs.reused_ledger_orphans(spark, folder)) == [("x9", 2, 1)]


def test_verdicts_that_differ_from_the_default(spark, folder):
    assert {x[:2] for x in rows(jobs.verdict_changes_between_presets(spark, folder))} == {("strict", "t2"), ("loose", "t3")}


def test_saved_summary_and_report_hold_the_headline_numbers(spark, folder):
    saved = {x.metric: x.value for x in jobs.saved_run_summary(spark, folder).where("exception_type is null").collect()}
    assert saved == {"total_processor_rows": 7, "total_ledger_rows": 6, "matched_rows": 4, "match_rate_pct": 57.14, "exceptions_rows": 4}
    assert rows(jobs.reconciliation_report(spark, folder)) == [
        (1, "Processor rows", "7"), (2, "Ledger rows", "6"), (3, "Matched rows", "4"), (4, "Match rate", "57.14%"), (5, "Exceptions", "4")]


def test_audit_sample_holds_each_matched_payment_of_a_quiet_day(spark, folder):
    assert sorted(x.txn_id for x in jobs.audit_sample(spark, folder).collect()) == ["t1", "t2", "t4", "t5"]
