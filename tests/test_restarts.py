"""Streams that break off in the middle and are taken up again.  All rows are made up for the tests."""

import datetime
import random
import re

import pytest
from feedmatch.streaming import alerts
from tests.feeds import frames, land, lrow, prow

at = lambda day: datetime.datetime(2025, 5, day, 12)
PAYMENTS = [
    [prow("a", received=at(1)), prow("b", "7", received=at(1)), prow(None, received=at(1))],
    [prow("c", received=at(2)), prow("b", "7.00", received=at(2)), prow("d", user="U2", received=at(2))],
    [prow("a", "9", received=at(3)), prow("e", "7", received=at(3)), prow("b", "7", received=at(4))],
]
POSTINGS = [
    [lrow("x", received=at(1)), lrow("y", "7", received=at(1)), lrow("d", user="U2", received=at(1))],
    [lrow("w", received=at(2)), lrow(None, received=at(2)), lrow("a", received=at(3))],
    [lrow("c", received=at(9)), lrow("d", "3", user="U2", received=at(9)), lrow("x", received=at(9))],
]


@pytest.fixture
def landed(spark, tmp_path):
    """Landing folders of both feeds, of three files each."""
    for number, rows in enumerate(zip(PAYMENTS, POSTINGS)):
        for name, df in zip(("payments", "postings"), frames(spark, *rows)):
            land(df, tmp_path / name, number)
    return str(tmp_path / "payments"), str(tmp_path / "postings")


def test_ties_and_missing_times_among_repeated_ids(spark):
    rows = [("a", at(2)), ("a", at(1)), ("a", at(1)), ("b", None), ("b", at(3)), ("c", None), ("c", None), ("d", at(1))]
    found = alerts._repeated(spark.createDataFrame(rows, "txn_id string, received_at timestamp_ntz"))
    assert {tuple(x) for x in found.collect()} == {("a", 3, at(1), at(1)), ("b", 2, at(3), None), ("c", 2, None, None)}
