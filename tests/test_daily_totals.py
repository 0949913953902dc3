"""Daily totals of a posting stream that is stopped and taken up again.  All rows are made up for the tests."""

import datetime

from feedmatch.streaming.alerts import daily_control_totals, emitted_days
from tests.feeds import frames, land, lrow


def test_each_day_is_emitted_once_when_due_also_across_a_restart(spark, tmp_path):
    post = lambda number, rows: land(frames(spark, [], rows)[1], tmp_path / "landing", number)
    at = lambda day, hour=12: datetime.datetime(2025, 5, day, hour)
    run = lambda: {(x.posting_day.day, x.currency): tuple(x[2:]) for x in daily_control_totals(spark, str(tmp_path / "landing"), str(tmp_path / "out")).collect()}
    emitted = lambda: sorted((x.posting_day.day, x.currency, x.postings, x.amount) for x in emitted_days(spark, str(tmp_path / "out")).collect())
    post(0, [lrow("a", "1", "2025-05-01", received=at(1)), lrow("b", "2", "2025-05-02", received=at(2))])
    post(1, [lrow("c", "4", "2025-05-01", received=at(4, 23)), lrow("d", "8", "2025-05-04", received=at(5, 0))])
    assert run() == {(1, "USD"): (2, 5.0, 0), (2, "USD"): (1, 2.0, 0), (4, "USD"): (1, 8.0, 0)}
    assert emitted() == [(1, "USD", 2, 5.0)]  # due at midnight of the fifth
    post(2, [lrow("e", "16", "2025-05-01", received=at(6)), lrow("f", "32", "2025-05-04", currency="EUR", received=at(7))])
    assert run() == {(1, "USD"): (2, 5.0, 1), (2, "USD"): (1, 2.0, 0), (4, "USD"): (1, 8.0, 0), (4, "EUR"): (1, 32.0, 0)}
    assert emitted() == [(1, "USD", 2, 5.0), (2, "USD", 1, 2.0)]
    assert run() and len(emitted()) == 2  # nothing new arrived
    post(3, [lrow("g", "64", "2025-05-09", received=at(9))])
    run()
    assert emitted() == [(1, "USD", 2, 5.0), (2, "USD", 1, 2.0), (4, "EUR", 1, 32.0), (4, "USD", 1, 8.0)]
