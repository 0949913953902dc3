"""The month-end roll-forward against a separate reconciliation for each month."""

import datetime
import os
import random

import pytest
from pyspark.sql import functions as F

from feedmatch.plans import rollforward
from feedmatch.plans.reconcile import reconcile
from feedmatch.rules import STRICT
from feedmatch.sources.feeds import load_feeds, type_ledger, type_processor
from tests.feeds import frames, lrow, prow


def month_by_month(p, l):
    """What separate runs over the rows received by each month-end give."""
    months = sorted({x.m for feed in (p, l) for x in feed.select(F.trunc(F.col("received_at").cast("date"), "month").alias("m")).distinct().collect()})
    out, before = [], {}
    for month in months:
        end = (month + datetime.timedelta(days=32)).replace(day=1)
        received = [feed.where(F.col("received_at") < F.lit(datetime.datetime(end.year, end.month, 1)).cast("timestamp_ntz")) for feed in (p, l)]
        rows = reconcile(*received).where("txn_id is not null").groupBy("txn_id").agg(F.max("match_flag").alias("matched")).collect()
        now = {x.txn_id: x.matched for x in rows}
        opened = {x for x, matched in now.items() if not matched}
        out.append((month, len(now) - len(opened), len(opened), len(opened - before.keys()), sum(now[x] and not was for x, was in before.items()), sum(before.get(x, False) for x in opened)))
        before = now
    return out


def balanced(rows):
    last = 0
    for x in rows:
        last += x.new_items - x.cleared_items + x.reopened_items
        if x.open_items != last:
            return False
    return True


def dealt(spark, seed, months):
    """Made-up feeds in which few ids, users and amounts meet in every order."""
    dice = random.Random(seed)
    arrived = lambda: datetime.datetime(2019, 1, 15) + datetime.timedelta(days=30.44 * dice.randrange(months))
    day = lambda: f"2025-05-{dice.randrange(1, 12):02d}"
    ids = [f"t{k}" for k in range(60)]
    some = lambda: dict(amount=dice.choice(["5", "7", "x"]), user=dice.choice(["a", "b"]), currency=dice.choice(["USD", "USD", "EUR"]), received=arrived())
    p = [prow(dice.choice([*ids, None]), settled=day(), **some()) for _ in range(80)]
    l = [lrow(dice.choice([*ids, *(f"z{k}" for k in range(9)), None]), posting=day(), **some()) for _ in range(50)]
    p, l = frames(spark, p, l)
    return type_processor(p), type_ledger(l)


@pytest.mark.parametrize("bits", [3, 62])
def test_equals_a_run_for_each_month(spark, monkeypatch, bits):
    monkeypatch.setattr(rollforward, "BITS", bits)
    p, l = dealt(spark, bits, 7)
    found = sorted(rollforward.month_end_rollforward(p, l).collect())
    assert [tuple(x) for x in found] == month_by_month(p, l)
    assert balanced(found) and sum(x.reopened_items for x in found) and sum(x.cleared_items for x in found)


def test_equals_a_run_for_each_month_on_dirty_tables(spark, data_root):
    p, l = load_feeds(spark, os.path.join(data_root, "odd"))
    found = sorted(rollforward.month_end_rollforward(p, l).collect())
    assert [tuple(x) for x in found] == month_by_month(p, l)


def test_balance_holds_over_many_years(spark):
    found = sorted(rollforward.month_end_rollforward(*dealt(spark, 9, 150)).collect())
    assert len(found) > 70 and balanced(found)


def test_no_rows_and_unfit_rules(spark):
    p, l = dealt(spark, 1, 2)
    assert rollforward.month_end_rollforward(p.limit(0), l.limit(0)).collect() == []
    assert [x.matched_items + x.open_items for x in rollforward.month_end_rollforward(p.limit(0), l).collect()] == [0, 0]
    with pytest.raises(ValueError, match="tolerance"):
        rollforward.month_end_rollforward(p, l, STRICT)
