"""Largest one-to-one pairing of leftover records and postings.

Within one user, currency and cent amount a record and a posting may pair when
their times lie less than window+1 days apart.  All these windows are equally
wide, so a sweep in order of time that pairs each arrival with the oldest one
still waiting on the other side makes as many pairs as possible.

The sweep sees only counts per distinct time, and remembers no more of them than
one window holds.  It says how many of which times pair; the ids follow by joins
on their place among the ids of the same time.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmatch.functions.money import epoch_micros
from feedmatch.operators.heuristic import A_KEYS, B_KEYS
from feedmatch.sources.shipping import ship_package

DAY = 86_400_000_000
GROUP = ["user", "currency", "amount"]
RUN = ["p_at", "p_from", "l_at", "l_from", "n"]


def sweep(times: Iterator[tuple[int, int, int]], reach: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pair the (time, records, postings) of one group, given in order of time.

    Yields (record time, first place, posting time, first place, pairs).  Times
    pair when they are less than ``reach`` apart.
    """
    waiting: deque[list[int]] = deque()  # [side, time, first place still free, number free], all of one side
    for at, *counts in times:
        while waiting and at - waiting[0][1] >= reach:
            waiting.popleft()
        for side, left in enumerate(counts):
            place = 0
            while left and waiting and waiting[0][0] != side:
                other = waiting[0]
                n = min(left, other[3])
                mine, theirs = (at, place), (other[1], other[2])
                yield (*mine, *theirs, n) if side == 0 else (*theirs, *mine, n)
                left, place = left - n, place + n
                other[2] += n
                other[3] -= n
                if not other[3]:
                    waiting.popleft()
            if left:
                waiting.append([side, at, place, left])


def _placed(rows: DataFrame, keys: tuple[str, ...], time: str, name: str, side: str) -> DataFrame:
    """Complete rows as (group, time, place among the ids of that time, id)."""
    complete = rows.select(*[F.col(k).alias(g) for k, g in zip(keys, GROUP)], epoch_micros(F.col(time)).alias(f"{side}_at"), name).na.drop()
    order = Window.partitionBy(*GROUP, f"{side}_at").orderBy(name)
    return complete.withColumn(f"{side}_place", F.row_number().over(order).cast("long") - 1)


def max_pairing(a: DataFrame, b: DataFrame, window: int) -> DataFrame:
    """A largest set of (txn_id, external_id) candidate pairs with no id used twice.

    ``a`` and ``b`` are processor and ledger leftovers with ``amt_round``, in which
    no id repeats.  Rows without user, currency, amount or time pair with nothing.
    """
    ship_package()
    reach = (window + 1) * DAY
    p, l = _placed(a, A_KEYS, "settled_at", "txn_id", "p"), _placed(b, B_KEYS, "posting_date", "external_id", "l")
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    times = (p.select(*GROUP, F.col("p_at").alias("at"), one.alias("p"), none.alias("l"))
             .unionByName(l.select(*GROUP, F.col("l_at").alias("at"), none.alias("p"), one.alias("l")))
             .groupBy(*GROUP, "at").agg(F.sum("p").alias("p"), F.sum("l").alias("l")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from itertools import groupby, islice

        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        pairs = ((*group, *pair) for group, of_group in groupby(rows, key=lambda row: row[:3])
                 for pair in sweep((row[3:] for row in of_group), reach))
        while some := list(islice(pairs, 10_000)):
            yield pd.DataFrame(some, columns=[*GROUP, *RUN])

    amount = times.schema["amount"].dataType.simpleString()
    runs = (times.repartition(*GROUP).sortWithinPartitions(*GROUP, "at")
            .mapInPandas(run, f"user string, currency string, amount {amount}, " + ", ".join(f"{c} long" for c in RUN)))
    pairs = (runs.withColumn("k", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)))
             .select(*GROUP, "p_at", (F.col("p_from") + F.col("k")).alias("p_place"), "l_at", (F.col("l_from") + F.col("k")).alias("l_place")))
    return (pairs.join(p, [*GROUP, "p_at", "p_place"]).join(l, [*GROUP, "l_at", "l_place"]).select("txn_id", "external_id"))
