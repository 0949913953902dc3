"""Deal rows to shards on a consistent-hash ring with bounded loads.

The ring has ARCS arcs.  Each shard owns POINTS virtual nodes at hashed places, and
a row belongs to the first virtual node clockwise from the arc of its key's hash.
A shard takes no more rows than its bound; rows beyond it go on clockwise to the
next shard with room.  So loads stay within the bound, and when shards are added
or removed most rows stay where they were.

Only the number of rows of each arc comes to the driver.  The plan made from it
says how many of an arc's rows, in the order of their hashes, go to which shard
and from which slot on.
"""

from __future__ import annotations

from bisect import bisect_left
from hashlib import blake2b
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ARCS = 4096
POINTS = 64


def ring(shards: int) -> list[tuple[int, int]]:
    """(arc, shard) of every virtual node, clockwise."""
    at = lambda shard, k: int.from_bytes(blake2b(f"{shard}/{k}".encode(), digest_size=8).digest()) % ARCS
    return sorted((at(shard, k), shard) for shard in range(shards) for k in range(POINTS))


def plan(counts: dict[int, int], shards: int, slack: float) -> list[tuple[int, int, int, int, int]]:
    """(arc, first rank, end rank, shard, first slot) for all rows, given the rows of each arc."""
    total, nodes = sum(counts.values()), ring(shards)
    if slack:
        room = [int((1 + slack) * total / shards) + 1] * shards
    else:
        room = [total // shards + (k < total % shards) for k in range(shards)]
    taken, out = [0] * shards, []
    for arc in sorted(counts):
        rank, node = 0, bisect_left(nodes, (arc, -1))
        while rank < counts[arc]:
            shard = nodes[node % len(nodes)][1]
            fits = min(counts[arc] - rank, room[shard] - taken[shard])
            if fits:
                out.append((arc, rank, rank + fits, shard, taken[shard]))
                taken[shard] += fits
                rank += fits
            node += 1
    return out


def assign_shards(rows: DataFrame, shards: int, key: str = "doc_id", slack: float = 0.0) -> DataFrame:
    """``rows`` with their shard, from 0, and slot, their number within it, from 0 without gaps.

    No shard holds more than 1 + ``slack`` times the mean; with 0, row counts differ
    by one at most.  Null keys share one arc and equal keys theirs, where they go on
    to further shards as others do.  Columns named shard or slot are replaced.
    """
    hashed = rows.drop("shard", "slot").withColumn("_hash", F.xxhash64(F.col(key).cast("string")))
    hashed = hashed.withColumn("_arc", F.pmod("_hash", F.lit(ARCS)).cast("int"))
    counts = dict(hashed.groupBy("_arc").count().collect())
    dealt = rows.sparkSession.createDataFrame(plan(counts, shards, slack), "_arc int, _from long, _to long, shard int, _slot long")
    rank = F.row_number().over(Window.partitionBy("_arc").orderBy("_hash", key)) - 1
    return (hashed.withColumn("_rank", rank).join(F.broadcast(dealt), "_arc").where("_rank >= _from and _rank < _to")
            .withColumn("slot", F.col("_slot") + F.col("_rank") - F.col("_from")).drop("_hash", "_arc", "_rank", "_from", "_to", "_slot"))
