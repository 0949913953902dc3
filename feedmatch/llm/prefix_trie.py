"""Merge conversations that begin alike into a trie, by peeling off last turns.

A conversation becomes its path: one digest and the text's length for each turn.
Equal conversations are counted first, so that no group of copies stays together.
The distinct paths are then sorted, and each task peels its range of them: from the
greatest depth down, the nodes that survive and the conversations that end at this
depth are merged where their turns agree, the last turn is stripped, and what is left
is grouped anew.  Every node is aggregated at the moment it is found, and the number
of Spark stages doesn't depend on how long conversations are.

Only nodes on the first or last path of a range can go on in another range.  Their
parts are added up, less what both sides of a seam have counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from feedmatch.sources.shipping import ship_package
from feedmatch.sources.workdir import stored

TOGETHER = 200_000  # turns that a task peels at once

_TURN = 20  # bytes of a turn in a path: its digest and its text's length
_COUNTS = ["n_convs", "n_children", "n_leaves", "repeated_chars", "n_ends"]
_COLUMNS = {
    "node": pa.binary(), "parent": pa.binary(), "depth": pa.int64(), "conv_id": pa.int64(), **dict.fromkeys(_COUNTS, pa.int64()),
    "parent_conv_id": pa.int64(), "open": pa.bool_(), "parent_open": pa.bool_(),
    "part": pa.int64(), "first": pa.binary(), "last": pa.binary(),  # the ends of a task's range, in a row of their own
}


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, node) of each conversation in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, null first; those of equal number by their digests.
    Null roles and texts count as empty, and repeated rows as turns of their own.
    ``conversations`` (conv_id) may name more conversations, which have no turns.
    ``node`` is the trie's node at which the conversation ends.  conv_id is a whole
    number.  A single conversation's path must fit into a row, its texts needn't.
    """
    role, text = (F.coalesce(x, F.lit("")) for x in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text))
    known = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(
        F.col("turn").alias("turn"), F.unhex(F.concat(digest, F.lpad(F.hex(F.length(text)), 8, "0"))).alias("step")).alias("at"))
    if conversations is not None:
        known = known.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    steps = F.transform(F.sort_array(F.collect_list("at")), lambda x: F.hex(x["step"]))
    paths = known.groupBy("conv_id").agg(F.unhex(F.array_join(steps, "")).alias("path"))
    return stored(paths.select("conv_id", "path", F.unhex(F.md5("path")).alias("node")), "conversation-paths")


def _shared(a: bytes, b: bytes) -> int:
    """Turns that two paths begin with alike."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n // _TURN
    return int(np.argmax(np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n))) // _TURN


def _nodes(path: bytes) -> list[bytes]:
    """Names of the nodes on a path, from the root on."""
    name = md5()
    found = [name.digest()]
    for at in range(0, len(path), _TURN):
        name.update(path[at : at + _TURN])
        found.append(name.digest())
    return found


def _sizes(path: bytes) -> np.ndarray:
    """Characters of each turn's text, 0 for the root."""
    return np.concatenate(([0], np.frombuffer(path, ">u4").reshape(-1, _TURN // 4)[:, -1].astype(np.int64)))


def _peel(paths: list[bytes], copies: np.ndarray, least: np.ndarray) -> pa.RecordBatch:
    """All nodes of sorted distinct paths; each path stands for ``copies`` conversations, the first being ``least``."""
    ends = np.array([len(x) // _TURN for x in paths])
    alike = np.array([-1, *map(_shared, paths[:-1], paths[1:])])  # turns shared with the path before
    with_first = np.minimum.accumulate(np.append(ends[0], alike[1:]))
    with_last = np.minimum.accumulate(np.append(ends[-1], alike[:0:-1]))[::-1]
    by_end = np.argsort(ends, kind="stable")
    by_end = np.split(by_end, np.searchsorted(ends[by_end], np.arange(1, ends.max() + 1)))
    names, sizes = [_nodes(x) for x in paths], [_sizes(x) for x in paths]
    row, low, sums = (np.empty(shape, np.int64) for shape in (0, 0, (0, len(_COUNTS))))
    levels, parents = [], []
    for depth in range(ends.max(), -1, -1):
        ended = by_end[depth]
        grown, new = sums.copy(), np.zeros((len(ended), len(_COUNTS)), np.int64)
        grown[:, 1], grown[:, 4] = 1, 0  # each surviving node is one child, and nothing ends here by it
        new[:, 0] = new[:, 4] = copies[ended]
        order = np.argsort(np.concatenate((row, ended)), kind="stable")
        rows, lows, pool = (np.concatenate(x)[order] for x in ((row, ended), (low, least[ended]), (grown, new)))
        opens = np.flatnonzero(alike[rows] < depth)
        survived = np.flatnonzero(order < len(row))
        row, low, sums = rows[opens], np.minimum.reduceat(lows, opens), np.add.reduceat(pool, opens)
        parents.append(low[np.searchsorted(opens, survived, "right") - 1])
        sums[sums[:, 1] == 0, 2] = 1
        sums[:, 3] += (sums[:, 0] - 1) * np.array([sizes[k][depth] for k in row])
        levels.append((row, np.full(len(row), depth), low, sums))
    row, depth, low, sums = map(np.concatenate, zip(*levels, strict=True))
    touches = np.maximum(with_first, with_last)[row]
    return _batch(
        node=[names[k][d] for k, d in zip(row, depth, strict=True)], parent=[names[k][d - 1] if d else None for k, d in zip(row, depth, strict=True)],
        depth=depth, conv_id=low, **dict(zip(_COUNTS, sums.T, strict=True)), parent_conv_id=[*np.concatenate(parents).tolist(), None],
        open=touches >= depth, parent_open=(touches >= depth - 1) & (depth > 0))


def _seam(left: bytes, right: bytes) -> pa.RecordBatch:
    """What the ranges that end with ``left`` and begin with ``right`` have both counted, as negative counts."""
    n = _shared(left, right)
    names, depth = _nodes(left)[: n + 1], np.arange(n + 1)
    twice = np.cumsum(_sizes(left)[n::-1])[::-1]
    return _batch(
        node=names, parent=[None, *names[:-1]], depth=depth, n_convs=0 * depth, n_children=np.where(depth < n, -1, 0),
        n_leaves=0 * depth - (len(left) == n * _TURN), repeated_chars=twice, n_ends=0 * depth, open=depth >= 0, parent_open=depth > 0)


def _batch(**columns) -> pa.RecordBatch:
    """A batch with all of _COLUMNS; those not given are null."""
    size = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([pa.array(columns[x], kind) if x in columns else pa.nulls(size, kind) for x, kind in _COLUMNS.items()], list(_COLUMNS))


def _ranges(batches: Iterator[pa.RecordBatch], together: int) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    """(paths, copies, least) of consecutive rows with about ``together`` turns."""
    held, size = [], 0
    for batch in batches:
        turns = np.cumsum(pa.compute.binary_length(batch.column("path")).to_numpy() // _TURN + 1)
        at = 0
        while at < batch.num_rows:
            until = max(at + 1, int(np.searchsorted(turns, (turns[at - 1] if at else 0) + together - size, "right")))
            held.append(batch.slice(at, until - at))
            size += int(turns[min(until, batch.num_rows) - 1] - (turns[at - 1] if at else 0))
            at = until
            if size >= together:
                yield _columns(held)
                held, size = [], 0
    if held:
        yield _columns(held)


def _columns(held: list[pa.RecordBatch]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    rows = pa.Table.from_batches(held)
    return rows["path"].to_pylist(), rows["n"].to_numpy(), rows["least"].to_numpy()


def prefix_trie(paths: DataFrame, together: int = TOGETHER) -> DataFrame:
    """The trie of all conversations in ``paths``, as conversation_paths returns them.

    One row per node, a distinct sequence of first turns: node, conv_id (the least
    that begins so), depth, parent_conv_id, n_convs, n_children, n_leaves (of its
    subtree), repeated_chars (summed over the subtree, what each node's last text
    takes beyond its first copy) and n_ends (conversations that end here).  The
    root has depth 0 and no parent; without conversations there is no root.
    """
    ship_package()

    def peel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for rows, copies, least in _ranges(batches, together):
            if last is None:
                first = rows[0]
            else:
                yield _seam(last, rows[0])
            last = rows[-1]
            yield _peel(rows, copies, least)
        if last is not None:
            yield _batch(part=[TaskContext.get().partitionId()], first=[first], last=[last])

    def join_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(*(batch.column(x).to_pylist() for x in ("last", "next")), strict=True):
                yield _seam(left, right)

    schema = pa.schema(list(_COLUMNS.items()))
    distinct = paths.groupBy("path").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("least"))
    found = stored(distinct.orderBy("path").mapInArrow(peel, from_arrow_schema(schema)), "trie-parts")
    follows = F.lead("first").over(Window.orderBy("part"))  # one row per task
    seams = found.where("part is not null").select("last", follows.alias("next")).where("next is not null").mapInArrow(join_ranges, found.schema)
    nodes = found.where("part is null")
    merged = (nodes.where("open").unionByName(seams).groupBy("node", "parent", "depth")
              .agg(F.min("conv_id").alias("conv_id"), *[F.sum(x).alias(x) for x in _COUNTS]))
    kept = ["node", "parent", "depth", "conv_id", *_COUNTS]
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below_open = nodes.where("not open and parent_open").select(kept).unionByName(merged).join(above, "parent", "left")
    columns = ["node", "conv_id", "depth", "parent_conv_id", *_COUNTS]
    return nodes.where("not open and not parent_open").select(columns).unionByName(below_open.select(columns))
