"""Mine hard negatives: rows of other labels that score nearly as high as a positive.

Every vector stores its angles to a few reference directions.  By the triangle
inequality these angles bound the angle between any two vectors; the bounds' cosines
times the norms, rounded outwards, bound their score.  Rows are kept in tiles of
neighbours, and the integer inner products of a tile are worked out only for anchors
whose window of wanted scores overlaps the tile's bounds.

Rows are dealt evenly into blocks, whatever their labels.  Anchors travel to the
blocks in batches and each block returns the few best rows of every window, so no
task holds more than one block and one batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmatch.sources.shipping import ship_package
from feedmatch.sources.workdir import stored

BLOCK = 50_000  # rows that a task compares with anchors, at most about that many
TILE = 1024  # neighbouring rows that share their bounds
BATCH = 500  # windows that are compared at once
REFERENCES = 8
SAMPLED = 2_000  # rows that the reference directions are chosen from

_LEAST = np.iinfo(np.int64).min


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(norms, vectors of length 1); zero vectors stay zero."""
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return norms, vectors / np.where(norms > 0, norms, 1)[:, None]


def choose_references(sample: np.ndarray, most: int = REFERENCES) -> np.ndarray:
    """Directions that lie far apart: each one is the sample's farthest from those before."""
    units = _directions(sample.astype(float))[1]
    chosen, nearest = [0], np.full(len(units), -np.inf)
    while len(chosen) < min(most, len(units)):
        nearest = np.maximum(nearest, units @ units[chosen[-1]])
        chosen.append(int(nearest.argmin()))
    return units[chosen]


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of equal length as a matrix of whole numbers."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return flat.reshape(len(column), len(flat) // len(column))


def _scores(a: np.ndarray, b: np.ndarray, largest: float) -> np.ndarray:
    """Inner products, exact: in floating point where no sum can pass 2^53."""
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if largest < 2.0**53 else a @ b.T


class Block:
    """Rows in tiles of one label and close angles."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, references: np.ndarray):
        self.references = references
        norms, angles = self._angles(vectors)
        nearest = angles.argmin(1)
        order = np.lexsort((angles[np.arange(len(ids)), nearest], nearest, labels))
        self.ids, self.labels, self.vectors, norms, angles = (x[order] for x in (ids, labels, vectors, norms, angles))
        edges = np.flatnonzero(np.diff(self.labels, prepend=self.labels[0] - 1))
        self.starts = np.concatenate([np.arange(a, b, TILE) for a, b in zip(edges, [*edges[1:], len(ids)], strict=True)])
        self.least, self.most = np.minimum.reduceat(angles, self.starts), np.maximum.reduceat(angles, self.starts)
        self.norms = np.minimum.reduceat(norms, self.starts), np.maximum.reduceat(norms, self.starts)

    def _angles(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        norms, units = _directions(vectors.astype(float))
        return norms, np.arccos(np.clip(units @ self.references.T, -1, 1))

    def bounds(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(least, greatest) score that each vector can have in each tile."""
        norms, angles = self._angles(vectors)
        near, far = np.zeros((len(vectors), len(self.starts))), np.full((len(vectors), len(self.starts)), np.pi)
        for k in range(len(self.references)):
            own = angles[:, k, None]
            near = np.maximum(near, np.maximum(own - self.most[:, k], self.least[:, k] - own))
            far = np.minimum(far, np.minimum(own + self.most[:, k], 2 * np.pi - own - self.least[:, k]))
        shortest, longest = (norms[:, None] * x for x in self.norms)
        low, high = np.cos(far), np.cos(near)
        slack = 1 + 1e-6 * longest  # more than rounding can add up to
        return np.where(low < 0, longest, shortest) * low - slack, np.where(high < 0, shortest, longest) * high + slack

    def best(self, own: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lows: np.ndarray, highs: np.ndarray, same: bool, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(window, id, score) of the ``most`` best rows within each window, of the same or of other labels."""
        low, high = self.bounds(vectors)
        found = np.empty((3, 0), np.int64)
        floor = lows.copy()
        norm = float(np.abs(vectors).max(initial=0)) * float(np.abs(self.vectors).max(initial=0)) * vectors.shape[1]
        for tile in np.argsort(-high.max(0, initial=0)):
            a = self.starts[tile]
            b = self.starts[tile + 1] if tile + 1 < len(self.starts) else len(self.ids)
            asked = np.flatnonzero(((labels == self.labels[a]) == same) & (high[:, tile] >= floor) & (low[:, tile] <= highs))
            if not len(asked):
                continue
            _, single, each = np.unique(own[asked], return_index=True, return_inverse=True)
            scores = _scores(vectors[asked[single]], self.vectors[a:b], norm)[each]
            fits = (scores >= floor[asked, None]) & (scores <= highs[asked, None])
            if same:
                fits &= self.ids[a:b] != own[asked, None]
            if b - a > most:  # rows that ``most`` others of the tile beat can't be wanted
                ranked = np.where(fits, scores, _LEAST)
                fits &= ranked >= np.partition(ranked, b - a - most, axis=1)[:, b - a - most, None]
            window, row = np.nonzero(fits)
            found = np.concatenate((found, [asked[window], self.ids[a:b][row], scores[window, row]]), axis=1)
            found = found[:, np.lexsort((found[1], -found[2], found[0]))]
            place = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
            found, place = found[:, place < most], place[place < most]
            full = found[:, place == most - 1]
            floor[full[0]] = np.maximum(floor[full[0]], full[2])
        return tuple(found)


def _search(rows: DataFrame, windows: DataFrame, references: dict[int, np.ndarray], same: bool, most: int) -> DataFrame:
    """(window, id, score, place) of the ``most`` best ``rows`` (own, label, whole) for each of ``windows``.

    ``windows`` has window, own, label, whole, low and high.
    """
    blocks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // BLOCK))
    asked = windows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    dealt = (rows.withColumn("block", F.pmod(F.xxhash64("own"), F.lit(blocks)).cast("int")).unionByName(asked, allowMissingColumns=True)
             .withColumn("size", F.size("whole")).repartitionById(blocks, F.col("block")))
    # In each task the rows of one length come first, then the windows that ask for them.
    dealt = dealt.sortWithinPartitions("size", F.col("window").isNotNull(), "own").select("size", "window", "own", "label", "whole", "low", "high")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, block, size = [], None, None
        for batch in batches:
            sizes, asks = batch.column("size").to_numpy(), batch.column("window").is_valid().to_numpy(zero_copy_only=False)
            edges = [0, *(1 + np.flatnonzero((np.diff(sizes) != 0) | (asks[1:] != asks[:-1]))), batch.num_rows]
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                part = batch.slice(a, b - a)
                own, labels, whole = part.column("own").to_numpy(), part.column("label").to_numpy(), part.column("whole")
                if b == a or sizes[a] != size:
                    held, block, size = [], None, sizes[a] if b > a else None
                if b > a and not asks[a]:
                    held.append((own, labels, _matrix(whole)))
                elif held:
                    block, held = Block(*map(np.concatenate, zip(*held, strict=True)), references.get(size, np.zeros((1, size)))), []
                for k in range(0, b - a if block else 0, BATCH):
                    low, high = (part.column(x).to_numpy()[k : k + BATCH] for x in ("low", "high"))
                    window, row, score = block.best(own[k : k + BATCH], labels[k : k + BATCH], _matrix(whole[k : k + BATCH]), low, high, same, most)
                    yield pa.RecordBatch.from_arrays([part.column("window").take(pa.array(window + k)), pa.array(row), pa.array(score)], ["window", "id", "score"])

    place = F.row_number().over(Window.partitionBy("window").orderBy(F.desc("score"), "id"))
    return dealt.mapInArrow(run, "window long, id long, score long").withColumn("place", place).where(F.col("place") <= most)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, band: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """Hard negatives of the ``vectors`` (vec_id, label, embedding) for which ``is_anchor`` holds.

    Components are multiplied by ``scale`` and rounded down, and two rows score their
    inner product, which must fit into 64 bits.  An anchor's positives are the best
    ``positives`` other rows of its label.  For each of them the best ``negatives``
    rows of other labels are returned that score within ``band``, in percent of the
    positive's score: anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score.  Ties go to the smaller id.

    Rows without a label or vector, or with a null or non-finite component, take no
    part.  Vectors are compared with those of equal length.  vec_id is a unique
    whole number, and label a whole number.
    """
    ship_package()
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    rows = stored(vectors.where(F.col("label").isNotNull() & F.col("embedding").isNotNull() & sound).select(
        F.col("vec_id").cast("long").alias("own"), F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("whole"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")), "whole-vectors")
    sample: dict[int, list] = {}
    for x in rows.orderBy(F.xxhash64("own")).limit(SAMPLED).collect():
        sample.setdefault(len(x.whole), []).append(x.whole)
    references = {size: choose_references(np.array(x, float).reshape(len(x), size)) for size, x in sample.items()}
    anchors, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")
    anything = anchors.withColumns({"window": F.col("own"), "low": F.lit(_LEAST), "high": F.lit(-(_LEAST + 1))})
    best = _search(rows, anything, references, True, positives)
    exact = F.col("score").cast("decimal(20,0)")
    best = stored(best.select(
        F.monotonically_increasing_id().alias("window"), F.col("window").alias("anchor_id"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.ceil(exact * band[0] / 100).cast("long").alias("low"), F.floor(exact * band[1] / 100).cast("long").alias("high")), "positives")
    wanted = best.where("low <= high").join(anchors, F.col("anchor_id") == F.col("own")).select("window", "own", "label", "whole", "low", "high")
    return _search(rows, wanted, references, False, negatives).join(best, "window").select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
