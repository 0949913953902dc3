"""Near-duplicate texts by a Jaccard join on word shingles with PartEnum signatures.

Two texts link when the Jaccard similarity of their shingle sets reaches
``percent``/100.  Sets are grouped in bands of similar size.  In each band the
shingles' hash range is divided into parts of about PART shingles, each part into
SUBPARTS, and every choice of CHOSEN sub-parts gives one signature: a hash of the
shingles in them.  Differences between similar sets are few, so some choice of
sub-parts is free of them and both sets carry its signature.  Sets of up to
SMALL shingles use the finest division, one shingle a sub-part, and leave out as
many as such sets can differ by, which is exact.

Only sets that share a signature are compared, on all their shingles.  They are
first compared with the least set of their signature's group; what these links
join needs no further comparison, so large groups of copies cost one comparison
a member.  Then the remaining pairs across the joined groups are compared, first a
small random share of them, and then all that still lie across groups.  Sets that are linked in many ways are soon joined, so that the links looked at
grow with the sets and not with their pairs.  A pair's parity bits tell beforehand how
many shingles it differs by at least; pairs that differ by too many are left out before
any row is made of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil, floor, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmatch.llm.shingles import mix, shingle_sets
from feedmatch.operators.graph import stars
from feedmatch.sources.shipping import ship_package
from feedmatch.sources.workdir import checkpoint_root

PART, SUBPARTS, CHOSEN = 14, 4, 2
PARTS = 16  # parts that give signatures; two sets at the very threshold share none once in 6,000 times, and far less above it
LEAST = 4  # signatures of fewer shingles say too little and are left out
SMALL = 11
ENOUGH = 2  # open pairs a row at which all are compared at once
SHARE = 16  # else one pair in so many is compared before all are,
SIGNATURES = 8  # of those that share one signature in so many
PARITY_WORDS = 8  # 64-bit words of parity bits a set; they tell sets of up to about 800 shingles apart

_CHOICES = np.array([[k in c for k in range(SUBPARTS)] for c in combinations(range(SUBPARTS), CHOSEN)], np.uint64)


def _banded(found: np.ndarray, band: int) -> np.ndarray:
    """Signatures of a set in the band of sizes up to 2 ** (band / 2)."""
    parts = max(1, round(2 ** (band / 2) / PART))
    out = []
    for turn in range(ceil(PARTS / parts)):
        taken = min(parts, PARTS - turn * parts)
        hashes = np.sort(mix(found + np.uint64(turn))) if turn else found
        width = (1 << 64) // (parts * SUBPARTS)
        edges = np.searchsorted(hashes, np.arange(1, taken * SUBPARTS, dtype=np.uint64) * np.uint64(width))
        last = len(hashes) if taken == parts else int(np.searchsorted(hashes, np.uint64(taken * SUBPARTS * width)))
        edges = np.concatenate(([0], edges, [last]))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes[:last] ^ np.uint64(band)), dtype=np.uint64)))
        sums, sizes = (np.diff(x).reshape(taken, SUBPARTS).astype(np.uint64) @ _CHOICES.T for x in (sums[edges], edges))
        place = np.arange(taken, dtype=np.uint64)[:, None] + np.uint64(turn * parts + 1)
        out.append(mix(sums + place)[sizes >= LEAST])
    return np.concatenate(out)


def _left_out(found: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of a small set without each choice of the shingles it may have alone."""
    scattered = mix(found)
    total, most = scattered.sum(dtype=np.uint64), len(found) * (100 - percent) // 100
    gone = np.array([scattered[list(c)].sum(dtype=np.uint64) for k in range(most + 1) for c in combinations(range(len(found)), k)], np.uint64)
    return mix(np.full(len(gone), total) - gone)


def signatures(found: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of one set of shingles; sets of the given similarity share some."""
    size, out = len(found), [np.empty(0, np.uint64)]
    if 0 < size <= SMALL * 100 // percent:
        out.append(_left_out(found, percent))
    if size > SMALL:
        for band in range(floor(2 * log2(size)) + 1, floor(2 * log2(size * 100 / percent)) + 2):
            out.append(_banded(found, band))
    return np.concatenate(out)


def _key(found: np.ndarray) -> int:
    """A number that stands for the whole set; 0 for the empty one."""
    return int(mix(mix(found ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64) + np.arange(len(found), len(found) + 1, dtype=np.uint64)).view(np.int64)[0]) if len(found) else 0


def _set_keys(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, set_key) for every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            got = [(len(x), _key(x)) for x in shingle_sets(batch.column("text"), width)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([n for n, _ in got], pa.int64()), pa.array([k for _, k in got], pa.int64())], ["doc_id", "n_shingles", "set_key"])

    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, set_key long")


def _signed(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(signature, set_key) for every signature of every set, once for each task that has the set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            signed, keys, size = [], [], 0
            for found in shingle_sets(batch.column("text"), width):
                if (key := _key(found)) in seen:
                    continue
                seen.add(key)
                signed.append(signatures(found, percent))
                keys.append(np.full(len(signed[-1]), key))
                size += len(keys[-1])
                if size > 200_000:
                    yield pa.RecordBatch.from_arrays([np.concatenate(signed).view(np.int64), np.concatenate(keys)], ["signature", "set_key"])
                    signed, keys, size = [], [], 0
            if size:
                yield pa.RecordBatch.from_arrays([np.concatenate(signed).view(np.int64), np.concatenate(keys)], ["signature", "set_key"])

    return docs.select("text").mapInArrow(run, "signature long, set_key long")


def parities(found: np.ndarray) -> np.ndarray:
    """Bits that say whether an odd number of the shingles falls on each of their places.

    Every shingle that only one of two sets has turns one bit, so the sets differ by
    at least as many shingles as their bits differ by.
    """
    odd = np.bincount(mix(found.astype(np.uint64)) % np.uint64(64 * PARITY_WORDS), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(bool), bitorder="little").view(np.int64)


def _sets(docs: DataFrame, width: int) -> DataFrame:
    """(set_key, shingles, parity): 32 bits of each shingle's hash, and the parity bits of these."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sets, size = [], [], 0
            for k, found in enumerate(shingle_sets(batch.column("text"), width), 1):
                keys.append(_key(found))
                sets.append(np.unique(found.astype(np.uint32)).view(np.int32))
                size += len(found)
                if size > 1_000_000 or k == batch.num_rows:
                    flat, ends = np.concatenate(sets), np.cumsum([0, *map(len, sets)])
                    bits = np.concatenate([parities(x.view(np.uint32)) for x in sets])
                    places = np.arange(0, len(bits) + 1, PARITY_WORDS, dtype=np.int32)
                    yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)),
                                                      pa.ListArray.from_arrays(pa.array(places), pa.array(bits))], ["set_key", "shingles", "parity"])
                    keys, sets, size = [], [], 0

    return docs.select("text").mapInArrow(run, "set_key long, shingles array<int>, parity array<long>")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (src, dst) whose sets are similar enough."""
    common = F.size(F.array_intersect("a", "b"))
    return (pairs.join(sets.select(F.col("set_key").alias("src"), F.col("shingles").alias("a")), "src")
            .join(sets.select(F.col("set_key").alias("dst"), F.col("shingles").alias("b")), "dst")
            .where(100 * common >= percent * (F.size("a") + F.size("b") - common)).select("src", "dst"))


def _across(shared: DataFrame, roots: DataFrame | None) -> DataFrame:
    """(signature, set_key, root) of the signatures whose sets aren't all in one group yet."""
    group = Window.partitionBy("signature")
    if roots is None:
        return shared.withColumn("root", F.col("set_key"))
    return (shared.select("signature", "set_key").join(roots.select(F.col("id").alias("set_key"), "root"), "set_key", "left")
            .select("signature", "set_key", F.coalesce("root", "set_key").alias("root"))
            .withColumns({"low": F.min("root").over(group), "high": F.max("root").over(group)})
            .where(F.col("low") < F.col("high")).select("signature", "set_key", "root"))


def _open_pairs(apart: DataFrame) -> tuple[int, int]:
    """Rows, and pairs of sets that share a signature but no group."""
    sizes = apart.groupBy("signature", "root").count().groupBy("signature").agg(F.sum("count").alias("n"), F.sum(F.col("count") * F.col("count")).alias("inside"))
    rows, pairs = sizes.agg(F.sum("n"), F.sum((F.col("n") * F.col("n") - F.col("inside")) / 2)).first()
    return rows or 0, pairs or 0


def _pairs_with_leaders(apart: DataFrame) -> DataFrame:
    """Each set with one leader, the first set of a signature in a random order."""
    order = F.struct(F.xxhash64("set_key"), "set_key", "root")
    led = apart.withColumn("leader", F.min(order).over(Window.partitionBy("signature"))).where(F.col("root") != F.col("leader.root"))
    return led.groupBy(F.col("set_key").alias("src")).agg(F.min("leader")["set_key"].alias("dst"))


def _close_pairs(apart: DataFrame, sets: DataFrame, percent: int, share: int) -> DataFrame:
    """One in ``share`` of the pairs of sets that share a signature but no group and whose parity bits don't rule out a link.

    A pair that shares several signatures is made at the least of them only.
    """
    own = apart.groupBy("set_key").agg(F.collect_list("signature").alias("signatures"))
    told = apart.join(own.join(sets.select("set_key", "parity", F.size("shingles").alias("n")), "set_key"), "set_key")
    differ = sum(F.bit_count(F.col("x.parity")[k].bitwiseXOR(F.col("y.parity")[k])) for k in range(PARITY_WORDS))
    near = (percent * F.greatest("x.n", "y.n") <= 100 * F.least("x.n", "y.n")) & ((100 + percent) * differ <= (100 - percent) * (F.col("x.n") + F.col("y.n")))
    least = F.array_min(F.array_intersect("x.signatures", "y.signatures")) == F.col("x.signature")
    drawn = F.pmod(F.xxhash64("x.set_key", "y.set_key"), F.lit(share)) == 0
    return (told.alias("x").join(told.alias("y"), (F.col("x.signature") == F.col("y.signature")) & (F.col("x.root") < F.col("y.root")) & drawn & near & least)
            .select(F.col("x.set_key").alias("src"), F.col("y.set_key").alias("dst")))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Group near-duplicate texts of ``docs`` (doc_id, text; other columns are ignored).

    Returns one row per input row: doc_id, n_shingles (size of its set) and
    component_id, the least doc_id reachable by links, itself included.  Null and
    empty texts have no shingles and stay alone, as do repeated rows of them; rows
    that repeat a doc_id are each judged by their own text.  A null doc_id stays
    null and never names a group that has another.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    ship_package()
    docs = docs.select("doc_id", "text")
    keyed = _set_keys(docs, width).checkpoint()

    group = Window.partitionBy("signature")
    shared = (_signed(docs, width, percent).withColumns({"least": F.min("set_key").over(group), "most": F.max("set_key").over(group)})
              .where(F.col("least") < F.col("most")).select("signature", "set_key").distinct().checkpoint())
    holders = (keyed.join(shared.select("set_key").distinct(), "set_key").groupBy("set_key").agg(F.min("doc_id").alias("doc_id")))
    sets = _sets(docs.join(holders.select("doc_id"), "doc_id", "left_semi"), width).dropDuplicates(["set_key"]).checkpoint()

    apart, roots = _across(shared, None), None

    def joined(tried: DataFrame) -> DataFrame:
        """Roots of all sets linked so far, those among ``tried`` pairs included."""
        links = _linked(tried, sets, percent)
        return stars(links if roots is None else links.unionByName(roots.select(F.col("id").alias("src"), F.col("root").alias("dst")))).checkpoint()

    rows, pairs = _open_pairs(apart)
    if pairs > ENOUGH * rows:
        roots = joined(_pairs_with_leaders(apart))
        apart = _across(apart, roots).checkpoint()
        some = apart.where(F.pmod(F.xxhash64("signature"), F.lit(SIGNATURES)) == 0)
        roots = joined(_close_pairs(some, sets, percent, SHARE))
        apart = _across(apart, roots).checkpoint()
    roots = joined(_close_pairs(apart, sets, percent, 1))

    named = (keyed.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("least_id"))
             .join(roots.withColumnRenamed("id", "set_key"), "set_key", "left")
             .select("set_key", "least_id", F.coalesce("root", "set_key").alias("root")))
    least = named.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return (keyed.join(named.join(least, "root").select("set_key", "component_id"), "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
