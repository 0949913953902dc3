"""SimHash fingerprints of whole texts, and the search for close ones.

Terms are pairs of neighbouring words.  Every distinct term has a hash of 128 bits and
a weight that grows with the logarithm of its count; each bit of the fingerprint is
the sign of the terms' weighted votes.  Texts that share most terms agree in most
bits.  All work is done by DataFrame functions.

To find fingerprints that differ in ``radius`` bits at most, their bits are cut into
``blocks`` equal blocks.  So few differences leave ``blocks - radius`` blocks untouched,
and for each choice of as many blocks one table, keyed by them, is joined.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 128
DOUBLINGS = 5  # a term weighs 1, and 1 more each if it occurs 2, 4, 8, 16 and 32 times

_LANES = 0x0000000100000001  # two counters in one long, for bits k and k + 32
_HALF = 0xFFFFFFFF


def _votes(half: Column) -> list[Column]:
    """Weighted counts of the 64 bits of ``half``, two in each sum."""
    return [F.sum(F.shiftrightunsigned(half, k).bitwiseAND(_LANES) * F.col("weight")) for k in range(32)]


def _signs(counts: list[str], total: Column) -> Column:
    """The 64 bits for which more than half of the weight has voted."""
    bits = [F.when(2 * part > total, F.lit(1).cast("long")).otherwise(F.lit(0).cast("long"))
            for at, part in enumerate([F.col(x).bitwiseAND(_HALF) for x in counts] + [F.shiftrightunsigned(F.col(x), 32) for x in counts])]
    return reduce(Column.bitwiseOR, [F.shiftleft(x, at) for at, x in enumerate(bits)])


def fingerprints(texts: DataFrame, *keys: str) -> DataFrame:
    """(keys, high, low): the fingerprint of each text of ``texts`` (keys, text) as two longs.

    ``keys`` tell the texts apart; texts under one key count together.  Words are
    lower-cased and divided by white space; the last one also is a term of its own.
    Null texts, and those without a word, have no bit set.
    """
    words = texts.select(*keys, F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s+"), "").alias("words"))
    pairs = words.select(*keys, F.sort_array(F.transform("words", lambda x, k: F.xxhash64(x, F.get("words", k + 1)))).alias("terms"))
    term = F.col("term")
    at = lambda step: F.get("terms", F.col("at") + step)
    weight = reduce(Column.__add__, [F.coalesce((at((1 << k) - 1) == term).cast("long"), F.lit(0)) for k in range(1, DOUBLINGS + 1)], F.lit(1).cast("long"))
    votes = (pairs.select(*keys, "terms", F.posexplode_outer("terms").alias("at", "term")).where("at is null or at = 0 or get(terms, at - 1) != term")
             .select(*keys, F.xxhash64("term", F.lit(1)).alias("h1"), F.xxhash64("term", F.lit(2)).alias("h2"), F.when(term.isNotNull(), weight).otherwise(0).alias("weight")))
    names = [[f"{half}_{k}" for k in range(32)] for half in ("h1", "h2")]
    counted = votes.groupBy(*keys).agg(F.sum("weight").alias("total"), *[x.alias(name) for half, own in zip(("h1", "h2"), names, strict=True) for x, name in zip(_votes(F.col(half)), own, strict=True)])
    return counted.select(*keys, _signs(names[0], F.col("total")).alias("high"), _signs(names[1], F.col("total")).alias("low"))


def as_text(high: str, low: str) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))


def distance(high: str, low: str, other_high: str, other_low: str) -> Column:
    """How many bits two fingerprints differ in."""
    return F.bit_count(F.col(high).bitwiseXOR(F.col(other_high))) + F.bit_count(F.col(low).bitwiseXOR(F.col(other_low)))


def _blocks(high: str, low: str, blocks: int) -> list[Column]:
    """The fingerprint's bits in equal blocks."""
    size = BITS // blocks
    halves = [(F.col(x), at * size) for x in (high, low) for at in range(blocks // 2)]
    return [F.shiftrightunsigned(x, at).bitwiseAND((1 << size) - 1) for x, at in halves]


def find_close(wanted: DataFrame, known: DataFrame, radius: int = 3, blocks: int = 4) -> DataFrame:
    """All pairs of ``wanted`` and ``known`` (both high, low) that differ in ``radius`` bits at most.

    Returns high, low, known_high, known_low and distance, once for each pair of
    different fingerprints, however many texts have them.  ``blocks`` is an even
    divisor of 128 and greater than ``radius``; more blocks make more tables with
    longer keys.
    """
    if blocks <= radius or BITS % blocks or blocks % 2 or blocks < 4:
        raise ValueError("blocks must be an even divisor of 128 from 4 on, and greater than radius")
    tables = list(combinations(range(blocks), blocks - radius))
    keys = lambda high, low: F.explode(F.array(*[
        F.struct(F.lit(t).alias("table"), F.xxhash64(*[_blocks(high, low, blocks)[k] for k in table]).alias("key")) for t, table in enumerate(tables)]))
    asked = wanted.select("high", "low").distinct().select("high", "low", keys("high", "low").alias("at"))
    there = known.select(F.col("high").alias("known_high"), F.col("low").alias("known_low")).distinct().select(
        "known_high", "known_low", keys("known_high", "known_low").alias("known_at"))
    same = [a == b for a, b in zip(_blocks("high", "low", blocks), _blocks("known_high", "known_low", blocks), strict=True)]
    first = F.coalesce(*[F.when(reduce(Column.__and__, [same[k] for k in table]), t) for t, table in enumerate(tables)])
    apart = distance("high", "low", "known_high", "known_low")
    return (asked.join(there, (F.col("at") == F.col("known_at")) & (apart <= radius) & (first == F.col("at.table")))
            .select("high", "low", "known_high", "known_low", apart.alias("distance")))
