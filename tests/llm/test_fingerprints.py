"""Fingerprints against votes counted one by one, and the search against all pairs."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedmatch.llm.fingerprints import as_text, find_close, fingerprints


def prints(spark, texts):
    rows = spark.createDataFrame([(k, x, "clash") for k, x in enumerate(texts)], "doc_id long, text string, high string")
    return {x.doc_id: x.f for x in fingerprints(rows, "doc_id").select("doc_id", as_text("high", "low").alias("f")).collect()}


def by_hand(spark, text):
    words = text.lower().split()
    terms = Counter(zip(words, [*words[1:], None], strict=True))
    rows = spark.createDataFrame([(a, b, 1 + min(5, n.bit_length() - 1)) for (a, b), n in terms.items()], "a string, b string, weight int")
    term = F.xxhash64("a", "b")
    votes = [0] * 128
    for x in rows.select(F.xxhash64(term, F.lit(1)).alias("h1"), F.xxhash64(term, F.lit(2)).alias("h2"), "weight").collect():
        bits = f"{x.h1 % 2**64:064b}{x.h2 % 2**64:064b}"
        votes = [v + (x.weight if bit == "1" else -x.weight) for v, bit in zip(votes, bits, strict=True)]
    return f"{int(''.join('1' if v > 0 else '0' for v in votes), 2):032x}"


def test_equals_votes_counted_one_by_one(spark):
    dice = random.Random(5)
    texts = [" ".join(dice.choices(["a", "Be", "sea", "é", "x."], k=n)) for n in (1, 2, 9, 400, 3000)]
    assert prints(spark, texts) == {k: by_hand(spark, x) for k, x in enumerate(texts)}


def test_close_texts_agree_in_more_bits(spark):
    dice = random.Random(6)
    base = [str(dice.random()) for _ in range(400)]
    found = prints(spark, [" ".join(base), " ".join([*base[:380], *map(str, range(20))]), " ".join(str(dice.random()) for _ in range(400)), " ".join(base)])
    apart = lambda a, b: (int(found[a], 16) ^ int(found[b], 16)).bit_count()
    assert apart(0, 3) == 0 < apart(0, 1) < 25 < 40 < apart(0, 2)


def test_texts_without_words_have_no_bits(spark):
    assert prints(spark, [None, "", " \n "]) == dict.fromkeys(range(3), "0" * 32)
    assert prints(spark, []) == {}


@pytest.mark.parametrize(("radius", "blocks"), [(0, 4), (3, 4), (3, 8), (5, 8)])
def test_the_search_finds_all_close_pairs_once(spark, radius, blocks):
    dice = random.Random(radius)
    bases = [dice.getrandbits(128) for _ in range(6)]
    known = [x ^ sum(1 << k for k in dice.sample(range(128), dice.choice(range(8)))) for x in bases for _ in range(25)] + bases * 2
    signed = lambda x: x - 2**64 if x >= 2**63 else x
    frame = lambda values: spark.createDataFrame([(signed(x >> 64), signed(x % 2**64)) for x in values], "high long, low long")
    found = find_close(frame(known[::5]), frame(known), radius, blocks).collect()
    whole = lambda high, low: (high % 2**64) << 64 | low % 2**64
    expected = {(a, b): n for a in known[::5] for b in known if (n := (a ^ b).bit_count()) <= radius}
    assert len(found) == len(expected)
    assert {(whole(x.high, x.low), whole(x.known_high, x.known_low)): x.distance for x in found} == expected
