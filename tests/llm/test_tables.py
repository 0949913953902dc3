"""Operators on vectors, addresses and row ids against brute-force answers."""

from collections import Counter

import numpy as np

from feedmatch.llm.shards import assign_shards
from feedmatch.llm.urls import judge_urls
from feedmatch.llm.vectors import near_duplicate_vectors


def test_vector_links_equal_those_of_all_pairs(spark):
    dice = np.random.default_rng(1)
    base = dice.normal(size=(60, 16))
    vectors = np.concatenate([base, *(base[:20] + spread * dice.normal(size=(20, 16)) for spread in (0, 0.1, 0.3, 0.35))])
    rows = [(k, (3 * x).tolist(), k % 2) for k, x in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    rows += [(1000 + k, x, 0) for k, x in enumerate(odd)] + [(2000, rows[0][1], None)]
    near = (unit := vectors / np.linalg.norm(vectors, axis=1)[:, None]) @ unit.T >= 0.93
    near &= np.equal.outer(np.arange(len(vectors)) % 2, np.arange(len(vectors)) % 2) & ~np.eye(len(vectors), dtype=bool)
    least = np.arange(len(vectors))
    for _ in vectors:
        least = np.minimum(least, np.where(near, least, len(vectors)).min(1))
    expected = {k: (int(near[k].sum()), int(least[k]), bool(least[k] == k)) for k in range(len(vectors))}
    expected |= {k: (0, k, True) for k in (*range(1000, 1006), 2000)}
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), 0.93).collect()
    assert {x.vec_id: (x.n_links, x.component_id, x.kept) for x in found} == expected


def links_by_hand(vectors, threshold):
    """(links, least place reached) of each vector, all pairs compared."""
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = (unit @ unit.T >= threshold) & ~np.eye(len(vectors), dtype=bool)
    least = np.arange(len(vectors))
    while True:
        now = np.minimum(least, np.where(near, least, len(vectors)).min(1))
        if (now == least).all():
            return near.sum(1), least
        least = now


def test_links_along_few_directions_and_of_two_lengths_are_all_found(spark):
    """Neighbours differ mainly along the lines between centres, where borders cut most links."""
    dice = np.random.default_rng(5)
    flat = dice.normal(size=(1500, 64)) * np.where(np.arange(64) < 3, 1, 0.02)
    short = np.repeat(dice.normal(size=(40, 10)), 2, axis=0)
    rows = [(k, x.tolist(), 1) for k, x in enumerate(flat)] + [(5000 + k, x.tolist(), 1) for k, x in enumerate(short)]
    found = {x.vec_id: (x.n_links, x.component_id) for x in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), 0.93).collect()}
    for start, vectors in ((0, flat), (5000, short)):
        links, least = links_by_hand(vectors, 0.93)
        assert {k: found[start + k] for k in range(len(vectors))} == {k: (links[k], start + least[k]) for k in range(len(vectors))}


def test_copies_of_one_vector_are_compared_as_one(spark):
    rows = spark.range(20_000).selectExpr("id as vec_id", "if(id < 19990, array(1.0D, 2.0D), array(1.0D, 2.1D + 0 * id)) as embedding", "7 as label")
    found = near_duplicate_vectors(rows, 0.93).groupBy("n_links", "component_id").count().collect()
    assert [tuple(x) for x in found] == [(19_999, 0, 20_000)]


def test_longest_rule_decides_and_block_wins_ties(spark):
    rules = spark.createDataFrame([("allow", "org", "/"), ("block", "a.org", "/x"), ("allow", "a.org", "/x"), ("block", "b.com", ""), ("allow", "b.com", "/ok")], "verdict string, host string, path string")
    urls = {
        "http://a.org/": ("a.org", "/", "org/", "allow"), "https://WWW.A.org/xy?z#q": ("www.a.org", "/xy", "a.org/x", "block"),
        "http://b.com": ("b.com", "", "b.com", "block"), "http://b.com/okay": ("b.com", "/okay", "b.com/ok", "allow"),
        "http://bb.com/": ("bb.com", "/", None, "allow"), "http://org?a/b": ("org", "", None, "allow"), "a.org/x": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow")}
    pages = spark.createDataFrame([(x, "clash") for x in [*urls, "http://a.org/"]], "url string, rule string")
    found = Counter((x.url, (x.host, x.path, x.rule, x.verdict)) for x in judge_urls(pages, rules).collect())
    assert found == Counter([*urls.items(), ("http://a.org/", urls["http://a.org/"])])


def test_shards_are_even_and_most_rows_stay_when_one_is_added(spark):
    rows = spark.range(5003).selectExpr("id as doc_id", "'clash' as slot").unionByName(spark.createDataFrame([(None, ""), (None, ""), (7, "")], "doc_id long, slot string"))
    before, after = ({x.doc_id: x for x in assign_shards(rows, n, slack=slack).collect()} for n, slack in ((7, 0.0), (8, 0.0)))
    found = assign_shards(rows, 7).collect()
    slots = {k: sorted(x.slot for x in found if x.shard == k) for k in range(7)}
    assert all(x == list(range(len(x))) for x in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sum(len(x) for x in slots.values()) == 5006
    assert sum(before[k].shard == after[k].shard for k in before) > 0.6 * len(before)


def test_shards_and_vectors_of_empty_tables(spark):
    assert assign_shards(spark.createDataFrame([], "doc_id long"), 4).count() == 0
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"), 0.9).count() == 0
