"""Id clusters and maximum pairing against brute-force answers on small made-up graphs."""

import itertools
import random

from pyspark.sql import functions as F

from feedmatch.operators.assignment import max_pairing, sweep
from feedmatch.operators.graph import components, with_sizes


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def brute_max_matching(edges):
    best = 0
    for k in range(len(edges), 0, -1):
        for subset in itertools.combinations(edges, k):
            ls = [a for a, _ in subset]
            rs = [b for _, b in subset]
            if len(set(ls)) == k and len(set(rs)) == k:
                return k
    return best


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    nodes = [f"N{i:02d}" for i in range(40)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(30)]
    got = with_sizes(components(spark.createDataFrame([(n,) for n in nodes], "id string"),
                                spark.createDataFrame(edges, "src string, dst string")))
    want = union_find(nodes, edges)
    assert {r.id: (r.cluster_id, r.cluster_size) for r in got.collect()} == want


def test_sweep_pairs_as_many_as_possible():
    rnd = random.Random(5)
    for _ in range(200):
        times = [[rnd.randrange(12) for _ in range(rnd.randrange(1, 5))] for _ in range(2)]
        edges = [((p, i), (l, k)) for i, p in enumerate(times[0]) for k, l in enumerate(times[1]) if abs(p - l) < 3]
        counted = [(at, times[0].count(at), times[1].count(at)) for at in sorted({*times[0], *times[1]})]
        used = [[], []]
        for p, p_from, l, l_from, n in sweep(iter(counted), 3):
            assert abs(p - l) < 3 and p_from + n <= times[0].count(p) and l_from + n <= times[1].count(l)
            used[0] += [(p, p_from + k) for k in range(n)]
            used[1] += [(l, l_from + k) for k in range(n)]
        assert len(used[0]) == len(set(used[0])) == len(set(used[1])) == brute_max_matching(edges)


def leftovers(spark, records, postings):
    """Made-up leftovers of one user and amount, from (id, day) of either side."""
    day = F.date_add(F.lit("2025-01-01").cast("date"), F.col("day").cast("int")).cast("timestamp_ntz")
    return [spark.createDataFrame(rows, f"{name} string, day int").select(
        name, F.lit("U1").alias(f"user_id_{side}"), F.lit("USD").alias(f"currency_{side}"), F.lit(5.0).alias("amt_round"), day.alias(time))
        for rows, name, side, time in ((records, "txn_id", "p", "settled_at"), (postings, "external_id", "l", "posting_date"))]


def test_max_pairing_keeps_a_pair_that_first_choice_loses(spark):
    # T1 may take X1 or X2, T2 only X1; T3 and T4 both want X3; a null day pairs with nothing.
    a, b = leftovers(spark, [("T1", 2), ("T2", 0), ("T3", 20), ("T4", 20), ("T5", None)], [("X1", 1), ("X2", 4), ("X3", 21), ("X4", None)])
    got = [tuple(r) for r in max_pairing(a, b, 2).collect()]
    assert len(got) == 3 and {("T2", "X1"), ("T1", "X2")} < set(got)
    assert {x for x in got if x[1] == "X3"} <= {("T3", "X3"), ("T4", "X3")}


def test_max_pairing_of_a_long_chain(spark):
    a, b = leftovers(spark, [(f"T{n}", 4 * n) for n in range(120)], [(f"X{n}", 4 * n + 2) for n in range(120)])
    got = max_pairing(a, b, 2).collect()
    assert len(got) == len({x.txn_id for x in got}) == len({x.external_id for x in got}) == 120
