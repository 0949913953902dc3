"""Busy ids spread over many tasks, and undocumented columns.  All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from feedmatch.operators.duplicates import flag_duplicates
from feedmatch.operators.id_pass import id_pass
from feedmatch.operators.skew import busy_keys
from feedmatch.plans.reconcile import reconcile
from feedmatch.plans.settings import summaries
from feedmatch.rules import DEFAULT
from feedmatch.sources.feeds import type_ledger, type_processor
from tests.feeds import frames, lrow, prow
from tests.frames import rows_of_spark, same_multiset

P = [prow("a", amount=str(n)) for n in range(7)] + [prow("b"), prow("c"), prow("c")] + [prow(None)] * 3
L = [lrow("a", entry_id=f"e{n}") for n in range(5)] + [lrow("b"), lrow("d"), lrow("d")] + [lrow(None)] * 2


def typed(spark, p_rows=P, l_rows=L):
    p, l = frames(spark, p_rows, l_rows)
    return type_processor(p), type_ledger(l)


@pytest.mark.parametrize("null_safe, both, left, right", [(False, 36, 5, 4), (True, 42, 2, 2)])
@pytest.mark.parametrize("rows_per_cell", [1, 2, 1000])
def test_busy_ids_give_the_same_pairs(spark, null_safe, both, left, right, rows_per_cell):
    rows = id_pass(*typed(spark), null_safe=null_safe, rows_per_cell=rows_per_cell)
    assert {x._merge: x["count"] for x in rows.groupBy("_merge").count().collect()} == {"both": both, "left_only": left, "right_only": right}
    assert same_multiset(rows_of_spark(rows), rows_of_spark(id_pass(*typed(spark), null_safe=null_safe)))


def test_ids_with_many_pairs_are_spread_though_their_rows_are_few(spark):
    counts = spark.createDataFrame([("a", 0, 3000, 2000), ("b", 0, 400, 600), ("c", 0, 200_000, 0)], "_key string, _kind int, _n_p long, _n_l long")
    assert [(x._key, x._cells_p, x._cells_l) for x in busy_keys(counts).collect()] == [("a", 6, 4)]


@pytest.mark.parametrize("rows_per_cell", [1, 1000])
def test_duplicate_flags_of_busy_ids(spark, rows_per_cell):
    flagged = flag_duplicates(typed(spark)[0], "txn_id", "again", rows_per_cell)
    assert sorted((x.txn_id or "", x.again) for x in flagged.collect()) == sorted((x[0] or "", x[0] != "b") for x in P)


def test_other_columns_stay(spark):
    p, l = typed(spark)
    p = p.withColumns({"region": F.lit("north"), "account": F.lit("A1"), "till.no": F.lit("7")})
    l = l.withColumns({"region": F.lit("south"), "batch": F.lit("B1")})
    for rules in (DEFAULT, DEFAULT.with_(one_to_one=True)):
        rows = reconcile(p, l, rules)
        assert rows.columns[-5:] == ["region_p", "account_p", "till.no", "region_l", "batch"]
        paired = rows.where("txn_id = 'b'").first()
        assert list(paired[-5:]) == ["north", "A1", "7", "south", "B1"]
        assert paired.account == "Clearing"


def test_any_number_of_settings(spark):
    p, l = typed(spark, [prow("b", amount="10.00")], [lrow("b", amount="12.00")])
    found = summaries(p, l, [(n / 100, 2) for n in range(450)]).collect()
    assert [x.matched_rows for x in sorted(found)] == [int(n >= 200) for n in range(450)]
