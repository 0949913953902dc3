"""Pass one: pair processor records and ledger postings by id.

Every processor row pairs with every ledger row whose ``external_id`` equals its
``txn_id`` as exact text (n and k copies give n x k rows).  Unpaired rows of
either side appear once with the other side's columns null.  ``_merge`` records
where a row came from: ``both``, ``left_only`` or ``right_only``.

Plan shape.  The feeds' ids are counted once to find busy ones (see
``feedmatch.operators.skew``).  Then each feed is read and shuffled once, on the
id and its cell.  The duplicate flags and one full outer join both use that
partitioning.  Null ids are keys of their own, which pair only if ``null_safe``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmatch.operators import skew
from feedmatch.operators.columns import PASS1_COLS, extra_names, quoted, suffix_ledger, suffix_processor
from feedmatch.sources.workdir import stored


class PassOne(NamedTuple):
    """Pass-one rows by origin, and the names of undocumented ledger columns among theirs."""

    both: DataFrame
    left_only: DataFrame
    right_only: DataFrame
    ledger_extra: list[str]


def key_stats(p: DataFrame, l: DataFrame) -> DataFrame:
    """(_key, _n_p, _n_l): rows per id in the processor (txn_id) and ledger (external_id)."""
    counts = skew.key_counts(skew.with_key(p, "txn_id"), skew.with_key(l, "external_id"))
    return counts.where("_kind = 0").drop("_kind")


def id_pass(p_typed: DataFrame, l_typed: DataFrame, null_safe: bool = False,
            rows_per_cell: int = skew.ROWS_PER_CELL) -> DataFrame:
    """Pass-one rows with duplicate flags and ``_merge``, in the reconciled column order."""
    p_extra, l_extra = extra_names(p_typed, l_typed)
    p = skew.with_key(suffix_processor(p_typed, p_extra), "txn_id", 1)
    l = skew.with_key(suffix_ledger(l_typed, l_extra), "external_id", 1 if null_safe else 2)
    busy = skew.busy_keys(skew.key_counts(p, l), rows_per_cell)
    left = skew.spread(p, busy, "p").withColumn("dup_flag_p", F.col("_rows") > 1).withColumnRenamed("_paired", "_paired_p")
    right = skew.spread(l, busy, "l").withColumn("dup_flag_l", F.col("_rows") > 1).withColumnRenamed("_paired", "_paired_l")
    no_left, no_right = F.col("dup_flag_p").isNull(), F.col("dup_flag_l").isNull()
    merge = F.when(no_left, "right_only").when(no_right, "left_only").otherwise("both")
    # A row of a busy key may lie in a cell that the other side left empty; its pairs are in other cells.
    astray = (no_right & F.col("_paired_p")) | (no_left & F.col("_paired_l"))
    return (left.drop("_rows").join(right.drop("_rows"), skew.CELL, "full_outer").where(~astray)
            .withColumn("_merge", merge).select(*PASS1_COLS, *quoted([*p_extra.values(), *l_extra.values()])))


def id_pass_parts(p_typed: DataFrame, l_typed: DataFrame, null_safe: bool = False) -> PassOne:
    """Pass one stored by origin, so later steps read only the rows and columns they need."""
    rows = stored(id_pass(p_typed, l_typed, null_safe), "id-pass", "_merge")
    origin = F.col("_merge")
    return PassOne(rows.where(origin == "both"), rows.where(origin == "left_only"), rows.where(origin == "right_only"),
                   list(extra_names(p_typed, l_typed)[1].values()))
