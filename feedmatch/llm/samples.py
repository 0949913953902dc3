"""Bounded samples of labelled texts for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def distinct_sample(labelled: DataFrame, most: int) -> list[Row]:
    """About ``most`` rows (text, label) with different texts, the same on every run.

    A text that repeats counts once, with its least label.  Null texts and labels
    are left out.
    """
    rows = labelled.where("text is not null and label is not null")
    share = rows.count() // most + 1
    order = F.xxhash64("text")
    picked = rows.where(F.pmod(order, F.lit(share)) == 0).groupBy(order.alias("order")).agg(F.min(F.struct("label", "text")).alias("row"))
    return sorted(picked.select("row.text", "row.label", "order").limit(2 * most).collect(), key=lambda x: x.order)
