"""Duplicate-id flags (a key that occurs more than once within its own feed).

All copies of a repeated key are flagged, the first included.  Ids compare as
exact text.  Null ids count as one key: every null-id row is flagged when more
than one exists.

Busy keys are counted first and their rows spread over many tasks; the rows of
all other keys are counted where the shuffle on the key puts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmatch.operators import skew
from feedmatch.operators.columns import quoted


def flag_duplicates(df: DataFrame, key: str, flag: str, rows_per_cell: int = skew.ROWS_PER_CELL) -> DataFrame:
    """Every row of ``df`` plus ``flag``: true when another row has the same key."""
    keyed = skew.with_key(df, key)
    busy = skew.busy_keys(skew.key_counts(keyed), rows_per_cell)
    return skew.spread(keyed, busy, "p").select(*quoted(df.columns), (F.col("_rows") > 1).alias(flag))
