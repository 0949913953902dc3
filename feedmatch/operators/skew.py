"""Spreading the rows of busy keys over many tasks.

Any key may hold a large share of a feed (placeholder ids, resent batches), and
a plain shuffle would send all of its rows to one task.  So the rows of a key
are laid out on a grid with one line of cells for every ``rows_per_cell`` rows
of either side, or for every PAIRED_ROWS rows if the key makes more pairs than a
cell of that size.  A row draws its place along its own side and is repeated along
the other, so each pair of rows meets in exactly one cell.  Nearly all keys have
a grid of one cell, where none of this costs anything.

Keys with larger grids are counted first and kept as a table.  There is at most
one for every PAIRED_ROWS rows of the feeds; Spark broadcasts the table
while it is small and joins it by a shuffle beyond that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmatch.sources.workdir import stored

ROWS_PER_CELL = 250_000
PAIRED_ROWS = 500  # rows of either side in a cell of a key with many pairs
SEED = 7
SIDES = ("p", "l")
CELL = ["_key", "_kind", "_cell_p", "_cell_l"]


def with_key(rows: DataFrame, name: str, null_kind: int = 1) -> DataFrame:
    """Add ``_key`` and ``_kind``, never null, which tell ids apart; null ids are one key per ``null_kind``."""
    missing = F.col(name).isNull()
    return rows.withColumns({"_key": F.coalesce(F.col(name), F.lit("")), "_kind": F.when(missing, null_kind).otherwise(0)})


def key_counts(p: DataFrame, l: DataFrame | None = None) -> DataFrame:
    """(_key, _kind, _n_p, _n_l): rows per key on each side."""
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    rows = p.select("_key", "_kind", one.alias("_n_p"), none.alias("_n_l"))
    if l is not None:
        rows = rows.unionByName(l.select("_key", "_kind", none.alias("_n_p"), one.alias("_n_l")))
    return rows.groupBy("_key", "_kind").agg(F.sum("_n_p").alias("_n_p"), F.sum("_n_l").alias("_n_l"))


def busy_keys(counts: DataFrame, rows_per_cell: int = ROWS_PER_CELL, paired_rows: int = PAIRED_ROWS) -> DataFrame:
    """Keys that need more than one cell, with their counts and cells on each side."""
    many_pairs = F.col("_n_p").cast("double") * F.col("_n_l") > paired_rows ** 2
    busy = counts.where((F.greatest("_n_p", "_n_l") > rows_per_cell) | many_pairs)
    rows = F.when(many_pairs, min(paired_rows, rows_per_cell)).otherwise(rows_per_cell)
    cells = {f"_cells_{s}": F.greatest(F.lit(1), F.ceil(F.col(f"_n_{s}") / rows)).cast("int") for s in SIDES}
    return stored(busy.withColumns(cells), "busy-keys")


def spread(rows: DataFrame, busy: DataFrame, side: str) -> DataFrame:
    """Place rows of one side ("p" or "l") in cells.

    Adds the columns of CELL, ``_rows`` (rows of the key on this side) and
    ``_paired`` (true if the key is busy and the other side has it too).
    """
    other = SIDES[side == "p"]
    drawn = rows.withColumn("_draw", F.rand(SEED)).join(busy, ["_key", "_kind"], "left")
    placed = drawn.withColumns({
        f"_cell_{side}": F.floor(F.col("_draw") * F.coalesce(f"_cells_{side}", F.lit(1))).cast("int"),
        f"_cell_{other}": F.explode(F.sequence(F.lit(0), F.coalesce(f"_cells_{other}", F.lit(1)) - 1)),
        "_paired": F.coalesce(F.col(f"_n_{other}") > 0, F.lit(False)),
    })
    in_cell = F.expr(f"count(*) over (partition by {', '.join(CELL)})")
    return placed.withColumn("_rows", F.coalesce(f"_n_{side}", in_cell)).select(*CELL, "_rows", "_paired", *[F.col(f"`{c}`") for c in rows.columns if c not in CELL])
