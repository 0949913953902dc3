"""Aggregate what lies within some days of a moment, in time that grows with the rows alone.

Time is cut into blocks as long as the whole window, from ``days + 1`` days before a
moment to as many after it.  A window then covers the end of one block and the
beginning of the next, so its aggregate combines two running ones: from the block's
end backwards, and from the next block's beginning forwards.  No moment is joined with
the rows around it, however many there are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmatch.functions.money import epoch_micros

_DAY = 86_400_000_000


def aggregate_nearby(asked: DataFrame, given: DataFrame, keys: list[str], days: list[int], combine: dict[str, Callable[[str], Column]]) -> DataFrame:
    """For each row of ``asked`` (keys, at), what ``given`` (keys, at, values) holds of equal keys at most ``days`` whole days away.

    ``combine`` names the values and an aggregate for each that may meet a row twice
    without harm, such as F.min or F.bit_or.  Returns one row per distinct ``asked``
    row and entry of ``days`` with anything near: keys, at, days and the values.
    Keys and times must not be null.
    """
    reach = (F.col("_days") + 1) * F.lit(_DAY)
    side = F.explode(F.array(F.lit(1), F.lit(-1)))
    timed = [x.select("*", F.explode(F.array(*map(F.lit, days))).alias("_days"), epoch_micros(F.col("at")).alias("_at")).select("*", side.alias("_side")) for x in (asked.select(*keys, "at"), given)]
    probes = timed[0].withColumns({"_at": F.col("_at") + F.col("_side") * reach, "_probe": F.lit(True)})
    rows = probes.unionByName(timed[1].withColumn("_probe", F.lit(False)), allowMissingColumns=True)
    # On either side a probe sees the rows between its block's far end and itself, not those at its own time.
    order = Window.partitionBy(*keys, "_days", "_side", F.floor(F.col("_at") / (2 * reach))).orderBy(F.col("_side") * F.col("_at"), F.desc("_probe"))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = rows.select(*keys, "at", "_days", "_probe", *[f(name).over(running).alias(name) for name, f in combine.items()])
    found = F.coalesce(*[F.col(name).isNotNull() for name in combine])
    return (seen.where(F.col("_probe") & found).groupBy(*keys, "at", F.col("_days").alias("days"))
            .agg(*[f(name).alias(name) for name, f in combine.items()]))
