"""Find passages of benchmark items in documents, with DataFrame functions only.

An item is cut into windows of ``window`` consecutive words; a shorter item is one
window.  Every window's runs of WIDTH words are ordered by how rare they are in the
documents, and only the rarest, its prefix, is joined with the documents' runs.
The run's place in the window says where the window would start; it must lie
within the document (positional and length bounds), and its words must then equal
the document's words there.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH = 3
BROADCAST_WINDOWS = 20_000  # windows sent to every executor at once, a few MB; more are joined in several passes

_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BETWEEN_ANY_CASE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: str) -> Column:
    """Lower-cased words: runs of a-z, 0-9 and letters and signs beyond ASCII."""
    return F.array_remove(F.split(F.translate(text, ascii_uppercase, ascii_lowercase), _BETWEEN), "")


def _run(at: Column, width: int) -> Column:
    """Hash of the ``width`` words from place ``at`` on."""
    return F.xxhash64(*[F.get("words", at + k) for k in range(width)])


def _windows(items: DataFrame, window: int) -> DataFrame:
    """One row per window of each distinct item text, with the ids of the items that have the text."""
    texts = (items.select("item_id", words("text").alias("words")).where(F.size("words") > 0)
             .groupBy("words").agg(F.collect_set("item_id").alias("ids")))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)))
    return texts.select("ids", "words", F.explode(starts).alias("at")).select("ids", F.slice("words", F.col("at") + 1, F.lit(window)).alias("words"))


def _prefixes(docs: DataFrame, windows: DataFrame, width: int) -> DataFrame:
    """Each window with its rarest run and the run's place in it."""
    runs = windows.select("*", F.explode(F.sequence(F.lit(0), F.size("words") - width)).alias("place")).withColumn("run", _run(F.col("place"), width))
    counts = (docs.select("words", F.posexplode("words").alias("at", "word")).select(_run(F.col("at"), width).alias("run"))
              .join(F.broadcast(runs.select("run").distinct()), "run").groupBy("run").count())
    rarest = F.min_by(F.struct("run", "place"), F.struct(F.coalesce("count", F.lit(0)), "run", "place"))
    return (runs.join(counts, "run", "left").groupBy("ids", "words").agg(rarest.alias("rarest"), F.max("count").alias("seen"))
            .select("ids", F.col("words").alias("wanted"), "rarest.run", "rarest.place"))


def _occurrences(docs: DataFrame, prefixes: DataFrame, width: int) -> DataFrame:
    """(doc_id, start, end, ids) of every window found in a document."""
    start = F.col("at") - F.col("place")
    return (docs.select("doc_id", "words", F.posexplode("words").alias("at", "word"))
            .select("doc_id", "words", "at", _run(F.col("at"), width).alias("run")).join(F.broadcast(prefixes), "run")
            .where((start >= 0) & (start + F.size("wanted") <= F.size("words")))
            .where(F.slice("words", start + 1, F.size("wanted")) == F.col("wanted"))
            .select("doc_id", start.alias("start"), (start + F.size("wanted")).alias("end"), "ids"))


def _covered(spans: str) -> Column:
    """Words inside any of the (start, end) spans."""
    nothing = F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach"))
    return F.aggregate(F.array_sort(spans), nothing, lambda so_far, x: F.struct(
        (so_far["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(x["start"], so_far["reach"]))).alias("n"),
        F.greatest(so_far["reach"], x["end"]).alias("reach")), lambda so_far: so_far["n"])


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Passages of ``items`` (item_id, text) in ``docs`` (doc_id, text).

    Returns per document: doc_id, n_words, n_hit (words inside any occurrence of a
    window) and item_ids, those of the items with such windows.  Null and empty
    texts have no words; items without words are never found, and items without
    an id add to n_hit alone.  Rows that repeat a doc_id share their findings.
    """
    pieces = _windows(items, window).withColumns({
        "width": F.least(F.size("words"), F.lit(WIDTH)), "part": F.pmod(F.xxhash64("words"), F.lit(1 << 20))})
    split = docs.select("doc_id", words("text").alias("words"))
    found = []
    for width, n in sorted(pieces.groupBy("width").count().collect()):
        parts = -(-n // BROADCAST_WINDOWS)
        for k in range(parts):
            own = pieces.where((F.col("width") == width) & (F.col("part") % parts == k)).select("ids", "words")
            found.append(_occurrences(split, _prefixes(split, own, width), width))
    counted = docs.select("doc_id", F.coalesce(F.size(F.array_remove(F.split("text", _BETWEEN_ANY_CASE), "")), F.lit(0)).cast("long").alias("n_words"))
    if not found:
        return counted.select("*", F.lit(0).cast("long").alias("n_hit"), F.array().cast(f"array<{items.schema['item_id'].dataType.simpleString()}>").alias("item_ids"))
    hits = (reduce(DataFrame.unionByName, found).groupBy("doc_id")
            .agg(F.collect_set(F.struct("start", "end")).alias("spans"), F.array_distinct(F.flatten(F.collect_set("ids"))).alias("item_ids"))
            .select(F.col("doc_id").alias("hit_id"), _covered("spans").cast("long").alias("n_hit"), "item_ids"))
    return (counted.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")), "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("item_ids", F.array()).alias("item_ids")))
