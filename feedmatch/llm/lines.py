"""Delete the later copies of line runs that repeat, within and across documents.

Every line with words has an id, a hash of its text.  A suffix array over the sequences
of line ids is built by prefix doubling, as joins and sorts over all documents: the rank
of a suffix by its first 2^(k+1) lines is the place of its pair of ranks by 2^k lines,
its own and that of the suffix 2^k lines on, among all such pairs in order.  A suffix
that shares its first lines with no other takes no part in later rounds.  Blank lines
have no id, but runs are equal only with the same number of them in between.

Suffixes with a common prefix of m lines form one interval of the array.  Two
overlapping ranks by 2^k lines tell that interval for any m from 2^k to 2^(k+1).  A
maximal repeated run of ``min_words`` words or more is the union of its shortest
stretches that hold as many words, one starting and one ending at each line, so only
the intervals of those stretches are looked at.  As each line has a word, they are at
most ``min_words`` lines deep, and few rounds do.  Of each interval the first copy, by
doc_id and line, stays, and the lines of the others go.  Ranges of lines that overlap
are merged before they meet the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmatch.sources.shipping import ship_package
from feedmatch.sources.workdir import checkpoint_root

MIN_WORDS = 25

_SUFFIX = "at int, line int, name long, depth int, spans array<struct<size:int,end:int>>"


def suffixes(text: str | None, min_words: int) -> tuple[np.ndarray, ...]:
    """Suffixes of a text's sequence of lines with words, as far as a stretch of ``min_words`` words needs them.

    (place in the sequence, line number, line id, rounds of doubling that its rank is needed for, number of
    stretches that start there), then of all stretches (lines with words, line number after the last).
    """
    lines = text.split("\n") if text else []
    own = np.array([len(x.split()) for x in lines], int)
    line = np.flatnonzero(own)
    words = np.concatenate(([0], np.cumsum(own[line])))
    at = np.arange(len(line))
    opened = np.searchsorted(words, words[:-1] + min_words)
    closed = np.searchsorted(words, words[1:] - min_words, "right") - 1
    spans = np.concatenate((np.stack((at, opened), 1)[opened <= len(line)], np.stack((closed, at + 1), 1)[closed >= 0]))
    first, end = np.unique(spans, axis=0).T
    size = end - first
    level = np.frexp(size)[1] - 1
    depth = np.full(len(line), -1)
    np.maximum.at(depth, first, level)
    np.maximum.at(depth, end - (1 << level), level)
    for k in range(depth.max(initial=0), 0, -1):
        np.maximum.at(depth, np.flatnonzero(depth >= k) + (1 << (k - 1)), k - 1)
    needed = np.flatnonzero(depth >= 0)
    name = np.array([xxhash.xxh3_64_intdigest(lines[x]) for x in line[needed]], np.uint64).view(np.int64)
    return needed, line[needed], name, depth[needed], np.bincount(first, minlength=len(line))[needed], size, line[end - 1] + 1


def _suffixes(docs: DataFrame, min_words: int) -> DataFrame:
    """The suffixes of every text; ``seal`` tells texts under one doc_id apart."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [suffixes(text, min_words) for text in batch.column("text").to_pylist()] or [suffixes(None, min_words)]
            owner = pa.array(np.repeat(np.arange(len(found)), [len(x[0]) for x in found]))
            at, line, name, depth, n_spans, size, end = (np.concatenate(x) for x in zip(*found, strict=True))
            number = lambda x: pa.array(x, pa.int32())
            spans = pa.ListArray.from_arrays(number(np.concatenate(([0], np.cumsum(n_spans)))), pa.StructArray.from_arrays([number(size), number(end)], ["size", "end"]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(owner), batch.column("seal").take(owner), number(at), number(line), pa.array(name, pa.int64()), number(depth), spans],
                ["doc_id", "seal", "at", "line", "name", "depth", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("seal"), "text").mapInArrow(run, f"doc_id {id_type}, seal long, {_SUFFIX}")


def _ranked(found: DataFrame, parts: list[str]) -> DataFrame:
    """``found`` with its rank in the order of ``parts``; suffixes that share theirs with no other go."""
    shared = found.groupBy(*parts).count().where("count > 1").select(*parts)
    ranks = shared.sort(*parts).withColumn("_rank", F.monotonically_increasing_id())
    return found.join(ranks, parts).drop(*parts).withColumnRenamed("_rank", "rank")


def _intervals(docs: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, seal, first, end, interval) of every stretch whose lines may occur elsewhere."""
    lines = _suffixes(docs, min_words).checkpoint()
    ranked = _ranked(lines, ["name"]).dropDuplicates(["doc_id", "seal", "at"]).checkpoint()
    order, reach, found = Window.partitionBy("doc_id", "seal").orderBy("at"), 1, None
    while True:
        # Ranks tell the first ``reach`` lines of suffixes apart.  The next ones in the text are at hand in ``near``.
        near = ranked.withColumn("near", F.collect_list(F.struct("at", "line", "rank")).over(order.rangeBetween(0, reach)))
        ahead = lambda n: F.get(F.filter("near", lambda x: x["at"] == F.col("at") + n), F.lit(0))
        size = F.col("span.size")
        spans = (near.withColumn("span", F.explode("spans")).where((size >= reach) & (size < 2 * reach)).withColumn("tail", ahead(size - reach)["rank"]).where("tail is not null")
                 .select("doc_id", "seal", F.col("line").alias("first"), "span.end", F.struct(F.lit(reach).alias("reach"), "rank", "tail", (F.col("span.end") - F.col("line")).alias("lines")).alias("interval")))
        found = spans if found is None else found.unionByName(spans)
        deeper = near.where(F.col("depth") >= reach.bit_length())
        if ranked.where(F.col("depth") >= reach.bit_length()).isEmpty():
            return found
        pairs = deeper.withColumn("next", ahead(reach)).where("next is not null").withColumns({"tail": F.col("next.rank"), "gap": F.col("next.line") - F.col("line")}).drop("near", "next")
        ranked = _ranked(pairs, ["rank", "tail", "gap"]).checkpoint()
        reach *= 2


def deduplicate_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` (doc_id, text, others) without later copies of repeated line runs.

    ``text`` loses the lines deleted and n_removed counts them; a document that is a
    copy as a whole is left with an empty text.  Runs of fewer than ``min_words``
    words in all stay, however often they repeat.  A run repeated in a row stays once.
    Null texts stay null.  Rows that
    repeat both doc_id and text count as one document and keep the same lines, and
    rows without a doc_id come first.
    """
    checkpoint_root(docs.sparkSession)
    ship_package()
    docs = docs.drop("n_removed")
    found = _intervals(docs, min_words).checkpoint()
    place = F.struct("doc_id", "seal", "first")
    copied = found.groupBy("interval").agg(F.min(place).alias("kept"), F.max(place).alias("last")).where("not (kept <=> last)").select("interval", "kept")
    later = found.join(copied, "interval").where(~place.eqNullSafe(F.col("kept"))).groupBy("doc_id", "seal", "first").agg(F.max("end").alias("end"))

    # A range opens a new cut where no earlier one reaches it.
    order = Window.partitionBy("doc_id", "seal").orderBy("first")
    opens = F.coalesce(F.col("first") > F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    cuts = (later.withColumn("opens", opens).withColumn("cut", F.sum(F.col("opens").cast("int")).over(order)).groupBy("doc_id", "seal", "cut").agg(F.min("first").alias("first"), F.max("end").alias("end"))
            .groupBy(F.col("doc_id").alias("_id"), F.col("seal").alias("_seal")).agg(F.sort_array(F.collect_list(F.struct("first", "end"))).alias("_cuts")))

    lines = F.split("text", "\n")
    between = lambda start, end: F.slice(lines, start + 1, end - start)
    reached = lambda k: F.coalesce(F.get("_cuts", k - 1)["end"], F.lit(0))
    kept = F.concat(F.flatten(F.transform("_cuts", lambda x, k: between(reached(k), x["first"]))), between(reached(F.size("_cuts")), F.size(lines)))
    left = F.array_join(kept, "\n")
    text = F.when(F.col("_cuts").isNull(), F.col("text")).when(F.trim(F.translate(left, "\n\r\t", "   ")) == "", "").otherwise(left)
    removed = F.aggregate("_cuts", F.lit(0), lambda n, x: n + x["end"] - x["first"])
    return (docs.join(cuts, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_seal")), "left")
            .withColumns({"text": text, "n_removed": F.coalesce(removed, F.lit(0))}).drop("_id", "_seal", "_cuts"))
