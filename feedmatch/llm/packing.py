"""Pack whole documents into training sequences by the sum-of-squares rule.

A document is its token ids and a closing id 0.  Only documents longer than a
sequence are cut, into full sequences and a rest.  Each task packs its share of
documents and rests, longest first: a piece goes to the open sequence, or a new
one, that leaves the sum of the squared numbers of open sequences per free space
smallest.  That keeps a few sequences open for every space rather than many for
one, so later pieces find a place that fits.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmatch.sources.shipping import ship_package
from feedmatch.sources.workdir import checkpoint_root

SHARE = 50_000  # pieces that one task packs; each task leaves a few sequences partly filled
CACHED = 600_000  # words whose ids a worker remembers
TOGETHER = 200  # texts whose new words are encoded at once
MARKS = b".,;:!?*#$%&"

CLOSE = bytes(4)


class Encoder:
    """Token ids of texts as little-endian 32-bit integers.

    The tokenizer ignores case and never joins what white space divides, nor a
    letter or digit and the marks behind it.  So every word is encoded once, without
    such marks, and remembered.
    """

    def __init__(self, tokenizer: bytes):
        from tokenizers import Tokenizer

        self.tokenizer, self.known = Tokenizer.from_buffer(tokenizer), {}
        suffix, vocabulary = getattr(self.tokenizer.model, "end_of_word_suffix", None), self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[k for x, k in vocabulary.items() if suffix and x.endswith(suffix)]] = True

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        split = [x.encode().lower().split() for x in texts]
        known = self.known
        found = [list(map(known.get, words)) for words in split]
        gaps = [[k for k, x in enumerate(ids) if x is None] for ids in found]
        if new := {words[k] for words, at in zip(split, gaps) for k in at}:
            if len(known) > CACHED:
                known = self.known = {x: y for words, ids in zip(split, found) for x, y in zip(words, ids) if y is not None}
            ends = {x: body for x in new if (body := x.rstrip(MARKS)) != x and body[-1:].isalnum()}
            parts = new.difference(ends).union(ends.values(), (x[len(body):] for x, body in ends.items()))
            self._learn(list(parts.difference(known)), known)
            known.update((x, known[body] + known[x[len(body):]]) for x, body in ends.items())
            for words, ids, at in zip(split, found, gaps):
                for k in at:
                    ids[k] = known[words[k]]
        return map(b"".join, found)

    def _learn(self, words: list[bytes], known: dict[bytes, bytes]) -> None:
        """Encode words as one text and tell their ids apart.

        A word of letters alone ends with the one id that ends a word.  Others, and
        letters that become several words, are told apart by where their ids begin.
        """
        texts = [x.decode() for x in words]
        plain = [x for x in texts if x.isalpha()]
        ids = np.array(self.tokenizer.encode(" ".join(plain), add_special_tokens=False).ids, "<u4")
        last = np.flatnonzero(self.ends_word[ids]) + 1
        if len(last) == len(plain):
            self._keep(plain, ids, [0, *last.tolist()], known)
            texts = [x for x in texts if not x.isalpha()]
        found = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
        begins = np.cumsum([0, *(len(x) + 1 for x in texts)])
        self._keep(texts, np.array(found.ids, "<u4"), np.searchsorted([x for x, _ in found.offsets], begins).tolist(), known)

    @staticmethod
    def _keep(texts: list[str], ids: np.ndarray, edges: list[int], known: dict[bytes, bytes]) -> None:
        packed = ids.tobytes()
        known.update((x.encode(), packed[4 * a : 4 * b]) for x, a, b in zip(texts, edges[:-1], edges[1:], strict=True))


def _pieces(docs: DataFrame, tokenizer: bytes, capacity: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(tokenizer)
        for batch in batches:
            owner, pieces = [], []
            texts = [x or "" for x in batch.column("text").to_pylist()]
            for k, ids in enumerate(chain.from_iterable(encode(texts[at : at + TOGETHER]) for at in range(0, len(texts), TOGETHER))):
                ids += CLOSE
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    owner.append(k)
                    pieces.append((piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owner, pa.int64())), *(pa.array(x, kind) for x, kind in zip(zip(*pieces, strict=True), (pa.int32(), *[pa.int64()] * 3), strict=True))],
                ["doc_id", "piece", "start", "length", "ids_crc32"]) if pieces else batch.slice(0, 0).select(["doc_id"])

    return docs.select("doc_id", "text").where("true").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long")


class Packer:
    """Sequences that are still open, by how many tokens they hold."""

    def __init__(self, capacity: int):
        self.capacity, self.made = capacity, 0
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.count = np.zeros(capacity + 1, np.int64)

    def place(self, length: int) -> tuple[int, int]:
        """(sequence, offset) for a piece of so many tokens."""
        last = self.capacity - length
        after = self.count[length:].copy()
        after[last] = 0  # a full sequence has no space and so adds no square
        # Change of the sum of squares, halved, when a sequence of k tokens takes the piece.
        change = after - self.count[: last + 1] + 1.0
        change[last] -= 0.5
        change[0] = after[0] + 0.5 if last else 0.0
        change[1:][self.count[1 : last + 1] == 0] = np.inf
        held = int(last - np.argmin(change[::-1]))
        if held:
            sequence = self.open[held].pop()
            self.count[held] -= 1
        else:
            sequence, self.made = self.made, self.made + 1
        if held + length < self.capacity:
            self.open[held + length].append(sequence)
            self.count[held + length] += 1
        return sequence, held


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of ``capacity`` tokens.

    Returns one row per piece of a document: doc_id, piece (from 0), start (the
    document's tokens before it), length, ids_crc32 (of its ids as little-endian
    32-bit integers), sequence_id and offset, its place there.  Null and empty
    texts are a closing token alone.  Rows that repeat a doc_id are packed each.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    ship_package()
    with open(tokenizer_file, "rb") as file:
        pieces = _pieces(docs, file.read(), capacity).checkpoint()
    shares = -(-pieces.where(F.col("length") < capacity).count() // SHARE) or 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, first = Packer(capacity), TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = np.array([packer.place(n) for n in batch.column("length").to_pylist()], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(placed[:, 0] + first), pa.array(placed[:, 1])], [*batch.schema.names, "sequence_id", "offset"])

    share = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shares))
    return (pieces.repartition(shares, share).sortWithinPartitions(F.desc("length"), "doc_id", "piece", "ids_crc32")
            .mapInArrow(run, ", ".join(f"{x.name} {x.dataType.simpleString()}" for x in pieces.schema) + ", sequence_id long, offset long"))
