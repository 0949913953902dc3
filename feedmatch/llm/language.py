"""Tell a text's language by how well it compresses after text of each language.

Every language has a raw-content zstandard dictionary, the words of known texts.
A text is compressed once with each, every different word of it once and without
case, digits and signs, which say nothing of a language.  The language whose
dictionary gives the fewest bytes wins.  The margin to the second best, against the text's own size,
says how clear the answer is.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmatch.sources.shipping import ship_package

SAMPLES = 400  # texts of each language that make its dictionary
LEVEL = 9
NARROW = 0.005  # bytes saved over the second best language, as a part of the text's, below which a text is rejected

_LETTERS = regex.compile(r"\p{L}+")


def plain(text: str) -> bytes:
    """Every different word once, in lower case, between spaces."""
    return f" {' '.join(dict.fromkeys(_LETTERS.findall(text.lower())))} ".encode()


def _vocabulary(texts: list[str]) -> bytes:
    """Every different word of all the texts once, those that most texts share last: near matches are the shortest."""
    holders = Counter(word for text in texts for word in plain(text).decode().split())
    return f" {' '.join(sorted(holders, key=lambda x: (holders[x], x)))} ".encode()


@dataclass(frozen=True)
class Languages:
    """Known text of each language, by its name."""

    contents: dict[str, bytes]


def fit_languages(known: DataFrame, samples: int = SAMPLES) -> Languages:
    """Learn from ``known`` (text, lang): ``samples`` different texts of each language, the least by hash.

    Texts count whole, and copies of a text count once.  Rows without text or language teach nothing.
    """
    rows = known.where("text is not null and text != '' and lang is not null")
    # Two texts a slot on average, then the least of each language: no language is gathered whole.
    order = F.xxhash64("text")
    counts = dict(rows.groupBy("lang").agg(F.approx_count_distinct(order)).collect())
    if not counts:
        return Languages({})
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, max(1, n // (2 * samples)))])
    picked = rows.where(F.pmod(order, share[F.col("lang")]) == 0).groupBy("lang", order.alias("order")).agg(F.min("text").alias("text"))
    least = picked.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("order"))).where(F.col("place") <= samples)
    texts: dict[str, list[str]] = {lang: [] for lang in sorted(counts)}
    for row in sorted(least.select("lang", "order", "text").collect()):
        texts[row.lang].append(row.text)
    return Languages({lang: _vocabulary(own) for lang, own in texts.items() if own})


class Recogniser:
    """Languages of single texts."""

    def __init__(self, languages: Languages):
        self.names = list(languages.contents)
        self.encoders = [self._encoder(x) for x in languages.contents.values()]

    @staticmethod
    def _encoder(content: bytes) -> zstandard.ZstdCompressor:
        known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False, write_dict_id=False)

    def __call__(self, text: str | None) -> tuple[str, float, bool]:
        """(language, score from 0 to 1, whether the margin is wide enough)."""
        found = plain(text or "")
        if not self.names or not found.strip():
            return "und", 0.0, False
        lengths = [len(x.compress(found)) for x in self.encoders]
        best = min(range(len(lengths)), key=lambda k: (lengths[k], k))
        second = min((n for k, n in enumerate(lengths) if k != best), default=2 * lengths[best])
        margin = (second - lengths[best]) / second
        return self.names[best], min(1.0, 0.5 + 2 * margin), margin >= NARROW


def identify_languages(docs: DataFrame, languages: Languages) -> DataFrame:
    """``docs`` (text, others) with lang_pred, score and accepted.

    ``lang_pred`` is ``und`` for texts that are null or have no letter.  ``score``
    runs from 0.5, a tie with the second best language, to 1; it is 0 for ``und``.
    ``accepted`` is false for ``und`` and where the margin is narrow.  Columns of
    these names are replaced.
    """
    ship_package()
    docs = docs.drop("lang_pred", "score", "accepted")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recognise = Recogniser(languages)
        for batch in batches:
            names, scores, accepted = zip(*map(recognise, batch.column("text").to_pylist()), strict=True) if batch.num_rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
                [*batch.schema.names, "lang_pred", "score", "accepted"])

    added = StructType().add("lang_pred", "string").add("score", "double").add("accepted", "boolean")
    return docs.mapInArrow(run, StructType([*docs.schema, *added]))
