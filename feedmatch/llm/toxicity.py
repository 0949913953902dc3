"""Find toxic texts by how well their passages compress after toxic and ordinary text.

A text is cut into windows of running words, repeats kept, and each window is
compressed with two zstandard dictionaries.  Both hold the same ordinary passages; the
toxic one also holds short excerpts of running toxic text.  What both dictionaries know
cancels out, so the bytes that the toxic one saves tell of toxic text alone.

The excerpts are chosen as zstandard's own trainer does, by the short strings that they
cover: the next excerpt is always the one with most weight for its length, and what it
covers weighs nothing from then on.  Here strings weigh by how much more often toxic
texts hold them than ordinary ones, not by how often they occur.

How much each number of saved bytes says, the size of the toxic dictionary and the
score are calibrated on known texts that did not train the dictionaries.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from math import fsum, log, sqrt

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from feedmatch.llm.samples import distinct_sample
from feedmatch.sources.shipping import ship_package

LABELLED = 8_000  # labelled texts that the dictionaries and the score are learned from
SIZES = (25, 50, 100)  # excerpts in the toxic dictionary, to choose from
EXCERPT = 3  # words
WINDOW = 16  # words
PIECE = 6  # characters of the strings that excerpts cover
COMMON = 100_000  # bytes of ordinary passages in both dictionaries
PASSAGES = 20  # windows that one text gives to them at most
END = 24  # bytes of known text after each window
MOST = 10.0  # evidence beyond this counts alike, so that no text full of copies bends the calibration
SAVED = (-2, 6)  # saved bytes beyond these count alike

_WORD = re.compile(r"\w+")


def _encoder(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY2, min_match=4, window_log=18, hash_log=17, chain_log=17, search_log=6, target_length=64, write_content_size=False, write_dict_id=False)
    known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    known.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=known, compression_params=settings)


def windows(text: str | None) -> list[bytes]:
    """The whole text's words in lower case, ``WINDOW`` at a time; one empty window if it has none."""
    words = _WORD.findall(text.lower()) if text else []
    return [f" {' '.join(words[k:k + WINDOW])} ".encode() for k in range(0, len(words) or 1, WINDOW)]


@dataclass(frozen=True)
class Toxicity:
    """What the two dictionaries are made of, and the calibration."""

    toxic: bytes
    common: bytes
    says: np.ndarray  # for each number of saved bytes, how much it speaks for toxicity
    slope: float
    start: float


def _encoders(common: bytes, toxic: bytes) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
    """(ordinary, toxic); common passages are equally far from the window in both."""
    return _encoder(common), _encoder(toxic + common)


def _saved(encoders: tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor], found: list[bytes], end: bytes) -> np.ndarray:
    """Bytes saved in each window; ``end`` is known text, as zstandard looks for no match in the last few bytes."""
    ordinary, toxic = encoders
    return np.array([len(ordinary.compress(x + end)) - len(toxic.compress(x + end)) for x in found])


def _shares(saved: np.ndarray) -> np.ndarray:
    """Share of a text's windows with each number of saved bytes."""
    return np.bincount(np.clip(saved, *SAVED) - SAVED[0], minlength=SAVED[1] - SAVED[0] + 1) / len(saved)


def _running(words: list[str]) -> str:
    return f" {' '.join(words)} "


def _pieces(running: str) -> set[str]:
    return {running[k:k + PIECE] for k in range(len(running) - PIECE + 1)}


def _excerpts(texts: list[tuple[str, int]], most: int) -> list[str]:
    """Excerpts of toxic texts that cover the strings which set these apart, the weightiest first."""
    toxic = [_WORD.findall(text.lower()) for text, label in texts if label]
    often = {x: n for x, n in Counter(x for words in toxic for x in _pieces(_running(words))).items() if n > 2}
    ordinary = Counter(x for text, label in texts if not label for x in _pieces(_running(_WORD.findall(text.lower()))) if x in often)
    weight = {}
    for x, n in often.items():
        ratio = (n + 0.5) / len(toxic) * (len(texts) - len(toxic)) / (ordinary[x] + 0.5)
        if ratio > 2:
            weight[x] = n * log(ratio)
    worth = lambda x: fsum(weight.get(y, 0) for y in _pieces(x)) / len(x)
    open_, chosen = [(-worth(x), x) for x in {_running(words[k:k + EXCERPT]) for words in toxic for k in range(max(1, len(words) - EXCERPT + 1))}], []
    heapify(open_)
    while open_ and len(chosen) < most:
        _, x = heappop(open_)
        now = worth(x)
        if now and open_ and -now > open_[0][0]:
            heappush(open_, (-now, x))
        elif now:
            chosen.append(x)
            for y in _pieces(x):
                weight.pop(y, None)
    return chosen


def _common(texts: list[tuple[str, int]]) -> bytes:
    """Passages of ordinary texts."""
    found, size = [], 0
    for text, label in texts:
        if size >= COMMON:
            break
        if not label:
            own = windows(text)[:PASSAGES]
            found += own
            size += sum(map(len, own))
    return b"".join(found)


def _logistic(x: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """(slope, start) of the chance that a text with evidence ``x`` is toxic."""
    known, weights = np.stack([x, np.ones(len(x))], 1), np.zeros(2)
    sign = 2 * label - 1
    loss = lambda w: np.logaddexp(0, -sign * (known @ w)).sum() + 0.005 * w @ w
    for _ in range(30):
        chance = _chance(known @ weights)
        bend = (known * (chance * (1 - chance))[:, None]).T @ known + 0.01 * np.eye(2)
        step = np.linalg.solve(bend, known.T @ (label - chance) - 0.01 * weights)
        while loss(weights + step) > loss(weights) and abs(step).max() > 1e-6:
            step /= 2
        weights = weights + step
    return float(weights[0]), float(weights[1])


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_toxicity(labelled: DataFrame, most: int = LABELLED) -> Toxicity:
    """Learn from ``labelled`` (text, label: 1 toxic, 0 ordinary), about ``most`` of its texts.

    Two thirds train the dictionaries and one third calibrates the score.
    Without texts of both labels every text scores 0.
    """
    rows = [(x.text, int(x.label)) for x in distinct_sample(labelled, most)]
    train, rest = [x for k, x in enumerate(rows) if k % 3], rows[::3]
    label = np.array([x for _, x in rest], int)
    if len({x for _, x in train}) < 2 or len(set(label)) < 2:
        return Toxicity(b"", b"", np.zeros(SAVED[1] - SAVED[0] + 1), 0.0, -np.inf)
    excerpts = _excerpts(train, max(SIZES))
    common, found, best = _common(train), [windows(x) for x, _ in rest], None
    end = common[-END:]
    for size in SIZES:
        toxic = "".join(reversed(excerpts[:size])).encode()
        encoders = _encoders(common, toxic)
        shares = np.array([_shares(_saved(encoders, x, end)) for x in found])
        usual = shares.mean(0) + 1e-6
        ratio = [(shares[label == kind].sum(0) + usual) / ((label == kind).sum() + 1) for kind in (1, 0)]
        says = np.log(ratio[0] / ratio[1])
        evidence = np.clip(shares @ says * np.sqrt([len(x) for x in found]), -MOST, MOST)
        slope, start = _logistic(evidence, label)
        chance = np.clip(_chance(slope * evidence + start), 1e-3, 1 - 1e-3)
        loss = -np.log(np.where(label == 1, chance, 1 - chance)).mean()
        if best is None or loss < best[0]:
            best = loss, Toxicity(toxic, common, says, slope, start)
    return best[1]


class Scorer:
    """Scores of single texts."""

    def __init__(self, toxicity: Toxicity):
        self.known, self.end = toxicity, toxicity.common[-END:]
        self.encoders = _encoders(toxicity.common, toxicity.toxic) if toxicity.common else None

    def __call__(self, text: str | None) -> float:
        if self.encoders is None:
            return 0.0
        found = windows(text)
        evidence = np.clip(_shares(_saved(self.encoders, found, self.end)) @ self.known.says * sqrt(len(found)), -MOST, MOST)
        return float(_chance(self.known.slope * evidence + self.known.start))


def score_toxicity(docs: DataFrame, toxicity: Toxicity) -> DataFrame:
    """``docs`` (text, others) with score, the chance from 0 to 1 that the text is toxic.

    All windows of the whole text count.  Null and empty texts score as one window
    without a word.  A column named score is replaced.
    """
    ship_package()
    docs = docs.drop("score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = Scorer(toxicity)
        for batch in batches:
            scores = [score(x) for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "score"])

    return docs.mapInArrow(run, StructType([*docs.schema, *StructType().add("score", "double")]))
