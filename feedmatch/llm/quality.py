"""Score texts for quality with a Bradley-Terry model of pairwise preferences.

Each pair holds a text labelled good and one labelled bad.  The model's chance that
the good one wins is the logistic function of the difference of their scores, and
scores are linear in a text's features: how often each byte value occurs, how long
its words are and how often they repeat.  All labelled texts teach it: they are dealt
into groups of like size, each group fits weights of its own, and the model has their
mean.  The threshold is the quantile of all known texts' scores below which as many lie
as are labelled bad.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from feedmatch.sources.shipping import ship_package
from feedmatch.sources.workdir import stored

GROUP = 8000  # labelled texts that are fitted together
PAIRS = 40_000  # of a group
AT_THRESHOLD = 0.3  # the score of a text at the quantile


def features(text: str | None) -> np.ndarray:
    """Shares of byte values, and figures of the words; whole texts count."""
    data = (text or "").encode()
    words = data.split()
    shares = np.sqrt(np.bincount(np.frombuffer(data, np.uint8), minlength=256) / max(1, len(data)))
    distinct = len(set(words))
    return np.append(shares, [distinct / max(1, len(words)), log(1 + distinct) / 10, log(1 + len(words)) / 10, len(data) / max(1, len(words)) / 20, not words])


@dataclass(frozen=True)
class Quality:
    """Weights of the features, the threshold and the spread of known texts' scores."""

    weights: np.ndarray
    threshold: float
    spread: float

    def __call__(self, text: str | None) -> float:
        above = (features(text) @ self.weights - self.threshold) / self.spread
        return float(1 / (1 + np.exp(-np.clip(4 * above, -30, 30)) * (1 - AT_THRESHOLD) / AT_THRESHOLD))


def describe(texts: DataFrame) -> DataFrame:
    """``texts`` with ``features`` and ``order``, a hash that equal texts share, in place of ``text``."""
    ship_package()
    texts = texts.where("text is not null").withColumn("order", F.xxhash64("text"))
    kept = [x for x in texts.columns if x != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([features(x) for x in batch.column("text").to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*[batch.column(x) for x in kept], found], [*kept, "features"])

    return texts.mapInArrow(run, StructType([*texts.select(*kept).schema, StructField("features", ArrayType(DoubleType()))]))


def _weights(known: np.ndarray, label: np.ndarray, pairs: int, rounds: int) -> np.ndarray:
    """Weights under which the good ones of ``known`` win most of ``pairs`` random pairs."""
    good, bad = known[label == 1], known[label == 0]
    dice = np.random.default_rng(0)
    ahead = good[dice.integers(len(good), size=pairs)] - bad[dice.integers(len(bad), size=pairs)]
    weights, speed = np.zeros(ahead.shape[1]), np.zeros(ahead.shape[1])
    for _ in range(rounds):
        slope = ahead.T @ (1 / (1 + np.exp(np.clip(ahead @ weights, -30, 30)))) / pairs - 1e-4 * weights
        speed = 0.9 * speed + slope
        weights += 2 * speed
    return weights


def _quantile(scores: DataFrame, share: float, n: int) -> float:
    """The quantile of ``n`` scores, between the two that lie around it in order."""
    place = share * (n - 1)
    first = int(place)
    around = scores.sort("score").rdd.zipWithIndex().filter(lambda x: first <= x[1] <= first + 1).map(lambda x: x[0].score).collect()
    return min(around) + (max(around) - min(around)) * (place - first)


def fit_quality(labelled: DataFrame, group: int = GROUP, pairs: int = PAIRS, rounds: int = 400) -> Quality:
    """Learn from all of ``labelled``: label (1 good, 0 bad) and text, or what ``describe`` makes of it.

    A text that repeats counts once, with its least label.  Texts are dealt into groups of
    about ``group``; a group that lacks one of the labels only counts for the threshold.
    Without texts of both labels every text scores the same.
    """
    ship_package()
    described = labelled.where("label is not null")
    if "features" not in labelled.columns:
        described = describe(described)
    known = stored(described.groupBy("order").agg(F.min(F.struct("label", "features")).alias("row")).select("order", "row.*"), "known-texts")
    n, n_bad, n_good = known.agg(F.count("*"), F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)).first()
    unknown = Quality(np.zeros(len(features(""))), 0.0, 1.0)
    if not n_bad or not n_good:
        return unknown

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("order")
        label = rows["label"].to_numpy()
        both = (label == 0).any() and (label == 1).any()
        return pd.DataFrame({"weights": [_weights(np.stack(rows["features"]), label, pairs, rounds)] if both else []})

    dealt = known.groupBy(F.pmod("order", F.lit(n // group + 1)).alias("group"))
    fitted = [x.weights for x in dealt.applyInPandas(fit, "weights array<double>").collect()]
    if not fitted:
        return unknown
    weights = np.mean(fitted, axis=0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch.column("features").flatten().to_numpy().reshape(-1, len(weights))
            yield pa.RecordBatch.from_arrays([pa.array(flat @ weights)], ["score"])

    scores = known.select("features").mapInArrow(score, "score double")
    spread = scores.agg(F.stddev_pop("score")).first()[0]
    return Quality(weights, _quantile(scores, n_bad / n, n), spread or 1.0)


def score_quality(docs: DataFrame, quality: Quality) -> DataFrame:
    """``docs`` (text, others) with score from 0 to 1, AT_THRESHOLD at the quantile.

    Null texts score as empty ones do.  A column named score is replaced.
    """
    ship_package()
    docs = docs.drop("score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([quality(x) for x in batch.column("text").to_pylist()], pa.float64())], [*batch.schema.names, "score"])

    return docs.mapInArrow(run, StructType([*docs.schema, *StructType().add("score", "double")]))
