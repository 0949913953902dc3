"""From crawled documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, folder of tables) that returns a
DataFrame; ``run`` writes what a stage returns and reads it back for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmatch.llm.jobs import CAPACITY
from feedmatch.sources.workdir import job_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is recognised clearly enough."""
    from feedmatch.llm.language import fit_languages, identify_languages

    model = fit_languages(docs.select("text", "lang"))
    return identify_languages(docs, model).where("accepted").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without later copies of line runs; those of which nothing is left go."""
    from feedmatch.llm.lines import deduplicate_lines

    left = deduplicate_lines(docs).where("n_removed = 0 or length(trim(text)) > 0")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the least doc_id."""
    from feedmatch.llm.ngram_join import near_duplicates

    others = near_duplicates(docs).where("component_id != doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    from feedmatch.llm.contamination import find_contamination

    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    hit = find_contamination(docs, items).where("n_hit > 0").select("doc_id")
    return docs.join(hit, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in training sequences: one row per piece of a document."""
    from feedmatch.llm.packing import pack_documents

    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), CAPACITY)


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; returns the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = job_dir(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
