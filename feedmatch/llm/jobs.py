"""Named jobs of the corpus operators: each takes (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CAPACITY = 2048  # tokens of a training sequence


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out() -> F.Column:
    """One document in five, by its id, never teaches a model."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _labelled(spark: SparkSession, folder: str, label: str) -> DataFrame:
    """(text, label) of the labelled documents that models may learn from."""
    labels = _table(spark, folder, "labels").select("doc_id", F.col(label).alias("label"))
    return (_table(spark, folder, "documents").where(~_held_out()).join(labels.where("label is not null"), "doc_id")
            .select("text", "label"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled ones."""
    from feedmatch.llm.toxicity import fit_toxicity, score_toxicity

    model = fit_toxicity(_labelled(spark, folder, "toxic"))
    scored = score_toxicity(_table(spark, folder, "documents").select("doc_id", "text"), model)
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate vectors of equal label at cosine 0.93, one kept of each group."""
    from feedmatch.llm.vectors import near_duplicate_vectors

    return near_duplicate_vectors(_table(spark, folder, "embeddings"), 0.93)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from documents whose language is known."""
    from feedmatch.llm.language import fit_languages, identify_languages

    docs = _table(spark, folder, "documents")
    model = fit_languages(docs.where(~_held_out()).select("text", "lang"))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", _held_out().alias("held_out"), "lang_pred", "score", "accepted")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the later copies of line runs that repeat."""
    from feedmatch.llm.lines import deduplicate_lines

    return deduplicate_lines(_table(spark, folder, "documents"))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 16 shards whose row counts differ by one at most."""
    from feedmatch.llm.shards import assign_shards

    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(docs, 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which items."""
    from feedmatch.llm.contamination import find_contamination

    found = find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    listed = F.array_join(F.array_sort(F.transform("item_ids", lambda x: x.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(listed, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's near-duplicate group: shingles of five words, similarity 0.75."""
    from feedmatch.llm.ngram_join import near_duplicates

    return near_duplicates(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' tokens, packed into training sequences of 2,048 tokens."""
    from feedmatch.llm.packing import pack_documents

    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(_table(spark, folder, "documents"), tokenizer, CAPACITY)


RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page may be used, by its address."""
    from feedmatch.llm.urls import judge_urls

    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    return judge_urls(_table(spark, folder, "pages"), rules).select("page_id", "host", "path", "rule", "verdict")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document is, learned from pairs of a good and a bad one."""
    from feedmatch.llm.quality import describe, fit_quality, score_quality

    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").selectExpr("doc_id", "quality as label").where("label is not null")
    model = fit_quality(describe(docs.where(~_held_out())).join(labels, "doc_id"))  # features are smaller to join than texts
    scored = score_quality(docs, model)
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
