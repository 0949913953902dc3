"""Columns and held-out rows of the corpus jobs, and pipeline stages on odd texts."""

import os
import zlib

import pytest

import corpus_pipeline
from feedmatch.llm import jobs


@pytest.mark.parametrize(("job", "columns"), [
    (jobs.toxicity_scores, ["doc_id", "held_out", "score", "predicted"]),
    (jobs.quality_scores, ["doc_id", "held_out", "score", "predicted"]),
    (jobs.languages, ["doc_id", "held_out", "lang_pred", "score"])])
def test_scores_cover_all_documents_and_tell_held_out_ones(spark, data_root, job, columns):
    folder = os.path.join(data_root, "odd")
    found = job(spark, folder)
    assert found.columns[: len(columns)] == columns
    rows, docs = found.collect(), spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()
    assert sorted(x.doc_id for x in rows) == sorted(x.doc_id for x in docs)
    assert all(x.held_out == (zlib.crc32(str(x.doc_id).encode()) % 5 == 0) and 0 <= x.score <= 1 for x in rows)


def test_filtering_stages_take_null_empty_and_very_long_texts(spark, data_root):
    """The texts are made up for the test."""
    long = " ".join(f"word{k}" for k in range(60_000))
    texts = [None, "", "\n" * 50_000, long, long, "short text"]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(k, x, None, None, len(x or "")) for k, x in enumerate(texts)], schema)
    folder = os.path.join(data_root, "odd")
    kept = {name: stage(spark, docs, folder) for name, stage in corpus_pipeline.STAGES[1:4]}
    assert all(x.columns == docs.columns for x in kept.values())
    ids = {name: sorted(x.doc_id for x in rows.collect()) for name, rows in kept.items()}
    assert 3 in ids["lines"] and 4 not in ids["lines"] and 5 in ids["lines"]
    assert ids["near_duplicates"] == [0, 1, 2, 3, 5]
    assert ids["benchmark"] == [0, 1, 2, 3, 4, 5]
