"""The corpus pipeline end to end on a small folder."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from seqtide.llm import bpe


def test_stages_keep_clean_documents_and_their_columns(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    good = {r.doc_id for r in spark.read.parquet(f"{small_dir}/labels.parquet").where("quality = 1").collect()}
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir).cache()
        assert docs.columns == columns
        assert 0 < docs.count() <= before
        if stage is corpus_pipeline.good_documents:
            kept = {r.doc_id for r in docs.select("doc_id").collect()}
            assert len(good & kept) >= 0.97 * len(good)
        before = docs.count()


def test_shared_passage_of_51_short_words_goes(spark, small_dir):
    # made-up words of three letters, 203 bytes in all
    passage = " ".join(f"{chr(97 + k // 26)}{chr(97 + k % 26)}x" for k in range(51))
    rows = [(k, f"{own} {passage} {own}", "en", "s", 0) for k, own in enumerate(("first", "other"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    found = {r.doc_id: r.text for r in corpus_pipeline.without_shared_passages(spark, docs, small_dir).collect()}
    assert found == {0: "first" + "first", 1: "other" + "other"}


def test_result_holds_tokens_of_every_kept_text(spark, small_dir):
    token = {v: k for k, v in bpe.default_ranks().items()}
    rows = corpus_pipeline.run(spark, small_dir).collect()
    assert rows and all(len(r.ids) == 4 * r.n_tokens for r in rows)
    assert b"".join(token[i] for i in np.frombuffer(bytes(rows[0].ids), "<u4").tolist()).decode()
