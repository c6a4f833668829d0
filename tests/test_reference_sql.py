"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from seqtide.plans import corpus, scores, tagging, tfidf, users
from tests.conftest import same_rows

CASES = {
    "profile_size_check": (corpus.profile_size_check, corpus.PROFILE_SIZE_CHECK_SQL),
    "submit_best_model": (scores.submit_best_model, scores.SUBMIT_BEST_MODEL_SQL),
    "token_focal_loss_report": (tagging.token_focal_loss_report, tagging.TOKEN_FOCAL_LOSS_REPORT_SQL),
    "token_sequence_length": (users.token_sequence_length, users.TOKEN_SEQUENCE_LENGTH_SQL),
    "null_fill_cast": (users.null_fill_cast, users.NULL_FILL_CAST_SQL),
    "remove_stop_tokens": (users.remove_stop_tokens, users.REMOVE_STOP_TOKENS_SQL),
    "composite_label_encode": (users.composite_label_encode, users.COMPOSITE_LABEL_ENCODE_SQL),
    "first_rows": (users.first_rows, users.FIRST_ROWS_SQL),
    "user_length_profile": (users.user_length_profile, users.USER_LENGTH_PROFILE_SQL),
    "length_histogram": (users.length_histogram, users.LENGTH_HISTOGRAM_SQL),
    "class_distribution": (users.class_distribution, users.CLASS_DISTRIBUTION_SQL),
    "holdout_split": (users.holdout_split, users.HOLDOUT_SPLIT_SQL),
    "test_chunks": (users.test_chunks, users.TEST_CHUNKS_SQL),
    "token_counts": (users.token_counts, users.TOKEN_COUNTS_SQL),
    "dataset_checks": (users.dataset_checks, users.DATASET_CHECKS_SQL),
    "bounded_term_vocabulary": (tfidf.bounded_term_vocabulary, tfidf.BOUNDED_TERM_VOCABULARY_SQL),
    "tfidf_weights": (tfidf.tfidf_weights, tfidf.TFIDF_WEIGHTS_SQL),
    "top_keywords": (tfidf.top_keywords, tfidf.TOP_KEYWORDS_SQL),
    "clean_web_text": (corpus.clean_web_text, corpus.CLEAN_WEB_TEXT_SQL),
    "unescape_entities": (corpus.unescape_entities, corpus.UNESCAPE_ENTITIES_SQL),
    "full_to_half_width": (corpus.full_to_half_width, corpus.FULL_TO_HALF_WIDTH_SQL),
    "printable_ascii_only": (corpus.printable_ascii_only, corpus.PRINTABLE_ASCII_ONLY_SQL),
    "supervision_filter": (corpus.supervision_filter, corpus.SUPERVISION_FILTER_SQL),
    "example_guids": (corpus.example_guids, corpus.EXAMPLE_GUIDS_SQL),
    "load_vocabulary": (corpus.load_vocabulary, corpus.LOAD_VOCABULARY_SQL),
    "worker_shards": (corpus.worker_shards, corpus.WORKER_SHARDS_SQL),
    "length_bucketed_batches": (tagging.length_bucketed_batches, tagging.LENGTH_BUCKETED_BATCHES_SQL),
    "tag_scheme_back_to_iob2": (tagging.tag_scheme_back_to_iob2, tagging.TAG_SCHEME_BACK_TO_IOB2_SQL),
    "composite_label_decode": (scores.composite_label_decode, scores.COMPOSITE_LABEL_DECODE_SQL),
    "dev_accuracy_report": (scores.dev_accuracy_report, scores.DEV_ACCURACY_REPORT_SQL),
    "focal_loss_report": (scores.focal_loss_report, scores.FOCAL_LOSS_REPORT_SQL),
    "confidence_mask_report": (scores.confidence_mask_report, scores.CONFIDENCE_MASK_REPORT_SQL),
    "checkpoint_history": (scores.checkpoint_history, scores.CHECKPOINT_HISTORY_SQL),
    "checkpoint_loss_blocks": (scores.checkpoint_loss_blocks, scores.CHECKPOINT_LOSS_BLOCKS_SQL),
    "cross_entropy_report": (scores.cross_entropy_report, scores.CROSS_ENTROPY_REPORT_SQL),
    "consistency_loss_report": (scores.consistency_loss_report, scores.CONSISTENCY_LOSS_REPORT_SQL),
    "semi_supervised_total_loss": (scores.semi_supervised_total_loss, scores.SEMI_SUPERVISED_TOTAL_LOSS_SQL),
}

TABLES = ["user_seqs", "review_docs", "paraphrases", "tagged_lines", "tag_emissions", "tag_transitions",
          "class_scores", "dev_scores", "vocab_lines", "vector_lines", "rewrite_pairs", "checkpoints"]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    job, sql = CASES[name]
    df = job(spark, folder)
    cols, expected = duck(folder, sql)
    assert df.columns == cols, f"{name}: columns {df.columns} != {cols}"
    got = df.collect()
    assert same_rows(got, expected, cols), name
