"""Token lookups, vectors, labels and chunk scores on small tables whose results can be read off.

All rows are made up for the test.
"""

from __future__ import annotations

import os

import pytest

from seqtide.plans import corpus, tagging, users, vectors
from seqtide.sources.tables import SCHEMAS

VECTORS = ["3 100"] + [" ".join([token, *[str(value)] * 100]) for token, value in
                       [("Rome", 1), ("paris", 2), ("a00", 3), ("Rome", 4)]] + ["short 1 2", "", None]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    tables = {
        "user_seqs": [(1, "a b  c d e", 1, 1, "train"), (1, "a b  c d e", 1, 1, "train"), (2, None, 1, 1, "train"), (3, "x", 1, 1, "test")],
        "vector_lines": [(k, line) for k, line in enumerate(VECTORS)],
        "vocab_lines": [("text", k, token) for k, token in enumerate(["[CLS]", "[SEP]", "[UNK]", "Rome ", "Paris", "A12", "zz", "Rome", ""])] + [("other", 0, "x")],
        "tagged_lines": [(7, k, "train", line) for k, line in enumerate(
            ["Rome B-LOC", "rome O", "", "-DOCSTART- O", "", "zz O", "alone", "", "  O", "paris B-LOC"])],
        "review_docs": [(k, profile, "train", k, label, title, "text", None) for k, (profile, label, title) in enumerate([
            ("imdb", "neg", "a bc  def"), ("imdb", "unsup", ""), ("yelp-5", " 3", None), ("yelp-5", "3", "\U0001f600x é"), ("dbpedia", None, "   ")])],
        # tags by id: 0 O, 1 to 4 B, I, E, S of PER, 5 to 8 those of LOC
        "tag_emissions": [(s, pos, [float(k == found) for k in range(13)], gold) for s, pairs in {
            1: [(1, 1), (3, 3), (0, 0), (8, 8)], 2: [(1, 1), (2, 3), (4, 0)], 3: [(4, None), (4, 4)]}.items() for pos, (found, gold) in enumerate(pairs)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def test_truncation_keeps_head_or_tail(spark, folder):
    cut = lambda keep: {r.user_id: (r.tokens, r.n) for r in users.truncate_tokens(spark, folder, 5, keep).collect()}
    assert cut("head") == {1: (["a", "b", "c"], 3), 2: ([], 0), 3: (["x"], 1)}
    assert cut("tail")[1] == (["c", "d", "e"], 3)


def test_vectors_keep_the_last_line_and_count_the_others(spark, folder):
    found = vectors.load_word_vectors(spark, folder, report=(report := {})).collect()
    assert {r.token: (r.line_no, r.vector) for r in found} == {"Rome": (4, [4.0] * 100), "paris": (2, [2.0] * 100), "a00": (3, [3.0] * 100)}
    assert len(found) == 3 and report["invalid_lines"] == 4


def test_lookup_tries_exact_then_lower_then_zeroed_digits(spark, folder):
    rows = vectors.vector_lookup_fallback(spark, folder, report=(report := {})).collect()
    found = {r.token: (r.match, r.vector and r.vector[0]) for r in rows}
    assert len(rows) == 7 and {t: found[t] for t in ("Rome", "Paris", "A12", "zz")} == {
        "Rome": ("exact", 4), "Paris": ("lower", 2), "A12": ("zero", 3), "zz": ("none", None)}
    assert report["covered_share"] == pytest.approx(3 / 7)


def test_sentence_tokens_get_ids_and_vectors(spark, folder):
    ids = {(r.sent, r.pos): (r.token, r.token_id, r.unknown) for r in tagging.token_ids_lookup(spark, folder).collect()}
    # the second sentence has a line of one field and is left out
    assert ids == {(0, 0): ("Rome", 7, False), (0, 1): ("rome", 2, True), (2, 0): ("$", 2, True), (2, 1): ("paris", 2, True)}
    with pytest.raises(Exception, match="token not in vocabulary"):
        tagging.token_ids_lookup(spark, folder, "strict").collect()
    found = {(r.sent, r.pos): r.vector and r.vector[0] for r in tagging.sequence_embedding(spark, folder).collect()}
    assert found == {(0, 0): 4, (0, 1): None, (2, 0): None, (2, 1): 2}


def test_labels_and_word_boundaries(spark, folder):
    labels = {r.doc_id: (r.label_id, r.one_hot) for r in corpus.label_index(spark, folder).collect()}
    assert labels == {0: (1, [0, 1, 0]), 1: (2, [0, 0, 1]), 2: (None, None), 3: (2, [0, 0, 1, 0, 0, 0]), 4: (None, None)}
    codes = {r.doc_id: r.features for r in corpus.word_boundary_features(spark, folder).collect()}
    assert codes == {0: [0, 1, 3, 1, 2, 3], 1: [], 3: [1, 3, 0], 4: []}


def test_chunk_scores_by_type(spark, folder):
    found = {r.type: tuple(r)[1:] for r in tagging.chunk_f1_report(spark, folder).collect()}
    # the third sentence lacks a gold tag; in the second, the found name ends at another place or type of end
    assert found["LOC"] == (1, 1, 1, 1.0, 1.0, 1.0, None)
    assert found["PER"][:3] == (2, 3, 2) and found["PER"][3:6] == pytest.approx((2 / 3, 1, 0.8))
    assert found["ALL"][:3] == (3, 4, 3) and found["ALL"][3:] == pytest.approx((0.75, 1, 6 / 7, 5 / 7))
