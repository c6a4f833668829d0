"""Jobs that ready tables for training, against plain Python on small rows made up for the test."""

from __future__ import annotations

from collections import Counter

import pytest

from seqtide.plans import corpus, scores, tagging
from seqtide.sources.tables import SCHEMAS


def test_vectors_at_chosen_places(spark):
    # positions with gaps and in no order; sentence 2 has one token
    rows = [(1, 5, [0.5]), (1, 0, [0.0]), (1, 9, [0.9]), (2, 3, [2.0])]
    places = [(1, [2, 0, 1, 0]), (2, [0, 0, 1]), (3, [])]
    found = tagging.vectors_at(spark.createDataFrame(rows, "sent_id long, pos int, scores array<double>"), spark.createDataFrame(places, "sent_id long, places array<int>"))
    assert sorted(tuple(r) for r in found.collect() if r.vector) == [
        (1, 0, 2, [0.9]), (1, 1, 0, [0.0]), (1, 2, 1, [0.5]), (1, 3, 0, [0.0]), (2, 0, 0, [2.0]), (2, 1, 0, [2.0])]
    assert [tuple(r) for r in found.where("vector is null").collect()] == [(2, 2, 1, None)]


def test_initial_embedding_table(spark, tmp_path):
    texts = [(1, "train", "AaB９🙂", None), (2, "train", "a\nb", None), (3, "dev", "z", None), (4, "train", None, None)]
    vector = lambda token, x: " ".join([token, *[str(x)] * 100])
    lines = ["3 100", vector("a", 1.0), vector("a", 2.0), vector("Word", 3.0), vector("0", 4.0), "broken 1", "", vector("b", 5.0)]
    spark.createDataFrame(texts, SCHEMAS["entity_sents"]).write.parquet(f"{tmp_path}/entity_sents.parquet")
    spark.createDataFrame(list(enumerate(lines)), SCHEMAS["vector_lines"]).write.parquet(f"{tmp_path}/vector_lines.parquet")
    report: dict = {}
    found = {r.token: (r.id, r.freq, r.vector and r.vector[9]) for r in tagging.initial_embedding_table(spark, str(tmp_path), report).collect()}
    counts = Counter("aab９🙂a\nb")
    order = sorted(counts, key=lambda c: (-counts[c], c)) + sorted(["3", "Word", "0", "broken"])
    values = {"a": 2.0, "b": 5.0, "９": 4.0, "3": 4.0, "0": 4.0, "Word": 3.0}
    assert found == {"<PAD>": (0, None, None), "<UNK>": (1, None, None)} | {t: (k + 2, counts.get(t, 0), values.get(t)) for k, t in enumerate(order)}
    assert report["invalid_lines"] == 3 and report["matched"] == {"exact": 4, "zero": 2, "none": 5}


def test_pairs_are_read_from_folders_by_policy_and_copy(spark, tmp_path):
    ids, short = [2, 5, 3, 0], [2, 3]
    rows = [(1, "bt-0.9", 0, *[ids] * 6), (1, "bt-0.9", 1, *[ids] * 3, [2, 3, 0, 0], ids, ids), (2, "bt-0.7", 0, *[ids] * 5, short)]
    columns = corpus.PAIRED_SCHEMA.replace("doc_id bigint", "doc_id bigint, aug_op string, copy int")
    spark.createDataFrame(rows, columns).write.partitionBy("aug_op", "copy").parquet(f"{tmp_path}/pairs")
    report: dict = {}
    found = corpus.encoded_pair_sizes(spark, f"{tmp_path}/pairs", 4, report)
    assert sorted(map(tuple, found.collect())) == [(1, "bt-0.9", 0, 3, 3), (1, "bt-0.9", 1, 3, 2)] and report == {"wrong_length": 1}


def test_strict_size_check_names_each_train_split(spark, small_dir):
    with pytest.raises(ValueError, match="dbpedia .*, imdb"):
        corpus.profile_size_check(spark, small_dir, {"imdb": (7, 7), "dbpedia": (10**6, 0)}, strict=True)


def test_submission_is_one_file_and_reports_missing_users(spark, small_dir, tmp_path):
    report: dict = {}
    rows = scores.submit_best_model(spark, small_dir, f"{tmp_path}/out", report).collect()
    files = list((tmp_path / "out").glob("*.csv"))
    assert len(files) == 1 and files[0].read_text().splitlines()[0] == "user_id,predicted_age,predicted_gender"
    assert len(files[0].read_text().splitlines()) == len(rows) + 1
    test = {r[0] for r in spark.read.parquet(f"{small_dir}/user_seqs.parquet").where("split = 'test'").select("user_id").collect()}
    assert {r.user_id for r in report["undecided"].collect()} == test - {r.user_id for r in rows} and report["n_undecided"] == len(test) - len(rows)
