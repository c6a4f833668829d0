"""Ties, gaps, extreme weights and odd rows, against plain statements of the rules."""

from __future__ import annotations

import itertools
from collections import Counter

import numpy as np
import pytest

from seqtide.operators import augment
from seqtide.plans import corpus, tagging, tfidf
from seqtide.sources.tables import read_table


def test_partly_labelled_sentences_keep_their_labelled_rows(spark, odd_dir):
    labelled = read_table(spark, odd_dir, "tag_emissions").where("gold_tag is not null")
    rows = tagging.tag_scheme_back_to_iob2(spark, odd_dir)
    assert rows.count() == labelled.count()
    names = {}
    for r in rows.collect():
        names.setdefault(r.sent_id, []).append((r.pos, r.iobes))
    spans = Counter(r.sent_id for r in tagging.tag_chunk_spans(spark, odd_dir).collect())
    for sent, tags in names.items():
        tags = ["O", *(t for _, t in sorted(tags))]
        starts = sum(b[0] in "BS" or b[0] in "IE" and a[0] in "ESO" or b != "O" and a[2:] != b[2:] for a, b in zip(tags, tags[1:]))
        assert spans[sent] == starts


def test_tag_rules_look_at_the_next_row_across_gaps(spark):
    rows = [(1, 0, "B-PER"), (1, 4, "I-PER"), (1, 9, "O"), (1, 11, "B-LOC")]
    found = tagging.tag_scheme_iobes(spark.createDataFrame(rows, "sent_id long, pos int, iob2 string")).orderBy("pos").collect()
    assert [(r.pos, r.iobes) for r in found] == [(0, "B-PER"), (4, "E-PER"), (9, "O"), (11, "S-LOC")]


@pytest.mark.parametrize("scale", [1e-12, 1.0, 1e12])
def test_draws_follow_weights_of_any_size(spark, scale):
    weights = spark.createDataFrame([("a", 3.0 * scale), ("b", 1.0 * scale), ("c", 0.0), ("d", 4.0 * scale)], "token string, weight double")
    draws = spark.range(8000).selectExpr("id", "(id + 0.5) / 8000 as u")
    found = Counter(r.new for r in augment.weighted_draw(draws, weights, "u", "new").collect())
    assert {t: round(n / 1000) for t, n in found.items()} == {"a": 3, "b": 1, "d": 4}


def test_equal_masses_have_no_distribution(spark):
    stats = spark.createDataFrame([(t, 0.1) for t in "abc"], "token string, mass double")
    assert [r.prob for r in augment.replacement_weights(stats).collect()] == [None] * 3


def test_supervised_shards_have_texts(spark, odd_dir):
    text = {r.doc_id: r.text for r in read_table(spark, odd_dir, "review_docs").select("doc_id", "text").collect()}
    assert all(text[r.doc_id] is not None for r in corpus.build_supervised_shards(spark, odd_dir).collect())


def test_closing_token_has_its_own_segment(spark, small_dir):
    for r in tfidf.reference_tokenizer_encoding(spark, small_dir).limit(50).collect():
        used = sum(r.input_mask)
        assert [k for k, s in enumerate(r.segment_ids) if s] == [used - 1]


def test_empty_documents_are_read_and_missing_names_reported(spark, tmp_path):
    for name, text in (("pos_1", "good"), ("pos_2", ""), ("pos_3", "a\n")):
        (tmp_path / "train" / "pos").mkdir(parents=True, exist_ok=True)
        (tmp_path / "train" / "pos" / name).write_text(text)
    manifest = spark.createDataFrame([(0, "pos_2"), (1, "none"), (2, "pos_1")], "position long, id string")
    report: dict = {}
    found = corpus.manifest_selection(spark, str(tmp_path), manifest, report=report).collect()
    assert {tuple(r) for r in found} == {(0, "pos_2", "pos", ""), (2, "pos_1", "pos", "good")}
    assert [r.id for r in report["missing"].collect()] == ["none"]


def test_paired_shards_keep_rows_of_the_fixed_length(spark, tmp_path):
    names = [c.split()[0] for c in corpus.PAIRED_SCHEMA.split(", ")[1:]]
    rows = [(1, *[[2, 5, 3, 0]] * 6), (2, *[[2, 3]] * 6), (3, None, *[[2, 5, 3, 0]] * 5)]
    spark.createDataFrame(rows, corpus.PAIRED_SCHEMA).write.parquet(f"{tmp_path}/good")
    report: dict = {}
    found = corpus.encoded_pair_scan(spark, f"{tmp_path}/good", 4, report)
    assert [r["doc_id"] for r in found.collect()] == [1] and report == {"wrong_length": 2} and found.columns == ["doc_id", *names]
    spark.createDataFrame(rows, corpus.PAIRED_SCHEMA).drop(names[-1]).write.parquet(f"{tmp_path}/short")
    with pytest.raises(ValueError, match="do not match"):
        corpus.encoded_pair_scan(spark, f"{tmp_path}/short", 4)


def made_up_tables(spark, folder, **lines):
    """Tables of invented tagged lines and word vectors."""
    for name, rows in lines.items():
        columns = "doc_id long, line_no long, split string, line string" if name == "tagged_lines" else "line_no long, line string"
        spark.createDataFrame(rows, columns).write.parquet(f"{folder}/{name}.parquet")


def test_pooling_takes_the_mean_of_chosen_positions(spark, tmp_path):
    vector = lambda token, x: " ".join([token, *[str(x)] * 100])
    made_up_tables(spark, tmp_path, tagged_lines=[(1, k, "train", f"{t} O") for k, t in enumerate("abca")],
                   vector_lines=[(0, vector("a", 1.0)), (1, vector("b", 4.0)), (2, vector("z", 9.0))])
    pooled = lambda **how: [(r["n_found"], r["vector"] and r["vector"][7]) for r in tagging.sequence_pooling(spark, str(tmp_path), **how).collect()]
    assert pooled() == [(3, 2.0)]
    assert pooled(mode="first") == [(3, 1.0)] and pooled(mode="last", positions=[0, 1]) == [(2, 4.0)]
    assert pooled(positions=[1, 2]) == [(1, 4.0)] and pooled(positions=[2]) == [(0, None)]
    items = lambda **how: {r["item"] for r in tagging.extend_vocab_pretrained(spark, str(tmp_path), **how).collect()}
    assert items(every=True) - items() == {"z"}
