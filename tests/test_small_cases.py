"""Small hand-built inputs with known answers, brute-force checks and laws.

All rows here are made up for the tests.
"""

from __future__ import annotations

import itertools
import math
import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from seqtide.functions import text as tx
from seqtide.operators.vocab import broadcast_bounded, value_bytes, wordpiece_docs
from seqtide.plans import corpus, scores, tagging, tfidf
from seqtide.plans.ordering import ordered_scan
from seqtide.sources.tables import SCHEMAS


def write_tables(spark, **tables):
    """Write made-up rows as <folder>/<name>.parquet with the table schemas; return the folder."""
    folder = tempfile.mkdtemp(prefix="seqtide-cases-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def users_rows(texts):
    return [(i + 1, t, 1, 1, "train") for i, t in enumerate(texts)]


# ------------------------------------------------------------- ordering

def test_ordered_scan_matches_sequential_numbering(spark):
    random.seed(3)
    rows = []
    for doc in range(1, 6):
        n = 2000 if doc == 1 else random.randint(0, 30)  # one hot document
        rows += [(doc, 2 * i + 1, int(random.random() < 0.1)) for i in range(n)]
    random.shuffle(rows)
    df = spark.createDataFrame(rows, "doc long, line long, blank int")
    got = ordered_scan(df, ["doc", "line"], segment_cols=["doc"], counters={"g": F.col("blank")},
                       rank="r", partitions=7).collect()
    exp, prev, r, g = {}, None, 0, 0
    for d, line, b in sorted(rows):
        if d != prev:
            prev, r, g = d, 0, 0
        exp[(d, line)] = (r, g)
        r, g = r + 1, g + b
    assert {(x["doc"], x["line"]): (x["r"], x["g"]) for x in got} == exp


# ------------------------------------------------------------------ text

def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "t string").select(expr(F.col("t")).alias("o")).first()["o"]


def test_clean_web_text_examples(spark):
    assert one(spark, tx.clean_web_text, 'x<br /><a href="u">y</a>') == "x y"
    assert one(spark, tx.clean_web_text, "y</a>") == "y</a>"
    assert one(spark, tx.clean_web_text, "a<a href=b c\\nd\\e") == "ab c d e"


def test_unescape_order(spark):
    assert one(spark, tx.unescape_entities, "&amp;lt; &amp;quot; a b&mdash;") == "< &quot; a b"


def test_width_digits_printable(spark):
    assert one(spark, tx.full_to_half, "ＡＢＣ１　x") == "ABC1 x"
    assert one(spark, tx.fold_digits, "a٣۴５9") == "a0000"
    assert one(spark, tx.printable_ascii, "é中a\tb😀") == "a\tb"


def test_sentence_cut_example(spark):
    got = spark.createDataFrame([("好。”再见!?x;y. z",)], "t string").select(tx.sentences("t").alias("s")).first()["s"]
    assert got == ["好。”", "再见!?", "x;", "y. z"]


def test_basic_words(spark):
    df = spark.createDataFrame([(1, "Unaffable, unx"), (2, "Été naïve\x00!")], "doc_id long, text string")
    got = {r["doc_id"]: r["w"] for r in tx.with_words(df, "text", "w", lower=True).collect()}
    assert got[1] == ["unaffable", ",", "unx"]
    assert got[2] == ["ete", "naive", "!"]
    kept = {r["doc_id"]: r["w"] for r in tx.with_words(df, "text", "w", lower=False).collect()}
    assert kept[2] == ["Été", "naïve", "!"]


def test_wordpiece_example(spark):
    vocab = spark.createDataFrame(
        [(t, i) for i, t in enumerate(["[PAD]", "[UNK]", "[CLS]", "[SEP]", "un", "##aff", "##able", ","])],
        "token string, id int")
    df = spark.createDataFrame([(1, "Unaffable, unx")], "doc_id long, text string")
    words = tx.with_words(df, "text", "w")
    got = wordpiece_docs(words, ["doc_id"], "w", vocab, "p").first()["p"]
    assert got == ["un", "##aff", "##able", ",", "[UNK]"]


# -------------------------------------------------------------- encoding


# ---------------------------------------------------------- statistics

DOCS = ["aa aa bb", "aa cc", "aa bb dd dd"]


def test_tfidf_example(spark):
    folder = write_tables(spark, user_seqs=users_rows(DOCS))
    got = {(r["user_id"], r["term"]): r["weight"] for r in tfidf.tfidf_weights(spark, folder, 1, 1.0).collect()}
    assert got[(1, "aa")] == pytest.approx(0.840802, abs=1e-6)
    assert got[(1, "bb")] == pytest.approx(0.541343, abs=1e-6)
    kept = {r["term"] for r in tfidf.bounded_term_vocabulary(spark, folder, 2, 0.9).collect()}
    assert kept == {"bb"}


def test_top_keywords_example(spark):
    folder = write_tables(spark, user_seqs=users_rows(DOCS))
    third = [(r["token"], r["score"]) for r in tfidf.top_keywords(spark, folder).where("user_id = 3").collect()]
    assert len(third) == 1 and third[0][0] == "dd" and third[0][1] == pytest.approx(0.983396, abs=1e-6)


def test_replace_probability_example(spark):
    rows = [(i + 1, "amazon-2", "train", i + 1, "1", None, t, None) for i, t in enumerate(DOCS)]
    folder = write_tables(spark, review_docs=rows)
    got = corpus.token_replace_probability(spark, folder, "amazon-2", 0.3).where("doc_id = 1").orderBy("pos")
    assert [round(r["prob"], 6) for r in got.collect()] == [0.45, 0.45, 0.0]
    dist = {r["token"]: r["prob"] for r in corpus.replacement_distribution(spark, folder, "amazon-2").collect()}
    assert sum(dist.values()) == pytest.approx(1.0)


def test_focal_loss_example(spark):
    users_ = [(1, "a", 1, 1, "train"), (2, "b", 1, 2, "train")]
    sc = [(1, "m", "gender", "logit", [0.0, 0.0]), (2, "m", "gender", "logit", [0.0, math.log(3.0)])]
    folder = write_tables(spark, user_seqs=users_, class_scores=sc)
    r = scores.focal_loss_report(spark, folder).first()
    assert r["weighted"] == pytest.approx(0.182277, abs=1e-6)
    assert r["reference"] == pytest.approx(0.143450, abs=1e-6)


# ------------------------------------------------------- subsets and shards

def test_balanced_subset_example(spark):
    labels = ["neg", "neg", "pos", "neg", "pos"]
    rows = [(i, "imdb", "train", i, lab, None, "t", None) for i, lab in enumerate(labels)]
    folder = write_tables(spark, review_docs=rows)
    got = corpus.balanced_label_subset(spark, folder, "imdb", 4).orderBy("order").collect()
    assert [r["doc_id"] for r in got] == [2, 0, 4, 1]
    with pytest.raises(ValueError):
        corpus.balanced_label_subset(spark, folder, "imdb", 6)


def test_worker_shard_sizes(spark):
    rows = [(i, "imdb", "train", i, "pos", None, "t", None) for i in range(10)]
    folder = write_tables(spark, review_docs=rows)
    got = corpus.worker_shards(spark, folder, 3).groupBy("shard").count().orderBy("shard").collect()
    assert [r["count"] for r in got] == [4, 3, 3]


# ------------------------------------------------------------ tagging

def brute_paths(emis, trans, start):
    n, k = emis.shape
    best = None
    for path in itertools.product(range(k), repeat=n):
        s = trans[start, path[0]] + sum(emis[i, t] for i, t in enumerate(path))
        s += sum(trans[path[i - 1], path[i]] for i in range(1, n))
        best = (s, path) if best is None or s > best[0] + 1e-12 else best
    return best


def conll_chunks(tags):
    """Chunk spans by the standard scorer's start and end rules, one token at a time."""
    def split(t):
        return (t.split("-", 1)[0], t.split("-", 1)[1]) if "-" in t else (t, "")
    spans, start, ctype = [], None, None
    prev = "O"
    for i, t in enumerate(tags + ["O"]):
        p, ty = split(t)
        pp, pt = split(prev)
        end = (pp in ("E", "S")) or (pp in ("B", "I") and p in ("B", "S", "O")) or (prev != "O" and pt != ty)
        begin = (p in ("B", "S")) or (p in ("I", "E") and pp in ("E", "S", "O")) or (t != "O" and pt != ty)
        if start is not None and end:
            spans.append((start, i, ctype))
            start = None
        if begin and i < len(tags):
            start, ctype = i, ty
        prev = t
    return sorted(spans)


def fewest_pieces(s, pairs):
    best = {len(s): (0, [])}
    for i in range(len(s) - 1, -1, -1):
        options = []
        for ln in range(len(s) - i, 0, -1):
            piece = s[i:i + ln]
            if ln == 1 or piece in pairs:
                n, rest = best[i + ln]
                options.append((n + 1, -ln, [pairs.get(piece, piece)] + rest))
        options.sort(key=lambda o: (o[0], o[1]))
        best[i] = (options[0][0], options[0][2])
    return "".join(best[0][1])


def test_tagged_sentences_rules(spark):
    lines = ["-DOCSTART- O", "", "a O", "  B-PER", "c\tI-PER  ", "   ", "", "d", "e O", "", "f S-LOC"]
    rows = [(7, i, "train", x) for i, x in enumerate(lines)]
    folder = write_tables(spark, tagged_lines=rows)
    s = tagging.sentences(spark, folder).orderBy("sent", "pos").collect()
    got = [(r["sent"], r["pos"], r["token"], r["tag"], r["valid"]) for r in s]
    assert got == [
        (0, 0, "a", "O", True), (0, 1, "$", "B-PER", True), (0, 2, "c", "I-PER", True),
        (1, 0, "d", "d", False), (1, 1, "e", "O", False),
        (2, 0, "f", "S-LOC", True),
    ]


def test_tables_are_broadcast_by_the_bytes_of_their_values(spark):
    rows = spark.createDataFrame([("ab", [1.0, 2.0], 1), (None, None, None)], "token string, vector array<double>, id int")
    assert [r[0] for r in rows.select(value_bytes(rows)).collect()] == [24 + 2 + 16, 24]
    hinted = lambda df: "ResolvedHint" in df._jdf.queryExecution().analyzed().toString()
    assert hinted(broadcast_bounded(rows, 66)) and not hinted(broadcast_bounded(rows, 65))
    assert hinted(broadcast_bounded(rows.limit(0), 0))
