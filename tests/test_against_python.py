"""Jobs compared with plain-Python statements of the same rules, over the corpus tables."""

from __future__ import annotations

import os
import unicodedata

import pytest

from seqtide.plans import corpus, tagging
from seqtide.sources.tables import read_table


def is_punct(ch: str) -> bool:
    cp = ord(ch)
    if 33 <= cp <= 47 or 58 <= cp <= 64 or 91 <= cp <= 96 or 123 <= cp <= 126:
        return True
    return unicodedata.category(ch).startswith("P")


def py_words(text, lower=True):
    kept = []
    for ch in text or "":
        if ord(ch) in (0, 0xFFFD):
            continue
        cat = unicodedata.category(ch)
        if ch not in "\t\n\r" and cat.startswith("C"):
            continue
        kept.append(" " if ch in "\t\n\r" or cat == "Zs" else ch)
    words = []
    for tok in "".join(kept).split():
        if lower:
            tok = unicodedata.normalize("NFD", tok.lower())
            tok = "".join(c for c in tok if unicodedata.category(c) != "Mn")
        cur = ""
        for c in tok:
            if is_punct(c):
                if cur:
                    words.append(cur)
                    cur = ""
                words.append(c)
            else:
                cur += c
        if cur:
            words.append(cur)
    return words


def py_wordpiece(word, vocab, max_chars=100):
    if len(word) > max_chars:
        return ["[UNK]"]
    out, start = [], 0
    while start < len(word):
        end, cur = len(word), None
        while start < end:
            sub = word[start:end] if start == 0 else "##" + word[start:end]
            if sub in vocab:
                cur = sub
                break
            end -= 1
        if cur is None:
            return ["[UNK]"]
        out.append(cur)
        start = end
    return out


def py_sentences(text):
    delims, closers = set("。;!?\n"), set(".。”\"'“‘’?!")
    out, cur, i = [], "", 0
    while i < len(text):
        cur += text[i]
        if text[i] in delims:
            while i + 1 < len(text) and text[i + 1] in closers:
                i += 1
                cur += text[i]
                if not (text[i] in delims and i + 1 < len(text) and text[i + 1] in closers):
                    break
            out.append(cur)
            cur = ""
        i += 1
    if cur:
        out.append(cur)
    return out


@pytest.fixture(scope="module")
def folder():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "sf0.01")


def test_basic_tokenize_matches_python(spark, folder):
    docs = {r["doc_id"]: r["text"] for r in read_table(spark, folder, "review_docs").collect()}
    for lower in (True, False):
        got = {}
        for r in corpus.basic_tokenize(spark, folder, lower=lower).collect():
            got.setdefault(r["doc_id"], []).append((r["pos"], r["word"]))
        for doc_id, text in docs.items():
            assert [w for _, w in sorted(got.get(doc_id, []))] == py_words(text, lower), doc_id


def test_wordpiece_matches_python(spark, folder):
    lines = read_table(spark, folder, "vocab_lines").where("vocab_name = 'text'").collect()
    vocab = {}
    for r in lines:
        tok = r["token"].strip()
        vocab[tok] = max(vocab.get(tok, -1), r["line_no"])
    docs = {r["doc_id"]: r["text"] for r in read_table(spark, folder, "review_docs").collect()}
    got = {}
    for r in corpus.wordpiece_encode(spark, folder).collect():
        got.setdefault(r["doc_id"], []).append((r["pos"], r["piece"], r["piece_id"]))
    for doc_id, text in docs.items():
        exp = [p for w in py_words(text) for p in py_wordpiece(w, vocab)]
        rows = sorted(got.get(doc_id, []))
        assert [p for _, p, _ in rows] == exp, doc_id
        assert [i for _, _, i in rows] == [vocab[p] for p in exp]


def test_sentence_cut_matches_walk(spark, folder):
    docs = {r["doc_id"]: r["text"] for r in read_table(spark, folder, "review_docs").collect()}
    got = {}
    for r in corpus.split_sentences(spark, folder).collect():
        got.setdefault(r["doc_id"], []).append((r["idx"], r["sentence"]))
    for doc_id, text in docs.items():
        exp = py_sentences(text or "")
        assert [s for _, s in sorted(got.get(doc_id, []))] == exp, doc_id
        assert "".join(exp) == (text or "")


def test_fixed_length_layout_matches_python(spark, folder):
    lines = read_table(spark, folder, "vocab_lines").where("vocab_name = 'text'").collect()
    vocab = {}
    for r in lines:
        tok = r["token"].strip()
        vocab[tok] = max(vocab.get(tok, -1), r["line_no"])
    unk, cls, sep = vocab["[UNK]"], vocab["[CLS]"], vocab["[SEP]"]
    got = {r["doc_id"]: r for r in corpus.fixed_length_features(spark, folder, 32).collect()}
    for r in read_table(spark, folder, "review_docs").collect():
        a = [vocab.get(t, unk) for t in (r["text"] or "").split()]
        b = [vocab.get(t, unk) for t in (r["title"] or "").split()]
        if not b:
            a = a[:30]
        else:
            while len(a) + len(b) > 29:
                if len(a) > len(b):
                    a.pop()
                else:
                    b.pop()
        ids = [cls] + a + [sep] + ((b + [sep]) if b else [])
        types = [0] * (len(a) + 2) + ([1] * (len(b) + 1) if b else [])
        pad = 32 - len(ids)
        row = got[r["doc_id"]]
        assert row["input_ids"] == ids + [0] * pad
        assert row["input_mask"] == [1] * len(ids) + [0] * pad
        assert row["input_type_ids"] == types + [0] * pad


def test_tagged_sentences_match_python_reader(spark):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    odd = os.path.join(root, "odd")
    rows = read_table(spark, odd, "tagged_lines").orderBy("doc_id", "line_no").collect()
    exp = {}
    by_doc = {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append(r["line"])
    for doc, lines in by_doc.items():
        sents, cur = [], []
        for line in lines + [""]:
            line = line.rstrip()
            if not line:
                if cur:
                    sents.append(cur)
                cur = []
                continue
            if line[0] == " ":
                line = "$" + line[1:]
            cur.append(line.split())
        kept = [s for s in sents if "DOCSTART" not in s[0][0]]
        for k, s in enumerate(kept):
            for pos, fields in enumerate(s):
                exp[(doc, k, pos)] = (fields[0], fields[-1], all(len(f) >= 2 for f in s))
    got = {(r["doc_id"], r["sent"], r["pos"]): (r["token"], r["tag"], r["valid"])
           for r in tagging.sentences(spark, odd).collect()}
    assert got == exp


def test_term_statistics_match_python(spark, folder):
    import math
    docs = [r for r in read_table(spark, folder, "review_docs").where("profile = 'amazon-2'").collect()]
    n = len(docs)
    words = {r["doc_id"]: py_words(r["text"]) + py_words(r["title"]) for r in docs}
    df = {}
    for ws in words.values():
        for w in set(ws):
            df[w] = df.get(w, 0) + 1
    mass = {}
    for ws in words.values():
        for w in set(ws):
            mass[w] = mass.get(w, 0.0) + ws.count(w) / len(ws) * math.log(n / df[w])
    got = {r["token"]: r for r in corpus.corpus_term_statistics(spark, folder, "amazon-2").collect()}
    assert set(got) == set(df)
    for w, r in got.items():
        assert r["df"] == df[w]
        assert r["idf"] == pytest.approx(math.log(n / df[w]))
        assert r["mass"] == pytest.approx(mass[w], abs=1e-9)
    seen, order = set(), []
    for doc_id in sorted(words):
        for w in words[doc_id]:
            if w not in seen:
                seen.add(w)
                order.append(w)
    ids = {r["token"]: r["id"] for r in corpus.first_seen_vocabulary(spark, folder, "amazon-2").collect()}
    assert ids == {w: i for i, w in enumerate(order)}


def test_char_tag_maps_match_python(spark):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    odd = os.path.join(root, "odd")
    s = [r for r in tagging.valid_sentences(spark, odd).where("split = 'train'").collect()]
    chars, tags = {}, {}
    for r in s:
        chars[r["token"]] = chars.get(r["token"], 0) + 1
        tags[r["tag"]] = tags.get(r["tag"], 0) + 1

    def ranked(counts, first):
        return {k: i + first for i, (k, _) in enumerate(sorted(counts.items(), key=lambda kv: (-kv[1], kv[0])))}

    exp_chars = {"<PAD>": 0, "<UNK>": 1, **ranked(chars, 2)}
    got = tagging.char_tag_maps(tagging.valid_sentences(spark, odd)).collect()
    assert {r["item"]: r["id"] for r in got if r["kind"] == "char"} == exp_chars
    assert {r["item"]: r["id"] for r in got if r["kind"] == "tag"} == ranked(tags, 0)


def test_weight_search_matches_numpy(spark, folder):
    import numpy as np
    from seqtide.plans import scores, users

    dev = users.dev_train_users(spark, folder).where("role = 'dev'").select("user_id", "age").collect()
    label = {r["user_id"]: r["age"] - 1 for r in dev}
    rows = scores.clean_scores(spark, folder).where("model = 'joint-18750' and task = 'age'").collect()
    data = [(np.array(r["scores"]), label[r["user_id"]]) for r in rows if r["user_id"] in label]
    p = np.stack([d[0] for d in data])
    y = np.array([d[1] for d in data])

    def correct(w):
        return int((np.argmax(p * w, axis=1) == y).sum())

    w = np.ones(10)
    best, rounds = correct(w), 0
    while True:
        rounds += 1
        gained = False
        for c in range(10):
            for v in [round(k * 0.01, 2) for k in range(200)]:
                t = w.copy()
                t[c] = v
                k = correct(t)
                if k > best:
                    best, w, gained = k, t, True
        if not gained:
            break
    got = scores.class_weight_search(spark, folder).orderBy("class").collect()
    assert [r["weight"] for r in got] == pytest.approx(list(w))
    assert got[0]["rounds"] == rounds
    assert got[0]["accuracy"] == pytest.approx(best / len(y))


def test_prepare_user_sequences_matches_python(spark, folder):
    from seqtide.plans import users

    raw = {r["user_id"]: r for r in read_table(spark, folder, "user_seqs").collect()}
    valid_train = sorted(u for u, r in raw.items() if r["split"] == "train" and r["age"] is not None
                         and r["gender"] is not None and 1 <= r["age"] <= 10 and 1 <= r["gender"] <= 2)
    tests = sorted(u for u, r in raw.items() if r["split"] == "test")
    cut = len(valid_train) // 5
    got = {r["user_id"]: r for r in users.prepare_user_sequences(spark, folder).collect()}
    assert set(got) == set(valid_train) | set(tests)
    for i, u in enumerate(valid_train):
        r, src = got[u], raw[u]
        assert r["split"] == ("dev" if i < cut else "train")
        assert r["all_label"] == (src["gender"] - 1) * 10 + src["age"] - 1
        assert r["sequence_len"] == len((src["text"] or "").split(" "))
        assert r["chunk"] is None
    for i, u in enumerate(tests):
        assert got[u]["chunk"] == i // 200000 and got[u]["all_label"] == -1


def test_approximate_answers_within_bounds(spark, folder):
    from seqtide.plans import users

    rows = {r["user_id"]: r for r in read_table(spark, folder, "user_seqs").collect()}
    by_split = {}
    for r in rows.values():
        by_split.setdefault(r["split"], []).append(len((r["text"] or "").split(" ")))
    for r in users.approx_length_quantiles(spark, folder).collect():
        lens = sorted(by_split[r["split"]])
        n = len(lens)
        assert r["n"] == n and r["value"] in lens
        ranks = [i for i, x in enumerate(lens) if x == r["value"]]
        assert min(abs(i - r["p"] * n) for i in ranks) <= 0.01 * n + 1
    exact = {}
    for r in read_table(spark, folder, "user_seqs").collect():
        for t in (r["text"] or "").split():
            exact.setdefault(r["split"], set()).add(t)
            exact.setdefault("all", set()).add(t)
    for r in users.approx_distinct_tokens(spark, folder).collect():
        assert abs(r["distinct_est"] - len(exact[r["split"]])) <= 0.03 * len(exact[r["split"]])


def py_layout(a, b, L, cls, sep):
    a, b = list(a), list(b)
    if not b:
        a = a[:L - 2]
    else:
        while len(a) + len(b) > L - 3:
            if len(a) > len(b):
                a.pop()
            else:
                b.pop()
    ids = [cls] + a + [sep] + ((b + [sep]) if b else [])
    return ids + [0] * (L - len(ids))


def test_encoded_examples_match_python(spark, folder):
    lines = read_table(spark, folder, "vocab_lines").where("vocab_name = 'text'").collect()
    vocab = {}
    for r in lines:
        tok = r["token"].strip()
        vocab[tok] = max(vocab.get(tok, -1), r["line_no"])

    def ids(text):
        return [vocab[p] if p in vocab else vocab["[UNK]"] for w in py_words(text) for p in py_wordpiece(w, vocab)]

    docs = {r["doc_id"]: r for r in read_table(spark, folder, "review_docs").collect()}
    got = corpus.build_supervised_shards(spark, folder, "amazon-2", 20, 128).collect()
    assert len(got) == 20
    for r in got:
        d = docs[r["doc_id"]]
        assert r["input_ids"] == py_layout(ids(d["text"]), ids(d["title"]), 128, vocab["[CLS]"], vocab["[SEP]"])
    pairs = corpus.build_augmented_pairs(spark, folder).collect()
    for r in pairs:
        d = docs[r["doc_id"]]
        assert r["ori_input_ids"] == py_layout(ids(d["text"]), ids(d["title"]), 128, vocab["[CLS]"], vocab["[SEP]"])


def test_shuffled_shard_laws(spark, folder):
    from pyspark.sql import functions as F

    got = corpus.write_shuffled_shards(spark, folder, max_records=10)
    src = read_table(spark, folder, "paraphrases").select("doc_id", "field", "temperature", "copy").distinct()
    keys = got.select("doc_id", "field", "temperature", "copy")
    assert keys.count() == src.count() and keys.exceptAll(src).count() == 0
    assert got.groupBy("aug_op", "copy", "file").count().agg(F.max("count")).first()[0] <= 10
    bad = got.where(F.col("aug_op") != F.concat(F.lit("bt-"), F.format_number("temperature", 1)))
    assert bad.count() == 0
