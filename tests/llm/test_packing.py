"""Packing and token alignment against brute force on small rows."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from seqtide.llm import alignment, packing, token_ids


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with odd white space, control characters, special tokens' strings and changed characters."""
    draw = random.Random(3)
    parts = ["the ", "aa", "héé", "’", " \n", "\t\t", "12", "...", "漢字", "🙂", "\x1c", "　", "<|endoftext|>", "</s>", "▁", "'s", "  ", "ñ", "Ab"]
    made = ["".join(draw.choice(parts) for _ in range(draw.randint(1, 60))) for _ in range(60)]
    return [*made, made[0], None, "", " ", "x" * 3000, "one two " * 800, "\0"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, k, k, "c") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id", 1, 1, None), rows[5]], "doc_id long, text string, start int, rank int, chunk string")


@pytest.mark.parametrize(("name", "plain"), [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_ids_equal_those_of_whole_texts(texts, monkeypatch, name, plain):
    monkeypatch.setattr(token_ids, "REMEMBERED", 500)
    library, own = Tokenizer.from_file(tokenizer_path(name)), token_ids.WordIds(tokenizer_path(name), plain)
    library.encode_special_tokens = plain
    for k in range(0, len(texts), 7):
        some = [t or "" for t in texts[k:k + 7]]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in own(some)] == [e.ids for e in library.encode_batch(some, add_special_tokens=False)]


@pytest.mark.parametrize("window", [64, 2048])
def test_sequences_hold_every_document(spark, docs, window):
    pieces = packing.packed(docs, tokenizer_path("word_bpe_49k.json"), window)
    rows = pieces.collect()
    library = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    want = Counter((r.doc_id, *library.encode(r.text or "", add_special_tokens=False).ids, 1) for r in docs.collect())

    own = defaultdict(list)
    for r in rows:
        own[r.doc_id].append((r.start, r.length, np.frombuffer(bytes(r.ids), "<u4").tolist(), r.doc_tokens))
    for doc, found in own.items():  # a repeated row gives its pieces twice
        times = sum(n for w, n in want.items() if w[0] == doc)
        ids = [w[1:] for w in want if w[0] == doc][0]
        assert sum(length for _, length, _, _ in found) == times * len(ids)
        covered = Counter(p for start, length, _, _ in found for p in range(start, start + length))
        assert set(covered) == set(range(len(ids))) and set(covered.values()) == {times}
        assert all(list(ids[start:start + length]) == part and total == len(ids) for start, length, part, total in found)
    assert set(own) == {w[0] for w in want}

    for r in packing.sequences(pieces).collect():
        parts = sorted((p.offset, p.length, bytes(p.ids)) for p in rows if p.sequence_id == r.sequence_id)
        size = len(r.ids) // 4
        assert [p[0] for p in parts] == r.starts == [sum(q[1] for q in parts[:k]) for k in range(len(parts))]
        assert bytes(r.ids) == b"".join(p[2] for p in parts) and (size == window or size & (size - 1) == 0)


def test_most_pieces_stay_whole():
    draw = np.random.default_rng(1)
    counts = np.bincount(np.clip(np.exp(draw.normal(4, 1, 20000)), 1, 256).astype(int), minlength=257)
    plan = packing.plan(counts)
    length = np.repeat(np.arange(257), counts)
    piece, _, size, sequence, offset = plan.places(length, np.concatenate([np.arange(n) for n in counts]))
    assert (np.bincount(piece, size) == length).all() and np.mean(np.bincount(piece) > 1) < 0.1
    full = np.bincount(sequence, size).astype(int)
    assert set(full[:-8]) == {256} and len({(s, o) for s, o in zip(sequence, offset)}) == len(sequence)


def by_hand(text, left, right, bytes_a, bytes_b):
    a, b = left.encode(f" {text}", add_special_tokens=False).ids, right.encode(text)
    if not text or not b"".join(bytes_a[i] for i in a) == f" {text}".encode() == b"".join(bytes_b[i] for i in b):
        return [], [], ""
    at = lambda ids, size: np.cumsum([0] + [len(size[i]) for i in ids]).tolist()
    ends_a, ends_b = at(a, bytes_a), at(b, bytes_b)
    links = [(x, y) for i, x in enumerate(a) for j, y in enumerate(b) if ends_a[i] < ends_b[j + 1] and ends_b[j] < ends_a[i + 1]]
    groups, i, j = [], 0, 0
    for end in sorted(set(ends_a[1:]) & set(ends_b[1:])):
        m, n = ends_a.index(end), ends_b.index(end)
        groups.append(",".join(map(str, a[i:m])) + "|" + ",".join(map(str, b[j:n])))
        i, j = m, n
    return (a, b), links, ";".join(groups)


def test_alignment_equals_brute_force(spark, docs):
    paths = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    left, right = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    left.encode_special_tokens = True
    bytes_a, bytes_b = alignment.byte_level_tokens(paths[0]), alignment.piece_tokens(right)
    rows = docs.where("length(text) < 2000 or text is null").collect()
    done = [(r.doc_id, *by_hand(r.text or "", left, right, bytes_a, bytes_b)) for r in rows]
    count = Counter(pair for _, _, links, _ in done for pair in set(links))
    best = {a: max(n for (x, _), n in count.items() if x == a) for a, _ in count}
    want = Counter((doc, *(map(len, ids) if ids else (0, 0)), groups.count(";") + 1 if groups else 0, len(links), groups,
                    sum(count[p] == best[p[0]] for p in links), sum(count[p] for p in links)) for doc, ids, links, groups in done)
    found = alignment.with_pair_counts(alignment.aligned(docs.where("length(text) < 2000 or text is null"), *paths))
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    assert Counter(map(tuple, found.collect())) == want
    assert sum(1 for r in done if r[3]) > 10 and any(r[1] == [] and t.text for r, t in zip(done, rows))


def test_products_equal_dense_ones():
    draw = np.random.default_rng(5)
    for _ in range(50):
        dense = [draw.integers(0, 3, shape) * (draw.random(shape) < 0.5) for shape in ((5, 7), (7, 4))]
        rows = [alignment.Rows(np.concatenate(([0], np.cumsum((m > 0).sum(axis=1)))), np.nonzero(m)[1], m[m > 0], m.shape[1]) for m in dense]
        got = rows[0] @ rows[1]
        back = np.zeros((5, 4), int)
        back[np.repeat(np.arange(5), np.diff(got.starts)), got.columns] = got.values
        assert (back == dense[0] @ dense[1]).all() and len(got.values) == (back > 0).sum()


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert packing.packed(nothing, tokenizer_path("word_bpe_49k.json")).count() == 0
    paths = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    assert alignment.with_pair_counts(alignment.aligned(nothing, *paths)).count() == 0
