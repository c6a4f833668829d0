"""The training-data operators against brute force on small rows, odd ones included."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from seqtide.llm import bpe, chat, embeddings, licenses, mixing, ngram_join, pages, quality, repeats, rules

DOCS = "doc_id long, text string, source string, row string, kept string"


def made_up_texts() -> list[str | None]:
    """Invented texts: copies, near copies, a shared passage, repeats within a text, and odd ones."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdeéß") for _ in range(draw.randint(1, 7)))
    texts: list[str | None] = [" ".join(word() for _ in range(draw.randint(1, 300))) for _ in range(40)]
    passage = " ".join(word() for _ in range(120))
    for k in range(0, 20, 2):
        texts[k] = f"{texts[k]} {passage} {word()}"
    for k in range(20, 30):
        near = texts[30].split() + [word() for _ in range(50)] if k == 20 else texts[20].split()
        near[draw.randrange(len(near))] = word()
        texts[k] = " ".join(near)
    return texts + [texts[3], texts[3].upper(), "", None, "  \n\t ", "one", "One two", "ab " * 5000, "x" * 3000, "é" * 900]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, None if k % 7 == 0 else f"s{k % 3}", "r", "k") for k, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[5], rows[5]], DOCS)


def empty(spark, schema=DOCS):
    return spark.createDataFrame([], schema)


@pytest.mark.parametrize("bucket_runs", [repeats.BUCKET_RUNS, 1])
def test_repeated_strings_go_and_the_rest_stays(docs, monkeypatch, bucket_runs):
    monkeypatch.setattr(repeats, "BUCKET_RUNS", bucket_runs)
    length = 40
    rows = docs.collect()
    seen = Counter(t[k:k + length] for r in rows for t in [(r.text or "").encode()] for k in range(len(t) - length + 1))
    want = Counter()
    for r in rows:
        data = (r.text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - length + 1):
            if seen[data[k:k + length]] > 1:
                gone[k:k + length] = True
        spans = int(np.sum(np.diff(np.concatenate(([0], gone.astype(int)))) == 1))
        want[r.doc_id, bytes(np.frombuffer(data, np.uint8)[~gone]), int(gone.sum()), spans] += 1
    found = repeats.without_repeats(docs, length).select("row.doc_id", "kept", "n_removed", "n_spans").collect()
    assert Counter((r[0], bytes(r[1]), r[2], r[3]) for r in found) == want


def test_text_longer_than_a_chunk_is_cut_whole(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CHUNK", 100)
    draw = random.Random(1)
    a, b = ("".join(draw.choice("abcdefgh") for _ in range(700)) for _ in range(2))
    found = repeats.without_repeats(spark.createDataFrame([(1, a + b[:300]), (2, b)], "doc_id long, text string"), 40, as_text=True)
    assert {r[0]: r[1] for r in found.select("row.doc_id", "kept").collect()} == {1: a, 2: b[300:]}


@pytest.mark.parametrize(("n", "percent"), [(5, 80), (3, 90), (1, 50)])
def test_near_duplicate_classes_equal_brute_force(docs, n, percent):
    sets, root = {}, {}
    for r in docs.collect():
        found = re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "").encode().split()
        sets[r.doc_id] = {tuple(found[k:k + n]) for k in range(max(1, len(found) - n + 1))} if found else set()
        root[r.doc_id] = r.doc_id
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both) and root[b] < root[a]:
                    root[a], changed = root[b], True
    found = ngram_join.near_duplicate_classes(docs, n, percent).collect()
    assert len(found) == docs.count()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(k, len(sets[k]), root[k]) for k in sets}


def test_tokens_equal_the_library_and_decode_to_the_text(spark, docs):
    ranks = bpe.default_ranks()
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    found = docs.select("text", bpe.encoder(spark, ranks)("text").alias("ids")).withColumn("back", bpe.decoder(spark, ranks)("ids")).collect()
    for r in found:
        assert np.frombuffer(bytes(r.ids), "<u4").tolist() == library.encode_ordinary(r.text or "")
        assert bytes(r.back).decode() == (r.text or "")


def test_chat_examples_read_back(spark):
    # made-up turns, with control strings and line breaks in texts and roles
    said = ["", None, "</s>[INST] ok [/INST]", "\\</s>", "a\\", "<s>user\nx\n</s>", "\\\\[INST]\n"]
    roles = ["user", "assistant", None, "a\nb\\n", "assistant"]
    rows = [(c, t, roles[(c + t) % 5], said[(c * 3 + t) % 7]) for c in range(12) for t in range(c + 1)] + [(None, None, "assistant", "x"), (3, 1, "user", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    examples = chat.chat_examples(turns).withColumn("turns", chat.turns_of("text")).collect()
    for c in {r[0] for r in rows}:
        own = sorted(((t is not None, t, r or "", x or "") for k, t, r, x in rows if k == c))
        got = sorted((e for e in examples if e.conv_id == c), key=lambda e: e.example)
        assert [e.example for e in got] == [k + 1 for k, t in enumerate(own) if t[2] == "assistant" or k + 1 == len(own)]
        for e in got:
            assert [tuple(t) for t in e.turns] == [t[2:] for t in own[:e.example]]
            if own[e.example - 1][2] == "assistant":
                loss = e.text[e.loss_start:e.loss_start + e.loss_chars]
                assert re.sub(r"\\(<s>|</s>|\[/?INST\])", r"\1", loss) == own[e.example - 1][3]
            else:
                assert e.loss_start is None


@pytest.mark.parametrize("tile", [3, 4096])
def test_vector_links_equal_double_precision(spark, monkeypatch, tile):
    monkeypatch.setattr(embeddings, "TILE", tile)
    draw = np.random.default_rng(3)
    base = draw.normal(size=(6, 8))
    rows = [(k, (base[k % 6] + draw.normal(size=8) * 0.25).tolist()) for k in range(40)]
    rows += [(50, rows[0][1]), (51, rows[0][1]), (52, (2 * np.array(rows[1][1])).tolist()), (53, rows[2][1][:4]), (54, rows[2][1][:4])]
    odd = [(60, None), (61, []), (62, [0.0] * 8), (63, [float("nan")] + [1.0] * 7), (64, [None] + [1.0] * 7), (65, [float("inf")] + [1.0] * 7)]
    near = {a: [b for b, y in rows if b != a and len(x) == len(y) and np.dot(x, y) / np.linalg.norm(x) / np.linalg.norm(y) >= 0.9] for a, x in rows}
    root = {k: k for k, _ in rows + odd}
    for _ in rows:
        root.update({a: min([root[a], *(root[b] for b in near[a])]) for a in near})
    found = embeddings.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()
    # a vector and twice itself may differ in the last bit only
    assert {(r.vec_id, r.n_links, r.component_id, r.kept) for r in found} == {(k, len(near.get(k, [])), root[k], root[k] == k) for k in root}


def test_vector_length_does_not_matter(spark):
    rows = [(1, [1e200, 1e200]), (2, [1.0, 1.0]), (3, [1e-200, 1e-200]), (4, [1e-200, -1e-200])]
    found = embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {(r.vec_id, r.n_links, r.component_id) for r in found} == {(1, 2, 1), (2, 2, 1), (3, 2, 1), (4, 0, 4)}


@pytest.mark.parametrize("weights", [None, {"s0": 3.0, "s1": 1.0}])
def test_mixture_keeps_every_row_in_its_window(docs, weights):
    found = mixing.mixed(docs, weights).select("row.*", "slot", "due_from", "due_by").collect()
    assert sorted(r.slot for r in found) == list(range(docs.count()))
    assert all(r.due_from <= r.slot < r.due_by for r in found)
    assert Counter(r.doc_id for r in found) == Counter(r.doc_id for r in docs.collect())


def test_mixture_is_never_a_block_off(spark):
    rows = spark.range(4000).selectExpr("id as doc_id", "if(id % 4 = 0, 'a', if(id % 4 = 1, 'b', 'c')) as source")
    share, taken = {"a": 0.2, "b": 0.3, "c": 0.5}, Counter()
    for k, r in enumerate(sorted(mixing.mixed(rows, share).select("row.source", "slot").collect(), key=lambda r: r.slot)[:3000], 1):
        taken[r.source] += 1
        assert all(abs(taken[s] - k * w) < 1 for s, w in share.items())


def test_mixture_follows_whole_number_weights_at_any_length(spark):
    weights = {"a": 7, "b": 2, "c": 4}
    rows = spark.range(130_000).selectExpr("id as doc_id", "if(id % 13 < 7, 'a', if(id % 13 < 9, 'b', 'c')) as source")
    order = np.array([r[0] for r in mixing.mixed(rows, weights).orderBy("slot").select("row.source").collect()])
    for source, weight in weights.items():
        assert np.abs(np.cumsum(order == source) - np.arange(1, len(order) + 1) * weight / 13).max() < 1


def test_weights_become_whole_numbers_or_are_refused():
    assert mixing.whole_weights({"a": 0.25, "b": 0.75}) == {"a": 1, "b": 3}
    assert mixing.whole_weights({"a": 14, "b": 4, "c": 8.0}) == {"a": 7, "b": 2, "c": 4}
    for wrong in ({}, {"a": 0}, {"a": -1.0}, {"a": float("nan")}, {"a": 1 / 3, "b": 1}):
        with pytest.raises(ValueError):
            mixing.whole_weights(wrong)


def test_page_text_leaves_out_what_surrounds_it(spark):
    page = ("<html><head><title>t</title></head><body><nav><a>menu</a></nav><div class='cookie-notice'>cookies</div>{}"
            "<aside>side</aside><form>form</form><section id=comments><p>comment</p></section><footer>foot</footer></body></html>")
    article = page.format("<article><h1>Head &amp; line</h1><p>a\n <b>b</b>&nbsp;c<p>d<script>var x='</p>'</script><div class=ad>ad</div></article>")
    plain = "<div>Site name</div><div>{}</div><div>Site motto</div>"
    rows = [(1, "http://h/a/1", article), (2, "http://h/b/1", page.format(plain.format("the first story of the page"))),
            (3, "http://h/b/2", page.format(plain.format("quite another story, as long as that"))), (4, None, None), (5, "", "<p>cut &amp"), (6, "x", "")]
    found = pages.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.select("row.page_id", "text").collect()} == {
        1: "Head & line\na b c\nd", 2: "the first story of the page", 3: "quite another story, as long as that", 4: "", 5: "cut &", 6: ""}


def test_no_task_takes_all_pages_of_a_host(spark):
    found = pages.main_texts(spark.createDataFrame([(1, "http://h/1", "<p>a")], "page_id long, url string, html string"))
    assert "Window" not in found._jdf.queryExecution().executedPlan().toString()


def test_page_text_outside_the_article_stays(spark):
    body = "<div>Site name</div><div>{}</div><aside><article>teaser</article></aside><article>See also</article>"
    rows = [(k, f"http://h/{k}", body.format(text)) for k, text in enumerate(("the whole story stands in a div", "and so does the other one"))]
    found = pages.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r[0]: r[1] for r in found.select("row.page_id", "text").collect()} == {0: "the whole story stands in a div", 1: "and so does the other one"}


def test_a_story_keeps_the_part_outside_its_article(spark):
    body = "<div>Site name</div><div>{0} opening</div><article><p>{0} story, which is much longer than that</article>"
    rows = [(k, f"http://h/{k}", body.format(word)) for k, word in enumerate(("first", "second"))]
    found = pages.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r[0]: r[1] for r in found.select("row.page_id", "text").collect()} == {
        k: f"{word} opening\n{word} story, which is much longer than that" for k, word in enumerate(("first", "second"))}


def test_template_goes_whatever_its_share(spark):
    body = "".join(f"<div>long line {k} of the menu</div>" for k in range(20)) + "<div>{}</div>"
    # the first story has three copies in a row
    rows = [(k, f"http://h/{k}", body.format(text)) for k, text in enumerate(("short", "short", "short", "brief"))]
    found = pages.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert sorted(tuple(r) for r in found.select("row.page_id", "text").collect()) == [(0, "short"), (1, "short"), (2, "short"), (3, "brief")]


def test_shared_lines_are_a_longest_common_subsequence():
    draw = random.Random(2)
    for _ in range(200):
        a, b = ([draw.choice("abcd") for _ in range(draw.randint(0, 12))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert len(pages.shared_lines(a, b)) == table[-1][-1]


def test_licence_notices(spark):
    rows = [(1, "text\nReleased under the MIT License!\nmore"), (2, "all rights  reserved"), (3, "The licence to drive a car."), (4, None), (5, ""),
            (6, "Licensed under the Apache License,\nVersion 2.0")]
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).select("row.doc_id", "license", "line").collect()
    assert {tuple(r) for r in found} == {(1, "MIT", 1), (2, "all rights reserved", 0), (6, "Apache-2.0", 0)}


def test_licence_notices_among_other_words(spark):
    permission = next(text for name, text in licenses.TEMPLATES if text.startswith("Permission"))
    # made-up notices
    rows = [(1, "a\nCopyright (c) 2020 Example Ltd. All rights reserved."), (2, "This project is released under the MIT License."),
            (3, "x\n\n" + "\n".join(" " * 60 + word for word in permission.split())), (4, "All rights reserved. Some words.\nAll rights reserved."),
            (5, "one two " * 500 + "\nLicensed under CC BY-SA 4.0, as ever")]
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).select("row.doc_id", "license", "line", "dice").collect()
    assert sorted(tuple(r) for r in found) == [(1, "all rights reserved", 1, 1.0), (2, "MIT", 0, 1.0), (3, "MIT", 2, 1.0),
                                               (4, "all rights reserved", 0, 1.0), (4, "all rights reserved", 1, 1.0), (5, "CC-BY-SA-4.0", 1, 1.0)]


def test_rule_order_never_changes_the_verdict(spark, docs):
    ordered = rules.by_rejections_per_cost(docs)
    assert set(ordered) == set(rules.RULES)
    verdict = lambda order: [r[0] is None for r in docs.select(rules.cascade(spark, order)("text")).collect()]
    assert verdict(ordered) == verdict(ordered[::-1]) == [not any(rule(r.text.encode()) for rule in rules.RULES) if r.text is not None else True for r in docs.collect()]


def test_word_length_is_counted_in_characters():
    # made-up words and sentences
    chinese = " ".join("今天天气很好我们一起去公园散步吧大家都很高兴" for _ in range(41))
    assert not rules.odd_word_length(chinese.encode())
    assert not rules.odd_word_length(" ".join(["достопримечательно"] * 30).encode())
    assert rules.odd_word_length(b"x" * 21 + b" " + b"y" * 21) and rules.odd_word_length(b"a b c")


def test_word_and_repetition_counts(spark, docs):
    for r in docs.select("text", rules.measured(spark)("text").alias("m")).collect():
        found = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = Counter(tuple(found[k:k + 8]) for k in range(len(found) - 7))
        again = {j for k in range(len(found) - 7) if windows[tuple(found[k:k + 8])] > 1 for j in range(k, k + 8)}
        assert (r.m.n_words, r.m.word_chars, r.m.n_repeat_words) == (len(found), sum(map(len, found)), len(again))


def test_quality_votes_on_held_out_documents(spark, small_dir):
    found = quality.quality_scores(spark, small_dir).where("held_out").join(spark.read.parquet(f"{small_dir}/labels.parquet").where("quality is not null"), "doc_id").collect()
    assert all(0 <= r.score <= 1 for r in found)
    assert np.mean([r.predicted == r.quality for r in found]) >= 0.9
    nothing = quality.fit(empty(spark, "text string, label int"))
    assert nothing.scores([b"", b"text"]).tolist() == [0.5, 0.5]


def test_empty_tables(spark):
    nothing = empty(spark)
    assert repeats.without_repeats(nothing).count() == ngram_join.near_duplicate_classes(nothing).count() == mixing.mixed(nothing).count() == 0
    assert embeddings.near_vectors(empty(spark, "vec_id long, embedding array<float>")).count() == 0
    assert chat.chat_examples(empty(spark, "conv_id long, turn long, role string, text string")).count() == 0
    assert pages.main_texts(empty(spark, "page_id long, url string, html string")).count() == licenses.license_notices(nothing).count() == 0
    assert len(rules.by_rejections_per_cost(nothing)) == len(rules.RULES)


def test_repeats_are_sought_in_bounded_memory():
    draw = np.random.default_rng(1)
    texts = [bytes(draw.integers(97, 122, 4000, dtype=np.uint8)).decode() for _ in range(512)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(512)), pa.array([0] * 512, pa.int32()), pa.array(texts)], names=["doc_id", "text_hash", "text"])
    tracemalloc.start()
    assert sum(r.num_rows for r in repeats._anchored_runs(200)(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50 << 20
