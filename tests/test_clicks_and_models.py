"""Click profiles, feature sets, blended scores and foreign models, against plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from seqtide.operators import heads
from seqtide.plans import clicks, scores
from seqtide.sources.tables import SCHEMAS


def days_of(text):
    days = [[]]
    for piece in (text or "").split(" "):
        if piece == "隔":
            days.append([])
        elif piece:
            days[-1].append(piece)
    return days if all(len(d) % 6 == 0 for d in days) else None


def user_rows(spark, folder):
    return list({tuple(r) for r in spark.read.schema(SCHEMAS["user_seqs"]).parquet(f"{folder}/user_seqs.parquet").collect()})


@pytest.fixture
def made_up(spark, tmp_path):
    click = "5 6 \\N 1 7 8"
    texts = [f"{click} 隔 9 6 3 1 7 8", f"隔  {click} 隔 隔 {click} 隔", "1 2 3", f"{click} 隔 1 隔 1 2 3 4 5", "", None, " ", "隔", f"{click}\t隔 2"]
    rows = [(k, t, 1 + k % 3, 1 + k % 2, "train" if k < 12 else "test") for k, t in enumerate(texts * 2)] + [(90, click, 11, 1, "train"), (91, click, None, 2, "train")]
    spark.createDataFrame(rows + rows[:2], SCHEMAS["user_seqs"]).write.parquet(f"{tmp_path}/user_seqs.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("which", ["made_up", "small_dir", "odd_dir"])
def test_audience_of_each_advertiser(spark, request, which):
    folder = request.getfixturevalue(which)
    valid = [(u, t, a, g) for u, t, a, g, s in user_rows(spark, folder) if s == "train" and a in range(1, 11) and g in (1, 2)]
    n_clicks, audience = Counter(), defaultdict(set)
    for user, text, age, gender in valid:
        for day in days_of(text) or []:
            for advertiser in day[4::6]:
                n_clicks[advertiser] += 1
                audience[advertiser].add((user, age, gender))
    found = {r.advertiser: r for r in clicks.advertiser_audience_profile(spark, folder).collect()}
    assert found.keys() == n_clicks.keys()
    for advertiser, r in found.items():
        assert (r.n_clicks, r.n_users) == (n_clicks[advertiser], len(audience[advertiser]))
        for at, n, counts, lifts in ((1, 10, r.age_counts, r.age_lift), (2, 2, r.gender_counts, r.gender_lift)):
            assert counts == [sum(u[at] == k + 1 for u in audience[advertiser]) for k in range(n)]
            for k in range(n):
                base = sum(u[at + 1] == k + 1 for u in valid) / len(valid)
                assert lifts[k] is None if not base else math.isclose(lifts[k], counts[k] / r.n_users / base, abs_tol=1e-12)


@pytest.mark.parametrize("which", ["made_up", "small_dir", "odd_dir"])
def test_feature_sets_leave_out_one_piece_of_each_click(spark, request, tmp_path, which):
    folder, report, want, malformed = request.getfixturevalue(which), {}, Counter(), set()
    for user, text, age, gender, split in user_rows(spark, folder):
        days = days_of(text)
        if days is None:
            malformed.add(user)
            continue
        for name, gone in (("ad", 0), ("creative", 1)):
            pieces = " 隔 ".join(" ".join(p for i, p in enumerate(d) if i % 6 != gone) for d in days).split()
            want[user, name, split, " ".join(pieces), age, gender, max(1, len(pieces))] += 1
    found = clicks.derive_feature_sets(spark, folder, f"{tmp_path}/out", report)
    assert Counter(map(tuple, found.collect())) == want
    assert {r[0] for r in report["malformed"].collect()} == malformed
    assert {r.of: r.n for r in report["lengths"].collect()} == Counter(f"{k[1]}/{k[2]}" for k in want)
    assert len(list((tmp_path / "out" / "csv").glob("feature_set=*/split=*"))) == len({k[1:3] for k in want})


def softmax(x):
    e = np.exp(np.array(x) - max(x))
    return e / e.sum()


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_blend_of_all_models(spark, request, tmp_path, which):
    folder, report = request.getfixturevalue(which), {}
    test = {u for u, *_, split in user_rows(spark, folder) if split == "test"}
    rows = {(r.user_id, r.model, r.task): r for r in spark.read.schema(SCHEMAS["class_scores"]).parquet(f"{folder}/class_scores.parquet").collect()}
    age, gender = defaultdict(list), defaultdict(list)
    for r in rows.values():
        if r.scores is None or any(x is None or not math.isfinite(x) for x in r.scores) or r.kind == "prob" and not sum(r.scores):
            continue
        p = softmax(r.scores) if r.kind == "logit" else np.array(r.scores) / sum(r.scores)
        if r.task != "gender":
            age[r.user_id].append(p if r.task == "age" else p.reshape(2, 10).sum(axis=0))
        if r.task != "age":
            gender[r.user_id].append(p if r.task == "gender" else p.reshape(2, 10).sum(axis=1))
    found = {r.user_id: r for r in scores.ensemble_submission(spark, folder, f"{tmp_path}/out", report).collect()}
    assert found.keys() == test & age.keys() & gender.keys()
    for user, r in found.items():
        assert (r.n_age, r.n_gender) == (len(age[user]), len(gender[user]))
        for own, got, predicted in ((age, r.age_probs, r.predicted_age), (gender, r.gender_probs, r.predicted_gender)):
            assert np.allclose(got, np.mean(own[user], axis=0), atol=1e-12) and predicted == int(np.argmax(got)) + 1
    assert {r[0] for r in report["undecided"].collect()} == test - found.keys()
    assert len(list((tmp_path / "out").glob("*.csv"))) == 1


def test_foreign_head_scores_vectors_of_any_length(spark, tmp_path):
    draw = np.random.default_rng(4)
    head = heads.LinearHead(draw.normal(size=(3, 5)), draw.normal(size=3))
    heads.save_head(spark, head, f"{tmp_path}/head")
    good = [(k, draw.normal(size=k % 6).tolist()) for k in range(30)] + [(40, [1e300, -1e300, 1.0]), (41, [2.0, 1.0]), (42, [2.0, 1.0])]
    odd = [(50, None), (51, [None, 1.0]), (52, [float("nan")]), (53, [float("inf"), 0.0]), (54, [1.0] * 6)]
    found = {r.vec_id: r for r in heads.scored_by_head(spark.createDataFrame(good + odd, "vec_id long, embedding array<double>"), f"{tmp_path}/head").collect()}
    for k, x in good:
        want = head.weights[:, :len(x)] @ np.array(x) + head.bias
        assert np.allclose(found[k].logits, want, rtol=1e-9) and np.allclose(found[k].probs, softmax(want)) and found[k].predicted == int(np.argmax(want)) + 1
    assert found[41].logits == found[42].logits
    assert all(found[k].logits is found[k].probs is found[k].predicted is None for k, _ in odd)


def test_differing_model_code_is_noticed(spark, tmp_path, monkeypatch):
    heads.save_head(spark, heads.LinearHead(np.ones((2, 2)), np.zeros(2)), f"{tmp_path}/head")
    monkeypatch.setattr(heads, "load_head", lambda *_: heads.LinearHead(np.ones((2, 2)), np.ones(2)))
    with pytest.raises(Exception, match="different logits"):
        heads.scored_by_head(spark.createDataFrame([(1, [1.0, 2.0])], "vec_id long, embedding array<double>"), f"{tmp_path}/head").collect()
