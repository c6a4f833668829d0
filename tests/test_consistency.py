"""Training with few labels and reworded texts, against slopes found by small changes.

Words and texts are made up for the test.
"""

from __future__ import annotations

import dataclasses
import random

import numpy as np
import pyarrow as pa
import pytest

from seqtide.operators import consistency as cs

WORDS = pa.list_(pa.int32())


def test_slopes_equal_small_changes_of_the_objective():
    draw = np.random.default_rng(3)
    model = cs.TextClassifier(draw.normal(size=(13, 3)), draw.uniform(0.5, 2, 12))
    # originals and rewordings share no bucket, since an original's classes are fixed targets
    texts = pa.array([[0, 1, 1, 2], [3], [], [4, 5, 5], [0, 3]], WORDS)
    reworded = pa.array([[], [], [], [6, 7, 7], [8, 11]], WORDS)
    labels = np.array([0, 2, 1, -1, -1])
    goal = cs.Objective(sharpen=0.6)
    found, sums = goal.slopes(model, texts, reworded, labels)
    assert sums[:, 1:].tolist() == [[3, 3], [2, 2]]
    for bucket in range(13):
        for k in range(3):
            gain = []
            for by in (1e-5, -1e-5):
                weights = model.weights.copy()
                weights[bucket, k] += by
                gain.append(goal.slopes(dataclasses.replace(model, weights=weights), texts, reworded, labels)[1][:, 0])
            change = (gain[0] - gain[1]) / 2e-5
            assert found[0, bucket, k] == pytest.approx(change[0], abs=1e-6)
            if 6 <= bucket < 12:
                assert found[1, bucket, k] == pytest.approx(change[1], abs=1e-6)
    assert not found[1, -1].any()


def test_sure_and_known_pass_rows_over():
    model = cs.TextClassifier(np.array([[3.0, 0], [0, 0.1], [0, 0]]), np.ones(2))
    texts = pa.array([[0], [1], [0], [1]], WORDS)
    _, sums = cs.Objective(sure=0.9, known=0.9).slopes(model, texts, texts, np.array([0, 1, -1, -1]))
    assert sums[:, 1:].tolist() == [[1, 2], [1, 2]]


@pytest.mark.parametrize("schedule, half", [("linear", 0.75), ("exp", 0.5 + 0.5 * np.exp(-2.5)), ("log", 1 - 0.5 * np.exp(-2.5)), (None, 1)])
def test_known_probability_rises_from_chance(schedule, half):
    assert cs.annealed(schedule, 0.5, 2) == pytest.approx(half)


def test_pairs_teach_words_that_no_label_holds(spark, tmp_path):
    draw = random.Random(5)
    text = lambda kind, k: [f"{kind}{k}{draw.randrange(8)}" for _ in range(6)] + [f"filler{draw.randrange(30)}" for _ in range(6)]
    labelled = spark.createDataFrame([(text("plain", k), k) for k in (0, 1) for _ in range(4)] + [(None, 0), ([], 1), (["x"], 7), (["x"], None)], "words array<string>, label int")
    pairs = spark.createDataFrame([(text("plain", k), text("other", k)) for k in (0, 1) for _ in range(60)] + [(None, None), ([], ["y"])], "words array<string>, reworded array<string>")
    new = spark.createDataFrame([(text("other", k), k) for k in (0, 1) for _ in range(40)], "words array<string>, label int")

    def right(model):
        rows = new.select("label", cs.class_probabilities(spark, model)("words").alias("p")).collect()
        return np.mean([int(r.p[1] > r.p[0]) == r.label for r in rows])

    alone = cs.fit(labelled, pairs, 2, cs.Objective(pair_weight=0), buckets=4096, steps=25)
    both = cs.fit(labelled, pairs, 2, buckets=4096, steps=25, report=(report := {}))
    assert right(alone) < 0.75 and right(both) > 0.95
    assert report["steps"][0]["labelled_share"] == 1
    cs.save(spark, both, str(tmp_path / "model"))
    assert np.array_equal(cs.load(spark, str(tmp_path / "model")).weights, both.weights)
    nothing = cs.fit(labelled.limit(0), pairs.limit(0), 2, buckets=16, steps=2)
    assert right(nothing) == 0.5
