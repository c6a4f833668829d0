"""A text classifier fitted to few labelled texts and many unlabelled pairs.

A pair is a text and a rewording of it.  The classifier must give the reworded text the
classes that it gives the original, which teaches it words that no labelled text holds.
Originals that it isn't sure of can be passed over, and so can labelled texts that it
already gets right, so that the few labels aren't learned by heart.

Texts are bags of hashed words with tf-idf weights and length one, so the classifier has
a fixed size.  Each step sums the slopes of all rows by bucket in a shuffle; only those
sums reach the driver.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqtide.plans.ordering import materialize


@dataclass
class TextClassifier:
    """``weights`` (a row per bucket, then one for the bias; a column per class) and the ``rarity`` of each bucket."""

    weights: np.ndarray
    rarity: np.ndarray

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text number, bucket and weight of every distinct word; ``texts`` holds lists of buckets."""
        size = texts.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        pairs = np.repeat(np.arange(len(texts)), size) * len(self.rarity) + texts.flatten().to_numpy(zero_copy_only=False)
        pairs, times = np.unique(pairs, return_counts=True)
        row, bucket = np.divmod(pairs, len(self.rarity))
        weight = (1 + np.log(times)) * self.rarity[bucket]
        length = np.sqrt(np.bincount(row, weight**2, len(texts)))
        return row, bucket, weight / np.where(length > 0, length, 1)[row]

    def logits(self, words: tuple[np.ndarray, np.ndarray, np.ndarray], texts: int) -> np.ndarray:
        row, bucket, weight = words
        return np.stack([np.bincount(row, weight * w[bucket], texts) + w[-1] for w in self.weights.T], axis=1)


def probabilities(logits: np.ndarray) -> np.ndarray:
    up = np.exp(logits - logits.max(axis=1, keepdims=True))
    return up / up.sum(axis=1, keepdims=True)


def word_buckets(words: Column | str, buckets: int) -> Column:
    return F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(buckets)).cast("int"))


@dataclass
class Objective:
    """What a step climbs: the log-likelihood of labels less ``pair_weight`` times the divergence within pairs.

    ``sharpen`` divides the logits of an original before its classes become the target, ``sure``
    is the probability that its likeliest class must exceed, and labelled texts whose own
    class is likelier than ``known`` are passed over.
    """

    pair_weight: float = 1.0
    sharpen: float = 0.5
    sure: float = 0.0
    known: float = 1.0

    def slopes(self, model: TextClassifier, texts: pa.Array, reworded: pa.Array, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slopes of the labelled part and of the pairs by bucket and class, and their sums: gain, rows that count, rows.

        ``labels`` is -1 for pairs; the originals' classes are fixed targets.  Pairs leave the
        bias alone: it would draw all texts, and so their targets, to one class.
        """
        by_bucket, sums = np.zeros((2, *model.weights.shape)), np.zeros((2, 3))
        own = model.words(texts)
        logits = model.logits(own, len(texts))
        p, rows = probabilities(logits), np.arange(len(texts))
        pair = labels < 0
        right = p[rows, labels]
        learn = ~pair & (right <= self.known)
        _add(by_bucket[0], own, (np.eye(p.shape[1])[labels] - p) * learn[:, None])
        sums[0] = np.log(np.maximum(right[learn], 1e-300)).sum(), learn.sum(), (~pair).sum()
        if pair.any():
            other = model.words(reworded)
            target, q = probabilities(logits / self.sharpen), probabilities(model.logits(other, len(texts)))
            follow = pair & (p.max(axis=1) > self.sure)
            _add(by_bucket[1], other, (target - q) * follow[:, None])
            by_bucket[1, -1] = 0
            apart = (target * (np.log(np.maximum(target, 1e-300)) - np.log(np.maximum(q, 1e-300)))).sum(axis=1)
            sums[1] = -apart[follow].sum(), follow.sum(), pair.sum()
        return by_bucket, sums


def _add(by_bucket: np.ndarray, words: tuple[np.ndarray, np.ndarray, np.ndarray], slope: np.ndarray) -> None:
    row, bucket, weight = words
    for k in range(slope.shape[1]):
        by_bucket[:-1, k] += np.bincount(bucket, weight * slope[row, k], len(by_bucket) - 1)
    by_bucket[-1] += slope.sum(axis=0)


def annealed(schedule: str | None, progress: float, classes: int) -> float:
    """Probability above which a labelled text counts as known: from chance to one as training goes on."""
    if schedule is None:
        return 1.0
    share = {"linear": progress, "exp": math.exp(5 * (progress - 1)), "log": 1 - math.exp(-5 * progress)}[schedule]
    return 1 / classes + share * (1 - 1 / classes)


def fit(labelled: DataFrame, pairs: DataFrame, classes: int, objective: Objective = Objective(), annealing: str | None = None,
        buckets: int = 1 << 16, steps: int = 60, rate: float = 5.0, penalty: float = 1e-3, report: dict | None = None) -> TextClassifier:
    """A classifier from ``labelled`` (``words``, ``label`` from 0) and ``pairs`` (``words``, ``reworded``).

    Null word lists count as empty.  Rows without a label, or with one outside ``classes``, are left out.
    ``annealing`` is ``linear``, ``exp``, ``log`` or nothing.  ``report`` gets a row per step: the mean
    log-likelihood of the labelled texts that count, the mean divergence over all pairs, and the share of either that counts.
    """
    spark = labelled.sparkSession
    hashed = lambda c: F.coalesce(word_buckets(c, buckets), F.array().cast("array<int>"))
    data = materialize(labelled.where(F.col("label").between(0, classes - 1)).select(
        hashed("words").alias("words"), F.array().cast("array<int>").alias("reworded"), F.col("label").cast("int"))
        .unionByName(pairs.select(hashed("words").alias("words"), hashed("reworded").alias("reworded"), F.lit(-1).alias("label"))))
    texts = data.select("words").unionByName(data.where("label < 0").select(F.col("reworded").alias("words")))
    found = texts.select(F.explode(F.array_distinct("words")).alias("bucket")).groupBy("bucket").count().toArrow()
    held = np.zeros(buckets)
    held[found.column("bucket").to_numpy()] = found.column("count").to_numpy()
    model = TextClassifier(np.zeros((buckets + 1, classes)), np.log((texts.count() + 1) / (held + 1)))
    pace = np.zeros_like(model.weights)
    schema = "row long, " + ", ".join(f"g{k} double" for k in range(max(classes, 3)))
    for step in range(steps):
        now = Objective(objective.pair_weight, objective.sharpen, objective.sure, annealed(annealing, step / steps, classes))
        shared = spark.sparkContext.broadcast((now, model))
        found = data.mapInArrow(_summed(shared), schema).groupBy("row").agg(*[F.sum(f"g{k}").alias(f"g{k}") for k in range(max(classes, 3))]).toArrow()
        shared.destroy()
        total = np.zeros((2 * (buckets + 1) + 2, max(classes, 3)))
        total[found.column("row").to_numpy()] = np.stack([found.column(f"g{k}").to_numpy() for k in range(total.shape[1])], axis=1)
        sums, slope = total[-2:, :3], total[:-2, :classes].reshape(2, buckets + 1, classes)
        grows = slope[0] / max(sums[0, 1], 1) + objective.pair_weight * slope[1] / max(sums[1, 2], 1) - penalty * model.weights
        pace = 0.9 * pace + 0.1 * rate * grows
        model = TextClassifier(model.weights + pace, model.rarity)
        if report is not None:
            report.setdefault("steps", []).append({
                "log_likelihood": sums[0, 0] / max(sums[0, 1], 1), "divergence": -sums[1, 0] / max(sums[1, 2], 1),
                "labelled_share": sums[0, 1] / max(sums[0, 2], 1), "sure_share": sums[1, 1] / max(sums[1, 2], 1)})
    return model


def _summed(shared):
    """Sums of a task's rows: one for every bucket that changes in either part, then the two rows of totals."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        objective, model = shared.value
        classes = model.weights.shape[1]
        total = np.zeros((2 * len(model.weights) + 2, max(classes, 3)))
        for batch in batches:
            slope, sums = objective.slopes(model, batch.column("words"), batch.column("reworded"), batch.column("label").to_numpy())
            total[:-2, :classes] += slope.reshape(-1, classes)
            total[-2:, :3] += sums
        rows = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(rows), *(pa.array(total[rows, k]) for k in range(total.shape[1]))],
                                         names=["row", *(f"g{k}" for k in range(total.shape[1]))])

    return run


def save(spark: SparkSession, model: TextClassifier, path: str) -> None:
    """Writes the classifier as one table; its size depends on buckets and classes only."""
    rows = [(name, json.dumps(x.shape), x.tobytes()) for name, x in vars(model).items()]
    spark.createDataFrame(rows, "part string, shape string, content binary").coalesce(1).write.mode("overwrite").parquet(path)


def load(spark: SparkSession, path: str) -> TextClassifier:
    return TextClassifier(**{r.part: np.frombuffer(bytes(r.content)).reshape(json.loads(r.shape)) for r in spark.read.parquet(path).collect()})


def class_probabilities(spark: SparkSession, model: TextClassifier):
    """A column function from words to the probability of each class; null words count as none."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def score(texts: pa.Array) -> pa.Array:
        model = shared.value
        return pa.array(probabilities(model.logits(model.words(texts), len(texts))).tolist(), pa.list_(pa.float64()))

    return lambda words: score(word_buckets(words, len(model.rarity)))
