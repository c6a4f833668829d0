"""Quality scores by votes of the most similar labelled texts.

Texts become counts of hashed byte pairs and of words that repeat the one
before.  A bounded sample of labelled texts gives the term weights and the
latent-semantic directions; its vectors and labels are broadcast.  Every text's
cosines with all of them are computed in blocks, and the nearest vote with
their similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqtide.llm.workspace import Workspace

#: Labelled texts that the scores may learn from; bounds the broadcast to about 2 MB.
LABELLED = 8000

#: Hashed terms, latent directions and voting neighbours.
TERMS, DIRECTIONS, NEIGHBOURS = 1024, 64, 15

#: One term each for repeats of more than a 20th, a 10th, a 5th and a 3rd of the words.
_REPEATS = (20, 10, 5, 3)


def terms(text: bytes) -> np.ndarray:
    """Logarithmic counts of a whole text's hashed terms."""
    data = np.frombuffer(text, np.uint8).astype(np.int64)
    pairs = ((data[:-1] * 256 + data[1:]) * 2654435761 >> 7) % (TERMS - len(_REPEATS))
    counts = np.bincount(pairs, minlength=TERMS).astype(np.float32)
    found = text.split()
    again = sum(map(bytes.__eq__, found[1:], found))
    for k, part in enumerate(_REPEATS):
        counts[TERMS - 1 - k] = len(text) / 8 if again >= 5 and again * part > len(found) else 0
    return np.log1p(counts)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


@dataclass
class Neighbours:
    """Labelled vectors and how to bring a text into their space."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def scores(self, texts: list[bytes]) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        x = _unit(_unit(np.array([terms(t) for t in texts]) * self.weights) @ self.directions)
        like = x @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        near = np.argpartition(-like, k - 1, axis=1)[:, :k]
        # an even vote of all labels decides where nothing is similar
        vote = np.maximum(np.take_along_axis(like, near, axis=1), 0).astype(np.float64) ** 8
        return (np.sum(vote * self.labels[near], axis=1) + 1e-9 * self.labels.mean()) / (vote.sum(axis=1) + 1e-9)


def fit(labelled: DataFrame, limit: int = LABELLED) -> Neighbours:
    """Learns from at most ``limit`` rows of ``text`` and a 0/1 ``label``; the caller draws them."""
    Workspace(labelled.sparkSession)

    @F.arrow_udf("binary")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array([terms((t.as_py() or "").encode()).astype(np.float16).tobytes() for t in texts], pa.binary())

    rows = labelled.where("label in (0, 1)").limit(limit).select(counted(F.col("text").cast("string")), F.col("label").cast("int")).collect()
    x = np.array([np.frombuffer(r[0], np.float16) for r in rows], np.float32).reshape(len(rows), TERMS)
    weights = np.log((len(x) + 1) / ((x > 0).sum(axis=0) + 1)).astype(np.float32) + np.float32(0.1)
    x = _unit(x * weights)
    _, vectors = np.linalg.eigh(x.T @ x)  # right singular vectors, the last ones first
    directions = np.ascontiguousarray(vectors[:, ::-1][:, :DIRECTIONS])
    return Neighbours(weights, directions, _unit(x @ directions), np.array([r[1] for r in rows], np.float64))


def scorer(spark: SparkSession, model: Neighbours):
    """A column function from whole texts to scores between 0 and 1.

    Higher means that label 1 is likelier.  Null and empty texts get the share
    of label 1; without labelled texts all scores are 0.5.
    """
    Workspace(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in texts]
        return pa.array(np.concatenate([shared.value.scores(found[k:k + 256]) for k in range(0, len(found), 256)] or [np.zeros(0)]))

    return score


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """Whether a document's label is set aside for measuring, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def from_labels(docs: DataFrame, labels: DataFrame, limit: int = LABELLED) -> Neighbours:
    """Learns from labelled documents that are not held out, drawn by a hash of their ids."""
    drawn = (labels.where(F.col("quality").isin(0, 1) & ~held_out()).groupBy("doc_id").agg(F.min("quality").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return fit(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "label"), limit)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is of good quality."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    score = scorer(spark, from_labels(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
