"""Scoring with a linear classification head that was trained elsewhere.

The head is kept as a table with a row per class.  Spark scores from that table with
array functions; the same head as Python code, sent to each worker once, must agree.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqtide.functions.scores import array_sum, first_argmax, softmax

#: Vectors that the model code scores together.
BATCH = 1000


@dataclass
class LinearHead:
    """``weights`` (classes by components) and ``bias``; shorter vectors use the first weights of a class."""

    weights: np.ndarray
    bias: np.ndarray

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        """Logits of vectors of one length.  A row's result doesn't depend on the other rows."""
        own = self.weights[:, :vectors.shape[1]]
        return np.stack([(vectors * w).sum(axis=1) for w in own], axis=1) + self.bias


def save_head(spark: SparkSession, head: LinearHead, path: str) -> None:
    rows = [(k, w.tolist(), float(b)) for k, (w, b) in enumerate(zip(head.weights, head.bias))]
    spark.createDataFrame(rows, "class int, weights array<double>, bias double").coalesce(1).write.mode("overwrite").parquet(path)


def load_head(spark: SparkSession, path: str) -> LinearHead:
    rows = spark.read.parquet(path).orderBy("class").collect()
    return LinearHead(np.array([r["weights"] for r in rows], np.float64), np.array([r["bias"] for r in rows], np.float64))


def table_logits(spark: SparkSession, path: str, vector: Column) -> Column:
    """Logits of a vector by the head saved at ``path``, each summed in the order of its components."""
    def logit(row) -> Column:
        weights = F.slice(F.lit(row["weights"]), F.lit(1), F.size(vector))
        return array_sum(F.zip_with(vector, weights, lambda x, w: x * w)) + row["bias"]

    return F.array(*map(logit, spark.read.parquet(path).orderBy("class").collect()))


def model_logits(spark: SparkSession, model):
    """A column function that scores vectors by model code, which every worker loads once.

    ``model`` takes an array of vectors of one length and returns a row of logits for each.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def score(vectors: pa.Array) -> pa.Array:
        out: list = [None] * len(vectors)
        size = vectors.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
        for n in set(size.tolist()) - {-1}:
            rows = np.flatnonzero(size == n)
            for lo in range(0, len(rows), BATCH):
                part = rows[lo:lo + BATCH]
                found = shared.value(vectors.take(pa.array(part)).flatten().to_numpy(zero_copy_only=False).reshape(len(part), n))
                for k, logits in zip(part.tolist(), found.tolist()):
                    out[k] = logits
        return pa.array(out, pa.list_(pa.float64()))

    return score


def scored_by_head(vectors: DataFrame, path: str, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key``, ``logits``, ``probs`` and the ``predicted`` class (from 1) of every row.

    A vector that is null, or has a null or non-finite entry, or more entries than the
    head has weights, has none of them.  Reading the result fails if the table and the
    model code differ by more than rounding.
    """
    spark = vectors.sparkSession
    head = load_head(spark, path)
    x = F.col(vector).cast("array<double>")
    usable = (F.size(x) <= head.weights.shape[1]) & F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    rows = vectors.select(key, F.when(usable, x).alias("x"))
    rows = rows.withColumn("by_model", model_logits(spark, head)("x"))
    rows = rows.withColumn("logits", F.when(F.col("x").isNotNull(), table_logits(spark, path, F.col("x"))))
    rounding = 1e-9 * (1 + float(np.abs(head.weights).max(initial=0)) * array_sum(F.transform("x", F.abs)))
    same = F.forall(F.zip_with("logits", "by_model", lambda a, b: a.eqNullSafe(b) | (F.abs(a - b) <= rounding)), lambda ok: F.coalesce(ok, F.lit(False)))
    checked = F.when(F.coalesce(same, F.lit(True)), F.col("logits")).otherwise(F.raise_error(F.lit("the head's table and its model code give different logits")))
    return rows.select(key, checked.alias("logits")).select(key, "logits", softmax("logits").alias("probs"), first_argmax("logits").alias("predicted"))
