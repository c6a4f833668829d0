"""Intermediate tables in the shared folder, and connected components over them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqtide.session import work_root

#: Bytes of one Arrow batch sent to a Python task, set for the session, so that long texts don't pile up.
BATCH_BYTES = 4 << 20


class Workspace:
    """Tables written under ``spark.checkpoint.dir``, so they survive lost executors.

    ``drop`` removes a table that this object wrote once nothing reads it any more.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        work_root(spark)  # registers a folder for local sessions that name none
        self.base = f"{spark.sparkContext.getCheckpointDir()}/tables-{uuid.uuid4().hex}"
        self.made: dict[int, tuple[DataFrame, str]] = {}
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        # joins of whole texts with a few ids may filter the texts first, however small the table
        spark.conf.set("spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold", 0)

    def save(self, df: DataFrame) -> DataFrame:
        path = f"{self.base}/{len(self.made)}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        self.made[id(out)] = (out, path)
        return out

    def drop(self, df: DataFrame) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.made.pop(id(df))[1])
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def components(ws: Workspace, edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node but the roots; root is the smallest node it reaches.

    ``edges`` holds two long columns ``a`` and ``b``.  Every round first hangs the
    larger neighbours of a node on its smallest one, then does the same with the
    smaller neighbours, until nothing moves (a star per component is left).
    Rows stay in proportion to the edges, and no neighbourhood is collected.
    """
    e = ws.save(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = _fingerprint(e)
    while state[0]:
        both = e.select(F.col("u").alias("n"), F.col("v").alias("o")).union(e.select("v", "u"))
        low = ws.save(both.groupBy("n").agg(F.min("o").alias("low")).select("n", F.least("n", "low").alias("low")))
        large = ws.save(both.join(low, "n").where("o > n").select(F.col("o").alias("u"), F.col("low").alias("v")).distinct())
        least = ws.save(large.groupBy("u").agg(F.min("v").alias("low")))
        small = ws.save(
            large.join(least, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
            .union(least).distinct())
        for old in (e, low, large, least):
            ws.drop(old)
        e, before = small, state
        state = _fingerprint(e)
        if state == before:
            break
    return e.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _fingerprint(e: DataFrame) -> tuple:
    return tuple(e.agg(F.count("*"), F.coalesce(F.expr("bit_xor(xxhash64(u, v))"), F.lit(0))).first())
