"""Streaming jobs resume from their checkpoint without losing or repeating rows.

The user rows are made up for the test.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from seqtide.sources.tables import SCHEMAS
from seqtide.streaming import jobs


def rows(ids, split="train"):
    return [(i, f"{i} 7 隔 {i + 1}", 1 + i % 10, 1 + i % 2, split) for i in ids]


def test_prepare_stream_resumes_and_drops_repeats(spark):
    folder = tempfile.mkdtemp(prefix="stream-in-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    first = rows(range(0, 20)) + [(100, None, None, None, "test"), (101, "x", 0, 1, "train")]
    table = os.path.join(folder, "user_seqs.parquet")
    spark.createDataFrame(first, SCHEMAS["user_seqs"]).coalesce(1).write.parquet(table)
    r1 = jobs.stream_prepare_user_sequences(spark, folder, out=out)
    assert r1.count() == 21
    # a later delivery repeats ten users and brings ten new ones
    second = rows(range(10, 30))
    spark.createDataFrame(second, SCHEMAS["user_seqs"]).coalesce(1).write.mode("append").parquet(table)
    r2 = jobs.stream_prepare_user_sequences(spark, folder, out=out)
    ids = [r["user_id"] for r in r2.collect()]
    assert sorted(ids) == sorted(list(range(0, 30)) + [100])
    assert r2.where(F.col("user_id") == 100).first()["all_label"] == -1
    quarantine = spark.read.schema("user_id bigint, text string, age int, gender int, split string, reason string") \
        .parquet(os.path.join(out, "quarantine"))
    assert [r["user_id"] for r in quarantine.collect()] == [101]


def test_small_files_share_a_batch(spark, tmp_path):
    spark.createDataFrame(rows(range(40)), SCHEMAS["user_seqs"]).repartition(20).write.parquet(f"{tmp_path}/user_seqs.parquet")
    assert jobs.stream_prepare_user_sequences(spark, str(tmp_path), out=f"{tmp_path}/out").count() == 40
    assert not os.path.exists(f"{tmp_path}/out/_checkpoints/passing/commits/1")
