"""Jobs over the pretrained word-vector file and the subword vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqtide.operators.vectors import lookup_with_fallback, parse_vectors
from seqtide.operators.vocab import strip_ws
from seqtide.sources.tables import read_table


def load_word_vectors(spark: SparkSession, folder: str, dim: int = 100, report: dict | None = None) -> DataFrame:
    good, bad = parse_vectors(read_table(spark, folder, "vector_lines"), dim)
    if report is not None:
        report["invalid_lines"] = bad.count()
    return good.select("token", "line_no", "vector")


def vector_lookup_fallback(spark: SparkSession, folder: str, dim: int = 100, report: dict | None = None) -> DataFrame:
    vectors, _ = parse_vectors(read_table(spark, folder, "vector_lines"), dim)
    vocab = (
        read_table(spark, folder, "vocab_lines").where(F.col("vocab_name") == "text")
        .select(strip_ws("token").alias("token")).where(F.col("token") != "").distinct()
    )
    out = lookup_with_fallback(vocab, vectors)
    if report is not None:
        counts = {r["match"]: r["count"] for r in out.groupBy("match").count().collect()}
        total = sum(counts.values())
        report["counts"] = counts
        report["covered_share"] = (total - counts.get("none", 0)) / total if total else 0.0
    return out
