"""Parquet tables of the corpus, read with fixed schemas.

``read_table(spark, folder, name)`` loads ``<folder>/<name>.parquet``.  The
schemas below are the tables' contracts; reading with them keeps a drifted file
from silently changing column types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "user_seqs": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("split", T.StringType()),
    ]),
    "review_docs": T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("profile", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("file_id", T.StringType()),
    ]),
    "paraphrases": T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("field", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("copy", T.IntegerType()),
        T.StructField("text", T.StringType()),
    ]),
    "tagged_lines": T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("line", T.StringType()),
    ]),
    "tag_emissions": T.StructType([
        T.StructField("sent_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("scores", T.ArrayType(T.DoubleType())),
        T.StructField("gold_tag", T.IntegerType()),
    ]),
    "tag_transitions": T.StructType([
        T.StructField("from_tag", T.IntegerType()),
        T.StructField("to_tag", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
    ]),
    "class_scores": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("task", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("scores", T.ArrayType(T.DoubleType())),
    ]),
    "vocab_lines": T.StructType([
        T.StructField("vocab_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("token", T.StringType()),
    ]),
    "vector_lines": T.StructType([
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "entity_sents": T.StructType([
        T.StructField("sent_id", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
    ]),
    "rewrite_pairs": T.StructType([
        T.StructField("entry_no", T.IntegerType()),
        T.StructField("source", T.StringType()),
        T.StructField("target", T.StringType()),
    ]),
    "checkpoints": T.StructType([
        T.StructField("run_id", T.StringType()),
        T.StructField("step", T.LongType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("age_acc", T.DoubleType()),
        T.StructField("gender_acc", T.DoubleType()),
        T.StructField("loss", T.DoubleType()),
    ]),
}

# Columns whose equal values mark copies of one record; de-duplicating on them
# drops exact repeats with a narrower shuffle key than the whole row.
COPY_KEYS: dict[str, list[str]] = {
    "user_seqs": ["user_id"],
    "paraphrases": ["doc_id", "field", "temperature", "copy"],
    "class_scores": ["user_id", "model", "task"],
    "checkpoints": ["run_id", "step"],
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; known tables use their fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def distinct_records(df: DataFrame, name: str) -> DataFrame:
    """Drop exact repeats of a table's records (copies share the copy key)."""
    keys = COPY_KEYS.get(name)
    return df.dropDuplicates(keys) if keys else df.dropDuplicates()


def read_distinct(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return distinct_records(read_table(spark, folder, name), name)
