"""Prepares the documents of a folder for training a language model.

Each stage takes the documents that the stage before kept, works on all of
them and returns documents with the same columns; the last one returns tokens.
``run`` writes every stage's result to the shared folder and reads it again, so
a lost executor never costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqtide.llm import bpe, mixing, ngram_join, quality, repeats
from seqtide.llm.workspace import Workspace

#: Neighbours in the mixture that are written to one file.
FILE_DOCUMENTS = 20_000

#: Bytes of a shared passage: 51 short words reach it.
PASSAGE_BYTES = 200

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that most resemble labelled ones of poor quality."""
    score = quality.scorer(spark, quality.from_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return docs.where(score("text") >= 0.5)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares four fifths of its five-word shingles.

    Documents without an id stay, and repeated rows are one document.
    """
    copies = ngram_join.near_duplicate_classes(docs.select("doc_id", "text")).where("doc_id <> component_id").select("doc_id")
    # a merge join leaves equal ids together, so the texts are shuffled once for both steps
    return (docs.join(copies.hint("merge"), "doc_id", "left_anti").withColumn("text_hash", F.xxhash64("text"))
            .dropDuplicates(["doc_id", "text_hash"]).select(COLUMNS))


def without_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes passages of over 50 words that occur more than once out of the texts, by their length in bytes."""
    return repeats.without_repeats(docs, PASSAGE_BYTES, as_text=True).select("row.*", "kept").withColumns(
        {"text": F.col("kept"), "n_chars": F.char_length("kept").cast("long")}).select(COLUMNS)


def in_mixing_order(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts the documents in an order whose every prefix follows the sources' target weights."""
    rows = docs.count()
    files = -(-rows // FILE_DOCUMENTS) or 1
    return (mixing.mixed(docs).repartitionById(files, (F.col("slot") * files / max(rows, 1)).cast("int"))
            .sortWithinPartitions("slot").select("row.*"))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes every text, in the order of the documents."""
    return docs.select("doc_id", "source", bpe.encoder(spark, bpe.default_ranks())("text").alias("ids")).withColumn("n_tokens", (F.length("ids") / 4).cast("long"))


STAGES = [
    ("quality classifier", good_documents),
    ("n-gram Jaccard join", one_of_each),
    ("suffix-array dedup", without_shared_passages),
    ("mixing sources to target weights", in_mixing_order),
    ("byte-level BPE encoding and decoding", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    ws = Workspace(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = ws.save(stage(spark, docs, sf_dir))
    return docs
