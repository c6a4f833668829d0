"""Structured Streaming versions of the incremental jobs.

Each job reads a table folder as a file stream, keeps one row per key with a
streaming de-duplication (state in the RocksDB state store, so it spills to
disk), and appends to a parquet file sink.  The file sink's commit log and the
query checkpoint make every job exactly-once: a stopped run restarted on the
same checkpoint resumes from its last committed batch, neither losing nor
repeating rows.  ``trigger(availableNow=True)`` processes what has arrived and
stops; a long-running deployment uses a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seqtide.functions import text as tx
from seqtide.functions.labels import composite_age, composite_gender, composite_encode
from seqtide.functions.scores import first_argmax
from seqtide.operators.sequences import invalid_reason, sequence_len
from seqtide.session import dataset_path, path_exists
from seqtide.sources.tables import SCHEMAS

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) in (None, "",
                                     "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


#: Bytes of files in one batch.  Every batch visits all of the state, so small files share one.
BATCH_BYTES = 1 << 30


def table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A file stream over one table in ``folder``: ``name.parquet`` as a folder of
    part files (new files are picked up as they land), or as a single file."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(conf)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", BATCH_BYTES)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(folder)


def _read_sink(spark: SparkSession, path: str, stream: DataFrame) -> DataFrame:
    """Committed rows of a file sink (an empty sink reads as no rows)."""
    return spark.read.schema(stream.schema).parquet(path)


def _sink(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None,
          once: bool = True) -> StreamingQuery:
    w = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="30 seconds")
    return w.start(path)


def _run(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()


# ------------------------------------------------------------- preparation

def prepare_user_stream(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing rows, quarantined rows) of a stream of user records."""
    checked = records.withColumn("reason", invalid_reason())
    passing = (
        checked.where(F.col("reason").isNull()).dropDuplicates(["user_id"])
        .select(
            "user_id", "split", tx.nz("text").alias("text"), sequence_len("text").alias("sequence_len"),
            F.when(F.col("split") == "train", composite_encode()).otherwise(F.lit(-1)).cast("int").alias("all_label"),
        )
    )
    quarantine = checked.where(F.col("reason").isNotNull()).dropDuplicates()
    return passing, quarantine


def stream_prepare_user_sequences(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = out or dataset_path(spark, folder, "stream_prepare_user_sequences")
    _use_rocksdb(spark)
    passing, quarantine = prepare_user_stream(table_stream(spark, folder, "user_seqs"))
    _run([
        _sink(passing, f"{out}/passing", f"{out}/_checkpoints/passing"),
        _sink(quarantine, f"{out}/quarantine", f"{out}/_checkpoints/quarantine"),
    ])
    return _read_sink(spark, f"{out}/passing", passing).select("user_id", "split", "text", "sequence_len", "all_label")


# ----------------------------------------------------------------- scoring

def stream_score_users(spark: SparkSession, folder: str, model_path: str | None = None,
                       out: str | None = None) -> DataFrame:
    """Score test users as they arrive with a saved joint model; one row per user."""
    from seqtide.plans import models

    model_path = model_path or dataset_path(spark, folder, "models", "joint")
    out = out or dataset_path(spark, folder, "stream_score_users")
    if not path_exists(spark, f"{model_path}/model/metadata"):
        models.fit_joint(spark, folder, model_path)
    model = PipelineModel.load(f"{model_path}/model")
    _use_rocksdb(spark)
    test = (
        table_stream(spark, folder, "user_seqs").where(F.col("split") == "test").dropDuplicates(["user_id"])
        .select("user_id", models._seq_tokens(F.col("text")).alias("tokens"))
    )
    scored = models._joint_outputs(model.transform(test))
    _run([_sink(scored, f"{out}/decisions", f"{out}/_checkpoints/decisions")])
    return _read_sink(spark, f"{out}/decisions", scored).select(
        "user_id", "predicted_age", "predicted_gender", "age_probs", "gender_probs")


# ---------------------------------------------------------------- cleaning

def stream_clean_reviews(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean markup from corpus lines as they arrive; labelled and unlabelled go to separate tables."""
    out = out or dataset_path(spark, folder, "stream_clean_reviews")
    docs = table_stream(spark, folder, "review_docs")
    unsup = F.coalesce(F.col("label") == "unsup", F.lit(False))
    short = (F.col("profile") == "imdb") & unsup & (F.length(tx.nz("text")) < 500)
    cleaned = docs.where(~short).select(
        "doc_id", "profile", F.when(unsup, "unlabelled").otherwise("labelled").alias("kind"), "label",
        tx.clean_web_text(tx.nz("text")).alias("cleaned"))
    _run([
        _sink(cleaned.where(F.col("kind") == "labelled"), f"{out}/labelled", f"{out}/_checkpoints/labelled"),
        _sink(cleaned.where(F.col("kind") == "unlabelled"), f"{out}/unlabelled", f"{out}/_checkpoints/unlabelled"),
    ])
    cols = ["doc_id", "profile", "kind", "label", "cleaned"]
    return _read_sink(spark, f"{out}/labelled", cleaned).select(*cols).unionByName(
        _read_sink(spark, f"{out}/unlabelled", cleaned).select(*cols))


# ---------------------------------------------------------------- entities

def stream_extract_entities(spark: SparkSession, folder: str, model_path: str | None = None, out: str | None = None) -> DataFrame:
    """Write the names in each test sentence as it arrives, found by a saved tagger.

    The tagger is fitted on the annotated training sentences unless ``model_path`` holds
    one.  Texts are normalised first: full-width characters, then entities.  A sentence
    that is delivered again is written once.
    """
    from seqtide.operators import chain
    from seqtide.plans import models

    model_path = model_path or dataset_path(spark, folder, "models", "entities")
    out = out or dataset_path(spark, folder, "stream_extract_entities")
    if not path_exists(spark, f"{model_path}/_SUCCESS"):
        models.fit_entity_tagger(spark, folder, model_path)
    names = chain.entities_in(spark, chain.load(spark, model_path))
    _use_rocksdb(spark)
    found = (
        table_stream(spark, folder, "entity_sents").where(F.col("split") == "test").dropDuplicates(["sent_id"])
        .select("sent_id", tx.unescape_entities(tx.full_to_half(tx.nz("text"))).alias("string"))
        .withColumn("entities", names("string"))
    )
    _run([_sink(found, f"{out}/entities", f"{out}/_checkpoints/entities")])
    return _read_sink(spark, f"{out}/entities", found).select("sent_id", "string", "entities")


# ---------------------------------------------------------------- decisions

def stream_decide_user_classes(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per (user, model, task) decisions from streamed score rows; repeated deliveries merge."""
    out = out or dataset_path(spark, folder, "stream_decide_user_classes")
    _use_rocksdb(spark)
    s = table_stream(spark, folder, "class_scores").dropDuplicates(["user_id", "model", "task"])
    k = first_argmax("scores")
    dec = s.select(
        "user_id", "model", "task", k.alias("predicted"),
        F.when(F.col("task") == "age", k).when(F.col("task") == "all", composite_age(k - 1)).cast("int").alias("age"),
        F.when(F.col("task") == "gender", k).when(F.col("task") == "all", composite_gender(k - 1)).cast("int").alias("gender"),
    )
    _run([_sink(dec, f"{out}/decisions", f"{out}/_checkpoints/decisions")])
    return _read_sink(spark, f"{out}/decisions", dec).select("user_id", "model", "task", "predicted", "age", "gender")
