"""Jobs over the per-user sequence table ``user_seqs``.

Each public job takes ``(spark, folder)`` (the folder holding the parquet
tables) plus keyword parameters with the defaults of the original training
setup, and returns a DataFrame.  Jobs that write outputs take an ``out`` path,
defaulting to a folder under the session's shared work folder.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqtide.functions.draws import uniform
from seqtide.functions.labels import composite_encode, valid_train_label
from seqtide.functions.text import nz, ws_tokens
from seqtide.operators import profile as prof
from seqtide.operators.sequences import (
    composite_labels,
    invalid_reason,
    n_tokens,
    null_fill_cast as _null_fill_cast,
    remove_stop_tokens as _remove_stop,
    sequence_len,
    truncate,
)
from seqtide.plans.ordering import global_rank, ordered_scan, read_in_tasks
from seqtide.session import dataset_path
from seqtide.sources.delimited import USER_CSV_SCHEMA, read_csv, write_csv
from seqtide.sources.tables import distinct_records, read_table

USER_COLS = ["user_id", "text", "age", "gender", "split"]


def share_floor(n: int, fraction: float) -> int:
    """floor(fraction * n), immune to the fraction's binary rounding (0.2 * 5 is 1, not 0.99..)."""
    return math.floor(fraction * n + 1e-9)


#: Bytes of text in one task; cut into tokens they take about eighty times as much memory.
BYTES_PER_TASK = 2 << 20


def users(spark: SparkSession, folder: str) -> DataFrame:
    """user_seqs with exact repeats dropped.

    Users are dealt by id to as many tasks as their texts ask for.  Jobs that count or
    rank the tokens of each user stay in these tasks, so a larger table means more of them
    and not larger ones.  The texts are measured as read, since files may hold them many times smaller.
    """
    table = read_table(spark, folder, "user_seqs")
    size = table.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, size // BYTES_PER_TASK)
    read_in_tasks(spark, tasks)
    return distinct_records(table.repartition(tasks, "user_id"), "user_seqs")


# --------------------------------------------------------------- row-local

def token_sequence_length(spark: SparkSession, folder: str) -> DataFrame:
    return users(spark, folder).select(
        "user_id", sequence_len("text").alias("sequence_len"), n_tokens("text").alias("n_tokens")
    )


def null_fill_cast(spark: SparkSession, folder: str) -> DataFrame:
    return _null_fill_cast(users(spark, folder))


def remove_stop_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return users(spark, folder).select("user_id", _remove_stop("text").alias("text"))


def composite_label_encode(spark: SparkSession, folder: str, report: dict | None = None) -> DataFrame:
    out = composite_labels(users(spark, folder)).select("user_id", "all_label", "valid")
    if report is not None:
        report["invalid_train_rows"] = out.where(~F.col("valid")).count()
    return out


def truncate_tokens(spark: SparkSession, folder: str, L: int = 256, keep: str = "head") -> DataFrame:
    toks = ws_tokens("text")
    kept = truncate(toks, L - 2, keep)
    return users(spark, folder).select("user_id", kept.alias("tokens")).withColumn(
        "n", F.size("tokens").cast("int")
    )


def first_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first n users by id (a top-k: each task keeps n rows, then merges)."""
    return users(spark, folder).orderBy("user_id").limit(n).select(*USER_COLS)


def union_sequence_tables(labelled: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Stack two sequence tables by column name; missing columns become null."""
    return labelled.unionByName(unlabelled, allowMissingColumns=True).select(*USER_COLS)


# ---------------------------------------------------------------- profiles

def _with_len(df: DataFrame) -> DataFrame:
    return df.withColumn("sequence_len", sequence_len("text"))


def user_length_profile(spark: SparkSession, folder: str) -> DataFrame:
    return prof.length_profile(_with_len(users(spark, folder)), "split", "sequence_len")


def length_histogram(spark: SparkSession, folder: str, cap: int = 512, width: int = 16) -> DataFrame:
    return prof.length_histogram(_with_len(users(spark, folder)), "split", "sequence_len", cap, width)


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    valid = users(spark, folder).where((F.col("split") == "train") & valid_train_label())
    return prof.class_distribution(valid, {
        "age": F.col("age"),
        "gender": F.col("gender"),
        "all": composite_encode(),
    })


APPROX_PROBS = [0.01, 0.25, 0.5, 0.75, 0.9, 0.99]


def approx_length_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Percentiles of length per split from a streaming quantile sketch (rank error 1/accuracy)."""
    df = _with_len(users(spark, folder))
    agg = df.groupBy("split").agg(
        F.percentile_approx("sequence_len", APPROX_PROBS, accuracy).alias("_q"),
        F.count(F.lit(1)).alias("n"),
    )
    probs = F.array(*[F.lit(p) for p in APPROX_PROBS])
    return agg.select(
        "split", F.explode(F.arrays_zip(probs.alias("p"), F.col("_q").alias("value"))).alias("z"), "n"
    ).select("split", F.col("z.p").alias("p"), F.col("z.value").cast("int").alias("value"), "n")


def approx_distinct_tokens(spark: SparkSession, folder: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ distinct-token estimates per split and overall."""
    raw = read_table(spark, folder, "user_seqs")
    rows = raw.rollup("split").agg(F.count(F.lit(1)).alias("rows"))
    toks = raw.select("split", F.explode(ws_tokens("text")).alias("token"))
    est = toks.rollup("split").agg(F.approx_count_distinct("token", rsd).alias("distinct_est"))
    # rollup's grand total has a null split; user splits are never null
    key = F.coalesce(F.col("split"), F.lit("all"))
    rows = rows.select(key.alias("split"), "rows")
    est = est.select(key.alias("split"), "distinct_est")
    return rows.join(est, "split", "left").select(
        "split", F.coalesce("distinct_est", F.lit(0)).cast("long").alias("distinct_est"), "rows"
    )


def approx_token_user_counts(spark: SparkSession, folder: str, s: float = 0.01) -> DataFrame:
    """Tokens held by at least a share s of users.

    Counts users per token with a partial-then-final aggregate over each user's
    distinct tokens, so hot ad tokens are combined map-side; the counts are
    exact, well within the allowed 0.001 * N error.
    """
    df = users(spark, folder)
    n = df.count()
    per_token = (
        df.select(F.explode(F.array_distinct(ws_tokens("text"))).alias("token"))
        .groupBy("token").agg(F.count(F.lit(1)).alias("users_est"))
    )
    return per_token.where(F.col("users_est") >= F.lit(s * n))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    df = users(spark, folder)
    per_user = (
        df.select("user_id", F.explode(ws_tokens("text")).alias("token"))
        .groupBy("user_id", "token").agg(F.count(F.lit(1)).alias("c"))
    )
    per_token = per_user.groupBy("token").agg(
        F.sum("c").alias("count"), F.count(F.lit(1)).alias("users")
    )
    total = per_token.agg(F.sum("count")).first()[0] or 0
    return per_token.select(
        "token", "count", "users", (F.col("count") / F.lit(total)).cast("double").alias("share")
    )


# ------------------------------------------------------------------- order

def holdout_split(spark: SparkSession, folder: str, k: int | None = None, fraction: float = 0.2) -> DataFrame:
    """The first k train rows by user_id become dev (k a count or floor(fraction * n))."""
    train = users(spark, folder).where(F.col("split") == "train").select("user_id")
    tot: dict = {}
    ranked = global_rank(train, ["user_id"], "rn", totals=tot)
    cut = k if k is not None else share_floor(tot["rows"], fraction)
    return ranked.select(
        "user_id", F.when(F.col("rn") < cut, "dev").otherwise("train").alias("split")
    )


def test_chunks(spark: SparkSession, folder: str, size: int = 200000) -> DataFrame:
    test = users(spark, folder).where(F.col("split") == "test").select("user_id")
    tot: dict = {}
    ranked = global_rank(test, ["user_id"], "rn", totals=tot)
    n = tot["rows"]
    chunk = F.floor(F.col("rn") / size)
    return ranked.select(
        "user_id",
        chunk.cast("int").alias("chunk"),
        (chunk * size).cast("long").alias("first_rank"),
        (F.least((chunk + 1) * size, F.lit(n)) - 1).cast("long").alias("last_rank"),
    )


def dev_train_users(spark: SparkSession, folder: str, fraction: float = 0.2) -> DataFrame:
    """Valid labelled users with their holdout role: the first floor(n/5) by id are dev."""
    valid = users(spark, folder).where((F.col("split") == "train") & valid_train_label())
    tot: dict = {}
    ranked = global_rank(valid, ["user_id"], "rn", totals=tot)
    cut = share_floor(tot["rows"], fraction)
    return ranked.withColumn("role", F.when(F.col("rn") < cut, "dev").otherwise("train"))


def epoch_batches(spark: SparkSession, folder: str, epochs: int = 3, batch_size: int = 46,
                  shuffle: bool = True, drop_remainder: bool = False, seed: int = 7) -> DataFrame:
    """Per epoch, a fresh keyed random order of the train rows cut into batches."""
    train = users(spark, folder).where(F.col("split") == "train").select("user_id")
    per_epoch = train.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
    if shuffle:
        per_epoch = per_epoch.withColumn("_u", uniform(seed, "epoch", F.col("epoch"), F.col("user_id")))
        order = ["epoch", "_u", "user_id"]
    else:
        order = ["epoch", "user_id"]
    ranked = ordered_scan(per_epoch, order, segment_cols=["epoch"], rank="slot")
    out = ranked.select(
        F.col("epoch").cast("int"), "user_id", F.col("slot").cast("long"),
        F.floor(F.col("slot") / batch_size).cast("long").alias("batch_id"),
    )
    if drop_remainder:
        n = train.count()
        out = out.where(F.col("slot") < (n // batch_size) * batch_size)
    return out


# ------------------------------------------------------------ prepare + write

def prepare_user_sequences(spark: SparkSession, folder: str, out: str | None = None,
                           chunk_size: int = 200000, dev_fraction: float = 0.2,
                           report: dict | None = None) -> DataFrame:
    """Validate, measure, label and split user records; write every split.

    Outputs under ``out``: ``prepared`` (parquet by split), ``csv/split=*``
    (headed CSV; test also by ``chunk``), and ``quarantine`` (invalid train
    rows with a reason).  A rerun replaces earlier outputs.
    """
    out = out or dataset_path(spark, folder, "prepare_user_sequences")
    raw = users(spark, folder)
    checked = raw.withColumn("reason", invalid_reason())
    quarantine = checked.where(F.col("reason").isNotNull())
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    valid = checked.where(F.col("reason").isNull()).drop("reason").withColumn("text", nz("text"))
    valid = valid.withColumns({
        "sequence_len": sequence_len("text"),
        "all_label": F.when(F.col("split") == "train", composite_encode()).otherwise(F.lit(-1)).cast("int"),
    })
    # one ordered pass numbers train users and test users separately
    tot: dict = {}
    ranked = ordered_scan(valid, ["split", "user_id"], segment_cols=["split"], rank="rn",
                          totals=tot, segment_totals=True)
    n_train = tot["segments"].get(("train",), 0)
    cut = share_floor(n_train, dev_fraction)
    prepared = ranked.select(
        "user_id", "text", "age", "gender", "sequence_len", "all_label",
        F.when((F.col("split") == "train") & (F.col("rn") < cut), F.lit("dev"))
        .otherwise(F.col("split")).alias("split"),
        F.when(F.col("split") == "test", F.floor(F.col("rn") / chunk_size)).cast("int").alias("chunk"),
    )
    prepared.write.mode("overwrite").partitionBy("split").parquet(f"{out}/prepared")
    result = spark.read.parquet(f"{out}/prepared")
    write_csv(result.where(F.col("split") != "test").drop("chunk"), f"{out}/csv", ["split"])
    write_csv(result.where(F.col("split") == "test"), f"{out}/csv_test", ["chunk"])
    if report is not None:
        report["quarantined"] = spark.read.parquet(f"{out}/quarantine").count()
        report["out"] = out
    return result.select("user_id", "text", "age", "gender", "sequence_len", "all_label", "split", "chunk")


def write_headed_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write one headed CSV folder per split and read the rows back exactly."""
    out = out or dataset_path(spark, folder, "write_headed_csv")
    df = read_table(spark, folder, "user_seqs")
    write_csv(df.select(*USER_COLS), out, ["split"])
    return read_csv(spark, out, USER_CSV_SCHEMA, basePath=out).select(*USER_COLS)


# ------------------------------------------------------------------ checks

def dataset_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the data-set assertions, one row per check."""
    raw = read_table(spark, folder, "user_seqs")
    dist = users(spark, folder)
    scores = read_table(spark, folder, "class_scores")
    docs = read_table(spark, folder, "review_docs")
    para = read_table(spark, folder, "paraphrases")
    emis = read_table(spark, folder, "tag_emissions")

    def check(name: str, frame: DataFrame, violations) -> DataFrame:
        return frame.agg(violations.cast("long").alias("violations")).select(
            F.lit(name).alias("check"), "violations"
        )

    width = F.when(F.col("task") == "age", 10).when(F.col("task") == "gender", 2).when(F.col("task") == "all", 20)
    parts = [
        check("train_label_invalid", dist,
              F.count_if((F.col("split") == "train") & ~F.coalesce(valid_train_label(), F.lit(False)))),
        check("test_label_present", dist,
              F.count_if((F.col("split") == "test") & (F.col("age").isNotNull() | F.col("gender").isNotNull()))),
        check("user_repeated", raw.groupBy(*USER_COLS).agg(F.count(F.lit(1)).alias("c")),
              F.coalesce(F.sum(F.col("c") - 1), F.lit(0))),
        check("scores_width", scores, F.count_if(F.coalesce(F.size("scores") != width, F.lit(True)))),
        check("scores_unmatched",
              scores.select("user_id").distinct().join(dist.select("user_id"), "user_id", "left_anti"),
              F.count(F.lit(1))),
        check("paraphrase_unmatched",
              para.select("doc_id").distinct().join(docs.select("doc_id"), "doc_id", "left_anti"),
              F.count(F.lit(1))),
        check("emission_width", emis, F.count_if(F.size("scores") != 13)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("ok", F.col("violations") == 0)


# ---------------------------------------------------------- reference SQL
# DuckDB statements over the tables registered as views under their names,
# stating what each job returns; tests compare the jobs with them.

_DISTINCT_USERS = "(SELECT DISTINCT * FROM user_seqs)"
_LEN = "len(string_split(coalesce(text, ''), ' '))"

TOKEN_SEQUENCE_LENGTH_SQL = f"""
SELECT user_id,
       CAST({_LEN} AS INTEGER) AS sequence_len,
       CAST(len(list_filter(regexp_split_to_array(coalesce(text, ''), '\\s+'), lambda x: x <> '')) AS INTEGER) AS n_tokens
FROM {_DISTINCT_USERS}
"""

NULL_FILL_CAST_SQL = f"""
SELECT user_id, coalesce(text, '') AS text, CAST(age AS INTEGER) AS age, CAST(gender AS INTEGER) AS gender,
       text IS NULL AS was_null
FROM {_DISTINCT_USERS}
"""

REMOVE_STOP_TOKENS_SQL = f"""
SELECT user_id,
       array_to_string(list_filter(string_split(coalesce(text, ''), ' '),
           lambda p: NOT coalesce(regexp_full_match(p, '[1-9][0-9]{{0,2}}') AND TRY_CAST(p AS INTEGER) <= 256, false)),
           ' ') AS text
FROM {_DISTINCT_USERS}
"""

COMPOSITE_LABEL_ENCODE_SQL = f"""
SELECT user_id,
       CAST(CASE WHEN split = 'train' AND age BETWEEN 1 AND 10 AND gender BETWEEN 1 AND 2 THEN (gender - 1) * 10 + age - 1
                 WHEN split = 'test' THEN -1 END AS INTEGER) AS all_label,
       coalesce(split = 'train' AND age BETWEEN 1 AND 10 AND gender BETWEEN 1 AND 2, false) OR split = 'test' AS valid
FROM {_DISTINCT_USERS}
"""

FIRST_ROWS_SQL = f"""
SELECT user_id, text, age, gender, split FROM {_DISTINCT_USERS} ORDER BY user_id LIMIT 5
"""

USER_LENGTH_PROFILE_SQL = f"""
WITH u AS (SELECT split, {_LEN} AS l FROM {_DISTINCT_USERS})
SELECT split, count(*) AS n, avg(l) AS mean, CASE WHEN count(*) > 1 THEN stddev_samp(l) END AS std,
       CAST(min(l) AS INTEGER) AS min, quantile_cont(l, 0.25) AS q25, quantile_cont(l, 0.5) AS median,
       quantile_cont(l, 0.75) AS q75, CAST(max(l) AS INTEGER) AS max
FROM u GROUP BY split
"""

LENGTH_HISTOGRAM_SQL = f"""
WITH u AS (SELECT split, {_LEN} AS l FROM {_DISTINCT_USERS} WHERE {_LEN} <= 512)
SELECT split, CAST(floor(l / 16) * 16 AS INTEGER) AS bin_start, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM u GROUP BY split, bin_start
"""

CLASS_DISTRIBUTION_SQL = f"""
WITH v AS (SELECT * FROM {_DISTINCT_USERS} WHERE split = 'train' AND age BETWEEN 1 AND 10 AND gender BETWEEN 1 AND 2),
t AS (SELECT 'age' AS target, age AS class FROM v
      UNION ALL SELECT 'gender', gender FROM v
      UNION ALL SELECT 'all', (gender - 1) * 10 + age - 1 FROM v),
c AS (SELECT target, CAST(class AS INTEGER) AS class, count(*) AS n FROM t GROUP BY ALL)
SELECT target, class, n, n / sum(n) OVER (PARTITION BY target) AS share, n / 100000.0 AS weight,
       sum(n) OVER (PARTITION BY target) / (count(*) OVER (PARTITION BY target) * n) AS inverse,
       CAST(row_number() OVER (PARTITION BY target ORDER BY n DESC, class) AS INTEGER) AS rank
FROM c
"""

HOLDOUT_SPLIT_SQL = f"""
WITH r AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS rn, count(*) OVER () AS n
           FROM {_DISTINCT_USERS} WHERE split = 'train')
SELECT user_id, CASE WHEN rn < n // 5 THEN 'dev' ELSE 'train' END AS split FROM r
"""

TEST_CHUNKS_SQL = f"""
WITH r AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS rn, count(*) OVER () AS n
           FROM {_DISTINCT_USERS} WHERE split = 'test')
SELECT user_id, CAST(rn // 200000 AS INTEGER) AS chunk, CAST((rn // 200000) * 200000 AS BIGINT) AS first_rank,
       CAST(least((rn // 200000 + 1) * 200000, n) - 1 AS BIGINT) AS last_rank
FROM r
"""

TOKEN_COUNTS_SQL = f"""
WITH t AS (SELECT user_id, unnest(list_filter(regexp_split_to_array(coalesce(text, ''), '\\s+'), lambda x: x <> '')) AS token
           FROM {_DISTINCT_USERS}),
c AS (SELECT token, count(*) AS count, count(DISTINCT user_id) AS users FROM t GROUP BY token)
SELECT token, count, users, count / sum(count) OVER () AS share FROM c
"""

DATASET_CHECKS_SQL = f"""
WITH u AS {_DISTINCT_USERS},
checks AS (
  SELECT 'train_label_invalid' AS "check",
         count(*) FILTER (WHERE split = 'train' AND NOT coalesce(age BETWEEN 1 AND 10 AND gender BETWEEN 1 AND 2, false)) AS violations FROM u
  UNION ALL SELECT 'test_label_present', count(*) FILTER (WHERE split = 'test' AND (age IS NOT NULL OR gender IS NOT NULL)) FROM u
  UNION ALL SELECT 'user_repeated', (SELECT count(*) FROM user_seqs) - (SELECT count(*) FROM u)
  UNION ALL SELECT 'scores_width', count(*) FILTER (WHERE NOT coalesce(len(scores) =
        CASE task WHEN 'age' THEN 10 WHEN 'gender' THEN 2 WHEN 'all' THEN 20 END, false)) FROM class_scores
  UNION ALL SELECT 'scores_unmatched', count(*) FROM (SELECT DISTINCT user_id FROM class_scores
        WHERE user_id NOT IN (SELECT user_id FROM user_seqs))
  UNION ALL SELECT 'paraphrase_unmatched', count(*) FROM (SELECT DISTINCT doc_id FROM paraphrases
        WHERE doc_id NOT IN (SELECT doc_id FROM review_docs))
  UNION ALL SELECT 'emission_width', count(*) FILTER (WHERE len(scores) <> 13) FROM tag_emissions)
SELECT "check", CAST(violations AS BIGINT) AS violations, violations = 0 AS ok FROM checks
"""
