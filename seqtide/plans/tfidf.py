"""Vocabulary pruning, TF-IDF features and encodings of user sequences.

Document frequencies are counted once per (document, term) after
``array_distinct``, with map-side combining, so hot ad tokens cost one partial
count per task.  The kept vocabulary is bounded below by ``min_df`` and is
broadcast only after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqtide.functions.labels import composite_encode, valid_train_label
from seqtide.functions.text import PUNCT_CLASS, PY_WS, nz, single_space_pieces, ws_tokens
from seqtide.operators.sequences import DAY_SEPARATOR, remove_stop_tokens, truncate
from seqtide.operators.encode import layout
from seqtide.operators.vocab import lookup_ids, special_ids, vocab_table
from seqtide.plans.ordering import global_rank, materialize
from seqtide.plans.users import users
from seqtide.session import dataset_path
from seqtide.sources.tables import read_table

# Terms as the reference vectorizer sees them: runs of 2+ letters, digits or underscores.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"


def terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(nz(text)), F.lit(TERM_PATTERN), 0)


def term_df(docs: DataFrame, text: str = "text") -> tuple[DataFrame, int]:
    """(term, df) over the documents, and N."""
    n = docs.count()
    df = docs.select(F.explode(F.array_distinct(terms(F.col(text)))).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("df"))
    return df, n


def bounded(df: DataFrame, n: int, min_df: int, max_df: float) -> DataFrame:
    return df.where((F.col("df") >= min_df) & (F.col("df") <= F.lit(max_df * n)))


def bounded_term_vocabulary(spark: SparkSession, folder: str, min_df: int = 256, max_df: float = 0.9) -> DataFrame:
    dfs, n = term_df(users(spark, folder))
    kept = bounded(dfs, n, min_df, max_df)
    return global_rank(kept, ["term"], "idx").select("term", "df", F.col("idx").cast("int"))


def tfidf(docs: DataFrame, key: str, text: str, min_df: int, max_df: float) -> DataFrame:
    """(key, term, weight): smoothed TF-IDF over kept terms, L2-normalized per document."""
    dfs, n = term_df(docs, text)
    kept = materialize(bounded(dfs, n, min_df, max_df))  # a saved side lets Spark split frequent terms in the join
    counts = docs.select(key, F.explode(terms(F.col(text))).alias("term")).groupBy(key, "term").agg(
        F.count(F.lit(1)).alias("c"))
    j = counts.join(kept, "term")
    raw = F.col("c") * (F.log(F.lit(1.0 + n) / (1.0 + F.col("df"))) + 1.0)
    j = j.withColumn("_raw", raw)
    norm = F.sqrt(F.sum(F.col("_raw") * F.col("_raw")).over(Window.partitionBy(key)))
    return j.select(key, "term", (F.col("_raw") / norm).alias("weight"))


def tfidf_weights(spark: SparkSession, folder: str, min_df: int = 256, max_df: float = 0.9) -> DataFrame:
    return tfidf(users(spark, folder), "user_id", "text", min_df, max_df)


def pruned_tfidf_features(spark: SparkSession, folder: str, min_df: int = 256, max_df: float = 0.9) -> DataFrame:
    d = users(spark, folder).select("user_id", remove_stop_tokens("text").alias("text"))
    return tfidf(d, "user_id", "text", min_df, max_df)


def prune_sequences(d: DataFrame, min_df: int, max_df: float) -> tuple[DataFrame, DataFrame]:
    """Stop tokens removed, then pieces kept only when equal to a kept term or the day separator."""
    cleaned = d.select("user_id", "split", remove_stop_tokens("text").alias("text"))
    dfs, n = term_df(cleaned)
    kept = bounded(dfs, n, min_df, max_df)
    keep_set = materialize(kept.select(F.col("term").alias("_p")).unionByName(
        d.sparkSession.createDataFrame([(DAY_SEPARATOR,)], "_p string")).distinct().withColumn("_k", F.lit(True)))
    pieces = cleaned.select("user_id", "split", F.posexplode_outer(single_space_pieces("text")).alias("_i", "_p"))
    marked = pieces.join(keep_set, "_p", "left")
    regrouped = marked.groupBy("user_id", "split").agg(
        F.array_sort(F.collect_list(F.when(F.col("_k"), F.struct("_i", "_p")))).alias("_kept"))
    out = regrouped.select("user_id", "split", F.array_join(F.transform("_kept", lambda x: x["_p"]), " ").alias("text"))
    return out, kept


def prune_user_sequences(spark: SparkSession, folder: str, min_df: int = 256, max_df: float = 0.9,
                         out: str | None = None) -> DataFrame:
    """Prune train and test sequences to a frequency-bounded vocabulary; reuse a save with the same parameters."""
    base = out or dataset_path(spark, folder, "prune_user_sequences")
    path = f"{base}/min_df={min_df}/max_df={max_df}"
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    marker = jvm.org.apache.hadoop.fs.Path(f"{path}/cleaned/_SUCCESS")
    if not marker.getFileSystem(conf).exists(marker):
        cleaned, kept = prune_sequences(users(spark, folder), min_df, max_df)
        kept.write.mode("overwrite").parquet(f"{path}/vocab")
        cleaned.write.mode("overwrite").parquet(f"{path}/cleaned")
    return spark.read.parquet(f"{path}/cleaned").select("user_id", "split", "text")


def top_keywords(spark: SparkSession, folder: str, threshold: float = 0.2, k: int = 5) -> DataFrame:
    """Up to k tokens per user by L2-normalized count * log2(N / df), above a threshold."""
    d = users(spark, folder)
    n = d.count()
    toks = d.select("user_id", F.explode(ws_tokens("text")).alias("token"))
    counts = toks.groupBy("user_id", "token").agg(F.count(F.lit(1)).alias("c"))
    dfs = materialize(counts.groupBy("token").agg(F.count(F.lit(1)).alias("df")))
    j = counts.join(dfs, "token").withColumn("_s", F.col("c") * F.log2(F.lit(float(n)) / F.col("df")))
    norm = F.sqrt(F.sum(F.col("_s") * F.col("_s")).over(Window.partitionBy("user_id")))
    j = j.withColumn("score", F.col("_s") / norm).where((F.col("_s") != 0) & (F.col("score") > threshold))
    w = Window.partitionBy("user_id").orderBy(F.desc("score"), F.asc("token"))
    return j.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "user_id", F.col("rank").cast("int"), "token", "score")


# ------------------------------------------------------------------ encoding

# Tokens of a user sequence: runs split at white space, each punctuation or
# ASCII symbol character a token of its own, case kept.
SEQ_TOKEN_PATTERN = rf"[{PUNCT_CLASS}]|[^{PUNCT_CLASS}{PY_WS}]+"


def seq_tokens(text: Column) -> Column:
    return F.regexp_extract_all(nz(text), F.lit(SEQ_TOKEN_PATTERN), 0)


def encodable_users(spark: SparkSession, folder: str) -> DataFrame:
    u = users(spark, folder)
    return u.where(((F.col("split") == "train") & valid_train_label()) | (F.col("split") == "test"))


def encode_user_sequences(spark: SparkSession, folder: str, L: int = 256, out: str | None = None) -> DataFrame:
    """Fixed-length ad-token ids with mask, segment ids and labels; written for training and scoring."""
    out = out or dataset_path(spark, folder, "encode_user_sequences")
    vocab = vocab_table(read_table(spark, folder, "vocab_lines"), "ads")
    ids = special_ids(vocab)
    u = encodable_users(spark, folder).select(
        "user_id", "split", "age", "gender", truncate(seq_tokens(F.col("text")), L - 2).alias("_t"))
    looked = lookup_ids(u, ["user_id"], "_t", vocab, ids["[UNK]"], "_ids", keep=["split", "age", "gender"])
    cols = layout(F.col("_ids"), None, L, ids["[CLS]"], ids["[SEP]"])
    train = F.col("split") == "train"
    enc = looked.select(
        "user_id", "split",
        cols["input_ids"].alias("input_ids"), cols["input_mask"].alias("input_mask"),
        F.array_repeat(F.lit(0), L).alias("segment_ids"),
        F.when(train, F.col("age") - 1).otherwise(-1).cast("int").alias("age_label"),
        F.when(train, F.col("gender") - 1).otherwise(-1).cast("int").alias("gender_label"),
        F.when(train, composite_encode()).otherwise(-1).cast("int").alias("all_label"),
    )
    enc.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# CJK ideographs isolated as separate tokens by the main pipeline's tokenizer.
CJK_CLASS = (r"\x{4E00}-\x{9FFF}\x{3400}-\x{4DBF}\x{20000}-\x{2A6DF}\x{2A700}-\x{2B73F}"
             r"\x{2B740}-\x{2B81F}\x{2B820}-\x{2CEAF}\x{F900}-\x{FAFF}\x{2F800}-\x{2FA1F}")


def reference_tokenizer_encoding(spark: SparkSession, folder: str, L: int = 256) -> DataFrame:
    """Encode user sequences as the main pipeline's tokenizer does.

    Case is kept; control characters are dropped; each CJK ideograph and each
    punctuation character is a token; every word is then split into WordPiece
    pieces of the ad vocabulary; the first L-2 pieces sit between [CLS] and
    [SEP], zero-padded to L.  Segment ids are 0 but for the closing [SEP], which has a 1.
    """
    from seqtide.functions.text import clean_for_words
    from seqtide.operators.vocab import wordpiece_docs

    vocab = vocab_table(read_table(spark, folder, "vocab_lines"), "ads")
    ids = special_ids(vocab)
    spaced = F.regexp_replace(clean_for_words("text"), f"([{CJK_CLASS}])", " $1 ")
    pattern = rf"[{PUNCT_CLASS}]|[^{PUNCT_CLASS} \x{{2028}}\x{{2029}}]+"
    u = encodable_users(spark, folder).select("user_id", F.regexp_extract_all(spaced, F.lit(pattern), 0).alias("_w"))
    pieces = wordpiece_docs(u, ["user_id"], "_w", vocab, "_p")
    pieces = pieces.withColumn("_p", truncate(F.col("_p"), L - 2))
    looked = lookup_ids(pieces, ["user_id"], "_p", vocab, ids["[UNK]"], "_ids")
    cols = layout(F.col("_ids"), None, L, ids["[CLS]"], ids["[SEP]"])
    looked = looked.withColumn("used", F.size("_ids") + 2)
    return looked.select("user_id", cols["input_ids"].alias("input_ids"), cols["input_mask"].alias("input_mask"),
                         F.expr(f"transform(sequence(1, {L}), i -> int(i = used))").alias("segment_ids"))


# ---------------------------------------------------------- reference SQL
# DuckDB statements over the tables registered as views under their names.

_DOCS = "(SELECT DISTINCT * FROM user_seqs)"
_TERMS = "regexp_extract_all(lower(coalesce(text, '')), '[\\p{L}\\p{N}_]{2,}')"

BOUNDED_TERM_VOCABULARY_SQL = f"""
WITH d AS {_DOCS}, n AS (SELECT count(*) AS n FROM d),
t AS (SELECT user_id, unnest(list_distinct({_TERMS})) AS term FROM d),
c AS (SELECT term, count(*) AS df FROM t GROUP BY term),
k AS (SELECT c.* FROM c, n WHERE df >= 256 AND df <= 0.9 * n.n)
SELECT term, df, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS idx FROM k
"""

TFIDF_WEIGHTS_SQL = f"""
WITH d AS {_DOCS}, n AS (SELECT count(*) AS n FROM d),
t AS (SELECT user_id, unnest({_TERMS}) AS term FROM d),
c AS (SELECT user_id, term, count(*) AS c FROM t GROUP BY ALL),
f AS (SELECT term, count(*) AS df FROM c GROUP BY term),
k AS (SELECT f.* FROM f, n WHERE df >= 256 AND df <= 0.9 * n.n),
r AS (SELECT c.user_id, c.term, c.c * (ln((1 + n.n) / (1 + k.df)) + 1) AS raw FROM c JOIN k USING (term), n)
SELECT user_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY user_id)) AS weight FROM r
"""

TOP_KEYWORDS_SQL = f"""
WITH d AS {_DOCS}, n AS (SELECT count(*) AS n FROM d),
t AS (SELECT user_id, unnest(list_filter(regexp_split_to_array(coalesce(text, ''), '\\s+'), lambda x: x <> '')) AS token FROM d),
c AS (SELECT user_id, token, count(*) AS c FROM t GROUP BY ALL),
f AS (SELECT token, count(*) AS df FROM c GROUP BY token),
s AS (SELECT c.user_id, c.token, c.c * log2(n.n / f.df) AS s FROM c JOIN f USING (token), n),
z AS (SELECT user_id, token, s, s / sqrt(sum(s * s) OVER (PARTITION BY user_id)) AS score FROM s),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, token) AS rank
      FROM z WHERE s <> 0 AND score > 0.2)
SELECT user_id, CAST(rank AS INTEGER) AS rank, token, score FROM r WHERE rank <= 5
"""
