"""Jobs over the labelled review corpora (``review_docs``), their paraphrases
and the subword vocabulary: cleaning, tokenizing, encoding, term statistics,
augmentation and shard writing for semi-supervised training.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, _parse_datatype_string

from seqtide.functions import text as tx
from seqtide.functions.draws import uniform
from seqtide.functions.labels import PROFILE_LABELS, PROFILE_LAYOUT, UNSUP, label_id_expr, n_labels_expr
from seqtide.functions.scores import one_hot
from seqtide.operators import augment as aug
from seqtide.operators.encode import keep_part, layout, pair_keep_lengths
from seqtide.operators.vocab import (
    broadcast_bounded,
    load_vocabulary as _load_vocabulary,
    encode_two_fields,
    lookup_ids,
    special_ids,
    strip_ws,
    vocab_table,
    wordpiece_docs,
)
from seqtide.plans.ordering import global_rank, materialize, ordered_scan
from seqtide.session import dataset_path
from seqtide.sources.tables import read_distinct, read_table


def docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "review_docs")


def profile_docs(spark: SparkSession, folder: str, profile: str) -> DataFrame:
    return docs(spark, folder).where(F.col("profile") == profile)


# ------------------------------------------------------------- text cleaning

def clean_web_text(spark: SparkSession, folder: str) -> DataFrame:
    return docs(spark, folder).select("doc_id", tx.clean_web_text("text").alias("cleaned"))


def unescape_entities(spark: SparkSession, folder: str) -> DataFrame:
    return docs(spark, folder).select("doc_id", tx.unescape_entities("text").alias("text"))


def full_to_half_width(spark: SparkSession, folder: str) -> DataFrame:
    return docs(spark, folder).select("doc_id", tx.full_to_half("text").alias("text"))


def printable_ascii_only(spark: SparkSession, folder: str) -> DataFrame:
    return docs(spark, folder).select("doc_id", tx.printable_ascii("text").alias("text"))


def split_sentences(spark: SparkSession, folder: str) -> DataFrame:
    d = docs(spark, folder).where(F.col("text").isNotNull() & (F.length("text") > 0))
    return d.select("doc_id", F.posexplode(tx.sentences("text")).alias("idx", "sentence")).select(
        "doc_id", F.col("idx").cast("int"), "sentence"
    )


def basic_tokenize(spark: SparkSession, folder: str, lower: bool = True) -> DataFrame:
    w = tx.with_words(docs(spark, folder).select("doc_id", "text"), "text", "words", lower=lower)
    return w.select("doc_id", F.posexplode("words").alias("pos", "word")).select(
        "doc_id", F.col("pos").cast("int"), "word"
    )


def word_boundary_features(spark: SparkSession, folder: str) -> DataFrame:
    d = docs(spark, folder).where(F.col("title").isNotNull())
    words = F.filter(F.split(F.col("title"), " ", -1), lambda w: w != "")
    return d.select("doc_id", tx.word_boundary_codes(words).alias("features"))


# ---------------------------------------------------------- labels and ids

def label_index(spark: SparkSession, folder: str) -> DataFrame:
    d = docs(spark, folder)
    lid = label_id_expr("profile", "label", with_unsup=True)
    k1 = n_labels_expr("profile") + 1
    width = max(len(v) for v in PROFILE_LABELS.values()) + 1
    hot = F.slice(one_hot(lid, width), F.lit(1), k1)
    return d.select("doc_id", lid.alias("label_id"), F.when(lid.isNotNull(), hot).alias("one_hot"))


def _short_unsup(bytes_len: bool = False) -> F.Column:
    length = F.octet_length(tx.nz("text")) if bytes_len else F.length(tx.nz("text"))
    return (F.col("profile") == "imdb") & (F.col("label") == UNSUP) & (length < 500)


def supervision_filter(spark: SparkSession, folder: str, mode: str = "labelled", bytes_len: bool = False) -> DataFrame:
    d = docs(spark, folder).where(~F.coalesce(_short_unsup(bytes_len), F.lit(False)))
    is_unsup = F.coalesce(F.col("label") == UNSUP, F.lit(False))
    if mode == "labelled":
        d = d.where(~is_unsup)
    elif mode == "unlabelled":
        d = d.where(is_unsup)
    return d.select("doc_id", "profile", "split", "label")


def _guid() -> F.Column:
    return F.concat_ws("-", F.col("split"), F.coalesce(F.col("file_id"), F.col("line_no").cast("string")))


def example_guids(spark: SparkSession, folder: str) -> DataFrame:
    return docs(spark, folder).select("doc_id", "profile", _guid().alias("guid"))


def prepare_review_corpus(spark: SparkSession, folder: str, profile: str = "imdb", mode: str = "labelled",
                          out: str | None = None, report: dict | None = None) -> DataFrame:
    """Read one profile, keep labelled or unlabelled lines, clean markup, give ids.

    Labelled lines whose label is not declared are quarantined.  Writes the
    prepared examples per split and the quarantine under ``out``.
    """
    out = out or dataset_path(spark, folder, "prepare_review_corpus", profile, mode)
    d = profile_docs(spark, folder, profile)
    is_unsup = F.coalesce(F.col("label") == UNSUP, F.lit(False))
    picked = d.where(is_unsup if mode == "unlabelled" else ~is_unsup)
    short = F.coalesce(_short_unsup(), F.lit(False))
    kept = picked.where(~short)
    labels = PROFILE_LABELS[profile] + ([UNSUP] if mode == "unlabelled" else [])
    lid = (F.array_position(F.array(*[F.lit(x) for x in labels]), F.col("label")).cast("int") - 1)
    lid = F.when(lid >= 0, lid)
    has_title = profile in ("amazon-2", "amazon-5", "dbpedia")
    prepared = kept.select(
        "doc_id", "split", _guid().alias("guid"),
        tx.clean_web_text(tx.nz("text")).alias("text_a"),
        (tx.clean_web_text(F.col("title")) if has_title else F.lit(None).cast("string")).alias("text_b"),
        "label", lid.alias("label_id"),
    )
    quarantine = prepared.where(F.col("label_id").isNull())
    good = prepared.where(F.col("label_id").isNotNull())
    good.write.mode("overwrite").partitionBy("split").parquet(f"{out}/examples")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    if report is not None:
        report["read"] = d.count()
        report["dropped_short"] = picked.where(short).count()
        report["quarantined"] = spark.read.parquet(f"{out}/quarantine").count()
    return spark.read.parquet(f"{out}/examples").select("doc_id", "guid", "text_a", "text_b", "label", "label_id")


# ------------------------------------------------------------ vocabularies

def load_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return _load_vocabulary(read_table(spark, folder, "vocab_lines"))


def text_vocab(spark: SparkSession, folder: str) -> DataFrame:
    return vocab_table(read_table(spark, folder, "vocab_lines"), "text")


def wordpiece_encode(spark: SparkSession, folder: str, lower: bool = True) -> DataFrame:
    vocab = text_vocab(spark, folder)
    ids = special_ids(vocab)
    words = tx.with_words(docs(spark, folder).select("doc_id", "text"), "text", "words", lower=lower)
    pieces = wordpiece_docs(words, ["doc_id"], "words", vocab, "pieces")
    exploded = pieces.select("doc_id", F.posexplode("pieces").alias("pos", "piece"))
    return exploded.join(broadcast_bounded(vocab.withColumnRenamed("token", "piece")), "piece", "left").select(
        "doc_id", F.col("pos").cast("int"), "piece", F.coalesce("id", F.lit(ids["[UNK]"])).alias("piece_id")
    )


def fixed_length_features(spark: SparkSession, folder: str, L: int = 128) -> DataFrame:
    """[CLS] a [SEP] (b [SEP]) over vocabulary ids of the white-space pieces of text and title."""
    vocab = text_vocab(spark, folder)
    ids = special_ids(vocab)
    d = docs(spark, folder).select("doc_id", tx.ws_tokens("text").alias("_a"), tx.ws_tokens("title").alias("_b"))
    a = lookup_ids(d, ["doc_id"], "_a", vocab, ids["[UNK]"], "a_ids", keep=["_b"])
    ab = lookup_ids(a, ["doc_id"], "_b", vocab, ids["[UNK]"], "b_ids", keep=["a_ids"])
    cols = layout(F.col("a_ids"), F.col("b_ids"), L, ids["[CLS]"], ids["[SEP]"])
    return ab.select("doc_id", *[c.alias(n) for n, c in cols.items()])


def truncate_token_pairs(spark: SparkSession, folder: str, L: int = 128, keep: str = "head") -> DataFrame:
    d = docs(spark, folder).where(F.col("title").isNotNull())
    a, b = tx.ws_tokens("text"), tx.ws_tokens("title")
    ka, kb = pair_keep_lengths(F.size(a), F.size(b), L - 3)
    return d.select(
        "doc_id", keep_part(a, ka, keep).alias("a"), keep_part(b, kb, keep).alias("b")
    ).withColumns({"len_a": F.size("a").cast("int"), "len_b": F.size("b").cast("int")})


# ---------------------------------------------------- subsets and shards

def balanced_label_subset(spark: SparkSession, folder: str, profile: str = "amazon-2", size: int = 20,
                          with_text: bool = False) -> DataFrame:
    """First size/K train lines of each declared label by line_no, interleaved by label.

    ``with_text`` passes over lines whose text is null.
    """
    labels = PROFILE_LABELS[profile]
    k = len(labels)
    if size % k:
        raise ValueError(f"subset size {size} is not divisible by {k} labels")
    per = size // k
    d = profile_docs(spark, folder, profile).where((F.col("split") == "train") & F.col("label").isin(labels))
    if with_text:
        d = d.where(F.col("text").isNotNull())
    counts = {r["label"]: r["count"] for r in d.groupBy("label").count().collect()}
    short = [lab for lab in labels if counts.get(lab, 0) < per]
    if short:
        raise ValueError(f"labels {short} have fewer than {per} train rows")
    w = Window.partitionBy("label").orderBy("line_no", "doc_id")
    lid = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col("label")).cast("int") - 1
    # a filter on row_number itself lets each task keep only its first rows per label
    ranked = d.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= per)
    return ranked.select("doc_id", "label", ((F.col("_rn") - 1) * k + lid).cast("int").alias("order"))


def worker_shards(spark: SparkSession, folder: str, workers: int = 4) -> DataFrame:
    """Contiguous near-equal shards by doc_id; the first n mod R shards take one more row."""
    tot: dict = {}
    ranked = global_rank(docs(spark, folder).select("doc_id"), ["doc_id"], "r", totals=tot)
    n = tot["rows"]
    q, rem = divmod(n, workers)
    big = (q + 1) * rem
    r = F.col("r")
    shard = F.when(r < big, F.floor(r / (q + 1))).otherwise(F.lit(rem) + F.floor((r - big) / max(q, 1)))
    pos = F.when(r < big, r % (q + 1)).otherwise((r - big) % max(q, 1))
    return ranked.select("doc_id", shard.cast("int").alias("shard"), pos.cast("long").alias("pos"))


def export_raw_text(spark: SparkSession, folder: str, profile: str = "amazon-2", separate: bool = False,
                    out: str | None = None) -> DataFrame:
    """Line-aligned text and label files of one profile, in doc_id order."""
    out = out or dataset_path(spark, folder, "export_raw_text", profile)
    d = profile_docs(spark, folder, profile)

    def flat(c):
        return F.regexp_replace(c, "[\r\n]", " ")

    lines = F.concat(
        F.array(flat(tx.nz("text"))),
        F.when(F.col("title").isNotNull(), F.array(flat(F.col("title")))).otherwise(F.array().cast("array<string>")),
        F.array(F.lit("")) if separate else F.array().cast("array<string>"),
    )
    d = d.select("doc_id", lines.alias("_lines"), flat(F.coalesce("label", F.lit(""))).alias("_label"))
    ranked = ordered_scan(d.withColumn("_k", F.size("_lines")), ["doc_id"], counters={"_off": F.col("_k")}, rank="_r")
    text_lines = ranked.select(
        F.lit("text").alias("file"), F.posexplode("_lines").alias("_i", "line"), "_off"
    ).select("file", (F.col("_off") + F.col("_i")).cast("long").alias("line_no"), "line")
    label_lines = ranked.select(F.lit("label").alias("file"), F.col("_r").cast("long").alias("line_no"), F.col("_label").alias("line"))
    result = text_lines.unionByName(label_lines)
    for name in ("text", "label"):
        (result.where(F.col("file") == name).repartitionByRange("line_no").sortWithinPartitions("line_no")
         .select("line").write.mode("overwrite").text(f"{out}/{name}"))
    return result


# ----------------------------------------------------- term statistics

def _positions(spark: SparkSession, folder: str, profile: str) -> tuple[DataFrame, int]:
    d = profile_docs(spark, folder, profile).select("doc_id", "text", "title")
    n = d.count()
    return aug.corpus_positions(d), n


def _stats_path(spark: SparkSession, folder: str, profile: str) -> str:
    return dataset_path(spark, folder, "term_statistics", f"profile={profile}")


def saved_term_statistics(spark: SparkSession, folder: str, profile: str, path: str | None = None) -> DataFrame:
    """Term statistics computed once per profile and reused.

    A save counts as complete only when its ``_SUCCESS`` marker exists, which
    the writer creates after every file is in place; an interrupted save is
    overwritten by the next run.
    """
    path = path or _stats_path(spark, folder, profile)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    if p.getFileSystem(conf).exists(p):
        return spark.read.parquet(path)
    positions, n = _positions(spark, folder, profile)
    aug.term_statistics(positions, n).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def corpus_term_statistics(spark: SparkSession, folder: str, profile: str = "amazon-2") -> DataFrame:
    return saved_term_statistics(spark, folder, profile)


def reuse_saved_statistics(spark: SparkSession, folder: str, profile: str = "amazon-2") -> DataFrame:
    return saved_term_statistics(spark, folder, profile)


def replacement_distribution(spark: SparkSession, folder: str, profile: str = "amazon-2") -> DataFrame:
    positions, n = _positions(spark, folder, profile)
    return aug.replacement_weights(aug.term_statistics(positions, n))


def token_replace_probability(spark: SparkSession, folder: str, profile: str = "amazon-2",
                              token_prob: float = 0.3) -> DataFrame:
    positions, n = _positions(spark, folder, profile)
    stats = materialize(aug.term_statistics(positions, n))
    probs = aug.replace_probability(positions, stats, token_prob)
    return probs.select("doc_id", F.col("pos").cast("int"), "token", "prob")


def first_seen_vocabulary(spark: SparkSession, folder: str, profile: str = "amazon-2") -> DataFrame:
    positions, _ = _positions(spark, folder, profile)
    return aug.first_seen_ids(positions)


def uniform_word_replacement(spark: SparkSession, folder: str, profile: str = "amazon-2",
                             p: float = 0.3, seed: int = 11) -> DataFrame:
    """Replace each word of fields with 3+ words, with probability p, by a uniform vocabulary word."""
    positions, _ = _positions(spark, folder, profile)
    vocab = aug.first_seen_ids(positions)
    v = vocab.count()
    pos = positions.withColumn("_flen", F.count(F.lit(1)).over(Window.partitionBy("doc_id", "field")))
    hit = (F.col("_flen") >= 3) & (uniform(seed, "unif-hit", F.col("doc_id"), F.col("field"), F.col("fpos")) < p)
    pick = F.floor(uniform(seed, "unif-pick", F.col("doc_id"), F.col("field"), F.col("fpos")) * v).cast("int")
    drawn = pos.withColumn("_hit", hit).withColumn("_pick", F.when(F.col("_hit"), pick))
    words = vocab.select(F.col("id").alias("_pick"), F.col("token").alias("_new"))
    # only replaced positions are joined, so the others never meet on one empty key
    joined = drawn.where("_hit").join(words, "_pick", "left").unionByName(drawn.where("not _hit").withColumn("_new", F.lit(None).cast("string")))
    return joined.select(
        "doc_id", "field", F.col("fpos").cast("int").alias("pos"), "token",
        F.when(F.col("_hit"), F.col("_new")).otherwise(F.col("token")).alias("new_token"),
    )


def tfidf_word_replacement(spark: SparkSession, folder: str, profile: str = "amazon-2",
                           p: float = 0.3, seed: int = 13) -> DataFrame:
    """Replace uninformative words more often, drawing replacements by TF-IDF gap weight."""
    positions, n = _positions(spark, folder, profile)
    stats = materialize(aug.term_statistics(positions, n))
    probs = aug.replace_probability(positions, stats, p)
    key = (F.col("doc_id"), F.col("pos"))
    hit = uniform(seed, "tfidf-hit", *key) < F.least(F.col("prob"), F.lit(1.0))
    drawn = probs.withColumn("_hit", hit)
    m = stats.agg(F.max("mass")).first()[0] or 0.0
    weights = stats.select("token", (F.lit(m) - F.col("mass")).alias("weight"))
    to_draw = drawn.where(F.col("_hit")).withColumn("_u", uniform(seed, "tfidf-pick", *key))
    picked = aug.weighted_draw(to_draw, weights, "_u", "_new")
    kept = drawn.where(~F.col("_hit")).withColumn("_new", F.col("token"))
    picked = picked.withColumn("_new", F.coalesce("_new", "token"))  # all words weigh nothing: they stay
    both = picked.select("doc_id", "pos", "token", "_new").unionByName(kept.select("doc_id", "pos", "token", "_new"))
    return both.select("doc_id", F.col("pos").cast("int"), "token", F.col("_new").alias("new_token"))


# ------------------------------------------------------------- paraphrases

def _trim(col: F.Column) -> F.Column:
    return strip_ws(col)


def substitute_paraphrases(d: DataFrame, para: DataFrame, temperature: float, copy: int,
                           min_len: int = 10, max_change: float = 0.5) -> DataFrame:
    """(doc_id, field, original, new_text, replaced) for text_a and non-null titles."""
    fields = d.select("doc_id", F.lit("text_a").alias("field"), tx.nz("text").alias("original")).unionByName(
        d.where(F.col("title").isNotNull()).select("doc_id", F.lit("text_b").alias("field"), F.col("title").alias("original"))
    )
    chosen = para.where((F.col("temperature") == temperature) & (F.col("copy") == copy)).select(
        "doc_id", "field", _trim(F.col("text")).alias("_p")
    )
    j = fields.join(chosen, ["doc_id", "field"], "left")
    lo, lp = F.length("original"), F.length("_p")
    use = F.col("_p").isNotNull() & (lo >= min_len) & (lp >= min_len) & (F.abs(lp - lo) <= F.lit(max_change) * lo)
    return j.select(
        "doc_id", "field", "original",
        F.when(use, F.col("_p")).otherwise(F.col("original")).alias("new_text"),
        use.alias("replaced"),
    )


def paraphrase_substitution(spark: SparkSession, folder: str, temperature: float = 0.9, copy: int = 0,
                            report: dict | None = None) -> DataFrame:
    para = read_distinct(spark, folder, "paraphrases")
    out = substitute_paraphrases(docs(spark, folder), para, temperature, copy).drop("original")
    if report is not None:
        report["replaced_share"] = out.agg(F.avg(F.col("replaced").cast("double"))).first()[0]
    return out


def _encode_fields(df: DataFrame, key: list[str], a_col: str, b_col: str, vocab: DataFrame, ids: dict, L: int,
                   prefix: str) -> DataFrame:
    """WordPiece-encode two text fields into a fixed-length example."""
    w = tx.with_words(df.select(*key, a_col, b_col), a_col, "_wa", lower=True)
    w = tx.with_words(w, b_col, "_wb", lower=True)
    ab = encode_two_fields(w, key, "_wa", "_wb", vocab, ids["[UNK]"])
    cols = layout(F.col("a_ids"), F.col("b_ids"), L, ids["[CLS]"], ids["[SEP]"], sep_type=1)
    return ab.select(*key, *[c.alias(f"{prefix}{n}") for n, c in cols.items()])


def build_supervised_shards(spark: SparkSession, folder: str, profile: str = "amazon-2", size: int = 20,
                            L: int = 128, max_records: int = 4096, out: str | None = None,
                            seed: int = 17) -> DataFrame:
    """Balanced labelled subset, encoded to length L, written as shuffled capped shards."""
    out = out or dataset_path(spark, folder, "build_supervised_shards", profile)
    subset = balanced_label_subset(spark, folder, profile, size, with_text=True)
    d = profile_docs(spark, folder, profile).join(subset.select("doc_id", "order"), "doc_id")
    vocab = text_vocab(spark, folder)
    ids = special_ids(vocab)
    enc = _encode_fields(d.select("doc_id", tx.nz("text").alias("a"), F.col("title").alias("b")),
                         ["doc_id"], "a", "b", vocab, ids, L, "")
    labels = PROFILE_LABELS[profile]
    lid = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col("label")).cast("int") - 1
    full = enc.join(d.select("doc_id", "order", lid.alias("label_id")), "doc_id")
    ranked = global_rank(full.withColumn("_u", uniform(seed, "shard-order", F.col("doc_id"))), ["_u", "doc_id"], "_r")
    sharded = ranked.withColumn("shard", F.floor(F.col("_r") / max_records).cast("int"))
    cols = ["doc_id", "order", "label_id", "input_ids", "input_mask", "input_type_ids", "shard"]
    (sharded.repartitionByRange("shard", "_r").sortWithinPartitions("_r").select(*cols)
     .write.mode("overwrite").option("maxRecordsPerFile", max_records).parquet(f"{out}/shards"))
    spark.createDataFrame([(i, lab) for i, lab in enumerate(labels)], "label_id int, label string") \
        .coalesce(1).write.mode("overwrite").parquet(f"{out}/labels")
    return spark.read.parquet(f"{out}/shards").select(*cols)


def build_augmented_pairs(spark: SparkSession, folder: str, temperature: float = 0.9, copies: int = 1,
                          L: int = 128, workers: int = 4, out: str | None = None,
                          report: dict | None = None) -> DataFrame:
    """Encode each unlabelled document with its paraphrased copies, written by policy and copy."""
    policy = f"bt-{temperature}"
    out = out or dataset_path(spark, folder, "build_augmented_pairs", policy)
    d = docs(spark, folder).where(F.col("label") == UNSUP)
    para = read_distinct(spark, folder, "paraphrases")
    vocab = text_vocab(spark, folder)
    ids = special_ids(vocab)
    pairs = None
    for c in range(copies):
        sub = substitute_paraphrases(d, para, temperature, c)
        wide = sub.groupBy("doc_id").agg(
            F.max(F.when(F.col("field") == "text_a", F.col("new_text"))).alias("a"),
            F.max(F.when(F.col("field") == "text_b", F.col("new_text"))).alias("b"),
            F.max(F.when(F.col("field") == "text_a", F.col("replaced"))).alias("replaced_a"),
            F.max(F.when(F.col("field") == "text_b", F.col("replaced"))).alias("replaced_b"),
        ).withColumn("copy", F.lit(c))
        pairs = wide if pairs is None else pairs.unionByName(wide)
    # originals (copy -1) and every augmented copy share one encoding pass
    both = d.select("doc_id", F.lit(-1).alias("copy"), tx.nz("text").alias("a"), F.col("title").alias("b")).unionByName(
        pairs.select("doc_id", "copy", "a", "b"))
    enc = materialize(_encode_fields(both, ["doc_id", "copy"], "a", "b", vocab, ids, L, ""))
    ori = enc.where(F.col("copy") == -1).select(
        "doc_id", F.col("input_ids").alias("ori_input_ids"), F.col("input_mask").alias("ori_input_mask"))
    augd = enc.where(F.col("copy") >= 0).select(
        "doc_id", "copy", F.col("input_ids").alias("aug_input_ids"), F.col("input_mask").alias("aug_input_mask"))
    shards = worker_shards_of(d.select("doc_id"), workers)
    res = (
        augd.join(pairs.select("doc_id", "copy", "replaced_a"), ["doc_id", "copy"])
        .join(ori, "doc_id").join(shards, "doc_id")
        .withColumn("aug_op", F.lit(policy))
        .select("doc_id", "aug_op", F.col("copy").cast("int"), "replaced_a",
                F.col("ori_input_ids"), F.col("ori_input_mask"), F.col("aug_input_ids"), F.col("aug_input_mask"),
                "worker")
    )
    res.write.mode("overwrite").partitionBy("aug_op", "copy", "worker").parquet(out)
    back = spark.read.parquet(out)
    if report is not None:
        fields = pairs.select(F.explode(F.array("replaced_a", "replaced_b")).alias("replaced"))
        report["replaced_share"] = fields.agg(F.avg(F.col("replaced").cast("double"))).first()[0]
    return back.select("doc_id", "aug_op", F.col("copy").cast("int"), "replaced_a", "ori_input_ids",
                       "ori_input_mask", "aug_input_ids", "aug_input_mask")


def worker_shards_of(d: DataFrame, workers: int) -> DataFrame:
    tot: dict = {}
    ranked = global_rank(d, ["doc_id"], "_r", totals=tot)
    n = tot["rows"]
    q, rem = divmod(n, workers)
    big = (q + 1) * rem
    r = F.col("_r")
    shard = F.when(r < big, F.floor(r / (q + 1))).otherwise(F.lit(rem) + F.floor((r - big) / max(q, 1)))
    return ranked.select("doc_id", shard.cast("int").alias("worker"))


def write_shuffled_shards(spark: SparkSession, folder: str, max_records: int = 4096, out: str | None = None,
                          seed: int = 19) -> DataFrame:
    """Write paraphrase records in keyed random order into capped files per policy and copy."""
    out = out or dataset_path(spark, folder, "write_shuffled_shards")
    para = read_distinct(spark, folder, "paraphrases")
    rec = para.withColumn("aug_op", F.concat(F.lit("bt-"), F.format_number("temperature", 1)))
    rec = rec.withColumn("_u", uniform(seed, "shuffle", F.col("doc_id"), F.col("field"), F.col("temperature"), F.col("copy")))
    # range partitions on (folder, draw): a large folder is spread over many tasks, and each
    # task writes its slice in draw order into files capped at max_records
    (rec.repartitionByRange("aug_op", "copy", "_u").sortWithinPartitions("aug_op", "copy", "_u").drop("_u")
     .write.mode("overwrite").option("maxRecordsPerFile", max_records).partitionBy("aug_op", "copy").parquet(out))
    back = spark.read.parquet(out).withColumn("file", F.col("_metadata.file_name"))
    return back.select("doc_id", "field", "temperature", F.col("copy").cast("int"), "aug_op", "file")


def augmented_copy_check(spark: SparkSession, folder: str, policies: str = "bt-0.9", copies: int = 2,
                         path: str | None = None) -> DataFrame:
    """Distinct copies below ``copies`` found per policy; fails unless each has more than 90%."""
    if path is None:
        raise ValueError("augmented_copy_check needs the folder of augmented-pair files")
    wanted = policies.split("+")
    files = (
        spark.read.parquet(path)
        .where(F.col("aug_op").isin(wanted) & (F.col("copy") < copies))
        .select("aug_op", "copy").distinct()
    )
    found = files.groupBy("aug_op").agg(F.count(F.lit(1)).alias("found"))
    req = spark.createDataFrame([(p,) for p in wanted], "aug_op string")
    res = req.join(found, "aug_op", "left").select(
        "aug_op", F.lit(copies).alias("requested"), F.coalesce("found", F.lit(0)).cast("int").alias("found"),
    ).withColumn("ok", F.col("found") > F.lit(0.9 * copies))
    short = [f"{r['aug_op']} ({r['found']} of {copies})" for r in res.where(~F.col("ok")).orderBy("aug_op").collect()]
    if short:
        raise RuntimeError(f"too few augmented copies: {', '.join(short)}")
    return res


def mixed_training_batches(spark: SparkSession, folder: str, steps: int = 10, batch: int = 8, ratio: int = 3,
                           seed: int = 23) -> DataFrame:
    """Per step, B labelled and B * ratio unlabelled rows; each side cycles through fresh permutations."""
    d = profile_docs(spark, folder, "imdb")
    sides = {
        "sup": (d.where((F.col("split") == "train") & F.col("label").isin("pos", "neg")).select("doc_id"), batch),
        "unsup": (d.where(F.col("label") == UNSUP).select("doc_id"), batch * ratio),
    }
    result = None
    for side, (rows, per_step) in sides.items():
        n = rows.count()
        if n == 0:
            continue
        need = steps * per_step
        passes = (need + n - 1) // n
        perm = rows.withColumn("_pass", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))))
        perm = perm.withColumn("_u", uniform(seed, side, F.col("_pass"), F.col("doc_id")))
        perm = ordered_scan(perm, ["_pass", "_u", "doc_id"], segment_cols=["_pass"], rank="_i")
        slots = spark.range(need).select(
            F.col("id").alias("slot"),
            F.floor(F.col("id") / per_step).alias("step"),
            F.floor(F.col("id") / n).alias("_pass"),
            (F.col("id") % n).alias("_i"),
        )
        part = slots.join(perm.select("_pass", "_i", "doc_id"), ["_pass", "_i"]).select(
            F.col("step").cast("long"), F.lit(side).alias("side"), F.col("slot").cast("long"), "doc_id"
        )
        result = part if result is None else result.unionByName(part)
    return result


#: Examples that each profile should have in its train and dev splits.
DECLARED_SIZES = {
    "imdb": (25_000, 25_000), "yelp-2": (560_000, 38_000), "yelp-5": (650_000, 50_000),
    "amazon-2": (3_600_000, 400_000), "amazon-5": (3_000_000, 650_000), "dbpedia": (560_000, 70_000),
}


def profile_size_check(spark: SparkSession, folder: str, sizes: dict[str, tuple[int, int]] = DECLARED_SIZES, strict: bool = False) -> DataFrame:
    """Examples found per declared profile in its train and dev splits, against the declared numbers.

    Unlabelled examples don't count, all others do.  With ``strict`` the job fails and names
    each train split whose size differs.
    """
    declared = spark.createDataFrame([(p, split, n) for p, both in sizes.items() for split, n in zip(("train", "dev"), both)], "profile string, split string, expected long")
    found = (read_table(spark, folder, "review_docs").where(~F.coalesce(F.col("label") == UNSUP, F.lit(False)))
             .groupBy("profile", "split").agg(F.count("*").alias("found")))
    out = declared.join(found, ["profile", "split"], "left").withColumn("found", F.coalesce("found", F.lit(0)))
    out = out.withColumn("ok", F.col("found") == F.col("expected"))
    wrong = out.where("split = 'train' and not ok").orderBy("profile").collect() if strict else []
    if wrong:
        raise ValueError("train splits of another size than declared: " + ", ".join(f"{r.profile} ({r.found} of {r.expected})" for r in wrong))
    return out


# ------------------------------------------------------------ file readers

PROFILE_LAYOUTS = PROFILE_LAYOUT


def read_corpus_files(spark: SparkSession, root: str, profiles: list[str] | None = None) -> DataFrame:
    """Read ``root/<profile>/split=<split>/`` corpus files in each profile's layout.

    Lines keep their file order (numbered without a single-task read), a
    headed layout skips its header, and fields parse with CSV quoting.
    Returns one row per data line: profile, split, line, label, text_a, text_b.
    """
    from seqtide.sources.tagged import read_numbered_lines

    result = None
    for profile in profiles or list(PROFILE_LAYOUT):
        layout = PROFILE_LAYOUT[profile]
        lines = read_numbered_lines(spark, f"{root}/{profile}/*/*")
        lines = lines.withColumn("split", F.regexp_extract("file", r"/split=([^/]+)/[^/]+$", 1))
        if layout == "tsv_content_label_id":
            schema, sep, skip = "content string, label string, id string", "\t", 1
        elif layout == "csv_label_text":
            schema, sep, skip = "label string, text string", ",", 0
        else:
            schema, sep, skip = "label string, title string, text string", ",", 0
        opts = {"sep": sep, "quote": '"', "escape": '"', "nullValue": "", "emptyValue": ""}
        parsed = lines.where(F.col("line_no") >= skip).withColumn("_v", F.from_csv("line", schema, opts))
        if layout == "tsv_content_label_id":
            text_a, text_b = F.col("_v.content"), F.lit(None).cast("string")
        elif layout == "csv_label_text":
            text_a, text_b = F.col("_v.text"), F.lit(None).cast("string")
        else:
            text_a, text_b = F.col("_v.text"), F.coalesce(F.col("_v.title"), F.lit(""))
        part = parsed.select(
            F.lit(profile).alias("profile"), "split", (F.col("line_no") - skip).cast("long").alias("line"),
            F.col("_v.label").alias("label"), F.coalesce(text_a, F.lit("")).alias("text_a"), text_b.alias("text_b"))
        result = part if result is None else result.unionByName(part)
    return result


def read_multiline_corpus(spark: SparkSession, root: str, profiles: list[str] | None = None) -> DataFrame:
    """Read ``root/<profile>/split=<split>/`` corpus files whose quoted fields hold line breaks.

    One row per record, however many lines it spans: ``profile``, ``split``, ``record``,
    ``label``, ``text_a`` (the text) and ``text_b`` (the title, null where the layout has
    none), character by character as written.
    """
    from seqtide.sources.quoted import read_quoted_records

    parts = []
    for profile in profiles or list(PROFILE_LAYOUT):
        tabbed, titled = PROFILE_LAYOUT[profile] == "tsv_content_label_id", PROFILE_LAYOUT[profile] == "csv_label_title_text"
        schema = "text string, label string, id string" if tabbed else "label string, title string, text string" if titled else "label string, text string"
        records = read_quoted_records(spark, f"{root}/{profile}/*/*", schema, "\t" if tabbed else ",", header=tabbed)
        parts.append(records.select(
            F.lit(profile).alias("profile"), F.regexp_extract("file", r"/split=([^/]+)/[^/]+$", 1).alias("split"), "record",
            "value.label", F.col("value.text").alias("text_a"), (F.col("value.title") if titled else F.lit(None).cast("string")).alias("text_b")))
    return reduce(DataFrame.unionByName, parts)


def read_document_folders(spark: SparkSession, root: str, splits: list[str] | None = None) -> DataFrame:
    """Documents stored one single-line file each under ``root/<split>/<label>/<name>``.

    Returns (split, label, id, content) with id the file name; missing split or
    label folders simply contribute nothing.
    """
    pattern = f"{root}/{{{','.join(splits)}}}/*/*" if splits else f"{root}/*/*/*"
    text = spark.read.text(pattern)
    # a scan passes over empty files, so the names come from its file listing
    listed = spark.createDataFrame([(name,) for name in text.inputFiles()], "_p string")
    read = text.select(F.col("value").alias("content"), F.col("_metadata.file_path").alias("_p"))
    plain = F.regexp_replace("_p", "^([a-z0-9]+):/+", "$1:/")  # the listing writes fewer slashes
    files = listed.withColumn("_p", plain).join(read.withColumn("_p", plain), "_p", "left").select(F.coalesce("content", F.lit("")).alias("content"), "_p")
    return files.select(
        F.regexp_extract("_p", r"/([^/]+)/[^/]+/[^/]+$", 1).alias("split"),
        F.regexp_extract("_p", r"/([^/]+)/[^/]+$", 1).alias("label"),
        F.regexp_extract("_p", r"/([^/]+)$", 1).alias("id"), "content")


def manifest_selection(spark: SparkSession, root: str, manifest: DataFrame, strict: bool = False,
                       report: dict | None = None) -> DataFrame:
    """Documents named in ``manifest (position, id)`` from ``root/<split>/<label>/<id>`` files.

    Missing label folders are simply absent from the listing; ``report`` gets the
    names without a file as a table and their number, which fails the job when ``strict``.
    """
    files = read_document_folders(spark, root).select("id", "label", "content")
    missing = manifest.join(files.select("id"), "id", "left_anti")
    n_missing = missing.count()
    if report is not None:
        report["missing"] = missing
        report["n_missing"] = n_missing
    if strict and n_missing:
        raise FileNotFoundError(f"{n_missing} manifest names have no file")
    return manifest.join(files, "id").select(F.col("position").cast("long"), "id", "label", "content")


ENCODED_SCHEMA = "user_id bigint, input_ids array<int>, input_mask array<int>"
PAIRED_SCHEMA = "doc_id bigint, " + ", ".join(f"{form}_{part} array<int>" for form in ("ori", "aug") for part in ("input_ids", "input_mask", "input_type_ids"))


def fixed_length_shards(spark: SparkSession, root: str, schema: str, length: int, report: dict | None = None) -> DataFrame:
    """Rows of encoded shards whose arrays all have the fixed length; the others are counted in ``report``.

    Shards are first read with merged schemas so that any shard whose columns
    or types differ fails the job instead of reading as nulls.
    """
    expected = _parse_datatype_string(schema)
    # a recursive look-up leaves out columns that only folder names hold
    found = spark.read.option("mergeSchema", "true").option("recursiveFileLookup", "true").parquet(root).schema
    if {f.name: f.dataType for f in found.fields} != {f.name: f.dataType for f in expected.fields}:
        raise ValueError(f"encoded shards do not match {schema}: {found.simpleString()}")
    rows = spark.read.schema(expected).parquet(root)
    arrays = [f.name for f in expected.fields if isinstance(f.dataType, ArrayType)]
    ok = F.forall(F.array(*[F.coalesce(F.array_size(c), F.lit(-1)) for c in arrays]), lambda n: n == length)
    if report is not None:
        report["wrong_length"] = rows.where(~ok).count()
    return rows.where(ok)


def encoded_set_scan(spark: SparkSession, root: str, length: int = 256, report: dict | None = None) -> DataFrame:
    """Users of an encoded labelled set, with the number of ids that aren't padding."""
    rows = fixed_length_shards(spark, root, ENCODED_SCHEMA, length, report)
    return rows.select("user_id", F.size(F.filter("input_ids", lambda x: x != 0)).cast("int").alias("n_real"))


def encoded_pair_scan(spark: SparkSession, root: str, length: int = 128, report: dict | None = None) -> DataFrame:
    """Original and augmented encodings of unlabelled documents, as consistency training reads them."""
    return fixed_length_shards(spark, root, PAIRED_SCHEMA, length, report)


def encoded_pair_sizes(spark: SparkSession, root: str, length: int = 256, report: dict | None = None) -> DataFrame:
    """Pairs in ``aug_op=<policy>/copy=<number>`` folders, with the number of ids of each side that aren't padding."""
    rows = encoded_pair_scan(spark, root, length, report)
    real = lambda c: F.size(F.filter(c, lambda x: x != 0)).cast("int")
    return rows.select("doc_id", F.col("aug_op").cast("string").alias("aug_op"), F.col("copy").cast("int").alias("copy"),
                       real("ori_input_ids").alias("n_ori"), real("aug_input_ids").alias("n_aug"))


# ---------------------------------------------------------- reference SQL
# DuckDB statements over the tables registered as views under their names.

CLEAN_WEB_TEXT_SQL = r"""
WITH t AS (SELECT doc_id, text, replace(replace(replace(text, '<br />', ' '), '&quot;', '"'), '<p>', ' ') AS t3
           FROM review_docs),
l AS (SELECT doc_id, text, CASE WHEN contains(t3, '<a href=')
        THEN replace(replace(regexp_replace(t3, '<a href=[^>]*>', '', 'g'), '<a href=', ''), '</a>', '')
        ELSE t3 END AS t4 FROM t)
SELECT doc_id, replace(replace(t4, '\n', ' '), '\', ' ') AS cleaned FROM l
"""

UNESCAPE_ENTITIES_SQL = r"""
SELECT doc_id, replace(replace(replace(replace(replace(replace(replace(replace(replace(text,
    '&quot;', '"'), '&amp;', '&'), '&lt;', '<'), '&gt;', '>'), '&nbsp;', ' '), '&ldquo;', chr(8220)),
    '&rdquo;', chr(8221)), '&mdash;', ''), chr(160), ' ') AS text
FROM review_docs
"""

FULL_TO_HALF_WIDTH_SQL = (
    "SELECT doc_id, translate(text, '" + "　" + "".join(chr(c) for c in range(0xFF01, 0xFF5F)).replace("'", "''")
    + "', '" + " " + "".join(chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)).replace("'", "''")
    + "') AS text FROM review_docs"
)

PRINTABLE_ASCII_ONLY_SQL = r"""
SELECT doc_id, regexp_replace(text, '[^\x09-\x0D\x20-\x7E]', '', 'g') AS text FROM review_docs
"""

SUPERVISION_FILTER_SQL = """
SELECT doc_id, profile, split, label FROM review_docs
WHERE NOT (profile = 'imdb' AND coalesce(label, '') = 'unsup' AND length(coalesce(text, '')) < 500)
  AND coalesce(label, '') <> 'unsup'
"""

EXAMPLE_GUIDS_SQL = """
SELECT doc_id, profile, split || '-' || coalesce(file_id, CAST(line_no AS VARCHAR)) AS guid FROM review_docs
"""

LOAD_VOCABULARY_SQL = r"""
SELECT vocab_name, regexp_replace(token, '^\s+|\s+$', '', 'g') AS token, CAST(max(line_no) AS INTEGER) AS id
FROM vocab_lines GROUP BY ALL
"""

WORKER_SHARDS_SQL = """
WITH r AS (SELECT doc_id, row_number() OVER (ORDER BY doc_id) - 1 AS r, count(*) OVER () AS n FROM review_docs),
p AS (SELECT *, n // 4 AS q, n % 4 AS rem FROM r)
SELECT doc_id,
       CAST(CASE WHEN r < (q + 1) * rem THEN r // (q + 1) ELSE rem + (r - (q + 1) * rem) // q END AS INTEGER) AS shard,
       CAST(CASE WHEN r < (q + 1) * rem THEN r % (q + 1) ELSE (r - (q + 1) * rem) % q END AS BIGINT) AS pos
FROM p
"""

PROFILE_SIZE_CHECK_SQL = f"""
WITH d(profile, split, expected) AS (VALUES {", ".join(f"('{p}', '{split}', {n})" for p, both in DECLARED_SIZES.items() for split, n in zip(("train", "dev"), both))}),
f AS (SELECT profile, split, count(*) AS found FROM review_docs WHERE label IS DISTINCT FROM 'unsup' GROUP BY ALL)
SELECT profile, split, expected, coalesce(found, 0) AS found, coalesce(found, 0) = expected AS ok FROM d LEFT JOIN f USING (profile, split)
"""
