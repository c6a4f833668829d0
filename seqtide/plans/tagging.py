"""Jobs over tagged corpora (``tagged_lines``), tagger scores (``tag_emissions``,
``tag_transitions``), pretrained vectors and the phrase dictionary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqtide.functions.draws import uniform
from seqtide.functions.labels import TAG_NAMES
from seqtide.functions.scores import first_argmax, softmax
from seqtide.functions.text import WS_RUN
from seqtide.functions.text import fold_digits as _fold
from seqtide.operators import tagging as tg
from seqtide.operators.vectors import lookup_with_fallback, parse_vectors, vector_forms
from seqtide.operators.vocab import broadcast_bounded, special_ids, vocab_table
from seqtide.plans.ordering import dealt, global_rank, materialize, ordered_scan, rank_within
from seqtide.session import dataset_path
from seqtide.sources.tables import read_table
from seqtide.sources.tagged import read_numbered_lines, tagged_sentences

SENT_KEYS = ["doc_id", "sent"]
#: Numbers in a line of the vector file.
VECTOR_DIM = 100


def sentences(spark: SparkSession, folder: str) -> DataFrame:
    return tagged_sentences(read_table(spark, folder, "tagged_lines"))


def valid_sentences(spark: SparkSession, folder: str) -> DataFrame:
    return sentences(spark, folder).where(F.col("valid"))


def fold_digits(spark: SparkSession, folder: str, lower: bool = False) -> DataFrame:
    return read_table(spark, folder, "tagged_lines").select("doc_id", "line_no", _fold("line", lower).alias("line"))


# ------------------------------------------------------------- vocabularies

def ranked_items(counts: DataFrame, item: str, first_id: int) -> DataFrame:
    """Ids from ``first_id`` by count descending, then item ascending (code point order)."""
    keyed = counts.withColumn("_neg", -F.col("freq"))
    ranked = global_rank(keyed, ["_neg", item], "_r")
    return ranked.select(item, (F.col("_r") + first_id).cast("int").alias("id"), "freq")


def reserved(spark: SparkSession, item: str) -> DataFrame:
    return spark.createDataFrame([("<PAD>", 0), ("<UNK>", 1)], f"{item} string, id int").withColumn(
        "freq", F.lit(None).cast("long"))


def char_tag_maps(sents: DataFrame) -> DataFrame:
    """(kind, item, id, freq) maps of characters and tags of training sentences."""
    train = sents.where(F.col("split") == "train")
    spark = sents.sparkSession
    chars = train.groupBy(F.col("token").alias("item")).agg(F.count(F.lit(1)).alias("freq"))
    tags = train.groupBy(F.col("tag").alias("item")).agg(F.count(F.lit(1)).alias("freq"))
    char_map = reserved(spark, "item").unionByName(ranked_items(chars, "item", 2))
    tag_map = ranked_items(tags, "item", 0)
    return char_map.withColumn("kind", F.lit("char")).unionByName(tag_map.withColumn("kind", F.lit("tag"))).select(
        "kind", "item", "id", "freq")


def _saved(spark: SparkSession, path: str, build) -> DataFrame:
    """Read a completed save at ``path`` or build, write and read it back."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    marker = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    if not marker.getFileSystem(conf).exists(marker):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def char_tag_vocabularies(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = out or dataset_path(spark, folder, "char_tag_vocabularies")
    return _saved(spark, out, lambda: char_tag_maps(valid_sentences(spark, folder)))


def extend_vocab_pretrained(spark: SparkSession, folder: str, every: bool = False) -> DataFrame:
    """Training tokens by frequency, extended by tokens that have a pretrained vector.

    Only dev and test tokens are added, or with ``every`` all pretrained tokens.
    """
    s = valid_sentences(spark, folder)
    counts = s.where(F.col("split") == "train").groupBy(F.col("token").alias("item")).agg(
        F.count(F.lit(1)).alias("freq"))
    pre = read_table(spark, folder, "vector_lines").select(
        F.try_element_at(F.array_remove(F.split("line", r"\s+", -1), ""), F.lit(1)).alias("_form")).where(
        F.col("_form").isNotNull()).distinct()
    cand = s.where(F.col("split").isin("dev", "test")).select(F.col("token").alias("item")).distinct().join(
        counts.select("item"), "item", "left_anti")
    forms = cand.select("item", F.explode(vector_forms(F.col("item"))).alias("_form"))
    added = (pre.select(F.col("_form").alias("item")).join(counts, "item", "left_anti") if every
             else forms.join(broadcast_bounded(pre), "_form", "left_semi").select("item").distinct())
    added = added.withColumn("freq", F.lit(0).cast("long"))
    ranked = ranked_items(counts.unionByName(added), "item", 2)
    return reserved(spark, "item").unionByName(ranked)


def token_ids_lookup(spark: SparkSession, folder: str, mode: str = "lenient") -> DataFrame:
    vocab = vocab_table(read_table(spark, folder, "vocab_lines"), "text")
    unk = special_ids(vocab)["[UNK]"]
    s = valid_sentences(spark, folder)
    j = s.join(broadcast_bounded(vocab), "token", "left")
    if mode == "strict":
        j = j.withColumn("id", F.when(F.col("id").isNull(), F.raise_error(
            F.concat(F.lit("token not in vocabulary: "), F.col("token")))).otherwise(F.col("id")))
    return j.select(*SENT_KEYS, "pos", "token", F.coalesce("id", F.lit(unk)).alias("token_id"),
                    F.col("id").isNull().alias("unknown"))


def mask_singletons(spark: SparkSession, folder: str, p: float = 0.5, seed: int = 29) -> DataFrame:
    train = valid_sentences(spark, folder).where(F.col("split") == "train")
    counts = materialize(train.groupBy("token").agg(F.count(F.lit(1)).alias("_c")))
    j = train.join(counts, "token")
    single = F.col("_c") == 1
    draw = uniform(seed, "singleton", F.col("doc_id"), F.col("sent"), F.col("pos"))
    return j.select(*SENT_KEYS, "pos", "token", single.alias("singleton"), (single & (draw < p)).alias("masked"))


# ---------------------------------------------------------------- schemes

def tag_scheme_iob2(spark: SparkSession, folder: str, report: dict | None = None) -> DataFrame:
    s = sentences(spark, folder)
    # few sentences are invalid: leaving them out moves no others
    bad = materialize(s.where(~(F.col("valid") & tg.valid_iob_tag(F.col("tag")))).select(*SENT_KEYS).distinct())
    good = s.select(*SENT_KEYS, "pos", "token", "tag").join(broadcast_bounded(bad), SENT_KEYS, "left_anti")
    if report is not None:
        report["invalid_sentences"] = bad.count()
    return tg.to_iob2(good, SENT_KEYS, "tag", "iob2").select(*SENT_KEYS, "pos", "token", "tag", "iob2")


def prepare_tagging_corpus(spark: SparkSession, folder: str, out: str | None = None,
                           report: dict | None = None) -> DataFrame:
    """Sentences validated and converted to IOBES, id-encoded with training maps.

    Writes the character and tag maps (reused when already saved), the
    encoded sentences per split, and the quarantined invalid sentences.
    """
    out = out or dataset_path(spark, folder, "prepare_tagging_corpus")
    s = sentences(spark, folder)
    ok = s.groupBy(*SENT_KEYS).agg(F.bool_and(F.col("valid") & tg.valid_iob_tag(F.col("tag"))).alias("_ok"))
    bad = materialize(ok.where(~F.col("_ok")).select(*SENT_KEYS))
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    # few sentences are invalid: leaving them out moves no others, and only tags travel to their neighbours
    good = s.select(*SENT_KEYS, "pos", "split", "token", "tag").join(bad, SENT_KEYS, "left_anti")
    iob2 = materialize(tg.to_iob2(good, SENT_KEYS, "tag", "_iob2").drop("tag"))
    conv = tg.to_iobes(iob2, SENT_KEYS, "_iob2", "iobes")
    conv = materialize(conv.select(*SENT_KEYS, "pos", "split", "token", F.col("iobes").alias("tag")))
    maps = _saved(spark, f"{out}/maps", lambda: char_tag_maps(conv))
    chars = maps.where(F.col("kind") == "char").select(F.col("item").alias("token"), F.col("id").alias("char_id"))
    tags = maps.where(F.col("kind") == "tag").select(F.col("item").alias("tag"), F.col("id").alias("tag_id"))
    enc = conv.join(broadcast_bounded(chars), "token", "left").join(broadcast_bounded(tags), "tag", "left")
    enc = enc.withColumn("char_id", F.coalesce("char_id", F.lit(1)))
    enc.write.mode("overwrite").partitionBy("split").parquet(f"{out}/encoded")
    if report is not None:
        report["quarantined"] = spark.read.parquet(f"{out}/quarantine").count()
    return spark.read.parquet(f"{out}/encoded").select(*SENT_KEYS, "pos", "split", "token", "tag", "char_id", "tag_id")


# ---------------------------------------------------------- rewriting

def rewrite_phrases(spark: SparkSession, folder: str) -> DataFrame:
    pairs_df = read_table(spark, folder, "rewrite_pairs")
    latest = pairs_df.groupBy("source").agg(F.max_by("target", "entry_no").alias("target"))
    s = dealt(valid_sentences(spark, folder).select(*SENT_KEYS, "pos", "token"), *SENT_KEYS)
    texts = s.groupBy(*SENT_KEYS).agg(F.array_sort(F.collect_list(F.struct("pos", "token"))).alias("_t")).select(
        *SENT_KEYS, F.array_join(F.transform("_t", lambda x: x["token"]), "").alias("text"))
    return tg.rewrite_texts(texts, SENT_KEYS, latest)


# ------------------------------------------------------------ vectors

def pretrained_vectors(spark: SparkSession, folder: str, dim: int = VECTOR_DIM) -> DataFrame:
    good, _ = parse_vectors(read_table(spark, folder, "vector_lines"), dim)
    return good


def vectors_of(spark: SparkSession, folder: str, tokens: DataFrame) -> DataFrame:
    """``token`` and ``vector`` of the tokens that occur: few, even if the vector file is large."""
    vec = pretrained_vectors(spark, folder).select("token", "vector")
    return materialize(vec.join(tokens.select("token").distinct(), "token", "left_semi"))


def sequence_embedding(spark: SparkSession, folder: str) -> DataFrame:
    s = valid_sentences(spark, folder)
    vec = vectors_of(spark, folder, s)
    return s.join(broadcast_bounded(vec), "token", "left").select(*SENT_KEYS, "pos", "token", "vector")


def sequence_pooling(spark: SparkSession, folder: str, mode: str = "mean", positions: list[int] | None = None) -> DataFrame:
    """One vector per sentence: the mean, first or last of its tokens' vectors.

    ``positions`` limits this to the tokens at these places of each sentence.
    """
    s = valid_sentences(spark, folder)
    sent_keys = s.select(*SENT_KEYS).distinct()
    vec = vectors_of(spark, folder, s)
    hits = (s if positions is None else s.where(F.col("pos").isin(positions))).join(broadcast_bounded(vec), "token")
    wide = F.col("vector").cast("array<double>")
    # plain sums add up in place, where a vector aggregate would sort every token together with its vector
    mean = F.array(*[F.sum(wide[k]) / F.count(F.lit(1)) for k in range(VECTOR_DIM)])
    pick = {"mean": mean, "first": F.min_by(wide, "pos"), "last": F.max_by(wide, "pos")}[mode]
    pooled = hits.groupBy(*SENT_KEYS).agg(F.count(F.lit(1)).cast("int").alias("n_found"), pick.alias("vector"))
    return sent_keys.join(pooled, SENT_KEYS, "left").select(*SENT_KEYS, F.coalesce("n_found", F.lit(0)).alias("n_found"), "vector")


def vectors_at(rows: DataFrame, places: DataFrame, vector: str = "scores") -> DataFrame:
    """The vectors at chosen places of each sentence, in the order of the list and as often as it names them.

    ``rows`` has ``sent_id``, ``pos`` and the vector; place p is a sentence's p-th row by
    ``pos``, from 0, whatever gaps ``pos`` has.  ``places`` has ``sent_id`` and an array
    ``places``.  A place beyond the sentence gets a null vector.
    """
    ranked = rank_within(rows.select("sent_id", "pos", F.col(vector).alias("vector")), ["sent_id"], ["pos"], "place")
    wanted = places.select("sent_id", F.posexplode("places").alias("slot", "place"))
    return wanted.join(ranked.withColumn("place", F.col("place").cast("int")), ["sent_id", "place"], "left").select("sent_id", "slot", "place", "vector")


def initial_embedding_table(spark: SparkSession, folder: str, report: dict | None = None) -> DataFrame:
    """Every character of the training texts and every pretrained token, with its id and pretrained vector.

    Characters of the lower-cased texts come by frequency, then tokens that only the vector
    file has; ids 0 and 1 are padding and the unknown token.  A vector is looked up by the
    token, its lower case, and its lower case with digits as zeros.  ``report`` gets the number
    of malformed vector lines, the tokens matched in each way, and the share covered.
    """
    texts = read_table(spark, folder, "entity_sents").where(F.col("split") == "train")
    chars = texts.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit("(?s)."), F.lit(0))).alias("item"))
    counts = chars.groupBy("item").agg(F.count("*").alias("freq"))
    lines = read_table(spark, folder, "vector_lines")
    first = lines.select(F.try_element_at(F.array_remove(F.split("line", WS_RUN, -1), ""), F.lit(1)).alias("item")).where("item is not null").distinct()
    added = first.join(counts, "item", "left_anti").withColumn("freq", F.lit(0).cast("long"))
    named = counts.unionByName(added).where(~F.col("item").isin("<PAD>", "<UNK>"))
    table = materialize(reserved(spark, "item").unionByName(ranked_items(named, "item", 2)).withColumnRenamed("item", "token"))
    vectors, bad = parse_vectors(lines)
    found = materialize(lookup_with_fallback(table.select("token"), vectors))
    if report is not None:
        matched = {r[0]: r[1] for r in found.groupBy("match").count().collect()}
        total = sum(matched.values())
        report.update(invalid_lines=bad.count(), matched=matched, covered_share=1 - matched.get("none", 0) / total)
    return table.join(found, "token").select("token", "id", "freq", "vector")


# ------------------------------------------------------- emission tables

def emissions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tag_emissions")


def gold_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Emission rows of sentences whose gold tags are all present."""
    e = emissions(spark, folder)
    gold_ok = e.groupBy("sent_id").agg(F.bool_and(F.col("gold_tag").isNotNull()).alias("_ok"))
    return e.join(gold_ok.where("_ok"), "sent_id", "left_semi")


def labelled_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Emission rows with a gold tag, also those of partly labelled sentences."""
    return emissions(spark, folder).where(F.col("gold_tag").isNotNull())


def _by_place(tagged: DataFrame) -> DataFrame:
    """``pos`` kept as ``_at`` and replaced by the row's place in its sentence, as positions may have gaps."""
    placed = rank_within(tagged, ["sent_id"], ["pos"], "_place")
    return materialize(placed.withColumnsRenamed({"pos": "_at", "_place": "pos"}))


def _name(c: F.Column) -> F.Column:
    return F.element_at(tg.tag_names_array(), c + 1)


def tag_scheme_back_to_iob2(spark: SparkSession, folder: str) -> DataFrame:
    g = labelled_tokens(spark, folder).withColumn("iobes", _name(F.col("gold_tag")))
    return g.select("sent_id", "pos", "iobes", tg.iobes_to_iob2(F.col("iobes")).alias("iob2"))


def tag_scheme_iobes(tagged: DataFrame) -> DataFrame:
    """IOB2 tags ``(sent_id, pos, iob2)`` rewritten to IOBES."""
    return tg.to_iobes(_by_place(tagged), ["sent_id"], "iob2", "iobes").select("sent_id", F.col("_at").alias("pos"), "iob2", "iobes")


def tag_chunk_spans(spark: SparkSession, folder: str) -> DataFrame:
    g = _by_place(labelled_tokens(spark, folder).select("sent_id", "pos", _name(F.col("gold_tag")).alias("tag")))
    return tg.chunk_spans(g, ["sent_id"], "tag", at="_at")


def length_bucketed_batches(spark: SparkSession, folder: str, batch_size: int = 20) -> DataFrame:
    lens = emissions(spark, folder).groupBy("sent_id").agg(F.count(F.lit(1)).cast("int").alias("length"))
    ranked = global_rank(lens, ["length", "sent_id"], "_i")
    b = ranked.withColumn("batch_id", F.floor(F.col("_i") / batch_size).cast("long"))
    return b.withColumn("batch_len", F.max("length").over(Window.partitionBy("batch_id"))).select(
        "sent_id", "length", "batch_id", "batch_len")


def attention_pooling(spark: SparkSession, folder: str, mask: DataFrame | None = None) -> DataFrame:
    """Softmax(max score)-weighted sum of each sentence's score vectors.

    Two partial-aggregate passes (the sentence maximum, then weighted sums per
    dimension), so even a very long sentence is combined map-side.
    """
    e = emissions(spark, folder).withColumn("_s", F.array_max("scores"))
    if mask is not None:
        e = e.join(mask.select("sent_id", "pos"), ["sent_id", "pos"], "left_anti")
    mx = e.groupBy("sent_id").agg(F.max("_s").alias("_m"))
    w = e.join(mx, "sent_id").withColumn("_w", F.exp(F.col("_s") - F.col("_m")))
    z = w.groupBy("sent_id").agg(F.sum("_w").alias("_z"))
    dims = w.select("sent_id", "_w", F.posexplode("scores").alias("k", "v")).groupBy("sent_id", "k").agg(
        F.sum(F.col("_w") * F.col("v")).alias("_a"))
    pooled = dims.join(z, "sent_id").groupBy("sent_id").agg(
        F.array_sort(F.collect_list(F.struct("k", (F.col("_a") / F.col("_z")).alias("x")))).alias("_p"))
    return pooled.select("sent_id", F.transform("_p", lambda x: x["x"]).alias("pooled"))


def _transitions(spark: SparkSession, folder: str):
    return tg.transition_matrix(read_table(spark, folder, "tag_transitions"))


def decode_best_tag_paths(spark: SparkSession, folder: str) -> DataFrame:
    return tg.best_paths(emissions(spark, folder), _transitions(spark, folder))


def tag_path_loss(spark: SparkSession, folder: str) -> DataFrame:
    per = tg.path_losses(gold_sentences(spark, folder), _transitions(spark, folder))
    mean = per.agg(F.avg("loss").alias("loss")).select(
        F.lit(None).cast("long").alias("sent_id"), F.lit(None).cast("double").alias("gold_score"),
        F.lit(None).cast("double").alias("log_partition"), "loss")
    return per.unionByName(mean)


def _f1_table(gold: DataFrame, pred: DataFrame, keys: list[str]) -> DataFrame:
    """n_gold, n_pred, n_correct, precision, recall, f1 per type and 'ALL'."""
    k = [*keys, "start", "end", "type"]
    correct = gold.join(pred, k, "left_semi")

    def per_type(df, name):
        return df.groupBy("type").agg(F.count(F.lit(1)).alias(name))

    t = per_type(gold, "n_gold").join(per_type(pred, "n_pred"), "type", "full").join(
        per_type(correct, "n_correct"), "type", "left")
    t = t.select("type", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_gold", "n_pred", "n_correct")])
    all_row = t.agg(*[F.sum(c).cast("long").alias(c) for c in ("n_gold", "n_pred", "n_correct")]).select(
        F.lit("ALL").alias("type"), "n_gold", "n_pred", "n_correct")
    t = t.unionByName(all_row)
    p = F.coalesce(F.try_divide(F.col("n_correct"), F.col("n_pred")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("n_correct"), F.col("n_gold")), F.lit(0.0))
    f = F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))
    return t.select("type", "n_gold", "n_pred", "n_correct", p.cast("double").alias("precision"),
                    r.cast("double").alias("recall"), f.cast("double").alias("f1"))


def raw_chunks(df: DataFrame, tag: str, outside: str = "O") -> DataFrame:
    """Raw scoring mode: every token not tagged ``outside`` is a one-token chunk of its type."""
    return df.where(F.col(tag) != outside).select(
        "sent_id", F.col("pos").alias("start"), (F.col("pos") + 1).alias("end"),
        F.when(F.instr(tag, "-") > 0, F.regexp_extract(tag, r"^[^-]*-(.*)$", 1)).otherwise(F.col(tag)).alias("type"))


def chunk_f1_report(spark: SparkSession, folder: str, raw: bool = False, outside: str = "O") -> DataFrame:
    """Exact-match chunk precision, recall and F1 per type and overall, with token accuracy.

    ``raw`` scores every non-``outside`` token as a chunk of its own.
    """
    g = gold_sentences(spark, folder).withColumns({
        "gold": _name(F.col("gold_tag")),
        "pred": _name(first_argmax("scores") - 1),
    })
    if raw:
        gold, pred = raw_chunks(g, "gold", outside), raw_chunks(g, "pred", outside)
    else:
        gold = tg.chunk_spans(g, ["sent_id"], "gold")
        pred = tg.chunk_spans(g, ["sent_id"], "pred")
    acc = g.agg(F.avg((F.col("gold") == F.col("pred")).cast("double")).alias("accuracy")).first()[0]
    table = _f1_table(gold, pred, ["sent_id"])
    return table.withColumn("accuracy", F.when(F.col("type") == "ALL", F.lit(acc)).cast("double"))


def token_focal_loss_report(spark: SparkSession, folder: str, gamma: float = 2.0, alpha: list[float] | None = None, eps: float = 1e-7) -> DataFrame:
    """Mean focal loss of the tokens of each gold tag, and of ``ALL`` tokens.

    ``alpha`` weighs the tags, 1 each by default.  Tokens with a null or NaN score are left out.
    """
    usable = F.col("gold_tag").isNotNull() & ~F.exists("scores", lambda x: x.isNull() | F.isnan(x))
    p = F.least(F.greatest(F.element_at(softmax("scores"), F.col("gold_tag") + 1), F.lit(eps)), F.lit(1 - eps))
    weight = F.element_at(F.array(*[F.lit(float(a)) for a in alpha or [1.0] * len(TAG_NAMES)]), F.col("gold_tag") + 1)
    lost = emissions(spark, folder).where(usable).select(_name(F.col("gold_tag")).alias("tag"), (-weight * F.pow(1 - p, gamma) * F.log(p)).alias("loss"))
    sums = lost.groupBy("tag").agg(F.count("*").alias("n"), F.sum("loss").alias("loss"))
    # each tag's sum counts for itself and for all
    both = sums.withColumn("tag", F.explode(F.array("tag", F.lit("ALL"))))
    return both.groupBy("tag").agg(F.sum("n").alias("n"), F.sum("loss").alias("loss")).withColumn("loss", F.col("loss") / F.col("n"))


def decoded_chunk_f1(spark: SparkSession, folder: str) -> DataFrame:
    g = gold_sentences(spark, folder)
    paths = tg.best_paths(g, _transitions(spark, folder))
    both = g.join(paths, ["sent_id", "pos"]).withColumns({
        "gold": _name(F.col("gold_tag")), "pred": _name(F.col("tag_id"))})
    gold = tg.entity_runs(both, ["sent_id"], "gold", one_type=True)
    pred = tg.entity_runs(both, ["sent_id"], "pred", one_type=True)
    return _f1_table(gold, pred, ["sent_id"])


def entity_records(tagged: DataFrame) -> DataFrame:
    """Per sentence ``(sent_id, token, pos, tag)``, the list of entity records by start."""
    spans = tg.entity_runs(tagged, ["sent_id"], "tag")
    text = tagged.groupBy("sent_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "token"))), lambda x: x["token"]), "")
        .alias("_text"))
    recs = spans.join(text, "sent_id").select(
        "sent_id", "start", F.struct(
            F.expr("substring(_text, start + 1, `end` - start)").alias("word"),
            F.col("start").cast("int").alias("start"), F.col("end").cast("int").alias("end"),
            F.col("type").alias("type")).alias("rec"))
    grouped = recs.groupBy("sent_id").agg(F.array_sort(F.collect_list(F.struct("start", "rec"))).alias("_r"))
    all_sents = tagged.select("sent_id").distinct()
    out = all_sents.join(grouped, "sent_id", "left").select(
        "sent_id", F.coalesce(F.transform("_r", lambda x: x["rec"]),
                              F.array().cast("array<struct<word:string,start:int,end:int,type:string>>")).alias("entities"))
    return out.select("sent_id", F.size("entities").cast("int").alias("n"), "entities")


def prediction_lines(tagged: DataFrame) -> DataFrame:
    """'token gold pred' lines per sentence in order, a blank line after each; global line_no."""
    per = tagged.groupBy("sent_id").agg(F.count(F.lit(1)).alias("_n"))
    off = ordered_scan(per.withColumn("_k", F.col("_n") + 1), ["sent_id"], counters={"_off": F.col("_k")})
    body = tagged.join(off.select("sent_id", "_off"), "sent_id").select(
        (F.col("_off") + F.col("pos")).cast("long").alias("line_no"),
        F.concat_ws(" ", "token", "gold", "pred").alias("line"))
    blanks = off.select((F.col("_off") + F.col("_n")).cast("long").alias("line_no"), F.lit("").alias("line"))
    return body.unionByName(blanks)


def write_tagged_predictions(tagged: DataFrame, out: str) -> DataFrame:
    lines = prediction_lines(tagged)
    lines.orderBy("line_no").coalesce(1).select("line").write.mode("overwrite").text(out)
    return lines


def read_tag_prediction_file(spark: SparkSession, path: str, delimiter: str | None = None) -> DataFrame:
    """Read 'token ... gold pred' lines into sentences; fails on inconsistent field counts."""
    lines = read_numbered_lines(spark, path)
    sep = r"\s+" if delimiter is None else delimiter
    fields = F.array_remove(F.split(F.trim(F.col("line")), sep, -1), "") if delimiter is None else F.split(F.col("line"), sep, -1)
    lines = lines.withColumn("_f", fields)
    boundary = (F.size("_f") == 0) | F.col("line").startswith("-X-") | (F.trim(F.col("line")) == "")
    scanned = ordered_scan(lines.withColumn("_b", boundary.cast("int")), ["file", "line_no"], counters={"_g": F.col("_b")})
    body = scanned.where(F.col("_b") == 0)
    counts = body.agg(F.min(F.size("_f")).alias("lo"), F.max(F.size("_f")).alias("hi")).first()
    if counts["lo"] is not None and (counts["lo"] != counts["hi"] or counts["lo"] < 3):
        raise ValueError(f"token lines have {counts['lo']}..{counts['hi']} fields; need one count of 3 or more")
    sents = body.groupBy("file", "_g").agg(F.min("line_no").alias("_first"))
    numbered = ordered_scan(sents, ["file", "_g"], rank="sent")
    j = body.join(numbered, ["file", "_g"])
    return j.select(
        F.col("sent").cast("long"), (F.col("line_no") - F.col("_first")).cast("int").alias("pos"),
        F.element_at("_f", 1).alias("token"), F.element_at("_f", -2).alias("gold"), F.element_at("_f", -1).alias("pred"))


TAG_NAME_LIST = TAG_NAMES


# ---------------------------------------------------------- reference SQL
# DuckDB statements over the tables registered as views under their names.

_NAMES_SQL = "[" + ", ".join(f"'{n}'" for n in TAG_NAMES) + "]"

LENGTH_BUCKETED_BATCHES_SQL = """
WITH l AS (SELECT sent_id, CAST(count(*) AS INTEGER) AS length FROM tag_emissions GROUP BY sent_id),
r AS (SELECT *, (row_number() OVER (ORDER BY length, sent_id) - 1) // 20 AS batch_id FROM l)
SELECT sent_id, length, CAST(batch_id AS BIGINT) AS batch_id,
       CAST(max(length) OVER (PARTITION BY batch_id) AS INTEGER) AS batch_len
FROM r
"""

TAG_SCHEME_BACK_TO_IOB2_SQL = f"""
WITH n AS (SELECT sent_id, pos, ({_NAMES_SQL})[gold_tag + 1] AS iobes FROM tag_emissions WHERE gold_tag IS NOT NULL)
SELECT sent_id, pos, iobes,
       CASE WHEN iobes LIKE 'S-%' THEN 'B-' || substr(iobes, 3)
            WHEN iobes LIKE 'E-%' THEN 'I-' || substr(iobes, 3) ELSE iobes END AS iob2
FROM n
"""

TOKEN_FOCAL_LOSS_REPORT_SQL = f"""
WITH t AS (SELECT {_NAMES_SQL}[gold_tag + 1] AS tag, least(greatest(exp(scores[gold_tag + 1] - list_max(scores))
             / list_sum(list_transform(scores, lambda x: exp(x - list_max(scores)))), 1e-7), 1 - 1e-7) AS p
           FROM tag_emissions WHERE gold_tag IS NOT NULL AND len(list_filter(scores, lambda x: x IS NULL OR isnan(x))) = 0)
SELECT coalesce(tag, 'ALL') AS tag, count(*) AS n, avg(-((1 - p) ** 2) * ln(p)) AS loss FROM t GROUP BY GROUPING SETS ((tag), ()) HAVING count(*) > 0
"""
