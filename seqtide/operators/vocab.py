"""Vocabularies, token-id lookup and WordPiece encoding.

Vocabulary files are small, fixed tables; every join to one broadcasts it only
after checking its size (``broadcast_bounded``), and falls back to a
shuffle join beyond the bound.  Per-document work stays in long form: tokens
are exploded with their positions, joined, and regrouped in position order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqtide.functions.text import PY_WS
from seqtide.plans.ordering import materialize

# Most bytes of values broadcast to every executor; bigger tables are joined by shuffle.
BROADCAST_MAX_BYTES = 128 << 20

SPECIAL_TOKENS = ["[CLS]", "[SEP]", "[UNK]"]


def value_bytes(df: DataFrame) -> Column:
    """Bytes of a row's values: eight for each column and each entry of an array, and the length of a text."""
    size = {"string": F.octet_length, "array": lambda c: F.size(c) * 8}
    wide = [F.when(F.col(f.name).isNotNull(), size[f.dataType.typeName()](f.name)).otherwise(0) for f in df.schema if f.dataType.typeName() in size]
    return sum(wide, F.lit(8 * len(df.columns))).cast("long")


def broadcast_bounded(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast ``df`` when its values take at most ``max_bytes``.

    For fixed input tables (vocabularies, vector files, dictionaries), whose
    size is a cheap scan.  Tables derived by aggregation are joined plainly:
    adaptive execution measures their shuffle output and switches to a
    broadcast join only when it is small.
    """
    total = df.agg(F.sum(value_bytes(df))).first()[0] or 0
    return F.broadcast(df) if total <= max_bytes else df


def strip_ws(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, f"^[{PY_WS}]+|[{PY_WS}]+$", "")


def load_vocabulary(lines: DataFrame, require: list[str] | None = SPECIAL_TOKENS) -> DataFrame:
    """(vocab_name, token, id): id is the line number; a repeated token keeps its last line.

    Fails when a vocabulary lacks one of the ``require`` tokens.
    """
    vocab = (
        lines.select("vocab_name", strip_ws("token").alias("token"), "line_no")
        .groupBy("vocab_name", "token")
        .agg(F.max("line_no").cast("int").alias("id"))
    )
    if require:
        have = (
            vocab.where(F.col("token").isin(require))
            .groupBy("vocab_name").agg(F.count_distinct("token").alias("k"))
        )
        names = [r[0] for r in lines.select("vocab_name").distinct().collect()]
        complete = {r["vocab_name"] for r in have.where(F.col("k") == len(require)).collect()}
        missing = sorted(set(names) - complete)
        if missing:
            raise ValueError(f"vocabulary {missing} lacks one of {require}")
    return vocab


def vocab_table(lines: DataFrame, name: str) -> DataFrame:
    """token -> id of one vocabulary."""
    return load_vocabulary(lines.where(F.col("vocab_name") == name), require=SPECIAL_TOKENS).select("token", "id")


def special_ids(vocab: DataFrame) -> dict[str, int]:
    rows = vocab.where(F.col("token").isin(SPECIAL_TOKENS + ["[PAD]", "[MASK]"])).collect()
    return {r["token"]: r["id"] for r in rows}


def lookup_ids(df: DataFrame, keys: list[str], tokens: str, vocab: DataFrame, unk_id: int | None,
               out: str, keep: list[str] | None = None, unknown_flags: str | None = None) -> DataFrame:
    """Map the token array ``tokens`` to ids, keeping order; unknown tokens get ``unk_id``.

    Rows with an empty array keep an empty id array.  ``keep`` columns are
    carried through the regrouping.
    """
    keep = [c for c in (keep or []) if c not in keys]
    exploded = df.select(*keys, *keep, F.posexplode_outer(tokens).alias("_pos", "_tok"))
    joined = exploded.join(broadcast_bounded(vocab.withColumnRenamed("token", "_tok")), "_tok", "left")
    idcol = F.coalesce(F.col("id"), F.lit(unk_id)) if unk_id is not None else F.col("id")
    aggs = [F.array_sort(F.collect_list(F.when(F.col("_pos").isNotNull(), F.struct(
        F.col("_pos").alias("p"), idcol.alias("i"), F.col("id").isNull().alias("u"))))).alias("_pairs")]
    aggs += [F.first(c).alias(c) for c in keep]
    grouped = joined.groupBy(*keys).agg(*aggs)
    res = grouped.withColumn(out, F.transform("_pairs", lambda x: x["i"]))
    if unknown_flags:
        res = res.withColumn(unknown_flags, F.transform("_pairs", lambda x: x["u"]))
    return res.drop("_pairs")


def wordpiece_table(words: DataFrame, vocab: DataFrame, max_chars: int = 100,
                    unk: str = "[UNK]") -> DataFrame:
    """Greedy longest-match subword pieces for each distinct word.

    Input: a one-column DataFrame ``word``.  Output: ``(word, pieces)``.
    Candidate pieces are every substring up to the vocabulary's longest entry;
    a broadcast join keeps those in the vocabulary (with '##' after the word's
    start), the longest match per start wins, and a walk over at most
    ``max_chars`` steps strings them together.  A word with a gap, or longer
    than ``max_chars``, is one ``unk``.
    """
    maxlen = vocab.agg(F.max(F.length("token"))).first()[0] or 1
    dw = words.select("word").distinct().withColumn("_n", F.length("word"))
    ok = dw.where((F.col("_n") > 0) & (F.col("_n") <= max_chars))
    starts = ok.select("word", "_n", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("s"))
    spans = starts.select(
        "word", "_n", "s",
        F.explode(F.sequence(F.lit(1), F.least(F.lit(maxlen), F.col("_n") - F.col("s")))).alias("l"),
    )
    piece = F.col("word").substr(F.col("s") + 1, F.col("l"))
    spans = spans.withColumn("_key", F.when(F.col("s") == 0, piece).otherwise(F.concat(F.lit("##"), piece)))
    v = broadcast_bounded(vocab.select(F.col("token").alias("_key")).distinct())
    hits = spans.join(v, "_key", "left_semi")
    best = hits.groupBy("word", "_n", "s").agg(F.max(F.col("s") + F.col("l")).alias("e"))
    per_word = best.groupBy("word", "_n").agg(F.map_from_entries(F.collect_list(F.struct("s", "e"))).alias("m"))
    init = F.struct(F.lit(0).alias("pos"), F.lit(False).alias("fail"), F.array().cast("array<int>").alias("ends"))

    def step(acc, _i):
        nxt = F.try_element_at(F.col("m"), acc["pos"])
        return F.when(acc["fail"] | (acc["pos"] >= F.col("_n")), acc).when(
            nxt.isNull(), F.struct(acc["pos"].alias("pos"), F.lit(True).alias("fail"), acc["ends"].alias("ends"))
        ).otherwise(F.struct(nxt.alias("pos"), F.lit(False).alias("fail"), F.array_append(acc["ends"], nxt).alias("ends")))

    walked = per_word.withColumn("_w", F.aggregate(F.sequence(F.lit(1), F.col("_n")), init, step))
    ends = F.col("_w.ends")
    starts_arr = F.concat(F.array(F.lit(0)), F.slice(ends, 1, F.size(ends) - 1))
    word = F.col("word")
    pieces = F.transform(
        F.arrays_zip(starts_arr.alias("a"), ends.alias("b")),
        lambda z: F.when(z["a"] == 0, word.substr(F.lit(1), z["b"])).otherwise(
            F.concat(F.lit("##"), word.substr(z["a"] + 1, z["b"] - z["a"]))
        ),
    )
    good = walked.select(
        "word",
        F.when(F.col("_w.fail") | (F.col("_w.pos") < F.col("_n")), F.array(F.lit(unk))).otherwise(pieces).alias("pieces"),
    )
    # words without any matching start, and over-long words, are unknown
    rest = dw.join(good.select("word"), "word", "left_anti").select(
        "word", F.when(F.col("_n") == 0, F.array().cast("array<string>")).otherwise(F.array(F.lit(unk))).alias("pieces")
    )
    return good.unionByName(rest)


def wordpiece_docs(doc_words: DataFrame, keys: list[str], words_col: str, vocab: DataFrame,
                   out: str = "pieces", max_chars: int = 100, unk: str = "[UNK]") -> DataFrame:
    """Replace each row's word array by its WordPiece pieces, in order."""
    exploded = doc_words.select(*keys, F.posexplode_outer(words_col).alias("_wpos", "word"))
    # saved first: a join on top of an aggregate by word can't split a common word among tasks
    table = materialize(wordpiece_table(exploded.where(F.col("word").isNotNull()).select("word"), vocab, max_chars, unk))
    joined = exploded.join(table, "word", "left")
    grouped = joined.groupBy(*keys).agg(F.array_sort(F.collect_list(F.when(
        F.col("_wpos").isNotNull(), F.struct(F.col("_wpos").alias("p"), F.col("pieces").alias("x"))
    ))).alias("_g"))
    return grouped.select(*keys, F.flatten(F.transform("_g", lambda g: g["x"])).alias(out))


def wordpiece_id_table(words: DataFrame, vocab: DataFrame, unk_id: int, max_chars: int = 100) -> DataFrame:
    """(word, ids): the WordPiece ids of each distinct word (work on distinct words only)."""
    table = wordpiece_table(words, vocab, max_chars)
    ex = table.select("word", F.posexplode("pieces").alias("_i", "_tok"))
    j = ex.join(broadcast_bounded(vocab.withColumnRenamed("token", "_tok")), "_tok", "left")
    ids = j.groupBy("word").agg(F.array_sort(F.collect_list(
        F.struct("_i", F.coalesce("id", F.lit(unk_id)).alias("id")))).alias("_p"))
    empty = table.where(F.size("pieces") == 0).select("word", F.array().cast("array<int>").alias("ids"))
    return ids.select("word", F.transform("_p", lambda x: x["id"]).alias("ids")).unionByName(empty)


def encode_two_fields(df: DataFrame, keys: list[str], a_words: str, b_words: str, vocab: DataFrame,
                      unk_id: int, max_chars: int = 100) -> DataFrame:
    """(keys..., a_ids, b_ids): WordPiece ids of two word arrays, in order, in one pass.

    The words of both fields are exploded together, mapped through one table
    built on distinct words, and regrouped once per row.
    """
    tagged = F.concat(
        F.transform(a_words, lambda w: F.struct(F.lit(0).alias("f"), w.alias("w"))),
        F.transform(b_words, lambda w: F.struct(F.lit(1).alias("f"), w.alias("w"))),
    )
    ex = df.select(*keys, F.posexplode_outer(tagged).alias("_i", "_fw")).select(
        *keys, "_i", F.col("_fw.f").alias("_f"), F.col("_fw.w").alias("word"))
    # saved first, so that the join can split a common word among tasks
    table = materialize(wordpiece_id_table(ex.where(F.col("word").isNotNull()).select("word"), vocab, unk_id, max_chars))
    j = ex.join(table, "word", "left")
    g = j.groupBy(*keys).agg(F.array_sort(F.collect_list(
        F.when(F.col("_i").isNotNull(), F.struct("_i", "_f", "ids")))).alias("_g"))

    def field(n: int):
        return F.flatten(F.transform(F.filter("_g", lambda x: x["_f"] == n), lambda x: x["ids"]))

    return g.select(*keys, field(0).alias("a_ids"), field(1).alias("b_ids"))
