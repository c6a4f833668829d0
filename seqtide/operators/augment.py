"""Corpus term statistics and word-level augmentation.

Documents are in long form ``(doc_id, field, pos, token)``.  Statistics are
two-level aggregates (per document, then per word) with map-side combining;
per-document counts, lengths, maxima and sums are windows keyed by the
document, sharing one shuffle (a document is a single record, so a window
group never exceeds one text).  Random replacement uses keyed draws (``functions.draws``), so
reruns reproduce the same rows under any partitioning, and weighted draws use
a bucketed equi-join instead of a range (nested-loop) join.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqtide.functions.text import with_words
from seqtide.plans.ordering import global_rank, ordered_scan

FIELDS = [("text_a", "text"), ("text_b", "title")]


def corpus_positions(docs: DataFrame) -> DataFrame:
    """(doc_id, field, field_ord, fpos, pos, token): words of text then title.

    ``pos`` numbers a document's words over both fields; ``fpos`` within a field.
    Both fields are tokenized in the document's row and exploded once.
    """
    w = with_words(docs.select("doc_id", "text", "title"), "text", "_wa", lower=True)
    w = with_words(w, "title", "_wb", lower=True)
    ex = w.select("doc_id", F.size("_wa").alias("_na"), F.posexplode(F.concat("_wa", "_wb")).alias("pos", "token"))
    in_a = F.col("pos") < F.col("_na")
    return ex.select(
        "doc_id",
        F.when(in_a, F.lit(FIELDS[0][0])).otherwise(F.lit(FIELDS[1][0])).alias("field"),
        F.when(in_a, F.lit(0)).otherwise(F.lit(1)).alias("field_ord"),
        F.when(in_a, F.col("pos")).otherwise(F.col("pos") - F.col("_na")).alias("fpos"),
        "pos", "token",
    )


def _with_doc_counts(positions: DataFrame) -> DataFrame:
    """Add ``_c`` (occurrences of the word in its document) and ``_n`` (document length).

    Both windows are keyed by the document, so one shuffle by doc_id serves
    them; a document is one record, so each window group is one text.
    """
    return positions.withColumns({
        "_c": F.count(F.lit(1)).over(Window.partitionBy("doc_id", "token")),
        "_n": F.count(F.lit(1)).over(Window.partitionBy("doc_id")),
    })


def term_statistics(positions: DataFrame, n_docs: int) -> DataFrame:
    """(token, df, idf, mass): idf = ln(N / df); mass sums count / doc length * idf."""
    per_doc = positions.groupBy("doc_id", "token").agg(F.count(F.lit(1)).alias("_c"))
    per_doc = per_doc.withColumn("_n", F.sum("_c").over(Window.partitionBy("doc_id")))
    stats = per_doc.groupBy("token").agg(
        F.count(F.lit(1)).alias("df"), F.sum(F.col("_c") / F.col("_n")).alias("_tf")
    )
    idf = F.log(F.lit(float(n_docs)) / F.col("df"))
    return stats.select("token", "df", idf.alias("idf"), (idf * F.col("_tf")).alias("mass"))


def replacement_weights(stats: DataFrame) -> DataFrame:
    """(token, prob): proportional to the gap below the largest mass; null when all equal."""
    agg = stats.agg(F.max("mass").alias("m"), F.min("mass").alias("low")).first()
    m = agg["m"]
    total = stats.agg(F.sum(F.lit(m) - F.col("mass"))).first()[0] if m is not None and m > agg["low"] else None
    if not total:
        return stats.select("token", F.lit(None).cast("double").alias("prob"))
    return stats.select("token", ((F.lit(m) - F.col("mass")) / F.lit(total)).alias("prob"))


def replace_probability(positions: DataFrame, stats: DataFrame, token_prob: float) -> DataFrame:
    """Per position, (max s - s) / sum(max s - s) * token_prob * n, s = count / n * idf."""
    scored = _with_doc_counts(positions).join(stats.select("token", "idf"), "token")
    scored = scored.withColumn("_s", F.col("_c") / F.col("_n") * F.col("idf"))
    doc = Window.partitionBy("doc_id")
    denom = F.max("_s").over(doc) * F.col("_n") - F.sum("_s").over(doc)
    gap = F.max("_s").over(doc) - F.col("_s")
    prob = F.when(denom > 0, gap / denom * F.lit(token_prob) * F.col("_n")).otherwise(F.lit(0.0))
    return scored.withColumn("prob", prob).drop("_c", "_n", "_s")


#: Units that the weights of a draw are shared out in.
SHARE_UNITS = 2.0**60


def weighted_draw(draws: DataFrame, weights: DataFrame, u_col: str, out: str) -> DataFrame:
    """Pick for each draw u in [0, 1) a token with probability proportional to its weight.

    ``weights`` is (token, weight).  Shares of the total weight become integers,
    one at least, so the cumulative ranges are exact and never overflow; each
    token's [lo, hi) range is spread over the buckets it touches, draws join on
    their bucket, and the one range holding the draw is kept.  There are as many
    buckets as tokens, so a draw meets few ranges however large the vocabulary.
    Without any positive weight ``out`` is null.
    """
    positive = weights.where("weight > 0")
    size = positive.agg(F.sum("weight").alias("total"), F.count(F.lit(1)).alias("tokens")).first()
    if not size["tokens"]:
        return draws.withColumn(out, F.lit(None).cast("string"))
    share = F.greatest(F.lit(1), F.round(F.col("weight") / size["total"] * SHARE_UNITS).cast("long"))
    ranged = ordered_scan(positive.select("token", share.alias("_wi")), ["token"], counters={"lo": F.col("_wi")})
    total = ranged.agg(F.sum("_wi")).first()[0]
    width = max(1, math.ceil(total / size["tokens"]))
    spans = ranged.select(
        F.col("token").alias(out), "lo", (F.col("lo") + F.col("_wi")).alias("hi"),
    ).withColumn("_b", F.explode(F.sequence(
        F.floor(F.col("lo") / width).cast("long"), F.floor((F.col("hi") - 1) / width).cast("long"))))
    x = F.least(F.floor(F.col(u_col) * F.lit(total)).cast("long"), F.lit(total - 1))
    keyed = draws.withColumn("_x", x).withColumn("_b", F.floor(F.col("_x") / width).cast("long"))
    joined = keyed.join(spans, "_b", "left")
    hit = (F.col("_x") >= F.col("lo")) & (F.col("_x") < F.col("hi"))
    return joined.where(hit).drop("_b", "_x", "lo", "hi")


def first_seen_ids(positions: DataFrame) -> DataFrame:
    """(token, id): ids in order of first appearance by doc_id, field, position."""
    first = positions.groupBy("token").agg(
        F.min(F.struct("doc_id", "field_ord", "fpos")).alias("_f")
    ).select("token", "_f.*")
    ranked = global_rank(first, ["doc_id", "field_ord", "fpos"], "id")
    return ranked.select("token", F.col("id").cast("int").alias("id"))
