"""Jaccard self-join of documents on word shingles, by grouped prefixes.

A document's shingles are hashed into K parts.  Turning the order of the parts
K times makes each of them the document's prefix once.  K exceeds the number
of shingles by which two linked documents of that size can differ, so at least
one of their prefixes is the same: documents with identical prefixes and a
similar size form a group, and only groups are compared.  There are parts to
spare, so the few prefixes that unlike documents share can be passed over.
Groups that overlap are merged, their members are expanded, and every two members are verified by
their exact shingle sets in blocks of bounded size.

Documents with equal sets are collapsed first, so any number of copies costs
one member.  No pair is ever a row: a block returns at most one link for each
of its documents, enough to keep everything connected that is connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqtide.llm.blocks import forest, shared_counts
from seqtide.llm.words import mix, shingle_sets, text_chunks
from seqtide.llm.workspace import Workspace, components

#: Sizes from one bound to the next share their number of parts.
_BOUNDS = [1]
while _BOUNDS[-1] < 2**31:
    _BOUNDS.append(max(_BOUNDS[-1] + 1, _BOUNDS[-1] * 4 // 3))
_BOUNDS = np.array(_BOUNDS)

#: Documents and shingles of one side of a block.
BLOCK_DOCS, BLOCK_SHINGLES = 1024, 1 << 19


def _prefixes(grams: np.ndarray, percent: int) -> np.ndarray:
    """The prefix of each turn of the order, for each size class in which the set can have partners.

    A set with few empty parts leaves them out.  Even so, linked sets have more prefixes in common than twice the
    number in the lowest 12 bits, so each may pass over that many.
    """
    own = int(np.searchsorted(_BOUNDS, len(grams), "right")) - 1
    smallest = -(-len(grams) * percent // 100)
    spread = mix(grams)
    total = np.concatenate(([np.uint64(0)], np.cumsum(spread)))
    out = []
    for band in range(int(np.searchsorted(_BOUNDS, max(1, smallest), "right")) - 1, own + 1):
        most = (int(_BOUNDS[band + 1]) - 1) * (100 - percent) // percent  # differing shingles of a pair
        empty, passed = (most // 7 + 1, most // 16 + 1) if most else (0, 0)
        parts = most + 1 + empty + 2 * passed
        edge = np.searchsorted(grams >> np.uint64(32), (np.arange(parts + 1) << 32) // parts)
        edge[-1] = len(grams)
        held = np.diff(edge) > 0
        prefix = mix(total[edge[1:]] - total[edge[:-1]] + mix(np.arange(parts).astype(np.uint64) + np.uint64(band << 40)))
        prefix = prefix >> np.uint64(12) << np.uint64(12) | np.uint64(min(passed, 4095))
        out.append(prefix[held] if parts - held.sum() <= empty else prefix)
    return np.concatenate(out)


def _profile(n: int, percent: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()), ("prefixes", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_chunks(batch.column("text")):
                size, a, b, lists = [], [], [], []
                for grams in shingle_sets(data, offsets, n):
                    size.append(len(grams))
                    a.append(int(np.bitwise_xor.reduce(mix(grams)).view(np.int64)) if len(grams) else 0)
                    b.append(int(np.add.reduce(mix(grams + np.uint64(7))).view(np.int64)) if len(grams) else 0)
                    lists.append(_prefixes(grams, percent).view(np.int64) if len(grams) else np.zeros(0, np.int64))
                at = np.concatenate(([0], np.cumsum([len(x) for x in lists]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(lo, hi - lo), pa.array(size, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(at), pa.array(np.concatenate(lists)))], schema=schema)

    return run


def _verify(n: int, percent: int):
    """Links in blocks whose rows follow each other: ``(a, b)``, one for each linked document at most."""

    def links(ids: list[int], side: list[int], texts: pa.Array) -> Iterator[tuple[int, int]]:
        sets = [s for _, _, data, offsets in text_chunks(texts) for s in shingle_sets(data, offsets, n)]
        size = np.array([len(s) for s in sets])
        both = shared_counts(sets)
        linked = 100 * both.astype(np.int64) >= percent * (size[:, None] + size[None, :] - both.astype(np.int64))
        for k, low in enumerate(forest(linked).tolist()):
            if low != k:
                yield ids[low], ids[k]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((r, c, i, s, t) for x in batches for r, c, i, s, t in zip(*(x.column(k).to_pylist() for k in range(4)), x.column(4)))
        for _, block in groupby(rows, key=lambda r: r[:2]):
            _, _, ids, side, texts = zip(*block)
            if len(ids) > 1 and (found := list(links(ids, side, pa.array([t.as_py() for t in texts], pa.large_string())))):
                a, b = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return run


def near_duplicate_classes(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for each row of ``docs`` (``doc_id``, ``text``, any others).

    Two documents link when their sets of distinct ``n``-word shingles (A-Z
    folded) have at least ``percent`` hundredths of their union in common;
    ``component_id`` is the smallest ``doc_id`` reachable by links.  Null,
    empty and blank texts have no shingles and link with nothing.  Rows that
    share a ``doc_id`` count as one document; a null ``doc_id`` has a null class.
    """
    ws = Workspace(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    profile = ws.save(texts.mapInArrow(_profile(n, percent), "doc_id long, n_shingles long, set_a long, set_b long, prefixes array<long>"))
    sets = ws.save(profile.drop("prefixes"))
    # one member for each different set, so that any number of copies brings each prefix once
    first = ws.save(sets.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b")
                    .agg(F.min("doc_id").alias("first_id"), F.min("n_shingles").alias("n")))

    shared = (profile.join(first.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").select("doc_id", F.explode("prefixes").alias("prefix"))
              .withColumn("low", F.min("doc_id").over(Window.partitionBy("prefix"))).where("doc_id <> low")
              .groupBy("doc_id", F.col("prefix").bitwiseAND(4095).alias("spared"), "low").agg(F.count("*").alias("times")))
    # Of its groups, a document passes over those with the least in common, up to the number that linked ones can spare:
    # these come from passages that unlike documents share, and two linked documents keep a group in which both are.
    least = Window.partitionBy("doc_id", "spared").orderBy("times", "low")
    grouped = (shared.withColumn("passed", F.sum("times").over(least.rowsBetween(Window.unboundedPreceding, 0))).where("passed > spared")
               .select(F.col("doc_id").alias("a"), F.col("low").alias("b")).distinct())
    merged = ws.save(components(ws, grouped))
    ws.drop(profile)

    # members of a group only meet those of a similar size: each goes to its own size class and to those its smaller partners are in
    band = lambda size: f"cast(floor(ln({size}) / ln(1.34)) as int)"
    members = ws.save(merged.unionByName(merged.select(F.col("root").alias("node"), "root").distinct())
                      .join(first, F.col("node") == F.col("first_id"))
                      .select("node", "root", "n", F.explode(F.expr(f"sequence({band(f'ceil(n * {percent} / 100)')}, {band('n')})")).alias("band")))
    tiles = ws.save(members.groupBy("root", "band").agg(F.count("*").alias("docs"), F.greatest(
        F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("tiles")).where("docs > 1").drop("docs"))
    tile = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    placed = (members.join(tiles, ["root", "band"]).withColumn("tile", tile)
              .select("node", "root", "band", "tile", F.explode(F.expr("sequence(0, tiles - 1)")).alias("other"))
              .select("node", "root", "tile", F.expr("(band * 1048576L + least(tile, other)) * 1048576L + greatest(tile, other)").alias("block")))
    # only texts with a partner are shuffled: Spark filters the scan by a sketch of the members
    blocks = (texts.join(ws.save(placed).where("tile >= 0"), F.col("doc_id") == F.col("node")).select("root", "block", "node", "tile", "text")
              .repartition("root", "block").sortWithinPartitions("root", "block"))
    links = components(ws, blocks.mapInArrow(_verify(n, percent), "a long, b long"))

    classes = first.join(links, F.col("first_id") == F.col("node"), "left").select("set_a", "set_b", F.coalesce("root", "first_id").alias("class_id"))
    return (sets.join(ws.save(classes), ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.when(F.col("n_shingles") > 0, F.col("class_id")).otherwise(F.col("doc_id"))).alias("component_id")))


def trigram_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents whose three-word shingles overlap by nine tenths."""
    return near_duplicate_classes(spark.read.parquet(f"{folder}/documents.parquet"), n=3, percent=90)
