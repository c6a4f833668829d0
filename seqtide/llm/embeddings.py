"""Near-duplicate vectors by cosine, from products of quantised tiles.

Vectors are scaled to unit length and dealt into tiles.  For every two tiles
the products of their int8 copies are taken first.  The length of what
quantising took from each vector bounds the error of its products, so a pair
whose product plus bound stays below the threshold is surely apart; all others
are computed again in double precision.  A pair of tiles returns one row for
each of its vectors, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqtide.llm.workspace import Workspace, components

#: Vectors of a tile; two tiles are in memory at a time.
TILE = 4096


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 values, their scale, and the length of the error they leave, for unit vectors."""
    scale = np.abs(unit).max(axis=1) / 127
    small = np.rint(unit / scale[:, None]).astype(np.int8)
    return small, scale, np.linalg.norm(unit - small * scale[:, None], axis=1)


def near_pairs(left: np.ndarray, right: np.ndarray, threshold: float, rows: int = 512) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of all pairs of unit vectors whose product in double precision reaches the threshold."""
    a, scale_a, error_a = quantised(left)
    b, scale_b, error_b = quantised(right)
    # sums of int8 products stay below 2**24 up to a thousand dimensions; beyond that single precision would round
    kind = np.float32 if left.shape[1] <= 1000 else np.float64
    b = b.T.astype(kind)
    for lo in range(0, len(a), rows):
        part = slice(lo, lo + rows)
        # |x.y - x'.y'| <= |x - x'| |y| + |x'| |y - y'|, and |x'| <= 1 + |x - x'|; a little more covers rounding
        bound = error_a[part, None] + (1 + error_a[part, None]) * error_b[None, :] + 1e-5
        i, j = np.nonzero((a[part].astype(kind) @ b) * scale_a[part, None] * scale_b[None, :] + bound >= threshold)
        for at in range(0, len(i), 1 << 16):
            x, y = i[at:at + (1 << 16)] + lo, j[at:at + (1 << 16)]
            near = np.einsum("ij,ij->i", left[x], right[y]) >= threshold
            yield x[near], y[near]


def _compared(threshold: float):
    """Links and the smallest linked vector of each vector, within two tiles whose rows follow each other."""

    def compare(same_tile: bool, tile: np.ndarray, ids: np.ndarray, copies: np.ndarray, x: np.ndarray) -> pa.RecordBatch:
        x = x / np.abs(x).max(axis=1, keepdims=True)  # so that no square over- or underflows
        x = x / np.linalg.norm(x, axis=1, keepdims=True)
        order = np.argsort(ids)
        tile, ids, copies, x = tile[order], ids[order], copies[order], x[order]
        a, b = np.flatnonzero(tile == tile.min()), np.flatnonzero(tile == tile.max())
        if len(a) == len(ids) and not same_tile:
            b = a[:0]  # the other tile has no vectors
        links, near = np.zeros(len(ids), np.int64), []
        for i, j in near_pairs(x[a], x[b], threshold):
            i, j = a[i], b[j]
            apart = i != j
            i, j = i[apart], j[apart]
            np.add.at(links, i, copies[j])
            if not same_tile:
                np.add.at(links, j, copies[i])
            near.append((i, j))
        low = np.arange(len(ids))
        i, j = (np.concatenate(c) for c in zip(*near)) if near else (low[:0], low[:0])
        while True:  # the smallest vector reached, by neighbours and then by theirs
            now = low.copy()
            np.minimum.at(now, i, low[j])
            np.minimum.at(now, j, low[i])
            now = now[now]
            if (now == low).all():
                break
            low = now
        some = np.flatnonzero(links)
        return pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(links[some]), pa.array(ids[low[some]])], names=["first_id", "links", "low"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = ((key, batch.slice(lo, hi - lo)) for batch in batches if batch.num_rows for key, lo, hi in _stretches(batch.column("block").to_numpy()))
        for block, same in groupby(pieces, key=lambda p: p[0]):
            rows = pa.Table.from_batches([p[1] for p in same])
            flat = rows.column("embedding").combine_chunks().flatten().to_numpy().astype(np.float64)
            yield compare(block % 2**20 == (block >> 20) % 2**20, *(rows.column(c).to_numpy() for c in ("tile", "first_id", "copies")), flat.reshape(rows.num_rows, -1))

    return run


def _stretches(keys: np.ndarray) -> list[tuple[int, int, int]]:
    edge = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
    return [(int(keys[lo]), int(lo), int(hi)) for lo, hi in zip(edge[:-1], edge[1:])]


def near_vectors(vectors: DataFrame, threshold: float = 0.9, key: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    Links are pairs with a cosine of at least ``threshold``, computed in double
    precision.  A vector that is null, empty or zero, or holds a null or a
    non-finite component, links with nothing, and so do vectors of different
    lengths.  Repeated rows are copies and link with each other.  Of each
    component the smallest id is kept.
    """
    ws = Workspace(vectors.sparkSession)
    usable = "size(x) > 0 and forall(x, v -> v is not null and not isnan(v) and abs(v) < double('Infinity')) and exists(x, v -> v <> 0)"
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), F.transform(embedding, lambda v: v.cast("double") + F.lit(0.0)).alias("x"))
    rows = rows.withColumn("x", F.when(F.coalesce(F.expr(usable), F.lit(False)), F.col("x")))

    # equal vectors are compared once
    first = ws.save(rows.where("x is not null").groupBy("x").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")).where("first_id is not null"))
    tiles = ws.save(first.groupBy(F.size("x").alias("width")).agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles")))
    dealt = (first.join(F.broadcast(tiles), F.size("x") == F.col("width")).withColumn("tile", F.pmod(F.xxhash64("first_id"), F.col("tiles")).cast("int"))
             .withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)")))
             .select(((F.col("width").cast("long") * 2**20 + F.least("tile", "other")) * 2**20 + F.greatest("tile", "other")).alias("block"), "tile", "first_id", "copies", F.col("x").alias("embedding")))
    found = ws.save(dealt.repartition("block").sortWithinPartitions("block")
                    .mapInArrow(_compared(threshold), "first_id long, links long, low long"))
    roots = components(ws, found.where("first_id <> low").select(F.col("first_id").alias("a"), F.col("low").alias("b")))
    links = found.groupBy("first_id").agg(F.sum("links").alias("links"))
    known = ws.save(first.join(links, "first_id", "left").join(roots, F.col("first_id") == F.col("node"), "left")
                    .select("x", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "first_id").alias("root")))
    return rows.join(known, "x", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all vectors with a cosine of nine tenths or more."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
