"""Byte-level byte-pair encoding of whole texts, and decoding back to bytes.

A text is cut into pieces by a split pattern and each piece is merged on its
own.  A segment tree over the piece's bytes holds the leftmost smallest rank of
two neighbouring parts; a merge changes the ranks of its live neighbours only,
each in logarithmic time, so a piece of any length stays affordable.  Pieces
repeat a lot, so each task remembers the latest ones.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqtide.llm.workspace import Workspace

#: How the rank files' vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces that a task remembers, twice at most.
REMEMBERED = 250_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: the two neighbours of lowest rank merge first, the leftmost of equals."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    none, bits = 1 << 62, n.bit_length()
    after, before = list(range(1, n + 2)), list(range(-1, n))
    # leaf n + i: rank and place of the pair whose first part starts at byte i
    tree = [none] * n + [ranks.get(piece[i:i + 2], none) << bits | i for i in range(n - 1)] + [none << bits]
    for k in range(n - 1, 0, -1):
        tree[k] = min(tree[2 * k], tree[2 * k + 1])

    def put(i: int, value: int) -> None:
        k = i + n
        tree[k] = value
        while k > 1:
            k >>= 1
            low = min(tree[2 * k], tree[2 * k + 1])
            if tree[k] == low:
                return
            tree[k] = low

    while tree[1] >> bits < none:
        i = tree[1] & ((1 << bits) - 1)
        gone = after[i]
        end = after[i] = after[gone]
        put(gone, none << bits)
        put(i, ranks.get(piece[i:after[end]], none) << bits | i if end < n else none << bits)
        if end < n:
            before[end] = i
        if i:
            h = before[i]
            put(h, ranks.get(piece[h:end], none) << bits | h)
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:after[i]]])
        i = after[i]
    return ids


class _Pieces(dict):
    """Packed ids by piece; the older half is forgotten when the newer one is full."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks, self.older = ranks, {}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        found = self.older.get(piece)
        if found is None:
            found = np.array(merge(piece.encode(), self.ranks), "<u4").tobytes()
        self[piece] = found
        return found


def encoder(spark: SparkSession, ranks: dict[bytes, int], pattern: str = SPLIT):
    """A column function from texts to token ids, packed as little-endian unsigned 32-bit numbers.

    Takes whole texts.  Special tokens in a text are ordinary text; a null or empty text has no ids.
    """
    Workspace(spark)
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        split, known = regex.compile(pattern), _Pieces(shared.value)
        for batch in texts:
            yield pa.array((b"".join(map(known.__getitem__, split.findall(t.as_py() or ""))) for t in batch), pa.binary())

    return encode


def decoder(spark: SparkSession, ranks: dict[bytes, int]):
    """A column function from packed token ids back to bytes; null ids count as none.

    Ids cut short may end in part of a character, so the result is binary.
    """
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def decode(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = {rank: piece for piece, rank in shared.value.items()}
        for batch in ids:
            yield pa.array((b"".join(map(token.__getitem__, np.frombuffer(t.as_py() or b"", "<u4").tolist())) for t in batch), pa.binary())

    return decode


def default_ranks() -> dict[bytes, int]:
    """The many-language vocabulary in the folder that TOKENIZER_DIR names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, and the bytes that they decode to, as counts and digests."""
    ranks = default_ranks()
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    tokens = docs.select("doc_id", encoder(spark, ranks)("text").alias("ids")).withColumn("decoded", decoder(spark, ranks)("ids"))
    return tokens.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
