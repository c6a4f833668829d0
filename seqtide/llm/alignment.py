"""Which tokens of two tokenizers cover the same bytes.

Each tokenizer gives an incidence matrix of tokens and byte positions, kept as
compressed sparse rows.  The product of one with the other's transpose, row by
row, has an entry for each two tokens that overlap, with the number of bytes that
they share.  Where tokens of both end at the same byte, the text falls into
groups; the two tokenizers' incidences with the groups share every token of one
side with every token of the other.  Those links are kept as the two lists of
tokens that they are made of, since a group without common ends can be long.

Many texts make up one matrix, as blocks along its diagonal.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from seqtide.llm.token_ids import byte_level_alphabet, word_ids
from seqtide.llm.words import text_chunks
from seqtide.llm.workspace import Workspace


@dataclass
class Rows:
    """A matrix of small whole numbers: row ``i`` has ``values`` at ``columns`` from ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def __matmul__(self, other: Rows) -> Rows:
        """The product: each row adds up the other's rows that it points to."""
        n = np.diff(other.starts)[self.columns]
        entry = np.repeat(np.arange(len(self.columns)), n)
        there = np.arange(len(entry)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(other.starts[self.columns], n)
        row = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))[entry]
        key, value = row * other.width + other.columns[there], self.values[entry] * other.values[there]
        if (key[1:] < key[:-1]).any():
            order = np.argsort(key, kind="stable")
            key, value = key[order], value[order]
        first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))) if len(key) else key
        row, column = np.divmod(key[first], max(1, other.width))
        return Rows(np.searchsorted(row, np.arange(len(self.starts))), column, np.add.reduceat(value, first) if len(key) else value, other.width)


def tokens_by_byte(size: np.ndarray) -> Rows:
    """Incidence of neighbouring tokens, given their sizes, and byte positions."""
    n = int(size.sum())
    return Rows(np.concatenate(([0], np.cumsum(size))), np.arange(n), np.ones(n, np.int64), n)


def bytes_by_token(size: np.ndarray) -> Rows:
    """The transpose of ``tokens_by_byte``."""
    n = int(size.sum())
    return Rows(np.arange(n + 1), np.repeat(np.arange(len(size)), size), np.ones(n, np.int64), len(size))


def groups_by_token(size: np.ndarray, ends: np.ndarray) -> Rows:
    """Incidence of groups, given their last bytes' ends, and the tokens in them."""
    starts = np.concatenate(([0], np.searchsorted(np.cumsum(size), ends, "right")))
    return Rows(starts, np.arange(len(size)), np.ones(len(size), np.int64), len(size))


def byte_level_tokens(path: str) -> list[bytes]:
    """The bytes of every id of a byte-level tokenizer file."""
    byte = byte_level_alphabet()
    vocabulary = Tokenizer.from_file(path).get_vocab(with_added_tokens=False)
    out = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        out[i] = bytes(map(byte.__getitem__, token)) if all(c in byte for c in token) else token.encode()
    return out


def piece_tokens(model: SentencePieceProcessor) -> list[bytes]:
    """The bytes of every id of a piece model: a byte piece's byte, or the piece with spaces."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]


@dataclass
class Vocabulary:
    """The bytes of each id, and their number."""

    tokens: pa.Array
    size: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> Vocabulary:
        return cls(pa.array(tokens, pa.large_binary()), np.array(list(map(len, tokens)), np.int64))

    def spells(self, ids: np.ndarray, text: bytes) -> bool:
        return self.size[ids].sum() == len(text) and self.tokens.take(pa.array(ids)).buffers()[2].to_pybytes()[:len(text)] == text


def _starts(counts: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(counts))).astype(np.int64)


def _written(a: np.ndarray, b: np.ndarray, in_a: Rows, in_b: Rows, labels: pa.Array) -> tuple[bytes, np.ndarray]:
    """All groups as ``a1,a2|b1;``, and where each token begins in that text.

    ``labels`` holds every id three times: before a comma, a bar and a semicolon.
    """
    ids = len(labels) // 3
    group_a, group_b = (np.repeat(np.arange(len(g.starts) - 1), np.diff(g.starts)) for g in (in_a, in_b))
    label = np.empty(len(a) + len(b), np.int64)
    at_a, at_b = np.arange(len(a)) + in_b.starts[group_a], np.arange(len(b)) + in_a.starts[group_b + 1]
    label[at_a], label[at_b] = a, b
    label[at_a[in_a.starts[1:] - 1]] += ids
    label[at_b[in_b.starts[1:] - 1]] += 2 * ids
    out = labels.take(pa.array(label))
    return out.buffers()[2].to_pybytes() if len(out) else b"", np.frombuffer(out.buffers()[1], np.int64)[:len(out) + 1]


def alignment(a: list[np.ndarray], b: list[np.ndarray], size_a: np.ndarray, size_b: np.ndarray, labels: pa.Array) -> dict[str, pa.Array]:
    """Numbers, groups and linked id pairs of some texts, given each text's ids by both tokenizers."""
    first_a, first_b = _starts([len(x) for x in a]), _starts([len(x) for x in b])
    a, b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (a, b))
    ends_a, ends_b = np.cumsum(size_a[a]), np.cumsum(size_b[b])
    overlaps = tokens_by_byte(size_a[a]) @ bytes_by_token(size_b[b])
    ends = np.intersect1d(ends_a, ends_b, assume_unique=True)
    in_a, in_b = groups_by_token(size_a[a], ends), groups_by_token(size_b[b], ends)

    # overlaps of a text follow each other; equal pairs of ids are counted together
    links = overlaps.starts[first_a]
    text = np.repeat(np.arange(len(links) - 1), np.diff(links))
    pair = np.repeat(a, np.diff(overlaps.starts)) << 32 | b[overlaps.columns]
    order = np.lexsort((pair, text))
    text, pair = text[order], pair[order]
    first = np.flatnonzero(np.concatenate(([True], (text[1:] != text[:-1]) | (pair[1:] != pair[:-1])))) if len(pair) else pair
    lists = np.searchsorted(text[first], np.arange(len(links))).astype(np.int32)

    written, at = _written(a, b, in_a, in_b, labels)
    cut = at[first_a + first_b].tolist()
    return {
        "n_a": pa.array(np.diff(first_a)), "n_b": pa.array(np.diff(first_b)),
        "n_groups": pa.array(np.diff(np.searchsorted(in_a.starts, first_a))), "n_links": pa.array(np.diff(links)),
        "groups": pa.array([written[lo:max(lo, hi - 1)] for lo, hi in zip(cut[:-1], cut[1:])], pa.binary()).cast(pa.string()),
        "pairs": pa.ListArray.from_arrays(lists, pair[first]), "times": pa.ListArray.from_arrays(lists, np.diff(np.append(first, len(pair))).astype(np.int32))}


@cache
def _loaded(byte_level: str, pieces: str) -> tuple[SentencePieceProcessor, Vocabulary, Vocabulary, pa.Array]:
    """The piece model, both vocabularies and the ids' labels, once for all tasks of a worker."""
    model = SentencePieceProcessor(model_file=pieces)
    left, right = Vocabulary.of(byte_level_tokens(byte_level)), Vocabulary.of(piece_tokens(model))
    return model, left, right, pa.array([f"{i}{mark}" for mark in ",|;" for i in range(max(len(left.size), len(right.size)))], pa.large_string())


def _aligned(byte_level: str, pieces: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, (model, left, right, labels) = word_ids(byte_level, True), _loaded(byte_level, pieces)
        chunk, none = TaskContext.get().partitionId() << 32, np.zeros(0, np.int64)

        for batch in batches:
            for lo, hi, data, offsets in text_chunks(batch.column("text")):
                texts = [data[s:e].tobytes().decode() for s, e in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
                a = [np.frombuffer(ids, "<u4").astype(np.int64) for ids in encode([f" {t}" for t in texts])]
                b = [np.array(ids, np.int64) for ids in model.encode(texts, num_threads=1)]
                for k, t in enumerate(texts):
                    spelt = f" {t}".encode()
                    if not t or not left.spells(a[k], spelt) or not right.spells(b[k], spelt):
                        a[k] = b[k] = none
                found = alignment(a, b, left.size, right.size, labels)
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").slice(lo, hi - lo), "chunk": pa.array(np.full(hi - lo, chunk)), **found})
                chunk += 1

    return run


def aligned(docs: DataFrame, byte_level: str, pieces: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of a byte-level tokenizer file (A) and a piece model (B) align in each text.

    Columns: ``doc_id``; ``chunk``, the texts that were worked on together; ``n_a``,
    ``n_b``, ``n_groups`` and ``n_links``, the numbers of tokens, groups and overlapping
    pairs of tokens; ``groups``, written as ``a1,a2|b1;a3|b2,b3`` with the ids of both
    sides; and ``pairs``, the different pairs of linked ids as ``a << 32 | b``, with
    how many ``times`` each is linked.

    Both read a space and the whole text, and strings of special tokens are ordinary
    text.  A text that is null or empty, or that a tokenizer changes, has no tokens.
    """
    Workspace(docs.sparkSession)
    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(
        _aligned(byte_level, pieces),
        "doc_id long, chunk long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>")


def _scored(texts: pa.Table, known: pa.Table) -> pa.Table:
    """Adds up what is known of each text's pairs."""
    pair = known.column("pair").to_numpy()
    order = np.argsort(pair)
    own = texts.column("pairs").combine_chunks()
    at = order[np.searchsorted(pair, own.flatten().to_numpy(), sorter=order)]
    times = texts.column("times").combine_chunks().flatten().to_numpy().astype(np.int64)
    text = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy())
    for name, value in (("n_best", known.column("best").to_numpy(zero_copy_only=False)), ("count_sum", known.column("documents").to_numpy())):
        total = np.zeros(len(own), np.int64)
        np.add.at(total, text, times * value[at])
        texts = texts.append_column(name, pa.array(total))
    return texts.drop_columns(["chunk", "pairs", "times"])


def with_pair_counts(texts: DataFrame) -> DataFrame:
    """Aligned texts with ``count_sum`` and ``n_best`` in place of ``chunk``, ``pairs`` and ``times``.

    A pair of ids counts the texts that hold it linked.  ``count_sum`` adds this up over a
    text's links; ``n_best`` is the number of links whose pair has the highest count of all
    pairs with the same A id, ties included.  All other columns stay.
    """
    ws = Workspace(texts.sparkSession)
    texts = ws.save(texts)
    # a chunk asks once for each of its pairs, however many of its texts hold it
    own = ws.save(texts.select("chunk", F.explode("pairs").alias("pair")).groupBy("chunk", "pair").agg(F.count("*").alias("n")))
    total = ws.save(own.groupBy("pair").agg(F.sum("n").alias("documents")))
    a = F.shiftright("pair", 32).alias("a")
    most = total.groupBy(a).agg(F.max("documents").alias("most"))
    known = ws.save(total.withColumn("a", a).join(most, "a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best")))
    found = own.join(known, "pair").select("chunk", "pair", "documents", "best")
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema if f.name not in ("chunk", "pairs", "times")]
    return texts.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(_scored, ", ".join([*kept, "n_best long", "count_sum long"]))


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of a byte-level and a piece tokenizer over all documents, with a digest of the groups."""
    path = os.environ["TOKENIZER_DIR"]
    texts = aligned(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(path, "byte_bpe_50k.json"), os.path.join(path, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return with_pair_counts(texts.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
