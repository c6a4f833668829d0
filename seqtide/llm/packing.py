"""Packing of tokenised documents into sequences of a fixed size.

A document longer than a sequence first fills whole ones; what is left of it is
one piece.  Only how many pieces have each length matters then.  All shallow
combinations of lengths that fill a sequence exactly are listed, and non-negative
least squares finds how often each should be used to come closest to those
counts.  Rounded down, these sequences take most pieces, uncut and without
padding.  Of the rest, combinations that still fit are taken greedily, and the
last pieces are laid end to end and cut at the borders of sequences.

The plan has a size that depends on the sequence, not on the collection.  A piece
finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqtide.llm.token_ids import word_ids
from seqtide.llm.workspace import Workspace

#: Texts encoded at a time.
TEXTS = 256

#: Steps of the least-squares solver; later ones change few counts.
STEPS = 60


def combinations(window: int, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths and their repeats, three columns each, of the ways to fill ``window`` exactly.

    Two lengths may repeat freely, three occur once each.  ``there`` says which lengths exist.
    """
    known = np.flatnonzero(there)
    most = window // known
    size = np.repeat(known, most)
    times = np.arange(most.sum()) - np.repeat(np.cumsum(most) - most, most) + 1
    order = np.argsort(size * times, kind="stable")
    size, times = size[order], times[order]
    total = size * times
    alone = total == window
    found = [np.stack([size[alone], 0 * size[alone], 0 * size[alone], times[alone], 0 * size[alone], 0 * size[alone]])]

    # every first part with all second parts that fill the rest
    lo, hi = np.searchsorted(total, window - total), np.searchsorted(total, window - total, "right")
    n = hi - lo
    a = np.repeat(np.arange(len(size)), n)
    b = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(lo, n)
    once = size[a] < size[b]
    a, b = a[once], b[once]
    found.append(np.stack([size[a], size[b], 0 * size[a], times[a], times[b], 0 * size[a]]))

    i, j = np.triu_indices(len(known), 1)
    a, b = known[i], known[j]
    c = window - a - b
    three = (c > b) & there[np.maximum(c, 0)]
    a, b, c = a[three], b[three], c[three]
    found.append(np.stack([a, b, c, *np.ones((3, len(a)), np.int64)]))
    ways = np.concatenate(found, axis=1).T
    return ways[:, :3], ways[:, 3:]


def repeat_counts(sizes: np.ndarray, times: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often to use each combination: the non-negative least-squares fit to the counts of lengths."""
    weight = 1 / np.sqrt(1 + counts)  # a miss weighs as much as the length is rare
    pull = lambda miss: np.einsum("ij,ij->i", (miss * weight)[sizes], times)
    taken = lambda use: np.bincount(sizes.ravel(), (times * use[:, None]).ravel(), len(counts))
    if not len(sizes):
        return np.zeros(0)
    probe = np.ones(len(sizes))
    for _ in range(12):  # the largest factor by which a step grows
        probe = pull(taken(probe) * weight)
        grows = np.linalg.norm(probe)
        probe /= grows
    use = ahead = np.zeros(len(sizes))
    pace = 1.0
    for _ in range(STEPS):
        now = np.maximum(0, ahead + pull((counts - taken(ahead)) * weight) / (1.05 * grows))
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead, use, pace = now + (pace - 1) / faster * (now - use), now, faster
    return use


@dataclass
class Plan:
    """Where the pieces of every length go.

    Row ``k`` says: of the pieces of length ``size[k]``, those ranked from ``rank[k]`` on go to
    the sequences from ``sequence[k]`` on, ``times[k]`` to each, the first at ``offset[k]``.
    Pieces ranked from ``rest[length]`` on lie end to end in a line from ``line[length]`` on;
    ``border`` holds the ends of the line's last, smaller sequences.
    """

    window: int
    size: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    times: np.ndarray
    offset: np.ndarray
    rest: np.ndarray
    line: np.ndarray
    line_sequence: int
    border: np.ndarray

    def places(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, ...]:
        """``(piece, start in it, length, sequence, offset)`` of every part that a piece is cut into."""
        last = rank >= self.rest[length]
        whole, cut = np.flatnonzero(~last), np.flatnonzero(last)
        k = np.searchsorted(self._keys, length[whole] << 40 | rank[whole], "right") - 1
        ahead = rank[whole] - self.rank[k]
        out = [(whole, 0 * whole, length[whole], self.sequence[k] + ahead // self.times[k], self.offset[k] + ahead % self.times[k] * length[whole])]

        first = self.line[length[cut]] + (rank[cut] - self.rest[length[cut]]) * length[cut]
        end = first + length[cut]
        low, high = self._sequence_at(first), self._sequence_at(end - 1)
        n = high - low + 1
        which = np.repeat(np.arange(len(cut)), n)
        sequence = np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        begins = self._begin(sequence)
        lo, hi = np.maximum(first[which], begins), np.minimum(end[which], self._begin(sequence + 1))
        out.append((cut[which], lo - first[which], hi - lo, self.line_sequence + sequence, lo - begins))
        return tuple(np.concatenate(c) for c in zip(*out))

    def __post_init__(self):
        order = np.lexsort((self.rank, self.size))
        for name in ("size", "rank", "sequence", "times", "offset"):
            setattr(self, name, getattr(self, name)[order])
        self._keys = self.size << 40 | self.rank

    def _sequence_at(self, at: np.ndarray) -> np.ndarray:
        full = self.border[0] // self.window
        return np.where(at < self.border[0], at // self.window, full + np.searchsorted(self.border, at, "right") - 1)

    def _begin(self, sequence: np.ndarray) -> np.ndarray:
        full = self.border[0] // self.window
        return np.where(sequence <= full, sequence * self.window, self.border[np.clip(sequence - full, 0, len(self.border) - 1)])


def plan(counts: np.ndarray) -> Plan:
    """A packing of ``counts[length]`` pieces of each length into sequences of the largest length."""
    window = len(counts) - 1
    sizes, times = combinations(window, counts > 0)
    fit = repeat_counts(sizes, times, counts)
    use = np.floor(fit).astype(np.int64)
    taken = np.bincount(sizes.ravel(), (times * use[:, None]).ravel(), len(counts))
    # where rounding down still takes too many of a length, all its combinations shrink alike
    share = np.where(taken > counts, counts / np.maximum(taken, 1), 1.0)
    use = np.floor(use * np.where(times > 0, share[sizes], 1.0).min(axis=1, initial=1.0)).astype(np.int64)
    left = counts - np.bincount(sizes.ravel(), (times * use[:, None]).ravel(), len(counts)).astype(np.int64)

    for part in np.array_split(np.argsort(use - fit, kind="stable"), max(1, len(use) // 1000)):
        most = np.where(times[part] > 0, left[sizes[part]] // np.maximum(times[part], 1), 2**62).min(axis=1, initial=2**62)
        for k in part[most > 0].tolist():
            own = [(s, t) for s, t in zip(sizes[k].tolist(), times[k].tolist()) if t]
            more = min(left[s] // t for s, t in own)
            if more:
                use[k] += more
                for s, t in own:
                    left[s] -= t * more

    some = np.flatnonzero(use)
    first = np.cumsum(use[some]) - use[some]
    sizes, times, use = sizes[some], times[some], use[some]
    offset = np.cumsum(sizes * times, axis=1) - sizes * times
    real = times > 0
    size, many, each = sizes[real], (times * use[:, None])[real], times[real]
    order = np.argsort(size, kind="stable")
    before = np.cumsum(many[order]) - many[order]
    rank = np.zeros(len(size), np.int64)
    rank[order] = before - before[np.searchsorted(size[order], size[order])] if len(size) else before

    tokens = left * np.arange(window + 1)
    line = np.cumsum(tokens) - tokens
    full, rest = divmod(int(tokens.sum()), window)
    ends = [full * window]
    for bit in range(rest.bit_length() - 1, -1, -1):  # sequences whose size is a power of two need no padding
        if rest >> bit & 1:
            ends.append(ends[-1] + (1 << bit))
    return Plan(window, size, rank, np.repeat(first, real.sum(axis=1)), each, offset[real], counts - left, line, int(use.sum()), np.array(ends))


def _pieces(tokenizer: str, window: int, end_id: int):
    """Pieces of each text with their ids, their task and their rank among the task's pieces of that length."""
    end = end_id.to_bytes(4, "little")
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int32()), ("doc_tokens", pa.int64()), ("task", pa.int32()), ("rank", pa.int64()), ("ids", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, seen, task = word_ids(tokenizer), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            for lo in range(0, batch.num_rows, TEXTS):
                part = batch.slice(lo, TEXTS)
                rows = []
                for doc, ids in zip(part.column("doc_id").to_pylist(), encode([t or "" for t in part.column("text").to_pylist()])):
                    ids += end
                    total = len(ids) // 4
                    for start in range(0, total, window):
                        length = min(window, total - start)
                        rows.append((doc, start, length, total, task, seen[length], ids[4 * start:4 * (start + length)]))
                        seen[length] += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return run


def packed(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``start``, ``length``, ``ids``, ``doc_tokens``, ``sequence_id`` and ``offset`` of every piece.

    A document is the ids that the tokenizer file gives its whole text, then
    ``end_id``; a null or empty text is that id alone.  Each id lies in exactly one
    piece, and the pieces of a sequence follow each other without gaps.  All
    sequences have ``window`` ids but the last few, whose sizes are powers of two,
    so nothing has to be padded.  Repeated rows are packed each time; ``doc_id`` may
    be null.  ``ids`` are little-endian unsigned 32-bit numbers.

    The plan's work and size grow with the square of ``window``; it is made for up to 4096.
    """
    spark = docs.sparkSession
    ws = Workspace(spark)
    pieces = ws.save(docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(
        _pieces(tokenizer, window, end_id), "doc_id long, start long, length int, doc_tokens long, task int, rank long, ids binary"))
    # one row per task and length, so that no length is ranked in one place
    many = ws.save(pieces.groupBy("task", "length").agg(F.count("*").alias("n")))
    before = ws.save(many.withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")).drop("n"))
    counts = np.zeros(window + 1, np.int64)
    for r in many.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[r.length] = r.n
    shared = spark.sparkContext.broadcast(plan(counts))

    @F.arrow_udf("array<struct<start:int,length:int,sequence_id:long,offset:int>>")
    def places(length: pa.Array, rank: pa.Array) -> pa.Array:
        piece, *found = shared.value.places(length.to_numpy().astype(np.int64), rank.to_numpy())
        order = np.argsort(piece, kind="stable")
        ends = np.searchsorted(piece[order], np.arange(len(length) + 1)).astype(np.int32)
        kinds = {"start": np.int32, "length": np.int32, "sequence_id": np.int64, "offset": np.int32}
        return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(c[order].astype(k)) for c, k in zip(found, kinds.values())], names=list(kinds)))

    # saved counts are small for most collections, and then this join leaves the ids where they are
    found = pieces.join(before, ["task", "length"]).withColumn("place", F.explode(places("length", F.col("rank") + F.col("before"))))
    return found.select(
        "doc_id", (F.col("start") + F.col("place.start")).alias("start"), F.col("place.length").cast("long").alias("length"),
        F.substring("ids", 4 * F.col("place.start") + 1, 4 * F.col("place.length")).alias("ids"),
        "doc_tokens", "place.sequence_id", F.col("place.offset").cast("long").alias("offset"))


def sequences(pieces: DataFrame) -> DataFrame:
    """``sequence_id``, ``ids`` and ``starts``, the places where its pieces begin, of every packed sequence."""
    own = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return (pieces.groupBy("sequence_id").agg(own.alias("own"))
            .select("sequence_id", F.expr("aggregate(own, X'', (all, p) -> all || p.ids)").alias("ids"), F.col("own.offset").alias("starts")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, as their pieces with a checksum of the ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packed(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
