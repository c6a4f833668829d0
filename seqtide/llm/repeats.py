"""Removal of byte strings that occur more than once in a collection.

Suffixes are sorted only as far as the question goes: whether the ``length``
bytes from a position on also start elsewhere.  Positions are first put into
buckets by an anchor, the q-gram with the smallest fingerprint within reach, so
equal strings share a bucket and neighbouring positions move as one run.  A
bucket is then refined by the identifiers of the strings at later offsets:
``id(i, 2k)`` is made of ``id(i, k)`` and ``id(i + k, k)``, so each doubling
reuses the one before.  A run whose whole reach occurs twice is settled at once,
one alone in its bucket is dropped, and only runs at the edges of repeats are
refined down to single positions.

Identifiers are 64-bit fingerprints in place of ranks, which need no global sort.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqtide.llm.words import CHUNK, mix, text_chunks
from seqtide.llm.workspace import Workspace

_LINK = np.uint64(0x9E3779B97F4A7C15)

#: Runs of one bucket refined together in a task; larger buckets are refined by counting single positions.
BUCKET_RUNS = 10_000


def _identifiers(data: np.ndarray, sizes: set[int]) -> dict[int, np.ndarray]:
    """Identifiers of the strings of each size (powers of two from 8) from every position on."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    now = mix(np.lib.stride_tricks.sliding_window_view(padded, 8)[:len(data)].copy().view(np.uint64).ravel())
    kept, size = {}, 8
    while True:
        if size in sizes:
            kept[size] = now
        if size >= max(sizes):
            return kept
        later = np.zeros_like(now)
        later[:max(0, len(now) - size)] = now[size:]
        now, size = mix(now * _LINK + later), 2 * size


def _power(n: int) -> int:
    return 1 << (n.bit_length() - 1)


def _string_ids(ids: dict[int, np.ndarray], at: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Identifiers of strings of any size, from the two overlapping halves that cover them."""
    out = np.zeros(len(at), np.uint64)
    for half, known in ids.items():
        fits = (size >= half) & (size < 2 * half)
        i, n = at[fits], size[fits]
        out[fits] = mix(known[i] * _LINK + known[i + n - half]) + n.astype(np.uint64)
    return out


def _anchored_runs(length: int):
    """Runs of neighbouring start positions that share an anchor."""
    gram = max(8, _power(length // 3))
    reach = length - gram + 1
    sizes = {gram, _power(length), _power(length + reach - 1)}
    schema = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int32()), ("start", pa.int64()), ("n", pa.int32()), ("gram", pa.int64()), ("whole", pa.int64())])

    def parts(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        for lo, hi, data, offsets in text_chunks(column):
            for base in range(0, max(1, len(data) - length + 1), CHUNK) if hi == lo + 1 else (0,):
                piece = data[base:base + CHUNK + length - 1] if hi == lo + 1 else data
                yield lo, base, piece, np.array([0, len(piece)]) if hi == lo + 1 else offsets

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, base, data, offsets in parts(batch.column("text")):
                starts = len(data) - length + 1
                if starts < 1:
                    continue
                ids = _identifiers(data, sizes)
                low = (ids[gram] >> np.uint64(32) << np.uint64(32)) | np.arange(len(data), dtype=np.uint64)
                span = 1
                while span * 2 <= reach:
                    low, span = np.minimum(low[:-span], low[span:]), span * 2
                low = np.minimum(low[:starts], low[reach - span:reach - span + starts])
                doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:starts]
                at = np.flatnonzero(offsets[doc + 1] - np.arange(starts) >= length)
                if not len(at):
                    continue
                anchor = (low[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
                first = np.flatnonzero(np.concatenate(([True], (np.diff(anchor) != 0) | (np.diff(at) != 1))))
                n = np.diff(np.append(first, len(at)))
                start, anchor = at[first], anchor[first]
                whole = _string_ids({k: v for k, v in ids.items() if k > gram}, start, n + length - 1) + mix((anchor - start).astype(np.uint64))
                row = pa.array(lo + doc[start])
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(row), batch.column("text_hash").take(row), pa.array(start + base - offsets[doc[start]]),
                    pa.array(n.astype(np.int32)), pa.array(ids[gram][anchor].view(np.int64)), pa.array(whole.view(np.int64))], schema=schema)

    return run


def _positions(table: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place in its run and identifier of every start position."""
    half = _power(length)
    n = table.column("n").to_numpy()
    ids = []
    for lo, hi, data, offsets in text_chunks(table.column("reach").combine_chunks()):
        known = _identifiers(data, {half})[half]
        at = np.repeat(offsets[:-1], n[lo:hi]) + _counted(n[lo:hi])
        ids.append(mix(known[at] * _LINK + known[at + length - half]))
    return np.repeat(np.arange(len(n)), n), _counted(n), np.concatenate(ids)


def _counted(n: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each of the numbers."""
    return np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)


def _refined(length: int):
    """Repeated stretches in buckets whose rows follow each other."""

    def stretches(table: pa.Table) -> pa.RecordBatch:
        row, place, ids = _positions(table, length)
        order = np.argsort(ids)
        same = ids[order][1:] == ids[order][:-1]
        twice = np.zeros(len(ids), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        at = np.flatnonzero(twice & ~table.column("settled").to_numpy()[row])
        first = np.concatenate(([True], (np.diff(at) != 1) | (np.diff(row[at]) != 0))) if len(at) else np.zeros(0, bool)
        last = np.concatenate((first[1:], [True])) if len(at) else first
        which = pa.array(row[at[first]])
        start = table.column("start").to_numpy()
        return pa.RecordBatch.from_arrays([
            table.column("doc_id").take(which).combine_chunks(), table.column("text_hash").take(which).combine_chunks(),
            pa.array(start[row[at[first]]] + place[at[first]]), pa.array(start[row[at[last]]] + place[at[last]] + length)],
            names=["doc_id", "text_hash", "start", "stop"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        size = 0
        for batch in batches:
            grams, table = batch.column("gram").to_numpy(), pa.Table.from_batches([batch])
            size += batch.nbytes
            cut = int(np.searchsorted(grams, grams[-1])) if len(grams) else 0  # the last bucket may go on
            if cut and size >= CHUNK or held and len(grams) and held[-1].column("gram")[-1].as_py() != grams[0] and size >= CHUNK:
                yield stretches(pa.concat_tables([*held, table.slice(0, cut)]))
                held, size, table = [], 0, table.slice(cut)
            if table.num_rows:
                held.append(table)
        if held:
            yield stretches(pa.concat_tables(held))

    return run


def _single_positions(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                table = pa.Table.from_batches([batch])
                row, place, ids = _positions(table, length)
                which = pa.array(row)
                yield pa.RecordBatch.from_arrays([
                    *(table.column(c).take(which).combine_chunks() for c in ("doc_id", "text_hash")),
                    pa.array(table.column("start").to_numpy()[row] + place), table.column("settled").take(which).combine_chunks(), pa.array(ids.view(np.int64))],
                    names=["doc_id", "text_hash", "start", "settled", "string"])

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without its repeated stretches, as bytes."""
    for batch in batches:
        kept, removed, spans = [], [], []
        for text, found in zip(batch.column("text"), batch.column("found").to_pylist()):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            end, parts, n = 0, [], 0
            for start, stop in sorted((x["start"], x["stop"]) for x in found or ()):
                if start > end or not n:
                    parts.append(data[end:start])
                    n += 1
                end = max(end, stop)
            parts.append(data[end:])
            kept.append(b"".join(parts))
            removed.append(len(data) - len(kept[-1]))
            spans.append(n)
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
                                         names=["row", "kept", "n_removed", "n_spans"])


def without_repeats(docs: DataFrame, length: int = 400, as_text: bool = False) -> DataFrame:
    """``row`` (a struct of all columns of ``docs``), ``kept`` (bytes), ``n_removed`` and ``n_spans``.

    Removes from every ``text`` each byte covered by a string of ``length``
    bytes that also starts anywhere else in the collection, the same text
    included.  All copies go, the first too.  Strings never cross texts and are
    judged on the input.  A null text counts as empty; repeated rows are copies
    of each other; ``doc_id`` may be null or repeat.  With ``as_text``, ``kept`` is
    a string, without the halves of characters that a cut went through.
    """
    if length < 24:
        raise ValueError("length must be at least 24 bytes")
    ws = Workspace(docs.sparkSession)
    text = F.col("text").cast("string")
    keyed = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("doc_id"), F.hash(text).alias("text_hash"), text.alias("text"))
    texts = keyed.drop("row")

    bucket = Window.partitionBy("gram")
    ordered = bucket.orderBy("whole")
    runs = (texts.mapInArrow(_anchored_runs(length), "doc_id long, text_hash int, start long, n int, gram long, whole long")
            .withColumns({"before": F.lag("whole").over(ordered), "after": F.lead("whole").over(ordered)})
            .where("before is not null or after is not null")
            .withColumns({"varied": F.min("whole").over(bucket) != F.max("whole").over(bucket), "runs": F.count("*").over(bucket)})
            .select("doc_id", "text_hash", "start", "n", "gram", "runs",
                    F.expr("coalesce(whole = before, false) or coalesce(whole = after, false)").alias("settled"),
                    F.expr("varied and not coalesce(whole = before, false)").alias("refine"))
            .where("settled or refine"))
    runs = ws.save(runs)

    # of runs with the same reach, one stands for all
    reach = ws.save(texts.join(runs.where("refine"), ["doc_id", "text_hash"])
                    .select("doc_id", "text_hash", "start", "n", "gram", "runs", "settled",
                            F.substring(F.col("text").cast("binary"), (F.col("start") + 1).cast("int"), F.col("n") + (length - 1)).alias("reach"))
                    .dropDuplicates(["gram", "doc_id", "text_hash", "start"]))
    stretch = "doc_id long, text_hash int, start long, stop long"
    small = (reach.where(F.col("runs") <= BUCKET_RUNS).drop("runs").repartition("gram").sortWithinPartitions("gram")
             .mapInArrow(_refined(length), stretch))
    single = reach.where(F.col("runs") > BUCKET_RUNS).drop("runs", "gram").mapInArrow(
        _single_positions(length), "doc_id long, text_hash int, start long, settled boolean, string long")
    twice = ws.save(single.groupBy("string").agg(F.count("*").alias("times")).where("times > 1").select("string"))
    large = single.where("not settled").join(twice, "string").select("doc_id", "text_hash", "start", (F.col("start") + length).alias("stop"))
    whole = runs.where("settled").select("doc_id", "text_hash", "start", (F.col("start") + F.col("n") + (length - 1)).alias("stop"))

    found = (whole.unionByName(small).unionByName(large).groupBy("doc_id", "text_hash")
             .agg(F.collect_list(F.struct("start", "stop")).alias("found")))
    row = keyed.schema["row"].dataType.simpleString()
    cut = (keyed.join(found, ["doc_id", "text_hash"], "left").select("row", "text", "found")
           .mapInArrow(_cut, f"row {row}, kept binary, n_removed long, n_spans long"))
    if not as_text:
        return cut

    @F.arrow_udf("string")
    def whole_characters(kept: pa.Array) -> pa.Array:
        return pa.array([k.as_py().decode("utf-8", "ignore") for k in kept], pa.string())

    return cut.withColumn("kept", whole_characters("kept"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur elsewhere."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs, 400).select(
        "row.doc_id", (F.length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
