"""Quality rules as a cascade that stops at a document's first failed rule.

Each rule's cost and selectivity are measured on a sample.  The rules then run
in order of rejections per second, and a later rule only sees what the earlier
ones let through.  The order changes the time taken, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqtide.llm.words import mix, runs, text_chunks, words
from seqtide.llm.workspace import Workspace

#: Documents on which costs and selectivities are measured, on average.
SAMPLE = 2000

_UPPER, _LOWER = bytes(range(65, 91)), bytes(range(97, 123))
_SYMBOLS = b"#*$%&|<>"

#: Bytes that go on with a character, and first bytes of characters from U+0800 on.
_FURTHER, _WIDE = bytes(range(0x80, 0xC0)), bytes(range(0xE0, 0xF8))


def _count(text: bytes, of: bytes) -> int:
    return len(text) - len(text.translate(None, of))


def many_symbols(text: bytes) -> bool:
    """More than one symbol of markup or filler for every ten words."""
    return 10 * _count(text, _SYMBOLS) > len(text.split())


def shouting(text: bytes) -> bool:
    """More capital than small letters."""
    return _count(text, _UPPER) > _count(text, _LOWER) + 20


def odd_word_length(text: bytes) -> bool:
    """Words of fewer than 2 or more than 20 characters on average.

    Scripts that do without spaces have no such words: a text passes if more than a
    third of its characters lie beyond U+07FF, as theirs do.
    """
    found = text.split()
    characters = len(text) - _count(text, _FURTHER + b" \t\n\r\x0b\x0c")
    return not 2 * len(found) <= characters <= 20 * len(found) and 3 * _count(text, _WIDE) <= characters


def repeated_lines(text: bytes) -> bool:
    """More than three tenths of the text are lines that repeat an earlier one."""
    lines = [x for x in text.split(b"\n") if x.strip()]
    return 10 * (sum(map(len, lines)) - sum(map(len, set(lines)))) > 3 * len(text)


def stuttering(text: bytes) -> bool:
    """More than a fifth of the words repeat the word before."""
    found = text.split()
    return 5 * sum(map(bytes.__eq__, found[1:], found)) > len(found)


RULES: tuple[Callable[[bytes], bool], ...] = (many_symbols, shouting, odd_word_length, repeated_lines, stuttering)


def _as_bytes(batch: pa.RecordBatch) -> list[bytes]:
    return [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in batch.column("text")]


def by_rejections_per_cost(docs: DataFrame, rules=RULES, sample: int = SAMPLE) -> list[Callable[[bytes], bool]]:
    """The rules, those first that reject most of a sample for each second of work."""
    Workspace(docs.sparkSession)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _as_bytes(batch)
            for k, rule in enumerate(rules):
                began = time.perf_counter()
                rejected = sum(map(rule, texts))
                yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([rejected]), pa.array([time.perf_counter() - began])], names=["rule", "rejected", "seconds"])

    rows = docs.count()
    found = (docs.select(F.col("text").cast("string").alias("text")).sample(min(1.0, sample / max(rows, 1)), seed=7)
             .mapInArrow(measure, "rule long, rejected long, seconds double").groupBy("rule").agg((F.sum("rejected") / F.sum("seconds")).alias("rate")).collect())
    rate = {r["rule"]: r["rate"] or 0.0 for r in found}
    return [rules[k] for k in sorted(range(len(rules)), key=lambda k: (-rate.get(k, 0.0), k))]


def cascade(spark: SparkSession, rules):
    """A column function from texts to the name of the first rule that rejects them, null if all pass."""
    @F.arrow_udf("string")
    def verdict(texts: pa.Array) -> pa.Array:
        names: list[str | None] = [None] * len(texts)
        left = [(k, t.as_buffer().to_pybytes()) for k, t in enumerate(texts) if t.is_valid]
        for rule in rules:
            passed = []
            for k, text in left:
                if rule(text):
                    names[k] = rule.__name__
                else:
                    passed.append((k, text))
            left = passed
        return pa.array(names, pa.string())

    return verdict


_SYMBOL = np.isin(np.arange(256), np.frombuffer(_SYMBOLS, np.uint8))

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def measured(spark: SparkSession):
    """A column function from whole texts to their word, symbol and repetition counts; a null text has none."""
    @F.arrow_udf(f"struct<{MEASURES.replace(' long', ': bigint')}>")
    def measures(texts: pa.Array) -> pa.Array:
        columns = []
        for _, _, data, offsets in text_chunks(texts):
            hashes, at, first, end = words(data, offsets)
            within = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets])
            inside = np.zeros(len(data) + 1, np.int64)
            inside[first] += 1
            np.subtract.at(inside, end, 1)
            inside = np.cumsum(inside)[:-1] > 0
            lines = [[x for x in data[a:b].tobytes().split(b"\n") if x.strip()] for a, b in zip(offsets[:-1], offsets[1:])]
            # windows of eight words that occur twice in their text
            doc = np.repeat(np.arange(len(at) - 1), np.diff(at))
            windows = runs(hashes, 8)
            start = np.flatnonzero(doc[:len(windows)] == doc[len(doc) - len(windows):])
            key = windows[start] + mix(doc[start].astype(np.uint64))
            order = np.argsort(key)
            same = key[order][1:] == key[order][:-1]
            again = np.union1d(order[1:][same], order[:-1][same]).astype(np.int64)
            cover = np.zeros(len(hashes) + 1, np.int64)
            cover[start[again]] += 1
            cover[start[again] + 8] -= 1
            repeated = np.concatenate(([0], np.cumsum(np.cumsum(cover)[:-1] > 0)))
            columns.append((np.diff(at), within(inside & ((data & 0xC0) != 0x80)), within(_SYMBOL[data]),
                            np.array([len(x) - len(set(x)) for x in lines]), np.diff(repeated[at])))
        names = [m.split()[0] for m in MEASURES.split(", ")]
        merged = [np.concatenate(c) for c in zip(*columns)] or [np.zeros(0)] * len(names)
        return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in merged], names)

    return measures


def screened_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's counts, whether they fail the basic limits, and whether it passes all quality rules."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rules = by_rejections_per_cost(docs)
    counted = docs.select("doc_id", "text", measured(spark)("text").alias("m")).select("doc_id", "text", "m.*")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    # a text that failed already isn't sent through the rules
    checked = counted.withColumn("base_failed", failed).withColumn("failed_rule", cascade(spark, rules)(F.when(~F.col("base_failed"), F.col("text"))))
    return checked.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                          (~F.col("base_failed") & F.col("failed_rule").isNull()).alias("kept"))
