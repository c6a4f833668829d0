"""Licence notices in texts, by Dice coefficient with licence templates.

Texts are read as lower-case words, whatever lines and punctuation part them.
Every stretch of words is compared with each template over their sets of word
bigrams.  Two sets can only reach a coefficient ``t`` if the smaller has at least
``t / (2 - t)`` of the larger one's size, so a stretch is only looked at where
enough bigrams of a template stand close together.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from itertools import islice
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqtide.llm.workspace import Workspace

#: Wordings of licence notices, several for one licence where more are common.
TEMPLATES: tuple[tuple[str, str], ...] = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, "
            "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, "
            "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
                   "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
                "the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("all rights reserved", "All rights reserved."),
)

_WORD = re.compile(r"[^\W_]+(?:\.\d+)*")


def words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


class Scanner:
    """Finds the notices of a text that reach ``threshold`` with a template."""

    def __init__(self, templates, threshold: float):
        self.threshold = threshold
        self.templates = []  # name, bigrams with marks for start and end, first and last word, fewest bigrams, most words
        self.holders = defaultdict(list)
        for name, text in templates:
            found = words(text)
            if found:
                pairs = frozenset(zip(["", *found], [*found, ""]))
                for pair in pairs:
                    if "" not in pair:
                        self.holders[pair].append(len(self.templates))
                self.templates.append((name, pairs, found[0], found[-1], ceil(len(pairs) * threshold / (2 - threshold) - 1e-9) - 2,
                                       int(len(pairs) * (2 - threshold) / threshold + 1e-9) - 1))

    def notices(self, text: str) -> list[tuple[str, int, float]]:
        """``(licence, line, coefficient)`` of notices that don't overlap, the best first where they would."""
        found = words(text)
        hits = defaultdict(list)
        for k, pair in enumerate(zip(found, found[1:])):
            if pair in self.holders:
                for t in self.holders[pair]:
                    hits[t].append(k)
        fits = []
        for t, template in enumerate(self.templates):
            if len(hits[t]) >= template[4]:
                fits += self._stretches(found, hits[t], *template)
        taken: list[tuple[int, int, str, float]] = []
        used: set[int] = set()
        for dice, size, name, start in sorted(fits, key=lambda f: (f[0], f[1], f[2], -f[3]), reverse=True):
            if used.isdisjoint(range(start, start + size)):
                used.update(range(start, start + size))
                taken.append((start, size, name, dice))
        if not taken:
            return []
        lower, line, at, done, out = text.lower(), 0, 0, 0, []
        places = _WORD.finditer(lower)
        for start, _, name, dice in sorted(taken):
            place = next(islice(places, start - done, None)).start()
            line += lower.count("\n", at, place)
            at, done = place, start + 1
            out.append((name, line, dice))
        return out

    def _stretches(self, found: list[str], hits: list[int], name: str, pairs: frozenset, first: str, last: str, fewest: int, most: int):
        """The best stretch from each start; one that begins or ends in foreign words is never the best."""
        for start in sorted({*hits, *(k for k, word in enumerate(found) if word == first)}):
            if bisect_left(hits, start + most - 1) - bisect_left(hits, start) < fewest:
                continue
            own, shared, best = set(), int(found[start] == first), (0.0, 0)
            for k in range(start, min(start + most, len(found))):
                if k > start and (pair := (found[k - 1], found[k])) not in own:
                    own.add(pair)
                    shared += pair in pairs
                best = max(best, (2 * (shared + (found[k] == last)) / (len(own) + 2 + len(pairs)), k - start + 1))
            if best[0] >= self.threshold:
                yield best[0], best[1], name, start


def license_notices(docs: DataFrame, templates=TEMPLATES, threshold: float = 0.8) -> DataFrame:
    """``row`` (a struct of all columns of ``docs`` but ``text``), ``license``, ``line`` (from 0) and ``dice``, one row for each notice.

    Scans whole texts; a notice may share its line with other words or go over several.  Null and empty texts
    have no notice.  Of overlapping notices the best counts; equal coefficients go to the longer one, then to the later name.
    """
    Workspace(docs.sparkSession)
    scanner = Scanner(templates, threshold)

    @F.arrow_udf("array<struct<license: string, line: int, dice: double>>")
    def scan(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("license", pa.string()), ("line", pa.int32()), ("dice", pa.float64())]))
        return pa.array([[dict(zip(("license", "line", "dice"), n)) for n in scanner.notices(t.as_py() or "")] for t in texts], kind)

    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"))
    return docs.select(row.alias("row"), scan(F.col("text").cast("string")).alias("found")).select("row", F.explode("found").alias("f")).select("row", "f.*")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return license_notices(docs).select("row.*", "license", "line", "dice")
