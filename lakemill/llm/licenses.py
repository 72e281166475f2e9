"""Licence of every file: from its own notice, or from the nearest directory above it.

Texts are compared with known wordings by the cosine of their TF-IDF vectors: whole files with
full licence texts, passages that open like a standard header or a short licence with that
header or licence, and single sentences that speak of licences with usual notices.  The
first of these that finds a licence decides.  Word weights come from the number of files that
use each word, over the whole corpus.  A licence file covers its directory and all below, up
to the next licence file further down.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.llm.tables import saved
from lakemill.llm.words import blocks
from lakemill.operators.joins import broadcast_if_small

#: Usual short notices, by SPDX identifier.
NOTICES = {
    "MIT": "released under the MIT license",
    "Apache-2.0": "licensed under the Apache License, Version 2.0",
    "GPL-3.0": "this work is licensed under the GNU General Public License, version 3",
    "GPL-2.0": "this work is licensed under the GNU General Public License, version 2",
    "LGPL-3.0": "licensed under the GNU Lesser General Public License, version 3",
    "BSD-3-Clause": "licensed under the BSD 3-clause license",
    "MPL-2.0": "subject to the terms of the Mozilla Public License, version 2.0",
    "CC-BY-4.0": "licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "licensed under CC BY-NC 4.0",
}
#: Full licence texts, by SPDX identifier.
FULL_TEXTS = {
    f.name.removesuffix(".txt"): f.read_text("utf-8")
    for f in sorted(resources.files("lakemill.llm").joinpath("licence_texts").iterdir(), key=lambda f: f.name)
    if f.name.endswith(".txt")
}
_GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
#: Passages of source files: licence, how the passage opens, and its whole wording.
PASSAGES = [
    ("GPL-2.0", "is free software", _GNU_HEADER.format("General Public License", "2")),
    ("GPL-3.0", "is free software", _GNU_HEADER.format("General Public License", "3")),
    ("LGPL-2.1", "is free software", _GNU_HEADER.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0", "is free software", _GNU_HEADER.format("Lesser General Public License", "3")),
    ("Apache-2.0", "licensed under the apache license", (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0")),
    ("MPL-2.0", "this source code form is subject to", (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.")),
    ("MIT", "permission is hereby granted free of charge", FULL_TEXTS["MIT"]),
    ("ISC", "permission to use copy modify", FULL_TEXTS["ISC"]),
    ("BSD-2-Clause", "redistribution and use in source and binary forms", FULL_TEXTS["BSD-2-Clause"]),
    ("BSD-3-Clause", "redistribution and use in source and binary forms", FULL_TEXTS["BSD-3-Clause"]),
]
#: Every full text and passage has one of these.
LEGAL = re.compile(r"licen[sc]e|warrant", re.IGNORECASE)
CUE = re.compile(r"licen[sc]e", re.IGNORECASE)
SENTENCE_END = re.compile(r"\n|(?<=[.!?;])\s")
TERM = re.compile(r"[a-z0-9]+(?:[.-][a-z0-9]+)*")
#: Names of files that speak for their directory.
LICENCE_FILE = r"(?i)^(licen[sc]e|copying|notice)(\..*)?$"
LEAST_COSINE = 0.6
#: Of full texts and passages, whose many words leave less to chance.
LEAST_FULL_COSINE = 0.8


def _terms(text: str) -> Counter:
    return Counter(TERM.findall(text.lower()))


def _notices(text: str | None) -> set[str]:
    """The distinct sentences of a text that speak of licences."""
    if not text or not CUE.search(text):
        return set()
    return {part for part in SENTENCE_END.split(text) if CUE.search(part)}


VOCABULARY = frozenset(t for known in (*NOTICES.values(), *FULL_TEXTS.values(), *(p[2] for p in PASSAGES)) for t in _terms(known))


def _uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        found: Counter = Counter()
        for text in batch.column("text").to_pylist():
            found.update(VOCABULARY & set(TERM.findall((text or "").lower())))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["term", "n"])


def _own_licence(files: int, uses: dict[str, int]):
    weight = {t: math.log((files + 1) / (uses.get(t, 0) + 1)) + 1 for t in VOCABULARY}
    rare = math.log(files + 1) + 1  # of words that no notice has

    def unit(raw: dict[str, float]) -> dict[str, float]:
        norm = math.sqrt(sum(v * v for v in raw.values())) or 1.0
        return {t: v / norm for t, v in raw.items()}

    def vector(text: str) -> dict[str, float]:
        return unit({t: n * weight.get(t, rare) for t, n in _terms(text).items()})

    def damped(terms: list[str]) -> dict[str, float]:
        """For long texts, in which "the" would outweigh all else by its count."""
        return unit({t: (1 + math.log(n)) * weight.get(t, rare) for t, n in Counter(terms).items()})

    def cosine(a: dict[str, float], b: dict[str, float]) -> float:
        return sum(x * b.get(t, 0.0) for t, x in a.items())

    full = [(name, len(terms := TERM.findall(text.lower())), damped(terms)) for name, text in FULL_TEXTS.items()]
    passages: dict[str, list] = {}
    for name, opening, text in PASSAGES:
        terms = TERM.findall(text.lower())
        passages.setdefault(opening, []).append((name, len(" ".join(terms)), damped(terms)))

    worded = {name: v for some in passages.values() for name, _, v in some}

    def long_match(text: str | None) -> tuple[float, str | None]:
        """The full text that a file consists of, or else the best passage in it."""
        if not text or not LEGAL.search(text):
            return 0.0, None
        terms = TERM.findall(text.lower())
        near = [(name, v) for name, n, v in full if n / 2 <= len(terms) <= 2 * n]
        whole = damped(terms) if near else {}
        best = max(((cosine(v, whole), name) for name, v in near), default=(0.0, None))
        if best[0] >= LEAST_FULL_COSINE:
            return best
        line = " ".join(terms)
        found = {(name, line[m.start() : m.start() + size]) for opening, some in passages.items()
                 for m in re.finditer(rf"\b{opening}\b", line) for name, size, _ in some}
        scored = ((cosine(worded[name], damped(part.split())), name) for name, part in found)
        return max((s for s in scored if s[0] >= LEAST_FULL_COSINE), default=(0.0, None))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {name: vector(notice) for name, notice in NOTICES.items()}
        for batch in blocks(batches):
            names, scores = [], []
            for text in batch.column("text").to_pylist():
                best = long_match(text)
                if best[1] is None:
                    best = (LEAST_COSINE, None)
                for notice in _notices(text) if best[1] is None else ():
                    v = vector(notice)
                    best = max([best, *((sum(x * v.get(t, 0.0) for t, x in k.items()), n) for n, k in known.items())],
                               key=lambda b: (b[0], b[1] or ""))
                names.append(best[1])
                scores.append(best[0] if best[1] else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("path"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "path", "own", "cosine"])

    return run


def scan_licences(files: DataFrame) -> DataFrame:
    """The licence of every row of ``files(doc_id, path, text)``.

    Returns ``doc_id``, ``path``, ``licence`` (null if none applies), ``cosine`` (of its own notice,
    else null) and ``inherited_from`` (the directory whose licence file applies, else null).
    A file's own notice comes first.  Null texts have no notice, and null paths inherit
    nothing.  If a directory has several licence files, the first name in order counts.
    """
    files = files.select(F.col("doc_id").cast("long").alias("doc_id"), "path", "text")
    uses = {r.term: r.n for r in files.mapInArrow(_uses, "term string, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    own = files.mapInArrow(_own_licence(files.count(), uses), "doc_id long, path string, own string, cosine double")
    own = own.withColumn("directory", F.regexp_replace("path", "/?[^/]*$", ""))
    own = saved(own.withColumn("name", F.regexp_extract("path", "[^/]*$", 0)), "notices")

    covering = own.where(F.col("own").isNotNull() & F.col("name").rlike(LICENCE_FILE))
    covering = covering.groupBy(F.col("directory").alias("above")).agg(F.min("own").alias("given"))
    # Every directory once, with all directories above it; the longest with a licence file is nearest.
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    near = own.where("directory is not null").select("directory").distinct().withColumn("above", F.explode(above))
    near = near.join(broadcast_if_small(saved(covering, "covering")), "above").groupBy("directory")
    near = near.agg(F.max(F.struct(F.length("above"), "above", "given")).alias("near"))
    found = own.join(broadcast_if_small(saved(near, "near")), "directory", "left")
    inherited = F.when(F.col("own").isNull(), F.col("near.above"))
    return found.select("doc_id", "path", F.coalesce("own", "near.given").alias("licence"), "cosine", inherited.alias("inherited_from"))
