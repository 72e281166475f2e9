"""Packing is an exact round trip: the pieces give back every document, and fill their sequences."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from lakemill.llm import packing
from lakemill.llm.packing import pack_documents, training_sequences
from lakemill.sources.tables import table


@pytest.fixture(scope="module")
def path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def check(docs, pieces, path, length):
    encode = Tokenizer.from_file(path).encode
    rows = [(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens, r.sequence_id, r.offset) for r in pieces.collect()]
    want = Counter((d, *encode(text or "", add_special_tokens=False).ids, 1) for d, text in docs)
    found, run = Counter(), []
    by_doc = defaultdict(list)
    for row in rows:
        by_doc[row[0]].append(row)
    for doc, parts in by_doc.items():
        copies = sum(n for key, n in want.items() if key[0] == doc)
        if copies == 1:  # the pieces of documents that share an id cannot be told apart
            run = [i for part in sorted(parts, key=lambda r: r[1]) for i in part[2]]
            found[(doc, *run)] += 1
            assert {part[3] for part in parts} == {len(run)}
    assert found == Counter({key: n for key, n in want.items() if sum(m for k, m in want.items() if k[0] == key[0]) == 1})
    assert sum(len(r[2]) for r in rows) == sum((len(key) - 1) * n for key, n in want.items())
    windows = defaultdict(list)
    for row in rows:
        windows[row[4]].append((row[5], len(row[2])))
    for parts in windows.values():
        end = 0
        for offset, size in sorted(parts):
            assert offset == end and size > 0
            end += size
        assert end <= length and end & (end - 1) == 0
    return windows


@pytest.mark.parametrize("by_word", [False, True])
def test_round_trip_of_the_corpus(spark, sf001, path, by_word):
    docs = table(spark, sf001, "documents")
    pieces = pack_documents(docs, path, by_word=by_word)
    windows = check([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], pieces, path, 2048)
    sequences = training_sequences(pieces).collect()
    assert len(sequences) == len(windows)
    assert all(sum(s.lengths) == len(s.ids) // 4 for s in sequences)


@pytest.mark.parametrize("most, by_word", [(packing.OPEN_WINDOWS, False), (3, True)])
def test_odd_rows_and_few_open_windows(spark, monkeypatch, path, most, by_word):
    monkeypatch.setattr(packing, "OPEN_WINDOWS", most)
    monkeypatch.setattr(packing, "KNOWN_WORDS", most)
    docs = [(1, None), (2, ""), (3, "\n\t "), (4, "word " * 5_000), (5, "a b"), (5, "a b"), (None, "no id"), (6, "日本語 ñ 🙂")]
    docs += [(10 + i, "tokens here " * (i % 37)) for i in range(300)]
    frame = spark.createDataFrame([(d, t, "x", 0) for d, t in docs], "doc_id bigint, text string, ids string, offset int").coalesce(1)
    check(docs, pack_documents(frame, path, length=64, by_word=by_word), path, 64)
    assert pack_documents(frame.limit(0), path).count() == 0


def test_few_windows_stay_open():
    levels, full = packing.Levels(64), 0
    sizes = np.random.default_rng(1).integers(1, 33, 20_000)
    for size in sizes:
        full += levels.place((0, 0, np.zeros(size, dtype="<u4"), size)) is not None
    assert levels.counts.sum() < 200 and full > 0.98 * sizes.sum() / 64


def test_length_must_be_a_power_of_two(spark, path):
    with pytest.raises(ValueError):
        pack_documents(spark.createDataFrame([(1, "a")], "doc_id bigint, text string"), path, length=100)
