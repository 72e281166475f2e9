"""Ranked lexical search against a plain count of every document and query."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from lakemill.llm import ranked_search
from lakemill.llm.queries import benchmark_matches
from lakemill.llm.ranked_search import rank_documents
from tests.oracle import duck

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))


def search(docs, items, best=10):
    """Every item's best documents, by scoring every document."""
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    sizes = [sum(c.values()) for _, c in counts]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(term for _, c in counts for term in c)
    found = []
    for item_id, text in items:
        scores = []
        for (doc_id, c), size in zip(counts, sizes):
            score = 0
            for term in set(terms(text)) & set(c):
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[term] + 1)))
                score += weight * (10**9 * c[term] // (1000 * c[term] + 8 * (10 + 90 * size * n // total)))
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        found += [(item_id, k, doc_id, -score) for k, (score, doc_id) in enumerate(sorted(scores)[:best], 1)]
    return sorted(found)


def rows(df):
    return sorted(map(tuple, df.select("item_id", "rank", "doc_id", "score").collect()))


@pytest.mark.parametrize("shard", [ranked_search.SHARD_POSTINGS, 1_000])
def test_equals_scoring_every_document(spark, sf001, monkeypatch, shard):
    monkeypatch.setattr(ranked_search, "SHARD_POSTINGS", shard)
    con = duck(sf001)
    want = search(con.execute("SELECT doc_id, text FROM documents").fetchall(),
                  con.execute("SELECT item_id, text FROM benchmark").fetchall())
    assert rows(benchmark_matches(spark, sf001)) == want


def test_odd_rows_and_ties(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "SHARD_POSTINGS", 20)
    monkeypatch.setattr(ranked_search, "BUNDLE_QUERIES", 2)
    docs = [(i, "red apple") for i in range(40)]  # copies: all scores are equal
    docs += [(50, None), (51, ""), (52, "--- ..."), (None, "green pear"), (53, "Green PEAR pear ÄPFEL"), (54, "long " * 5_000 + "pear")]
    docs += [(60 + i, f"word{i}") for i in range(100)]
    items = [(1, "Apple!"), (2, "pear, green"), (3, None), (4, ""), (5, "nothing-known"), (6, "Äpfel"), (7, "äpfel"), (None, "red pear")]
    frame = spark.createDataFrame([(d, t, "x", 7) for d, t in docs], "doc_id bigint, text string, term string, row int").repartition(7)
    queries = spark.createDataFrame([(i, t, 1) for i, t in items + [items[0]]], "item_id bigint, text string, rank int")
    got = sorted(map(tuple, rank_documents(frame, queries, best=3).collect()), key=str)
    assert got == sorted(_known_first(docs, items), key=str)


def _known_first(docs, items):
    named = search(docs, [i for i in items if i[0] is not None], best=3)
    return named + [(None, *row[1:]) for row in search(docs, [(0, text) for item, text in items if item is None], best=3)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a word")], "item_id bigint, text string")
    assert rank_documents(docs, items).count() == 0
    assert rank_documents(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0
