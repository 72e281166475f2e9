"""A quality score from histogram gradient-boosted trees over document statistics.

The trees are fitted to a bounded sample of labelled documents and flattened into arrays:
node ``i`` has its children at ``2 i + 1`` and ``2 i + 2``.  A batch of documents then walks
through each tree together, one numpy step per level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemill.llm.words import blocks, hash_words, split_words

TREES, DEPTH, BINS, RATE, LEAST_ROWS = 60, 4, 64, 0.2, 5
#: Labelled documents that the trees are fitted to, at most; those with the lowest hashes of their id.
SAMPLE_ROWS = 20_000

#: Kinds of bytes that are counted; every other byte is of kind 0.
BYTE_KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t\r\x0b\x0c", b"\n",
              b".", b",;:", b"!?", b"#*$%&|<>", b"()[]{}\"'/\\-_=+@^~`", bytes(range(128, 192)), bytes(range(192, 256))]


def document_statistics(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text; a null or empty text has zeros only."""
    data = [(t.as_py() or "").encode() for t in texts]
    sizes = np.array([len(d) for d in data], dtype=np.int64)
    kind = np.zeros(256, dtype=np.int64)
    for k, members in enumerate(BYTE_KINDS, 1):
        kind[list(members)] = k
    kinds = len(BYTE_KINDS) + 1
    row = np.repeat(np.arange(len(data)), sizes)
    counts = np.bincount(row * kinds + kind[np.frombuffer(b"".join(data), dtype=np.uint8)], minlength=len(data) * kinds)
    shares = counts.reshape(len(data), kinds) / np.maximum(sizes, 1)[:, None]

    words, offsets = split_words(texts)
    n = np.diff(offsets)
    owner, hashed = np.repeat(np.arange(len(data)), n), hash_words(words)
    order = np.lexsort((hashed, owner))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (np.diff(owner[order]) != 0) | (hashed[order][1:] != hashed[order][:-1])
    distinct = np.bincount(owner[order][new], minlength=len(data))
    run = np.diff(np.append(np.flatnonzero(new), len(order)))
    most = np.zeros(len(data))
    np.maximum.at(most, owner[order][new], run)
    stutter = np.bincount(owner[1:][(hashed[1:] == hashed[:-1]) & (owner[1:] == owner[:-1])], minlength=len(data))
    some = np.maximum(n, 1)
    return np.column_stack([shares, np.log1p(n), sizes / some, distinct / some, most / some, stutter / some])


@dataclass
class Trees:
    """Flattened trees: per tree and inner node the feature and threshold, per leaf the value."""

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The chance of label 1 for every row."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray) -> Trees:
    """Boost trees on the logistic loss, choosing splits from histograms of binned features.

    Without rows every score is 0.5; with one label only, all scores are close to it.
    """
    inner = 2**DEPTH - 1
    share = (y.sum() + 0.5) / (len(y) + 1)
    out = Trees(float(np.log(share / (1 - share))), np.zeros((TREES, inner), dtype=np.int64),
                np.full((TREES, inner), np.inf), np.zeros((TREES, inner + 1)))
    if not len(y):
        return out
    cuts = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.column_stack([np.searchsorted(cuts[:, f], x[:, f], "left") for f in range(x.shape[1])])
    features = x.shape[1]
    total = np.full(len(y), out.start)
    for t in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(DEPTH):
            first, width = 2**level - 1, 2**level
            key = ((node - first)[:, None] * features + np.arange(features)) * BINS + binned
            g, h, n = (np.bincount(key.ravel(), np.repeat(w, features), minlength=width * features * BINS)
                       .reshape(width, features, BINS).cumsum(2) for w in (slope, curve, np.ones(len(y))))
            gain = g**2 / (h + 1) + (g[..., -1:] - g) ** 2 / (h[..., -1:] - h + 1) - g[..., -1:] ** 2 / (h[..., -1:] + 1)
            gain[(n < LEAST_ROWS) | (n[..., -1:] - n < LEAST_ROWS)] = 0
            best = gain[..., :-1].reshape(width, -1).argmax(1)
            feature, cut = best // (BINS - 1), best % (BINS - 1)
            split = gain[np.arange(width), feature, cut] > 1e-6
            at = slice(first, first + width)
            out.feature[t, at] = feature
            out.threshold[t, at] = np.where(split, cuts[cut, feature], np.inf)
            mine = node - first
            node = 2 * node + 1 + (split[mine] & (binned[np.arange(len(y)), feature[mine]] > cut[mine]))
        leaf = node - inner
        out.leaf[t] = RATE * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + 1)
        total += out.leaf[t][leaf]
    return out


def _fold(doc_id: str, folds: int) -> Column:
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def train(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Trees:
    """Fit the trees to at most ``rows`` labelled documents outside the held-out third."""
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & (_fold("doc_id", 3) != 1))
    known = known.groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("doc_id", "text", "quality")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            x = document_statistics(batch.column("text"))
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], x.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), lists], ["doc_id", "quality", "x"])

    kind = sample.schema["doc_id"].dataType.simpleString()
    measured = sample.mapInArrow(measure, f"doc_id {kind}, quality int, x array<double>").toPandas()
    measured = measured.sort_values("doc_id", kind="stable")  # the same rows in the same order give the same trees
    x = np.array(measured["x"].tolist()) if len(measured) else np.zeros((0, 1))
    return fit_trees(x, measured["quality"].to_numpy(dtype=float))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A quality score for every row of ``docs(doc_id, text)``, learnt from ``labels(doc_id, quality)``.

    Returns ``doc_id``, ``held_out`` (whether labels of this document were never learnt from),
    ``score`` (0 to 1, higher: label 1 is likelier) and ``predicted`` (0 or 1).  Only the text
    enters a score.  Null and empty texts are scored as texts without words; repeated rows
    get equal scores; a null ``doc_id`` is not held out.  Without labels all scores are 0.5.
    """
    trees = train(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            score = pa.array(trees.score(document_statistics(batch.column("text"))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), score], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")
    held_out = F.coalesce(_fold("doc_id", 3) == 1, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
