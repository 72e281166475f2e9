"""Ranked lexical search: the best documents of a whole corpus for every query text.

Terms are dealt to owners by how common they are, the rarest first.  The documents are dealt
into shards of bounded size.  For every shard, the queries travel in bundles from owner to
owner; each query carries the documents found so far with their scores.  An owner adds what
its own terms contribute, by a cogroup of the bundles with its postings.  Documents that can
no longer reach the best ones of their shard, whatever the later owners add, are left behind.
The bound is exact, so nothing is lost.

All scores are integers, so the result does not depend on the order of additions.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemill.llm.tables import saved
from lakemill.llm.words import blocks, split_words
from lakemill.operators.joins import broadcast_if_small

#: Everything in ASCII but digits and letters parts terms.
BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: An owner has the terms found in less than one of this many documents; the last has the rest.
OWNER_LIMITS = (64, 8)

#: Postings in a shard of documents, and queries in a bundle, on average.
SHARD_POSTINGS = 500_000
BUNDLE_QUERIES = 1_000

#: The entry that holds a document's length; no term is empty.
LENGTH = ""

_COUNTS = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.string())), ("tfs", pa.list_(pa.int64()))])
_COUNTS_DDL = "doc_id bigint, n bigint, terms array<string>, tfs array<bigint>"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's distinct terms and their counts, its length first."""
    for block in blocks(batches):
        words, offsets = split_words(block.column("text"), BREAKS)
        size = np.diff(offsets)
        names = len(words.dictionary) + 1
        place = np.repeat(np.arange(len(size)), size) * names + words.indices.to_numpy() + 1
        found, tfs = np.unique(place, return_counts=True)
        found = np.concatenate([np.arange(len(size)) * names, found])  # term 0: the length
        order = np.argsort(found, kind="stable")
        found, tfs = found[order], np.concatenate([size, tfs])[order]
        terms = pa.concat_arrays([pa.array([LENGTH]), words.dictionary.cast(pa.string())]).take(pa.array(found % names))
        edges = pa.array(np.searchsorted(found, np.arange(len(size) + 1) * names).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id"), pa.array(size), pa.ListArray.from_arrays(edges, terms),
             pa.ListArray.from_arrays(edges, pa.array(tfs.astype(np.int64)))], schema=_COUNTS)


def terms_of(text: Column) -> Column:
    """The distinct terms of a text as an array; empty for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_distinct(F.filter(F.split(lower, BREAKS), lambda term: term != ""))


def _postings(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """How often each document holds each term of ``vocabulary``."""
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    counts = texts.mapInArrow(_count_terms, _COUNTS_DDL).withColumn("row", F.monotonically_increasing_id())
    found = counts.select("row", "doc_id", "n", F.explode(F.arrays_zip("terms", "tfs")).alias("found"))
    found = found.select("row", "doc_id", "n", F.col("found.terms").alias("term"), F.col("found.tfs").alias("tf"))
    return saved(found.join(broadcast_if_small(vocabulary), "term").drop("term"), "postings")


def _adder(best: int, last: bool):
    """An owner's step: add its postings to every query of a bundle, in one shard."""

    def add(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        carried = bundle.column("rows").combine_chunks()
        rows = np.concatenate([postings.column("row").to_numpy(), carried.flatten().to_numpy()])
        ids = np.concatenate([postings.column("doc_id").to_numpy(), bundle.column("ids").combine_chunks().flatten().to_numpy()])
        rows, first, place = np.unique(rows, return_index=True, return_inverse=True)
        ids, here = ids[first], place[: len(postings)]
        by_term = np.argsort(postings.column("term_id").to_numpy(), kind="stable")
        terms, here = postings.column("term_id").to_numpy()[by_term], here[by_term]
        gains = postings.column("gain").to_numpy()[by_term]

        columns = {"rows": [], "ids": [], "scores": []}
        start = len(postings)
        for wanted, scores, rest in zip(bundle.column("now"), bundle.column("scores"), bundle.column("rest").to_pylist()):
            total = np.zeros(len(rows), dtype=np.int64)
            before = scores.values.to_numpy()
            total[place[start : start + len(before)]] = before
            start += len(before)
            mine = wanted.values.to_numpy()
            for low, high in zip(np.searchsorted(terms, mine), np.searchsorted(terms, mine, side="right")):
                total[here[low:high]] += gains[low:high]  # a document has one posting a term
            kept = np.flatnonzero(total)
            if len(kept) > best:
                floor = np.partition(total[kept], -best)[-best]
                kept = kept[total[kept] + rest >= floor]
            if last:
                kept = kept[np.lexsort((rows[kept], ids[kept], -total[kept]))[:best]]
            for name, values in (("rows", rows), ("ids", ids), ("scores", total)):
                columns[name].append(values[kept])
        out = bundle.drop_columns(["now", "rest"])
        for name, values in columns.items():
            edges = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(edges), pa.array(np.concatenate([*values, np.empty(0, np.int64)]).astype(np.int64)))
            out = out.set_column(out.column_names.index(name), name, lists)
        return out

    return add


def rank_documents(documents: DataFrame, queries: DataFrame, best: int = 10) -> DataFrame:
    """The ``best`` highest-scoring documents of every query text, as
    ``(item_id, rank, doc_id, score)``; equal scores are ranked by ``doc_id``.

    ``documents`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``;
    other columns are ignored.  A document scores for every term that it shares with the
    query: more for rare terms and frequent use, less in long documents.  Only scores above
    0 count, so a query may get fewer rows or none.  Null and empty texts have no terms.
    Copies of a query row count once; queries that share an ``item_id`` but not a text are
    ranked apart.  Every row of ``documents`` is a document of its own, repeated ids
    included; one without an id counts in the statistics but cannot be returned.
    """
    items = queries.select("item_id", "text").distinct().select("item_id", terms_of(F.col("text")).alias("words"))
    items = saved(items.withColumn("item", F.monotonically_increasing_id()), "queries")
    words = items.select("item", F.explode("words").alias("term"))
    vocabulary = words.select("term").union(items.sparkSession.createDataFrame([(LENGTH,)], "term string")).distinct()
    vocabulary = saved(vocabulary.withColumn("term_id", F.monotonically_increasing_id()), "vocabulary")
    length_id = vocabulary.where(F.col("term") == LENGTH).first()["term_id"]

    postings = _postings(documents, vocabulary)
    lengths = postings.where((F.col("term_id") == length_id) & (F.col("tf") > 0))
    texts, total = lengths.agg(F.count("*"), F.coalesce(F.sum("tf"), F.lit(1))).first()
    postings = postings.where(F.col("term_id") != length_id)
    size = F.expr(f"10 + (90 * n * {texts}L) div {total}L")
    gain = F.expr("(1000000000 * tf) div (1000 * tf + 8 * m)")
    postings = postings.withColumn("m", size).withColumn("gain", gain).drop("m", "n", "tf")

    weight = F.floor(F.lit(1000.0) * F.ln(F.lit(2.0 * texts + 2) / (2 * F.col("df") + 1)))
    owner = F.lit(0)
    for limit in OWNER_LIMITS:
        owner = owner + (F.col("df") * limit >= texts).cast("int")
    terms = postings.groupBy("term_id").agg(F.count("*").alias("df"), F.max("gain").alias("most"))
    terms = terms.select("term_id", "df", weight.alias("weight"), owner.alias("owner"), (weight * F.col("most")).alias("most"))
    terms = saved(terms, "terms")

    shards = -(-(terms.agg(F.sum("df")).first()[0] or 0) // SHARD_POSTINGS) or 1
    bundles = -(-items.count() // BUNDLE_QUERIES) or 1
    bundle = F.pmod(F.xxhash64("item"), F.lit(bundles)).alias("bundle")
    known = words.join(vocabulary, "term").join(terms, "term_id")
    travelling = known.groupBy("item").agg(F.collect_list(F.struct("term_id", "owner", "most")).alias("terms"))
    nothing = F.array().cast("array<bigint>")
    every_shard = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(shards - 1).cast("bigint")))
    travelling = travelling.select(
        bundle, every_shard.alias("shard"), "item", "terms",
        nothing.alias("rows"), nothing.alias("ids"), nothing.alias("scores"))
    asked = saved(known.select("term_id", bundle, "weight", "owner").distinct(), "asked")

    for number in range(len(OWNER_LIMITS) + 1):
        own = broadcast_if_small(asked.where(F.col("owner") == number).drop("owner"))
        held = postings.where("doc_id is not null").join(own, "term_id").select(
            "bundle", F.pmod(F.xxhash64("row"), F.lit(shards)).alias("shard"), "term_id", "row", "doc_id",
            (F.col("weight") * F.col("gain")).alias("gain"))
        schema = travelling.schema
        now = F.transform(F.filter("terms", lambda t: t["owner"] == number), lambda t: t["term_id"])
        rest = F.aggregate(F.filter("terms", lambda t: t["owner"] > number), F.lit(0).cast("bigint"), lambda a, t: a + t["most"])
        ready = travelling.withColumns({"now": now, "rest": rest})
        step = _adder(best, last=number == len(OWNER_LIMITS))
        travelling = ready.groupBy("bundle", "shard").cogroup(held.groupBy("bundle", "shard")).applyInArrow(step, schema)

    found = travelling.select("item", F.explode(F.arrays_zip("rows", "ids", "scores")).alias("found"))
    found = found.select("item", "found.*")
    order = Window.partitionBy("item").orderBy(F.desc("scores"), "ids", "rows")
    top = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return top.join(items.select("item", "item_id"), "item").select(
        "item_id", "rank", F.col("ids").alias("doc_id"), F.col("scores").alias("score"))
