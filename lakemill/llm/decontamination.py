"""Finding benchmark items inside documents.

A document is read in windows as long as the items.  Windows are laid wherever it shares
a shingle with an item, since elsewhere no window can be similar enough.  A window and an
item become candidates by their SimHash fingerprints: 64 bits are cut into one block more
than the radius, so two fingerprints within the radius agree in at least one block.  The
weighted similarity of the full shingle sets then decides.

A shingle is five words; its weight is its number of characters, so rare long words count
for more than common short ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemill.llm.tables import by_id, let, saved, words_of
from lakemill.operators.joins import broadcast_if_small

WIDTH = 5
#: Fingerprints of texts with a similarity of 0.8 differ in 8 bits on average, with a
#: deviation of 2.7; the radius leaves room for four deviations.
RADIUS = 19
#: The low bits of a shingle's hash hold its weight.
WEIGHT_BITS = 8


def _word_hashes(text: Column) -> Column:
    """Words as hashes whose low bits hold the word's length, letters A to Z lower-cased."""
    lower = F.translate(text.cast("string"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.transform(words_of(lower), lambda w: _weighted(F.xxhash64(w), F.length(w)))


def _weighted(value: Column, weight: Column) -> Column:
    most = 2**WEIGHT_BITS - 1
    high = F.shiftleft(F.shiftright(value, WEIGHT_BITS), WEIGHT_BITS)
    return high.bitwiseOR(F.least(weight, F.lit(most)).cast("long"))


def _weight(value: Column) -> Column:
    return value.bitwiseAND(F.lit(2**WEIGHT_BITS - 1))


def _shingles(words: Column, width: int) -> Column:
    """The shingle that starts at each word."""
    def at(i: Column) -> Column:
        parts = [F.get(words, i + k) for k in range(width)]
        return _weighted(F.xxhash64(*parts), sum(_weight(p) for p in parts))

    starts = F.sequence(F.lit(0), F.size(words) - width)
    return F.when(F.size(words) >= width, F.transform(starts, at)).otherwise(F.array().cast("array<bigint>"))


def _fingerprint(words: Column) -> Column:
    """64 bits, each the majority vote of the words' hashes."""
    mixed = F.transform(words, lambda w: F.xxhash64(w))
    bits = F.sequence(F.lit(0), F.lit(63))
    return let(mixed, lambda m: _or_all(F.transform(bits, lambda j: _bit(m, j))))


def _bit(words: Column, j: Column) -> Column:
    one = F.lit(1).cast("long")
    ayes = F.aggregate(words, F.lit(0).cast("long"), lambda s, w: s + F.call_function("shiftright", w, j).bitwiseAND(one))
    return F.when(2 * ayes > F.size(words), F.call_function("shiftleft", one, j)).otherwise(F.lit(0).cast("long"))


def _or_all(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda s, x: s.bitwiseOR(x))


def _blocks(fingerprint: Column) -> Column:
    """The fingerprint in ``RADIUS + 1`` blocks, each with its number in front."""
    edges = [64 * k // (RADIUS + 1) for k in range(RADIUS + 2)]
    return F.array(*[
        F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit(2 ** (high - low) - 1)) + F.lit(k * 2**16)
        for k, (low, high) in enumerate(zip(edges, edges[1:]))
    ])


def _similarity(a: Column, b: Column) -> Column:
    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0).cast("long"), lambda s, x: s + _weight(x))

    return total(F.array_intersect(a, b)) / total(F.array_union(a, b))


def find_items(docs: DataFrame, items: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Which of ``items(item_id, text)`` stand in which of ``docs(doc_id, text)``.

    Returns one row per document and item that it holds: ``doc_id``, ``item_id``, ``start``
    (first word of the best window, from 0), ``n_words`` (its length) and ``similarity`` (at
    least the given one).  An item with fewer than five words is one shingle.  Null texts
    and texts without words match nothing.  Rows that share a ``doc_id``, null included,
    count as one document, and likewise for items.
    """
    docs = docs.select("doc_id", "text")
    items = items.select("item_id", _word_hashes(F.col("text")).alias("words")).where(F.size("words") > 0)
    items = items.withColumn("n_words", F.size("words")).withColumn("width", F.least(F.lit(WIDTH), "n_words"))
    items = saved(items.dropDuplicates(["item_id", "words"]), "items")
    widths = sorted(r[0] for r in items.select("width").distinct().collect())  # five values at most

    # Where a document shares a shingle with an item, a window of the item's size may start.
    hashed = docs.select("doc_id", _word_hashes(F.col("text")).alias("words"))
    starts = None
    for width in widths:
        own = items.where(F.col("width") == width)
        own = own.select("n_words", F.posexplode(_shingles(F.col("words"), width)).alias("place", "shingle")).distinct()
        seen = hashed.select("doc_id", F.posexplode(_shingles(F.col("words"), width)).alias("at", "shingle"))
        seen = seen.join(broadcast_if_small(saved(own, "shingles")), "shingle")
        seen = seen.select("doc_id", F.greatest(F.lit(0), F.col("at") - F.col("place")).alias("start"), "n_words", F.lit(width).alias("width"))
        starts = seen if starts is None else starts.union(seen)
    if starts is None:
        return docs.join(items, F.lit(False)).select(
            "doc_id", "item_id", F.lit(0).alias("start"), "n_words", F.lit(0.0).alias("similarity"))
    starts = starts.groupBy("doc_id").agg(F.collect_set(F.struct("start", "n_words", "width")).alias("windows"))
    starts = saved(starts.withColumnRenamed("doc_id", "id"), "starts")

    windows = docs.join(broadcast_if_small(starts), F.col("doc_id").eqNullSafe(F.col("id")))
    windows = windows.select("doc_id", _word_hashes(F.col("text")).alias("words"), "windows")
    cut = F.transform("windows", lambda w: F.struct(
        w["start"].alias("start"), w["n_words"].alias("n_words"), w["width"].alias("width"),
        F.slice("words", w["start"] + 1, w["n_words"]).alias("words")))
    windows = saved(windows.select("doc_id", F.inline(cut)), "windows").where(F.size("words") > 0)
    windows = windows.withColumn("mark", _fingerprint(F.col("words")))
    marked = items.select("item_id", "n_words", F.col("words").alias("item"), _fingerprint(F.col("words")).alias("item_mark"))
    index = saved(marked.withColumn("block", F.explode(_blocks(F.col("item_mark")))), "index")
    near = saved(windows, "marked").withColumn("block", F.explode(_blocks(F.col("mark"))))
    near = near.join(broadcast_if_small(index), ["n_words", "block"])
    near = near.where(F.bit_count(F.col("mark").bitwiseXOR(F.col("item_mark"))) <= RADIUS)

    score = F.lit(None).cast("double")
    for width in widths:
        exact = _similarity(_shingles(F.col("words"), width), _shingles(F.col("item"), width))
        score = F.when(F.col("width") == width, exact).otherwise(score)
    near = near.withColumn("similarity", score).where(F.col("similarity") >= similarity)
    best = F.max(F.struct("similarity", -F.col("start"), "n_words")).alias("best")
    best = near.groupBy("doc_id", "item_id").agg(best)
    return best.select("doc_id", "item_id", (-F.col("best")["col2"]).alias("start"), "best.n_words", "best.similarity")


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    found = saved(find_items(docs, items).select("doc_id").distinct(), "contaminated")
    return by_id(docs, found, "left_anti")
