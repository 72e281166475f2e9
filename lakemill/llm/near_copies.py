"""Near-copies of documents by b-bit MinHash.

Every document's set of word shingles gets 256 minima.  Runs of six minima are its
bands: documents that share a band are candidates.  Only the two lowest bits of each
minimum are kept, packed into eight longs, and the share of equal two-bit fields,
corrected for chance matches, estimates how similar two sets are.  Candidates whose
estimate leaves room for a link are confirmed on their full sets.

Texts with equal sets are one node, so a group of exact copies costs one row.  Within a
band's bucket the members are first compared with one of them, the centre, which links
most of a group of near-copies with one row each.  Members that are still apart
afterwards, the strays, are compared with all others, first by packed signatures, then by
full sets.  For this the members are dealt into blocks, and each pair of blocks meets on its
own.  So no task needs a whole group at once, and no table of all pairs is ever written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemill.llm.components import connected_components
from lakemill.llm.tables import by_id, saved, with_row_keys
from lakemill.llm.words import blocks, hash_words, mix, shingle_sets, split_words
from lakemill.operators.joins import broadcast_if_small

MINIMA, BAND_ROWS = 256, 6
BANDS = MINIMA // BAND_ROWS
#: Every second bit: one per packed two-bit field.
FIELDS = 0x5555555555555555
#: The estimate's standard error at a similarity of 0.8 is 0.03; candidates may fall short by five.
SLACK = 0.15
#: Members of a block; two blocks are compared at a time.
BLOCK_ROWS = 1024

_random = np.random.default_rng(20)
_XOR = _random.integers(0, 2**32, MINIMA, dtype=np.uint32)
_TIMES = _random.integers(0, 2**32, MINIMA, dtype=np.uint32) | np.uint32(1)


def minima(shingles: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The smallest of each of 256 hashes over every non-empty set, one row per set."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full((len(edges) - 1, MINIMA), 2**32 - 1, dtype=np.uint32)
    filled = np.flatnonzero(np.diff(edges))
    start = 0
    while start < len(filled):  # sets of about 32,000 shingles together, which stay in cache
        first = edges[filled[start]]
        end = max(start + 1, int(np.searchsorted(edges[filled], first + 32_768)))
        rows = filled[start:end]
        part, at = low[first : edges[rows[-1] + 1]], edges[rows] - first
        for k in range(MINIMA):
            out[rows, k] = np.minimum.reduceat((part ^ _XOR[k]) * _TIMES[k], at)
        start = end
    return out


def pack(low: np.ndarray) -> np.ndarray:
    """The two lowest bits of each minimum, 32 to a long."""
    fields = (low & np.uint32(3)).astype(np.uint64).reshape(len(low), -1, 32)
    return np.bitwise_or.reduce(fields << (2 * np.arange(32, dtype=np.uint64)), axis=2)


def estimated_similarity(differing: Column | np.ndarray) -> Column | np.ndarray:
    """Similarity from the number of differing two-bit fields; a quarter of the others match by chance."""
    return 1 - differing / (MINIMA * 0.75)


def _lists(values: np.ndarray) -> pa.Array:
    flat = pa.array(np.ascontiguousarray(values).view(np.int64).ravel())
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], flat)


def _set_keys(shingles: np.ndarray, edges: np.ndarray) -> list[np.ndarray]:
    """Two 64-bit sums that name a set; sets are equal if both are."""
    sums = []
    for salt in (0x2545F4914F6CDD1D, 0x9E3779B97F4A7C15):
        total = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles ^ np.uint64(salt)), dtype=np.uint64)])
        sums.append((total[edges[1:]] - total[edges[:-1]]).view(np.int64))
    return sums


def _profiles(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words, offsets = split_words(batch.column("text"))
            shingles, edges = shingle_sets(hash_words(words), offsets, width)
            low, (key1, key2) = minima(shingles, edges), _set_keys(shingles, edges)
            banded = low[:, : BANDS * BAND_ROWS].astype(np.uint64).reshape(len(low), BANDS, BAND_ROWS)
            bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(low), 1))
            for k in range(BAND_ROWS):
                bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + banded[:, :, k])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(edges)), pa.array(key1), pa.array(key2),
                 _lists(pack(low)), _lists(bands)],
                ["doc_id", "n_shingles", "key1", "key2", "packed", "bands"],
            )

    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words, offsets = split_words(batch.column("text"))
            shingles, edges = shingle_sets(hash_words(words), offsets, width)
            key1, key2 = _set_keys(shingles, edges)
            lists = pa.ListArray.from_arrays(edges.astype(np.int32), pa.array(shingles.view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(key1), pa.array(key2), lists], ["key1", "key2", "shingles"])

    return run


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal ``keys``; rows must come sorted by them."""
    held: list[pa.Table] = []  # rows of the last run, which may go on in the next batch
    for batch in batches:
        if not len(batch):
            continue
        table = pa.concat_tables([*held, pa.Table.from_batches([batch])]).combine_chunks()
        new = sum(np.abs(np.diff(table.column(k).to_numpy())) != 0 for k in keys)
        edges = [0, *(np.flatnonzero(new) + 1)]
        for start, end in zip(edges, edges[1:]):
            yield table.slice(start, end - start)
        held = [table.slice(edges[-1])]
    yield from held


def _pair(columns: tuple[str, str], rows: list[np.ndarray]) -> pa.RecordBatch:
    both = np.unique(np.concatenate(rows), axis=0)
    return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], list(columns))


def in_block_pairs(rows: DataFrame) -> DataFrame:
    """Deal each group's rows into blocks, and copy each to all pairs of blocks in which it has to meet others.

    A group has ``members`` rows, of which ``strays`` are outside its ``main`` component.  Strays
    and others have blocks of their own.  Every stray meets every other row in exactly one
    ``block`` (a pair of blocks); rows of the main component do not meet each other.
    ``side`` is 1 in the pair's first block, which holds strays, -1 in its second, and 0 if both are one.
    """
    stray = F.col("component") != F.col("main")
    first = F.ceil(F.col("strays") / BLOCK_ROWS).cast("long")
    every = first + F.ceil((F.col("members") - F.col("strays")) / BLOCK_ROWS).cast("long")
    place = F.xxhash64("node")
    dealt = rows.withColumn("_home", F.when(stray, F.pmod(place, first)).otherwise(first + F.pmod(place, every - first)))
    dealt = dealt.withColumn("_every", every).where(first > 0)
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.when(stray, every).otherwise(first) - 1)))
    pair = F.least("_home", "_other") * F.col("_every") + F.greatest("_home", "_other")
    side = F.signum(F.col("_other") - F.col("_home")).cast("int")
    return dealt.withColumn("block", pair).withColumn("side", side).drop("_home", "_every", "_other")


def _close_by_signature(room: float):
    """Of each bucket's pairs of blocks, the members that may have a link to another component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for group in _groups(batches, ["bucket", "block"]):
            node, component = group.column("node").to_numpy(), group.column("component").to_numpy()
            packed = [group.column(f"p{k}").to_numpy().view(np.uint64) for k in range(MINIMA // 32)]
            side = group.column("side").to_numpy()
            stray, others = np.flatnonzero(side >= 0), np.flatnonzero(side <= 0)
            close = np.zeros(len(node), dtype=bool)
            for some in np.array_split(stray, len(stray) // 256 + 1):
                differing = np.zeros((len(some), len(others)), dtype=np.uint16)
                for p in packed:
                    x = p[some][:, None] ^ p[others][None, :]
                    differing += np.bitwise_count((x | (x >> np.uint64(1))) & np.uint64(FIELDS))
                apart = component[some][:, None] != component[others][None, :]
                hit = apart & (estimated_similarity(differing) >= room)
                close[some] |= hit.any(1)
                close[others] |= hit.any(0)
            if close.any():
                found.append(np.stack([group.column("main").to_numpy()[close], node[close]], 1))
            if len(found) > 1000:
                yield _pair(("main", "node"), found)
                found = []
        if found:
            yield _pair(("main", "node"), found)

    return run


def _links_between_components(percent: int):
    """Exact links from each stray to every other component that it meets in a pair of blocks, one for each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, ["main", "block"]):
            node, component = group.column("node").to_numpy(), group.column("component").to_numpy()
            lists = group.column("shingles").combine_chunks()
            sizes, flat = pc.list_value_length(lists).to_numpy(), lists.flatten().to_numpy()
            edges = np.concatenate([[0], np.cumsum(sizes)])
            side = group.column("side").to_numpy()
            owner = np.repeat(np.arange(len(node)), sizes)
            order = np.flatnonzero(side[owner] <= 0)
            order = order[np.argsort(flat[order], kind="stable")]
            ranked, owner = flat[order], owner[order]
            links = []
            for s in np.flatnonzero(side >= 0):
                own = flat[edges[s] : edges[s + 1]]
                first, last = np.searchsorted(ranked, own, "left"), np.searchsorted(ranked, own, "right")
                n = last - first
                at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
                common = np.bincount(owner[at], minlength=len(node))
                linked = (100 * common >= percent * (sizes + sizes[s] - common)) & (component != component[s])
                partner = np.flatnonzero(linked)
                _, one = np.unique(component[partner], return_index=True)
                links.append(np.stack([np.full(len(one), node[s]), node[partner[one]]], 1))
            if sum(map(len, links)):
                yield _pair(("a", "b"), links)

    return run


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-copies among ``docs(doc_id, text)``; other columns are ignored.

    Two documents are linked if they share at least ``percent`` per cent of their distinct
    ``width``-word shingles.  A text with fewer words is one shingle as a whole.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest ``doc_id`` that links lead to) and ``kept`` (``doc_id`` is that smallest one).
    Null texts and texts without words have an empty set and stay alone.  Repeated rows
    get equal results.  A null ``doc_id`` takes part, but never names a group that has
    other documents; where all are null, ``component_id`` is null and ``kept`` is true.
    """
    room = percent / 100 - SLACK
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    shape = "doc_id long, n_shingles long, key1 long, key2 long, packed array<long>, bands array<long>"
    profiles = saved(
        source.mapInArrow(_profiles(width), shape).withColumn("row", F.monotonically_increasing_id()), "profiles"
    )

    # Equal sets are one node, named by its first row.
    key = ["key1", "key2"]
    filled = profiles.where("n_shingles > 0")
    classes = saved(filled.groupBy(*key).agg(F.min("row").alias("node"), F.min("doc_id").alias("first_id")), "classes")
    nodes = filled.join(broadcast_if_small(classes.select(F.col("node").alias("row"))), "row", "left_semi")
    nodes = saved(nodes.select(F.col("row").alias("node"), *key, "doc_id", "n_shingles", "packed", "bands"), "nodes")

    banded = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(
        F.count("*").alias("members"), F.min(F.struct(F.xxhash64("node").alias("h"), "node")).alias("centre")
    )
    shared = saved(shared.where("members > 1").select("bucket", "members", F.col("centre.node").alias("centre")), "shared")
    members = saved(banded.join(broadcast_if_small(shared), "bucket"), "members")

    signed = nodes.select("node", "n_shingles", "packed")

    def side(name: str) -> DataFrame:
        return signed.select(F.col("node").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("packed").alias(f"p_{name}"))

    def full_sets(some: DataFrame) -> DataFrame:
        """The shingles of some nodes, from their texts."""
        wanted = saved(nodes.join(some.distinct(), "node", "left_semi").select("node", "doc_id", *key), "wanted")
        texts = by_id(source, wanted.select("doc_id"), "left_semi")
        sets = texts.mapInArrow(_sets(width), "key1 long, key2 long, shingles array<long>")
        named = broadcast_if_small(wanted.select("node", *key))
        return saved(sets.join(named, key).select("node", "shingles").dropDuplicates(["node"]), "sets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The pairs whose full sets are similar enough."""
        pairs = saved(pairs, "candidates")
        sets = full_sets(pairs.select(F.col("a").alias("node")).union(pairs.select(F.col("b").alias("node"))))
        both = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("s_a")), "a")
        both = both.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("s_b")), "b")
        common = F.size(F.array_intersect("s_a", "s_b"))
        both = both.select("a", "b", common.alias("common"), (F.size("s_a") + F.size("s_b")).alias("total"))
        return both.where(100 * F.col("common") >= percent * (F.col("total") - F.col("common"))).select("a", "b")

    # First links: every member against its bucket's centre.
    stars = members.where("node <> centre").select(F.col("centre").alias("a"), F.col("node").alias("b")).distinct()
    stars = stars.join(side("a"), "a").join(side("b"), "b")
    stars = stars.where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    differing = sum(
        F.bit_count((x.bitwiseOR(F.shiftrightunsigned(x, 1))).bitwiseAND(F.lit(FIELDS)))
        for x in (F.col("p_a")[k].bitwiseXOR(F.col("p_b")[k]) for k in range(MINIMA // 32))
    )
    links = saved(confirmed(stars.where(estimated_similarity(differing) >= room).select("a", "b")), "links")
    found = saved(connected_components(links), "components")

    # Then the buckets that still hold several components: who may be close to another one?
    labelled = members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    labelled = saved(labelled, "labelled")
    parts = labelled.groupBy("bucket", "component").agg(F.count("*").alias("n"), F.max(F.col("node") == F.col("centre")).alias("central"))
    mixed = parts.groupBy("bucket").agg(
        F.max(F.when(F.col("central"), F.col("component"))).alias("main"),
        F.sum(F.when(F.col("central"), 0).otherwise(F.col("n"))).alias("strays"),
    )
    mixed = saved(mixed.where("strays > 0"), "mixed")
    apart = in_block_pairs(labelled.join(mixed, "bucket")).join(signed, "node")
    apart = apart.select("bucket", "block", "side", "main", "node", "component",
                         *[F.col("packed")[k].alias(f"p{k}") for k in range(MINIMA // 32)])
    apart = apart.repartition("bucket", "block").sortWithinPartitions("bucket", "block")
    close = saved(apart.mapInArrow(_close_by_signature(room), "main long, node long").distinct(), "close")

    # These meet once more, by the component that they are apart from, with their full sets.
    sets = full_sets(close.select("node"))
    close = saved(close.join(found, "node", "left").withColumn("component", F.coalesce("component", "node")), "close")
    sizes = close.groupBy("main").agg(F.count("*").alias("members"), F.count_if(F.col("component") != F.col("main")).alias("strays"))
    close = in_block_pairs(close.join(saved(sizes, "sizes"), "main")).join(sets, "node")
    close = close.select("main", "block", "side", "node", "component", "shingles")
    close = close.repartition("main", "block").sortWithinPartitions("main", "block")
    late = saved(close.mapInArrow(_links_between_components(percent), "a long, b long"), "late")
    found = saved(connected_components(links.union(late)), "components")

    # Back to all rows: class, then component, named by its smallest document.
    joined = classes.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    joined = saved(joined, "joined")
    names = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = saved(joined.join(names, "component").select(*key, "component_id"), "named")
    rows = profiles.select("doc_id", "n_shingles", *key).join(named, key, "left")
    alone = F.col("n_shingles") == 0
    component = F.when(alone, F.col("doc_id")).otherwise(F.col("component_id"))
    return rows.select("doc_id", "n_shingles", component.alias("component_id"),
                       F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``docs`` for each group of near-copies, with all its columns.

    The row with the smallest ``doc_id`` stays.  Every row is judged by its own text, also where
    ids are repeated or null.  Null texts and texts without words always stay.
    """
    rows = with_row_keys(docs)
    groups = near_copies(rows.select(F.col("row").alias("doc_id"), "doc.text"), width, percent)
    copies = saved(groups.where("not kept").select(F.col("doc_id").alias("row")), "copies")
    return rows.join(broadcast_if_small(copies), "row", "left_anti").select("doc.*")
