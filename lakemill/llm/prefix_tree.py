"""The tree of shared conversation beginnings, built as a burst trie.

Conversations that begin with the same turns share the nodes of those turns.  A container holds
the rest of all conversations below one head of the tree.  One that holds too many is burst:
its head becomes a node, and the conversations move on to containers by their next turn.  The
containers that remain are bounded; each is sorted and swept into nodes by one task.

Equal conversations are first made one, so that copies alone never burst a container.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.llm.tables import saved
from lakemill.operators.joins import broadcast_if_small

#: Most different conversations in a container.
CONTAINER_SIZE = 1_000

#: Conversation ids are joined into texts by ranges of this many ids.
ID_RANGE = 4_096

_NODE_DDL = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
             "saved_tokens bigint, ending binary, above array<binary>")
_NODE = pa.schema([
    *[(name, pa.int64()) for name in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")],
    ("ending", pa.binary()), ("above", pa.list_(pa.binary()))])


def _digest(*parts) -> F.Column:
    return F.unhex(F.md5(F.concat(*parts)))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation's turns as digests in order (``path``), their text sizes in bytes, and
    a digest of them all (``ending``)."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = _digest(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    step = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", turn.alias("id"), F.octet_length(text).cast("bigint").alias("size"))
    steps = turns.select("conv_id", step.alias("step"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select("conv_id", F.lit(None).cast(steps.schema["step"].dataType).alias("step")))
    # Only digests are moved and gathered, never texts.
    paths = steps.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    paths = paths.select(F.col("conv_id").cast("bigint"), F.col("steps.id").alias("path"), F.col("steps.size").alias("sizes"))
    return paths.withColumn("ending", _digest(F.array_join(F.transform("path", F.hex), "")))


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of every container; its rows come one after the other, sorted by path."""

    def nodes(rows: list[dict]) -> pa.RecordBatch:
        top = rows[0]
        found = [dict(parent=None, depth=top["depth"], size=top["size"], low=None, n=0, children=0, ending=None)]
        line, path = [0], []  # the nodes from the top to the latest one, and its path
        for row in rows:
            shared = 0
            while shared < len(path) and path[shared] == row["path"][shared]:
                shared += 1  # a sorted path never ends inside the one before
            del line[shared + 1 :]
            path = row["path"]
            for k in range(shared, len(path)):
                found.append(dict(parent=line[-1], depth=top["depth"] + k + 1, size=row["sizes"][k], low=None, n=0, children=0, ending=None))
                line.append(len(found) - 1)
            end = found[line[-1]]
            end["ending"], end["n"], end["low"] = row["ending"], row["n"], row["low"]
        for node in found:
            node["leaves"] = node["saved"] = 0
        for node in reversed(found):  # children come after their parents
            node["leaves"] += node["children"] == 0
            node["saved"] += (node["n"] - 1) * node["size"]
            if node["parent"] is not None:
                parent = found[node["parent"]]
                parent["low"] = node["low"] if parent["low"] is None else min(parent["low"], node["low"])
                parent["n"] += node["n"]
                parent["children"] += 1
                parent["leaves"] += node["leaves"]
                parent["saved"] += node["saved"]
        columns = [[node[k] for node in found] for k in ("low", "depth")]
        columns.append([None if node["parent"] is None else found[node["parent"]]["low"] for node in found])
        columns += [[node[k] for node in found] for k in ("n", "children", "leaves", "saved", "ending")]
        columns.append([top["above"]] + [None] * (len(found) - 1))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _NODE.types)], schema=_NODE)

    rows: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if rows and row["head"] != rows[0]["head"]:
                yield nodes(rows)
                rows = []
            rows.append(row)
    if rows:
        yield nodes(rows)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The tree of all beginnings of conversations, and where each conversation ends in it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    ``conversations`` may list further ``conv_id`` that have no turns.

    The first result has a row per different beginning: ``depth`` (its turns; 0 is the root that
    all share), ``conv_id`` (the smallest that begins so, which with ``depth`` names the node),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes at or below
    it), ``saved_tokens`` (bytes of text that need not be stored or computed again, summed over
    the nodes at or below it), and ``ending``.  The second has each ``conv_id`` and its
    ``ending``, the node at which it ends.

    Turns are ordered by ``turn``, null first; those with the same number by their content.
    Repeated rows are repeated turns.  Null roles and texts count as empty, and turns without a
    ``conv_id`` are left out.  No conversations give no nodes, not even a root.
    """
    paths = saved(conversation_paths(turns, conversations), "paths")
    distinct = paths.groupBy("ending").agg(
        F.count("*").alias("n"), F.min("conv_id").alias("low"), F.min_by(F.struct("path", "sizes"), "conv_id").alias("first"))
    root = {"head": F.unhex(F.lit("")), "above": F.array().cast("array<binary>"), "depth": F.lit(0).cast("bigint"), "size": F.lit(0).cast("bigint")}
    open_rows = saved(distinct.select("ending", "n", "low", "first.*").withColumns(root), "container")

    settled, burst = [], []
    while True:
        full = saved(open_rows.groupBy("head").count().where(F.col("count") > CONTAINER_SIZE).select("head"), "full")
        if full.isEmpty():
            settled.append(open_rows)
            break
        full = broadcast_if_small(full)  # a head may have most of the rows
        settled.append(open_rows.join(full, "head", "left_anti"))
        parts = open_rows.join(full, "head")
        burst.append(parts.groupBy("head").agg(
            F.first("above").alias("above"), F.first("depth").alias("depth"), F.first("size").alias("size"), F.sum("n").alias("n_convs"),
            F.min("low").alias("conv_id"), F.max(F.when(F.size("path") == 0, F.col("ending"))).alias("ending")))
        rest = [F.slice(c, F.lit(2), F.greatest(F.size(c) - 1, F.lit(0))).alias(c) for c in ("path", "sizes")]
        open_rows = saved(parts.where(F.size("path") > 0).select(
            "ending", "n", "low", *rest, _digest("head", F.col("path")[0]).alias("head"),
            F.array_append("above", F.col("head")).alias("above"), (F.col("depth") + 1).alias("depth"), F.col("sizes")[0].alias("size")), "container")

    rows = settled[0]
    for more in settled[1:]:
        rows = rows.unionByName(more)
    swept = rows.repartition("head").sortWithinPartitions("head", "path").mapInArrow(_sweep, _NODE_DDL)
    if not burst:
        return swept.drop("above"), paths.select("conv_id", "ending")

    heads = burst[0]
    for more in burst[1:]:
        heads = heads.unionByName(more)
    swept, heads = saved(swept, "nodes"), saved(heads, "heads")
    # Each burst head gathers from all nodes below it: the tops of containers, and burst heads.
    own = (F.col("n_convs") - 1) * F.col("size")
    tops = swept.where("above is not null").select("above", "n_leaves", "saved_tokens")
    below = tops.unionByName(heads.select(F.array_append("above", F.col("head")).alias("above"), F.lit(0).cast("bigint").alias("n_leaves"), own.alias("saved_tokens")))
    sums = below.select(F.explode("above").alias("head"), "n_leaves", "saved_tokens").groupBy("head").agg(
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    children = tops.select("above").unionByName(heads.select("above")).groupBy(F.try_element_at("above", F.lit(-1)).alias("head")).agg(F.count("*").alias("n_children"))
    heads = saved(heads.join(sums, "head").join(children, "head"), "heads")
    parents = heads.select(F.col("head").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ending"]
    upper = heads.select(*[c for c in columns if c != "parent_conv_id"], "above").unionByName(
        swept.where("above is not null").drop("parent_conv_id")).withColumn("parent", F.try_element_at("above", F.lit(-1)))
    upper = upper.join(broadcast_if_small(parents), "parent", "left").select(columns)
    return upper.unionByName(swept.where("above is null").select(columns)), paths.select("conv_id", "ending")


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, state = None, None

    def result() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"ending": [node], "ends_sha256": [state.hexdigest()]})

    for batch in batches:
        for ending, ids in zip(batch.column("ending").to_pylist(), batch.column("ids").to_pylist()):
            if ending != node:
                if state:
                    yield result()
                node, state = ending, hashlib.sha256()
            else:
                state.update(b",")
            state.update(ids.encode())
    if state:
        yield result()


def ending_digests(endings: DataFrame) -> DataFrame:
    """For each ``ending``, the SHA-256 of its conversation ids in ascending order, joined by commas.

    The ids are sorted and joined in ranges of bounded size, on all executors.  Only the hash,
    which must see them in order, takes an ending's joined texts one after the other.
    """
    ranges = endings.groupBy("ending", F.floor(F.col("conv_id") / ID_RANGE).alias("part")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))
    ordered = ranges.repartition("ending").sortWithinPartitions("ending", "part")
    return ordered.select("ending", "ids").mapInArrow(_hash_ids, "ending binary, ends_sha256 string")
