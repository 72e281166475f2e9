"""The conversation tree against a plain dictionary of every beginning.  All turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from lakemill.llm import prefix_tree as prefix_tree_module
from lakemill.llm.prefix_tree import ending_digests, prefix_tree

SHAPE = "conv_id bigint, turn int, role string, text string, head string, size int"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


def plain_tree(rows, ids=()):
    turns = defaultdict(list, {i: [] for i in ids})
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, (role or "", text or "")))
    members, ends = defaultdict(list), defaultdict(list)
    for conv, steps in turns.items():
        # Turns with the same number are equal in these rows, so that their order does not matter.
        path = tuple(turn for _, _, turn in sorted(steps))
        ends[path].append(conv)
        for k in range(len(path) + 1):
            members[path[:k]].append(conv)
    found = set()
    for path, convs in members.items():
        under = [p for p in members if p[: len(path)] == path]
        leaves = [p for p in under if not any(q[:-1] == p for q in members if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in under if p)
        parent = min(members[path[:-1]]) if path else None
        digest = hashlib.sha256(",".join(map(str, sorted(ends.get(path, [])))).encode()).hexdigest()
        found.add((min(convs), len(path), parent, len(convs), sum(q[:-1] == path for q in members if q), len(leaves), saved, digest))
    return found


def tree(spark, rows, ids=None):
    turns = spark.createDataFrame([(*row, "x", 1) for row in rows], SHAPE).repartition(5)
    nodes, endings = prefix_tree(turns, None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id bigint"))
    nothing = hashlib.sha256(b"").hexdigest()
    joined = nodes.join(ending_digests(endings), "ending", "left").select(*COLUMNS, "ends_sha256").collect()
    found = {(*row[:-1], row.ends_sha256 or nothing) for row in joined}
    assert len(found) == len(joined)
    return found


@pytest.mark.parametrize("size", [prefix_tree_module.CONTAINER_SIZE, 8, 1])
def test_equals_a_dictionary_of_beginnings(spark, monkeypatch, size):
    monkeypatch.setattr(prefix_tree_module, "CONTAINER_SIZE", size)
    monkeypatch.setattr(prefix_tree_module, "ID_RANGE", 7)
    draw = random.Random(size)
    rows = []
    for conv in range(120):
        if conv % 3:  # two thirds begin alike, and many of these are copies
            rows += [(conv, 0, "system", "be kind"), (conv, 1, "user", f"question {draw.randrange(3)} ñ")]
        rows += [(conv, 2 + k, "user", draw.choice("ab")) for k in range(draw.randrange(4))]
    ids = list(range(125))
    assert tree(spark, rows, ids) == plain_tree(rows, ids)


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 1, "user", "a"), (1, 1, "user", "a"), (2, None, "", ""), (2, 0, "user", "a"), (2, 3, "user", "a"),
            (3, 0, "us", "era"), (4, 0, "user", "a"), (None, 0, "user", "lost"), (5, 0, "user", "long " * 50_000)]
    assert tree(spark, rows) == plain_tree(rows)
    assert tree(spark, []) == set()
