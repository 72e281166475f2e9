"""Each corpus operator on small made-up rows, odd ones included.  All texts, names and
numbers here are invented for the tests."""

from __future__ import annotations

import itertools
import re

import pytest
from pyspark.sql import functions as F

from lakemill.llm import near_copies as near_copies_module
from lakemill.llm.decontamination import drop_contaminated, find_items
from lakemill.llm.language_model import score_texts
from lakemill.llm.licenses import FULL_TEXTS, scan_licences
from lakemill.llm.mixing import mix_sources, take_mix
from lakemill.llm.near_copies import drop_near_copies, in_block_pairs, near_copies
from lakemill.llm.personal_data import find_personal_data, redact
from lakemill.llm.preferences import format_preferences
from lakemill.llm.quality_trees import score_quality
from lakemill.llm.quality_votes import judge_quality, keep_good
from lakemill.llm.url_rules import judge_urls

# "id" and "row" clash with names that an operator might use itself.
SHAPE = "doc_id long, text string, source string, id string, row int"


def prose(seed: int, n: int) -> list[str]:
    return [f"w{(seed * 7919 + k * k * 31 + k) % 5003}" for k in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 200)
    near = base[:150] + ["changed"] + base[151:]
    rows = [
        (5, " ".join(base), "a"), (2, " ".join(base), "a"), (9, " ".join(near), "b"), (3, " ".join(prose(2, 300)), "b"),
        (3, " ".join(prose(2, 300)), "b"), (4, None, None), (6, "", "a"), (7, " \n\t ", "a"), (8, "one", "c"),
        (None, " ".join(prose(3, 80)), "c"), (10, " ".join(prose(4, 60_000)), "c"), (11, "x" * 100_000, "c"),
    ]
    return spark.createDataFrame([(i, t, s, "x", 1) for i, t, s in rows], SHAPE)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SHAPE)


def test_near_copies_match_brute_force(docs):
    rows = [(r.doc_id, (r.text or "").split()) for r in docs.collect()]
    sets = [{tuple(w[k : k + 2]) for k in range(max(1, len(w) - 1))} if w else set() for _, w in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    want = []
    for k, (doc_id, _) in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if group[j] == group[k] and rows[j][0] is not None]
        low = min(ids, default=None)
        want.append((doc_id, len(sets[k]), low, doc_id == low))
    assert sorted(map(tuple, near_copies(docs, width=2).collect()), key=str) == sorted(want, key=str)


def test_strays_meet_all_others_once_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_copies_module, "BLOCK_ROWS", 50)
    for strays in (400, 30):
        rows = spark.range(600).selectExpr("id AS node", f"IF(id < {strays}, id, 1000) AS component", "1000L AS main", "600L AS members", f"{strays}L AS strays")
        met: dict = {}
        for r in in_block_pairs(rows).collect():
            met.setdefault(r.block, []).append((r.node, r.side))
        assert max(map(len, met.values())) < 200
        pairs = [(a, b) for some in met.values() for a, s in some if s >= 0 for b, t in some if t <= 0 and (s or a < b)]
        assert len(pairs) == len({frozenset(p) for p in pairs}) == strays * (strays - 1) // 2 + strays * (600 - strays)


def test_template_pages_are_linked_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_copies_module, "BLOCK_ROWS", 8)
    shared = prose(1, 280)  # each page shares about 70% with the others, and far more with one twin
    pages = [(k, " ".join(shared + [f"p{k % 40}x{i}" for i in range(58)] + [f"own{k}"])) for k in range(80)]
    found = near_copies(spark.createDataFrame(pages, "doc_id long, text string"), width=1).collect()
    assert {r.doc_id: r.component_id for r in found} == {k: k % 40 for k in range(80)}


def test_one_row_of_each_group_stays(docs, empty):
    left = drop_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted(str(r.doc_id) for r in left.collect()) == sorted(map(str, [2, 3, 4, 6, 7, 8, None, 10, 11]))
    assert drop_near_copies(empty).count() == 0


def test_statistics_and_votes(spark, docs, empty):
    junk = "BUY!! " * 40 + " ".join(w.upper() + "!!" for w in prose(5, 100))
    more = docs.union(spark.createDataFrame([(20, junk, "a", "x", 1)], SHAPE))
    found = {r.doc_id: r for r in judge_quality(more).collect()}
    assert (found[4].n_words, found[4].base_failed, found[4].kept) == (0, True, False)
    assert found[2].kept and not found[20].kept and not found[8].kept
    assert found[20].n_repeat_words == 40
    assert {r.doc_id for r in keep_good(more).collect()} == {r.doc_id for r in found.values() if r.kept}
    assert judge_quality(empty).count() == keep_good(empty).count() == 0


def test_benchmark_items_are_found(spark, docs, empty):
    passage = prose(2, 300)[100:140]
    items = spark.createDataFrame([(1, " ".join(passage)), (2, " ".join(prose(77, 40))), (3, None), (4, "one")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_items(docs, items).collect()} == {(3, 1), (8, 4)}
    assert {3, 8}.isdisjoint(r.doc_id for r in drop_contaminated(docs, items).collect())
    assert drop_contaminated(docs, items.limit(0)).count() == docs.count()
    assert find_items(empty, items).count() == 0


def test_personal_data(spark, docs, empty):
    text = "mail a.b@c.example.com or 10.0.0.1 or 999.1.1.1, card 4111 1111 1111 1111, +1 (555) 010-0199"
    people = spark.createDataFrame([(1, text, "a", "x", 1), (2, None, "a", "x", 1)], SHAPE)
    one, two = find_personal_data(people).orderBy("doc_id").collect()
    assert (one.n_email, one.n_ip, one.n_card, one.n_phone, two.spans) == (1, 1, 1, 1, "")
    clean = redact(people).orderBy("doc_id").collect()
    assert clean[0].text == "mail [email] or [ip] or 999.1.1.1, card [card], [phone]" and clean[1].text is None
    assert redact(docs).count() == docs.count() and redact(empty).count() == 0


def test_mix_meets_targets(spark, docs, empty):
    many = spark.createDataFrame([(k, " ".join(prose(k, 20 + k % 50)), "abc"[k % 3], "x", 1) for k in range(900)], SHAPE)
    mixed = mix_sources(many)
    for r in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r.taken / r.target - 1) < 0.01
    assert mixed.where("taken > 3 * size").count() == 0
    assert sorted(mixed.collect()) == sorted(mix_sources(many).collect())
    assert take_mix(docs).where("text is null").count() == 0
    assert take_mix(empty).count() == 0


def test_mix_of_small_sources_is_as_close_as_any_choice(spark):
    sizes = [(f"s{k}", 1 + (k * 97 + i * i * 41) % 400) for k in range(9) for i in range(6)] + [("s9", 5_000), ("s9", 7), ("s9", 90)]
    rows = [(i, " ".join(["w"] * size), source, "x", 1) for i, (source, size) in enumerate(sizes)]
    mixed = mix_sources(spark.createDataFrame(rows, SHAPE)).collect()
    for source in {s for s, _ in sizes}:
        mine = [r for r in mixed if r.source == source]
        sums = {sum(c * r.size for c, r in zip(copies, mine)) for copies in itertools.product(range(4), repeat=len(mine))}
        target = mine[0].target
        assert abs(sum(r.taken for r in mine) - target) <= min(abs(total - target) for total in sums) + target / 1000
    assert len({r.rate for r in mixed}) > 20  # rates depend on the documents, not on their source alone


def test_rows_are_judged_apart_where_ids_repeat(spark):
    # Rows 3 and null each have a copy of another document and a text of their own.
    text = {k: " ".join(prose(k, 120 + k)) for k in range(6)}
    rows = [(1, text[1], "a", "x", 1), (3, text[1], "a", "x", 1), (3, text[2], "a", "x", 1), (None, text[1], "a", "x", 1), (None, text[3], "a", "x", 1)]
    same = spark.createDataFrame(rows, SHAPE)
    assert {(r.doc_id, r.text) for r in drop_near_copies(same).collect()} == {(1, text[1]), (3, text[2]), (None, text[3])}
    odd = same.withColumns({"copy_no": F.lit("own"), "_copies": F.lit(2), "copies": F.lit(3), "doc": F.lit(4)})
    taken = take_mix(odd)
    assert taken.columns == [*odd.columns, "copy_no_"]
    assert taken.where("copy_no = 'own'").count() == taken.count() > 0


def test_quality_trees_learn(spark, empty):
    texts = {1: " ".join(prose(1, 60)), 0: "$$$ ### " * 30}
    rows = [(k, texts[k % 2] + f" {k}", "a", "x", 1) for k in range(300)] + [(900, None, "a", "x", 1)]
    labels = spark.createDataFrame([(k, k % 2) for k in range(300)], "doc_id long, quality int")
    scored = score_quality(spark.createDataFrame(rows, SHAPE), labels).where("held_out and doc_id < 300").collect()
    assert scored and all(r.predicted == r.doc_id % 2 for r in scored)
    assert score_quality(empty, labels).count() == 0


def test_text_probabilities(docs, empty):
    rows = {r.doc_id: r for r in score_texts(docs).collect()}
    assert rows[4].n_tokens == 1 and rows[4].score < 0
    assert rows[3].n_tokens == 301 and rows[3].score < rows[8].score
    assert rows[8].n_bytes == 3 and rows[8].bits_per_byte == pytest.approx(-rows[8].score / 3 / 0.30103, rel=1e-5)
    assert rows[4].n_bytes == rows[6].n_bytes == 0 and rows[4].bits_per_byte is rows[6].bits_per_byte is None
    assert score_texts(empty).count() == 0


def test_new_texts_are_likelier_than_by_word_counts(spark):
    # Made-up words; each text keeps to a few of them.
    rows = [(k, " ".join(f"term{(k * 37 + j % 9 * 11) % 400}" for j in range(60)), "a", "x", 1) for k in range(300)]
    scored = score_texts(spark.createDataFrame(rows, SHAPE)).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert scored[0] > scored[1]


def test_url_rules_follow_the_longest(spark):
    urls = ["http://A.example.NET/en/1", "http://a.example.net/de/", "http://xnet/", "http://a.org/x.net/", None, "no url"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = [(r.rule, r.verdict) for r in judge_urls(pages).orderBy("page_id").collect()]
    assert got == [("example.net/en/", "allow"), ("net/", "block"), *[(None, "allow")] * 4]


def test_licences_come_from_the_nearest_directory(spark):
    files = spark.createDataFrame([
        (1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c/x.txt", "text"), (3, "a/b/LICENSE", "Licensed under CC BY-NC 4.0."),
        (4, "a/y.txt", None), (5, "z.txt", "text"), (6, None, "text"), (7, "a/b/q.txt", "Licensed under the Apache License, Version 2.0."),
    ], "doc_id long, path string, text string")
    got = {r.doc_id: (r.licence, r.inherited_from) for r in scan_licences(files).collect()}
    assert got == {1: ("MIT", None), 2: ("CC-BY-NC-4.0", "a/b"), 3: ("CC-BY-NC-4.0", None), 4: ("MIT", "a"), 5: (None, None),
                   6: (None, None), 7: ("Apache-2.0", None)}


def test_full_licence_texts_and_headers(spark):
    # The copyright holders and sources are made up for the test.
    owner = "Copyright (c) 2020 Example Person\n\n"
    header = ("# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU General Public"
              " License as published by\n# the Free Software Foundation; either version {} of the License, or\n# (at your option) any later version.\n\nimport os\n")
    commented = "".join(f" * {line}\n" for line in (owner + FULL_TEXTS["BSD-2-Clause"]).splitlines()) + "int main() { return 0; }\n" * 300
    cases = [(name, owner + text) for name, text in FULL_TEXTS.items()]
    cases += [("GPL-2.0", header.format(2)), ("GPL-3.0", header.format(3)), ("BSD-2-Clause", commented)]
    cases += [(None, "The warranty of the car covers the engine. " * 40)]
    cases += [(None, " ".join(prose(k, 200))) for k in range(100)]
    files = spark.createDataFrame([(k, f"d{k}/LICENSE", text) for k, (_, text) in enumerate(cases)], "doc_id long, path string, text string")
    assert [r.licence for r in scan_licences(files).orderBy("doc_id").collect()] == [name for name, _ in cases]


def test_licence_scan_of_one_long_line(spark):
    line = "word " * 400_000 + "end. Licensed under CC BY 4.0. " + "more " * 1000
    files = spark.createDataFrame([(1, "a/x.txt", line)], "doc_id long, path string, text string")
    assert scan_licences(files).first().licence == "CC-BY-4.0"


def test_preferences_share_their_prompt(spark):
    turns = [(1, s, 0, "user", "Hi") for s in ("chosen", "rejected")]
    turns += [(1, "chosen", 1, "assistant", "Good"), (1, "rejected", 1, "assistant", "Bad"), (2, "chosen", 0, "user", None)]
    rows = spark.createDataFrame(turns + turns[:1], "pair_id long, side string, turn int, role string, text string")
    one, two = format_preferences(rows).orderBy("pair_id").collect()
    assert one.common_turns == 1 and one.prompt.count("Hi") == 1
    (span,) = one.chosen_learnt
    assert re.match("Good<", one.chosen[span.start : span.end]) and "Bad" in one.rejected
    assert two.rejected == "" and two.common_turns == 0
