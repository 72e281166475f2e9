"""How words are coded: counts over blocks of sorted words against a plain count."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from lakemill.llm.language_model import _each_block, _spelling, score_texts

SHAPE = "word string, after int, n long"


def _coded(word: str) -> str:
    return "".join(f"{byte:08b}" for byte in (word + " ").encode())


@pytest.fixture(scope="module")
def spelt(spark):
    """Made-up words in small blocks, so that beginnings are shared by many blocks."""
    draw = random.Random(3)
    words = {"".join(draw.choices("abé\x01", k=draw.randint(1, 6))) for _ in range(150)} | {"", "a", "a" * 3000, "a" * 3000 + "b"}
    counts = {(w, after): draw.choice([0, 1, 5]) for w in sorted(words) for after in (0, 7, 300) if after == 7 or draw.random() < 0.5}
    rows, mixer = _spelling(spark.createDataFrame([(*k, n) for k, n in counts.items()], SHAPE), block_rows=8)
    return counts, rows.toArrow(), mixer


def test_counts_of_beginnings_equal_a_plain_count(spelt):
    counts, table, _ = spelt
    learnt = [(_coded(w), after, n) for (w, after), n in counts.items() if n]

    def plain(code: str, at: int, ending: int | None = None) -> tuple[int, int]:
        after = [(w[at], n) for w, a, n in learnt if w[:at] == code[:at] and len(w) > at and ending in (None, a)]
        return tuple(sum(n for bit, n in after if bit == one) for one in "01")

    seen = []
    assert table.num_rows > 30
    for block in _each_block(table.to_batches()):
        alone = block.beginnings()
        for k, word in enumerate(block.words):
            code, got = _coded(word), alone.seen[alone.group[block.owner == k]]
            assert len(got) == len(code)
            for at in [*range(min(len(code), 60)), len(code) - 1]:
                assert tuple(got[at]) == plain(code, at)
        for some in block.beginnings_after():
            starts = np.cumsum(some.met) - some.met
            for row, met, start, n in zip(some.rows, some.met, starts, some.n):
                word, after = block.words[block.word[row]], int(block.after[row])
                seen.append((word, after))
                code, got = _coded(word), some.counts.seen[some.counts.group[start : start + met]]
                for at in [*range(min(len(code), 60)), len(code) - 1]:
                    want = plain(code, at, after)
                    assert (tuple(got[at]) if at < met else (n, 0) if code[at] == "0" else (0, n)) == want
    assert sorted(seen) == sorted(counts)


def test_words_share_one_probability(spelt):
    """No word begins another with its closing space, so all probabilities after an ending sum to less than one."""
    counts, table, mixer = spelt
    found = [(after, p) for block in _each_block(table.to_batches()) for after, p in zip(block.after, mixer.log10(block))]
    assert len(found) == len(counts) and all(p < 0 for _, p in found)
    sums = {ending: sum(10**p for after, p in found if after == ending) for ending in (0, 7, 300)}
    assert max(sums.values()) < 1 and sums[7] > 0.1


def test_no_words_at_all(spark):
    rows, mixer = _spelling(spark.createDataFrame([], SHAPE))
    assert rows.count() == 0 and isinstance(rows.toArrow(), pa.Table) and np.isfinite(mixer.weights).all()


def test_known_words_follow_from_the_word_before(spark):
    # Made-up texts: "sun" comes after "red" and "sea" after "blue", but for the last two.
    texts = ["red sun", "blue sea"] * 100 + ["red sea", "blue sun"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    score = {texts[r.doc_id]: r.score for r in score_texts(docs).collect()}
    assert score["red sun"] > score["red sea"] + 0.5 and score["blue sea"] > score["blue sun"] + 0.5
