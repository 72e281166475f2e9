"""Quality filtering by weak supervision.

Each rule looks at one statistic of a text and votes for junk, for clean, or abstains.
No rule decides alone: expectation-maximisation over the votes of the whole corpus
estimates how often each rule is right about junk and about clean texts, and a text is
kept if the votes make it more likely clean than junk.  The corpus enters the estimate as
counts of vote patterns, of which there are at most 3 to the power of the rules.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemill.llm.tables import let, saved, words_of

#: Rules: name, statistic, and the bounds from which it speaks for clean (up to the first)
#: or for junk (above the second); between them the rule abstains.
RULES = [
    ("symbols", lambda s: s.n_symbols / s.word_chars, 0.01, 0.06),
    ("marked_words", lambda s: s.n_marked / s.n_words, 0.05, 0.15),
    ("capitals", lambda s: s.n_capitals / s.word_chars, 0.10, 0.20),
    ("exclaiming", lambda s: s.n_exclaiming / s.word_chars, 0.005, 0.02),
    ("repeated_windows", lambda s: s.n_repeat_words / s.n_words, 0.20, 0.40),
    ("stutter", lambda s: s.n_stutter / s.n_words, 0.03, 0.10),
    ("repeated_lines", lambda s: s.n_dup_lines / s.n_lines, 0.10, 0.50),
]
#: What is assumed of a rule before any text is seen, worth this many texts' votes: its
#: chance to vote for junk on junk and on clean texts.
ASSUMED_TEXTS, ASSUMED_ON_JUNK, ASSUMED_ON_CLEAN = 20, 0.6, 0.02
ASSUMED_JUNK = 0.1


@dataclass(frozen=True)
class Reliability:
    """The share of junk texts, and each rule's chance to vote for junk on junk and on clean texts."""

    junk: float
    on_junk: tuple[float, ...]
    on_clean: tuple[float, ...]


def _repeat_words(hashes: Column) -> Column:
    """Words that lie in a three-word window which occurs at least twice."""

    def covered(ranked: Column) -> Column:
        def same(x: Column, y: Column) -> Column:
            return F.coalesce(x["h"] == y["h"], F.lit(False))

        twice = F.filter(ranked, lambda x, i: same(x, F.get(ranked, i - 1)) | same(x, F.get(ranked, i + 1)))
        places = F.flatten(F.transform(twice, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))
        return F.size(F.array_distinct(places))

    def windows(g: Column) -> Column:
        ranked = F.sort_array(F.transform(g, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(g)) == F.size(g), 0).otherwise(let(ranked, covered))

    starts = F.sequence(F.lit(0), F.size(hashes) - 3)
    rolled = F.transform(starts, lambda i: F.xxhash64(F.get(hashes, i), F.get(hashes, i + 1), F.get(hashes, i + 2)))
    return F.when(F.size(hashes) < 3, 0).otherwise(let(rolled, windows))


def text_statistics(text: Column) -> Column:
    """A struct of counts over a whole text; all 0 for null and for texts without words."""
    text = F.coalesce(text.cast("string"), F.lit(""))

    def dropped(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))

    def of_lines(lines: Column) -> list[Column]:
        return [F.size(lines).alias("n_lines"), (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines")]

    def of_hashes(h: Column) -> Column:
        stutter = F.size(F.filter(h, lambda x, i: F.coalesce(x == F.get(h, i + 1), F.lit(False))))
        return F.struct(_repeat_words(h).alias("repeat"), stutter.alias("stutter"))

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).alias("n_words"),
            F.length(F.array_join(w, "")).alias("word_chars"),
            let(F.transform(w, lambda x: F.xxhash64(x)), of_hashes).alias("repeats"),
        )

    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(
        F.struct(
            let(words_of(text), of_words).alias("w"),
            let(lines, lambda x: F.struct(*of_lines(x))).alias("l"),
            dropped(r"[#*$%&|<>]").alias("n_symbols"),
            dropped(r"\p{Lu}").alias("n_capitals"),
            dropped("!").alias("n_exclaiming"),
            F.size(F.split(text, r"[#*$%&|<>!]{2,}|[\x20\n]\|")).alias("marks"),
        ),
        lambda s: F.struct(
            *[s["w"][c].cast("long").alias(c) for c in ("n_words", "word_chars")],
            s["n_symbols"].cast("long").alias("n_symbols"),
            s["l"]["n_dup_lines"].cast("long").alias("n_dup_lines"),
            s["w"]["repeats"]["repeat"].cast("long").alias("n_repeat_words"),
            s["w"]["repeats"]["stutter"].cast("long").alias("n_stutter"),
            s["l"]["n_lines"].cast("long").alias("n_lines"),
            s["n_capitals"].cast("long").alias("n_capitals"),
            s["n_exclaiming"].cast("long").alias("n_exclaiming"),
            (s["marks"] - 1).cast("long").alias("n_marked"),
        ),
    )


def votes(statistics: Column) -> Column:
    """One vote per rule: 1 for junk, 0 for clean, null where the rule abstains."""

    def vote(measure, clean: float, junk: float) -> Column:
        value = measure(_Fields(statistics))
        return F.when(value > junk, 1).when(value <= clean, 0).cast("int")

    return F.struct(*[vote(measure, clean, junk).alias(name) for name, measure, clean, junk in RULES])


class _Fields:
    """A statistic by name, as a number that gives null instead of a division by zero."""

    def __init__(self, statistics: Column):
        self._statistics = statistics

    def __getattr__(self, name: str) -> Column:
        value = self._statistics[name].cast("double")
        return F.nullif(value, F.lit(0.0)) if name in ("n_words", "word_chars", "n_lines") else value


def junk_probability(vote: Column, known: Reliability) -> Column:
    """The probability that a text with these votes is junk."""
    odds = F.lit(math.log(known.junk / (1 - known.junk)))
    for (name, *_), on_junk, on_clean in zip(RULES, known.on_junk, known.on_clean):
        odds = odds + F.when(vote[name] == 1, math.log(on_junk / on_clean)).when(
            vote[name] == 0, math.log((1 - on_junk) / (1 - on_clean))).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def _share(part: float | None, whole: float | None, assumed: float) -> float:
    return ((part or 0) + assumed * ASSUMED_TEXTS) / ((whole or 0) + ASSUMED_TEXTS)


def estimate_reliability(cast: DataFrame, rounds: int = 50, tolerance: float = 1e-4) -> Reliability:
    """Fit the rules' reliabilities to the votes in ``cast(votes)`` by expectation-maximisation.

    An empty table gives what was assumed beforehand.
    """
    known = Reliability(ASSUMED_JUNK, (ASSUMED_ON_JUNK,) * len(RULES), (ASSUMED_ON_CLEAN,) * len(RULES))
    patterns = saved(cast.groupBy("votes").agg(F.count("*").alias("n")).coalesce(1), "votes")
    for _ in range(rounds):
        junk = patterns.withColumn("p", junk_probability(F.col("votes"), known))
        sums = [F.sum("n").alias("texts"), F.sum(F.col("n") * F.col("p")).alias("junk")]
        for name, *_ in RULES:
            v = F.col("votes")[name]
            for side, share in (("junk", F.col("p")), ("clean", 1 - F.col("p"))):
                sums += [F.sum(F.when(v == 1, F.col("n") * share)).alias(f"{name}_{side}_1"),
                         F.sum(F.when(v.isNotNull(), F.col("n") * share)).alias(f"{name}_{side}")]
        s = junk.agg(*sums).first().asDict()
        new = Reliability(
            _share(s["junk"], s["texts"], ASSUMED_JUNK),
            tuple(_share(s[f"{name}_junk_1"], s[f"{name}_junk"], ASSUMED_ON_JUNK) for name, *_ in RULES),
            tuple(_share(s[f"{name}_clean_1"], s[f"{name}_clean"], ASSUMED_ON_CLEAN) for name, *_ in RULES),
        )
        moved = max(abs(a - b) for a, b in zip((new.junk, *new.on_junk, *new.on_clean), (known.junk, *known.on_junk, *known.on_clean)))
        known = new
        if moved < tolerance:
            break
    return known


def base_failed(s: Column) -> Column:
    """Too short, or mostly made of repeated three-word windows."""
    return (s["n_words"] < 50) | (100 * s["n_repeat_words"] > 50 * s["n_words"])


def judge_quality(docs: DataFrame) -> DataFrame:
    """Statistics and a verdict for every row of ``docs(doc_id, text)``.

    Returns ``doc_id``, the counts ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    and ``n_repeat_words``, ``base_failed``, ``kept`` (false if ``base_failed``, else whether
    the votes speak for clean) and ``junk_probability``.  Null texts count as empty and
    fail; repeated rows get equal verdicts.
    """
    counted = saved(docs.select("doc_id", text_statistics(F.col("text")).alias("s")), "statistics")
    cast = counted.withColumn("votes", votes(F.col("s")))
    known = estimate_reliability(cast)
    failed, junk = base_failed(F.col("s")), junk_probability(F.col("votes"), known)
    shown = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return cast.select("doc_id", *[F.col("s")[c].alias(c) for c in shown], failed.alias("base_failed"),
                       (~failed & (junk < 0.5)).alias("kept"), junk.alias("junk_probability"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns.

    The texts are counted twice, once to estimate the reliabilities and once to filter,
    so that they are never shuffled or copied.
    """
    known = estimate_reliability(docs.select(votes(text_statistics(F.col("text"))).alias("votes")))
    good = let(text_statistics(docs["text"]), lambda s: ~base_failed(s) & (junk_probability(votes(s), known) < 0.5))
    return docs.where(good)
