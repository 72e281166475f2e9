"""Mixing sources to target weights by entropy balancing.

Each document gets a rate, the expected number of times that the mix takes it.  Among all
rates that give every source its target of words, the chosen ones stay as close as
possible to the documents' prior rates in relative entropy.  The solution tilts the priors
exponentially by the documents' words, ``prior * exp(tilt of the source * words)``, up to a
limit.  Newton's method finds the tilts on the convex dual: each iteration sums the words
taken at the present tilts over all documents.

Rates are then rounded to whole copies.  Documents whose rate has a fraction are ranked
by a hash of their id, and each source takes the extra copy of as many of them as its
target has room for.  At the end, the copies of a few documents of each source are chosen
anew, so that the words taken come as close to the target as any choice allows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemill.llm.tables import saved, with_row_keys, words_of
from lakemill.operators.joins import broadcast_if_small

#: Shares of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: No document is taken more often than this.
MOST_COPIES = 3
#: The rank of a document is found in two steps of this many bins each.
BINS = 1024
#: Choices of copies that are compared for the last documents of a source.
CHOICES = 1 << 14


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Words that the mix should take from each source of ``sizes(source, size)``.

    The sources share all words by weight, but none gets more than ``most`` times what it
    has; what is left over goes to the others by weight.  Sources rank by code point, null
    last.  This works on one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    ranked = totals.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    # Sources that reach their limit first come first; the level of the others is what is
    # left for them per unit of weight.
    first = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("limit").over(first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(first.rowsBetween(0, Window.unboundedFollowing))
    everything = F.sum("source_size").over(Window.partitionBy())
    level = ranked.withColumn("level", (everything - full) / open_weight)
    held = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level")))
    level = level.withColumn("level", held.over(Window.partitionBy())["level"])
    target = F.least(F.col("limit").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.lit(0.0)))
    return level.select("source", "source_size", target.alias("target"))


def _rate(tilt: Column, words: Column, most: int) -> Column:
    return F.least(F.lit(float(most)), F.col("prior") * F.exp(tilt * words))


def balance(sizes: DataFrame, targets: DataFrame, most: int = MOST_COPIES, rounds: int = 60) -> DataFrame:
    """The tilt of every source, so that its documents' rates take its target of words.

    ``sizes(source, prior, size)`` holds all documents; ``targets(source, source_size, target)``
    one row per source.  Tilts count words in units of the source's ``mean`` document.  Equal
    documents have equal rates, so they are counted before the iterations.
    """
    summed = sizes.where("size > 0").groupBy("source", "prior", "size").agg(F.count("*").alias("n"))
    summed = saved(summed, "summed")
    means = summed.groupBy(F.col("source").alias("s")).agg((F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("mean"))
    same = F.col("s").eqNullSafe(F.col("source"))
    nothing = F.lit(None).cast("double")
    # A source that is wanted in full needs no search: its documents all reach the limit.
    start = F.when(F.col("target") >= most * F.col("source_size"), F.lit(1e9)).otherwise(0.0)
    tilts = targets.join(means, same).drop("s").withColumns({"tilt": start, "low": nothing, "high": nothing})
    columns = ["source", "source_size", "target", "mean"]
    for _ in range(rounds):
        at = tilts.select(F.col("source").alias("s"), "tilt", "mean")
        words = F.col("size") / F.col("mean")
        rate = _rate(F.col("tilt"), words, most)
        used = F.col("n") * F.col("size") * rate
        taken = summed.join(at, same).groupBy(F.col("source").alias("s")).agg(
            F.sum(used).alias("taken"), F.sum(F.when(rate < most, used * words)).alias("slope"))
        now = tilts.join(taken, same).drop("s").withColumn("gap", F.col("target") - F.col("taken"))
        now = now.withColumns({
            "low": F.when(F.col("gap") > 0, F.col("tilt")).otherwise(F.col("low")),
            "high": F.when(F.col("gap") <= 0, F.col("tilt")).otherwise(F.col("high")),
            "done": F.abs("gap") <= 1e-7 * F.col("target")})
        # A Newton step, kept between the tilts that took too little and too much.
        newton = F.col("tilt") + F.try_divide(F.col("gap"), F.col("slope"))
        reach = 1 + 2 * F.abs("tilt")
        low = F.coalesce("low", F.col("tilt") - reach)
        high = F.coalesce("high", F.col("tilt") + reach)
        step = F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        tilts = saved(now.select(*columns, F.when(F.col("done"), F.col("tilt")).otherwise(step).alias("tilt"), "low", "high", "done"), "tilts")
        if tilts.where("not done").isEmpty():
            break
    return tilts.select(*columns, "tilt")


def _threshold(open_: DataFrame, position: Column, need: str, name: str) -> DataFrame:
    """Per source, the first bin of ``position`` in which the extra words pass ``need``, and the words before it."""
    bins = open_.groupBy("source", position.alias("bin")).agg(F.sum("size").alias("words"), F.first(need).alias("need"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("bin")) - F.col("words")
    last = bins.withColumn("before", before).where(F.col("before") <= F.col("need"))
    last = last.groupBy(F.col("source").alias("s")).agg(F.max(F.struct("bin", "before")).alias("m"))
    return saved(last.select("s", F.col("m.bin").alias(name), F.col("m.before").alias(f"{name}_before")), "bins")


def _finish(rounded: DataFrame, most: int) -> DataFrame:
    """New ``copies`` for a few documents of each source, by ``row``: of all choices, the one that
    brings the source closest to its target, and then the one closest to the documents' rates."""
    count = int(math.log(CHOICES, most + 1))
    same = F.col("s").eqNullSafe(F.col("source"))
    taken = rounded.groupBy(F.col("source").alias("s")).agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap"))
    # Documents that hold a large part of the target come first: no others can make up for them.
    large = F.greatest(F.col("size"), F.col("target") / 20).desc()
    order = Window.partitionBy("source").orderBy(large, F.xxhash64("doc_id", F.lit("finish")), "row")
    few = rounded.where("size > 0").withColumn("place", F.row_number().over(order)).where(F.col("place") <= count)
    few = few.groupBy("source", "target").agg(F.collect_list(F.struct("row", "size", "rate", "copies")).alias("docs"))
    few = few.join(saved(taken, "gaps"), same).drop("s")
    need = F.col("gap") + F.aggregate("docs", F.lit(0).cast("long"), lambda a, d: a + d["copies"] * d["size"])

    def copies(code: Column, place: Column) -> Column:
        return F.floor(code / F.pow(F.lit(most + 1), place)) % (most + 1)

    def judged(code: Column) -> Column:
        """How far a choice is from the target, by more than a thousandth, and from the rates."""
        each = F.transform("docs", lambda d, i: F.struct(
            (copies(code, i) * d["size"]).cast("double").alias("words"), F.abs(copies(code, i) - d["rate"]).alias("off")))
        total = F.aggregate(each, F.struct(F.lit(0.0).alias("words"), F.lit(0.0).alias("off")), lambda a, d: F.struct(
            (a["words"] + d["words"]).alias("words"), (a["off"] + d["off"]).alias("off")))
        miss = F.abs(F.col("need") - total["words"])
        return F.struct(F.greatest(miss - F.col("target") / 1000, F.lit(0.0)).alias("miss"), total["off"].alias("off"), code.alias("code"))

    codes = F.sequence(F.lit(0), (F.pow(F.lit(most + 1), F.size("docs")) - 1).cast("int"))
    best = few.withColumn("need", need).withColumn("code", F.array_min(F.transform(codes, judged))["code"])
    chosen = best.select(F.posexplode("docs").alias("place", "doc"), "code")
    return chosen.select(F.col("doc.row").alias("r"), copies(F.col("code"), F.col("place")).cast("long").alias("anew"))


def _mix(sizes: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """The copies of every ``row`` of ``sizes(row, doc_id, source, prior, size)``, a saved table."""
    place = F.xxhash64("doc_id", F.lit("mix"))
    targets = saved(source_targets(sizes, weights, most), "targets")
    tilts = balance(sizes, targets, most)

    same = F.col("s").eqNullSafe(F.col("source"))
    by_source = targets.select(F.col("source").alias("s"), "source_size", "target")
    tilted = tilts.select(F.col("source").alias("t"), "mean", "tilt")
    rated = sizes.join(by_source, same).drop("s").join(tilted, F.col("t").eqNullSafe(F.col("source")), "left").drop("t")
    rate = F.round(_rate(F.col("tilt"), F.col("size") / F.col("mean"), most), 9)
    rated = rated.withColumn("rate", F.when(F.col("size") > 0, rate).otherwise(0.0))
    rated = rated.withColumn("whole", F.floor("rate")).withColumn("coarse", F.pmod(place, F.lit(BINS)))
    rated = saved(rated.withColumn("fine", F.pmod(F.shiftright(place, 20), F.lit(BINS))), "rated")
    need = rated.groupBy(F.col("source").alias("s")).agg(
        (F.first("target") - F.sum(F.col("whole") * F.col("size"))).alias("need"))
    open_ = rated.where("rate > whole and size > 0").join(saved(need, "need"), same).drop("s")
    coarse = _threshold(open_, F.col("coarse"), "need", "coarse_at")
    inside = open_.join(coarse, same).drop("s").where("coarse = coarse_at")
    inside = inside.withColumn("need", F.col("need") - F.col("coarse_at_before"))
    fine = _threshold(inside, F.col("fine"), "need", "fine_at")
    # One bin of the second step is left: a few documents, taken in order while that comes closer.
    last = inside.join(fine, same).drop("s").where("fine = fine_at")
    running = F.sum("size").over(Window.partitionBy("source").orderBy(place, "row"))
    last = last.withColumn("extra", running <= F.col("need") - F.col("fine_at_before")).where("extra")
    last = saved(last.select(F.col("row").alias("r"), "extra"), "last")

    rated = rated.join(coarse, same, "left").drop("s").join(fine, same, "left").drop("s")
    rated = rated.join(last, F.col("row") == F.col("r"), "left").drop("r")
    below = (F.col("coarse") < F.col("coarse_at")) | ((F.col("coarse") == F.col("coarse_at")) & (F.col("fine") < F.col("fine_at")))
    extra = (F.col("rate") > F.col("whole")) & (F.coalesce(below, F.lit(False)) | F.coalesce("extra", F.lit(False)))
    rated = saved(rated.withColumn("extra", extra), "rounded")

    # What is still missing from a source is filled by the one document that fits best.
    taken = (F.col("whole") + F.col("extra").cast("long")) * F.col("size")
    gaps = rated.groupBy(F.col("source").alias("s")).agg((F.first("target") - F.sum(taken)).alias("gap"))
    fit = F.abs(F.col("gap") - F.col("size"))
    filler = rated.where("rate > whole and size > 0 and not extra").join(saved(gaps, "gaps"), same).where(fit < F.abs("gap"))
    filler = filler.groupBy("source").agg(F.min(F.struct(fit, "row")).alias("m")).select(F.col("m.row").alias("r"))
    rated = rated.join(saved(filler, "filler"), F.col("row") == F.col("r"), "left")
    extra = F.col("extra") | F.col("r").isNotNull()
    copies = F.when(F.col("size") > 0, F.col("whole") + extra.cast("long")).otherwise(0)
    columns = ["row", "doc_id", "source", "size", "source_size", "target", "rate"]
    rated = saved(rated.select(*columns, copies.alias("copies")), "copied")
    anew = saved(_finish(rated, most), "finished")
    rated = rated.join(broadcast_if_small(anew), F.col("row") == F.col("r"), "left")
    return rated.select(*columns, F.coalesce("anew", "copies").alias("copies"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, prior: str | None = None) -> DataFrame:
    """How often the mix takes each row of ``docs(doc_id, source, text)``.

    ``prior`` names a column of prior rates (above 0), such as a quality score; without it,
    and where it is null, they are 1.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (words wanted
    of its source), ``rate``, ``copies`` and ``taken`` (``copies * size``).  Null and empty
    texts have no words and 0 copies.  Repeated rows are documents of their own; a null source is
    a source.  The same table always gives the same mix.
    """
    rate_before = F.coalesce(F.col(prior).cast("double"), F.lit(1.0)) if prior else F.lit(1.0)
    sizes = docs.select("doc_id", "source", rate_before.alias("prior"), F.size(words_of(docs["text"])).cast("long").alias("size"))
    mix = _mix(saved(sizes.withColumn("row", F.monotonically_increasing_id()), "sizes"), weights, most)
    return mix.drop("row").withColumn("taken", F.col("copies") * F.col("size"))


def take_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken, numbered from 1.

    The number is in ``copy_no``, or in ``copy_no_`` if ``docs`` has such a column itself.  Each
    row is taken by its own words, also where ids are repeated or null.  Rows without words go.
    """
    rows = with_row_keys(docs)
    sizes = rows.select("row", "doc.doc_id", "doc.source", F.lit(1.0).alias("prior"), F.size(words_of(F.col("doc.text"))).cast("long").alias("size"))
    copies = saved(_mix(saved(sizes, "sizes"), weights, most).where("copies > 0").select("row", "copies"), "copies")
    number = "copy_no"
    while number in docs.columns:
        number += "_"
    taken = rows.join(broadcast_if_small(copies), "row")
    return taken.select("doc.*", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias(number))
