"""Stratified splits and folds, and a random forest trained, evaluated and applied on Spark.

Splits are exact: the test set has ceil(share x n) rows, shared between classes by
largest remainder.  Rows are ordered within their class by a seeded hash of the row
id and cut at the class quota, so the choice repeats on any partitioning, and a
class holding most rows is still spread over many tasks.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import QuantileDiscretizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.functions.draws import hash_draw
from lakemill.operators.sequence import positions_within_groups


def largest_remainder_quotas(class_counts: dict, share: float) -> dict:
    """Test rows per class: ceil(share x n) in all, each class its whole share, the
    rest one each by largest fractional part, ties to the smaller label."""
    n = sum(class_counts.values())
    total = math.ceil(Fraction(str(share)) * n)
    if not n:
        return {}
    base = {c: (k * total) // n for c, k in class_counts.items()}
    left = total - sum(base.values())
    order = sorted(class_counts, key=lambda c: (-((class_counts[c] * total) % n), c))
    for c in order[:left]:
        base[c] += 1
    return base


def _class_positions(rows: DataFrame, label: str, id_col: str, seed: int) -> DataFrame:
    order = [hash_draw(seed, "split", F.col(id_col)), F.col(id_col)]
    return positions_within_groups(rows, [label], order, name="_pos")


def _class_counts(ranked: DataFrame, label: str) -> dict:
    """Rows per class, read from numbered rows: a class's largest position is its size.
    One row per class comes to the driver."""
    return {r[0]: r[1] for r in ranked.groupBy(label).agg(F.max("_pos")).collect()}


def stratified_split(rows: DataFrame, label: str, id_col: str, test: float = 0.25, seed: int = 42) -> DataFrame:
    """Add ``split`` ('train' or 'test') keeping the class proportions exactly."""
    ranked = _class_positions(rows, label, id_col, seed)
    quotas = largest_remainder_quotas(_class_counts(ranked, label), test)
    spark = rows.sparkSession
    label_type = rows.schema[label].dataType.simpleString()
    quota_df = spark.createDataFrame(list(quotas.items()), f"_label {label_type}, _quota long")
    joined = ranked.join(F.broadcast(quota_df), ranked[label].eqNullSafe(quota_df["_label"]))
    return joined.withColumn("split", F.when(F.col("_pos") <= F.col("_quota"), "test").otherwise("train")).drop(
        "_label", "_quota", "_pos"
    )


def stratified_folds(rows: DataFrame, label: str, id_col: str, folds: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold`` in 0..folds-1; within a class fold sizes differ by at most one."""
    ranked = _class_positions(rows, label, id_col, seed)
    return ranked.withColumn("fold", F.pmod(F.col("_pos") - 1, F.lit(folds)).cast("int")).drop("_pos")


@dataclass(frozen=True)
class ForestSettings:
    trees: int = 100
    max_depth: int = 8
    max_bins: int = 32
    subset: str = "sqrt"
    seed: int = 42
    #: Executor memory for one level's split statistics; more nodes are split per pass.
    max_memory_mb: int = 1024
    #: With more training rows, equal ones are merged (see ``train_forest``).
    single_rows: int = 500_000


def with_features(df: DataFrame, features: list[str]) -> DataFrame:
    """Give ``df`` every feature column; an absent one-hot level is all false."""
    for f in features:
        if f not in df.columns:
            df = df.withColumn(f, F.lit(False))
    return df


def _merged(data: DataFrame, features: list[str], rows: int, settings: ForestSettings) -> tuple[DataFrame, list, list[str]]:
    """All ``rows`` of ``data`` with equal ones merged into a ``_weight``, the fitted binning of
    features with many values, and the names of the columns that hold the features.

    A forest tells a feature's values apart by ``max_bins`` bins only, so rows are equal if their
    bins are.  No merged row stands for more than ``rows / single_rows`` rows; this bounds their
    number and keeps the bootstrap samples of the trees different.
    """
    values = data.agg(*[F.approx_count_distinct(f) for f in features]).first()
    fine = [f for f, n in zip(features, values) if n > settings.max_bins]
    names = [f"_bin_{f}" if f in fine else f for f in features]
    stages = []
    if fine:
        binning = QuantileDiscretizer(
            inputCols=fine, outputCols=[f"_bin_{f}" for f in fine], numBuckets=settings.max_bins, handleInvalid="error")
        stages = [binning.fit(data)]
        data = stages[0].transform(data)
    parts = F.ceil(F.col("count") * settings.single_rows / rows)
    merged = data.groupBy(*names, "_label").count().withColumn("_parts", parts)
    merged = merged.select(*names, "_label", (F.col("count") / F.col("_parts")).alias("_weight"), F.explode(F.sequence(F.lit(1), "_parts")).alias("_part"))
    order = [*names, "_label", "_part"]
    shuffles = int(data.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return merged.repartition(shuffles, *order).sortWithinPartitions(*order), stages, names


def train_forest(
    df: DataFrame, features: list[str], label: str, settings: ForestSettings = ForestSettings(),
    key: str | None = "PassengerId",
) -> PipelineModel:
    """Fit a random forest on ``features`` (in order) to ``label``; trees grow on the executors.

    The forest's bootstrap samples follow the rows' partitions and order.  With a row
    ``key``, rows are hash-partitioned and sorted on it first, so the same rows and
    seed give the same forest however the input was laid out.

    Beyond ``settings.single_rows`` rows, those that the trees cannot tell apart are merged
    into weighted rows first.  Every row still counts, but the time to grow the trees no longer
    rises with the table.  Bootstrap samples then draw merged rows, and bins are approximate
    quantiles, which may differ a little between runs.
    """
    data = with_features(df, features).withColumn("_label", F.col(label).cast("double"))
    rows = data.count()
    forest = RandomForestClassifier(
        featuresCol="_features",
        labelCol="_label",
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        featureSubsetStrategy=settings.subset,
        seed=settings.seed,
        maxMemoryInMB=settings.max_memory_mb,
        cacheNodeIds=True,
    )
    stages, names = [], features
    if rows > settings.single_rows:
        data, stages, names = _merged(data, features, rows, settings)
        forest = forest.setWeightCol("_weight")
    elif key and key in df.columns:
        parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        data = data.repartition(parts, key).sortWithinPartitions(key)
    assembler = VectorAssembler(inputCols=names, outputCol="_features", handleInvalid="error")
    return PipelineModel([*stages, *Pipeline(stages=[assembler, forest]).fit(data).stages])


def positive_probability(model: PipelineModel, df: DataFrame, features: list[str]) -> DataFrame:
    """``df`` with ``probability``: the forest's probability of class 1."""
    scored = model.transform(with_features(df, features))
    prob = vector_to_array(F.col("probability")).getItem(1)
    keep = [c for c in df.columns]
    return scored.select(*keep, prob.alias("probability"))


def accuracy(model: PipelineModel, test: DataFrame, features: list[str], label: str) -> float:
    """Share of rows where (probability > 0.5) equals the label.

    Rows that the trees cannot tell apart are scored once.
    """
    *binning, assembler, forest = model.stages
    rows = PipelineModel(binning).transform(with_features(test, features)).groupBy(*assembler.getInputCols(), label).count()
    parts = int(test.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scored = forest.transform(assembler.transform(rows.repartition(parts)))
    hit = (vector_to_array(F.col("probability")).getItem(1) > 0.5).cast("int") == F.col(label)
    hits, known = F.sum(hit.cast("int") * F.col("count")), F.sum(F.when(hit.isNotNull(), F.col("count")))
    return scored.agg(F.try_divide(hits, known).cast("double")).first()[0]


def fold_accuracies(
    rows: DataFrame, features: list[str], label: str, folds: int, settings: ForestSettings = ForestSettings()
) -> list[tuple[int, int, int, float]]:
    """(fold, train rows, test rows, accuracy) of a forest fitted on the other folds.

    The fits are independent Spark jobs and are submitted together, so the cluster
    works on all folds at once; ``rows`` needs a ``fold`` column.  They are kept until all
    fits are done.
    """
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)

    def one(k: int) -> tuple[int, int, int, float]:
        train = rows.filter(F.col("fold") != k)
        test = rows.filter(F.col("fold") == k)
        model = train_forest(train, features, label, settings)
        return k, train.count(), test.count(), accuracy(model, test, features, label)

    try:
        with ThreadPoolExecutor(max_workers=folds) as pool:
            return list(pool.map(one, range(folds)))
    finally:
        rows.unpersist()


def feature_importances(model: PipelineModel, features: list[str]) -> list[tuple[int, str, float]]:
    """Impurity-based importances (they sum to 1), largest first, ties by name."""
    values = model.stages[-1].featureImportances.toArray().tolist()
    ranked = sorted(zip(features, values), key=lambda p: (-p[1], p[0]))
    return [(i + 1, name, float(v)) for i, (name, v) in enumerate(ranked)]


def calibration(scored: DataFrame, label: str, bins: int = 10) -> DataFrame:
    """Stated probabilities against outcomes, in ``bins`` equal bins from 0 to 1 (1 is in the last).

    ``scored`` has a ``probability`` and a 0/1 ``label``.  Empty bins have null means.
    """
    p, n = F.col("probability"), F.lit(bins)
    guess = F.least(F.floor(p * n), n - 1)  # the product may round across an edge
    placed = F.when(p < guess / n, guess - 1).when((p >= (guess + 1) / n) & (guess < n - 1), guess + 1).otherwise(guess)
    found = scored.groupBy(placed.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == 1).alias("positives"), F.avg("probability").alias("mean_probability"))
    every = scored.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return every.join(found, "bin", "left").select(
        "bin", (F.col("bin") / n).alias("low"), ((F.col("bin") + 1) / n).alias("high"),
        F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("positives", F.lit(0)).alias("positives"),
        "mean_probability", (F.col("positives") / F.col("rows")).alias("positive_rate"))
