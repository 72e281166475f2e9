"""Modelling jobs over passengers and scoring_requests."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.operators import features as fx
from lakemill.operators import model as ml
from lakemill.operators import profiling as prof
from lakemill.operators.storage import replace_table
from lakemill.operators.validation import validate_requests
from lakemill.session import job_dir
from lakemill.sources.tables import table

#: The encoded columns that are correlated: the label and the nine features.
CORRELATED = [fx.LABEL] + fx.FEATURES

#: Accepted ranges of typed-in numbers, inclusive, and the order fields are reported in.
REQUEST_RANGES = {
    "pclass": (1.0, 3.0), "age": (0.0, 100.0), "fare": (0.0, 512.0),
    "siblings": (0.0, 10.0), "parents": (0.0, 10.0),
}
REQUEST_CHOICES = {"sex": ["male", "female"]}
REQUEST_ORDER = ["pclass", "sex", "age", "fare", "siblings", "parents"]


def passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.distinct_passengers(table(spark, data_dir, "passengers"))


def passenger_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.missing_profile(passengers(spark, data_dir))


def age_median_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.median_pivot(passengers(spark, data_dir))


def age_group_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    med = fx.group_medians(passengers(spark, data_dir))
    return med.select(
        F.col("Pclass").cast("int"), "Sex", F.col("passengers").cast("bigint"),
        F.col("missing_ages").cast("bigint"), F.col("median_age").cast("double"),
    )


def age_group_medians_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    med = fx.group_medians_approx(passengers(spark, data_dir))
    return med.select(
        F.col("Pclass").cast("int"), "Sex", F.col("passengers").cast("bigint"),
        F.col("missing_ages").cast("bigint"), "approx_median_age",
    )


def embarked_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.mode_with_counts(passengers(spark, data_dir))


def passenger_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.encode_passengers(table(spark, data_dir, "passengers"))


def _model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoded passengers with the model's own columns only."""
    return fx.encode_passengers(table(spark, data_dir, "passengers"), fx.PORTS)


def age_imputation_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    before = passengers(spark, data_dir).select("Age")
    after = passenger_features(spark, data_dir).select("Age")
    return prof.paired_histogram(before, after, "Age", bins)


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.correlation_matrix(_model_features(spark, data_dir), CORRELATED)


def survival_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.label_correlations(feature_correlation_matrix(spark, data_dir), fx.LABEL)


def _model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.model_rows(_model_features(spark, data_dir), fx.FEATURES)


def _split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return ml.stratified_split(_model_rows(spark, data_dir), fx.LABEL, "PassengerId", 0.25, seed)


def passenger_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split(spark, data_dir).select("PassengerId", "Survived", "split")


def passenger_folds(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    rows = ml.stratified_folds(_model_rows(spark, data_dir), fx.LABEL, "PassengerId", folds)
    return rows.select("PassengerId", "Survived", "fold")


def survival_baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _model_rows(spark, data_dir)
    counts = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(fx.LABEL) == 1).alias("positives"))
    return counts.select(
        F.col("rows").cast("bigint"), F.col("positives").cast("bigint"),
        F.try_divide(F.col("rows") - F.col("positives"), F.col("rows")).cast("double").alias("baseline_accuracy"),
    )


def _holdout(spark: SparkSession, data_dir: str):
    """The forest fitted on the training split, with (train rows, test rows, accuracy).

    The split is kept for the passes of the fit and the evaluation, then released.
    """
    split = _split(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = split.filter(F.col("split") == "train")
        test = split.filter(F.col("split") == "test")
        forest = ml.train_forest(train, fx.FEATURES, fx.LABEL)
        sizes = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
        acc = ml.accuracy(forest, test, fx.FEATURES, fx.LABEL)
    finally:
        split.unpersist()
    return forest, (sizes.get("train", 0), sizes.get("test", 0), acc)


def survival_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    _, figures = _holdout(spark, data_dir)
    return spark.createDataFrame([figures], "train_rows bigint, test_rows bigint, accuracy double")


def survival_cross_validation(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """One forest per fold, trained on the other folds; the folds table is computed once."""
    rows = ml.stratified_folds(_model_rows(spark, data_dir), fx.LABEL, "PassengerId", folds)
    results = ml.fold_accuracies(rows, fx.FEATURES, fx.LABEL, folds)
    return spark.createDataFrame(results, "fold int, train_rows bigint, test_rows bigint, accuracy double")


def survival_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    forest, _ = _holdout(spark, data_dir)
    return spark.createDataFrame(
        ml.feature_importances(forest, fx.FEATURES), "rnk int, feature string, importance double"
    )


def passenger_features_train_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputation fitted on the training split only, applied to every passenger."""
    rows = passengers(spark, data_dir)
    split = passenger_split(spark, data_dir).select("PassengerId", "split")
    rows = rows.join(split, "PassengerId", "left")
    return fx.apply_imputation(rows, fx.fit_imputation(rows.filter(F.col("split") == "train")), keep=("split",))


def scoring_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_requests(
        table(spark, data_dir, "scoring_requests"), "request_id", REQUEST_RANGES, REQUEST_CHOICES, REQUEST_ORDER
    )


def scoring_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted requests as feature rows in training order; the port is fixed to S."""
    valid = scoring_request_validation(spark, data_dir).filter("accepted")
    return valid.select(
        "request_id",
        F.col("pclass").alias("Pclass"),
        (F.col("sex") == "male").cast("int").alias("Sex"),
        F.col("age").alias("Age"),
        F.col("siblings").alias("SibSp"),
        F.col("parents").alias("Parch"),
        F.col("fare").alias("Fare"),
        F.lit(False).alias("Embarked_C"),
        F.lit(False).alias("Embarked_Q"),
        F.lit(True).alias("Embarked_S"),
    )


def survival_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the forest on every model row, score the accepted requests, write the
    scored and the rejected requests, and return the scores."""
    forest = ml.train_forest(_model_rows(spark, data_dir), fx.FEATURES, fx.LABEL)
    scored = ml.positive_probability(forest, scoring_feature_rows(spark, data_dir), fx.FEATURES)
    out = scored.select("request_id", "probability", (F.col("probability") >= 0.5).alias("survived"))
    path = job_dir(spark, "survival_scoring")
    replace_table(out, f"{path}/scored")
    replace_table(scoring_request_validation(spark, data_dir).filter(~F.col("accepted")), f"{path}/rejected")
    return spark.read.parquet(f"{path}/scored")


def survival_calibration(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Whether the forest's stated chances hold for passengers that it has not seen."""
    split = _split(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        forest = ml.train_forest(split.filter("split = 'train'"), fx.FEATURES, fx.LABEL)
        scored = ml.positive_probability(forest, split.filter("split = 'test'"), fx.FEATURES)
        found = ml.calibration(scored, fx.LABEL, bins).collect()  # one row per bin
    finally:
        split.unpersist()
    return spark.createDataFrame(
        found, "bin int, low double, high double, passengers bigint, survived bigint, mean_probability double, survival_rate double")


def scoring_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the people being scored resemble the passengers that the model learns from.  The
    port is left out, since it is fixed for requests."""
    asked = [f for f in fx.FEATURES if not f.startswith("Embarked_")]
    found = prof.distribution_distances(_model_rows(spark, data_dir), scoring_feature_rows(spark, data_dir), asked)
    return found.toDF("feature", "passengers", "requests", "mean_passengers", "mean_requests", "distance")


def passenger_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole modelling job, with each intermediate table written beside the report."""
    out = job_dir(spark, "passenger_model_report")
    rows = passengers(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        replace_table(prof.missing_profile(rows), f"{out}/missing_profile")
        replace_table(prof.median_pivot(rows), f"{out}/age_median_pivot")
        fit = fx.fit_imputation(rows)
        replace_table(fit.medians, f"{out}/age_medians")
        replace_table(fx.mode_with_counts(rows), f"{out}/port_mode")
        replace_table(fx.apply_imputation(rows, fit, fx.PORTS), f"{out}/features")
    finally:
        rows.unpersist()
    encoded = spark.read.parquet(f"{out}/features")

    matrix = prof.correlation_matrix(encoded, CORRELATED)
    replace_table(matrix, f"{out}/correlation_matrix")
    label_corr = prof.label_correlations(spark.read.parquet(f"{out}/correlation_matrix"), fx.LABEL)
    replace_table(label_corr, f"{out}/label_correlations")
    strongest = (
        spark.read.parquet(f"{out}/label_correlations")
        .filter(F.col("corr").isNotNull())
        .orderBy(F.abs("corr").desc(), F.col("feature"))
        .first()
    )

    model_rows = fx.model_rows(encoded, fx.FEATURES)
    split = ml.stratified_split(model_rows, fx.LABEL, "PassengerId", 0.25, 42).persist(StorageLevel.MEMORY_AND_DISK)
    train, test = split.filter("split = 'train'"), split.filter("split = 'test'")
    folds = ml.stratified_folds(model_rows, fx.LABEL, "PassengerId", 5, 42)

    def holdout_fit():
        forest = ml.train_forest(train, fx.FEATURES, fx.LABEL)
        return ml.accuracy(forest, test, fx.FEATURES, fx.LABEL), ml.feature_importances(forest, fx.FEATURES)

    # The hold-out forest and the five fold forests are independent jobs; run them together.
    try:
        with ThreadPoolExecutor(max_workers=2) as pool:
            held = pool.submit(holdout_fit)
            cv = [acc for _, _, _, acc in ml.fold_accuracies(folds, fx.FEATURES, fx.LABEL, 5)]
            holdout, importances = held.result()
        train_rows, test_rows = train.count(), test.count()
    finally:
        split.unpersist()
    replace_table(spark.createDataFrame(importances, "rnk int, feature string, importance double"),
                  f"{out}/feature_importances")
    n, pos = model_rows.agg(F.count(F.lit(1)), F.count_if(F.col(fx.LABEL) == 1)).first()
    report = [(
        train_rows, test_rows, holdout, sum(cv) / len(cv), (n - pos) / n if n else None,
        importances[0][1], strongest["feature"] if strongest else None,
    )]
    schema = ("train_rows bigint, test_rows bigint, holdout_accuracy double, cv_accuracy double, "
              "baseline_accuracy double, top_feature string, strongest_correlate string")
    return spark.createDataFrame(report, schema)


# --- DuckDB restatements -------------------------------------------------------------

#: Distinct passengers with NaN read as missing.
PASSENGERS_SQL = """
SELECT DISTINCT PassengerId, Survived, Pclass, Name, Sex,
       CASE WHEN isnan(Age) THEN NULL ELSE Age END AS Age, SibSp, Parch, Ticket,
       CASE WHEN isnan(Fare) THEN NULL ELSE Fare END AS Fare, Cabin, Embarked
FROM passengers
"""

_PROFILE_COLS = ["PassengerId", "Survived", "Pclass", "Name", "Sex", "Age", "SibSp", "Parch", "Ticket", "Fare",
                 "Cabin", "Embarked"]

PASSENGER_MISSING_PROFILE_SQL = f"WITH p AS ({PASSENGERS_SQL}) " + " UNION ALL ".join(
    f"SELECT CAST({i} AS INTEGER) AS position, '{c}' AS column_name, "
    f"CAST(COUNT(*) - COUNT({c}) AS BIGINT) AS missing, CAST(COUNT(*) AS BIGINT) AS rows FROM p"
    for i, c in enumerate(_PROFILE_COLS)
)

AGE_GROUP_MEDIANS_SQL = f"""
WITH p AS ({PASSENGERS_SQL})
SELECT Pclass, Sex, CAST(COUNT(*) AS BIGINT) AS passengers,
       CAST(COUNT(*) - COUNT(Age) AS BIGINT) AS missing_ages, CAST(median(Age) AS DOUBLE) AS median_age
FROM p GROUP BY Pclass, Sex
"""

AGE_MEDIAN_PIVOT_SQL = f"""
WITH p AS ({PASSENGERS_SQL})
SELECT Sex,
       round_even(median(Age) FILTER (WHERE Pclass = 1), 0) AS class_1,
       round_even(median(Age) FILTER (WHERE Pclass = 2), 0) AS class_2,
       round_even(median(Age) FILTER (WHERE Pclass = 3), 0) AS class_3
FROM p WHERE Age IS NOT NULL GROUP BY Sex
"""

EMBARKED_MODE_SQL = f"""
WITH p AS ({PASSENGERS_SQL}),
c AS (SELECT Embarked, COUNT(*) AS n FROM p WHERE Embarked IS NOT NULL GROUP BY Embarked)
SELECT (SELECT Embarked FROM c ORDER BY n DESC, Embarked LIMIT 1) AS port,
       CAST((SELECT MAX(n) FROM c) AS BIGINT) AS passengers,
       CAST((SELECT COUNT(*) FROM p WHERE Embarked IS NULL) AS BIGINT) AS missing
"""

PASSENGER_FEATURES_SQL = f"""
WITH p AS ({PASSENGERS_SQL}),
med AS (SELECT Pclass, Sex, median(Age) AS m FROM p GROUP BY Pclass, Sex),
port AS (SELECT Embarked FROM p WHERE Embarked IS NOT NULL GROUP BY Embarked
         ORDER BY COUNT(*) DESC, Embarked LIMIT 1),
f AS (
  SELECT p.PassengerId, p.Survived, p.Pclass, CAST(COALESCE(p.Sex = 'male', false) AS INTEGER) AS Sex,
         CAST(COALESCE(p.Age, med.m) AS DOUBLE) AS Age, p.SibSp, p.Parch, p.Fare,
         COALESCE(p.Embarked, (SELECT Embarked FROM port)) AS e
  FROM p LEFT JOIN med ON p.Pclass = med.Pclass AND p.Sex = med.Sex)
SELECT PassengerId, Survived, Pclass, Sex, Age, SibSp, Parch, Fare,
       COALESCE(e = 'C', false) AS Embarked_C, COALESCE(e = 'Q', false) AS Embarked_Q,
       COALESCE(e = 'S', false) AS Embarked_S
FROM f
"""


def _corr_sql(a: str, b: str) -> str:
    x, y = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
    sxx, syy, sxy = f"regr_sxx({y}, {x})", f"regr_syy({y}, {x})", f"regr_sxy({y}, {x})"
    return (f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN {sxx} > 0 AND {syy} > 0 "
            f"THEN {sxy} / sqrt({sxx} * {syy}) END AS corr FROM f")


FEATURE_CORRELATION_MATRIX_SQL = f"WITH f AS ({PASSENGER_FEATURES_SQL}) " + " UNION ALL ".join(
    _corr_sql(a, b) for a in CORRELATED for b in CORRELATED
)

SURVIVAL_CORRELATIONS_SQL = f"""
WITH m AS ({FEATURE_CORRELATION_MATRIX_SQL})
SELECT CAST(ROW_NUMBER() OVER (ORDER BY corr ASC NULLS LAST, col_a) AS INTEGER) AS rnk,
       col_a AS feature, corr
FROM m WHERE col_b = 'Survived' AND col_a <> 'Survived'
"""

SURVIVAL_BASELINE_ACCURACY_SQL = f"""
WITH f AS ({PASSENGER_FEATURES_SQL}),
m AS (SELECT * FROM f WHERE Survived IS NOT NULL AND Pclass IS NOT NULL AND Sex IS NOT NULL
      AND Age IS NOT NULL AND SibSp IS NOT NULL AND Parch IS NOT NULL AND Fare IS NOT NULL)
SELECT CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE Survived = 1) AS BIGINT) AS positives,
       (COUNT(*) - COUNT(*) FILTER (WHERE Survived = 1)) / COUNT(*) AS baseline_accuracy
FROM m
"""

AGE_IMPUTATION_HISTOGRAM_SQL = f"""
WITH p AS ({PASSENGERS_SQL}), f AS ({PASSENGER_FEATURES_SQL}),
v AS (SELECT Age, 1 AS b, 0 AS a FROM p WHERE Age IS NOT NULL
      UNION ALL SELECT Age, 0, 1 FROM f WHERE Age IS NOT NULL),
r AS (SELECT MIN(Age) AS lo0, MAX(Age) AS hi0 FROM v),
bb AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
              CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r WHERE lo0 IS NOT NULL),
edges AS (
  SELECT CAST(i AS INTEGER) AS bin, lo + i * ((hi - lo) / 30) AS low,
         CASE WHEN i = 29 THEN hi ELSE lo + (i + 1) * ((hi - lo) / 30) END AS high
  FROM bb, range(30) t(i))
SELECT bin, low, high,
       CAST((SELECT COALESCE(SUM(b), 0) FROM v WHERE Age >= low AND (Age < high OR bin = 29)) AS BIGINT) AS before,
       CAST((SELECT COALESCE(SUM(a), 0) FROM v WHERE Age >= low AND (Age < high OR bin = 29)) AS BIGINT) AS after
FROM edges
"""
