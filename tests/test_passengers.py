"""Modelling jobs: DuckDB restatements, split laws, model bounds and hand-sized cases."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lakemill.operators import features as fx
from lakemill.operators import model as ml
from lakemill.operators import profiling as prof
from lakemill.operators.validation import validate_requests
from lakemill.plans import passengers as plans
from tests.oracle import assert_same, duck

ORACLE_JOBS = [
    ("passenger_missing_profile", plans.passenger_missing_profile, plans.PASSENGER_MISSING_PROFILE_SQL),
    ("age_group_medians", plans.age_group_medians, plans.AGE_GROUP_MEDIANS_SQL),
    ("age_median_pivot", plans.age_median_pivot, plans.AGE_MEDIAN_PIVOT_SQL),
    ("embarked_mode", plans.embarked_mode, plans.EMBARKED_MODE_SQL),
    ("passenger_features", plans.passenger_features, plans.PASSENGER_FEATURES_SQL),
    ("feature_correlation_matrix", plans.feature_correlation_matrix, plans.FEATURE_CORRELATION_MATRIX_SQL),
    ("survival_correlations", plans.survival_correlations, plans.SURVIVAL_CORRELATIONS_SQL),
    ("survival_baseline_accuracy", plans.survival_baseline_accuracy, plans.SURVIVAL_BASELINE_ACCURACY_SQL),
    ("age_imputation_histogram", plans.age_imputation_histogram, plans.AGE_IMPUTATION_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("name,job,sql", ORACLE_JOBS, ids=[j[0] for j in ORACLE_JOBS])
def test_matches_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("name,job,sql", ORACLE_JOBS[:5], ids=[j[0] for j in ORACLE_JOBS[:5]])
def test_odd_tables(spark, data_root, name, job, sql):
    odd = os.path.join(data_root, "odd")
    assert_same(job(spark, odd), duck(odd), sql)


def test_quotas_by_largest_remainder():
    assert ml.largest_remainder_quotas({0: 549, 1: 342}, 0.25) == {0: 137, 1: 86}
    assert ml.largest_remainder_quotas({0: 1, 1: 1}, 0.25) == {0: 1, 1: 0}


def test_split_is_exact_and_repeatable(spark, sf001):
    split = plans.passenger_split(spark, sf001)
    counts = {(r.Survived, r.split): r["count"] for r in split.groupBy("Survived", "split").count().collect()}
    per_class = {c: counts.get((c, "train"), 0) + counts.get((c, "test"), 0) for c in (0, 1)}
    assert {c: counts.get((c, "test"), 0) for c in (0, 1)} == ml.largest_remainder_quotas(per_class, 0.25)
    again = plans.passenger_split(spark, sf001)
    assert sorted(split.collect()) == sorted(again.collect())


def test_folds_partition_each_class_evenly(spark, sf001):
    folds = plans.passenger_folds(spark, sf001)
    sizes = folds.groupBy("Survived", "fold").count().collect()
    for c in (0, 1):
        mine = [r["count"] for r in sizes if r.Survived == c]
        assert len(mine) == 5 and max(mine) - min(mine) <= 1
    assert folds.count() == folds.select("PassengerId").distinct().count()


def test_medians_and_ties(spark):
    df = spark.createDataFrame(
        [(1, 1, "m", 20.0), (2, 1, "m", 23.0), (3, 1, "m", None), (4, 2, "f", None)],
        "PassengerId long, Pclass int, Sex string, Age double")
    got = {(r.Pclass, r.Sex): r.median_age for r in fx.group_medians(df).collect()}
    assert got == {(1, "m"): 21.5, (2, "f"): None}
    piv = spark.createDataFrame([("m", 1, 21.0), ("m", 1, 22.0), ("f", 1, 22.0), ("f", 1, 23.0)],
                                "Sex string, Pclass int, Age double")
    assert {r.Sex: r.class_1 for r in prof.median_pivot(piv).collect()} == {"m": 22.0, "f": 22.0}
    ports = spark.createDataFrame([("b",), ("a",), (None,)], "Embarked string")
    row = fx.mode_with_counts(ports).first()
    assert (row.port, row.passengers, row.missing) == ("a", 1, 1)


def test_constant_column_correlates_to_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    got = {(r.col_a, r.col_b): r.corr for r in prof.correlation_matrix(df, ["a", "b"]).collect()}
    assert got[("a", "a")] == 1.0 and got[("a", "b")] is None and got[("b", "b")] is None


def test_holdout_and_importances_beat_the_guess(spark, sf001):
    acc = plans.survival_holdout_accuracy(spark, sf001).first()
    split = plans.passenger_split(spark, sf001)
    test = split.filter("split = 'test'")
    zeros = test.filter("Survived = 0").count() / test.count()
    assert 0 <= acc.accuracy <= 1 and acc.accuracy >= zeros + 0.08
    imp = plans.survival_feature_importances(spark, sf001).collect()
    assert len(imp) == 9 and abs(sum(r.importance for r in imp) - 1) < 1e-6
    assert min(r.importance for r in imp) >= 0
    assert next(r.rnk for r in imp if r.feature == "Sex") <= 3


def test_scoring_probabilities(spark, sf001):
    scores = plans.survival_scoring(spark, sf001)
    rows = plans.scoring_feature_rows(spark, sf001)
    assert scores.count() == rows.count()
    lo, hi = scores.agg(F.min("probability"), F.max("probability")).first()
    assert 0 <= lo and hi <= 1
    by_sex = dict(scores.join(rows, "request_id").groupBy("Sex").agg(F.avg("probability")).collect())
    assert by_sex[0] - by_sex[1] >= 0.2


def test_request_validation_cases(spark):
    rows = [
        # made-up typed answers for the test
        (1, "1.5", " Male ", "30", "10", "0", "0"),
        (2, "1", "female", "101", "10", "0", "0"),
        (3, "1", "female", "nan", "10", "0", "0"),
        (4, "٣", "FEMALE ", "1_0", "0", "1e1", "0."),
        (5, None, "other", "", "5,5", "x", "11"),
    ]
    df = spark.createDataFrame(rows, "request_id long, pclass string, sex string, age string, fare string, "
                                     "siblings string, parents string")
    got = {r.request_id: r for r in validate_requests(df, "request_id", plans.REQUEST_RANGES,
                                                              plans.REQUEST_CHOICES, plans.REQUEST_ORDER).collect()}
    assert got[1].accepted and got[1].pclass == 1.5 and got[1].sex == "male"
    assert got[2].reasons == ["age"] and got[2].age is None
    assert got[3].reasons == ["age"]
    assert got[4].accepted and (got[4].pclass, got[4].age, got[4].siblings) == (3.0, 10.0, 10.0)
    assert got[5].reasons == ["pclass", "sex", "age", "fare", "siblings", "parents"]


def test_train_fit_uses_training_rows_only(spark, sf001):
    tf = plans.passenger_features_train_fit(spark, sf001)
    full = plans.passenger_features(spark, sf001)
    assert tf.count() == full.count()
    assert tf.filter("split IS NULL").count() == full.count() - plans.passenger_split(spark, sf001).count()


def test_median_lookup_and_join_agree(spark, sf001):
    import dataclasses

    rows = plans.passengers(spark, sf001)
    fit = fx.fit_imputation(rows)
    assert fit.lookup is not None
    joined = fx.apply_imputation(rows, dataclasses.replace(fit, lookup=None))
    looked_up = fx.apply_imputation(rows, fit)
    assert sorted(map(repr, joined.collect())) == sorted(map(repr, looked_up.collect()))


def test_forest_is_repeatable(spark, sf001):
    one = plans.survival_feature_importances(spark, sf001).collect()
    two = plans.survival_feature_importances(spark, sf001).collect()
    assert one == two


def test_forest_on_merged_rows(spark):
    """Rows that trees cannot tell apart are merged: all count, none weighs too much, and the forest still learns."""
    made_up = spark.range(6000).selectExpr(
        "id AS PassengerId", "CAST(id % 3 AS INT) AS kind", "id * 37 % 6000 / 10.0D AS fare",
        "CAST(id % 3 = 0 OR id * 37 % 6000 > 4500 AS INT) AS label")
    settings = ml.ForestSettings(trees=10, single_rows=600)
    data = made_up.withColumn("_label", F.col("label").cast("double"))
    merged, _, _ = ml._merged(data, ["kind", "fare"], 6000, settings)
    total, heaviest, rows = merged.agg(F.sum("_weight"), F.max("_weight"), F.count("*")).first()
    assert total == pytest.approx(6000) and heaviest <= 10 and 600 <= rows <= 600 + 3 * 32 * 2
    model = ml.train_forest(made_up, ["kind", "fare"], "label", settings)
    scored = ml.positive_probability(model, made_up, ["kind", "fare"])
    share = scored.agg(F.avg(((F.col("probability") > 0.5).cast("int") == F.col("label")).cast("double"))).first()[0]
    assert ml.accuracy(model, made_up, ["kind", "fare"], "label") == pytest.approx(share) and share > 0.95


_PY_SPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def _python_request(row):
    """The validation rules in plain Python, for one typed-in request."""
    out, reasons = {}, []
    for field in plans.REQUEST_ORDER:
        text = row[field]
        if field == "sex":
            value = text.strip(_PY_SPACE).lower() if text is not None else None
            value = value if value in ("male", "female") else None
        else:
            try:
                value = float(text.strip(_PY_SPACE)) if text is not None else None
            except ValueError:
                value = None
            low, high = plans.REQUEST_RANGES[field]
            if value is not None and not (low <= value <= high):
                value = None
        out[field] = value
        if value is None:
            reasons.append(field)
    return not reasons, reasons, out


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_request_validation_matches_python_on_tables(spark, data_root, folder):
    import pyarrow.parquet as pq

    data_dir = os.path.join(data_root, folder)
    raw = {r["request_id"]: r for r in pq.read_table(os.path.join(data_dir, "scoring_requests.parquet")).to_pylist()}
    got = {r.request_id: r for r in plans.scoring_request_validation(spark, data_dir).collect()}
    assert set(got) == set(raw)
    for rid, row in raw.items():
        accepted, reasons, values = _python_request(row)
        g = got[rid]
        assert (g.accepted, list(g.reasons)) == (accepted, reasons), row
        for field, value in values.items():
            assert getattr(g, field) == value, (row, field)


def test_train_fit_matches_pandas(spark, sf001):
    import pandas as pd

    raw = pd.read_parquet(os.path.join(sf001, "passengers.parquet")).drop_duplicates("PassengerId")
    got = plans.passenger_features_train_fit(spark, sf001).toPandas().set_index("PassengerId")
    train_ids = set(got.index[got["split"] == "train"])
    train = raw[raw["PassengerId"].isin(train_ids)]
    medians = train.dropna(subset=["Age"]).groupby(["Pclass", "Sex"])["Age"].median().to_dict()
    ports = train["Embarked"].dropna().value_counts()
    port = sorted(ports[ports == ports.max()].index)[0]
    for row in raw.itertuples():
        g = got.loc[row.PassengerId]
        want_age = row.Age if pd.notna(row.Age) else medians.get((row.Pclass, row.Sex))
        assert (pd.isna(g["Age"]) and want_age is None) or abs(g["Age"] - want_age) < 1e-9
        filled = row.Embarked if isinstance(row.Embarked, str) else port
        assert bool(g["Embarked_" + filled]) if "Embarked_" + filled in got.columns else True
        assert g["Sex"] == (1 if row.Sex == "male" else 0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_medians_within_rank_bound(spark, data_root, folder):
    import pandas as pd

    data_dir = os.path.join(data_root, folder)
    raw = pd.read_parquet(os.path.join(data_dir, "passengers.parquet")).drop_duplicates("PassengerId")
    for r in plans.age_group_medians_approx(spark, data_dir).collect():
        ages = sorted(raw[(raw.Pclass == r.Pclass) & (raw.Sex == r.Sex)]["Age"].dropna())
        n = len(ages)
        if n == 0:
            assert r.approx_median_age is None
            continue
        ranks = [i + 1 for i, a in enumerate(ages) if a == r.approx_median_age]
        assert ranks and min(abs(k - n / 2) for k in ranks) <= 0.01 * n + 1


def test_scoring_writes_rejected_requests(spark, sf001):
    from lakemill.session import job_dir

    scored = plans.survival_scoring(spark, sf001)
    rejected = spark.read.parquet(job_dir(spark, "survival_scoring", "rejected"))
    valid = plans.scoring_request_validation(spark, sf001)
    assert rejected.count() == valid.filter("NOT accepted").count() > 0
    assert scored.count() + rejected.count() == valid.count()


def test_constant_columns_never_correlate(spark):
    ids = spark.range(20_000).repartition(7)
    constants = {f"c{k}": F.lit(k / 10 + 0.1) for k in range(30)}
    rows = ids.withColumns(constants).withColumn("x", F.when(F.col("id") % 3 > 0, F.col("id") + 1e9))
    got = prof.correlation_matrix(rows, ["id", "x", *constants]).filter("corr IS NOT NULL").collect()
    assert {(r.col_a, r.col_b): round(r.corr, 12) for r in got} == {(a, b): 1.0 for a in ("id", "x") for b in ("id", "x")}


def test_correlations_match_numpy(spark):
    import numpy as np

    values = np.random.default_rng(5).normal(1e6, 1, (3_000, 4)) @ np.random.default_rng(6).normal(0, 1, (4, 4))
    df = spark.createDataFrame(values.tolist(), "a double, b double, c double, d double").repartition(9)
    want = np.corrcoef(values.T)
    for r in prof.correlation_matrix(df, ["a", "b", "c", "d"]).collect():
        assert abs(r.corr - want["abcd".index(r.col_a), "abcd".index(r.col_b)]) < 1e-9


def test_port_columns_do_not_depend_on_the_data(spark, scratch):
    # Made-up passengers: no port Q, and a port that differs from another in case only.
    shape = ("PassengerId long, Survived int, Pclass int, Name string, Sex string, Age double, SibSp int, Parch int, "
             "Ticket string, Fare double, Cabin string, Embarked string")
    ports = ["S", "s", "C", None, "S"]
    rows = [(i, i % 2, 1 + i % 3, "n", "male", 20.0 + i, 0, 0, "t", 1.0 + i, None, ports[i % 5]) for i in range(60)]
    spark.createDataFrame(rows, shape).write.parquet(f"{scratch}/passengers.parquet")
    features = plans.passenger_features(spark, scratch)
    assert features.columns[8:] == ["Embarked_C", "Embarked_Q", "Embarked_S", "Embarked_s"]
    assert {tuple(r)[8:] for r in features.collect()} == {
        (True, False, False, False), (False, False, True, False), (False, False, False, True)}
    assert plans.survival_correlations(spark, scratch).count() == 9
    assert plans.passenger_split(spark, scratch).count() == 60
    assert plans.passenger_features_train_fit(spark, scratch).count() == 60


def test_drift_equals_a_plain_search(spark, sf001):
    sides = [plans._model_rows(spark, sf001).toPandas(), plans.scoring_feature_rows(spark, sf001).toPandas()]
    got = {r.feature: r for r in plans.scoring_drift(spark, sf001).collect()}
    assert set(got) == {"Pclass", "Sex", "Age", "SibSp", "Parch", "Fare"}
    for name, row in got.items():
        one, other = (side[name].astype(float) for side in sides)
        want = max(abs((one <= x).mean() - (other <= x).mean()) for x in {*one, *other})
        assert (row.passengers, row.requests) == (len(one), len(other))
        assert (row.mean_passengers, row.mean_requests, row.distance) == pytest.approx((one.mean(), other.mean(), want))


def test_distances_of_odd_sides(spark):
    low, high = (spark.createDataFrame([(float(v),) for v in vs], "v double") for vs in ([1, 1, 2], [3, 4]))
    assert [prof.distribution_distances(a, b, ["v"]).first().distance for a, b in ((low, high), (high, low), (low, low))] == [1, 1, 0]
    assert tuple(prof.distribution_distances(low, high.limit(0), ["v"]).first())[1:] == (3, 0, pytest.approx(4 / 3), None, None)


def test_calibration_bins_include_their_lower_edge(spark):
    rows = [(k / 10, k % 2) for k in range(11)]
    got = ml.calibration(spark.createDataFrame(rows, "probability double, y int"), "y").orderBy("bin").collect()
    assert [r.rows for r in got] == [1] * 9 + [2] and [r.positives for r in got] == [0, 1] * 5
    assert ml.calibration(spark.createDataFrame(rows[:1], "probability double, y int"), "y").where("bin = 3").first().positive_rate is None


def test_stated_chances_hold_on_unseen_passengers(spark, sf001):
    bins = plans.survival_calibration(spark, sf001).collect()
    split = plans.passenger_split(spark, sf001).where("split = 'test'")
    n, survived = split.agg(F.count("*"), F.sum("Survived")).first()
    assert (sum(r.passengers for r in bins), sum(r.survived for r in bins)) == (n, survived)
    assert all(r.low <= r.mean_probability <= r.high for r in bins if r.passengers)
