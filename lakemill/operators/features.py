"""Cleaning and encoding a labelled table into numeric model features.

Fitting and applying are separate steps: the fitted values (group medians, the
mode, the one-hot levels) are small tables or driver-side constants, so they can
be fitted on training rows alone and applied to any rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemill.sources.tables import copies_once

#: Most (class, sex) groups whose medians are applied as a lookup; more are joined.
MAX_LOOKUP_GROUPS = 10_000

#: The ports that always have a column.
PORTS = ("C", "Q", "S")

#: Model features in training order, and the label.
FEATURES = ["Pclass", "Sex", "Age", "SibSp", "Parch", "Fare", *[f"Embarked_{port}" for port in PORTS]]
LABEL = "Survived"


def missing(col: str, dtype: T.DataType) -> F.Column:
    """Null, or NaN for floating-point columns."""
    c = F.col(col)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def distinct_passengers(df: DataFrame) -> DataFrame:
    """One row per passenger; NaN in floating-point columns becomes null."""
    rows = copies_once(df)
    for f in rows.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            rows = rows.withColumn(f.name, F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)))
    return rows


def group_medians(df: DataFrame, value: str = "Age", keys: tuple[str, ...] = ("Pclass", "Sex")) -> DataFrame:
    """Exact median of ``value`` per group, with group size and missing count.

    Spark's exact median keeps a value-to-count map per group, so its memory grows
    with the distinct values of a group, not with its rows.
    """
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("passengers"),
        F.count_if(F.col(value).isNull()).alias("missing_ages"),
        F.median(value).alias("median_age"),
    )


def group_medians_approx(
    df: DataFrame, value: str = "Age", keys: tuple[str, ...] = ("Pclass", "Sex"), accuracy: int = 10_000
) -> DataFrame:
    """Approximate median per group (rank error at most n / accuracy), for huge groups."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("passengers"),
        F.count_if(F.col(value).isNull()).alias("missing_ages"),
        F.percentile_approx(value, 0.5, accuracy).cast("double").alias("approx_median_age"),
    )


def mode_with_counts(df: DataFrame, col: str = "Embarked") -> DataFrame:
    """The most frequent non-null value (smallest by code point among ties), its count,
    and the number of nulls, as one row."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    present = F.col(col).isNotNull()
    return counts.agg(
        F.min_by(F.when(present, F.col(col)), F.when(present, F.struct((-F.col("n")).alias("k"), F.col(col)))).alias(
            "port"
        ),
        (-F.min(F.when(present, -F.col("n")))).cast("bigint").alias("passengers"),
        F.coalesce(F.sum(F.when(~present, F.col("n"))), F.lit(0)).cast("bigint").alias("missing"),
    )


@dataclass(frozen=True)
class Imputation:
    """Fitted fill values: the group medians table, the port mode and the one-hot levels."""

    medians: DataFrame
    port: str | None
    levels: tuple[str, ...]
    #: The medians by (class, sex) when there are few groups, else None.
    lookup: tuple[tuple[int, str, float | None], ...] | None = None


def fit_imputation(rows: DataFrame) -> Imputation:
    """Fit the age medians per class and sex, the port mode and the port levels.

    The port counts (one row per level) come to the driver in one pass, because every
    level becomes a column.
    """
    medians = group_medians(rows).select("Pclass", "Sex", "median_age")
    # The fitted medians are one row per group; with few groups they come to the
    # driver and are applied as a lookup, so applying them needs no join.
    fitted = medians.limit(MAX_LOOKUP_GROUPS + 1).collect()
    lookup = tuple(tuple(r) for r in fitted) if len(fitted) <= MAX_LOOKUP_GROUPS else None
    counts = rows.filter(F.col("Embarked").isNotNull()).groupBy("Embarked").count().collect()
    # Most frequent port; among equal counts the smallest by code point.
    port = min(counts, key=lambda r: (-r["count"], r["Embarked"]))["Embarked"] if counts else None
    levels = sorted({r["Embarked"] for r in counts} | set(PORTS))
    return Imputation(medians, port, tuple(levels), lookup)


def apply_imputation(
    rows: DataFrame, fit: Imputation, ports: tuple[str, ...] | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Encode passengers: imputed age and port, sex as 0/1, port one-hot, ids and ``keep`` kept.

    Every port seen in fitting gets a column, or only ``ports`` if given.  Spark ignores case
    in column names, so with ports such as ``s`` and ``S`` a column cannot be addressed by name.

    Group medians are looked up from the fitted values when there are few groups;
    otherwise the medians table is joined on (class, sex).
    """
    if fit.lookup is not None:
        keys, values = [], []
        for pclass, sex, median in fit.lookup:
            if pclass is not None and sex is not None:
                keys.append(F.lit(f"{pclass}\u0000{sex}"))
                values.append(F.lit(median).cast("double"))
        key = F.concat_ws("\u0000", F.col("Pclass").cast("string"), F.col("Sex"))
        key = F.when(F.col("Pclass").isNotNull() & F.col("Sex").isNotNull(), key)
        table = F.map_from_arrays(F.array(*keys).cast("array<string>"), F.array(*values).cast("array<double>"))
        joined = rows.withColumn("_median", F.when(key.isNotNull(), F.try_element_at(table, key)))
    else:
        med = fit.medians.select(
            F.col("Pclass").alias("_pc"), F.col("Sex").alias("_sx"), F.col("median_age").alias("_median")
        )
        joined = rows.join(med, (rows["Pclass"] == med["_pc"]) & (rows["Sex"] == med["_sx"]), "left")
    port = F.coalesce(F.col("Embarked"), F.lit(fit.port))
    onehot = [F.coalesce(port == F.lit(level), F.lit(False)).alias(f"Embarked_{level}") for level in ports or fit.levels]
    return joined.select(
        F.col("PassengerId").cast("bigint"),
        *keep,
        F.col("Survived").cast("int"),
        F.col("Pclass").cast("int"),
        F.col("Sex").eqNullSafe(F.lit("male")).cast("int").alias("Sex"),
        F.coalesce(F.col("Age"), F.col("_median")).cast("double").alias("Age"),
        F.col("SibSp").cast("int"),
        F.col("Parch").cast("int"),
        F.col("Fare").cast("double"),
        *onehot,
    )


def encode_passengers(passengers: DataFrame, ports: tuple[str, ...] | None = None) -> DataFrame:
    """Fit on all distinct passengers and encode them, with columns for ``ports`` or for every port."""
    rows = distinct_passengers(passengers)
    return apply_imputation(rows, fit_imputation(rows), ports)


def model_rows(features: DataFrame, columns: list[str] | None = None, label: str = LABEL) -> DataFrame:
    """Rows with no missing feature or label."""
    cols = (columns or [c for c in FEATURES if c in features.columns]) + [label]
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return features.filter(cond)
