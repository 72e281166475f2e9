"""Profiles of a table: missing values, pivoted medians, histograms and correlations.

Each profile is one aggregation pass whose result is a handful of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemill.operators.anomalies import bin_edges, equal_width_bins, histogram_bounds
from lakemill.operators.features import missing
from lakemill.operators.sequence import running_totals


def missing_profile(df: DataFrame, only_missing: bool = False) -> DataFrame:
    """Per column: its position, missing count (null, or NaN for floating point) and
    the table's row count; with ``only_missing``, only columns with missing values."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(missing(f.name, f.dataType)).alias(f"m{i}") for i, f in enumerate(fields)],
    )
    stack = ", ".join(f"{i}, '{f.name}', m{i}" for i, f in enumerate(fields))
    out = counts.selectExpr(f"stack({len(fields)}, {stack}) as (position, column_name, missing)", "_rows").select(
        F.col("position").cast("int"), "column_name", F.col("missing").cast("bigint"),
        F.col("_rows").cast("bigint").alias("rows"),
    )
    return out.filter(F.col("missing") > 0) if only_missing else out


def median_pivot(
    df: DataFrame, index: str = "Sex", columns: str = "Pclass", value: str = "Age",
    levels: list[int] | None = None, prefix: str = "class_",
) -> DataFrame:
    """Exact median of ``value`` with ``index`` as rows and ``columns`` as columns,
    rounded to whole numbers with halves to even."""
    levels = levels or [1, 2, 3]
    rows = df.filter(F.col(value).isNotNull())
    pivoted = rows.groupBy(index).pivot(columns, levels).agg(F.median(value))
    return pivoted.select(
        index, *[F.bround(F.col(str(level)), 0).cast("double").alias(f"{prefix}{level}") for level in levels]
    )


def _as_number(df: DataFrame, col: str) -> F.Column:
    dtype = df.schema[col].dataType
    return F.col(col).cast("int").cast("double") if isinstance(dtype, T.BooleanType) else F.col(col).cast("double")


def _pair_moments(columns: int):
    """One task's moments of every pair of columns, over the rows where both are present."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        i, j = np.triu_indices(columns)
        for batch in batches:
            values = np.array([c.to_numpy(zero_copy_only=False) for c in batch.columns], dtype=float)
            if not batch.num_rows:
                continue
            both = ~np.isnan(values[i]) & ~np.isnan(values[j])
            x, y = np.where(both, values[i], 0), np.where(both, values[j], 0)
            n = both.sum(axis=1)
            mean_x, mean_y = x.sum(axis=1) / np.maximum(n, 1), y.sum(axis=1) / np.maximum(n, 1)
            dx, dy = np.where(both, x - mean_x[:, None], 0), np.where(both, y - mean_y[:, None], 0)
            ends = [reduce(np.where(both, v, worst), axis=1) for v in (x, y) for reduce, worst in ((np.min, np.inf), (np.max, -np.inf))]
            columns_out = [i, j, n, mean_x, mean_y, (dx * dy).sum(axis=1), (dx * dx).sum(axis=1), (dy * dy).sum(axis=1), *ends]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns_out, _MOMENTS)], schema=_MOMENTS)

    return moments


_MOMENTS = pa.schema(
    [(name, pa.int64()) for name in ("i", "j", "n")]
    + [(name, pa.float64()) for name in ("mx", "my", "sxy", "sxx", "syy", "low_x", "high_x", "low_y", "high_y")]
)


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols`` (booleans as 0/1; NaN is missing).

    Each pair uses the rows where both are present; the result is null for fewer than
    two such rows or a constant column.  Each batch of rows gives one small matrix of
    moments about its own means.  The matrices are then merged about the common means, so
    no row is multiplied, and large values lose no precision.
    """
    nums = df.select(*[_as_number(df, c).alias(c) for c in cols])
    ddl = ", ".join(f"{f.name} {'bigint' if pa.types.is_integer(f.type) else 'double'}" for f in _MOMENTS)
    parts = nums.mapInArrow(_pair_moments(len(cols)), ddl).filter("n > 0")
    # Each mean is summed as a distance from one batch's mean, which keeps it exact for constant columns.
    pair = Window.partitionBy("i", "j")
    for mean in ("mx", "my"):
        near = F.min(mean).over(pair)
        parts = parts.withColumn(f"{mean}_off", F.col(mean) - near - F.sum(F.col("n") * (F.col(mean) - near)).over(pair) / F.sum("n").over(pair))
    merged = {
        name: F.sum(F.col(name) + F.col("n") * F.col(f"{a}_off") * F.col(f"{b}_off")).alias(name)
        for name, a, b in (("sxy", "mx", "my"), ("sxx", "mx", "mx"), ("syy", "my", "my"))
    }
    varies = (F.min("low_x") < F.max("high_x")) & (F.min("low_y") < F.max("high_y"))
    moments = parts.groupBy("i", "j").agg(*merged.values(), varies.alias("varies"))
    corr = F.when(F.col("varies"), F.when(F.col("i") == F.col("j"), F.lit(1.0)).otherwise(
        F.col("sxy") / F.sqrt("sxx") / F.sqrt("syy")))
    names = F.array(*[F.lit(c) for c in cols])
    # Every pair appears, with a null correlation when no rows reached it.
    all_pairs = df.sparkSession.createDataFrame(
        [(i, j) for i in range(len(cols)) for j in range(i, len(cols))], "i int, j int"
    )
    # At most one row per pair of columns: its size is fixed by ``cols``, not the data.
    half = all_pairs.join(F.broadcast(moments), ["i", "j"], "left").select("i", "j", corr.alias("corr"))
    both = half.unionByName(half.filter(F.col("i") != F.col("j")).select(
        F.col("j").alias("i"), F.col("i").alias("j"), "corr"))
    return both.select(
        F.element_at(names, F.col("i") + 1).alias("col_a"), F.element_at(names, F.col("j") + 1).alias("col_b"), "corr"
    )


def label_correlations(matrix: DataFrame, label: str) -> DataFrame:
    """Each feature's correlation with ``label``, most negative first, nulls last."""
    rows = matrix.filter((F.col("col_b") == label) & (F.col("col_a") != label))
    w = Window.orderBy(F.col("corr").asc_nulls_last(), F.col("col_a"))  # over the feature rows only
    return rows.select(F.row_number().over(w).cast("int").alias("rnk"), F.col("col_a").alias("feature"), "corr")


def paired_histogram(before: DataFrame, after: DataFrame, value: str, bins: int = 30) -> DataFrame:
    """Counts of ``value`` in two tables on shared equal-width bins over both."""
    pairs = [tuple(d.agg(F.min(value), F.max(value)).first()) for d in (before, after)]
    bounds = histogram_bounds(pairs)
    spark = before.sparkSession
    if bounds is None:
        empty = bin_edges(spark, 0.0, 1.0, bins).limit(0)
        return empty.select("bin", "low", "high", F.lit(0).cast("bigint").alias("before"),
                            F.lit(0).cast("bigint").alias("after"))
    lo, hi = bounds
    tagged = before.select(F.col(value), F.lit(1).alias("_b"), F.lit(0).alias("_a")).unionByName(
        after.select(F.col(value), F.lit(0).alias("_b"), F.lit(1).alias("_a"))
    )
    counts = (
        tagged.filter(F.col(value).isNotNull())
        .select(equal_width_bins(tagged, value, lo, hi, bins).alias("bin"), "_b", "_a")
        .groupBy("bin")
        .agg(F.sum("_b").alias("before"), F.sum("_a").alias("after"))
    )
    return bin_edges(spark, lo, hi, bins).join(counts, "bin", "left").select(
        "bin", "low", "high",
        F.coalesce("before", F.lit(0)).cast("bigint").alias("before"),
        F.coalesce("after", F.lit(0)).cast("bigint").alias("after"),
    )


def distribution_distances(one: DataFrame, other: DataFrame, columns: list[str]) -> DataFrame:
    """How far apart each column's distributions are in two tables without missing values.

    ``distance`` is the greatest difference, over all numbers x, between the two shares of
    values up to x: 0 for equal distributions, 1 if one side lies wholly above the other.
    Without rows on either side, that side's mean and every distance are null.
    """
    def summary(df: DataFrame, side: str) -> DataFrame:
        row = df.agg(F.count(F.lit(1)).alias("n"), *[F.avg(F.col(c).cast("double")).alias(c) for c in columns])
        means = ", ".join(f"'{c}', `{c}`" for c in columns)
        return row.selectExpr(f"n AS rows_{side}", f"stack({len(columns)}, {means}) AS (feature, mean_{side})")

    def values(df: DataFrame, one: int, other: int) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns])
        return df.select(F.inline(pairs)).withColumns({"one": F.lit(one), "other": F.lit(other)})

    counts = values(one, 1, 0).unionAll(values(other, 0, 1)).groupBy("feature", "value").agg(
        F.sum("one").alias("one"), F.sum("other").alias("other"))
    sides = summary(one, "one").join(summary(other, "other"), "feature")
    upto = running_totals(counts, "feature", "value", ["one", "other"]).join(F.broadcast(sides), "feature")
    apart = F.abs(F.try_divide("one", "rows_one") - F.try_divide("other", "rows_other"))
    distances = upto.groupBy("feature").agg(F.max(apart).alias("distance"))
    return sides.join(distances, "feature", "left").select("feature", "rows_one", "rows_other", "mean_one", "mean_other", "distance")
