"""Data-quality rules that Parquet does not enforce: keys, not-null, lengths, references."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.operators.joins import broadcast_if_small

_RULE_COLS = ["table_name", "column_name", "rule", "violations"]


def _unpivot(spark, rows: DataFrame, table: str, rule: str, columns: list[str], prefix: str) -> DataFrame:
    """Turn a one-row aggregate of ``<prefix><column>`` counts into rule rows."""
    stacked = rows.unpivot([], [f"{prefix}{c}" for c in columns], "column_name", "violations")
    return stacked.select(
        F.lit(table).alias("table_name"),
        F.substring(F.col("column_name"), len(prefix) + 1, 1 << 20).alias("column_name"),
        F.lit(rule).alias("rule"),
        F.col("violations").cast("bigint").alias("violations"),
    )


def column_rules(table: str, df: DataFrame, lengths: dict[str, int]) -> DataFrame:
    """Not-null counts for every column and length violations for the limited ones,
    from a single pass over ``df``."""
    limited = [c for c in df.columns if c in lengths]
    aggs = [F.count_if(F.col(c).isNull()).alias(f"n__{c}") for c in df.columns]
    aggs += [F.count_if(F.char_length(F.col(c)) > F.lit(lengths[c])).alias(f"l__{c}") for c in limited]
    counts = df.agg(*aggs)
    out = _unpivot(df.sparkSession, counts.select([f"n__{c}" for c in df.columns]), table, "not_null", df.columns, "n__")
    if limited:
        out = out.unionByName(
            _unpivot(df.sparkSession, counts.select([f"l__{c}" for c in limited]), table, "length", limited, "l__")
        )
    return out


def key_rule(table: str, df: DataFrame, key: list[str]) -> DataFrame:
    """Rows whose key value occurs on more than one row."""
    dup = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    return dup.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(",".join(key)).alias("column_name"),
        F.lit("key").alias("rule"), "violations",
    )


def reference_rules(table: str, df: DataFrame, refs: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Rows whose non-null reference column matches no row of its dimension.

    ``refs`` lists (column, dimension, dimension column).  All lookups are left joins
    on one pass of ``df``; small dimensions are broadcast after a size check.
    """
    flagged = df.select(*[c for c, _, _ in refs])
    for i, (col, dim, dim_col) in enumerate(refs):
        side = dim.select(F.col(dim_col).alias(col), F.lit(True).alias(f"_found{i}")).dropDuplicates([col])
        flagged = flagged.join(broadcast_if_small(side), col, "left")
    counts = flagged.agg(
        *[
            F.count_if(F.col(c).isNotNull() & F.col(f"_found{i}").isNull()).alias(f"r__{c}")
            for i, (c, _, _) in enumerate(refs)
        ]
    )
    return _unpivot(df.sparkSession, counts, table, "reference", [c for c, _, _ in refs], "r__")


def constraint_report(
    tables: dict[str, DataFrame],
    keys: dict[str, list[str]],
    lengths: dict[str, int],
    references: dict[str, list[tuple[str, str, str]]],
) -> DataFrame:
    """One row per rule, rules without violations included.

    ``references`` maps a table to (column, dimension table name, dimension column).
    """
    parts = [column_rules(name, df, lengths) for name, df in tables.items()]
    parts += [key_rule(name, tables[name], key) for name, key in keys.items()]
    for name, refs in references.items():
        parts.append(reference_rules(name, tables[name], [(c, tables[d], dc) for c, d, dc in refs]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*_RULE_COLS)
