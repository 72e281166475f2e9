"""Writers for the formats the jobs export."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header row, replacing an earlier export at ``path``."""
    df.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)


def write_jsonl(df: DataFrame, path: str) -> None:
    """One UTF-8 JSON object per line; null fields are written, not dropped."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)
