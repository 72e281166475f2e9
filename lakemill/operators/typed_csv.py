"""One typed table from the records of many CSV files, whatever columns each file has.

Every column name gets one type, the same for all files that have it.  A column is typed
only if every value present in it converts without losing anything; otherwise it stays
text.  Missing tokens are null, and so are the columns that a file does not have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.functions.text import blank_to_null
from lakemill.session import shared_dir

#: Text read as missing: pandas' default missing-value markers.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

#: Column-name endings that mark a timestamp column when none are named.
TIMESTAMP_ENDINGS = ("_on", "_at", "_date", "_time")

#: Whole numbers as they are usually written: leading zeros mark a code, not a number.
_INTEGER = r"^(0|-?[1-9][0-9]*)$"
#: Numbers whose whole part a double holds exactly.
_DECIMAL = r"^[+-]?(?=\.?[0-9])(0|[1-9][0-9]{0,14})?(\.[0-9]*)?([eE][+-]?[0-9]{1,2})?$"
_DATED = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"

_ROW_COLUMNS = ["upload_id", "record_no"]


def _value(name: F.Column, i: F.Column) -> F.Column:
    v = F.when(F.col("record_no") > 0, blank_to_null(F.get(F.col("fields"), i)))
    return F.when(~v.isin(*MISSING_TOKENS), v)


def _output_names(names: list[str]) -> dict[str, str]:
    """Each file column's name in the table; those named like a row column get a prefix."""
    out = {}
    for name in names:
        free = name
        while free in _ROW_COLUMNS or (free != name and free in names):
            free = f"csv_{free}"
        out[name] = free
    return out


def typed_table(records: DataFrame, timestamps: list[str] | None = None) -> DataFrame:
    """The data records of all files, with one typed column per output name.

    ``timestamps`` names the columns to read as timestamps; by default those with one of
    ``TIMESTAMP_ENDINGS``.  A file's own ``upload_id`` or ``record_no`` column is returned
    with the prefix ``csv_``.  Columns come in the order of their places in the files.
    """
    # Materialised once: the type checks and the typed table then read these rows
    # instead of parsing the bodies again.
    shared_dir(records.sparkSession)
    values = F.map_from_arrays("names", F.transform("names", _value)).alias("values")
    rows = records.where(F.col("names").isNotNull()).select(*_ROW_COLUMNS, values).checkpoint(eager=True)

    v = F.col("value")
    dated = v.rlike(_DATED) & v.try_cast("timestamp").isNotNull()
    checks = rows.select(F.posexplode(F.map_entries("values")).alias("place", "entry")).select("place", "entry.*")
    checks = checks.groupBy("key").agg(
        F.min("place").alias("place"),
        F.count(v).alias("present"),
        F.count_if(v.rlike(_INTEGER) & v.try_cast("bigint").isNotNull()).alias("integers"),
        F.count_if(v.rlike(_DECIMAL)).alias("decimals"),
        F.count_if(dated).alias("dates"),
    )
    seen = sorted(checks.collect(), key=lambda c: (c.place, c.key))  # one row per column name
    names = _output_names([c.key for c in seen])
    typed = []
    for c in seen:
        text = F.col("values")[c.key]
        wanted = c.key in timestamps if timestamps is not None else c.key.endswith(TIMESTAMP_ENDINGS)
        if wanted and c.dates == c.present:
            text = text.cast("timestamp")
        elif c.present and c.integers == c.present:
            text = text.cast("bigint")
        elif c.present and c.decimals == c.present:
            text = text.cast("double")
        typed.append(text.alias(names[c.key]))
    return rows.where("record_no > 0").select(*_ROW_COLUMNS, *typed)
