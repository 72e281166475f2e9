"""A profile of every column of all CSV files, although each file has columns of its own.

Values are counted in two steps.  The first groups by column and value, so that a column with
most of the data is spread over all tasks.  The second adds up each column's different values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.functions.text import blank_to_null

#: A number that loses nothing when it is read as one: no leading zeros, no exponent.
PLAIN_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?\z"

#: Values of more bytes are compared by their SHA-256, so that long texts are not moved.
LONG_VALUE = 64


def column_profile(records: DataFrame) -> DataFrame:
    """Per output column over all files that have it: ``files``, ``records``, ``missing`` values,
    exact ``distinct_values``, ``numbers`` (values that can safely be read as numbers) and the
    ``longest`` value in characters.

    ``records`` has the ``record_no``, ``fields`` and ``names`` of every record, headers
    included.  Values are cleaned as in the conversion; a quoted CRLF counts as LF.
    """
    cells = records.select("record_no", "fields", F.posexplode("names").alias("position", "column_name"))
    value = blank_to_null(F.replace(F.get("fields", F.col("position")), F.lit("\r\n"), F.lit("\n")))
    data = F.col("record_no") > 0
    cells = cells.select("column_name", data.alias("data"), F.when(data, value).alias("value"))
    key = F.when(F.octet_length("value") > LONG_VALUE, F.concat(F.lit("#"), F.sha2("value", 256))).otherwise(
        F.concat(F.lit("="), F.col("value")))
    number = F.col("value").rlike(PLAIN_NUMBER)
    values = cells.withColumn("key", key).groupBy("column_name", "data", "key").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.char_length("value")).alias("longest"), F.max(number).alias("number"))
    present = F.col("key").isNotNull()
    total = {
        "files": F.when(~F.col("data"), F.col("n")),
        "records": F.when(F.col("data"), F.col("n")),
        "missing": F.when(F.col("data") & ~present, F.col("n")),
        "distinct_values": F.when(present, F.lit(1)),
        "numbers": F.when(F.col("number"), F.col("n")),
    }
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name) for name, c in total.items()]
    return values.groupBy("column_name").agg(*sums, F.max("longest").alias("longest"))
