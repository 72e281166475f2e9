"""CSV files of any size, read in parts by many tasks.

Spark cuts a file into parts at line ends.  A part may still start within quotes, when a quoted
value has line breaks.  So two passes are made.  The first finds out, for each part, how it would
end if it started outside or inside quotes; put one after the other, these answers tell how each
part really starts.  The second reads the records.  A record that runs over the end of a part is
put together from its pieces.

Nothing holds a whole file: tasks stream their lines, and the driver gets two flags for each part.
"""

from __future__ import annotations

import csv
import io
import sys
import uuid
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemill.operators.ingest import normalise_names
from lakemill.operators.joins import broadcast_if_small
from lakemill.session import job_dir

#: Rows in an output batch.
BATCH_ROWS = 4096

#: Where the quotes of a file are open: the parts with quotes, and whether each ends inside them.
Quotes = dict[str, tuple[list[int], list[bool]]]

_ROWS = pa.schema([
    ("file", pa.string()), ("part", pa.int64()), ("place", pa.int64()), ("fields", pa.list_(pa.string())), ("piece", pa.string()),
    ("records", pa.int64())])
_ROWS_DDL = "file string, part bigint, place bigint, fields array<string>, piece string, records bigint"


def _lines(text: str) -> list[str]:
    return list(io.StringIO(text, newline="")) if "\r" in text else [text]


def ends_inside(line: str, inside: bool) -> bool:
    """Whether a line ends within quotes, given whether it started so: then it swallows the next one."""
    last = None
    for last in csv.reader([*_lines(('"' if inside else "") + line), "end"]):
        pass
    return last != ["end"]


def _quote_flags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each part, how it ends if it starts outside, and if it starts inside quotes."""
    csv.field_size_limit(sys.maxsize)
    found: dict[tuple[str, int], list[bool]] = {}
    for batch in batches:
        for file, part, line in zip(*[c.to_pylist() for c in batch.columns]):
            state = found.setdefault((file, part), [False, True])
            text = line.decode("utf-8", errors="replace") + "\n"
            state[:] = [ends_inside(text, inside) for inside in state]
    if found:
        rows = [(file, part, *state) for (file, part), state in found.items()]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["file", "part", "outside", "inside"])


def _open_quotes(lines: DataFrame) -> Quotes:
    flags = lines.filter(F.contains("value", F.lit(b'"'))).mapInArrow(
        _quote_flags, "file string, part bigint, outside boolean, inside boolean")
    quotes: Quotes = {}
    for file, part, outside, inside in sorted(map(tuple, flags.collect())):  # a row for each part, of many megabytes
        parts, ends = quotes.setdefault(file, ([], []))
        ends.append(inside if ends and ends[-1] else outside)
        parts.append(part)
    return quotes


def _record_reader(quotes: Quotes):
    """The records of each part.  A record's ``piece`` is its text, where another part has the rest.
    After them comes a row with only ``records``: how many begin in this part."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(sys.maxsize)
        rows: list[tuple] = []
        here, place, inside, leading, text = None, 0, False, False, []

        def add(last: bool = False) -> None:
            """Note the record whose lines are complete, or what a part has of it."""
            nonlocal place, leading, text
            if leading or (last and text):
                rows.append((*here, -1 if leading else place, None, "".join(text), None))
                place += not leading
            else:
                for fields in csv.reader([piece for line in text for piece in _lines(line)]):
                    if fields:
                        rows.append((*here, place, fields, None, None))
                        place += 1
            leading, text = False, []

        def end() -> None:
            if text:
                add(last=True)
            rows.append((*here, place, None, None, place))

        for batch in batches:
            for file, part, line in zip(*[c.to_pylist() for c in batch.columns]):
                if (file, part) != here:
                    if here:
                        end()
                    here, place = (file, part), 0
                    parts, ends = quotes.get(file, ([], []))
                    before = bisect_left(parts, part)
                    inside = leading = before > 0 and ends[before - 1]
                line = line.decode("utf-8", errors="replace") + "\n"
                if part == 0 and place == 0 and not text:
                    line = line.removeprefix("﻿")  # byte order mark
                text.append(line)
                if '"' in line:
                    inside = ends_inside(line, inside)
                if not inside:
                    add()
                if len(rows) >= BATCH_ROWS:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _ROWS.types)], schema=_ROWS)
                    rows = []
        if here:
            end()
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _ROWS.types)], schema=_ROWS)

    return read


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(sys.maxsize)
    for batch in batches:
        fields = [next(csv.reader(io.StringIO(text, newline=""))) for text in batch.column("piece").to_pylist()]
        yield batch.set_column(batch.schema.get_field_index("piece"), "fields", pa.array(fields, pa.list_(pa.string())))


def read_large_csv(spark: SparkSession, path: str, part_bytes: int = 128 << 20) -> DataFrame:
    """Every record of the CSV files at ``path`` (a file, folder or pattern): ``file``,
    ``record_no`` through the whole file (0 is the header), ``fields``, and the file's ``header``
    with its output ``names``.

    The files are read in parts of at most ``part_bytes``.  The result is the same wherever they
    are cut, and the same as parsing each whole file.
    """
    reader = spark.newSession()  # the size of parts is a setting of the session
    reader.conf.set("spark.sql.files.maxPartitionBytes", part_bytes)
    lines = reader.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"), F.col("value").cast("binary").alias("value"))
    found = f"{job_dir(spark, 'large_csv', uuid.uuid4().hex)}/rows"
    lines.mapInArrow(_record_reader(_open_quotes(lines)), _ROWS_DDL).write.parquet(found)
    rows = spark.read.parquet(found)

    # Pieces: at most two for each part.  Those that continue a record follow the one that begins it.
    pieces = rows.filter("piece IS NOT NULL")
    so_far = Window.partitionBy("file").orderBy("part", "place").rowsBetween(Window.unboundedPreceding, 0)
    begins = F.when(F.col("place") >= 0, F.struct("part", "place"))
    owned = pieces.withColumn("owner", F.last(begins, ignorenulls=True).over(so_far))
    texts = F.transform(F.sort_array(F.collect_list(F.struct("part", "place", "piece"))), lambda p: p["piece"])
    joined = owned.groupBy("file", "owner").agg(F.array_join(texts, "").alias("piece")).select("file", "owner.part", "owner.place", "piece")
    joined = joined.mapInArrow(_joined, "file string, part bigint, place bigint, fields array<string>")
    records = rows.filter("fields IS NOT NULL").drop("piece", "records").unionByName(joined)

    # One row for each part: how many records come before it.  Few pages of the Parquet files hold such
    # rows, first records or pieces, and the scan skips the others.  What is found is kept, not found again.
    counts = rows.filter("records IS NOT NULL")
    earlier = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("file", "part", F.coalesce(F.sum("records").over(earlier), F.lit(0)).alias("before")).checkpoint()
    numbered = records.join(broadcast_if_small(offsets), ["file", "part"]).withColumn("record_no", F.col("before") + F.col("place"))
    heads = numbered.filter("place = 0 AND before = 0").select(
        "file", F.col("fields").alias("header"), normalise_names(F.col("fields")).alias("names")).checkpoint()
    return numbered.join(broadcast_if_small(heads), "file").select("file", "record_no", "fields", "header", "names")
