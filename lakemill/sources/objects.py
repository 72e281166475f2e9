"""Outputs as single objects: one JSON Lines file under exactly its own name.

Spark writes a folder of part files for each output.  Readers that look for a name need one
object there.  Each task therefore streams its outputs to the file system itself, one after the
other.  An output is written under a temporary name and moved to its own once it is complete.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LISTING = pa.schema([("object_key", pa.string()), ("upload_id", pa.int64()), ("lines", pa.int64()), ("size", pa.int64())])


def file_system(root: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if root.startswith("file:"):
        root = "/" + root[len("file:") :].lstrip("/")
    return (pyarrow.fs.LocalFileSystem(), root) if root.startswith("/") else pyarrow.fs.FileSystem.from_uri(root)


def _writer(root: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = file_system(root)
        key, upload, lines, stream, draft = None, None, 0, None, None

        def finish() -> pa.RecordBatch:
            stream.close()
            path = f"{base}/{key}"
            files.create_dir(path.rsplit("/", 1)[0], recursive=True)
            files.move(draft, path)
            size = files.get_file_info(path).size
            return pa.RecordBatch.from_pylist([{"object_key": key, "upload_id": upload, "lines": lines, "size": size}], _LISTING)

        for batch in batches:
            rows = zip(*[batch.column(name).to_pylist() for name in ("output_key", "upload_id", "record")])
            for output_key, upload_id, record in rows:
                if output_key != key:
                    if stream:
                        yield finish()
                    key, upload, lines = output_key, upload_id, 0
                    draft = f"{base}/_temporary/{uuid.uuid4().hex}"
                    files.create_dir(f"{base}/_temporary", recursive=True)
                    stream = files.open_output_stream(draft)
                if record is not None:
                    stream.write(record.encode() + b"\n")
                    lines += 1
        if stream:
            yield finish()

    return write


def write_lines(rows: DataFrame, root: str, order: list[str]) -> DataFrame:
    """Write ``record`` of each row as a line of the object ``output_key`` below ``root``, in ``order``.

    Null records write nothing, so that an object can be empty.  The result describes each
    object.  Writing happens whenever it is computed, and the same rows always give the same objects.
    """
    dealt = rows.repartition("output_key").sortWithinPartitions("output_key", *order)
    ddl = "object_key string, upload_id bigint, lines bigint, size bigint"
    return dealt.select("output_key", "upload_id", "record").mapInArrow(_writer(root), ddl)


def write_objects(outputs: DataFrame, records: DataFrame, root: str) -> DataFrame:
    """Write each output below ``root`` as one object of JSON lines, and describe what lies there.

    ``outputs`` has one row per ``output_key`` with its ``upload_id``; ``records`` has the
    ``upload_id``, ``record_no`` and ``record`` of each line.  Outputs without records become
    empty objects.
    """
    names = outputs.select("output_key", "upload_id")
    heads = names.select("*", F.lit(-1).cast("bigint").alias("record_no"), F.lit(None).cast("string").alias("record"))
    lines = records.join(names, "upload_id").select("output_key", "upload_id", "record_no", "record")
    return write_lines(heads.unionByName(lines), root, ["record_no"])
