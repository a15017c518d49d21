"""A Spark data source for the files that were really delivered to a folder.

Spark's own file readers pass over files whose names start with `_` or `.`, and
give nothing for an empty file. This source lists the folder itself, so every
file appears: `spark.read.format("delivered_files")` gives the physical lines
of all files in it, and one row without a line for an empty file. Each file is
read by one task, a few megabytes at a time.

As a stream it gives each file once. A batch takes all files that are new when
it starts and notes their names in the folder `taken` before it reads them, so
a restarted stream neither repeats nor misses one. Deliver files by moving them
in whole; a file that changes later is not read again.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from feedmart.functions.parse import split_literal, strip_line
from feedmart.sources import landing

SCHEMA = "file_name string, size_bytes bigint, modified_at timestamp, line_no bigint, line string"
CHUNK = 4_000_000


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, which may be a URI, and the folder's path there."""
    local = re.sub(r"^file:/+", "/", path)
    return (fs.LocalFileSystem(), local) if local.startswith("/") else fs.FileSystem.from_uri(path)


@dataclass
class DeliveredFile(InputPartition):
    name: str
    size: int
    modified_at: datetime | None


def _list(path: str, suffix: str) -> list[DeliveredFile]:
    system, root = open_folder(path)
    found = system.get_file_info(fs.FileSelector(root))
    return [DeliveredFile(f.base_name, f.size, f.mtime) for f in found if f.type == fs.FileType.File and f.base_name.endswith(suffix)]


def _lines(path: str, file: DeliveredFile) -> Iterator[pa.RecordBatch]:
    """The file's lines in batches; line ends are taken off, but for a carriage return."""
    def batch(first: int | None, lines: list[bytes | None]) -> pa.RecordBatch:
        n = len(lines)
        numbers = [None] if first is None else range(first, first + n)
        texts = [None if x is None else x.decode("utf-8", "replace") for x in lines]
        return pa.record_batch([pa.array([file.name] * n), pa.array([file.size] * n, pa.int64()), pa.array([file.modified_at] * n, pa.timestamp("us", "UTC")),
                                pa.array(numbers, pa.int64()), pa.array(texts, pa.string())], ["file_name", "size_bytes", "modified_at", "line_no", "line"])

    system, root = open_folder(path)
    number, rest = 0, b""
    with system.open_input_stream(f"{root}/{file.name}", compression=None) as stream:
        while chunk := stream.read(CHUNK):
            *lines, rest = (rest + chunk).split(b"\n")
            if lines:
                yield batch(number, lines)
                number += len(lines)
    if rest or not number:
        yield batch(number, [rest]) if rest else batch(None, [None])


class _Reader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path, self.suffix = options["path"], options.get("suffix", ".csv")

    def partitions(self) -> Sequence[InputPartition]:
        return _list(self.path, self.suffix) or [DeliveredFile("", -1, None)]

    def read(self, partition: DeliveredFile) -> Iterator[pa.RecordBatch]:
        if partition.size >= 0:
            yield from _lines(self.path, partition)


class _StreamReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self.path, self.suffix = options["path"], options.get("suffix", ".csv")
        self.system, self.taken = open_folder(options["taken"])
        self.system.create_dir(self.taken)
        notes = [f.base_name for f in self.system.get_file_info(fs.FileSelector(self.taken)) if f.base_name.endswith(".json")]
        self.last = max((int(n.split(".")[0]) for n in notes), default=0)
        self.names = {f["name"] for n in range(1, self.last + 1) for f in self._noted(n)}

    def _noted(self, batch: int) -> list[dict]:
        with self.system.open_input_stream(f"{self.taken}/{batch}.json") as f:
            return json.loads(f.read())

    def initialOffset(self) -> dict:
        return {"batch": 0}

    def latestOffset(self) -> dict:
        new = [f for f in _list(self.path, self.suffix) if f.name not in self.names]
        if new:
            note = f"{self.taken}/{self.last + 1}"
            with self.system.open_output_stream(f"{note}.new") as f:
                f.write(json.dumps([{"name": x.name, "size": x.size, "modified_at": x.modified_at and x.modified_at.isoformat()} for x in new]).encode())
            self.system.move(f"{note}.new", f"{note}.json")
            self.last += 1
            self.names |= {f.name for f in new}
        return {"batch": self.last}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        return [DeliveredFile(f["name"], f["size"], f["modified_at"] and datetime.fromisoformat(f["modified_at"]))
                for n in range(start["batch"] + 1, end["batch"] + 1) for f in self._noted(n)]

    def read(self, partition: DeliveredFile) -> Iterator[pa.RecordBatch]:
        return _lines(self.path, partition)


class DeliveredFiles(DataSource):
    """Options: `path`, the folder; `suffix`, which file names end with; `taken`, where a stream notes the files it took."""

    @classmethod
    def name(cls) -> str:
        return "delivered_files"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _Reader(self.options)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _StreamReader(self.options)


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """The lines of every '.csv' file in the folder, see `SCHEMA`; line_no and line are NULL for an empty file."""
    spark.dataSource.register(DeliveredFiles)
    return spark.read.format("delivered_files").option("path", path).load()


def stream_folder(spark: SparkSession, path: str, taken: str) -> DataFrame:
    """The same as a stream that takes each file once."""
    spark.dataSource.register(DeliveredFiles)
    return spark.readStream.format("delivered_files").option("path", path).option("taken", taken).load()


def folder_manifest(lines: DataFrame) -> DataFrame:
    """(file_name, size_bytes, columns, status, reason, data_rows) of each file in `lines`.

    A file is skipped when it is empty or when a line has more fields than the
    first one. `data_rows` counts the rows that the typed reader gives.
    """
    files = lines.groupBy("file_name", "size_bytes").agg(F.count_if((F.col("line_no") > 0) & ~landing.is_blank("line")).alias("data_rows"))
    first = lines.filter("line_no = 0").select("file_name", split_literal(strip_line("line")).alias("columns"))
    long_rows = landing.long_row_files(lines.filter("line_no is not null")).select("file_name", F.lit("long_row").alias("reason"))
    listed = files.join(first, "file_name", "left").join(long_rows, "file_name", "left")
    reason = F.when(F.col("columns").isNull(), "empty").otherwise(F.col("reason"))
    return listed.select("file_name", "size_bytes", F.coalesce("columns", F.array().cast("array<string>")).alias("columns"),
                         F.when(reason.isNull(), "read").otherwise("skipped").alias("status"), reason.alias("reason"),
                         F.when(reason.isNull(), F.col("data_rows")).alias("data_rows"))
