"""A Spark data source for CSV files in zip archives.

Each member of each archive is a partition of its own, read as a stream in batches of bounded
size, so neither an archive nor a member is ever held in memory.  Archives may lie in any store
that Arrow's file systems open.
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
from collections.abc import Iterator
from fnmatch import fnmatch

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

FORMAT = "zipped_csv"
SCHEMA = "archive string, member string, record_no bigint, fields array<string>"
BATCH_ROWS = 5_000


class Member(InputPartition):
    def __init__(self, archive: str, name: str):
        super().__init__((archive, name))
        self.archive, self.name = archive, name


class ZippedCsvReader(DataSourceReader):
    def __init__(self, path: str, member: str):
        self.path, self.member = path.removeprefix("file:"), member

    def partitions(self) -> list[Member]:
        """One per member; only the archives' directories are read here."""
        store, folder = fs.FileSystem.from_uri(self.path)
        found = []
        for info in store.get_file_info(fs.FileSelector(folder, recursive=True)):
            if info.is_file and info.extension == "zip":
                with store.open_input_file(info.path) as f, zipfile.ZipFile(f) as archive:
                    found += [Member(info.path, name) for name in archive.namelist() if fnmatch(name, self.member)]
        return found

    def read(self, partition: Member) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(sys.maxsize)
        store, _ = fs.FileSystem.from_uri(self.path)
        with store.open_input_file(partition.archive) as f, zipfile.ZipFile(f) as archive, archive.open(partition.name) as member:
            records, first, batch = csv.reader(io.TextIOWrapper(member, "utf-8", newline="")), 1, []
            for record in records:
                batch.append(record)
                if len(batch) == BATCH_ROWS:
                    yield self.rows(partition, first, batch)
                    first, batch = first + len(batch), []
            if batch:
                yield self.rows(partition, first, batch)

    def rows(self, partition: Member, first: int, batch: list[list[str]]) -> pa.RecordBatch:
        n = len(batch)
        return pa.RecordBatch.from_arrays([
            pa.array([partition.archive] * n), pa.array([partition.name] * n), pa.array(range(first, first + n), pa.int64()), pa.array(batch, pa.list_(pa.string())),
        ], names=["archive", "member", "record_no", "fields"])


class ZippedCsv(DataSource):
    """Format ``zipped_csv``: ``load(folder)``, with the option ``member``, a pattern for member names."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> ZippedCsvReader:
        return ZippedCsvReader(self.options["path"], self.options.get("member", "*"))


def read_zipped_csv(spark: SparkSession, path: str, member: str = "*") -> DataFrame:
    """The CSV records of all members named like ``member`` in the zip archives below ``path``.

    Returns ``archive, member, record_no`` (from 1, a header line included) and ``fields``, all text.
    """
    spark.dataSource.register(ZippedCsv)
    return spark.read.format(FORMAT).option("member", member).load(path)
