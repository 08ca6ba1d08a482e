"""Zip archives as a data source: every member is a partition of its own, read as a stream.

A task opens the archive where it lies, seeks to its member and decodes it piece by
piece.  So several tasks share a large archive, and none ever holds a whole one.  Only
a single member can't be split further.

Archives are found by Spark, so paths may be folders or patterns.  Tasks read local and
mounted paths directly, and others through ``pyarrow.fs``, which knows HDFS, S3 and
further stores.
"""

from __future__ import annotations

import io
import json
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv, fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

LINES_SCHEMA = "feed_id string, member string, line_no int, line string"
_LINES = 100_000


def open_input(path: str) -> pa.NativeFile:
    """A file that can be read from any place, by local path or by address."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    if "://" not in path:
        return fs.LocalFileSystem().open_input_file(path)
    store, inner = fs.FileSystem.from_uri(path)
    return store.open_input_file(inner)


@dataclass
class Member(InputPartition):
    """One member of an archive, by its name without folders; the first member when there is no name."""
    archive: str
    name: str | None

    def opened(self, archive: zipfile.ZipFile) -> zipfile.ZipExtFile | None:
        names = archive.namelist()
        found = [n for n in names if self.name is None or n.rsplit("/", 1)[-1] == self.name]
        return archive.open(found[0] if self.name is None else found[-1]) if found else None


class _MemberReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.archives = json.loads(options["archives"])
        self.members = json.loads(options.get("members", "[null]"))
        self.options = options

    def partitions(self) -> list[Member]:
        return [Member(a, m) for a in self.archives for m in self.members]

    def read(self, partition: Member) -> Iterator[pa.RecordBatch]:
        with open_input(partition.archive) as file, zipfile.ZipFile(file) as archive:
            member = partition.opened(archive)
            if member:
                with member:
                    yield from self.decoded(partition, member)

    def decoded(self, partition: Member, member: zipfile.ZipExtFile) -> Iterator[pa.RecordBatch]:
        raise NotImplementedError


class _LineReader(_MemberReader):
    """Text lines with their numbers; the feed is the archive's file name."""

    def decoded(self, partition, member):
        feed = partition.archive.rstrip("/").rsplit("/", 1)[-1].rsplit(".", 1)[0]
        with io.TextIOWrapper(member, "utf-8", newline="\n") as text:
            at = 0
            while lines := [x.removesuffix("\n").removesuffix("\r") for x in islice(text, _LINES)]:
                n = len(lines)
                yield pa.RecordBatch.from_arrays([pa.repeat(feed, n), pa.repeat(partition.name, n), pa.array(range(at, at + n), pa.int32()), pa.array(lines, pa.string())],
                                                 names=["feed_id", "member", "line_no", "line"])
                at += n


class _CsvReader(_MemberReader):
    """Chosen columns as text, and only rows with allowed values."""

    def decoded(self, partition, member):
        columns, keep = json.loads(self.options["columns"]), json.loads(self.options["keep"])
        wanted = list(dict.fromkeys([*columns, *keep]))
        convert = csv.ConvertOptions(column_types={c: pa.string() for c in wanted}, include_columns=wanted, strings_can_be_null=True, null_values=[""])
        for batch in csv.open_csv(member, csv.ReadOptions(block_size=1 << 22), csv.ParseOptions(newlines_in_values=True), convert):
            for column, allowed in keep.items():
                batch = batch.filter(pc.is_in(batch.column(column), value_set=pa.array(allowed, pa.string())))
            if batch.num_rows:
                yield batch.select(columns)


class ArchiveLines(DataSource):
    @classmethod
    def name(cls) -> str:
        return "archive_lines"

    def schema(self) -> str:
        return LINES_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _LineReader(self.options)


class ArchiveCsv(DataSource):
    @classmethod
    def name(cls) -> str:
        return "archive_csv"

    def schema(self) -> str:
        return ", ".join(f"`{c}` string" for c in json.loads(self.options["columns"]))

    def reader(self, schema) -> DataSourceReader:
        return _CsvReader(self.options)


def load_members(spark: SparkSession, source: type[DataSource], paths, **options) -> DataFrame:
    """Reads the archives under ``paths`` through one of the sources above; option values are sent as JSON."""
    spark.dataSource.register(source)
    archives = [r[0] for r in spark.read.format("binaryFile").load(paths).select("path").collect()]  # names only; no content is read
    reader = spark.read.format(source.name()).option("archives", json.dumps(sorted(archives)))
    for name, value in options.items():
        reader = reader.option(name, json.dumps(value))
    return reader.load()
