"""CSV members of ZIP archives as a Spark data source: every member is read by a task of its own.

The archives' directories are read on the driver, a few kilobytes each, and
give one input partition for every member whose name tells its source.  Tasks
open the archive where it lies and stream their member from it, so neither an
archive nor a member must fit in memory.
"""

from __future__ import annotations

import json
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# Member-name suffix (lower-cased) -> source kind.
SUFFIXES = {"logon.csv": "logon", "file.csv": "file", "device.csv": "device", "auth.csv": "auth", "emails.csv": "email"}
CHUNK_ROWS = 2_000  # records may hold whole mails
# Field text that stands for a missing value; an empty field stays an empty string.
NULL_TOKEN = "\\N"
# The number of the row that holds a member's column names; records count from 0.
HEADER_ROW = -1
STAGED = "kind string, archive string, member string, row_no bigint, record string"


def route(name: str) -> str | None:
    """The source that a file belongs to by the end of its name, whatever its case."""
    low = name.lower()
    return next((kind for suffix, kind in SUFFIXES.items() if low.endswith(suffix)), None)


@dataclass
class Member(InputPartition):
    archive: str
    name: str
    kind: str


def _archives(folder: str) -> Iterator[str]:
    """Every file below ``folder`` (or ``folder`` itself) whose name ends in ``.zip``."""
    files, path = fs.FileSystem.from_uri(folder)
    found = files.get_file_info(path)
    if found.type == fs.FileType.Directory:
        below = files.get_file_info(fs.FileSelector(path, recursive=True))
    else:
        below = [found] if found.is_file else []
    prefix = folder[: folder.index(path)] if path in folder else ""
    return (prefix + f.path for f in sorted(below, key=lambda f: f.path) if f.is_file and f.path.lower().endswith(".zip"))


def _open(archive: str) -> zipfile.ZipFile:
    files, path = fs.FileSystem.from_uri(archive)
    return zipfile.ZipFile(files.open_input_file(path))


class MemberReader(DataSourceReader):
    def __init__(self, folder: str):
        self.folder = folder

    def partitions(self) -> list[Member]:
        members = []
        for archive in _archives(self.folder):
            with _open(archive) as packed:
                members += [Member(archive, name, kind) for name in packed.namelist() if (kind := route(name))]
        return members

    def read(self, partition: Member | None) -> Iterator[pa.RecordBatch]:
        """The member's column names as one record of nulls, then its records, each as JSON text."""
        if partition is None:  # a folder without any member
            return
        names = ["kind", "archive", "member", "row_no", "record"]

        def rows(first: int, records: list[str]) -> pa.RecordBatch:
            same = [pa.array([x] * len(records), pa.string()) for x in (partition.kind, partition.archive, partition.name)]
            numbers = pa.array(range(first, first + len(records)), pa.int64())
            return pa.RecordBatch.from_arrays([*same, numbers, pa.array(records, pa.string())], names)

        with _open(partition.archive) as packed:
            with packed.open(partition.name) as content:
                try:
                    columns = pd.read_csv(content, nrows=0).columns
                except pd.errors.EmptyDataError:  # not even a header
                    columns = []
            yield rows(HEADER_ROW, [json.dumps(dict.fromkeys(columns), ensure_ascii=False)])
            if not len(columns):
                return
            done = 0
            with packed.open(partition.name) as content:
                options = {"dtype": str, "keep_default_na": False, "na_values": [NULL_TOKEN], "chunksize": CHUNK_ROWS}
                for chunk in pd.read_csv(content, **options):
                    text = chunk.to_json(orient="records", lines=True, force_ascii=False)
                    lines = text.rstrip("\n").split("\n") if len(chunk) else []  # other line ends belong to the text
                    yield rows(done, lines)
                    done += len(lines)


class ArchiveMembers(DataSource):
    """``spark.read.format("csv_archives").load(folder)``: one row per CSV record in the archives below ``folder``."""

    @classmethod
    def name(cls) -> str:
        return "csv_archives"

    def schema(self) -> str:
        return STAGED

    def reader(self, schema) -> MemberReader:
        return MemberReader(self.options["path"])
