"""Resumable ingestion of growing log files as a Structured Streaming source.

``LogTailSource`` (format ``logtail``) is a Python data source.  Its offset is, per file, the
byte position just after the last complete line, so a half-written line is held back until it
is complete.  The offset depends on the files alone and not on what the reader saw before; the
checkpoint holds it, and a restarted query goes on exactly where it stopped.  A file shorter
than its saved position has been truncated or replaced, whether the query was running
or not, and is read again from its start.  A file replaced by one at least as long can't be told
from one that grew.

Each micro-batch cuts the new bytes of a file into ranges that executors read in parallel and
line by line, from any file system that ``pyarrow.fs`` can open.  A line belongs to the range in
which it begins.  One task reads the ranges of many small files, but never two of the same file.
The driver only lists sizes and looks for the last line end of changed files.

Source rows carry the byte position of each line. ``logloom.operators.numbering`` turns them into line numbers.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SOURCE_SCHEMA = "file_name string, byte_pos long, line string"
_BACK_STEP = 64 * 1024
#: What opening a file costs, in bytes that could be read meanwhile.
_OPEN_BYTES = 128 * 1024


def _filesystem(root: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(root) if "://" in root else (fs.LocalFileSystem(), root)


def _complete_end(f, size: int) -> int:
    """Byte position just after the last newline before ``size``, or 0."""
    pos = size
    while pos > 0:
        lo = max(0, pos - _BACK_STEP)
        f.seek(lo)
        idx = f.read(pos - lo).rfind(b"\n")
        if idx >= 0:
            return lo + idx + 1
        pos = lo
    return 0


class FileRange(NamedTuple):
    """The lines of a file that begin in ``start:end``; ``at_line`` tells whether one begins at ``start``."""

    path: str
    name: str
    start: int
    end: int
    at_line: bool


class FileRanges(InputPartition):
    """What one task reads: ranges of different files."""

    def __init__(self, ranges: list[FileRange]):
        self.ranges = ranges


class LogTailReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self.root = options["path"].rstrip("/")
        self.suffix = options.get("suffix", ".log")
        self.charset = options.get("charset", "utf-8")
        self.range_bytes = int(options.get("rangeBytes", str(128 << 20)))
        self._ends: dict = {}  # by file: size and change time, and the end found then; only saves opening it again

    def initialOffset(self) -> dict:
        return {"files": {}}

    def latestOffset(self) -> dict:
        from pyarrow import fs as pafs

        filesystem, base = _filesystem(self.root)
        infos = filesystem.get_file_info(pafs.FileSelector(base, recursive=True, allow_not_found=True))
        infos = [i for i in infos if i.type == pafs.FileType.File and i.path.endswith(self.suffix)]

        def end(info) -> tuple:
            state, known = (info.size, info.mtime_ns), self._ends.get(info.path[len(base):].lstrip("/"))
            if known and known[0] == state:
                return known
            with filesystem.open_input_file(info.path) as f:
                return state, _complete_end(f, info.size)

        with ThreadPoolExecutor(16) as pool:
            ends = dict(zip((i.path[len(base):].lstrip("/") for i in infos), pool.map(end, infos)))
        self._ends = ends
        return {"files": {name: end for name, (_, end) in sorted(ends.items())}}

    def partitions(self, start: dict, end: dict) -> list[FileRanges]:
        before = start.get("files", {})
        base = _filesystem(self.root)[1].rstrip("/")
        out, room = [], 0
        for name, stop in sorted(end.get("files", {}).items()):
            first = before.get(name, 0)
            if stop < first:  # truncated or replaced
                first = 0
            for at in range(first, stop, self.range_bytes):
                part = FileRange(f"{base}/{name}", name, at, min(at + self.range_bytes, stop), at == first)
                cost = part.end - at + _OPEN_BYTES
                if cost > room:
                    out.append(FileRanges([]))
                    room = self.range_bytes
                out[-1].ranges.append(part)
                room -= cost
        return out

    def read(self, partition: FileRanges) -> Iterator[tuple]:
        filesystem, _ = _filesystem(self.root)
        for part in partition.ranges:
            with io.BufferedReader(filesystem.open_input_file(part.path), _BACK_STEP) as f:
                yield from _lines(f, part, self.charset)


def _lines(f: io.BufferedReader, part: FileRange, charset: str) -> Iterator[tuple]:
    pos = part.start
    if part.at_line:
        f.seek(pos)
    else:  # the line around the start belongs to an earlier range
        f.seek(pos - 1)
        pos += len(f.readline()) - 1
    while pos < part.end:
        line = f.readline()
        if not line.endswith(b"\n"):
            return  # cut off since the range was planned
        yield (part.name, pos, line[:-1].decode(charset, errors="replace"))
        pos += len(line)


class LogTailSource(DataSource):
    """``spark.readStream.format("logtail").option("path", folder).load()``.

    Options: ``path`` (folder to watch, recursively), ``suffix`` (default ``.log``),
    ``charset`` (default ``utf-8``), ``rangeBytes`` (most bytes that one task reads,
    default 128 MiB).
    """

    @classmethod
    def name(cls) -> str:
        return "logtail"

    def schema(self) -> str:
        return SOURCE_SCHEMA

    def streamReader(self, schema) -> LogTailReader:
        return LogTailReader(self.options)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(LogTailSource)


def read_log_tail(spark: SparkSession, folder: str, charset: str = "utf-8", suffix: str = ".log",
                  range_bytes: int = 128 << 20) -> DataFrame:
    register(spark)
    return (
        spark.readStream.format("logtail").option("path", folder).option("charset", charset)
        .option("suffix", suffix).option("rangeBytes", str(range_bytes)).load()
    )
