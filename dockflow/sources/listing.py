"""Recursive file listing on the executors, so the file list is never collected to the driver."""

import re
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.runtime import materialize, spread
from dockflow.sources import filesystem

# Number of folders a task traverses before its remaining folders are redistributed to other tasks.
_FOLDERS_PER_TASK = 256
# File names that Spark's readers ignore, and the characters that they escape in a path.
_HIDDEN_FILE_PATTERN = re.compile(r"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)
_URI_ESCAPE_PATTERN = re.compile(r"""[\s\x00-\x1F\x7F-\x9F"#%<>?\[\\\]^`{|}]""")
_ENTRY_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "size": pa.int64(),
        "modified": pa.int64(),
        "is_folder": pa.bool_(),
    }
)


@dataclass(frozen=True)
class TaskFolder:
    """A folder or single file that tasks access directly. ``uri`` comes from ``filesystem.task_uri``.

    A ``name`` is a URI-escaped path relative to ``uri``. It starts with a slash, or is empty for the root itself.
    """

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "TaskFolder | None":
        """Return the folder at ``path``, or None for a glob, a missing path or a file system only Spark can access."""
        fs, hadoop_path = filesystem.locate(spark, path)
        uri = fs.exists(hadoop_path) and filesystem.task_uri(spark, path)
        return cls(uri) if uri else None

    def open(self) -> tuple[pyarrow.fs.FileSystem, str]:
        arrow_fs, root = pyarrow.fs.FileSystem.from_uri(self.uri)
        return arrow_fs, root.rstrip("/")

    def files(self, spark: SparkSession, subpaths: Sequence[str] = ("",)) -> DataFrame:
        """List ``name``, ``size`` and ``modified`` (milliseconds) for all files under ``subpaths``, including empty ones.

        Each folder is listed once and the result is checkpointed, so it is stable across reuse.
        """

        def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            arrow_fs, root = self.open()
            for batch in batches:
                yield from _walk(
                    arrow_fs,
                    root,
                    [root + unquote(name) for name in batch["name"].to_pylist()],
                )

        pending = spark.range(1, numPartitions=1).select(
            F.explode(F.lit(list(subpaths))).alias("name")
        )
        listings = []
        while True:
            entries = materialize(
                pending.mapInArrow(
                    list_entries,
                    "name string, size long, modified long, is_folder boolean",
                )
            )
            listings.append(entries.filter("NOT is_folder").drop("is_folder"))
            if entries.filter("is_folder").count() == 0:
                return reduce(DataFrame.union, listings)
            pending = spread(entries.filter("is_folder").select("name"), "name")


def _walk(
    arrow_fs: pyarrow.fs.FileSystem, root: str, paths: list[str]
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(entries: list[pyarrow.fs.FileInfo]) -> pa.RecordBatch:
        names = [
            _URI_ESCAPE_PATTERN.sub(
                lambda match: quote(match[0]), entry.path[len(root) :]
            )
            for entry in entries
        ]
        sizes = [entry.size for entry in entries]
        mtimes_ms = [(entry.mtime_ns or 0) // 10**6 for entry in entries]
        return pa.record_batch(
            [names, sizes, mtimes_ms, [not entry.is_file for entry in entries]],
            _ENTRY_SCHEMA,
        )

    initial_entries = arrow_fs.get_file_info(paths)
    folders = deque(entry for entry in initial_entries if not entry.is_file)
    yield to_record_batch([entry for entry in initial_entries if entry.is_file])
    for _ in range(max(len(folders), _FOLDERS_PER_TASK)):
        if not folders:
            return
        children = arrow_fs.get_file_info(
            pyarrow.fs.FileSelector(folders.popleft().path)
        )
        visible = [
            entry
            for entry in children
            if not _HIDDEN_FILE_PATTERN.fullmatch(entry.base_name)
        ]
        folders.extend(
            entry for entry in visible if entry.type == pyarrow.fs.FileType.Directory
        )
        yield to_record_batch([entry for entry in visible if entry.is_file])
    yield to_record_batch(list(folders))
