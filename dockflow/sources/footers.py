"""File pruning based on Parquet footer statistics for a time column. No data pages are read.

Spark pushes date and timestamp range filters down to the Parquet reader, but not ``timestamp_ntz`` ones, although its
plans list them as pushed. Files that can't overlap a period are therefore pruned here, before the scan is planned.
"""

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date, timedelta
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from dockflow.operators.periods import Period, infer_year_range
from dockflow.runtime import spread
from dockflow.sources.listing import TaskFolder

# A file's hash is its size plus the CRC32 of its name, if the name needs no escaping. The fixed hash range bounds
# how much is collected to the driver. A collision only causes extra files to be read.
_MARKS, _PLAIN_NAME = 2**20, "^[A-Za-z0-9_.=-]*$"
_CHECKSUM_SQL = f"if(_metadata.file_name RLIKE '{_PLAIN_NAME}', crc32(binary(_metadata.file_name)), 0)"
FILE_HASH_SQL = f"(_metadata.file_size + {_CHECKSUM_SQL}) % {_MARKS}"
_UNBOUNDED_DATE_RANGE = (date.min, date.max)


@dataclass(frozen=True)
class TimeStats:
    """The ``years`` that a table covers, and the file-pruning predicate ``worth_opening`` for its scan."""

    years: range
    worth_opening: Column


def read_time_stats(
    spark: SparkSession, folder: TaskFolder, column: str, period: Period
) -> TimeStats:
    """Read every footer on the executors. Files without statistics for ``column`` are never pruned."""

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = folder.open()
        for name, size in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            path = root + unquote(name)
            date_ranges = list(
                _iter_row_group_date_ranges(
                    pq.read_metadata(path, filesystem=arrow_fs), column
                )
            )
            records = [
                ("year", day.year)
                for bounds in date_ranges
                if bounds != _UNBOUNDED_DATE_RANGE
                for day in bounds
            ]
            records += [
                ("mark", _hash_file_metadata(path.rpartition("/")[2], size))
            ] * any(period.meets(*bounds) for bounds in date_ranges)
            if records:
                yield pa.record_batch(list(map(list, zip(*records))), ["kind", "value"])

    files = spread(
        folder.files(spark).filter("size > 0").select("name", "size"), "name"
    )
    counts_by_kind = {"year": {}, "mark": {}}
    counts = (
        files.mapInArrow(read_footers, "kind string, value long")
        .groupBy("kind", "value")
        .count()
    )
    for kind, value, count in counts.collect():
        counts_by_kind[kind][value] = count
    return TimeStats(
        infer_year_range(counts_by_kind["year"]),
        build_file_filter(counts_by_kind["mark"]),
    )


def build_file_filter(file_hashes: Iterable[int]) -> Column:
    """Build a predicate that restricts a scan to files whose ``FILE_HASH_SQL`` value is in ``file_hashes``."""
    return F.expr(f"{FILE_HASH_SQL} IN ({', '.join(map(str, file_hashes)) or 'NULL'})")


def _hash_file_metadata(name: str, size: int) -> int:
    return (
        size + (zlib.crc32(name.encode()) if re.match(_PLAIN_NAME, name) else 0)
    ) % _MARKS


def _iter_row_group_date_ranges(
    footer: pq.FileMetaData, column: str
) -> Iterator[tuple[date, date]]:
    """Yield the minimum and maximum date that each row group may contain."""
    column_names = footer.schema.names
    for row_group in map(footer.row_group, range(footer.num_row_groups)):
        statistics = (
            row_group.column(column_names.index(column)).statistics
            if column in column_names
            else None
        )
        if not (
            statistics
            and statistics.has_min_max
            and statistics.logical_type.type in ("TIMESTAMP", "DATE")
        ):
            yield _UNBOUNDED_DATE_RANGE
            continue
        try:
            # The date of a timezone-aware timestamp depends on the session time zone.
            margin = timedelta(1 if getattr(statistics.min, "tzinfo", None) else 0)
            min_date, max_date = (
                date.fromordinal(bound.toordinal())
                for bound in (statistics.min, statistics.max)
            )
            yield min_date - margin, max_date + margin
        except (OverflowError, ValueError):
            yield _UNBOUNDED_DATE_RANGE
