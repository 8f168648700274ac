"""Read incoming text files as numbered lines, from a folder or from a table of file contents."""

import codecs
import io
import math
from collections.abc import Callable, Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.runtime import broadcast_if_small, materialize, spread
from dockflow.sources import filesystem
from dockflow.sources.listing import TaskFolder
from dockflow.sources.tables import InputError

HeaderParser = Callable[[Column], Column]

BLOCK_BYTES = 64 * 2**20
_CHUNK_BYTES = 4 * 2**20
# Files with these extensions are compressed and not splittable, so each is read by a single task.
_COMPRESSED_SUFFIX_PATTERN = r"\.(gz|bz2|lz4|zst)$"


def explode_lines(files: DataFrame, parse_header: HeaderParser) -> DataFrame:
    """Explode ``csv_text`` into lines with a 1-based ``line_no`` and the file's ``header``, without a shuffle."""
    other_columns = files.drop("csv_text").columns
    lines = F.split(
        F.regexp_replace(F.coalesce("csv_text", F.lit("")), "^\ufeff", ""), r"\r?\n"
    )
    return (
        files.select(*other_columns, lines.alias("lines"))
        .withColumn("header", parse_header(F.expr("lines[0]")))
        .selectExpr(*other_columns, "header", "posexplode(lines) AS (line_no, line)")
        .withColumn("line_no", F.expr("line_no + 1"))
    )


def extract_path_value(name: str, data_type: str, default: object = None) -> Column:
    """Extract the value of ``name=value`` from the path in the ``file`` column, falling back to ``default``."""
    value = F.regexp_extract("file", rf".*(?<![a-z]){name}=(-?\d+(?:-\d\d-\d\d)?)", 1)
    return F.coalesce(value.try_cast(data_type), F.lit(default).cast(data_type)).alias(
        name
    )


class TextFolder:
    """The text files under a path. Executors list them once and open only the requested files."""

    def __init__(self, spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES):
        if not filesystem.exists(spark, str(path)):
            raise InputError(f"no files at {path}")
        folder = TaskFolder.at(spark, str(path))
        self._reader = (
            _ExecutorReader(spark, str(path), folder, block_bytes)
            if folder
            else _SparkReader(spark, str(path))
        )
        self._files = self._reader.listing().select("*", _file_key("file"))

    def files(self, *extra_columns: str) -> DataFrame:
        """List all files, even empty ones, with ``file`` (the path), ``file_key`` and any extras such as ``size``."""
        return self._files.select("file", "file_key", *extra_columns)

    def texts(self) -> DataFrame:
        """Return the ``file_key`` and full ``text`` of each non-empty file."""
        return self._reader.texts(self._files)

    def lines(self, files: DataFrame, parse_header: HeaderParser) -> DataFrame:
        """Return each line of ``files`` with a 1-based ``line_no``, its file's ``header`` and its file's columns.

        Large files are read in blocks by parallel tasks. Each task numbers its own lines, and a lookup table
        with one row per block supplies the line offset and the header.
        """
        stripped_line = F.expr(
            r"if(endswith(line, '\r'), left(line, length(line) - 1), line)"
        )
        lines_df = materialize(
            self._reader.lines(self._files.join(files, "file_key", "semi")).withColumn(
                "line", stripped_line
            )
        )
        file_window = Window.partitionBy("file_key").orderBy("block")
        blocks = (
            lines_df.groupBy("file_key", "block")
            .agg(
                F.expr("count(*) AS lines"),
                F.expr("min(serial) AS first"),
                F.expr("min_by(line, serial) AS opening"),
            )
            .withColumn(
                "shift", F.sum("lines").over(file_window) - F.expr("lines + first - 1")
            )
            .withColumn("header", F.first("opening").over(file_window))
            .select(
                "file_key",
                "block",
                "shift",
                parse_header(F.col("header")).alias("header"),
            )
            .join(files, "file_key")
        )
        joined_df = lines_df.join(broadcast_if_small(blocks), ["file_key", "block"])
        return joined_df.selectExpr(
            *files.columns, "header", "int(serial + shift) AS line_no", "line"
        )


class _ExecutorReader:
    """Lists and reads files on the executors."""

    def __init__(
        self, spark: SparkSession, path: str, folder: TaskFolder, block_bytes: int
    ):
        self._spark = spark
        self._path = path
        self._folder = folder
        self._block_bytes = block_bytes

    def listing(self) -> DataFrame:
        root = F.lit(filesystem.qualify_path(self._spark, self._path))
        return self._folder.files(self._spark).withColumn(
            "file", F.concat(root, "name")
        )

    def texts(self, files: DataFrame) -> DataFrame:
        folder = self._folder

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = folder.open()
            for file in (file for batch in batches for file in batch.to_pylist()):
                with fs.open_input_stream(root + unquote(file["name"])) as stream:
                    yield pa.record_batch(
                        {"file_key": [file["file_key"]], "text": [stream.read()]}
                    )

        repartitioned_df = self._dealt(
            files.filter("size > 0").selectExpr("file_key", "name", "0L AS block"),
            files,
        )
        return repartitioned_df.mapInArrow(
            read_files, "file_key long, text binary"
        ).selectExpr("file_key", "string(text)")

    def lines(self, files: DataFrame) -> DataFrame:
        """Return file_key, block, serial and line. A line belongs to the block in which it starts."""
        folder = self._folder
        block_bytes = self._block_bytes

        def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = folder.open()
            for file_key, name, start, end in (
                row.values() for batch in batches for row in batch.to_pylist()
            ):
                line_offset = 0
                for lines in _read_block_lines(
                    fs, root + unquote(name), start, end or math.inf
                ):
                    keys = (
                        np.full(len(lines), file_key),
                        np.full(len(lines), start),
                        np.arange(len(lines)) + line_offset,
                    )
                    yield pa.record_batch(
                        [*keys, lines], ["file_key", "block", "serial", "line"]
                    )
                    line_offset += len(lines)

        max_offset = F.when(
            F.col("name").rlike(_COMPRESSED_SUFFIX_PATTERN), 0
        ).otherwise(F.col("size") - 1)
        blocks = files.filter("size > 0").withColumn(
            "block", F.explode(F.sequence(F.lit(0), max_offset, F.lit(block_bytes)))
        )
        end = F.when(
            F.col("block") + block_bytes <= max_offset, F.col("block") + block_bytes
        ).alias("end")
        repartitioned_df = self._dealt(
            blocks.select("file_key", "name", "block", end), files
        )
        schema = "file_key long, block long, serial long, line binary"
        return repartitioned_df.mapInArrow(read_blocks, schema).withColumn(
            "line", F.col("line").cast("string")
        )

    def _dealt(self, blocks: DataFrame, files: DataFrame) -> DataFrame:
        total_bytes = files.agg(F.sum("size")).first()[0] or 0
        return spread(blocks, "file_key", "block", at_least=total_bytes // BLOCK_BYTES)


class _SparkReader:
    """Fallback reader for globs and for file systems that Arrow can't open. Lists files on the driver."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def listing(self) -> DataFrame:
        scan = self._spark.read.load(self._path, "binaryFile", recursiveFileLookup=True)
        # The scan returns no rows for empty files.
        all_files = self._spark.createDataFrame(zip(scan.inputFiles()), "file string")
        metadata_df = scan.select(
            _file_key("_metadata.file_path"), "length", "modificationTime"
        )
        listing_df = all_files.select("file", _file_key("file")).join(
            metadata_df, "file_key", "left"
        )
        return materialize(
            listing_df.selectExpr(
                "file", "ifnull(length, 0) AS size", "modificationTime AS modified"
            )
        )

    def texts(self, files: DataFrame) -> DataFrame:
        return self._scan(files, wholetext=True).selectExpr("file_key", "value AS text")

    def lines(self, files: DataFrame) -> DataFrame:
        line_exprs = (
            "file_block_start AS block",
            "monotonically_increasing_id() AS serial",
            "value AS line",
        )
        return self._scan(files, wholetext=False).selectExpr("file_key", *line_exprs)

    def _scan(self, files: DataFrame, wholetext: bool) -> DataFrame:
        """Scan the path as text, skipping files older than the earliest modification time in ``files``."""
        min_mtime = files.agg(F.min(F.unix_micros("modified"))).first()[0]
        scan = self._spark.read.text(
            self._path, wholetext=wholetext, lineSep="\n", recursiveFileLookup=True
        )
        is_recent = F.col("_metadata.file_modification_time") >= F.timestamp_micros(
            F.lit(min_mtime).cast("bigint")
        )
        return scan.filter(is_recent).select(
            _file_key("_metadata.file_path"), "_metadata.file_block_start", "value"
        )


def _read_block_lines(
    fs: pyarrow.fs.FileSystem, path: str, start: int, end: float
) -> Iterator[pa.Array]:
    """Yield the lines that start in the byte range ``[start, end)``, in chunks of a few megabytes."""
    with fs.open_input_file(path) if start else fs.open_input_stream(path) as raw:
        if start:
            raw.seek(start - 1)
        stream = io.BufferedReader(raw)
        position = start and start - 1 + len(stream.readline())
        while position < end and (
            chunk := stream.read(min(_CHUNK_BYTES, end - position))
        ):
            chunk += b"" if chunk.endswith(b"\n") else stream.readline()
            text = chunk if position else chunk.removeprefix(codecs.BOM_UTF8)
            position += len(chunk)
            if text:
                yield pc.split_pattern(
                    pa.array([text.removesuffix(b"\n")]), b"\n"
                ).values


def _file_key(path: str) -> Column:
    """Hash a normalised path into a join key. For local paths Spark uses ``:/`` in scans but ``:///`` in listings."""
    return F.xxhash64(F.replace(path, F.lit(":///"), F.lit(":/"))).alias("file_key")
