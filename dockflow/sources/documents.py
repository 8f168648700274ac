"""Read and write text documents as one file each, the format that the optimiser and the crews expect."""

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators.ordered_text import Block, OrderedText
from dockflow.runtime import materialize, spread
from dockflow.sources import filesystem
from dockflow.sources.listing import TaskFolder
from dockflow.sources.sinks import Scope, partition_writer

FILE_NAME = "document.txt"


@dataclass(frozen=True)
class DocumentSet:
    """Documents stored as one file per partition under ``FOLDER/NAME/key=value/...``.

    Tasks write and commit the files directly. On a file system that only Spark's writer can access, each document is
    assembled in memory instead, and Spark's commit protocol moves the files into place sequentially.
    """

    name: str
    keys: tuple[str, ...]

    def replace(self, documents: OrderedText, folder: str, scope: Scope) -> None:
        """Overwrite the documents in ``scope``. The first key is the period. The input may be evaluated more than once.

        Existing documents in ``scope`` that have no replacement are blanked, so that nobody plans from
        stale data. Only the period partitions in the scope are listed.
        """
        spark = documents.rows.sparkSession
        path = f"{folder}/{self.name}"
        keys = list(self.keys)
        partition_paths = list(scope.partitions(spark, path, keys[:1]))
        self.write(documents, folder)
        if partition_paths:
            existing_keys = self._written_under(spark, path, partition_paths)
            for key, value in scope.values.items():
                if key in keys and value is not None:
                    existing_keys = existing_keys.filter(F.col(key) == str(value))
            current_keys = documents.rows.selectExpr(
                *(f"string({key})" for key in keys)
            ).distinct()
            stale = materialize(
                existing_keys.join(current_keys, keys, "left_anti").withColumn(
                    "document", F.lit("")
                )
            )
            if stale.count():
                self.write(OrderedText.whole(stale, keys), folder)

    def write(self, documents: OrderedText, folder: str) -> None:
        """Write the given documents, leaving all others unchanged."""
        path = f"{folder}/{self.name}"
        if filesystem.task_uri(documents.rows.sparkSession, path):
            stream_files(
                documents,
                F.concat_ws("/", *self._key_folders(), F.lit(FILE_NAME)),
                path,
                ending="\n",
            )
        else:
            texts = documents.assembled("rows").select(*self.keys, "document")
            partition_writer(spread(texts, *self.keys), self.keys).text(path)

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the non-empty documents with their keys. Filter on the keys to prune partitions."""
        files = spark.read.text(f"{folder}/{self.name}", wholetext=True)
        texts = files.select(
            *self.keys, F.regexp_replace("value", r"\n\z", "").alias("document")
        )
        return texts.filter("document != ''")

    def location(self, folder: str) -> Column:
        """Return a column with the partition path of each row's document."""
        return F.concat_ws("/", F.lit(f"{folder}/{self.name}"), *self._key_folders())

    def _key_folders(self) -> list[Column]:
        return [F.expr(f"concat('{key}=', {key})") for key in self.keys]

    def _written_under(
        self, spark: SparkSession, path: str, partition_paths: list[str]
    ) -> DataFrame:
        """Return the keys, as strings, of the non-empty documents in ``partition_paths`` without opening them."""
        if root := TaskFolder.at(spark, path):
            files = root.files(
                spark,
                [
                    partition_path.removeprefix(path)
                    for partition_path in partition_paths
                ],
            )
        else:
            scan = spark.read.load(
                partition_paths, "binaryFile", recursiveFileLookup=True
            )
            files = scan.selectExpr("path AS name", "length AS size")
        key_columns = (
            F.regexp_extract("name", f".*/{key}=([^/]*)/", 1).alias(key)
            for key in self.keys
        )
        return files.filter("size > 1").select(*key_columns)


def write_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``text`` to the file ``name`` under ``folder``, using ``stream_files``."""
    stream_files(OrderedText.whole(files, ["name"], "text"), F.col("name"), folder)


def stream_files(
    documents: OrderedText, file_name: Column, folder: str, ending: str = ""
) -> None:
    """Stream each document, followed by ``ending``, to ``file_name`` under a folder that executors can access.

    Spark sorts a document's pieces, spilling to disk as needed, and they are written one batch at a time, so document
    size is not limited by memory. Spark's commit protocol moves partitions into place sequentially, which takes far
    longer than the job when each is one small file. Instead, each task renames its own completed files, so partial
    writes are never visible and task retries are idempotent. The driver first creates a marker file in the folder;
    a task that can't see it is not on shared storage, and fails instead of writing to its local disk.
    """
    spark = documents.rows.sparkSession
    blocks = documents.blocks
    marker = f"_writing-{uuid.uuid4().hex}"
    target = TaskFolder(filesystem.task_uri(spark, folder))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = target.open()
        if not arrow_fs.get_file_info(f"{root}/{marker}").is_file:
            raise OSError(f"{root} is not the same folder on every machine")
        for file, chunks in groupby(_iter_text_chunks(batches, blocks), itemgetter(0)):
            parent = f"{root}/{file}".rpartition("/")[0]
            temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
            arrow_fs.create_dir(parent)
            with arrow_fs.open_output_stream(temp_path) as stream:
                stream.writelines(
                    text.encode()
                    for text in _add_block_delimiters(chunks, blocks, ending)
                )
            arrow_fs.move(temp_path, f"{root}/{file}")
        yield from ()

    pieces = spread(documents.pieces(), *documents.by).sortWithinPartitions(
        *documents.by, "block", *documents.order
    )
    write_plan = pieces.select(file_name.alias("file"), "block", "piece").mapInArrow(
        write_partition, "file string"
    )
    filesystem.create_text(spark, f"{folder}/{marker}", "")
    try:
        write_plan.write.format("noop").mode("append").save()
    finally:
        fs, marker_path = filesystem.locate(spark, f"{folder}/{marker}")
        fs.delete(marker_path, False)


def _iter_text_chunks(
    batches: Iterator[pa.RecordBatch], blocks: Sequence[Block]
) -> Iterator[tuple[str, int, str]]:
    """Yield (file, block index, joined text) for each run of rows in a batch that share a file and block."""
    separators = pa.array([block.separator for block in blocks])
    for files, block_ids, pieces in (batch.columns for batch in batches):
        is_boundary = pc.or_(
            pc.not_equal(files[1:], files[:-1]),
            pc.not_equal(block_ids[1:], block_ids[:-1]),
        )
        offsets = np.flatnonzero(np.append(True, is_boundary))
        chunks = pa.ListArray.from_arrays(np.append(offsets, len(pieces)), pieces)
        texts = pc.binary_join(
            chunks, separators.take(block_ids.take(offsets)).cast(pieces.type)
        )
        yield from zip(
            files.take(offsets).to_pylist(),
            block_ids.take(offsets).to_pylist(),
            texts.to_pylist(),
        )


def _add_block_delimiters(
    chunks: Iterator[tuple[str, int, str]], blocks: Sequence[Block], ending: str
) -> Iterator[str]:
    for block_id, block_chunks in groupby(chunks, itemgetter(1)):
        for index, (_, _, text) in enumerate(block_chunks):
            yield (
                blocks[block_id].separator if index else blocks[block_id].opening
            ) + text
        yield blocks[block_id].closing
    yield ending
