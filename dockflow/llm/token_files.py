"""Write a corpus as compressed token ids and read it back.

The files are Parquet, sorted by doc_id, with one row per block of whole documents: ``block`` (a monotonically
increasing id), ``n_tokens``, ``doc_ids``, ``lengths`` and ``payload`` (the token ids compressed by ``range_coder``).
Spark's built-in writer commits the files, so failed or retried tasks leave no partial or duplicate output.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.prefix_sums import with_exclusive_prefix_sum
from dockflow.llm.range_coder import MAX_ALPHABET, decode_block, encode_block
from dockflow.llm.tokenizing import TextEncoder, split_evenly, parse_tokenizer

_BLOCK_SCHEMA = "n_tokens long, doc_ids array<long>, lengths array<int>, payload binary"
# Rows are megabytes each, so the writer must check its buffer size after every row.
_LARGE_ROW_OPTIONS = {
    "parquet.block.size": str(32 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}
_RANGE_LETTERS = 32
# Block ids come from monotonically_increasing_id, which stores the partition id above this many low bits.
_BITS_IN_FILE = 33


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    *,
    end_id: int,
    block_tokens: int = 2**21,
) -> None:
    """Tokenize ``docs`` (doc_id, text), append ``end_id`` to each document and write to the new directory ``path``.

    A null or empty text produces only ``end_id``. Documents are never split, so one longer than ``block_tokens``
    produces an oversized block. Rows are not deduplicated. Ties on doc_id are ordered by text, and null ids sort
    first. Empty input produces files with no blocks.
    """
    if not 0 <= end_id < MAX_ALPHABET:
        raise ValueError(f"token ids must lie between 0 and {MAX_ALPHABET - 1}")
    # Each Python worker caches its copy of a broadcast, so an encoder stored there is reused across its tasks.
    worker_cache = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_bytes()}
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in worker_cache.value:
            worker_cache.value["encoder"] = TextEncoder(
                parse_tokenizer(worker_cache.value["definition"])
            )
        for batch in batches:
            ids, offsets = worker_cache.value["encoder"].encode(batch["text"])
            pa.default_memory_pool().release_unused()
            ids = np.insert(ids, offsets[1:], end_id)
            yield from _split_into_blocks(
                batch["doc_id"],
                ids,
                offsets + np.arange(len(offsets), dtype=np.int32),
                block_tokens,
            )

    (
        docs.select(
            F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
        )
        # Partitioning on a text prefix too reduces skew from null or heavily duplicated ids without sampling full texts.
        .repartitionByRange("doc_id", F.left("text", F.lit(_RANGE_LETTERS)))
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode_partition, _BLOCK_SCHEMA)
        .withColumn("block", F.monotonically_increasing_id())
        .write.options(**_LARGE_ROW_OPTIONS)
        .parquet(path)
    )
    worker_cache.unpersist()


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode and validate all blocks, returning each document's doc_id, block, offset (in the block), n_tokens and ids.

    ``ids`` is binary: little-endian unsigned 32-bit integers. A corrupt block fails the job.
    """
    return (
        _read_blocks(spark, path)
        .select("block", "doc_ids", "lengths", "payload")
        .mapInArrow(
            _unpack_blocks,
            "doc_id long, block long, offset long, n_tokens long, ids binary",
        )
    )


def with_start_offset(documents: DataFrame, path: str) -> DataFrame:
    """Add ``start``, each document's global token offset, to the output of ``read_token_files``.

    This performs a join, so drop ``ids`` first unless it is needed downstream. Computing the offsets reads no payloads.
    """
    block_offsets = with_exclusive_prefix_sum(
        _read_blocks(documents.sparkSession, path).select("block", "n_tokens"),
        "start",
        F.col("n_tokens"),
        by=[],
        section=F.shiftright("block", _BITS_IN_FILE),
        order=["block"],
    )
    return documents.join(block_offsets.drop("n_tokens"), "block").withColumn(
        "start", F.col("start") + F.col("offset")
    )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"block long, {_BLOCK_SCHEMA}").parquet(path)


def _split_into_blocks(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, block_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch at document boundaries into compressed blocks with roughly equal token counts."""
    for start, end in split_evenly(offsets, block_tokens):
        yield pa.record_batch(
            {
                "n_tokens": [int(offsets[end] - offsets[start])],
                "doc_ids": pa.ListArray.from_arrays(
                    [0, end - start], doc_ids[start:end]
                ),
                "lengths": [np.diff(offsets[start : end + 1])],
                "payload": [encode_block(ids[offsets[start] : offsets[end]])],
            }
        )


def _unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, doc_ids, lengths, payload in zip(*batch.columns):
            ids = decode_block(payload.as_py())
            offsets = np.append(0, lengths.values.to_numpy().cumsum())
            if offsets[-1] != len(ids):
                raise ValueError(
                    "a token block is damaged: its documents' lengths don't add up"
                )
            buffers = [
                None,
                pa.py_buffer((offsets * ids.itemsize).astype(np.int32)),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "block": pa.repeat(block, len(doc_ids)),
                    "offset": offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.Array.from_buffers(pa.binary(), len(doc_ids), buffers),
                }
            )
