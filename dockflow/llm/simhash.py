"""Near-duplicate detection using SimHash fingerprints and the pigeonring principle (Qin and Xiao, 2018).

The bits are partitioned into a ring of m segments. If two fingerprints differ in at most d bits, there is a starting
segment from which every chain of l consecutive segments contains at most l * d / m differing bits. With m = 2d + 1, the
first two segments of that chain must match exactly, so they serve as an equi-join key. The longer chains prune the
resulting candidate pairs before the full Hamming distance check.
"""

import json
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.columns import row_key, unique_column_name
from dockflow.llm.components import connected_components
from dockflow.runtime import materialize

_BITS = 64
_SEED = 42
_MAX_DISTANCE = 7
_KEY_SEGMENTS = 2
_MAX_BUCKET_SIZE = 512
_SHINGLE_BATCH_SIZE = 2**16 - 1


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return doc_id, ``digest`` and a signed 64-bit ``fingerprint`` for each row of ``docs`` (doc_id, text).

    Words are split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set in the XXH64 of more
    than half of the shingles, counting duplicates. A text with fewer than ``shingle_words`` words forms one shingle;
    null or blank text has fingerprint 0. ``digest`` is a hash of the full text that identifies exact duplicates.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                _compute_simhash(text.as_py() or b"", shingle_words)
                for text in batch["text"]
            ]
            columns = [
                batch["doc_id"],
                batch["digest"],
                pa.array(fingerprints, pa.int64()),
            ]
            yield pa.record_batch(columns, ["doc_id", "digest", "fingerprint"])

    texts = docs.selectExpr(
        "bigint(doc_id)", "xxhash64(text) AS digest", "binary(text)"
    )
    return texts.mapInArrow(hash_texts, "doc_id long, digest long, fingerprint long")


def find_similar_fingerprints(
    distinct_df: DataFrame, max_distance: int = 2, bucket_limit: int = _MAX_BUCKET_SIZE
) -> DataFrame:
    """Return all pairs ``a`` < ``b`` of distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    A pair may appear once per matching chain. Buckets with more than ``bucket_limit`` fingerprints are split before
    comparison: their members share the key bits, so the pigeonring principle is reapplied to the remaining bits. This
    avoids skewed tasks without losing any pairs.
    """
    if not 0 <= max_distance <= _MAX_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {_MAX_DISTANCE}")
    num_segments = 2 * max_distance + 1
    join_keys = ["chain", "key"]
    pending, shared_masks, edges = (
        distinct_df.select("fingerprint", F.lit(0).alias("ring")),
        [0],
        [],
    )
    while shared_masks:
        key_mask, *prefix_masks = (
            _mask_array_literal(masks)[F.col("chain")]
            for masks in zip(*_generate_mask_chains(shared_masks, num_segments))
        )
        first_chain = F.col("ring") * num_segments
        chain = F.explode(
            F.sequence(first_chain, first_chain + num_segments - 1)
        ).alias("chain")
        keyed = pending.select("fingerprint", chain).withColumn(
            "key", F.col("fingerprint").bitwiseAND(key_mask)
        )
        can_split = F.bit_count(key_mask) <= _BITS - num_segments
        oversized = materialize(
            keyed.groupBy(*join_keys)
            .count()
            .filter((F.col("count") > bucket_limit) & can_split)
        )
        members = keyed.join(oversized, join_keys, "anti").select(
            *join_keys, "fingerprint"
        )
        pairs = members.toDF(*join_keys, "a").join(
            members.toDF(*join_keys, "b"), join_keys
        )
        edges.append(
            pairs.filter(
                (F.col("a") < F.col("b"))
                & _within_distance_bounds(prefix_masks, max_distance)
            ).select("a", "b")
        )
        if shared_masks := [
            mask for (mask,) in oversized.select(key_mask).distinct().collect()
        ]:
            ring = (
                (F.array_position(_mask_array_literal(shared_masks), key_mask) - 1)
                .cast("int")
                .alias("ring")
            )
            pending = materialize(
                keyed.join(oversized, join_keys, "semi")
                .select("fingerprint", ring)
                .distinct()
            )
    return reduce(DataFrame.union, edges)


def near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_limit: int = _MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return doc_id, ``fingerprint`` and ``component_id``, the smallest doc_id in the row's connected component.

    Fingerprints are deduplicated before the search, so any number of exact copies costs the same as one document.
    Null and blank texts share fingerprint 0 and therefore one component. Each input row, including duplicates,
    produces one output row; empty input produces none. A row with a null doc_id can connect other rows but never
    supplies the component id. Long texts are hashed in full.
    """
    hashed = materialize(compute_fingerprints(docs, shingle_words))
    labelled = materialize(
        _label_components(hashed, F.col("doc_id"), max_distance, bucket_limit)
    )
    component_ids = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    return hashed.join(
        labelled.join(materialize(component_ids), "label"), "fingerprint"
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row of ``docs`` per component: one with the smallest doc_id, or a null doc_id if all are null.

    Duplicates are identified by text alone, so dissimilar texts sharing a doc_id are all kept. Texts are shuffled once.
    """
    labelled = _label_components(
        compute_fingerprints(docs, shingle_words),
        row_key(F.col("digest")),
        max_distance,
        _MAX_BUCKET_SIZE,
    )
    key_col = unique_column_name(docs, "row")
    canonical_keys = materialize(
        labelled.groupBy("label").agg(F.min("first").alias(key_col)).select(key_col)
    )
    keyed = docs.withColumn(key_col, row_key(F.xxhash64("text")))
    return keyed.dropDuplicates([key_col]).join(canonical_keys, key_col).drop(key_col)


def _label_components(
    hashed: DataFrame, row_id: Column, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Return each distinct fingerprint with its component ``label`` and its minimum ``row_id`` as ``first``."""
    distinct_df = materialize(
        hashed.groupBy("fingerprint").agg(F.min(row_id).alias("first"))
    )
    labels = connected_components(
        find_similar_fingerprints(distinct_df, max_distance, bucket_limit)
    ).toDF("fingerprint", "label")
    return distinct_df.join(labels, "fingerprint", "left").withColumn(
        "label", F.coalesce("label", "fingerprint")
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        columns = (
            words[start + offset : start + offset + _SHINGLE_BATCH_SIZE]
            for offset in range(width)
        )
        digests = b"".join(
            map(xxhash.xxh64_digest, map(b" ".join, zip(*columns)), repeat(_SEED))
        )
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def _generate_mask_chains(
    shared_masks: list[int], num_segments: int
) -> Iterator[list[int]]:
    """For each mask of shared bits, partition the remaining bits into a ring and yield one chain per starting segment.

    A chain is the join key mask (all bits that must match), followed by the masks of its longer prefixes.
    """
    for shared_mask in shared_masks:
        bits = np.int64(1) << np.arange(_BITS)
        ring = [
            int(segment.sum())
            for segment in np.array_split(bits[bits & shared_mask == 0], num_segments)
        ]
        for start in range(num_segments):
            prefix_masks = list(accumulate(ring[start:] + ring[:start]))
            yield [
                shared_mask | prefix_masks[:_KEY_SEGMENTS][-1],
                *prefix_masks[_KEY_SEGMENTS:-1],
            ]


def _mask_array_literal(masks: Sequence[int]) -> Column:
    """Build a constant array column, passed as a single JSON string because the array can be large."""
    return F.from_json(F.lit(json.dumps(masks)), "array<long>")


def _within_distance_bounds(prefix_masks: list[Column], max_distance: int) -> Column:
    """Build a predicate that checks each prefix's distance bound, shortest first, then the full Hamming distance."""
    diff_bits = F.col("a").bitwiseXOR(F.col("b"))
    conditions = [
        F.bit_count(diff_bits.bitwiseAND(mask))
        <= length * max_distance // (2 * max_distance + 1)
        for length, mask in enumerate(prefix_masks, _KEY_SEGMENTS + 1)
    ]
    return reduce(
        lambda acc, condition: acc & condition,
        [*conditions, F.bit_count(diff_bits) <= max_distance],
    )
