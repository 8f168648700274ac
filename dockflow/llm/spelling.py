"""Group rare spellings under a frequent word at edit distance 1, using blocked Gram matrices.

A single edit changes at most two of a word's letter counts, each by one, so the count vectors of neighbours (words one
edit apart) have a squared distance of at most two. A *block* contains words of two consecutive lengths. One matrix
product gives all pairwise squared distances in a block, and only pairs within the bound are compared letter by letter.

Blocking on length alone would let blocks grow with the vocabulary. Each block therefore covers only edit positions in
[``low``, ``high``) and contains only words that match outside that range. Oversized blocks are split by bisecting the
range again. Each neighbour pair is found in exactly one block, and pairs are aggregated within that block.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.runtime import broadcast_if_small, materialize

LATIN_LETTER = r"[A-Za-zÀ-ÿ]"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# ``length`` is the length of the shorter words in the block.
_BLOCKING_KEYS = ["length", "low", "high", "outside"]
# Letters are bucketed by code point modulo this value, which keeps a-z distinct. Collisions never push a neighbour
# pair over the distance bound.
_LETTER_CLASSES = 32
_MAX_SQUARED_DISTANCE = 2
_TILE_ROWS, _TILE_COLUMNS = 128, 4096
_LETTERS_PER_BATCH = 2**22


def extract_word_occurrences(
    docs: DataFrame, *, letter: str = LATIN_LETTER, min_length: int = 1
) -> DataFrame:
    """Return doc_id and ``word`` for each maximal run of at least ``min_length`` letters in ``docs`` (doc_id, text).

    Only A-Z is lowercased. Null and empty texts yield no words, long texts are processed in full and duplicate rows
    are counted separately.
    """
    matches = F.regexp_extract_all("text", F.lit(f"{letter}{{{min_length},}}"), 0)
    word = F.col("word")
    lowercased = F.when(
        word.rlike("[A-Z]"),
        F.translate(word, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()),
    ).otherwise(word)
    return docs.select("doc_id", F.explode(matches).alias("word")).withColumn(
        "word", lowercased
    )


def group_spellings(
    occurrences: DataFrame,
    *,
    min_length: int = 7,
    min_count: int = 2,
    ratio: float = 10,
    block_limit: int = 8192,
) -> DataFrame:
    """Return word, form, root, n, n_near and form_n for each ``word`` that meets ``min_length`` and ``min_count``.

    ``n`` is the word's count in ``occurrences``. ``n_near`` is its number of neighbours: words that differ by one
    inserted, deleted or substituted code point. ``form`` is the most frequent neighbour, with ties broken by code point
    order, provided its count ``form_n`` is at least ``ratio`` times ``n``; otherwise both are null. ``root`` is the
    last word in the chain of forms, or the word itself if it has no form.

    Null words and other columns are ignored, long words are compared in full and empty input produces no rows. Blocks
    with more than ``block_limit`` words are split, which does not affect the result.
    """
    if ratio <= 1 or min(min_length, min_count, block_limit) < 1:
        raise ValueError(
            "ratio must be above 1, and min_length, min_count and block_limit must be positive"
        )
    counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    words = materialize(
        counts.filter((F.length("word") >= min_length) & (F.col("n") >= min_count))
    )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _summarize_neighbours(blocks, starts, ratio)
            for blocks, starts in _rebatch_by_block(batches)
        )

    neighbour_stats = (
        _assign_blocks(words, min_length, block_limit)
        .repartition(*_BLOCKING_KEYS)
        .sortWithinPartitions(*_BLOCKING_KEYS)
        .mapInArrow(
            summarize_partition,
            "word string, n long, n_near long, form string, form_n long",
        )
    )
    best_form = F.min(
        F.when(
            F.isnotnull("form"), F.struct((-F.col("form_n")).alias("rarity"), "form")
        )
    )
    word_forms = materialize(
        words.withColumn("n_near", F.lit(0))
        .unionByName(neighbour_stats, allowMissingColumns=True)
        .repartition("word")
        .groupBy("word", "n")
        .agg(
            F.sum("n_near").alias("n_near"),
            best_form["form"].alias("form"),
            F.max("form_n").alias("form_n"),
        )
    )
    return _with_root(word_forms, min_count, ratio).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def _assign_blocks(words: DataFrame, min_length: int, block_limit: int) -> DataFrame:
    """Assign each word to all of its blocks. Single-position blocks are bounded by the alphabet size and not split."""
    word_length = F.length("word")
    lengths = F.sequence(F.greatest(word_length - 1, F.lit(min_length)), word_length)
    # Include the position after the last letter to cover insertions at the end of the word.
    pending = words.withColumn("length", F.explode(lengths)).selectExpr(
        "*", "0 AS low", "length + 1 AS high"
    )
    finalized = []
    while True:
        bisected = _bisect_blocks(pending)
        block_sizes = bisected.filter("high - low > 1").groupBy(*_BLOCKING_KEYS).count()
        oversized = broadcast_if_small(block_sizes.filter(F.col("count") > block_limit))
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finalized, bisected)
        finalized.append(bisected.join(oversized, _BLOCKING_KEYS, "anti"))
        pending = materialize(bisected.join(oversized, _BLOCKING_KEYS, "semi"))


def _bisect_blocks(members: DataFrame) -> DataFrame:
    return (
        members.selectExpr("*", "int((low + high) div 2) AS middle")
        .selectExpr(
            "word", "n", "length", "stack(2, low, middle, middle, high) AS (low, high)"
        )
        .selectExpr("*", "left(word, low) || right(word, length - high) AS outside")
    )


def _with_root(word_forms: DataFrame, min_count: int, ratio: float) -> DataFrame:
    """Resolve ``root`` by pointer doubling. Each link multiplies the count by at least ``ratio``, bounding the depth."""

    def advance_roots(df: DataFrame, pointers: DataFrame) -> DataFrame:
        joined = df.join(pointers.toDF("root", "next"), "root", "left")
        return joined.withColumn("root", F.coalesce("next", "root")).select(*df.columns)

    # Only words at least this frequent can be the form of another word.
    pointers = word_forms.filter(
        F.isnotnull("form") & (F.col("n") >= ratio * min_count)
    )
    max_growth = (pointers.agg(F.max("form_n")).first()[0] or min_count) / min_count
    pointers = pointers.select("word", F.col("form").alias("root"))
    for _ in range(max(math.ceil(math.log(max_growth, ratio)) - 2, 0).bit_length()):
        pointers = materialize(advance_roots(pointers, pointers))
    return advance_roots(
        word_forms.withColumn("root", F.coalesce("form", "word")), pointers
    )


def _rebatch_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Regroup sorted input into batches of complete blocks of one length, each yielded with its block start offsets."""
    remainder = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch])
        key_changes = [
            pc.not_equal(rows[key][1:], rows[key][:-1]).to_numpy(zero_copy_only=False)
            for key in _BLOCKING_KEYS
        ]
        starts = np.flatnonzero(np.append(True, np.any(key_changes, axis=0)))
        for start, end in pairwise(
            sorted({0, *(np.flatnonzero(key_changes[0]) + 1), starts[-1]})
        ):
            yield rows[start:end], starts[(starts >= start) & (starts < end)] - start
        remainder = [rows[starts[-1] :]]
    yield from ((rows, np.zeros(1, int)) for rows in remainder)


def _summarize_neighbours(
    blocks: pa.RecordBatch, starts: np.ndarray, ratio: float
) -> pa.RecordBatch:
    """For each word with neighbours in its block, return their count and the most frequent one if it meets ``ratio``."""
    words = blocks["word"]
    length = blocks["length"][0].as_py()
    counts = blocks["n"].to_numpy()
    high = blocks["high"].to_numpy()
    word_lengths = pc.utf8_length(words).to_numpy()
    code_points = (
        np.array(words.to_pylist(), f"U{length + 1}")
        .view(np.uint32)
        .reshape(len(words), -1)
    )
    sorted_indices = pc.sort_indices(
        blocks, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    ranks = sorted_indices.argsort()
    n_near = np.zeros(len(words), np.int64)
    best_rank = np.full(len(words), len(words))
    for a, b in _find_candidate_pairs(code_points, word_lengths, starts):
        shorter, longer = np.where(word_lengths[a] <= word_lengths[b], [a, b], [b, a])
        edit_pos = _find_single_edit_position(
            code_points[shorter, :length],
            code_points[longer],
            word_lengths[longer] > length,
        )
        is_match = (
            (word_lengths[shorter] == length) & (edit_pos >= 0) & (edit_pos < high[a])
        )
        for word, neighbour in ((a[is_match], b[is_match]), (b[is_match], a[is_match])):
            np.add.at(n_near, word, 1)
            np.minimum.at(best_rank, word, ranks[neighbour])
    rows = np.flatnonzero(n_near)
    most_frequent = sorted_indices[best_rank[rows]]
    forms = pa.array(most_frequent, mask=counts[most_frequent] < ratio * counts[rows])
    columns = [
        words.take(rows),
        counts[rows],
        n_near[rows],
        words.take(forms),
        blocks["n"].take(forms),
    ]
    return pa.record_batch(columns, ["word", "n", "n_near", "form", "form_n"])


def _find_candidate_pairs(
    code_points: np.ndarray, word_lengths: np.ndarray, starts: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield bounded batches of same-block row pairs whose letter counts are within ``_MAX_SQUARED_DISTANCE``.

    Only Gram matrix tiles that overlap a diagonal block are computed, so small blocks share one matrix product.
    """
    num_rows, width = code_points.shape
    row, pos = np.nonzero(np.arange(width) < word_lengths[:, None])
    flat_counts = np.bincount(
        row * _LETTER_CLASSES + code_points[row, pos] % _LETTER_CLASSES,
        minlength=num_rows * _LETTER_CLASSES,
    )
    counts = flat_counts.reshape(num_rows, -1)
    squared_norms = (counts**2).sum(axis=1)
    ones = np.ones(num_rows, int)
    exact_dtype = np.float32 if 2 * width**2 < 2**24 else np.float64
    # Augment the vectors with their squared norms so the matrix product yields squared distances directly.
    left = np.column_stack([counts, squared_norms, ones]).astype(exact_dtype)
    right = np.column_stack([-2 * counts, ones, squared_norms]).astype(exact_dtype)
    ends = np.append(starts[1:], num_rows)
    block_end = np.repeat(ends, ends - starts)
    buffer = []
    num_buffered = 0
    batch_size = max(_LETTERS_PER_BATCH // width, 1)
    for row_start in range(0, num_rows, _TILE_ROWS):
        col_end = block_end[: row_start + _TILE_ROWS][-1]
        for col_start in range(row_start, col_end, _TILE_COLUMNS):
            distances = (
                left[row_start : row_start + _TILE_ROWS]
                @ right[col_start : min(col_start + _TILE_COLUMNS, col_end)].T
            )
            a, b = np.divmod(
                np.flatnonzero(distances <= _MAX_SQUARED_DISTANCE), distances.shape[1]
            )
            a, b = a + row_start, b + col_start
            buffer.append(np.compress((a < b) & (b < block_end[a]), [a, b], axis=1))
            num_buffered += buffer[-1].shape[1]
            if num_buffered >= batch_size:
                yield from np.array_split(
                    np.hstack(buffer), num_buffered // batch_size, axis=1
                )
                buffer, num_buffered = [], 0
    if num_buffered:
        yield np.hstack(buffer)


def _find_single_edit_position(
    shorter: np.ndarray, longer: np.ndarray, is_insertion: np.ndarray
) -> np.ndarray:
    """Return the first mismatch index of distinct words if they are one edit apart, else -1. ``longer`` may be padded."""
    length = shorter.shape[1]
    differs = shorter != longer[:, :-1]
    edit_pos = np.where(differs.any(axis=1), differs.argmax(axis=1), length)
    suffix_differs = (shorter != longer[:, 1:]) & (
        np.arange(length) >= edit_pos[:, None]
    )
    return np.where(
        np.where(is_insertion, ~suffix_differs.any(axis=1), differs.sum(axis=1) == 1),
        edit_pos,
        -1,
    )
