"""The gap-weighted subsequence kernel (Lodhi, Saunders, Shawe-Taylor, Cristianini and Watkins, 2002) on words.

Each word is padded with start and end markers and represented as a vector over its four-character subsequences. A
subsequence's weight is multiplied by ``DECAY`` for every skipped character, so inserting letters into a word
down-weights its subsequences without removing any. The kernel of two words is the cosine similarity of their vectors.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ORDER, DECAY = 4, 0.75
_FOREIGN, _START, _END, _FIRST_LETTER = range(4)
# If the landmarks use more distinct letters than this, some letters collide on the same symbol.
_MAX_LETTERS = 61
_WORDS_AT_ONCE, _SUBSEQUENCES_AT_ONCE = 64, 2**14


class LandmarkKernel:
    """String kernel between words and a fixed set of landmarks. Words shorter than two letters have zero similarity."""

    def __init__(self, landmarks: Sequence[str]):
        self._width = len(landmarks)
        self._choices = cache(_choices)
        self._alphabet = np.unique([0, *map(ord, "".join(landmarks))])
        self._base = _FIRST_LETTER + min(len(self._alphabet), _MAX_LETTERS)
        flat_idx = [np.zeros(0, np.int64)]
        values = [np.zeros(0)]
        for rows, keys, weights, norms in self._subsequences(
            pa.array(landmarks, pa.string())
        ):
            flat_idx.append((keys.astype(np.int64) * self._width + rows).ravel())
            values.append(np.outer(weights, 1 / norms).ravel())
        unique_idx, inverse = np.unique(np.concatenate(flat_idx), return_inverse=True)
        self._keys, self._landmarks = np.divmod(unique_idx, max(self._width, 1))
        self._values = np.bincount(inverse, np.concatenate(values))

    def matrix(self, words: pa.Array) -> np.ndarray:
        """Compute the word-by-landmark kernel matrix using an inverted index from subsequences to landmarks."""
        result = np.zeros((len(words), self._width))
        for rows, keys, weights, norms in self._subsequences(words):
            start, end = (
                self._keys.searchsorted(keys.ravel(), side)
                for side in ("left", "right")
            )
            key_idx = np.repeat(np.arange(keys.size), end - start)
            postings = (end - (end - start).cumsum())[key_idx] + np.arange(len(key_idx))
            subseq, word = np.divmod(key_idx, len(rows))
            flat_idx = word * self._width + self._landmarks[postings]
            terms = weights[subseq] * self._values[postings]
            result[rows] = (
                np.bincount(flat_idx, terms, len(rows) * self._width).reshape(
                    len(rows), -1
                )
                / norms[:, None]
            )
        return result

    def combination(self, coefficients: np.ndarray) -> Callable[[pa.Array], np.ndarray]:
        """Return a function computing ``matrix(words) @ coefficients`` at a cost independent of the landmark count."""
        lookup_table = np.zeros(self._base**ORDER, np.float32)
        np.add.at(
            lookup_table, self._keys, self._values * coefficients[self._landmarks]
        )

        def compute_weighted_sum(words: pa.Array) -> np.ndarray:
            result = np.zeros(len(words))
            for rows, keys, weights, norms in self._subsequences(words):
                result[rows] = weights @ lookup_table.take(keys) / norms
            return result

        return compute_weighted_sum

    def _subsequences(self, words: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield row indices, keys (subsequence by word), gap weights and norms for each chunk of equal-length words."""
        lengths = pc.utf8_length(words).to_numpy()
        for length in np.unique(lengths[lengths + 2 >= ORDER]).tolist():
            rows = np.flatnonzero(lengths == length)
            padded, (heads, tails, weights) = self._symbols(
                words.take(rows), length
            ), self._choices(length + 2)
            gaps = _gap_weights(length + 2)
            for offset in range(0, len(rows), _WORDS_AT_ONCE):
                symbols = np.ascontiguousarray(
                    padded[offset : offset + _WORDS_AT_ONCE].T
                )
                clipped, norms = np.maximum(symbols, _FOREIGN), _norms(symbols, gaps)
                pair_keys = (clipped[:, None] * self._base + clipped).reshape(
                    -1, len(norms)
                )
                prefix_keys = pair_keys * self._base**2
                batch_rows = rows[offset : offset + _WORDS_AT_ONCE]
                chunk_size = 1 + _SUBSEQUENCES_AT_ONCE // len(weights)
                for chunk in (
                    slice(start, start + chunk_size)
                    for start in range(0, len(norms), chunk_size)
                ):
                    yield batch_rows[chunk], prefix_keys[heads, chunk] + pair_keys[
                        tails, chunk
                    ], weights, norms[chunk]

    def _symbols(self, words: pa.Array, length: int) -> np.ndarray:
        """Encode words as integers with start and end markers. Letters outside the landmark alphabet are negative."""
        codes = (
            words.to_numpy(zero_copy_only=False)
            .astype(f"U{length}")
            .view(np.int32)
            .reshape(-1, length)
        )
        indices = self._alphabet.searchsorted(codes) % len(self._alphabet)
        letters = np.where(
            self._alphabet[indices] == codes,
            _FIRST_LETTER + indices % _MAX_LETTERS,
            -codes,
        )
        return np.pad(
            letters.astype(np.int32), [(0, 0), (1, 1)], constant_values=(_START, _END)
        )


def _choices(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each combination of four positions, return the flat indices of its first and last pair, and its weight."""
    a, b, c, d = np.array(list(combinations(range(length), ORDER))).T
    return a * length + b, c * length + d, DECAY ** (d - a + 1 - ORDER)


def _gap_weights(length: int) -> np.ndarray:
    gap_sizes = np.subtract.outer(np.arange(length), np.arange(length)) - 1
    return np.where(gap_sizes >= 0, DECAY**gap_sizes, 0)


def _norms(symbols: np.ndarray, gaps: np.ndarray) -> np.ndarray:
    """Compute each word's L2 norm by dynamic programming over the common subsequences ending at each position pair."""
    dp = matches = (symbols[:, None] == symbols).astype(float)
    for _ in range(ORDER - 1):
        dp = matches * (gaps @ (gaps @ dp.reshape(len(gaps), -1)).reshape(dp.shape))
    return np.sqrt(dp.sum(axis=(0, 1)))
