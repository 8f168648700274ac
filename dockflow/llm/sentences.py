"""Sentence splitting and word normalization for Arrow batches of text."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Longer words and sentences are split into chunks, which bounds the cost per item without dropping any text.
MAX_WORD_LENGTH, MAX_SENTENCE_WORDS = 24, 32
_MIN_SPACED_LETTERS = 3
_SLICE_BYTES = 8 * 2**20


@dataclass(frozen=True)
class Sentences:
    """Dictionary-encoded sentences.

    ``tokens`` indexes into ``words``. For each sentence, ``starts`` holds the offset of its first token and ``texts``
    holds the index of its source text.
    """

    words: pa.Array
    tokens: np.ndarray
    starts: np.ndarray
    texts: np.ndarray

    def maxima(self, word_values: np.ndarray) -> np.ndarray:
        """Return the maximum per-word value in each sentence."""
        return np.maximum.reduceat(word_values[self.tokens], self.starts)

    def text_of_tokens(self) -> np.ndarray:
        return np.repeat(self.texts, np.diff(self.starts, append=len(self.tokens)))

    def written(self, indices: np.ndarray) -> pa.Array:
        """Return the sentences at ``indices`` as strings of space-separated words."""
        token_lists = pa.ListArray.from_arrays(
            np.append(self.starts, len(self.tokens)), self.tokens
        ).take(indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(
                token_lists.offsets, self.words.take(token_lists.values)
            ),
            " ",
        )


class SplitWordMatcher:
    """Match target words that are split by spaces into fragments of any length, such as "ba d" or "w or se".

    Fragments are not merged if they are all in ``common_words``, as in "worth less".
    """

    def __init__(self, target_words: Sequence[str], common_words: Sequence[str]):
        prefixes = sorted(
            {word[:end] for word in target_words for end in range(1, len(word))}
        )
        self._wholes, self._beginnings, self._ordinary = (
            pa.array(words, pa.string())
            for words in (target_words, prefixes, common_words)
        )

    def rejoined(self, sentences: Sentences) -> Sentences:
        """Replace the first fragment of each match with the full word.

        All candidate prefixes are extended together, one fragment per iteration.
        """
        words = sentences.words
        tokens = sentences.tokens.copy()
        text_ids = np.append(sentences.text_of_tokens(), -1)
        first = last = np.flatnonzero(_is_in(words, self._beginnings)[tokens])
        joined = words.take(tokens[first])
        all_common = _is_in(joined, self._ordinary)
        while (
            can_extend := _is_in(joined, self._beginnings)
            & (text_ids[last + 1] == text_ids[first])
        ).any():
            first = first[can_extend]
            last = last[can_extend] + 1
            fragments = words.take(sentences.tokens[last])
            joined = pc.binary_join_element_wise(
                joined.filter(can_extend), fragments, ""
            )
            all_common = all_common[can_extend] & _is_in(fragments, self._ordinary)
            is_match = _is_in(joined, self._wholes) & ~all_common
            tokens[first[is_match]] = (
                len(words)
                + pc.index_in(joined.filter(is_match), self._wholes).to_numpy()
            )
        return replace(
            sentences, words=pa.concat_arrays([words, self._wholes]), tokens=tokens
        )


def iter_sentence_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Sentences]]:
    """Yield batch slices of a few megabytes, each with the sentences from its ``text`` column."""
    for batch in batches:
        chunk_size = 1 + len(batch) // (1 + batch.nbytes // _SLICE_BYTES)
        for chunk in (
            batch.slice(offset, chunk_size)
            for offset in range(0, len(batch), chunk_size)
        ):
            yield chunk, split_sentences(chunk["text"])


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts into sentences of normalized words.

    Words are split on whitespace, lowercased and reduced to letters, digits and combining marks, so "b.a.d" becomes
    "bad". Spaced letters such as "b a d" also yield "bad". Sentences end at terminal punctuation or a newline.
    Null texts and texts without words produce no sentences.
    """
    punctuated = pc.replace_substring(texts.cast(pa.string()), "\n", ". ")
    token_lists = pc.utf8_split_whitespace(
        pc.replace_substring_regex(punctuated, rf"\S{{{MAX_WORD_LENGTH}}}", r"\0 ")
    )
    raw = token_lists.flatten().dictionary_encode()
    text_ids = pc.list_parent_indices(token_lists).to_numpy()
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(raw.dictionary), r"[^\pL\pN\pM]+", ""
    ).dictionary_encode()
    is_end = pc.match_substring_regex(raw.dictionary, r"[.!?。！？]\pP*$").to_numpy(
        zero_copy_only=False
    )
    tokens = normalized.indices.to_numpy()[raw.indices]
    lengths = pc.utf8_length(normalized.dictionary).to_numpy()
    ends = is_end[raw.indices]
    nonempty = np.flatnonzero((lengths > 0)[tokens])
    tokens = tokens[nonempty]
    sentence_ids = (ends.cumsum() - ends + text_ids)[nonempty]
    text_ids = text_ids[nonempty]
    words, tokens = _merge_spaced_letters(
        normalized.dictionary, tokens, np.flatnonzero((lengths == 1)[tokens]), text_ids
    )
    starts = _run_starts(sentence_ids, MAX_SENTENCE_WORDS)
    return Sentences(words, tokens, starts, text_ids[starts])


def _merge_spaced_letters(
    words: pa.Array,
    tokens: np.ndarray,
    letter_indices: np.ndarray,
    text_ids: np.ndarray,
) -> tuple[pa.Array, np.ndarray]:
    """Replace the first token in a run of single-letter tokens with the concatenated word."""
    starts = _run_starts(
        letter_indices - np.arange(len(letter_indices)) + text_ids[letter_indices],
        MAX_WORD_LENGTH,
    )
    runs = pa.ListArray.from_arrays(
        np.append(starts, len(letter_indices)), words.take(tokens[letter_indices])
    )
    is_long_enough = runs.value_lengths().to_numpy() >= _MIN_SPACED_LETTERS
    merged = pa.concat_arrays(
        [words, pc.binary_join(runs.filter(is_long_enough), "")]
    ).dictionary_encode()
    tokens[letter_indices[starts[is_long_enough]]] = merged.indices[len(words) :]
    return merged.dictionary, tokens


def _is_in(words: pa.Array, value_set: pa.Array) -> np.ndarray:
    return pc.is_in(words, value_set).to_numpy(zero_copy_only=False)


def _run_starts(labels: np.ndarray, max_length: int) -> np.ndarray:
    """Return the start offset of each run of equal labels, splitting runs longer than ``max_length``."""
    starts = np.flatnonzero(np.diff(labels, prepend=-1))
    chunks = -(-np.diff(starts, append=len(labels)) // max_length)
    return (
        np.repeat(starts - (chunks.cumsum() - chunks) * max_length, chunks)
        + np.arange(chunks.sum()) * max_length
    )
