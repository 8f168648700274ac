"""Encode batches of texts as token ids with the ``tokenizers`` library.

Words repeat throughout a corpus, so a case- and whitespace-insensitive tokenizer can encode each distinct word once.
"""

import json
import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_REMEMBERED_BYTES = 32 * 2**20
# Texts are split in chunks to keep intermediate arrays small and the hash table in the CPU cache.
_SLICE_BYTES = 2**20
_LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]
_COMBINING_ACCENT = r"[\x{300}-\x{36F}]"
# A tokenizer pipeline whose output is known to be independent of case and of the whitespace around a word.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BY_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_BY_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def load_tokenizer(path: str) -> Tokenizer:
    return parse_tokenizer(Path(path).read_bytes())


def parse_tokenizer(definition: bytes) -> Tokenizer:
    """Deserialize a tokenizer and disable any configured truncation or padding."""
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split_evenly(offsets: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Group the items delimited by ``offsets`` into index ranges of similar total length, around ``size`` or less."""
    split_points = np.linspace(
        offsets[0], offsets[-1], -((offsets[0] - offsets[-1]) // size) + 1
    )[1:-1]
    return list(
        pairwise(
            sorted({0, *offsets.searchsorted(split_points).tolist(), len(offsets) - 1})
        )
    )


class TextEncoder:
    """Produces the ids of ``tokenizer.encode(text, add_special_tokens=False)``, caching them per word where possible.

    Caching is enabled only for a configuration known to be safe. Other tokenizers encode each text in full.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        added_token_patterns = (
            re.escape(token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        self.keep_whole = "|".join([_COMBINING_ACCENT, *added_token_patterns])
        self.spelling = self._spelling()
        self._forget()
        config = json.loads(tokenizer.to_str())
        self.by_word = (
            config["normalizer"]
            == {"type": "Sequence", "normalizers": _BY_WORD_NORMALIZERS}
            and config["pre_tokenizer"]
            == {"type": "Sequence", "pretokenizers": _BY_WORD_SPLITTERS}
            and not config["model"].get("dropout")
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and their offsets: text i maps to ``ids[offsets[i]:offsets[i + 1]]``."""
        if self.by_word:
            return self._encode_by_word(texts.cast(pa.string()))
        encoded = pa.array(
            [np.array(self._ids(text), np.int32) for text in texts.to_pylist()],
            pa.list_(pa.int32()),
        )
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _forget(self) -> None:
        self.words, self.word_ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.words.nbytes > _REMEMBERED_BYTES:
            self._forget()
        text_offsets = np.append(0, pc.binary_length(texts).to_numpy().cumsum())
        chunks = [
            self._split(texts[start:end])
            for start, end in split_evenly(text_offsets, _SLICE_BYTES)
        ]
        offset = len(self.words)
        indexed = pa.concat_arrays(
            [self.words, *(words.dictionary for words, _ in chunks)]
        ).dictionary_encode()
        self.word_ids = pa.concat_arrays(
            [self.word_ids, self._encode_words(indexed.dictionary[offset:])]
        )
        self.words, ids, lengths = indexed.dictionary, [], [[0]]
        for words, first_word_idx in chunks:
            encoded = self.word_ids.take(
                indexed.indices.slice(offset, len(words.dictionary))
            ).take(words.indices)
            ids.append(encoded.values.to_numpy())
            lengths.append(np.diff(encoded.offsets.to_numpy()[first_word_idx]))
            offset += len(words.dictionary)
        return np.concatenate(ids), np.concatenate(lengths).cumsum(dtype=np.int32)

    def _split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Lowercase A-Z, then split before each space or newline and after each run of letters.

        Returns the dictionary-encoded words and the index of each text's first word. Texts containing an added token
        or a combining accent are left intact, because lowercasing or splitting could change their token ids.
        """
        skip_split = pc.match_substring_regex(texts, self.keep_whole, ignore_case=True)
        _, offsets_buffer, data_buffer = pc.if_else(
            skip_split, texts, pc.ascii_lower(texts)
        ).buffers()
        text_offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1)
        text_bytes = np.frombuffer(data_buffer, np.uint8, text_offsets[-1])
        is_letter = (text_bytes >= ord("a")) & (text_bytes <= ord("z"))
        # 0xC3 is the UTF-8 lead byte of U+00C0 to U+00FF: all letters except the multiplication and division signs.
        is_letter[1:] |= (text_bytes[:-1] == 0xC3) & (text_bytes[1:] | 0x20 != 0xB7)
        is_boundary = np.append(
            (text_bytes == ord(" ")) | (text_bytes == ord("\n")), True
        )
        is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (text_bytes[1:] < 0x80)
        for row in np.flatnonzero(skip_split):
            is_boundary[text_offsets[row] : text_offsets[row + 1]] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), data_buffer
        )
        return words.dictionary_encode(), word_offsets.searchsorted(text_offsets)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words. Plain Latin words skip normalization and pre-tokenization, which cost more than the model."""
        tokenize = self.tokenizer.model.tokenize
        char_map = self.spelling
        mapped_chars = set(map(chr, self.spelling))

        def encode_word(word: str) -> list[int]:
            if word.isascii() and word.isalpha():
                return [token.id for token in tokenize(word)]
            if mapped_chars.issuperset(word):
                return [token.id for token in tokenize(word.translate(char_map))]
            return self._ids(word)

        trimmed = pc.ascii_trim(words, " \n").to_numpy(zero_copy_only=False)
        return pa.array(
            map(encode_word, trimmed), pa.list_(pa.int32()), size=len(words)
        )

    def _spelling(self) -> dict[int, str]:
        """Map each Latin letter that does not split a word to its normalized, pre-tokenized form."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        if normalizer is None or pre_tokenizer is None:
            return {}
        splits = (
            pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(f"a{letter}a"))
            for letter in _LATIN_LETTERS
        )
        return {
            ord(letter): pieces[0][0][1:-1]
            for letter, pieces in zip(_LATIN_LETTERS, splits)
            if len(pieces) == 1
        }
