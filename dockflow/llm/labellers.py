"""Heuristic labelling functions for text quality. Each votes good, votes bad or abstains; none is assumed reliable.

Each labeller checks for one defect, and a good vote rules out only that defect. Several labellers cover each defect.
"""

import math
import operator
import string
import zlib
from collections import Counter
from collections.abc import Callable, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np

GOOD, ABSTAIN, BAD = 1, 0, -1

# Character classes for ``Text.shape``. Other ASCII bytes map to "#" (symbol) and non-ASCII bytes to "a" (lowercase).
_CHAR_CLASSES = {
    "a": string.ascii_lowercase,
    "A": string.ascii_uppercase,
    "0": string.digits,
    " ": string.whitespace,
    ".": ".?",
    "!": "!",
    ",": ",;:'\"()-",
}
_CHAR_TO_CLASS = {
    ord(character): ord(shape)
    for shape, characters in _CHAR_CLASSES.items()
    for character in characters
}
_CHAR_CLASS_TABLE = bytes(
    _CHAR_TO_CLASS.get(byte, ord("#" if byte < 0x80 else "a")) for byte in range(256)
)
_MIN_LETTERS = 80
_VOWELS, _RARE_LETTERS = (
    np.isin(list(string.ascii_lowercase), list(letters))
    for letters in ("aeiou", "jqxz")
)
_SPAN_WORDS, _LONGEST_WORD = 4, 40


class Text:
    """A full UTF-8 text and the derived features shared by the labellers and the scorer."""

    def __init__(self, content: bytes):
        self.content = content
        self.shape = content.translate(_CHAR_CLASS_TABLE)
        self.words = content.lower().split()
        self.word_counts = Counter(self.words)

    @cached_property
    def letter_counts(self) -> np.ndarray:
        """Case-insensitive counts of the letters a to z."""
        return np.bincount(
            np.frombuffer(self.content.lower(), np.uint8), minlength=128
        )[ord("a") : ord("z") + 1]

    @cached_property
    def latin_letters(self) -> float:
        """Number of ASCII letters, or NaN (so labellers abstain) if they are too few or under half of the text."""
        total = int(self.letter_counts.sum())
        return total if total >= max(_MIN_LETTERS, len(self.content) / 2) else math.nan

    def count(self, *patterns: bytes) -> int:
        return sum(map(self.shape.count, patterns))

    def per_word(self, *patterns: bytes) -> float:
        return self.count(*patterns) / len(self.words)


class Labeller(NamedTuple):
    """Votes GOOD if ``measure`` is ``good`` or better, BAD if it is ``bad`` or worse, and abstains otherwise."""

    fault: str
    name: str
    measure: Callable[[Text], float]
    good: float
    bad: float
    min_words: int = 20

    def vote(self, text: Text) -> int:
        if len(text.words) < self.min_words:
            return ABSTAIN
        severity = (self.measure(text) - self.good) / (self.bad - self.good)
        return GOOD if severity <= 0 else BAD if severity >= 1 else ABSTAIN


def _uppercase_ratio(text: Text) -> float:
    return text.count(b"A") / max(text.count(b"a", b"A"), 1)


def _letter_ratio(text: Text) -> float:
    return text.count(b"a", b"A") / (len(text.shape) - text.count(b" "))


def _repeated_word_ratio(text: Text) -> float:
    return sum(map(operator.eq, text.words, text.words[1:])) / len(text.words)


def _top_word_ratio(text: Text) -> float:
    return max(text.word_counts.values()) / len(text.words)


def _compression_ratio(text: Text) -> float:
    return len(zlib.compress(text.content, 1)) / len(text.content)


def _heaps_exponent(text: Text) -> float:
    """Estimate the Heaps' law exponent, which unlike the type-token ratio is nearly independent of text length."""
    return math.log(len(text.word_counts)) / math.log(len(text.words))


def letter_coincidence(text: Text) -> float:
    """Return the index of coincidence: 1 / 26 for random letters, and above 0.06 for most languages."""
    return int(text.letter_counts @ (text.letter_counts - 1)) / (
        text.latin_letters * (text.latin_letters - 1)
    )


def _vowel_ratio(text: Text) -> float:
    return int(text.letter_counts @ _VOWELS) / text.latin_letters


def _rare_letter_ratio(text: Text) -> float:
    return int(text.letter_counts @ _RARE_LETTERS) / text.latin_letters


def word_length(text: Text) -> float:
    return text.latin_letters / len(text.words)


def _overlong_word_ratio(text: Text) -> float:
    return (
        sum(length for length in map(len, text.words) if length > _LONGEST_WORD)
        / text.latin_letters
    )


def fresh_spans(text: Text) -> float:
    """Return the ratio of distinct to total word 4-grams."""
    ngrams = set(zip(*(text.words[offset:] for offset in range(_SPAN_WORDS))))
    return len(ngrams) / (len(text.words) - _SPAN_WORDS + 1) if ngrams else 1.0


def _unique_sentence_ratio(text: Text) -> float:
    sentences = text.content.replace(b"\n", b".").split(b".")
    return (
        sum(map(len, set(sentences))) / (sum(map(len, sentences)) or 1)
        if len(sentences) > 3
        else math.nan
    )


LABELLERS = (
    Labeller(
        "clutter",
        "symbols",
        lambda text: text.per_word(b"#", b"!!"),
        good=0.05,
        bad=0.3,
        min_words=3,
    ),
    Labeller("clutter", "letters", _letter_ratio, good=0.9, bad=0.75),
    Labeller(
        "clutter",
        "running_words",
        lambda text: text.per_word(b"a a"),
        good=0.5,
        bad=0.25,
    ),
    Labeller(
        "clutter",
        "short_words",
        lambda text: text.per_word(b" a ", b" aa ", b" aaa "),
        good=0.12,
        bad=0.05,
    ),
    Labeller("shouting", "capitals", _uppercase_ratio, good=0.15, bad=0.4, min_words=5),
    Labeller(
        "shouting",
        "capital_runs",
        lambda text: text.per_word(b"AAA"),
        good=0.1,
        bad=0.5,
        min_words=5,
    ),
    Labeller(
        "shouting",
        "exclamations",
        lambda text: text.per_word(b"!"),
        good=0.02,
        bad=0.3,
        min_words=5,
    ),
    Labeller(
        "repetition", "stutter", _repeated_word_ratio, good=0.1, bad=0.35, min_words=8
    ),
    Labeller("repetition", "commonest_word", _top_word_ratio, good=0.15, bad=0.3),
    Labeller("repetition", "compressed_size", _compression_ratio, good=0.35, bad=0.2),
    Labeller(
        "repetition", "vocabulary", _heaps_exponent, good=0.8, bad=0.6, min_words=8
    ),
    Labeller(
        "gibberish",
        "letter_coincidence",
        letter_coincidence,
        good=0.055,
        bad=0.046,
        min_words=1,
    ),
    Labeller("gibberish", "vowels", _vowel_ratio, good=0.28, bad=0.23, min_words=1),
    Labeller(
        "gibberish",
        "rare_letters",
        _rare_letter_ratio,
        good=0.08,
        bad=0.12,
        min_words=1,
    ),
    Labeller("run_together", "word_length", word_length, good=12, bad=20, min_words=1),
    Labeller(
        "run_together",
        "overlong_words",
        _overlong_word_ratio,
        good=0.1,
        bad=0.5,
        min_words=1,
    ),
    Labeller("repeated_spans", "fresh_spans", fresh_spans, good=0.6, bad=0.3),
    Labeller(
        "repeated_spans", "fresh_sentences", _unique_sentence_ratio, good=0.6, bad=0.3
    ),
)


def votes(content: bytes | None, labellers: Sequence[Labeller]) -> list[int]:
    """Return each labeller's vote. All labellers abstain on null or blank text."""
    text = Text(content or b"")
    return [labeller.vote(text) if text.words else ABSTAIN for labeller in labellers]
