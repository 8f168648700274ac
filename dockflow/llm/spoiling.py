"""Synthetic text corruption that exposes a quality scorer to defects its corpus may not contain."""

import zlib

import numpy as np

_MOST_WORDS, _MOST_REPEATS = 400, 40


def make_corrupted_copies(content: bytes) -> list[bytes]:
    """Return four corrupted copies of an excerpt from ``content``, which must contain at least one word.

    The corruptions are randomized letters, removed whitespace, repeated text and a long run of a single byte.
    The copies are unlabelled and depend only on the content, so task retries produce identical output.
    """
    rng = np.random.default_rng(zlib.crc32(content))
    words = content.split()[: rng.integers(_MOST_WORDS // 20, _MOST_WORDS)]
    excerpt = b" ".join(words)
    num_repeats = int(_MOST_REPEATS ** rng.uniform(0.4, 1))
    scrambled = np.frombuffer(excerpt, np.uint8).copy()
    letter_mask = scrambled >= ord("a")
    scrambled[letter_mask] = rng.integers(ord("a"), ord("z") + 1, letter_mask.sum())
    return [
        scrambled.tobytes(),
        b"".join(words),
        b"\n".join([excerpt] * num_repeats),
        words[-1][:1] * 100 * num_repeats,
    ]
