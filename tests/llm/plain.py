"""Pure-Python reference implementations of conversation repair and spelling variant grouping.

These use different algorithms from the operators under test.
"""

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import pairwise

_ROLE_NAMES = {"u": "user", "a": "assistant"}
_ALLOWED_ROLE_TRANSITIONS = {"": "su", "s": "u", "u": "a", "a": "u"}


def find_message_errors(messages: list[tuple]) -> list[str | None]:
    """Return the first validation error for each (turn, role, text) message, or None if it is valid."""
    seen, errors = set(), []
    for _, role, text in messages:
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            errors.append("blank")
        elif (role, text) in seen:
            errors.append("duplicate")
        else:
            errors.append(None if non_whitespace[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return errors


def repair_conversation(messages: list[tuple]) -> tuple[int, str, tuple]:
    """Return the cost, edit script and (role, text) messages of the minimum-cost repair.

    Uses dynamic programming, keeping the best path that ends in each role after every message.
    """

    def relax_path(
        paths: dict,
        last_role: str,
        path: tuple,
        cost: int,
        edit: str,
        *new_messages: tuple
    ) -> None:
        candidate = (path[0] + cost, path[1] + edit, path[2] + new_messages)
        paths[last_role] = min(paths.get(last_role, candidate), candidate)

    def expand_with_insertions(paths: dict) -> list[tuple]:
        expanded, frontier = list(paths.items()), list(paths.items())
        for _ in range(2):
            steps = (
                (_ALLOWED_ROLE_TRANSITIONS[last_role][-1], path)
                for last_role, path in frontier
            )
            frontier = [
                (code, (cost + 3, script + "I", (*repaired, (_ROLE_NAMES[code], ""))))
                for code, (cost, script, repaired) in steps
            ]
            expanded += frontier
        return expanded

    paths = {"": (0, "", ())}
    for (_, role, text), error in zip(messages, find_message_errors(messages)):
        next_paths = {}
        penalty = 3 * (error == "truncated")
        for last_role, path in expand_with_insertions(paths):
            relax_path(next_paths, last_role, path, 4, "D")
            for role_code in (
                _ALLOWED_ROLE_TRANSITIONS[last_role]
                if error in (None, "truncated")
                else ""
            ):
                if role[:1] == role_code:
                    relax_path(next_paths, role_code, path, penalty, "K", (role, text))
                if role_code in _ROLE_NAMES:
                    relax_path(
                        next_paths,
                        role_code,
                        path,
                        penalty + 3,
                        "R",
                        (_ROLE_NAMES[role_code], text),
                    )
        paths = next_paths
    return min(
        path
        for last_role, path in expand_with_insertions(paths)
        if last_role in ("", "a")
    )


def build_conversation_report(messages: Iterable[tuple]) -> tuple:
    """Return (gaps, blank, duplicate, truncated, illegal, cost, audit, digest) for unordered (turn, role, text) rows."""
    normalized = ((turn, role or "", text or "") for turn, role, text in messages)
    messages = sorted(
        normalized, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
    )
    turns = {turn for turn, _, _ in messages if turn is not None}
    error_counts = Counter(find_message_errors(messages))
    cost, script, repaired = repair_conversation(messages)
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *(
            error_counts[error_type]
            for error_type in ("blank", "duplicate", "truncated")
        ),
        sum(
            a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(messages)
        ),
        cost,
        script,
        hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )


def group_spelling_variants(
    words: Iterable[str], min_length: int = 7, min_count: int = 2, ratio: float = 10
) -> list[tuple]:
    """Return sorted (word, form, root, n, n_near, form_n) rows.

    Neighbors at edit distance 1 are found by generating every single-character deletion.
    """
    counts = {
        word: n
        for word, n in Counter(words).items()
        if len(word) >= min_length and n >= min_count
    }
    neighbors = defaultdict(set)
    deletion_index = defaultdict(set)
    for word in counts:
        for position in range(len(word)):
            variant = word[:position] + word[position + 1 :]
            deletion_index[position, variant].add(word)
            if variant in counts:
                neighbors[word].add(variant)
                neighbors[variant].add(word)
    for group in deletion_index.values():
        for word in group:
            neighbors[word] |= group - {word}
    top_neighbor = {
        word: min(neighbors[word], key=lambda w: (-counts[w], w))
        for word in counts
        if neighbors[word]
    }
    corrections = {
        word: form
        for word, form in top_neighbor.items()
        if counts[form] >= ratio * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return sorted(
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    )
