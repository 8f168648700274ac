"""Minimum-cost conversation repair using weighted CYK parsing (Aho and Peterson, 1972).

A well-formed conversation is either empty or an optional system message followed by user/assistant pairs.
The grammar is in Chomsky normal form. Each nonterminal is a well-formed fragment, named by the initials of its first
and last roles; ``EMPTY`` is a fragment whose messages are all deleted. A terminal rule keeps a message, reassigns its
role or deletes it. A binary rule concatenates two fragments if the role transition between them is valid.

Each message is encoded as a *symbol*: s, u or a for its role or o for any other role, uppercase if it is truncated,
or ``UNUSABLE`` if it must be deleted. A *cell* maps each nonterminal that derives a span of symbols to its minimum
(cost, edit script). An edit script is the sequence of the edits' initials.

Insertions are attributed to the following message. As a result, no edit script for a span is a prefix of another, so
the minimum script for a span is the concatenation of the minimum scripts for its parts.
"""

from collections.abc import Iterable, Sequence
from itertools import batched

Cell = dict[str, tuple[int, str]]

# The (cost, initial) of each edit, and the penalty for retaining a truncated message.
KEEP = (0, "K")
REROLE = (3, "R")
DELETE = (4, "D")
INSERT = (3, "I")
TRUNCATION_COST = 3
# Valid role transitions, as pairs of role initials.
LEGAL_PAIRS = ("su", "ua", "au")
UNUSABLE = "x"
EMPTY = ""

_FRAGMENTS = ("ss", "su", "sa", "uu", "ua", "au", "aa")
_CONVERSATIONS = (EMPTY, "sa", "ua")
_BINARY_RULES = (
    *(
        (a[0] + b[1], a, b)
        for a in _FRAGMENTS
        for b in _FRAGMENTS
        if a[1] + b[0] in LEGAL_PAIRS
    ),
    *((fragment, EMPTY, fragment) for fragment in _FRAGMENTS),
    *((fragment, fragment, EMPTY) for fragment in (*_FRAGMENTS, EMPTY)),
)
# Filling a chart takes time cubic in its width.
_CHART_WIDTH = 16
_CELL_CACHE_SIZE = 50_000


class Parser:
    """CYK chart parser. A cell depends only on the symbols in its span, so cells are cached across conversations."""

    def __init__(self, chart_width: int = _CHART_WIDTH):
        self._chart_width = chart_width
        self._chart: dict[str, Cell] = {}

    def cell(self, symbols: str) -> Cell:
        """Return the cell spanning all symbols. Input longer than the chart width is parsed as adjacent spans."""
        return join_spans(
            [
                self._fill_chart("".join(span))
                for span in batched(symbols, self._chart_width)
            ]
        )

    def _fill_chart(self, symbols: str) -> Cell:
        chart = self._chart
        if symbols in chart:
            return chart[symbols]
        if len(chart) > _CELL_CACHE_SIZE:
            chart.clear()
        for length in range(1, len(symbols) + 1):
            for span in (
                symbols[start : start + length]
                for start in range(len(symbols) - length + 1)
            ):
                if span not in chart:
                    splits = (
                        (chart[span[:i]], chart[span[i:]]) for i in range(1, length)
                    )
                    chart[span] = _insertion_closure(
                        _apply_binary_rules(splits)
                        if length > 1
                        else _terminal_cell(span)
                    )
        return chart[symbols]


def join_spans(cells: Sequence[Cell]) -> Cell:
    """Merge the cells of adjacent spans pairwise into a single cell.

    The grammar can split a fragment between any two messages, so the result is independent of the split points.
    """
    while len(cells) > 1:
        cells = [
            _apply_binary_rules([pair]) if len(pair) == 2 else pair[0]
            for pair in batched(cells, 2)
        ]
    return cells[0] if cells else {EMPTY: (0, "")}


def best_edit_script(cell: Cell) -> str:
    """Return the minimum-cost edit script for a full conversation's cell, breaking ties by ASCII order."""
    final_cell = _apply_binary_rules([(cell, _insertion_closure({EMPTY: (0, "")}))])
    return min(final_cell[name] for name in _CONVERSATIONS if name in final_cell)[1]


def _terminal_cell(symbol: str) -> Cell:
    if symbol == UNUSABLE:
        return {EMPTY: DELETE}
    edits = {"uu": REROLE, "aa": REROLE, symbol.lower() * 2: KEEP}
    penalty = TRUNCATION_COST * symbol.isupper()
    retained = {
        name: (cost + penalty, script)
        for name, (cost, script) in edits.items()
        if name in _FRAGMENTS
    }
    return {EMPTY: DELETE, **retained}


def _apply_binary_rules(
    splits: Iterable[tuple[Cell, Cell]], initial: Cell | None = None
) -> Cell:
    """Apply binary rules to (left, right) cells, keeping each nonterminal's minimum entry, starting from ``initial``."""
    cell = dict(initial or {})
    for left, right in splits:
        for parent, left_child, right_child in _BINARY_RULES:
            if left_child in left and right_child in right:
                entry = (
                    left[left_child][0] + right[right_child][0],
                    left[left_child][1] + right[right_child][1],
                )
                if parent not in cell or entry < cell[parent]:
                    cell[parent] = entry
    return cell


def _insertion_closure(cell: Cell) -> Cell:
    """Return the closure of a cell under inserting an empty message before its span."""
    while (
        updated := _apply_binary_rules([({"uu": INSERT, "aa": INSERT}, cell)], cell)
    ) != cell:
        cell = updated
    return cell
