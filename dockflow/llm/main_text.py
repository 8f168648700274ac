"""Extract the main content of a web page using tag-path ratios (Wu, Li, Hu and Wu, 2013).

Main content is long, well punctuated and concentrated on a few tag paths, while boilerplate is fragmented across many.
Text length and punctuation are aggregated per path, fused into one score, smoothed over related paths and thresholded.
Roles inferred from tags and names only weight the score, so a misleading name cannot exclude the article.
"""

import re
from collections import defaultdict
from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from dockflow.llm.html_blocks import Page, Role, TagPath

_PUNCTUATION_PATTERN = re.compile("[.,;:!?…。，、；：！？،؟।]")
_MAX_LINK_DENSITY = 0.8
# Weight of a path's per-block averages in the fused score. Its totals get the remaining weight.
_PER_BLOCK_WEIGHT = 0.8
# Score multiplier for all paths through an element with the given role.
_ROLE_WEIGHTS = {Role.HIDDEN: 0.0, Role.FURNITURE: 0.03, Role.DOUBTFUL: 0.8}
# Score multipliers outside the page's main element or sole article, when it does and does not contain a headline.
_OUTSIDE_HEADED, _OUTSIDE_UNHEADED = 0.05, 0.4
# Minimum score multiplier inside repeated containers, such as posts and teasers.
_REPEAT_PENALTY = 0.5
# Multiplier applied per level when a score propagates above its own container.
_DECAY = 0.2
# Elements that only ever hold part of an article, and containers whose direct text is not credited to their parent.
_CONTENT_PART_TAGS = frozenset(
    "blockquote dd dl figure li ol p section table tbody thead tr ul".split()
)
_CONTAINER_TAGS = frozenset("article div main td".split())
# Score of one letter on a plain path. Boilerplate scoring less is never extracted, even if there is no other content.
_MIN_SCORE = 1.0
# Approximate score of one short sentence.
_SENTENCE_SCORE = 10.0


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return page_id, url and the extracted ``text`` for each row of ``pages`` (page_id, url, html), without a shuffle.

    Applies ``main_text`` to the full page. Null pages and pages without content yield an empty string.
    The output has one row per input row, including duplicates, so empty input yields no rows.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array(
                [main_text(html.as_py() or "", threshold) for html in batch["html"]],
                pa.string(),
            )
            yield batch.drop_columns("html").append_column("text", texts)

    return pages.selectExpr(
        "bigint(page_id)", "string(url)", "string(html)"
    ).mapInArrow(extract_batches, "page_id long, url string, text string")


def main_text(html: str, threshold: float = 0.5) -> str:
    """Concatenate, in document order, all blocks whose path scores at least ``threshold`` times the best score.

    Character references are decoded and whitespace is collapsed. Hidden text and link lists score 0.
    """
    page = Page(html)
    ratios = _compute_fused_ratios(page)
    scores = _weighted(page, ratios, ())
    if all(
        path.in_furniture and not path.declared_content and scores[path] < _MIN_SCORE
        for path in scores
    ):
        return ""
    # The best path and its ancestors contain the article regardless of their names, so rescore without their penalties.
    scores = _weighted(
        page, ratios, set(_walk_to_root(_select_best_path(ratios, scores)))
    )
    smoothed = _smooth_scores(page, scores)
    cutoff = threshold * max(scores.values())
    return " ".join(
        text
        for text, _, path in page.blocks
        if path in scores and 0 < smoothed[path] >= cutoff
    )


def _compute_fused_ratios(page: Page) -> dict[TagPath, float]:
    """Score each path by a geometric mean of its non-link text length and punctuation count, total and per block."""
    totals = defaultdict(lambda: (0, 0, 0, 1))
    for text, link_chars, path in page.blocks:
        num_blocks, length, link_length, num_punct = totals[path]
        totals[path] = (
            num_blocks + 1,
            length + len(text),
            link_length + link_chars,
            num_punct + len(_PUNCTUATION_PATTERN.findall(text)),
        )
    return {
        path: ((length - link_length) * num_punct) ** 0.5
        / num_blocks**_PER_BLOCK_WEIGHT
        for path, (num_blocks, length, link_length, num_punct) in totals.items()
        if link_length < _MAX_LINK_DENSITY * length
        or (path.tag == "h1" and path.declared_content)
    }


def _weighted(
    page: Page, ratios: dict[TagPath, float], exempt_paths: Collection[TagPath]
) -> dict[TagPath, float]:
    """Multiply each ratio by the element weights along its path, skipping visible elements in ``exempt_paths``."""
    root, *paths = page.paths.values()
    weights, main_paths = {root: 1.0}, set()
    for path in paths:
        repeat_weight = (
            max(path.elements**-0.5, _REPEAT_PENALTY)
            if path.tag in _CONTAINER_TAGS
            else 1
        )
        element_weight = _ROLE_WEIGHTS.get(path.role, 1) * repeat_weight
        weights[path] = weights[path.parent] * (
            1 if element_weight and path in exempt_paths else element_weight
        )
        if path.parent in main_paths or (
            path.tag in ("main", "article") and path.elements == 1
        ):
            main_paths.add(path)
    outside_weight = (
        _OUTSIDE_HEADED
        if any(path.tag == "h1" for path in main_paths)
        else _OUTSIDE_UNHEADED if main_paths else 1
    )
    return {
        path: ratio * weights[path] * (1 if path in main_paths else outside_weight)
        for path, ratio in ratios.items()
    }


def _select_best_path(
    ratios: dict[TagPath, float], scores: dict[TagPath, float]
) -> TagPath:
    """Return the top-scoring path. If it is not declared as content, prefer the best path with full sentences."""
    best_path = max(scores, key=scores.get)
    sentence_paths = (
        path
        for path in scores
        if ratios[path] >= _SENTENCE_SCORE and scores[path] >= _MIN_SCORE
    )
    return (
        best_path
        if best_path.declared_content
        else max(sentence_paths, key=scores.get, default=best_path)
    )


def _walk_to_root(path: TagPath | None) -> Iterator[TagPath]:
    while path:
        yield path
        path = path.parent


def _smooth_scores(page: Page, scores: dict[TagPath, float]) -> dict[TagPath, float]:
    """Propagate high scores to nearby paths: in full within a container, and with decay for each level above it.

    No decay applies inside an article or when propagating to a headline. This preserves introductions, lists and
    one-word paragraphs among long paragraphs. Boilerplate is barely boosted, and DOUBTFUL elements only halfway.
    """
    root, *paths = page.paths.values()
    smoothed = {path: scores.get(path, 0.0) for path in (root, *paths)}
    subtree_max = smoothed.copy()
    for path in reversed(paths):
        if path.role is Role.ARTICLE:
            smoothed[path] = subtree_max[path]
        direct_score = 0 if path.tag in _CONTAINER_TAGS else scores.get(path, 0)
        smoothed[path.parent] = max(
            smoothed[path.parent],
            smoothed[path] * (1 if path.tag in _CONTENT_PART_TAGS else _DECAY),
            direct_score,
        )
        subtree_max[path.parent] = max(
            subtree_max[path.parent],
            subtree_max[path] * (_DECAY if path.tag == "article" else 1),
        )
    for path in paths:
        heading_scope = (
            path.parent.parent
            if path.parent.tag == "header" and not path.in_furniture
            else path.parent
        )
        inherited = max(
            smoothed[path.parent], subtree_max[heading_scope] if path.tag == "h1" else 0
        )
        geometric_mean = (inherited * subtree_max[path]) ** 0.5
        weighted = inherited * _ROLE_WEIGHTS.get(path.role, 1)
        smoothed[path] = max(
            smoothed[path], geometric_mean if path.role is Role.DOUBTFUL else weighted
        )
    return smoothed
