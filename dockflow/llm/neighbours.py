"""Exact top-k inner product search, implemented as a Voronoi k-nearest-neighbour join (Lu, Shen, Chen and Ooi, 2012).

An extra coordinate maps all data vectors onto a sphere, where a higher inner product means a shorter distance
(Bachrach et al., 2014). Pivots partition that space into Voronoi cells. Per-cell statistics bound the distance from
a pivot to its queries' neighbours, so data is replicated only to the groups of cells that may need it. Each group is
searched locally, pruning the cells that can't improve a query's current top k.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.runtime import broadcast_if_small, materialize

_MAX_PIVOTS = 1024
_QUERIES_PER_PIVOT = 16
_SAMPLE_PER_PIVOT = 8
# Vector components per task: the target for data vectors and the upper limit for query vectors.
_TASK_NUMBERS = 2**22
# Rows per bounding ball (pruned and scored as one block), and queries per search batch.
_BALL_ROWS, _QUERIES_AT_ONCE = 256, 2048
# Distances on the unit sphere are accurate to about 1e-8, so every bound is padded by a much larger margin.
_ROUNDING_TOLERANCE = 1e-5
_RESULT_SCHEMA = "query_id long, vec_id long, score decimal(38, 0)"


@dataclass(frozen=True)
class _SphereTransform:
    """Maps vectors onto a unit sphere with one extra dimension. ``radius`` is the largest data vector norm."""

    dimensions: int
    radius: float

    def of_data(self, vectors: pa.Array) -> np.ndarray:
        points = _to_matrix(vectors, self.dimensions) / self.radius
        return np.column_stack(
            [points, np.sqrt(np.maximum(1 - (points**2).sum(axis=1), 0))]
        )

    def of_queries(self, vectors: pa.Array) -> np.ndarray:
        points = np.column_stack(
            [_to_matrix(vectors, self.dimensions), np.zeros(len(vectors))]
        )
        return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)


def quantize(embedding: Column, scale: int = 1024) -> Column:
    """Quantize each component to floor(scale * x). Null and non-finite values give null; 64-bit overflow raises."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        overflow = F.raise_error(
            F.format_string(
                "the component %s doesn't fit 64 bits when it is scaled", value
            )
        )
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled)).when(
            F.abs(value) < math.inf, overflow
        )

    return F.transform(embedding, quantize_component)


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int = 10,
    *,
    group_queries: int = 2048,
    seed: int = 0
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as (query_id, rank, vec_id, score), with 1-based ranks.

    Both inputs have vec_id and an integer ``vector``. Self-matches are excluded, and ties go to the smaller id.
    Shorter vectors are zero-padded. Rows with a null id, vector or component are dropped, and duplicate ids keep
    the smallest vector. The result is empty if either input is. A returned score that overflows 64 bits fails the job.
    """
    if k < 1 or group_queries < 1:
        raise ValueError("k and group_queries must be positive")
    queries = materialize(_filter_valid_vectors(queries))
    data = materialize(_filter_valid_vectors(data))
    dimensions = data.agg(F.max(F.size("vector"))).first()[0] or 1
    grouped_queries, replicas = route_to_groups(queries, data, k, group_queries, seed)

    def search_slice(query_table: pa.Table, data_table: pa.Table) -> pa.Table:
        return LocalSearch(data_table, dimensions).top(query_table, k)

    query_slices, data_slices = split_into_slices(
        grouped_queries, replicas, max(_TASK_NUMBERS // dimensions, 1)
    )
    candidates = (
        query_slices.groupBy("group", "slice")
        .cogroup(data_slices.groupBy("group", "slice"))
        .applyInArrow(search_slice, _RESULT_SCHEMA)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    top_k = candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
    overflow = F.raise_error(
        F.format_string(
            "the score of %d with %d doesn't fit 64 bits", "query_id", "vec_id"
        )
    )
    return top_k.withColumn(
        "score", F.coalesce(F.col("score").try_cast("long"), overflow)
    )


def route_to_groups(
    queries: DataFrame, data: DataFrame, k: int, group_queries: int, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Assign each query a ``group``, and replicate each data row to every group whose results may include it.

    Groups hold about ``group_queries`` queries each: neighbouring cells share a group, and a skewed cell is split
    across several. If the average row would still go to most groups, groups are merged until their queries fill a
    task, which reduces replication. Only the pivots and k + 1 distances per pivot are collected to the driver.
    """
    dimensions, max_squared_norm = data.agg(
        F.max(F.size("vector")), F.max(_squared_norm())
    ).first()
    sphere = _SphereTransform(dimensions or 1, math.sqrt(max_squared_norm or 1))
    pivots = _choose_pivots(queries, sphere, seed)
    assigned_queries = _assign_cells(queries, sphere.of_queries, pivots)
    cell_sizes = np.zeros(len(pivots), np.int64)
    cell_radii = np.zeros(len(pivots))
    for cell, size, radius in (
        assigned_queries.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        cell_sizes[cell], cell_radii[cell] = size, radius
    # A query is within the cell radius of its pivot, so its neighbours are within that radius plus the pivot's bound.
    # The bound uses k + 1 rows because one of them may be the query itself.
    bounds = _enclosing_distances(
        _assign_cells(data, sphere.of_data, pivots), pivots, k + 1
    )
    search_radii = np.where(
        cell_sizes > 0, 2 * cell_radii + bounds + _ROUNDING_TOLERANCE, -1
    )
    cell_ends = cell_sizes.cumsum()
    cell_starts = cell_ends - cell_sizes
    group_starts = np.arange(0, cell_ends[-1], group_queries)
    cell_group_mask = (
        (cell_ends[:, None] > group_starts)
        & (cell_starts[:, None] < group_starts + group_queries)
    ).astype(np.float32)

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = 1 + _TASK_NUMBERS // max(len(group_starts), len(pivots))
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            distances = _pairwise_distances(sphere.of_data(chunk["vector"]), pivots)
            row_indices, group_ids = np.nonzero(
                (distances <= search_radii) @ cell_group_mask
            )
            groups = pa.ListArray.from_arrays(
                row_indices.searchsorted(np.arange(len(chunk) + 1)), group_ids
            )
            yield chunk.append_column(
                "cell", pa.array(distances.argmin(axis=1))
            ).append_column("groups", groups)

    schema = "vec_id long, vector array<long>, cell long, groups array<long>"
    routed_data = materialize(
        data.select("vec_id", "vector").mapInArrow(route_batches, schema)
    )
    avg_replicas = routed_data.agg(F.avg(F.size("groups"))).first()[0] or 0
    merge_factor = (
        max(_TASK_NUMBERS // sphere.dimensions // group_queries, 1)
        if 2 * avg_replicas > len(group_starts)
        else 1
    )
    cell = F.col("cell")
    position = F.lit(cell_starts)[cell] + F.pmod(
        F.xxhash64("vec_id"), F.lit(cell_sizes)[cell]
    )
    groups = F.array_distinct(
        F.transform("groups", lambda group: F.floor(group / merge_factor))
    )
    return (
        assigned_queries.select(
            "vec_id",
            "vector",
            F.floor(position / (group_queries * merge_factor)).alias("group"),
        ),
        routed_data.select(
            "vec_id", "vector", "cell", F.explode(groups).alias("group")
        ),
    )


def split_into_slices(
    grouped_queries: DataFrame, replicas: DataFrame, slice_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Hash each group's data into slices of about ``slice_rows`` rows, and replicate its queries to every ``slice``.

    This keeps skewed cells and weak pruning from overloading a task. The slice count depends only on the group's own
    data, so queries are not replicated at all where pruning is effective, regardless of table size.
    """
    slice_counts = broadcast_if_small(
        replicas.groupBy("group").agg(F.ceil(F.count("*") / slice_rows).alias("slices"))
    )
    query_slices = grouped_queries.join(slice_counts, "group").withColumn(
        "slice", F.expr("explode(sequence(0L, slices - 1))")
    )
    data_slices = replicas.join(slice_counts, "group").withColumn(
        "slice", F.pmod(F.xxhash64("vec_id"), F.col("slices"))
    )
    return query_slices.drop("slices"), data_slices.drop("slices")


class LocalSearch:
    """Exact search over one task's rows (vec_id, vector, cell). ``products`` counts the inner products computed.

    Each cell is split into bounding balls. A row's score is at most the score of its ball's centre plus the radius
    times the query norm. Each query scans the ball with the highest bound first, then prunes the balls that can't
    improve its current top k.
    """

    def __init__(self, data_table: pa.Table, dimensions: int):
        data_table = data_table.sort_by(
            [("cell", "ascending"), ("vec_id", "ascending")]
        )
        self._ids = data_table["vec_id"].to_numpy()
        self._data = _to_matrix(data_table["vector"].combine_chunks(), dimensions)
        cell_ranges = pairwise(
            [
                *np.unique(data_table["cell"].to_numpy(), return_index=True)[1],
                len(data_table),
            ]
        )
        self._balls = [
            slice(i, min(i + _BALL_ROWS, end))
            for start, end in cell_ranges
            for i in range(start, end, _BALL_ROWS)
        ]
        self._centres = np.array(
            [self._data[ball].mean(axis=0) for ball in self._balls]
        ).reshape(-1, dimensions)
        radii = [
            np.linalg.norm(self._data[b] - centre, axis=1).max()
            for b, centre in zip(self._balls, self._centres)
        ]
        self._radii = np.array(radii) * (
            1 + _ROUNDING_TOLERANCE
        ) + _ROUNDING_TOLERANCE * np.linalg.norm(self._centres, axis=1)
        self.products = 0

    def top(self, query_table: pa.Table, k: int) -> pa.Table:
        """Return each query's top k + 1 rows, with any self-match removed."""
        query_ids = query_table["vec_id"].to_numpy()
        results = []
        queries = _to_matrix(
            query_table["vector"].combine_chunks(), self._data.shape[1]
        )
        for start in range(0, len(queries) if self._balls else 0, _QUERIES_AT_ONCE):
            batch = slice(start, start + _QUERIES_AT_ONCE)
            for query_id, ids, scores in zip(
                query_ids[batch].tolist(), *self._best(queries[batch], k + 1)
            ):
                not_self = ids != query_id
                results += zip(
                    repeat(query_id),
                    ids[not_self].tolist(),
                    map(_to_clamped_decimal, scores[not_self]),
                )
        schema = pa.schema(
            {
                "query_id": pa.int64(),
                "vec_id": pa.int64(),
                "score": pa.decimal128(38, 0),
            }
        )
        return pa.table(list(map(list, zip(*results))) or [[], [], []], schema=schema)

    def _best(self, queries: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
        upper_bounds = (
            queries @ self._centres.T
            + np.linalg.norm(queries, axis=1)[:, None] * self._radii
        )
        max_abs_score = max(
            int(np.abs(queries).max())
            * int(np.abs(self._data).max())
            * queries.shape[1],
            1,
        )
        # Floating point is by far the fastest option, and is exact as long as every sum stays below 2**53.
        dtype = (
            float
            if max_abs_score < 2**52
            else np.int64 if max_abs_score < 2**62 else object
        )
        queries, shape = queries.astype(dtype), (
            len(queries),
            min(limit, len(self._ids)),
        )
        scores = np.full(shape, -2 * max_abs_score, dtype)
        ids = np.zeros(shape, np.int64)

        def scan_ball(ball: slice, query_indices: np.ndarray) -> None:
            new_scores = queries[query_indices] @ self._data[ball].astype(dtype).T
            new_ids = self._ids[ball]
            self.products += new_scores.size
            cutoff = scores[query_indices, -1:]
            cutoff_id = ids[query_indices, -1:]
            is_improved = (
                (new_scores > cutoff) | ((new_scores == cutoff) & (new_ids < cutoff_id))
            ).any(axis=1)
            to_update = query_indices[is_improved]
            new_ids = np.tile(new_ids, (is_improved.sum(), 1))
            merged = np.hstack([scores[to_update], new_scores[is_improved]]), np.hstack(
                [ids[to_update], new_ids]
            )
            order = np.lexsort((merged[1], -merged[0]))[:, : shape[1]]
            scores[to_update], ids[to_update] = (
                np.take_along_axis(values, order, axis=1) for values in merged
            )

        best_balls = upper_bounds.argmax(axis=1)
        for i in np.unique(best_balls):
            scan_ball(self._balls[i], np.flatnonzero(best_balls == i))
        for i, ball in enumerate(self._balls):
            scan_ball(
                ball,
                np.flatnonzero(
                    (upper_bounds[:, i] >= scores[:, -1]) & (best_balls != i)
                ),
            )
        return ids, scores


def _to_clamped_decimal(score: float) -> Decimal:
    """Clamp a score to fit 38 digits. A clamped value still exceeds 64 bits, so the overflow remains detectable."""
    return Decimal(max(-(10**37), min(int(score), 10**37)))


def _squared_norm() -> Column:
    return F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return (
        vectors.select(
            F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
        )
        .filter(F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _choose_pivots(
    queries: DataFrame, sphere: _SphereTransform, seed: int
) -> np.ndarray:
    """Return k-means centroids of a bounded query sample, ordered so that consecutive pivots are close together."""
    num_pivots = min(_MAX_PIVOTS, math.ceil(queries.count() / _QUERIES_PER_PIVOT))
    if num_pivots == 0:
        return np.zeros((1, sphere.dimensions + 1))
    sampled_queries = queries.orderBy(F.xxhash64(F.lit(seed), "vec_id")).limit(
        num_pivots * _SAMPLE_PER_PIVOT
    )
    sample = sphere.of_queries(sampled_queries.toArrow()["vector"].combine_chunks())
    pivots = sample[:num_pivots].copy()
    for _ in range(4):
        cells = _pairwise_distances(sample, pivots).argmin(axis=1)
        for cell in np.unique(cells):
            pivots[cell] = sample[cells == cell].mean(axis=0)
    distances = _pairwise_distances(pivots, pivots)
    order = [0]
    while len(order) < num_pivots:
        distances[:, order[-1]] = np.inf
        order.append(distances[order[-1]].argmin())
    return pivots[order]


def _assign_cells(
    vectors: DataFrame, to_sphere: Callable[[pa.Array], np.ndarray], pivots: np.ndarray
) -> DataFrame:
    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = _pairwise_distances(to_sphere(batch["vector"]), pivots)
            with_cell = batch.append_column("cell", pa.array(distances.argmin(axis=1)))
            yield with_cell.append_column("distance", pa.array(distances.min(axis=1)))

    schema = "vec_id long, vector array<long>, cell long, distance double"
    return vectors.select("vec_id", "vector").mapInArrow(assign_batches, schema)


def _enclosing_distances(
    assigned_data: DataFrame, pivots: np.ndarray, n: int
) -> np.ndarray:
    """Return a radius per pivot that encloses at least ``n`` data rows, using each cell's rows nearest its pivot."""
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
    nearest = (
        assigned_data.select("cell", rank.alias("place"), "distance")
        .filter(F.col("place") <= n)
        .toArrow()
    )
    if len(nearest) < n:
        return np.full(len(pivots), np.inf)
    cells = nearest["cell"].to_numpy()
    distances = nearest["distance"].to_numpy()
    return np.array(
        [
            np.partition(row[cells] + distances, n - 1)[n - 1]
            for row in _pairwise_distances(pivots, pivots)
        ]
    )


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Return a matrix with one row per vector, truncated or zero-padded to ``dimensions`` columns."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(dimensions, lengths.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared = (
        (points**2).sum(axis=1, keepdims=True)
        - 2 * points @ pivots.T
        + (pivots**2).sum(axis=1)
    )
    return np.sqrt(np.maximum(squared, 0))
