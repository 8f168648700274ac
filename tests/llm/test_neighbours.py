import duckdb
import numpy as np
import pyarrow as pa
import pytest

from dockflow.llm.neighbours import (
    LocalSearch,
    split_into_slices,
    route_to_groups,
    top_inner_products,
)
from dockflow.llm.queries import nearest_embeddings
from dockflow.plans.sql import get_sql_path
from tests.llm.corpus import table
from tests.support import collect_tuples


def create_vectors_df(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), vector=pa.list_(pa.int64()))


def brute_force_knn(queries, data, k):
    neighbours = []
    for query_id, query in queries:
        scores = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        ]
        neighbours += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(neighbours)


def test_nearest_embeddings_matches_reference_sql(spark, larger_sample):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{larger_sample}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = conn.sql(get_sql_path(nearest_embeddings).read_text()).fetchall()
    assert (
        collect_tuples(nearest_embeddings(spark, larger_sample))
        == sorted(expected)
        != []
    )


def test_clustered_data_has_low_replication_and_exact_results(spark):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(12, 8))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    points = centroids[rng.integers(12, size=1200)] + rng.normal(0, 4, (1200, 8))
    data = list(enumerate(points.astype(int).tolist()))
    input_dfs = create_vectors_df(spark, data[::2]), create_vectors_df(spark, data)
    grouped_df, replicas_df = route_to_groups(*input_dfs, k=5, group_queries=50)
    assert grouped_df.select(
        "group"
    ).distinct().count() == 12 and replicas_df.count() < 4 * len(data)
    assert collect_tuples(
        top_inner_products(*input_dfs, 5, group_queries=50)
    ) == brute_force_knn(data[::2], data, 5)


def test_replicates_queries_only_to_populated_slices_of_their_group(spark):
    grouped_df = spark.range(2).selectExpr("id AS vec_id", "id AS group")
    replicas_df = spark.range(1000).selectExpr(
        "id AS vec_id", "bigint(id >= 50) AS group"
    )
    queries_df, candidates_df = split_into_slices(
        grouped_df, replicas_df, slice_rows=100
    )
    slice_counts = collect_tuples(candidates_df.groupBy("group", "slice").count())
    assert (
        collect_tuples(queries_df, "group", "slice")
        == [row[:2] for row in slice_counts]
        == [(0, 0), *((1, n) for n in range(10))]
    )
    assert (
        sum(row[2] for row in slice_counts) == 1000
        and max(row[2] for row in slice_counts) < 150
    )


def test_handles_ties_duplicates_and_mixed_dimensions_across_slices(spark, monkeypatch):
    monkeypatch.setattr("dockflow.llm.neighbours._TASK_NUMBERS", 200)
    rng = np.random.default_rng(2)
    points = (
        [[3, -1, 2]] * 100
        + rng.integers(-3, 4, (197, 3)).tolist()
        + [[], [9], [1, 1, 1, 50]]
    )
    data = list(zip(rng.permutation(300).tolist(), points))
    queries = data[::3] + data[-2:]
    result_df = top_inner_products(
        create_vectors_df(spark, queries * 2),
        create_vectors_df(spark, data + data[:20]),
        7,
        group_queries=10,
    )
    assert collect_tuples(result_df) == brute_force_knn(queries, data, 7)


def test_scores_are_exact_beyond_double_precision(spark):
    data = [(n, [2**30, n % 3]) for n in range(6)]
    assert collect_tuples(
        top_inner_products(
            create_vectors_df(spark, data), create_vectors_df(spark, data), 2
        )
    ) == brute_force_knn(data, data, 2)


def test_excludes_invalid_embeddings(spark, tmp_path):
    invalid_vectors = [
        None,
        [None, 1.0],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, -0.0001]),
        (1, [0.5, 1.0]),
        (None, [1.0, 1.0]),
        *zip(range(100, 600, 100), invalid_vectors),
    ]
    embeddings_df = table(
        spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32())
    )
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert collect_tuples(nearest_embeddings(spark, str(tmp_path))) == [
        (0, 1, 1, 1024 * 512 - 1024)
    ]


@pytest.mark.parametrize(("queries", "data"), [([], [(1, [1])]), ([(1, [1])], [])])
def test_returns_no_rows_when_either_input_is_empty(spark, queries, data):
    assert top_inner_products(
        create_vectors_df(spark, queries), create_vectors_df(spark, data)
    ).isEmpty()


def write_embeddings(spark, data_dir, rows):
    embeddings_df = table(
        spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32())
    )
    embeddings_df.write.parquet(str(data_dir / "embeddings.parquet"))
    return str(data_dir)


def test_includes_large_norm_vectors_when_scores_fit_int64(spark, tmp_path):
    rows = [(0, [1.0, 0.0]), (1, [3e6, 0.0]), (2, [0.5, 0.0]), (3, [0.25, 2.0**52])]
    actual = collect_tuples(
        nearest_embeddings(spark, write_embeddings(spark, tmp_path, rows)),
        "rank",
        "vec_id",
        "score",
    )
    assert actual == [(1, 1, 3_000_000 * 2**20), (2, 2, 2**19), (3, 3, 2**18)]


@pytest.mark.parametrize("component", [3e38, 2.0**50])
def test_raises_when_value_or_score_overflows_int64(spark, tmp_path, component):
    with pytest.raises(Exception, match="doesn't fit 64 bits"):
        collect_tuples(
            nearest_embeddings(
                spark, write_embeddings(spark, tmp_path, [(0, [1.0]), (1, [component])])
            )
        )


def test_local_search_prunes_most_inner_products_on_clustered_data():
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(40, 16))
    cells = rng.integers(40, size=2000)
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    points = centroids[cells] + rng.normal(0, 9, (2000, 16))
    data = list(enumerate(points.astype(int).tolist()))
    candidates = pa.table(
        {"vec_id": range(2000), "vector": [vector for _, vector in data], "cell": cells}
    )
    search = LocalSearch(candidates, 16)
    actual = sorted(
        tuple(row.values()) for row in search.top(candidates[:60], 5).to_pylist()
    )
    assert {
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_knn(data[:60], data, 5)
    } <= set(actual)
    assert search.products < 0.05 * 60 * 2000


def test_merges_groups_when_bounds_prune_nothing(spark):
    data = list(
        enumerate(np.random.default_rng(4).integers(-99, 99, (400, 32)).tolist())
    )
    input_dfs = create_vectors_df(spark, data[::2]), create_vectors_df(spark, data)
    assert route_to_groups(*input_dfs, k=3, group_queries=20)[1].count() == len(data)
    assert collect_tuples(
        top_inner_products(*input_dfs, 3, group_queries=20)
    ) == brute_force_knn(data[::2], data, 3)
