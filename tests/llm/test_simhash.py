import re
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
import xxhash

from dockflow.llm.components import connected_components
from dockflow.llm.queries import near_duplicate_groups
from dockflow.llm.simhash import (
    find_similar_fingerprints,
    drop_near_duplicates,
    near_duplicates,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, table
from tests.support import read_table_rows, collect_tuples


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def test_groups_match_all_pairs_comparison(spark, sample, tmp_path):
    similar_texts = [prose(7, 600) + " and more" * n for n in range(12)]
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 70_000),
        *similar_texts,
        *(row["text"] for row in read_table_rows(sample, "documents")),
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    hashes, group_ids = [reference_simhash(text) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        if distance(hashes[a], hashes[b]) <= 2:
            canonical_id, merged_id = sorted((group_ids[a], group_ids[b]))
            group_ids = [
                canonical_id if group_id == merged_id else group_id
                for group_id in group_ids
            ]
    assert len(set(group_ids)) < len(set(hashes))
    assert collect_tuples(near_duplicate_groups(spark, str(tmp_path))) == [
        (doc_id, f"{hashes[doc_id]:016x}", group_ids[doc_id])
        for doc_id in range(len(texts))
    ]


@pytest.mark.parametrize(
    ("max_distance", "bucket_limit"), [(0, 512), (1, 2), (2, 40), (3, 512)]
)
def test_finds_all_similar_pairs_in_skewed_buckets(spark, max_distance, bucket_limit):
    rng = Random(1)
    base_hashes = [rng.getrandbits(64) for _ in range(2)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        for _ in range(500)
    )
    fingerprints = sorted(
        {(rng.choice(base_hashes) ^ mask) - 2**63 for mask in flip_masks}
    )
    pairs_df = find_similar_fingerprints(
        table(spark, zip(fingerprints), fingerprint=pa.int64()),
        max_distance,
        bucket_limit,
    )
    assert collect_tuples(pairs_df.distinct()) == [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    ]


@pytest.mark.parametrize("task_links", [0, 20, 1000])
def test_finds_connected_components_of_chain_and_star_graphs(spark, task_links):
    edges = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 200)]
    labels = dict(
        collect_tuples(
            connected_components(
                table(spark, edges, a=pa.int64(), b=pa.int64()), task_links
            )
        )
    )
    assert labels == {
        **dict.fromkeys(range(41), labels[0]),
        **dict.fromkeys(range(100, 200), labels[100]),
    }
    assert labels[0] != labels[100]


def test_keeps_one_row_per_near_duplicate_group(spark):
    rows = [
        (5, prose(1)),
        (3, prose(1).upper()),
        (8, prose(2)),
        (8, prose(2)),
        (None, prose(2)),
        (9, None),
        (10, ""),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and collect_tuples(
        deduplicated_df, "doc_id"
    ) == [(3,), (8,), (9,)]


def test_keeps_distinct_texts_with_duplicate_or_null_ids(spark):
    distinct_rows = [
        (None, prose(1)),
        (None, prose(2)),
        (1, prose(3)),
        (7, prose(4)),
        (7, prose(5)),
    ]
    duplicate_rows = [(None, prose(1)), (7, prose(3)), (9, prose(5))]
    actual = collect_tuples(
        drop_near_duplicates(documents(spark, distinct_rows + duplicate_rows)),
        "doc_id",
        "text",
    )
    assert len(actual) == len(distinct_rows) and set(actual) == set(distinct_rows)


def test_texts_are_shuffled_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    deduplicated_df = drop_near_duplicates(
        documents(session, [(1, prose(1)), (2, prose(2))])
    )
    # One Exchange shuffles the texts; the other shuffles the keys of the rows to keep.
    assert (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 2
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicates(documents(spark, [])).isEmpty()
