import zlib
from collections import Counter
from random import Random

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from dockflow.llm.queries import document_shards
from dockflow.llm.sharding import assign_shards, jump_consistent_hash
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, table
from tests.support import group_rows, records, collect_tuples


def jump(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_jump_consistent_hash_matches_published_algorithm(spark):
    rng = Random(0)
    shard_counts = [1, 2, 24, 1000, 2**31 - 1]
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(300)),
    ]
    shards_df = table(spark, zip(keys), key=pa.int64()).select(
        "key", *(jump_consistent_hash(F.col("key"), n) for n in shard_counts)
    )
    assert sorted(map(tuple, shards_df.collect())) == sorted(
        (key, *(jump(key, n) for n in shard_counts)) for key in keys
    )


def test_adding_shard_moves_proportional_share_to_new_shard_only(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, prose(0, 100_000), *["copy"] * 5000]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report_df = document_shards(spark, str(tmp_path))
    rows = records(report_df)
    assert sorted((row["doc_id"], row["size"], row["text_crc32"]) for row in rows) == [
        (n, len(content) + 8, zlib.crc32(content))
        for n, content in enumerate((text or "").encode() for text in texts)
    ]
    for row in rows:
        key = xxhash.xxh64_intdigest(row["doc_id"].to_bytes(8, "little"), 42)
        assert (row["shard"], row["grown_shard"]) == (jump(key, 24), jump(key, 25))
    reassigned_counts = Counter(
        row["grown_shard"] for row in rows if row["grown_shard"] != row["shard"]
    )
    assert reassigned_counts.keys() == {24} and reassigned_counts[24] == pytest.approx(
        len(rows) / 25, rel=0.2
    )
    for shard_rows in group_rows(rows, "shard").values():
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        assert len(shard_rows) == pytest.approx(len(rows) / 24, rel=0.25)

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "11")
    assert collect_tuples(
        document_shards(other_session, str(tmp_path))
    ) == collect_tuples(report_df)


def test_preserves_rows_with_null_or_duplicate_keys(spark, capsys):
    docs_df = documents(
        spark, [(None, "a"), (None, "b"), (7, "c"), (7, "c")]
    ).withColumn("slot", F.lit("taken"))
    sharded_df = assign_shards(docs_df, 1)
    assert collect_tuples(sharded_df, "slot", "score") == [
        (slot, "extra") for slot in range(4)
    ]
    assert assign_shards(documents(spark, []), 5).isEmpty()
    sharded_df.explain()
    assert "Python" not in capsys.readouterr().out
