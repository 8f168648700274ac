import re
from collections import Counter
from random import Random

import pytest

from dockflow.llm.mixing import apply_mix, plan_mix
from dockflow.llm.queries import source_mix
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import group_rows, records, collect_tuples


def build_skewed_corpus():
    """Build rows with a dominant source, one too small to fill its share, a null source and one with no words."""
    rng = Random(0)
    sources = ["big"] * 300 + ["Tiny"] * 8 + ["é"] * 60 + [None] * 40 + ["c"] * 50
    rows = [("w " * rng.randint(1, 400), source) for source in sources]
    rows += [
        ("long " * 30_000, "c"),
        (None, "blank"),
        *((text, "big") for text in EDGE_CASE_TEXTS),
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(rows)]


def compute_redistributed_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


@pytest.fixture(scope="module")
def mix(spark):
    return plan_mix(
        documents(spark, build_skewed_corpus(), "source"), [5, 2, 1], shards=7
    )


def test_source_totals_approximate_targets_regardless_of_partitioning(spark, tmp_path):
    documents(spark, build_skewed_corpus(), "source").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    word_counts = [
        len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        for _, text, _ in build_skewed_corpus()
    ]
    report_df = source_mix(spark, str(tmp_path))
    by_source = {
        source: rows
        for (source,), rows in group_rows(records(report_df), "source").items()
    }
    sizes = {
        source: sum(word_counts[row["doc_id"]] for row in rows)
        for source, rows in by_source.items()
    }
    assert sum(map(len, by_source.values())) == len(word_counts)
    for source, target in compute_redistributed_targets(sizes).items():
        assert sum(row["taken"] for row in by_source[source]) == pytest.approx(
            target, rel=0.005
        )
        for row in by_source[source]:
            assert (row["size"], row["source_size"]) == (
                word_counts[row["doc_id"]],
                sizes[source],
            )
            assert (
                row["target"] == pytest.approx(target)
                and 0 <= row["taken"] <= 3 * row["size"]
            )

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "5")
    assert collect_tuples(source_mix(other_session, str(tmp_path))) == collect_tuples(
        report_df
    )


def test_quotas_match_sequential_block_allocation(mix):
    targets = dict(
        sorted(
            set(collect_tuples(mix.documents, "source", "target")),
            key=lambda row: (row[0] is None, row[0]),
        )
    )
    allocated = Counter()
    shards = group_rows(records(mix.quotas), "shard")
    totals = [sum(row["blocks"] for row in shards[shard,]) for shard in range(7)]
    assert max(totals) - min(totals) <= 1
    for shard, num_blocks in enumerate(totals):
        previous = allocated.copy()
        for _ in range(num_blocks):
            allocated[
                max(
                    targets,
                    key=lambda source: targets[source] / (2 * allocated[source] + 1),
                )
            ] += 1
        for row in shards[shard,]:
            assert (row["first_block"], row["blocks"]) == (
                previous[row["source"]],
                (allocated - previous)[row["source"]],
            )


def test_pieces_fill_quotas_without_overlap(mix, capsys):
    sources = {doc_id: source for doc_id, _, source in build_skewed_corpus()}
    pieces = records(mix.pieces)
    allocated_words = Counter()
    for doc_pieces in group_rows(pieces, "doc_id", "epoch").values():
        offset = 0
        for piece in sorted(doc_pieces, key=lambda piece: piece["first_word"]):
            assert piece["first_word"] == offset
            offset += piece["words"]
            allocated_words[piece["shard"], sources[piece["doc_id"]]] += piece["words"]
    for quota in records(mix.quotas):
        shortfall = (
            quota["blocks"] * quota["block_words"]
            - allocated_words[quota["shard"], quota["source"]]
        )
        assert shortfall == 0 or (
            quota["shard"] == 6 and 0 < shortfall < quota["block_words"]
        )
    mix.taken().explain()
    assert "Python" not in capsys.readouterr().out


def test_sampling_respects_seed_and_per_source_weights(spark):
    rows = [(n, "one two three four", "abc"[n % 3]) for n in range(88)]
    docs_df = documents(spark, [*rows, rows[0], (None, "it has no id", "a")], "source")
    mixed_dfs = [
        apply_mix(docs_df, plan_mix(docs_df, {"a": 5, "b": 1}, seed=seed))
        for seed in (0, 1)
    ]
    assert mixed_dfs[0].columns == docs_df.columns
    first, second = (
        collect_tuples(mixed_df, "doc_id", "source") for mixed_df in mixed_dfs
    )
    assert (
        Counter(source for _, source in first) == {"a": 75, "b": 15} and first != second
    )


def test_counts_rows_with_duplicate_or_null_ids(spark):
    rows = [
        (None, "a b c", "s"),
        (None, "d", "s"),
        (1, "e f", "s"),
        (1, "e f", "s"),
        (1, "g h", "s"),
        (1, "e f", "t"),
    ]
    docs_df = documents(spark, rows, "source")
    doubled_mix = plan_mix(docs_df, {"s": 5, "t": 1}, share=2, shards=2)
    assert Counter(
        collect_tuples(doubled_mix.taken(), "doc_id", "size", "source_size", "taken")
    ) == {
        (None, 3, 10, 6): 1,
        (None, 1, 10, 2): 1,
        (1, 2, 10, 4): 3,
        (1, 2, 2, 4): 1,
    }
    assert Counter(
        collect_tuples(apply_mix(docs_df, doubled_mix), "doc_id", "text", "source")
    ) == Counter(rows * 2)


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_samples_nothing_from_corpus_without_words(spark, rows):
    sampled_df = plan_mix(documents(spark, rows, "source"), [1]).taken()
    assert collect_tuples(sampled_df, "size", "target", "taken") == [(0, 0.0, 0)] * len(
        rows
    )


def test_small_source_meets_target_without_changing_other_quotas(spark):
    rows = [(n, "w " * 64, "ab"[n % 2]) for n in range(200)]
    baseline_mix = plan_mix(
        documents(spark, rows, "source"), {"a": 5, "b": 3}, shards=4
    )
    extended_mix = plan_mix(
        documents(spark, [*rows, (200, "w " * 4, "c")], "source"),
        {"a": 5, "b": 3, "c": 1},
        shards=4,
    )
    assert collect_tuples(
        extended_mix.quotas.filter("source != 'c'")
    ) == collect_tuples(baseline_mix.quotas)
    assert collect_tuples(
        extended_mix.taken().filter("source = 'c'"), "target", "taken"
    ) == [(12.0, 12)]


def test_breaks_quotient_ties_by_source_order(spark):
    docs_df = documents(
        spark,
        [(n, "w " * 10, source) for n, source in enumerate(["b", None, "a"])],
        "source",
    )
    quotas_df = plan_mix(docs_df, [1], shards=3, block_words=10).quotas
    assert collect_tuples(
        quotas_df.filter("blocks > 0"), "shard", "source", "words"
    ) == [(0, "a", 10), (1, "b", 10), (2, None, 10)]
