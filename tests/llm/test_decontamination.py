import hashlib
import re
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dockflow.llm import phrase_index
from dockflow.llm.decontamination import benchmark_overlap, drop_contaminated
from dockflow.llm.phrase_index import SearchJoin, find_phrases, read_index, write_index
from dockflow.llm.queries import benchmark_contamination
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, table
from tests.support import read_table_rows, collect_tuples


def words_of(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def items(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def find_earliest_match_end(words, start, phrase):
    if not phrase or words[start] != phrase[0]:
        return None
    end = start
    for word in phrase:
        if word not in words[end:]:
            return None
        end = words.index(word, end) + 1
    return end


@pytest.mark.parametrize("slack", [0, 2])
def test_phrase_search_matches_full_scan(spark, tmp_path, slack, capsys):
    rng = Random(slack)
    texts = [
        rng.choices("abcde", [9, 5, 3, 2, 1], k=rng.randrange(60)) for _ in range(30)
    ]
    phrases = [
        [],
        ["a", "unseen"],
        ["a"] * 4,
        *(rng.choices("abcde", k=rng.randint(1, 5)) for _ in range(40)),
    ]
    write_index(
        documents(spark, enumerate(map(" ".join, texts))), str(tmp_path / "index")
    )
    phrases_df = table(
        spark, enumerate(phrases), phrase_id=pa.int64(), phrase=pa.list_(pa.string())
    )
    matches = find_phrases(
        read_index(spark, str(tmp_path / "index")),
        phrases_df.withColumn("words", phrases_df.phrase),
        slack,
    )
    assert collect_tuples(matches) == [
        (phrase_id, doc_id, start, end, end - start - len(phrase))
        for phrase_id, phrase in enumerate(phrases)
        for doc_id, words in enumerate(texts)
        for start in range(len(words))
        if (end := find_earliest_match_end(words, start, phrase))
        and end - start <= len(phrase) + slack
    ]
    matches.explain()
    assert not re.search("Python|Cartesian|NestedLoop", capsys.readouterr().out)


def test_contamination_report_matches_brute_force_ngram_search(spark, sample, tmp_path):
    benchmark = [
        (row["item_id"], row["text"]) for row in read_table_rows(sample, "benchmark")
    ]
    benchmark += [(900, None), (901, "?!"), (1000, "two words"), (902, "École")]
    benchmark += [
        (903, prose(1, 14)),
        (903, prose(1, 14)),
        (99, prose(1, 10)),
        (904, "go " * 11),
    ]
    injected_texts = [
        f"{prose(0, 50_000)} {prose(1, 14).upper()}, TWO-words",
        "go " * 25,
        prose(1, 9),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *injected_texts,
        *(row["text"] for row in read_table_rows(sample, "documents")),
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    items(spark, benchmark).write.parquet(str(tmp_path / "benchmark.parquet"))

    ngram_index = {}
    for item_id, text in benchmark:
        words = words_of(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(
                str(item_id)
            )
    expected = []
    for doc_id, words in enumerate(map(words_of, texts)):
        hit_positions, hit_ids = set(), set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions = hit_positions | set(range(start, start + length))
                    hit_ids = hit_ids | item_ids
        digest = hashlib.sha256(",".join(sorted(hit_ids)).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(hit_ids),
                digest,
                bool(hit_positions),
            )
        )
    assert (
        collect_tuples(benchmark_contamination(spark, str(tmp_path)).drop("n_near"))
        == expected
    )


def test_drops_contaminated_documents_with_or_without_inserted_words(spark):
    benchmark_text = prose(1, 10)
    rows = [
        (1, benchmark_text),
        (1, benchmark_text),
        (2, benchmark_text.replace(" ", " um ", 1)),
        (3, prose(2)),
        (3, prose(2)),
    ]
    docs = documents(spark, [*rows, (4, None), (None, "x")])
    clean_docs = drop_contaminated(
        docs, items(spark, [(None, benchmark_text)]), slack=1
    )
    assert clean_docs.columns == docs.columns and collect_tuples(
        clean_docs, "doc_id"
    ) == [(None,), (3,), (3,), (4,)]


def test_rows_with_duplicate_or_null_ids_are_checked_independently(spark):
    partial_matches = [(1, "red green x y"), (1, "x y blue black z")]
    contaminated = [
        (None, "so red green blue black"),
        (2, "red green blue black"),
        (2, "red green blue black"),
    ]
    clean = [*partial_matches, (2, "other"), (None, None), (42, "two words")]
    docs = documents(spark, clean + contaminated)
    benchmark = items(spark, [(5, "red green blue black")])
    report = collect_tuples(
        benchmark_overlap(docs, benchmark), "doc_id", "n_words", "n_hit"
    )
    assert report == [
        (None, 0, 0),
        (None, 5, 4),
        (1, 4, 0),
        (1, 5, 0),
        (2, 1, 0),
        (2, 4, 4),
        (2, 4, 4),
        (42, 2, 0),
    ]
    assert set(
        collect_tuples(drop_contaminated(docs, benchmark), "doc_id", "text")
    ) == set(clean)


def test_empty_benchmark_drops_no_documents(spark):
    assert (
        drop_contaminated(documents(spark, [(1, prose(1))]), items(spark, [])).count()
        == 1
    )


def test_empty_corpus_returns_no_rows(spark):
    assert benchmark_overlap(
        documents(spark, []), items(spark, [(1, prose(1))])
    ).isEmpty()


def test_phrase_search_scans_postings_twice(spark, tmp_path, monkeypatch):
    captured_dfs = []
    original_materialize = phrase_index.materialize
    monkeypatch.setattr(
        phrase_index,
        "materialize",
        lambda df: captured_dfs.append(df) or original_materialize(df),
    )
    write_index(documents(spark, [(1, "a b c")]), str(tmp_path / "index"))
    phrases_df = spark.sql("SELECT 1 AS phrase_id, array('b', 'c') AS words")
    captured_dfs.append(
        find_phrases(read_index(spark, str(tmp_path / "index")), phrases_df)
    )
    plan_text = "".join(
        df._jdf.queryExecution().sparkPlan().toString() for df in captured_dfs
    )
    assert len(re.findall(r"FileScan parquet \[term#\w+,doc_id", plan_text)) == 2


def test_skewed_passage_is_spread_across_partitions_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(phrase_index, "BROADCAST_WORDS", 0)
    session = spark.newSession()
    passage = prose(1, 12)
    for setting, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.enabled": "false",
    }.items():
        session.conf.set(f"spark.sql.{setting}", value)
    docs = documents(session, [(n, f"{prose(n + 2, 5)} {passage}") for n in range(600)])
    report = benchmark_overlap(docs, items(session, [(7, passage)]))
    assert collect_tuples(report, "doc_id", "n_words", "n_hit", "items") == [
        (n, 17, 12, ["7"]) for n in range(600)
    ]
    joined = SearchJoin(12, 12)(
        docs.select("doc_id", F.expr("doc_id div 1000 AS id")), session.range(1), "id"
    )
    assert (
        max(
            row_count
            for _, row_count in collect_tuples(
                joined.groupBy(F.spark_partition_id()).count()
            )
        )
        < 400
    )
