"""Tests for spelling variant grouping. All words and misspellings are synthetic."""

import re
from itertools import combinations, product
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dockflow.llm import spelling
from dockflow.llm.spelling import group_spellings, extract_word_occurrences
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, table
from tests.llm.plain import group_spelling_variants
from tests.support import read_table_rows, collect_tuples


def create_words_df(spark, words):
    return table(spark, [(word,) for word in words], word=pa.string()).withColumns(
        dict.fromkeys(
            ["n", "form", "root", "length", "low", "high", "outside"], F.lit("extra")
        )
    )


def edit_distance(a, b):
    row = range(len(b) + 1)
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def test_groups_match_hand_computed_example(spark):
    counts = {
        "bicycles": 200,
        "bicycler": 200,
        "bicycle": 20,
        "bicykle": 2,
        "bicyclé": 3,
        "bicyclse": 2,
        "bicycel": 1,
    }
    words = (
        [word for word, n in counts.items() for _ in range(n)]
        + ["bicycl"] * 500
        + [None, None, "", ""]
    )
    assert collect_tuples(group_spellings(create_words_df(spark, words))) == [
        ("bicycle", "bicycler", "bicycler", 20, 5, 200),
        ("bicycler", None, "bicycler", 200, 2, None),
        ("bicycles", None, "bicycles", 200, 2, None),
        ("bicyclse", "bicycle", "bicycler", 2, 1, 20),
        ("bicyclé", None, "bicyclé", 3, 1, None),
        ("bicykle", "bicycle", "bicycler", 2, 1, 20),
    ]


@pytest.mark.parametrize("block_limit", [8192, 3])
def test_dense_vocabulary_matches_all_pairs_edit_distance(spark, block_limit):
    rng = Random(2)
    # "a", "á" and "😁" fall into the same character-count bucket.
    vocabulary = {
        "".join(rng.choices("abá😁", k=rng.randint(1, 6))) for _ in range(500)
    }
    words = [
        word
        for word in sorted(vocabulary)
        for _ in range(rng.choice([1, 1, 2, 4, 8, 16, 32]))
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    options = {"min_length": 1, "min_count": 1, "ratio": 2}
    actual = collect_tuples(
        group_spellings(
            create_words_df(session, words), **options, block_limit=block_limit
        )
    )
    assert actual == group_spelling_variants(words, **options)
    assert sum(row[4] for row in actual) == 2 * sum(
        edit_distance(a, b) == 1 for a, b in combinations(vocabulary, 2)
    )


def test_resolves_long_variant_chain_to_root(spark):
    words = ["x" * (7 + step) for step in range(12) for _ in range(2**step)]
    result_df = group_spellings(create_words_df(spark, words), min_count=1, ratio=2)
    assert collect_tuples(result_df, "root") == [("x" * 18,)] * 12


def test_words_with_common_prefix_respect_block_limit(spark):
    words = [
        "commonbeginning" + "".join(suffix) for suffix in product("abcdef", repeat=5)
    ]
    word_counts_df = create_words_df(spark, words).select("word", F.lit(1).alias("n"))
    block_sizes_df = (
        spelling._assign_blocks(word_counts_df, 7, 100)
        .groupBy(*spelling._BLOCKING_KEYS)
        .count()
    )
    assert block_sizes_df.agg(F.max("count")).first()[0] <= 100
    for block_limit in (100, 8192):
        result_df = group_spellings(
            create_words_df(spark, words), min_count=1, block_limit=block_limit
        )
        assert collect_tuples(result_df, "n_near") == [(25,)] * len(words)


def test_handles_edge_case_long_and_duplicate_texts(spark):
    long_word = "ab" * 3000
    texts = [
        *EDGE_CASE_TEXTS,
        f"{long_word} " * 10,
        f"{long_word}c {long_word[1:]}",
        "ÉCOLIERS Écoliers écoliers×2 x×x×x×x 12abcdefgh_",
    ]
    docs_df = documents(spark, [(None, text) for text in texts * 2])
    actual = collect_tuples(
        group_spellings(extract_word_occurrences(docs_df)),
        "word",
        "form",
        "n",
        "n_near",
    )
    assert actual == [
        (long_word, None, 20, 2),
        (f"{long_word}c", long_word, 2, 1),
        ("abcdefgh", None, 2, 0),
        (long_word[1:], long_word, 2, 1),
        ("x×x×x×x", None, 2, 0),
        ("Écoliers", None, 4, 0),
        ("écoliers×", None, 2, 0),
    ]


def test_sample_corpus_matches_python_reference(spark, larger_sample):
    corpus_text = " ".join(
        row["text"] or "" for row in read_table_rows(larger_sample, "documents")
    )
    words = re.findall("[a-zÀ-ÿ]+", corpus_text.encode().lower().decode())
    docs_df = spark.read.parquet(f"{larger_sample}/documents.parquet")
    assert collect_tuples(
        group_spellings(extract_word_occurrences(docs_df, min_length=7))
    ) == group_spelling_variants(words)


def test_empty_input_returns_no_rows(spark):
    assert group_spellings(extract_word_occurrences(documents(spark, []))).isEmpty()


def test_rejects_ratio_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="ratio"):
        group_spellings(create_words_df(spark, []), ratio=1)
