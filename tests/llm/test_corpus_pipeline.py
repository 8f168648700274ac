"""Tests for the corpus pipeline. The low-quality and contaminated documents are synthetic."""

from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from dockflow.llm.token_files import read_token_files
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, table
from tests.support import collect_tuples

QUESTION = prose(999, 20)


def write_corpus(spark, folder, rows):
    docs = documents(spark, rows, "source")
    docs.write.parquet(str(folder / "documents.parquet"))
    table(spark, [(1, QUESTION)], item_id=pa.int64(), text=pa.string()).write.parquet(
        str(folder / "benchmark.parquet")
    )
    return docs.columns


@pytest.mark.usefixtures("tokenizer_dir")
def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean = [
        (n, prose(n, 30_000 if n == 0 else 100), ["a", "b", None][n % 3])
        for n in range(90)
    ]
    low_quality = [
        (100 + n, prose(100 + n).replace(" ", "### "), "a") for n in range(8)
    ] + [(108, None, "a"), (109, "", None)]
    duplicates = [clean[1], (200, clean[1][1], "a"), (201, clean[0][1] + " Amen.", "b")]
    contaminated = (300, f"{prose(300)} {QUESTION}", "b")
    columns = write_corpus(
        spark, tmp_path, [*clean, *low_quality, *duplicates, contaminated]
    )
    report = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    def read_stage_output(stage):
        docs = spark.read.parquet(str(tmp_path / "out" / stage))
        assert docs.columns == columns
        return collect_tuples(docs, "doc_id", "text", "source")

    assert read_stage_output("quality") == sorted([*clean, *duplicates, contaminated])
    assert read_stage_output("near_duplicates") == [*clean, contaminated]
    assert read_stage_output("decontamination") == clean
    mixed = read_stage_output("mixing")
    word_counts = Counter()
    for _, text, source in mixed:
        word_counts[source] += len(text.split())
    assert set(mixed) <= set(clean)
    assert (word_counts["b"], word_counts[None]) == (
        9000,
        pytest.approx((38_900 - 9000) / 6, abs=100),
    )
    tokens_df = read_token_files(spark, str(tmp_path / "out/token_files"))
    assert (
        collect_tuples(report, "doc_id")
        == collect_tuples(tokens_df, "doc_id")
        == [row[:1] for row in mixed]
    )


@pytest.mark.usefixtures("tokenizer_dir")
def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


@pytest.mark.usefixtures("tokenizer_dir")
@pytest.mark.parametrize(
    ("stage", "rows_left"),
    [("near_duplicates", 8), ("decontamination", 20), ("mixing", 14), ("tokens", 20)],
)
def test_downstream_stages_handle_null_blank_long_and_duplicate_texts(
    spark, tmp_path, stage, rows_left
):
    rows = [
        (n or None, text, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, prose(0, 30_000)])
    ]
    write_corpus(spark, tmp_path, rows * 2)
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    assert (
        dict(corpus_pipeline.STAGES)[stage](spark, docs, str(tmp_path)).count()
        == rows_left
    )
