"""Five-stage pipeline from raw documents to compressed training tokens. Part of ``dockflow.llm``.

Each stage takes (spark, docs, data) and processes the full output of the previous stage. All but the last preserve
the input columns, regardless of their names, and every stage returns an empty DataFrame for empty input. Texts are
never truncated.
"""

from pyspark.sql import DataFrame, SparkSession

from dockflow.llm import decontamination, mixing, quality, simhash
from dockflow.llm.queries import (
    SHARDS,
    SOURCE_WEIGHTS,
    read_table,
    round_trip_token_digests,
)
from dockflow.runtime import resolve_output_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Fit a quality classifier on the documents and drop those it rejects, scoring the full text.

    Null and blank texts are dropped. Duplicate rows are kept or dropped together.
    """
    return quality.drop_low_quality(docs, quality.fit_quality_model(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest doc_id in each group of exact or near duplicates.

    Fingerprints cover the full text. Null and blank texts form a single group.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item, anywhere in the text.

    Null and blank texts are kept. Duplicate rows are kept or dropped together.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, data, "benchmark"), window_words=10
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Downsample or upsample documents to match source weights that cycle through 5, 2, 1. Null counts as a source.

    Upsampled documents keep their doc_id, and duplicate input rows are counted separately. Null and blank texts are
    dropped. Long texts are never truncated.
    """
    return mixing.apply_mix(docs, mixing.plan_mix(docs, SOURCE_WEIGHTS, shards=SHARDS))


def write_tokens(
    spark: SparkSession, docs: DataFrame, data: str, output: str | None = None
) -> DataFrame:
    """Write every row, including duplicates, as token ids, then read them back and return their digests.

    A null text is encoded as just the end-of-text id. A long text is never split across blocks.
    """
    return round_trip_token_digests(docs, output)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, data: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``data``.

    Each stage's result is written under its name in the new folder ``output`` and read back by the next stage, so
    losing an executor never recomputes an earlier stage. Token ids are written to ``token_files`` in the same folder.
    """
    folder = resolve_output_folder(spark, output)
    docs = read_table(spark, data, "documents")
    for name, stage in STAGES:
        options = {"output": f"{folder}/token_files"} if stage is write_tokens else {}
        stage(spark, docs, data, **options).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
