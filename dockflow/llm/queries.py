"""Queries that run each corpus operator on its full table with production parameters and return a compact report.

``data`` is a folder with ``documents.parquet`` and, as needed, ``benchmark``, ``labels``, ``pages`` and ``embeddings``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm import (
    decontamination,
    languages,
    mixing,
    neighbours,
    quality,
    sharding,
    simhash,
    token_files,
)
from dockflow.llm.main_text import extract_main_text
from dockflow.llm.toxicity import fit_toxicity_model, score_toxicity
from dockflow.runtime import resolve_output_folder

SHARDS = 24
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
_ID_BYTES = 8


def read_table(spark: SparkSession, data: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data}/{name}.parquet")


def nearest_embeddings(spark: SparkSession, data: str) -> DataFrame:
    """Return the top 10 neighbours by quantized inner product for each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data, "embeddings")
    vectors = embeddings.select(
        "vec_id", neighbours.quantize(F.col("embedding")).alias("vector")
    )
    return neighbours.top_inner_products(
        vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10
    )


def document_shards(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's stored size, checksum, shard and slot, and its shard if one more shard were added."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    records = read_table(spark, data, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + _ID_BYTES).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return sharding.assign_shards(records, SHARDS).withColumn(
        "grown_shard", sharding.shard_for_key("doc_id", SHARDS + 1)
    )


def page_articles(spark: SparkSession, data: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    return extract_main_text(read_table(spark, data, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def round_trip_token_digests(
    docs: DataFrame, output: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``docs`` as token files, read them back, and return each document's start offset, token count and CRC-32.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    folder = resolve_output_folder(docs.sparkSession, output)
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    token_files.write_token_files(docs, folder, tokenizer_file, end_id=END_OF_DOCUMENT)
    stored_tokens = token_files.read_token_files(docs.sparkSession, folder)
    digests = stored_tokens.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return token_files.with_start_offset(digests, folder).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def document_tokens(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write all documents as compressed token files, read them back, and return a digest of each document."""
    return round_trip_token_digests(read_table(spark, data, "documents"), output)


def document_quality(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's quality score and keep flag, from a classifier trained on the unlabelled documents."""
    docs = read_table(spark, data, "documents")
    return quality.score_quality(docs, quality.fit_quality_model(docs))


def source_mix(spark: SparkSession, data: str) -> DataFrame:
    """Return the word count sampled per document, with source weights cycling 5, 2, 1 and at most three epochs each."""
    mix = mixing.plan_mix(
        read_table(spark, data, "documents"), SOURCE_WEIGHTS, shards=SHARDS
    )
    return mix.taken().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def near_duplicate_groups(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the first document in its near-duplicate group."""
    groups = simhash.near_duplicates(
        read_table(spark, data, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def benchmark_contamination(spark: SparkSession, data: str) -> DataFrame:
    """Report per-document overlap: words covered by benchmark 10-grams, the matching items, and near matches."""
    docs = read_table(spark, data, "documents")
    benchmark = read_table(spark, data, "benchmark")
    return decontamination.benchmark_overlap(
        docs, benchmark, window_words=10, slack=2
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "n_near",
    )


def document_languages(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's predicted language, cosine score and rejection flag, holding out a fifth of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, data, "documents").select(
        "doc_id", "text", F.when(~held_out, F.col("lang")).alias("lang")
    )
    return languages.identify_languages(
        docs, languages.fit_language_model(docs)
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("nearest").alias("lang_pred"),
        "score",
        "rejected",
    )


def document_toxicity(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's toxicity score, prediction at threshold 0.7 and offending sentence.

    A third of the labels is held out from training.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read_table(spark, data, "documents")
    model = fit_toxicity_model(
        docs, read_table(spark, data, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model, threshold=0.7).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.col("toxic").cast("int").alias("predicted"),
        "evidence",
    )
