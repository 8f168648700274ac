"""Detect benchmark contamination in training documents using a positional inverted index."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.llm.columns import unique_column_name
from dockflow.llm.phrase_index import (
    PhraseIndex,
    SearchJoin,
    find_phrases,
    read_index,
    split_words,
    write_index,
)
from dockflow.runtime import broadcast_if_small, materialize, scratch_folder

_COUNT_COLUMNS = ["n_words", "n_hit", "n_near"]
# Broadcast up to this many contaminated document IDs (a few megabytes) to avoid shuffling the text.
_BROADCAST_IDS = 200_000


def build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Split each benchmark item into sliding windows of ``window_words`` words. Shorter items form a single window.

    Returns item_id (as a string), ``words`` and ``phrase_id``. ``phrase_id`` is a hash of the words, so unlike a
    sequential ID it is stable across task retries.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    return (
        benchmark.select(
            F.col("item_id").cast("string"), split_words(F.col("text")).alias("words")
        )
        .filter(F.size("words") > 0)
        .withColumn("start", F.explode(starts))
        .select("item_id", F.slice("words", "start", window_words).alias("words"))
        .withColumn("phrase_id", F.unhex(F.md5(F.array_join("words", " "))))
    )


def indexed_overlap(
    index: PhraseIndex, benchmark: DataFrame, *, window_words: int = 10, slack: int = 2
) -> DataFrame:
    """Return doc_id, n_hit, items and n_near (see ``benchmark_overlap``) for each matching document in the index."""
    windows = build_benchmark_windows(benchmark, window_words)
    matches = materialize(find_phrases(index, windows, slack))
    join = SearchJoin.of(windows)
    is_exact = F.col("gaps") == 0
    preceding_rows = (
        Window.partitionBy("doc_id")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    covered_end = F.greatest(
        "start", F.max(F.when(is_exact, F.col("end"))).over(preceding_rows)
    )
    hits = (
        matches.withColumn(
            "new_words",
            F.when(
                is_exact, F.greatest(F.col("end") - covered_end, F.lit(0))
            ).otherwise(0),
        )
        .groupBy("doc_id")
        .agg(F.sum("new_words").alias("n_hit"), F.count_if(~is_exact).alias("n_near"))
    )
    matched_items = (
        join(matches.filter(is_exact), windows.drop("words"), "phrase_id")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    )
    return hits.join(matched_items, "doc_id", "left")


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, *, window_words: int = 10, slack: int = 2
) -> DataFrame:
    """Measure the overlap between each row of ``docs`` (doc_id, text) and ``benchmark`` (item_id, text).

    ``n_words`` is the row's word count and ``n_hit`` is the number of words covered by exact window matches. ``items``
    lists the IDs of those items, sorted as strings. ``n_near`` counts near matches with up to ``slack`` inserted words.

    Null and wordless texts count as zero words in both inputs, and long texts are not truncated. Items with a null ID
    count toward ``n_hit`` but are not listed; duplicate items count once. Each row is evaluated on its own text, even
    if its doc_id is duplicated or null. An empty benchmark yields no matches, and empty ``docs`` yields no rows.
    The index is temporary. To check several benchmarks, persist one with ``write_index`` and use ``indexed_overlap``.
    """
    keyed_docs = _with_index_id(docs.select("doc_id", "text"), "index_id")
    with _temporary_index(keyed_docs, "index_id") as index:
        report = keyed_docs.drop("text")
        for metrics in (
            index.lengths(),
            indexed_overlap(index, benchmark, window_words=window_words, slack=slack),
        ):
            report = report.join(
                metrics.withColumnRenamed("doc_id", "index_id"), "index_id", "left"
            )
        report = report.drop("index_id").fillna(0, _COUNT_COLUMNS)
        return materialize(report.withColumn("items", F.coalesce("items", F.array())))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, window_words: int = 10, slack: int = 0
) -> DataFrame:
    """Drop rows of ``docs`` that contain a benchmark window, either exactly or with up to ``slack`` inserted words.

    Each row, including duplicates, is evaluated on its own full text. Null and wordless texts are kept.
    """
    key = unique_column_name(docs, "index_id")
    windows = build_benchmark_windows(benchmark, window_words)
    keyed_docs = _with_index_id(docs, key)
    with _temporary_index(keyed_docs, key) as index:
        contaminated_ids = (
            find_phrases(index, windows, slack)
            .select(F.col("doc_id").alias(key))
            .distinct()
        )
        return keyed_docs.join(
            broadcast_if_small(contaminated_ids, _BROADCAST_IDS), key, "anti"
        ).drop(key)


def _with_index_id(docs: DataFrame, key: str) -> DataFrame:
    """Add an index ID column ``key``: the doc_id, or a hash of doc_id and text if the doc_id is duplicated or null.

    If different texts shared an ID, their merged postings could match phrases that neither contains. The check for
    ambiguous IDs reads only the doc_id column.
    """
    doc_id = F.col("doc_id").cast("long")
    ambiguous_id = F.col(key)
    id_counts = docs.groupBy(doc_id.alias(key)).count()
    ambiguous_ids = materialize(
        id_counts.filter((F.col("count") > 1) | ambiguous_id.isNull()).select(key)
    )
    if ambiguous_ids.isEmpty():
        return docs.withColumn(key, doc_id)
    index_id = F.coalesce(
        F.when(ambiguous_id.isNull(), doc_id), F.xxhash64(F.lit("row"), doc_id, "text")
    )
    return docs.join(
        broadcast_if_small(ambiguous_ids), doc_id == ambiguous_id, "left"
    ).withColumn(key, index_id)


@contextmanager
def _temporary_index(docs: DataFrame, key: str) -> Iterator[PhraseIndex]:
    with scratch_folder(docs.sparkSession) as index_dir:
        write_index(docs.select(F.col(key).alias("doc_id"), "text"), index_dir)
        yield read_index(docs.sparkSession, index_dir)
