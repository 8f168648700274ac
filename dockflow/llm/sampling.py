"""Bounded, deterministic sampling for classifier training."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stratified_sample_ids(
    df: DataFrame, stratum_col: str, size: int, seed: int
) -> DataFrame:
    """Return ``doc_id`` and ``stratum_col`` for the ``size`` documents with the smallest seeded hash in each stratum.

    Each stratum is downsampled to about twice that size before sorting, so no task has to sort an entire large stratum.
    """
    df = df.select("doc_id", stratum_col).distinct()
    sample_hash = F.xxhash64(F.lit(seed), "doc_id")
    # Broadcast explicitly: Spark estimates the counts to be as large as the input and would shuffle both sides.
    counts = F.broadcast(df.groupBy(stratum_col).agg(F.count("*").alias("_rows")))
    candidates = df.join(counts, stratum_col).filter(
        (sample_hash / 2.0**64 + 0.5) * F.col("_rows") <= 2 * size + 64
    )
    rank = F.row_number().over(
        Window.partitionBy(stratum_col).orderBy(sample_hash, "doc_id")
    )
    return (
        candidates.withColumn("_place", rank)
        .filter(F.col("_place") <= size)
        .select("doc_id", stratum_col)
    )
