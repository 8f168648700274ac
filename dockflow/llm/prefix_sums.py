"""Distributed prefix sums over groups too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.llm.columns import unique_column_name

_SECTIONS_PER_PARTITION = 8


def hash_section(spark: SparkSession, hash_value: Column) -> Column:
    """Bucket a 64-bit hash into equal-width, order-preserving sections, several per shuffle partition."""
    min_sections = _SECTIONS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return F.shiftright(hash_value, 64 - min_sections.bit_length())


def with_exclusive_prefix_sum(
    df: DataFrame,
    name: str,
    amount: Column,
    *,
    by: Sequence[str],
    section: Column,
    order: Sequence[Column | str],
) -> DataFrame:
    """Add a column ``name`` with the sum of ``amount`` over the preceding rows of each ``by`` group.

    ``section`` must be non-decreasing in ``order``. Sections are summed independently, so a task sorts one section
    of a group, and only the per-section totals are combined. ``df`` is scanned twice.
    """
    key_col = unique_column_name(df, f"{name}_section")
    offset_col = unique_column_name(df, f"{name}_offset")
    df = df.withColumn(key_col, F.struct(*by, section.alias(key_col)))
    group_window = Window.partitionBy(
        *(F.col(key_col)[column] for column in by)
    ).orderBy(F.col(key_col)[key_col])
    offsets = (
        df.groupBy(key_col)
        .agg(F.sum(amount).alias("total"))
        .select(
            key_col,
            (F.sum("total").over(group_window) - F.col("total")).alias(offset_col),
        )
    )
    section_window = (
        Window.partitionBy(key_col)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sum = F.col(offset_col) + F.sum(amount).over(section_window) - amount
    return (
        df.join(offsets, key_col).withColumn(name, prefix_sum).drop(key_col, offset_col)
    )
