"""Row numbering, top-k selection and ordered array aggregation within groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions import ColumnOrName
from dockflow.operators.groups import all_groups_fit, enforce_whole_group_limit
from dockflow.runtime import materialize

Order = Sequence[ColumnOrName]


def with_row_numbers(rows: DataFrame, by: Sequence[str], **orders: Order) -> DataFrame:
    """Add zero-based row numbers within each group. Each keyword maps an output column to its sort order.

    A window sorts a whole group in one task, so it is used only after checking that every group fits.
    Otherwise the rows are numbered using range partitioning, which spreads a large group over many tasks.
    """
    rows = materialize(rows)
    return number_rows(rows, by, orders, groups_fit=all_groups_fit(rows, by))


def number_rows(
    rows: DataFrame, by: Sequence[str], orders: Mapping[str, Order], *, groups_fit: bool
) -> DataFrame:
    """Add row numbers like ``with_row_numbers``, when the caller already knows whether every group fits in a task."""
    if groups_fit:
        return rows.withColumns(
            {name: _place(by, order).cast("bigint") for name, order in orders.items()}
        )
    for name, order in orders.items():
        rows = _number_by_ranges(rows, by, order, name)
    return rows


def _place(by: Sequence[str], order: Order) -> Column:
    return F.row_number().over(Window.partitionBy(*by).orderBy(*order)) - 1


def in_ranges(rows: DataFrame, by: Sequence[str], order: Order) -> DataFrame:
    """Range-partition and sort the rows, adding the partition ID ``_range`` and an increasing row ID ``_serial``.

    A large group spans multiple partitions.
    """
    sorted_df = rows.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    # Range boundaries are sampled, so materialize the IDs to keep them stable across reads.
    return materialize(
        sorted_df.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )


def _number_by_ranges(
    rows: DataFrame, by: Sequence[str], order: Order, output_col: str
) -> DataFrame:
    """Number each row as its index within its group and partition, plus the group's row count in earlier partitions."""
    partitioned = in_ranges(rows, by, order)
    cumulative_window = Window.partitionBy(*by).orderBy("_range")
    join_key = F.struct(*by, "_range").alias("_share")
    offsets = (
        partitioned.groupBy(*by, "_range")
        .agg(F.count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .select(
            join_key,
            (F.sum("_rows").over(cumulative_window) - F.expr("_rows + _first")).alias(
                "_offset"
            ),
        )
    )
    with_offsets = partitioned.select("*", join_key).join(offsets, "_share")
    return with_offsets.select(
        *rows.columns, F.expr("_serial + _offset").alias(output_col)
    )


def top_k_per_group(
    rows: DataFrame, by: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their zero-based ``position``.

    Spark limits every input partition to ``k`` rows per group before the shuffle, so large groups are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return (
        rows.withColumn("position", row_number)
        .filter(f"position <= {k}")
        .withColumn("position", F.expr("position - 1"))
    )


def first_per_group(rows: DataFrame, by: Sequence[str], order: Order) -> DataFrame:
    return top_k_per_group(rows, by, order, 1).drop("position")


def mode_per_group(
    rows: DataFrame, by: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return each group's most frequent combination of ``value_cols``, choosing the smallest on ties."""
    counts = rows.groupBy(*by, *value_cols).count()
    return first_per_group(counts, by, [F.desc("count"), *value_cols]).drop("count")


def collect_ordered_arrays(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Collect each of ``columns`` into one array per group. The arrays come from one sorted list, so they align.

    Intended for results that are inherently a single value, such as one document or one request.
    """
    entries = F.sort_array(F.collect_list(F.struct(*dict.fromkeys([*order, *columns]))))
    grouped = (
        enforce_whole_group_limit(rows, by).groupBy(*by).agg(entries.alias("entries"))
    )
    return grouped.selectExpr(*by, *(f"entries.{name} AS {name}" for name in columns))
