"""Utilities for grouped data where a skewed group may be too large for a single task."""

import inspect
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dockflow.runtime import materialize, spread

GROUP_LIMIT_SETTING = "spark.dockflow.maxGroupRows"
_DEFAULT_GROUP_LIMIT = 1_000_000
WHOLE_GROUP_LIMIT_SETTING = "spark.dockflow.maxWholeGroupRows"
_DEFAULT_WHOLE_GROUP_LIMIT = 5_000_000


def get_group_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task may process."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(_DEFAULT_GROUP_LIMIT)))


def enforce_whole_group_limit(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pass ``df`` through, failing the job with the group's key if a group exceeds the in-memory row limit.

    Rows are counted with a window, which can spill to disk and uses the partitioning the grouping already needs.
    """
    limit = int(
        df.sparkSession.conf.get(
            WHOLE_GROUP_LIMIT_SETTING, str(_DEFAULT_WHOLE_GROUP_LIMIT)
        )
    )
    message = F.format_string(
        f"%s has more rows than {WHOLE_GROUP_LIMIT_SETTING} ({limit})",
        F.to_json(F.struct(*by)),
    )
    with_counts = df.withColumn(
        "_group_rows", F.count("*").over(Window.partitionBy(*by))
    )
    return with_counts.where(
        F.assert_true(F.col("_group_rows") <= limit, message).isNull()
    ).drop("_group_rows")


def find_oversized_groups(
    df: DataFrame, by: Sequence[str], limit: int | None = None
) -> DataFrame:
    """Return the keys of groups with more than ``limit`` rows."""
    limit = get_group_limit(df.sparkSession) if limit is None else limit
    return (
        df.groupBy(*by)
        .agg(F.expr("count(*) AS group_rows"))
        .where(f"group_rows > {limit}")
        .select(*by)
    )


def all_groups_fit(df: DataFrame, by: Sequence[str]) -> bool:
    """Return whether every group is within the per-task row limit."""
    return find_oversized_groups(df, by).isEmpty()


def split_by_size(
    df: DataFrame, by: Sequence[str], limit: int | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups that fit in one task and oversized groups (or ``None``). Keys must not be null."""
    df = materialize(df)
    oversized_keys = find_oversized_groups(df, by, limit)
    if oversized_keys.isEmpty():
        return df, None
    if not by:
        return df.limit(0), df
    oversized_keys = materialize(oversized_keys)
    return df.join(oversized_keys, list(by), "left_anti"), materialize(
        df.join(oversized_keys, list(by), "left_semi")
    )


def apply_per_group(
    df: DataFrame, by: Sequence[str], func: Callable[..., tuple], output_ddl: str
) -> DataFrame:
    """Apply a NumPy function to each group in parallel and return its results with the group keys.

    ``func`` receives the columns named by its positional parameters, sorted so that the result doesn't
    depend on shuffle order, and returns one array per column in ``output_ddl``.
    """
    parameters = inspect.signature(func).parameters.values()
    input_cols = [
        parameter.name
        for parameter in parameters
        if parameter.kind is parameter.POSITIONAL_OR_KEYWORD
    ]
    schema = StructType(
        [*df.select(*by).schema, *StructType.fromDDL(output_ddl)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        arrays = [group[name].to_numpy() for name in input_cols]
        sort_indices = np.lexsort(
            [array for array in reversed(arrays) if array.dtype != object]
        )
        result = func(*(array[sort_indices] for array in arrays))
        key_arrays = [pa.repeat(group[key][0], len(result[0])) for key in by]
        return pa.table([*key_arrays, *result], schema=arrow_schema)

    df = df.select(*by, *input_cols)
    return (
        (spread(df, *by) if by else df).groupBy(*by).applyInArrow(process_group, schema)
    )
