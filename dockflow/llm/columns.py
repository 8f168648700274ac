"""Helpers for collision-free column names and row keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def row_key(digest: Column) -> Column:
    """Build a composite key from doc_id and a content digest, to distinguish rows with a duplicate or null doc_id.

    Keys are never null and sort by doc_id with nulls last. All keys have the same type, so joins need no implicit
    cast, which would invalidate the existing partitioning.
    """
    doc_id = F.col("doc_id").cast("long")
    return F.struct(doc_id.isNull(), doc_id, digest).cast(
        "struct<unnamed: boolean, doc_id: long, digest: long>"
    )
