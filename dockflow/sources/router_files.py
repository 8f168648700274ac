"""Reader for router responses stored as one JSON file each."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.sources.text_files import TextFolder


def read_router_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file's raw text into ``body``, even if the JSON is multiline or malformed.

    ``response_id`` is the file name's numeric suffix, falling back to a hash of its path.
    """
    folder = TextFolder(spark, path)
    numeric_suffix = F.regexp_extract("file", r"(\d+)(?:\.\w+)?\z", 1).try_cast(
        "bigint"
    )
    return (
        folder.files()
        .join(folder.texts(), "file_key", "left")
        .select(
            F.coalesce(numeric_suffix, "file_key").alias("response_id"),
            "file",
            F.col("text").alias("body"),
        )
    )
