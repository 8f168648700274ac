"""Trip archive partitioned by start date, so a week or day can be selected by partition pruning alone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators.periods import Period
from dockflow.sources.schemas import TABLE_SCHEMAS, to_ddl
from dockflow.sources.sinks import partition_writer

ARCHIVED_BY = "started_at"
ARCHIVE_DAY = "archive_day"


def write_daily_partitions(trips: DataFrame, path: str) -> None:
    """Write trips partitioned by start date and sorted by city and time. Null start times get their own partition.

    Small partitions produce one file and large ones are split across tasks. An interrupted write is safe to retry.
    """
    dated_trips = trips.withColumn(ARCHIVE_DAY, F.to_date(ARCHIVED_BY)).hint(
        "rebalance", ARCHIVE_DAY
    )
    partition_writer(
        dated_trips.sortWithinPartitions(ARCHIVE_DAY, "city_id", ARCHIVED_BY),
        [ARCHIVE_DAY],
    ).parquet(path)


def read_daily_partitions(spark: SparkSession, path: str) -> DataFrame:
    """Read the trips under ``path``, including the date partition column. The archive may be empty."""
    return spark.read.schema(
        to_ddl({**TABLE_SCHEMAS["trips"], ARCHIVE_DAY: "date"})
    ).parquet(path)


def is_partitioned_by_day(df: DataFrame, time_column: str) -> bool:
    """Return whether the scan is partitioned by the date of ``time_column``."""
    return time_column == ARCHIVED_BY and ARCHIVE_DAY in df.columns


def prune_daily_partitions(archive: DataFrame, period: Period) -> DataFrame:
    """Filter trips to ``period`` by partition pruning, which needs no year range and reads no other files or footers."""
    dated_trips = archive.withColumn(ARCHIVE_DAY, F.col(ARCHIVE_DAY).cast("date"))
    return period.select(dated_trips, ARCHIVE_DAY, years=range(0))
