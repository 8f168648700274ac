"""Archive ride history in daily partitions for jobs that process a single week or day."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.clock import week_start
from dockflow.plans.intake.upkeep import fingerprint
from dockflow.runtime import resolve_output_folder
from dockflow.sources.archive import (
    ARCHIVE_DAY,
    read_daily_partitions,
    write_daily_partitions,
)
from dockflow.sources.store import Store
from dockflow.sources.tables import DataSource, InputError, load

_BATCH_SOURCE_PREFIX = "archived batch "


def archive_trips(
    spark: SparkSession,
    data: DataSource,
    output: str | None = None,
    batch: str = "history",
) -> DataFrame:
    """Append rides to a date-partitioned archive and return the archive's ride counts by city and day.

    The archive is ``trips.parquet`` under ``output`` and can be used as the ``trips`` input of batch jobs. Rows are
    stored unchanged, including duplicates, and late-arriving rides are partitioned by their start date. Rides without
    a start time are counted under a null day.

    ``batch`` uniquely names each append, e.g. the month of an export. Resubmitting a batch is a no-op. A batch is
    rejected if its name is already used for different rides or its columns differ from the archive's.
    """
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", batch):
        raise ValueError(
            f"a batch is named by letters, digits, '_', '.' and '-', not {batch!r}"
        )
    trips = load(spark, data, "trips")
    store = Store(spark, resolve_output_folder(spark, output))
    archive_path = f"{store.root}/trips.parquet"
    columns = ", ".join(trips.columns)
    for source, archived_columns in store.applied().items():
        if source.startswith(_BATCH_SOURCE_PREFIX) and archived_columns != columns:
            raise InputError(
                f"the archive has the columns {archived_columns}, but this batch has {columns}"
            )
    batch_path = f"{archive_path}/batch={batch}"
    if not store.has_applied(_BATCH_SOURCE_PREFIX + batch, columns):
        with store.update(_BATCH_SOURCE_PREFIX + batch, columns):
            write_daily_partitions(trips, batch_path)
    elif (
        len(
            {
                df.agg(fingerprint(*trips.columns)).first()[0]
                for df in (trips, read_daily_partitions(spark, batch_path))
            }
        )
        > 1
    ):
        raise InputError(
            f"batch {batch} is already archived with other rides; give these a name of their own"
        )
    daily_counts = (
        read_daily_partitions(spark, archive_path)
        .groupBy("city_id", F.col(ARCHIVE_DAY).alias("day"))
        .count()
    )
    return daily_counts.select(
        "city_id",
        week_start("day").alias("week_start"),
        "day",
        F.col("count").alias("trips"),
    )
