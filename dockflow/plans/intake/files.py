"""Ingest folders of ride exports and van schedules."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.defaults import SINGLE_CITY_ID
from dockflow.operators.ranking import first_per_group
from dockflow.runtime import (
    materialize,
    resolve_output_folder,
    run_together,
    repartition_if_small,
)
from dockflow.sources import stop_files, trip_files
from dockflow.sources.schemas import RIDE_COLUMNS, SCHEDULE_COLUMNS
from dockflow.sources.store import Store, Table
from dockflow.sources.tables import DataSource, load
from dockflow.sources.text_files import TextFolder, extract_path_value

RIDES = Table(
    "rides",
    {"file_id": "bigint", "line_no": "int", "city_id": "bigint", **RIDE_COLUMNS},
    "trunc(started_at, 'month')",
)
STOPS = Table(
    "stops",
    {
        "file_id": "bigint",
        "stop_seq": "int",
        **SCHEDULE_COLUMNS,
        "t": "int",
        "station_id": "bigint",
        "is_last": "boolean",
    },
    "trunc(plan_date, 'week')",
)
QUARANTINE = Table(
    "quarantine",
    {
        "file_id": "bigint",
        "file": "string",
        "line_no": "int",
        "line": "string",
        "reason": "string",
    },
)
LOADED_FILES = Table("files", {"file": "string", "file_id": "bigint"})


def trip_file_audit(spark: SparkSession, data: DataSource) -> DataFrame:
    """Validate the header and structure of each ride file before ingestion.

    A file's status is ``empty``, ``missing_columns`` or ``ok``. ``records`` counts its non-empty lines after the
    header, ``ragged`` those with the wrong number of fields, and ``repeated`` the duplicates within the file.
    """
    return trip_files.audit_files(
        repartition_if_small(load(spark, data, "trip_files"), "file_id")
    )


def trip_folder_backlog(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    city_id: int = SINGLE_CITY_ID,
) -> DataFrame:
    """Count the total and pending ride exports per city under a folder, without opening the files.

    ``output`` is the location of the ``ingest_trip_folder`` tables. Nothing is written there.
    """
    loaded_files = (
        Store(spark, resolve_output_folder(spark, output))
        .read(LOADED_FILES)
        .selectExpr("file", "true AS is_loaded")
    )
    all_files = (
        TextFolder(spark, folder).files("size").join(loaded_files, "file", "left")
    )
    return all_files.groupBy(extract_path_value("city_id", "bigint", city_id)).agg(
        F.expr("count(*) AS files"),
        F.expr("count_if(size = 0) AS empty_files"),
        F.expr("count_if(is_loaded IS NULL) AS waiting_files"),
        F.expr("sum(if(is_loaded, 0, size)) AS waiting_bytes"),
    )


def ingest_trip_folder(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    city_id: int = SINGLE_CITY_ID,
) -> DataFrame:
    """Incrementally load new ride exports from a folder and return the rides table.

    Rides are partitioned by start month. Invalid files and lines, and files with a duplicate id, are quarantined
    with a reason. Rides, quarantine rows and the list of loaded files are committed atomically, so a rerun or
    restart never loads a file twice. ``city_id=`` and ``file_id=`` labels in a path identify the city and the
    file.
    """
    source = TextFolder(spark, folder)
    store = Store(spark, resolve_output_folder(spark, output))
    path_columns = extract_path_value(
        "file_id", "bigint", F.col("file_key")
    ), extract_path_value("city_id", "bigint", city_id)
    loaded_files = store.read(LOADED_FILES)
    new_files = materialize(
        source.files()
        .select("*", *path_columns)
        .join(loaded_files, "file", "left_anti")
    )
    if not new_files.isEmpty():
        pending_files = materialize(
            first_per_group(new_files, ["file_id"], ["file"]).join(
                loaded_files, "file_id", "left_anti"
            )
        )
        lines = source.lines(pending_files, trip_files.parse_header)
        validated_lines = _materialise_validated_lines(
            trip_files.validate_ride_lines(lines)
        )
        duplicates = _files_to_quarantine_rows(
            new_files.join(pending_files, "file", "left_anti"), "duplicate_file_id"
        )
        with store.update("ride files", str(folder)):
            run_together(
                spark,
                partial(store.append, RIDES, validated_lines.filter("reason IS NULL")),
                partial(
                    store.append,
                    QUARANTINE,
                    _build_quarantine_rows(pending_files, lines, validated_lines).union(
                        duplicates
                    ),
                ),
                partial(store.append, LOADED_FILES, new_files),
            )
    return store.read(RIDES)


def load_stop_folder(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    city_id: int = SINGLE_CITY_ID,
    region: int | None = None,
    plan_date: date | None = None,
) -> DataFrame:
    """Load the van schedules under a folder, preserving line order, and return the stops table.

    Reloading a file replaces its stops and its quarantined lines. Path labels such as ``region=2`` or
    ``plan_date=2021-01-04`` identify the schedule; the arguments provide defaults for missing labels.
    """
    files, validated_lines, quarantine_rows = validate_stop_folder(
        spark, folder, city_id, region, plan_date
    )
    store = Store(spark, resolve_output_folder(spark, output))
    with store.update("schedule files", str(folder)):
        run_together(
            spark,
            lambda: store.replace_matching(
                STOPS,
                files.select("file_id"),
                stop_files.get_valid_stops(validated_lines),
            ),
            lambda: store.replace_matching(
                QUARANTINE, files.select("file_id"), quarantine_rows
            ),
        )
    return store.read(STOPS)


def validate_stop_folder(
    spark: SparkSession,
    folder: str,
    city_id: int,
    region: int | None,
    plan_date: date | None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return a folder's schedule files deduplicated by id, their validated lines, and the rows to quarantine."""
    source = TextFolder(spark, folder)
    all_files = stop_files.add_file_metadata(source.files(), city_id, region, plan_date)
    files = materialize(first_per_group(all_files, ["file_id"], ["file"]))
    lines = source.lines(files, stop_files.parse_header)
    validated_lines = _materialise_validated_lines(
        stop_files.validate_stop_lines(lines)
    )
    duplicates = _files_to_quarantine_rows(
        all_files.join(files, "file", "left_anti"), "duplicate_file_id"
    )
    return (
        files,
        validated_lines,
        _build_quarantine_rows(files, lines, validated_lines).union(duplicates),
    )


def _materialise_validated_lines(validated_lines: DataFrame) -> DataFrame:
    """Materialise validated lines for reuse across writes, keeping the raw text and path only for rejected lines."""
    quarantine_columns = {
        name: F.when(F.isnotnull("reason"), F.col(name)) for name in ("file", "line")
    }
    return materialize(validated_lines.withColumns(quarantine_columns))


def _build_quarantine_rows(
    files: DataFrame, lines: DataFrame, validated_lines: DataFrame
) -> DataFrame:
    empty_files = files.join(lines.filter("line_no = 1"), "file_key", "left_anti")
    return (
        validated_lines.filter("reason IS NOT NULL")
        .select(*QUARANTINE.columns)
        .union(_files_to_quarantine_rows(empty_files, "empty_file"))
    )


def _files_to_quarantine_rows(files: DataFrame, reason: str) -> DataFrame:
    return files.selectExpr(
        "file_id", "file", "NULL AS line_no", "NULL AS line", f"'{reason}' AS reason"
    )
