"""Locate, validate and read input tables from Parquet or CSV with a header."""

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.defaults import SINGLE_CITY_ID
from dockflow.functions.fields import parse_as
from dockflow.operators.periods import ALL_TIME, Period
from dockflow.runtime import run_together
from dockflow.sources import archive, filesystem
from dockflow.sources.footers import read_time_stats
from dockflow.sources.listing import TaskFolder
from dockflow.sources.schemas import DELIVERY_COLUMNS, TABLE_SCHEMAS, to_ddl

# A folder containing NAME.parquet or NAME.csv for each table, or a mapping of table name to path or DataFrame.
DataSource = str | Mapping[str, str | DataFrame]

# Accepted column aliases: the count in an exported station dictionary and the stop sequence in a loaded schedule.
_COLUMN_ALIASES = {"trip_count": "count", "stop_id": "stop_seq"}

# Columns that must be non-null in every CSV row.
_NON_NULL_COLUMNS = {
    "stations": ("station_id",),
    "station_regions": ("station_id", "region"),
    "road_legs": ("from_id", "to_id"),
}

# With a nullValue that never occurs in the data, an empty field is null while a quoted empty field stays empty.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": "\0",
    "enforceSchema": False,
    "mode": "FAILFAST",
}


class InputError(ValueError):
    """Raised when an input is missing or lacks a required column."""


def resolve_table_path(spark: SparkSession, data: DataSource, table: str) -> str:
    if _is_dataframe_input(data, table):
        raise InputError(
            f"this job follows the files of {table}, so it needs a path rather than a DataFrame"
        )
    candidates = _get_candidate_paths(data, table)
    for path in candidates:
        if filesystem.exists(spark, path):
            return path.rstrip("/")
    raise InputError(
        f"input {table} not found; tried: {', '.join(candidates) or 'no path was given'}"
    )


def resolve_parquet_path(
    spark: SparkSession, data: DataSource, table: str
) -> str | None:
    """Return the path of a Parquet input, or None if the input is CSV or a DataFrame."""
    path = (
        None
        if _is_dataframe_input(data, table)
        else resolve_table_path(spark, data, table)
    )
    return None if path is None or path.endswith(".csv") else path


def load(spark: SparkSession, data: DataSource, table: str) -> DataFrame:
    """Read an input with its declared schema. Raise ``InputError`` if it is missing or lacks a required column."""
    if _is_dataframe_input(data, table):
        return _cast_to_schema(data[table], table, "the given DataFrame")
    path = resolve_table_path(spark, data, table)
    if path.endswith(".csv"):
        return read_csv_table(spark, path, table, SINGLE_CITY_ID)
    return _cast_to_schema(spark.read.parquet(path), table, path)


def load_period(
    spark: SparkSession,
    data: DataSource,
    table: str,
    period: Period,
    time_col: str = "started_at",
) -> DataFrame:
    """Read the rows whose ``time_col`` is in ``period``, skipping Parquet files that can't contain any."""
    if period == ALL_TIME or not (path := resolve_parquet_path(spark, data, table)):
        return period.select(load(spark, data, table), time_col, range(0))
    raw_df = spark.read.parquet(path)
    if archive.is_partitioned_by_day(raw_df, time_col):
        return _cast_to_schema(
            archive.prune_daily_partitions(raw_df, period), table, path
        )
    df = _cast_to_schema(raw_df, table, path)
    if not (folder := TaskFolder.at(spark, path)):
        return period.select(df, time_col)
    time_stats = read_time_stats(spark, folder, time_col, period)
    return period.select(
        df.filter(time_stats.worth_opening), time_col, time_stats.years
    )


def load_optional(
    spark: SparkSession, data: DataSource, table: str
) -> DataFrame | None:
    """Read an optional input, or return None if it is absent. An explicitly given path must still exist."""
    if isinstance(data, Mapping):
        is_provided = table in data
    else:
        is_provided = any(
            filesystem.exists(spark, path) for path in _get_candidate_paths(data, table)
        )
    return load(spark, data, table) if is_provided else None


def load_all(spark: SparkSession, data: DataSource, *tables: str) -> list[DataFrame]:
    """Read and validate several inputs concurrently."""
    return run_together(spark, *(partial(load, spark, data, table) for table in tables))


def load_stream(
    spark: SparkSession, data: DataSource, table: str, files_per_batch: int
) -> DataFrame:
    """Read a Parquet input as a file stream."""
    path = resolve_table_path(spark, data, table)
    if path.endswith(".csv"):
        raise InputError(f"a stream needs {table} as Parquet, not {path}")
    if filesystem.is_file(spark, path):
        # A file stream requires a folder or a glob, so express a single file as a glob.
        folder, slash, name = path.rpartition("/")
        path = f"{folder}{slash}{{{name}}}"
    return (
        spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table]))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def read_csv_table(
    spark: SparkSession, path: str, table: str, city_id: int | None = None
) -> DataFrame:
    """Read CSV using the schema of ``table``, matching columns by header name and ignoring extra ones.

    A value that can't be parsed as its type fails the read. ``city_id`` is the default when the file has no
    such column. All files under ``path`` must have the same header.
    """
    # multiLine stops Spark from splitting a file, so only the station dictionary may have quoted line breaks.
    raw_df = _resolve_aliases(
        spark.read.options(**_CSV_OPTIONS, multiLine=table == "stations").csv(path)
    )
    if city_id is not None and "city_id" not in raw_df.columns:
        raw_df = raw_df.withColumn("city_id", F.lit(city_id))
    columns = _resolve_columns(table, raw_df.columns, path)
    required = _NON_NULL_COLUMNS.get(table, ())
    return raw_df.select(
        *(
            _parse_strict(name, data_type, name in required)
            for name, data_type in columns.items()
        )
    )


def read_trips(
    spark: SparkSession, path: str, city_id: int = SINGLE_CITY_ID
) -> DataFrame:
    """Read a ride export with the ten ride columns in any order."""
    return read_csv_table(spark, path, "trips", city_id)


def read_stations(
    spark: SparkSession, path: str, city_id: int | None = None
) -> DataFrame:
    """Read a station dictionary: quoted ``lon,lat``, id, name and count."""
    return read_csv_table(spark, path, "stations", city_id)


def read_regions(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_table(spark, path, "station_regions")


def read_road_legs(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_table(spark, path, "road_legs")


def _get_candidate_paths(data: DataSource, table: str) -> list[str]:
    if isinstance(data, Mapping):
        return [str(data[table])] if table in data else []
    return [f"{data}/{table}.parquet", f"{data}/{table}.csv"]


def _is_dataframe_input(data: DataSource, table: str) -> bool:
    return isinstance(data, Mapping) and isinstance(data.get(table), DataFrame)


def _resolve_aliases(df: DataFrame) -> DataFrame:
    input_columns = set(df.columns)
    return df.withColumnsRenamed(
        {
            alias: name
            for name, alias in _COLUMN_ALIASES.items()
            if name not in input_columns
        }
    )


def _cast_to_schema(df: DataFrame, table: str, source: str) -> DataFrame:
    df = _resolve_aliases(df)
    columns = _resolve_columns(table, df.columns, source)
    return df.selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in columns.items()
        )
    )


def _resolve_columns(
    table: str, input_columns: Collection[str], source: str
) -> dict[str, str]:
    optional = DELIVERY_COLUMNS if table == "trips" else ()
    missing = [
        name
        for name in TABLE_SCHEMAS[table]
        if name not in input_columns and name not in optional
    ]
    if missing:
        raise InputError(
            f"input {table} from {source} lacks columns: {', '.join(missing)}"
        )
    return {
        name: data_type
        for name, data_type in TABLE_SCHEMAS[table].items()
        if name in input_columns
    }


def _parse_strict(name: str, data_type: str, required: bool) -> Column:
    text = F.col(name).cast("string")
    if data_type == "string":
        return text.alias(name)
    text = F.coalesce(F.trim(text), F.lit(""))
    error = F.raise_error(F.concat(F.lit(f"{name} is not a valid {data_type}: "), text))
    return F.coalesce(
        parse_as(text, data_type), error if required else F.when(text != "", error)
    ).alias(name)
