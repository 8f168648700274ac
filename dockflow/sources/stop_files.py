"""Parse van schedule files: ``station_id`` and ``t`` in either order. Each hour's last line is its final stop."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.defaults import HOURS_PER_DAY, SINGLE_CITY_ID
from dockflow.functions.fields import parse_digits
from dockflow.operators import SCHEDULE_KEYS
from dockflow.operators.ranking import with_row_numbers
from dockflow.sources.tables import InputError
from dockflow.sources.text_files import TextFolder, extract_path_value

_REJECTION_REASON_SQL = f"""
    CASE WHEN region IS NULL OR plan_date IS NULL THEN 'unknown_schedule'
         WHEN line_no = 1 THEN 'bad_header'
         WHEN size(fields) != 2 THEN 'wrong_field_count'
         WHEN station_id IS NULL THEN 'bad_station_id'
         WHEN t IS NULL OR t >= {HOURS_PER_DAY} THEN 'bad_hour' END
"""


def _split_fields(line: Column | str) -> Column:
    return F.split(F.trim(line), " *, *")


def parse_header(line: Column) -> Column:
    """Return the field index of ``station_id``, or null if the line isn't a valid schedule header."""
    names = F.array_join(_split_fields(line), ",")
    return F.when(names == "station_id,t", 0).when(names == "t,station_id", 1)


def add_file_metadata(
    files: DataFrame, city_id: int, region: int | None, plan_date: date | None
) -> DataFrame:
    """Add the file id and schedule keys from ``name=value`` labels in each path, falling back to the arguments."""
    return files.select(
        "*",
        extract_path_value("file_id", "bigint", F.col("file_key")),
        extract_path_value("city_id", "bigint", city_id),
        extract_path_value("region", "int", region),
        extract_path_value("plan_date", "date", plan_date),
    )


def validate_stop_lines(lines: DataFrame) -> DataFrame:
    """Add ``station_id``, ``t`` and a rejection ``reason`` to each line. A rejected file keeps only its first line."""
    is_valid_file = (
        "header IS NOT NULL AND region IS NOT NULL AND plan_date IS NOT NULL"
    )
    return (
        lines.filter(f"if({is_valid_file}, line_no > 1 AND line != '', line_no = 1)")
        .withColumn("fields", _split_fields("line"))
        .withColumns(
            {
                "station_id": parse_digits(F.expr("get(fields, header)")),
                "t": parse_digits(F.expr("get(fields, 1 - header)")).try_cast("int"),
            }
        )
        .withColumn("reason", F.expr(_REJECTION_REASON_SQL))
        .drop("header", "fields")
    )


def get_valid_stops(validated_df: DataFrame) -> DataFrame:
    """Return the valid stops, numbered from 1 within each file, with the last stop of each hour flagged."""
    accepted_df = validated_df.filter("reason IS NULL").select(
        "file_id", "line_no", *SCHEDULE_KEYS, "t", "station_id"
    )
    last_lines = accepted_df.groupBy("file_id", "t").agg(
        F.max("line_no").alias("last_line")
    )
    return (
        with_row_numbers(accepted_df, ["file_id"], position=["line_no"])
        .join(last_lines, ["file_id", "t"])
        .withColumn("is_last", F.col("line_no") == F.col("last_line"))
        .selectExpr(
            "file_id",
            "int(position + 1) AS stop_seq",
            *SCHEDULE_KEYS,
            "t",
            "station_id",
            "is_last",
        )
    )


def read_stops(
    spark: SparkSession,
    path: str,
    region: int | None = None,
    plan_date: date | None = None,
    city_id: int = SINGLE_CITY_ID,
) -> DataFrame:
    """Read schedule files, one per schedule, as ``van_stops`` rows. Raise ``InputError`` on any invalid line."""
    folder = TextFolder(spark, path)
    validated_df = validate_stop_lines(
        folder.lines(
            add_file_metadata(folder.files(), city_id, region, plan_date), parse_header
        )
    )
    if invalid_row := validated_df.filter("reason IS NOT NULL").first():
        raise InputError(
            f"{invalid_row.reason} on line {invalid_row.line_no} of {invalid_row.file}"
        )
    return validated_df.selectExpr(
        "bigint(line_no) AS stop_id", *SCHEDULE_KEYS, "station_id", "t"
    )
