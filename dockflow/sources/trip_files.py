"""Parse ride exports whose column layout varies between files.

Spark's CSV reader applies one header to all files and doesn't expose line numbers. These functions work on
numbered lines, parse each against its own file's header and report a reason for every rejection.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions.fields import (
    has_unclosed_quote,
    parse_as,
    split_fields,
    unquote,
)
from dockflow.sources.schemas import RIDE_COLUMNS
from dockflow.sources.text_files import explode_lines


def parse_header(line: Column) -> Column:
    """Return a header's ``width``, ``missing`` and ``extra`` columns, and 0-based ride column indices (``places``)."""
    required = F.lit(list(RIDE_COLUMNS))

    def build_header_struct(names: Column) -> Column:
        return F.struct(
            F.size(names).alias("width"),
            F.sort_array(F.array_except(required, names)).alias("missing"),
            F.filter(names, lambda name: ~F.array_contains(required, name)).alias(
                "extra"
            ),
            F.transform(
                required, lambda name: F.array_position(names, name).cast("int") - 1
            ).alias("places"),
        )

    return F.transform(
        F.array(F.transform(split_fields(line), unquote)), build_header_struct
    )[0]


def validate_ride_lines(lines: DataFrame) -> DataFrame:
    """Add the ten typed ride columns and a rejection ``reason``, which is null for valid records.

    A file with a missing column is rejected as a whole and reported once, on its header line.
    """
    raw_columns = {
        f"{name}_text": unquote(F.expr(f"get(fields, header.places[{index}])"))
        for index, name in enumerate(RIDE_COLUMNS)
    }
    typed_columns = {
        name: parse_as(F.expr(f"nullif({name}_text, '')"), data_type)
        for name, data_type in RIDE_COLUMNS.items()
    }
    bad_value_cases = " ".join(
        f"WHEN {name} IS NULL AND {name}_text != '' THEN 'bad_value: {name}'"
        for name in typed_columns
    )
    reason_sql = f"""
        CASE WHEN line_no = 1 THEN concat('missing_columns: ', array_join(header.missing, ', '))
             WHEN unclosed THEN 'unclosed_quote'
             WHEN size(fields) != header.width THEN 'wrong_field_count'
             {bad_value_cases} END
    """
    return (
        lines.filter(
            "if(size(header.missing) > 0, line_no = 1, line_no > 1 AND line != '')"
        )
        .withColumns(
            {"fields": split_fields("line"), "unclosed": has_unclosed_quote("line")}
        )
        .withColumns(raw_columns)
        .withColumns(typed_columns)
        .selectExpr(
            *lines.drop("header").columns, *RIDE_COLUMNS, f"{reason_sql} AS reason"
        )
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Report the header status and the total, ragged and duplicate record counts for each ``csv_text``."""
    contents_df = files.selectExpr(
        "file_id", "coalesce(csv_text, '') = '' AS is_empty", "csv_text"
    )
    # Keep file-level metadata on the first line, so every file has a row and the header is carried only once.
    lines = (
        explode_lines(contents_df, parse_header)
        .filter("line_no = 1 OR line != ''")
        .withColumn("is_ragged", F.size(split_fields("line")) != F.col("header.width"))
        .selectExpr(
            "file_id",
            "is_ragged",
            "if(line_no = 1, NULL, line) AS record",
            "if(line_no = 1, struct(is_empty, header.missing, header.extra), NULL) AS head",
        )
    )
    return (
        lines.groupBy(*lines.columns)
        .agg(F.expr("count(record) AS copies"))
        .groupBy("file_id")
        .agg(
            F.first("head", ignorenulls=True).alias("head"),
            F.expr("sum(copies) AS records"),
            F.expr("sum(if(is_ragged, copies, 0)) AS ragged"),
            F.expr("sum(copies) - count(record) AS repeated"),
        )
        .selectExpr(
            "file_id",
            "if(head.is_empty, 'empty', if(size(head.missing) > 0, 'missing_columns', 'ok')) AS status",
            "head.missing AS missing_columns",
            "if(head.is_empty, array(), head.extra) AS extra_columns",
            "records",
            "ragged",
            "repeated",
        )
    )
