"""Text input files for the optimisation models and route reports for the van crews.

A document has one value or line per station in a city, or per hour in a shift. Documents are built from
aggregates, so their size doesn't grow with the number of rides.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.defaults import HOURLY_WAGE
from dockflow.functions.coordinates import format_coordinate
from dockflow.operators import CITY_WEEK_KEYS, SCHEDULE_KEYS
from dockflow.operators.flow import ACTIVITY_ORDER, with_flow_flags
from dockflow.operators.ordered_text import Block, OrderedText
from dockflow.operators.shifts import shift_totals

# Maps each block name to its source column, in the order the model reads them.
_FLOW_BLOCKS = {
    "Latitude": "latitude_text",
    "Longitude": "longitude_text",
    "net_flow_in": "net_flow_in",
    "net_flow_out": "net_flow_out",
    "station_id": "station_id",
}

_ROUTE_REPORT_TEMPLATE = """\
time\tkm\t£\tmin\tstations\tstation name
%s

Region %s summary
Total fuel cost: £%s
Total distance: %s km
Total working hours: %sh
Total pay: £%s"""


def _build_named_blocks(*specs: tuple[str, str, str]) -> list[Block]:
    """Build one block per (name, column, separator), each on a new line: ``name: [``, the values, a newline and ``]``."""
    return [
        Block(column, "\n" * (index > 0) + f"{name}: [", separator, "\n]")
        for index, (name, column, separator) in enumerate(specs)
    ]


def _join_with_spaces(array_col: str) -> Column:
    return F.expr(f"array_join(CAST({array_col} AS array<string>), ' ')")


def station_flow_documents(
    flows: DataFrame, by: Sequence[str] = CITY_WEEK_KEYS
) -> OrderedText:
    """Build the city-division model's input: five aligned vectors, sorted by ascending station activity."""
    formatted_coords = {
        f"{axis}_text": format_coordinate(axis) for axis in ("latitude", "longitude")
    }
    blocks = _build_named_blocks(
        *((name, column, " ") for name, column in _FLOW_BLOCKS.items())
    )
    return OrderedText(
        with_flow_flags(flows).withColumns(formatted_coords), by, ACTIVITY_ORDER, blocks
    )


def region_demand_documents(
    profiles: DataFrame, by: Sequence[str] = CITY_WEEK_KEYS
) -> OrderedText:
    """Build the rebalancing model's input for each region: hourly ``net_add`` and ``ini_bikes``, sorted by station id."""
    matrix_cols = ("net_add", "ini_bikes")
    lines = profiles.withColumns(
        {name: _join_with_spaces(name) for name in matrix_cols}
    )
    blocks = _build_named_blocks(
        *((name, name, "\n") for name in matrix_cols), ("station_id", "station_id", " ")
    )
    return OrderedText(lines, [*by, "region"], ["station_id"], blocks)


def aggregate_report_lines() -> Column:
    """Aggregate a shift's routes into tab-separated ``lines``, sorted by hour. Nulls are rendered as ``-``."""
    fields = (
        f"coalesce(string({column}), '-')"
        for column in ("t", "km", "fuel_cost", "minutes", "stops", "itinerary")
    )
    return F.expr(
        rf"sort_array(collect_list(struct(t, concat_ws('\t', {', '.join(fields)}) AS line))).line AS lines"
    )


def format_route_report(pay: Column) -> Column:
    """Format a shift's report from its ``lines`` and totals columns."""
    total_cols = ("total_fuel_cost", "total_km", "working_hours")
    return F.format_string(
        _ROUTE_REPORT_TEMPLATE, F.concat_ws("\n", "lines"), "region", *total_cols, pay
    )


def route_report_documents(
    routes: DataFrame, wage: float = HOURLY_WAGE, by: Sequence[str] = SCHEDULE_KEYS
) -> OrderedText:
    """Build a report for each shift: one line per hour, then the totals. Tabs and line breaks in names become spaces."""
    cleaned_routes = routes.withColumn(
        "itinerary", F.translate("itinerary", "\t\r\n", "   ")
    )
    shifts = cleaned_routes.groupBy(*by).agg(
        aggregate_report_lines(), *shift_totals(wage)
    )
    return OrderedText.whole(
        shifts.select(
            *by, "working_hours", format_route_report(F.col("pay")).alias("document")
        ),
        by,
    )
