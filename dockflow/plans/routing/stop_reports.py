"""End-to-end job that turns schedule files into text reports for drivers, planning routes without the external router."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.defaults import FUEL_PRICE, HOURLY_WAGE, SINGLE_CITY_ID
from dockflow.operators import SCHEDULE_KEYS, routes, shifts
from dockflow.operators.costs import get_drivable_legs
from dockflow.operators.documents import aggregate_report_lines, format_route_report
from dockflow.operators.ordered_text import OrderedText
from dockflow.operators.stations import get_station_names
from dockflow.operators.stops import validate_stops
from dockflow.plans.intake.files import QUARANTINE, validate_stop_folder
from dockflow.runtime import materialize, resolve_output_folder, run_together
from dockflow.sources.documents import DocumentSet
from dockflow.sources.store import Store, Table
from dockflow.sources.tables import DataSource, load_all

DRIVER_REPORTS = DocumentSet("driver_reports", ("city_id", "region", "file_id"))
REPORTED_FILES = Table(
    "reported_files", {"city_id": "bigint", "region": "int", "file_id": "bigint"}
)

_FILE_KEYS = ("file_id", *SCHEDULE_KEYS)
_FILE_HOUR_KEYS = (*_FILE_KEYS, "t")
_ROUTE_STRUCT_SQL = "struct(t, stops, is_exact, path, double(km) AS km, minutes, double(fuel_cost) AS fuel_cost)"


def report_stop_folder(
    spark: SparkSession,
    data: DataSource,
    folder: str,
    output: str | None = None,
    fuel_price: float = FUEL_PRICE,
    wage: float = HOURLY_WAGE,
    city_id: int = SINGLE_CITY_ID,
    region: int | None = None,
    plan_date: date | None = None,
) -> DataFrame:
    """Plan and cost the routes for a ``station_id,t`` file, or a folder of them, and write one driver report per file.

    Path labels such as ``region=2`` identify the schedule. Missing labels fall back to the arguments, and the date defaults
    to today. Reports are written to ``driver_reports/city_id=ID/region=N/file_id=ID``. Rejected files and lines, and stops
    with an unknown station or city, are quarantined. Reprocessing a file overwrites only that file's output.
    """
    shifts.validate_fuel_price(fuel_price)
    stations, cities, road_legs = load_all(
        spark, data, "stations", "cities", "road_legs"
    )
    files, lines, rejected = validate_stop_folder(
        spark, folder, city_id, region, plan_date or date.today()
    )
    stops = materialize(
        validate_stops(
            lines.filter("reason IS NULL").drop("reason", "file"), stations, cities
        )
    )
    valid_stops = stops.filter("reason IS NULL").withColumnRenamed("line_no", "stop_id")
    planned_routes = routes.plan_routes(
        routes.open_routes(valid_stops, _FILE_HOUR_KEYS),
        get_drivable_legs(road_legs),
        _FILE_HOUR_KEYS,
    )
    reports = materialize(
        _build_reports(
            materialize(shifts.price_routes(planned_routes, fuel_price)), stations, wage
        )
    )

    store = Store(spark, resolve_output_folder(spark, output))
    file_ids = files.select("file_id")
    report_keys = DRIVER_REPORTS.keys
    invalid_stops = stops.filter("reason IS NOT NULL").join(
        files.select("file_key", "file"), "file_key"
    )
    stale_reports = (
        store.read(REPORTED_FILES)
        .join(file_ids, "file_id", "semi")
        .join(reports, list(report_keys), "anti")
    )
    documents = reports.selectExpr(*report_keys, "report AS document").union(
        stale_reports.selectExpr(*report_keys, "''")
    )
    with store.update("reported schedules", str(folder)):
        run_together(
            spark,
            partial(
                DRIVER_REPORTS.write,
                OrderedText.whole(documents, report_keys),
                store.root,
            ),
            partial(store.replace_matching, REPORTED_FILES, file_ids, reports),
            partial(
                store.replace_matching,
                QUARANTINE,
                file_ids,
                rejected.union(invalid_stops.select(*rejected.columns)),
            ),
        )
    return reports


def _build_reports(
    priced_routes: DataFrame, stations: DataFrame, wage: float
) -> DataFrame:
    itineraries = routes.itineraries(
        routes.planned_visits(priced_routes, _FILE_HOUR_KEYS),
        get_station_names(stations),
        _FILE_HOUR_KEYS,
    )
    file_summaries = (
        priced_routes.join(itineraries, list(_FILE_HOUR_KEYS), "left")
        .groupBy(*_FILE_KEYS)
        .agg(
            F.expr(f"sort_array(collect_list({_ROUTE_STRUCT_SQL})) AS routes"),
            aggregate_report_lines(),
            *shifts.shift_totals(wage),
        )
    )
    report_text = format_route_report(
        pay=F.regexp_replace(F.col("pay").cast("string"), "0$", "")
    )
    summary_columns = ("working_hours", "pay", "total_km", "total_fuel_cost")
    return shifts.cast_decimals_to_double(
        file_summaries.select(
            *_FILE_KEYS, "routes", *summary_columns, report_text.alias("report")
        )
    )
