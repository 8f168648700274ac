"""Jobs that export input documents for the city-division and rebalancing models.

Files are streamed from sorted rows regardless of size. Only the returned DataFrame holds each document as a
single value, and it is evaluated lazily.
"""

from pyspark.sql import DataFrame, SparkSession

from dockflow.operators import documents
from dockflow.operators.flow import station_flow
from dockflow.operators.ordered_text import OrderedText
from dockflow.plans.demand.flow import regional_net_flow, load_weekly_trips
from dockflow.runtime import resolve_output_folder
from dockflow.sources.documents import DocumentSet
from dockflow.sources.sinks import Scope
from dockflow.sources.tables import DataSource

STATION_FLOW = DocumentSet("station_flow", ("week_start", "city_id"))
REGIONAL_DEMAND = DocumentSet("regional_demand", ("week_start", "city_id", "region"))


def station_flow_documents(
    spark: SparkSession, data: DataSource, week: int | None, year: int | None
) -> OrderedText:
    return documents.station_flow_documents(
        station_flow(load_weekly_trips(spark, data, week, year))
    )


def regional_demand_documents(
    spark: SparkSession,
    data: DataSource,
    week: int | None,
    year: int | None,
    region: int | None,
) -> OrderedText:
    return documents.region_demand_documents(
        regional_net_flow(spark, data, week, year, region)
    )


def station_flow_export(
    spark: SparkSession,
    data: DataSource,
    output: str | None = None,
    week: int | None = None,
    year: int | None = None,
) -> DataFrame:
    """Export station locations and net flow directions for each city and week.

    Documents are written to ``station_flow/week_start=DATE/city_id=ID``. A single-week run overwrites only that
    week's partitions.
    """
    docs = station_flow_documents(spark, data, week, year).stored()
    STATION_FLOW.replace(docs, resolve_output_folder(spark, output), Scope(week, year))
    return docs.assembled("stations")


def regional_demand_export(
    spark: SparkSession,
    data: DataSource,
    output: str | None = None,
    week: int | None = None,
    year: int | None = None,
    region: int | None = None,
) -> DataFrame:
    """Export hourly station net flow and initial stock for each city, week and region.

    Documents are written to ``regional_demand/week_start=DATE/city_id=ID/region=N``. A run for one week or region
    overwrites only the matching partitions.
    """
    docs = regional_demand_documents(spark, data, week, year, region).stored()
    REGIONAL_DEMAND.replace(
        docs,
        resolve_output_folder(spark, output),
        Scope(week, year, {"region": region}),
    )
    return docs.assembled("stations")
