"""Join service regions to stations and aggregate the flows between regions.

Regions are joined to aggregated counts, never to individual rides, so a busy station cannot skew a join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.operators import CITY_WEEK_KEYS

# Default region for stations without an assignment.
NO_REGION = 0


def filter_region(df: DataFrame, region: int | None) -> DataFrame:
    """Filter to one region, or return all rows if ``region`` is None."""
    return df if region is None else df.filter(F.col("region") == region)


def join_all_regions(df: DataFrame, regions: DataFrame) -> DataFrame:
    """Join each row to every region its station is assigned to. Unassigned stations are dropped."""
    return df.join(regions.select("station_id", "region").distinct(), "station_id")


def get_primary_regions(regions: DataFrame) -> DataFrame:
    """Return each station's primary region: the lowest region ID it is assigned to."""
    return regions.groupBy("station_id").agg(F.min("region").alias("region"))


def with_primary_region(
    df: DataFrame,
    regions: DataFrame,
    station_col: str = "station_id",
    output_col: str = "region",
) -> DataFrame:
    """Add the station's primary region, or ``NO_REGION``, without dropping or duplicating rows."""
    primary_regions = get_primary_regions(regions).toDF(station_col, output_col)
    return df.join(primary_regions, station_col, "left").fillna({output_col: NO_REGION})


def audit_assignments(regions: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each distinct assignment, flagging duplicates, conflicts and unknown stations."""
    assignments = regions.groupBy("station_id", "region").agg(
        F.expr("count(*) AS listings")
    )
    known_stations = stations.selectExpr("station_id", "true AS known").distinct()
    return assignments.join(known_stations, "station_id", "left").selectExpr(
        "station_id",
        "region",
        "listings",
        "count(*) OVER (PARTITION BY station_id) > 1 AS conflicting",
        "known IS NOT NULL AS known",
    )


def region_transfers(
    od_counts: DataFrame, regions: DataFrame, by: Sequence[str] = CITY_WEEK_KEYS
) -> DataFrame:
    """Sum origin-destination counts by region pair. ``net_trips`` subtracts the trips in the reverse direction."""
    od_counts = with_primary_region(
        od_counts, regions, "start_station_id", "from_region"
    )
    od_counts = with_primary_region(od_counts, regions, "end_station_id", "to_region")
    region_flows = od_counts.groupBy(*by, "from_region", "to_region").agg(
        F.sum("trips").alias("trips")
    )
    pair_window = Window.partitionBy(
        *by, F.least("from_region", "to_region"), F.greatest("from_region", "to_region")
    )
    net_trips = F.expr("2 * trips") - F.sum("trips").over(pair_window)
    return region_flows.withColumn(
        "net_trips", F.when(F.expr("from_region = to_region"), 0).otherwise(net_trips)
    )


def imbalance_rollup(weekly_flows: DataFrame, regions: DataFrame) -> DataFrame:
    """Roll up weekly station flows per region, per city and across all cities."""
    keys = ["week_start", "city_id", "region"]
    totals = (
        with_primary_region(weekly_flows, regions)
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'region' WHEN 1 THEN 'city' ELSE 'all' END AS level"
            ),
            F.expr("count(*) AS stations"),
            F.expr("sum(departures) AS departures"),
            F.expr("sum(arrivals) AS arrivals"),
            F.expr("sum(greatest(net_add, 0)) AS surplus"),
            F.expr("sum(greatest(-net_add, 0)) AS deficit"),
        )
    )
    return totals.select(
        "week_start",
        "level",
        "city_id",
        "region",
        "stations",
        "departures",
        "arrivals",
        "surplus",
        "deficit",
    )
