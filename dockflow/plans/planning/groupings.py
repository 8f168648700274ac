"""Cluster stations by location and by usage pattern."""

from pyspark.sql import DataFrame, SparkSession

from dockflow.defaults import REGIONS_PER_CITY
from dockflow.operators import CITY_KEYS, usage
from dockflow.operators.clustering import cluster_stations
from dockflow.operators.stations import get_station_entries
from dockflow.sources.tables import DataSource, load


def geographic_regions(
    spark: SparkSession, data: DataSource, regions: int = REGIONS_PER_CITY
) -> DataFrame:
    """Propose compact service regions for each city by clustering station coordinates.

    Regions are numbered from 1 in order of their smallest station id. A city with too few distinct locations gets
    fewer regions.
    """
    entries = get_station_entries(load(spark, data, "stations"))
    return cluster_stations(entries, CITY_KEYS, regions).select(
        "station_id", "city_id", "region"
    )


def station_usage_clusters(
    spark: SparkSession, data: DataSource, clusters: int = 4, min_ends: int = 50
) -> DataFrame:
    """Cluster stations by their hourly departure and arrival patterns.

    A ``profile`` is a vector of 48 proportions: departures by hour, then arrivals by hour. Stations with fewer than
    ``min_ends`` departures and arrivals combined are too noisy to cluster and are excluded.
    """
    return usage.cluster_profiles(
        usage.usage_profiles(load(spark, data, "trips"), min_ends), clusters
    )
