"""Build and clean the station dictionary."""

from pyspark.sql import DataFrame, SparkSession

from dockflow.operators import CITY_KEYS, stations
from dockflow.operators.groups import all_groups_fit
from dockflow.runtime import materialize
from dockflow.sources.sinks import RunOutput
from dockflow.sources.tables import DataSource, load


def station_dictionary(
    spark: SparkSession, data: DataSource, output: str | None = None
) -> DataFrame:
    """Build the station dictionary from departures and write it as CSV with a header, sorted by city and ``position``.

    Each combination of name variant and rounded ``lon,lat`` coordinates has its own row and departure count. Stations
    with only arrivals are excluded.
    """
    dictionary_rows = materialize(
        stations.dictionary_rows(
            stations.count_departures_by_location(load(spark, data, "trips"))
        )
    )
    dictionary = stations.number_dictionary_rows(
        dictionary_rows, groups_fit=all_groups_fit(dictionary_rows, CITY_KEYS)
    )
    write_dictionary(RunOutput.at(spark, output), dictionary)
    return dictionary


def write_dictionary(run: RunOutput, dictionary: DataFrame) -> None:
    sort_keys = ["city_id", "position"]
    run.csv("station_dictionary", dictionary.repartitionByRange(*sort_keys), sort_keys)


def reconcile_stations(spark: SparkSession, data: DataSource) -> DataFrame:
    """Merge each station's name variants into one dictionary row under its most common name.

    Counts are summed and the other variants are kept in ``other_names``. A relocated station keeps one row per
    location.
    """
    return stations.merge_name_variants(load(spark, data, "stations"))


def station_history(spark: SparkSession, data: DataSource) -> DataFrame:
    """Build an SCD Type 2 history of each station's name and location from trip records.

    Each day uses its most common name and coordinates, so an isolated typo doesn't create a new version.
    ``valid_to`` is the first day of the next version, or null for the current version.
    """
    return stations.station_history(load(spark, data, "trips"))
