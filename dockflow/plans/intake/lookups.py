"""Export the station dictionary, regions and road legs as CSV and load the exported files.

Each job builds its result from the file it has just written, which also verifies that the file can be read back.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators.costs import validate_legs
from dockflow.operators.regions import audit_assignments
from dockflow.operators.stations import deduplicate_stations
from dockflow.runtime import materialize, run_together
from dockflow.sources.schemas import TABLE_SCHEMAS
from dockflow.sources.sinks import RunOutput, write_csv
from dockflow.sources.store import Store, Table
from dockflow.sources.tables import (
    DataSource,
    load,
    read_regions,
    read_road_legs,
    read_stations,
)

ROAD_COSTS = Table("road_costs", TABLE_SCHEMAS["road_legs"])


def load_station_dictionary(
    spark: SparkSession, data: DataSource, output: str | None = None
) -> DataFrame:
    """Deduplicate the dictionary to one row per station, with its name and numeric coordinates.

    Keeps the row with the most trips among those with coordinates, so ``nan,nan`` never overrides a known location.
    ``entries`` is the station's row count before deduplication.
    """
    run = RunOutput.at(spark, output)
    run.csv("stations", load(spark, data, "stations"))
    stations = read_stations(spark, run.path("stations"))
    entry_counts = stations.groupBy("station_id").agg(F.expr("count(*) AS entries"))
    deduplicated = deduplicate_stations(stations).join(entry_counts, "station_id")
    return deduplicated.select(
        "station_id", "city_id", "station_name", "latitude", "longitude", "entries"
    )


def load_station_regions(
    spark: SparkSession, data: DataSource, output: str | None = None
) -> DataFrame:
    """Flag duplicate, conflicting and unknown region assignments, and write the stations partitioned by region.

    Returns one row per distinct station and region. ``listings`` counts its occurrences, ``conflicting`` flags
    stations with multiple regions, and ``known`` flags stations present in the dictionary.
    """
    regions = load(spark, data, "station_regions")
    stations = load(spark, data, "stations")
    run = RunOutput.at(spark, output)
    run.csv("station_regions", regions)
    assignments = materialize(
        audit_assignments(read_regions(spark, run.path("station_regions")), stations)
    )
    write_csv(assignments, run.path("region_stations"), ["region"], ["station_id"])
    return assignments


def load_road_legs(
    spark: SparkSession, data: DataSource, output: str | None = None
) -> DataFrame:
    """Validate the saved road legs, quarantine the blank ones and store the rest with one row per leg.

    A leg with the same origin and destination is ``self`` and has zero cost; any other leg missing its distance or
    duration is ``blank``. ``has_return`` indicates whether the reverse leg is usable.
    """
    run = RunOutput.at(spark, output)
    run.csv("road_legs", load(spark, data, "road_legs"))
    legs = materialize(validate_legs(read_road_legs(spark, run.path("road_legs"))))
    store = Store(spark, run.folder)
    with store.update("road legs", str(run.run_date)):
        run_together(
            spark,
            lambda: run.csv("blank_legs", legs.filter("status = 'blank'")),
            lambda: store.replace(ROAD_COSTS, legs.filter("status != 'blank'")),
        )
    return legs
