"""Approximate aggregations using mergeable sketches, whose size doesn't grow with the number of rides."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.clock import seconds_between
from dockflow.operators import CITY_WEEK_KEYS
from dockflow.operators.trips import STATION_IDS, filter_not_null

# 2^14 HyperLogLog registers give a standard error of 0.8%. The quantile accuracy gives a rank error of at most 0.1%.
_REGISTER_BITS = 14
_QUANTILE_ACCURACY = 1000


def distinct_paths(trips: DataFrame) -> DataFrame:
    """Estimate distinct paths per city-week, city, week and overall. Coarser levels merge the city-week sketches."""
    level_sql = "CASE grouping_id() WHEN 0 THEN 'city_week' WHEN 1 THEN 'city' WHEN 2 THEN 'week' ELSE 'all' END AS level"
    return (
        filter_not_null(trips, *STATION_IDS)
        .groupBy(*CITY_WEEK_KEYS)
        .agg(
            F.expr("count(*) AS trips"),
            F.hll_sketch_agg(F.xxhash64(*STATION_IDS), _REGISTER_BITS).alias("sketch"),
        )
        .cube(*CITY_WEEK_KEYS)
        .agg(
            F.expr(level_sql),
            F.expr("sum(trips) AS trips"),
            F.expr("hll_union_agg(sketch) AS sketch"),
        )
        .selectExpr(
            "level", *CITY_WEEK_KEYS, "trips", "hll_sketch_estimate(sketch) AS paths"
        )
    )


def ride_time_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of ride duration per start station, in seconds."""
    quantiles = F.percentile_approx(
        seconds_between("started_at", "ended_at"), [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
    )
    return (
        filter_not_null(trips, "start_station_id")
        .filter("ended_at > started_at")
        .groupBy("city_id", F.col("start_station_id").alias("station_id"))
        .agg(F.expr("count(*) AS rides"), quantiles.alias("q"))
        .selectExpr(
            "city_id",
            "station_id",
            "rides",
            "q[0] AS p50_s",
            "q[1] AS p90_s",
            "q[2] AS p99_s",
        )
    )
