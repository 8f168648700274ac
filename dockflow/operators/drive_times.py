"""Driving time predictions for all station pairs, from a regression on the measured legs.

Each city's times are fitted by least squares as ``a * sqrt(distance) + b * distance``, because short drives are
slower per metre. The fit depends only on exact sums, so each pair's own contribution can be subtracted to give
a leave-one-out prediction for every pair.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions import units
from dockflow.functions.geodesy import sphere_km
from dockflow.operators.costs import get_legs_with_metric
from dockflow.operators.pairs import station_pairs
from dockflow.runtime import materialize

# The weight, in legs, of pooled cross-city data in each city's fit, and the shrinkage towards the baseline estimate.
_POOLED_LEGS = 10
_RIDGE_PENALTY = 1e-4

# Each pair's terms in the normal equations. ``excess`` is the sum of its legs' residuals against the baseline.
_REGRESSION_TERMS = {
    "n": "known",
    "rr": "known * root * root",
    "rm": "known * root * metres",
    "mm": "known * metres * metres",
    "re": "root * excess",
    "me": "metres * excess",
}


def fit_drive_times(stations: DataFrame, road_legs: DataFrame) -> DataFrame:
    """Return the actual, baseline and predicted seconds for both directions of every station pair in a city."""
    durations = get_legs_with_metric(road_legs, "duration_s")
    km = sphere_km("a.latitude", "a.longitude", "b.latitude", "b.longitude")
    pairs = materialize(
        station_pairs(stations.select("city_id", "station_id", "latitude", "longitude"))
        .select(
            "city_id",
            F.expr("a.station_id AS a_id"),
            F.expr("b.station_id AS b_id"),
            km.alias("km"),
        )
        .withColumn(
            "baseline_s", units.driving_seconds(units.estimate_road_metres("km"))
        )
        .join(durations.toDF("a_id", "b_id", "there_s"), ["a_id", "b_id"], "left")
        .join(durations.toDF("b_id", "a_id", "back_s"), ["a_id", "b_id"], "left")
        .selectExpr(
            "*",
            "int(there_s IS NOT NULL) + int(back_s IS NOT NULL) AS known",
            "bigint(km * 1000) AS metres",
            "bigint(sqrt(km) * 1000) AS root",
            "bigint(rint(coalesce(there_s - baseline_s, 0) + coalesce(back_s - baseline_s, 0))) AS excess",
        )
    )
    sums = F.struct(
        *(
            F.expr(f"sum(CAST({term} AS decimal(20))) AS {name}")
            for name, term in _REGRESSION_TERMS.items()
        )
    )
    pooling_weight_sql = (
        f"{_POOLED_LEGS} / greatest(double(everywhere.n - known), {_POOLED_LEGS})"
    )
    leave_one_out_sums = (
        f"double(city.{name} - {term}) + double(everywhere.{name} - {term}) * {pooling_weight_sql} AS {name}"
        for name, term in _REGRESSION_TERMS.items()
    )
    correction_sql = "(root * (re * mm - me * rm) + metres * (me * rr - re * rm)) / (rr * mm - rm * rm)"
    return (
        pairs.join(pairs.groupBy("city_id").agg(sums.alias("city")), "city_id")
        .withColumn("everywhere", pairs.agg(sums).scalar())
        .selectExpr("*", *leave_one_out_sums)
        .withColumns(
            {
                name: F.expr(f"{name} * (1 + {_RIDGE_PENALTY:e}) + 1")
                for name in ("rr", "mm")
            }
        )
        .withColumn(
            "predicted_s", F.expr(f"greatest(baseline_s + {correction_sql}, 0)")
        )
        .selectExpr(
            "*",
            "stack(2, a_id, b_id, there_s, b_id, a_id, back_s) AS (from_id, to_id, actual_s)",
        )
        .select("from_id", "to_id", "city_id", "actual_s", "baseline_s", "predicted_s")
    )
