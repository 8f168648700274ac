"""Station clustering by hourly departure and arrival profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.defaults import HOURS_PER_DAY
from dockflow.operators.flow import hourly_net_flow
from dockflow.runtime import materialize

_STATIONS_PER_TASK = 5000
_UNTIL_SETTLED = {"seed": 0, "maxIter": 10_000, "tol": 1e-12}


def usage_profiles(trips: DataFrame, min_trip_ends: int) -> DataFrame:
    """Build each station's usage profile: hourly departures, then hourly arrivals, normalised by total ``ends``."""
    share_exprs = (
        f"transform(sequence(0, {HOURS_PER_DAY - 1}), hour -> coalesce(by_hour[hour].{side}, 0) / ends)"
        for side in ("departures", "arrivals")
    )
    return (
        hourly_net_flow(trips, by=())
        .groupBy("station_id")
        .agg(
            F.expr("sum(departures + arrivals) AS ends"),
            F.expr(
                "map_from_entries(collect_list(struct(hour, struct(departures, arrivals)))) AS by_hour"
            ),
        )
        .filter(F.col("ends") >= min_trip_ends)
        .selectExpr(
            "station_id", "ends", f"concat({', '.join(share_exprs)}) AS profile"
        )
    )


def cluster_profiles(profiles: DataFrame, k: int) -> DataFrame:
    """Add each station's k-means ``cluster`` and its ``distance`` from the cluster centroid.

    Initial centroids are sampled per partition. Repartitioning and sorting by station ID makes the result
    deterministic regardless of the Spark cluster or input order.
    """
    profiles = materialize(profiles)
    num_stations, num_distinct_profiles = profiles.agg(
        F.count("*"), F.count_distinct("profile")
    ).first()
    k = min(k, num_distinct_profiles)
    if k < 2:
        return profiles.selectExpr("*", "0 AS cluster", "0D AS distance")
    features = profiles.withColumn("features", array_to_vector("profile"))
    training_df = features.repartition(
        1 + num_stations // _STATIONS_PER_TASK, "station_id"
    ).sortWithinPartitions("station_id")
    model = KMeans(predictionCol="cluster", k=k, initSteps=k, **_UNTIL_SETTLED).fit(
        training_df
    )
    if model.summary.numIter >= model.getMaxIter():
        raise RuntimeError("the usage clusters did not settle")
    centroid = F.array(*(F.lit(centroid) for centroid in model.clusterCenters()))[
        F.col("cluster")
    ]
    distance_expr = "sqrt(aggregate(zip_with(profile, centre, (x, y) -> x - y), 0D, (total, gap) -> total + gap * gap))"
    clustered = model.transform(features).withColumn("centre", centroid)
    return clustered.selectExpr(
        *profiles.columns, "cluster", f"{distance_expr} AS distance"
    )
