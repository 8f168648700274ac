"""Assignment of scheduled stops to each region's available vans.

Stops and vans are numbered separately and matched with an equi-join, which avoids a cross join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.defaults import HOURS_PER_DAY, LEEWAY_HOURS, STOPS_PER_HOUR
from dockflow.operators import SCHEDULE_KEYS, SCHEDULE_HOUR_KEYS
from dockflow.operators.ranking import with_row_numbers
from dockflow.runtime import materialize

VAN_SHIFT_KEYS = (*SCHEDULE_KEYS, "van_id")
VAN_HOUR_KEYS = (*VAN_SHIFT_KEYS, "t")
_REGION_KEYS = ("city_id", "region")
_REGION_HOUR_KEYS = (*_REGION_KEYS, "t")


def build_duty_roster(vans: DataFrame) -> DataFrame:
    """Return one row per van and shift hour ``t``. ``van_no`` ranks each hour's vans from 0 by descending capacity."""
    van_hours = vans.selectExpr(
        *_REGION_KEYS,
        "van_id",
        "capacity",
        "explode(sequence(first_hour, last_hour)) AS t",
    )
    return materialize(
        with_row_numbers(
            van_hours, _REGION_HOUR_KEYS, van_no=[F.desc("capacity"), "van_id"]
        ).drop("capacity")
    )


def assign_staffed_hours(
    validated_stops: DataFrame, roster: DataFrame, leeway_hours: int = LEEWAY_HOURS
) -> DataFrame:
    """Add each stop's ``staffed_hour``: the nearest hour with a van on shift. Ties go to the earlier hour.

    A null ``reason`` is set to ``no_van`` if the region has no vans, or ``off_shift`` if none is on shift within
    ``leeway_hours`` of the stop.
    """
    if leeway_hours < 0:
        raise ValueError("the leeway must not be negative")
    nearest_hour_sql = "array_min(transform(staffed, hour -> array(abs(hour - t), hour)))[1] AS staffed_hour"
    staffed_hours = (
        roster.groupBy(*_REGION_KEYS)
        .agg(F.collect_set("t").alias("staffed"))
        .selectExpr("*", f"explode(sequence(0, {HOURS_PER_DAY - 1})) AS t")
        .selectExpr(*_REGION_HOUR_KEYS, nearest_hour_sql)
    )
    reason_sql = f"""
        CASE WHEN staffed_hour IS NULL THEN 'no_van' WHEN abs(staffed_hour - t) > {leeway_hours} THEN 'off_shift' END
    """
    return validated_stops.join(
        staffed_hours, list(_REGION_HOUR_KEYS), "left"
    ).withColumn("reason", F.coalesce("reason", F.expr(reason_sql)))


def with_bearing(stops: DataFrame, stations: DataFrame, cities: DataFrame) -> DataFrame:
    """Add each station's compass ``bearing`` from its city's depot, in degrees. Null if its coordinates are unknown."""
    east_offset_sql = "(pmod(longitude - depot_longitude + 180, 360) - 180) * cos(radians(depot_latitude))"
    return (
        stops.join(
            stations.select("station_id", "latitude", "longitude"), "station_id", "left"
        )
        .join(cities.drop("depot_id"), "city_id", "left")
        .selectExpr(
            *stops.columns,
            f"pmod(degrees(atan2({east_offset_sql}, latitude - depot_latitude)), 360) AS bearing",
        )
    )


def assign_stops_to_vans(
    stops: DataFrame, roster: DataFrame, stops_per_hour: int = STOPS_PER_HOUR
) -> DataFrame:
    """Assign each stop a ``van_id``, set ``t`` to its staffed hour and flag rescheduled stops with ``is_moved``.

    Each hour dispatches the fewest vans that keep each within ``stops_per_hour``, capped at the number on shift. The
    sweep algorithm (Gillett and Miller, 1974) splits the stops evenly, clockwise from north around the depot, so each
    van covers its own sector. Null bearings sort last. Duplicate stops at a station in the same hour become one visit.
    """
    if stops_per_hour < 1:
        raise ValueError("a van must make at least one stop an hour")
    visits = (
        stops.withColumns(
            {
                "is_moved": F.col("t") != F.col("staffed_hour"),
                "t": F.col("staffed_hour"),
            }
        )
        .groupBy(*SCHEDULE_HOUR_KEYS, "depot_id", "station_id", "bearing")
        .agg(
            F.max("stop_id").alias("stop_id"), F.bool_and("is_moved").alias("is_moved")
        )
    )
    ranked = with_row_numbers(
        visits, SCHEDULE_HOUR_KEYS, turn=[F.asc_nulls_last("bearing"), "station_id"]
    )
    van_count_sql = (
        f"least(on_shift, (calls + {stops_per_hour - 1}) div {stops_per_hour})"
    )
    return (
        ranked.join(
            ranked.groupBy(*SCHEDULE_HOUR_KEYS).agg(F.expr("count(*) AS calls")),
            list(SCHEDULE_HOUR_KEYS),
        )
        .join(
            roster.groupBy(*_REGION_HOUR_KEYS).agg(F.expr("count(*) AS on_shift")),
            list(_REGION_HOUR_KEYS),
        )
        .withColumn("van_no", F.expr(f"turn * {van_count_sql} div calls"))
        .join(roster, [*_REGION_HOUR_KEYS, "van_no"])
        .select(*VAN_HOUR_KEYS, "depot_id", "station_id", "stop_id", "is_moved")
    )
