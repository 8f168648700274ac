"""Simulation of capacity-limited station stock, including failed pickups when empty and failed returns when full.

Any segment of a station's day reduces to a fixed-size summary. Given an opening stock between ``low`` and ``high``, it
has ``lost`` failed pickups, ``refused`` failed returns and a net stock change of ``shift``. Each bike below ``low``
adds a failed pickup, each bike above ``high`` adds a failed return, and the closing stock is that of the nearer bound.
Consecutive summaries compose, so events are pre-aggregated per minute and no task collects a busy station's full day.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.defaults import INITIAL_BIKES, STATION_DOCKS
from dockflow.functions.clock import minute_of_day
from dockflow.operators import CITY_KEYS
from dockflow.operators.flow import hourly_net_flow
from dockflow.operators.ranking import with_row_numbers
from dockflow.operators.stock import STATION_KEYS, STATION_DAY_KEYS
from dockflow.operators.stops import filter_hour_range
from dockflow.operators.trips import get_latest_versions, timed_ends
from dockflow.runtime import materialize


def with_docks(
    df: DataFrame, station_docks: DataFrame | None, default_docks: int = STATION_DOCKS
) -> DataFrame:
    """Add each station's ``docks``, falling back to ``default_docks`` where the count is missing."""
    if station_docks is None:
        return df.withColumn("docks", F.lit(default_docks))
    return df.join(station_docks, "station_id", "left").fillna({"docks": default_docks})


def simulate_failures_with_visits(
    trips: DataFrame,
    van_stops: DataFrame,
    station_docks: DataFrame,
    opening_bikes: int = INITIAL_BIKES,
) -> DataFrame:
    """Count failed pickups and returns per station and day when van visits reset the stock to its opening level.

    ``saved`` is the number of failures avoided compared with a baseline without visits.
    """
    minute_keys = [*STATION_DAY_KEYS, "docks", "minute"]
    events = (
        timed_ends(get_latest_versions(trips))
        .groupBy(*STATION_DAY_KEYS, "seen_at", "is_start")
        .agg(F.expr("sum(if(is_start, -1, 1)) AS net_add"))
    )
    minute_summaries = (
        with_docks(events.withColumn("minute", minute_of_day("seen_at")), station_docks)
        .groupBy(*minute_keys)
        .agg(
            _summary("seen_at", "is_start").alias("stretch"),
            F.expr("-sum(least(net_add, 0)) AS departures"),
            F.expr("sum(greatest(net_add, 0)) AS arrivals"),
        )
    )
    visits = (
        filter_hour_range(van_stops)
        .selectExpr(*STATION_KEYS, "plan_date AS day", "60 * t AS minute")
        .distinct()
    )
    # Visits have a null ``stretch``, so they sort before trips in the same minute.
    daily_summaries = (
        minute_summaries.unionByName(
            with_docks(visits, station_docks), allowMissingColumns=True
        )
        .groupBy(*STATION_DAY_KEYS, "docks")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(minute, stretch))).stretch AS stretches"
            ),
            *(
                F.expr(f"coalesce(sum({metric}), 0) AS {metric}")
                for metric in ("departures", "arrivals")
            ),
            F.expr("count_if(stretch IS NULL) AS visits"),
        )
    )
    opening_stock = F.least(F.lit(opening_bikes), "docks")
    scenarios = {
        "served": _simulate_stock(F.col("stretches"), opening_stock),
        "alone": _simulate_stock(F.array_compact("stretches"), opening_stock),
    }
    return daily_summaries.withColumns(scenarios).selectExpr(
        *STATION_DAY_KEYS,
        "departures",
        "arrivals",
        "visits",
        "served.moved AS bikes_moved",
        "served.lost AS lost_pickups",
        "served.refused AS refused_returns",
        "alone.lost + alone.refused - served.lost - served.refused AS saved",
    )


def best_opening_stock(
    trips: DataFrame, station_docks: DataFrame, bikes_per_station: int = INITIAL_BIKES
) -> DataFrame:
    """Allocate each city's fleet (``bikes_per_station`` times its station count) to minimise unmet hourly flow.

    A station's k-th bike prevents a failure on days where ``k <= low`` and causes one on days where ``k > high``.
    This marginal gain never increases with k, so greedy allocation by descending gain is exactly optimal.
    """
    hourly_flows = with_docks(hourly_net_flow(trips, ["city_id", "day"]), station_docks)
    daily_summaries = hourly_flows.groupBy(*STATION_DAY_KEYS, "docks").agg(
        _summary("hour").alias("stretch")
    )
    stations = materialize(
        daily_summaries.groupBy(*STATION_KEYS, "docks").agg(
            F.collect_list("stretch").alias("days")
        )
    )
    marginal_gains = (
        stations.selectExpr("*", "explode(sequence(1, docks)) AS k")
        .selectExpr(
            *STATION_KEYS,
            "k",
            "size(filter(days, d -> k <= d.low)) - size(filter(days, d -> k > d.high)) AS worth",
        )
        .filter("worth > 0")
    )
    fleet_sizes = stations.groupBy(*CITY_KEYS).agg(
        (F.count("*") * bikes_per_station).alias("fleet")
    )
    allocations = (
        with_row_numbers(
            marginal_gains, CITY_KEYS, position=[F.desc("worth"), "station_id", "k"]
        )
        .join(fleet_sizes, list(CITY_KEYS))
        .filter("position < fleet")
        .groupBy(*STATION_KEYS)
        .agg(F.max("k").alias("opening_bikes"))
    )

    def unmet_demand_sql(stock: str | int) -> str:
        return f"aggregate(days, 0L, (n, d) -> n + d.lost + d.refused + greatest(d.low - {stock}, {stock} - d.high, 0))"

    return (
        stations.join(allocations, list(STATION_KEYS), "left")
        .fillna({"opening_bikes": 0})
        .selectExpr(
            *STATION_KEYS,
            "docks",
            "opening_bikes",
            f"{unmet_demand_sql('opening_bikes')} AS unmet_bikes",
            f"{unmet_demand_sql(bikes_per_station)} AS baseline_unmet",
        )
    )


def _bigint_struct(**fields: Column) -> Column:
    return F.struct(
        *(value.cast("bigint").alias(name) for name, value in fields.items())
    )


def _positive_part(value: Column) -> Column:
    return F.greatest(value, F.lit(0))


def _clamp_stock(stock: Column, segment: Column) -> Column:
    return F.greatest(segment["low"], F.least(stock, segment["high"]))


def _summary(*order: str) -> Column:
    """Build an aggregate that folds a group's ``net_add`` changes, sorted by ``order``, into one segment summary."""
    net_add, docks = F.col("net_add"), F.col("docks")
    shift = F.greatest(-docks, F.least(net_add, docks))
    lost = _positive_part(shift - net_add)
    refused = _positive_part(net_add - shift)
    segment = _bigint_struct(
        low=_positive_part(-shift),
        high=docks - _positive_part(shift),
        shift=shift,
        lost=lost,
        refused=refused,
    )
    identity = _bigint_struct(
        low=F.lit(0), high=docks, shift=F.lit(0), lost=F.lit(0), refused=F.lit(0)
    )
    segments = F.sort_array(F.collect_list(F.struct(*order, segment.alias("change"))))[
        "change"
    ]
    return F.aggregate(segments, identity, _compose_segments)


def _compose_segments(first: Column, second: Column) -> Column:
    lost = _positive_part(second["low"] - first["high"] - first["shift"])
    refused = _positive_part(first["low"] + first["shift"] - second["high"])
    return _bigint_struct(
        low=_clamp_stock(second["low"] - first["shift"], first),
        high=_clamp_stock(second["high"] - first["shift"], first),
        shift=first["shift"] + second["shift"] + lost - refused,
        lost=first["lost"] + second["lost"] + lost,
        refused=first["refused"] + second["refused"] + refused,
    )


def _simulate_stock(segments: Column, opening_stock: Column) -> Column:
    """Simulate stock over a day's segments. A null segment marks a van visit, which restores ``opening_stock``."""

    def apply_segment(state: Column, segment: Column) -> Column:
        stock = state["stock"]
        moved = state["moved"]
        lost = state["lost"]
        refused = state["refused"]
        after_visit = _bigint_struct(
            stock=opening_stock,
            moved=moved + F.abs(opening_stock - stock),
            lost=lost,
            refused=refused,
        )
        after_trips = _bigint_struct(
            stock=_clamp_stock(stock, segment) + segment["shift"],
            moved=moved,
            lost=lost + segment["lost"] + _positive_part(segment["low"] - stock),
            refused=refused
            + segment["refused"]
            + _positive_part(stock - segment["high"]),
        )
        return F.when(segment.isNull(), after_visit).otherwise(after_trips)

    return F.aggregate(
        segments,
        _bigint_struct(
            stock=opening_stock, moved=F.lit(0), lost=F.lit(0), refused=F.lit(0)
        ),
        apply_segment,
    )
