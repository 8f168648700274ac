"""Schedule van visits that keep station stock between zero and capacity, for schemes without an external model.

Each station's required visits are computed from its own row. Only the assignment of hours needs a whole region, and
it works on visit counts per time window, of which there are at most 300 regardless of the region's size.
"""

from collections import Counter
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.defaults import HOURS_PER_DAY, INITIAL_BIKES, STOPS_PER_HOUR
from dockflow.operators import CITY_WEEK_KEYS
from dockflow.operators.groups import apply_per_group
from dockflow.operators.ranking import with_row_numbers
from dockflow.runtime import materialize

# levels[t] is the cumulative stock change before hour t. Each hour's change is clamped to the station's capacity.
_LEVELS_SQL = """
    aggregate(net_add, array(0L), (levels, net) ->
        array_append(levels, element_at(levels, -1) + greatest(-docks, least(net, docks)))) AS levels
"""
_SLOTS_SCHEMA = (
    "earliest int, due int, first_no bigint, visits bigint, t int, first_turn bigint"
)


def schedule_stops(
    profiles: DataFrame,
    by: Sequence[str] = (*CITY_WEEK_KEYS, "region"),
    opening_bikes: int = INITIAL_BIKES,
    stops_per_hour: int = STOPS_PER_HOUR,
) -> DataFrame:
    """Schedule visits that keep each station's stock between 0 and ``docks`` over its 24 hours of ``net_add``.

    A visit occurs at the start of hour ``t`` and leaves ``stock_after`` bikes; ``bikes`` is the number dropped off,
    negative for a pickup. Visits are as few and as late as possible, but move earlier where that keeps a peak hour
    within ``stops_per_hour``. Any overflow is assigned to an additional ``van``.

    No visit can cover an hour whose net flow exceeds the station's capacity; the excess is reported as ``unmet_bikes``.
    Such an hour has a row even if no visit is needed, in which case ``van`` is null.
    """
    if opening_bikes < 0 or stops_per_hour < 1:
        raise ValueError(
            "opening bikes must not be negative, and a van must make at least one stop an hour"
        )
    station_keys = [*by, "station_id"]
    stations = materialize(
        profiles.selectExpr(
            *station_keys,
            "net_add",
            "docks",
            f"bigint(least({opening_bikes}, docks)) AS opening",
            _LEVELS_SQL,
        )
    )
    window_keys = [*by, "earliest", "due"]
    visit_windows = with_row_numbers(
        _compute_visit_windows(stations, station_keys),
        window_keys,
        need_no=["station_id"],
    )
    counts = visit_windows.groupBy(*window_keys).agg(F.count("*").alias("visits"))
    slots = apply_per_group(
        counts,
        by,
        partial(_assign_visits_to_hours, stops_per_hour=stops_per_hour),
        _SLOTS_SCHEMA,
    )
    scheduled_visits = (
        visit_windows.join(slots, window_keys)
        .filter("need_no BETWEEN first_no AND first_no + visits - 1")
        .selectExpr(
            *station_keys,
            "t",
            f"int((first_turn + need_no - first_no) div {stops_per_hour} + 1) AS van",
        )
        .groupBy(*station_keys)
        .agg(F.expr("sort_array(collect_list(struct(t, van))) AS calls"))
    )
    unmet_demand = (
        stations.selectExpr(*station_keys, "docks", "posexplode(net_add) AS (t, net)")
        .filter("abs(net) > docks")
        .selectExpr(
            *station_keys,
            "t",
            "abs(net) - docks AS unmet_bikes",
            "if(net < 0, docks, 0) AS rack",
        )
    )
    return (
        _compute_visit_loads(
            stations.join(scheduled_visits, station_keys), station_keys
        )
        .join(unmet_demand, [*station_keys, "t"], "full")
        .selectExpr(
            *by,
            "t",
            "van",
            "station_id",
            "coalesce(bikes, 0) AS bikes",
            "coalesce(stock_after, rack) AS stock_after",
            "coalesce(unmet_bikes, 0) AS unmet_bikes",
        )
    )


def _slice_levels_sql(start: str, end: str) -> str:
    return f"slice(levels, {start} + 1, {end} - {start} + 1)"


def _fits_capacity_sql(start: str, end: str) -> str:
    """Build a predicate for whether some stock at hour ``start`` stays within capacity until hour ``end`` begins."""
    return f"array_max({_slice_levels_sql(start, end)}) - array_min({_slice_levels_sql(start, end)}) <= docks"


def _compute_visit_windows(
    stations: DataFrame, station_keys: Sequence[str]
) -> DataFrame:
    """Return one row per visit, with its ``due`` hour and the ``earliest`` hour that covers demand until the next."""
    is_feasible_sql = f"""
        if(size(dues) = 0, opening + levels[t + 1] BETWEEN 0 AND docks, {_fits_capacity_sql("element_at(dues, -1)", "t + 1")})
    """
    due_hours_sql = f"""
        aggregate(sequence(0, {HOURS_PER_DAY - 1}), CAST(array() AS array<int>), (dues, t) ->
            if({is_feasible_sql}, dues, array_append(dues, t)))
    """
    return (
        stations.withColumn("dues", F.expr(due_hours_sql))
        .selectExpr("*", "posexplode(dues) AS (n, due)")
        .selectExpr(
            "*",
            "sequence(coalesce(get(dues, n - 1) + 1, 0), due) AS options",
            f"coalesce(get(dues, n + 1), {HOURS_PER_DAY}) AS next_due",
        )
        .selectExpr(
            *station_keys,
            "due",
            f"array_min(filter(options, t -> {_fits_capacity_sql('t', 'next_due')})) AS earliest",
        )
    )


def _assign_visits_to_hours(
    earliest: np.ndarray, due: np.ndarray, visits: np.ndarray, *, stops_per_hour: int
) -> tuple:
    """Greedily assign visits to hours, iterating backwards through the day.

    Each hour takes the visits that cannot move earlier, then fills its spare van capacity with other eligible visits.
    """
    assigned, slots = Counter(), []
    for t in reversed(range(HOURS_PER_DAY)):
        open_windows = np.flatnonzero((earliest <= t) & (t <= due))[::-1]
        required = sum(
            visits[window] - assigned[window]
            for window in open_windows
            if earliest[window] == t
        )
        capacity = stops_per_hour * max(1, -(-required // stops_per_hour))
        used = 0
        for window in open_windows:
            if batch_size := min(visits[window] - assigned[window], capacity - used):
                slots.append(
                    (
                        earliest[window],
                        due[window],
                        assigned[window],
                        batch_size,
                        t,
                        used,
                    )
                )
                assigned[window] += batch_size
                used += batch_size
    return tuple(np.array(slots, np.int64).T)


def _compute_visit_loads(stations: DataFrame, station_keys: Sequence[str]) -> DataFrame:
    """Compute the fewest bikes each visit must move to cover demand until the next. Stock is a base plus ``levels``."""
    levels_sql = _slice_levels_sql(
        "calls[n].t", f"coalesce(get(calls, n + 1).t, {HOURS_PER_DAY})"
    )
    next_base_sql = f"greatest(-array_min({levels_sql}), least(element_at(bases, -1), docks - array_max({levels_sql})))"
    bases_sql = f"aggregate(sequence(0, size(calls) - 1), array(opening), (bases, n) -> array_append(bases, {next_base_sql}))"
    return (
        stations.withColumn("bases", F.expr(bases_sql))
        .selectExpr("*", "posexplode(calls) AS (n, visit)")
        .selectExpr(
            *station_keys,
            "visit.*",
            "bases[n + 1] - bases[n] AS bikes",
            "bases[n + 1] + levels[visit.t] AS stock_after",
        )
    )
