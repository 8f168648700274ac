"""Forecasts for the week starting on ``origin``, trained only on trips that started before it.

Each model is a closed-form expression over integer sums. It is fitted in a single aggregation, and its
results are deterministic regardless of how the trips are partitioned.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.defaults import HOURS_PER_DAY
from dockflow.operators.flow import hourly_net_flow, station_net_flow
from dockflow.operators.stock import STATION_KEYS
from dockflow.operators.trips import filter_not_null
from dockflow.runtime import materialize

# Exponential decay factor: each week's weight relative to the following week.
_WEEKLY_DECAY = 0.9
# Prior strengths, as trip pseudo-counts, for the city's weekday profile and for zero hourly net flow.
_WEEKDAY_PRIOR = 60
_BALANCE_PRIOR = 5
# Scale factor at which the logistic function best approximates the standard normal CDF.
_PROBIT_SLOPE = 1.702


def _with_week_offset(trips: DataFrame, origin: date) -> DataFrame:
    """Add ``age`` (weeks before the forecast week) and ``slot`` (day within the week), dropping later weeks."""
    day_offset = F.datediff(F.to_date("started_at"), F.lit(origin))
    return trips.withColumns(
        {"age": -F.floor(day_offset / 7), "slot": F.pmod(day_offset, 7)}
    ).filter("age >= 0")


def _decay_weight_sql(age_col: str) -> str:
    return f"bigint(rint(1e4 * pow({_WEEKLY_DECAY}, {age_col})))"


def daily_departures(trips: DataFrame, origin: date) -> DataFrame:
    """Forecast departures per station and day as an exponentially weighted weekly level times a weekday share.

    The level covers only the weeks since the station opened. Low-volume stations are shrunk towards the city's
    weekday profile. The prediction is the median of a Poisson count with that mean, which minimises absolute error.
    """
    weekday_counts = materialize(
        _with_week_offset(filter_not_null(trips, "start_station_id"), origin)
        .groupBy("city_id", F.col("start_station_id").alias("station_id"), "slot")
        .agg(
            F.expr("count_if(age = 0) AS actual"),
            F.expr("count_if(age = 1) AS baseline"),
            F.expr("count_if(age > 0) AS seen"),
            F.expr(f"sum(if(age > 0, {_decay_weight_sql('age')}, 0)) AS weighted"),
            F.expr("max(age) AS weeks"),
        )
    )
    city_profile = weekday_counts.groupBy("city_id", "slot").agg(
        F.expr(
            "try_divide(sum(seen), sum(sum(seen)) OVER (PARTITION BY city_id)) AS city_share"
        )
    )
    level_sql = f"weighted / aggregate(sequence(1L, weeks), 0L, (total, age) -> total + {_decay_weight_sql('age')})"
    share_sql = (
        f"(seen + {_WEEKDAY_PRIOR} * city_share) / (station_seen + {_WEEKDAY_PRIOR})"
    )
    return (
        weekday_counts.groupBy(*STATION_KEYS)
        .agg(
            F.expr("sum(seen) AS station_seen"),
            F.expr("sum(weighted) AS weighted"),
            F.expr("max(weeks) AS weeks"),
        )
        .filter("weeks > 0")
        .selectExpr(
            *STATION_KEYS,
            "station_seen",
            f"{level_sql} AS level",
            "explode(sequence(0, 6)) AS slot",
        )
        .join(weekday_counts, [*STATION_KEYS, "slot"], "left")
        .join(city_profile, ["city_id", "slot"], "left")
        .fillna(0)
        .select(
            *STATION_KEYS,
            F.date_add(F.lit(origin), "slot").alias("day"),
            "actual",
            "baseline",
            F.expr(f"double(floor(level * {share_sql} + 1 / 3)) AS predicted"),
        )
    )


def hourly_net_flow_forecast(trips: DataFrame, origin: date) -> DataFrame:
    """Forecast net flow per station and hour as the hour's average traffic times its net inflow ratio.

    The ratio is smoothed over the hour and the two adjacent hours, and shrunk towards zero when data is sparse.
    """

    def lookup_sql(metric: str, offset: int = 0) -> str:
        return f"coalesce(hours[pmod(hour + {offset}, {HOURS_PER_DAY})].{metric}, 0)"

    def smoothed_sql(metric: str) -> str:
        return f"({lookup_sql(metric)} + ({lookup_sql(metric, -1)} + {lookup_sql(metric, 1)}) / 2)"

    return (
        hourly_net_flow(_with_week_offset(trips, origin), ["city_id", "age"])
        .groupBy(*STATION_KEYS, "hour")
        .agg(*_history_aggregates(), F.expr("sum(if(age = 1, net_add, 0)) AS baseline"))
        .groupBy(*STATION_KEYS)
        .agg(
            F.expr("max(weeks) AS weeks"),
            F.expr(
                "map_from_entries(collect_list(struct(hour, struct(actual, baseline, net, ends)))) AS hours"
            ),
        )
        .filter("weeks > 0")
        .selectExpr("*", f"explode(sequence(0, {HOURS_PER_DAY - 1})) AS hour")
        .selectExpr(
            *STATION_KEYS,
            "hour",
            f"{lookup_sql('actual')} AS actual",
            f"{lookup_sql('baseline')} AS baseline",
            f"{lookup_sql('ends')} / weeks * {smoothed_sql('net')} / ({smoothed_sql('ends')} + {_BALANCE_PRIOR}) AS predicted",
        )
    )


def forecast_gain_probabilities(trips: DataFrame, origin: date) -> DataFrame:
    """Estimate the probability that each station ends the week with more arrivals than departures.

    Each station has its own net inflow ratio. The variance of that ratio is estimated across all stations and
    sets each station's shrinkage factor (empirical Bayes). Next week's net flow uses a normal approximation.
    """
    weekly_flows = station_net_flow(
        _with_week_offset(trips, origin), ["city_id", "age"]
    )
    stations = materialize(
        weekly_flows.groupBy(*STATION_KEYS)
        .agg(*_history_aggregates())
        .filter("weeks > 0")
    )
    variance_sql = "try_divide(double(net) * net - ends, double(ends) * (ends - 1))"
    prior_variance = stations.selectExpr(
        f"greatest(double(avg(CAST({variance_sql} AS decimal(14, 12)))), 1e-4)"
    ).scalar()
    z_score_sql = (
        "(trust * net / weeks - 0.5D) / sqrt(ends / weeks * (1 + trust / weeks))"
    )
    return stations.withColumn(
        "trust", F.col("ends") / (F.col("ends") + 1 / prior_variance)
    ).selectExpr(
        *STATION_KEYS,
        "int(actual > 0) AS net_flow_in",
        f"1 / (1 + exp(-{_PROBIT_SLOPE} * {z_score_sql})) AS probability",
    )


def _history_aggregates() -> list[Column]:
    return [
        F.expr("sum(if(age = 0, net_add, 0)) AS actual"),
        F.expr("sum(if(age > 0, net_add, 0)) AS net"),
        F.expr("sum(if(age > 0, arrivals + departures, 0)) AS ends"),
        F.expr("max(age) AS weeks"),
    ]
