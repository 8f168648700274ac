"""Cost calculations for van routes and shifts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from dockflow.defaults import HOURLY_WAGE, LITRES_PER_100_KM
from dockflow.functions import units
from dockflow.functions.clock import week_start
from dockflow.operators import CITY_WEEK_KEYS, SCHEDULE_KEYS

_FUEL_PRICE_LIMIT = 1000


def validate_fuel_price(price: float) -> None:
    if not (isinstance(price, int | float) and 0 < price < _FUEL_PRICE_LIMIT):
        raise ValueError(
            f"the fuel price must be above 0 and below {_FUEL_PRICE_LIMIT}, not {price!r}"
        )


def price_routes(
    routes: DataFrame,
    fuel_price: Column | float,
    litres_per_100_km: float = LITRES_PER_100_KM,
) -> DataFrame:
    """Add ``km``, ``minutes`` and ``fuel_cost`` to routes with ``distance_m`` and ``duration_s``.

    Fuel cost is computed from the rounded kilometres, so that reported figures are consistent with each other.
    """
    km = units.to_kilometres("distance_m", 1)
    return routes.withColumns(
        {
            "km": km,
            "minutes": units.to_whole_minutes("duration_s"),
            "fuel_cost": units.fuel_cost(km, fuel_price, litres_per_100_km),
        }
    )


def with_tour_units(tours: DataFrame) -> DataFrame:
    """Add ``km`` and ``minutes`` to two decimal places, as the optimiser requires for pair tours."""
    return tours.withColumns(
        {
            "km": units.to_kilometres("distance_m", 2),
            "minutes": units.minutes("duration_s", 2),
        }
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double. Apply this last, after all summing and rounding."""
    decimal_cols = (
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    )
    return df.withColumns({name: F.expr(f"double({name})") for name in decimal_cols})


def with_fuel_price(
    df: DataFrame, fuel_prices: DataFrame, date_col: str = "plan_date"
) -> DataFrame:
    """Add ``price``: the latest fuel price dated on or before ``date_col``, or null.

    Prices are forward-filled over a calendar with one row per date, which turns the as-of join into an equi-join.
    """
    prices = fuel_prices.selectExpr(f"price_date AS {date_col}", "price_per_litre")
    calendar = df.select(date_col).distinct().join(prices, date_col, "full")
    filled_price = F.last("price_per_litre", ignorenulls=True).over(
        Window.orderBy(date_col)
    )
    return df.join(
        calendar.select(date_col, filled_price.alias("price")), date_col, "left"
    )


def shift_totals(
    wage: float = HOURLY_WAGE, paid_hours_sql: str = "count(*)"
) -> list[Column]:
    """Return aggregate expressions for priced hourly routes. Every scheduled hour is paid, regardless of drive time."""
    return [
        F.expr("min(t) AS first_hour"),
        F.expr("max(t) AS last_hour"),
        F.expr("count(*) AS working_hours"),
        F.expr("count_if(km IS NULL) AS unanswered_hours"),
        units.pay(F.expr(paid_hours_sql), wage).alias("pay"),
        F.expr("coalesce(sum(km), 0) AS total_km"),
        F.expr("coalesce(sum(fuel_cost), 0) AS total_fuel_cost"),
    ]


def shift_summary(
    routes: DataFrame, wage: float = HOURLY_WAGE, by: Sequence[str] = SCHEDULE_KEYS
) -> DataFrame:
    """Aggregate hours, pay, distance and fuel cost per shift."""
    return routes.groupBy(*by).agg(*shift_totals(wage))


def shift_summary_at_price(
    routes: DataFrame,
    wage: float = HOURLY_WAGE,
    by: Sequence[str] = SCHEDULE_KEYS,
    paid_hours_sql: str = "count(*)",
) -> DataFrame:
    """Summarise shifts that each have their own fuel ``price``. If it is missing, fuel cost is null rather than 0."""
    summary = routes.groupBy(*by, "price").agg(*shift_totals(wage, paid_hours_sql))
    return summary.withColumn(
        "total_fuel_cost", F.expr("if(price IS NULL, NULL, total_fuel_cost)")
    )


def cost_per_ride(
    trips: DataFrame, routes: DataFrame, wage: float = HOURLY_WAGE
) -> DataFrame:
    """Divide the weekly pay and fuel cost of priced routes by the number of rides that started in the same week."""
    ride_counts = trips.groupBy(*CITY_WEEK_KEYS).agg(F.expr("count(*) AS rides"))
    weekly_costs = shift_summary(
        routes.withColumn("week_start", week_start("plan_date")), wage, CITY_WEEK_KEYS
    )
    return ride_counts.join(weekly_costs, list(CITY_WEEK_KEYS), "full").selectExpr(
        *CITY_WEEK_KEYS,
        "coalesce(rides, 0) AS rides",
        "coalesce(working_hours, 0) AS van_hours",
        "coalesce(double(pay), 0) AS pay",
        "coalesce(double(total_fuel_cost), 0) AS fuel_cost",
        "coalesce(double(pay + total_fuel_cost), 0) / rides AS cost_per_ride",
    )
