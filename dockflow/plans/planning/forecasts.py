"""Seven-day forecasts starting at ``origin``, with actuals where available."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dockflow.operators import forecasts
from dockflow.sources.tables import DataSource, load


def forecast_daily_departures(
    spark: SparkSession, data: DataSource, origin: date
) -> DataFrame:
    """Forecast a week of daily departures per station, alongside a seasonal naive baseline.

    Returns one row per forecast day for each station with a departure before ``origin``. ``baseline`` is the count a
    week earlier and ``actual`` is the count observed so far on the day.
    """
    return forecasts.daily_departures(load(spark, data, "trips"), origin)


def forecast_hourly_net_flow(
    spark: SparkSession, data: DataSource, origin: date
) -> DataFrame:
    """Forecast a week's net flow by station and hour; the rebalancing model otherwise uses the previous week's.

    Returns 24 hourly rows for each station seen before ``origin``. ``baseline`` is the previous week's value and
    ``actual`` is the value observed so far in the forecast week.
    """
    return forecasts.hourly_net_flow_forecast(load(spark, data, "trips"), origin)


def predict_gaining_stations(
    spark: SparkSession, data: DataSource, origin: date
) -> DataFrame:
    """Predict which stations will have a net inflow over a week, the flag used for region assignment.

    Returns a ``probability`` for each station seen before ``origin``, alongside the ``net_flow_in`` flag observed
    so far in the forecast week.
    """
    return forecasts.forecast_gain_probabilities(load(spark, data, "trips"), origin)
