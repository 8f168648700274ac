"""Exact arithmetic for distances, durations and costs.

Road measurements have one decimal place, so they are summed and compared as integer tenths. Reported values are
decimals rounded half to even. Neither depends on the order in which Spark aggregates rows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockflow.defaults import (
    DETOUR_FACTOR,
    HOURLY_WAGE,
    LITRES_PER_100_KM,
    VAN_SPEED_KMH,
)
from dockflow.functions import ColumnOrName, as_column

_MEASURE_TYPE = "decimal(24,9)"
_RATE_TYPE = "decimal(9,5)"


def to_tenths(value: ColumnOrName) -> Column:
    return F.rint(as_column(value) * 10).cast("bigint")


def to_kilometres(metres: ColumnOrName, digits: int) -> Column:
    """Convert metres to kilometres as a decimal, so that sums and costs have no floating-point error."""
    return F.bround(as_column(metres).try_cast(_MEASURE_TYPE) / 1000, digits)


def minutes(seconds: ColumnOrName, digits: int) -> Column:
    return F.bround(as_column(seconds).try_cast(_MEASURE_TYPE) / 60, digits)


def to_whole_minutes(seconds: ColumnOrName) -> Column:
    """Convert seconds to whole minutes, truncating rather than rounding."""
    return (as_column(seconds) / 60).try_cast("bigint")


def fuel_cost(
    km: ColumnOrName,
    price: Column | float,
    litres_per_100_km: float = LITRES_PER_100_KM,
) -> Column:
    """Return the fuel cost in GBP to one decimal place. Expects a distance already rounded for reporting."""
    litres = as_column(km).cast("decimal(17,3)") * F.lit(litres_per_100_km / 100).cast(
        _RATE_TYPE
    )
    return F.bround(litres * F.lit(price).cast(_RATE_TYPE), 1)


def pay(hours: ColumnOrName, wage: float = HOURLY_WAGE) -> Column:
    return F.bround(as_column(hours) * F.lit(wage).cast(_RATE_TYPE), 2)


def estimate_road_metres(
    straight_km: ColumnOrName, detour_factor: float = DETOUR_FACTOR
) -> Column:
    """Estimate the road distance in metres from the straight-line distance in kilometres."""
    return as_column(straight_km) * (1000 * detour_factor)


def driving_seconds(metres: ColumnOrName, speed_kmh: float = VAN_SPEED_KMH) -> Column:
    return as_column(metres) * (3.6 / speed_kmh)
