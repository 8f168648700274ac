"""Great-circle and geodesic distances."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from dockflow.functions import ColumnOrName, as_column

# The mean radius of the Earth, and the equatorial radius and flattening of the WGS-84 ellipsoid.
EARTH_RADIUS_KM = 6371.0088
EQUATOR_RADIUS_KM = 6378.137
FLATTENING = 1 / 298.257223563

_MAX_ITERATIONS = 500


def sphere_km(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the haversine great-circle distance, or null if any coordinate is null."""
    lat1, lon1, lat2, lon2 = map(as_column, (lat1, lon1, lat2, lon2))
    hav_lat = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2.0)
    hav_lon = F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2.0)
    half_angle = F.asin(
        F.sqrt(hav_lat + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * hav_lon)
    )
    # For antipodal points, rounding error can push the sine just above one, making asin return NaN.
    return F.nanvl(half_angle, F.lit(np.pi / 2)) * (2 * EARTH_RADIUS_KM)


def ellipsoid_km(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the WGS-84 geodesic distance, or null for null coordinates and nearly antipodal points."""

    @F.arrow_udf("double")
    def ellipsoid_distance(
        lat1: pa.Array, lon1: pa.Array, lat2: pa.Array, lon2: pa.Array
    ) -> pa.Array:
        radians = (
            np.radians(degrees.to_numpy(zero_copy_only=False))
            for degrees in (lat1, lon1, lat2, lon2)
        )
        return pa.array(_vincenty_km(*radians), from_pandas=True)

    return ellipsoid_distance(lat1, lon1, lat2, lon2)


def _vincenty_km(
    lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray
) -> np.ndarray:
    """Compute distances with Vincenty's inverse formula (1975), iterating only on rows that have not converged."""
    # Always start from the southern point so that the result is exactly symmetric.
    u1, u2 = (
        np.arctan((1 - FLATTENING) * np.tan(func(lat1, lat2)))
        for func in (np.minimum, np.maximum)
    )
    delta_lon = np.abs(lon2 - lon1)
    delta_lon -= 2 * np.pi * np.rint(delta_lon / (2 * np.pi))
    km = np.full(len(delta_lon), np.nan)
    active_rows = np.flatnonzero(np.isfinite(u1 + u2 + delta_lon))
    state = np.stack(
        [np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2), delta_lon, delta_lon]
    )[:, active_rows]
    for _ in range(_MAX_ITERATIONS):
        if not len(active_rows):
            break
        sin1, cos1, sin2, cos2, delta_lon, lambda_ = state
        sin_lambda = np.sin(lambda_)
        cos_lambda = np.cos(lambda_)
        sin_arc = np.hypot(cos2 * sin_lambda, cos1 * sin2 - sin1 * cos2 * cos_lambda)
        cos_arc = sin1 * sin2 + cos1 * cos2 * cos_lambda
        arc = np.arctan2(sin_arc, cos_arc)
        sin_azimuth = _safe_divide(cos1 * cos2 * sin_lambda, sin_arc)
        cos2_azimuth = 1 - sin_azimuth**2
        cos_mid = cos_arc - _safe_divide(2 * sin1 * sin2, cos2_azimuth)
        c = FLATTENING / 16 * cos2_azimuth * (4 + FLATTENING * (4 - 3 * cos2_azimuth))
        correction = arc + c * sin_arc * (cos_mid + c * cos_arc * (2 * cos_mid**2 - 1))
        next_lambda = delta_lon + (1 - c) * FLATTENING * sin_azimuth * correction
        converged = np.abs(next_lambda - lambda_) <= 1e-13 * np.abs(lambda_)
        km[active_rows[converged]] = _arc_length_km(
            arc[converged], cos2_azimuth[converged], cos_mid[converged]
        )
        state[-1] = next_lambda
        active_rows = active_rows[~converged]
        state = state[:, ~converged]
    return km


def _arc_length_km(
    arc: np.ndarray, cos2_azimuth: np.ndarray, cos_mid: np.ndarray
) -> np.ndarray:
    """Convert an arc on the auxiliary sphere to a length on the ellipsoid."""
    u2 = cos2_azimuth * ((1 - FLATTENING) ** -2 - 1)
    a = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    b = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    sin_arc = np.sin(arc)
    third_order = b / 6 * cos_mid * (4 * sin_arc**2 - 3) * (4 * cos_mid**2 - 3)
    delta_arc = (
        b
        * sin_arc
        * (cos_mid + b / 4 * (np.cos(arc) * (2 * cos_mid**2 - 1) - third_order))
    )
    return EQUATOR_RADIUS_KM * (1 - FLATTENING) * a * (arc - delta_arc)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros_like(numerator), where=denominator != 0
    )
