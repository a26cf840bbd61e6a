"""Great-circle geometry as native Column expressions.

The haversine form on a sphere:

    h     = sin^2(dlat / 2) + cos(lat1) cos(lat2) sin^2(dlon / 2)
    angle = 2 asin(sqrt(h))
    arc   = R * angle

Rounding can push a finite ``h`` a hair outside [0, 1], where ``asin`` is
undefined, so finite values are clamped. NULL inputs stay NULL and NaN
inputs stay NaN: a missing point must never turn into a half orbit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres, the sphere every distance uses.
EARTH_RADIUS_KM = 6371.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_h(lat1, lon1, lat2, lon2) -> Column:
    """The haversine term ``h`` for two points given in degrees, clamped when finite."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = F.radians(_col(lat2) - _col(lat1))
    dlon = F.radians(_col(lon2) - _col(lon1))
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    # NaN must be tested first: NaN compares greater than every number.
    return (F.when(F.isnan(h), h)
            .when(h > 1.0, F.lit(1.0))
            .when(h < 0.0, F.lit(0.0))
            .otherwise(h))


def central_angle(lat1, lon1, lat2, lon2) -> Column:
    """Angle in radians subtended at the centre by two points in degrees."""
    return F.lit(2.0) * F.asin(F.sqrt(haversine_h(lat1, lon1, lat2, lon2)))


def ground_distance_km(lat1, lon1, lat2, lon2) -> Column:
    """Surface great-circle distance on the mean Earth sphere."""
    return F.lit(EARTH_RADIUS_KM) * central_angle(lat1, lon1, lat2, lon2)


def orbit_radius_km(altitude) -> Column:
    """Distance from the Earth's centre of a point at ``altitude`` km."""
    return F.lit(EARTH_RADIUS_KM) + _col(altitude)


def arc_distance_km(lat1, lon1, lat2, lon2, radius) -> Column:
    """Great-circle distance on a sphere of the given radius (km)."""
    return _col(radius) * central_angle(lat1, lon1, lat2, lon2)


def orbital_speed(lat1, lon1, t1, lat2, lon2, t2, altitude2) -> Column:
    """Speed in km/s along the arc at the second fix's orbit radius.

    Only the second fix's altitude sets the radius. The result is NULL when
    the time step is not positive or any input is NULL.
    """
    dt = _col(t2) - _col(t1)
    arc = arc_distance_km(lat1, lon1, lat2, lon2, orbit_radius_km(altitude2))
    return F.when(dt > 0, arc / dt)


def ground_speed(distance_km, elapsed_s) -> Column:
    """Surface speed with a zero, not NULL, for a non-positive time step."""
    d, dt = _col(distance_km), _col(elapsed_s)
    return F.when(dt > 0, d / dt).when(dt <= 0, F.lit(0.0))
