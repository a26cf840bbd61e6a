"""Look angles: where a satellite appears in the sky of a ground observer.

Positions are turned into Earth-centred vectors on the mean sphere; the
vector from the observer to the satellite is projected on the observer's
local east, north and up directions. All of it is column arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitlake.functions.geo import EARTH_RADIUS_KM
from orbitlake.operators.envelopes import with_parsed


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _earth_vector(lat, lon, alt) -> tuple[Column, Column, Column]:
    la, lo = F.radians(_col(lat)), F.radians(_col(lon))
    r = F.lit(EARTH_RADIUS_KM) + _col(alt)
    return r * F.cos(la) * F.cos(lo), r * F.cos(la) * F.sin(lo), r * F.sin(la)


def look_angles(obs_lat, obs_lon, obs_alt, sat_lat, sat_lon, sat_alt) -> tuple[Column, Column]:
    """(azimuth, elevation) in degrees of a satellite seen from an observer."""
    ox, oy, oz = _earth_vector(obs_lat, obs_lon, obs_alt)
    sx, sy, sz = _earth_vector(sat_lat, sat_lon, sat_alt)
    dx, dy, dz = sx - ox, sy - oy, sz - oz
    la, lo = F.radians(_col(obs_lat)), F.radians(_col(obs_lon))
    east = -F.sin(lo) * dx + F.cos(lo) * dy
    north = -F.sin(la) * F.cos(lo) * dx - F.sin(la) * F.sin(lo) * dy + F.cos(la) * dz
    up = F.cos(la) * F.cos(lo) * dx + F.cos(la) * F.sin(lo) * dy + F.sin(la) * dz
    rng = F.sqrt(dx * dx + dy * dy + dz * dz)
    azimuth = F.pmod(F.degrees(F.atan2(east, north)), F.lit(360.0))
    elevation = F.degrees(F.asin(up / rng))
    return azimuth, elevation


def _angle_gap(a, b) -> Column:
    """Smallest difference of two angles in degrees, in [0, 180]."""
    d = F.pmod(a - b, F.lit(360.0))
    return F.least(d, F.lit(360.0) - d)


def look_angle_audit(responses: DataFrame, max_elevation_error: float = 0.5,
                     max_azimuth_error: float = 1.0) -> DataFrame:
    """Compare the look angles an API response reports with those of the request's observer.

    One row per fix of every successful response. ``consistent`` is true
    when both angles agree within the given degrees (azimuth is not checked
    near the zenith, where it is undefined).
    """
    ok = with_parsed(responses.where(F.col("status") == 200), "body")
    fixes = ok.select("request_id", "observer_lat", "observer_lon", "observer_alt",
                      F.col("_env.info.satid").alias("satid"),
                      F.posexplode("_env.positions").alias("pos", "_f"))
    fixes = fixes.where(F.col("_f").isNotNull())
    az, el = look_angles("observer_lat", "observer_lon", "observer_alt", F.col("_f.satlatitude"),
                         F.col("_f.satlongitude"), F.col("_f.sataltitude"))
    out = fixes.select("request_id", "pos", "satid", "observer_lat", "observer_lon",
                       F.col("_f.azimuth").alias("reported_azimuth"),
                       F.col("_f.elevation").alias("reported_elevation"),
                       az.alias("azimuth_deg"), el.alias("elevation_deg"))
    el_err = F.abs(F.col("elevation_deg") - F.col("reported_elevation"))
    az_err = _angle_gap(F.col("azimuth_deg"), F.col("reported_azimuth"))
    consistent = (el_err <= max_elevation_error) & (
        (F.col("elevation_deg") > 89.0) | (az_err <= max_azimuth_error))
    return out.select("*", el_err.alias("elevation_error_deg"), az_err.alias("azimuth_error_deg"),
                      consistent.alias("consistent"))


def observer_passes(responses: DataFrame, min_elevation: float = 0.0, max_step_s: int = 60) -> DataFrame:
    """Passes of each satellite over each observer site seen in the API responses.

    A pass is a maximal run of consecutive fixes (steps of at most
    ``max_step_s``) with the satellite above ``min_elevation`` degrees, as
    computed from the site and the fix. Each (site, satellite, time) counts
    once, whichever responses repeated it. Reported: rise and set time of
    the observed run, the time and elevation of its highest fix, and fixes.
    """
    from orbitlake.functions.timecols import checked_epoch
    from orbitlake.operators.ordered import previous_in_order, running_max_before

    ok = with_parsed(responses.where(F.col("status") == 200), "body")
    fixes = ok.select("observer_lat", "observer_lon", "observer_alt",
                      F.col("_env.info.satid").alias("satid"),
                      F.explode("_env.positions").alias("_f"))
    fixes = fixes.where(F.col("_f").isNotNull() & F.col("satid").isNotNull())
    _, el = look_angles("observer_lat", "observer_lon", "observer_alt", F.col("_f.satlatitude"),
                        F.col("_f.satlongitude"), F.col("_f.sataltitude"))
    seen = (fixes.select("observer_lat", "observer_lon", "satid",
                         checked_epoch(F.col("_f.timestamp")).alias("timestamp"), el.alias("elevation"))
            .where(F.col("timestamp").isNotNull() & F.col("elevation").isNotNull()
                   & ~F.isnan("elevation"))
            .groupBy("observer_lat", "observer_lon", "satid", "timestamp")
            .agg(F.max("elevation").alias("elevation")))
    site = ["observer_lat", "observer_lon", "satid"]
    seen = seen.withColumn("visible", F.col("elevation") > min_elevation)
    prev = previous_in_order(seen, site, "timestamp", [], {"_pt": "timestamp", "_pv": "visible"},
                             keep_range=True)
    starts = F.col("visible") & (F.col("_pt").isNull() | ~F.col("_pv")
                                 | (F.col("timestamp") - F.col("_pt") > max_step_s))
    marked = prev.withColumn("_start", F.when(starts, F.col("timestamp")))
    carried = running_max_before(marked, site, ["timestamp"], "_start", "_run")
    run = F.coalesce(F.col("_start"), F.col("_run"))
    peak = F.max(F.struct(F.col("elevation").alias("e"), F.col("timestamp").alias("t")))
    return (carried.where(F.col("visible"))
            .groupBy(*site, run.alias("rise_ts"))
            .agg(F.max("timestamp").alias("set_ts"), peak.alias("_peak"), F.count(F.lit(1)).alias("fixes"))
            .select(*site, "rise_ts", "set_ts", F.col("_peak.t").alias("peak_ts"),
                    F.col("_peak.e").alias("peak_elevation_deg"), "fixes"))
