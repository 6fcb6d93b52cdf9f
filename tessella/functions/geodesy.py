"""Ellipsoid geodesy as native Column expressions.

The projections and EWKB are Catalyst expressions and run inside the JVM on
the executors; the iterative geodesic distance runs on Arrow batches.

* ``geodesic_distance``: Vincenty's (1975) inverse solution on the WGS 84
  ellipsoid, vectorised with numpy on Arrow batches.
* ``tm_inverse`` / ``tm_forward``: the Transverse Mercator projection with
  Krueger's n-series (as given by Karney 2011), accurate to well below a
  millimetre within thousands of kilometres of the central meridian.
* ``ewkb_point_hex``: the hex EWKB form of a 2-D point, built from the IEEE 754
  bits of its coordinates with integer arithmetic.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

# WGS 84 ellipsoid: semi-major axis in metres and inverse flattening.
WGS84_A = 6378137.0
WGS84_INV_F = 298.257223563
#: Enough for all but nearly antipodal points; most batches stop after a few.
MOST_ITERATIONS = 60
# GRS 80 ellipsoid, used by the Polish 1992 grid (EPSG:2180).
GRS80_A = 6378137.0
GRS80_INV_F = 298.257222101


@dataclass(frozen=True)
class TransverseMercator:
    """Parameters of a Transverse Mercator system."""

    a: float = GRS80_A
    inv_f: float = GRS80_INV_F
    lon0: float = 19.0
    lat0: float = 0.0
    k0: float = 0.9993
    false_easting: float = 500000.0
    false_northing: float = -5300000.0


# EPSG:2180 (Poland CS92): TM on GRS 80, central meridian 19, scale 0.9993,
# false easting 500000, false northing -5300000.
PL_1992 = TransverseMercator()


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _vincenty_np(lon1, lat1, lon2, lat2, a: float, inv_f: float, iterations: int):
    """Vincenty's inverse formula on numpy arrays (degrees in, metres out)."""
    f = 1.0 / inv_f
    b = a * (1.0 - f)
    rad = np.pi / 180.0
    big_l = (lon2 - lon1) * rad
    u1 = np.arctan((1.0 - f) * np.tan(lat1 * rad))
    u2 = np.arctan((1.0 - f) * np.tan(lat2 * rad))
    su1, cu1, su2, cu2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)
    lam = big_l.copy()
    with np.errstate(invalid="ignore", divide="ignore"):
        for _ in range(iterations):
            last = lam
            sl, cl = np.sin(lam), np.cos(lam)
            ss = np.sqrt((cu2 * sl) ** 2 + (cu1 * su2 - su1 * cu2 * cl) ** 2)
            cs = su1 * su2 + cu1 * cu2 * cl
            sg = np.arctan2(ss, cs)
            sa = np.where(ss == 0, 0.0, cu1 * cu2 * sl / np.where(ss == 0, 1.0, ss))
            c2a = 1.0 - sa * sa
            c2m = np.where(c2a == 0, 0.0, cs - 2.0 * su1 * su2 / np.where(c2a == 0, 1.0, c2a))
            c = f / 16.0 * c2a * (4.0 + f * (4.0 - 3.0 * c2a))
            lam = big_l + (1.0 - c) * f * sa * (sg + c * ss * (c2m + c * cs * (-1.0 + 2.0 * c2m * c2m)))
            open_ends = np.abs(lam - last) > 1e-11
            if not open_ends.any():
                break
        u_sq = c2a * (a * a - b * b) / (b * b)
        big_a = 1.0 + u_sq / 16384.0 * (4096.0 + u_sq * (-768.0 + u_sq * (320.0 - 175.0 * u_sq)))
        big_b = u_sq / 1024.0 * (256.0 + u_sq * (-128.0 + u_sq * (74.0 - 47.0 * u_sq)))
        d_sigma = big_b * ss * (c2m + big_b / 4.0 * (
            cs * (-1.0 + 2.0 * c2m * c2m) - big_b / 6.0 * c2m * (-3.0 + 4.0 * ss * ss) * (-3.0 + 4.0 * c2m * c2m)))
        return np.where(open_ends, np.nan, np.where(ss == 0, 0.0, b * big_a * (sg - d_sigma)))


@pandas_udf(DoubleType())
def _wgs84_distance(lon1: pd.Series, lat1: pd.Series, lon2: pd.Series, lat2: pd.Series) -> pd.Series:
    out = _vincenty_np(lon1.to_numpy(dtype=float), lat1.to_numpy(dtype=float), lon2.to_numpy(dtype=float),
                       lat2.to_numpy(dtype=float), WGS84_A, WGS84_INV_F, MOST_ITERATIONS)
    return pd.Series(out).where(~np.isnan(out), None)


@pandas_udf(DoubleType())
def geodesic_length(lons: pd.Series, lats: pd.Series) -> pd.Series:
    """Length in metres of lines on the WGS 84 ellipsoid, from arrays of their longitudes and latitudes."""
    sizes = lons.map(len).to_numpy()
    if not sizes.sum():
        return pd.Series(0.0, index=lons.index)
    lon, lat = np.concatenate(lons.tolist()).astype(float), np.concatenate(lats.tolist()).astype(float)
    steps = np.zeros(len(lon) + 1)
    steps[1:-1] = _vincenty_np(lon[:-1], lat[:-1], lon[1:], lat[1:], WGS84_A, WGS84_INV_F, MOST_ITERATIONS)
    ends = np.cumsum(sizes)
    steps[np.append(0, ends)] = 0.0  # from one line to the next
    return pd.Series(np.add.reduceat(steps[:-1], np.minimum(ends - sizes, len(lon) - 1)) * (sizes > 0))


def geodesic_distance(lon1, lat1, lon2, lat2) -> Column:
    """Geodesic distance in metres on the WGS 84 ellipsoid between two lon/lat
    points (degrees): Vincenty's (1975) inverse formula. NULL for
    the few pairs on opposite sides of the globe for which it does not converge.

    Evaluated on Arrow batches with numpy. A native expression of the same
    formula is iterative, and the optimizer would substitute every iteration
    into any filter on the result; the vectorised function keeps the plan
    small and costs about a microsecond per row. NULL in, NULL out.
    """
    return _wgs84_distance(*(_c(c) for c in (lon1, lat1, lon2, lat2)))


def with_geodesic_distance(df: DataFrame, lon1, lat1, lon2, lat2, out: str = "distance_m") -> DataFrame:
    """Add ``out``: the geodesic distance between the two lon/lat points."""
    return df.withColumn(out, geodesic_distance(lon1, lat1, lon2, lat2))


def radius_box(lon0: float, lat0: float, radius_m: float) -> tuple[float, float, float, float]:
    """A lon/lat box that surely holds every point within ``radius_m`` of a centre.

    Used as a cheap pre-filter before the exact geodesic test. Degrees of
    latitude are at least 110.5 km; degrees of longitude shrink with the
    cosine of the largest latitude in the box. Near the poles the box spans
    all longitudes.
    """
    dlat = radius_m / 110_000.0
    lat_hi = min(90.0, abs(lat0) + dlat)
    cos_hi = math.cos(math.radians(lat_hi))
    if cos_hi < 1e-6:
        return (-180.0, max(-90.0, lat0 - dlat), 180.0, min(90.0, lat0 + dlat))
    dlon = radius_m / (111_000.0 * cos_hi) * 1.01
    return (lon0 - dlon, lat0 - dlat, lon0 + dlon, lat0 + dlat)


def _tm_constants(tm: TransverseMercator):
    f = 1.0 / tm.inv_f
    n = f / (2.0 - f)
    n2, n3, n4, n5, n6 = n ** 2, n ** 3, n ** 4, n ** 5, n ** 6
    big_a = tm.a / (1.0 + n) * (1.0 + n2 / 4.0 + n4 / 64.0 + n6 / 256.0)
    alpha = [
        n / 2 - 2 * n2 / 3 + 5 * n3 / 16 + 41 * n4 / 180 - 127 * n5 / 288 + 7891 * n6 / 37800,
        13 * n2 / 48 - 3 * n3 / 5 + 557 * n4 / 1440 + 281 * n5 / 630 - 1983433 * n6 / 1935360,
        61 * n3 / 240 - 103 * n4 / 140 + 15061 * n5 / 26880 + 167603 * n6 / 181440,
        49561 * n4 / 161280 - 179 * n5 / 168 + 6601661 * n6 / 7257600,
        34729 * n5 / 80640 - 3418889 * n6 / 1995840,
        212378941 * n6 / 319334400,
    ]
    beta = [
        n / 2 - 2 * n2 / 3 + 37 * n3 / 96 - n4 / 360 - 81 * n5 / 512 + 96199 * n6 / 604800,
        n2 / 48 + n3 / 15 - 437 * n4 / 1440 + 46 * n5 / 105 - 1118711 * n6 / 3870720,
        17 * n3 / 480 - 37 * n4 / 840 - 209 * n5 / 4480 + 5569 * n6 / 90720,
        4397 * n4 / 161280 - 11 * n5 / 504 - 830251 * n6 / 7257600,
        4583 * n5 / 161280 - 108847 * n6 / 3991680,
        20648693 * n6 / 638668800,
    ]
    e2 = f * (2.0 - f)
    return big_a, alpha, beta, e2


def let(value: Column, body) -> Column:
    """Bind ``value`` once and evaluate ``body(bound)``.

    Catalyst does not share common subexpressions inside nested formulas, so a
    long series that refers to an intermediate many times would grow
    exponentially. Passing the intermediate through a one-element
    ``transform`` evaluates it once and keeps the expression tree linear.
    """
    return F.transform(F.array(value), body)[0]


def tm_inverse(x, y, tm: TransverseMercator = PL_1992) -> tuple[Column, Column]:
    """Projected (x easting, y northing) to (lon, lat) in degrees."""
    lonlat = tm_inverse_struct(x, y, tm)
    return lonlat["lon"], lonlat["lat"]


def tm_inverse_struct(x, y, tm: TransverseMercator = PL_1992) -> Column:
    """Projected (x, y) to ``struct<lon, lat>`` in degrees."""
    big_a, _alpha, beta, e2 = _tm_constants(tm)
    e = math.sqrt(e2)
    if tm.lat0 != 0.0:
        raise ValueError("only a latitude of origin of 0 is supported")
    start = F.struct(
        ((_c(y) - tm.false_northing) / (tm.k0 * big_a)).alias("xi"),
        ((_c(x) - tm.false_easting) / (tm.k0 * big_a)).alias("eta"))

    def unseries(s: Column) -> Column:
        xi, eta = s["xi"], s["eta"]
        xi_p = xi
        eta_p = eta
        for j, bj in enumerate(beta, start=1):
            xi_p = xi_p - bj * F.sin(2 * j * xi) * F.cosh(2 * j * eta)
            eta_p = eta_p - bj * F.cos(2 * j * xi) * F.sinh(2 * j * eta)
        return F.struct(xi_p.alias("xi_p"), eta_p.alias("eta_p"))

    def to_geographic(p: Column) -> Column:
        xi_p, eta_p = p["xi_p"], p["eta_p"]
        tau_p = F.sin(xi_p) / F.sqrt(F.sinh(eta_p) ** 2 + F.cos(xi_p) ** 2)
        lam = F.atan2(F.sinh(eta_p), F.cos(xi_p))

        def newton(acc: Column) -> Column:
            tau, taup = acc["tau"], acc["tau_p"]
            sig = F.sinh(e * _atanh(e * tau / F.sqrt(1 + tau * tau)))
            tp = tau * F.sqrt(1 + sig * sig) - sig * F.sqrt(1 + tau * tau)
            dtau = ((taup - tp) / F.sqrt(1 + tp * tp)) * (1 + (1 - e2) * tau * tau) / (
                (1 - e2) * F.sqrt(1 + tau * tau))
            return F.struct((tau + dtau).alias("tau"), taup.alias("tau_p"))

        init = F.struct(tau_p.alias("tau"), tau_p.alias("tau_p"))
        tau = F.aggregate(F.sequence(F.lit(1), F.lit(5)), init,
                          lambda acc, _i: newton(acc), lambda acc: acc["tau"])
        return F.struct((F.degrees(lam) + tm.lon0).alias("lon"),
                        F.degrees(F.atan(tau)).alias("lat"))

    return let(let(start, unseries), to_geographic)


def _atanh(v: Column) -> Column:
    return 0.5 * F.log((1 + v) / (1 - v))


def tm_forward(lon, lat, tm: TransverseMercator = PL_1992) -> tuple[Column, Column]:
    """(lon, lat) in degrees to projected (x easting, y northing)."""
    big_a, alpha, _beta, e2 = _tm_constants(tm)
    e = math.sqrt(e2)
    start = F.struct(F.tan(F.radians(_c(lat))).alias("tau"),
                     F.radians(_c(lon) - tm.lon0).alias("lam"))

    def conformal(s: Column) -> Column:
        tau, lam = s["tau"], s["lam"]
        sig = F.sinh(e * _atanh(e * tau / F.sqrt(1 + tau * tau)))
        tau_p = tau * F.sqrt(1 + sig * sig) - sig * F.sqrt(1 + tau * tau)
        return F.struct(tau_p.alias("tau_p"), lam.alias("lam"))

    def gauss(s: Column) -> Column:
        tau_p, lam = s["tau_p"], s["lam"]
        xi_p = F.atan2(tau_p, F.cos(lam))
        eta_p = _asinh(F.sin(lam) / F.sqrt(tau_p * tau_p + F.cos(lam) ** 2))
        return F.struct(xi_p.alias("xi_p"), eta_p.alias("eta_p"))

    def series(s: Column) -> Column:
        xi_p, eta_p = s["xi_p"], s["eta_p"]
        xi = xi_p
        eta = eta_p
        for j, aj in enumerate(alpha, start=1):
            xi = xi + aj * F.sin(2 * j * xi_p) * F.cosh(2 * j * eta_p)
            eta = eta + aj * F.cos(2 * j * xi_p) * F.sinh(2 * j * eta_p)
        return F.struct((tm.false_easting + tm.k0 * big_a * eta).alias("x"),
                        (tm.false_northing + tm.k0 * big_a * xi).alias("y"))

    out = let(let(let(start, conformal), gauss), series)
    return out["x"], out["y"]


def _asinh(v: Column) -> Column:
    return F.log(v + F.sqrt(v * v + 1))


def _double_bits(v: Column) -> Column:
    """IEEE 754 bit pattern of a finite double as a signed 64-bit integer."""
    ax = F.abs(v)
    e0 = F.floor(F.log2(ax)).cast("int")
    scaled0 = ax / F.pow(F.lit(2.0), e0)
    e1 = F.when(scaled0 >= 2.0, e0 + 1).when(scaled0 < 1.0, e0 - 1).otherwise(e0)
    normal = e1 >= -1022
    mant_normal = ((ax / F.pow(F.lit(2.0), e1) - 1.0) * F.pow(F.lit(2.0), F.lit(52))).cast("long")
    mant_sub = (ax * F.pow(F.lit(2.0), F.lit(1074))).cast("long")
    exp_bits = F.when(normal, (e1 + 1023).cast("long")).otherwise(F.lit(0).cast("long"))
    mant = F.when(normal, mant_normal).otherwise(mant_sub)
    magnitude = F.shiftleft(exp_bits, 52).bitwiseOR(mant)
    magnitude = F.when(ax == 0, F.lit(0).cast("long")).otherwise(magnitude)
    negative = v < 0
    sign_bit = F.shiftleft(F.lit(1).cast("long"), 63)
    return F.when(negative, magnitude.bitwiseOR(sign_bit)).otherwise(magnitude)


def _le_hex(bits: Column) -> Column:
    """Little-endian upper-case hex of a 64-bit integer."""
    big_endian = F.lpad(F.hex(bits), 16, "0")
    return F.array_join(F.reverse(F.regexp_extract_all(big_endian, F.lit("(..)"), 1)), "")


def ewkb_point_hex(x, y, srid: int = 4326) -> Column:
    """Hex EWKB of POINT(x y) with an SRID: byte order 01, type 0x20000001, SRID, x, y."""
    srid_le = "".join(f"{b:02X}" for b in int(srid).to_bytes(4, "little"))
    header = "01" + "01000020" + srid_le
    xc, yc = _c(x), _c(y)
    return F.when(xc.isNull() | yc.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit(header), _le_hex(_double_bits(xc)), _le_hex(_double_bits(yc))))
