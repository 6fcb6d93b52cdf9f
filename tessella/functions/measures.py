"""Planar measures of parsed geometries as native Column expressions.

Rings are ``array<struct<x, y>>``. Every measure is an ``aggregate`` over the
vertex indices of a ring, so it runs in the JVM next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessella.functions.geodesy import let
from tessella.functions.wkt import CURVE_TYPES, PRIM_T, prims_of


def _pairs_sum(ring: Column, term) -> Column:
    """Sum of ``term(p_i, p_(i+1))`` over consecutive vertices of a ring."""
    n = F.size(ring)
    return F.when(n < 2, F.lit(0.0)).otherwise(F.aggregate(
        F.sequence(F.lit(0), F.greatest(n - 2, F.lit(0))), F.lit(0.0),
        lambda acc, i: acc + term(ring[i], ring[i + 1])))


def ring_length(ring: Column) -> Column:
    """Euclidean length of a vertex run."""
    return _pairs_sum(ring, lambda a, b: F.sqrt((b["x"] - a["x"]) ** 2 + (b["y"] - a["y"]) ** 2))


def ring_signed_area(ring: Column) -> Column:
    """Shoelace area of a ring; positive when counter-clockwise."""
    return _pairs_sum(ring, lambda a, b: a["x"] * b["y"] - b["x"] * a["y"]) / 2.0


def polygon_area(prim: Column) -> Column:
    """Absolute shoelace area of the first ring less those of the other rings."""
    rings = prim["rings"]
    holes = F.aggregate(F.slice(rings, 2, 1 << 30), F.lit(0.0),
                        lambda acc, r: acc + F.abs(ring_signed_area(r)))
    return F.when(F.size(rings) == 0, F.lit(0.0)).otherwise(F.abs(ring_signed_area(rings[0])) - holes)


def polygon_perimeter(prim: Column) -> Column:
    """Total length of all rings of a polygon, holes included."""
    return F.aggregate(prim["rings"], F.lit(0.0), lambda acc, r: acc + ring_length(r))


def measurable_prims(geom: Column) -> Column:
    """Primitive pieces of a geometry that has no circular arcs (else empty)."""
    curved = geom["gtype"].isin(*CURVE_TYPES) | F.exists(
        geom["members"], lambda m: m["mtype"].isin(*CURVE_TYPES))
    return F.when(curved, F.array().cast(f"array<{PRIM_T}>")).otherwise(prims_of(geom))


def total_length(geom: Column) -> Column:
    """Sum of the lengths of all line pieces (curves excluded)."""
    return F.aggregate(measurable_prims(geom), F.lit(0.0), lambda acc, p: acc + F.when(
        p["kind"] == "LINESTRING", F.aggregate(p["rings"], F.lit(0.0), lambda a, r: a + ring_length(r)))
        .otherwise(F.lit(0.0)))


def total_area(geom: Column) -> Column:
    """Sum of the areas of all polygon pieces (curves excluded)."""
    return F.aggregate(measurable_prims(geom), F.lit(0.0), lambda acc, p: acc + F.when(
        p["kind"] == "POLYGON", polygon_area(p)).otherwise(F.lit(0.0)))


def _ring_moments(ring: Column) -> Column:
    """struct<a, mx, my>: signed area and first moments (times area) of a ring.

    Sums are taken about the first vertex: far from the origin of the
    coordinates they would lose centimetres.
    """
    def cross(a, b):
        return a["x"] * b["y"] - b["x"] * a["y"]

    def about_origin(moved: Column) -> Column:
        return F.struct(
            (_pairs_sum(moved, cross) / 2.0).alias("a"),
            (_pairs_sum(moved, lambda a, b: (a["x"] + b["x"]) * cross(a, b)) / 6.0).alias("mx"),
            (_pairs_sum(moved, lambda a, b: (a["y"] + b["y"]) * cross(a, b)) / 6.0).alias("my"))

    first = F.get(ring, F.lit(0))
    moved = F.transform(ring, lambda p: F.struct((p["x"] - first["x"]).alias("x"), (p["y"] - first["y"]).alias("y")))
    return let(let(moved, about_origin), lambda m: F.struct(
        m["a"].alias("a"), (m["mx"] + m["a"] * first["x"]).alias("mx"), (m["my"] + m["a"] * first["y"]).alias("my")))


def centroid(geom: Column) -> Column:
    """struct<cx, cy>: area-weighted over polygons, else length-weighted over
    lines and rings, else the mean of all points. NULL for an empty geometry."""
    prims = measurable_prims(geom)
    zero3 = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))

    def add_polygon(acc, p):
        def add_ring(acc2, ir):
            m = _ring_moments(ir["r"])
            # Shells count positive and holes negative, whatever their orientation.
            s = F.when(ir["i"] == 0, F.signum(m["a"])).otherwise(-F.signum(m["a"]))
            return F.struct((acc2["a"] + s * m["a"]).alias("a"), (acc2["mx"] + s * m["mx"]).alias("mx"),
                            (acc2["my"] + s * m["my"]).alias("my"))
        indexed = F.transform(p["rings"], lambda r, i: F.struct(r.alias("r"), i.alias("i")))
        return F.when(p["kind"] == "POLYGON", F.aggregate(indexed, acc, add_ring)).otherwise(acc)

    def add_line(acc, p):
        def add_run(acc2, r):
            def seg(acc3, i):
                a, b = r[i], r[i + 1]
                ln = F.sqrt((b["x"] - a["x"]) ** 2 + (b["y"] - a["y"]) ** 2)
                return F.struct((acc3["a"] + ln).alias("a"),
                                (acc3["mx"] + ln * (a["x"] + b["x"]) / 2).alias("mx"),
                                (acc3["my"] + ln * (a["y"] + b["y"]) / 2).alias("my"))
            return F.when(F.size(r) < 2, acc2).otherwise(
                F.aggregate(F.sequence(F.lit(0), F.size(r) - 2), acc2, seg))
        return F.aggregate(p["rings"], acc, add_run)

    def pick(ps: Column) -> Column:
        poly = F.aggregate(ps, zero3, add_polygon)
        line = F.aggregate(ps, zero3, add_line)
        points = F.flatten(F.flatten(F.transform(ps, lambda p: p["rings"])))
        return F.struct(
            poly.alias("poly"), line.alias("line"), F.size(points).alias("n"),
            F.aggregate(points, F.lit(0.0), lambda acc, p: acc + p["x"]).alias("sx"),
            F.aggregate(points, F.lit(0.0), lambda acc, p: acc + p["y"]).alias("sy"))

    def choose(m: Column) -> Column:
        poly, line, n = m["poly"], m["line"], m["n"]
        return (F.when(poly["a"] > 0, F.struct((poly["mx"] / poly["a"]).alias("cx"),
                                               (poly["my"] / poly["a"]).alias("cy")))
                .when(line["a"] > 0, F.struct((line["mx"] / line["a"]).alias("cx"),
                                              (line["my"] / line["a"]).alias("cy")))
                .when(n > 0, F.struct((m["sx"] / n).alias("cx"), (m["sy"] / n).alias("cy"))))

    return let(let(prims, pick), choose)
