"""WKT and EWKT text to a typed geometry column, as native Spark expressions.

A layer arrives as text. ``parse_wkt`` turns a text column into the geometry
struct used by every vector job, without leaving the JVM: the grammar is
checked with one anchored regular expression (possessive quantifiers, so a
malformed row fails in linear time), members are cut out with
``regexp_extract_all`` and coordinates are read with ``split`` and
``try_cast`` inside ``transform``.

Geometry struct (``GEOM`` below)::

    gtype    string   upper-case keyword of the whole geometry, e.g. 'MULTIPOINT'
    srid     int      from an 'SRID=n;' prefix, else NULL (callers may fill it)
    has_z    boolean  a Z tag, or a third ordinate in the first tuple
    valid    boolean  grammar holds and every polygon ring is closed with >= 4 points
    empty    boolean  no coordinates at all
    nverts   int      coordinate tuples written
    members  array<struct<mtype string, prims array<PRIM>>>
             direct members in text order: the geometry itself for a single
             type, the parts of a MULTI type, the children of a collection
    PRIM     struct<kind string, rings array<array<struct<x double, y double>>>>
             primitive pieces: kind POINT, LINESTRING, POLYGON (ring 0 is the
             shell), or a curve keyword whose rings are the control-point runs

Curves (CIRCULARSTRING, COMPOUNDCURVE, CURVEPOLYGON, MULTICURVE) are checked
and counted here; their true arc geometry is handled by ``tessella.functions.curves``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessella.functions.geodesy import let

# --- grammar -----------------------------------------------------------------
_N = r"[-+]?+(?>\d++(?:\.\d*+)?+|\.\d++)(?:E[-+]?+\d++)?+"
_C = rf"{_N}(?:\s++{_N}){{1,3}}+"
_SEQ = rf"\(\s*+{_C}(?:\s*+,\s*+{_C})*+\s*+\)"
_SEQS = rf"\(\s*+{_SEQ}(?:\s*+,\s*+{_SEQ})*+\s*+\)"
_MPT_ITEM = rf"(?:\(\s*+{_C}\s*+\)|{_C})"
_MPT = rf"\(\s*+{_MPT_ITEM}(?:\s*+,\s*+{_MPT_ITEM})*+\s*+\)"
_MPOLY = rf"\(\s*+{_SEQS}(?:\s*+,\s*+{_SEQS})*+\s*+\)"
_DIM = r"(?:\s++(?:ZM|Z|M)(?=[\s(]))?+"
_CC_ITEM = rf"(?:{_SEQ}|CIRCULARSTRING\s*+{_SEQ})"
_CC_BODY = rf"\(\s*+{_CC_ITEM}(?:\s*+,\s*+{_CC_ITEM})*+\s*+\)"
_CURVE_ITEM = rf"(?:{_SEQ}|CIRCULARSTRING\s*+{_SEQ}|COMPOUNDCURVE\s*+{_CC_BODY})"
_CURVES_BODY = rf"\(\s*+{_CURVE_ITEM}(?:\s*+,\s*+{_CURVE_ITEM})*+\s*+\)"
_SURFACE_ITEM = rf"(?:{_SEQS}|CURVEPOLYGON\s*+{_CURVES_BODY})"
_SURFACES_BODY = rf"\(\s*+{_SURFACE_ITEM}(?:\s*+,\s*+{_SURFACE_ITEM})*+\s*+\)"

_BODIES = {
    "POINT": rf"\(\s*+{_C}\s*+\)",
    "LINESTRING": _SEQ,
    "POLYGON": _SEQS,
    "MULTIPOINT": _MPT,
    "MULTILINESTRING": _SEQS,
    "MULTIPOLYGON": _MPOLY,
    "CIRCULARSTRING": _SEQ,
    "COMPOUNDCURVE": _CC_BODY,
    "CURVEPOLYGON": _CURVES_BODY,
    "MULTICURVE": _CURVES_BODY,
    "TRIANGLE": rf"\(\s*+{_SEQ}\s*+\)",
    "TIN": _MPOLY,
    "POLYHEDRALSURFACE": _MPOLY,
    "MULTISURFACE": _SURFACES_BODY,
}

CURVE_TYPES = ("CIRCULARSTRING", "COMPOUNDCURVE", "CURVEPOLYGON", "MULTICURVE", "MULTISURFACE")


def _tagged(keyword: str, body: str) -> str:
    return rf"{keyword}{_DIM}\s*+(?:EMPTY|{body})"


_SINGLE = "(?:" + "|".join(_tagged(k, v) for k, v in _BODIES.items()) + ")"
_GC1 = _tagged("GEOMETRYCOLLECTION", rf"\(\s*+{_SINGLE}(?:\s*+,\s*+{_SINGLE})*+\s*+\)")
# A collection may hold collections, one level deep.
_ITEM = rf"(?:{_SINGLE}|{_GC1})"
_GC2 = _tagged("GEOMETRYCOLLECTION", rf"\(\s*+{_ITEM}(?:\s*+,\s*+{_ITEM})*+\s*+\)")
GRAMMAR = rf"^\s*+(?:{_SINGLE}|{_GC2})\s*+$"

_SRID_PREFIX = r"^\s*SRID\s*=\s*([-+]?\d+)\s*;\s*"
_TYPE_HEAD = r"^\s*([A-Z]+)\s*(ZM|Z|M)?\s*(EMPTY|\()"
# Up to four levels of parentheses, as deep as a MULTIPOLYGON in a collection inside a collection.
_PAREN4 = r"\((?:[^()]++|\((?:[^()]++|\((?:[^()]++|\([^()]*+\))*+\))*+\))*+\)"
_MEMBER = r"([A-Z]+)\s*(?:ZM|Z|M)?\s*(EMPTY|" + _PAREN4 + ")"
_INNER = r"\(([^()]*)\)"
_POLY_GROUP = r"(\(\s*\([^()]*\)(?:\s*,\s*\([^()]*\))*\s*\))"
_COORD = r"(" + _N + r"(?:\s+" + _N + r"){1,3})"
_CURVE_MEMBER = (r"(CIRCULARSTRING\s*\([^()]*\)|COMPOUNDCURVE\s*\((?:[^()]|\([^()]*\))*\)"
                 r"|\([^()]*\))")
_SURFACE_MEMBER = r"((?:CURVEPOLYGON\s*)?\((?:[^()]++|\((?:[^()]++|\([^()]*+\))*+\))*+\))"

POINT_T = "struct<x:double,y:double>"
PRIM_T = f"struct<kind:string,rings:array<array<{POINT_T}>>>"
MEMBER_T = f"struct<mtype:string,prims:array<{PRIM_T}>>"


def _rx(text: Column, pattern: str, idx: int = 1) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), idx)


def _coords(seq_text: Column) -> Column:
    """'x y, x y z, ...' to array<struct<x, y>>; ordinates past the second are dropped."""
    def one(c: Column) -> Column:
        parts = F.split(F.trim(c), r"\s+")
        return F.struct(F.try_element_at(parts, F.lit(1)).cast("double").alias("x"),
                        F.try_element_at(parts, F.lit(2)).cast("double").alias("y"))
    return F.transform(F.split(seq_text, ","), one)


def _prim(kind, ring_texts: Column) -> Column:
    kind_col = kind if isinstance(kind, Column) else F.lit(kind)
    return F.struct(kind_col.alias("kind"), F.transform(ring_texts, _coords).alias("rings"))


def _nested(text: Column) -> Column:
    """Members of a collection's inner text as (mtype, mtext) pairs."""
    return F.transform(F.arrays_zip(_rx(text, _MEMBER, 1).alias("t"), _rx(text, _MEMBER, 2).alias("b")),
                       lambda z: F.struct(z["t"].alias("mtype"), z["b"].alias("mtext")))


def _member_prims(mtype: Column, mtext: Column) -> Column:
    """Primitive pieces of one member given its keyword and its body text."""
    inside = F.regexp_extract(mtext, r"^\s*\((.*)\)\s*$", 1)
    return F.when(mtype == "GEOMETRYCOLLECTION", F.flatten(F.transform(
        _nested(inside), lambda m: _single_prims(m["mtype"], m["mtext"])))).otherwise(_single_prims(mtype, mtext))


def _single_prims(mtype: Column, mtext: Column) -> Column:
    """The same for a member that is no collection."""
    empty = F.array().cast(f"array<{PRIM_T}>")
    inner = _rx(mtext, _INNER)
    single_seq = F.array(F.regexp_extract(mtext, r"^\s*\((.*)\)\s*$", 1))
    return (
        F.when(F.upper(F.trim(mtext)) == "EMPTY", empty)
        .when(mtype.isin("POINT", "LINESTRING", "CIRCULARSTRING"),
              F.array(_prim(mtype, single_seq)))
        .when(mtype.isin("POLYGON", "COMPOUNDCURVE", "CURVEPOLYGON"),
              F.array(_prim(mtype, inner)))
        .when(mtype == "MULTIPOINT",
              F.transform(_rx(mtext, _COORD), lambda c: _prim("POINT", F.array(c))))
        .when(mtype == "MULTILINESTRING",
              F.transform(inner, lambda r: _prim("LINESTRING", F.array(r))))
        .when(mtype == "TRIANGLE", F.array(_prim("POLYGON", inner)))
        .when(mtype.isin("MULTIPOLYGON", "TIN", "POLYHEDRALSURFACE"),
              F.transform(_rx(mtext, _POLY_GROUP), lambda p: _prim("POLYGON", _rx(p, _INNER))))
        .when(mtype == "MULTISURFACE", F.transform(_rx(F.regexp_extract(mtext, r"^\s*\((.*)\)\s*$", 1), _SURFACE_MEMBER), lambda m: _prim(
            F.when(m.startswith("CURVEPOLYGON"), F.lit("CURVEPOLYGON")).otherwise(F.lit("POLYGON")), _rx(m, _INNER))))
        .when(mtype == "MULTICURVE",
              F.transform(_rx(mtext, _CURVE_MEMBER), lambda m: _prim(
                  F.when(m.startswith("CIRCULARSTRING"), F.lit("CIRCULARSTRING"))
                  .when(m.startswith("COMPOUNDCURVE"), F.lit("COMPOUNDCURVE"))
                  .otherwise(F.lit("LINESTRING")), _rx(m, _INNER))))
        .otherwise(empty)
    )


def _members(gtype: Column, body: Column) -> Column:
    """Direct members of a geometry as (mtype, mtext) pairs, in text order."""
    outer = F.regexp_extract(body, r"^[A-Z]+\s*(?:ZM|Z|M)?\s*(\(.*\)|EMPTY)\s*$", 1)

    def in_brackets(texts: Column) -> Column:
        return F.transform(texts, lambda c: F.concat(F.lit("("), c, F.lit(")")))

    def all_of(kind: str, texts: Column) -> Column:
        return F.transform(texts, lambda b: F.struct(F.lit(kind).alias("mtype"), b.alias("mtext")))

    def curve(member: Column) -> Column:
        kind = F.when(member.startswith("CIRCULARSTRING"), F.lit("CIRCULARSTRING")) \
            .when(member.startswith("COMPOUNDCURVE"), F.lit("COMPOUNDCURVE")).otherwise(F.lit("LINESTRING"))
        return F.struct(kind.alias("mtype"), F.regexp_extract(member, r"(\(.*\))", 1).alias("mtext"))

    def split(outer: Column) -> Column:
        inside = F.regexp_extract(outer, r"^\((.*)\)$", 1)
        return (
            F.when(outer == "EMPTY", F.array().cast("array<struct<mtype:string,mtext:string>>"))
            .when(gtype == "MULTIPOINT", all_of("POINT", in_brackets(_rx(outer, _COORD))))
            .when(gtype == "MULTILINESTRING", all_of("LINESTRING", in_brackets(_rx(outer, _INNER))))
            .when(gtype == "MULTIPOLYGON", all_of("POLYGON", _rx(outer, _POLY_GROUP)))
            .when(gtype == "TIN", all_of("TRIANGLE", _rx(outer, _POLY_GROUP)))
            .when(gtype == "POLYHEDRALSURFACE", all_of("POLYGON", _rx(outer, _POLY_GROUP)))
            .when(gtype == "MULTISURFACE", F.transform(_rx(inside, _SURFACE_MEMBER), lambda m: F.struct(
                F.when(m.startswith("CURVEPOLYGON"), F.lit("CURVEPOLYGON")).otherwise(F.lit("POLYGON")).alias("mtype"),
                F.regexp_extract(m, r"(\(.*\))", 1).alias("mtext"))))
            .when(gtype == "MULTICURVE", F.transform(_rx(inside, _CURVE_MEMBER), curve))
            .when(gtype == "GEOMETRYCOLLECTION", let(inside, _nested))
            .otherwise(F.array(F.struct(gtype.alias("mtype"), outer.alias("mtext"))))
        )

    return let(outer, split)


def _ring_ok(ring: Column) -> Column:
    n = F.size(ring)
    first = ring[0]
    last = F.element_at(ring, -1)
    return (n >= 4) & (first["x"] == last["x"]) & (first["y"] == last["y"])


def _coords_ok(prim: Column) -> Column:
    return F.forall(prim["rings"], lambda r: F.forall(
        r, lambda p: p["x"].isNotNull() & p["y"].isNotNull()))


def parse_wkt(text, srid_default=None) -> Column:
    """Parse WKT or EWKT text into the geometry struct described in the module doc.

    Keywords may be in any case; an 'SRID=n;' prefix, a Z/M tag and EMPTY are
    accepted. Rows that are NULL, blank or malformed, and polygons with a ring
    that is unclosed or shorter than 4 points, get ``valid = false``.
    """
    raw = F.col(text) if isinstance(text, str) else text
    fallback = F.col(srid_default) if isinstance(srid_default, str) else srid_default

    def head(up: Column) -> Column:
        body = F.regexp_replace(up, _SRID_PREFIX, "")
        return F.struct(F.regexp_extract(up, _SRID_PREFIX, 1).alias("srid"), body.alias("body"),
                        F.regexp_extract(body, _TYPE_HEAD, 1).alias("gtype"), F.regexp_extract(body, _TYPE_HEAD, 2).alias("tag"),
                        F.coalesce(body.rlike(GRAMMAR), F.lit(False)).alias("ok"),
                        _rx(body, _COORD).alias("tuples"))

    def geometry(h: Column) -> Column:
        members = F.transform(_members(h["gtype"], h["body"]), lambda m: F.struct(
            m["mtype"].alias("mtype"), _member_prims(m["mtype"], m["mtext"]).alias("prims")))
        srid = F.when(h["srid"] != "", h["srid"].cast("int"))
        third = F.size(F.split(F.get(h["tuples"], F.lit(0)), r"\s+")) >= 3
        return F.struct(
            h["gtype"].alias("gtype"),
            (srid if fallback is None else F.coalesce(srid, fallback.cast("int"))).alias("srid"),
            (h["tag"].contains("Z") | F.coalesce(third, F.lit(False)) & (h["tag"] != "M")).alias("has_z"),
            h["ok"].alias("valid"),
            (F.size(h["tuples"]) == 0).alias("empty"),
            F.size(h["tuples"]).alias("nverts"),
            F.when(h["ok"], members).otherwise(F.array().cast(f"array<{MEMBER_T}>")).alias("members"),
        )

    return let(let(let(F.upper(F.trim(raw)), head), geometry), _finalise)


def _finalise(geom: Column) -> Column:
    """Check polygon rings and ordinates; an invalid geometry keeps no members."""
    prims = F.flatten(F.transform(geom["members"], lambda m: m["prims"]))
    rings_ok = F.forall(prims, lambda p: F.when(
        p["kind"].isin("POLYGON"), F.forall(p["rings"], _ring_ok)).otherwise(F.lit(True)))
    curve_rings_ok = F.forall(geom["members"], lambda m: F.when(
        m["mtype"] == "CURVEPOLYGON", _curvepolygon_closed(m)).otherwise(F.lit(True)))
    coords_ok = F.forall(prims, _coords_ok)
    valid = geom["valid"] & F.coalesce(rings_ok & coords_ok & curve_rings_ok, F.lit(False))
    return let(valid, lambda ok: geom.withField("valid", ok).withField(
        "members", F.when(ok, geom["members"]).otherwise(F.array().cast(f"array<{MEMBER_T}>"))))


def _curvepolygon_closed(member: Column) -> Column:
    """Whether every ring of a curved polygon ends where it starts.

    A ring may be made of several runs in a row: it goes on until a run ends at
    the ring's first point.
    """
    runs = F.flatten(F.transform(member["prims"], lambda p: p["rings"]))
    closed = F.lit(None).cast(POINT_T)

    def add(start: Column, run: Column) -> Column:
        first = F.coalesce(start, run[0])
        return F.when(first != F.element_at(run, -1), first)

    return F.forall(runs, lambda r: F.size(r) >= 2) & F.aggregate(runs, closed, add).isNull()


# --- helpers over the parsed struct ------------------------------------------

def prims_of(geom: Column) -> Column:
    """All primitive pieces of a geometry, flattened across members."""
    return F.flatten(F.transform(geom["members"], lambda m: m["prims"]))


def has_arcs(geom: Column) -> Column:
    """True when the geometry is or contains a circular-arc type."""
    return geom["gtype"].isin(*CURVE_TYPES) | F.exists(
        geom["members"], lambda m: m["mtype"].isin(*CURVE_TYPES))


def with_geometry(df, text_col: str = "wkt", srid_col: str | None = "srid"):
    """Add ``geom``, parsed once per row.

    The column comes out of ``explode``: conditions on it then stay above the
    parse, instead of being pushed below with a copy of it.
    """
    srid_default = srid_col if srid_col and srid_col in df.columns else None
    return df.select("*", F.explode(F.array(parse_wkt(text_col, srid_default))).alias("geom"))


def rejection_reason(text_col: str) -> Column:
    """Why a text that doesn't parse was rejected."""
    return F.when(F.col(text_col).isNull(), F.lit("null text")) \
        .when(F.trim(F.col(text_col)) == "", F.lit("empty text")) \
        .when(~F.upper(F.regexp_replace(F.trim(F.col(text_col)), r"(?i)^SRID\s*=\s*[-+]?\d+\s*;\s*", ""))
              .rlike(GRAMMAR), F.lit("malformed WKT")) \
        .otherwise(F.lit("polygon ring unclosed or shorter than 4 points"))


def parsed_layer(df, text_col: str = "wkt", srid_col: str | None = "srid"):
    """Add ``geom`` to a layer and keep only rows whose text parses.

    Returns ``(parsed, rejected)``: rejected rows keep their text and get a
    ``reason`` so that they can be stored for inspection.
    """
    with_geom = with_geometry(df, text_col, srid_col)
    parsed = with_geom.filter(F.col("geom.valid"))
    rejected = with_geom.filter(~F.col("geom.valid")).select(*[F.col(c) for c in df.columns], rejection_reason(text_col).alias("reason"))
    return parsed, rejected
