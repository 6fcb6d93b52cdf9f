"""Jobs over the vector layer table: parsing, export, measures and simple selections.

Every job reads the ``vector_features`` table of a data folder, parses the
WKT column once with native expressions (:mod:`tessella.functions.wkt`) and
works on the parsed struct. No job collects a layer to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessella.functions import measures as M
from tessella.functions.geodesy import PL_1992, let, tm_inverse_struct
from tessella.functions.wkt import GRAMMAR, has_arcs, parsed_layer, with_geometry
from tessella.session import checkpoint_dir, result_folder
from tessella.sources.tables import deal_out, read_table


def features(spark: SparkSession, data_dir: str, dealt: bool = False) -> DataFrame:
    """The parsed, non-empty rows of the vector layer table with a ``geom`` column; ``dealt`` spreads them before they are parsed."""
    rows = read_table(spark, data_dir, "vector_features")
    parsed, _rejected = parsed_layer(deal_out(rows, "feature_id") if dealt else rows)
    return parsed


def _first_point(geom: Column) -> Column:
    """First vertex of the first piece: ``struct<x, y>``."""
    return _at(_at(_at(_at(geom["members"], 0)["prims"], 0)["rings"], 0), 0)


def _at(arr: Column, i: int) -> Column:
    """Element ``i`` (0-based) of an array, NULL when out of range."""
    return F.get(arr, F.lit(i))


def _polygons(df: DataFrame, layer: str | None = None) -> DataFrame:
    out = df.filter(F.col("geom.gtype") == "POLYGON")
    return out.filter(F.col("layer") == layer) if layer else out


def _points(df: DataFrame, layers: tuple[str, ...]) -> DataFrame:
    return df.filter((F.col("geom.gtype") == "POINT") & ~F.col("geom.empty") & F.col("layer").isin(*layers))


# --- ingest and export --------------------------------------------------------

def wkt_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed view of every row whose WKT/EWKT parses.

    The SRID comes from an 'SRID=n;' prefix, else from the row's srid column.
    With ``out_dir`` the typed layer is stored as a Parquet table and the rows
    that do not parse go to a quarantine table with their text and a reason.
    """
    parsed, rejected = parsed_layer(read_table(spark, data_dir, "vector_features"))
    if out_dir:
        parsed.write.mode("overwrite").parquet(f"{out_dir}/typed_layer")
        rejected.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
        parsed = spark.read.parquet(f"{out_dir}/typed_layer")
    return parsed.select(
        "feature_id",
        F.col("geom.gtype").alias("geom_type"),
        F.col("geom.srid").alias("srid"),
        F.when(F.col("geom.empty"), F.lit(0))
        .when(F.col("geom.gtype").isin("MULTIPOINT", "MULTILINESTRING", "MULTIPOLYGON",
                                        "MULTICURVE", "MULTISURFACE", "TIN", "POLYHEDRALSURFACE", "GEOMETRYCOLLECTION"), F.size("geom.members"))
        .otherwise(F.lit(1)).cast("int").alias("part_count"),
        F.col("geom.nverts").cast("int").alias("vertex_count"),
        F.col("geom.has_z").alias("has_z"),
    )


_NUMBER = r"[-+]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][-+]?\d+)?"
_TOKEN = rf"({_NUMBER}|[A-Za-z]+|\(|\)|,)"


def shortest_decimal(value: Column) -> Column:
    """A double as the shortest plain decimal text that reads back to it."""
    def plain(text: Column) -> Column:
        sign, lead, rest, power = (F.regexp_extract(text, r"^(-?)(\d)\.(\d*)E(-?\d+)$", i) for i in range(1, 5))
        digits, power = F.rtrim(F.concat(lead, rest), F.lit("0")), power.cast("int")
        small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
        whole = F.rpad(F.substring(digits, F.lit(1), power + 1), power + 1, "0")
        large = F.concat_ws(".", F.concat(sign, whole), F.nullif(F.substring(digits, power + 2, F.length(digits)), F.lit("")))
        return F.when(~text.contains("E"), F.regexp_replace(text, r"\.0$", "")).when(power < 0, small).otherwise(large)

    return let(value.cast("string"), plain)


def canonical_wkt(text: Column) -> Column:
    """Canonical WKT text: upper-case keywords, no SRID prefix, single spaces,
    ', ' between tuples and members, numbers in shortest decimal form."""
    body = F.regexp_replace(F.trim(text), r"(?i)^SRID\s*=\s*[-+]?\d+\s*;\s*", "")
    tokens = F.regexp_extract_all(body, F.lit(_TOKEN), 1)

    def kind(t: Column) -> Column:
        return (F.when(t.rlike("^[A-Za-z]+$"), F.lit("w")).when(t.isin("(", ")", ","), t)
                .otherwise(F.lit("n")))

    def render(t: Column) -> Column:
        return F.when(t.rlike("^[A-Za-z]+$"), F.upper(t)).when(t.isin("(", ")", ","), t).otherwise(
            shortest_decimal(t.cast("double")))

    def piece(tokens: Column, t: Column, i: Column) -> Column:
        prev = kind(F.get(tokens, i - 1))
        cur = kind(t)
        sep = F.when(i == 0, F.lit("")).when(prev == ",", F.lit(" ")).when(
            prev.isin("w", "n") & cur.isin("w", "n"), F.lit(" ")).when(
            (prev == "w") & (cur == "("), F.lit(" ")).otherwise(F.lit(""))
        return F.concat(sep, render(t))

    return F.array_join(let(tokens, lambda bound: F.transform(bound, lambda t, i: piece(bound, t, i))), "")


def wkt_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed feature with its geometry written back as canonical WKT."""
    parsed, _rejected = parsed_layer(read_table(spark, data_dir, "vector_features"))
    return parsed.select("feature_id", "layer", "name", canonical_wkt(F.col("wkt")).alias("wkt_out"))


def explode_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per member of every parsed geometry, in text order."""
    df = features(spark, data_dir)
    parts = df.select("feature_id", F.posexplode("geom.members").alias("pos", "m"))
    rings = F.flatten(F.transform(F.col("m.prims"), lambda p: p["rings"]))
    return parts.select(
        "feature_id",
        (F.col("pos") + 1).cast("int").alias("part_index"),
        F.col("m.mtype").alias("part_type"),
        F.aggregate(rings, F.lit(0), lambda acc, r: acc + F.size(r)).cast("int").alias("vertex_count"),
        _at(_at(rings, 0), 0)["x"].alias("x"),
        _at(_at(rings, 0), 0)["y"].alias("y"),
    )


# --- measures -----------------------------------------------------------------

def line_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planar length of every parsed road and river."""
    df = features(spark, data_dir).filter(F.col("layer").isin("roads", "rivers"))
    return df.select("feature_id", "layer", M.total_length(F.col("geom")).alias("length"))


def polygon_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area of every parsed POLYGON, shell less holes."""
    df = _polygons(features(spark, data_dir))
    prim = _at(_at(F.col("geom.members"), 0)["prims"], 0)
    return df.select("feature_id", "layer", M.polygon_area(prim).alias("area"))


def polygon_perimeters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perimeter of every parsed POLYGON, holes included."""
    df = _polygons(features(spark, data_dir))
    prim = _at(_at(F.col("geom.members"), 0)["prims"], 0)
    return df.select("feature_id", "layer", M.polygon_perimeter(prim).alias("perimeter"))


def layer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, parsed rows, total line length and total polygon area per layer.

    One pass: the parse runs inside the aggregation's map side, so only one
    partial row per layer and task is shuffled.
    """
    df = with_geometry(read_table(spark, data_dir, "vector_features")).select("layer", "geom")
    ok = F.col("geom.valid")
    return df.groupBy("layer").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(ok).alias("parsed_count"),
        F.coalesce(F.sum(F.when(ok, M.total_length(F.col("geom")))), F.lit(0.0)).alias("total_length"),
        F.coalesce(F.sum(F.when(ok, M.total_area(F.col("geom")))), F.lit(0.0)).alias("total_area"),
    )


def layer_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centroid of every parsed, non-empty feature without arcs."""
    df = features(spark, data_dir).filter(~F.col("geom.empty") & ~has_arcs(F.col("geom")))
    c = M.centroid(F.col("geom"))
    return df.select("feature_id", c.alias("c")).select("feature_id", F.col("c.cx").alias("cx"),
                                                          F.col("c.cy").alias("cy"))


def top_k_by_measure(spark: SparkSession, data_dir: str, k: int = 2, layer: str = "buildings") -> DataFrame:
    """The k polygons of a layer with the largest perimeter (ties: smaller id).

    ``orderBy().limit()`` plans as a per-partition top-k with a final merge of
    k rows per partition, so no full sort is shuffled.
    """
    df = _polygons(features(spark, data_dir), layer)
    prim = _at(_at(F.col("geom.members"), 0)["prims"], 0)
    ranked = (df.select("feature_id", "name", M.polygon_perimeter(prim).alias("perimeter"))
              .orderBy(F.desc("perimeter"), F.asc("feature_id")).limit(k))
    return ranked.select(
        F.row_number().over(_single_window()).cast("int").alias("rank"),
        "feature_id", "name", "perimeter")


def _single_window():
    from pyspark.sql import Window
    # Applied to at most k rows after the limit.
    return Window.orderBy(F.desc("perimeter"), F.asc("feature_id"))


def _airports(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _points(features(spark, data_dir), ("airports",))
    p = _first_point(F.col("geom"))
    return df.select("feature_id", "name", "elev", p["x"].alias("x"), p["y"].alias("y"))


def _extremes(airports: DataFrame) -> DataFrame:
    row = F.struct("feature_id", "name", "elev", "x", "y")
    return airports.agg(
        F.min_by(row, F.struct(F.col("x"), F.col("feature_id"))).alias("west"),
        F.max_by(row, F.struct(F.col("x"), -F.col("feature_id"))).alias("east"))


def extreme_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Westernmost (smallest x) and easternmost airport; ties to the smaller id."""
    ext = _extremes(_airports(spark, data_dir))
    sides = ext.select(F.explode(F.array(
        F.struct(F.lit("west").alias("side"), F.col("west").alias("a")),
        F.struct(F.lit("east").alias("side"), F.col("east").alias("a")))).alias("s"))
    return sides.filter(F.col("s.a").isNotNull()).select(
        F.col("s.side").alias("side"), F.col("s.a.feature_id").alias("feature_id"),
        F.col("s.a.name").alias("name"), F.col("s.a.elev").alias("elev"), F.col("s.a.x").alias("x"))


def midpoint_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The airport layer plus a new airport halfway between the extreme two.

    With ``out_dir`` the layer is stored and the new row appended to it.
    """
    airports = _airports(spark, data_dir)
    ext = _extremes(airports)
    new_row = ext.filter(F.col("west").isNotNull()).select(
        F.lit(None).cast("bigint").alias("feature_id"), F.lit("airportB").alias("name"),
        F.lit(10000.0).alias("elev"),
        ((F.col("west.x") + F.col("east.x")) / 2).alias("x"),
        ((F.col("west.y") + F.col("east.y")) / 2).alias("y"))
    if out_dir:
        airports.write.mode("overwrite").parquet(f"{out_dir}/airports")
        new_row.write.mode("append").parquet(f"{out_dir}/airports")
        return spark.read.parquet(f"{out_dir}/airports")
    return airports.unionByName(new_row)


def relative_position_join(spark: SparkSession, data_dir: str, road_layer: str = "roads") -> DataFrame:
    """Buildings whose centroid lies north of the reference road's centroid.

    The reference road is the road with the smallest id; its centroid y is a
    scalar subquery, so the buildings are filtered without any join.
    """
    df = features(spark, data_dir)
    road_cy = (df.filter(F.col("layer") == road_layer)
               .select(F.min_by(M.centroid(F.col("geom"))["cy"], F.col("feature_id"))).scalar())
    buildings = _polygons(df, "buildings").select("feature_id", "name", M.centroid(F.col("geom"))["cy"].alias("cy"))
    return buildings.filter(F.col("cy") > road_cy)


def collect_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bundle the named features of each (layer, name) into one multi-geometry.

    Only the member types are needed to name the result, so the aggregation
    keeps the smallest and largest type keyword instead of collecting members.
    """
    df = features(spark, data_dir).filter(~F.col("geom.empty") & F.col("name").isNotNull())
    agg = df.groupBy("layer", "name").agg(
        F.min("geom.gtype").alias("tmin"), F.max("geom.gtype").alias("tmax"),
        F.count(F.lit(1)).alias("member_count"), F.sum("geom.nverts").cast("bigint").alias("vertex_count"))
    same = (F.col("tmin") == F.col("tmax")) & F.col("tmin").isin("POINT", "LINESTRING", "POLYGON")
    return agg.select("layer", "name",
                      F.when(same, F.concat(F.lit("MULTI"), F.col("tmin"))).otherwise(
                          F.lit("GEOMETRYCOLLECTION")).alias("collected_type"),
                      "member_count", "vertex_count")


def lines_to_polygons(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Close each road line with its first vertex and keep it as a polygon.

    Rings with fewer than 4 points are set aside with a reason.
    """
    df = features(spark, data_dir).filter((F.col("layer") == "roads") & (F.col("geom.gtype") == "LINESTRING"))
    line = _at(_at(_at(F.col("geom.members"), 0)["prims"], 0)["rings"], 0)
    first, last = _at(line, 0), F.try_element_at(line, F.lit(-1))
    closed = (first["x"] == last["x"]) & (first["y"] == last["y"])
    ring = F.when(closed, line).otherwise(F.concat(line, F.array(first)))
    rings = df.select("feature_id", ring.alias("ring"))
    accepted = rings.filter(F.size("ring") >= 4)
    if out_dir:
        rings.filter(F.size("ring") < 4).select(
            "feature_id", F.lit("ring has fewer than 4 points").alias("reason")
        ).write.mode("overwrite").parquet(f"{out_dir}/rejected_lines")
    return accepted.select("feature_id", F.size("ring").cast("int").alias("vertex_count"),
                           F.abs(M.ring_signed_area(F.col("ring"))).alias("area"))


# The same statistics stated in SQL over the layer table.
ATTRIBUTE_STATS_SQL = """
SELECT layer, count(*) AS row_count, count(name) AS named_count, count(DISTINCT name) AS distinct_names,
       count(elev) AS elev_count, min(elev) AS elev_min, max(elev) AS elev_max, avg(elev) AS elev_mean,
       max(length(wkt)) AS wkt_chars_max
FROM vector_features GROUP BY layer
"""


def attribute_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the attributes of each layer."""
    df = read_table(spark, data_dir, "vector_features")
    return df.groupBy("layer").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("name").alias("named_count"),
        F.count_distinct("name").alias("distinct_names"),
        F.count("elev").alias("elev_count"),
        F.min("elev").alias("elev_min"), F.max("elev").alias("elev_max"), F.avg("elev").alias("elev_mean"),
        F.max(F.length("wkt")).cast("int").alias("wkt_chars_max"),
    )


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serial numbers 1..n for every feature, without a global sort or window.

    ``monotonically_increasing_id`` carries the partition index in its upper
    bits and the position within the partition in the lower 33. Counting rows
    per partition gives a table with one row per partition (its size is
    bounded by the partition count, so it is broadcast), whose running sum is
    each partition's offset.
    """
    df = read_table(spark, data_dir, "vector_features").select("feature_id")
    return with_serial_ids(df, "row_id")


def with_serial_ids(df: DataFrame, name: str) -> DataFrame:
    """Add a column of serial numbers 1..n, in the order in which ``df`` has its rows.

    The rows are checkpointed first: numbers come from a row's partition and
    place there, which must not change between the two times they are read.
    """
    checkpoint_dir(df.sparkSession)
    tagged = df.checkpoint().withColumn("_id", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_id", 33))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a window without a partition key is fine here.
    offsets = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_off"))
    place = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    return tagged.join(F.broadcast(offsets), "_part").withColumn(name, F.col("_off") + place + 1).drop("_id", "_part", "_off")


def sorted_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All buildings with their areas, numbered and returned in alphabetical order."""
    prim = _at(_at(F.col("geom.members"), 0)["prims"], 0)
    buildings = _polygons(features(spark, data_dir), "buildings").select("feature_id", "name", M.polygon_area(prim).alias("area"))
    ordered = buildings.orderBy(F.col("name").asc_nulls_last(), "feature_id")
    return with_serial_ids(ordered, "position").select("position", "feature_id", "name", "area").orderBy("position")


def layer_reproject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point layers from the projected Transverse Mercator grid to WGS 84 lon/lat."""
    df = _points(features(spark, data_dir), ("popp", "airports", "places"))
    p = _first_point(F.col("geom"))
    ll = tm_inverse_struct(p["x"], p["y"], PL_1992)
    return df.select("feature_id", ll.alias("ll")).select(
        "feature_id", F.col("ll.lon").alias("lon"), F.col("ll.lat").alias("lat"))


__all__ = [
    "GRAMMAR", "features", "wkt_ingest", "wkt_export", "explode_parts", "line_lengths", "polygon_areas",
    "polygon_perimeters", "layer_totals", "layer_centroids", "top_k_by_measure", "extreme_features",
    "midpoint_features", "relative_position_join", "collect_features", "lines_to_polygons",
    "attribute_stats", "assign_row_ids", "layer_reproject", "canonical_wkt", "with_serial_ids", "curve_ingest",
    "spatial_layout", "window_query",
]


def curve_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Curved geometries of the 'curves' layer measured as true circular arcs.

    The arc control points are kept as parsed; with ``out_dir`` the layer is
    stored with both the control-point runs and a stroked version.
    """
    from tessella.functions.curves import curve_measures, curve_runs, stroked_runs
    df = features(spark, data_dir).filter(F.col("layer") == "curves")
    m = curve_measures(F.col("wkt"), F.col("geom.gtype"))
    out = df.select("feature_id", F.col("geom.gtype").alias("geom_type"), m.alias("m")).select(
        "feature_id", "geom_type", "m.arc_count", "m.length", "m.area")
    if out_dir:
        df.select("feature_id", "wkt", curve_runs(F.col("wkt")).alias("control_runs"),
                  stroked_runs(F.col("wkt")).alias("stroked_runs")).write.mode("overwrite").parquet(
            f"{out_dir}/curves")
    return out


def _interleave(cx: Column, cy: Column, bits: int = 31) -> Column:
    """Z-order (Morton) key of two non-negative cell indices."""
    key = F.lit(0).cast("long")
    for b in range(bits):
        key = key.bitwiseOR(F.shiftleft(F.shiftright(cx, b).bitwiseAND(1).cast("long"), 2 * b))
        key = key.bitwiseOR(F.shiftleft(F.shiftright(cy, b).bitwiseAND(1).cast("long"), 2 * b + 1))
    return key


def spatial_layout(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   cell: float = 100.0, file_rows: int = 100_000) -> DataFrame:
    """Store a vector layer by location, so that window queries skip files.

    Each feature gets its box and the Z-order key of the grid cell of its
    box's lower-left corner. Files follow the order of the keys and hold about
    ``file_rows`` features each, however crowded a place is, so the Parquet
    min/max statistics of the box columns let a window filter skip most of
    them. Returns the stored rows.
    """
    df = features(spark, data_dir).filter(~F.col("geom.empty"))
    pts = F.flatten(F.flatten(F.transform(F.flatten(F.transform("geom.members", lambda m: m["prims"])),
                                          lambda p: p["rings"])))
    boxed = df.select("feature_id", "layer",
                      F.array_min(F.transform(pts, lambda p: p["x"])).alias("xmin"),
                      F.array_min(F.transform(pts, lambda p: p["y"])).alias("ymin"),
                      F.array_max(F.transform(pts, lambda p: p["x"])).alias("xmax"),
                      F.array_max(F.transform(pts, lambda p: p["y"])).alias("ymax"), "wkt")
    cx = F.floor(F.col("xmin") / cell).cast("long")
    cy = F.floor(F.col("ymin") / cell).cast("long")
    laid = boxed.select("*", cx.alias("cell_x"), cy.alias("cell_y")).select(
        "*", _interleave(F.col("cell_x") + (1 << 30), F.col("cell_y") + (1 << 30)).alias("zkey"))
    files = max(1, round(read_table(spark, data_dir, "vector_features").count() / file_rows))
    path = f"{result_folder(spark, out_dir, 'layout')}/layout"
    laid.repartitionByRange(files, "zkey", "feature_id").sortWithinPartitions("zkey").write.parquet(path)
    return spark.read.parquet(path)


def window_query(spark: SparkSession, layout_path: str, xmin: float, ymin: float, xmax: float,
                 ymax: float) -> DataFrame:
    """Features of a stored layout whose box meets a window; the box filter
    is pushed to the Parquet scan."""
    t = spark.read.parquet(layout_path)
    return t.filter((F.col("xmin") <= xmax) & (F.col("xmax") >= xmin) &
                    (F.col("ymin") <= ymax) & (F.col("ymax") >= ymin))
