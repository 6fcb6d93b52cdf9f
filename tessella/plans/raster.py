"""Jobs over the raster tile table: statistics, mosaics, terrain, zonal work.

All jobs read ``raster_tiles`` (and ``zones`` where polygons are involved)
from a data folder. No-data is the band's declared value; where tiles of a
coverage overlap the larger rid wins (:func:`resolve_tiles`).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from tessella.functions.wkt import parsed_layer
from tessella.operators import raster as R
from tessella.operators import zonal as Z
from tessella.session import result_folder, settle
from tessella.sources.tables import read_table


def tiles(spark: SparkSession, data_dir: str, coverage: str | None = None) -> DataFrame:
    t = read_table(spark, data_dir, "raster_tiles")
    return t.filter(F.col("coverage") == coverage) if coverage else t


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed, _rejected = parsed_layer(read_table(spark, data_dir, "zones"), "wkt", None)
    return parsed


def _first_municipality_zones(z: DataFrame) -> DataFrame:
    """Zones of the municipality of the zone with the smallest id (a scalar subquery)."""
    m = z.select(F.min_by("municipality", "zone_id")).scalar()
    return z.filter(F.col("municipality") == m)


def _zone_spans(z: DataFrame, grid: R.Grid) -> DataFrame:
    return Z.cell_spans(Z.polygon_edges(z, "zone_id"), grid)


def ndvi(b1: Column, b4: Column) -> Column:
    """(b4 - b1) / (b4 + b1); NULL when a band has no data or the sum is 0."""
    s = b4 + b1
    return F.when(b1.isNotNull() & b4.isNotNull() & (s != 0), (b4 - b1) / F.when(s != 0, s))


# --- per tile and per coverage --------------------------------------------------

def tile_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every band of every stored tile, skipping no-data.

    Computed inside each tile row: no shuffle at all.
    """
    t = R.null_nodata(tiles(spark, data_dir))
    per_band = t.select("rid", F.posexplode("bands").alias("b", "bnd"))
    s = R.band_stats(F.col("bnd.values"))
    return per_band.select("rid", (F.col("b") + 1).cast("int").alias("band"), s.alias("s")).select(
        "rid", "band", "s.count", "s.sum", "s.mean", "s.stddev", "s.min", "s.max")


def coverage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics per coverage and band over resolved cells, each cell once."""
    t = R.resolve_tiles(tiles(spark, data_dir))
    cells = t.select("coverage", F.posexplode("bands").alias("b", "band")).select(
        "coverage", (F.col("b") + 1).cast("int").alias("band"), F.explode("band.values").alias("v"))
    return cells.filter(F.col("v").isNotNull()).groupBy("coverage", "band").agg(
        F.count(F.lit(1)).alias("count"), F.sum("v").alias("sum"), F.avg("v").alias("mean"),
        F.stddev_pop("v").alias("stddev"), F.min("v").alias("min"), F.max("v").alias("max"))


def raster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common system, cell size, alignment, bands, pixel types and extent of each coverage."""
    t = tiles(spark, data_dir).select(
        "coverage", "tx", "ty", "width", "height", "upper_left_x", "upper_left_y", "scale_x", "scale_y",
        "skew_x", "skew_y", "srid", F.size("bands").alias("nb"),
        F.transform("bands", lambda b: b["pixel_type"]).alias("pt"))
    x2 = F.col("upper_left_x") + F.col("width") * F.col("scale_x")
    y2 = F.col("upper_left_y") + F.col("height") * F.col("scale_y")
    t = t.withColumn("xa", F.least("upper_left_x", x2)).withColumn("xb", F.greatest("upper_left_x", x2)) \
         .withColumn("ya", F.least("upper_left_y", y2)).withColumn("yb", F.greatest("upper_left_y", y2))
    origin = t.groupBy("coverage").agg(F.min("upper_left_x").alias("ox"), F.max("upper_left_y").alias("oy"))
    fx = (F.col("upper_left_x") - F.col("ox")) / F.col("scale_x")
    fy = (F.col("upper_left_y") - F.col("oy")) / F.col("scale_y")
    t = t.join(F.broadcast(origin), "coverage").withColumn(
        "tile_aligned", (fx == F.floor(fx)) & (fy == F.floor(fy)) & (F.col("skew_x") == 0) & (F.col("skew_y") == 0))
    place = t.groupBy("coverage", "tx", "ty").agg(F.count(F.lit(1)).alias("n"))
    overlapping = place.groupBy("coverage").agg(F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0))
                                                .alias("overlapping_tiles"))

    def common(c: str) -> Column:
        return F.when(F.min(c) == F.max(c), F.min(c))

    prof = t.groupBy("coverage").agg(
        F.count(F.lit(1)).alias("tile_count"),
        common("srid").cast("int").alias("srid"), common("scale_x").alias("scale_x"),
        common("scale_y").alias("scale_y"), common("nb").cast("int").alias("band_count"),
        F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_set("pt")))), ",").alias("pixel_types"),
        F.bool_and("tile_aligned").alias("aligned"),
        ((F.min("width") == F.max("width")) & (F.min("height") == F.max("height"))).alias("same_size"),
        F.min("xa").alias("xmin"), F.min("ya").alias("ymin"), F.max("xb").alias("xmax"), F.max("yb").alias("ymax"))
    return prof.join(overlapping, "coverage").select(
        "coverage", "tile_count", "srid", "scale_x", "scale_y", "band_count", "pixel_types", "aligned",
        "same_size", "xmin", "ymin", "xmax", "ymax", F.col("overlapping_tiles").cast("bigint"))


def raster_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outline rectangle of every tile from the affine map of its four corners."""
    t = tiles(spark, data_dir)
    xs, ys = [], []
    for c, r in ((0, 0), (1, 0), (0, 1), (1, 1)):
        cw, rh = F.col("width") * c, F.col("height") * r
        xs.append(F.col("upper_left_x") + cw * F.col("scale_x") + rh * F.col("skew_x"))
        ys.append(F.col("upper_left_y") + cw * F.col("skew_y") + rh * F.col("scale_y"))
    out = t.select("rid", "coverage", F.least(*xs).alias("xmin"), F.least(*ys).alias("ymin"),
                   F.greatest(*xs).alias("xmax"), F.greatest(*ys).alias("ymax"))
    return out.withColumn("area", (F.col("xmax") - F.col("xmin")) * (F.col("ymax") - F.col("ymin")))


def raster_set_nodata(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      nodata: float = -32767.0) -> DataFrame:
    """Declare ``nodata`` on band 1 of every elevation tile and report what it blanks.

    With ``out_dir`` the tiles are written back with the new declaration.
    """
    t = tiles(spark, data_dir, "dem")
    b1 = F.get(F.col("bands"), F.lit(0))
    report = t.select(
        "rid", b1["nodata"].alias("declared_before"),
        F.size(F.filter(b1["values"], lambda v: v == nodata)).cast("bigint").alias("nodata_cells"),
        F.size(F.filter(b1["values"], lambda v: v.isNull() | (v != nodata))).cast("bigint").alias("data_cells"))
    if out_dir:
        t.withColumn("bands", F.transform("bands", lambda b, i: F.when(
            i == 0, b.withField("nodata", F.lit(nodata))).otherwise(b))).write.mode("overwrite").parquet(
            f"{out_dir}/dem_tiles")
    return report


def raster_mosaic(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The elevation coverage merged into one layer; the larger rid wins on overlap.

    With ``out_dir`` the merged coverage is stored, tiled as before.
    """
    merged = R.resolve_tiles(tiles(spark, data_dir, "dem"))
    if out_dir:
        merged.write.mode("overwrite").parquet(f"{out_dir}/dem_mosaic")
        merged = spark.read.parquet(f"{out_dir}/dem_mosaic")
    cells = R.explode_cells(merged, [1])
    return cells.filter(F.col("b1").isNotNull()).select("px", "py", F.col("b1").alias("value"))


def raster_retile(spark: SparkSession, data_dir: str, out_dir: str | None = None, size: int = 128) -> DataFrame:
    """Cut each coverage into size x size tiles (cells lacking are no data).

    Returns per new tile the cells with data in band 1 and their sum. With
    ``out_dir`` the new tiles are written, ``size*size`` values per band.
    """
    merged = R.resolve_tiles(tiles(spark, data_dir))
    nb = merged.select(F.max(F.size("bands"))).first()[0] or 1
    cells = R.explode_cells(merged, list(range(1, nb + 1))).withColumn(
        "bx", F.floor(F.col("px") / size)).withColumn("by", F.floor(F.col("py") / size))
    if out_dir:
        k = (F.col("py") - F.col("by") * size) * size + (F.col("px") - F.col("bx") * size)
        grouped = cells.groupBy("coverage", "bx", "by").agg(F.map_from_entries(F.collect_list(
            F.struct(k.cast("int").alias("k"), F.array(*[F.col(f"b{b}") for b in range(1, nb + 1)]).alias("v"))))
            .alias("m"))
        grouped.select("coverage", "bx", "by", F.transform(F.sequence(F.lit(0), F.lit(nb - 1)), lambda bi: F.transform(
            F.sequence(F.lit(0), F.lit(size * size - 1)), lambda kk: F.get(F.col("m")[kk], bi))).alias("bands")
        ).write.mode("overwrite").parquet(f"{out_dir}/retiled")
    with_data = cells.filter(F.col("b1").isNotNull())
    return with_data.groupBy("coverage", F.col("bx").cast("bigint").alias("bx"),
                             F.col("by").cast("bigint").alias("by")).agg(
        F.count(F.lit(1)).alias("data_cells"), F.sum("b1").alias("band1_sum"))


# --- band arithmetic -------------------------------------------------------------

@pandas_udf(DoubleType())
def ndvi_callback(b1: pd.Series, b4: pd.Series, px: pd.Series, py: pd.Series) -> pd.Series:
    """The vegetation-index cell function, written as a user callback on
    Arrow batches: it sees the band values and the cell position."""
    s = b4 + b1
    out = (b4 - b1) / s.where(s != 0)
    return out.where(b1.notna() & b4.notna())


def map_algebra(cells: DataFrame, fn, bands: list[int]) -> DataFrame:
    """Apply a cell function to chosen bands of every cell.

    ``fn`` receives the band columns and the position columns and returns a
    Column: a native expression builder or a pandas UDF (Arrow batches).
    """
    return cells.select("px", "py", fn(*[F.col(f"b{b}") for b in bands], F.col("px"), F.col("py")).alias("value"))


def map_algebra_callback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vegetation index of every imagery cell through a user callback."""
    cells = R.explode_cells(R.resolve_tiles(tiles(spark, data_dir, "imagery")), [1, 4])
    return map_algebra(cells, ndvi_callback, [1, 4])


# --- zones ------------------------------------------------------------------------

def zonal_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elevation minimum, maximum and mean inside every parish."""
    dem = R.resolve_tiles(tiles(spark, data_dir, "dem"))
    z = zones(spark, data_dir)
    cells = Z.zone_cells(_zone_spans(z, R.grid_of(tiles(spark, data_dir, "dem"))), dem, [1])
    stats = cells.filter(F.col("b1").isNotNull()).groupBy(F.col("id").alias("zone_id")).agg(
        F.count(F.lit(1)).alias("cell_count"), F.min("b1").alias("min_elev"),
        F.max("b1").alias("max_elev"), F.avg("b1").alias("mean_elev"))
    return stats.join(z.select("zone_id", "parish", "municipality"), "zone_id").select(
        "zone_id", "parish", "municipality", "cell_count", "min_elev", "max_elev", "mean_elev")


def ndvi_by_parish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vegetation index statistics per parish: clip, band arithmetic, zonal aggregation."""
    img = R.resolve_tiles(tiles(spark, data_dir, "imagery"))
    z = zones(spark, data_dir)
    cells = Z.zone_cells(_zone_spans(z, R.grid_of(tiles(spark, data_dir, "imagery"))), img, [1, 4])
    v = cells.withColumn("ndvi", ndvi(F.col("b1"), F.col("b4")))
    stats = v.groupBy(F.col("id").alias("zone_id")).agg(
        F.count(F.lit(1)).alias("cell_count"), F.count("ndvi").alias("valid_count"),
        F.min("ndvi").alias("min_ndvi"), F.max("ndvi").alias("max_ndvi"), F.avg("ndvi").alias("mean_ndvi"))
    return stats.join(z.select("zone_id", "parish"), "zone_id").select(
        "zone_id", "parish", "cell_count", "valid_count", "min_ndvi", "max_ndvi", "mean_ndvi")


def write_text_grids(cells: DataFrame, value: str, grid: R.Grid, folder: str, size: int = 128, nodata: float = -9999.0) -> None:
    """Write cells (``px, py`` and ``value``) as georeferenced images in the ASCII grid format.

    Each square of ``size`` by ``size`` cells that has any is a file of its own,
    under ``column=.../row=...``; cells without a value get ``nodata``.
    """
    places = F.sequence(F.lit(0), F.lit(size - 1))
    blank = F.lit(" ".join([str(nodata)] * size))
    lines = cells.groupBy(F.floor(F.col("px") / size).alias("column"), F.floor(F.col("py") / size).alias("row"),
                          F.pmod("py", F.lit(size)).cast("int").alias("line")) \
        .agg(F.map_from_entries(F.collect_list(F.struct(F.pmod("px", F.lit(size)).cast("int"), F.coalesce(value, F.lit(nodata))))).alias("values")) \
        .select("column", "row", "line", F.array_join(F.transform(
            places, lambda i: F.coalesce(F.col("values")[i], F.lit(nodata)).cast("string")), " ").alias("text"))
    squares = lines.groupBy("column", "row").agg(F.map_from_entries(F.collect_list(F.struct("line", "text"))).alias("lines"))
    header = F.format_string(f"ncols {size}\nnrows {size}\nxllcorner %s\nyllcorner %s\ncellsize {abs(grid.sx)}\nNODATA_value {nodata}\n",
                             grid.x0 + F.col("column") * size * grid.sx, grid.y0 + (F.col("row") + 1) * size * grid.sy)
    body = F.array_join(F.transform(places, lambda i: F.coalesce(F.col("lines")[i], blank)), "\n")
    squares.select("column", "row", F.concat(header, body).alias("text")) \
        .write.mode("overwrite").partitionBy("column", "row").text(folder)


def zone_ndvi(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Vegetation index of every imagery cell inside one municipality, also stored as text grids."""
    grid = R.grid_of(tiles(spark, data_dir, "imagery"))
    img = R.resolve_tiles(tiles(spark, data_dir, "imagery"))
    z = _first_municipality_zones(zones(spark, data_dir))
    cells = Z.zone_cells(_zone_spans(z, grid), img, [1, 4])
    index = settle(cells.select("px", "py", ndvi(F.col("b1"), F.col("b4")).alias("ndvi")).dropDuplicates(["px", "py"]))
    write_text_grids(index, "ndvi", grid, f"{result_folder(spark, out_dir, 'zone_ndvi')}/images")
    return index


def rasterize(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Burn the zone id into every cell of the elevation grid whose centre lies
    strictly inside a zone of the first municipality."""
    grid = R.grid_of(tiles(spark, data_dir, "dem"))
    z = _first_municipality_zones(zones(spark, data_dir))
    cells = Z.span_cells(_zone_spans(z, grid)).select("px", "py", F.col("id").alias("zone_id"))
    if out_dir:
        size = 128
        k = (F.col("py") % size) * size + F.col("px") % size
        cells.groupBy(F.floor(F.col("px") / size).alias("bx"), F.floor(F.col("py") / size).alias("by")).agg(
            F.map_from_entries(F.collect_list(F.struct(k.alias("k"), F.col("zone_id").alias("v")))).alias("m")
        ).select("bx", "by", F.transform(F.sequence(F.lit(0), F.lit(size * size - 1)),
                                         lambda i: F.col("m")[i]).alias("values")).write.mode(
            "overwrite").parquet(f"{out_dir}/burnt_tiles")
    return cells


def _slope_cells(squares: DataFrame, cell_size: float) -> DataFrame:
    return R.neighbourhood(R.with_halo(squares), R.horn_slope_pct(cell_size), "slope_pct")


def raster_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent slope of every elevation cell, seamless across tile borders."""
    raw = tiles(spark, data_dir, "dem")
    grid = R.grid_of(raw)
    squares = R.square_values(R.resolve_tiles(raw), 1)
    return _slope_cells(squares, abs(grid.sx)).select("px", "py", "slope_pct")


def raster_tpi(spark: SparkSession, data_dir: str, municipality_only: bool = False) -> DataFrame:
    """Topographic position index of every elevation cell.

    With ``municipality_only`` the job runs only on tiles meeting the zones of
    the first municipality (the neighbourhood still reads the whole coverage).
    """
    resolved = R.resolve_tiles(tiles(spark, data_dir, "dem"))
    squares = R.square_values(resolved, 1)
    out = R.neighbourhood(R.with_halo(squares), R.tpi, "tpi")
    if municipality_only:
        grid = R.grid_of(tiles(spark, data_dir, "dem"))
        z = _first_municipality_zones(zones(spark, data_dir))
        hit = Z.span_pieces(_zone_spans(z, grid)).select("tx", "ty").distinct()
        out = out.join(hit, (F.floor(out["px"] / R.TILE) == hit["tx"]) & (F.floor(out["py"] / R.TILE) == hit["ty"]),
                       "left_semi")
    return out.select("px", "py", "tpi")


def slope_classes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clip the elevation to one municipality, take the percent slope of the
    clipped cells and classify it. With ``out_dir`` the clipped elevation, the
    slope and the classes are stored as three tables."""
    raw = tiles(spark, data_dir, "dem")
    grid = R.grid_of(raw)
    z = _first_municipality_zones(zones(spark, data_dir))
    clipped = Z.zone_cells(_zone_spans(z, grid), R.resolve_tiles(raw), [1]).select(
        "px", "py", "b1").dropDuplicates(["px", "py"])
    squares = R.cells_to_tiles(clipped.withColumn("coverage", F.lit("dem")), "b1")
    slope = _slope_cells(squares, abs(grid.sx)).select("px", "py", "slope_pct")
    kept = clipped.select("px", "py").join(slope, ["px", "py"], "left")
    out = kept.select("px", "py", "slope_pct", R.slope_class(F.col("slope_pct")).cast("int").alias("slope_class"))
    if out_dir:
        clipped.write.mode("overwrite").parquet(f"{out_dir}/clipped_dem")
        slope.write.mode("overwrite").parquet(f"{out_dir}/slope")
        out.write.mode("overwrite").parquet(f"{out_dir}/slope_classes")
    return out


def raster_palette_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Palette colours and labels of the slope classes with their cell counts."""
    slope = raster_slope(spark, data_dir)
    cls = F.coalesce(R.slope_class(F.col("slope_pct")), F.lit(0))
    counts = slope.groupBy(cls.alias("class_value")).agg(F.count(F.lit(1)).alias("cell_count"))
    palette = read_table(spark, data_dir, "class_palette")
    return palette.join(counts, "class_value", "left").select(
        "class_value", "label", "red", "green", "blue",
        F.coalesce(F.col("cell_count"), F.lit(0)).cast("bigint").alias("cell_count"))


def raster_reproject(spark: SparkSession, data_dir: str, coverage: str = "dem") -> DataFrame:
    """Warp a coverage from the Transverse Mercator grid to WGS 84 lon/lat by
    nearest neighbour, keeping the cell count: the target grid has as many
    columns and rows as the source and spans the lon/lat box of its extent.

    Target cells are generated with ``spark.range`` (spread over all tasks),
    projected back to the source grid and joined to the source cells on
    (px, py). Returns ``(col, row, lon, lat, value)``.
    """
    from tessella.functions.geodesy import PL_1992, tm_forward, tm_inverse_struct
    raw = tiles(spark, data_dir, coverage)
    grid = R.grid_of(raw)
    cells = R.explode_cells(R.resolve_tiles(raw), [1]).select("px", "py", "b1")
    ext = cells.agg(F.min("px").alias("px0"), F.max("px").alias("px1"),
                    F.min("py").alias("py0"), F.max("py").alias("py1")).first()
    ncols, nrows = ext["px1"] - ext["px0"] + 1, ext["py1"] - ext["py0"] + 1
    xs = [grid.x0 + ext["px0"] * grid.sx, grid.x0 + (ext["px1"] + 1) * grid.sx]
    ys = [grid.y0 + ext["py0"] * grid.sy, grid.y0 + (ext["py1"] + 1) * grid.sy]
    corners = spark.createDataFrame([(x, y) for x in xs for y in ys], "x double, y double").select(
        tm_inverse_struct(F.col("x"), F.col("y"), PL_1992).alias("ll")).agg(
        F.min("ll.lon"), F.max("ll.lon"), F.min("ll.lat"), F.max("ll.lat")).first()
    lon0, lon1, lat0, lat1 = corners
    dlon, dlat = (lon1 - lon0) / ncols, (lat1 - lat0) / nrows
    target = spark.range(ncols * nrows).select(
        (F.col("id") % ncols).alias("col"), F.floor(F.col("id") / ncols).alias("row"))
    target = target.select("col", "row", (lon0 + (F.col("col") + 0.5) * dlon).alias("lon"),
                           (lat1 - (F.col("row") + 0.5) * dlat).alias("lat"))
    x, y = tm_forward(F.col("lon"), F.col("lat"), PL_1992)
    target = target.select("*", F.floor((x - grid.x0) / grid.sx).alias("px"),
                           F.floor((y - grid.y0) / grid.sy).alias("py"))
    return target.join(cells, ["px", "py"], "left").select("col", "row", "lon", "lat", F.col("b1").alias("value"))


def raster_vector_intersection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area of each parish covered by each red-band value, with cells on the
    parish border cut exactly at the border.

    Cells whose square meets the outline get the area of the parish inside the
    square; cells with the centre inside and no contact with the outline count whole.
    """
    raw = tiles(spark, data_dir, "imagery")
    grid = R.grid_of(raw)
    cell_area = abs(grid.sx * grid.sy)
    z = zones(spark, data_dir)
    edges = Z.polygon_edges(z, "zone_id")
    border = Z.border_cells(edges, grid)
    inside = Z.span_cells(_zone_spans(z, grid)).join(border, ["id", "px", "py"], "left_anti").withColumn(
        "area", F.lit(cell_area))
    polygons = z.select(F.col("zone_id").alias("id"), F.transform(
        F.filter(F.flatten(F.transform("geom.members", lambda m: m["prims"])), lambda p: p["kind"] == "POLYGON"),
        lambda p: p["rings"]).alias("polygons"))
    xa = grid.x0 + F.col("px") * grid.sx
    xb = xa + grid.sx
    yb = grid.y0 + F.col("py") * grid.sy
    ya = yb + grid.sy
    b = border.join(polygons, "id").select("id", "px", "py", Z.polygon_box_area(
        F.col("polygons"), F.least(xa, xb), F.least(ya, yb), F.greatest(xa, xb), F.greatest(ya, yb)).alias("area"))
    parts = inside.unionByName(b.select("id", "px", "py", "area")).filter(F.col("area") > 0)
    cells = R.explode_cells(R.resolve_tiles(raw), [1]).filter(F.col("b1").isNotNull()).select("px", "py", "b1")
    return parts.join(cells, ["px", "py"]).groupBy(F.col("id").alias("zone_id"), F.col("b1").alias("value")).agg(
        F.sum("area").alias("area"))
