"""Queries over one small hand-made data folder, with answers worked out by hand."""

import math

import pytest

from tessella.plans import callbacks, raster, vector


def box(x1, y1, x2, y2):
    return f"POLYGON (({x1} {y1}, {x2} {y1}, {x2} {y2}, {x1} {y2}, {x1} {y1}))"


FEATURES = [
    (1, "popp", "hut", "Building", None, "POINT (100 100)"), (2, "popp", "hut", "Building", None, "POINT (5000 5000)"),
    (3, "popp", "hut", "Other", None, "POINT (100 100)"), (6, "popp", "hut", "Building", None, "POINT (500 1400)"),
    (4, "rivers", None, None, None, "LINESTRING (0 0, 1000 0)"), (5, "rivers", None, None, None, "SRID=2180;linestring (100 400, 900 400)"),
    (7, "rivers", None, None, None, "LINESTRING (1 1"), (8, "rivers", None, None, None, None),
    (10, "buildings", "a", None, None, box(0, 0, 10, 10)), (11, "buildings", "b", None, None, box(0, 500, 30, 510)),
    (12, "buildings", "c", None, None, box(0, 600, 5, 605)),
    (20, "roads", None, None, None, "LINESTRING (0 550, 10 550)"), (21, "roads", None, None, None, "LINESTRING (0 0, 4 0, 4 3)"),
    (30, "airports", "A", None, 100.0, "POINT (0 0)"), (31, "airports", "B", None, 50.0, "POINT (3000 0)"),
    (32, "airports", "C", None, None, "POINT (1000 50)"), (33, "airports", "D", None, None, "POINT EMPTY"),
    (40, "lakes", None, None, None, box(900, 100, 1100, 200)), (41, "lakes", None, None, None, box(2900, -100, 3100, 100)),
    (50, "places", None, None, None, "MULTIPOINT ((10 -10), (30 -10))"), (51, "places", None, None, None, "POINT (-50 -50)"),
    (52, "places", "in", None, None, "POINT (50 -50)"), (53, "places", "edge", None, None, "POINT (400 -50)"),
    (60, "trees", None, "Mixed", None, box(0, 0, 5, 5)), (61, "tundra", None, None, None, box(0, 0, 10, 10)),
    (62, "trees", None, "Mixed", None, box(8, 8, 12, 12)), (63, "swamp", None, None, None, box(0, 0, 6, 6)),
]
ZONES = [(1, "North", "p1", "m1", "c", box(0, -400, 400, 0)), (2, None, "p2", "m1", "c", box(400, -100, 800, 0)),
         (3, None, "p3", "m2", "c", "junk")]
FILES = [("/a", "dir", None, 0), ("/a/sheet.tif", "file", 10, 86400), ("/a/b", "dir", None, None), ("/a/b/x.TFW", "file", 5, 0),
         ("/a/.part", "file", None, 0), ("/a/l", "link", None, 0)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Two elevation tiles side by side, whose cells hold column + 100 x row, and one image tile."""
    def tile(rid, coverage, source, tx, bands):
        return (rid, coverage, source, tx, 0, 16, 16, tx * 400.0, 0.0, 25.0, -25.0, 0.0, 0.0, 2180, bands)
    heights = [[float(x + 16 * tx + 100 * y) for y in range(16) for x in range(16)] for tx in (0, 1)]
    bands = [("16BUI", 65535.0, [65535.0] + [v] * 255) for v in (1.0, 9.0, 9.0, 3.0)]
    tables = {
        "vector_features": ([(i, layer, name, kind, elev, 2180, wkt) for i, layer, name, kind, elev, wkt in FEATURES],
                            "feature_id long, layer string, name string, category string, elev double, srid int, wkt string"),
        "zones": (ZONES, "zone_id long, name string, parish string, municipality string, community string, wkt string"),
        "sheet_files": ([(*f, None) for f in FILES], "path string, kind string, size_bytes long, modified_epoch long, link_target string"),
        "raster_tiles": ([tile(1, "dem", "sheet", 0, [("32BF", -32767.0, heights[0])]), tile(2, "dem", "sheet", 1, [("32BF", None, heights[1])]),
                          tile(3, "imagery", "photo", 0, bands)],
                         "rid long, coverage string, source_file string, tx int, ty int, width int, height int, upper_left_x double, "
                         "upper_left_y double, scale_x double, scale_y double, skew_x double, skew_y double, srid int, "
                         "bands array<struct<pixel_type string, nodata double, values array<double>>>"),
    }
    base = tmp_path_factory.mktemp("tables")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{base}/{name}.parquet")
    return str(base)


def rows(df, *columns):
    """The rows, or some columns of them, as a sorted list of tuples with rounded numbers."""
    got = (df.select(*columns) if columns else df).collect()
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in got), key=str)


def test_measures_and_extremes(spark, folder):
    assert rows(vector.top_k_by_measure(spark, folder)) == [(1, 11, "b", 80.0), (2, 10, "a", 40.0)]
    assert (10, "buildings", 40.0) in rows(vector.polygon_perimeters(spark, folder))
    assert rows(vector.extreme_features(spark, folder)) == [("east", 31, "B", 50.0, 3000.0), ("west", 30, "A", 100.0, 0.0)]
    assert (None, "airportB", 10000.0, 1500.0, 0.0) in rows(vector.midpoint_features(spark, folder), "feature_id", "name", "elev", "x", "y")
    assert rows(vector.relative_position_join(spark, folder)) == [(12, "c", 602.5)]


def test_parts_and_collections(spark, folder):
    assert rows(vector.lines_to_polygons(spark, folder)) == [(21, 4, 6.0)]
    parts = vector.explode_parts(spark, folder).filter("feature_id = 50")
    assert rows(parts, "part_index", "vertex_count", "x", "y") == [(1, 1, 10.0, -10.0), (2, 1, 30.0, -10.0)]
    assert ("popp", "hut", "MULTIPOINT", 4, 4) in rows(vector.collect_features(spark, folder))


def test_tile_and_coverage_statistics(spark, folder):
    assert rows(raster.tile_stats(spark, folder), "rid", "band", "count", "mean", "min", "max")[:3] == [
        (1, 1, 256, 757.5, 0.0, 1515.0), (2, 1, 256, 773.5, 16.0, 1531.0), (3, 1, 255, 1.0, 1.0, 1.0)]
    assert ("dem", 1, 512, 765.5, 0.0, 1531.0) in rows(raster.coverage_stats(spark, folder), "coverage", "band", "count", "mean", "min", "max")
    assert (1, "dem", 0.0, -400.0, 400.0, 0.0, 160000.0) in rows(raster.raster_footprints(spark, folder))
    assert ("dem", 2, 2180, 1, True, True, 0.0, 800.0, 0) in rows(
        raster.raster_profile(spark, folder), "coverage", "tile_count", "srid", "band_count", "aligned", "same_size", "xmin", "xmax", "overlapping_tiles")


def test_zonal_statistics(spark, folder):
    assert rows(raster.zonal_stats(spark, folder)) == [
        (1, "p1", "m1", 256, 0.0, 1515.0, 757.5), (2, "p2", "m1", 64, 16.0, 331.0, 173.5)]
    assert rows(raster.ndvi_by_parish(spark, folder)) == [(1, "p1", 256, 255, 0.5, 0.5, 0.5)]
    assert rows(raster.rasterize(spark, folder).groupBy("zone_id").count()) == [(1, 256), (2, 64)]


def test_vegetation_index_is_stored_as_text_grids(spark, folder, tmp_path):
    cells = raster.zone_ndvi(spark, folder, str(tmp_path)).collect()
    assert len(cells) == 256 and {(r.px, r.py) for r in cells if r.ndvi is None} == {(0, 0)}
    (image,) = (tmp_path / "images").glob("column=0/row=0/*.txt")
    lines = image.read_text().splitlines()
    assert lines[:6] == ["ncols 128", "nrows 128", "xllcorner 0.0", "yllcorner -3200.0", "cellsize 25.0", "NODATA_value -9999.0"]
    values = [[float(v) for v in line.split(" ")] for line in lines[6:]]
    assert [len(v) for v in values] == [128] * 128
    assert values == [[0.5 if x < 16 and y < 16 and (x or y) else -9999.0 for x in range(128)] for y in range(128)]


def test_a_user_step_that_fails_rejects_its_row_only(spark, folder):
    got = {r.path: (r.label, r.status, r.error) for r in callbacks.feature_callback(spark, folder).collect()}
    assert got == {
        "/a": ("a", "PASSED", None), "/a/sheet.tif": ("sheet_10", "PASSED", None), "/a/b": ("b", "PASSED", None),
        "/a/b/x.TFW": ("x_5", "PASSED", None), "/a/.part": (None, "REJECTED", "ValueError: /a/.part has no size"),
        "/a/l": (None, "REJECTED", "ValueError: /a/l is a symbolic link")}
