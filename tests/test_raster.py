from pyspark.sql import functions as F
from tessella.operators import raster as R
from tessella.plans.raster import ndvi

BAND_T = "array<struct<pixel_type:string,nodata:double,values:array<double>>>"


def _tiles(spark, rows):
    schema = ("rid long, coverage string, source_file string, tx int, ty int, width int, height int, "
              "upper_left_x double, upper_left_y double, scale_x double, scale_y double, skew_x double, "
              f"skew_y double, srid int, bands {BAND_T}")
    return spark.createDataFrame(rows, schema)


def _plane_tile(rid, tx, ty):
    vals = []
    for j in range(16):
        for i in range(16):
            x = (tx * 16 + i + 0.5) * 25.0
            y = -(ty * 16 + j + 0.5) * 25.0
            vals.append(0.03 * x + 0.04 * y)
    return (rid, "dem", "plane", tx, ty, 16, 16, tx * 400.0, -ty * 400.0, 25.0, -25.0, 0.0, 0.0, 2180,
            [("32BF", -32767.0, vals)])


def test_slope_and_tpi_of_a_plane_are_seamless(spark):
    tiles = _tiles(spark, [_plane_tile(k, tx, ty) for k, (tx, ty) in enumerate(
        [(0, 0), (1, 0), (2, 0), (0, 1), (1, 1), (2, 1), (0, 2), (1, 2), (2, 2)])])
    squares = R.square_values(R.resolve_tiles(tiles), 1)
    padded = R.with_halo(squares)
    slope = R.neighbourhood(padded, R.horn_slope_pct(25.0), "s")
    tpi = R.neighbourhood(padded, R.tpi, "t")
    interior = (F.col("px") > 0) & (F.col("px") < 47) & (F.col("py") > 0) & (F.col("py") < 47)
    s = slope.filter(interior).agg(F.min("s"), F.max("s"), F.count("s")).first()
    assert abs(s[0] - 5.0) < 1e-9 and abs(s[1] - 5.0) < 1e-9 and s[2] == 46 * 46
    t = tpi.filter(interior).agg(F.max(F.abs("t"))).first()[0]
    assert t < 1e-9


def test_overlapping_tiles_larger_rid_wins_even_on_no_data(spark):
    a = (1, "dem", "a", 0, 0, 16, 16, 0.0, 0.0, 25.0, -25.0, 0.0, 0.0, 2180, [("32BF", -1.0, [1.0] * 256)])
    b_vals = [2.0] * 256
    b_vals[0] = -1.0
    b = (2, "dem", "b", 0, 0, 16, 16, 0.0, 0.0, 25.0, -25.0, 0.0, 0.0, 2180, [("32BF", -1.0, b_vals)])
    c = (3, "dem", "c", 1, 0, 16, 16, 400.0, 0.0, 25.0, -25.0, 0.0, 0.0, 2180, [("32BF", None, [5.0] * 256)])
    cells = R.explode_cells(R.resolve_tiles(_tiles(spark, [a, b, c])), [1])
    got = {(r.px, r.py): r.b1 for r in cells.collect()}
    assert got[(0, 0)] is None
    assert got[(1, 0)] == 2.0
    assert got[(16, 0)] == 5.0
    assert len(got) == 512


def test_ndvi_values_and_no_data(spark):
    df = spark.createDataFrame([(1.0, 3.0), (0.0, 0.0), (None, 2.0)], "b1 double, b4 double")
    out = [r.v for r in df.select(ndvi(F.col("b1"), F.col("b4")).alias("v")).collect()]
    assert out == [0.5, None, None]
