from pyspark.sql import functions as F

from tessella.functions import measures as M
from tessella.functions.wkt import parse_wkt, with_geometry
from tessella.plans.vector import canonical_wkt, shortest_decimal

CASES = [
    ("POINT (1 2)", True, "POINT", 1),
    ("point z (1 2 3)", True, "POINT", 1),
    ("SRID=2180;POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 2 1, 2 2, 1 2, 1 1))", True, "POLYGON", 10),
    ("POLYGON ((1 2, 3 4))", False, "POLYGON", 2),
    ("POLYGON ((0 0, 1 0, 1 1, 0 1))", False, "POLYGON", 4),
    ("LINESTRING (abc)", False, "LINESTRING", 0),
    ("", False, "", 0),
    (None, False, None, None),
    ("POINT EMPTY", True, "POINT", 0),
    ("MULTIPOINT Z ((1 2 3), (4 5 6))", True, "MULTIPOINT", 2),
    ("GEOMETRYCOLLECTION (POINT (1 2), LINESTRING (0 0, 3 4))", True, "GEOMETRYCOLLECTION", 3),
    ("MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)), ((5 5, 6 5, 6 6, 5 5)))", True, "MULTIPOLYGON", 8),
    ("COMPOUNDCURVE (CIRCULARSTRING (0 0, 1 1, 2 0), (2 0, 3 0))", True, "COMPOUNDCURVE", 5),
    ("TRIANGLE ((0 0, 1 0, 1 1, 0 0))", True, "TRIANGLE", 4),
    ("TIN (((0 0, 1 0, 1 1, 0 0)), ((0 0, 1 1, 0 1, 0 0)))", True, "TIN", 8),
    ("TRIANGLE ((0 0, 1 0, 1 1, 0 1))", False, "TRIANGLE", 4),
    ("MULTISURFACE (CURVEPOLYGON (CIRCULARSTRING (0 0, 2 0, 0 0)), ((5 5, 6 5, 6 6, 5 5)))", True, "MULTISURFACE", 7),
    ("GEOMETRYCOLLECTION (POINT (1 2), GEOMETRYCOLLECTION (LINESTRING (0 0, 3 4), POINT EMPTY))", True, "GEOMETRYCOLLECTION", 3),
    ("CURVEPOLYGON ((0 0, 4 0, 4 4))", False, "CURVEPOLYGON", 3),
    ("CURVEPOLYGON (COMPOUNDCURVE (CIRCULARSTRING (0 0, 1 1, 2 0), (2 0, 0 0)), (5 5, 6 5, 6 6, 5 5))", True, "CURVEPOLYGON", 9),
]


def test_weights_of_centroids(spark):
    rows = [("POLYGON ((0 0, 10 10, 10 0, 0 10, 0 0))", 5, 5), ("GEOMETRYCOLLECTION (POINT (9 9), LINESTRING (0 0, 4 0))", 2, 0),
            ("GEOMETRYCOLLECTION (LINESTRING (50 50, 90 90), POLYGON ((0 0, 2 0, 2 2, 0 2, 0 0)))", 1, 1), ("MULTIPOINT ((0 0), (2 4))", 1, 2),
            ("GEOMETRYCOLLECTION (GEOMETRYCOLLECTION (POLYGON ((0 0, 2 0, 2 2, 0 2, 0 0))))", 1, 1)]
    df = spark.createDataFrame(rows, "wkt string, x int, y int")
    for r in df.select("x", "y", M.centroid(parse_wkt("wkt")).alias("c")).collect():
        assert (r.c.cx, r.c.cy) == (r.x, r.y)


def test_parse_validity_types_and_counts(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "id int, wkt string")
    out = {r.id: r for r in df.select("id", parse_wkt("wkt").alias("g")).select(
        "id", "g.valid", "g.gtype", "g.nverts").collect()}
    for i, (_text, valid, gtype, nverts) in enumerate(CASES):
        assert out[i].valid == valid, CASES[i]
        assert out[i].gtype == gtype, CASES[i]
        assert out[i].nverts == nverts, CASES[i]


def test_measures_of_known_shapes(spark):
    rows = [("POLYGON ((8 1.5, 10.5 1.5, 10.5 4, 8 4, 8 1.5))", 6.25, 0.0),
            ("POLYGON ((9 8, 9 9, 10 9, 10 8, 9 8))", 1.0, 0.0),
            ("LINESTRING (0 4.5, 12 4.5)", 0.0, 12.0),
            ("POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 2 1, 2 2, 1 2, 1 1))", 15.0, 0.0)]
    df = spark.createDataFrame(rows, "wkt string, area double, length double").withColumn("g", parse_wkt("wkt"))
    for r in df.select("area", "length", M.total_area(F.col("g")).alias("a"),
                       M.total_length(F.col("g")).alias("l")).collect():
        assert abs(r.a - r.area) < 1e-9 and abs(r.l - r.length) < 1e-9


def test_canonical_wkt_round_trip(spark):
    rows = ["srid=2180;point z (300387.560 347747.11 12.0)", "LINESTRING(1 2,3   4)",
            "GEOMETRYCOLLECTION (POINT (1 2), LINESTRING (0 0, 3 4))", "POINT EMPTY"]
    df = spark.createDataFrame([(r,) for r in rows], "wkt string")
    out = [r.c for r in df.select(canonical_wkt(F.col("wkt")).alias("c")).collect()]
    assert out == ["POINT Z (300387.56 347747.11 12)", "LINESTRING (1 2, 3 4)",
                   "GEOMETRYCOLLECTION (POINT (1 2), LINESTRING (0 0, 3 4))", "POINT EMPTY"]
    again = spark.createDataFrame([(o,) for o in out], "wkt string").select(
        canonical_wkt(F.col("wkt")).alias("c")).collect()
    assert [r.c for r in again] == out


def test_numbers_read_back_to_the_same_double(spark):
    values = [1.5, -3.0, 0.00012, -1.2345678901234567e-7, 1e-5, 12345678.0, 1.25e10, 123456789.125, -9.87e20, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    texts = [r.t for r in df.select(shortest_decimal(F.col("v")).alias("t")).collect()]
    assert [float(t) for t in texts] == values
    assert not any("E" in t or t.endswith(".0") for t in texts)


def test_long_lines_are_written_in_linear_time(spark):
    text = "LINESTRING (" + ", ".join(f"{i}.50 {i}" for i in range(20_000)) + ")"
    out = spark.createDataFrame([(text,)], "wkt string").select(canonical_wkt(F.col("wkt")).alias("c")).first().c
    assert out == text.replace(".50", ".5")


def test_conditions_on_a_geometry_do_not_copy_the_parse(spark):
    df = spark.createDataFrame([("POINT (1 2)",)], "wkt string")
    once = with_geometry(df)._jdf.queryExecution().optimizedPlan().toString().count("RLIKE")
    used = with_geometry(df).filter("geom.valid and geom.gtype = 'POINT'").select("geom.srid", "geom.nverts")
    assert used._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == once == 1
