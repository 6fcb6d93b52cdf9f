import struct

from pyspark.sql import functions as F

from tessella.functions.geodesy import ewkb_point_hex, tm_forward, tm_inverse, with_geodesic_distance

OFFICE = (-75.67329768604034, 41.39988501005976)


def test_vincenty_known_distances(spark):
    rows = [(41.395193573950934, -75.65265815633005, 1803.0), (41.431299074204524, -75.66465155622997, 3563.0),
            (38.8931743, -77.0251409, 301222.2), (36.8537392, -76.2652909, 507289.5),
            (OFFICE[1], OFFICE[0], 0.0)]
    df = spark.createDataFrame(rows, "lat double, lon double, expected double")
    out = with_geodesic_distance(df, "lon", "lat", F.lit(OFFICE[0]), F.lit(OFFICE[1]), "d").collect()
    for r in out:
        assert abs(r.d - r.expected) < 0.1


def test_ewkb_matches_packed_bytes(spark):
    pts = [(-75.65265815633005, 41.395193573950934), (0.0, -0.5), (123.25, 1e-300), (-180.0, 90.0)]
    df = spark.createDataFrame(pts, "x double, y double")
    for r in df.select("x", "y", ewkb_point_hex("x", "y").alias("h")).collect():
        assert r.h == "0101000020E6100000" + struct.pack("<dd", r.x, r.y).hex().upper()


def test_transverse_mercator_round_trip_and_central_meridian(spark):
    df = spark.createDataFrame([(19.0, 52.0), (14.2, 49.1), (24.1, 54.8), (16.15, 50.97)], "lon double, lat double")
    x, y = tm_forward("lon", "lat")
    proj = df.select("lon", "lat", x.alias("x"), y.alias("y"))
    lon, lat = tm_inverse("x", "y")
    for r in proj.select("*", lon.alias("lon2"), lat.alias("lat2")).collect():
        assert abs(r.lon - r.lon2) < 1e-9 and abs(r.lat - r.lat2) < 1e-9
        if r.lon == 19.0:
            assert abs(r.x - 500000.0) < 1e-6
    back = spark.range(1).select(*tm_inverse(F.lit(500000.0), F.lit(350000.0))).first()
    assert abs(back[0] - 19.0) < 1e-12
