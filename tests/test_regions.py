import numpy as np
import pytest
from tessella.sources.delimited import STOP_COLUMNS, read_delimited, read_stop_points

ZONE = "zone_id long, name string, parish string, municipality string, community string, wkt string"
FEATURE = "feature_id long, layer string, name string, category string, srid int, wkt string"


def box(x1, y1, x2, y2):
    return f"({x1} {y1}, {x2} {y1}, {x2} {y2}, {x1} {y2}, {x1} {y1})"


def store(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def image(rows):
    """Tiles of 16 x 16 cells, 25 m each, from a drawing: one sign per cell, a dot for no data."""
    values = np.array([[{".": 65535.0}.get(c, float(ord(c))) for c in row] for row in rows])
    tiles = []
    for ty in range(values.shape[0] // 16):
        for tx in range(values.shape[1] // 16):
            cells = values[ty * 16:ty * 16 + 16, tx * 16:tx * 16 + 16].ravel().tolist()
            tiles.append((len(tiles) + 1, "imagery", f"sheet_{tx}", tx, ty, 16, 16, tx * 400.0, 1000.0 - ty * 400, 25.0, -25.0, 0.0, 0.0, 2180,
                          [("16BUI", 65535.0, cells)] * 4))
    return tiles, ("rid long, coverage string, source_file string, tx int, ty int, width int, height int, upper_left_x double, upper_left_y double, "
                   "scale_x double, scale_y double, skew_x double, skew_y double, srid int, "
                   "bands array<struct<pixel_type string, nodata double, values array<double>>>")


def test_columns_are_found_by_name_in_each_file(spark, tmp_path):
    (tmp_path / "a.txt").write_text("trip_id\tstop_seq\tx\ty\n1\t1\t10.000000000000002\t50\n1\t2\t\t50.5\n")
    (tmp_path / "b.txt").write_text(" y \tnote\tx\tstop_seq\ttrip_id\n51\tn\t9.5\t1\t2\nfar\tn\t9.5\t2\t2\n1\t2\n")
    (tmp_path / "c.txt").write_text("X\tY\tstop_seq\ttrip_id\n1\t2\t3\t4\n")
    got = {tuple(r) for r in read_stop_points(spark, f"{tmp_path}/*.txt").collect()}
    assert got == {(1, 1, 10.000000000000002, 50.0, True, 4326), (1, 2, None, 50.5, False, 4326), (2, 1, 9.5, 51.0, True, 4326)}
    reasons = [r["reason"] for r in read_delimited(spark, f"{tmp_path}/*.txt", STOP_COLUMNS).filter("reason is not null").collect()]
    assert sorted(reasons) == ["file without a header"] * 2 + ["wrong number of fields", "y is not a number"]
