import duckdb
from pyspark.sql import functions as F

from tessella.plans import  vector


def _sf(data_root):
    return f"{data_root}/sf0.001"


def _duck(data_dir, sql, tables):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con.execute(sql).fetchall()


def test_row_ids_are_one_to_n(spark, data_root):
    df = vector.assign_row_ids(spark, _sf(data_root))
    n = df.count()
    agg = df.agg(F.min("row_id"), F.max("row_id"), F.count_distinct("row_id")).first()
    assert (agg[0], agg[1], agg[2]) == (1, n, n)


def test_layer_totals_row_counts(spark, data_root):
    got = {r.layer: r.row_count for r in vector.layer_totals(spark, _sf(data_root)).collect()}
    want = dict(_duck(_sf(data_root), "SELECT layer, count(*) FROM vector_features GROUP BY layer",
                      ["vector_features"]))
    assert got == want


def test_attribute_stats_match_sql(spark, data_root):
    got = {r.layer: r for r in vector.attribute_stats(spark, _sf(data_root)).collect()}
    want = {r[0]: r for r in _duck(_sf(data_root), vector.ATTRIBUTE_STATS_SQL, ["vector_features"])}
    assert set(got) == set(want)
    for layer, w in want.items():
        g = got[layer]
        assert (g.row_count, g.named_count, g.distinct_names, g.elev_count, g.wkt_chars_max) == \
            (w[1], w[2], w[3], w[4], w[8])
        for a, b in ((g.elev_min, w[5]), (g.elev_max, w[6]), (g.elev_mean, w[7])):
            assert (a is None and b is None) or abs(a - b) < 1e-9


def test_buildings_are_numbered_in_order(spark, data_root):
    rows = vector.sorted_report(spark, f"{data_root}/sf0.001").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.name is None, r.name or "", r.feature_id) for r in rows]
    assert rows and keys == sorted(keys)


def test_window_queries_need_few_files_of_a_layout(spark, data_root, tmp_path):
    laid = vector.spatial_layout(spark, f"{data_root}/sf0.01", str(tmp_path), file_rows=100)
    files = laid.groupBy(F.input_file_name().alias("file")).agg(
        F.count(F.lit(1)).alias("n"), F.min("xmin").alias("x1"), F.min("ymin").alias("y1"), F.max("xmin").alias("x2"), F.max("ymin").alias("y2")).collect()
    assert len(files) > 8 and max(f.n for f in files) < 300
    boxes = sum((f.x2 - f.x1) * (f.y2 - f.y1) for f in files)
    whole = (max(f.x2 for f in files) - min(f.x1 for f in files)) * (max(f.y2 for f in files) - min(f.y1 for f in files))
    assert boxes < whole * len(files) / 4
    x, y = files[0].x1, files[0].y1
    found = vector.window_query(spark, f"{tmp_path}/layout", x - 500, y - 500, x + 500, y + 500).count()
    assert found == laid.filter((F.col("xmin") <= x + 500) & (F.col("xmax") >= x - 500) & (F.col("ymin") <= y + 500) & (F.col("ymax") >= y - 500)).count() > 0
