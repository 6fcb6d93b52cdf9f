from math import pi

import numpy as np
import pytest
from pyspark.sql import functions as F
from tessella.functions.wkt import with_geometry
from tessella.sources.tables import deal_out, read_table


def shapes(spark, rows):
    return with_geometry(spark.createDataFrame(rows, "id int, wkt string"), "wkt", None)


def box(x1, y1, x2, y2, *holes):
    rings = [f"({a} {b}, {c} {b}, {c} {d}, {a} {d}, {a} {b})" for a, b, c, d in [(x1, y1, x2, y2), *holes]]
    return f"POLYGON ({', '.join(rings)})"


def filled(*corners):
    """Unit squares of a 60 x 60 board that a box covers."""
    board = np.zeros((60, 60), bool)
    x1, y1, x2, y2 = corners
    board[x1:x2, y1:y2] = True
    return board


@pytest.fixture(scope="module")
def boards():
    draw = np.random.default_rng(5)
    corners = [(x, y, x + w, y + h) for x, y, w, h in zip(*draw.integers(0, 30, (2, 24)), *draw.integers(3, 30, (2, 24)))]
    holes = [(x1 + 1, y1 + 1, x2 - 1, y2 - 1) if i % 3 == 0 else None for i, (x1, y1, x2, y2) in enumerate(corners)]
    boards = [filled(*c) & ~filled(*(h or (0, 0, 0, 0))) for c, h in zip(corners, holes)]
    return [(i, box(*c, *([h] if h else []))) for i, (c, h) in enumerate(zip(corners, holes))], boards


def test_rows_of_one_small_file_go_to_many_tasks(spark, tmp_path):
    spark.range(1000).coalesce(1).write.parquet(f"{tmp_path}/rows.parquet")
    dealt = deal_out(read_table(spark, str(tmp_path), "rows"), "id")
    assert dealt.groupBy(F.spark_partition_id()).count().count() > spark.sparkContext.defaultParallelism
    assert dealt.distinct().count() == 1000
