import numpy as np
from pyspark.sql import functions as F

from tessella.llm.neighbours import hilbert_keys, search


def test_a_hilbert_curve_goes_from_cell_to_cell():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1).max() == 1


def test_recall_against_all_pairs(spark):
    draw = np.random.default_rng(4)
    centres = draw.standard_normal((40, 12))
    vectors = (centres[draw.integers(0, 40, 3000)] + 0.3 * draw.standard_normal((3000, 12))).astype(np.float32)
    vectors[100:400] = vectors[0]  # one common vector
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    rows += [(5000, None, ""), (5020, [0.0] * 12, ""), (5040, [float("nan")] * 12, ""), (5060, [None] * 12, ""), (5080, [1.0], ""), (None, [1.0] * 12, "")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank string")
    got = {}
    for r in sorted(search(df, F.col("vec_id") % 20 == 0, 10).collect(), key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(got) == list(range(0, 3000, 20))
    scores, found = vectors.astype(float) @ vectors.T.astype(float), 0
    for query, answers in got.items():
        own = np.where(np.arange(3000) == query, -np.inf, np.round(scores[query], 9))
        best = np.lexsort((np.arange(3000), -own))[:10]
        found += len(set(best.tolist()) & {i for i, _ in answers})
        assert len(answers) == 10 and all(abs(s - scores[query, i]) < 1e-9 for i, s in answers)
    assert found >= 0.95 * 10 * len(got)


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<float>")
    got = sorted((r["rank"], r.vec_id, r.score) for r in search(df, F.col("vec_id") == 0).collect())
    assert got == [(1, 1, 1.0), (2, 2, 0.0)]
    assert search(df.limit(0), F.lit(True)).count() == 0
    assert search(df.limit(1), F.lit(True)).count() == 0
