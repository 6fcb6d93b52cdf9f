import numpy as np
import pytest

from tessella.llm.vector_duplicates import similar_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, node string"


def brute_force(rows, similarity):
    """Every pair of usable vectors with one label."""
    known = [(i, np.array(v, float), label) for i, v, label, _ in rows
             if v and label is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    links = {i: {i} for i, *_ in rows}
    for i, v, label in known:
        for j, w, other in known:
            if label == other and len(v) == len(w) and v @ w / np.sqrt((v @ v) * (w @ w)) >= similarity:
                links[i].add(j)
    root = {i: i for i in links}
    while moved := {i: min(root[j] for j in links[i]) for i in links if min(root[j] for j in links[i]) < root[i]}:
        root |= moved
    return {(i, len(links[i]) - 1, root[i], root[i] == i) for i in links}


@pytest.mark.parametrize(("dimensions", "block"), [(3, 4096), (3, 40), (16, 100)])
def test_links_match_a_comparison_of_all_pairs(spark, dimensions, block):
    draw = np.random.default_rng(dimensions)
    points = draw.standard_normal((500, dimensions)).astype(np.float32)
    centre = points[0]
    points[300:400] = centre + draw.standard_normal((100, dimensions)).astype(np.float32) * 0.1
    points[400:450] = centre
    points[450:460] = centre * 3
    odd = [(900, None, 1, "x"), (901, [0.0] * dimensions, 1, "x"), (902, [float("nan")] * dimensions, 1, "x"),
           (903, [None] * dimensions, 1, "x"), (904, [1.0], 1, "x"), (905, [2.0], 1, "x"), (906, centre.tolist(), None, "x"), (907, [], 1, "x")]
    rows = [(i, p.tolist(), int(i % 7 > 4), "clash") for i, p in enumerate(points)] + odd
    got = similar_vectors(spark.createDataFrame(rows, SCHEMA), cell_vectors=20, block_vectors=block).collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == brute_force(rows, 0.98)


def test_empty_table(spark):
    assert similar_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
