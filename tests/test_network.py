from pyspark.sql import functions as F

from tessella.operators import components
from tessella.operators.components import connected_components


def grid(spark, size=12):
    """A square street grid with a wall in the middle that is open at one end, and an island."""
    nodes = [(x * 100 + y, x * 0.001, y * 0.001) for x in range(size) for y in range(size)]
    links, number = [], 0
    for x in range(size):
        for y in range(size):
            for dx, dy in ((1, 0), (0, 1)):
                if x + dx < size and y + dy < size and not (dx and x == size // 2 and y < size - 1):
                    number += 1
                    links.append((number, x * 100 + y, (x + dx) * 100 + y + dy, "B"))
    nodes += [(9001, 0.02, 0.02), (9002, 0.021, 0.02)]
    links.append((9000, 9001, 9002, "F"))
    return (spark.createDataFrame(nodes, "node_id long, x double, y double"),
            spark.createDataFrame(links, "link_id long, ref_in_id long, nref_in_id long, dir_travel string"))


def test_components_of_a_chain_a_ring_and_a_pair(spark):
    links = [(i, i + 1) for i in range(40, 0, -1)] + [(100, 101), (101, 102), (102, 100), (200, 201), (201, 200), (300, 300)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    roots = {r.node: r.root for r in got}
    assert roots == {**dict.fromkeys(range(1, 42), 1), **dict.fromkeys((100, 101, 102), 100), **dict.fromkeys((200, 201), 200)}


def test_components_join_without_broadcasts(spark):
    plans = []
    settled = components.settle

    def watched(df):
        done = settled(df)
        plans.append(df._jdf.queryExecution().executedPlan().toString())  # as it ran, after adaptive changes
        return done

    components.settle = watched
    try:
        connected_components(spark.createDataFrame([(1, 2), (2, 3)], "a long, b long"))
    finally:
        components.settle = settled
    assert len(plans) > 2 and not any("Broadcast" in plan for plan in plans)
