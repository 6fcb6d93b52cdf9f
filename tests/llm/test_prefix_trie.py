import hashlib
import random
from collections import defaultdict

from tessella.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, position int, role string, text string, path string"


def trie_of(conversations):
    """All nodes by comparing every opening with every other."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows = set()
    for node, convs in members.items():
        below = [other for other in members if other[:len(node)] == node]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                  sum(len(other) == len(node) + 1 for other in below),
                  sum(not any(m[:-1] == other for m in members if m) for other in below),
                  sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other),
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def rows_of(conversations):
    rows = [(conv, None, None, None, "clash") for conv in conversations]
    return rows + [(conv, i, role, text, "clash") for conv, turns in conversations.items() for i, (role, text) in enumerate(turns)]


def test_nodes_match_a_comparison_of_all_openings(spark):
    rng = random.Random(3)
    # Made-up turns. Many conversations are equal, so that shards split groups of copies.
    turns = [("user", "hé"), ("user", ""), ("", "user"), ("assistant", "long " * 50)]
    conversations = {c: [turns[min(3, int(rng.expovariate(1)))] for _ in range(rng.randrange(5))] for c in range(1, 250)}
    conversations |= {c: turns * 3 for c in range(900, 1100)}
    df = spark.createDataFrame(rows_of(conversations), SCHEMA)
    for partitions in (1, 4, 37):
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        try:
            got = [tuple(r) for r in prefix_trie(df).collect()]
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "4")
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        assert len(got) == len(set(got)) and set(got) == trie_of(conversations)


def test_nulls_and_empty_tables(spark):
    rows = [(1, 0, None, "a", None), (2, 0, "", "a", None), (None, 0, "user", "a", None), (3, None, None, None, None), (2, 1, "user", None, None)]
    got = {tuple(r) for r in prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == trie_of({1: [("", "a")], 2: [("", "a"), ("user", "")], 3: []})
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
