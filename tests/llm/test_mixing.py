import re
from collections import Counter

from pyspark.sql import functions as F

from tessella.llm.mixing import SHARD_SLOTS, mix, mixed_documents, permuted, source_targets

SCHEMA = "doc_id long, text string, source string, n_chars long, words string"


def documents(spark):
    rows = [(i, " ".join(f"w{i}_{k}" for k in range(20 + i % 50)), f"s{i % 4}", 0, "clash") for i in range(200)]
    rows += [(500, None, "s0", 0, ""), (501, "\n one  two\t", None, 0, ""), (None, "three four", "tiny", 0, ""),
             (502, "five five", "tiny", 0, ""), (502, "five five", "tiny", 0, "")]
    return spark.createDataFrame(rows, SCHEMA)


def test_permutations_hit_every_index_once(spark):
    for size in (1, 2, 3, 8, 1000, 4097):
        got = spark.range(size).select(permuted(F.col("id"), F.lit(size).cast("long"), F.lit(3))).collect()
        assert sorted(r[0] for r in got) == list(range(size))


def test_targets_share_what_small_sources_cannot_take(spark):
    sizes = {"a": 10, "b": 1000, "c": 2000, "d": 40, None: 5}
    weights = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    target, capped = {}, set()
    while True:  # reshare the excess until no source is above three times its size
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        open_weight = sum(w for s, w in weights.items() if s not in capped)
        target = {s: 3 * sizes[s] if s in capped else left * weights[s] / open_weight for s in sizes}
        above = {s for s in sizes if target[s] > 3 * sizes[s]}
        if not above:
            break
        capped |= above
    got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
    assert all(abs(r.target - target[r.source]) < 1e-6 for r in got)


def test_mix_comes_near_its_targets(spark):
    rows = mix(documents(spark)).groupBy("row_key", "row_copy", "source_size", "target", "size") \
        .agg(F.coalesce(F.sum(F.col("words") * F.col("times")), F.lit(0)).alias("taken")).collect()
    assert len(rows) == 205
    assert all(r.taken <= 3 * r["size"] for r in rows)
    totals = {}
    for r in rows:
        totals[r.source_size, r.target] = totals.get((r.source_size, r.target), 0) + r.taken
    assert all(abs(taken - target) <= max(2, 0.02 * target) for (_, target), taken in totals.items())


def test_mixed_documents_are_stretches_of_the_originals(spark):
    docs = documents(spark)
    texts = {}
    for r in docs.collect():
        texts.setdefault(r.doc_id, set()).add(r.text or "")
    got = mixed_documents(docs).collect()
    assert got == mixed_documents(docs).collect() or sorted(map(str, got)) == sorted(map(str, mixed_documents(docs).collect()))
    assert mixed_documents(docs).columns == docs.columns
    assert all(any(r.text in t for t in texts[r.doc_id]) and r.n_chars == len(r.text) and re.search(r"\S", r.text) for r in got)
    assert mixed_documents(docs.limit(0)).count() == 0


def test_every_shard_has_the_mix(spark):
    rows = mix(documents(spark)).filter("times > 0").select("source_size", "target", "block", "slots").distinct().collect()
    slots = {}
    for r in rows:
        for slot in r.slots:
            slots[slot] = r.source_size, r.target
    assert sorted(slots) == list(range(len(slots))) and len(slots) > SHARD_SLOTS
    total, shard = Counter(slots.values()), Counter(slots[i] for i in range(SHARD_SLOTS))
    for source, count in total.items():
        share = count / len(slots)
        assert abs(shard[source] - share * SHARD_SLOTS) <= 5 * (share * (1 - share) * SHARD_SLOTS) ** 0.5 + 1
