import numpy as np
import pytest

from tessella.llm.near_duplicates import dart_signature, find_near_duplicates, similar_links


def words(rng, n):
    return [f"w{i}" for i in rng.integers(0, 10**6, n)]


def edited(rng, text, changes):
    text = list(text)
    for place in rng.choice(len(text), changes, replace=False):
        text[place] = f"x{rng.integers(10**9)}"
    return text


def shingles(text):
    text = (text or "").lower().split()
    return {tuple(text[i:i + 5]) for i in range(max(1, len(text) - 4))} if text else set()


def components(rows):
    """Classes by comparing all pairs."""
    root = {doc: doc for doc, _ in rows}

    def find(doc):
        while root[doc] != doc:
            doc = root[doc]
        return doc

    sets = {doc: shingles(text) for doc, text in rows}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {doc: find(doc) for doc in sets}


@pytest.mark.parametrize("kept", [0.9, 0.6])
def test_signatures_agree_as_often_as_weighted_sets_overlap(kept):
    rng = np.random.default_rng(5)
    elements = rng.integers(0, 2**62, 80).astype(np.uint64)
    one = rng.random(80) * 3 + 0.1
    other = np.where(rng.random(80) < kept, one, rng.random(80) * 3 + 0.1)
    overlap = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    agree = (dart_signature(elements, one, 4000) == dart_signature(elements, other, 4000)).mean()
    assert abs(agree - overlap) < 0.03


def test_classes_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    texts = [words(rng, 200) for _ in range(30)]
    original = words(rng, 150)
    texts += [original, *(edited(rng, original, int(n)) for n in rng.integers(1, 7, 60))]  # a group around one text
    chain = [words(rng, 200)]
    for _ in range(6):
        chain.append(edited(rng, chain[-1], 3))  # each is near the next only
    shared = words(rng, 60)
    texts += chain + [shared + words(rng, 140) for _ in range(20)]  # a common passage links nothing
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    rows += [(1000, rows[0][1].upper()), (1001, rows[3][1]), (1002, "two words"), (1003, "Two  words"), (1004, ""), (1005, None)]
    got = find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == components(rows)
    assert all(r.kept == (r.doc_id == r.class_id) for r in got)
    sizes = {r.class_id: r.class_size for r in got}
    assert sum(sizes.values()) == len(rows)


def test_a_member_unlike_the_centre_is_linked_to_any_other_it_resembles(spark):
    centre, lighter = set(range(100)), set(range(10, 100))
    sets = {1: centre, 2: lighter, 3: set(range(12, 100)) | set(range(200, 212)), 4: set(range(50)) | set(range(300, 350))}
    members = spark.createDataFrame([(7, node, 4, 9 - node) for node in sets], "key long, node long, members long, company long")
    shingles = spark.createDataFrame([(node, sorted(s)) for node, s in sets.items()], "node long, shingles array<int>")
    links = {frozenset((r.a, r.b)) for r in similar_links(members, shingles, 0.8).collect()}
    assert links == {frozenset((1, 2)), frozenset((2, 3))}  # 3 has no shingle in common with 2 that the centre lacks


def test_empty_table_and_null_ids(spark):
    schema = "doc_id long, text string, node long, bands string"
    assert find_near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c d e f", 1, "x"), (7, "a b c d e f", 1, "x"), (None, None, None, None)]
    got = {(r.doc_id, r.class_id, r.class_size, r.kept) for r in find_near_duplicates(spark.createDataFrame(rows, schema)).collect()}
    assert got == {(None, 7, 2, False), (7, 7, 2, True), (None, None, 1, True)}
