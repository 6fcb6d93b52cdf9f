"""Near-duplicate documents by DartMinHash signatures.

A text is the set of its runs of five words. Darts are thrown at the plane of
each element by hashing: where they land depends on the element alone, so two
sets see the same darts on what they share. A dart counts for a set if it lands
below the element's weight, and the earliest dart in each coordinate makes up
the signature; two sets agree in a coordinate with a probability equal to their
weighted Jaccard similarity. Signatures are cut into bands, and sets that share
a band are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from tessella.llm.columns import settle
from tessella.operators.components import connected_components
from tessella.sources.tables import read_table

SIMILARITY = 0.8
SHINGLE_WORDS = 5
#: A pair of similarity 0.8 shares no band with a probability of 2 in 10,000.
BANDS, BAND_WIDTH = 28, 6
#: Members of a group of copies that one block compares with the whole group.
BLOCK_MEMBERS = 2000
#: 64-bit words of the bitmap of what a text lacks of its centre.
LACK_WORDS = 4

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE_BASE = np.uint64(pow(int(BASE), -1, 2**64))
#: Chance of at most 0, 1, 2 ... darts in a cell in which one is expected.
DARTS_IN_CELL = np.cumsum([np.exp(-1.0) / float(np.prod(np.arange(1, n + 1))) for n in range(12)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def fraction(x: np.ndarray) -> np.ndarray:
    return (mixed(x) >> np.uint64(11)) * 2.0**-53


class Shingles:
    """Hashes of all runs of some words of a text, taken from running sums over its bytes."""

    def __init__(self, words: int = SHINGLE_WORDS):
        self.words = words
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _reach(self, size: int) -> None:
        if size > len(self.powers):
            size = max(size, 1 << 16)
            ones = np.ones(1, np.uint64)
            self.powers = np.concatenate([ones, np.cumprod(np.full(size, BASE))])
            self.inverses = np.concatenate([ones, np.cumprod(np.full(size, INVERSE_BASE))])

    def of(self, text: str) -> tuple[int, np.ndarray]:
        """The hash of all words of ``text`` and the sorted distinct hashes of its shingles.

        Words are split at white space and compared in lower case. Fewer words
        than a shingle has make up one shingle; no words make none.
        """
        data = np.frombuffer(" ".join(text.lower().split()).encode("utf-8", "replace"), np.uint8)
        size = len(data)
        if not size:
            return 0, np.empty(0, np.uint64)
        self._reach(size + 1)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * self.powers[:size], out=sums[1:])
        spaces = np.flatnonzero(data == 32)
        starts, ends = np.append(0, spaces + 1), np.append(spaces, size)
        if len(starts) > self.words:
            starts, ends = starts[:len(starts) - self.words + 1], ends[self.words - 1:]
        else:
            starts, ends = starts[:1], ends[-1:]
        hashes = mixed((sums[ends] - sums[starts]) * self.inverses[starts])
        return int(mixed(sums[-1:] + np.uint64(size)).view(np.int64)[0]), np.unique(hashes)


def dart_signature(elements: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """The DartMinHash signature of a weighted set: the earliest dart in each of ``size`` coordinates.

    Darts lie in cells of weight 1 and time 1, one to a cell on average. Time
    goes on until every coordinate has a dart; that takes about
    ``size * (log(size) + 2)`` darts, however large the set is.
    """
    layers = np.ceil(weights).astype(np.int64)
    owner = np.repeat(np.arange(len(elements)), layers)
    layer = np.arange(len(owner)) - np.repeat(np.cumsum(layers) - layers, layers)
    planes = mixed(elements[owner] + layer.astype(np.uint64) * BASE)
    until = size * (np.log(size) + 2) / weights.sum()
    while True:
        times = np.arange(int(np.ceil(until)), dtype=np.uint64)
        cells = mixed(planes[:, None] ^ mixed(times + np.uint64(1))).ravel()
        count = np.searchsorted(DARTS_IN_CELL, fraction(cells + np.uint64(1)))
        hit = np.repeat(np.arange(len(cells)), count)
        nth = np.arange(len(hit)) - np.repeat(np.cumsum(count) - count, count)
        darts = mixed(cells[hit] + (nth + 2).astype(np.uint64) * BASE)
        plane, time = np.divmod(hit, len(times))
        time = time + fraction(darts + np.uint64(1))
        lands = (time < until) & (layer[plane] + fraction(darts + np.uint64(2)) < weights[owner[plane]])
        darts, order = darts[lands], np.argsort(-time[lands], kind="stable")
        coordinate = (mixed(darts + np.uint64(3)) % np.uint64(size)).astype(np.int64)
        signature, filled = np.zeros(size, np.uint64), np.zeros(size, bool)
        signature[coordinate[order]] = darts[order]  # the earliest is written last
        filled[coordinate] = True
        if filled.all():
            return signature
        until *= 2


def band_keys(signature: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One 64-bit key for each band of a signature."""
    parts = signature.reshape(bands, -1)
    factors = mixed(np.arange(1, parts.shape[1] + 1, dtype=np.uint64)) | np.uint64(1)
    return mixed((parts * factors).sum(axis=1, dtype=np.uint64) + np.arange(bands, dtype=np.uint64)).view(np.int64)


@F.pandas_udf(StructType().add("node", LongType()).add("bands", ArrayType(LongType())))
def signed(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """The node of a text (a hash of its words) and the band keys of its signature."""
    shingles = Shingles()
    for batch in texts:
        nodes, bands = [], []
        for text in batch:
            node, elements = shingles.of(text)
            nodes.append(node)
            bands.append(band_keys(dart_signature(elements, np.ones(len(elements)), BANDS * BAND_WIDTH))
                         if len(elements) else np.empty(0, np.int64))
        yield pd.DataFrame({"node": nodes, "bands": bands})


@F.pandas_udf(ArrayType(IntegerType()))
def shingle_set(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The distinct shingles of a text as 32-bit hashes, for the exact comparison."""
    shingles = Shingles()
    for batch in texts:
        yield pd.Series([np.unique(shingles.of(text)[1].astype(np.uint32)).view(np.int32) for text in batch])


def shared_buckets(nodes: DataFrame) -> DataFrame:
    """``key, node, members, company`` for every band key that several nodes have; ``company`` sums up a node's ``members``."""
    keys = nodes.select(F.explode("bands").alias("key"), "node")
    crowded = keys.groupBy("key").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    shared = settle(keys.join(crowded, "key"))
    return settle(shared.join(shared.groupBy("node").agg(F.sum("members").alias("company")), "node"))


def compare(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Add the shingles of ``a`` and ``b`` to pairs, and whether they are ``similar``."""
    set_a, set_b = (sets.select(F.col("node").alias(n), F.col("shingles").alias(f"set_{n}")) for n in "ab")
    return pairs.join(set_a, "a").join(set_b, "b") \
        .withColumn("common", F.size(F.array_intersect("set_a", "set_b"))) \
        .withColumn("similar", F.col("common") >= similarity * (F.size("set_a") + F.size("set_b") - F.col("common")))


def similar_links(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links ``a, b`` that connect all nodes of at least ``similarity`` that share a bucket.

    Comparing the texts of all pairs of a bucket would take the square of its
    size. Instead its members are compared with one centre, the member with the
    most company over all its buckets; in a group of copies that is the text
    they derive from. For each shingle that is not in the centre's text, the
    members that have it get a centre of their own. Pairs that are still apart
    then are compared unless their distances from the centre rule them out.
    """
    centres = members.groupBy("key").agg(F.max(F.struct("company", "node")).alias("centre"))
    pairs = members.join(centres, "key").filter(F.col("node") != F.col("centre.node")) \
        .groupBy(F.col("node").alias("a"), F.col("centre.node").alias("b")) \
        .agg(F.max("company").alias("company"), (F.max("members") > 2).alias("crowded"))
    lacks = [F.when(F.col("crowded"), F.expr(
        "aggregate(array_except(set_b, set_a), 0L, (bits, s) -> "
        f"if((shiftright(s, 6) & {LACK_WORDS - 1}) = {i}, bits | shiftleft(1L, s & 63), bits))")).alias(f"lacks_{i}")
        for i in range(LACK_WORDS)]
    compared = settle(compare(pairs, sets, similarity).select(
        "a", "b", "similar", "company", "crowded", "common", F.size("set_a").alias("size"), F.size("set_b").alias("centre_size"),
        F.when(F.col("crowded"), F.array_except("set_a", "set_b")).alias("others"), *lacks))
    departs = compared.select("a", "b", "similar", "company", F.explode("others").alias("shingle"))
    guides = departs.groupBy("b", "shingle").agg(F.max(F.struct("company", "a")).alias("guide"), F.count(F.lit(1)).alias("n"))
    guided = settle(departs.filter("not similar").join(guides.filter("n > 1"), ["b", "shingle"])
                    .groupBy("a", "b", F.col("guide.a").alias("guide")).agg(F.count(F.lit(1)).alias("shared")))
    second = guided.select("a", F.col("guide").alias("b")).filter("a <> b").distinct()
    links = settle(compared.filter("similar").select("a", "b")
                   .union(compare(second, sets, similarity).filter("similar").select("a", "b")))
    shared = guided.groupBy("a", "b").agg(F.sum("shared").alias("shared"))
    apart = pairs_apart(compared.filter("crowded").drop("others", "company"), shared, connected_components(links), similarity)
    return links.union(compare(apart, sets, similarity).filter("similar").select("a", "b"))


def pairs_apart(compared: DataFrame, shared: DataFrame, roots: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a, b`` with a common centre that no links connect yet and that can have ``similarity``.

    Two texts have in common at most what neither lacks of the centre's text,
    and of their other shingles those that occur in several texts (``shared``).
    What one lacks and the other does not is counted from bitmaps, which can
    only make it less. So no similar pair is left out.
    """
    profiles = settle(compared.join(shared, ["a", "b"], "left").join(roots.withColumnRenamed("node", "a"), "a", "left").select(
        F.col("b").alias("centre"), "a", "similar", "size", "centre_size", (F.col("centre_size") - F.col("common")).alias("lacking"),
        F.when(F.col("similar"), F.col("size") - F.col("common")).otherwise(F.coalesce("shared", F.lit(0))).alias("shared"),
        F.coalesce("root", "a").alias("root"), *(f"lacks_{i}" for i in range(LACK_WORDS))))
    blocks = profiles.groupBy("centre").agg(F.ceil(F.count(F.lit(1)) / BLOCK_MEMBERS).alias("blocks"))
    profiles = profiles.join(blocks, "centre")
    unlike = profiles.filter("not similar").withColumn("block", F.expr("pmod(xxhash64(a), blocks)"))
    others = profiles.withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)")))

    def only(one: str, other: str) -> str:
        return " + ".join(f"bit_count({one}.lacks_{i} & ~{other}.lacks_{i})" for i in range(LACK_WORDS))

    lacking = f"greatest(x.lacking + {only('y', 'x')}, y.lacking + {only('x', 'y')})"
    common = f"(x.centre_size - {lacking} + least(x.shared, y.shared))"
    return unlike.alias("x").join(others.alias("y"), F.expr(
        "x.centre = y.centre and x.block = y.block and x.root <> y.root and (y.similar or x.a < y.a) "
        f"and {common} >= {similarity}D * (x.size + y.size - {common})")) \
        .select(F.col("x.a").alias("a"), F.col("y.a").alias("b")).distinct()


def find_near_duplicates(documents: DataFrame, similarity: float = SIMILARITY, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """Put every document into a class of near-duplicates.

    Two texts are linked if their sets of five-word shingles have a Jaccard
    similarity of at least ``similarity``, and a class is what links connect.
    Returns ``doc_id, text_hash, class_id, class_size, kept``, one row per input
    row: ``class_id`` is the smallest id in the class, and ``kept`` marks the
    document with that id. A null or empty text has no words and is a class of
    its own; so is each of several. Rows that repeat whole are kept together.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = documents.select(F.col(id_column).alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_hash"))
    rows = settle(texts.select("doc_id", "text_hash", signed("text").alias("s")).select("doc_id", "text_hash", "s.*"))
    worded = rows.filter(F.size("bands") > 0)
    nodes = settle(worded.groupBy("node").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first"),
        F.count(F.lit(1)).alias("copies"), F.any_value("bands").alias("bands")))
    members = shared_buckets(nodes)
    sharing = members.select("node").distinct().join(nodes.select("node", "first.doc_id", "first.text_hash"), "node")
    sets = settle(texts.alias("t").join(sharing.alias("s"), F.expr("t.text_hash = s.text_hash and t.doc_id <=> s.doc_id"))
                  .select("node", shingle_set("text").alias("shingles")).groupBy("node").agg(F.any_value("shingles").alias("shingles")))
    roots = connected_components(similar_links(members, sets, similarity))
    rooted = nodes.drop("bands").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    classes = rooted.groupBy("root").agg(F.min("first").alias("first"), F.sum("copies").alias("class_size"))
    of_node = settle(rooted.select("node", "root").join(classes, "root").select("node", "first", "class_size"))
    alone = F.size("bands") == 0
    return rows.join(of_node, "node", "left").select(
        "doc_id", "text_hash",
        F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("class_id"),
        F.when(alone, F.lit(1)).otherwise(F.col("class_size")).alias("class_size"),
        (alone | F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))).alias("kept"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near-duplicates."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).drop("text_hash")
