"""Near-duplicate vectors by an exact range join in a metric space.

For vectors of length one, a cosine of at least c is a distance of at most
r = sqrt(2 - 2c). Pivots split the vectors into cells by the nearest pivot. A
vector is also sent to every other cell that could hold one within r of it: the
way there crosses the border between the two pivots, and the triangle inequality
says how far that border is at least. Each cell then finds all partners of its
own vectors without asking another. No link is lost or guessed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from tessella.llm.columns import settle
from tessella.llm.neighbours import usable
from tessella.operators.components import connected_components
from tessella.sources.tables import read_table

SIMILARITY = 0.98
#: One vector in so many is a pivot, unless that gives more than ``MOST_PIVOTS``: every task holds all of them.
CELL_VECTORS, MOST_PIVOTS = 1000, 4096
#: A task compares at most about so many vectors with as many others.
BLOCK_VECTORS = 4096
#: Distances are compared with this much to spare, far above rounding errors.
SPARE = 1e-9

Pivots = dict[tuple, np.ndarray]


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows of length one, in double precision."""
    rows = np.stack(vectors).astype(float)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def reached_cells(rows: np.ndarray, pivots: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """The nearest pivot of each row, and which cells may hold a vector within ``radius`` of it.

    With d the distances to two pivots that are D apart, the border between
    their cells is ``(d2**2 - d1**2) / (2 * D)`` away.
    """
    cosines = rows @ pivots.T
    home = cosines.argmax(axis=1)
    apart = np.sqrt(np.maximum(0, 2 - 2 * pivots @ pivots.T))
    beyond = cosines[np.arange(len(rows)), home][:, None] - cosines
    return home, beyond <= radius * apart[home] + SPARE


def in_cells(pivots: Pivots, radius: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Add ``home`` and ``cells`` to vectors; a group without pivots is one cell."""
    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            home, cells = np.zeros(len(batch), np.int32), np.empty(len(batch), object)
            cells[:] = [[0]] * len(batch)
            for group, own in batch.reset_index(drop=True).groupby(["label", "length"]).groups.items():
                if group in pivots:
                    home[own], reached = reached_cells(unit_rows(batch["embedding"].iloc[own]), pivots[group], radius)
                    cells[own] = [np.flatnonzero(row).tolist() for row in reached]
            yield batch.assign(home=home, cells=cells)
    return deal


def smallest_connected(links: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For both sides of a table of links, the smallest id that each row and column is connected to within it."""
    while True:
        new_right = np.minimum(right, np.where(links, left[:, None], np.iinfo(np.int64).max).min(axis=0))
        new_left = np.minimum(left, np.where(links, new_right[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right


def compare_block(least: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Link the asking vectors of a block with all others there.

    Returns, per vector with links, its number of partners (copies counted) and
    one node that it is connected to. That is enough for the components, so a
    group of near copies gives as many rows as vectors, not as many as pairs.
    """
    def compare(block: pd.DataFrame) -> pd.DataFrame:
        asking, there = block[block["asks"]], block[block["answers"]]
        if not (len(asking) and len(there)):
            return pd.DataFrame({"node": [], "partners": [], "root": []})
        links = unit_rows(asking["embedding"]) @ unit_rows(there["embedding"]).T >= least
        a, b = asking["node"].to_numpy(), there["node"].to_numpy()
        partners = links @ there["copies"].to_numpy()
        links &= a[:, None] != b[None, :]
        rows, columns = links.any(axis=1), links.any(axis=0)
        root_a, root_b = a.copy(), b[columns]
        if rows.any():
            root_a[rows], root_b = smallest_connected(links[np.ix_(rows, columns)], a[rows], b[columns])
        return pd.concat([pd.DataFrame({"node": a, "partners": partners, "root": root_a}),
                          pd.DataFrame({"node": b[columns], "partners": 0, "root": root_b})])
    return compare


def similar_vectors(vectors: DataFrame, similarity: float = SIMILARITY, cell_vectors: int = CELL_VECTORS,
                    block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """How many vectors of its label each vector is similar to, and its component of linked vectors.

    ``vectors`` has ``vec_id, embedding, label``. Vectors of one label are linked
    if their cosine, in double precision, is at least ``similarity`` (positive).
    Returns ``vec_id, n_links, component_id, kept``; the component is named by
    its smallest ``vec_id``, whose vector is kept.

    Rows with a null label or id and vectors that are null, zero or hold null or
    non-finite components link with nothing; so do vectors of different lengths
    with each other. Equal vectors are compared once and counted as often as they
    occur. Other columns are ignored; an empty table gives an empty result.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
    valid = rows.filter(usable(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    key = ["label", "length", "embedding"]
    sized = valid.withColumn("length", F.size("embedding"))
    distinct = settle(sized.groupBy(*key).agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")))
    every = max(cell_vectors, distinct.count() // MOST_PIVOTS)
    drawn = distinct.filter(F.pmod(F.xxhash64("node"), F.lit(every)) == 0).select(*key).toPandas()
    pivots = {group: unit_rows(own["embedding"]) for group, own in drawn.groupby(["label", "length"])}
    radius = sqrt(2 - 2 * similarity)
    schema = StructType([*distinct.schema, StructField("home", IntegerType()), StructField("cells", ArrayType(IntegerType()))])
    dealt = settle(distinct.mapInPandas(in_cells(pivots, radius), schema)).withColumn("cell", F.explode("cells")).drop("cells")

    cell = ["label", "length", "cell"]
    # Only cells above the block size are listed here.
    crowded = dealt.groupBy(*cell).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > block_vectors) \
        .select(*cell, F.ceil(F.col("n") / block_vectors).cast("int").alias("parts"))
    placed = dealt.join(crowded, cell, "left").withColumn("parts", F.coalesce("parts", F.lit(1))) \
        .withColumn("part", F.pmod(F.xxhash64("node", F.lit(1)), F.col("parts")).cast("int"))
    # Part p of a cell asks the blocks (p, 0), (p, 1), ... and answers in (0, p), (1, p), ...
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    asked = F.when(F.col("home") == F.col("cell"), F.transform(others, lambda i: F.struct(F.col("part").alias("a"), i.alias("b"))))
    answered = F.transform(others, lambda i: F.struct(i.alias("a"), F.col("part").alias("b")))
    blocks = placed.withColumn("block", F.explode(F.array_union(answered, F.coalesce(asked, F.slice(answered, 1, 0))))).select(
        *cell, "block", "node", "embedding", "copies",
        ((F.col("home") == F.col("cell")) & (F.col("block.a") == F.col("part"))).alias("asks"), (F.col("block.b") == F.col("part")).alias("answers"))
    found = settle(blocks.groupBy(*cell, "block").applyInPandas(compare_block(similarity), "node long, partners long, root long"))

    partners = found.groupBy("node").agg(F.sum("partners").alias("partners"))
    roots = connected_components(found.filter("node <> root").select(F.col("node").alias("a"), F.col("root").alias("b")))
    known = distinct.join(partners, "node").join(roots, "node", "left") \
        .select(*key, F.coalesce("root", "node").alias("component_id"), (F.col("partners") - 1).alias("n_links"))
    linked = sized.select("vec_id", *key).join(known, key).select("vec_id", "n_links", "component_id")
    alone = rows.filter(~F.coalesce(usable(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False))) \
        .select("vec_id", F.lit(0).cast("long"), "vec_id")
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all stored embeddings."""
    return similar_vectors(read_table(spark, data_dir, "embeddings"))
