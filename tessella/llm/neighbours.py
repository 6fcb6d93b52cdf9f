"""Nearest neighbours of vectors along shifted Hilbert curves.

Vectors are projected to a few axes several times over, each time with other
axes and another shift, and ordered along a Hilbert curve, which keeps close
points close. Every order is cut into ranges; a query is compared with the
ranges around its own place in each order, and the nearest of all orders are
merged. How wide this window has to be depends on the data: clustered vectors
need a narrow one, vectors spread evenly in many dimensions a wide one. It is
measured on a bounded sample, for a wanted recall.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessella.llm.columns import settle
from tessella.sources.tables import read_table

NEAREST = 20
CURVES, AXES, BITS = 8, 6, 10
#: Vectors on which curves and window are fitted, and how many of them serve as queries there.
SAMPLE_VECTORS, SAMPLE_QUERIES = 20_000, 500
#: Recall that the window is chosen for.
WANTED_RECALL = 0.97
RANGE_VECTORS = 4096


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions on a Hilbert curve of points with integer coordinates below ``2**bits``, one row each."""
    axes = points.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        lower = (1 << level) - 1
        for axis in range(len(axes)):
            upper_half = (axes[axis] >> level & 1).astype(bool)
            swap = np.where(upper_half, 0, (axes[0] ^ axes[axis]) & lower)
            axes[0] ^= np.where(upper_half, lower, swap)
            axes[axis] ^= swap
    for axis in range(1, len(axes)):
        axes[axis] ^= axes[axis - 1]
    turns = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turns ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    axes ^= turns
    keys = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (axis >> level & 1)
    return keys


class Curves(NamedTuple):
    """The fitted orders: per curve the axes, the sample's values on each axis, the shift and the sample's keys."""
    axes: np.ndarray
    values: np.ndarray
    shifts: np.ndarray
    keys: np.ndarray
    window: float

    def key(self, curve: int, vectors: np.ndarray) -> np.ndarray:
        projected = vectors @ self.axes[curve]
        known = self.values[curve]
        places = np.stack([np.searchsorted(known[:, a], projected[:, a]) for a in range(AXES)], axis=1) / len(known)
        return hilbert_keys(np.minimum((places + self.shifts[curve]) / 2 * 2**BITS, 2**BITS - 1).astype(np.int64))

    def place(self, curve: int, vectors: np.ndarray) -> np.ndarray:
        """Where vectors lie in the order, from 0 to 1, with equal numbers between."""
        return np.searchsorted(self.keys[curve], self.key(curve, vectors)) / len(self.keys[curve])


def fit_curves(sample: np.ndarray, total: int, nearest: int = NEAREST, seed: int = 7) -> Curves:
    """Draw the curves and measure the window on ``sample``, taken from ``total`` vectors."""
    draw = np.random.default_rng(seed)
    axes = draw.standard_normal((CURVES, sample.shape[1], AXES))
    curves = Curves(axes, np.sort(sample @ axes, axis=1), draw.random((CURVES, AXES)), np.zeros((CURVES, 0)), 1.0)
    keys = np.stack([curves.key(c, sample) for c in range(CURVES)])
    curves = curves._replace(keys=np.sort(keys, axis=1))
    # The sample is thinner than the whole, so fewer of its vectors are as near as the ones wanted.
    near = min(max(1, round(nearest * len(sample) / max(total, 1))), len(sample) - 1)
    queries = np.arange(min(SAMPLE_QUERIES, len(sample)))
    if near < 1:
        return curves
    scores = sample[queries] @ sample.T
    scores[queries, queries] = -np.inf
    found = np.argpartition(-scores, near - 1, axis=1)[:, :near]
    places = np.stack([curves.place(c, sample) for c in range(CURVES)])
    apart = np.abs(places[:, queries, None] - places[:, found]).min(axis=0)
    return curves._replace(window=float(np.quantile(apart, WANTED_RECALL)) + 1 / len(sample))


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_of(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, nearest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the ids and inner products of its nearest vectors, ties to the smaller id."""
    rough = queries @ vectors.T
    place = max(0, len(ids) - nearest)
    for query, scores, least in zip(queries, rough, np.partition(rough, place, axis=1)[:, place], strict=True):
        close = np.flatnonzero(scores >= least - 1e-9 * (1 + abs(least)))
        exact = (vectors[close] * query).sum(axis=1)  # the same order of sums for equal vectors
        best = np.lexsort((ids[close], -exact))[:nearest]
        yield ids[close[best]], exact[best]


def search(vectors: DataFrame, queries: Column, nearest: int = NEAREST) -> DataFrame:
    """The ``nearest`` other rows of each row of ``vectors`` for which ``queries`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``; nearness is the inner product.
    Returns ``query_id, rank, vec_id, score``. Vectors without a direction, with
    a null id or of another length than the most common one take no part. Of
    equal vectors only those with the smallest ids can be among the nearest, so
    no more than these are compared, and equal queries are searched once.
    """
    spark = vectors.sparkSession
    valid = vectors.select("vec_id", "embedding").filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    schema = "query_id long, rank int, vec_id long, score double"
    common = valid.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if common is None:
        return spark.createDataFrame([], schema)
    valid = valid.filter(F.size("embedding") == common["length"])
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    compared = valid.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= nearest + 1).drop("copy")
    asked = valid.filter(queries)
    distinct = asked.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"))
    sample = valid.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).select("embedding").toPandas()
    known = np.stack(sample["embedding"]).astype(float)
    curves = fit_curves(known, common["count"], nearest)
    ranges = max(1, min(common["count"] // RANGE_VECTORS, SAMPLE_VECTORS // 4))

    def with_least(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Add the score that the nearest of all must reach, as enough vectors of the sample do."""
        place = max(0, len(known) - nearest - 1)
        for batch in batches:
            least = np.full(len(batch), -np.inf)
            for start in range(0, len(batch) if len(known) > nearest else 0, 256):
                points = np.stack(batch["embedding"].iloc[start:start + 256]).astype(float)
                least[start:start + 256] = np.partition(points @ known.T, place, axis=1)[:, place]
            yield batch.assign(least=least)

    def dealt(window: float):
        """Send every vector, for each curve, to the ranges within ``window`` of its place."""
        def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                points = np.stack(batch["embedding"]).astype(float) if len(batch) else np.empty((0, common["length"]))
                for curve in range(CURVES if len(batch) else 0):
                    place = curves.place(curve, points)
                    first = np.clip((place - window) * ranges, 0, ranges - 1).astype(int)
                    last = np.clip((place + window) * ranges, 0, ranges - 1).astype(int)
                    rows = np.repeat(np.arange(len(batch)), last - first + 1)
                    steps = np.arange(len(rows)) - np.repeat(np.cumsum(last - first + 1) - (last - first + 1), last - first + 1)
                    yield batch.iloc[rows].assign(curve=curve, range=first[rows] + steps)
        return deal

    def compare(asking: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asking) and len(there):
            points, ids = np.stack(there["embedding"]).astype(float), there["vec_id"].to_numpy()
            for start in range(0, len(asking), 256):
                part = asking.iloc[start:start + 256]
                answers = nearest_of(np.stack(part["embedding"]).astype(float), points, ids, nearest + 1)
                for query, least, (near, scores) in zip(part["vec_id"], part["least"], answers, strict=True):
                    enough = scores >= least - 1e-9 * (1 + abs(least))
                    found.append(pd.DataFrame({"asked": query, "vec_id": near[enough], "score": scores[enough]}))
        return pd.concat(found) if found else pd.DataFrame({"asked": [], "vec_id": [], "score": []})

    vector, spread = "vec_id long, embedding array<float>", "curve int, range int"
    order = ["curve", "range"]
    asking = distinct.select("vec_id", "embedding").mapInPandas(with_least, f"{vector}, least double") \
        .mapInPandas(dealt(curves.window), f"{vector}, least double, {spread}")
    met = asking.groupBy(*order).cogroup(compared.mapInPandas(dealt(0.0), f"{vector}, {spread}").groupBy(*order)) \
        .applyInPandas(compare, "asked long, vec_id long, score double")
    best = Window.partitionBy("asked").orderBy(F.desc("score"), "vec_id")
    merged = met.groupBy("asked", "vec_id").agg(F.max("score").alias("score")) \
        .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= nearest + 1).drop("rank")
    same = asked.withColumnRenamed("vec_id", "query_id").join(distinct.withColumnRenamed("vec_id", "asked"), "embedding")
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return same.select("query_id", "asked").join(settle(merged), "asked").filter("vec_id <> query_id") \
        .withColumn("rank", F.row_number().over(own)).filter(F.col("rank") <= nearest) \
        .select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest stored embeddings of every twentieth one."""
    return search(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
