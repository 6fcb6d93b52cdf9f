"""Exact duplicate detection by sorting contents.

The normalised texts are range-partitioned by sampled splitters and sorted
externally, which places equal texts next to each other; a comparison of
neighbouring rows then finds the groups. Splitters hold only the first bytes
of a text and a hash, so the sample that the driver sees stays small however
long the texts are, and a salt spreads a text with very many copies over
several ranges. The groups of one text are joined again on its digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessella.llm.columns import ascii_lower, settle, shuffle_width
from tessella.sources.tables import read_table

SPLITTER_CHARS = 24


def normalised(text: Column) -> Column:
    """The text as it is compared: null as empty, A-Z in lower case."""
    return ascii_lower(F.coalesce(text, F.lit("")))


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text in UTF-8, in lower-case hex."""
    return F.sha2(normalised(text), 256)


def find_equal_texts(documents: DataFrame, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Group the rows whose texts are equal but for the case of A-Z.

    Returns one row per input row: ``doc_id``, ``keep_id`` (largest id of the
    group), ``group_size``, ``kept`` and ``text_sha256`` of the normalised
    text. A null text counts as empty. Exactly one row of a group is kept,
    also where rows repeat whole; a null id loses against any other, and
    ``keep_id`` is null only if all ids of the group are. An empty table gives
    an empty result, and other columns of the input are ignored.
    """
    salts = shuffle_width(documents.sparkSession)
    texts = documents.select(F.col(id_column).alias("doc_id"),
                             normalised(F.col(text_column)).alias("content"))
    keyed = texts.select(
        "doc_id", "content", F.substring("content", 1, SPLITTER_CHARS).alias("head"),
        F.xxhash64("content").alias("hash"), F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"))
    key = ["head", "hash", "salt"]
    # Range partitions of the key also hold equal (key, content) rows together: no further shuffle.
    equal = Window.partitionBy(*key, "content")
    newest_first = equal.orderBy(F.col("doc_id").desc_nulls_last())
    grouped = settle(
        keyed.repartitionByRange(*key)
        .withColumn("place", F.row_number().over(newest_first))
        .withColumn("copies", F.count(F.lit(1)).over(equal))
        .select("doc_id", F.sha2("content", 256).alias("text_sha256"), "salt",
                (F.col("place") == 1).alias("first"), "copies"))
    # One row for each text and salt: the salts of a text meet here, its copies never do.
    same_text = Window.partitionBy("text_sha256")
    groups = grouped.filter("first").select(
        "text_sha256", "salt", F.max("doc_id").over(same_text).alias("keep_id"),
        F.sum("copies").over(same_text).alias("group_size"))
    return grouped.join(groups, ["text_sha256", "salt"]).select(
        "doc_id", "keep_id", "group_size",
        (F.col("first") & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"), "text_sha256")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return find_equal_texts(read_table(spark, data_dir, "documents"))
