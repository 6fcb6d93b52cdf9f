"""The corpus pipeline: from raw documents to packed training sequences.

Toxic documents go, exact and near duplicates go but for one of each group,
the rest is mixed to the target weights of its sources, and the mix is packed
into windows. Each stage reads all that the one before kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.llm.content_sort import find_equal_texts, text_digest
from tessella.llm.mixing import mixed_documents
from tessella.llm.near_duplicates import find_near_duplicates
from tessella.llm.packing import pack_documents
from tessella.llm.toxicity import known_labels, score_toxicity
from tessella.session import checkpoint_dir
from tessella.sources.tables import read_table


def with_document(docs: DataFrame) -> DataFrame:
    """The columns that operators read, and the whole row beside them, so that no other column can clash."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not predicted to be toxic, by a model of the stored labels."""
    return score_toxicity(with_document(docs), known_labels(spark, sf_dir)).filter("predicted = 0").select("document.*")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, compared without the case of A-Z; of rows with the same id too, any one."""
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit("\0")).alias("id_key")
    kept = find_equal_texts(docs).filter("kept").select(key, "text_sha256")
    return with_document(docs).select(key, text_digest(F.col("text")).alias("text_sha256"), "document") \
        .join(kept, ["id_key", "text_sha256"]).dropDuplicates(["id_key", "text_sha256"]).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    dropped = find_near_duplicates(docs).filter("not kept").select(F.col("doc_id").alias("dropped"), "text_hash")
    digest = F.xxhash64(F.coalesce("text", F.lit("")))
    return with_document(docs).withColumn("digest", digest) \
        .join(dropped, F.col("doc_id").eqNullSafe(F.col("dropped")) & (F.col("digest") == F.col("text_hash")), "left_anti") \
        .select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The stretches of text that a mix to the target weights takes, repeats as rows of their own."""
    return mixed_documents(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of the mix in windows of 4,096 tokens."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; what each returns is kept as Parquet in the shared checkpoint folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
