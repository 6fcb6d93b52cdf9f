"""Sorted shards: a table put in order across partitions, stored so that its borders stay put."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.llm.columns import settle


def sorted_shards(df: DataFrame, *keys: str) -> DataFrame:
    """Sort ``df`` by ``keys`` over all partitions and add ``shard``, the number of the row's partition.

    Spark samples the splitters. The rows are checkpointed, so every later pass
    meets the same shards, also after the loss of an executor. Narrow rows only.
    """
    return settle(df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("shard", F.spark_partition_id()))
