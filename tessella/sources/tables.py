"""Access to the stored tables of a data folder (one Parquet table per name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan the Parquet table ``name`` stored in ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def deal_out(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows in four parts for each core, for work that takes long for each row: a file of a few MB would be one task."""
    return rows.repartition(4 * rows.sparkSession.sparkContext.defaultParallelism, *keys)
