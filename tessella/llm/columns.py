"""Column expressions and table helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.session import checkpoint_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: A word is an unbroken run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is.

    ``lower`` is far faster than ``translate`` and agrees with it on text
    without multi-byte characters.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)) \
        .otherwise(F.translate(text, UPPER, UPPER.lower()))


def shuffle_width(spark: SparkSession) -> int:
    """The session's number of shuffle partitions: the salt count for hot groups."""
    return max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))


def settle(df: DataFrame) -> DataFrame:
    """Checkpoint rows that several later branches read, so that they are computed once.

    Goes to the shared folder of ``spark.checkpoint.dir``; meant for narrow
    rows (ids, sizes, digests), not for texts.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()
