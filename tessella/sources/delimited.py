"""Delimited text files whose columns are found by the names in each file's header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Columns of a file of trip stops and their types.
STOP_COLUMNS = {"trip_id": "bigint", "stop_seq": "int", "x": "double", "y": "double"}


def read_delimited(spark: SparkSession, path: str, columns: dict[str, str], separator: str = "\t") -> DataFrame:
    """All data lines below ``path``: ``line``, the ``columns`` as their types, and ``reason`` for lines that don't fit.

    Each file has a header with the names, in any order and perhaps among
    others. White space around names is ignored, their case is not. An empty
    field is null. ``reason`` is null for good lines.
    """
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"),
                                         F.split("value", f"[{separator}]", -1).alias("fields"))
    names = F.transform("fields", lambda field: F.trim(field))
    is_header = F.size(F.array_except(F.array(*map(F.lit, columns)), names)) == 0
    headers = lines.filter(is_header).groupBy("file").agg(F.first(names).alias("names"))
    placed = lines.filter(~is_header & (F.col("line") != "")).join(headers, "file", "left")

    def field(name: str) -> Column:
        return F.nullif(F.trim(F.get("fields", F.array_position("names", name).cast("int") - 1)), F.lit(""))

    values = placed.select("line", "names", "fields", *[field(n).alias(f"text_{n}") for n in columns],
                           *[field(n).try_cast(kind).alias(n) for n, kind in columns.items()])
    unread = [F.when(F.col(f"text_{n}").isNotNull() & F.col(n).isNull(), F.lit(f"{n} is not a number")) for n in columns]
    reason = F.coalesce(F.when(F.col("names").isNull(), F.lit("file without a header")),
                        F.when(F.size("fields") != F.size("names"), F.lit("wrong number of fields")), *unread)
    return values.select("line", *columns, reason.alias("reason"))


def stop_points(lines: DataFrame) -> DataFrame:
    """Good lines of stop files as WGS 84 points; lines without a point stay."""
    return lines.filter("reason is null").select(
        "trip_id", "stop_seq", "x", "y", (F.col("x").isNotNull() & F.col("y").isNotNull()).alias("has_point"), F.lit(4326).alias("srid"))


def read_stop_points(spark: SparkSession, path: str, bad_lines: str | None = None) -> DataFrame:
    """The trip stops in tab-separated files; lines that don't fit are stored in ``bad_lines`` with a reason."""
    lines = read_delimited(spark, path, STOP_COLUMNS)
    if bad_lines:
        lines.filter("reason is not null").select("line", "reason").write.parquet(bad_lines)
    return stop_points(lines)
