"""A reusable sub-flow with a user step: the step adds columns to every row
and any exception it raises turns that row into a rejected row with the
error text, instead of failing the job.

The step runs inside ``mapInPandas`` on Arrow batches, so it is a plain
Python function of one record (a dict) returning the new fields; Spark
partitions the rows and no record passes through the driver.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tessella.sources.tables import read_table


def apply_feature_step(df: DataFrame, step: Callable[[dict, dict], dict], new_fields: StructType,
                       params: dict | None = None) -> DataFrame:
    """Run ``step(record, params)`` once on every row.

    Returns the input columns, ``new_fields`` and ``error``: the fields are null
    where the step failed, and ``error`` is null where it did not.
    """
    params = dict(params or {})
    out_schema = StructType(list(df.schema.fields) + list(new_fields.fields) +
                            [StructField("error", StringType(), True)])
    names = [f.name for f in new_fields.fields]

    def run(batches):
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                try:
                    extra = step(dict(rec), params)
                    rows.append({**rec, **{n: extra.get(n) for n in names}, "error": None})
                except Exception as exc:  # the user step's failure becomes a rejected row
                    rows.append({**rec, **{n: None for n in names}, "error": f"{type(exc).__name__}: {exc}"})
            yield pd.DataFrame(rows, columns=[f.name for f in out_schema.fields])

    return df.mapInPandas(run, out_schema)


# Fields the file-property step adds.
FILE_FIELDS = StructType([StructField("stem", StringType()), StructField("folder", StringType()),
                          StructField("label", StringType())])


def file_properties(rec: dict, params: dict) -> dict:
    """The user step of the archive flow: derive a file's stem, folder and a
    label '<stem>_<size>'; links and unreadable sizes are errors."""
    if rec["kind"] == "link":
        raise ValueError(f"{rec['path']} is a symbolic link")
    folder, name = os.path.split(rec["path"])
    stem = name.split(".", 1)[0] if rec["kind"] == "file" else name
    size = rec.get("size_bytes")
    if rec["kind"] == "file" and (size is None or size != size):
        raise ValueError(f"{rec['path']} has no size")
    sep = params.get("separator", "_")
    label = f"{stem}{sep}{int(size)}" if rec["kind"] == "file" else stem
    return {"stem": stem, "folder": folder, "label": label}


def feature_callback(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The file-property sub-flow over the archive listing: every path gets a
    stem, folder and label; rows the step rejects carry the error. Returns
    both outcomes in one table with ``status`` PASSED or REJECTED."""
    files = read_table(spark, data_dir, "sheet_files")
    result = apply_feature_step(files, file_properties, FILE_FIELDS, {"separator": "_"})
    if out_dir:
        result.filter("error is not null").drop(*FILE_FIELDS.names).write.mode("overwrite").parquet(f"{out_dir}/rejected_paths")
    return result.select("path", "kind", "stem", "folder", "label",
                         F.when(F.col("error").isNull(), "PASSED").otherwise("REJECTED").alias("status"), "error")
