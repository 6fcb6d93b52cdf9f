"""Incremental customer loads with Structured Streaming.

Delivered CSV files land in a folder. The file source records in its
checkpoint which files each micro-batch took, so a stopped job resumes
exactly where it left off and no file is read twice. Every micro-batch is
written under its batch id with overwrite, so a batch that is replayed after
a crash replaces its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.plans.customers import classify, email_key, known_keys, parse_coordinate

# Every field of a delivered file is read as text.
DELIVERY_SCHEMA = "line_no string, first_name string, last_name string, email string, lat string, long string"


def incremental_customer_load(spark: SparkSession, landing_dir: str, known: DataFrame, out_dir: str,
                              checkpoint_location: str, file_name: Column | None = None,
                              max_files_per_trigger: int = 1, arrival_field: bool = False,
                              max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Load every delivered file in ``landing_dir`` once, oldest first.

    Writes under ``out_dir``: ``accepted`` (new keys with valid coordinates),
    ``quarantine`` (rows without a key or with invalid coordinates, with a
    reason) and ``processed_files`` (one row of counts per file), each
    partitioned by batch id. Returns all accepted rows loaded so far.
    ``file_name`` names the delivery a row came from; by default the file's name.
    A delivery arrives when its file is last changed, or, with ``arrival_field``,
    at the time in the last field of its lines.
    Each micro-batch takes ``max_files_per_trigger`` files, or, if given, files of
    ``max_bytes_per_trigger`` together, so that many small files take few batches.
    """
    limit = ("maxBytesPerTrigger", max_bytes_per_trigger) if max_bytes_per_trigger else ("maxFilesPerTrigger", max_files_per_trigger)
    name_col = file_name if file_name is not None else F.col("_metadata.file_name")
    arrival = F.col("received_at") if arrival_field else F.col("_metadata.file_modification_time")
    fields = [f.strip().split()[0] for f in DELIVERY_SCHEMA.split(",")]
    stream = (spark.readStream.schema(DELIVERY_SCHEMA + ", received_at timestamp" * arrival_field).option("header", True)
              .option(*limit).option("recursiveFileLookup", True)
              .csv(landing_dir)
              .select(*fields, name_col.alias("file_name"), arrival.alias("received_at")))
    keys = known_keys(known)

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = batch.withColumn("line_no", F.col("line_no").cast("bigint")).dropDuplicates(["file_name", "line_no"])
        lines = lines.select("*", email_key("email").alias("key"), parse_coordinate("lat", 90.0).alias("lat_v"),
                             parse_coordinate("long", 180.0).alias("long_v"))
        tagged = classify(lines, keys).cache()
        tagged.filter(F.col("status") == "accepted").select(
            "file_name", "line_no", F.col("key").alias("email"), F.col("lat_v").alias("lat"),
            F.col("long_v").alias("long"), "received_at"
        ).write.mode("overwrite").parquet(f"{out_dir}/accepted/batch_id={batch_id}")
        tagged.filter(F.col("status").isin("no_key", "bad_coords")).select(
            "file_name", "line_no", "email", "lat", "long", "reason"
        ).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
        tagged.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("status") == "accepted").alias("accepted"),
            F.count_if(F.col("status") == "known").alias("known"),
            F.count_if(F.col("status").isin("no_key", "bad_coords")).alias("quarantined"),
            F.first("received_at").alias("received_at"),
        ).withColumn("loaded_at", F.current_timestamp()).write.mode("overwrite").parquet(
            f"{out_dir}/processed_files/batch_id={batch_id}")
        tagged.unpersist()

    query = (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_location)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{out_dir}/accepted").drop("batch_id")
