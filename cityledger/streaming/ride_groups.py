"""Live ride groups: five-minute pickup groups per known zone, kept current as trips arrive.

Trip files are read as a stream with a declared schema.  A stateful streaming
aggregate keeps (zone, bucket) counts and fare sums; no watermark is set,
because late trips, even days late, must still count in their own bucket.
Each micro-batch writes the groups it changed, labelled with the zone lookup,
to ``output_dir/batch_id=N``; rewriting that folder on a replay makes the
sink idempotent, and the checkpoint (offsets plus state) makes a restart
resume exactly where the last committed batch ended.  The current result is
the latest version of every group (``current_ride_groups``); a periodic
``snapshot_ride_groups`` keeps that read from growing with the number of
batches.

Scale notes: state holds one row per (zone, bucket) ever seen, which grows
with the time span, not with trip volume; use the RocksDB state store
(the library's session default).  The number of state partitions is fixed by
``spark.sql.shuffle.partitions`` when the checkpoint is created.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cityledger.functions.time import bucket_label, nearest_bucket
from cityledger.plans.taxi import AMOUNT, PICKUP_TS, PICKUP_ZONE, zone_names

# Stored schema of current-layout trip files.
TRIPS_SCHEMA = ("VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
                "passenger_count int, trip_distance double, RatecodeID int, store_and_fwd_flag string, "
                "PULocationID int, DOLocationID int, payment_type int, fare_amount double, extra double, "
                "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
                "total_amount double")


def start_live_ride_groups(spark: SparkSession, trips_source: str, zones: DataFrame, checkpoint_dir: str,
                           output_dir: str, seconds: int = 300, available_now: bool = False,
                           max_files_per_trigger: int | None = None,
                           processing_time: str = "1 minute") -> StreamingQuery:
    """Start the streaming job; returns the running query.

    ``trips_source`` is a folder (or glob) that trip Parquet files arrive in.
    With ``available_now`` the job consumes what is there and stops.
    """
    reader = spark.readStream.schema(TRIPS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    trips = reader.parquet(trips_source)
    groups = (trips.select(F.col(PICKUP_ZONE).alias("pickup_zone"),
                           nearest_bucket(PICKUP_TS, seconds).alias("bucket"), F.col(AMOUNT).alias("amount"))
              .groupBy("pickup_zone", "bucket")
              .agg(F.count(F.lit(1)).alias("total_trips"), F.sum("amount").alias("total_amount")))
    lookup = zone_names(zones)
    out = output_dir.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        known = batch.join(lookup, batch["pickup_zone"] == lookup["zone_id"], "inner")
        labelled = known.select(F.col("pickup_zone").cast("int").alias("pickup_zone"),
                                bucket_label("bucket", seconds).alias("bucket_label"), "borough", "zone",
                                "total_trips", "total_amount")
        labelled.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = (groups.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def _latest(versions: DataFrame) -> DataFrame:
    latest = versions.groupBy("pickup_zone", "bucket_label").agg(
        F.max_by(F.struct("borough", "zone", "total_trips", "total_amount"), "batch_id").alias("g"))
    return latest.select("pickup_zone", "bucket_label", "g.borough", "g.zone", "g.total_trips", "g.total_amount")


def _numbers_from(first: int) -> list[str]:
    """Glob patterns that match the decimal numbers from ``first`` on."""
    digits = str(first)
    larger = [f"{digits[:k]}[{int(digit) + 1}-9]{'[0-9]' * (len(digits) - k - 1)}"
              for k, digit in enumerate(digits) if digit != "9"]
    return [digits, *larger, "[0-9]" * (len(digits) + 1) + "*"]


def _versions(spark: SparkSession, output_dir: str, snapshot_dir: str | None) -> DataFrame:
    """All versions of the groups, or a snapshot's and those written since.

    The snapshot's last batch is read once more, so there is always a folder to
    read; its rows equal the snapshot's.
    """
    if snapshot_dir:
        snapshot = spark.read.parquet(snapshot_dir)
        through = snapshot.agg(F.max("batch_id")).first()[0]
        if through is not None:
            newer = f"{output_dir.rstrip('/')}/batch_id={{{','.join(_numbers_from(through))}}}"
            return snapshot.unionByName(spark.read.option("basePath", output_dir).parquet(newer))
    return spark.read.parquet(output_dir)


def current_ride_groups(spark: SparkSession, output_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """The latest version of every (zone, bucket) group written by the streaming job.

    With ``snapshot_dir`` (written by ``snapshot_ride_groups``) the batch folders
    before the snapshot are neither listed nor read.
    """
    return _latest(_versions(spark, output_dir, snapshot_dir))


def snapshot_ride_groups(spark: SparkSession, output_dir: str, snapshot_dir: str,
                         previous_snapshot: str | None = None) -> int | None:
    """Write the current groups, tagged with the last batch they include, to ``snapshot_dir``.

    Readers then merge the snapshot with newer batches only, so read cost stops
    growing with the number of batches.  ``snapshot_dir`` is replaced; pass a
    new folder each time and the previous one as ``previous_snapshot`` (the
    job never deletes batch folders or older snapshots).  Returns the batch id
    the snapshot runs through, or None when nothing was written yet.
    """
    versions = _versions(spark, output_dir, previous_snapshot)
    through = versions.agg(F.max("batch_id")).first()[0]
    if through is None:
        return None
    _latest(versions).withColumn("batch_id", F.lit(through)).write.mode("overwrite").parquet(snapshot_dir)
    return through


def run_live_ride_groups(spark: SparkSession, trips_source: str, zones: DataFrame, checkpoint_dir: str,
                         output_dir: str, seconds: int = 300,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume every trip file available now, then return the current groups."""
    query = start_live_ride_groups(spark, trips_source, zones, checkpoint_dir, output_dir, seconds,
                                   available_now=True, max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current_ride_groups(spark, output_dir)
