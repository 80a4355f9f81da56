"""Streaming ingest of booking files as they arrive.

Each micro-batch is split like a batch load (see ``dealboard.sources.loads``)
and written to ``<out>/outcome=<valid|quarantined>/batch_id=<n>/`` with dynamic
partition overwrite. The stream's checkpoint records which files each batch
read, and a batch that is replayed after a failure rewrites exactly its own
partitions, so restarts neither lose nor repeat rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dealboard.schemas import BookingKind
from dealboard.sources.loads import read_bookings, read_quarantine, tag_outcome


def booking_stream(
    spark: SparkSession, source: str, kind: BookingKind, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Booking files under ``source`` (a folder or a glob) as a stream, with the declared schema."""
    reader = spark.readStream.schema(kind.booking_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def ingest_batch(batch: DataFrame, batch_id: int, kind: BookingKind, out_dir: str) -> None:
    """Write one micro-batch; running it again for the same id leaves the same files."""
    (
        tag_outcome(batch, kind)
        .withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("outcome", "batch_id")
        .parquet(out_dir)
    )


def start_ingest(
    spark: SparkSession,
    source: str,
    kind: BookingKind,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops once all present files are in."""
    writer = (
        booking_stream(spark, source, kind, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, i: ingest_batch(df, i, kind, out_dir))
        .option("checkpointLocation", checkpoint_dir)
        .queryName(f"{kind.name}_booking_ingest_{abs(hash(out_dir)) % 10**8}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute"
    )
    return writer.start()


def ingested_bookings(spark: SparkSession, out_dir: str, kind: BookingKind) -> DataFrame:
    return read_bookings(spark, out_dir, kind)


def ingested_quarantine(spark: SparkSession, out_dir: str, kind: BookingKind) -> DataFrame:
    return read_quarantine(spark, out_dir, kind)
