"""Fact tables kept current while bookings stream in, with exact distinct users.

Spark cannot keep an exact distinct count in streaming state, so each
micro-batch adds to a *user-level state table* instead: per key, local day,
user and whether the booking fell in the day's uncounted last 999 ms, the
additive counts and whether the user completed a booking. These merge exactly
across batches.

1. The batch's user-level rows go to partitions of their own, one per day and
   batch id. Nothing that earlier batches wrote is read or rewritten.
2. The facts of the touched periods are rebuilt in the fact store from the
   state, whose rows are merged as they are read.

State writes therefore grow with the batch, never with the day or month. Late
bookings change only their own day and month. A batch replayed after a failure
overwrites its own partitions, so nothing is lost or counted twice; step 2 is a
pure function of the state. ``compact`` merges the partitions of finished
batches, day by day, so that reads stay cheap; run it between batches.

Batch ids belong to a checkpoint. State written under one checkpoint can't go on
under a new one, whose ids start again at 0; ``start`` refuses that.

Day-gap bookings (the last 999 ms of a day, for millisecond times) count in no
day but in their month, unless the day ends the month; the flag keeps both
rules exact.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from zoneinfo import ZoneInfo

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from dealboard.functions.periods import (
    DAY,
    MONTH,
    dates_between,
    day_start_of_date,
    epoch_seconds,
    local_date,
    month_first_day,
    month_last_day,
    stamp,
    stamp_of_date,
)
from dealboard.operators.facts import attach_province, place_provinces
from dealboard.operators.metrics import group_measures, keyed_bookings, merge_user_measures, user_measures
from dealboard.schemas import BookingKind
from dealboard.sources.fact_store import STAMP, FactStore, is_missing_path
from dealboard.sources.tables import Tables
from dealboard.streaming.ingest import booking_stream

GAP = "in_gap"
BATCH = "last_batch"


def state_schema(kind: BookingKind) -> StructType:
    longs = [*kind.key, "user_id", *kind.additive_measures]
    return StructType(
        [StructField(c, LongType(), True) for c in longs]
        + [
            StructField(GAP, BooleanType(), True),
            StructField("any_done", BooleanType(), True),
            StructField(BATCH, LongType(), True),
            StructField("created_at", LongType(), True),
        ]
    )


def day_tagged(bookings: DataFrame, kind: BookingKind, zone: str) -> DataFrame:
    """Keyed bookings with ``created_at`` replaced by their local day's stamp and an ``in_gap`` flag."""
    unit = kind.unit
    t = F.col("created_at")
    d = local_date(epoch_seconds(t, kind.millis), zone)
    day_stamp = stamp_of_date(d, DAY, zone)
    inside = t >= day_start_of_date(d, zone) * F.lit(unit)
    return (
        keyed_bookings(bookings.where(t.isNotNull()), kind)
        .withColumn("_day_stamp", day_stamp)
        .where(inside)
        .withColumn(GAP, t > F.col("_day_stamp") * F.lit(unit))
        .withColumn("created_at", F.col("_day_stamp"))
        .drop("_day_stamp")
    )


class BatchStore(FactStore):
    """A store whose days are split further, by the batch that wrote the rows."""

    def write_batch(self, rows: DataFrame) -> None:
        """Put a batch's rows in partitions of their own, replacing those of an earlier try."""
        (
            rows.select(*self.columns)
            .repartitionByRange(STAMP, *self.spread)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(STAMP, BATCH)
            .parquet(self.path)
        )

    def batch_stamps(self, batch_id: int) -> list[int]:
        """The days that a batch has rows of."""
        rows = self.read().where(F.col(BATCH) == F.lit(batch_id)).select(STAMP).distinct()
        return sorted(r[0] for r in rows.collect())

    def _swap_in(self, rows: DataFrame, stamps: Iterable[int] | None) -> None:
        """Replace whole days, with the partitions of all their batches."""
        for s in stamps or ():
            self._delete(f"{self.path}/{STAMP}={int(s)}")
        self.write_batch(rows)


class StreamingFacts:
    """Keeps a fact store of one booking kind and grain current from micro-batches."""

    def __init__(
        self, spark: SparkSession, tables: Tables, kind: BookingKind, grain: str, zone: str, store_path: str,
        state_path: str,
    ):
        self.spark = spark
        self.tables = tables
        self.kind = kind
        self.grain = grain
        self.zone = zone
        self.store = FactStore(spark, store_path, kind.fact_schema)
        self.state = BatchStore(spark, state_path, state_schema(kind), spread=("business_id", "user_id"))

    def _level1(self, tagged: DataFrame) -> DataFrame:
        """Per key, day, user and gap flag: the additive counts and ``any_done``."""
        return user_measures(tagged, self.kind, extra_keys=(GAP,))

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self.state.recover()
        self.store.recover()
        tagged = day_tagged(batch, self.kind, self.zone)
        self.state.write_batch(self._level1(tagged).withColumn(BATCH, F.lit(batch_id).cast("long")))
        touched = self.state.batch_stamps(batch_id)
        if touched:
            self.rebuild(touched)
            self.store.release_staging()

    def compact(self) -> list[int]:
        """Merge the batches of each day that has several finished ones; return these days.

        The latest batch stays apart, as it may be replayed.
        """
        self.state.recover()
        rows = self.state.read()
        latest = rows.agg(F.max(BATCH)).first()[0]
        if latest is None:
            return []
        finished = rows.where(F.col(BATCH) < F.lit(latest))
        several = finished.groupBy(STAMP).agg(F.count_distinct(BATCH).alias("n")).where("n > 1")
        days = sorted(r[0] for r in several.collect())
        if days:
            stored = self.state.read_stamps(days)
            merged = merge_user_measures(stored.where(F.col(BATCH) < F.lit(latest)), self.kind, extra_keys=(GAP,))
            kept = stored.where(F.col(BATCH) == F.lit(latest))
            self.state.overwrite_stamps(merged.withColumn(BATCH, F.lit(latest - 1).cast("long")).unionByName(kept), days)
            self.state.release_staging()
        return days

    def rebuild(self, day_stamps: list[int]) -> None:
        """Rewrite the facts of the periods holding ``day_stamps`` from the user-level state."""
        if self.grain == DAY:
            level1 = self.state.read_stamps(day_stamps).where(~F.col(GAP))
            period_stamps = day_stamps
        else:
            level1, period_stamps = self._month_rows(day_stamps)
        lookup = place_provinces(self.tables.places(), self.tables.provinces())
        facts = attach_province(group_measures(merge_user_measures(level1, self.kind), self.kind), lookup, self.kind)
        self.store.overwrite_stamps(facts, period_stamps)

    def _month_rows(self, day_stamps: list[int]) -> tuple[DataFrame, list[int]]:
        """State rows of every day of the touched months, stamped with their month's stamp."""
        tz = ZoneInfo(self.zone)
        months = sorted({month_first_day(dt.datetime.fromtimestamp(s, tz).date()) for s in day_stamps})
        days = [stamp(d, DAY, self.zone) for m in months for d in dates_between(m, month_last_day(m))]
        last_days = [stamp(month_last_day(m), DAY, self.zone) for m in months]
        rows = (
            self.state.read_stamps(days)
            .where(~(F.col(GAP) & F.col("created_at").isin(last_days)))
            .withColumn("created_at", stamp_of_date(local_date(F.col("created_at"), self.zone), MONTH, self.zone))
        )
        return rows, [stamp(m, MONTH, self.zone) for m in months]

    def _has_started(self, checkpoint_dir: str) -> bool:
        try:
            self.spark.read.text(f"{checkpoint_dir}/offsets")
        except AnalysisException as err:
            if not is_missing_path(err):
                raise
            return False
        return True

    def start(
        self,
        source: str,
        checkpoint_dir: str,
        available_now: bool = True,
        processing_time: str | None = None,
        max_files_per_trigger: int | None = None,
    ) -> StreamingQuery:
        if not self._has_started(checkpoint_dir) and not self.state.read().isEmpty():
            raise ValueError(f"{self.state.path} belongs to another checkpoint; start with new state and facts")
        writer = (
            booking_stream(self.spark, source, self.kind, max_files_per_trigger)
            .writeStream.foreachBatch(self.update)
            .option("checkpointLocation", checkpoint_dir)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime=processing_time or "1 minute"
        )
        return writer.start()
