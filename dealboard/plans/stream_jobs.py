"""Streaming jobs: booking ingest and facts kept current as bookings arrive.

Each job here runs its stream with an available-now trigger over the booking
files present in ``tables_dir`` and returns the final table. In production the
same classes run with a processing-time trigger over a landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealboard.functions.periods import DAY, MONTH
from dealboard.plans import defaults, fact_jobs, load_jobs
from dealboard.plans.common import work_dir
from dealboard.schemas import DEAL_KIND, RESERVATION_KIND, BookingKind
from dealboard.sources.tables import Tables
from dealboard.streaming.facts import StreamingFacts
from dealboard.streaming.ingest import ingested_bookings, start_ingest


def booking_files(tables: Tables, kind: BookingKind) -> str:
    """Glob naming the booking files; a glob lets one file or a folder of files stream."""
    return f"{tables.path(kind.booking_table)}*"


def run_ingest(spark: SparkSession, tables_dir: str, kind: BookingKind, run_dir: str | None) -> DataFrame:
    root = work_dir(spark, f"{kind.name}-ingest", run_dir)
    query = start_ingest(
        spark, booking_files(Tables(spark, tables_dir), kind), kind, f"{root}/bookings", f"{root}/checkpoint"
    )
    query.awaitTermination()
    return ingested_bookings(spark, f"{root}/bookings", kind)


def streaming_deal_booking_ingest(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Ingest deal booking files as a stream, quarantining invalid rows."""
    return run_ingest(spark, tables_dir, DEAL_KIND, run_dir)


def streaming_reservation_booking_ingest(
    spark: SparkSession, tables_dir: str, run_dir: str | None = None
) -> DataFrame:
    """Ingest reservation booking files as a stream, quarantining invalid rows."""
    return run_ingest(spark, tables_dir, RESERVATION_KIND, run_dir)


def run_streaming_facts(
    spark: SparkSession, tables_dir: str, kind: BookingKind, grain: str, zone: str, run_dir: str | None
) -> DataFrame:
    root = work_dir(spark, f"{kind.name}-{grain}-stream", run_dir)
    tables = Tables(spark, tables_dir)
    job = StreamingFacts(spark, tables, kind, grain, zone, f"{root}/facts", f"{root}/user_state")
    job.start(booking_files(tables, kind), f"{root}/checkpoint").awaitTermination()
    return job.store.read()


def streaming_daily_deal_fact(
    spark: SparkSession, tables_dir: str, zone: str = defaults.ZONE, run_dir: str | None = None
) -> DataFrame:
    """Daily deal facts of all businesses kept current from a booking stream."""
    return run_streaming_facts(spark, tables_dir, DEAL_KIND, DAY, zone, run_dir)


def streaming_daily_reservation_fact(
    spark: SparkSession, tables_dir: str, zone: str = defaults.ZONE, run_dir: str | None = None
) -> DataFrame:
    """Daily reservation facts of all businesses kept current from a booking stream."""
    return run_streaming_facts(spark, tables_dir, RESERVATION_KIND, DAY, zone, run_dir)


def streaming_monthly_deal_fact(
    spark: SparkSession, tables_dir: str, zone: str = defaults.ZONE, run_dir: str | None = None
) -> DataFrame:
    """Monthly deal facts with exact monthly distinct users, kept current from a stream."""
    return run_streaming_facts(spark, tables_dir, DEAL_KIND, MONTH, zone, run_dir)


def streaming_monthly_reservation_fact(
    spark: SparkSession, tables_dir: str, zone: str = defaults.ZONE, run_dir: str | None = None
) -> DataFrame:
    """Monthly reservation facts with exact monthly distinct users, kept current from a stream."""
    return run_streaming_facts(spark, tables_dir, RESERVATION_KIND, MONTH, zone, run_dir)


# Reference SQL (DuckDB): once all files are in, each streaming job's table
# equals these batch results over the whole booking log.

INGESTED_DEAL_BOOKINGS_SQL = load_jobs.VALID_DEAL_BOOKINGS_SQL
INGESTED_RESERVATION_BOOKINGS_SQL = load_jobs.VALID_RESERVATION_BOOKINGS_SQL
STREAMED_DAILY_DEAL_FACTS_SQL = fact_jobs.DEAL_DAY_BACKFILL_SQL
STREAMED_DAILY_RESERVATION_FACTS_SQL = fact_jobs.RESERVATION_DAY_BACKFILL_SQL
STREAMED_MONTHLY_DEAL_FACTS_SQL = fact_jobs.deal_facts_sql(fact_jobs.counted_month_stamp_sql(1000))
STREAMED_MONTHLY_RESERVATION_FACTS_SQL = fact_jobs.reservation_facts_sql(fact_jobs.counted_month_stamp_sql(1))
