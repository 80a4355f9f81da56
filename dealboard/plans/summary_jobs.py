"""Reports over any span of dates, answered from stored daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealboard.functions.periods import DAY, period_bounds, range_bounds, stamp
from dealboard.operators.facts import period_bookings, stamped_bookings
from dealboard.operators.merchants import KINDS
from dealboard.operators.summaries import SUMMARIES, merge_summaries, summarize
from dealboard.plans import defaults, fact_jobs
from dealboard.plans.common import work_dir
from dealboard.plans.merchant_jobs import counted_bookings_sql
from dealboard.sources.fact_store import FactStore
from dealboard.sources.tables import Tables


def summary_store(spark: SparkSession, store_dir: str) -> FactStore:
    return FactStore(spark, store_dir, SUMMARIES)


def store_summaries(spark: SparkSession, tables_dir: str, store_dir: str, zone: str = defaults.ZONE) -> None:
    """Summarize every date of both booking logs; stored days that have no bookings now stay."""
    tables = Tables(spark, tables_dir)
    deals, reservations = (
        summarize(stamped_bookings(tables.bookings(kind), kind, DAY, zone), kind, tables) for kind in KINDS
    )
    summary_store(spark, store_dir).replace_range(deals.unionByName(reservations), None, None)


def refresh_summaries(spark: SparkSession, tables_dir: str, store_dir: str, day: str, zone: str = defaults.ZONE) -> None:
    """Summarize one date anew, and leave all others as they are stored."""
    tables = Tables(spark, tables_dir)
    lo, hi = period_bounds(day, DAY, zone)
    deals, reservations = (
        summarize(period_bookings(tables.bookings(kind), kind, lo, hi), kind, tables) for kind in KINDS
    )
    summary_store(spark, store_dir).replace_slice(deals.unionByName(reservations), stamp(day, DAY, zone))


def custom_period_report(
    spark: SparkSession,
    tables_dir: str,
    first: str | None = None,
    last: str | None = None,
    zone: str = defaults.ZONE,
    business_id: int | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Each merchant's bookings and distinct customers by place and offer, over any span of dates.

    With ``store_dir`` the answer comes from the summaries stored there and no booking is read; they
    must have been made for the same ``zone``. Without it, the summaries of all dates are stored first,
    in a new folder. ``None`` leaves a side of the span open.
    """
    if store_dir is None:
        store_dir = work_dir(spark, "booking-summaries", None)
        store_summaries(spark, tables_dir, store_dir, zone)
    summaries = summary_store(spark, store_dir).read_range(*range_bounds(first, last, DAY, zone))
    if business_id is not None:
        summaries = summaries.where(F.col("business_id") == F.lit(business_id))
    return merge_summaries(summaries)


# Exact figures that the estimates are compared with (DuckDB), over the whole booking log.
_COUNTED = counted_bookings_sql(fact_jobs.counted_day_stamp_sql(1000), fact_jobs.counted_day_stamp_sql(1))
EXACT_PERIOD_FIGURES_SQL = f"""
SELECT kind, business_id, place_id, offer_id, SUM(booked)::BIGINT AS booked, SUM(used)::BIGINT AS used,
       COUNT(DISTINCT user_id) AS user_booked,
       COUNT(DISTINCT COALESCE(user_id::VARCHAR, 'none')) FILTER (WHERE status = 'completed') AS user_used
FROM ({_COUNTED}) GROUP BY kind, business_id, place_id, offer_id
"""
