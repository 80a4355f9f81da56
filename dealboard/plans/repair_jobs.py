"""Mending stored daily facts that disagree with the bookings, and booking logs with repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealboard.functions.periods import DAY, dates_between, stamp
from dealboard.operators.checks import wrong_slices
from dealboard.operators.facts import build_range_facts
from dealboard.operators.repeats import inflation, monthly_totals
from dealboard.plans import defaults, fact_jobs
from dealboard.plans.common import daily_store, work_dir
from dealboard.plans.merchant_jobs import counted_bookings_sql
from dealboard.schemas import DEAL_KIND, RESERVATION_KIND
from dealboard.sources.tables import Tables


def fact_store_repair(
    spark: SparkSession,
    tables_dir: str,
    first: str = defaults.REPAIR_FIRST,
    last: str = defaults.REPAIR_LAST,
    zone: str = defaults.ZONE,
    store_root: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Replace every business-day whose stored facts differ from what the bookings give now.

    Returns one row per wrong slice with its figures before the repair; they are also kept in
    ``out_dir``. Right slices and other days keep their stored rows. ``store_root`` holds the stores
    ``deal_daily`` and ``reservation_daily``. After a stop, a second run first finishes what the
    first had begun to replace, then mends the rest.
    """
    tables = Tables(spark, tables_dir)
    folder = work_dir(spark, "fact-repair", out_dir)
    stamps = [stamp(d, DAY, zone) for d in dates_between(first, last)]
    for kind in (DEAL_KIND, RESERVATION_KIND):
        store = daily_store(spark, tables, kind, store_root and f"{store_root}/{kind.name}_daily")
        store.recover()
        fresh = store.materialize(build_range_facts(tables, kind, first, last, DAY, zone))
        wrong = wrong_slices(store.read_stamps(stamps), fresh).select(F.lit(kind.name).alias("kind"), "*")
        wrong.write.mode("overwrite").parquet(f"{folder}/{kind.name}")
        store.merge_slices(fresh, spark.read.parquet(f"{folder}/{kind.name}"))
        store.release_staging()
    return spark.read.parquet(*(f"{folder}/{kind.name}" for kind in (DEAL_KIND, RESERVATION_KIND)))


def repeated_booking_correction(
    spark: SparkSession, tables_dir: str, zone: str = defaults.ZONE, out_dir: str | None = None
) -> DataFrame:
    """Write both booking logs without repeated rows, and return what the repeats added to monthly figures.

    Rows are repeats if they agree in every column. The clean logs go to ``out_dir`` under their tables'
    names, and the given ones stay as they are. Returns one row per kind, business and month that lost
    counted rows, so a run on clean logs returns none.
    """
    tables, clean = Tables(spark, tables_dir), Tables(spark, work_dir(spark, "clean-bookings", out_dir))
    found = []
    for kind in (DEAL_KIND, RESERVATION_KIND):
        tables.bookings(kind).distinct().write.parquet(clean.path(kind.booking_table))
        before, after = (monthly_totals(t.bookings(kind), kind, tables, zone) for t in (tables, clean))
        found.append(inflation(before, after).select(F.lit(kind.name).alias("kind"), "*"))
    return found[0].unionByName(found[1])


# Reference SQL (DuckDB): the monthly figures of the logs as they are, less those of their distinct rows.
_MONTH_STAMPS = (fact_jobs.counted_month_stamp_sql(1000), fact_jobs.counted_month_stamp_sql(1))
_DISTINCT_LOGS = [f"(SELECT DISTINCT * FROM {kind.booking_table})" for kind in (DEAL_KIND, RESERVATION_KIND)]
_SUMS = "SELECT kind, business_id, st, COUNT(*) AS n, SUM(booked)::BIGINT AS booked, SUM(used)::BIGINT AS used"
REPEATED_BOOKINGS_SQL = f"""
WITH b AS ({_SUMS} FROM ({counted_bookings_sql(*_MONTH_STAMPS)}) GROUP BY ALL),
a AS ({_SUMS} FROM ({counted_bookings_sql(*_MONTH_STAMPS, *_DISTINCT_LOGS)}) GROUP BY ALL)
SELECT kind, business_id, st AS created_at, b.n - a.n AS repeats, b.booked AS booked_before,
       a.booked AS booked_after, b.used AS used_before, a.used AS used_after
FROM b JOIN a USING (kind, business_id, st) WHERE a.n < b.n
"""
