"""Fact-building jobs: one period, a backfilled range, and the ways to store them.

Every job reads the deployment's tables from ``tables_dir`` and keeps facts in
a partitioned store (see ``FactStore``). The daily store starts from the
deployment's stored daily facts unless an existing store folder is given. Each
job returns what it leaves behind: the refreshed slice, the rebuilt periods or
the whole store afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealboard.functions.periods import DAY, MONTH, period_bounds, range_bounds, stamp
from dealboard.operators.facts import build_period_facts, build_range_facts, touched_slices
from dealboard.plans import defaults
from dealboard.plans.common import daily_store, monthly_store
from dealboard.schemas import DEAL_KIND, RESERVATION_KIND, BookingKind
from dealboard.sources.tables import Tables


def refresh_period(
    spark: SparkSession,
    tables_dir: str,
    kind: BookingKind,
    grain: str,
    day: str,
    zone: str,
    business_id: int | None,
    store_dir: str | None,
) -> DataFrame:
    """Build one period's facts and replace its slice; return the slice as stored."""
    tables = Tables(spark, tables_dir)
    store = (
        daily_store(spark, tables, kind, store_dir)
        if grain == DAY
        else monthly_store(spark, kind, store_dir)
    )
    s = stamp(day, grain, zone)
    facts = build_period_facts(tables, kind, day, grain, zone, business_id)
    store.replace_slice(facts, s, business_id)
    out = store.read_stamp(s)
    if business_id is not None:
        out = out.where(F.col("business_id") == F.lit(business_id))
    return out


def daily_deal_fact(
    spark: SparkSession,
    tables_dir: str,
    day: str = defaults.REPORT_DATE,
    zone: str = defaults.ZONE,
    business_id: int | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """One day's deal facts per business, place and deal, replacing that day's slice."""
    return refresh_period(spark, tables_dir, DEAL_KIND, DAY, day, zone, business_id, store_dir)


def monthly_deal_fact(
    spark: SparkSession,
    tables_dir: str,
    month: str = defaults.REPORT_MONTH,
    zone: str = defaults.ZONE,
    store_dir: str | None = None,
) -> DataFrame:
    """One month's deal facts for all businesses, counted from bookings, replacing the month."""
    return refresh_period(spark, tables_dir, DEAL_KIND, MONTH, month, zone, None, store_dir)


def daily_reservation_fact(
    spark: SparkSession,
    tables_dir: str,
    day: str = defaults.REPORT_DATE,
    zone: str = defaults.ZONE,
    business_id: int | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """One day's reservation facts, replacing that day's slice of the daily store."""
    return refresh_period(
        spark, tables_dir, RESERVATION_KIND, DAY, day, zone, business_id, store_dir
    )


def monthly_reservation_fact(
    spark: SparkSession,
    tables_dir: str,
    month: str = defaults.REPORT_MONTH,
    zone: str = defaults.ZONE,
    store_dir: str | None = None,
) -> DataFrame:
    """One month's reservation facts for all businesses, replacing the month."""
    return refresh_period(spark, tables_dir, RESERVATION_KIND, MONTH, month, zone, None, store_dir)


def backfill(
    spark: SparkSession,
    tables_dir: str,
    kind: BookingKind,
    first: str | None,
    last: str | None,
    grain: str,
    zone: str,
    store_dir: str | None,
) -> DataFrame:
    """Rebuild every period of a range in one job and overwrite those periods in the store."""
    tables = Tables(spark, tables_dir)
    store = monthly_store(spark, kind, store_dir) if grain == MONTH else daily_store(
        spark, tables, kind, store_dir
    )
    lo, hi = range_bounds(first, last, grain, zone)
    built = store.replace_range(build_range_facts(tables, kind, first, last, grain, zone), lo, hi)
    return store.read_stamps(built)


def deal_fact_backfill(
    spark: SparkSession,
    tables_dir: str,
    first: str | None = None,
    last: str | None = None,
    grain: str = DAY,
    zone: str = defaults.ZONE,
    store_dir: str | None = None,
) -> DataFrame:
    """Deal facts of every day (or month) of a range, all businesses, in one job.

    With no range the whole booking log is rebuilt.
    """
    return backfill(spark, tables_dir, DEAL_KIND, first, last, grain, zone, store_dir)


def reservation_fact_backfill(
    spark: SparkSession,
    tables_dir: str,
    first: str | None = None,
    last: str | None = None,
    grain: str = DAY,
    zone: str = defaults.ZONE,
    store_dir: str | None = None,
) -> DataFrame:
    """Reservation facts of every day (or month) of a range, all businesses, in one job."""
    return backfill(spark, tables_dir, RESERVATION_KIND, first, last, grain, zone, store_dir)


def replace_slice(
    spark: SparkSession,
    tables_dir: str,
    kind: BookingKind,
    day: str,
    zone: str,
    business_id: int,
    store_dir: str | None,
) -> DataFrame:
    tables = Tables(spark, tables_dir)
    store = daily_store(spark, tables, kind, store_dir)
    facts = build_period_facts(tables, kind, day, DAY, zone, business_id)
    store.replace_slice(facts, stamp(day, DAY, zone), business_id)
    return store.read()


def fact_replace_slice(
    spark: SparkSession,
    tables_dir: str,
    day: str = defaults.REPORT_DATE,
    zone: str = defaults.ZONE,
    business_id: int = defaults.BUSINESS_ID,
    store_dir: str | None = None,
) -> DataFrame:
    """Replace one business's deal facts of one day; return the whole store afterwards."""
    return replace_slice(spark, tables_dir, DEAL_KIND, day, zone, business_id, store_dir)


def reservation_fact_replace_slice(
    spark: SparkSession,
    tables_dir: str,
    day: str = defaults.REPORT_DATE,
    zone: str = defaults.ZONE,
    business_id: int = defaults.BUSINESS_ID,
    store_dir: str | None = None,
) -> DataFrame:
    """Replace one business's reservation facts of one day; return the whole store afterwards."""
    return replace_slice(spark, tables_dir, RESERVATION_KIND, day, zone, business_id, store_dir)


def fact_append(
    spark: SparkSession,
    tables_dir: str,
    day: str = defaults.REPORT_DATE,
    zone: str = defaults.ZONE,
    business_id: int | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Append one day's freshly built deal facts to the store without removing anything."""
    tables = Tables(spark, tables_dir)
    store = daily_store(spark, tables, DEAL_KIND, store_dir)
    store.append(build_period_facts(tables, DEAL_KIND, day, DAY, zone, business_id))
    return store.read()


def daily_fact_refresh_restart(
    spark: SparkSession,
    tables_dir: str,
    day: str = defaults.REPORT_DATE,
    zone: str = defaults.ZONE,
    store_dir: str | None = None,
) -> DataFrame:
    """Rerun a possibly interrupted all-business daily refresh of deal facts.

    The day's whole partition is rewritten at once, so rows left at the stamp by
    an earlier, stopped run (partial or repeated) never survive, and running it
    again after a stop at any point ends in the same store.
    """
    tables = Tables(spark, tables_dir)
    store = daily_store(spark, tables, DEAL_KIND, store_dir)
    store.replace_slice(build_period_facts(tables, DEAL_KIND, day, DAY, zone), stamp(day, DAY, zone))
    return store.read()


def incremental_fact_refresh(
    spark: SparkSession,
    tables_dir: str,
    first: str | None = None,
    last: str | None = None,
    zone: str = defaults.ZONE,
    store_dir: str | None = None,
) -> DataFrame:
    """Upsert the deal facts of exactly those business-days the booking log touches.

    Untouched slices keep their stored rows, even at a touched stamp; a touched
    slice whose groups all drop out ends empty. With no range the whole log is
    considered.
    """
    tables = Tables(spark, tables_dir)
    store = daily_store(spark, tables, DEAL_KIND, store_dir)
    touched = touched_slices(tables, DEAL_KIND, first, last, DAY, zone)
    store.merge_slices(build_range_facts(tables, DEAL_KIND, first, last, DAY, zone), touched)
    return store.read()


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return with their default
# parameters. It is written as two aggregates and a join, a different form from
# the Spark plan, so that comparing the two is an independent check.
# ----------------------------------------------------------------------------


def utc_day_stamp_sql(seconds: str) -> str:
    return f"(CAST(floor({seconds} / 86400.0) AS BIGINT) + 1) * 86400 - 1"


def utc_month_stamp_sql(seconds: str) -> str:
    d = f"(DATE '1970-01-01' + CAST(floor({seconds} / 86400.0) AS INTEGER))"
    return f"(CAST(last_day({d}) - DATE '1970-01-01' AS BIGINT) * 86400 + 86399)"


def deal_facts_sql(stamp_sql: str, where: str = "TRUE") -> str:
    """Deal facts over bookings whose stamp is ``stamp_sql`` (NULL when not counted)."""
    return f"""
WITH b AS (
  SELECT *, {stamp_sql} AS st FROM dim_3_booked_deal
  WHERE business_id IS NOT NULL AND place_id IS NOT NULL AND deal_id IS NOT NULL AND ({where})
), c AS (SELECT * FROM b WHERE st IS NOT NULL),
books AS (
  SELECT business_id, place_id, deal_id, st, COUNT(id) AS booked,
         COUNT(*) FILTER (WHERE status = 'completed') AS used,
         COUNT(DISTINCT user_id) AS user_booked
  FROM c GROUP BY business_id, place_id, deal_id, st
), uses AS (
  SELECT business_id, place_id, deal_id, st, COUNT(*) AS user_used
  FROM (SELECT DISTINCT business_id, place_id, deal_id, st, user_id FROM c WHERE status = 'completed')
  GROUP BY business_id, place_id, deal_id, st
)
SELECT k.business_id, k.place_id, CAST(p.province_id AS BIGINT) AS province_id, k.deal_id,
       CAST(k.booked AS BIGINT) AS booked, CAST(k.used AS BIGINT) AS used,
       CAST(k.user_booked AS BIGINT) AS user_booked,
       CAST(COALESCE(u.user_used, 0) AS BIGINT) AS user_used, CAST(k.st AS BIGINT) AS created_at
FROM books k
LEFT JOIN uses u ON u.business_id = k.business_id AND u.place_id = k.place_id
                AND u.deal_id = k.deal_id AND u.st = k.st
JOIN dim_2_province_place p ON p.id = k.place_id
JOIN dim_province v ON v.id = p.province_id
"""


def reservation_facts_sql(stamp_sql: str, where: str = "TRUE") -> str:
    """Reservation facts over bookings whose stamp is ``stamp_sql`` (NULL when not counted)."""
    return f"""
WITH b AS (
  SELECT *, {stamp_sql} AS st FROM dim_3_booked_reservation
  WHERE business_id IS NOT NULL AND place_id IS NOT NULL AND deal_reservation_id IS NOT NULL
    AND ({where})
), c AS (SELECT * FROM b WHERE st IS NOT NULL),
books AS (
  SELECT business_id, place_id, deal_reservation_id, st,
         COUNT(reservation_code) AS booked,
         COUNT(*) FILTER (WHERE reservation_code IS NOT NULL AND status = 'completed') AS used,
         COUNT(*) FILTER (WHERE status = 'pending') AS amount_of_pending,
         COUNT(*) FILTER (WHERE status = 'canceled') AS amount_of_canceled,
         COUNT(*) FILTER (WHERE status = 'rejected') AS amount_of_rejected,
         COUNT(*) FILTER (WHERE status = 'accepted') AS amount_of_accepted,
         COUNT(*) FILTER (WHERE status = 'completed') AS amount_of_completed,
         COUNT(DISTINCT user_id) AS user_booked
  FROM c GROUP BY business_id, place_id, deal_reservation_id, st
), uses AS (
  SELECT business_id, place_id, deal_reservation_id, st, COUNT(*) AS user_used
  FROM (SELECT DISTINCT business_id, place_id, deal_reservation_id, st, user_id
        FROM c WHERE status = 'completed')
  GROUP BY business_id, place_id, deal_reservation_id, st
)
SELECT k.business_id, k.place_id, k.deal_reservation_id, CAST(p.province_id AS BIGINT) AS province_id,
       CAST(k.booked AS BIGINT) AS booked, CAST(k.used AS BIGINT) AS used,
       CAST(k.amount_of_pending AS BIGINT) AS amount_of_pending,
       CAST(k.amount_of_canceled AS BIGINT) AS amount_of_canceled,
       CAST(k.amount_of_rejected AS BIGINT) AS amount_of_rejected,
       CAST(k.amount_of_accepted AS BIGINT) AS amount_of_accepted,
       CAST(k.amount_of_completed AS BIGINT) AS amount_of_completed,
       CAST(k.user_booked AS BIGINT) AS user_booked,
       CAST(COALESCE(u.user_used, 0) AS BIGINT) AS user_used, CAST(k.st AS BIGINT) AS created_at
FROM books k
LEFT JOIN uses u ON u.business_id = k.business_id AND u.place_id = k.place_id
                AND u.deal_reservation_id = k.deal_reservation_id AND u.st = k.st
JOIN dim_2_province_place p ON p.id = k.place_id
JOIN dim_province v ON v.id = p.province_id
"""


def period_stamp_sql(lo: int, hi: int, unit: int) -> str:
    return f"CASE WHEN created_at BETWEEN {lo * unit} AND {hi * unit} THEN {hi} END"


def counted_day_stamp_sql(unit: int) -> str:
    s = utc_day_stamp_sql(f"created_at / {float(unit)}")
    return f"CASE WHEN created_at <= ({s}) * {unit} THEN {s} END"


def counted_month_stamp_sql(unit: int) -> str:
    s = utc_month_stamp_sql(f"created_at / {float(unit)}")
    return f"CASE WHEN created_at <= ({s}) * {unit} THEN {s} END"


_DAY_LO, _DAY_HI = period_bounds(defaults.REPORT_DATE, DAY, "UTC")
_MONTH_LO, _MONTH_HI = period_bounds(defaults.REPORT_MONTH, MONTH, "UTC")

DAILY_DEAL_FACTS_SQL = deal_facts_sql(period_stamp_sql(_DAY_LO, _DAY_HI, 1000))
MONTHLY_DEAL_FACTS_SQL = deal_facts_sql(period_stamp_sql(_MONTH_LO, _MONTH_HI, 1000))
DAILY_RESERVATION_FACTS_SQL = reservation_facts_sql(period_stamp_sql(_DAY_LO, _DAY_HI, 1))
MONTHLY_RESERVATION_FACTS_SQL = reservation_facts_sql(period_stamp_sql(_MONTH_LO, _MONTH_HI, 1))
DEAL_DAY_BACKFILL_SQL = deal_facts_sql(counted_day_stamp_sql(1000))
RESERVATION_DAY_BACKFILL_SQL = reservation_facts_sql(counted_day_stamp_sql(1))

_DEAL_COLS = ", ".join(DEAL_KIND.fact_columns)
_RES_COLS = ", ".join(RESERVATION_KIND.fact_columns)

DEAL_STORE_AFTER_SLICE_REPLACE_SQL = f"""
SELECT {_DEAL_COLS} FROM fact_deal_daily_report
WHERE NOT (business_id IS NOT DISTINCT FROM {defaults.BUSINESS_ID} AND created_at = {_DAY_HI})
UNION ALL
SELECT {_DEAL_COLS} FROM ({deal_facts_sql(period_stamp_sql(_DAY_LO, _DAY_HI, 1000),
                                          f"business_id = {defaults.BUSINESS_ID}")})
"""

RESERVATION_STORE_AFTER_SLICE_REPLACE_SQL = f"""
SELECT {_RES_COLS} FROM fact_reservation_daily_report
WHERE NOT (business_id IS NOT DISTINCT FROM {defaults.BUSINESS_ID} AND created_at = {_DAY_HI})
UNION ALL
SELECT {_RES_COLS} FROM ({reservation_facts_sql(period_stamp_sql(_DAY_LO, _DAY_HI, 1),
                                                f"business_id = {defaults.BUSINESS_ID}")})
"""

DEAL_STORE_AFTER_APPEND_SQL = f"""
SELECT {_DEAL_COLS} FROM fact_deal_daily_report
UNION ALL
SELECT {_DEAL_COLS} FROM ({DAILY_DEAL_FACTS_SQL})
"""

DEAL_STORE_AFTER_DAY_REFRESH_SQL = f"""
SELECT {_DEAL_COLS} FROM fact_deal_daily_report WHERE created_at IS DISTINCT FROM {_DAY_HI}
UNION ALL
SELECT {_DEAL_COLS} FROM ({DAILY_DEAL_FACTS_SQL})
"""

DEAL_STORE_AFTER_INCREMENTAL_REFRESH_SQL = f"""
WITH touched AS (
  SELECT DISTINCT business_id, {counted_day_stamp_sql(1000)} AS st FROM dim_3_booked_deal
  WHERE business_id IS NOT NULL AND place_id IS NOT NULL AND deal_id IS NOT NULL
)
SELECT {_DEAL_COLS} FROM fact_deal_daily_report f
WHERE NOT EXISTS (SELECT 1 FROM touched t WHERE t.business_id = f.business_id AND t.st = f.created_at)
UNION ALL
SELECT {_DEAL_COLS} FROM ({DEAL_DAY_BACKFILL_SQL})
"""
