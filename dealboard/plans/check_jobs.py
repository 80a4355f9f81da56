"""Check and lookup jobs: drift, duplicates, reconciliation, dropped bookings,
period tagging, flags, and approximate distinct users for dashboards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealboard.functions.flags import reservation_flags
from dealboard.functions.periods import (
    DAY,
    MONTH,
    counted_stamp,
    dates_between,
    local_date,
    month_first_day,
    month_last_day,
    period_bounds,
    stamp,
    stamp_of_date,
)
from dealboard.operators import checks
from dealboard.operators.facts import (
    build_period_facts,
    build_range_facts,
    period_bookings,
    place_province_lookup as lookup_places,
)
from dealboard.operators.metrics import distinct_user_status as distinct_pairs
from dealboard.plans import defaults, fact_jobs
from dealboard.schemas import DEAL_KIND, RESERVATION_KIND, RESERVATION_STATUSES, BookingKind
from dealboard.sources.tables import Tables

# Size of the distinct-count sketches (log2 of their bucket count). At 14 the
# relative standard error is about 0.8%, so estimates stay well inside a 5%
# error; small groups are kept as exact coupon lists, and a large one never
# grows past about 16 KB however many users it has.
SKETCH_LG_K = 14


def approx_users(col: str = "user_id"):
    """Estimated number of distinct non-NULL values, from a mergeable HLL sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), SKETCH_LG_K)).cast("double")


def stored_in_range(stored: DataFrame, first, last, zone: str) -> DataFrame:
    own_stamp = stamp_of_date(local_date(F.col("created_at"), zone), DAY, zone)
    stored = stored.where(F.col("created_at") == own_stamp)
    if first is None and last is None:
        return stored
    if first is None or last is None:
        lo, hi = period_bounds(first or last, DAY, zone)
        bound = F.col("created_at") <= F.lit(hi) if first is None else F.col("created_at") >= F.lit(hi)
        return stored.where(bound)
    stamps = [stamp(d, DAY, zone) for d in dates_between(first, last)]
    return stored.where(F.col("created_at").isin(stamps))


def drift_check(
    spark: SparkSession, tables_dir: str, kind: BookingKind, first, last, zone: str, measures: dict
) -> DataFrame:
    tables = Tables(spark, tables_dir)
    fresh = build_range_facts(tables, kind, first, last, DAY, zone)
    stored = stored_in_range(tables.stored_facts(kind), first, last, zone)
    return checks.drift(stored, fresh, kind, measures)


def fact_drift_check(
    spark: SparkSession, tables_dir: str, first: str | None = None, last: str | None = None,
    zone: str = defaults.ZONE,
) -> DataFrame:
    """Stored daily deal facts that differ from what the bookings give now.

    With no range every stored day and every booked day is compared.
    """
    measures = {m: m for m in ("booked", "used", "user_booked", "user_used")}
    return drift_check(spark, tables_dir, DEAL_KIND, first, last, zone, measures)


def reservation_fact_drift_check(
    spark: SparkSession, tables_dir: str, first: str | None = None, last: str | None = None,
    zone: str = defaults.ZONE,
) -> DataFrame:
    """Stored daily reservation facts whose booked, used or completed counts drifted."""
    measures = {"booked": "booked", "used": "used", "completed": "amount_of_completed"}
    return drift_check(spark, tables_dir, RESERVATION_KIND, first, last, zone, measures)


def fact_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily deal fact groups stored more than once for the same day."""
    return checks.duplicate_fact_keys(Tables(spark, tables_dir).stored_facts(DEAL_KIND), DEAL_KIND)


def month_daily_and_monthly(
    spark: SparkSession, tables_dir: str, kind: BookingKind, month: str, zone: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, tables_dir)
    daily = build_range_facts(tables, kind, month_first_day(month), month_last_day(month), DAY, zone)
    monthly = build_period_facts(tables, kind, month, MONTH, zone)
    return daily, monthly


def daily_monthly_reconciliation(
    spark: SparkSession, tables_dir: str, month: str = defaults.REPORT_MONTH, zone: str = defaults.ZONE
) -> DataFrame:
    """Deal groups whose daily booked or used, summed over the month, differ from the month's."""
    daily, monthly = month_daily_and_monthly(spark, tables_dir, DEAL_KIND, month, zone)
    wide = checks.period_reconciliation(daily, monthly, DEAL_KIND, ["booked", "used"])
    return wide.where(
        (F.col("daily_booked") != F.col("monthly_booked")) | (F.col("daily_used") != F.col("monthly_used"))
    ).select(
        "business_id", "place_id", "deal_id", "daily_booked", "monthly_booked", "daily_used", "monthly_used"
    )


def reservation_period_reconciliation(
    spark: SparkSession, tables_dir: str, month: str = defaults.REPORT_MONTH, zone: str = defaults.ZONE
) -> DataFrame:
    """Reservation groups and additive measures whose daily sum differs from the month's value."""
    daily, monthly = month_daily_and_monthly(spark, tables_dir, RESERVATION_KIND, month, zone)
    measures = ["booked", "used", *(f"amount_of_{s}" for s in RESERVATION_STATUSES)]
    return checks.long_reconciliation(daily, monthly, RESERVATION_KIND, measures)


def day_bookings(tables: Tables, kind: BookingKind, day: str, zone: str) -> DataFrame:
    lo, hi = period_bounds(day, DAY, zone)
    return tables.bookings(kind).where(F.col("created_at").between(lo * kind.unit, hi * kind.unit))


def unreported_bookings(
    spark: SparkSession, tables_dir: str, day: str = defaults.REPORT_DATE, zone: str = defaults.ZONE
) -> DataFrame:
    """The day's deal bookings that never reach a daily report, with the first reason."""
    tables = Tables(spark, tables_dir)
    rows = checks.unreported(day_bookings(tables, DEAL_KIND, day, zone), tables, DEAL_KIND, "unknown_deal")
    return rows.select("id", "business_id", "place_id", "deal_id", "created_at", "reason")


def unreported_reservation_bookings(
    spark: SparkSession, tables_dir: str, day: str = defaults.REPORT_DATE, zone: str = defaults.ZONE
) -> DataFrame:
    """The day's reservation bookings that never reach a daily report, with the first reason."""
    tables = Tables(spark, tables_dir)
    rows = checks.unreported(
        day_bookings(tables, RESERVATION_KIND, day, zone), tables, RESERVATION_KIND, "unknown_offer"
    )
    return rows.select("business_id", "place_id", "deal_reservation_id", "user_id", "created_at", "reason")


def day_gap_bookings(spark: SparkSession, tables_dir: str, zone: str = defaults.ZONE) -> DataFrame:
    """Deal bookings in the last 999 ms of a local day, counted in no daily fact."""
    rows = checks.day_gap(Tables(spark, tables_dir).deal_bookings(), zone)
    return rows.select("id", "business_id", "place_id", "deal_id", "created_at", "d", "in_no_month")


def expired_deal_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business and deal, the bookings made after the deal expired, over the whole log."""
    tables = Tables(spark, tables_dir)
    return checks.expired_bookings(tables.deal_bookings(), tables.deals())


def fact_province_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored daily deal facts whose province no longer matches the place's current one."""
    tables = Tables(spark, tables_dir)
    return checks.province_drift(tables.stored_facts(DEAL_KIND), tables.places())


def booking_period_assign(spark: SparkSession, tables_dir: str, zone: str = defaults.ZONE) -> DataFrame:
    """Every deal booking with the day and month stamps whose facts count it."""
    return checks.period_stamps(Tables(spark, tables_dir).deal_bookings(), zone)


def place_province_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each place with its province id and name, for places whose province exists."""
    tables = Tables(spark, tables_dir)
    return lookup_places(tables.places(), tables.provinces())


def booking_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reservation booking with the 0/1 flags the reservation measures count."""
    return reservation_flags(Tables(spark, tables_dir).reservation_bookings())


def distinct_user_status(
    spark: SparkSession, tables_dir: str, day: str = defaults.REPORT_DATE, zone: str = defaults.ZONE
) -> DataFrame:
    """Distinct (business, place, deal, user, status) among the day's keyed deal bookings."""
    lo, hi = period_bounds(day, DAY, zone)
    bookings = period_bookings(Tables(spark, tables_dir).deal_bookings(), DEAL_KIND, lo, hi)
    return distinct_pairs(bookings, DEAL_KIND)


def approx_daily_active_users(spark: SparkSession, tables_dir: str, zone: str = defaults.ZONE) -> DataFrame:
    """Estimated distinct users per business and local day, from fixed-size sketches.

    Sketches merge on the map side, so a hot business costs one sketch per task
    rather than a shuffle of its users.
    """
    bookings = Tables(spark, tables_dir).deal_bookings().where(F.col("business_id").isNotNull())
    stamped = bookings.withColumn("stamp", counted_stamp(F.col("created_at"), True, DAY, zone)).where(
        F.col("stamp").isNotNull()
    )
    return stamped.groupBy("business_id", "stamp").agg(
        approx_users().alias("users_estimate")
    )


def approx_monthly_offer_users(
    spark: SparkSession, tables_dir: str, month: str = defaults.REPORT_MONTH, zone: str = defaults.ZONE
) -> DataFrame:
    """Estimated distinct users per business, place and deal in a month, all businesses."""
    tables = Tables(spark, tables_dir)
    lo, hi = period_bounds(month, MONTH, zone)
    rows = period_bookings(tables.deal_bookings(), DEAL_KIND, lo, hi)
    sketches = rows.groupBy(*DEAL_KIND.key).agg(
        approx_users().alias("users_estimate")
    )
    lookup = lookup_places(tables.places(), tables.provinces()).select("place_id")
    return sketches.join(lookup, "place_id", "inner").select(*DEAL_KIND.key, "users_estimate")


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above with their default parameters.
# ----------------------------------------------------------------------------

_DAY_LO, _DAY_HI = period_bounds(defaults.REPORT_DATE, DAY, "UTC")
_M_FIRST = month_first_day(defaults.REPORT_MONTH)
_M_LO, _M_HI = period_bounds(defaults.REPORT_MONTH, MONTH, "UTC")


def _month_days_sql(facts_sql_fn, unit: int) -> str:
    window = f"created_at BETWEEN {_M_LO * unit} AND {_M_HI * unit + unit - 1}"
    return facts_sql_fn(fact_jobs.counted_day_stamp_sql(unit), window)


DEAL_FACT_DRIFT_SQL = f"""
WITH s AS (
  SELECT business_id, place_id, deal_id, created_at, COUNT(*) AS stored_rows,
         SUM(booked) AS stored_booked, SUM(used) AS stored_used,
         SUM(user_booked) AS stored_user_booked, SUM(user_used) AS stored_user_used
  FROM fact_deal_daily_report GROUP BY ALL
), f AS ({fact_jobs.DEAL_DAY_BACKFILL_SQL})
SELECT COALESCE(s.business_id, f.business_id) AS business_id,
       COALESCE(s.place_id, f.place_id) AS place_id,
       COALESCE(s.deal_id, f.deal_id) AS deal_id,
       COALESCE(s.created_at, f.created_at) AS created_at,
       CAST(COALESCE(s.stored_rows, 0) AS BIGINT) AS stored_rows,
       CAST(s.stored_booked AS BIGINT) AS stored_booked, CAST(s.stored_used AS BIGINT) AS stored_used,
       CAST(s.stored_user_booked AS BIGINT) AS stored_user_booked,
       CAST(s.stored_user_used AS BIGINT) AS stored_user_used,
       f.booked AS fresh_booked, f.used AS fresh_used, f.user_booked AS fresh_user_booked,
       f.user_used AS fresh_user_used
FROM s FULL OUTER JOIN f ON s.business_id = f.business_id AND s.place_id = f.place_id
  AND s.deal_id = f.deal_id AND s.created_at = f.created_at
WHERE COALESCE(s.stored_rows, 0) <> 1
   OR s.stored_booked IS DISTINCT FROM f.booked OR s.stored_used IS DISTINCT FROM f.used
   OR s.stored_user_booked IS DISTINCT FROM f.user_booked
   OR s.stored_user_used IS DISTINCT FROM f.user_used
"""

RESERVATION_FACT_DRIFT_SQL = f"""
WITH s AS (
  SELECT business_id, place_id, deal_reservation_id, created_at, COUNT(*) AS stored_rows,
         SUM(booked) AS stored_booked, SUM(used) AS stored_used,
         SUM(amount_of_completed) AS stored_completed
  FROM fact_reservation_daily_report GROUP BY ALL
), f AS ({fact_jobs.RESERVATION_DAY_BACKFILL_SQL})
SELECT COALESCE(s.business_id, f.business_id) AS business_id,
       COALESCE(s.place_id, f.place_id) AS place_id,
       COALESCE(s.deal_reservation_id, f.deal_reservation_id) AS deal_reservation_id,
       COALESCE(s.created_at, f.created_at) AS created_at,
       CAST(COALESCE(s.stored_rows, 0) AS BIGINT) AS stored_rows,
       CAST(s.stored_booked AS BIGINT) AS stored_booked, CAST(s.stored_used AS BIGINT) AS stored_used,
       CAST(s.stored_completed AS BIGINT) AS stored_completed,
       f.booked AS fresh_booked, f.used AS fresh_used, f.amount_of_completed AS fresh_completed
FROM s FULL OUTER JOIN f ON s.business_id = f.business_id AND s.place_id = f.place_id
  AND s.deal_reservation_id = f.deal_reservation_id AND s.created_at = f.created_at
WHERE COALESCE(s.stored_rows, 0) <> 1
   OR s.stored_booked IS DISTINCT FROM f.booked OR s.stored_used IS DISTINCT FROM f.used
   OR s.stored_completed IS DISTINCT FROM f.amount_of_completed
"""

DUPLICATE_DEAL_FACT_KEYS_SQL = """
SELECT business_id, place_id, deal_id, created_at, COUNT(*) AS copies,
       COUNT(DISTINCT (province_id, booked, used, user_booked, user_used)) AS distinct_versions,
       CAST(SUM(booked) AS BIGINT) AS total_booked
FROM fact_deal_daily_report GROUP BY ALL HAVING COUNT(*) > 1
"""

DAILY_MONTHLY_DEAL_MISMATCH_SQL = f"""
WITH d AS (
  SELECT business_id, place_id, deal_id, SUM(booked) AS b, SUM(used) AS u
  FROM ({_month_days_sql(fact_jobs.deal_facts_sql, 1000)}) GROUP BY ALL
), m AS (SELECT business_id, place_id, deal_id, booked AS b, used AS u FROM ({fact_jobs.MONTHLY_DEAL_FACTS_SQL}))
SELECT COALESCE(d.business_id, m.business_id) AS business_id,
       COALESCE(d.place_id, m.place_id) AS place_id, COALESCE(d.deal_id, m.deal_id) AS deal_id,
       CAST(COALESCE(d.b, 0) AS BIGINT) AS daily_booked, CAST(COALESCE(m.b, 0) AS BIGINT) AS monthly_booked,
       CAST(COALESCE(d.u, 0) AS BIGINT) AS daily_used, CAST(COALESCE(m.u, 0) AS BIGINT) AS monthly_used
FROM d FULL OUTER JOIN m ON d.business_id = m.business_id AND d.place_id = m.place_id
  AND d.deal_id = m.deal_id
WHERE COALESCE(d.b, 0) <> COALESCE(m.b, 0) OR COALESCE(d.u, 0) <> COALESCE(m.u, 0)
"""

_RES_MEASURES = ["booked", "used", *(f"amount_of_{s}" for s in RESERVATION_STATUSES)]

RESERVATION_PERIOD_MISMATCH_SQL = f"""
WITH d AS (
  UNPIVOT (SELECT business_id, place_id, deal_reservation_id,
                  {", ".join(f"SUM({m}) AS {m}" for m in _RES_MEASURES)}
           FROM ({_month_days_sql(fact_jobs.reservation_facts_sql, 1)}) GROUP BY ALL)
  ON {", ".join(_RES_MEASURES)} INTO NAME measure VALUE total
), m AS (
  UNPIVOT (SELECT business_id, place_id, deal_reservation_id, {", ".join(_RES_MEASURES)}
           FROM ({fact_jobs.MONTHLY_RESERVATION_FACTS_SQL}))
  ON {", ".join(_RES_MEASURES)} INTO NAME measure VALUE total
)
SELECT COALESCE(d.business_id, m.business_id) AS business_id,
       COALESCE(d.place_id, m.place_id) AS place_id,
       COALESCE(d.deal_reservation_id, m.deal_reservation_id) AS deal_reservation_id,
       COALESCE(d.measure, m.measure) AS measure,
       CAST(COALESCE(d.total, 0) AS BIGINT) AS daily_total,
       CAST(COALESCE(m.total, 0) AS BIGINT) AS monthly_total
FROM d FULL OUTER JOIN m ON d.business_id = m.business_id AND d.place_id = m.place_id
  AND d.deal_reservation_id = m.deal_reservation_id AND d.measure = m.measure
WHERE COALESCE(d.total, 0) <> COALESCE(m.total, 0)
"""


def _unreported_sql(table: str, offer: str, title_table: str, offer_reason: str, cols: str, unit: int) -> str:
    return f"""
SELECT {cols}, CASE
    WHEN k.business_id IS NULL OR k.place_id IS NULL OR k.{offer} IS NULL THEN 'null_key'
    WHEN p.id IS NULL THEN 'unknown_place'
    WHEN v.id IS NULL THEN 'no_province'
    WHEN b.id IS NULL THEN 'unknown_business'
    WHEN t.id IS NULL THEN '{offer_reason}'
  END AS reason
FROM {table} k
LEFT JOIN dim_2_province_place p ON p.id = k.place_id
LEFT JOIN dim_province v ON v.id = p.province_id
LEFT JOIN dim_business b ON b.id = k.business_id
LEFT JOIN {title_table} t ON t.id = k.{offer}
WHERE k.created_at BETWEEN {_DAY_LO * unit} AND {_DAY_HI * unit}
  AND (k.business_id IS NULL OR k.place_id IS NULL OR k.{offer} IS NULL OR p.id IS NULL
       OR v.id IS NULL OR b.id IS NULL OR t.id IS NULL)
"""


UNREPORTED_DEAL_BOOKINGS_SQL = _unreported_sql(
    "dim_3_booked_deal", "deal_id", "dim_deal", "unknown_deal",
    "k.id, k.business_id, k.place_id, k.deal_id, k.created_at", 1000,
)
UNREPORTED_RESERVATION_BOOKINGS_SQL = _unreported_sql(
    "dim_3_booked_reservation", "deal_reservation_id", "dim_deal_reservation", "unknown_offer",
    "k.business_id, k.place_id, k.deal_reservation_id, k.user_id, k.created_at", 1,
)

_UTC_DAY_STAMP_MS = fact_jobs.utc_day_stamp_sql("created_at / 1000.0")
_UTC_MONTH_STAMP_MS = fact_jobs.utc_month_stamp_sql("created_at / 1000.0")

DAY_GAP_BOOKINGS_SQL = f"""
SELECT id, business_id, place_id, deal_id, created_at,
       DATE '1970-01-01' + CAST(floor(created_at / 86400000.0) AS INTEGER) AS d,
       (DATE '1970-01-01' + CAST(floor(created_at / 86400000.0) AS INTEGER))
         = last_day(DATE '1970-01-01' + CAST(floor(created_at / 86400000.0) AS INTEGER)) AS in_no_month
FROM dim_3_booked_deal
WHERE created_at > ({_UTC_DAY_STAMP_MS}) * 1000 AND created_at < ({_UTC_DAY_STAMP_MS} + 1) * 1000
"""

EXPIRED_DEAL_BOOKINGS_SQL = """
SELECT k.business_id, k.deal_id, COUNT(*) AS bookings,
       COUNT(*) FILTER (WHERE k.status = 'completed') AS completed,
       MIN(k.created_at) AS first_at, MAX(k.created_at) AS last_at
FROM dim_3_booked_deal k JOIN dim_deal d ON d.id = k.deal_id
WHERE k.business_id IS NOT NULL AND d.expire_at IS NOT NULL AND k.created_at > d.expire_at * 1000
GROUP BY ALL
"""

FACT_PROVINCE_DRIFT_SQL = """
SELECT f.business_id, f.place_id, f.deal_id, f.created_at, f.province_id AS stored_province_id,
       p.province_id AS current_province_id
FROM fact_deal_daily_report f JOIN dim_2_province_place p ON p.id = f.place_id
WHERE p.province_id IS NULL OR p.province_id <> f.province_id
"""

BOOKING_PERIOD_STAMPS_SQL = f"""
SELECT *,
  CASE WHEN created_at <= ({_UTC_DAY_STAMP_MS}) * 1000 THEN {_UTC_DAY_STAMP_MS} END AS day_stamp,
  CASE WHEN created_at <= ({_UTC_MONTH_STAMP_MS}) * 1000 THEN {_UTC_MONTH_STAMP_MS} END AS month_stamp
FROM dim_3_booked_deal
"""

PLACE_PROVINCE_LOOKUP_SQL = """
SELECT DISTINCT p.id AS place_id, p.province_id, v.name AS province_name
FROM dim_2_province_place p JOIN dim_province v ON v.id = p.province_id
"""

RESERVATION_BOOKING_FLAGS_SQL = """
SELECT *,
  CASE WHEN reservation_code IS NOT NULL THEN 1 ELSE 0 END AS has_code,
  CASE WHEN reservation_code IS NOT NULL AND status = 'completed' THEN 1 ELSE 0 END AS is_used,
  CASE WHEN status = 'pending' THEN 1 ELSE 0 END AS is_pending,
  CASE WHEN status = 'canceled' THEN 1 ELSE 0 END AS is_canceled,
  CASE WHEN status = 'rejected' THEN 1 ELSE 0 END AS is_rejected,
  CASE WHEN status = 'accepted' THEN 1 ELSE 0 END AS is_accepted,
  CASE WHEN status = 'completed' THEN 1 ELSE 0 END AS is_completed
FROM dim_3_booked_reservation
"""

DAY_DISTINCT_USER_STATUS_SQL = f"""
SELECT DISTINCT business_id, place_id, deal_id, user_id, status FROM dim_3_booked_deal
WHERE created_at BETWEEN {_DAY_LO * 1000} AND {_DAY_HI * 1000}
  AND business_id IS NOT NULL AND place_id IS NOT NULL AND deal_id IS NOT NULL
"""

# Exact counts the approximate jobs estimate; tests compare within the allowed error.
EXACT_DAILY_ACTIVE_USERS_SQL = f"""
SELECT business_id, {_UTC_DAY_STAMP_MS} AS stamp, COUNT(DISTINCT user_id) AS users
FROM dim_3_booked_deal
WHERE business_id IS NOT NULL AND created_at <= ({_UTC_DAY_STAMP_MS}) * 1000
GROUP BY ALL
"""
