"""Analyses over deals and reservations together: customers, trends, places and closed deals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealboard.functions.periods import DAY, MONTH, as_date, period_bounds, stamp
from dealboard.operators import merchants
from dealboard.operators.facts import period_bookings
from dealboard.plans import defaults, fact_jobs
from dealboard.plans.common import work_dir
from dealboard.schemas import DEAL_KIND, RESERVATION_KIND
from dealboard.sources.tables import Tables


def day_number(day: str | None) -> int | None:
    return None if day is None else (as_date(day) - dt.date(1970, 1, 1)).days


def merchant_activity_trend(
    spark: SparkSession,
    tables_dir: str,
    first: str | None = None,
    last: str | None = None,
    zone: str = defaults.ZONE,
    out_dir: str | None = None,
) -> DataFrame:
    """Each merchant's bookings and distinct customers, day by day and over the trailing week.

    Without dates, the range runs from the earliest to the latest counted booking of any merchant. The
    weeks' figures are stored in ``out_dir``, as the last day is only known once all are summed.
    """
    tables = Tables(spark, tables_dir)
    tasks = merchants.task_count(tables)
    start = None if first is None else as_date(first) - dt.timedelta(days=merchants.WEEK_DAYS - 1)
    activity = merchants.user_activity(tables, DAY, zone, start, last, tasks=tasks)
    folder = work_dir(spark, "activity-weeks", out_dir)
    merchants.activity_weeks(merchants.activity_changes(activity, zone), tasks).write.mode("overwrite").parquet(folder)
    weeks = spark.read.parquet(folder)
    end = day_number(last) if last is not None else weeks.where("rows > 0").agg(F.max("day")).first()[0]
    return merchants.activity_trend(weeks, day_number(first), end)


def merchant_customer_months(spark: SparkSession, tables_dir: str, zone: str = defaults.ZONE) -> DataFrame:
    """Each merchant's monthly volumes of both kinds, with new and returning customers."""
    return merchants.customer_months(merchants.user_activity(Tables(spark, tables_dir), MONTH, zone))


def programme_overview(spark: SparkSession, tables_dir: str, zone: str = defaults.ZONE) -> DataFrame:
    """Each month's volumes and distinct customers, businesses and places: in all, and by province, business and place."""
    activity = merchants.user_activity(
        Tables(spark, tables_dir), MONTH, zone, keys=merchants.LEVELS["place"], together="created_at"
    )
    return merchants.programme_levels(activity)


def reservation_deal_follow_up(spark: SparkSession, tables_dir: str, zone: str = defaults.ZONE) -> DataFrame:
    """How many of each merchant's monthly reservations the customer follows with a deal booking, and how soon."""
    return merchants.follow_ups(Tables(spark, tables_dir), zone)


def province_place_ranking(
    spark: SparkSession, tables_dir: str, month: str = defaults.REPORT_MONTH, zone: str = defaults.ZONE
) -> DataFrame:
    """Every booked place of a month against the others of its province, by completed bookings."""
    tables = Tables(spark, tables_dir)
    lo, hi = period_bounds(month, MONTH, zone)
    bookings = {kind.name: period_bookings(tables.bookings(kind), kind, lo, hi) for kind in merchants.KINDS}
    provinces = tables.provinces().select(F.col("id").alias("province_id"), F.col("name").alias("province_name"))
    places = tables.places().select(F.col("id").alias("place_id"), "province_id", F.col("name").alias("place_name"))
    ranked = merchants.rank_places(merchants.place_use(bookings), places.join(provinces, "province_id"))
    return ranked.select(
        "province_id", "province_name", "place_id", "place_name", "used", "province_used", "share", "position"
    )


def expired_deal_closing_report(
    spark: SparkSession,
    tables_dir: str,
    day: str = defaults.REPORT_DATE,
    zone: str = defaults.ZONE,
    business_id: int | None = None,
) -> DataFrame:
    """Final figures of every deal that has expired by a day, over its whole life and by place."""
    tables = Tables(spark, tables_dir)
    s = stamp(day, DAY, zone)
    expired = tables.deals().where(F.col("expire_at") < F.lit(s)).select(
        F.col("id").alias("deal_id"), F.col("title").alias("deal_title"), "expire_at"
    )
    figures = merchants.closing_figures(tables, expired, s, business_id)
    return merchants.nest_closing_figures(figures, tables, expired)


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above with their default parameters.
# ----------------------------------------------------------------------------


def counted_bookings_sql(
    deal_stamp: str,
    reservation_stamp: str,
    deals: str = DEAL_KIND.booking_table,
    reservations: str = RESERVATION_KIND.booking_table,
) -> str:
    """All counted bookings of both kinds with their stamp ``st``, province and 0/1 measures."""
    return f"""
SELECT b.*, p.province_id FROM (
  SELECT 'deal' AS kind, business_id, place_id, deal_id AS offer_id, user_id, status, created_at AS made, {deal_stamp} AS st,
         (id IS NOT NULL)::INT AS booked, COALESCE(status = 'completed', FALSE)::INT AS used
  FROM {deals} WHERE deal_id IS NOT NULL
  UNION ALL
  SELECT 'reservation', business_id, place_id, deal_reservation_id, user_id, status, created_at, {reservation_stamp},
         (reservation_code IS NOT NULL)::INT,
         COALESCE(reservation_code IS NOT NULL AND status = 'completed', FALSE)::INT
  FROM {reservations} WHERE deal_reservation_id IS NOT NULL
) b JOIN dim_2_province_place p ON p.id = b.place_id JOIN dim_province v ON v.id = p.province_id
WHERE b.business_id IS NOT NULL AND b.st IS NOT NULL
"""


_COUNTED_MONTHS = counted_bookings_sql(fact_jobs.counted_month_stamp_sql(1000), fact_jobs.counted_month_stamp_sql(1))
PROGRAMME_OVERVIEW_SQL = f"""
SELECT st AS created_at,
       CASE WHEN GROUPING(province_id) = 1 THEN 'programme' WHEN GROUPING(business_id) = 1 THEN 'province'
            WHEN GROUPING(place_id) = 1 THEN 'business' ELSE 'place' END AS level,
       province_id, business_id, place_id,
       COALESCE(SUM(booked) FILTER (WHERE kind = 'deal'), 0)::BIGINT AS deal_booked,
       COALESCE(SUM(used) FILTER (WHERE kind = 'deal'), 0)::BIGINT AS deal_used,
       COALESCE(SUM(booked) FILTER (WHERE kind = 'reservation'), 0)::BIGINT AS reservation_booked,
       COALESCE(SUM(used) FILTER (WHERE kind = 'reservation'), 0)::BIGINT AS reservation_used,
       COUNT(DISTINCT user_id) AS users, COUNT(DISTINCT a_business) AS businesses, COUNT(DISTINCT a_place) AS places
FROM (SELECT *, business_id AS a_business, place_id AS a_place FROM ({_COUNTED_MONTHS}))
GROUP BY GROUPING SETS ((st), (st, province_id), (st, province_id, business_id), (st, province_id, business_id, place_id))
"""

FOLLOW_UP_SQL = f"""
WITH c AS ({_COUNTED_MONTHS}),
r AS (SELECT business_id, user_id, st, made * 1000 AS made FROM c WHERE kind = 'reservation' AND user_id IS NOT NULL),
d AS (SELECT DISTINCT business_id, user_id, made FROM c WHERE kind = 'deal' AND user_id IS NOT NULL)
SELECT r.business_id, r.st AS created_at, COUNT(*) AS reservations, COUNT(d.made) AS followed,
       AVG(d.made - r.made) / 1000 AS mean_delay
FROM r ASOF LEFT JOIN d ON d.business_id = r.business_id AND d.user_id = r.user_id AND d.made >= r.made
GROUP BY r.business_id, r.st
"""

CUSTOMER_MONTHS_SQL = f"""
WITH c AS ({_COUNTED_MONTHS}),
firsts AS (SELECT business_id, user_id, MIN(st) AS first_st FROM c WHERE user_id IS NOT NULL GROUP BY ALL)
SELECT c.business_id, c.st AS created_at,
       COALESCE(SUM(booked) FILTER (WHERE kind = 'deal'), 0)::BIGINT AS deal_booked,
       COALESCE(SUM(used) FILTER (WHERE kind = 'deal'), 0)::BIGINT AS deal_used,
       COALESCE(SUM(booked) FILTER (WHERE kind = 'reservation'), 0)::BIGINT AS reservation_booked,
       COALESCE(SUM(used) FILTER (WHERE kind = 'reservation'), 0)::BIGINT AS reservation_used,
       COUNT(DISTINCT c.user_id) AS users,
       COUNT(DISTINCT c.user_id) FILTER (WHERE kind = 'deal')
         + COUNT(DISTINCT c.user_id) FILTER (WHERE kind = 'reservation') - COUNT(DISTINCT c.user_id) AS users_both,
       COUNT(DISTINCT c.user_id) FILTER (WHERE first_st = c.st) AS new_users,
       COUNT(DISTINCT c.user_id) FILTER (WHERE first_st < c.st) AS returning_users
FROM c LEFT JOIN firsts f ON f.business_id = c.business_id AND f.user_id = c.user_id
GROUP BY c.business_id, c.st
"""

ACTIVITY_TREND_SQL = f"""
WITH c AS (
  SELECT *, DATE '1970-01-01' + CAST(floor(st / 86400.0) AS INTEGER) AS d
  FROM ({counted_bookings_sql(fact_jobs.counted_day_stamp_sql(1000), fact_jobs.counted_day_stamp_sql(1))})
), weeks AS (SELECT *, d + UNNEST(range(0, 7))::INTEGER AS day FROM c)
SELECT business_id, day, COALESCE(SUM(booked) FILTER (WHERE d = day), 0)::BIGINT AS booked,
       SUM(booked)::BIGINT AS booked_week, COUNT(DISTINCT user_id) FILTER (WHERE d = day) AS users,
       COUNT(DISTINCT user_id) AS users_week
FROM weeks WHERE day <= (SELECT MAX(d) FROM c) GROUP BY business_id, day
"""

_M_LO, _M_HI = period_bounds(defaults.REPORT_MONTH, MONTH, "UTC")
PLACE_RANKING_SQL = f"""
WITH used AS (
  SELECT province_id, place_id, SUM(used)::BIGINT AS used FROM ({counted_bookings_sql(
      fact_jobs.period_stamp_sql(_M_LO, _M_HI, 1000), fact_jobs.period_stamp_sql(_M_LO, _M_HI, 1))})
  GROUP BY province_id, place_id
)
SELECT u.province_id, v.name AS province_name, u.place_id, p.name AS place_name, u.used,
       SUM(u.used) OVER (PARTITION BY u.province_id)::BIGINT AS province_used,
       u.used / NULLIF(SUM(u.used) OVER (PARTITION BY u.province_id), 0) AS share,
       RANK() OVER (PARTITION BY u.province_id ORDER BY u.used DESC) AS position
FROM used u JOIN dim_2_province_place p ON p.id = u.place_id JOIN dim_province v ON v.id = u.province_id
"""

_S = stamp(defaults.REPORT_DATE, DAY, "UTC")
EXPIRED_DEAL_CLOSING_SQL = f"""
WITH c AS (
  SELECT b.*, t.title AS deal_title, t.expire_at, p.name AS place_name, v.name AS province_name, m.name AS business_name
  FROM dim_3_booked_deal b JOIN dim_deal t ON t.id = b.deal_id AND t.expire_at < {_S}
  JOIN dim_2_province_place p ON p.id = b.place_id JOIN dim_province v ON v.id = p.province_id
  JOIN dim_business m ON m.id = b.business_id
  WHERE b.created_at <= {_S * 1000}
), sums AS (
  SELECT business_id, deal_id, place_id, ANY_VALUE(expire_at) AS expire_at, ANY_VALUE(deal_title) AS deal_title,
         ANY_VALUE(place_name) AS place_name, ANY_VALUE(province_name) AS province_name,
         ANY_VALUE(business_name) AS business_name, COUNT(id) AS booked,
         COUNT(*) FILTER (WHERE status = 'completed') AS used, COUNT(DISTINCT user_id) AS user_booked,
         COUNT(DISTINCT COALESCE(user_id::VARCHAR, 'none')) FILTER (WHERE status = 'completed') AS user_used
  FROM c GROUP BY GROUPING SETS ((business_id, deal_id), (business_id, deal_id, place_id))
)
SELECT w.business_id, w.deal_id, w.expire_at, w.booked, w.used, w.user_booked, w.user_used,
       (SELECT list(struct_pack({", ".join(f"{c} := s.{c}" for c in merchants.DEAL_KIND.place_fields)}) ORDER BY s.place_id)
        FROM sums s WHERE s.business_id = w.business_id AND s.deal_id = w.deal_id AND s.place_id IS NOT NULL) AS places
FROM sums w WHERE w.place_id IS NULL
"""
