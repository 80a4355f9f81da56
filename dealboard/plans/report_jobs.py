"""Report jobs: refreshed and stored daily and monthly reports, JSON delivery,
flat enriched rows, history, and the expired-deal gate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealboard.functions.periods import DAY, MONTH, period_bounds, stamp
from dealboard.operators.facts import build_period_facts, build_range_facts
from dealboard.operators.reports import (
    ReportNotFound,
    blocked_businesses,
    business_gate,
    detail_join,
    enrich,
    gate_flags,
    nest,
    report_order,
    to_json_documents,
)
from dealboard.plans import defaults, fact_jobs
from dealboard.plans.common import daily_store, monthly_store, work_dir
from dealboard.schemas import DEAL_KIND, RESERVATION_KIND, BookingKind
from dealboard.sources.fact_store import FactStore
from dealboard.sources.tables import Tables


def refreshed_day(
    spark: SparkSession, tables: Tables, kind: BookingKind, day: str, zone: str,
    business_id: int | None, store_dir: str | None,
):
    """Refresh the day's facts in the daily store; return (store, stamp)."""
    store = daily_store(spark, tables, kind, store_dir)
    s = stamp(day, DAY, zone)
    store.replace_slice(build_period_facts(tables, kind, day, DAY, zone, business_id), s, business_id)
    return store, s


def daily_deal_report(
    spark: SparkSession,
    tables_dir: str,
    day: str = defaults.REPORT_DATE,
    zone: str = defaults.ZONE,
    business_id: int | None = None,
    mode: str = defaults.GATE_MODE,
    store_dir: str | None = None,
) -> DataFrame:
    """Refresh the day's deal facts, apply the expired-deal gate, return nested reports.

    The gate looks at the business's stored facts at every stamp after the
    refresh. For one business a blocked report raises ``ReportNotFound``; over
    all businesses blocked ones are left out.
    """
    tables = Tables(spark, tables_dir)
    store, s = refreshed_day(spark, tables, DEAL_KIND, day, zone, business_id, store_dir)
    rows = store.read_stamp(s)
    if business_id is not None:
        gate = business_gate(store.read(), tables.deals(), s, business_id, mode).first()
        if gate["blocked"]:
            raise ReportNotFound(f"business {business_id}: deals in its facts have expired")
        rows = rows.where(F.col("business_id") == F.lit(business_id))
    else:
        rows = rows.join(blocked_businesses(store.read(), tables.deals(), s, mode), "business_id", "left_anti")
    return nest(enrich(rows, tables, DEAL_KIND), DEAL_KIND)


def all_business_daily_deal_report(
    spark: SparkSession,
    tables_dir: str,
    day: str = defaults.REPORT_DATE,
    zone: str = defaults.ZONE,
    store_dir: str | None = None,
) -> DataFrame:
    """Every business's nested daily deal report, with its gate flags instead of failing."""
    tables = Tables(spark, tables_dir)
    store, s = refreshed_day(spark, tables, DEAL_KIND, day, zone, None, store_dir)
    reports = nest(enrich(store.read_stamp(s), tables, DEAL_KIND), DEAL_KIND)
    flags = gate_flags(store.read(), tables.deals(), s).select("business_id", "blocked_any", "blocked_all")
    return reports.join(flags, "business_id", "left").select(
        "business_id",
        "deal_id",
        F.coalesce("blocked_any", F.lit(False)).alias("blocked_any"),
        F.coalesce("blocked_all", F.lit(False)).alias("blocked_all"),
        "places",
    )


def daily_reservation_report(
    spark: SparkSession,
    tables_dir: str,
    day: str = defaults.REPORT_DATE,
    zone: str = defaults.ZONE,
    business_id: int | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Refresh the day's reservation facts and return nested reports; there is no gate."""
    tables = Tables(spark, tables_dir)
    store, s = refreshed_day(spark, tables, RESERVATION_KIND, day, zone, business_id, store_dir)
    rows = store.read_stamp(s)
    if business_id is not None:
        rows = rows.where(F.col("business_id") == F.lit(business_id))
    return nest(enrich(rows, tables, RESERVATION_KIND), RESERVATION_KIND)


def stored_month_report(
    spark: SparkSession, tables_dir: str, kind: BookingKind, month: str, zone: str,
    business_id: int | None, store_dir: str | None,
) -> DataFrame:
    tables = Tables(spark, tables_dir)
    store = monthly_store(spark, kind, store_dir)
    s = stamp(month, MONTH, zone)
    if store_dir is None:
        # A new store holds no month yet: build it first, as the monthly job would.
        store.replace_slice(build_period_facts(tables, kind, month, MONTH, zone), s)
    rows = store.read_stamp(s)
    if business_id is not None:
        rows = rows.where(F.col("business_id") == F.lit(business_id))
    return nest(enrich(rows, tables, kind), kind)


def monthly_deal_report(
    spark: SparkSession,
    tables_dir: str,
    month: str = defaults.REPORT_MONTH,
    zone: str = defaults.ZONE,
    business_id: int | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Nested reports over the month's stored deal facts; no refresh and no gate."""
    return stored_month_report(spark, tables_dir, DEAL_KIND, month, zone, business_id, store_dir)


def monthly_reservation_report(
    spark: SparkSession,
    tables_dir: str,
    month: str = defaults.REPORT_MONTH,
    zone: str = defaults.ZONE,
    business_id: int | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Nested reports over the month's stored reservation facts."""
    return stored_month_report(
        spark, tables_dir, RESERVATION_KIND, month, zone, business_id, store_dir
    )


def write_json_reports(reports: DataFrame, kind: BookingKind, folder: str) -> DataFrame:
    """Write one JSON line per report under ``folder``, in order of business, and read them back.

    Lines also name the business. The number of files depends on the amount of data alone.
    """
    (
        reports.repartitionByRange("business_id", kind.report_id)
        .sortWithinPartitions("business_id", kind.report_id)
        .write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .json(folder)
    )
    return to_json_documents(reports.sparkSession.read.schema(kind.report_schema).json(folder), kind)


def report_json(
    spark: SparkSession,
    tables_dir: str,
    day: str = defaults.REPORT_DATE,
    zone: str = defaults.ZONE,
    mode: str = defaults.GATE_MODE,
    out_dir: str | None = None,
) -> DataFrame:
    """Deliver every business's daily deal reports as JSON lines in a folder."""
    reports = daily_deal_report(spark, tables_dir, day, zone, None, mode)
    folder = work_dir(spark, "deal-report-json", out_dir)
    return write_json_reports(reports, DEAL_KIND, folder)


def reservation_report_json(
    spark: SparkSession,
    tables_dir: str,
    day: str = defaults.REPORT_DATE,
    zone: str = defaults.ZONE,
    out_dir: str | None = None,
) -> DataFrame:
    """Deliver every business's daily reservation reports as JSON lines in a folder."""
    reports = daily_reservation_report(spark, tables_dir, day, zone)
    folder = work_dir(spark, "reservation-report-json", out_dir)
    return write_json_reports(reports, RESERVATION_KIND, folder)


def monthly_report_json(
    spark: SparkSession,
    tables_dir: str,
    month: str = defaults.REPORT_MONTH,
    zone: str = defaults.ZONE,
    out_dir: str | None = None,
) -> DataFrame:
    """Deliver every business's monthly deal reports as JSON lines in a folder."""
    reports = monthly_deal_report(spark, tables_dir, month, zone)
    folder = work_dir(spark, "monthly-report-json", out_dir)
    return write_json_reports(reports, DEAL_KIND, folder)


def monthly_reservation_report_json(
    spark: SparkSession,
    tables_dir: str,
    month: str = defaults.REPORT_MONTH,
    zone: str = defaults.ZONE,
    business_id: int | None = None,
    store_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Deliver one or every business's monthly reservation reports as JSON lines in a folder."""
    reports = monthly_reservation_report(spark, tables_dir, month, zone, business_id, store_dir)
    folder = work_dir(spark, "monthly-reservation-report-json", out_dir)
    return write_json_reports(reports, RESERVATION_KIND, folder)


DEAL_ARCHIVE = (
    "business_id bigint, deal_id bigint, places array<struct<place_id:bigint,booked:bigint,"
    "used:bigint,user_booked:bigint,user_used:bigint,province_name:string,deal_title:string,"
    "place_name:string,business_name:string>>, created_at bigint"
)


def deal_report_backfill(
    spark: SparkSession,
    tables_dir: str,
    first: str | None = None,
    last: str | None = None,
    zone: str = defaults.ZONE,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild the archive of nested daily deal reports for every day of a range in one job.

    The archive is laid out by day stamp; a rerun replaces the range's days and clears those
    that have become empty. With an open range, every day that has reports is rebuilt.
    """
    tables = Tables(spark, tables_dir)
    facts = build_range_facts(tables, DEAL_KIND, first, last, DAY, zone)
    folder = work_dir(spark, "deal-report-archive", out_dir)
    archive = FactStore(spark, folder, StructType.fromDDL(DEAL_ARCHIVE))
    lo, hi = (None if day is None else period_bounds(day, DAY, zone)[1] for day in (first, last))
    as_reports = lambda named: nest(named, DEAL_KIND, ("created_at",))
    built = archive.replace_range(enrich(facts, tables, DEAL_KIND), lo, hi, as_reports)
    return archive.read_stamps(built).select("business_id", "deal_id", "created_at", "places")


def enriched_rows(
    spark: SparkSession, tables_dir: str, kind: BookingKind, day: str, zone: str, business_id: int | None
) -> DataFrame:
    tables = Tables(spark, tables_dir)
    facts = tables.stored_facts(kind).where(F.col("created_at") == F.lit(stamp(day, DAY, zone)))
    if business_id is not None:
        facts = facts.where(F.col("business_id") == F.lit(business_id))
    return enrich(facts, tables, kind).orderBy(*report_order(kind))


def enriched_fact_rows(
    spark: SparkSession,
    tables_dir: str,
    day: str = defaults.REPORT_DATE,
    zone: str = defaults.ZONE,
    business_id: int | None = None,
) -> DataFrame:
    """One day's stored deal facts, flat, with the four names, in report order."""
    return enriched_rows(spark, tables_dir, DEAL_KIND, day, zone, business_id)


def enriched_reservation_fact_rows(
    spark: SparkSession,
    tables_dir: str,
    day: str = defaults.REPORT_DATE,
    zone: str = defaults.ZONE,
    business_id: int | None = None,
) -> DataFrame:
    """One day's stored reservation facts, flat, with the four names, in report order."""
    return enriched_rows(spark, tables_dir, RESERVATION_KIND, day, zone, business_id)


def history(spark: SparkSession, tables_dir: str, kind: BookingKind, offer_id: int, place_id: int) -> DataFrame:
    tables = Tables(spark, tables_dir)
    facts = tables.stored_facts(kind).where(
        (F.col(kind.offer_col) == F.lit(offer_id)) & (F.col("place_id") == F.lit(place_id))
    )
    return enrich(facts, tables, kind).select(
        *kind.fact_columns, "business_name", "place_name", "province_name", "deal_title"
    ).orderBy(*report_order(kind))


def offer_place_history(
    spark: SparkSession,
    tables_dir: str,
    deal_id: int = defaults.DEAL_ID,
    place_id: int = defaults.PLACE_ID,
) -> DataFrame:
    """Every stored daily fact of one deal at one place, any day or business, with names."""
    return history(spark, tables_dir, DEAL_KIND, deal_id, place_id)


def monthly_history(
    spark: SparkSession, tables_dir: str, kind: BookingKind, offer_id: int, place_id: int, zone: str,
    store_dir: str | None,
) -> DataFrame:
    """Every monthly fact of one offer at one place, with names.

    Without ``store_dir`` the monthly store is first filled with every month of
    the booking log in one backfill job.
    """
    tables = Tables(spark, tables_dir)
    store = monthly_store(spark, kind, store_dir)
    if store_dir is None:
        store.replace_range(build_range_facts(tables, kind, None, None, MONTH, zone), None, None)
    facts = store.read().where((F.col(kind.offer_col) == F.lit(offer_id)) & (F.col("place_id") == F.lit(place_id)))
    return enrich(facts, tables, kind).orderBy(*report_order(kind))


def monthly_offer_place_history(
    spark: SparkSession,
    tables_dir: str,
    deal_id: int = defaults.DEAL_ID,
    place_id: int = defaults.PLACE_ID,
    zone: str = defaults.ZONE,
    store_dir: str | None = None,
) -> DataFrame:
    """Every stored monthly fact of one deal at one place, any month or business, with names."""
    return monthly_history(spark, tables_dir, DEAL_KIND, deal_id, place_id, zone, store_dir)


def monthly_reservation_offer_place_history(
    spark: SparkSession,
    tables_dir: str,
    reservation_deal_id: int = defaults.RESERVATION_DEAL_ID,
    place_id: int = defaults.PLACE_ID,
    zone: str = defaults.ZONE,
    store_dir: str | None = None,
) -> DataFrame:
    """Every stored monthly fact of one reservation deal at one place, any month or business, with names."""
    return monthly_history(spark, tables_dir, RESERVATION_KIND, reservation_deal_id, place_id, zone, store_dir)


def reservation_offer_place_history(
    spark: SparkSession,
    tables_dir: str,
    reservation_deal_id: int = defaults.RESERVATION_DEAL_ID,
    place_id: int = defaults.PLACE_ID,
) -> DataFrame:
    """Every stored daily fact of one reservation deal at one place, with names."""
    return history(spark, tables_dir, RESERVATION_KIND, reservation_deal_id, place_id)


def detail_pairs(spark: SparkSession, tables_dir: str, kind: BookingKind, day: str, zone: str) -> DataFrame:
    tables = Tables(spark, tables_dir)
    stored = tables.stored_facts(kind)
    current = stored.where(F.col("created_at") == F.lit(stamp(day, DAY, zone)))
    return detail_join(current, stored, kind)


def report_detail_join(
    spark: SparkSession, tables_dir: str, day: str = defaults.REPORT_DATE, zone: str = defaults.ZONE
) -> DataFrame:
    """Each stored deal fact of the day paired with all stored facts of its deal and place."""
    return detail_pairs(spark, tables_dir, DEAL_KIND, day, zone)


def reservation_report_detail_join(
    spark: SparkSession, tables_dir: str, day: str = defaults.REPORT_DATE, zone: str = defaults.ZONE
) -> DataFrame:
    """Each stored reservation fact of the day paired with all stored facts of its reservation
    deal and place, across days and businesses, with every measure of the history row."""
    return detail_pairs(spark, tables_dir, RESERVATION_KIND, day, zone)


def refreshed_deal_history(
    spark: SparkSession,
    tables_dir: str,
    day: str = defaults.REPORT_DATE,
    zone: str = defaults.ZONE,
    business_id: int | None = None,
    mode: str = defaults.GATE_MODE,
    store_dir: str | None = None,
) -> DataFrame:
    """Refresh the day's deal facts, then pair each reported one with its deal and place's history.

    The gate and the history read the refreshed store. The history spans all days and businesses.
    """
    tables = Tables(spark, tables_dir)
    store, s = refreshed_day(spark, tables, DEAL_KIND, day, zone, business_id, store_dir)
    reported, facts = store.read_stamp(s), store.read()
    gated = facts
    if business_id is not None:
        reported, gated = (rows.where(F.col("business_id") == F.lit(business_id)) for rows in (reported, facts))
    passed = reported.join(blocked_businesses(gated, tables.deals(), s, mode), "business_id", "left_anti")
    names = ("business_name", "place_name", "province_name", "deal_title")
    return detail_join(enrich(passed, tables, DEAL_KIND), enrich(facts, tables, DEAL_KIND), DEAL_KIND, names)


def expired_deal_gate(
    spark: SparkSession,
    tables_dir: str,
    business_id: int = defaults.BUSINESS_ID,
    day: str = defaults.REPORT_DATE,
    zone: str = defaults.ZONE,
    mode: str = defaults.GATE_MODE,
) -> DataFrame:
    """Whether one business's daily deal report is blocked by expired deals in its stored facts."""
    tables = Tables(spark, tables_dir)
    return business_gate(
        tables.stored_facts(DEAL_KIND), tables.deals(), stamp(day, DAY, zone), business_id, mode
    )


def expired_deal_gate_all(
    spark: SparkSession, tables_dir: str, day: str = defaults.REPORT_DATE, zone: str = defaults.ZONE
) -> DataFrame:
    """Gate flags of every business with stored deal facts."""
    tables = Tables(spark, tables_dir)
    return gate_flags(tables.stored_facts(DEAL_KIND), tables.deals(), stamp(day, DAY, zone))


def expired_deals(
    spark: SparkSession, tables_dir: str, day: str = defaults.REPORT_DATE, zone: str = defaults.ZONE
) -> DataFrame:
    """Deals that have expired by the report day's stamp."""
    s = stamp(day, DAY, zone)
    return (
        Tables(spark, tables_dir)
        .deals()
        .where(F.col("expire_at") < F.lit(s))
        .select(F.col("id").alias("deal_id"), "title", "expire_at")
    )



# ----------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above with their default parameters.
# ----------------------------------------------------------------------------


def enriched_sql(facts_sql: str, kind: BookingKind) -> str:
    """Facts joined to the four name dimensions, written as one SQL join."""
    return f"""
SELECT f.*, b.name AS business_name, p.name AS place_name, v.name AS province_name,
       t.title AS deal_title
FROM ({facts_sql}) f
JOIN dim_business b ON b.id = f.business_id
JOIN dim_2_province_place p ON p.id = f.place_id
JOIN dim_province v ON v.id = f.province_id
JOIN {kind.title_table} t ON t.id = f.{kind.offer_col}
"""


def nested_sql(enriched: str, kind: BookingKind, extra_keys: tuple[str, ...] = ()) -> str:
    fields = ", ".join(f"{c} := e.{c}" for c in kind.place_fields)
    order = ", ".join(f"e.{c} NULLS FIRST" for c in kind.place_fields)
    extra = "".join(f", e.{k}" for k in extra_keys)
    return f"""
SELECT e.business_id, e.{kind.offer_col} AS {kind.report_id}{extra},
       list(struct_pack({fields}) ORDER BY {order}) AS places
FROM ({enriched}) e
GROUP BY e.business_id, e.{kind.offer_col}{extra}
"""


_S = stamp(defaults.REPORT_DATE, DAY, "UTC")
_DEAL_FACT_LIST = ", ".join(DEAL_KIND.fact_columns)

_STORE_AFTER_DAY_REFRESH = f"""
SELECT {_DEAL_FACT_LIST} FROM fact_deal_daily_report WHERE created_at IS DISTINCT FROM {_S}
UNION ALL SELECT {_DEAL_FACT_LIST} FROM ({fact_jobs.DAILY_DEAL_FACTS_SQL})
"""

_GATE_FLAGS = f"""
SELECT s.business_id, COUNT(*) AS fact_rows,
       COUNT(*) FILTER (WHERE d.expire_at < {_S}) AS expired_rows
FROM ({_STORE_AFTER_DAY_REFRESH}) s LEFT JOIN dim_deal d ON d.id = s.deal_id
WHERE s.business_id IS NOT NULL
GROUP BY s.business_id
"""

DAILY_DEAL_REPORTS_SQL = nested_sql(
    enriched_sql(
        f"""SELECT * FROM ({fact_jobs.DAILY_DEAL_FACTS_SQL})
        WHERE business_id NOT IN (SELECT business_id FROM ({_GATE_FLAGS}) WHERE expired_rows > 0)""",
        DEAL_KIND,
    ),
    DEAL_KIND,
)

ALL_BUSINESS_DAILY_DEAL_REPORTS_SQL = f"""
SELECT r.business_id, r.deal_id,
       COALESCE(g.expired_rows > 0, FALSE) AS blocked_any,
       COALESCE(g.expired_rows = g.fact_rows, FALSE) AS blocked_all,
       r.places
FROM ({nested_sql(enriched_sql(fact_jobs.DAILY_DEAL_FACTS_SQL, DEAL_KIND), DEAL_KIND)}) r
LEFT JOIN ({_GATE_FLAGS}) g ON g.business_id = r.business_id
"""

DAILY_RESERVATION_REPORTS_SQL = nested_sql(
    enriched_sql(fact_jobs.DAILY_RESERVATION_FACTS_SQL, RESERVATION_KIND), RESERVATION_KIND
)
MONTHLY_DEAL_REPORTS_SQL = nested_sql(enriched_sql(fact_jobs.MONTHLY_DEAL_FACTS_SQL, DEAL_KIND), DEAL_KIND)
MONTHLY_RESERVATION_REPORTS_SQL = nested_sql(
    enriched_sql(fact_jobs.MONTHLY_RESERVATION_FACTS_SQL, RESERVATION_KIND), RESERVATION_KIND
)
DEAL_REPORT_ARCHIVE_SQL = f"""
SELECT business_id, deal_id, created_at, places FROM ({nested_sql(
    enriched_sql(fact_jobs.DEAL_DAY_BACKFILL_SQL, DEAL_KIND), DEAL_KIND, ("created_at",))})
"""

ENRICHED_DEAL_FACT_ROWS_SQL = enriched_sql(
    f"SELECT * FROM fact_deal_daily_report WHERE created_at = {_S}", DEAL_KIND
)
ENRICHED_RESERVATION_FACT_ROWS_SQL = enriched_sql(
    f"SELECT * FROM fact_reservation_daily_report WHERE created_at = {_S}", RESERVATION_KIND
)
DEAL_PLACE_HISTORY_SQL = enriched_sql(
    f"SELECT * FROM fact_deal_daily_report WHERE deal_id = {defaults.DEAL_ID} "
    f"AND place_id = {defaults.PLACE_ID}",
    DEAL_KIND,
)
MONTHLY_DEAL_PLACE_HISTORY_SQL = enriched_sql(
    f"SELECT * FROM ({fact_jobs.deal_facts_sql(fact_jobs.counted_month_stamp_sql(1000))}) "
    f"WHERE deal_id = {defaults.DEAL_ID} AND place_id = {defaults.PLACE_ID}",
    DEAL_KIND,
)
RESERVATION_PLACE_HISTORY_SQL = enriched_sql(
    f"SELECT * FROM fact_reservation_daily_report WHERE deal_reservation_id = "
    f"{defaults.RESERVATION_DEAL_ID} AND place_id = {defaults.PLACE_ID}",
    RESERVATION_KIND,
)
REPORT_DETAIL_PAIRS_SQL = f"""
SELECT c.business_id, c.place_id, c.deal_id, h.business_id AS history_business_id,
       h.created_at AS history_created_at, h.booked, h.used, h.user_booked, h.user_used
FROM fact_deal_daily_report c
JOIN fact_deal_daily_report h ON h.deal_id = c.deal_id AND h.place_id = c.place_id
WHERE c.created_at = {_S}
"""
RESERVATION_REPORT_DETAIL_PAIRS_SQL = f"""
SELECT c.business_id, c.place_id, c.deal_reservation_id, h.business_id AS history_business_id,
       h.created_at AS history_created_at, h.booked, h.used, h.amount_of_pending,
       h.amount_of_canceled, h.amount_of_rejected, h.amount_of_accepted, h.amount_of_completed,
       h.user_booked, h.user_used
FROM fact_reservation_daily_report c
JOIN fact_reservation_daily_report h
  ON h.deal_reservation_id = c.deal_reservation_id AND h.place_id = c.place_id
WHERE c.created_at = {_S}
"""
REFRESHED_DEAL_HISTORY_SQL = f"""
WITH reported AS ({enriched_sql(
    f"""SELECT * FROM ({fact_jobs.DAILY_DEAL_FACTS_SQL})
    WHERE business_id NOT IN (SELECT business_id FROM ({_GATE_FLAGS}) WHERE expired_rows > 0)""", DEAL_KIND)}),
history AS ({enriched_sql(_STORE_AFTER_DAY_REFRESH, DEAL_KIND)})
SELECT r.business_id, r.place_id, r.deal_id, h.business_id AS history_business_id,
       h.created_at AS history_created_at, h.booked, h.used, h.user_booked, h.user_used,
       h.business_name, h.place_name, h.province_name, h.deal_title
FROM reported r JOIN history h ON h.deal_id = r.deal_id AND h.place_id = r.place_id
"""
MONTHLY_RESERVATION_PLACE_HISTORY_SQL = enriched_sql(
    f"SELECT * FROM ({fact_jobs.reservation_facts_sql(fact_jobs.counted_month_stamp_sql(1))}) "
    f"WHERE deal_reservation_id = {defaults.RESERVATION_DEAL_ID} AND place_id = {defaults.PLACE_ID}",
    RESERVATION_KIND,
)
BUSINESS_GATE_SQL = f"""
SELECT CAST({defaults.BUSINESS_ID} AS BIGINT) AS business_id, COUNT(*) AS fact_rows,
       COUNT(*) FILTER (WHERE d.expire_at < {_S}) AS expired_rows,
       COUNT(*) FILTER (WHERE d.expire_at < {_S}) > 0 AS blocked
FROM fact_deal_daily_report f LEFT JOIN dim_deal d ON d.id = f.deal_id
WHERE f.business_id = {defaults.BUSINESS_ID}
"""
ALL_BUSINESS_GATE_SQL = f"""
SELECT business_id, fact_rows, expired_rows, expired_rows > 0 AS blocked_any,
       expired_rows = fact_rows AS blocked_all
FROM (
  SELECT f.business_id, COUNT(*) AS fact_rows,
         COUNT(*) FILTER (WHERE d.expire_at < {_S}) AS expired_rows
  FROM fact_deal_daily_report f LEFT JOIN dim_deal d ON d.id = f.deal_id
  WHERE f.business_id IS NOT NULL GROUP BY f.business_id
)
"""
EXPIRED_DEALS_SQL = f"SELECT id AS deal_id, title, expire_at FROM dim_deal WHERE expire_at < {_S}"
