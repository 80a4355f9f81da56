"""Publishing every merchant's reports from one refresh of the facts."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealboard.functions.periods import DAY, MONTH, period_bounds, stamp
from dealboard.operators.facts import build_day_and_month_facts
from dealboard.operators.reports import blocked_businesses, enrich, nest, to_json_documents
from dealboard.plans import defaults
from dealboard.plans.common import daily_store, monthly_store, work_dir
from dealboard.schemas import DEAL_KIND, RESERVATION_KIND, BookingKind
from dealboard.sources.fact_store import FactStore
from dealboard.sources.tables import Tables

REPORTS = ("daily_deal", "monthly_deal", "daily_reservation", "monthly_reservation")
BLOCKED = {"code": 404, "message": "All deals have expired", "errors": []}
RESPONSES = "business_id long, report string, status int, reports long, body string"


def refresh_day_and_month(
    tables: Tables, kind: BookingKind, day: str, zone: str, business_id: int | None, stores: dict[str, FactStore]
) -> dict[str, DataFrame]:
    """Build the day's and its month's facts in one scan, store both, and return them as stored."""
    # The monthly store comes last, and deletes the staging table after its write.
    fresh = stores[MONTH].materialize(build_day_and_month_facts(tables, kind, day, zone, business_id))
    marks = {DAY: period_bounds(day, DAY, zone)[0], MONTH: stamp(day, MONTH, zone)}
    stored = {}
    for grain, store in stores.items():
        s = stamp(day, grain, zone)
        own = fresh.where(F.col("created_at") == F.lit(marks[grain])).withColumn("created_at", F.lit(s).cast("long"))
        store.replace_slice(own, s, business_id)
        rows = store.read_stamp(s)
        stored[grain] = rows if business_id is None else rows.where(F.col("business_id") == F.lit(business_id))
    return stored


def merchant_report_publication(
    spark: SparkSession,
    tables_dir: str,
    day: str = defaults.REPORT_DATE,
    zone: str = defaults.ZONE,
    business_id: int | None = None,
    mode: str = defaults.GATE_MODE,
    store_root: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the responses to each of every merchant's four report requests, and return them.

    The facts of the day and of its month are refreshed once for both booking kinds. Every business
    gets a row per report, with an empty array where there is nothing to report. If the expiry gate
    blocks a business, only its daily deal report changes, to a "not found" response. ``store_root``
    holds the four stores, ``<kind>_daily`` and ``<kind>_monthly``; ``out_dir`` gets the JSON lines.
    """
    tables = Tables(spark, tables_dir)
    documents, deal_store = [], None
    for kind in (DEAL_KIND, RESERVATION_KIND):
        given = {grain: store_root and f"{store_root}/{kind.name}_{grain}" for grain in ("daily", "monthly")}
        stores = {
            DAY: (daily_store(spark, tables, kind, given["daily"]) if kind is DEAL_KIND
                  else monthly_store(spark, kind, given["daily"])),
            MONTH: monthly_store(spark, kind, given["monthly"]),
        }
        deal_store = deal_store or stores[DAY]
        for grain, facts in refresh_day_and_month(tables, kind, day, zone, business_id, stores).items():
            name = f"{'daily' if grain == DAY else 'monthly'}_{kind.name}"
            reports = to_json_documents(nest(enrich(facts, tables, kind), kind), kind)
            documents.append(reports.select("business_id", F.lit(name).alias("report"), "json"))
    every = documents[0]
    for other in documents[1:]:
        every = every.union(other)
    # A business's reports of one period: as many as it has offers.
    bodies = every.groupBy("business_id", "report").agg(
        F.count("*").alias("reports"), F.array_join(F.collect_list("json"), ",").alias("joined")
    )
    blocked = blocked_businesses(deal_store.read(), tables.deals(), stamp(day, DAY, zone), mode)
    businesses = tables.businesses().select(F.col("id").alias("business_id"))
    if business_id is not None:
        businesses = businesses.where(F.col("business_id") == F.lit(business_id))
    requests = businesses.join(blocked.withColumn("blocked", F.lit(True)), "business_id", "left").select(
        "business_id", "blocked", F.explode(F.array(*map(F.lit, REPORTS))).alias("report")
    )
    missing = F.coalesce("blocked", F.lit(False)) & (F.col("report") == REPORTS[0])
    responses = requests.join(bodies, ["business_id", "report"], "left").select(
        "business_id",
        "report",
        F.when(missing, BLOCKED["code"]).otherwise(200).alias("status"),
        F.when(missing, 0).otherwise(F.coalesce("reports", F.lit(0))).cast("long").alias("reports"),
        F.when(missing, json.dumps(BLOCKED, separators=(",", ":")))
        .otherwise(F.concat(F.lit("["), F.coalesce("joined", F.lit("")), F.lit("]")))
        .alias("body"),
    )
    folder = work_dir(spark, "merchant-responses", out_dir)
    responses.repartitionByRange("business_id").write.mode("overwrite").json(folder)
    return spark.read.schema(RESPONSES).json(folder)
