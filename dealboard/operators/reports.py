"""Merchant reports over stored facts: names, nesting, the expiry gate and history.

A report row holds one business and offer with the list of its places, each
place carrying its fact counts and the business, place, province and offer
names. Fact rows whose business, place, province (the fact's own stored
province) or offer has no dimension row drop out. Names are copied as stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealboard.operators.joins import many_to_many_join
from dealboard.schemas import NAME_COLUMNS, BookingKind
from dealboard.sources.tables import Tables

GATE_MODES = ("any", "all")


class ReportNotFound(LookupError):
    """The requested report is blocked, as an HTTP 404 would signal."""


def name_dimensions(tables: Tables, kind: BookingKind) -> list[tuple[DataFrame, str]]:
    return [
        (
            tables.businesses().select(
                F.col("id").alias("business_id"), F.col("name").alias("business_name")
            ),
            "business_id",
        ),
        (tables.places().select(F.col("id").alias("place_id"), F.col("name").alias("place_name")), "place_id"),
        (
            tables.provinces().select(
                F.col("id").alias("province_id"), F.col("name").alias("province_name")
            ),
            "province_id",
        ),
        (
            tables.titles(kind).select(
                F.col("id").alias(kind.offer_col), F.col("title").alias("deal_title")
            ),
            kind.offer_col,
        ),
    ]


def enrich(facts: DataFrame, tables: Tables, kind: BookingKind) -> DataFrame:
    """Fact columns plus business_name, place_name, province_name and deal_title.

    Inner equi-joins against the four dimensions, whose ids are unique; Spark
    broadcasts a dimension when its size estimate is under the broadcast
    threshold and otherwise shuffles both sides on the id.
    """
    out = facts
    for dim, key in name_dimensions(tables, kind):
        out = out.join(dim, key, "inner")
    return out.select(*kind.fact_columns, *NAME_COLUMNS)


def report_order(kind: BookingKind) -> list[Column]:
    return [F.col("business_id").asc(), F.col("place_id").asc(), F.col(kind.offer_col).asc()]


def nest(enriched: DataFrame, kind: BookingKind, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per business and offer (and extra keys) with its places sorted by place_id.

    A group holds the places of one offer in one period, so its size is bounded
    by the business's places, whatever the number of bookings behind it.
    """
    place = F.struct(*[F.col(c) for c in kind.place_fields])
    return (
        enriched.groupBy("business_id", kind.offer_col, *extra_keys)
        .agg(F.sort_array(F.collect_list(place)).alias("places"))
        .select("business_id", F.col(kind.offer_col).alias(kind.report_id), *extra_keys, "places")
    )


def expired_deal_ids(deals: DataFrame, stamp: int) -> DataFrame:
    """Deals whose expiry is strictly before the stamp; NULL expiry never expires."""
    return deals.where(F.col("expire_at") < F.lit(stamp)).select(F.col("id").alias("deal_id")).distinct()


def flag_expired(facts: DataFrame, deals: DataFrame, stamp: int) -> DataFrame:
    expired = expired_deal_ids(deals, stamp).withColumn("expired", F.lit(True))
    return facts.join(expired, "deal_id", "left").withColumn(
        "expired", F.coalesce(F.col("expired"), F.lit(False))
    )


def gate_flags(facts: DataFrame, deals: DataFrame, stamp: int) -> DataFrame:
    """Per business with facts: fact_rows, expired_rows, blocked_any, blocked_all."""
    counted = (
        flag_expired(facts.where(F.col("business_id").isNotNull()), deals, stamp)
        .groupBy("business_id")
        .agg(
            F.count(F.lit(1)).alias("fact_rows"),
            F.count_if(F.col("expired")).alias("expired_rows"),
        )
    )
    return counted.select(
        "business_id",
        "fact_rows",
        "expired_rows",
        (F.col("expired_rows") > 0).alias("blocked_any"),
        (F.col("expired_rows") == F.col("fact_rows")).alias("blocked_all"),
    )


def business_gate(facts: DataFrame, deals: DataFrame, stamp: int, business_id: int, mode: str) -> DataFrame:
    """One row for one business: fact_rows, expired_rows and whether its report is blocked.

    A business without fact rows is not blocked.
    """
    if mode not in GATE_MODES:
        raise ValueError(f"gate mode must be one of {GATE_MODES}")
    rows = flag_expired(facts.where(F.col("business_id") == F.lit(business_id)), deals, stamp)
    counted = rows.agg(
        F.count(F.lit(1)).alias("fact_rows"), F.count_if(F.col("expired")).alias("expired_rows")
    )
    if mode == "any":
        blocked = F.col("expired_rows") > 0
    else:
        blocked = (F.col("fact_rows") > 0) & (F.col("expired_rows") == F.col("fact_rows"))
    return counted.select(
        F.lit(business_id).cast("long").alias("business_id"), "fact_rows", "expired_rows", blocked.alias("blocked")
    )


def blocked_businesses(facts: DataFrame, deals: DataFrame, stamp: int, mode: str) -> DataFrame:
    flags = gate_flags(facts, deals, stamp)
    col = "blocked_any" if mode == "any" else "blocked_all"
    return flags.where(F.col(col)).select("business_id")


def to_json_documents(reports: DataFrame, kind: BookingKind) -> DataFrame:
    """business_id, report id and one JSON document per report, NULL fields written as null."""
    doc = F.to_json(
        F.struct(F.col(kind.report_id), F.col("places")), {"ignoreNullFields": "false"}
    )
    return reports.select("business_id", kind.report_id, doc.alias("json"))


def detail_join(
    current: DataFrame, history: DataFrame, kind: BookingKind, names: tuple[str, ...] = ()
) -> DataFrame:
    """Pair each current fact with every stored fact of the same offer and place.

    ``names`` are columns of the history to keep besides its measures.

    Pairs of an offer and a place with very many stored facts are split over several tasks.
    """
    measures = [*kind.additive_measures, "user_booked", "user_used"]
    h = history.select(
        F.col(kind.offer_col),
        F.col("place_id"),
        F.col("business_id").alias("history_business_id"),
        F.col("created_at").alias("history_created_at"),
        *[F.col(m) for m in (*measures, *names)],
    )
    current = current.select("business_id", "place_id", kind.offer_col)
    return many_to_many_join(current, h, [kind.offer_col, "place_id"]).select(
        "business_id", "place_id", kind.offer_col, "history_business_id", "history_created_at", *measures, *names
    )
