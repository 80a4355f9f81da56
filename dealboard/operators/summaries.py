"""Daily summaries of bookings that add up to any span of dates, distinct customers included.

A summary holds exact counts and two sketches of users for one day and one (business, place,
offer). Sketches merge without counting a user twice, which stored distinct counts can't do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealboard.functions.flags import is_done
from dealboard.operators.facts import place_provinces
from dealboard.operators.merchants import booking_measures
from dealboard.schemas import BookingKind
from dealboard.sources.tables import Tables

# Log2 of a sketch's bucket count: a standard error of about 0.8%, and at most 16 KB each.
# Up to about 1,500 users are kept one by one, so small groups come out exact.
SKETCH_LG_K = 14

GROUP = ("kind", "business_id", "place_id", "offer_id")
SUMMARIES = (
    StructType()
    .add("kind", "string")
    .add("business_id", "long")
    .add("place_id", "long")
    .add("offer_id", "long")
    .add("booked", "long")
    .add("used", "long")
    .add("users_booked", "binary")
    .add("users_used", "binary")
    .add("unknown_used", "boolean")
    .add("created_at", "long")
)


def summarize(stamped: DataFrame, kind: BookingKind, tables: Tables) -> DataFrame:
    """Summaries of counted bookings, whose ``created_at`` is already their day's stamp."""
    measures = booking_measures(kind)
    sketch = lambda users: F.hll_sketch_agg(users, SKETCH_LG_K)
    groups = stamped.groupBy("business_id", "place_id", F.col(kind.offer_col).alias("offer_id"), "created_at").agg(
        *(F.sum(measures[m]).alias(m) for m in ("booked", "used")),
        sketch(F.col("user_id")).alias("users_booked"),
        sketch(F.when(is_done(), F.col("user_id"))).alias("users_used"),
        F.max(is_done() & F.col("user_id").isNull()).alias("unknown_used"),
    )
    known = place_provinces(tables.places(), tables.provinces()).select("place_id")
    return groups.join(known, "place_id", "left_semi").withColumn("kind", F.lit(kind.name)).select(*SUMMARIES.names)


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Figures of every group over all the given days.

    ``user_booked`` and ``user_used`` are estimates in whole users. A completed booking without a user
    counts as one more, as in the facts.
    """
    users = lambda sketches: F.round(F.hll_sketch_estimate(F.hll_union_agg(sketches)))
    unknown: Column = F.max("unknown_used").cast("int")
    return summaries.groupBy(*GROUP).agg(
        F.sum("booked").alias("booked"),
        F.sum("used").alias("used"),
        users("users_booked").cast("double").alias("user_booked"),
        (users("users_used") + unknown).cast("double").alias("user_used"),
    )
