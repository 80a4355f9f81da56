"""Bookings recorded more than once, and what they add to the merchants' figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealboard.functions.periods import MONTH
from dealboard.operators.facts import place_provinces, stamped_bookings
from dealboard.operators.merchants import booking_measures
from dealboard.schemas import BookingKind
from dealboard.sources.tables import Tables


def monthly_totals(bookings: DataFrame, kind: BookingKind, tables: Tables, zone: str) -> DataFrame:
    """Counted rows, ``booked`` and ``used`` of each business and month.

    Bookings are summed per place before the places' provinces are looked up.
    """
    flags = [measure.alias(name) for name, measure in booking_measures(kind).items()]
    sums = [F.sum(name).alias(name) for name in booking_measures(kind)]
    stamped = stamped_bookings(bookings, kind, MONTH, zone).select("business_id", "place_id", "created_at", *flags)
    known = place_provinces(tables.places(), tables.provinces()).select("place_id")
    by_place = stamped.groupBy("business_id", "place_id", "created_at").agg(*sums).join(known, "place_id", "left_semi")
    return by_place.groupBy("business_id", "created_at").agg(*sums)


def inflation(before: DataFrame, after: DataFrame) -> DataFrame:
    """Business-months that lost rows between two ``monthly_totals``, with their figures in both."""
    keys, measures = ["business_id", "created_at"], ("booked", "used")
    renamed = lambda totals, when: totals.withColumnsRenamed({m: f"{m}_{when}" for m in ("rows", *measures)})
    # The clean log holds every distinct row, so no business-month is missing from it.
    both = renamed(before, "before").join(renamed(after, "after"), keys)
    return both.where(F.col("rows_after") < F.col("rows_before")).select(
        *keys,
        (F.col("rows_before") - F.col("rows_after")).alias("repeats"),
        *(f"{m}_{when}" for m in measures for when in ("before", "after")),
    )
