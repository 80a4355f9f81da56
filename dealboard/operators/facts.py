"""Building fact rows from raw bookings, for one period or for a whole date range.

A fact row holds the measures of one (business, place, offer) in one period,
the place's current province, and the period stamp as ``created_at``. Groups
whose place is unknown, or whose province is NULL or unknown, are dropped;
unknown businesses and offers stay (the reports drop them later).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealboard.functions.periods import DAY, MONTH, counted_stamp, period_bounds, range_bounds
from dealboard.operators.metrics import aggregate_measures, keyed_bookings
from dealboard.schemas import BookingKind
from dealboard.sources.tables import Tables


def place_provinces(places: DataFrame, provinces: DataFrame) -> DataFrame:
    """Each place with its province id and name, for places whose province exists.

    Dimension ids are unique, so the inner join keeps one row per place and no
    de-duplication (and no extra shuffle) is needed.
    """
    return (
        places.where(F.col("province_id").isNotNull())
        .join(
            provinces.select(F.col("id").alias("province_id"), F.col("name").alias("province_name")),
            "province_id",
            "inner",
        )
        .select(F.col("id").alias("place_id"), "province_id", "province_name")
    )


def place_province_lookup(places: DataFrame, provinces: DataFrame) -> DataFrame:
    """Distinct (place_id, province_id, province_name) for places whose province exists."""
    return place_provinces(places, provinces).distinct()


def attach_province(measures: DataFrame, lookup: DataFrame, kind: BookingKind) -> DataFrame:
    """Add the place's province and keep the fact columns; unknown places drop out."""
    return measures.join(lookup.select("place_id", "province_id"), "place_id", "inner").select(
        *kind.fact_columns
    )


def period_bookings(
    bookings: DataFrame,
    kind: BookingKind,
    lo: int,
    hi: int,
    business_id: int | None = None,
    include_last_second: bool = False,
) -> DataFrame:
    """Keyed bookings counted in the period [lo, hi] (epoch seconds), stamped with ``hi``.

    The bounds are literals on the raw column, so they reach the Parquet scan.
    ``include_last_second`` also counts the rest of the last second (999 ms of
    millisecond bookings), which the default leaves out.
    """
    unit = kind.unit
    top = hi * unit + (unit - 1 if include_last_second else 0)
    rows = bookings.where(F.col("created_at").between(lo * unit, top))
    if business_id is not None:
        rows = rows.where(F.col("business_id") == F.lit(business_id))
    return keyed_bookings(rows, kind).withColumn("created_at", F.lit(hi).cast("long"))


def stamped_bookings(
    bookings: DataFrame,
    kind: BookingKind,
    grain: str,
    zone: str,
    first: dt.date | str | None = None,
    last: dt.date | str | None = None,
    include_last_second: bool = False,
) -> DataFrame:
    """Keyed bookings of every period of ``grain`` meeting [first, last], each stamped
    with its own period's stamp; bookings that no period counts are left out."""
    lo, hi = range_bounds(first, last, grain, zone)
    rows = bookings
    if lo is not None:
        rows = rows.where(F.col("created_at") >= F.lit(lo * kind.unit))
    if hi is not None:
        rows = rows.where(F.col("created_at") <= F.lit(hi * kind.unit + kind.unit - 1))
    stamped = keyed_bookings(rows, kind).withColumn(
        "created_at",
        counted_stamp(F.col("created_at"), kind.millis, grain, zone, include_last_second),
    )
    return stamped.where(F.col("created_at").isNotNull())


def facts_from_bookings(stamped: DataFrame, tables: Tables, kind: BookingKind) -> DataFrame:
    lookup = place_provinces(tables.places(), tables.provinces())
    return attach_province(aggregate_measures(stamped, kind), lookup, kind)


def build_period_facts(
    tables: Tables,
    kind: BookingKind,
    day: dt.date | str,
    grain: str = DAY,
    zone: str = "UTC",
    business_id: int | None = None,
    include_last_second: bool = False,
) -> DataFrame:
    """Facts of the day or month holding ``day``, for one business or all."""
    lo, hi = period_bounds(day, grain, zone)
    stamped = period_bookings(tables.bookings(kind), kind, lo, hi, business_id, include_last_second)
    return facts_from_bookings(stamped, tables, kind)


def build_day_and_month_facts(
    tables: Tables, kind: BookingKind, day: dt.date | str, zone: str = "UTC", business_id: int | None = None
) -> DataFrame:
    """Facts of a day and of its month, from one scan of the month.

    The month's facts carry its stamp. The day's carry its first second, as both may end alike.
    """
    (first, last), (start, end) = (period_bounds(day, grain, zone) for grain in (DAY, MONTH))
    bookings = period_bookings(
        tables.bookings(kind).withColumn("at", F.col("created_at")), kind, start, end, business_id
    )
    of_day = F.col("at").between(first * kind.unit, last * kind.unit)
    stamps = F.when(of_day, F.array(F.lit(first), F.lit(end))).otherwise(F.array(F.lit(end)))
    stamped = bookings.withColumn("created_at", F.explode(stamps.cast("array<bigint>"))).drop("at")
    return facts_from_bookings(stamped, tables, kind)


def build_range_facts(
    tables: Tables,
    kind: BookingKind,
    first: dt.date | str | None,
    last: dt.date | str | None,
    grain: str = DAY,
    zone: str = "UTC",
    include_last_second: bool = False,
) -> DataFrame:
    """Facts of every period of ``grain`` meeting [first, last], all businesses, in one job.

    Equals the single-period build run period by period. ``None`` leaves a side
    of the range open, so ``(None, None)`` covers the whole booking log.
    """
    stamped = stamped_bookings(
        tables.bookings(kind), kind, grain, zone, first, last, include_last_second
    )
    return facts_from_bookings(stamped, tables, kind)


def touched_slices(
    tables: Tables, kind: BookingKind, first, last, grain: str = DAY, zone: str = "UTC"
) -> DataFrame:
    """(business_id, created_at) of every period slice holding a counted keyed booking."""
    stamped = stamped_bookings(tables.bookings(kind), kind, grain, zone, first, last)
    return stamped.select("business_id", "created_at").distinct()
