"""Data-quality checks over bookings and stored facts.

Each check returns only the rows that need attention: stored facts that drifted
from what the bookings give now, duplicate writes, daily and monthly totals that
disagree, bookings that never reach a report, and bookings that no period counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealboard.functions.flags import is_done
from dealboard.functions.periods import (
    MONTH,
    epoch_seconds,
    local_date,
    stamp_of_date,
)
from dealboard.operators.joins import key_splits, skew_safe_join
from dealboard.schemas import BookingKind
from dealboard.sources.tables import Tables


def _differs(a: str, b: str) -> Column:
    return ~F.col(a).eqNullSafe(F.col(b))


def drift(stored: DataFrame, fresh: DataFrame, kind: BookingKind, measures: dict[str, str]) -> DataFrame:
    """Groups where the stored facts disagree with freshly built ones.

    ``measures`` maps an output suffix to the fact column compared, e.g.
    ``{"booked": "booked", "completed": "amount_of_completed"}``. Stored rows are
    summed per group and counted, so repeated writes show up as
    ``stored_rows`` other than 1.
    """
    keys = [*kind.key, "created_at"]
    s = stored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("stored_rows"),
        *[F.sum(col).alias(f"stored_{name}") for name, col in measures.items()],
    )
    f = fresh.select(*keys, *[F.col(col).alias(f"fresh_{name}") for name, col in measures.items()])
    joined = s.join(f, keys, "full_outer").withColumn(
        "stored_rows", F.coalesce(F.col("stored_rows"), F.lit(0)).cast("long")
    )
    cond = F.col("stored_rows") != 1
    for name in measures:
        cond = cond | _differs(f"stored_{name}", f"fresh_{name}")
    return joined.where(cond).select(
        *keys,
        "stored_rows",
        *[F.col(f"stored_{n}").cast("long").alias(f"stored_{n}") for n in measures],
        *[f"fresh_{n}" for n in measures],
    )


def wrong_slices(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Business-days whose stored and fresh rows differ in any column or in how often a row occurs.

    Both sides are compared as bags: a stored row counts +1 and a fresh row -1, and a full row whose
    sum isn't 0 makes its slice wrong.
    """
    rows = stored.withColumn("side", F.lit(1)).unionByName(fresh.withColumn("side", F.lit(-1)))
    counted = rows.groupBy(*stored.columns).agg(
        F.count_if(F.col("side") > 0).alias("stored"), F.count_if(F.col("side") < 0).alias("fresh")
    )
    return (
        counted.groupBy("business_id", "created_at")
        .agg(
            F.sum("stored").alias("stored_rows"),
            F.sum("fresh").alias("fresh_rows"),
            F.sum(F.col("stored") * F.col("booked")).alias("stored_booked"),
            F.sum(F.col("fresh") * F.col("booked")).alias("fresh_booked"),
            F.max(F.col("stored") != F.col("fresh")).alias("wrong"),
        )
        .where("wrong")
        .drop("wrong")
    )


def duplicate_fact_keys(stored: DataFrame, kind: BookingKind) -> DataFrame:
    """Groups stored more than once for the same stamp, with their distinct versions."""
    version = F.struct("province_id", *[c for c in kind.fact_columns if c not in (*kind.key, "province_id", "created_at")])
    return (
        stored.groupBy(*kind.key, "created_at")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(version).alias("distinct_versions"),
            F.sum("booked").alias("total_booked"),
        )
        .where(F.col("copies") > 1)
    )


def period_reconciliation(daily: DataFrame, monthly: DataFrame, kind: BookingKind, measures: list[str]) -> DataFrame:
    """Per group, summed daily values against monthly values, both 0 when absent."""
    keys = list(kind.key)
    d = daily.groupBy(*keys).agg(*[F.sum(m).alias(f"daily_{m}") for m in measures])
    m = monthly.groupBy(*keys).agg(*[F.sum(x).alias(f"monthly_{x}") for x in measures])
    joined = d.join(m, keys, "full_outer")
    for x in measures:
        joined = joined.withColumn(f"daily_{x}", F.coalesce(F.col(f"daily_{x}"), F.lit(0)).cast("long"))
        joined = joined.withColumn(f"monthly_{x}", F.coalesce(F.col(f"monthly_{x}"), F.lit(0)).cast("long"))
    return joined


def long_reconciliation(daily: DataFrame, monthly: DataFrame, kind: BookingKind, measures: list[str]) -> DataFrame:
    """One row per group and measure whose daily sum differs from the monthly value."""
    wide = period_reconciliation(daily, monthly, kind, measures)
    pairs = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(x).alias("measure"),
                    F.col(f"daily_{x}").alias("daily_total"),
                    F.col(f"monthly_{x}").alias("monthly_total"),
                )
                for x in measures
            ]
        )
    )
    return (
        wide.select(*kind.key, pairs.alias("m"))
        .select(*kind.key, "m.measure", "m.daily_total", "m.monthly_total")
        .where(F.col("daily_total") != F.col("monthly_total"))
    )


def unreported(bookings: DataFrame, tables: Tables, kind: BookingKind, offer_reason: str) -> DataFrame:
    """Each booking that fails a report check, with the first failed check as ``reason``.

    Checks in order: a NULL key, an unknown place, a place without a known
    province, an unknown business, an unknown offer. These are row-level joins
    against the dimensions, so hot places, businesses and offers are spread over several tasks.
    """
    places = tables.places().select(
        F.col("id").alias("place_id"), F.col("province_id").alias("_province_id"), F.lit(True).alias("_place")
    )
    provinces = tables.provinces().select(F.col("id").alias("_province_id"), F.lit(True).alias("_province"))
    businesses = tables.businesses().select(F.col("id").alias("business_id"), F.lit(True).alias("_business"))
    offers = tables.titles(kind).select(F.col("id").alias(kind.offer_col), F.lit(True).alias("_offer"))
    place_info = places.join(provinces, "_province_id", "left").select(
        "place_id", "_place", F.coalesce("_province", F.lit(False)).alias("_province")
    )
    joined = bookings
    for dimension, key in ((place_info, "place_id"), (businesses, "business_id"), (offers, kind.offer_col)):
        joined = skew_safe_join(joined, dimension, key, "left", splits=key_splits(bookings, [key]))
    null_key = F.col("business_id").isNull() | F.col("place_id").isNull() | F.col(kind.offer_col).isNull()
    reason = (
        F.when(null_key, "null_key")
        .when(F.col("_place").isNull(), "unknown_place")
        .when(~F.col("_province"), "no_province")
        .when(F.col("_business").isNull(), "unknown_business")
        .when(F.col("_offer").isNull(), offer_reason)
    )
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull())


def day_gap(bookings: DataFrame, zone: str) -> DataFrame:
    """Millisecond bookings in the last 999 ms of their local day, which no daily fact counts."""
    d = local_date(epoch_seconds(F.col("created_at"), True), zone)
    s = stamp_of_date(d, "day", zone)
    return (
        bookings.withColumn("d", d)
        .withColumn("_s", s)
        .where((F.col("created_at") > F.col("_s") * 1000) & (F.col("created_at") < (F.col("_s") + 1) * 1000))
        .withColumn("in_no_month", F.col("d") == F.last_day("d"))
    )


def expired_bookings(bookings: DataFrame, deals: DataFrame) -> DataFrame:
    """Per business and deal, bookings made after the deal had expired.

    The row-level join spreads hot deals over several tasks, and the counts
    combine on the map side before the final shuffle by (business, deal).
    """
    expiry = deals.where(F.col("expire_at").isNotNull()).select(F.col("id").alias("deal_id"), "expire_at")
    keyed = bookings.where(
        F.col("business_id").isNotNull() & F.col("deal_id").isNotNull() & F.col("created_at").isNotNull()
    ).select("business_id", "deal_id", "status", "created_at")
    late = skew_safe_join(keyed, expiry, "deal_id", "inner").where(
        F.col("created_at") > F.col("expire_at") * 1000
    )
    return late.groupBy("business_id", "deal_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(is_done()).alias("completed"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )


def province_drift(stored: DataFrame, places: DataFrame) -> DataFrame:
    """Stored facts whose province differs from the place's current one (or it is NULL)."""
    current = places.select(F.col("id").alias("place_id"), F.col("province_id").alias("current_province_id"))
    return (
        stored.join(current, "place_id", "inner")
        .where(~F.col("province_id").eqNullSafe(F.col("current_province_id")) | F.col("current_province_id").isNull())
        .select(
            "business_id", "place_id", "deal_id", "created_at",
            F.col("province_id").alias("stored_province_id"), "current_province_id",
        )
    )


def period_stamps(bookings: DataFrame, zone: str) -> DataFrame:
    """Tag millisecond bookings with the day and month stamps whose facts count them."""
    d = local_date(epoch_seconds(F.col("created_at"), True), zone)
    day_s = stamp_of_date(d, "day", zone)
    month_s = stamp_of_date(d, MONTH, zone)
    ms = F.col("created_at")
    return bookings.select(
        "*",
        F.when(ms <= day_s * 1000, day_s).alias("day_stamp"),
        F.when(ms <= month_s * 1000, month_s).alias("month_stamp"),
    )
