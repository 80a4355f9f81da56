"""Fact measures per (business, place, offer[, period]) in one scan of the bookings.

Aggregation runs in two levels:

1. group by the key, the period stamp and ``user_id``: every additive count, and
   whether the user has a completed booking;
2. group by the key and stamp: sum the counts; ``user_booked`` counts the
   non-NULL users of level 1 and ``user_used`` the level-1 rows with a
   completed booking.

The NULL user forms a level-1 group of its own, so it is ignored by
``user_booked`` but counts as one user in ``user_used`` when completed. Both
levels combine partially on the map side, and a hot offer is spread over many
tasks by its users in the first shuffle, so one key holding a large share of
the rows does not land on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealboard.functions.flags import has_code, is_done, is_status
from dealboard.schemas import RESERVATION_STATUSES, BookingKind


def _level1_measures(kind: BookingKind) -> list[Column]:
    if kind.name == "deal":
        measures = [
            F.count("id").alias("booked"),
            F.count_if(is_done()).alias("used"),
        ]
    else:
        measures = [
            F.count("reservation_code").alias("booked"),
            F.count_if(has_code() & is_done()).alias("used"),
        ] + [F.count_if(is_status(s)).alias(f"amount_of_{s}") for s in RESERVATION_STATUSES]
    return measures + [F.max(is_done()).alias("any_done")]


def keyed_bookings(bookings: DataFrame, kind: BookingKind) -> DataFrame:
    """Bookings whose key columns are all present."""
    cond = None
    for c in kind.key:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return bookings.where(cond)


def user_measures(stamped: DataFrame, kind: BookingKind, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Level 1: additive counts and ``any_done`` per key, stamp and user (and ``extra_keys``).

    ``stamped`` holds the counted bookings with non-NULL keys and a
    ``created_at`` column already replaced by the period stamp.
    """
    return stamped.groupBy(*kind.key, "created_at", "user_id", *extra_keys).agg(*_level1_measures(kind))


def merge_user_measures(level1: DataFrame, kind: BookingKind, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Combine level-1 rows of the same key, stamp and user (e.g. old state and a new batch)."""
    return level1.groupBy(*kind.key, "created_at", "user_id", *extra_keys).agg(
        *[F.sum(m).alias(m) for m in kind.additive_measures],
        F.max("any_done").alias("any_done"),
    )


def group_measures(level1: DataFrame, kind: BookingKind) -> DataFrame:
    """Level 2: fact measures per key and stamp from level-1 rows."""
    return level1.groupBy(*kind.key, "created_at").agg(
        *[F.sum(m).alias(m) for m in kind.additive_measures],
        F.count("user_id").alias("user_booked"),
        F.count_if(F.col("any_done")).alias("user_used"),
    )


def aggregate_measures(stamped: DataFrame, kind: BookingKind) -> DataFrame:
    """Measures per key and ``created_at`` stamp, in one scan and two grouped steps."""
    return group_measures(user_measures(stamped, kind), kind)


def distinct_user_status(bookings: DataFrame, kind: BookingKind) -> DataFrame:
    """Distinct (key, user_id, status) among the given bookings; NULL is a value of its own."""
    return bookings.select(*kind.key, "user_id", "status").distinct()
