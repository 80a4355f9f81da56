"""Row-level predicates and 0/1 flags that the fact measures count.

Statuses are compared exactly: case and surrounding spaces matter, so
``'Completed'`` or ``'completed '`` are not completed. A NULL predicate yields 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealboard.schemas import RESERVATION_STATUSES

COMPLETED = "completed"


def is_status(status: str) -> Column:
    """True only when ``status`` equals the word exactly; NULL status gives false."""
    return F.coalesce(F.col("status") == F.lit(status), F.lit(False))


def is_done() -> Column:
    return is_status(COMPLETED)


def has_code() -> Column:
    """A reservation counts as booked when it carries a code; an empty code counts."""
    return F.col("reservation_code").isNotNull()


def as_flag(predicate: Column) -> Column:
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def reservation_flags(bookings: DataFrame) -> DataFrame:
    """Add the seven 0/1 flags of a reservation booking, never NULL."""
    flags = [
        as_flag(has_code()).alias("has_code"),
        as_flag(has_code() & is_done()).alias("is_used"),
    ] + [as_flag(is_status(s)).alias(f"is_{s}") for s in RESERVATION_STATUSES]
    return bookings.select("*", *flags)
