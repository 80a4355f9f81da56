"""Declared schemas of every input, fact and report, and the two booking kinds.

A booking kind bundles what differs between deal and reservation bookings: the
offer column, the time unit of ``created_at``, the measures, the title
dimension and the name of the id in reports.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _longs(*names: str) -> list[StructField]:
    return [StructField(n, LongType(), True) for n in names]


DEAL_BOOKINGS = StructType(
    _longs("id", "business_id", "place_id", "deal_id", "user_id")
    + [StructField("status", StringType(), True)]
    + _longs("created_at")
)

RESERVATION_BOOKINGS = StructType(
    _longs("business_id", "place_id", "deal_reservation_id", "user_id")
    + [
        StructField("reservation_code", StringType(), True),
        StructField("status", StringType(), True),
    ]
    + _longs("created_at")
)

BUSINESS = StructType(_longs("id") + [StructField("name", StringType(), True)])
PLACE = StructType(_longs("id", "province_id") + [StructField("name", StringType(), True)])
PROVINCE = StructType(_longs("id") + [StructField("name", StringType(), True)])
DEAL = StructType(
    _longs("id") + [StructField("title", StringType(), True)] + _longs("expire_at")
)
DEAL_RESERVATION = StructType(_longs("id") + [StructField("title", StringType(), True)])

DEAL_FACT_COLUMNS = (
    "business_id", "place_id", "province_id", "deal_id",
    "booked", "used", "user_booked", "user_used", "created_at",
)
RESERVATION_STATUSES = ("pending", "canceled", "rejected", "accepted", "completed")
RESERVATION_FACT_COLUMNS = (
    "business_id", "place_id", "deal_reservation_id", "province_id", "booked", "used",
    *(f"amount_of_{s}" for s in RESERVATION_STATUSES),
    "user_booked", "user_used", "created_at",
)

DEAL_FACTS = StructType(_longs(*DEAL_FACT_COLUMNS))
RESERVATION_FACTS = StructType(_longs(*RESERVATION_FACT_COLUMNS))

NAME_COLUMNS = ("business_name", "place_name", "province_name", "deal_title")

# Field order of one place inside a nested report.
DEAL_PLACE_FIELDS = (
    "place_id", "booked", "used", "user_booked", "user_used",
    "province_name", "deal_title", "place_name", "business_name",
)
RESERVATION_PLACE_FIELDS = (
    "place_id", "booked", "used",
    *(f"amount_of_{s}" for s in RESERVATION_STATUSES),
    "user_booked", "user_used",
    "province_name", "deal_title", "place_name", "business_name",
)


def place_struct(fields: tuple[str, ...]) -> StructType:
    return StructType(
        [
            StructField(f, StringType() if f in NAME_COLUMNS else LongType(), True)
            for f in fields
        ]
    )


DEAL_REPORT = StructType(
    _longs("business_id", "deal_id")
    + [StructField("places", ArrayType(place_struct(DEAL_PLACE_FIELDS), True), True)]
)
RESERVATION_REPORT = StructType(
    _longs("business_id", "reservation_id")
    + [StructField("places", ArrayType(place_struct(RESERVATION_PLACE_FIELDS), True), True)]
)

# Table name -> declared schema, for every table this library reads by name.
TABLE_SCHEMAS: dict[str, StructType] = {
    "dim_3_booked_deal": DEAL_BOOKINGS,
    "dim_3_booked_reservation": RESERVATION_BOOKINGS,
    "dim_business": BUSINESS,
    "dim_2_province_place": PLACE,
    "dim_province": PROVINCE,
    "dim_deal": DEAL,
    "dim_deal_reservation": DEAL_RESERVATION,
    "fact_deal_daily_report": DEAL_FACTS,
    "fact_reservation_daily_report": RESERVATION_FACTS,
}

DIMENSIONS = (
    "dim_business", "dim_2_province_place", "dim_province", "dim_deal", "dim_deal_reservation",
)


@dataclass(frozen=True)
class BookingKind:
    """What distinguishes one kind of booking log from the other."""

    name: str
    booking_table: str
    booking_schema: StructType
    offer_col: str
    millis: bool
    title_table: str
    report_id: str
    stored_fact_table: str
    fact_columns: tuple[str, ...]
    fact_schema: StructType
    place_fields: tuple[str, ...]
    report_schema: StructType

    @property
    def key(self) -> tuple[str, str, str]:
        return ("business_id", "place_id", self.offer_col)

    @property
    def unit(self) -> int:
        """Booking time units per second."""
        return 1000 if self.millis else 1

    @property
    def additive_measures(self) -> tuple[str, ...]:
        return tuple(
            c for c in self.fact_columns
            if c not in self.key and c not in ("province_id", "created_at", "user_booked", "user_used")
        )


DEAL_KIND = BookingKind(
    name="deal",
    booking_table="dim_3_booked_deal",
    booking_schema=DEAL_BOOKINGS,
    offer_col="deal_id",
    millis=True,
    title_table="dim_deal",
    report_id="deal_id",
    stored_fact_table="fact_deal_daily_report",
    fact_columns=DEAL_FACT_COLUMNS,
    fact_schema=DEAL_FACTS,
    place_fields=DEAL_PLACE_FIELDS,
    report_schema=DEAL_REPORT,
)

RESERVATION_KIND = BookingKind(
    name="reservation",
    booking_table="dim_3_booked_reservation",
    booking_schema=RESERVATION_BOOKINGS,
    offer_col="deal_reservation_id",
    millis=False,
    title_table="dim_deal_reservation",
    report_id="reservation_id",
    stored_fact_table="fact_reservation_daily_report",
    fact_columns=RESERVATION_FACT_COLUMNS,
    fact_schema=RESERVATION_FACTS,
    place_fields=RESERVATION_PLACE_FIELDS,
    report_schema=RESERVATION_REPORT,
)
