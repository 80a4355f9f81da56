"""Load jobs: raw booking files with quarantine, and the name dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealboard.plans.common import work_dir
from dealboard.schemas import DEAL_KIND, DIMENSIONS, RESERVATION_KIND, BookingKind
from dealboard.sources.loads import load_bookings, publish_dimensions
from dealboard.sources.tables import Tables


def booking_load(
    spark: SparkSession, tables_dir: str, kind: BookingKind, out_dir: str | None
) -> DataFrame:
    source = Tables(spark, tables_dir).path(kind.booking_table)
    return load_bookings(spark, source, kind, work_dir(spark, f"{kind.name}-bookings", out_dir))


def deal_booking_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load raw deal booking files, quarantining rows that cannot reach a fact."""
    return booking_load(spark, tables_dir, DEAL_KIND, out_dir)


def reservation_booking_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load raw reservation booking files, quarantining rows that cannot reach a fact."""
    return booking_load(spark, tables_dir, RESERVATION_KIND, out_dir)


def dimension_load(spark: SparkSession, tables_dir: str, publish_dir: str | None = None) -> DataFrame:
    """Publish the five name dimensions as tables and report their row counts."""
    return publish_dimensions(
        spark, tables_dir, work_dir(spark, "dimensions", publish_dir), DIMENSIONS
    )


_KEYED = "business_id IS NOT NULL AND place_id IS NOT NULL AND {offer} IS NOT NULL AND created_at IS NOT NULL"

# Reference SQL (DuckDB): the rows each load keeps, and the dimension row counts.
VALID_DEAL_BOOKINGS_SQL = f"SELECT * FROM dim_3_booked_deal WHERE {_KEYED.format(offer='deal_id')}"
VALID_RESERVATION_BOOKINGS_SQL = (
    f"SELECT * FROM dim_3_booked_reservation WHERE {_KEYED.format(offer='deal_reservation_id')}"
)
DIMENSION_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, COUNT(*) AS row_count FROM {n}" for n in DIMENSIONS
)
