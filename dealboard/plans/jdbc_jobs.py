"""Jobs that reach the operational database over JDBC.

They need a database URL and credentials, so they take them as arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealboard.functions.periods import DAY
from dealboard.operators.facts import build_period_facts
from dealboard.plans import defaults
from dealboard.schemas import DEAL_KIND
from dealboard.sources.jdbc import append_table, read_table
from dealboard.sources.tables import Tables


def jdbc_booking_source(
    spark: SparkSession,
    url: str,
    properties: dict,
    table: str = "dim_3_booked_deal",
    split_column: str = "id",
    num_partitions: int = 8,
) -> DataFrame:
    """The deal booking table read from the database in parallel ranges of ``split_column``."""
    return read_table(spark, url, table, DEAL_KIND.booking_schema, properties, split_column, num_partitions)


def fact_jdbc_append(
    spark: SparkSession,
    tables_dir: str,
    url: str,
    properties: dict,
    table: str = "fact_deal_daily_report",
    day: str = defaults.REPORT_DATE,
    zone: str = defaults.ZONE,
    business_id: int | None = None,
) -> DataFrame:
    """Append one day's freshly built deal facts to the database fact table; return its rows."""
    facts = build_period_facts(Tables(spark, tables_dir), DEAL_KIND, day, DAY, zone, business_id)
    append_table(facts, url, table, properties)
    return read_table(spark, url, table, DEAL_KIND.fact_schema, properties)
