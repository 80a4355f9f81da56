"""Helpers shared by the job entry points."""

from __future__ import annotations

from pyspark.sql import SparkSession

from dealboard.schemas import BookingKind
from dealboard.session import new_run_dir
from dealboard.sources.fact_store import FactStore
from dealboard.sources.tables import Tables


def daily_store(
    spark: SparkSession, tables: Tables, kind: BookingKind, store_dir: str | None
) -> FactStore:
    """The daily fact store of a booking kind.

    Without ``store_dir`` a new store is made in a run folder on top of the deployment's
    stored daily facts: the job starts from what an earlier run wrote, and copies none of the
    days that it leaves alone.
    """
    if store_dir is not None:
        return FactStore(spark, store_dir, kind.fact_schema)
    path = f"{new_run_dir(spark, kind.name)}/daily_facts"
    return FactStore(spark, path, kind.fact_schema, earlier=tables.stored_facts(kind))


def monthly_store(spark: SparkSession, kind: BookingKind, store_dir: str | None) -> FactStore:
    """The monthly fact store of a booking kind; without ``store_dir``, a new empty one."""
    path = store_dir or f"{new_run_dir(spark, kind.name)}/monthly_facts"
    return FactStore(spark, path, kind.fact_schema)


def work_dir(spark: SparkSession, label: str, given: str | None) -> str:
    return given or new_run_dir(spark, label)
