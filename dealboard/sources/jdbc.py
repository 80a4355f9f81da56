"""Operational database source and sink over JDBC.

Reads split the table into ranges of a numeric column, one partition per range,
so executors read in parallel. Spark's range split keeps NULLs of the split
column in the first range and leaves the first and last ranges open, so no row
is lost or read twice whatever the bounds. Writes append in one transaction per
partition; a JDBC table cannot have a slice replaced, so slice replacement stays
with the file-based fact store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def column_bounds(
    spark: SparkSession, url: str, table: str, column: str, properties: dict
) -> tuple[int | None, int | None]:
    """MIN and MAX of the split column, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return (row["LO"] if "LO" in row else row["lo"]), (row["HI"] if "HI" in row else row["hi"])


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    schema: StructType,
    properties: dict,
    split_column: str | None = None,
    num_partitions: int = 8,
    bounds: tuple[int, int] | None = None,
    fetch_size: int = 10000,
) -> DataFrame:
    """Read a table in parallel ranges of ``split_column``, cast to the declared schema."""
    props = {"fetchsize": str(fetch_size), **properties}
    if split_column is None:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        lo, hi = bounds or column_bounds(spark, url, table, split_column, props)
        if lo is None or hi is None or lo == hi:
            df = spark.read.jdbc(url, table, properties=props)
        else:
            df = spark.read.jdbc(
                url, table, column=split_column, lowerBound=int(lo), upperBound=int(hi) + 1,
                numPartitions=num_partitions, properties=props,
            )
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(
        *[F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def append_table(
    rows: DataFrame, url: str, table: str, properties: dict, batch_size: int = 10000
) -> None:
    """Append rows; each partition is written as one transaction."""
    props = {"batchsize": str(batch_size), "isolationLevel": "READ_COMMITTED", **properties}
    rows.write.jdbc(url, table, mode="append", properties=props)
