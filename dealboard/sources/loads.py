"""Loading raw booking files and name dimensions under declared schemas.

A booking load splits rows in one pass: rows that can reach a fact (all key
columns and ``created_at`` present) go to the booking table unchanged, the rest
to a quarantine table with the names of their NULL columns. Both tables are the
two partitions of one write, ``<out>/outcome=valid`` and
``<out>/outcome=quarantined``, so the input is scanned once and a rerun replaces
the whole output.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from dealboard.schemas import TABLE_SCHEMAS, BookingKind
from dealboard.sources.tables import check_schema

VALID = "valid"
QUARANTINED = "quarantined"


def required_columns(kind: BookingKind) -> list[str]:
    return [*kind.key, "created_at"]


def null_columns(kind: BookingKind) -> Column:
    """Comma-separated names of the required columns that are NULL."""
    return F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in required_columns(kind)])


def tag_outcome(rows: DataFrame, kind: BookingKind) -> DataFrame:
    """Add ``outcome`` (valid or quarantined) and ``null_columns`` (NULL when valid)."""
    valid = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in required_columns(kind)])
    return rows.select(
        "*",
        F.when(valid, F.lit(VALID)).otherwise(F.lit(QUARANTINED)).alias("outcome"),
        F.when(~valid, null_columns(kind)).alias("null_columns"),
    )


def read_declared(spark: SparkSession, path: str, schema, where: str) -> DataFrame:
    """Read Parquet under a declared schema, failing if any file stores a column with another type."""
    check_schema(spark.read.option("mergeSchema", "true").parquet(path).schema, schema, where)
    return spark.read.schema(schema).parquet(path)


def booking_table_path(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/outcome={VALID}"


def quarantine_path(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/outcome={QUARANTINED}"


def read_outcome(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of one outcome; none if no row of the load had it."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def load_bookings(spark: SparkSession, source: str, kind: BookingKind, out_dir: str) -> DataFrame:
    """Load raw booking files into ``out_dir``; return the booking table as written."""
    raw = read_declared(spark, source, kind.booking_schema, source)
    tag_outcome(raw, kind).write.mode("overwrite").partitionBy("outcome").parquet(out_dir)
    return read_bookings(spark, out_dir, kind)


def read_bookings(spark: SparkSession, out_dir: str, kind: BookingKind) -> DataFrame:
    """The valid rows of a load, with the declared columns only."""
    cols = [f.name for f in kind.booking_schema.fields]
    return read_outcome(spark, booking_table_path(out_dir), kind.booking_schema).select(*cols)


def read_quarantine(spark: SparkSession, out_dir: str, kind: BookingKind) -> DataFrame:
    cols = [f.name for f in kind.booking_schema.fields]
    schema = StructType([*kind.booking_schema.fields, StructField("null_columns", StringType(), True)])
    return read_outcome(spark, quarantine_path(out_dir), schema).select(*cols, "null_columns")


def publish_dimensions(
    spark: SparkSession,
    source_dir: str,
    publish_dir: str,
    names: tuple[str, ...],
    database: str = "dealboard",
) -> DataFrame:
    """Publish each dimension as table ``<database>.<name>`` over ``publish_dir/<name>``,
    replacing the previous copy, and return (table_name, row_count) of the published tables.

    The tables live in their own database so they never shadow a caller's tables.
    """
    root = publish_dir.rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}'")
    counts = []
    for name in names:
        schema = TABLE_SCHEMAS[name]
        df = read_declared(spark, f"{source_dir.rstrip('/')}/{name}.parquet", schema, name)
        table = f"{database}.{name}"
        df.write.mode("overwrite").option("path", f"{root}/{name}").saveAsTable(table)
        counts.append(
            spark.table(table).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
        )
    return reduce(DataFrame.unionByName, counts)
