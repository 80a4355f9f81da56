"""Reading the booking, dimension and stored-fact tables under declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dealboard.schemas import TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """A file's column type differs from the declared one."""


def check_schema(actual: StructType, declared: StructType, where: str) -> None:
    """Fail when a declared column is stored with another type.

    Reads only file footers. Columns missing from the files read as NULL.
    """
    stored = {f.name: f.dataType for f in actual.fields}
    for field in declared.fields:
        if field.name in stored and stored[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{where}: column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


class Tables:
    """The tables of one deployment, stored as ``<root>/<name>.parquet``.

    Every read applies the declared schema, so column pruning and filter
    pushdown reach the Parquet scan and no schema is inferred from the data.
    """

    def __init__(self, spark: SparkSession, root: str, strict: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.strict = strict

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        schema = TABLE_SCHEMAS[name]
        if self.strict:
            check_schema(self.spark.read.parquet(self.path(name)).schema, schema, name)
        return self.spark.read.schema(schema).parquet(self.path(name))

    # Named accessors keep job code readable.
    def deal_bookings(self) -> DataFrame:
        return self.read("dim_3_booked_deal")

    def reservation_bookings(self) -> DataFrame:
        return self.read("dim_3_booked_reservation")

    def bookings(self, kind) -> DataFrame:
        return self.read(kind.booking_table)

    def businesses(self) -> DataFrame:
        return self.read("dim_business")

    def places(self) -> DataFrame:
        return self.read("dim_2_province_place")

    def provinces(self) -> DataFrame:
        return self.read("dim_province")

    def deals(self) -> DataFrame:
        return self.read("dim_deal")

    def reservation_deals(self) -> DataFrame:
        return self.read("dim_deal_reservation")

    def titles(self, kind) -> DataFrame:
        return self.read(kind.title_table)

    def stored_facts(self, kind) -> DataFrame:
        return self.read(kind.stored_fact_table)
