"""A fact table kept as Parquet files laid out by period stamp.

Each period's facts live in their own ``created_at=<stamp>`` partition, so a
reader of one stamp touches only that folder, and a refresh rewrites only the
stamps it changes. Rewrites use dynamic partition overwrite: Spark writes the new
files to a staging folder and, at job commit, replaces each changed partition
folder by a delete and a rename. A reader sees the old slice or the new one
(or, for the instant between that delete and rename, none), never half of
either. A stamp whose new content is empty is cleared by an overwrite with no
rows.

A run may stop in that instant. So new content that may hold stored rows is first
copied to the store's ``_pending`` folder, with a list of its stamps. Every write
begins with ``recover``, which finishes such a commit; a reader that finds a day
missing after a stop can call it too.

Plain Parquet has no transactions, so one writer per store at a time is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealboard.session import shared_dir

STAMP = "created_at"
PENDING = "_pending"


def is_missing_path(err: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err)


class FactStore:
    """Rows laid out by ``created_at`` stamp under ``path``.

    Writes range-partition rows by stamp and then ``spread`` columns: small
    periods share a task and a file, while a large period's rows are split over
    many tasks instead of landing on one.

    ``earlier`` holds facts of an existing table. The store starts from them without copying: a
    period reads from that table until this store writes it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        spread: tuple[str, ...] = ("business_id",),
        earlier: DataFrame | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.spread = spread
        self.columns = [f.name for f in schema.fields]
        self._data_schema = StructType([f for f in schema.fields if f.name != STAMP])
        self._staged: list[str] = []
        self._earlier = earlier
        self._written: set[int] = set()

    # -- reading --------------------------------------------------------------

    def read(self) -> DataFrame:
        """The whole store; an absent store reads as empty."""
        try:
            rows = self.spark.read.schema(self.schema).parquet(self.path).select(*self.columns)
        except AnalysisException as err:
            if not is_missing_path(err):
                raise
            rows = self.spark.createDataFrame([], self.schema)
        if self._earlier is None:
            return rows
        unwritten = F.isnull(STAMP) | ~F.col(STAMP).isin(sorted(self._written))
        return rows.unionByName(self._earlier.select(*self.columns).where(unwritten))

    def read_stamp(self, stamp: int) -> DataFrame:
        """One period's rows, reading only that period's folder."""
        return self.read_stamps([stamp])

    def read_stamps(self, stamps: Iterable[int]) -> DataFrame:
        """The rows of the given periods, reading only their folders.

        One pattern names all of them. Periods without a folder contribute no rows.
        """
        wanted = sorted({int(s) for s in stamps})
        if not wanted:
            return self.spark.createDataFrame([], self.schema)
        if self._earlier is not None and not self._written.issuperset(wanted):
            return self.read().where(F.col(STAMP).isin(wanted))
        pattern = f"{self.path}/{STAMP}={{{','.join(str(s) for s in wanted)}}}"
        try:
            df = self.spark.read.schema(self.schema).option("basePath", self.path).parquet(pattern)
        except AnalysisException as err:
            if not is_missing_path(err):
                raise
            return self.spark.createDataFrame([], self.schema)
        return df.select(*self.columns)

    def read_range(self, lo: int | None, hi: int | None) -> DataFrame:
        df = self.read()
        if lo is not None:
            df = df.where(F.col(STAMP) >= F.lit(lo))
        if hi is not None:
            df = df.where(F.col(STAMP) <= F.lit(hi))
        return df

    # -- writing --------------------------------------------------------------

    def seed(self, rows: DataFrame) -> None:
        """Replace the whole store with ``rows``, e.g. to adopt an existing fact table or to
        rebuild every period at once."""
        (
            rows.select(*self.columns)
            .repartitionByRange(STAMP, *self.spread)
            .write.mode("overwrite")
            .partitionBy(STAMP)
            .parquet(self.path)
        )

    def append(self, rows: DataFrame) -> None:
        """Add rows without removing or merging anything."""
        self.recover()
        if self._earlier is not None:
            rows = self.materialize(rows)
            stamps = {r[0] for r in rows.select(STAMP).distinct().collect()}
            self.overwrite_stamps(self.read_stamps(stamps).unionByName(rows), stamps)
            self.release_staging()
            return
        rows.select(*self.columns).repartitionByRange(STAMP, *self.spread).write.mode("append").partitionBy(
            STAMP
        ).parquet(self.path)

    def materialize(self, rows: DataFrame, schema: StructType | None = None) -> DataFrame:
        """Compute ``rows`` once into a staging table in the shared checkpoint folder.

        This cuts the lineage, so rows derived from the store can overwrite it,
        and later steps reuse the result instead of recomputing it. (An RDD
        checkpoint would compute the plan twice unless cached first.) ``schema`` defaults to the store's.
        """
        schema = schema or self.schema
        staging = f"{shared_dir(self.spark)}/dealboard-staging/{uuid.uuid4().hex}"
        rows.select(*schema.names).write.parquet(staging)
        self._staged.append(staging)
        return self.spark.read.schema(schema).parquet(staging).select(*schema.names)

    def release_staging(self) -> None:
        """Delete the staging tables this store wrote, once no plan reads them any more."""
        staged, self._staged = self._staged, []
        for folder in staged:
            self._delete(folder)

    def _delete(self, folder: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def overwrite_stamps(
        self, rows: DataFrame, stamps: Iterable[int] | None = None, materialized: bool = False
    ) -> None:
        """Make the partitions of ``stamps`` hold exactly ``rows``.

        Rows whose stamp is not listed are ignored; with ``stamps`` omitted the
        stamps of ``rows`` are used. Listed stamps that get no rows are cleared.
        Pass ``materialized`` when ``rows`` already come from ``materialize`` and hold
        nothing read from this store: a rerun can then make them again after a stop.
        """
        if materialized:
            self._swap_in(rows, stamps)
            return
        commit = uuid.uuid4().hex
        folder = f"{self.path}/{PENDING}/{commit}"
        rows.select(*self.columns).write.parquet(f"{folder}/rows")
        rows = self.spark.read.schema(self.schema).parquet(f"{folder}/rows")
        if stamps is None:
            stamps = [r[0] for r in rows.select(STAMP).distinct().collect()]
        listed = [(commit, int(s)) for s in set(stamps)]
        self.spark.createDataFrame(listed, "commit string, stamp long").coalesce(1).write.parquet(f"{folder}/stamps")
        self._swap_in(rows, [s for _, s in listed])
        # The list goes first: without it, the copy is no longer a commit to finish.
        self._delete(f"{folder}/stamps")
        self._staged.append(folder)

    def recover(self) -> None:
        """Finish the commits of runs that stopped before all their partitions were in place."""
        begun = self._pending("stamps", "commit string, stamp long")
        if not begun:
            return
        finished = {r["commit"] for r in self._pending("finished", "commit string")}
        for commit in {r["commit"] for r in begun} - finished:
            folder = f"{self.path}/{PENDING}/{commit}"
            rows = self.spark.read.schema(self.schema).parquet(f"{folder}/rows")
            self._swap_in(rows, [r["stamp"] for r in begun if r["commit"] == commit])
            done = self.spark.createDataFrame([(commit,)], "commit string")
            done.coalesce(1).write.mode("append").parquet(f"{folder}/finished")

    def _pending(self, table: str, schema: str) -> list[Row]:
        """A small table's rows from all commit folders: normally there are none."""
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/{PENDING}/*/{table}").collect()
        except AnalysisException as err:
            if not is_missing_path(err):
                raise
            return []

    def _swap_in(
        self, rows: DataFrame, stamps: Iterable[int] | None, shape: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Replace the partitions of ``stamps`` by stored ``rows``, or by what ``shape`` makes of them."""
        present = {r[0] for r in rows.select(STAMP).distinct().collect()}
        wanted = present if stamps is None else {int(s) for s in stamps}
        keep = present & wanted
        if keep:
            if keep != present:
                rows = rows.where(F.col(STAMP).isin(sorted(keep)))
            dealt = rows.repartitionByRange(STAMP, *self.spread)
            (
                (dealt if shape is None else shape(dealt).select(*self.columns))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(STAMP)
                .parquet(self.path)
            )
        self.clear_stamps(sorted(wanted - present))
        self._written |= wanted

    def clear_stamps(self, stamps: list[int]) -> None:
        """Leave each stamp's partition with no rows; the small writes run concurrently."""
        if not stamps:
            return
        empty = self.spark.createDataFrame([], self._data_schema).coalesce(1)

        def clear(stamp: int) -> None:
            empty.write.mode("overwrite").parquet(f"{self.path}/{STAMP}={int(stamp)}")

        with ThreadPoolExecutor(max_workers=min(8, len(stamps))) as pool:
            list(pool.map(clear, stamps))

    def replace_slice(self, new_rows: DataFrame, stamp: int, business_id: int | None = None) -> None:
        """Replace one business's rows at one stamp, or the whole stamp when no business is given.

        Other businesses at the stamp and every other stamp stay as stored. An
        empty ``new_rows`` simply removes the slice. Running it twice leaves the
        same store as running it once.
        """
        self.recover()
        fresh = new_rows.select(*self.columns).where(F.col(STAMP) == F.lit(stamp))
        if business_id is None:
            self.overwrite_stamps(fresh, [stamp])
        else:
            kept = self.read_stamp(stamp).where(
                ~F.col("business_id").eqNullSafe(F.lit(business_id))
            )
            fresh = fresh.where(F.col("business_id") == F.lit(business_id))
            self.overwrite_stamps(kept.unionByName(fresh), [stamp])
        self.release_staging()

    def replace_range(
        self,
        new_rows: DataFrame,
        lo: int | None,
        hi: int | None,
        shape: Callable[[DataFrame], DataFrame] | None = None,
    ) -> list[int]:
        """Overwrite the stamps in [lo, hi] with ``new_rows`` and return the stamps replaced.

        Between two given bounds, stored stamps that get no new rows are cleared. With an open
        side only stamps that have new rows are replaced, so facts older than the bookings stay.

        ``shape`` groups the new rows into the store's own. Its groups must hold the stamp and the
        ``spread`` columns: they then form where the rows are written, without a shuffle of their own.
        """
        self.recover()
        fresh = new_rows if shape else new_rows.select(*self.columns)
        if lo is not None:
            fresh = fresh.where(F.col(STAMP) >= F.lit(lo))
        if hi is not None:
            fresh = fresh.where(F.col(STAMP) <= F.lit(hi))
        fresh = self.materialize(fresh, fresh.schema)
        replaced = fresh.select(STAMP)
        if lo is not None and hi is not None:
            replaced = replaced.union(self.read_range(lo, hi).select(STAMP))
        stamps = [r[0] for r in replaced.distinct().collect()]
        if shape:
            self._swap_in(fresh, stamps, shape)
        else:
            self.overwrite_stamps(fresh, stamps, materialized=True)
        self.release_staging()
        return stamps

    def merge_slices(self, new_rows: DataFrame, touched: DataFrame) -> None:
        """Replace the (business_id, created_at) slices listed in ``touched`` with ``new_rows``.

        Stored rows of untouched slices stay as stored, even at a touched stamp.
        A touched slice without new rows ends empty.
        """
        self.recover()
        touched = touched.select("business_id", STAMP).distinct()
        stamps = [r[0] for r in touched.select(STAMP).distinct().collect()]
        if not stamps:
            return
        kept = self.read_stamps(stamps).join(touched, ["business_id", STAMP], "left_anti")
        fresh = new_rows.select(*self.columns).join(touched, ["business_id", STAMP], "left_semi")
        self.overwrite_stamps(kept.unionByName(fresh), stamps)
        self.release_staging()
