"""Row-level joins that stay balanced when a few keys hold most of the rows.

A plain shuffle join sends all rows of a key to one task. Here every key with more rows than
an average partition is split, in proportion to its number of rows: its rows are spread over
that many buckets, and the other side's rows of the key are copied to each. At most one key
per partition can be that large, so the list of splits is small at any scale. The result
equals the plain join, and the plan is the same whether or not such keys exist.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
SPLITS, OTHER_SPLITS = "_splits", "_other_splits"


def key_splits(rows: DataFrame, keys: list[str], name: str = SPLITS, partitions: int | None = None) -> DataFrame:
    """The keys with more rows than an average partition, and the number of partitions they fill.

    ``partitions`` defaults to the session's number of shuffle partitions, which also bounds the
    number of keys returned.
    """
    partitions = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = rows.dropna(subset=keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    average = F.greatest(sizes.agg(F.sum("_n") / partitions).scalar(), F.lit(1.0))
    return sizes.where(F.col("_n") > average).select(*keys, F.ceil(F.col("_n") / average).cast("int").alias(name))


def _bucket(columns: list[str], splits: str) -> Column:
    """A row's bucket among its key's: a hash of the row, so that a rerun deals it alike."""
    return F.pmod(F.xxhash64(*(F.col(f"`{c}`") for c in columns)), F.col(splits)).cast("int")


def _all_buckets(splits: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(splits) - 1))


def _with_splits(rows: DataFrame, splits: DataFrame, keys: list[str], name: str) -> DataFrame:
    # Bounded by the number of partitions, see key_splits.
    return rows.join(F.broadcast(splits), keys, "left").withColumn(name, F.coalesce(name, F.lit(1)))


def skew_safe_join(
    big: DataFrame,
    small: DataFrame,
    key: str | list[str],
    how: str,
    partitions: int | None = None,
    splits: DataFrame | None = None,
) -> DataFrame:
    """``big.join(small, key, how)`` with the large keys of ``big`` split.

    ``small`` must hold at most one row per key, as a dimension does. In a chain of joins, pass the
    ``key_splits`` of the first rows, so that no join is computed again to count its keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    keys = [key] if isinstance(key, str) else key
    splits = key_splits(big, keys, partitions=partitions) if splits is None else splits
    spread = _with_splits(big, splits, keys, SPLITS).withColumn(SALT, _bucket(big.columns, SPLITS)).drop(SPLITS)
    copies = _with_splits(small, splits, keys, SPLITS).withColumn(SALT, _all_buckets(SPLITS)).drop(SPLITS)
    return spread.join(copies, [*keys, SALT], how).drop(SALT)


def many_to_many_join(left: DataFrame, right: DataFrame, keys: list[str], partitions: int | None = None) -> DataFrame:
    """``left.join(right, keys)`` with the large keys of both sides split.

    The pairs of a key form a grid: each left row goes to one row of buckets and each right row to
    one column, so that every pair meets in exactly one bucket.
    """
    rows = key_splits(left, keys, SPLITS, partitions)
    columns = key_splits(right, keys, OTHER_SPLITS, partitions)

    def dealt(side: DataFrame, own: str, other: str, salts: tuple[str, str]) -> DataFrame:
        sized = _with_splits(_with_splits(side, rows, keys, SPLITS), columns, keys, OTHER_SPLITS)
        fixed = sized.withColumn(salts[0], _bucket(side.columns, own))
        return fixed.withColumn(salts[1], _all_buckets(other)).drop(SPLITS, OTHER_SPLITS)

    first, second = f"{SALT}_row", f"{SALT}_column"
    dealt_left = dealt(left, SPLITS, OTHER_SPLITS, (first, second))
    dealt_right = dealt(right, OTHER_SPLITS, SPLITS, (second, first))
    return dealt_left.join(dealt_right, [*keys, first, second]).drop(first, second)
