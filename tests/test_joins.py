"""Salted lookups return exactly what a plain join returns."""

import pytest
from conftest import spark_rows
from pyspark.sql import functions as F

from dealboard.operators.joins import key_splits, many_to_many_join, skew_safe_join


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up rows: key 1 holds most rows, with repeats and NULL keys mixed in.
    rows = [(i, 1, f"s{i % 3}") for i in range(600)] + [(i, 1, "s0") for i in range(20)]
    rows += [(1000 + i, 2 + i % 7, None) for i in range(70)] + [(2000, None, "x"), (2001, None, "x")]
    big = spark.createDataFrame(rows, "id long, k long, tag string")
    small = spark.createDataFrame([(1, "one"), (2, "two"), (3, None), (99, "unused")], "k long, name string")
    return big, small


def test_keys_are_split_in_proportion_to_their_rows(spark):
    # Made-up keys: 1 has half of the rows, 2 a tenth, the others few each.
    rows = [(1,)] * 500 + [(2,)] * 100 + [(i,) for i in range(3, 403)] + [(None,)] * 300
    splits = key_splits(spark.createDataFrame(rows, "k long"), ["k"], partitions=20)
    assert spark_rows(splits) == [(1, 10), (2, 2)]


@pytest.mark.parametrize("partitions", [1, 7, 50])
def test_many_to_many_join_equals_plain_join(skewed, partitions):
    big, _ = skewed
    other = big.where("id % 5 = 0").select("k", F.col("id").alias("other_id"))
    plain = big.join(other, "k")
    split = many_to_many_join(big, other, ["k"], partitions)
    assert split.columns == plain.columns
    assert spark_rows(split) == spark_rows(plain)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(skewed, how):
    big, small = skewed
    plain = big.join(small, "k", how)
    salted = skew_safe_join(big, small, "k", how, partitions=8)
    assert salted.columns == plain.columns
    assert spark_rows(salted) == spark_rows(plain)
