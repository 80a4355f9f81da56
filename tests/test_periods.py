"""Period bounds and per-row stamps agree in every zone, daylight-saving days included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dealboard.functions import periods as P


def test_known_bounds():
    assert P.day_bounds("2019-09-23", "UTC") == (1569196800, 1569283199)
    assert P.month_bounds("2019-09-23", "UTC") == (1567296000, 1569887999)
    assert P.day_bounds("2019-09-23", "Asia/Ho_Chi_Minh") == (1569171600, 1569257999)
    assert P.month_bounds("2019-09-23", "Asia/Ho_Chi_Minh") == (1567270800, 1569862799)
    assert P.month_bounds("2024-02-10", "UTC")[1] - P.month_bounds("2024-02-10", "UTC")[0] == 29 * 86400 - 1


@pytest.mark.parametrize(
    "zone", ["UTC", "Asia/Ho_Chi_Minh", "America/New_York", "Europe/Berlin", "America/Santiago", "Pacific/Apia"]
)
@pytest.mark.parametrize("grain", [P.DAY, P.MONTH])
def test_row_stamps_match_scalar_bounds(spark, zone, grain):
    days = [
        dt.date(2024, 2, 29), dt.date(2024, 3, 10), dt.date(2024, 3, 31), dt.date(2024, 11, 3),
        dt.date(2024, 10, 27), dt.date(2024, 4, 6), dt.date(2024, 9, 7), dt.date(2023, 12, 31),
        dt.date(1975, 6, 13), dt.date(1970, 1, 15), dt.date(2011, 12, 29), dt.date(2011, 12, 31),
    ]
    rows = []
    for d in days:
        lo, hi = P.period_bounds(d, grain, zone)
        # Instants at both ends of the period and just outside it, in milliseconds.
        rows += [(lo * 1000, hi), (hi * 1000, hi), (hi * 1000 + 500, None), (lo * 1000 - 1, "prev")]
    df = spark.createDataFrame([(r[0],) for r in rows], "created_at long")
    got = [
        r[0]
        for r in df.select(P.counted_stamp(F.col("created_at"), True, grain, zone)).collect()
    ]
    for (ms, want), value in zip(rows, got):
        if want == "prev":
            continue
        assert value == want, (zone, grain, ms)


def test_local_dates_do_not_depend_on_the_session_zone(spark):
    df = spark.createDataFrame([(1705708799,), (1705708800,)], "s long")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        shifted = [r[0] for r in df.select(P.local_date(F.col("s"), "Asia/Ho_Chi_Minh")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert shifted == [dt.date(2024, 1, 20), dt.date(2024, 1, 20)]


@pytest.mark.parametrize("zone", ["Asia/Ho_Chi_Minh", "Asia/Kolkata", "Pacific/Apia", "Europe/Berlin"])
def test_fixed_offset_span_matches_spark_conversions(spark, zone):
    """Inside a zone's last fixed-offset span the arithmetic equals Spark's own conversion."""
    tail = P.offset_tail(zone)
    # Where clocks change every year there is no such span, and any instant will do.
    start = tail.since if tail.since is not None and tail.since < 4_000_000_000 else 100_000
    instants = [start + k for k in (-90000, -3601, -1, 0, 1, 3600, 86399, 86400 * 400 + 7)]
    instants += [0, 1705708799, 1705708800, 1714496397]
    df = spark.createDataFrame([(i,) for i in instants], "s long")
    slow_date = F.date_from_unix_date(
        F.floor(
            F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(F.col("s")), F.lit(zone))) / F.lit(86400)
        ).cast("int")
    )
    d = P.local_date(F.col("s"), zone)
    next_day = F.timestamp_seconds((F.unix_date(d).cast("long") + 1) * 86400)
    slow_stamp = F.unix_seconds(F.to_utc_timestamp(next_day, F.lit(zone))) - 1
    rows = df.select(d.alias("fast"), slow_date.alias("slow"), P.stamp_of_date(d, P.DAY, zone).alias("fs"),
                     slow_stamp.alias("ss")).collect()
    for r in rows:
        assert r["fast"] == r["slow"]
        assert r["fs"] == r["ss"]


def test_repeated_hour_before_midnight_counts_in_its_day(spark):
    first, last = P.day_bounds("2024-10-26", "Asia/Beirut")
    assert last - first + 1 == 25 * 3600
    row = spark.range(1).select(P.stamp_of_date(F.lit("2024-10-26").cast("date"), P.DAY, "Asia/Beirut").alias("s")).first()
    assert row.s == last


def test_clock_changes_go_on_after_the_year_2100(spark):
    instant = int(dt.datetime(2101, 7, 1, 22, 30, tzinfo=dt.timezone.utc).timestamp())
    row = spark.range(1).select(P.local_date(F.lit(instant).cast("long"), "Europe/Berlin").alias("d")).first()
    assert row.d == dt.date(2101, 7, 2)
