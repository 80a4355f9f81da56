"""Analyses over both kinds of bookings: against reference SQL, and on rows counted by hand."""

import datetime as dt
import os
import tempfile

import pytest
from conftest import assert_same_rows, spark_rows
from pyspark.sql import functions as F

from dealboard.functions.periods import DAY
from dealboard.operators import merchants
from dealboard.plans import merchant_jobs as mj
from dealboard.schemas import TABLE_SCHEMAS
from dealboard.sources.tables import Tables

DAY_SECONDS = 86_400
JAN_1 = 1_704_067_200  # 2024-01-01 00:00 UTC
JANUARY, FEBRUARY = JAN_1 + 31 * DAY_SECONDS - 1, JAN_1 + 60 * DAY_SECONDS - 1


def at(day, millis=True):
    """Noon of a day counted from 2024-01-01, in the unit of deal or reservation times."""
    return (JAN_1 + day * DAY_SECONDS + DAY_SECONDS // 2) * (1000 if millis else 1)


# Made-up bookings of business 1, whose user 7 books both kinds, and of business 2.
ROWS = {
    "dim_business": [(1, "Alpha"), (2, "Beta")],
    "dim_province": [(1, "North")],
    "dim_2_province_place": [(10, 1, "One"), (11, 1, "Two"), (12, 9, "Lost"), (13, 1, None)],
    "dim_deal": [(100, "Lunch", JAN_1 + 5 * DAY_SECONDS), (101, "Tea", None)],
    "dim_deal_reservation": [(500, "Dinner")],
    "dim_3_booked_deal": [
        (1, 1, 10, 100, 7, "completed", at(0)),
        (2, 1, 11, 100, 7, "completed", at(3)),
        (None, 1, 10, 100, 8, "pending", at(3)),
        (4, 1, 10, 100, None, "completed", at(20)),
        (5, 1, 12, 100, 9, "completed", at(1)),
        (6, 2, 13, 101, 7, "Completed", at(40)),
        (7, 1, 10, 101, 7, "completed", at(40)),
    ],
    "dim_3_booked_reservation": [
        (1, 10, 500, 7, "R1", "completed", at(3, False)),
        (1, 10, 500, 6, None, "completed", at(41, False)),
    ],
    "fact_deal_daily_report": [],
    "fact_reservation_daily_report": [],
}


def write_tables(spark, tables):
    folder = tempfile.mkdtemp(prefix="merchants-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.fixture(scope="module")
def small_dir(spark):
    return write_tables(spark, ROWS)


@pytest.mark.parametrize(
    "job, sql",
    [
        (mj.merchant_activity_trend, mj.ACTIVITY_TREND_SQL),
        (mj.merchant_customer_months, mj.CUSTOMER_MONTHS_SQL),
        (mj.programme_overview, mj.PROGRAMME_OVERVIEW_SQL),
        (mj.reservation_deal_follow_up, mj.FOLLOW_UP_SQL),
        (mj.province_place_ranking, mj.PLACE_RANKING_SQL),
        (mj.expired_deal_closing_report, mj.EXPIRED_DEAL_CLOSING_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_jobs_match_their_reference(spark, sample_dir, duck, job, sql):
    assert_same_rows(job(spark, sample_dir), duck, sql)


def test_customers_are_new_once_per_business(spark, small_dir):
    found = mj.merchant_customer_months(spark, small_dir)
    assert spark_rows(found) == [
        (1, JANUARY, 3, 3, 1, 1, 2, 1, 2, 0),
        (1, FEBRUARY, 1, 1, 0, 0, 2, 0, 1, 1),
        (2, FEBRUARY, 1, 0, 0, 0, 1, 0, 1, 0),
    ]
    assert found.where("new_users + returning_users <> users").count() == 0


def test_week_counts_a_user_once_and_fills_quiet_days(spark, small_dir):
    found = spark_rows(mj.merchant_activity_trend(spark, small_dir, first="2024-01-03", last="2024-01-21"))
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    expected = [(1, day(2), 0, 1, 0, 1), (1, day(3), 2, 3, 2, 2)]
    expected += [(1, day(n), 0, 3, 0, 2) for n in (4, 5, 6)] + [(1, day(n), 0, 2, 0, 2) for n in (7, 8, 9)]
    assert sorted(found) == expected + [(1, day(20), 1, 1, 0, 0)]


def test_equal_places_share_a_position(spark, small_dir):
    found = mj.province_place_ranking(spark, small_dir, month="2024-02-01")
    assert spark_rows(found) == [(1, "North", 10, "One", 1, 1, 1.0, 1), (1, "North", 13, None, 0, 1, 0.0, 2)]
    january = mj.province_place_ranking(spark, small_dir, month="2024-01-01").select("place_id", "used", "share", "position")
    assert spark_rows(january) == [(10, 3, 0.75, 1), (11, 1, 0.25, 2)]


def test_user_of_two_places_counts_once_for_the_deal(spark, small_dir):
    rows = mj.expired_deal_closing_report(spark, small_dir, day="2024-01-31").collect()
    assert [r[:7] for r in rows] == [(1, 100, JAN_1 + 5 * DAY_SECONDS, 3, 3, 2, 2)]
    assert [tuple(p) for p in rows[0]["places"]] == [
        (10, 2, 2, 2, 2, "North", "Lunch", "One", "Alpha"),
        (11, 1, 1, 1, 1, "North", "Lunch", "Two", "Alpha"),
    ]
    assert mj.expired_deal_closing_report(spark, small_dir, day="2024-01-31", business_id=2).count() == 0


def test_users_and_businesses_count_once_at_each_level(spark, small_dir):
    found = mj.programme_overview(spark, small_dir).where(f"created_at = {FEBRUARY}")
    assert spark_rows(found.drop("created_at")) == [
        ("business", 1, 1, None, 1, 1, 0, 0, 2, 1, 1),
        ("business", 1, 2, None, 1, 0, 0, 0, 1, 1, 1),
        ("place", 1, 1, 10, 1, 1, 0, 0, 2, 1, 1),
        ("place", 1, 2, 13, 1, 0, 0, 0, 1, 1, 1),
        ("programme", None, None, None, 2, 1, 0, 0, 2, 2, 2),
        ("province", 1, None, None, 2, 1, 0, 0, 2, 2, 2),
    ]


def test_delay_runs_to_the_next_deal_of_any_later_day(spark):
    # Made-up bookings of user 7: two deals in the first reservation's second and one in the next month.
    deals = [
        (1, 1, 10, 100, 7, "pending", at(3) + 250),
        (2, 1, 11, 100, 7, "pending", at(3) + 900),
        (3, 1, 11, 100, 7, None, at(40)),
        (4, 2, 10, 100, 7, None, at(5)),
        (5, 1, 12, 100, 7, None, at(6)),
        (6, 1, 10, 100, None, None, at(50)),
    ]
    reserved = [
        (1, 10, 500, 7, None, None, at(3, False)),
        (1, 10, 500, 7, None, None, at(3, False)),
        (1, 10, 500, 7, "R", None, at(3, False) + 1),
        (1, 10, 500, 7, "R", None, at(41, False)),
        (1, 10, 500, None, "R", None, at(3, False)),
    ]
    folder = write_tables(spark, ROWS | {"dim_3_booked_deal": deals, "dim_3_booked_reservation": reserved})
    mean_delay = (0.25 + 0.25 + 37 * DAY_SECONDS - 1) / 3
    found = spark_rows(mj.reservation_deal_follow_up(spark, folder))
    assert found == [(1, JANUARY, 3, 3, round(mean_delay, 6)), (1, FEBRUARY, 1, 0, None)]


def test_larger_logs_get_more_tasks_instead_of_larger_ones(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(merchants, "TASK_BOOKINGS", 4_000)
    activity = merchants.user_activity(Tables(spark, sample_dir), DAY, "UTC")
    rows = F.sum(F.col("deal_rows") + F.col("reservation_rows"))
    loads = [r[1] for r in activity.groupBy(F.spark_partition_id()).agg(rows).collect()]
    assert sum(loads) > 60_000 and max(loads) < 8_000
