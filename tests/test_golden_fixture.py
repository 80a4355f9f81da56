"""Hand-built bookings with the edge cases the measures must get right.

All rows are made up for the test. The report day is 2019-09-23 (UTC): the day
runs from 1569196800 to 1569283199 and the month from 1567296000 to 1569887999.
"""

import os
import tempfile

import pytest
from conftest import spark_rows

from dealboard.operators.reports import ReportNotFound
from dealboard.plans import fact_jobs, report_jobs
from dealboard.schemas import TABLE_SCHEMAS

DAY = "2019-09-23"
DAY_STAMP = 1569283199
MONTH_STAMP = 1569887999

ROWS = {
    "dim_business": [(1, "Alpha"), (2, "Beta")],
    "dim_province": [(1, "North"), (2, "South")],
    "dim_2_province_place": [(10, 1, "A-One"), (11, 2, "A-Two"), (12, 99, "A-Orphan"), (20, 1, "B-One")],
    "dim_deal": [(100, "Lunch", 1600000000), (101, "Coffee", None), (200, "Old", 1569283198), (201, "Edge", 1569283199)],
    "dim_deal_reservation": [(500, "Dinner")],
    "dim_3_booked_deal": [
        (1, 1, 10, 100, 1, "completed", 1569196800000),
        (2, 1, 10, 100, 1, "completed", 1569200000000),
        (3, 1, 10, 100, 2, "pending", 1569283199000),
        (4, 1, 10, 100, 3, "completed", 1569283199500),
        (5, 1, 10, 100, None, "completed", 1569200000000),
        (6, 1, 11, 100, 1, None, 1569200000000),
        (7, 1, 12, 100, 4, "completed", 1569200000000),
        (8, 1, 10, 100, 1, "completed", 1569196799000),
        (9, 1, 10, 101, 5, "Completed", 1569200000000),
        (10, 2, 20, 200, 6, "completed", 1569200000000),
        (11, 1, 10, 999, 7, "completed", 1569200000000),
        (12, 1, 10, 100, 8, "completed", 1569888000000),
        (None, 1, 11, 100, 2, "pending", 1569200000000),
        (14, 2, 20, 201, 6, "pending", 1569200000000),
    ],
    "dim_3_booked_reservation": [
        (1, 10, 500, 1, "R1", "completed", 1569196800),
        (1, 10, 500, 2, None, "completed", 1569200000),
        (1, 10, 500, 3, None, "pending", 1569200000),
        (1, 10, 500, 3, "R4", "accepted", 1569200000),
        (1, 10, 500, 4, "", "canceled", 1569200000),
        (1, 10, 500, 5, None, "rejected", 1569283199),
        (1, 10, 500, 6, "R7", "no_show", 1569200000),
        (1, 11, 500, 1, None, "pending", 1569200000),
        (1, 10, 500, 1, "R9", "completed", 1569283200),
    ],
    "fact_deal_daily_report": [],
    "fact_reservation_daily_report": [],
}


@pytest.fixture(scope="module")
def fixture_dir(spark):
    folder = tempfile.mkdtemp(prefix="golden-")
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder


def test_daily_and_monthly_deal_facts(spark, fixture_dir):
    day = spark_rows(fact_jobs.daily_deal_fact(spark, fixture_dir, day=DAY))
    assert day == sorted(
        [
            (1, 10, 1, 100, 4, 3, 2, 2, DAY_STAMP),
            (1, 10, 1, 101, 1, 0, 1, 0, DAY_STAMP),
            (1, 10, 1, 999, 1, 1, 1, 1, DAY_STAMP),
            (1, 11, 2, 100, 1, 0, 2, 0, DAY_STAMP),
            (2, 20, 1, 200, 1, 1, 1, 1, DAY_STAMP),
            (2, 20, 1, 201, 1, 0, 1, 0, DAY_STAMP),
        ],
        key=repr,
    )
    month = spark_rows(fact_jobs.monthly_deal_fact(spark, fixture_dir, month=DAY))
    assert month == sorted(
        [
            (1, 10, 1, 100, 6, 5, 3, 3, MONTH_STAMP),
            (1, 10, 1, 101, 1, 0, 1, 0, MONTH_STAMP),
            (1, 10, 1, 999, 1, 1, 1, 1, MONTH_STAMP),
            (1, 11, 2, 100, 1, 0, 2, 0, MONTH_STAMP),
            (2, 20, 1, 200, 1, 1, 1, 1, MONTH_STAMP),
            (2, 20, 1, 201, 1, 0, 1, 0, MONTH_STAMP),
        ],
        key=repr,
    )


def test_daily_and_monthly_reservation_facts(spark, fixture_dir):
    day = spark_rows(fact_jobs.daily_reservation_fact(spark, fixture_dir, day=DAY))
    assert day == sorted(
        [
            (1, 10, 500, 1, 4, 1, 1, 1, 1, 1, 2, 6, 2, DAY_STAMP),
            (1, 11, 500, 2, 0, 0, 1, 0, 0, 0, 0, 1, 0, DAY_STAMP),
        ],
        key=repr,
    )
    month = spark_rows(fact_jobs.monthly_reservation_fact(spark, fixture_dir, month=DAY))
    assert month == sorted(
        [
            (1, 10, 500, 1, 5, 2, 1, 1, 1, 1, 3, 6, 2, MONTH_STAMP),
            (1, 11, 500, 2, 0, 0, 1, 0, 0, 0, 0, 1, 0, MONTH_STAMP),
        ],
        key=repr,
    )


def places_of(df, id_col):
    return {r[id_col]: [p["place_id"] for p in r["places"]] for r in df.collect()}


def test_reports_and_gate(spark, fixture_dir):
    assert places_of(report_jobs.daily_deal_report(spark, fixture_dir, day=DAY, business_id=1), "deal_id") == {
        100: [10, 11],
        101: [10],
    }
    with pytest.raises(ReportNotFound):
        report_jobs.daily_deal_report(spark, fixture_dir, day=DAY, business_id=2)
    passed = report_jobs.daily_deal_report(spark, fixture_dir, day=DAY, business_id=2, mode="all")
    assert places_of(passed, "deal_id") == {200: [20], 201: [20]}
    monthly = report_jobs.monthly_deal_report(spark, fixture_dir, month=DAY, business_id=2)
    assert places_of(monthly, "deal_id") == {200: [20], 201: [20]}
    for job in (report_jobs.daily_reservation_report, report_jobs.monthly_reservation_report):
        kwargs = {"day": DAY} if job is report_jobs.daily_reservation_report else {"month": DAY}
        assert places_of(job(spark, fixture_dir, business_id=1, **kwargs), "reservation_id") == {500: [10, 11]}
    assert report_jobs.daily_deal_report(spark, fixture_dir, day=DAY, business_id=3).count() == 0


def test_slice_replacement_keeps_other_slices_and_clears_empty_ones(spark, fixture_dir):
    store = tempfile.mkdtemp(prefix="store-") + "/facts"
    fact_jobs.daily_deal_fact(spark, fixture_dir, day=DAY, store_dir=store)
    fact_jobs.daily_deal_fact(spark, fixture_dir, day="2019-09-22", store_dir=store)
    before = spark_rows(fact_jobs.fact_replace_slice(spark, fixture_dir, day=DAY, business_id=1, store_dir=store))
    again = spark_rows(fact_jobs.fact_replace_slice(spark, fixture_dir, day=DAY, business_id=1, store_dir=store))
    assert before == again
    # A business with no bookings that day: its (empty) slice leaves the rest alone.
    after = spark_rows(fact_jobs.fact_replace_slice(spark, fixture_dir, day=DAY, business_id=3, store_dir=store))
    assert after == before
    # Business 2 on 2019-09-22 has no bookings, so replacing it removes nothing but its slice.
    stamps = {r[-1] for r in after}
    assert stamps == {DAY_STAMP, DAY_STAMP - 86400}


def test_an_empty_result_clears_its_slice_and_reruns_do_not_duplicate(spark, fixture_dir):
    from dealboard.sources.fact_store import FactStore

    store_dir = tempfile.mkdtemp(prefix="store-") + "/facts"
    store = FactStore(spark, store_dir, TABLE_SCHEMAS["fact_deal_daily_report"])
    # Made-up stored rows: business 9 (no bookings) on the report day, and a day without bookings.
    quiet_day_stamp = 1546387199  # 2019-01-01 23:59:59 UTC
    store.seed(
        spark.createDataFrame(
            [(9, 10, 1, 100, 5, 5, 5, 5, DAY_STAMP), (1, 10, 1, 100, 7, 7, 7, 7, quiet_day_stamp)],
            TABLE_SCHEMAS["fact_deal_daily_report"],
        )
    )
    after = spark_rows(fact_jobs.fact_replace_slice(spark, fixture_dir, day=DAY, business_id=9, store_dir=store_dir))
    assert [r for r in after if r[0] == 9] == []
    assert [r for r in after if r[-1] == quiet_day_stamp] == [(1, 10, 1, 100, 7, 7, 7, 7, quiet_day_stamp)]
    assert fact_jobs.daily_deal_fact(spark, fixture_dir, day="2019-01-01", store_dir=store_dir).count() == 0
    assert store.read().where(f"created_at = {quiet_day_stamp}").count() == 0

    monthly_dir = tempfile.mkdtemp(prefix="monthly-") + "/facts"
    once = spark_rows(fact_jobs.monthly_deal_fact(spark, fixture_dir, month=DAY, store_dir=monthly_dir))
    twice = spark_rows(fact_jobs.monthly_deal_fact(spark, fixture_dir, month=DAY, store_dir=monthly_dir))
    assert once == twice
    assert FactStore(spark, monthly_dir, TABLE_SCHEMAS["fact_deal_daily_report"]).read().count() == len(once)
