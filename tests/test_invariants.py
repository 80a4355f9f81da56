"""Properties that must hold between jobs, whatever the data."""

from conftest import spark_rows
from pyspark.sql import functions as F

from dealboard.functions.periods import DAY, MONTH, dates_between
from dealboard.operators.facts import build_period_facts, build_range_facts
from dealboard.plans import check_jobs
from dealboard.schemas import DEAL_KIND, RESERVATION_KIND
from dealboard.sources.tables import Tables


def test_backfill_equals_period_by_period_runs_across_a_dst_switch(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    zone = "Europe/Berlin"
    first, last = "2024-03-30", "2024-04-01"
    for kind in (DEAL_KIND, RESERVATION_KIND):
        backfill = spark_rows(build_range_facts(tables, kind, first, last, DAY, zone))
        single = []
        for d in dates_between(first, last):
            single += spark_rows(build_period_facts(tables, kind, d, DAY, zone))
        assert backfill == sorted(single, key=repr)
        assert backfill


def test_month_backfill_equals_monthly_job(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    zone = "Asia/Ho_Chi_Minh"
    backfill = spark_rows(build_range_facts(tables, DEAL_KIND, "2024-02-10", "2024-03-05", MONTH, zone))
    single = spark_rows(build_period_facts(tables, DEAL_KIND, "2024-02-01", MONTH, zone)) + spark_rows(
        build_period_facts(tables, DEAL_KIND, "2024-03-01", MONTH, zone)
    )
    assert backfill == sorted(single, key=repr)


def test_measure_bounds(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    res = build_range_facts(tables, RESERVATION_KIND, None, None, DAY, "UTC")
    assert res.where(
        (F.col("used") > F.col("amount_of_completed")) | (F.col("used") > F.col("booked"))
    ).count() == 0
    for kind in (DEAL_KIND, RESERVATION_KIND):
        facts = build_range_facts(tables, kind, None, None, DAY, "UTC")
        assert facts.where(F.col("user_used") > F.col("user_booked") + 1).count() == 0


def test_reservation_days_add_up_to_months(spark, sample_dir):
    # Reservation times are whole seconds, so no booking falls between days.
    for zone in ("UTC", "Europe/Berlin"):
        assert check_jobs.reservation_period_reconciliation(spark, sample_dir, zone=zone).count() == 0


def test_including_the_last_second_counts_the_day_gap(spark, sample_dir):
    from dealboard.plans import check_jobs as cj

    tables = Tables(spark, sample_dir)
    day = "2024-01-19"
    plain = build_period_facts(tables, DEAL_KIND, day).agg(F.sum("booked")).first()[0]
    closed = build_period_facts(tables, DEAL_KIND, day, include_last_second=True).agg(F.sum("booked")).first()[0]
    gap = (
        cj.day_gap_bookings(spark, sample_dir)
        .where(
            (F.col("d") == F.lit(day).cast("date"))
            & F.col("id").isNotNull()
            & F.col("business_id").isNotNull()
            & F.col("deal_id").isNotNull()
        )
        .join(tables.places().select(F.col("id").alias("place_id"), "province_id"), "place_id")
        .join(tables.provinces().select(F.col("id").alias("province_id")), "province_id")
        .count()
    )
    assert closed - plain == gap
    backfill = build_range_facts(tables, DEAL_KIND, day, day, DAY, "UTC", include_last_second=True)
    assert spark_rows(backfill) == spark_rows(
        build_period_facts(tables, DEAL_KIND, day, include_last_second=True)
    )
