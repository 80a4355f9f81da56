"""Jobs over tables full of NULLs, repeated rows and repeated keys, against their reference SQL."""

import os

import pytest
from conftest import DATA_ROOT, assert_same_rows, duck_for

from dealboard.plans import check_jobs, fact_jobs, report_jobs

ODD_DIR = os.path.join(DATA_ROOT, "odd")

pytestmark = pytest.mark.skipif(not os.path.isdir(ODD_DIR), reason="no odd-row sample in TEST_DATA_DIR")


@pytest.fixture(scope="module")
def odd_duck():
    return duck_for(ODD_DIR)


@pytest.mark.parametrize(
    "job, sql",
    [
        (fact_jobs.daily_deal_fact, fact_jobs.DAILY_DEAL_FACTS_SQL),
        (fact_jobs.monthly_reservation_fact, fact_jobs.MONTHLY_RESERVATION_FACTS_SQL),
        (fact_jobs.deal_fact_backfill, fact_jobs.DEAL_DAY_BACKFILL_SQL),
        (fact_jobs.fact_replace_slice, fact_jobs.DEAL_STORE_AFTER_SLICE_REPLACE_SQL),
        (report_jobs.daily_deal_report, report_jobs.DAILY_DEAL_REPORTS_SQL),
        (report_jobs.report_detail_join, report_jobs.REPORT_DETAIL_PAIRS_SQL),
        (check_jobs.fact_drift_check, check_jobs.DEAL_FACT_DRIFT_SQL),
        (check_jobs.fact_duplicate_keys, check_jobs.DUPLICATE_DEAL_FACT_KEYS_SQL),
        (check_jobs.unreported_bookings, check_jobs.UNREPORTED_DEAL_BOOKINGS_SQL),
        (check_jobs.booking_period_assign, check_jobs.BOOKING_PERIOD_STAMPS_SQL),
    ],
)
def test_job_matches_reference_on_odd_rows(spark, odd_duck, job, sql):
    assert_same_rows(job(spark, ODD_DIR), odd_duck, sql)
