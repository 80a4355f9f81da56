import pytest
from conftest import assert_same_rows, duck_rows

from dealboard.plans import check_jobs as cj


@pytest.mark.parametrize(
    "job, sql",
    [
        (cj.fact_drift_check, cj.DEAL_FACT_DRIFT_SQL),
        (cj.reservation_fact_drift_check, cj.RESERVATION_FACT_DRIFT_SQL),
        (cj.fact_duplicate_keys, cj.DUPLICATE_DEAL_FACT_KEYS_SQL),
        (cj.daily_monthly_reconciliation, cj.DAILY_MONTHLY_DEAL_MISMATCH_SQL),
        (cj.reservation_period_reconciliation, cj.RESERVATION_PERIOD_MISMATCH_SQL),
        (cj.unreported_bookings, cj.UNREPORTED_DEAL_BOOKINGS_SQL),
        (cj.unreported_reservation_bookings, cj.UNREPORTED_RESERVATION_BOOKINGS_SQL),
        (cj.day_gap_bookings, cj.DAY_GAP_BOOKINGS_SQL),
        (cj.expired_deal_bookings, cj.EXPIRED_DEAL_BOOKINGS_SQL),
        (cj.fact_province_drift, cj.FACT_PROVINCE_DRIFT_SQL),
        (cj.booking_period_assign, cj.BOOKING_PERIOD_STAMPS_SQL),
        (cj.place_province_lookup, cj.PLACE_PROVINCE_LOOKUP_SQL),
        (cj.booking_flags, cj.RESERVATION_BOOKING_FLAGS_SQL),
        (cj.distinct_user_status, cj.DAY_DISTINCT_USER_STATUS_SQL),
    ],
)
def test_check_job_matches_reference(spark, duck, sample_dir, job, sql):
    assert_same_rows(job(spark, sample_dir), duck, sql)


def test_approx_daily_users_within_five_percent(spark, duck, sample_dir):
    est = {
        (r["business_id"], r["stamp"]): r["users_estimate"]
        for r in cj.approx_daily_active_users(spark, sample_dir).collect()
    }
    exact = {(b, s): u for b, s, u in duck_rows(duck, cj.EXACT_DAILY_ACTIVE_USERS_SQL, ["business_id", "stamp", "users"])}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_approx_monthly_users_within_five_percent(spark, sample_dir):
    from dealboard.plans import fact_jobs

    exact = {
        (r["business_id"], r["place_id"], r["deal_id"]): r["user_booked"]
        for r in fact_jobs.monthly_deal_fact(spark, sample_dir).collect()
    }
    est = {
        (r["business_id"], r["place_id"], r["deal_id"]): r["users_estimate"]
        for r in cj.approx_monthly_offer_users(spark, sample_dir).collect()
    }
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_bounded_drift_check_matches_reference(spark, duck, sample_dir):
    from dealboard.functions.periods import DAY, dates_between, stamp
    from dealboard.plans import fact_jobs

    first, last = "2024-01-05", "2024-01-09"
    stamps = ", ".join(str(stamp(d, DAY, "UTC")) for d in dates_between(first, last))
    sql = f"""
    WITH s AS (
      SELECT business_id, place_id, deal_id, created_at, COUNT(*) AS stored_rows,
             SUM(booked) AS stored_booked, SUM(used) AS stored_used,
             SUM(user_booked) AS stored_user_booked, SUM(user_used) AS stored_user_used
      FROM fact_deal_daily_report WHERE created_at IN ({stamps}) GROUP BY ALL
    ), f AS (SELECT * FROM ({fact_jobs.DEAL_DAY_BACKFILL_SQL}) WHERE created_at IN ({stamps}))
    SELECT COALESCE(s.business_id, f.business_id) AS business_id,
           COALESCE(s.place_id, f.place_id) AS place_id, COALESCE(s.deal_id, f.deal_id) AS deal_id,
           COALESCE(s.created_at, f.created_at) AS created_at,
           COALESCE(s.stored_rows, 0) AS stored_rows, s.stored_booked, s.stored_used,
           s.stored_user_booked, s.stored_user_used, f.booked AS fresh_booked, f.used AS fresh_used,
           f.user_booked AS fresh_user_booked, f.user_used AS fresh_user_used
    FROM s FULL OUTER JOIN f ON s.business_id = f.business_id AND s.place_id = f.place_id
      AND s.deal_id = f.deal_id AND s.created_at = f.created_at
    WHERE COALESCE(s.stored_rows, 0) <> 1 OR s.stored_booked IS DISTINCT FROM f.booked
       OR s.stored_used IS DISTINCT FROM f.used OR s.stored_user_booked IS DISTINCT FROM f.user_booked
       OR s.stored_user_used IS DISTINCT FROM f.user_used
    """
    assert_same_rows(cj.fact_drift_check(spark, sample_dir, first=first, last=last), duck, sql)
