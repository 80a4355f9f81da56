import json

import pytest
from conftest import assert_same_rows

from dealboard.operators.reports import ReportNotFound
from dealboard.plans import report_jobs as rj


@pytest.mark.parametrize(
    "job, sql",
    [
        (rj.daily_deal_report, rj.DAILY_DEAL_REPORTS_SQL),
        (rj.all_business_daily_deal_report, rj.ALL_BUSINESS_DAILY_DEAL_REPORTS_SQL),
        (rj.daily_reservation_report, rj.DAILY_RESERVATION_REPORTS_SQL),
        (rj.monthly_deal_report, rj.MONTHLY_DEAL_REPORTS_SQL),
        (rj.monthly_reservation_report, rj.MONTHLY_RESERVATION_REPORTS_SQL),
        (rj.deal_report_backfill, rj.DEAL_REPORT_ARCHIVE_SQL),
        (rj.enriched_fact_rows, rj.ENRICHED_DEAL_FACT_ROWS_SQL),
        (rj.enriched_reservation_fact_rows, rj.ENRICHED_RESERVATION_FACT_ROWS_SQL),
        (rj.offer_place_history, rj.DEAL_PLACE_HISTORY_SQL),
        (rj.monthly_offer_place_history, rj.MONTHLY_DEAL_PLACE_HISTORY_SQL),
        (rj.reservation_offer_place_history, rj.RESERVATION_PLACE_HISTORY_SQL),
        (rj.report_detail_join, rj.REPORT_DETAIL_PAIRS_SQL),
        (rj.reservation_report_detail_join, rj.RESERVATION_REPORT_DETAIL_PAIRS_SQL),
        (rj.expired_deal_gate, rj.BUSINESS_GATE_SQL),
        (rj.expired_deal_gate_all, rj.ALL_BUSINESS_GATE_SQL),
        (rj.expired_deals, rj.EXPIRED_DEALS_SQL),
    ],
)
def test_report_job_matches_reference(spark, duck, sample_dir, job, sql):
    assert_same_rows(job(spark, sample_dir), duck, sql)


def test_report_json_parses_back_to_reports(spark, sample_dir):
    reports = {
        (r["business_id"], r["deal_id"]): [p.asDict() for p in r["places"]]
        for r in rj.daily_deal_report(spark, sample_dir).collect()
    }
    docs = rj.report_json(spark, sample_dir).collect()
    assert len(docs) == len(reports)
    for d in docs:
        parsed = json.loads(d["json"])
        assert set(parsed) == {"deal_id", "places"}
        assert parsed["deal_id"] == d["deal_id"]
        assert parsed["places"] == reports[(d["business_id"], d["deal_id"])]
        for place in parsed["places"]:
            assert list(place) == list(rj.DEAL_KIND.place_fields)


def test_blocked_business_raises_not_found(spark, sample_dir):
    flags = rj.all_business_daily_deal_report(spark, sample_dir)
    blocked = flags.where("blocked_any").select("business_id").first()
    assert blocked is not None
    with pytest.raises(ReportNotFound):
        rj.daily_deal_report(spark, sample_dir, business_id=blocked["business_id"])


def test_unknown_business_gives_no_rows(spark, sample_dir):
    assert rj.daily_deal_report(spark, sample_dir, business_id=-12345).count() == 0


def test_reservation_report_json_parses_back_to_reports(spark, sample_dir):
    reports = {
        (r["business_id"], r["reservation_id"]): [p.asDict() for p in r["places"]]
        for r in rj.daily_reservation_report(spark, sample_dir).collect()
    }
    docs = rj.reservation_report_json(spark, sample_dir).collect()
    assert len(docs) == len(reports)
    nulls = 0
    for d in docs:
        parsed = json.loads(d["json"])
        assert list(parsed) == ["reservation_id", "places"]
        assert parsed["places"] == reports[(d["business_id"], d["reservation_id"])]
        for place in parsed["places"]:
            assert list(place) == list(rj.RESERVATION_KIND.place_fields)
            nulls += sum(v is None for v in place.values())
    assert nulls > 0, "sample has NULL names, which must be written as null"


def test_monthly_report_json_parses_back_to_reports(spark, sample_dir):
    reports = {
        (r["business_id"], r["deal_id"]): [p.asDict() for p in r["places"]]
        for r in rj.monthly_deal_report(spark, sample_dir).collect()
    }
    docs = rj.monthly_report_json(spark, sample_dir).collect()
    assert len(docs) == len(reports)
    for d in docs:
        parsed = json.loads(d["json"])
        assert parsed["places"] == reports[(d["business_id"], d["deal_id"])]
