"""Publishing every report at once, repairing stored facts, and history from a refreshed store."""

import glob
import json
import os
import tempfile

import pytest
from conftest import assert_same_rows, spark_rows
from test_golden_fixture import DAY, DAY_STAMP, MONTH_STAMP, ROWS

from dealboard.plans import fact_jobs, report_jobs
from dealboard.plans.publication_jobs import merchant_report_publication
from dealboard.plans.repair_jobs import fact_store_repair
from dealboard.schemas import DEAL_KIND, RESERVATION_KIND, TABLE_SCHEMAS
from dealboard.sources.fact_store import FactStore

# Made-up stored facts: business 1 is stale, business 9 has no bookings, and one row is stored twice.
STORED_DEALS = [
    (1, 10, 1, 100, 9, 9, 9, 9, DAY_STAMP),
    (9, 10, 1, 100, 5, 5, 5, 5, DAY_STAMP),
    (2, 20, 1, 200, 1, 1, 1, 1, DAY_STAMP),
    (2, 20, 1, 201, 1, 0, 1, 0, DAY_STAMP),
    (1, 10, 1, 101, 4, 4, 4, 4, DAY_STAMP - 10 * 86400),
]
STORED_RESERVATIONS = [
    (1, 10, 500, 1, 4, 1, 1, 1, 1, 1, 2, 6, 2, DAY_STAMP),
    (1, 11, 500, 2, 0, 0, 1, 0, 0, 0, 0, 1, 0, DAY_STAMP),
    (1, 11, 500, 2, 0, 0, 1, 0, 0, 0, 0, 1, 0, DAY_STAMP),
]


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="publication-")
    tables = ROWS | {"fact_deal_daily_report": STORED_DEALS, "fact_reservation_daily_report": STORED_RESERVATIONS}
    tables |= {"dim_business": [*ROWS["dim_business"], (3, "Quiet")]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(path, f"{name}.parquet"))
    return path


def test_every_merchant_gets_four_responses(spark, folder):
    out = tempfile.mkdtemp(prefix="responses-") + "/json"
    found = {(r.business_id, r.report): r for r in merchant_report_publication(spark, folder, day=DAY, out_dir=out).collect()}
    assert len(found) == 3 * 4
    blocked = found.pop((2, "daily_deal"))
    assert (blocked.status, blocked.reports) == (404, 0)
    assert json.loads(blocked.body) == {"code": 404, "message": "All deals have expired", "errors": []}
    assert all(r.status == 200 and len(json.loads(r.body)) == r.reports for r in found.values())
    reports = {
        "daily_deal": report_jobs.daily_deal_report(spark, folder, day=DAY),
        "monthly_deal": report_jobs.monthly_deal_report(spark, folder, month=DAY),
        "daily_reservation": report_jobs.daily_reservation_report(spark, folder, day=DAY),
        "monthly_reservation": report_jobs.monthly_reservation_report(spark, folder, month=DAY),
    }
    for name, expected in reports.items():
        rows = [{k: v for k, v in r.asDict(recursive=True).items() if k != "business_id"} for r in expected.collect()]
        bodies = [doc for (_, report), r in found.items() if report == name for doc in json.loads(r.body)]
        assert sorted(map(str, bodies)) == sorted(map(str, rows))
    assert not [p for p in glob.glob(f"{out}/*") if os.path.isdir(p)]


def test_publication_of_one_business_stores_only_its_facts(spark, folder):
    root = tempfile.mkdtemp(prefix="stores-")
    run = lambda business_id: merchant_report_publication(
        spark, folder, day="2019-09-30", business_id=business_id, mode="all", store_root=root
    )
    # The last day of a month: both periods end in the same second. Only business 1 booked in the month.
    found = {r.report: r.reports for r in run(1).collect()}
    assert found == {"daily_deal": 0, "monthly_deal": 2, "daily_reservation": 0, "monthly_reservation": 1}
    monthly = FactStore(spark, f"{root}/deal_monthly", DEAL_KIND.fact_schema).read()
    assert {(r.business_id, r.created_at) for r in monthly.collect()} == {(1, MONTH_STAMP)}
    assert run(77).count() == 0


def test_repair_replaces_wrong_slices_only(spark, folder):
    root = tempfile.mkdtemp(prefix="repair-")
    stores = {
        kind.name: FactStore(spark, f"{root}/{kind.name}_daily", kind.fact_schema) for kind in (DEAL_KIND, RESERVATION_KIND)
    }
    stores["deal"].seed(spark.createDataFrame(STORED_DEALS, DEAL_KIND.fact_schema))
    stores["reservation"].seed(spark.createDataFrame(STORED_RESERVATIONS, RESERVATION_KIND.fact_schema))
    repair = lambda: fact_store_repair(spark, folder, first=DAY, last=DAY, store_root=root)

    # The first run stops after the deals' partition is gone and before the new one is in place.
    whole, stopped = FactStore._swap_in, []

    def stop(store, rows, stamps):
        store.clear_stamps([DAY_STAMP])
        stopped.append(stamps)
        raise KeyboardInterrupt

    FactStore._swap_in = stop
    try:
        with pytest.raises(KeyboardInterrupt):
            repair()
    finally:
        FactStore._swap_in = whole
    assert stopped and stores["deal"].read_stamp(DAY_STAMP).count() == 0

    assert spark_rows(repair()) == [("reservation", 1, DAY_STAMP, 3, 2, 4, 4)]
    fresh = spark_rows(fact_jobs.daily_deal_fact(spark, folder, day=DAY))
    assert spark_rows(stores["deal"].read()) == sorted([*fresh, STORED_DEALS[-1]], key=repr)
    assert spark_rows(stores["reservation"].read()) == sorted(STORED_RESERVATIONS[:2], key=repr)
    assert repair().count() == 0


def test_repair_reports_what_was_stored(spark, folder):
    found = spark_rows(fact_store_repair(spark, folder, first=DAY, last=DAY))
    assert found == [
        ("deal", 1, DAY_STAMP, 1, 4, 9, 7),
        ("deal", 9, DAY_STAMP, 1, 0, 5, 0),
        ("reservation", 1, DAY_STAMP, 3, 2, 4, 4),
    ]


def test_history_reads_the_refreshed_store(spark, folder, sample_dir, duck):
    found = report_jobs.refreshed_deal_history(spark, folder, day=DAY)
    pairs = spark_rows(found, ["business_id", "place_id", "deal_id", "history_business_id", "history_created_at", "booked"])
    earlier = DAY_STAMP - 10 * 86400
    assert pairs == sorted(
        [
            (1, 10, 100, 1, DAY_STAMP, 4), (1, 10, 101, 1, DAY_STAMP, 1), (1, 10, 101, 1, earlier, 4), (1, 11, 100, 1, DAY_STAMP, 1),
        ],
        key=repr,
    )
    assert_same_rows(report_jobs.refreshed_deal_history(spark, sample_dir), duck, report_jobs.REFRESHED_DEAL_HISTORY_SQL)


def test_monthly_reservation_history_and_documents(spark, sample_dir, duck):
    history = report_jobs.monthly_reservation_offer_place_history(spark, sample_dir)
    assert_same_rows(history, duck, report_jobs.MONTHLY_RESERVATION_PLACE_HISTORY_SQL)
    reports = report_jobs.monthly_reservation_report(spark, sample_dir, business_id=1).collect()
    found = report_jobs.monthly_reservation_report_json(spark, sample_dir, business_id=1).collect()
    expected = [{"reservation_id": r.reservation_id, "places": [p.asDict() for p in r.places]} for r in reports]
    assert sorted(map(str, (json.loads(r.json) for r in found))) == sorted(map(str, expected))
    assert all(r.json.startswith(f'{{"reservation_id":{r.reservation_id},"places":[{{"place_id":') for r in found)


def test_refresh_copies_no_other_day(spark, folder):
    """A store on top of an existing table writes the refreshed day alone, and reads all others."""
    path = tempfile.mkdtemp(prefix="layered-") + "/facts"
    stored = spark.createDataFrame(STORED_DEALS, DEAL_KIND.fact_schema)
    store = FactStore(spark, path, DEAL_KIND.fact_schema, earlier=stored)
    fresh = spark.createDataFrame([(1, 10, 1, 100, 2, 2, 2, 2, DAY_STAMP)], DEAL_KIND.fact_schema)
    store.replace_slice(fresh, DAY_STAMP, business_id=1)
    assert [os.path.basename(p) for p in glob.glob(f"{path}/created_at=*")] == [f"created_at={DAY_STAMP}"]
    expected = sorted([*STORED_DEALS[1:], *map(tuple, fresh.collect())], key=repr)
    assert spark_rows(store.read()) == expected
    store.append(fresh)
    assert store.read().count() == len(expected) + 1
    assert store.read_stamps([DAY_STAMP - 10 * 86400]).count() == 1
