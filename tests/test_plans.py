"""The physical plans have the shape the jobs are designed for."""

import contextlib
import io
import tempfile

from dealboard.functions.periods import DAY, MONTH, stamp
from dealboard.operators.facts import build_period_facts, build_range_facts
from dealboard.operators.reports import enrich, nest
from dealboard.plans.fact_jobs import deal_fact_backfill
from dealboard.plans.merchant_jobs import merchant_customer_months
from dealboard.plans.report_jobs import deal_report_backfill
from dealboard.schemas import DEAL_KIND, RESERVATION_KIND
from dealboard.sources.fact_store import FactStore
from dealboard.sources.tables import Tables


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def assert_spark_only(plan: str):
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "BroadcastNestedLoopJoin",
                   "CartesianProduct"):
        assert marker not in plan, marker


def test_period_build_scans_bookings_once_with_bounds_pushed(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    for kind, grain in ((DEAL_KIND, DAY), (RESERVATION_KIND, MONTH)):
        plan = plan_text(build_period_facts(tables, kind, "2024-01-19", grain))
        assert plan.count(f"{kind.booking_table}.parquet]") == 1
        pushed = [line for line in plan.splitlines() if "PushedFilters" in line and "created_at" in line]
        assert pushed and "GreaterThanOrEqual(created_at" in pushed[0] and "LessThanOrEqual(created_at" in pushed[0]
        assert_spark_only(plan)


def test_backfill_and_report_plans_stay_in_the_jvm(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    facts = build_range_facts(tables, DEAL_KIND, None, None, DAY, "Asia/Ho_Chi_Minh")
    plan = plan_text(nest(enrich(facts, tables, DEAL_KIND), DEAL_KIND))
    assert plan.count("dim_3_booked_deal.parquet]") == 1
    assert_spark_only(plan)
    # Booking columns that no measure needs are not read.
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema: struct<id:bigint,business_id")]
    assert scan and "status" in scan[0]


def test_stamp_reads_touch_only_that_partition(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    store = FactStore(spark, tempfile.mkdtemp(prefix="plan-") + "/facts", DEAL_KIND.fact_schema)
    store.seed(tables.stored_facts(DEAL_KIND))
    s = stamp("2024-01-19", DAY, "UTC")
    plan = plan_text(store.read_stamp(s))
    location = [line for line in plan.splitlines() if line.startswith("Location")][0]
    assert f"created_at={s}" in location
    assert store.read_stamp(s).count() == tables.stored_facts(DEAL_KIND).where(f"created_at = {s}").count()


def test_long_stamp_lists_read_the_same_rows(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    store = FactStore(spark, tempfile.mkdtemp(prefix="plan-") + "/facts", DEAL_KIND.fact_schema)
    store.seed(tables.stored_facts(DEAL_KIND))
    stamps = [r[0] for r in tables.stored_facts(DEAL_KIND).select("created_at").distinct().collect()][:10]
    few = sorted(store.read_stamps(stamps).collect())
    assert few and sorted(store.read_stamps([*stamps, *range(3000)]).collect()) == few


def test_open_backfill_keeps_facts_older_than_the_bookings(spark, sample_dir):
    store_dir = tempfile.mkdtemp(prefix="plan-") + "/facts"
    store = FactStore(spark, store_dir, DEAL_KIND.fact_schema)
    old = Tables(spark, sample_dir).stored_facts(DEAL_KIND).where("created_at < 1704067199")
    store.seed(old)
    deal_fact_backfill(spark, sample_dir, store_dir=store_dir)
    assert store.read().where("created_at < 1704067199 AND created_at > 100000000").count() == old.count() > 0


def test_customers_are_summed_and_dated_after_one_shuffle(spark, sample_dir):
    plan = plan_text(merchant_customer_months(spark, sample_dir))
    by_user = [line for line in plan.splitlines() if line.startswith("Arguments: hashpartitioning(") and "user_id" in line]
    assert len(by_user) == 1


def test_archived_reports_form_where_they_are_written(spark, sample_dir, monkeypatch):
    whole, plans = FactStore._swap_in, []

    def watched(store, rows, stamps, shape=None):
        dealt = rows.repartitionByRange("created_at", *store.spread)
        plans.append(plan_text(shape(dealt) if shape else dealt))
        whole(store, rows, stamps, shape)

    monkeypatch.setattr(FactStore, "_swap_in", watched)
    assert deal_report_backfill(spark, sample_dir, first="2024-01-03", last="2024-01-04").count() > 0
    exchanges = [line for line in plans[0].splitlines() if line.startswith("Arguments: ") and "partitioning(" in line]
    assert len(exchanges) == 1 and "rangepartitioning(" in exchanges[0] and "collect_list" in plans[0]
