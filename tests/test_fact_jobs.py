from conftest import assert_same_rows

from dealboard.plans import fact_jobs


def test_daily_deal_fact_matches_reference(spark, duck, sample_dir):
    df = fact_jobs.daily_deal_fact(spark, sample_dir)
    assert df.columns == list(fact_jobs.DEAL_KIND.fact_columns)
    assert_same_rows(df, duck, fact_jobs.DAILY_DEAL_FACTS_SQL)


def test_monthly_deal_fact_matches_reference(spark, duck, sample_dir):
    assert_same_rows(fact_jobs.monthly_deal_fact(spark, sample_dir), duck, fact_jobs.MONTHLY_DEAL_FACTS_SQL)


def test_daily_reservation_fact_matches_reference(spark, duck, sample_dir):
    assert_same_rows(
        fact_jobs.daily_reservation_fact(spark, sample_dir), duck, fact_jobs.DAILY_RESERVATION_FACTS_SQL
    )


def test_monthly_reservation_fact_matches_reference(spark, duck, sample_dir):
    assert_same_rows(
        fact_jobs.monthly_reservation_fact(spark, sample_dir),
        duck,
        fact_jobs.MONTHLY_RESERVATION_FACTS_SQL,
    )


def test_day_backfills_match_reference(spark, duck, sample_dir):
    assert_same_rows(fact_jobs.deal_fact_backfill(spark, sample_dir), duck, fact_jobs.DEAL_DAY_BACKFILL_SQL)
    assert_same_rows(
        fact_jobs.reservation_fact_backfill(spark, sample_dir),
        duck,
        fact_jobs.RESERVATION_DAY_BACKFILL_SQL,
    )


def test_store_jobs_match_reference(spark, duck, sample_dir):
    assert_same_rows(
        fact_jobs.fact_replace_slice(spark, sample_dir), duck, fact_jobs.DEAL_STORE_AFTER_SLICE_REPLACE_SQL
    )
    assert_same_rows(
        fact_jobs.reservation_fact_replace_slice(spark, sample_dir),
        duck,
        fact_jobs.RESERVATION_STORE_AFTER_SLICE_REPLACE_SQL,
    )
    assert_same_rows(fact_jobs.fact_append(spark, sample_dir), duck, fact_jobs.DEAL_STORE_AFTER_APPEND_SQL)
    assert_same_rows(
        fact_jobs.daily_fact_refresh_restart(spark, sample_dir),
        duck,
        fact_jobs.DEAL_STORE_AFTER_DAY_REFRESH_SQL,
    )
    assert_same_rows(
        fact_jobs.incremental_fact_refresh(spark, sample_dir),
        duck,
        fact_jobs.DEAL_STORE_AFTER_INCREMENTAL_REFRESH_SQL,
    )


def test_bounded_backfill_replaces_only_the_range(spark, duck, sample_dir):
    import tempfile

    from dealboard.functions.periods import DAY, dates_between, stamp
    from dealboard.sources.fact_store import FactStore

    first, last = "2024-01-10", "2024-01-12"
    stamps = ", ".join(str(stamp(d, DAY, "UTC")) for d in dates_between(first, last))
    store_dir = tempfile.mkdtemp(prefix="bounded-") + "/facts"
    store = FactStore(spark, store_dir, fact_jobs.DEAL_KIND.fact_schema)
    from dealboard.sources.tables import Tables

    store.seed(Tables(spark, sample_dir).stored_facts(fact_jobs.DEAL_KIND))
    in_range = fact_jobs.deal_fact_backfill(spark, sample_dir, first=first, last=last, store_dir=store_dir)
    fresh_sql = f"SELECT * FROM ({fact_jobs.DEAL_DAY_BACKFILL_SQL}) WHERE created_at IN ({stamps})"
    assert_same_rows(in_range, duck, fresh_sql)
    cols = ", ".join(fact_jobs.DEAL_KIND.fact_columns)
    assert_same_rows(
        store.read(),
        duck,
        f"SELECT {cols} FROM fact_deal_daily_report WHERE created_at NOT IN ({stamps}) "
        f"UNION ALL SELECT {cols} FROM ({fresh_sql})",
    )


def test_refresh_restart_ignores_rows_left_by_a_stopped_run(spark, duck, sample_dir):
    import tempfile

    from pyspark.sql import functions as F

    from dealboard.functions.periods import DAY, stamp
    from dealboard.sources.fact_store import FactStore
    from dealboard.sources.tables import Tables

    s = stamp(fact_jobs.defaults.REPORT_DATE, DAY, "UTC")
    store_dir = tempfile.mkdtemp(prefix="restart-") + "/facts"
    store = FactStore(spark, store_dir, fact_jobs.DEAL_KIND.fact_schema)
    store.seed(Tables(spark, sample_dir).stored_facts(fact_jobs.DEAL_KIND))
    # Made-up leftovers of an interrupted run: part of the day's new rows, written twice.
    partial = fact_jobs.build_period_facts(Tables(spark, sample_dir), fact_jobs.DEAL_KIND, fact_jobs.defaults.REPORT_DATE)
    leftovers = partial.where(F.col("business_id") % 2 == 0).withColumn("booked", F.col("booked") + 1)
    store.append(leftovers)
    store.append(leftovers)
    assert store.read_stamp(s).count() > 0
    first = fact_jobs.daily_fact_refresh_restart(spark, sample_dir, store_dir=store_dir)
    assert_same_rows(first, duck, fact_jobs.DEAL_STORE_AFTER_DAY_REFRESH_SQL)
    again = fact_jobs.daily_fact_refresh_restart(spark, sample_dir, store_dir=store_dir)
    assert_same_rows(again, duck, fact_jobs.DEAL_STORE_AFTER_DAY_REFRESH_SQL)
