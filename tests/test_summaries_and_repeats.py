"""Reports from stored daily summaries, and booking logs freed of repeated rows."""

import tempfile

import pytest
from conftest import assert_same_rows, duck_for, spark_rows, tables_dir
from test_merchant_jobs import FEBRUARY, JANUARY, ROWS, at, write_tables

from dealboard.plans import repair_jobs, summary_jobs
from dealboard.schemas import TABLE_SCHEMAS


@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1"])
def test_estimates_stay_close_to_exact_figures(spark, sample):
    exact = duck_for(tables_dir(sample)).sql(summary_jobs.EXACT_PERIOD_FIGURES_SQL).fetchall()
    found = {tuple(r)[:4]: tuple(r)[4:] for r in summary_jobs.custom_period_report(spark, tables_dir(sample)).collect()}
    assert found.keys() == {row[:4] for row in exact}
    for *key, booked, used, user_booked, user_used in exact:
        row = found[tuple(key)]
        assert row[:2] == (booked, used)
        assert row[2:] == (pytest.approx(user_booked, rel=0.05), pytest.approx(user_used, rel=0.05))


def test_spans_are_answered_from_the_store_alone(spark):
    store = f"{tempfile.mkdtemp(prefix='summaries-')}/store"
    summary_jobs.store_summaries(spark, write_tables(spark, ROWS), store)
    report = lambda **span: spark_rows(summary_jobs.custom_period_report(spark, "no-such-folder", store_dir=store, **span))
    first_days = [("deal", 1, 10, 100, 1, 1, 2.0, 1.0), ("deal", 1, 11, 100, 1, 1, 1.0, 1.0), ("reservation", 1, 10, 500, 1, 1, 1.0, 1.0)]
    assert report(first="2024-01-01", last="2024-01-04") == first_days
    # The completed booking of 21 January has no user, and counts as one more.
    assert report(last="2024-01-31")[0] == ("deal", 1, 10, 100, 2, 2, 2.0, 2.0)
    assert report(first="2024-02-01", business_id=2) == [("deal", 2, 13, 101, 1, 0, 1.0, 0.0)]

    # Made-up later state of the log: only bookings of 4 January, by other users.
    changed = ROWS | {"dim_3_booked_deal": [(n, 1, 10, 100, n, "completed", at(3)) for n in (20, 21, 22)]}
    for _ in range(2):
        summary_jobs.refresh_summaries(spark, write_tables(spark, changed), store, "2024-01-04")
        assert report(first="2024-01-04", last="2024-01-04")[0] == ("deal", 1, 10, 100, 3, 3, 3.0, 3.0)
        assert report(first="2024-01-01", last="2024-01-03") == [("deal", 1, 10, 100, 1, 1, 1.0, 1.0)]
        assert report(first="2024-02-01", business_id=2) == [("deal", 2, 13, 101, 1, 0, 1.0, 0.0)]


def test_correction_matches_its_reference(spark, sample_dir, duck):
    assert_same_rows(repair_jobs.repeated_booking_correction(spark, sample_dir), duck, repair_jobs.REPEATED_BOOKINGS_SQL)


def test_repeats_are_equal_in_every_column(spark):
    # Made-up repeats: three equal rows, two equal rows without id and user, and one id with two statuses.
    deals = [(1, 1, 10, 100, 7, "completed", at(0))] * 3 + [(None, 1, 10, 100, None, "completed", at(1))] * 2
    deals += [(2, 1, 10, 100, 7, "pending", at(2)), (2, 1, 10, 100, 7, "Pending", at(2))]
    reserved = [(1, 10, 500, 7, "R1", "completed", at(40, False))] * 2 + [(2, 12, 500, 7, "R2", None, at(40, False))] * 2
    tables = ROWS | {"dim_3_booked_deal": deals, "dim_3_booked_reservation": reserved}
    logs = ("dim_3_booked_deal", "dim_3_booked_reservation")
    clean = write_tables(spark, {name: rows for name, rows in tables.items() if name not in logs})
    raw = write_tables(spark, tables)
    found = repair_jobs.repeated_booking_correction(spark, raw, out_dir=clean)
    assert spark_rows(found) == [("deal", 1, JANUARY, 3, 5, 3, 5, 2), ("reservation", 1, FEBRUARY, 1, 2, 1, 2, 1)]
    for name in logs:
        kept = spark.read.parquet(f"{clean}/{name}.parquet")
        assert kept.columns == TABLE_SCHEMAS[name].names
        assert spark_rows(kept) == sorted(set(tables[name]), key=repr)
        assert spark.read.parquet(f"{raw}/{name}.parquet").count() == len(tables[name])
    assert repair_jobs.repeated_booking_correction(spark, clean).count() == 0
