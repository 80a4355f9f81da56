import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from conftest import assert_same_rows, duck_rows, spark_rows, tables_dir

from dealboard.functions.periods import DAY
from dealboard.operators.facts import build_range_facts
from dealboard.plans import load_jobs, stream_jobs
from dealboard.schemas import DEAL_KIND, RESERVATION_KIND
from dealboard.sources.loads import load_bookings, read_quarantine
from dealboard.sources.tables import SchemaMismatch, Tables
from dealboard.streaming.facts import StreamingFacts
from dealboard.streaming.ingest import ingested_bookings, ingested_quarantine, start_ingest


def test_booking_loads_match_reference(spark, duck, sample_dir):
    assert_same_rows(load_jobs.deal_booking_load(spark, sample_dir), duck, load_jobs.VALID_DEAL_BOOKINGS_SQL)
    assert_same_rows(
        load_jobs.reservation_booking_load(spark, sample_dir), duck, load_jobs.VALID_RESERVATION_BOOKINGS_SQL
    )


def test_booking_load_quarantines_the_rest_and_reruns_cleanly(spark, duck, sample_dir):
    out = tempfile.mkdtemp(prefix="load-")
    source = Tables(spark, sample_dir).path("dim_3_booked_deal")
    first = load_bookings(spark, source, DEAL_KIND, out).count()
    again = load_bookings(spark, source, DEAL_KIND, out).count()
    assert first == again
    bad = read_quarantine(spark, out, DEAL_KIND)
    total = duck_rows(duck, "SELECT COUNT(*) AS n FROM dim_3_booked_deal", ["n"])[0][0]
    assert first + bad.count() == total
    want = duck_rows(
        duck,
        """SELECT id, concat_ws(',', CASE WHEN business_id IS NULL THEN 'business_id' END,
                  CASE WHEN place_id IS NULL THEN 'place_id' END,
                  CASE WHEN deal_id IS NULL THEN 'deal_id' END,
                  CASE WHEN created_at IS NULL THEN 'created_at' END) AS null_columns
           FROM dim_3_booked_deal
           WHERE business_id IS NULL OR place_id IS NULL OR deal_id IS NULL OR created_at IS NULL""",
        ["id", "null_columns"],
    )
    assert spark_rows(bad, ["id", "null_columns"]) == want


def test_booking_load_rejects_a_column_of_another_type(spark):
    folder = tempfile.mkdtemp(prefix="badtype-")
    path = os.path.join(folder, "bookings.parquet")
    # Made-up rows whose business_id is stored as text.
    pq.write_table(
        pa.table(
            {
                "id": [1], "business_id": ["7"], "place_id": [1], "deal_id": [1],
                "user_id": [1], "status": ["completed"], "created_at": [1705622400000],
            }
        ),
        path,
    )
    with pytest.raises(SchemaMismatch):
        load_bookings(spark, path, DEAL_KIND, os.path.join(folder, "out"))


def test_dimension_load_counts(spark, duck, sample_dir):
    assert_same_rows(load_jobs.dimension_load(spark, sample_dir), duck, load_jobs.DIMENSION_ROW_COUNTS_SQL)


@pytest.mark.parametrize(
    "job, sql",
    [
        (stream_jobs.streaming_deal_booking_ingest, stream_jobs.INGESTED_DEAL_BOOKINGS_SQL),
        (stream_jobs.streaming_daily_deal_fact, stream_jobs.STREAMED_DAILY_DEAL_FACTS_SQL),
        (stream_jobs.streaming_monthly_reservation_fact, stream_jobs.STREAMED_MONTHLY_RESERVATION_FACTS_SQL),
    ],
)
def test_streaming_jobs_match_reference(spark, duck, sample_dir, job, sql):
    assert_same_rows(job(spark, sample_dir), duck, sql)


def split_into_files(source: str, folder: str, parts: int) -> list[str]:
    """Cut a booking file into consecutive row ranges, one file each, in arrival order."""
    table = pq.read_table(source)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part-{i:02d}.parquet")
        pq.write_table(table.slice(i * size, size), p)
        paths.append(p)
    return paths


def test_streaming_facts_survive_a_restart_and_a_replay(spark):
    small = tables_dir("sf0.001")
    tables = Tables(spark, small)
    root = tempfile.mkdtemp(prefix="stream-")
    staging, landing = os.path.join(root, "staging"), os.path.join(root, "landing")
    os.makedirs(staging)
    os.makedirs(landing)
    files = split_into_files(tables.path("dim_3_booked_deal"), staging, 3)
    job = StreamingFacts(spark, tables, DEAL_KIND, DAY, "UTC", f"{root}/facts", f"{root}/state")
    checkpoint = f"{root}/checkpoint"
    for f in files[:2]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    job.start(landing, checkpoint, max_files_per_trigger=1).awaitTermination()
    os.link(files[2], os.path.join(landing, os.path.basename(files[2])))
    job.start(landing, checkpoint, max_files_per_trigger=1).awaitTermination()
    expected = spark_rows(build_range_facts(tables, DEAL_KIND, None, None, DAY, "UTC"))
    assert spark_rows(job.store.read()) == expected

    # Replaying a batch id that was already applied changes nothing.
    last = spark.read.schema(DEAL_KIND.booking_schema).parquet(files[2])
    job.update(last, 2)
    assert spark_rows(job.store.read()) == expected


def test_streaming_ingest_restart_neither_loses_nor_repeats(spark, duck):
    small = tables_dir("sf0.001")
    tables = Tables(spark, small)
    root = tempfile.mkdtemp(prefix="ingest-")
    staging, landing = os.path.join(root, "staging"), os.path.join(root, "landing")
    os.makedirs(staging)
    os.makedirs(landing)
    files = split_into_files(tables.path("dim_3_booked_reservation"), staging, 3)
    out, checkpoint = f"{root}/out", f"{root}/checkpoint"
    os.link(files[0], os.path.join(landing, os.path.basename(files[0])))
    start_ingest(spark, landing, RESERVATION_KIND, out, checkpoint).awaitTermination()
    for f in files[1:]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    start_ingest(spark, landing, RESERVATION_KIND, out, checkpoint, max_files_per_trigger=1).awaitTermination()
    valid = ingested_bookings(spark, out, RESERVATION_KIND)
    bad = ingested_quarantine(spark, out, RESERVATION_KIND)
    full = spark.read.schema(RESERVATION_KIND.booking_schema).parquet(tables.path("dim_3_booked_reservation"))
    keyed = full.where(
        "business_id IS NOT NULL AND place_id IS NOT NULL AND deal_reservation_id IS NOT NULL "
        "AND created_at IS NOT NULL"
    )
    assert spark_rows(valid) == spark_rows(keyed)
    assert valid.count() + bad.count() == full.count()


def test_monthly_streaming_facts_equal_batch_months_after_restarts(spark):
    from dealboard.functions.periods import MONTH

    small = tables_dir("sf0.001")
    tables = Tables(spark, small)
    root = tempfile.mkdtemp(prefix="stream-month-")
    staging, landing = os.path.join(root, "staging"), os.path.join(root, "landing")
    os.makedirs(staging)
    os.makedirs(landing)
    files = split_into_files(tables.path("dim_3_booked_deal"), staging, 4)
    job = StreamingFacts(spark, tables, DEAL_KIND, MONTH, "Asia/Ho_Chi_Minh", f"{root}/facts", f"{root}/state")
    checkpoint = f"{root}/checkpoint"
    for step in (files[:1], files[1:3], files[3:]):
        for f in step:
            os.link(f, os.path.join(landing, os.path.basename(f)))
        job.start(landing, checkpoint, max_files_per_trigger=1).awaitTermination()
    expected = spark_rows(build_range_facts(tables, DEAL_KIND, None, None, MONTH, "Asia/Ho_Chi_Minh"))
    assert spark_rows(job.store.read()) == expected


def test_daily_streaming_facts_in_a_daylight_saving_zone(spark):
    small = tables_dir("sf0.001")
    tables = Tables(spark, small)
    root = tempfile.mkdtemp(prefix="stream-dst-")
    staging, landing = os.path.join(root, "staging"), os.path.join(root, "landing")
    os.makedirs(staging)
    os.makedirs(landing)
    files = split_into_files(tables.path("dim_3_booked_deal"), staging, 2)
    job = StreamingFacts(spark, tables, DEAL_KIND, DAY, "Europe/Berlin", f"{root}/facts", f"{root}/state")
    for f in files:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    job.start(landing, f"{root}/checkpoint", max_files_per_trigger=1).awaitTermination()
    expected = spark_rows(build_range_facts(tables, DEAL_KIND, None, None, DAY, "Europe/Berlin"))
    assert spark_rows(job.store.read()) == expected
