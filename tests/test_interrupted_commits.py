"""Commits that stop after Spark has deleted a partition and before the new one is in place."""

import shutil
import tempfile

import pytest
from conftest import spark_rows, tables_dir

from dealboard.functions.periods import DAY
from dealboard.operators.facts import build_range_facts
from dealboard.schemas import DEAL_KIND
from dealboard.sources.fact_store import FactStore
from dealboard.sources.tables import Tables
from dealboard.streaming.facts import StreamingFacts

DAY_STAMP = 86_399


def stop_during_commit(store):
    """Makes the store's next commit delete its partitions and fail."""

    def stop(rows, stamps):
        for stamp in stamps:
            shutil.rmtree(f"{store.path}/created_at={stamp}", ignore_errors=True)
        raise KeyboardInterrupt

    store._swap_in = stop


def test_other_businesses_survive_a_stop(spark):
    path = tempfile.mkdtemp(prefix="store-") + "/facts"
    schema = "business_id long, booked long, created_at long"
    rows = lambda *values: spark.createDataFrame([(*v, DAY_STAMP) for v in values], schema)
    make = lambda: FactStore(spark, path, rows((1, 1)).schema)
    make().seed(rows((1, 10), (2, 20)))
    stopped = make()
    stop_during_commit(stopped)
    with pytest.raises(KeyboardInterrupt):
        stopped.replace_slice(rows((1, 11)), DAY_STAMP, business_id=1)
    assert make().read().count() == 0

    make().replace_slice(rows((1, 12)), DAY_STAMP, business_id=1)
    assert spark_rows(make().read()) == [(1, 12, DAY_STAMP), (2, 20, DAY_STAMP)]
    # A finished commit isn't applied again.
    make().replace_slice(rows((2, 21)), DAY_STAMP, business_id=2)
    assert spark_rows(make().read()) == [(1, 12, DAY_STAMP), (2, 21, DAY_STAMP)]


def test_streamed_bookings_survive_a_stop(spark):
    tables = Tables(spark, tables_dir("sf0.001"))
    root = tempfile.mkdtemp(prefix="stream-stop-")
    make = lambda: StreamingFacts(spark, tables, DEAL_KIND, DAY, "UTC", f"{root}/facts", f"{root}/state")
    bookings = spark.read.schema(DEAL_KIND.booking_schema).parquet(tables.path("dim_3_booked_deal"))
    halves = [bookings.where("user_id % 2 = 0"), bookings.where("user_id % 2 <> 0 OR user_id IS NULL")]
    make().update(halves[0], 0)
    stopped = make()
    stop_during_commit(stopped.store)
    with pytest.raises(KeyboardInterrupt):
        stopped.update(halves[1], 1)
    # The batch had written its state, and is replayed.
    make().update(halves[1], 1)
    expected = spark_rows(build_range_facts(tables, DEAL_KIND, None, None, DAY, "UTC"))
    assert spark_rows(make().store.read()) == expected

    with pytest.raises(ValueError, match="another checkpoint"):
        make().start(tables.path("dim_3_booked_deal") + "*", f"{root}/new-checkpoint")


def test_compacted_state_gives_the_same_facts(spark):
    tables = Tables(spark, tables_dir("sf0.001"))
    root = tempfile.mkdtemp(prefix="stream-compact-")
    make = lambda: StreamingFacts(spark, tables, DEAL_KIND, DAY, "UTC", f"{root}/facts", f"{root}/state")
    bookings = spark.read.schema(DEAL_KIND.booking_schema).parquet(tables.path("dim_3_booked_deal"))
    parts = [bookings.where(f"coalesce(user_id, 0) % 3 = {n}") for n in range(3)]
    for n, part in enumerate(parts):
        make().update(part, n)
    batches = lambda: {r[0] for r in make().state.read().select("last_batch").distinct().collect()}
    assert batches() == {0, 1, 2}

    stopped = make()
    stop_during_commit(stopped.state)
    with pytest.raises(KeyboardInterrupt):
        stopped.compact()
    make().compact()
    assert make().compact() == []
    assert make().state.read().where("last_batch = 0").join(
        make().state.read().where("last_batch = 1"), "created_at", "left_semi"
    ).count() == 0
    # The latest batch is replayed on the compacted state.
    make().update(parts[2], 2)
    expected = spark_rows(build_range_facts(tables, DEAL_KIND, None, None, DAY, "UTC"))
    assert spark_rows(make().store.read()) == expected
