"""The number of Spark jobs a refresh or report runs does not grow with the data."""

import uuid

from conftest import tables_dir

from dealboard.plans import fact_jobs, report_jobs


def jobs_run(spark, fn) -> int:
    group = f"count-{uuid.uuid4().hex}"
    sc = spark.sparkContext
    sc.setJobGroup(group, "job count")
    try:
        fn()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group))


def test_job_counts_do_not_depend_on_scale(spark):
    counts = {}
    for sf in ("sf0.001", "sf0.01"):
        folder = tables_dir(sf)
        counts[sf] = (
            jobs_run(spark, lambda: fact_jobs.daily_deal_fact(spark, folder).collect()),
            jobs_run(spark, lambda: report_jobs.daily_deal_report(spark, folder, business_id=1).collect()),
        )
    assert counts["sf0.001"] == counts["sf0.01"], counts
