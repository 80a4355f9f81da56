import tempfile

from conftest import tables_dir

from dealboard.cli import available_jobs, main


def test_every_registered_kind_of_job_is_available():
    jobs = available_jobs()
    for name in ("daily_deal_fact", "daily_deal_report", "fact_drift_check", "streaming_daily_deal_fact"):
        assert name in jobs


def test_cli_runs_a_job_with_parameters(spark):
    out = tempfile.mkdtemp(prefix="cli-") + "/expired"
    main(["expired_deals", "--tables", tables_dir("sf0.001"), "--set", "day=2024-01-19", "--output", out])
    written = spark.read.parquet(out)
    assert written.columns == ["deal_id", "title", "expire_at"]
    assert written.where("expire_at >= 1705708799").count() == 0


def test_cli_prints_the_plan_on_request(spark, capsys):
    main(["expired_deals", "--tables", tables_dir("sf0.001"), "--explain", "--show", "1"])
    out = capsys.readouterr().out
    assert "Physical Plan" in out
    assert "PushedFilters" in out
