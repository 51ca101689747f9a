"""The command line lists and runs jobs."""

from conftest import data_dir

from starhouse.__main__ import job_names, main


def test_lists_jobs(capsys):
    main(["jobs"])
    names = capsys.readouterr().out.split()
    assert names == job_names() and "report_customers" in names and "_star" not in names


def test_runs_a_job_into_parquet(spark, scratch):
    main(["job", "kpi_summary", "--feeds", data_dir("sf0.001"), "--out", f"{scratch}/kpi"])
    assert spark.read.parquet(f"{scratch}/kpi").count() == 6
