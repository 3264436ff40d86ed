"""The command-line runner lists jobs and writes a job's result."""

from reelstats.__main__ import jobs, main


def test_runs_a_job_into_parquet(spark, sf001, scratch):
    out = f"{scratch}/top"
    main(["top_n", sf001, "--out", out])
    assert spark.read.parquet(out).count() == 100
