"""The command-line runner lists and runs jobs."""

from clickstar.__main__ import available_jobs, main
from tests.compare import data_dir


def test_every_job_is_listed_with_a_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(available_jobs()) >= 60
    assert all(len(line.split(None, 1)) == 2 for line in lines)


def test_run_writes_a_report(spark, tmp_path):
    out = str(tmp_path / "top")
    assert main(["run", "top_products", data_dir("sf0.01"), "--day", "2025-02-14", "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert 0 < len(rows) <= 10
