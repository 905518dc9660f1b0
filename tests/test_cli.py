import os

from thermoline.__main__ import main


def test_cli_writes_a_job_result(spark, data_root, tmp_path):
    out = str(tmp_path / "summary")
    assert main(["location_summary", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
