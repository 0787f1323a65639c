from aerograph.__main__ import main


def test_run_writes_parquet(spark, small_dir, tmp_path):
    out = str(tmp_path / "counts")
    assert main(["run", "history_range_counts", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["run", "filter_time_range", small_dir, "--param", "time_range=30d", "--out", out + "2"]) == 0
    assert spark.read.parquet(out + "2").count() > spark.read.parquet(out).where("time_range = '1h'").count()
