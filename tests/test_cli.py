import os

from fleetlens.cli import main


def test_cli_writes_a_query_result(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    main(["score_bands", small_dir, "--output", out])
    assert spark.read.parquet(out).count() > 0
