"""Outputs and checkpoints go under the checkpoint folder the session names."""

from reelstats.session import checkpoint_root, work_area


def test_work_areas_live_under_the_sessions_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    first, second = work_area(spark, "job"), work_area(spark, "job")
    assert first.startswith(root + "/") and second.startswith(root + "/") and first != second
