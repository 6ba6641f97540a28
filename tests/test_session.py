"""The shared work folder comes from the session's checkpoint setting."""

from __future__ import annotations

from tidewater.session import checkpoint_root, new_database, new_work_dir


def test_checkpoint_root_is_stable_and_shared(spark):
    root = checkpoint_root(spark)
    assert root == checkpoint_root(spark) == spark.sparkContext.getCheckpointDir()


def test_work_folders_are_new_each_time(spark):
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a != b
    assert a.startswith(checkpoint_root(spark).rstrip("/") + "/x-")


def test_new_database_is_empty(spark):
    db = new_database(spark, "fresh")
    assert spark.sql(f"SHOW TABLES IN {db}").where("NOT isTemporary").count() == 0
