"""Run folders: publication, failure handling and work tables."""

from __future__ import annotations

import os

import pytest

from marthouse.sinks.publish import latest_run, new_run, published_runs, read_published, work_table


def test_failed_run_is_removed_and_previous_stays(spark, scratch):
    root = f"{scratch}/root"
    with new_run(spark, root, run_id="r1") as run:
        run.write("t", spark.range(3))
    with pytest.raises(RuntimeError):
        with new_run(spark, root, run_id="r2") as run:
            run.write("t", spark.range(5))
            raise RuntimeError("made-up failure in the middle of a load")
    assert published_runs(spark, root) == [f"{root}/runs/r1"]
    assert not os.path.exists(f"{root}/runs/r2")
    assert read_published(spark, root, "t").count() == 3


def test_unpublished_folders_are_ignored(spark, scratch):
    root = f"{scratch}/root"
    spark.range(2).write.parquet(f"{root}/runs/r0/t")
    assert latest_run(spark, root) is None
    with new_run(spark, root, run_id="r1") as run:
        run.write("t", spark.range(1))
    assert latest_run(spark, root) == f"{root}/runs/r1"
    assert os.path.exists(f"{root}/runs/r0/t")


def test_work_table_is_removed_after_use(spark):
    with work_table(spark, "scratch-test") as path:
        spark.range(4).write.parquet(path)
        assert spark.read.parquet(path).count() == 4
    assert not os.path.exists(path.replace("file:", ""))
