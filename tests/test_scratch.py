"""Tests that intermediate results are stored in the shared scratch folder and cleanup deletes nothing else."""

import pytest

from tallyhouse import paths, scratch
from tallyhouse.concurrency import run_concurrently
from tallyhouse.errors import JobError
from tests.comparing import collect_sorted_rows


def test_materialize_computes_once_and_writes_to_shared_folder(spark):
    materialized_df, metrics = scratch.materialize_with_metrics(
        spark.range(5).selectExpr("uuid() AS id"), "ids", n="count(*)"
    )
    assert metrics == {"n": 5}
    assert collect_sorted_rows(materialized_df) == collect_sorted_rows(materialized_df)
    shared_folder = scratch.get_shared_folder(spark).removeprefix("file:")
    assert all(shared_folder in path for path in materialized_df.inputFiles())


def test_clear_scratch_preserves_tables_from_other_runs(spark, monkeypatch):
    (other_run_file,) = scratch.materialize(
        spark.range(1).coalesce(1), "kept"
    ).inputFiles()
    monkeypatch.setattr(scratch, "_RUN_FOLDER", f"{scratch._RUN_FOLDER}-next")
    (current_run_file,) = scratch.materialize(
        spark.range(1).coalesce(1), "cleared"
    ).inputFiles()
    scratch.clear_scratch(spark)
    assert paths.exists(spark, other_run_file)
    assert not paths.exists(spark, current_run_file)


def test_clear_scratch_deletes_only_library_checkpoints(spark, monkeypatch):
    monkeypatch.setattr(scratch, "_RUN_FOLDER", f"{scratch._RUN_FOLDER}-next")
    monkeypatch.setattr(scratch, "_own_checkpoints", [])
    scratch.get_shared_folder(spark)
    external_checkpoint_df = spark.range(3).checkpoint()
    checkpoint_glob = f"{spark.sparkContext.getCheckpointDir()}/*"
    existing_checkpoints = paths.glob(spark, checkpoint_glob)
    scratch.checkpoint_partitions(spark.range(3))
    assert len(paths.glob(spark, checkpoint_glob)) == len(existing_checkpoints) + 1
    scratch.clear_scratch(spark)
    assert paths.glob(spark, checkpoint_glob) == existing_checkpoints
    assert external_checkpoint_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_rejects_local_temporary_folder_on_cluster(master):
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        scratch._get_temporary_folder(master)


def test_run_concurrently_preserves_result_order_and_inherits_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "sales")
    assert run_concurrently(
        spark, spark.range(3).count, lambda: sc.getLocalProperty("team")
    ) == [3, "sales"]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
