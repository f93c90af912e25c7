"""Tests that phrase and co-occurrence counting scales parallelism with text size without changing results."""

import uuid

import pytest

from tallyhouse import settings
from tallyhouse.plans import phrases
from tallyhouse.settings import session_settings, use_min_shuffle_partitions
from tests.building import table

NO_COALESCE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "2",
}


def run_with_task_counts(spark, action):
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return result, [
        info.numCompletedTasks for info in map(tracker.getStageInfo, stage_ids) if info
    ]


@pytest.mark.parametrize("count", [phrases.phrase_counts, phrases.cooccurrence])
def test_single_large_file_is_parallelized_before_and_after_shuffle(spark, count):
    n_tasks = 2 * spark.sparkContext.defaultParallelism + 1
    body = "".join(f"a b {n % 7} {n:03x}\n" for n in range(10 * n_tasks))
    files_df = table(spark, "body string", [(body,), (None,)]).coalesce(1)
    expected = sorted(count(files_df).collect())

    with session_settings(
        spark,
        {
            **NO_COALESCE_CONF,
            "spark.tallyhouse.taskTextBytes": str(len(body) // n_tasks),
        },
    ):
        actual, task_counts = run_with_task_counts(
            spark, lambda: count(files_df).collect()
        )
    assert task_counts.count(n_tasks) >= 2
    assert sorted(actual) == expected != []


@pytest.mark.parametrize(
    "key",
    [
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    ],
)
@pytest.mark.parametrize(("wanted", "expected"), [(3, 5), (40, 40)])
def test_shuffle_partitions_only_increase_and_are_restored_on_exit(
    spark, key, wanted, expected
):
    with session_settings(spark, {key: "5"}):
        with use_min_shuffle_partitions(spark, wanted):
            assert settings.get_shuffle_partitions(spark) == expected
        assert settings.get_shuffle_partitions(spark) == 5
