"""Tests that salted joins and file writers return the same rows when stages are recomputed."""

import time

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.losses import losing_shuffles
from tilewright.plans import catalog, exports


def test_shuffle_loss_reruns_completed_tasks(spark):
    n_tasks = spark.sparkContext.accumulator(0)

    def count_task(batches):
        n_tasks.add(1)
        yield from batches

    def delay_task(batches):
        time.sleep(0.5)
        yield from batches

    df = spark.range(8, numPartitions=2).mapInArrow(count_task, "id long")
    for n_partitions in (3, 4):
        df = df.repartition(n_partitions * 4, "id").mapInArrow(delay_task, "id long")
        df = df.mapInArrow(count_task, "id long")
    with losing_shuffles(spark, every=1):
        assert sorted(collect_rows(df)) == [(number,) for number in range(8)]
    assert n_tasks.value > 2 + 12 + 16


@pytest.mark.parametrize("query", [catalog.site_scene_join, exports.geotiff_write])
def test_shuffle_loss_does_not_change_results(
    spark, made_up_archive, as_if_huge, query
):
    expected = collect_rows(query(spark, made_up_archive.folder))
    with losing_shuffles(spark) as injected_losses:
        actual = collect_rows(query(spark, made_up_archive.folder))
    assert len(injected_losses) > 1
    assert_same_rows(actual, expected)
