"""Simulate executor loss within a single local Spark session."""

import threading
from contextlib import contextmanager


@contextmanager
def losing_shuffles(spark, every=3):
    """Drop all shuffle output during one in ``every`` jobs, and yield the list of affected job IDs.

    Running tasks then hit fetch failures, and completed stages must be recomputed. Each job is
    affected at most once, so none exhausts its retries.
    """
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    affected_job_ids = []

    def drop_shuffle_outputs():
        while not stop_event.wait(0.02):
            active_job_ids = list(status_tracker.getActiveJobsIds())
            if active_job_ids and (
                not affected_job_ids
                or min(active_job_ids) >= affected_job_ids[-1] + every
            ):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                affected_job_ids.append(max(active_job_ids))

    fault_injector = threading.Thread(target=drop_shuffle_outputs)
    fault_injector.start()
    try:
        yield affected_job_ids
    finally:
        stop_event.set()
        fault_injector.join()
