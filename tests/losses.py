"""Fault injection that simulates executor loss by invalidating shuffle output."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession

# Trigger failures by Spark job count rather than elapsed time, so that slow machines still make progress.
JOBS_PER_FAILURE = 4
POLL_SECONDS = 0.01


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Unregister all shuffle output every few jobs, forcing Spark to recompute completed tasks."""
    context = spark.sparkContext._jsc.sc()
    stop_event = Event()
    scheduler = context.dagScheduler()
    map_output_tracker = context.env().mapOutputTracker()

    def inject_failures() -> int:
        n_failures = 0
        last_job_count = scheduler.numTotalJobs()
        while not stop_event.wait(POLL_SECONDS):
            if scheduler.numTotalJobs() >= last_job_count + JOBS_PER_FAILURE:
                map_output_tracker.removeOutputsOnExecutor(context.env().executorId())
                n_failures = n_failures + 1
                last_job_count = scheduler.numTotalJobs()
        return n_failures

    with ThreadPoolExecutor(max_workers=1) as pool:
        failure_count_future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
    assert (
        failure_count_future.result() > 0
    ), "The block ended before anything was lost."
