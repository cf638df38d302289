"""Collect scan and shuffle metrics for a block of Spark jobs from Spark's stage and task records."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass
class WorkloadMetrics:
    rows_scanned: int = 0
    # Shuffle records read per task, grouped by stage.
    shuffles: list[list[int]] = field(default_factory=list)

    def largest_task_share(self, min_stage_rows: int) -> float:
        """Return the largest per-task share of shuffle reads among stages with at least ``min_stage_rows`` rows."""
        return max(
            max(task_rows) / sum(task_rows)
            for task_rows in self.shuffles
            if sum(task_rows) >= min_stage_rows
        )


@contextmanager
def measured(spark: SparkSession) -> Iterator[WorkloadMetrics]:
    """Yield a :class:`WorkloadMetrics` that is populated when the block exits."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = WorkloadMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    for stage in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        tasks = status_store.taskList(stage, 0, 1000)
        task_metrics = [tasks.apply(i).taskMetrics().get() for i in range(tasks.size())]
        metrics.rows_scanned += sum(
            task.inputMetrics().recordsRead() for task in task_metrics
        )
        metrics.shuffles.append(
            [task.shuffleReadMetrics().recordsRead() for task in task_metrics]
        )
