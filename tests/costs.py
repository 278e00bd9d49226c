"""Helpers for measuring stage resource usage from Spark's task metrics."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for the stages that ran in the block."""
    last_stage_id = next((stage.stageId() for stage in _stages_newest_first(spark)), -1)
    stages = []
    yield stages
    for stage in _stages_newest_first(spark):
        if stage.stageId() <= last_stage_id:
            break
        stages.append(stage)


def peak_task_memory(spark: SparkSession, stages: list) -> int:
    """Return the highest peak execution memory, in bytes, of any task in ``stages``."""
    store = spark.sparkContext._jsc.sc().statusStore()
    peaks = []
    for stage in stages:
        tasks = store.taskList(stage.stageId(), stage.attemptId(), stage.numTasks())
        metrics = (tasks.apply(i).taskMetrics() for i in range(tasks.size()))
        peaks += [
            option.get().peakExecutionMemory()
            for option in metrics
            if option.isDefined()
        ]
    return max(peaks)


def _stages_newest_first(spark: SparkSession) -> Iterator:
    sc = spark.sparkContext._jsc.sc()
    gateway = spark.sparkContext._gateway
    sc.listenerBus().waitUntilEmpty()
    any_status = gateway.jvm.java.util.ArrayList()
    no_quantiles = gateway.new_array(gateway.jvm.double, 0)
    stages = sc.statusStore().stageList(
        any_status, False, False, no_quantiles, any_status
    )
    return map(stages.apply, range(stages.size()))
