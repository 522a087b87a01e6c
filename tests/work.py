"""Context managers that capture Spark execution metrics and query plans for a block of code."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _wait_for_events(spark: SparkSession) -> None:
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()


@contextmanager
def counting_rows(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of input rows (`read`) and shuffle write rows (`shuffled`), populated on exit."""
    sc = spark.sparkContext._jsc.sc()
    row_counts = Counter()
    first_stage_id = sc.dagScheduler().nextStageId()
    yield row_counts
    _wait_for_events(spark)
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = sc.statusStore().lastStageAttempt(stage_id)
            row_counts.update(
                read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords()
            )


@contextmanager
def recording_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list of the final physical plan of each query run in the block, populated on exit."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def run_marker_query() -> int:
        spark.range(1).collect()
        _wait_for_events(spark)
        return status_store.executionsList().last().executionId()

    start_marker_id = run_marker_query()
    yield plans
    for execution_id in range(start_marker_id + 1, run_marker_query()):
        plans.append(
            status_store.execution(execution_id)
            .get()
            .physicalPlanDescription()
            .partition("== Initial Plan")[0]
        )


@contextmanager
def recording_shuffle_reads(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list of shuffle read row counts, one per task, populated on exit."""
    sc = spark.sparkContext._jsc.sc()
    shuffle_reads = []
    first_stage_id = sc.dagScheduler().nextStageId()
    yield shuffle_reads
    _wait_for_events(spark)
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        if stage := spark.sparkContext.statusTracker().getStageInfo(stage_id):
            tasks = sc.statusStore().taskList(
                stage_id, stage.currentAttemptId, stage.numTasks
            )
            task_metrics = (tasks.apply(i).taskMetrics() for i in range(tasks.size()))
            shuffle_reads += [
                metrics.get().shuffleReadMetrics().recordsRead()
                for metrics in task_metrics
                if metrics.isDefined()
            ]
