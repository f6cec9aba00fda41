"""Collect stage metrics for the Spark jobs run by a block of code."""

import uuid
from collections import Counter
from contextlib import contextmanager


@contextmanager
def measured(spark):
    """Yield a counter populated on exit with the max tasks per stage (`widest`) and bytes `shuffled` and `written`."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if sc.statusTracker().getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                shuffled=stage.shuffleWriteBytes(), written=stage.outputBytes()
            )
            metrics.update(
                buffered=stage.peakExecutionMemory(), rows_read=stage.inputRecords()
            )
            metrics["widest"] = max(metrics["widest"], stage.numCompleteTasks())
