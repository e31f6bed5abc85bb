"""Fault injection helpers for streaming jobs and Spark tasks."""

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from viewtally.streaming.job import StreamJob


def inject_failure_before_commit(job: StreamJob, stream_df: DataFrame) -> None:
    """Fail the next micro-batch after it writes all its output but before Spark commits it."""
    original_process = job.process

    def process_then_fail(batch_df: DataFrame, batch_id: int) -> None:
        original_process(batch_df, batch_id)
        raise RuntimeError("crash made up for the test")

    job.process = process_then_fail
    with pytest.raises(StreamingQueryException, match="crash made up for the test"):
        job.drain(stream_df)


def fail_first_task_attempts(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it has emitted its rows."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("task loss made up for the test")

    return df.mapInArrow(yield_then_fail_once, df.schema)
