"""Capture the SQL executions of a test block from the Spark session's status store."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession


@dataclass
class ExecutionTracker:
    """SQL executions captured during a block, including those from streams, checkpoints and other threads."""

    store: Any
    executions: list = field(default_factory=list)

    def plans(self) -> list[str]:
        return [execution.physicalPlanDescription() for execution in self.executions]

    def scans_of(self, table: str) -> list[str]:
        """Return descriptions of the scans of a stored table that produced rows."""
        return [
            description
            for description, row_count in self._measured(
                "Scan", "number of output rows"
            )
            if row_count and table in description
        ]

    def passes_over_cache(self, column: str) -> int:
        """Count the executions that read ``column`` from a cache."""
        return sum(
            bool(re.search(rf"InMemoryTableScan.*\nOutput .*\b{column}#", plan))
            for plan in self.plans()
        )

    def joins_run(self) -> int:
        """Count the joins that produced rows. A cached join counts once, however often the cache is read."""
        return sum(
            row_count > 0
            for _, row_count in self._measured("Join", "number of output rows")
        )

    def most_joined_rows(self) -> int:
        return max(
            row_count
            for _, row_count in self._measured("Join", "number of output rows")
        )

    def shuffled_rows(self) -> int:
        return sum(
            row_count
            for _, row_count in self._measured("Exchange", "shuffle records written")
        )

    def _measured(self, node_type: str, metric_name: str) -> Iterator[tuple[str, int]]:
        seen_ids = set()
        for execution in self.executions:
            metrics_text = self.store.executionMetrics(
                execution.executionId()
            ).mkString("|")
            metric_values = dict(re.findall(r"(\d+) -> ([\d,]+)(?:\||$)", metrics_text))
            for node in _scala_seq_to_list(
                self.store.planGraph(execution.executionId()).allNodes()
            ):
                for metric in (
                    _scala_seq_to_list(node.metrics())
                    if node_type in node.name()
                    else ()
                ):
                    accumulator_id = str(metric.accumulatorId())
                    if (
                        metric.name() == metric_name
                        and accumulator_id in metric_values
                        and accumulator_id not in seen_ids
                    ):
                        seen_ids.add(accumulator_id)
                        yield node.desc(), int(
                            metric_values[accumulator_id].replace(",", "")
                        )


def _scala_seq_to_list(sequence: Any) -> list:
    return [sequence.apply(index) for index in range(sequence.size())]


@contextmanager
def watching(spark: SparkSession) -> Iterator[ExecutionTracker]:
    tracker = ExecutionTracker(spark._jsparkSession.sharedState().statusStore())
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()

    def get_last_execution_id() -> int:
        listener_bus.waitUntilEmpty()
        return (
            tracker.store.executionsList().last().executionId()
            if tracker.store.executionsCount()
            else -1
        )

    first_id = get_last_execution_id() + 1
    yield tracker
    executions = (
        tracker.store.execution(execution_id)
        for execution_id in range(first_id, get_last_execution_id() + 1)
    )
    tracker.executions = [
        execution.get() for execution in executions if execution.isDefined()
    ]
