"""Global state of the count job: its event-time clock and counters."""

from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr

from viewtally import storage
from viewtally.functions.aggregates import total
from viewtally.functions.lines import file_bytes
from viewtally.functions.times import hour_label
from viewtally.functions.validation import VALID
from viewtally.operators.emissions import OPEN_WINDOWS_SCHEMA
from viewtally.operators.window_schedule import NO_WATERMARK, SINGLE_LANE
from viewtally.sinks.sized_files import Volume
from viewtally.streaming.state import SavedState

# These counters are always reported, even when 0. Each failure reason also gets a counter once it occurs.
READ, WRITTEN = "records_in", "records_out"
DROPPED = "dropped_count"
REJECTED = "dlq_routed_count"
TOO_LATE = "late_routed_count"


@dataclass(frozen=True)
class BatchSummary:
    """Batch statistics: one row in ``groups`` per broker partition and verdict, plus the raw line volume per hour."""

    groups: Sequence[Row]
    raw_volumes: dict[int, Volume]
    last_hour: str

    @classmethod
    def of(cls, records_df: DataFrame) -> Self:
        grouping_sets = [
            ["partition_id", "verdict", "is_dropped"],
            ["hour", "is_dropped"],
        ]
        totals_df = records_df.groupingSets(
            grouping_sets, "partition_id", "verdict", "is_dropped", "hour"
        ).agg(
            expr("count(*) AS records"),
            expr("min(event_ts) AS earliest_ts"),
            expr("max(event_ts) AS latest_ts"),
            total(file_bytes("line_text")).alias("size"),
        )
        rows = totals_df.withColumn("label", hour_label("hour")).collect()
        raw_volumes = {
            row.hour: Volume(row.records, row.size)
            for row in rows
            if row.label and not row.is_dropped
        }
        return cls(
            [row for row in rows if not row.label],
            raw_volumes,
            max((row.label or "" for row in rows), default=""),
        )

    @property
    def valid_times(self) -> range:
        """The event-time range from the batch's earliest valid event to its latest, inclusive."""
        valid_groups = [group for group in self.groups if group.verdict == VALID]
        if not valid_groups:
            return range(0)
        return range(
            min(group.earliest_ts for group in valid_groups),
            max(group.latest_ts for group in valid_groups) + 1,
        )

    @property
    def rejected_volumes(self) -> dict[str, Volume]:
        """The volume of rejected records for each verdict."""
        volumes = {}
        for group in self.groups:
            if group.verdict != VALID and not group.is_dropped:
                volumes[group.verdict] = volumes.get(group.verdict, Volume()).plus(
                    group.records, group.size
                )
        return volumes

    def counters(self) -> Counter[str]:
        counters = Counter(
            dict.fromkeys((READ, WRITTEN, DROPPED, REJECTED, TOO_LATE), 0)
        )
        for group in self.groups:
            counters[READ] += group.records
            if group.verdict != VALID:
                counters[DROPPED if group.is_dropped else REJECTED] += group.records
                counters[group.verdict] += group.records
        return counters


@dataclass(frozen=True)
class Progress:
    """The maximum event time per tracked partition, the counters, the latest arrival hour and the pending result volume."""

    marks: dict[int, int] = field(default_factory=dict)
    counters: dict[str, int] = field(default_factory=dict)
    hour: str = ""
    pending: Volume = Volume()

    @classmethod
    def from_facts(cls, metadata: dict) -> Self:
        """Deserialize ``asdict`` output after a JSON round trip, which turns partition ids into strings."""
        saved = cls(**metadata)
        max_event_times = {
            int(partition_id): event_ts
            for partition_id, event_ts in saved.marks.items()
        }
        return replace(saved, marks=max_event_times, pending=Volume(*saved.pending))

    @property
    def clock(self) -> int:
        return min(self.marks.values(), default=NO_WATERMARK)

    def with_lanes(self, partition_ids: Collection[int]) -> Self:
        """Start tracking any new partitions from the current clock value, so the clock never moves backwards."""
        return replace(
            self, marks=dict.fromkeys(partition_ids, self.clock) | self.marks
        )

    def with_outcome(self, late_count: int, result_count: int, pending: Volume) -> Self:
        updated_counters = {
            TOO_LATE: self.counters[TOO_LATE] + late_count,
            WRITTEN: self.counters[WRITTEN] + result_count,
        }
        return replace(self, counters=self.counters | updated_counters, pending=pending)

    def after(self, summary: BatchSummary, track_per_partition: bool) -> Self:
        """Return the progress after reading a batch, before its late and result counts are known."""
        max_event_times = dict(self.marks)
        for group in summary.groups:
            if track_per_partition or group.verdict == VALID:
                partition_id = (
                    group.partition_id if track_per_partition else SINGLE_LANE
                )
                max_event_times[partition_id] = max(
                    max_event_times[partition_id], group.latest_ts or NO_WATERMARK
                )
        counters = summary.counters()
        counters.update(self.counters)
        return replace(
            self,
            marks=max_event_times,
            counters=dict(counters),
            hour=max(self.hour, summary.last_hour),
        )

    def as_metrics(self) -> str:
        """Render the counters and the clock in the Prometheus text exposition format."""
        metrics = [
            (name, "counter", value) for name, value in sorted(self.counters.items())
        ]
        metrics.append(("clock_seconds", "gauge", self.clock))
        return "".join(
            f"# TYPE viewtally_{name} {kind}\nviewtally_{name} {value}\n"
            for name, kind, value in metrics
        )


def window_state(spark: SparkSession, checkpoint: str) -> SavedState:
    """Return the saved state that holds a count job's open windows and progress."""
    return SavedState(spark, f"{checkpoint}/windows", OPEN_WINDOWS_SCHEMA)


def finished_marker_path(checkpoint: str) -> str:
    """Return the path of the marker file indicating that a count job has fired all its windows."""
    return f"{checkpoint}/finished.json"


def read_progress(spark: SparkSession, checkpoint: str) -> Progress:
    """Read a count job's progress from its checkpoint. The job may be running, stopped or finished."""
    state = window_state(spark, checkpoint)
    progress = Progress.from_facts(state.facts(state.last_batch()))
    if progress.pending.lines and storage.exists(
        spark, finished_marker_path(checkpoint)
    ):
        return progress.with_outcome(0, progress.pending.lines, progress.pending)
    return progress
