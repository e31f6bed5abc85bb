"""Archive, validate and count a stream of page views, writing raw, count and dead-letter folders."""

import logging
from collections.abc import Collection
from contextlib import ExitStack
from dataclasses import asdict, dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, coalesce, col, expr, lit, when

from viewtally import storage
from viewtally.config import CHECKPOINT_INTERVAL_S, CountSettings, OutputFolders
from viewtally.functions.aggregates import total
from viewtally.functions.arrival import ARRIVAL_ORDER
from viewtally.functions.lines import (
    count_line_bytes,
    format_event_line,
    file_bytes,
    format_late_line,
)
from viewtally.functions.times import epoch_hour
from viewtally.functions.validation import VALID, verdict
from viewtally.operators.decoding import OK
from viewtally.operators.emissions import END_OF_TIME, ClockStep, update_window_counts
from viewtally.operators.frames import cached, union_by_name
from viewtally.operators.window_schedule import (
    GRACE,
    LATE,
    SINGLE_LANE,
    first_arrivals,
    window_schedule,
    with_timing,
)
from viewtally.session import run_concurrently
from viewtally.sinks.sized_files import Volume
from viewtally.streaming.counting.formats import Format, decoded_events
from viewtally.streaming.counting.outputs import BatchOutputs, dead_letters
from viewtally.streaming.counting.progress import (
    BatchSummary,
    Progress,
    finished_marker_path,
    read_progress,
    window_state,
)
from viewtally.streaming.job import StreamJob

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _BatchStep:
    """Context for one micro-batch: its summary, its outputs and the job's progress before and after it."""

    batch_id: int
    summary: BatchSummary
    before: Progress
    after: Progress
    outputs: BatchOutputs


class _BatchResult(NamedTuple):
    """The progress after a batch, plus the volumes of its late dead letters and of each result type to emit."""

    progress: Progress
    too_late: Volume
    due: dict[str, Volume]


class CountJob(StreamJob):
    """Counts views per postcode and window, emitting revisions during a grace period and dead-lettering late events.

    Spark's built-in watermark advances only between batches, and its aggregations neither emit revisions nor
    expose the rows they drop. This job therefore tracks its own watermark (``clock``) and advances it per event,
    which makes every output independent of batch boundaries.

    By default a single watermark follows the valid events. If ``source_partitions`` lists all the topic's
    partitions, the watermark is the minimum across them and also follows invalid events. That tolerates
    partitions being consumed at different rates, but stalls while one is idle, and far-future timestamps in all
    of them make every subsequent event late.
    """

    def __init__(
        self,
        spark: SparkSession,
        folders: OutputFolders,
        checkpoint: str,
        settings: CountSettings = CountSettings(),
        *,
        message_format: Format = decoded_events,
        source_partitions: Collection[int] | None = None,
    ) -> None:
        super().__init__(spark, checkpoint)
        self.folders = folders
        self.settings = settings
        self.rules = settings.windows
        self.message_format = message_format
        self.source_partitions = source_partitions
        self.interval_s = min(CHECKPOINT_INTERVAL_S, settings.rolling.interval_s)
        self.state = window_state(spark, checkpoint)
        self._lane_per_partition = source_partitions is not None
        self._writes_events = bool(folders.raw or folders.dead_letters)
        self._check_against_checkpoint()

    def counters(self) -> dict[str, int]:
        """Return running totals of read, dropped, rejected and late records, errors by type, and results written."""
        return read_progress(self.spark, self.checkpoint).counters

    def open_windows(self) -> DataFrame:
        """Return the windows that can still be updated, with their current counts."""
        return self.state.rows(self.state.last_batch())

    def finish(self) -> Self:
        """Fire all remaining open windows. Call after the last ``drain`` or ``replay``. Idempotent."""
        storage.get_or_create_json(
            self.spark, finished_marker_path(self.checkpoint), True
        )
        progress = read_progress(self.spark, self.checkpoint)
        final_step = self._clock_step(progress.clock, END_OF_TIME)
        if progress.pending.lines:
            results_df = final_step.results(
                update_window_counts(self.open_windows()), revision_count=0
            )
            outputs = BatchOutputs(
                self.folders, self.settings, progress.hour, self.part_name("end")
            )
            outputs.publish_counts(
                results_df, {final_step.first_emission: progress.pending}
            )
        return self

    def narrow(self, records: DataFrame) -> DataFrame:
        return records.drop(
            "record_key", *(() if self._writes_events else ("user_id", "webpage"))
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        """Drop the columns that no output needs, since Spark does not prune columns across ``foreachBatch``."""
        return self.narrow(stream)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if storage.exists(self.spark, finished_marker_path(self.checkpoint)):
            raise RuntimeError(
                "this job has fired all its windows; further input needs a new checkpoint"
            )
        with ExitStack() as caches:
            records = caches.enter_context(cached(self._decode_and_validate(batch)))
            summary = BatchSummary.of(records)
            if not summary.groups:
                self.state.save(
                    batch_id,
                    self.state.rows(batch_id - 1),
                    lambda: self.state.facts(batch_id - 1),
                )
                return
            step = self._step(batch_id, summary)
            late_df, _ = run_concurrently(
                batch.sparkSession,
                lambda: self._count(records, step, caches),
                lambda: step.outputs.publish_raw(records, summary.raw_volumes),
            )
            self.after_outputs(batch_id, records, late_df)

    def after_outputs(
        self, batch_id: int, records: DataFrame, late_df: DataFrame
    ) -> None:
        """Hook called after a batch is fully published, with its records (including verdicts) and the late subset."""

    def _check_against_checkpoint(self) -> None:
        """Verify that the window settings match the checkpoint, since its open windows depend on them.

        Validation rules may change, but only after a clean shutdown: a retried batch must get the same verdicts.
        """
        current_settings = asdict(self.rules) | {
            "final_only": self.settings.final_only,
            "lane_per_partition": self._lane_per_partition,
        }
        saved_settings = storage.get_or_create_json(
            self.spark, f"{self.checkpoint}/settings.json", current_settings
        )
        if saved_settings != current_settings:
            raise ValueError(
                f"the checkpoint holds windows made with {saved_settings}, not with {current_settings}"
            )

    def _decode_and_validate(self, batch: DataFrame) -> DataFrame:
        status = col("status")
        verdict_col = when(
            status == OK, verdict(rules=self.settings.validation)
        ).otherwise(status)
        records = self.message_format(batch).withColumn("verdict", verdict_col)
        hour = epoch_hour("arrived_at").alias("hour")
        base_cols = [
            *ARRIVAL_ORDER,
            hour,
            "postcode",
            "event_ts",
            "verdict",
            "is_dropped",
        ]
        if not self._writes_events:
            return records.select(*base_cols, lit("").alias("line_text"))
        needs_line_text = lit(bool(self.folders.raw)) | (col("verdict") != VALID)
        line_text = when(needs_line_text, coalesce("as_received", format_event_line()))
        return records.select(
            *base_cols, "user_id", "webpage", line_text.alias("line_text")
        )

    def _step(self, batch_id: int, summary: BatchSummary) -> _BatchStep:
        watermark_keys = [SINGLE_LANE]
        if self._lane_per_partition:
            watermark_keys = [
                *self.source_partitions,
                *(group.partition_id for group in summary.groups),
            ]
        before = Progress.from_facts(self.state.facts(batch_id - 1)).with_lanes(
            watermark_keys
        )
        after = before.after(summary, self._lane_per_partition)
        outputs = BatchOutputs(
            self.folders, self.settings, after.hour, self.part_name(batch_id)
        )
        return _BatchStep(batch_id, summary, before, after, outputs)

    def _clock_step(self, watermark_before: int, watermark_after: int) -> ClockStep:
        return ClockStep(
            self.rules, self.settings.final_only, watermark_before, watermark_after
        )

    def _timed(
        self, records: DataFrame, step: _BatchStep, caches: ExitStack
    ) -> DataFrame:
        """Add a ``timing`` column: on time, within the grace period or late, and null for invalid records."""
        is_valid = col("verdict") == VALID
        valid_times = step.summary.valid_times
        if self._lane_per_partition:
            watermark_events_df = records.filter("event_ts IS NOT NULL")
            watermark_key = col("partition_id")
        else:
            watermark_events_df = records.filter(is_valid)
            watermark_key = lit(SINGLE_LANE)
        arrivals_df = first_arrivals(
            watermark_events_df,
            self.rules,
            watermark_key.alias("lane"),
            valid_times=valid_times,
        )
        schedule_df = caches.enter_context(
            cached(
                window_schedule(arrivals_df, self.rules, step.before.marks, valid_times)
            )
        )
        # Upper bound: every scheduled window is within the valid time range and contains a record or a watermark.
        max_windows = min(
            (len(valid_times) + self.rules.closes_after_s) // self.rules.length_s + 2,
            sum(group.records for group in step.summary.groups)
            + len(step.before.marks),
        )
        # Null out the timestamps of rejected records, which may be too far out of range to round to a window.
        sanitized_df = records.withColumn("event_ts", when(is_valid, col("event_ts")))
        classified_df = with_timing(sanitized_df, schedule_df, self.rules, max_windows)
        return classified_df.withColumn("timing", when(is_valid, col("timing")))

    def _count(
        self, records: DataFrame, step: _BatchStep, caches: ExitStack
    ) -> DataFrame:
        """Save the updated state, publish the batch's counts and dead letters, and return its late records."""
        classified_df = self._timed(records, step, caches)
        is_late = col("timing") == LATE
        late_text = format_late_line() if self._writes_events else lit("")
        dead_letters_df = dead_letters(classified_df, late_text)
        prev_state_df = self.state.rows(step.batch_id - 1)
        if self.folders.counts:
            valid_df = classified_df.filter(col("verdict") == VALID)
            late_bytes = when(is_late, file_bytes(late_text))
            windows_df = caches.enter_context(
                cached(
                    update_window_counts(prev_state_df, valid_df, late_bytes=late_bytes)
                )
            )
        else:
            # Counting is disabled, so compute the dead letters once and skip grouping the late ones by window.
            late_df = caches.enter_context(cached(dead_letters_df)).filter(
                col("reason") == LATE
            )
            late_sizes_df = late_df.select(
                lit(1).alias("late_views"), file_bytes("line_text").alias("late_bytes")
            )
            windows_df = union_by_name(
                late_sizes_df, update_window_counts(prev_state_df)
            )

        clock_step = self._clock_step(step.before.clock, step.after.clock)
        progress, late_volume, result_volumes = self._save_state(
            windows_df, clock_step, step
        )
        dead_letter_volumes = step.summary.rejected_volumes | (
            {LATE: late_volume} if late_volume.lines else {}
        )
        run_concurrently(
            records.sparkSession,
            lambda: step.outputs.publish_counts(
                clock_step.results(
                    windows_df, result_volumes.get(GRACE, Volume()).lines
                ),
                result_volumes,
            ),
            lambda: step.outputs.publish_dead_letters(
                dead_letters_df, dead_letter_volumes
            ),
        )
        log.info(
            "batch %d: clock %d, counters %s",
            step.batch_id,
            progress.clock,
            progress.counters,
        )
        return classified_df.filter(is_late)

    def _save_state(
        self, windows_df: DataFrame, clock_step: ClockStep, step: _BatchStep
    ) -> _BatchResult:
        """Save the windows that remain open, collecting the batch's metrics over all windows in the same pass."""
        observation = Observation()
        open_windows_df = clock_step.still_open(
            windows_df.observe(observation, *self._volumes(clock_step))
        )

        def build_result() -> _BatchResult:
            volumes = {
                name: Volume(*totals) for name, totals in observation.get.items()
            }
            late_volume = volumes.pop(LATE)
            pending = volumes.pop("pending")
            result_volumes = {
                result_type: volume
                for result_type, volume in volumes.items()
                if volume.lines
            }
            num_results = sum(volume.lines for volume in result_volumes.values())
            return _BatchResult(
                step.after.with_outcome(late_volume.lines, num_results, pending),
                late_volume,
                result_volumes,
            )

        if not self.state.save(
            step.batch_id, open_windows_df, lambda: asdict(build_result().progress)
        ):
            # An earlier attempt saved the state, but its outputs may be missing. A no-op write collects the metrics.
            open_windows_df.write.format("noop").mode("append").save()
        return build_result()

    def _volumes(self, clock_step: ClockStep) -> list[Column]:
        """Build line and byte aggregates for late dead letters, pending first results and each result type to emit."""
        line_bytes = count_line_bytes(expr("settled + revisions"))
        pending_count = self._clock_step(clock_step.after, END_OF_TIME).result_counts()[
            clock_step.first_emission
        ]
        result_counts = {"pending": pending_count} | clock_step.result_counts()
        return [
            array(total("late_views"), total("late_bytes")).alias(LATE),
            *(
                array(total(lines), total(lines * line_bytes)).alias(name)
                for name, lines in result_counts.items()
            ),
        ]
