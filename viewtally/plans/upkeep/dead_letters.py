"""Triage collected dead letters by failure reason and replay the recoverable ones."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, expr, isnotnull, lit, when

from viewtally.functions.lines import format_event_line, parse_event_line
from viewtally.functions.times import utc_day
from viewtally.functions.validation import is_valid, verdict
from viewtally.operators.decoding import OK, decode_dead_letters
from viewtally.operators.frames import materialize
from viewtally.session import new_run_folder, run_concurrently
from viewtally.sinks.keyed_table import DELETED_COLUMN, KeyedTable
from viewtally.sources.tables import LINE_KEY, SCHEMAS, read_table

REPLAY_TIME = datetime(2025, 4, 2, tzinfo=UTC)
# Epoch timestamps in this range are in milliseconds; as seconds they would be at least 30,000 years or so in the future.
MILLISECOND_TIMES = range(10**12, 10**13)

_REPLAY_RECORD_SCHEMA = (
    "record_key string, payload string, deployment string, file_path string, line_no bigint,"
    " was_late boolean, was_repaired boolean"
)


def dead_letters_by_cause(dead_letters: DataFrame) -> DataFrame:
    """Revalidate dead letters as of their commit time and count records and users by deployment, day and reason."""
    reason = (
        when(col("status") != OK, "unreadable")
        .when(col("was_late"), "late")
        .when(is_valid("committed_at"), "valid_now")
        .otherwise(verdict("committed_at"))
    )
    return (
        decode_dead_letters(dead_letters)
        .groupBy(
            "deployment",
            utc_day("committed_at").alias("commit_day"),
            reason.alias("reason"),
        )
        .agg(
            count("*").alias("line_count"),
            count_distinct("user_id").alias("user_count"),
        )
    )


class DeadLetterReplay:
    """Republishes recoverable dead letters to a folder-backed topic.

    Each record is keyed by its dead letter's source position, so replay is idempotent: nothing is published twice,
    even when a rerun includes new dead letters.
    """

    def __init__(self, spark: SparkSession, topic_folder: str, quarantine: str) -> None:
        self.spark = spark
        self.topic = KeyedTable(spark, topic_folder, _REPLAY_RECORD_SCHEMA, LINE_KEY)
        self.quarantine = KeyedTable(
            spark, quarantine, SCHEMAS["dead_letters"], LINE_KEY
        )

    def replay(self, dead_letters: DataFrame, now: datetime) -> None:
        """Convert millisecond timestamps to seconds, publish the events valid at ``now`` and quarantine the rest."""
        validated = materialize(_repair_dead_letters(dead_letters, now))
        records = validated.filter("is_recovered").withColumns(
            {"record_key": col("postcode"), "payload": format_event_line()}
        )
        run_concurrently(
            self.spark,
            lambda: self.topic.insert_new(records),
            lambda: self._update_quarantine(validated),
        )

    def published_events(self) -> DataFrame:
        """Return the events in the topic, each with its dead letter's source position."""
        return (
            self.topic.read()
            .withColumn("event", parse_event_line("payload"))
            .select(*LINE_KEY, "event.*", "was_late", "was_repaired")
            .withColumnRenamed("timestamp", "event_ts")
        )

    def _update_quarantine(self, validated: DataFrame) -> None:
        """Quarantine new unrecovered records and remove those whose timestamps are no longer in the future."""
        quarantined = self.quarantine.read().select(
            *LINE_KEY, lit(True).alias("is_held")
        )
        changes = validated.join(quarantined, list(LINE_KEY), "left").filter(
            col("is_recovered") == isnotnull("is_held")
        )
        self.quarantine.upsert(
            changes.withColumnRenamed("is_recovered", DELETED_COLUMN)
        )


def _repair_dead_letters(dead_letters: DataFrame, now: datetime) -> DataFrame:
    return (
        decode_dead_letters(dead_letters)
        .withColumn(
            "was_repaired",
            col("event_ts").between(MILLISECOND_TIMES[0], MILLISECOND_TIMES[-1]),
        )
        .withColumn("event_ts", expr("if(was_repaired, event_ts div 1000, event_ts)"))
        .withColumn("is_recovered", (col("status") == OK) & is_valid(lit(now)))
    )


def dead_letter_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dead letters and affected users by deployment, day and failure reason."""
    return dead_letters_by_cause(read_table(spark, data_dir, "dead_letters"))


def dead_letter_replay(
    spark: SparkSession,
    data_dir: str,
    now: datetime = REPLAY_TIME,
    work_dir: str | None = None,
) -> DataFrame:
    """Republish the dead letters that pass validation after repair and return the published events."""
    work_dir = work_dir or new_run_folder(spark, "dead_letter_replay")
    job = DeadLetterReplay(spark, f"{work_dir}/topic", f"{work_dir}/quarantine")
    job.replay(read_table(spark, data_dir, "dead_letters"), now)
    return job.published_events()
