"""Registry of all jobs that run on a directory of stored tables.

Each job takes ``(spark, data_dir)`` and optional settings, and returns a DataFrame. Jobs that write files also
take ``work_dir``: pass the same directory to resume a previous run, or omit it to create a new one.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from viewtally.plans.audience import catchments, estimates, journeys, volumes
from viewtally.plans.capacity import keys, migration, sizing
from viewtally.plans.counts import backfill, corrections, published, reload
from viewtally.plans.ingest import (
    content_audits,
    delivery,
    delivery_audits,
    exports,
    intake,
)
from viewtally.plans.lateness import clock, idleness, partitions, silences, sweep
from viewtally.plans.models import anomalies, bots, clusters, forecast
from viewtally.plans.monitoring import alerts, consumers, metrics, topics, traffic
from viewtally.plans.upkeep import dead_letters, files
from viewtally.streaming.counting import live, recovery, stored, watermarked
from viewtally.streaming.tables import counts, faults, leaders, service, users
from viewtally.streaming.topics import archive, consumer

Job = Callable[..., DataFrame]

JOBS_BY_AREA: dict[str, list[Job]] = {
    "Counting a stream": [
        stored.topic_count_job,
        stored.json_count_job,
        stored.emission_log_stream,
        stored.dead_letter_stream,
        stored.five_minute_count_stream,
        stored.closed_windows_stream,
        recovery.restart_count_job,
        live.catch_up_count_job,
        watermarked.watermarked_counts_stream,
    ],
    "Copying a topic": [
        archive.raw_archive_stream,
        consumer.resume_from_commits,
        archive.timed_file_rolling,
    ],
    "Tables kept from a stream": [
        counts.sliding_counts_stream,
        counts.deduplicated_counts_stream,
        counts.approx_hourly_users_stream,
        counts.two_topic_counts_stream,
        faults.rejected_view_counter,
        faults.decode_failure_counter,
        leaders.top_postcodes_stream,
        leaders.flood_alerts_stream,
        service.latest_counts_upsert,
        service.metric_rollup_stream,
        users.user_sessions_stream,
        users.user_counters_stream,
    ],
    "Stored and published counts": [
        reload.postcode_minute_counts,
        reload.bounded_count_job,
        backfill.daily_count_backfill,
        corrections.late_correction_merge,
        published.window_revision_report,
        published.rollup_window_counts,
        published.result_freshness,
        published.count_log_integrity,
    ],
    "Decoding, validation and audits": [
        intake.decode_topic_records,
        intake.decode_json_messages,
        intake.validate_views,
        intake.validation_rule_impact,
        content_audits.schema_version_usage,
        content_audits.json_field_drift,
        content_audits.record_key_audit,
        content_audits.postcode_spelling_audit,
        delivery_audits.offset_gaps,
        delivery_audits.duplicate_bursts,
        exports.publish_keyed_records,
        delivery.publish_recovery_job,
        exports.redacted_raw_export,
    ],
    "Lateness": [
        clock.view_lateness,
        clock.watermark_jumps,
        clock.out_of_order_profile,
        partitions.partition_watermarks,
        partitions.poisoned_watermark_loss,
        silences.idle_partitions,
        sweep.lateness_setting_sweep,
        idleness.idle_timeout_sweep,
    ],
    "Monitoring": [
        alerts.consumer_lag_alerts,
        alerts.dead_letter_growth_alerts,
        consumers.commit_lag,
        consumers.unread_backlog,
        metrics.service_level_scorecard,
        metrics.checkpoint_duration_trend,
        metrics.restart_recovery_times,
        topics.broker_ingest_rates,
        traffic.throughput_per_minute,
        traffic.view_to_result_latency,
        traffic.dead_letter_ratio,
        traffic.ingestion_availability,
    ],
    "Capacity": [
        keys.postcode_skew,
        keys.repartition_load,
        migration.topic_migration_job,
        sizing.live_window_load,
        sizing.peak_load_sizing,
    ],
    "Upkeep": [
        dead_letters.dead_letter_triage,
        dead_letters.dead_letter_replay,
        files.compact_output_files,
        files.expire_old_outputs,
    ],
    "Audience": [
        catchments.linked_postcode_groups,
        estimates.approx_user_reach,
        estimates.approx_delay_quantiles,
        estimates.approx_heavy_pages,
        journeys.page_transitions,
        journeys.page_importance,
        journeys.payment_funnel,
        volumes.traffic_spikes,
        volumes.traffic_subtotals,
        volumes.top_pages_per_postcode,
    ],
    "Models": [
        anomalies.metric_anomaly_scores,
        bots.bot_user_scores,
        bots.human_minute_counts,
        clusters.postcode_profile_clusters,
        forecast.traffic_forecast,
    ],
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_AREA.values() for job in jobs
}


def get_job_description(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return job.__doc__.splitlines()[0]
