"""Record a running count job's metrics in the table that the monitoring jobs read."""

import time
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql.streaming import StreamingQuery

from viewtally.operators import series
from viewtally.sources.tables import SCHEMAS, table_path
from viewtally.streaming.counting.count_job import CountJob
from viewtally.streaming.counting.progress import REJECTED, WRITTEN

# Spark reports metrics per query, so all series are attributed to a single node.
NODE = "count-job"
# Flush to a file every five minutes. Buffered samples are lost if the process is forcibly killed.
SCRAPES_PER_FILE = 60


def current_readings(job: CountJob, query: StreamingQuery) -> dict[str, float]:
    """Return the total rejected count and the last batch's input rate, duration and lag (broker sources only)."""
    readings = {series.REJECTED_COUNT: job.counters().get(REJECTED, 0)}
    if progress := query.lastProgress:
        readings[series.RECORDS_IN] = progress.inputRowsPerSecond
        readings[series.CHECKPOINT_DURATION] = progress.batchDuration
        readings[series.CONSUMER_LAG] = progress.sources[0].metrics.get(
            "maxOffsetsBehindLatest"
        )
    return {
        metric: float(reading)
        for metric, reading in readings.items()
        if reading is not None
    }


def record_metrics(
    job: CountJob, query: StreamingQuery, data_dir: str, deployment: str
) -> None:
    """Block until the query stops, periodically appending its metrics to ``metric_samples`` in ``data_dir``."""
    start_time, scrapes = time.monotonic(), {}
    scrape_time = start_time
    written_count = job.counters().get(WRITTEN, 0)
    try:
        while not query.awaitTermination(series.SCRAPE_INTERVAL_S):
            prev_scrape_time, prev_written_count = scrape_time, written_count
            scrape_time, written_count = time.monotonic(), job.counters().get(
                WRITTEN, 0
            )
            scrapes[datetime.now(UTC)] = current_readings(job, query) | {
                series.UPTIME: (scrape_time - start_time) * 1000,
                series.RECORDS_OUT: (written_count - prev_written_count)
                / (scrape_time - prev_scrape_time),
            }
            if len(scrapes) == SCRAPES_PER_FILE:
                _append_metric_samples(job, scrapes, data_dir, deployment)
                scrapes = {}
    finally:
        if scrapes:
            _append_metric_samples(job, scrapes, data_dir, deployment)


def _append_metric_samples(
    job: CountJob,
    scrapes: dict[datetime, dict[str, float]],
    data_dir: str,
    deployment: str,
) -> None:
    samples = [
        {
            "deployment": deployment,
            "node": NODE,
            "metric": metric,
            "scraped_at": scraped_at,
            "reading": reading,
        }
        for scraped_at, readings in scrapes.items()
        for metric, reading in readings.items()
    ]
    samples_df = job.spark.createDataFrame(
        pa.Table.from_pylist(samples), SCHEMAS["metric_samples"]
    )
    samples_df.coalesce(1).write.mode("append").parquet(
        table_path(data_dir, "metric_samples")
    )
