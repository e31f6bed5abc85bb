"""Tests for configuration, credentials and connections. All hostnames and credentials here are fake."""

import io
import json
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.error import HTTPError

import pytest

from tests import by_hand
from tests.compare import collect_rows
from tests.made_up import WRITER_SCHEMAS, MicroBatchSource, make_views_at, write_tables
from tests.stand_ins import FakeTopic, registry_answer
from viewtally.config import OutputFolders, RollingPolicy, ValidationRules, WindowRules
from viewtally.operators.avro_decoding import parse_event_layout
from viewtally.plans.monitoring.metrics import service_level_scorecard
from viewtally.session import default_settings, limited_settings, shared_folder
from viewtally.sinks.lines import read_lines
from viewtally.sources import registry
from viewtally.sources.broker import Topic
from viewtally.sources.credentials import Credentials
from viewtally.sources.groups import ConsumerGroup
from viewtally.sources.tables import read_table
from viewtally.streaming.counting import live, metrics
from viewtally.streaming.counting.count_job import CountJob

TOPIC = Topic("broker.example:9092", "views")
REGISTRY_URL = "https://registry.example/"


@pytest.mark.parametrize(
    "build",
    [
        lambda: WindowRules(0),
        lambda: WindowRules(grace_s=-1),
        lambda: ValidationRules(max_ahead_s=-1),
        lambda: RollingPolicy(max_bytes=0),
        lambda: OutputFolders("a", "a/"),
    ],
)
def test_invalid_settings_are_rejected(build):
    with pytest.raises(ValueError):
        build()


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_defaults_do_not_override_session_settings(spark):
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(
        spark, {"spark.sql.shuffle.partitions": "99", unset_key: "7"}
    ):
        assert (
            spark.conf.get("spark.sql.shuffle.partitions"),
            spark.conf.get(unset_key),
        ) == ("4", "7")
    assert spark.conf.get(unset_key, None) is None


@pytest.mark.parametrize(
    ("own", "limited"),
    [(None, "2048"), ("1GB", "2048"), ("2049", "2048"), ("1k", "1k")],
)
def test_limits_cap_only_larger_settings_and_restore_them(spark, own, limited):
    key = "spark.sql.files.maxPartitionBytes"
    session = spark.newSession()
    if own:
        session.conf.set(key, own)
    with limited_settings(session, {key: 2_048}):
        assert session.conf.get(key) == limited
    assert session.conf.get(key, None) == own


def test_missing_credentials_error_names_env_var(monkeypatch, logins):
    monkeypatch.delenv("VIEWTALLY_BROKER_USERNAME")
    with pytest.raises(ValueError, match="variables: VIEWTALLY_BROKER_USERNAME$"):
        TOPIC.consumer_options()


def test_broker_options(logins):
    options = TOPIC.consumer_options()
    assert (options["subscribe"], options["startingOffsets"]) == ("views", "earliest")
    assert options["kafka.sasl.jaas.config"].endswith(
        r'username="nobody" password="made-up\"pass\\word";'
    )
    resume_options = TOPIC.consumer_options("counter", {0: 42})
    assert (
        resume_options["kafka.group.id"],
        json.loads(resume_options["startingOffsets"]),
    ) == ("counter", {"views": {"0": 42}})
    assert TOPIC.producer_options()["kafka.acks"] == "all"
    assert "made-up" not in repr((TOPIC, Credentials.required("VIEWTALLY_BROKER")))


def test_live_job_stays_active_and_does_not_leak_credentials(
    spark, tmp_path, monkeypatch, caplog, logins, awkward_tables
):
    records = awkward_tables["topic_records"]
    mock_urlopen = Mock(side_effect=registry_answer)
    monkeypatch.setattr(registry.urllib.request, "urlopen", mock_urlopen)
    caplog.set_level("INFO", "viewtally")
    folders = OutputFolders.under(str(tmp_path))
    group = ConsumerGroup("counter", str(tmp_path))
    job = live.live_count_job(
        spark,
        folders,
        str(tmp_path / "job"),
        group,
        registry=registry.Registry(REGISTRY_URL),
    )
    query = job.subscribe(
        FakeTopic(
            inbox=MicroBatchSource(spark, tmp_path, "topic_records"), batches=[records]
        )
    )
    try:
        while query.lastProgress is None:
            query.awaitTermination(1)
        assert query.isActive
    finally:
        query.stop()

    assert read_lines(spark, folders.raw).count() == len(
        by_hand.decode_views(records, WRITER_SCHEMAS)
    )
    (request,) = mock_urlopen.call_args.args
    assert request.full_url.startswith("https://registry.example/schemas/ids/")
    assert request.get_header("Authorization").startswith("Basic ")
    assert "dlq_routed_count" in caplog.text and "made-up" not in caplog.text
    assert not any(
        b"made-up" in path.read_bytes()
        for path in tmp_path.rglob("*")
        if path.is_file()
    )


def make_payload_df(spark, *schema_ids):
    return spark.createDataFrame(
        [(b"\0" + schema_id.to_bytes(4),) for schema_id in schema_ids], "payload binary"
    )


def test_registry_fetches_only_uncached_schema_ids(spark, monkeypatch):
    client = registry.Registry(REGISTRY_URL)
    mock_urlopen = Mock(side_effect=registry_answer)
    monkeypatch.setattr(registry.urllib.request, "urlopen", mock_urlopen)
    assert client.schemas_of(make_payload_df(spark, 11, 11, 5)).keys() == {11}
    assert client.schemas_of(make_payload_df(spark, 11, 40, 5)).keys() == {11, 40}
    assert sorted(
        int(call.args[0].full_url.rpartition("/")[2])
        for call in mock_urlopen.call_args_list
    ) == [5, 5, 11, 40]


def test_large_stored_registry_returns_only_referenced_schemas(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(registry, "FEW_SCHEMAS", 2)
    versions = [(schema_id, "views-value", schema_id, "{}") for schema_id in range(9)]
    data_dir = write_tables(
        tmp_path,
        schema_versions=versions,
        topic_records=[(0, 0, 0, None, b"\0\0\0\0\x08")],
    )
    assert registry.read_stored_schemas(spark, data_dir) == {8: "{}"}


def test_transient_registry_errors_are_retried(spark, monkeypatch):
    responses = [
        TimeoutError(),
        HTTPError("", 503, "", {}, None),
        io.StringIO('{"schema": "{}"}'),
    ]
    monkeypatch.setattr(registry, "RETRY_PAUSES_S", (0, 0))
    monkeypatch.setattr(registry.urllib.request, "urlopen", Mock(side_effect=responses))
    assert registry.Registry(REGISTRY_URL).schemas_of(make_payload_df(spark, 1)) == {
        1: "{}"
    }


def test_registry_auth_failure_is_not_retried(spark, monkeypatch):
    mock_urlopen = Mock(side_effect=HTTPError("", 401, "", {}, None))
    monkeypatch.setattr(registry.urllib.request, "urlopen", mock_urlopen)
    with pytest.raises(HTTPError):
        registry.Registry(REGISTRY_URL).schemas_of(make_payload_df(spark, 1))
    assert mock_urlopen.call_count == 1


def test_topic_event_schema_is_looked_up_or_registered(monkeypatch):
    versions = [
        json.dumps({"id": schema_id, "schema": WRITER_SCHEMAS[schema_id]})
        for schema_id in (-7, 11)
    ]
    subject_not_found = HTTPError("", 404, "", {}, None)
    mock_urlopen = Mock(
        side_effect=[
            *map(io.StringIO, ["[1, 2]", *versions]),
            subject_not_found,
            io.StringIO('{"id": 5}'),
        ]
    )
    monkeypatch.setattr(registry.urllib.request, "urlopen", mock_urlopen)
    assert registry.Registry(REGISTRY_URL).event_schema_id("views") == 11
    assert registry.Registry(REGISTRY_URL).event_schema_id("new") == 5
    (post_request,) = mock_urlopen.call_args.args
    assert (
        post_request.full_url == "https://registry.example/subjects/new-value/versions"
    )
    assert (
        parse_event_layout(json.loads(post_request.data)["schema"])
        == by_hand.EVENT_FIELD_TYPES
    )


def test_partitions_without_valid_committed_offset_start_at_earliest(
    spark, tmp_path, monkeypatch, logins
):
    group = ConsumerGroup("counter", str(tmp_path))
    group.commit(
        spark.sql(
            "SELECT * FROM VALUES (1L, 42L), (2L, 99L) AS t(partition_id, next_offset)"
        )
    )
    records = [
        (partition, offset, 0, None, None)
        for partition in range(3)
        for offset in (40, 50)
    ]
    job = live.live_count_job(spark, OutputFolders(), str(tmp_path / "job"), group)
    job.join(
        FakeTopic(
            inbox=MicroBatchSource(spark, tmp_path, "json_messages"), batches=[records]
        )
    )
    assert dict(
        collect_rows(job.partition_report().select("partition_id", "start_offset"))
    ) == {0: 40, 1: 42, 2: 40}


def test_running_job_records_metrics_for_monitoring_jobs(spark, tmp_path, monkeypatch):
    job = CountJob(spark, OutputFolders(), str(tmp_path / "checkpoint"))
    query = job.start(
        MicroBatchSource(spark, tmp_path).add(
            make_views_at(0) + make_views_at(1, 2, postcode="")
        )
    )
    original_current_readings = metrics.current_readings

    def stop_after_first_batch(job, query):
        if query.lastProgress:
            query.stop()
        return original_current_readings(job, query)

    monkeypatch.setattr(metrics, "current_readings", stop_after_first_batch)
    metrics.record_metrics(job, query, str(tmp_path), "shop")

    max_by_metric = dict(
        read_table(spark, str(tmp_path), "metric_samples")
        .groupBy("metric")
        .max("reading")
        .collect()
    )
    rate_metrics = {"records_in_per_second", "records_out_per_second"}
    assert max_by_metric.keys() == {
        "uptime_ms",
        "checkpoint_duration_ms",
        "dlq_routed_count",
        *rate_metrics,
    }
    assert max_by_metric["dlq_routed_count"] == 2
    assert {
        row.deployment
        for row in service_level_scorecard(spark, str(tmp_path)).collect()
    } == {"shop"}
