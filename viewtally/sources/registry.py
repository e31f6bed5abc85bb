"""Writer schema lookup by id, from a stored registry table or a live schema registry."""

import base64
import json
import logging
import time
import urllib.error
import urllib.parse
import urllib.request
from http import HTTPStatus
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from viewtally.functions.avro import extract_schema_id
from viewtally.operators.avro_decoding import EVENT_AVRO_FIELDS, parse_event_layout
from viewtally.sources.credentials import Credentials
from viewtally.sources.tables import read_table

log = logging.getLogger(__name__)

CREDENTIALS_ENV_PREFIX = "VIEWTALLY_REGISTRY"
# Up to this many schemas, collecting the whole registry table is cheaper than scanning for the ids in use.
FEW_SCHEMAS = 1_000
REQUEST_TIMEOUT_S = 30
RETRY_PAUSES_S = (1, 5, 25)


def read_stored_schemas(spark: SparkSession, data_dir: str) -> dict[int, str]:
    """Return schemas by id from ``schema_versions``; if it is large, only those referenced by ``topic_records``."""
    versions_df = read_table(spark, data_dir, "schema_versions").select(
        "schema_id", "schema_text"
    )
    first_rows = versions_df.take(FEW_SCHEMAS + 1)
    if len(first_rows) <= FEW_SCHEMAS:
        return dict(first_rows)
    return dict(
        versions_df.join(
            _distinct_schema_ids(read_table(spark, data_dir, "topic_records")),
            "schema_id",
        ).collect()
    )


def _distinct_schema_ids(records: DataFrame) -> DataFrame:
    return (
        records.select(extract_schema_id("payload").alias("schema_id"))
        .dropna()
        .distinct()
    )


class Registry:
    """A schema registry client. Credentials are optional and are read from the environment on each request."""

    def __init__(self, url: str) -> None:
        self.url = url
        self._schemas: dict[int, str] = {}

    def schemas_of(self, records: DataFrame) -> dict[int, str]:
        """Return the schemas referenced by these and earlier payloads, fetching only ids that are not yet cached."""
        for (schema_id,) in _distinct_schema_ids(records).collect():
            if schema_id not in self._schemas and (
                entry := self._find(f"schemas/ids/{schema_id}")
            ):
                self._schemas[schema_id] = entry["schema"]
        return dict(self._schemas)

    def event_schema_id(self, topic: str) -> int:
        """Return the schema id for serializing a topic's events, registering the schema if no version matches."""
        versions_path = (
            f"subjects/{urllib.parse.quote(f'{topic}-value', safe='')}/versions"
        )
        for version in self._find(versions_path) or ():
            entry = self._ask(f"{versions_path}/{version}")
            if list((parse_event_layout(entry["schema"]) or {}).items()) == list(
                EVENT_AVRO_FIELDS.items()
            ):
                return entry["id"]
        fields = [
            {"name": name, "type": avro_type}
            for name, avro_type in EVENT_AVRO_FIELDS.items()
        ]
        schema = json.dumps(
            {
                "type": "record",
                "name": "View",
                "namespace": "viewtally",
                "fields": fields,
            }
        )
        return self._ask(versions_path, {"schema": schema})["id"]

    def answer_to(self, request: urllib.request.Request) -> Any:
        """Send ``request`` and parse the JSON response. All network I/O goes through this method."""
        with urllib.request.urlopen(request, timeout=REQUEST_TIMEOUT_S) as response:
            return json.load(response)

    def _find(self, path: str) -> Any:
        try:
            return self._ask(path)
        except urllib.error.HTTPError as error:
            if error.code != HTTPStatus.NOT_FOUND:
                raise
            return None

    def _ask(self, path: str, payload: dict | None = None) -> Any:
        """Send a request, retrying transient failures with backoff.

        Raises once retries are exhausted, as continuing with stale schemas would drop a new version's records.
        """
        request = self._request(path, payload)
        for backoff_s in RETRY_PAUSES_S:
            try:
                return self.answer_to(request)
            except OSError as error:
                if isinstance(error, urllib.error.HTTPError) and error.code < 500:
                    raise
                log.warning(
                    "the schema registry did not answer (%s); trying again in %d s",
                    error,
                    backoff_s,
                )
                time.sleep(backoff_s)
        return self.answer_to(request)

    def _request(self, path: str, payload: dict | None) -> urllib.request.Request:
        body = json.dumps(payload).encode() if payload else None
        headers = {"Accept": "application/json", "Content-Type": "application/json"}
        request = urllib.request.Request(
            f"{self.url.rstrip('/')}/{path}", body, headers
        )
        if credentials := Credentials.optional(CREDENTIALS_ENV_PREFIX):
            token = base64.b64encode(
                f"{credentials.username}:{credentials.password}".encode()
            ).decode()
            request.add_unredirected_header("Authorization", f"Basic {token}")
        return request
