"""Write-once output. Data is appended to a folder as named parts, each published atomically.

A part is written under ``_staging``, which readers ignore, and renamed into place. A job that retries
after a failure skips existing parts, so nothing is ever overwritten or duplicated.
"""

import hashlib
import logging
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from viewtally import storage

log = logging.getLogger(__name__)

# Writes a part to the given path and optionally returns a small report to store with it.
PartWriter = Callable[[str], dict | None]

DEFAULT_LOAD_ID = "initial"
PARALLEL_MOVES = 4
_REPORT_FILE = "_report.json"


def resolve_load_part(
    source_df: DataFrame, folders: Iterable[str], load_id: str, *settings: object
) -> str:
    """Return the part name for an idempotent batch load of ``source_df`` into ``folders``.

    Raises ``ValueError`` if the id was used there with other input files or ``settings``, as its part would be stale.
    """
    fingerprint = hashlib.sha256(
        repr((storage.input_sizes(source_df), settings)).encode()
    ).hexdigest()
    for folder in folders:
        if (
            storage.get_or_create_json(
                source_df.sparkSession, f"{folder}/_loads/{load_id}.json", fingerprint
            )
            != fingerprint
        ):
            raise ValueError(
                f"load {load_id!r} in {folder} has other input or settings; use a new id or folder"
            )
    return f"load={load_id}"


def _new_staging_path(folder: str) -> str:
    return f"{folder}/_staging/{uuid.uuid4().hex}"


def publish(spark: SparkSession, folder: str, part: str, write: PartWriter) -> bool:
    """Publish ``part`` to ``folder`` unless it already exists. Return whether this call published it."""
    target = f"{folder}/{part}"
    if storage.exists(spark, target):
        log.info("%s is already published and stays as it is", target)
        return False
    staging = _new_staging_path(folder)
    report = write(staging)
    if report is not None:
        storage.write_json(spark, f"{staging}/{_REPORT_FILE}", report)
    storage.move(spark, staging, target)
    return True


def publish_in_subfolders(
    spark: SparkSession, folder: str, part: str, write: PartWriter
) -> None:
    """Publish each subfolder created by ``write`` as ``<folder>/<subfolder>/<part>``."""
    publish_each(spark, folder, write, lambda name: f"{folder}/{name}/{part}")


def publish_each(
    spark: SparkSession,
    folder: str,
    write: PartWriter,
    get_target_path: Callable[[str], str],
) -> None:
    """Stage a single write in ``folder``, then move each resulting subfolder to ``get_target_path(name)``.

    A retry after a failure publishes only the subfolders that are still missing.
    """
    staging = _new_staging_path(folder)
    write(staging)

    def move_subfolder(name: str) -> None:
        try:
            storage.move(spark, f"{staging}/{name}", get_target_path(name))
        except FileExistsError as error:
            log.info("%s is already published and stays as it is", error)

    with ThreadPoolExecutor(PARALLEL_MOVES) as pool:
        list(pool.map(move_subfolder, storage.list_names(spark, staging)))
    storage.remove_owned_folder(spark, staging)


def read_report(spark: SparkSession, folder: str, part: str) -> dict:
    """Read the report that was stored with a published part."""
    return storage.read_json(spark, f"{folder}/{part}/{_REPORT_FILE}")
