"""A merge-on-read Parquet table that supports upserts without rewriting existing data."""

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lit, timestamp_seconds, unix_seconds
from pyspark.sql.types import StructType

from viewtally import storage
from viewtally.functions.times import day_start_epoch_seconds, utc_day
from viewtally.operators.frames import empty_frame, union_by_name
from viewtally.sinks.parts import publish, read_report

DELETED_COLUMN = "is_deleted"
_COMPLETE_SUFFIX = "-complete"
# Maps each day partition's sub-folder to the parts with its live versions. Unpartitioned tables use the single key "".
Layout = Mapping[str, Sequence[str]]


class KeyedTable:
    """A versioned table that stores changed rows in write-once parts and reads the latest row for each key.

    Upsert cost is proportional to the size of the changes, and writing an existing version is a no-op. If
    ``stored_by`` names a timestamp key column, the table is partitioned by UTC day, and each partition is read and
    compacted independently. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        stored_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.keys = list(keys)
        self.stored_by = stored_by
        self._contents: dict[str, dict[str, str]] = {}
        self._written_here: set[str] = set()

    def is_empty(self) -> bool:
        """Return True if no version has been written yet."""
        return not self._live_parts()

    def has(self, version: int) -> bool:
        return storage.exists(
            self.spark, f"{self.folder}/{_version_part_name(version)}"
        )

    def days(self) -> list[date]:
        """Return the table's partition dates in ascending order."""
        return sorted(map(_parse_partition_day, self._layout()))

    def read(
        self,
        where: Column | None = None,
        matching: DataFrame | None = None,
        days: Collection[date] | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally filtered by ``days``, ``where`` and a semi join with ``matching``.

        All three filters are applied before versions are merged, so a filter that matches one version of a key
        must also match all its later versions. Predicates on key columns always satisfy this.
        """
        layout = {
            name: parts
            for name, parts in self._layout().items()
            if days is None or _parse_partition_day(name) in days
        }
        to_merge = {name: parts for name, parts in layout.items() if len(parts) > 1}
        df = self._scan(
            {name: layout[name] for name in layout.keys() - to_merge.keys()},
            where,
            matching,
        )
        if to_merge:
            # Use lag: filtering on row_number would make Spark also sort each task's entire input before the shuffle.
            newer_version = lag("version").over(
                Window.partitionBy(*self.keys).orderBy(desc("version"))
            )
            df = union_by_name(
                df,
                self._scan(to_merge, where, matching)
                .withColumn("newer", newer_version)
                .filter("newer IS NULL"),
            )
        return df.filter(f"{DELETED_COLUMN} IS NOT TRUE").select(*self.columns)

    def read_touched(self, df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Read the current rows that match ``df`` on ``join_keys``, scanning only the days present in ``df``."""
        if self.stored_by is None or self.is_empty():
            return self.read(matching=df.select(*join_keys))
        timestamp = col(self.stored_by)
        earliest_by_day = dict(
            df.groupBy(utc_day(timestamp)).agg(F.min(unix_seconds(timestamp))).collect()
        )
        where = None
        if earliest_by_day and self.stored_by in join_keys:
            # Most input rows fall at the end of the last day, so the scan can skip that day's earlier row groups.
            last_day, earliest_s = max(earliest_by_day.items())
            day_start, earliest = (
                timestamp_seconds(lit(epoch_s))
                for epoch_s in (day_start_epoch_seconds(last_day), earliest_s)
            )
            where = (timestamp < day_start) | (timestamp >= earliest)
        return self.read(where, df.select(*join_keys), earliest_by_day)

    def upsert(self, changes: DataFrame, version: int | None = None) -> None:
        """Insert or replace one row per key as ``version``, which defaults to the next version.

        A row whose optional ``is_deleted`` column is true is a tombstone for its key. Partitioned tables sample
        ``changes`` for range partitioning, so cache any expensive upstream computation.
        """
        part = _version_part_name(
            self._latest_version() + 1 if version is None else version
        )
        if publish(self.spark, self.folder, part, partial(self._write, changes)):
            self._written_here.add(part)

    def insert_new(self, df: DataFrame) -> None:
        """Insert the rows whose keys are not already in the table."""
        existing = self.read_touched(df, self.keys) if self.stored_by else self.read()
        self.upsert(df.join(existing.select(*self.keys), self.keys, "left_anti"))

    def compact(self, first_day: date | None = None) -> None:
        """Compact partitions that have multiple versions and drop partitions before ``first_day``.

        The new part includes a manifest of every partition's location, so readers skip superseded files, which can
        then be cleaned up. Files that this instance wrote to dropped partitions are deleted immediately.
        """
        layout = self._layout()
        expired = {
            name
            for name in layout
            if first_day and _parse_partition_day(name) < first_day
        }
        unchanged = {
            name: parts[0]
            for name, parts in layout.items()
            if len(parts) == 1 and name not in expired
        }
        to_merge = layout.keys() - unchanged.keys() - expired
        part = _version_part_name(self._latest_version()) + _COMPLETE_SUFFIX

        def write_compacted(path: str) -> dict[str, str]:
            self._write(
                self.read(
                    days=(
                        set(map(_parse_partition_day, to_merge))
                        if self.stored_by
                        else None
                    )
                ),
                path,
            )
            return unchanged | dict.fromkeys(self._sub_folders(path), part)

        if (expired or len(self._live_parts()) > 1) and publish(
            self.spark, self.folder, part, write_compacted
        ):
            for name in expired:
                for owned_part in self._written_here.intersection(layout[name]):
                    storage.remove_owned_folder(
                        self.spark, f"{self.folder}/{owned_part}/{name}"
                    )
            self._written_here = self._written_here.intersection(unchanged.values()) | {
                part
            }

    def _scan(
        self, layout: Layout, where: Column | None, matching: DataFrame | None
    ) -> DataFrame:
        schema = f"{self.schema}, {DELETED_COLUMN} boolean, version string"
        paths = [
            f"{self.folder}/{part}/{name}"
            for name, parts in layout.items()
            for part in parts
        ]
        if not paths:
            return empty_frame(self.spark, schema)
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*paths)
        )
        df = df if where is None else df.filter(where)
        return (
            df if matching is None else df.join(matching, matching.columns, "left_semi")
        )

    def _write(self, df: DataFrame, path: str) -> None:
        df = df.select(*self.columns, *({DELETED_COLUMN} & set(df.columns)))
        if self.stored_by is None:
            df.write.parquet(path)
            return
        repartitioned = df.withColumn(
            "day", utc_day(self.stored_by)
        ).repartitionByRange(self.stored_by, *self.keys)
        repartitioned.sortWithinPartitions("day", self.stored_by).write.partitionBy(
            "day"
        ).parquet(path)

    def _layout(self) -> Layout:
        self._contents = {
            part: self._contents.get(part) or self._contents_of(part)
            for part in self._live_parts()
        }
        layout = defaultdict(list)
        for manifest in self._contents.values():
            for name, source_part in manifest.items():
                layout[name].append(source_part)
        return layout

    def _contents_of(self, part: str) -> dict[str, str]:
        if part.endswith(_COMPLETE_SUFFIX):
            return read_report(self.spark, self.folder, part)
        return dict.fromkeys(self._sub_folders(f"{self.folder}/{part}"), part)

    def _sub_folders(self, path: str) -> list[str]:
        return storage.list_names(self.spark, path) if self.stored_by else [""]

    def _live_parts(self) -> list[str]:
        """Return the latest compacted part, if any, and all later versions."""
        parts = storage.list_names(self.spark, self.folder)
        start_index = max(
            (
                index
                for index, part in enumerate(parts)
                if part.endswith(_COMPLETE_SUFFIX)
            ),
            default=0,
        )
        return parts[start_index:]

    def _latest_version(self) -> int:
        parts = self._live_parts()
        return (
            int(parts[-1].removeprefix("version=").removesuffix(_COMPLETE_SUFFIX))
            if parts
            else -1
        )


def _version_part_name(version: int) -> str:
    return f"version={version:012d}"


def _parse_partition_day(sub_folder: str) -> date:
    return date.fromisoformat(sub_folder.removeprefix("day="))
