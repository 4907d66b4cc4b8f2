"""Versioned outputs with atomic commits.

Every write goes to a new, empty folder under the output's path. Once the write completes, a small numbered
manifest listing the folders of the new version is committed to `_published`. Readers use the latest
manifest, so an interrupted job leaves the previous version current and a rerun never exposes stale files.
Nothing is overwritten or deleted; cleaning up old versions is left to the storage owner.
An output supports only one writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, expr, lit, row_number
from pyspark.sql.types import StructType

from tillmark.functions.sql import quoted
from tillmark.runtime import run_concurrently, create_local_df
from tillmark.sources.files import Folder

MAX_CHANGE_SETS = 8
PERIOD_DAYS = 64
VERSION_FOLDER = re.compile(r"v(\d+)-[0-9a-f]{12}")

# A manifest lists base data (`folders`), uncompacted appends (`recent`) and upsert change sets (`changes`).
# Folders of a partitioned table end in "/_partition=<number>"; those of an unpartitioned table have no such suffix.
KINDS = ("folders", "recent", "changes")
PARTITION = "_partition"


class Output:
    """An output published as versions under one path. A version can have a label, such as the batch that wrote it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._records = Folder(spark, f"{path}/_published")
        self._version = 0

    def version(self) -> int:
        """Return the latest version number, or 0 if none. Consecutive numbering allows an exponential search."""
        step = 1
        while step:
            if self._records.exists(_manifest_file_name(self._version + step)):
                self._version, step = self._version + step, 2 * step
            else:
                step //= 2
        return self._version

    def label(self) -> str | None:
        """Return the label of the current version."""
        return self.record().get("label")

    def has(self, label: str) -> bool:
        """Return whether any version was published with `label`, scanning manifests from newest to oldest."""
        return any(
            self.record(version)["label"] == label
            for version in range(self.version(), 0, -1)
        )

    def record(self, version: int | None = None) -> dict[str, Any]:
        """Return the manifest of `version`, defaulting to the current version."""
        version = version or self.version()
        manifest = (
            json.loads(self._records.read_text(_manifest_file_name(version)))
            if version
            else {}
        )
        return {**{kind: [] for kind in KINDS}, **manifest}

    def folder(self) -> str:
        """Return the current data folder of an output written by `publish`."""
        folders = self.record()["folders"]
        if not folders:
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        return f"{self.path}/{folders[0]}"

    def superseded(self) -> list[str]:
        """List folders from earlier or failed writes that the current version does not reference, for retention jobs."""
        version, manifest = self.version(), self.record()
        referenced_folders = {
            folder.partition("/")[0] for kind in KINDS for folder in manifest[kind]
        }
        folder_matches = filter(
            None,
            map(VERSION_FOLDER.fullmatch, Folder(self.spark, self.path).names("v*")),
        )
        return [
            f"{self.path}/{match[0]}"
            for match in folder_matches
            if match[0] not in referenced_folders and int(match[1]) <= version
        ]

    def publish(self, write: Callable[[str], Any], label: str = "run") -> None:
        """Call `write` with a new folder and, if it succeeds, commit that folder as the entire output."""
        self._commit({"folders": [self._fill(write)]}, label)

    def publish_tables(
        self, tables: Mapping[str, DataFrame], label: str = "run"
    ) -> None:
        """Atomically publish several Parquet tables as one version."""

        def write_tables(folder: str) -> None:
            write_actions = (
                partial(df.write.parquet, f"{folder}/{name}")
                for name, df in tables.items()
            )
            run_concurrently(self.spark, *write_actions)

        self.publish(write_tables, label)

    def table(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table written by `publish_tables`. Pass `schema` to skip schema inference."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(f"{self.folder()}/{name}")

    def _fill(self, write: Callable[[str], Any]) -> str:
        folder_name = f"v{self.version() + 1}-{uuid.uuid4().hex[:12]}"
        write(f"{self.path}/{folder_name}")
        return folder_name

    def _commit(self, manifest: dict[str, Any], label: str) -> None:
        temp_name = f"{uuid.uuid4().hex}.draft"
        self._records.write_text(temp_name, json.dumps({**manifest, "label": label}))
        self._records.rename(temp_name, _manifest_file_name(self.version() + 1))


class StoredTable(Output):
    """A Parquet table with a declared schema. A `key` enables merge-on-read upserts, which write only the given rows.

    `partition` is an integer SQL expression whose value must never change for a key, such as a row's period. Each
    partition has its own folders, so an update reads, writes and compacts only the affected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        key: Sequence[str] = (),
        partition: str | None = None,
    ):
        super().__init__(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self.partition = partition
        if partition and self.record().get("partition", partition) != partition:
            raise ValueError(
                f"{path} is partitioned by {self.record()['partition']}, not by {partition}"
            )

    def read(self) -> DataFrame:
        """Return a snapshot of the current version, unaffected by later writes. It is empty before the first write."""
        return self._rows(self.record())

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Read the current version, pruned to the partitions that `rows` map to."""
        affected_partitions = {
            str(value)
            for (value,) in rows.selectExpr(self.partition).distinct().collect()
        }
        return self._rows(_filter_manifest(self.record(), affected_partitions))

    def replace(
        self,
        rows: DataFrame,
        label: str = "run",
        check: Callable[[DataFrame], Any] | None = None,
    ) -> None:
        """Replace the table contents with `rows`. `check` validates the written rows and can raise to abort the commit."""
        folders = self._write(self._declared(rows))
        if check:
            check(self._scan(folders, self.schema))
        self._commit({"folders": folders}, label)

    def append(self, rows: DataFrame, label: str = "run") -> DataFrame:
        """Append `rows`, whose keys must be new, and return them as stored. Appends are compacted as they accumulate."""
        manifest = self.record()
        folders = self._write(self._declared(rows))
        manifest["recent"] += folders
        self._commit(self._compacted(manifest, "recent", ["recent"]), label)
        return self._scan(folders, self.schema)

    def upsert(self, rows: DataFrame, label: str = "run") -> None:
        """Upsert `rows`, which must be unique by key. Change sets are compacted as they accumulate."""
        if not self.key:
            raise ValueError(f"{self.path} has no key to upsert by")
        manifest = self.record()
        existing_partitions = {
            _parse_partition_value(folder)
            for kind in KINDS
            for folder in manifest[kind]
        }
        for folder in self._write(
            self._declared(rows).withColumn(
                "_version", lit(self.version()).cast("long")
            )
        ):
            manifest[
                (
                    "changes"
                    if _parse_partition_value(folder) in existing_partitions
                    else "folders"
                )
            ].append(folder)
        self._commit(self._compacted(manifest, "changes", KINDS), label)

    def _compacted(
        self, manifest: dict[str, Any], trigger_kind: str, kinds_to_merge: Sequence[str]
    ) -> dict[str, Any]:
        """Compact partitions with at least `MAX_CHANGE_SETS` folders of `trigger_kind` and return the new manifest.

        Only folders of `kinds_to_merge` are rewritten.
        """
        folder_counts = Counter(map(_parse_partition_value, manifest[trigger_kind]))
        to_compact = _filter_manifest(
            manifest,
            {
                partition
                for partition in folder_counts
                if folder_counts[partition] >= MAX_CHANGE_SETS
            },
            kinds_to_merge,
        )
        if not to_compact[trigger_kind]:
            return manifest
        unchanged = {
            kind: [
                folder for folder in manifest[kind] if folder not in to_compact[kind]
            ]
            for kind in KINDS
        }
        return {
            **unchanged,
            "folders": unchanged["folders"] + self._write(self._rows(to_compact)),
        }

    def _rows(self, manifest: Mapping[str, Any]) -> DataFrame:
        base_df = self._scan(manifest["folders"] + manifest["recent"], self.schema)
        if not manifest["changes"]:
            return base_df
        changes_df = self._scan(
            manifest["changes"], StructType(list(self.schema)).add("_version", "long")
        )
        version_window = Window.partitionBy(*self.key).orderBy(desc("_version"))
        latest_changes_df = changes_df.withColumn(
            "_age", row_number().over(version_window)
        ).where("_age = 1")
        unchanged_df = base_df.join(changes_df, self.key, "left_anti")
        return self._declared(
            unchanged_df.unionByName(latest_changes_df.drop("_version", "_age"))
        )

    def _write(self, rows: DataFrame) -> list[str]:
        if self.partition is None:
            return [self._fill(rows.write.parquet)]
        rebalanced_df = rows.withColumn(PARTITION, expr(self.partition)).hint(
            "rebalance", PARTITION
        )
        version_folder = self._fill(rebalanced_df.write.partitionBy(PARTITION).parquet)
        return [
            f"{version_folder}/{partition_folder}"
            for partition_folder in Folder(
                self.spark, f"{self.path}/{version_folder}"
            ).names(f"{PARTITION}=*")
        ]

    def _commit(self, manifest: dict[str, Any], label: str) -> None:
        table_metadata = {
            "schema": self.schema.jsonValue(),
            "key": self.key,
            "partition": self.partition,
        }
        super()._commit({**manifest, **table_metadata}, label)

    def _declared(self, rows: DataFrame) -> DataFrame:
        column_types = {
            quoted(field.name): field.dataType.simpleString() for field in self.schema
        }
        return rows.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in column_types.items()
            )
        )

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in folders)
        )


def period_partition_expr(day: str, days: int = PERIOD_DAYS) -> str:
    """Return a `partition` expression that groups a date column into periods. Use fewer `days` for larger tables."""
    return f"unix_date({day}) div {days}"


def bucket_partition_expr(columns: Sequence[str], buckets: int) -> str:
    """Return a `partition` expression that hashes `columns` into buckets. A table's bucket count must not change."""
    return f"pmod(xxhash64({', '.join(map(quoted, columns))}), {buckets})"


def store(rows: DataFrame, path: str) -> DataFrame:
    """Publish `rows` as the Parquet table at `path` and return them as stored."""
    table = StoredTable(rows.sparkSession, path, rows.schema)
    table.replace(rows)
    return table.read()


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of the `StoredTable` at `path`, using the schema and key from its manifest."""
    manifest = Output(spark, path).record()
    if "schema" not in manifest:
        raise FileNotFoundError(f"no table has been published at {path}")
    return StoredTable(
        spark, path, StructType.fromJson(manifest["schema"]), manifest["key"]
    ).read()


def _manifest_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _parse_partition_value(folder: str) -> str:
    return folder.partition("=")[2]


def _filter_manifest(
    manifest: Mapping[str, Any], partitions: set[str], kinds: Iterable[str] = KINDS
) -> dict[str, list[str]]:
    """Return a manifest containing only the folders of the given partitions and kinds."""
    return {
        kind: [
            f
            for f in manifest[kind]
            if kind in kinds and _parse_partition_value(f) in partitions
        ]
        for kind in KINDS
    }
