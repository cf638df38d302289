"""Versioned Parquet tables with atomic commits.

Spark writes each batch to a new folder under ``data/``. A small JSON manifest under ``versions/``
then lists the folders that make up the table, and creating that manifest commits the write.
Files are never overwritten or deleted, so an interrupted job leaves the previous version readable
and a job can read the table it is about to update. Each table supports one writer at a time.
"""

import dataclasses
import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from matinee.operators.joins import null_safe_join, union_all
from matinee.operators.lookups import leave_out, look_up
from matinee.quality.checks import Check, ColumnSet, NotNull, Unique, enforce_checks
from matinee.storage.folder import Folder
from matinee.storage.views import define_view

# Minimum number of folders to compact at once. A folder is rewritten only with at least as many bytes
# of newer data, so compaction cost scales with the volume of changes rather than the table size.
FOLDERS_PER_MERGE = 8

# IDs and timestamps are mostly written in order, so they benefit from Parquet v2's delta encoding.
PARQUET_OPTIONS = {"parquet.writer.version": "v2", "parquet.compression": "zstd"}

Properties = Mapping[str, Any]


@dataclass(frozen=True)
class TableSpec:
    """A table's name, metadata and the data quality checks it must pass before publishing."""

    name: str
    description: str
    key: tuple[str, ...] = ()
    columns: Mapping[str, str] = field(default_factory=dict)
    checks: tuple[Check, ...] = ()
    partition_by: tuple[str, ...] = ()
    owner: str = "rental-analytics"

    def with_key_checks(self, *extra_checks: Check) -> "TableSpec":
        """Return a copy that requires exactly the documented columns and a non-null, unique key."""
        checks = (
            ColumnSet(*self.columns),
            *map(NotNull, self.key),
            Unique(*self.key),
            *extra_checks,
        )
        return dataclasses.replace(self, checks=checks)

    def extended(self, name: str, **columns: str) -> "TableSpec":
        """Return a renamed copy with additional documented ``columns``, and column and key checks."""
        return dataclasses.replace(
            self, name=name, columns={**self.columns, **columns}
        ).with_key_checks()


@dataclass(frozen=True)
class Version:
    """The manifest of one committed table snapshot."""

    number: int = 0
    schema: dict | None = None
    key: list[str] = field(default_factory=list)
    partition_by: list[str] = field(default_factory=list)
    folders: list[str] = field(default_factory=list)
    upserts: list[str] = field(default_factory=list)
    properties: dict[str, Any] = field(default_factory=dict)
    view: list[str] | None = None

    def spec(self, name: str) -> TableSpec:
        """Rebuild the table spec from stored metadata. Checks are defined in code and are not persisted."""
        fields = StructType.fromJson(self.schema)
        return TableSpec(
            name=name,
            description=self.properties["description"],
            key=tuple(self.key),
            columns={
                column.name: column.metadata["comment"]
                for column in fields
                if "comment" in column.metadata
            },
            partition_by=tuple(self.partition_by),
            owner=self.properties["owner"],
        )


@dataclass(frozen=True)
class Draft:
    """A staged table version: written and validated, but not yet committed."""

    rows: DataFrame
    version: Version
    table: "StoredTable"

    def with_properties(self, **properties: Any) -> "Draft":
        """Return a copy with additional properties, such as statistics on the staged rows."""
        version = dataclasses.replace(
            self.version, properties={**self.version.properties, **properties}
        )
        return dataclasses.replace(self, version=version)

    def publish(self) -> DataFrame:
        self.table.commit(self.version)
        return self.rows


class StoredTable:
    """A versioned table in the warehouse.

    Each write accepts ``properties``, such as load watermarks. They are committed atomically with
    the data, so the two stay consistent after a failure. If ``spec`` is omitted, the table must exist.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec | None = None):
        self.spark = spark
        self.path = path
        self._versions = Folder(spark, f"{path}/versions")
        self.spec = spec or self._published().spec(name=path.rpartition("/")[2])

    def exists(self) -> bool:
        return self._current().number > 0

    def properties(self) -> Properties:
        return self._current().properties

    def has_stamp(self, commit_properties: Properties) -> bool:
        """Return whether the latest commit has these properties, so a retried step can skip this table."""
        return commit_properties.items() <= self.properties().items()

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._rows(self._published())

    def newest_rows(self) -> DataFrame:
        """Return the rows from the latest write, including any earlier writes compacted with it."""
        return self._newest(self._published())

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in ``keys_df``, which is evaluated multiple times.

        Pending upserts are merged for those keys only, so the cost does not grow with changes to other keys.
        """
        version, key = self._published(), self.spec.key
        base_df = look_up(
            self._scan(version, version.folders, StructType.fromJson(version.schema)),
            keys_df,
            key,
        )
        if not version.upserts:
            return base_df
        changes_df = look_up(self._changes(version, version.upserts), keys_df, key)
        unchanged_df = null_safe_join(
            base_df, changes_df.select(*key), key, "left_anti"
        )
        return unchanged_df.unionByName(
            changes_df.where(~F.col("_cleared")).select(*base_df.columns)
        )

    def publish_as_view(self, schema: str) -> None:
        """Register the table as a catalog view in ``schema``. Every later write refreshes the view."""
        current = self._published()
        view = [schema, self.spec.name]
        if current.view == view:
            self._define_view(current)
        else:
            self.commit(
                dataclasses.replace(current, number=current.number + 1, view=view)
            )

    def commit(self, version: Version) -> None:
        self._versions.create_text(
            f"{version.number:010d}.json", json.dumps(dataclasses.asdict(version))
        )
        if version.view:
            self._define_view(version)

    def stage(self, df: DataFrame, properties: Properties | None = None) -> Draft:
        """Write and validate ``df`` as a full replacement, and return a draft for the caller to publish."""
        current = self._current()
        empty_version = Version(number=current.number, view=current.view)
        return self._checked(
            self._draft(empty_version, df.schema, properties, folders=[self._write(df)])
        )

    def replace(self, df: DataFrame, properties: Properties | None = None) -> DataFrame:
        """Replace the table's contents with ``df`` and return the new snapshot."""
        return self.stage(df, properties).publish()

    def append(self, df: DataFrame, properties: Properties | None = None) -> DataFrame:
        """Append ``df`` to the table and return the new snapshot."""
        current = self._current()
        if current.upserts:
            raise ValueError(
                f"Compact {self.path} before appending: its pending upserts could hide new rows."
            )
        draft = self._draft(
            current, df.schema, properties, folders=[*current.folders, self._write(df)]
        )
        return self._publish_and_tidy(self._checked(draft))

    def upsert(
        self,
        df: DataFrame,
        properties: Properties | None = None,
        cleared: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert ``df``, replacing all stored rows with a matching key, and return the new snapshot.

        Stored rows for the keys in ``cleared`` are deleted even if ``df`` has no replacement. Only the
        changes are written, regardless of table size.
        """
        current = self._current()
        if not current.number:
            return self.replace(df, properties)
        changes_df = df.withColumn("_cleared", F.lit(False))
        if cleared is not None:
            tombstones_df = cleared.select(
                *self.spec.key, F.lit(True).alias("_cleared")
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        folder = self._write(
            changes_df.withColumn("_version", F.lit(current.number + 1))
        )
        draft = self._draft(
            current, df.schema, properties, upserts=[*current.upserts, folder]
        )
        return self._publish_and_tidy(self._checked(draft))

    def compact(self) -> DataFrame:
        """Rewrite the table into a single folder, so reads become a plain Parquet scan."""
        return self.replace(self.read(), self.properties())

    def unused_folders(self) -> list[str]:
        """List the folders not referenced by the current version, for a retention policy to expire."""
        current = self._current()
        unused = set(Folder(self.spark, f"{self.path}/data").names()) - {
            *current.folders,
            *current.upserts,
        }
        return self._paths(sorted(unused))

    def _checked(self, draft: Draft) -> Draft:
        """Enforce the checks. For an upsert, validate only the upserted rows unless a check spans multiple keys."""
        if self.spec.checks:
            groupings = [set(check.grouping(draft.rows)) for check in self.spec.checks]
            is_per_key = all(
                grouping >= set(self.spec.key) for grouping in groupings if grouping
            )
            df = (
                self._newest(draft.version)
                if draft.version.upserts and is_per_key
                else draft.rows
            )
            enforce_checks(df, self.spec.checks, self.spec.name)
        return draft

    def _publish_and_tidy(self, draft: Draft) -> DataFrame:
        """Publish a draft, then compact the newest folders if enough of similar size have accumulated."""
        df, version = draft.publish(), draft.version
        folders = [*version.folders, *version.upserts]
        if len(folders) < FOLDERS_PER_MERGE:
            return df
        sizes = [Folder(self.spark, path).size() for path in self._paths(folders)]
        merge_start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(sizes),
        )
        if len(folders) - merge_start < FOLDERS_PER_MERGE:
            return df
        if not version.upserts:
            overrides = {
                "folders": [
                    *folders[:merge_start],
                    self._write(self._scan(version, folders[merge_start:], df.schema)),
                ]
            }
        elif merge_start >= len(version.folders):
            merged_folder = self._write(self._changes(version, folders[merge_start:]))
            overrides = {
                "upserts": [*folders[len(version.folders) : merge_start], merged_folder]
            }
        else:
            return self.compact()
        return self._draft(version, df.schema, None, **overrides).publish()

    def _define_view(self, version: Version) -> None:
        columns = StructType.fromJson(version.schema).names
        folders = self._paths(version.folders)
        upserts = self._paths(version.upserts)
        define_view(
            self.spark,
            *version.view,
            self.path.rpartition("/")[0],
            columns,
            version.key,
            folders,
            upserts,
        )

    def _paths(self, folders: list[str]) -> list[str]:
        return [f"{self.path}/data/{folder}" for folder in folders]

    def _current(self) -> Version:
        name = self._versions.last_name("*.json")
        return (
            Version(**json.loads(self._versions.read_text(name))) if name else Version()
        )

    def _published(self) -> Version:
        version = self._current()
        if not version.number:
            raise FileNotFoundError(f"No table has been published at {self.path}.")
        return version

    def _write(self, df: DataFrame) -> str:
        folder = uuid4().hex
        writer = df.write.options(**PARQUET_OPTIONS)
        writer.parquet(
            f"{self.path}/data/{folder}",
            partitionBy=list(self.spec.partition_by) or None,
        )
        return folder

    def _draft(
        self,
        parent: Version,
        schema: StructType,
        properties: Properties | None,
        **overrides,
    ) -> Draft:
        spec = self.spec
        version = dataclasses.replace(
            parent,
            number=parent.number + 1,
            schema=_with_comments(schema, spec.columns).jsonValue(),
            key=list(spec.key),
            partition_by=list(spec.partition_by),
            properties={
                **parent.properties,
                **(properties or {}),
                "description": spec.description,
                "owner": spec.owner,
            },
            **overrides,
        )
        return Draft(self._rows(version), version, self)

    def _rows(self, version: Version) -> DataFrame:
        base_df = self._scan(
            version, version.folders, StructType.fromJson(version.schema)
        )
        if not version.upserts:
            return base_df
        changes_df = self._changes(version, version.upserts)
        unchanged_df = leave_out(base_df, changes_df, version.key)
        return unchanged_df.unionByName(
            changes_df.where(~F.col("_cleared")).select(*base_df.columns)
        )

    def _newest(self, version: Version) -> DataFrame:
        if not version.upserts:
            return self._scan(
                version, version.folders[-1:], StructType.fromJson(version.schema)
            )
        return (
            self._changes(version, version.upserts[-1:])
            .where(~F.col("_cleared"))
            .drop("_cleared", "_version")
        )

    def _changes(self, version: Version, upserts: list[str]) -> DataFrame:
        """Return the latest changes for each key across the given upserts, including tombstones."""
        schema = (
            StructType.fromJson(version.schema)
            .add("_cleared", "boolean")
            .add("_version", "integer")
        )
        changes_df = self._scan(version, upserts, schema)
        if len(upserts) == 1:
            return changes_df
        version_rank = F.rank().over(
            Window.partitionBy(*version.key).orderBy(F.desc("_version"))
        )
        return (
            changes_df.withColumn("_age", version_rank)
            .where(F.col("_age") == 1)
            .drop("_age")
        )

    def _scan(
        self, version: Version, folders: list[str], schema: StructType
    ) -> DataFrame:
        paths = self._paths(folders)
        if not version.partition_by:
            return self.spark.read.schema(schema).parquet(*paths)
        # Partition discovery accepts only one root per scan.
        return union_all(
            self.spark.read.schema(schema).parquet(path) for path in paths
        ).select(*schema.names)


def _with_comments(schema: StructType, comments: Mapping[str, str]) -> StructType:
    return StructType(
        [
            StructField(
                name,
                schema[name].dataType,
                metadata={"comment": comments[name]} if name in comments else {},
            )
            for name in schema.names
        ]
    )
