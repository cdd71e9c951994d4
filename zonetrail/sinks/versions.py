"""Versioned Parquet tables that are committed together, once per delivery, and store each version as a delta.

::

    <folder>/<table>/version=<n>/             rows inserted, updated or deleted by the n-th delivery
    <folder>/compacted/<table>/version=<n>/   periodic compaction: a keyed table snapshot or a merged log segment
    <folder>/_applied/<delivery>              empty commit marker, created once the delivery has written all tables

The current version is the number of markers in ``_applied``. Writes from a run that stops before committing are
invisible to readers and are overwritten by the next run. Only one writer may run at a time, and each delivery must
write every table. Files are sorted by key, so selective key lookups skip most Parquet pages.
"""

from collections.abc import Mapping, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct
from pyspark.sql.types import LongType, StructField, StructType

from zonetrail.operators.rows import SemiJoinFilter, skew_join, union_all
from zonetrail.sinks.folders import Folder, ManagedFolder
from zonetrail.sinks.parquet import overwrite

DELETED_COLUMN = "is_deleted"


class VersionedTables:
    """A set of keyed tables, upserted by ``keys``, and append-only logs that share one version number.

    The current and previous versions stay readable. Directories superseded by compaction are deleted only if this
    instance wrote them. ``superseded`` lists those left by earlier runs, for cleanup by a storage retention policy.
    """

    # Part of the storage format: tables must be read with the same value they were written with.
    compact_every = 32

    def __init__(
        self, spark: SparkSession, folder: str, keys: Mapping[str, Sequence[str]]
    ):
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._applied = self._folder / "_applied"
        self._keys = keys
        self._schemas: dict[str, StructType] = {}
        self._own: dict[str, ManagedFolder] = {}
        self.version = self._applied.count_entries()

    def has_applied(self, delivery_id: str) -> bool:
        """Return whether the delivery has already been committed."""
        return (self._applied / _delivery_marker_name(delivery_id)).exists()

    def read(
        self, table: str, version: int | None = None, **filters: SemiJoinFilter
    ) -> DataFrame:
        """Read a keyed table as of ``version`` (default: current), applying ``filters`` to its key columns."""
        version = version or self.version
        keys = self._keys[table]
        base_version = self._last_compaction(version)
        df = self._scan(
            table, [base_version or 1], filters, compacted=bool(base_version)
        )
        if delta_versions := range(max(base_version, 1) + 1, version + 1):
            changes_df = self._scan(table, delta_versions, filters)
            unchanged_df = skew_join(
                df, changes_df.select(*keys).distinct(), *keys, how="left_anti"
            )
            if len(delta_versions) > 1:
                latest_versions_df = changes_df.groupBy(*keys).agg(
                    F.max("version").alias("version")
                )
                changes_df = skew_join(
                    changes_df, latest_versions_df, *keys, "version", how="left_semi"
                )
            df = union_all(unchanged_df, changes_df)
        return (
            df.filter(~col(DELETED_COLUMN))
            .select(*self._schema(table).names)
            .drop(DELETED_COLUMN)
        )

    def log(
        self, table: str, version: int | None = None, **filters: SemiJoinFilter
    ) -> DataFrame:
        """Read the rows appended to a log up to ``version`` (default: current) that match ``filters``."""
        version = version or self.version
        compacted_versions = range(self.compact_every, version + 1, self.compact_every)
        scan_specs = (
            (compacted_versions, True),
            (range(self._last_compaction(version) + 1, version + 1), False),
        )
        scans = [
            self._scan(table, versions, filters, compacted)
            for versions, compacted in scan_specs
            if versions
        ]
        return union_all(*scans).select(*self._schema(table).names)

    def upsert(self, table: str, df: DataFrame) -> DataFrame:
        """Upsert ``df`` by key into the next version and return its non-deleted rows, read back from storage.

        A row whose optional ``DELETED_COLUMN`` is true is a tombstone that deletes its key.
        """
        next_version = self.version + 1
        stored_df = self._write(
            table,
            (
                df
                if DELETED_COLUMN in df.columns
                else df.withColumn(DELETED_COLUMN, lit(False))
            ),
        )
        if self._last_compaction(next_version) == next_version:
            keys = self._keys[table]
            unchanged_df = skew_join(
                self.read(table),
                stored_df.select(*keys).distinct(),
                *keys,
                how="left_anti",
            )
            snapshot_df = union_all(
                stored_df.filter(~col(DELETED_COLUMN)),
                unchanged_df.withColumn(DELETED_COLUMN, lit(False)),
            )
            self._write(table, snapshot_df.repartitionByRange(*keys), compacted=True)
        return stored_df.filter(~col(DELETED_COLUMN)).drop(DELETED_COLUMN)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a log in the next version and return its rows, read back from storage."""
        next_version = self.version + 1
        stored_df = self._write(table, df)
        if self._last_compaction(next_version) == next_version:
            segment_df = self._scan(
                table,
                range(next_version - self.compact_every + 1, next_version + 1),
                {},
            ).drop("version")
            self._write(
                table,
                segment_df.repartitionByRange(*self._keys[table], *df.columns),
                compacted=True,
            )
        return stored_df

    def commit(self, delivery_id: str) -> None:
        """Write the delivery's commit marker and advance the current version."""
        self._applied.write_text(_delivery_marker_name(delivery_id))
        self.version += 1
        if self._last_compaction(self.version - 1) == self.version - 1 > 0:
            for path in self._own.keys() & self.superseded():
                self._own.pop(path).remove()

    def superseded(self) -> list[str]:
        """Return the paths that neither the current nor the previous version needs. They may already be deleted."""
        base_version = self._last_compaction(max(self.version - 1, 0))
        paths = []
        for table in self._keys if base_version else ():
            paths += [
                self._path(table, version) for version in range(1, base_version + 1)
            ]
            if DELETED_COLUMN in self._schema(table).names:
                old_snapshot_versions = range(
                    self.compact_every, base_version, self.compact_every
                )
                paths += [
                    self._path(table, version, compacted=True)
                    for version in old_snapshot_versions
                ]
        return paths

    def _last_compaction(self, version: int) -> int:
        return version - version % self.compact_every

    def _write(self, table: str, df: DataFrame, compacted: bool = False) -> DataFrame:
        path = self._path(table, self.version + 1, compacted)
        if not Folder(self._spark, path).exists():
            self._own[path] = ManagedFolder(self._spark, path)
        self._schemas.setdefault(table, df.schema)
        return overwrite(df.sortWithinPartitions(*self._keys[table]), path)

    def _scan(
        self,
        table: str,
        versions: Sequence[int],
        filters: Mapping[str, SemiJoinFilter],
        compacted: bool = False,
    ) -> DataFrame:
        paths = [self._path(table, version, compacted) for version in versions]
        schema = StructType([*self._schema(table), StructField("version", LongType())])
        df = (
            self._spark.read.schema(schema)
            .option("basePath", paths[0].rpartition("/")[0])
            .parquet(*paths)
        )
        for column, key_filter in filters.items():
            df = key_filter.pick(df, column)
        return df

    def _schema(self, table: str) -> StructType:
        if table not in self._schemas:
            self._schemas[table] = self._spark.read.parquet(
                self._path(table, self.version)
            ).schema
        return self._schemas[table]

    def _path(self, table: str, version: int, compacted: bool = False) -> str:
        return (
            f"{self._folder.path}/{'compacted/' * compacted}{table}/version={version}"
        )


def get_changed_rows(
    before_df: DataFrame, after_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the minimal ``upsert`` input that turns ``before_df`` into ``after_df``, both unique on ``keys``."""
    value_cols = [name for name in after_df.columns if name not in keys]
    old_df, new_df = (
        df.select(*keys, struct(*value_cols).alias(name))
        for df, name in ((before_df, "_old"), (after_df, "_new"))
    )
    changed_df = old_df.join(new_df, list(keys), "full").filter(
        "_old IS DISTINCT FROM _new"
    )
    return changed_df.select(
        *keys, "_new.*", isnull("_new").alias(DELETED_COLUMN)
    ).select(*after_df.columns, DELETED_COLUMN)


def _delivery_marker_name(delivery_id: str) -> str:
    return "delivery-" + quote(delivery_id, safe="")
