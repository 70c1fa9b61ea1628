"""Versioned Parquet tables with atomic commits through manifest files.

Plain Parquet cannot be updated in place. A job writes new directories alongside the old ones, then
creates the next numbered manifest. Readers use the latest manifest, so changes become visible
atomically and uncommitted files from failed jobs are never read.

Large tables are overwritten by partition, for example by month. A stored partition overrides the
matching rows of the unpartitioned base, so even the first update rewrites only affected partitions.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.schemas import BAR_KEY, Table
from barsmith.sources.paths import StagingFolder, StoragePath, unique_name
from barsmith.sources.tables import read_paths

# Maps a table's partition names to directories. Paths inside the store are relative to its root.
PartitionPaths = dict[str, str]

# Key for a table's unpartitioned base: all rows that no stored partition has overridden.
UNPARTITIONED = "whole"


@dataclass(frozen=True)
class Partitioning:
    """Partition spec based on a low-cardinality integer SQL ``expression``. Null maps to 0."""

    name: str
    expression: str
    sorted_by: Sequence[str] = ()

    def column(self) -> Column:
        return F.zeroifnull(F.expr(self.expression)).alias(self.name)

    def values_in(self, df: DataFrame) -> list[int]:
        return sorted(df.agg(F.collect_set(self.column())).first()[0])


BY_MONTH = Partitioning("month", "100 * year(trade_date) + month(trade_date)", BAR_KEY)


@dataclass(frozen=True)
class Manifest:
    """A release's partition paths for each table, plus metadata recorded by the publishing job."""

    number: int = 0
    tables: dict[str, PartitionPaths] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class VersionedStore:
    """Versioned tables in one directory. Unpublished tables are read from their unversioned paths.

    Tables in ``partition_specs`` support partition-level reads and overwrites.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partition_specs: Mapping[Table, Partitioning],
    ):
        self.spark = spark
        self.folder = StoragePath(spark, folder)
        self._pointers = self.folder / "_releases"
        self._partitioned = {
            table.name: spec for table, spec in partition_specs.items()
        }

    def current(self) -> Manifest:
        """Return the latest manifest, or release 0 if nothing has been published."""
        filenames = self._pointers.names()
        return self._release(filenames[-1]) if filenames else Manifest()

    def release(self, number: int) -> Manifest:
        """Return the manifest of a given release. Release 0 represents the unversioned tables."""
        return self._release(_manifest_filename(number)) if number > 0 else Manifest()

    def locations(
        self, table: Table, manifest: Manifest | None = None
    ) -> PartitionPaths:
        """Return a table's qualified partition paths as of ``manifest`` (default: the latest)."""
        root = self.folder.qualified()
        paths = self._parts(table, manifest or self.current())
        return {
            name: path if ":" in path else f"{root}/{path}"
            for name, path in paths.items()
        }

    def read(
        self,
        table: Table,
        manifest: Manifest | None = None,
        partitions: Sequence[int] | None = None,
    ) -> DataFrame:
        """Read a table or selected ``partitions`` as of ``manifest``; empty if never written."""
        paths = self.locations(table, manifest)
        spec = self._partitioned.get(table.name)
        partition_names = [
            name for name in paths if spec and name.startswith(f"{spec.name}=")
        ]
        overrides = {
            int(name.partition("=")[2]): paths.pop(name) for name in partition_names
        }
        base_df = read_paths(self.spark, table, list(paths.values()))
        if partitions is not None:
            base_df = base_df.filter(
                spec.column().isin(
                    [value for value in partitions if value not in overrides]
                )
            )
        elif overrides:
            base_df = base_df.filter(~spec.column().isin(list(overrides)))
        selected_paths = [
            path
            for value, path in overrides.items()
            if partitions is None or value in partitions
        ]
        return (
            base_df.union(read_paths(self.spark, table, selected_paths))
            if selected_paths
            else base_df
        )

    def read_rewritten(self, table: Table, manifest: Manifest) -> DataFrame:
        """Read the partitions added or rewritten in ``manifest``."""
        previous = self.release(manifest.number - 1)
        old_paths, new_paths = (
            set(self.locations(table, m).values()) for m in (previous, manifest)
        )
        return read_paths(self.spark, table, sorted(new_paths - old_paths))

    def rewritten_partitions(
        self, table: Table, old: Manifest, new: Manifest
    ) -> list[int] | None:
        """Return the partitions written between two releases, or None if any row may differ."""
        changed = self._parts(table, new).items() - self._parts(table, old).items()
        if table.name not in self._partitioned or UNPARTITIONED in dict(changed):
            return None
        return sorted(int(name.partition("=")[2]) for name, _ in changed)

    def stage(
        self, table: Table, df: DataFrame, partitions: Sequence[int] | None = None
    ) -> PartitionPaths:
        """Write a new version of a table or selected ``partitions`` without publishing it.

        Adaptive query execution writes a small partition as one sorted file and splits a large one
        across tasks.
        """
        version_dir = f"versions/{unique_name(table.name)}"
        target = self.folder / version_dir
        df = df.to(table.schema)
        if not (spec := self._partitioned.get(table.name)):
            df.write.parquet(str(target))
            return {UNPARTITIONED: version_dir}
        rebalanced_df = df.select("*", spec.column()).hint("rebalance", spec.name)
        sorted_df = rebalanced_df.sortWithinPartitions(spec.name, *spec.sorted_by)
        sorted_df.write.partitionBy(spec.name).parquet(str(target))
        # Write empty partitions too, so that they override the previous data.
        required_names = (
            {UNPARTITIONED}
            if partitions is None
            else {f"{spec.name}={value}" for value in partitions}
        )
        for name in required_names - set(target.names()):
            df.limit(0).write.parquet(str(target / name))
        return {name: f"{version_dir}/{name}" for name in target.names()}

    def stage_ranges(
        self, table: Table, df: DataFrame, partition_col: str
    ) -> PartitionPaths:
        """Stage the partitions present in ``df``, if any, without another shuffle.

        ``df`` must already be range-partitioned by ``partition_col``, so each task writes few files.
        """
        version_dir = f"versions/{unique_name(table.name)}"
        spec = self._partitioned[table.name]
        df = df.select(*table.columns, F.col(partition_col).alias(spec.name))
        with StagingFolder(self.folder) as staging:
            sorted_df = df.sortWithinPartitions(spec.name, *spec.sorted_by)
            sorted_df.write.partitionBy(spec.name).parquet(str(staging))
            if partition_names := staging.names():
                staging.move_to(self.folder / version_dir)
        return {name: f"{version_dir}/{name}" for name in partition_names}

    def publish(
        self,
        base: Manifest,
        staged: Mapping[Table, PartitionPaths],
        notes: dict | None = None,
    ) -> Manifest:
        """Atomically commit the staged partitions of all tables as a new release.

        Raises ``FileExistsError`` if another job has published since ``base`` was read.
        """
        tables = dict(base.tables)
        for table, paths in staged.items():
            tables[table.name] = (
                paths if UNPARTITIONED in paths else self._parts(table, base) | paths
            )
        manifest = Manifest(base.number + 1, tables, base.notes | (notes or {}))
        (self._pointers / _manifest_filename(manifest.number)).create_text(
            json.dumps(vars(manifest))
        )
        return manifest

    def superseded(self, keep_last: int = 2) -> list[str]:
        """List managed directories referenced only by releases older than the last ``keep_last``.

        File age is not a safe criterion: an unchanged partition stays current however old it is.
        """
        if keep_last < 1:
            raise ValueError("the current release must be kept")

        def get_managed_paths(manifest_names: list[str]) -> set[str]:
            table_paths = (
                paths
                for name in manifest_names
                for paths in self._release(name).tables.values()
            )
            return {
                path
                for paths in table_paths
                for path in paths.values()
                if _is_managed_path(path)
            }

        names = self._pointers.names()
        unused = (
            self.folder / path
            for path in get_managed_paths(names[:-keep_last])
            - get_managed_paths(names[-keep_last:])
        )
        return sorted(folder.qualified() for folder in unused if folder.exists())

    def _release(self, filename: str) -> Manifest:
        return Manifest(**json.loads((self._pointers / filename).read_text()))

    def _parts(self, table: Table, manifest: Manifest) -> PartitionPaths:
        if table.name in manifest.tables:
            return manifest.tables[table.name]
        unversioned_path = f"{table.name}.parquet"
        return (
            {UNPARTITIONED: unversioned_path}
            if (self.folder / unversioned_path).exists()
            else {}
        )


def _manifest_filename(number: int) -> str:
    return f"{number:010d}.json"


def _is_managed_path(path: str) -> bool:
    return path.startswith("versions/")
