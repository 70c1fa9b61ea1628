"""Append-only tables with atomic appends."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.schemas import Table
from barsmith.sources.paths import StagingFolder, StoragePath, unique_name
from barsmith.sources.tables import (
    read_or_empty,
    read_paths,
    table_locations,
    table_path,
    withdrawn_loads,
    withdrawn_path,
    write_and_count,
)


class AppendTable:
    """A Parquet table with one ``batch=<name>`` folder per append.

    Each batch is written to a staging folder and committed by renaming it into the table.
    """

    def __init__(self, spark: SparkSession, folder: str, table: Table):
        self.spark = spark
        self.folder = folder
        self.table = table
        self.path = StoragePath(spark, table_path(folder, table))

    def locations(self) -> list[str]:
        return table_locations(self.spark, self.folder, self.table)

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, self.folder, self.table)

    def share_with(self, folder: str) -> None:
        """Create an appendable shallow clone of this table in ``folder``, without copying data."""
        for ingest_seq in withdrawn_loads(self.spark, self.folder, self.table):
            self._aside(folder, ingest_seq).make_folder()
        listing_path = StoragePath(self.spark, folder) / f"{self.table.name}.shared"
        listing_path.create_text("\n".join(self.locations()))

    def create(self, df: DataFrame) -> int:
        """Create the table from ``df``, even if it is empty. The table must not already exist."""
        with StagingFolder(self.path.parent) as staging_path:
            row_count = write_and_count(
                df.to(self.table.schema), staging_path / "batch=initial"
            )
            staging_path.move_to(self.path)
        return row_count

    def append(self, df: DataFrame | None, batch_name: str | None = None) -> int:
        """Append ``df`` without deduplicating and return the number of rows added.

        Empty input is a no-op. A batch with a ``batch_name`` is added at most once, which makes
        the append idempotent and safe to retry after a crash.
        """
        with StagingFolder(self.path.parent) as staging_path:
            if row_count := self.stage(df, staging_path, batch_name):
                self.adopt(staging_path, batch_name)
        return row_count

    def stage(
        self, df: DataFrame | None, staging_path: StoragePath, batch_name: str | None
    ) -> int:
        """Stage ``df`` for ``adopt`` and return its row count, or 0 if the batch already exists."""
        if df is None or (batch_name and self._batch_path(batch_name).exists()):
            return 0
        return write_and_count(df.to(self.table.schema), staging_path)

    def adopt(self, staging_path: StoragePath, batch_name: str | None) -> None:
        """Commit the staged files as ``batch_name``, unless that batch already exists."""
        target_path = self._batch_path(batch_name or unique_name("append"))
        if not target_path.exists():
            staging_path.move_to(target_path)

    def withdraw(self, ingest_seqs: Iterable[int]) -> None:
        """Archive and soft-delete the given loads. Readers also skip their late-arriving rows."""
        pending_seqs = sorted(
            set(ingest_seqs) - set(withdrawn_loads(self.spark, self.folder, self.table))
        )
        if not pending_seqs:
            return
        df = self.read().withColumn("load", F.col("ingest_seq"))
        with StagingFolder(self.path.parent) as staging_path:
            df.filter(F.col("load").isin(pending_seqs)).write.partitionBy(
                "load"
            ).parquet(str(staging_path))
            for ingest_seq in pending_seqs:
                partition_path = staging_path / f"load={ingest_seq}"
                partition_path.make_folder()
                partition_path.move_to(self._aside(self.folder, ingest_seq))

    def read_withdrawn(self, ingest_seqs: Iterable[int]) -> DataFrame:
        """Read the rows that were archived when the given loads were withdrawn."""
        paths = [
            str(self._aside(self.folder, ingest_seq)) for ingest_seq in ingest_seqs
        ]
        return read_paths(self.spark, self.table, paths)

    def _aside(self, folder: str, ingest_seq: int) -> StoragePath:
        return withdrawn_path(self.spark, folder, self.table) / f"load={ingest_seq}"

    def _batch_path(self, batch_name: str) -> StoragePath:
        sibling_path = self.path.parent / f"{self.table.name}.batches"
        return (
            sibling_path if self.path.is_file() else self.path
        ) / f"batch={batch_name}"
