"""A single table that is kept current by merging changes into it."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barsmith.schemas import Table
from barsmith.sources.versioned_store import Partitioning, Manifest, VersionedStore

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


class MergedTable:
    """A table backed by a dedicated ``VersionedStore``.

    With ``partitioning``, a merge reads and rewrites only the affected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table: Table,
        partitioning: Partitioning | None = None,
    ):
        self._store = VersionedStore(
            spark,
            f"{folder}/{table.name}",
            {table: partitioning} if partitioning else {},
        )
        self._table = table
        self._cut = partitioning

    def current(self) -> Manifest:
        return self._store.current()

    def read(self) -> DataFrame:
        return self._store.read(self._table)

    def read_last_merged(self) -> DataFrame:
        """Read all rows of the partitions rewritten by the latest merge."""
        return self._store.read_rewritten(self._table, self.current())

    def merge(
        self, base: Manifest, changes: DataFrame, merge_fn: MergeFunction, notes: dict
    ) -> Manifest:
        """Overwrite the affected partitions of ``base`` with ``merge_fn(existing rows, changes)``.

        ``merge_fn`` must return a row for every input key. ``notes`` are committed atomically with
        the rows, so they can record what has been merged.
        """
        store, table = self._store, self._table
        affected_partitions = (
            self._cut.values_in(changes) if self._cut and base.tables else None
        )
        merged = merge_fn(store.read(table, base, affected_partitions), changes)
        return store.publish(
            base, {table: store.stage(table, merged, affected_partitions)}, notes
        )
