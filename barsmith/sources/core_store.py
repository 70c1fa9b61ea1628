"""Versioned storage for the three core tables, which are published atomically."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from barsmith.schemas import CORE_PRICES, CORE_TABLES, Table
from barsmith.sources.versioned_store import (
    BY_MONTH,
    PartitionPaths,
    Manifest,
    VersionedStore,
)


class CoreStore(VersionedStore):
    """A store of core tables. Prices are partitioned by month, so a build skips unchanged months."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, {CORE_PRICES: BY_MONTH})

    def stage_around(
        self,
        table: Table,
        manifest: Manifest,
        changes_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> PartitionPaths:
        """Apply ``transform`` to the partitions of ``table`` affected by ``changes_df`` and stage them."""
        if table.name != CORE_PRICES.name:
            return (
                self.stage(table, transform(self.read(table, manifest)))
                if changes_df.count()
                else {}
            )
        if not (months := BY_MONTH.values_in(changes_df)):
            return {}
        updated_df = transform(self.read(table, manifest, months))
        return self.stage(
            table, updated_df.filter(BY_MONTH.column().isin(months)), months
        )

    def branch(self, folder: str, tables: Sequence[Table] = CORE_TABLES) -> "CoreStore":
        """Create a shallow, copy-on-write clone of this store in ``folder``."""
        manifest = self.current()
        shared_locations = {table: self.locations(table, manifest) for table in tables}
        clone = CoreStore(self.spark, folder)
        clone.publish(Manifest(), shared_locations)
        return clone
