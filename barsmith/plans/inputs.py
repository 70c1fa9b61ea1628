"""Readers for the input tables shared by most queries."""

from pyspark.sql import DataFrame, SparkSession

from barsmith import schemas
from barsmith.jobs.ingest import read_payloads
from barsmith.operators.feeds import Feed
from barsmith.operators.survivorship import union_vendor_bars
from barsmith.sources.core_store import CoreStore
from barsmith.sources.paths import StoragePath
from barsmith.sources.scratch import new_scratch_path
from barsmith.sources.tables import read_or_empty, read_price_feeds, read_table


class Inputs:
    """Read the tables in a data directory using their declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        if not StoragePath(spark, data_dir).exists():
            raise FileNotFoundError(data_dir)
        self._spark = spark
        self._folder = data_dir
        self._core = CoreStore(spark, data_dir)

    def registry(self) -> DataFrame:
        return read_table(self._spark, self._folder, schemas.REGISTRY)

    def runs(self) -> DataFrame:
        return read_table(self._spark, self._folder, schemas.INGEST_RUNS)

    def payloads(self, feed: Feed) -> DataFrame:
        return read_payloads(self._spark, self._folder, feed)

    def decoded(self, feed: Feed) -> DataFrame:
        return feed.decode(self.payloads(feed))

    def raw(self, table: schemas.Table) -> DataFrame:
        return read_or_empty(self._spark, self._folder, table)

    def raw_bars(self) -> DataFrame:
        return union_vendor_bars(read_price_feeds(self._spark, self._folder))

    def raw_actions(self) -> DataFrame:
        return self.raw(schemas.RAW_ACTIONS)

    def filers(self) -> DataFrame:
        return self.raw(schemas.RAW_FILERS)

    def prices(self) -> DataFrame:
        return self._core.read(schemas.CORE_PRICES)

    def instruments(self) -> DataFrame:
        return self._core.read(schemas.CORE_INSTRUMENTS)

    def actions(self) -> DataFrame:
        return self._core.read(schemas.CORE_ACTIONS)

    def core_copy(self) -> CoreStore:
        """Create a scratch copy of the core tables for a build to modify."""
        return self._core.branch(new_scratch_path(self._spark, "core"))
