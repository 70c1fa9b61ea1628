"""Structured Streaming helpers for reading tables and processing micro-batches exactly once."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from barsmith.operators.survivorship import union_vendor_bars
from barsmith.schemas import RAW_PRICE_TABLES, Table
from barsmith.session import cached
from barsmith.sources.merged_table import MergeFunction, MergedTable
from barsmith.sources.paths import StoragePath
from barsmith.sources.tables import table_path

BatchHandler = Callable[[DataFrame, int], None]

BAR_INPUTS = tuple(RAW_PRICE_TABLES.values())


def read_stream(
    spark: SparkSession, folder: str, table: Table, max_files: int | None = None
) -> DataFrame:
    """Read a table as a file stream, with at most ``max_files`` files per micro-batch."""
    reader = spark.readStream.schema(table.schema).option("recursiveFileLookup", True)
    # By default Spark would ignore a file that is moved in over a week after it was written.
    reader = reader.option("maxFileAge", "36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = StoragePath(spark, table_path(folder, table))
    glob_path = path.parent / f"{table.name}.{{parquet,batches}}"
    return reader.parquet(str(glob_path if path.is_file() else path))


def start(
    writer: DataStreamWriter,
    folder: StoragePath,
    name: str,
    interval: str | None,
    rules: str = "",
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, or with ``availableNow`` if none is given.

    A restart fails if the checkpoint is missing, since new batches would reuse committed batch IDs
    and be skipped. It also fails if ``rules`` differs from the rules the output was built with.
    """
    checkpoint = folder / "_checkpoints" / name
    rules_path = folder / "_streams" / name
    if not rules_path.exists():
        checkpoint.make_folder()
        rules_path.create_text(rules)
    elif not checkpoint.exists():
        raise RuntimeError(
            f"the checkpoint {checkpoint} is gone; start over in a new folder"
        )
    elif (stored_rules := rules_path.read_text()) != rules:
        raise ValueError(
            f"{name} was built with {stored_rules}; use a new folder for {rules}"
        )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", str(checkpoint)).trigger(**trigger).start()
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


class LiveTable(ABC):
    """A table in ``folder``, updated by one streaming query over ``inputs`` in a source folder."""

    inputs: tuple[Table, ...]

    def __init__(self, spark: SparkSession, folder: str, name: str, rules: str = ""):
        self._spark = spark
        self._folder = StoragePath(spark, folder)
        self._name = name
        self._rules = rules

    def start(
        self, source_dir: str, interval: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Ingest new files from ``source_dir``, either once or every ``interval``."""
        streams = (
            read_stream(self._spark, source_dir, table, max_files)
            for table in self.inputs
        )
        return start(
            self._writer(*streams), self._folder, self._name, interval, self._rules
        )

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the table's stream writer from ``streams``, given in the order of ``inputs``."""


def union_bar_streams(streams: Sequence[DataFrame]) -> DataFrame:
    """Union the ``BAR_INPUTS`` streams into a single stream of vendor bars."""
    return union_vendor_bars(dict(zip(RAW_PRICE_TABLES, streams, strict=True)))


def make_idempotent_merge_handler(
    table: MergedTable, merge_fn: MergeFunction
) -> BatchHandler:
    """Return a ``foreachBatch`` handler that merges each micro-batch into ``table``.

    The batch ID is committed with the rows, so a replayed batch is skipped. The handler raises if
    the checkpoint was reset, because its batch IDs would then refer to different rows.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshot = table.current()
        merged_id = snapshot.notes.get("batch_id", -1)
        if batch_id < merged_id:
            raise RuntimeError(
                f"the checkpoint is at batch {batch_id}, the table at {merged_id}"
            )
        if batch_id > merged_id:
            table.merge(snapshot, batch_df, merge_fn, {"batch_id": batch_id})

    return merge_batch


def with_materialized_batch(handler: BatchHandler) -> BatchHandler:
    """Wrap ``handler`` so each micro-batch is fully computed once and cached before it runs.

    Stateful queries need this. Spark commits state while computing the batch, and a handler that
    skips a replayed batch would never trigger that computation.
    """

    def materialize_and_handle(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            batch_df.count()
            handler(batch_df, batch_id)

    return materialize_and_handle
