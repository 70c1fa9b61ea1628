"""An LSM-style index of previously seen lines, stored as levelled sorted runs of their hashes.

A run is a Parquet directory of ``(line_hash, owner)``, bucketed and sorted by hash and named after
its batch range. All runs use the same bucketing, so joining a batch to them does not shuffle the
runs. Each run is committed with a single rename, so a failed batch leaves no partial output.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.partitioning import shuffle_partitions
from barsmith.sources.paths import StagingFolder, StoragePath, unique_name

_RUN_SCHEMA = "line_hash binary, owner long"


class Run(NamedTuple):
    """The half-open batch range ``[first, end)`` covered by a sorted run."""

    first: int
    end: int

    @property
    def batches(self) -> int:
        return self.end - self.first


class LineRuns:
    """Sorted runs stored in ``folder``. The number of ``buckets`` is fixed on first creation.

    Each batch adds a run at the lowest level, and ``fanout`` runs at one level are compacted into
    one at the next. Both the run count and write amplification are logarithmic in the batch count.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fanout: int = 3,
        buckets: int | None = None,
    ):
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self._spark = spark
        self._folder = StoragePath(spark, folder)
        self._fanout = fanout
        buckets_file = self._folder / "_buckets"
        if not buckets_file.exists():
            buckets_file.create_text(str(buckets or shuffle_partitions(spark)))
        self._buckets = int(buckets_file.read_text())

    def live(self) -> list[Run]:
        """Return the live runs, oldest first. Runs superseded by compaction are no longer read."""
        stored_runs = [
            Run(*map(int, name.split("-")[1:])) for name in self._folder.names()
        ]
        live_runs: list[Run] = []
        for run in sorted(stored_runs, key=lambda run: (run.first, -run.end)):
            if not live_runs or run.first >= live_runs[-1].end:
                live_runs.append(run)
        return live_runs

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``(line_hash, doc_id)``. Each new line is owned by its largest ``doc_id``.

        Re-adding a batch leaves ownership unchanged.
        """
        self._compact()
        runs = self.live()
        new_lines = (
            lines.groupBy("line_hash")
            .agg(F.max("doc_id").cast("long").alias("owner"))
            .repartition(self._buckets, "line_hash")
        )
        for run in runs:
            new_lines = new_lines.join(
                self._read(run).hint("merge"), "line_hash", "left_anti"
            )
        batch_id = runs[-1].end if runs else 0
        self._write(new_lines, Run(batch_id, batch_id + 1))

    def owners(self) -> DataFrame:
        """Return ``(line_hash, owner)`` for every line across all batches."""
        return self._union(self.live())

    def _compact(self) -> None:
        while len(latest_runs := self.live()[-self._fanout :]) == self._fanout:
            if latest_runs[0].batches != latest_runs[-1].batches:
                return
            merged = self._union(latest_runs).repartition(self._buckets, "line_hash")
            self._write(merged, Run(latest_runs[0].first, latest_runs[-1].end))

    def _union(self, runs: list[Run]) -> DataFrame:
        return self._spark.read.schema(_RUN_SCHEMA).parquet(
            *(str(self._path(run)) for run in runs)
        )

    def _path(self, run: Run) -> StoragePath:
        return self._folder / f"batches-{run.first:08d}-{run.end:08d}"

    def _read(self, run: Run) -> DataFrame:
        with self._as_table(self._path(run)) as table:
            return self._spark.table(table)

    def _write(self, df: DataFrame, run: Run) -> None:
        with StagingFolder(self._folder) as staging:
            with self._as_table(staging / "run") as table:
                df.write.insertInto(table)
            (staging / "run").move_to(self._path(run))

    @contextmanager
    def _as_table(self, path: StoragePath) -> Iterator[str]:
        """Temporarily register a run as a table, as Spark reads bucketing only from the catalog."""
        table = unique_name("line_run").replace("-", "_")
        location = path.qualified().replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY (line_hash) "
            f"SORTED BY (line_hash) INTO {self._buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE {table}")
