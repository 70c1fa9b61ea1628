"""Replay stored tables through a streaming job for backfills and test runs."""

from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barsmith.schemas import LANDED_FRAMES, LANDED_RESPONSES, Table
from barsmith.session import run_map_concurrently
from barsmith.sources.paths import StoragePath
from barsmith.sources.scratch import new_scratch_path
from barsmith.sources.tables import read_table, table_path
from barsmith.streaming.runner import await_all

# Payloads arrive in ID order; raw rows arrive in load order (ingest_seq).
_ARRIVAL_ORDER_COLUMNS = {
    LANDED_RESPONSES.name: "response_id",
    LANDED_FRAMES.name: "frame_id",
}


def replay(
    spark: SparkSession,
    folder: str,
    tables: Sequence[Table],
    start_streams: Callable[[str], Sequence[StreamingQuery]],
    num_batches: int = 3,
) -> None:
    """Replay all rows of ``tables`` from ``folder`` into a new directory, batched in arrival order.

    The streams are started on that directory after each batch and stop once they have caught up, so
    every batch after the first also restarts them from their checkpoints.
    """
    work_dir = StoragePath(spark, new_scratch_path(spark, "replay"))
    source_dir = str(work_dir / "inbox")

    def split_into_batches(table: Table) -> None:
        df = read_table(spark, folder, table)
        order_col = F.col(_ARRIVAL_ORDER_COLUMNS.get(table.name, "ingest_seq")).cast(
            "double"
        )
        min_value, max_value = df.agg(F.min(order_col), F.max(order_col)).first()
        bucket = F.width_bucket(
            order_col, F.lit(min_value), F.lit(max_value), F.lit(num_batches)
        )
        bucketed_df = df.withColumn("delivery", F.least(bucket, F.lit(num_batches)))
        bucketed_df.write.partitionBy("delivery").parquet(str(work_dir / table.name))
        StoragePath(spark, table_path(source_dir, table)).make_folder()

    run_map_concurrently(spark, split_into_batches, tables)
    for batch_number in range(1, num_batches + 1):
        partition_name = f"delivery={batch_number}"
        for table in tables:
            if (partition_path := work_dir / table.name / partition_name).exists():
                partition_path.move_to(
                    StoragePath(spark, table_path(source_dir, table)) / partition_name
                )
        await_all(start_streams(source_dir))
