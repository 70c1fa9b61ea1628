"""Scratch directories that are shared by all executors and survive executor loss."""

import tempfile
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from barsmith.sources.paths import unique_name

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new location inside the shared folder that ``spark.checkpoint.dir`` names."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = Path(_local_temp_dir().name).as_uri()
    return f"{root.rstrip('/')}/barsmith/{unique_name(prefix)}"


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="barsmith-")


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back to truncate its lineage."""
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
