"""Parquet tables with explicit schemas. Table ``t`` is stored at ``<folder>/t.parquet``.

If that path is a single file, appended batches go in the sibling directory ``t.batches``. A working
copy also includes the paths listed in ``t.shared``, one per line. A load with a directory under
``t.withdrawn`` is excluded from the raw table, regardless of which files contain its rows.
"""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from barsmith.schemas import RAW_PRICE_TABLES, Table
from barsmith.sources.paths import StoragePath


def table_path(folder: str, table: Table) -> str:
    return f"{str(folder).rstrip('/')}/{table.name}.parquet"


def table_locations(spark: SparkSession, folder: str, table: Table) -> list[str]:
    """Return all data paths of a table, or an empty list if it does not exist."""
    root = StoragePath(spark, folder)
    *own_paths, shared_file = (
        root / f"{table.name}.{suffix}" for suffix in ("parquet", "batches", "shared")
    )
    shared_paths = shared_file.read_text().splitlines() if shared_file.exists() else []
    return [*shared_paths, *(path.qualified() for path in own_paths if path.exists())]


def withdrawn_path(spark: SparkSession, folder: str, table: Table) -> StoragePath:
    return StoragePath(spark, folder) / f"{table.name}.withdrawn"


def withdrawn_loads(spark: SparkSession, folder: str, table: Table) -> list[int]:
    return [
        int(name.partition("=")[2])
        for name in withdrawn_path(spark, folder, table).names()
    ]


def read_paths(spark: SparkSession, table: Table, paths: Sequence[str]) -> DataFrame:
    """Recursively read all Parquet files at or under ``paths``."""
    if not paths:
        return create_dataframe(spark, table, [])
    return spark.read.schema(table.schema).parquet(*paths, recursiveFileLookup=True)


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table that must exist."""
    return read_paths(spark, table, [table_path(folder, table)])


def read_or_empty(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table, excluding withdrawn loads. Return an empty DataFrame if it does not exist."""
    df = read_paths(spark, table, table_locations(spark, folder, table))
    if withdrawn := withdrawn_loads(spark, folder, table):
        return df.where(F.isnull("ingest_seq") | ~F.col("ingest_seq").isin(withdrawn))
    return df


def read_price_feeds(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the three raw price tables, keyed by vendor."""
    if not StoragePath(spark, folder).exists():
        raise FileNotFoundError(folder)
    return {
        vendor: read_or_empty(spark, folder, table)
        for vendor, table in RAW_PRICE_TABLES.items()
    }


def create_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from a small set of driver-side rows, such as a job report."""
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(table.schema))
    return spark.createDataFrame(arrow_table, table.schema)


def write_table(df: DataFrame, folder: str, table: Table) -> DataFrame:
    """Write a table and read it back. The table must not already exist."""
    df.to(table.schema).write.parquet(table_path(folder, table))
    return read_table(df.sparkSession, folder, table)


def write_and_count(df: DataFrame, path: StoragePath) -> int:
    """Write ``df`` to a new Parquet directory and count its rows in the same pass."""
    observation = Observation()
    observed_df = df.observe(observation, F.count("*").alias("rows"))
    observed_df.write.parquet(str(path))
    return observation.get["rows"]


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before CPU-intensive work.

    Payloads compress so well that a few row groups can take minutes to decode. A scan with more
    splits than cores already has enough parallelism and is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() <= parallelism else df
    )
