"""Create the raw and core tables."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from barsmith.schemas import CORE_TABLES, RAW_TABLES, Table
from barsmith.session import run_map_concurrently
from barsmith.sources.append_table import AppendTable
from barsmith.sources.core_store import CoreStore
from barsmith.sources.tables import create_dataframe


def ensure_tables(spark: SparkSession, raw_dir: str, core_dir: str) -> list[str]:
    """Create any missing tables empty and return their names. Existing tables are unchanged."""
    raw_tables = [AppendTable(spark, raw_dir, table) for table in RAW_TABLES]
    missing_raw = [target for target in raw_tables if not target.locations()]
    run_map_concurrently(
        spark, lambda t: t.create(create_dataframe(spark, t.table, [])), missing_raw
    )

    core = CoreStore(spark, core_dir)
    release = core.current()
    staged_core = {
        table: core.stage(table, create_dataframe(spark, table, []))
        for table in CORE_TABLES
        if not core.locations(table, release)
    }
    if staged_core:
        core.publish(release, staged_core)
    return [target.table.name for target in missing_raw] + [
        table.name for table in staged_core
    ]


def shallow_clone_tables(
    spark: SparkSession, source_dir: str, target_dir: str, tables: Sequence[Table]
) -> None:
    """Create shallow clones in ``target_dir`` that jobs can modify without affecting the source.

    No data is copied: the clones reference the source tables' files.
    """
    for table in tables:
        if table not in CORE_TABLES:
            AppendTable(spark, source_dir, table).share_with(target_dir)
    if core_tables := [table for table in tables if table in CORE_TABLES]:
        CoreStore(spark, source_dir).branch(target_dir, core_tables)
