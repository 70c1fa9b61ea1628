"""Merge instrument IDs that refer to the same security across all core tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.priority import source_priority
from barsmith.operators.aliases import (
    resolve_merge_conflicts,
    add_survivor_self_mappings,
    build_survivor_mapping,
)
from barsmith.operators.conform import union_by_name
from barsmith.operators.quality import key_violations
from barsmith.schemas import (
    CORE_ACTIONS,
    CORE_INSTRUMENTS,
    CORE_PRICES,
    CORE_TABLES,
    MERGE_KEYS,
    PRIMARY_KEYS,
    STRING,
    Table,
    define_table,
)
from barsmith.session import run_map_concurrently
from barsmith.sources.core_store import CoreStore
from barsmith.sources.paths import unique_name
from barsmith.sources.scratch import materialize
from barsmith.sources.tables import write_table
from barsmith.sources.versioned_store import PartitionPaths
from barsmith.vendors import DEFAULT_PRIORITY

logger = logging.getLogger(__name__)

ID_MAPPING = define_table("id_mapping", former_id=STRING, instrument_id=STRING)


def merge_ids(
    registry: DataFrame, core: CoreStore, priority: Sequence[str] = DEFAULT_PRIORITY
) -> str:
    """Remap each core row to the smallest ID in its group and publish all tables atomically.

    On a key conflict, keep the bar from the higher-priority vendor and the dimension row that has
    a currency. Otherwise keep the smaller former ID, with all its actions for that date and type.
    Conflict resolution only applies to merged IDs, and only month partitions that contain a
    replaced ID are rewritten.

    Returns a new audit directory with ``ID_MAPPING`` and, under each core table's name, its
    discarded rows.
    Raises ``ValueError`` and publishes nothing if a merged table would violate its primary key.
    """
    base_release = core.current()
    audit_dir = str(core.folder / "id_merges" / unique_name("merge"))
    mapping = write_table(build_survivor_mapping(registry), audit_dir, ID_MAPPING)
    members = materialize(add_survivor_self_mappings(mapping), "members")
    merged_ids = members.select(F.col("former_id").alias("instrument_id"))
    sort_keys = {
        CORE_PRICES: source_priority(priority, "source_primary"),
        CORE_INSTRUMENTS: F.coalesce("currency", F.lit("")) == "",
        CORE_ACTIONS: F.lit(0),
    }

    def stage_table(table: Table) -> PartitionPaths:
        existing = core.read(table, base_release)
        resolved = resolve_merge_conflicts(
            existing, members, MERGE_KEYS[table], sort_keys[table]
        )
        resolved = materialize(resolved, "contest")
        write_table(resolved.filter("NOT kept"), audit_dir, with_former_id(table))

        def apply_merge(df: DataFrame) -> DataFrame:
            unaffected = df.join(merged_ids, "instrument_id", "left_anti")
            return union_by_name([unaffected, resolved.filter("kept")])

        keys = PRIMARY_KEYS.get(table)
        if keys and (violation := key_violations(apply_merge(existing), keys).first()):
            raise ValueError(f"{table.name} would have bad keys, such as {violation}")
        remapped = resolved.filter("former_id <> instrument_id")
        return core.stage_around(
            with_former_id(table), base_release, remapped, apply_merge
        )

    partition_paths = run_map_concurrently(core.spark, stage_table, CORE_TABLES)
    if staged := {
        table: paths for table, paths in zip(CORE_TABLES, partition_paths) if paths
    }:
        logger.info(
            "published release %d of %s",
            core.publish(base_release, staged).number,
            core.folder,
        )
    return audit_dir


def with_former_id(table: Table) -> Table:
    """Extend a core table's schema with ``former_id``, which is null for unmerged IDs."""
    return table.extended(table.name, former_id=STRING)
