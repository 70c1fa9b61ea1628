"""Roll back faulty loads from the raw and core tables."""

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from barsmith.jobs.build import Build, before_first_build, last_priority, rivals_of
from barsmith.jobs.loads import exclude_loads
from barsmith.operators.actions import action_events, add_new_actions
from barsmith.operators.conform import union_tables, union_by_name
from barsmith.operators.keyed import lookup_keys, null_safe_join
from barsmith.operators.merge import row_differences, upsert
from barsmith.operators.survivorship import (
    filter_dated_bars,
    golden_bars,
    incoming_instruments,
    union_vendor_bars,
)
from barsmith.schemas import (
    CORE_ACTIONS,
    CORE_PRICES,
    CORE_TABLES,
    MERGE_KEYS,
    RAW_ACTIONS,
    RAW_FEED_TABLES,
    RAW_PRICE_TABLES,
    Table,
)
from barsmith.session import run_map_concurrently
from barsmith.sources.append_table import AppendTable
from barsmith.sources.core_store import CoreStore
from barsmith.sources.scratch import materialize
from barsmith.sources.versioned_store import BY_MONTH, PartitionPaths, Manifest

logger = logging.getLogger(__name__)

RawRows = Mapping[Table, DataFrame]


def withdraw_loads(raw_dir: str, core: CoreStore, load_ids: Iterable[int]) -> Build:
    """Quarantine the raw rows of ``load_ids`` and revert their effect on the core tables.

    A withdrawn bar falls back to the next-best raw bar, then to the bar from before the first
    build, and is deleted if neither exists. Only the affected keys are rebuilt, using the vendor
    priority of the last build, and all tables are published atomically.

    The withdrawn load ids are committed with the tables, so the operation is idempotent and an
    interrupted withdrawal can be completed by rerunning it.
    """
    spark, before, load_ids = core.spark, core.current(), set(load_ids)
    raw_tables = [AppendTable(spark, raw_dir, table) for table in RAW_FEED_TABLES]
    run_map_concurrently(spark, lambda target: target.withdraw(load_ids), raw_tables)

    reverted_loads = before.notes.get("withdrawn_loads", [])
    pending_loads = sorted(load_ids.difference(reverted_loads))
    baseline = before_first_build(core, before)
    if not pending_loads or baseline == before:
        return Build(before, before)
    withdrawn = {
        target.table: target.read_withdrawn(pending_loads) for target in raw_tables
    }
    remaining = {target.table: target.read() for target in raw_tables}

    partition_paths = run_map_concurrently(
        spark,
        lambda table: _rebuild_affected_keys(
            core, table, baseline, before, withdrawn, remaining
        ),
        CORE_TABLES,
    )
    staged = {
        table: paths for table, paths in zip(CORE_TABLES, partition_paths) if paths
    }
    metadata = {
        "withdrawn_loads": sorted([*reverted_loads, *pending_loads]),
        "load_sizes": exclude_loads(before.notes["load_sizes"], pending_loads),
    }
    after = core.publish(before, staged, metadata)
    logger.info(
        "release %d of %s is without loads %s", after.number, core.folder, pending_loads
    )
    return Build(before, after)


def _rebuild_affected_keys(
    core: CoreStore,
    table: Table,
    baseline: Manifest,
    current: Manifest,
    withdrawn: RawRows,
    remaining: RawRows,
) -> PartitionPaths:
    """Stage ``table`` with the keys in ``withdrawn`` rebuilt from ``baseline`` and ``remaining``."""
    keys = MERGE_KEYS[table]
    priority = last_priority(current)
    affected = (
        action_events(withdrawn[RAW_ACTIONS])
        if table == CORE_ACTIONS
        else _bars_from_raw(withdrawn)
    )
    months = BY_MONTH.values_in(affected) if table == CORE_PRICES else None
    baseline_df, current_df = (
        _semi_join_on_keys(core.read(table, release, months), affected, keys)
        for release in (baseline, current)
    )
    if table == CORE_ACTIONS:
        candidates = _semi_join_on_keys(
            remaining[RAW_ACTIONS], affected, ["instrument_id", "action_date"]
        )
        rebuilt = _semi_join_on_keys(
            add_new_actions(baseline_df, candidates), affected, keys
        )
    elif table == CORE_PRICES:
        rebuilt = upsert(
            baseline_df,
            golden_bars(
                rivals_of(affected, _bars_from_raw(remaining), months), priority
            ),
            keys,
        )
    else:
        incoming = _semi_join_on_keys(
            incoming_instruments(_bars_from_raw(remaining), priority), affected, keys
        )
        rebuilt = upsert(baseline_df, incoming, keys, ["source_primary"])
    rebuilt = materialize(rebuilt.select(*table.columns), "rebuilt")
    changes = materialize(row_differences(current_df, rebuilt), "corrections")

    def apply_changes(df: DataFrame) -> DataFrame:
        unchanged = null_safe_join(df, changes.select(*keys), keys, "left_anti")
        return union_by_name([unchanged, _semi_join_on_keys(rebuilt, changes, keys)])

    return core.stage_around(table, current, changes, apply_changes)


def _bars_from_raw(raw_dfs: RawRows) -> DataFrame:
    return filter_dated_bars(
        union_vendor_bars(
            {vendor: raw_dfs[table] for vendor, table in RAW_PRICE_TABLES.items()}
        )
    )


def _semi_join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return null_safe_join(left, lookup_keys(right, keys), keys, "left_semi")


def read_changed_rows(core: CoreStore, build: Build) -> DataFrame:
    """Return the core rows ``removed`` or ``added`` by ``build``, read from the published files."""

    def diff_table(table: Table) -> DataFrame:
        releases = build.before, build.after
        months = core.rewritten_partitions(table, *releases)
        return row_differences(
            *(core.read(table, release, months) for release in releases)
        )

    changes = union_tables(CORE_TABLES, diff_table)
    return changes.select("change_type", *changes.drop("change_type").columns)
