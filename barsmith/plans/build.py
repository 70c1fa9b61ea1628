"""Queries that build, correct and export the core tables."""

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith import schemas
from barsmith.functions.dates import timestamp_literal
from barsmith.jobs import build as build_job
from barsmith.jobs import id_merge, setup, transfer, withdrawal
from barsmith.jobs.daily import run_daily
from barsmith.operators.conform import union_tables, union_with_tag
from barsmith.operators.feeds import FEEDS
from barsmith.plans.common_sql import (
    ACTION_EVENTS,
    BAR_VALUES,
    LATEST_FIRST_ORDER,
    WINNERS,
    XREF,
    findings,
)
from barsmith.plans.decode_sql import ALL_FEEDS
from barsmith.plans.inputs import Inputs
from barsmith.session import run_map_concurrently
from barsmith.sources.append_table import AppendTable
from barsmith.sources.core_store import CoreStore
from barsmith.sources.database import Database
from barsmith.sources.paths import unique_name
from barsmith.sources.scratch import new_scratch_path
from barsmith.sources.tables import table_locations

logger = logging.getLogger(__name__)

_MERGED_PRICES = """verdict AS (
    SELECT count(*) = count(trade_date) AS committed FROM winners
), accepted AS (
    SELECT * EXCLUDE (ingest_seq) FROM winners WHERE (FROM verdict)
), merged_prices AS (
    FROM accepted
    UNION ALL FROM core_fact_prices_eod ANTI JOIN accepted USING (instrument_id, trade_date)
)"""

_MERGED_INSTRUMENTS = """merged_instruments AS (
    SELECT DISTINCT instrument_id, 'alphavantage>stooq>yahoo' AS source_primary, d.currency
    FROM winners LEFT JOIN core_dim_instrument d USING (instrument_id)
    UNION ALL FROM core_dim_instrument ANTI JOIN winners USING (instrument_id)
)"""

_MERGED_ACTIONS = f"""{ACTION_EVENTS}, merged_actions AS (
    FROM core_fact_corporate_actions
    UNION ALL SELECT * EXCLUDE (ingest_seq) FROM action_events e WHERE NOT EXISTS (
        FROM core_fact_corporate_actions s
        WHERE s.instrument_id = e.instrument_id AND s.action_type = e.action_type
          AND s.action_date IS NOT DISTINCT FROM e.action_date)
    QUALIFY row_number() OVER (PARTITION BY instrument_id, action_date, action_type
        ORDER BY ingest_seq, cash_amount NULLS LAST, split_coeff NULLS LAST) = 1
)"""


def _change_counts_sql(target_table: str, merged_cte: str) -> str:
    return f"""SELECT '{target_table}', (SELECT count(*) FROM {target_table}), (SELECT count(*) FROM {merged_cte}),
        (SELECT count(*) FROM (FROM {merged_cte} EXCEPT FROM {target_table}))"""


# Per core table: row counts before and after a build, and the number of inserted or updated rows.
BUILD_CHANGES = f"""{WINNERS}, {_MERGED_PRICES}, {_MERGED_INSTRUMENTS}, {_MERGED_ACTIONS},
changes(table_name, rows_before, rows_merged, new_rows) AS (
    {_change_counts_sql("core_fact_prices_eod", "merged_prices")}
    UNION ALL {_change_counts_sql("core_dim_instrument", "merged_instruments")}
    UNION ALL {_change_counts_sql("core_fact_corporate_actions", "merged_actions")}
), published AS (
    SELECT table_name, committed, rows_before, if(committed, new_rows, 0) AS new_rows,
           if(committed, rows_merged, rows_before) AS rows_after
    FROM changes, verdict
)"""


def _refresh_table(
    spark: SparkSession, data_dir: str, table: schemas.Table
) -> DataFrame:
    core = Inputs(spark, data_dir).core_copy()
    build_job.build_core(data_dir, core, tables=[table])
    return core.read(table)


def upsert_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert golden bars into the price fact table; a no-op if any raw bar has a null date."""
    return _refresh_table(spark, data_dir, schemas.CORE_PRICES)


UPSERT_PRICES_SQL = f"WITH {WINNERS}, {_MERGED_PRICES} SELECT * FROM merged_prices"


def upsert_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert IDs from the raw feeds into the instrument dimension, preserving currencies."""
    return _refresh_table(spark, data_dir, schemas.CORE_INSTRUMENTS)


UPSERT_INSTRUMENTS_SQL = (
    f"WITH {WINNERS}, {_MERGED_INSTRUMENTS} SELECT * FROM merged_instruments"
)


def insert_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert missing corporate actions and return the updated fact table."""
    return _refresh_table(spark, data_dir, schemas.CORE_ACTIONS)


INSERT_ACTIONS_SQL = f"WITH {_MERGED_ACTIONS} SELECT * FROM merged_actions"


def build_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all three core tables atomically and return change counts per published table."""
    core = Inputs(spark, data_dir).core_copy()
    return build_job.build_report(core, build_job.build_core(data_dir, core))


BUILD_CORE_SQL = f"""
WITH {BUILD_CHANGES}
SELECT table_name, committed, rows_before, rows_after - rows_before AS rows_inserted,
       new_rows - rows_inserted AS rows_changed, rows_after
FROM published
"""


def build_and_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the core tables and return data quality findings for the published prices."""
    core = Inputs(spark, data_dir).core_copy()
    _, report = build_job.build_and_check(spark, data_dir, str(core.folder))
    return report


BUILD_AND_CHECK_SQL = f"WITH {WINNERS}, {_MERGED_PRICES} {findings('merged_prices')}"


def incremental_core_build(
    spark: SparkSession, data_dir: str, new_since: datetime = datetime(2024, 3, 25)
) -> DataFrame:
    """Build from old loads, then new ones, and tag each core row with its last modifying build."""
    inputs = Inputs(spark, data_dir)
    raw_dir = new_scratch_path(spark, "raw")
    new_runs = inputs.runs().filter(F.col("started_at") >= timestamp_literal(new_since))
    core, builds = inputs.core_copy(), []
    for join_type in ("left_anti", "left_semi"):

        def append_batch(table: schemas.Table, how: str = join_type) -> None:
            batch_df = inputs.raw(table).join(new_runs, "ingest_seq", how)
            AppendTable(spark, raw_dir, table).append(batch_df)

        run_map_concurrently(spark, append_batch, schemas.RAW_FEED_TABLES)
        builds.append(build_job.build_core(raw_dir, core))
    return build_job.last_changes(core, builds)


def _core_rows_sql(prices: str, instruments: str, actions: str) -> str:
    return f"""(
    SELECT 'core_fact_prices_eod' AS table_name, * RENAME (trade_date AS row_date) FROM {prices}
    UNION ALL BY NAME SELECT 'core_dim_instrument' AS table_name, * FROM {instruments}
    UNION ALL BY NAME SELECT 'core_fact_corporate_actions' AS table_name,
        * RENAME (action_date AS row_date) FROM {actions})"""


_GIVEN_ROWS = _core_rows_sql(*(table.name for table in schemas.CORE_TABLES))

_BUILT_ROWS = f"""
WITH {WINNERS}, {_MERGED_PRICES}, {_MERGED_INSTRUMENTS}, {_MERGED_ACTIONS}
FROM {_core_rows_sql("merged_prices", "merged_instruments", "merged_actions")} WHERE (FROM verdict)
UNION ALL FROM {_GIVEN_ROWS} WHERE NOT (FROM verdict)
"""


def _build_ctes_sql(table_overrides: dict[schemas.Table, str], prefix: str) -> str:
    """Return CTEs for a build named ``prefix``, replacing input tables with override queries."""
    sql = _BUILT_ROWS
    for table in table_overrides:
        sql = sql.replace(f" {table.name}", f" {prefix}_{table.name}")
    input_ctes = (
        f"{prefix}_{table.name} AS ({query})"
        for table, query in table_overrides.items()
    )
    return f"{', '.join(input_ctes)}, {prefix} AS MATERIALIZED ({sql})"


def _first_build_rows_sql(table: schemas.Table) -> str:
    columns = (
        f"row_date AS {name}" if name.endswith("_date") else name
        for name in table.columns
    )
    return f"SELECT {', '.join(columns)} FROM first_build WHERE table_name = '{table.name}'"


_OLD_LOADS = {
    t: f"FROM {t.name} ANTI JOIN new_runs USING (ingest_seq)"
    for t in schemas.RAW_FEED_TABLES
}

INCREMENTAL_CORE_BUILD_SQL = f"""
WITH new_runs AS (FROM ingest_runs WHERE started_at >= '2024-03-25'),
{_build_ctes_sql(_OLD_LOADS, "first_build")},
{_build_ctes_sql({table: _first_build_rows_sql(table) for table in schemas.CORE_TABLES}, "second_build")}
SELECT *, 2 AS changed_in FROM (FROM second_build EXCEPT ALL FROM first_build)
UNION ALL SELECT *, 1 FROM (
    FROM second_build INTERSECT ALL FROM first_build EXCEPT ALL {_GIVEN_ROWS})
UNION ALL SELECT *, 0 FROM (
    FROM second_build INTERSECT ALL FROM first_build INTERSECT ALL {_GIVEN_ROWS})
"""


def load_withdrawal(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 3, 26),
    last_day: date = date(2024, 3, 28),
) -> DataFrame:
    """Run a build, roll back the loads started in the date range, and return the changed rows."""
    inputs = Inputs(spark, data_dir)
    raw_dir = new_scratch_path(spark, "raw")
    setup.shallow_clone_tables(spark, data_dir, raw_dir, schemas.RAW_FEED_TABLES)
    core = inputs.core_copy()
    build_job.build_core(raw_dir, core, skip_undated=True)
    bad_runs = inputs.runs().filter(
        F.to_date("started_at").between(first_day, last_day)
    )
    load_ids = [run.ingest_seq for run in bad_runs.collect()]
    return withdrawal.read_changed_rows(
        core, withdrawal.withdraw_loads(raw_dir, core, load_ids)
    )


_DATED_ROWS = {
    t: f"FROM {t.name}" + " WHERE trade_date IS NOT NULL" * ("trade_date" in t.columns)
    for t in schemas.RAW_FEED_TABLES
}
_SOUND_LOADS = {
    t: f"FROM ({query}) ANTI JOIN faulty USING (ingest_seq)"
    for t, query in _DATED_ROWS.items()
}

LOAD_WITHDRAWAL_SQL = f"""
WITH faulty AS (FROM ingest_runs WHERE started_at::DATE BETWEEN '2024-03-26' AND '2024-03-28'),
{_build_ctes_sql(_DATED_ROWS, "built")}, {_build_ctes_sql(_SOUND_LOADS, "repaired")}
SELECT 'removed' AS change_type, * FROM (FROM built EXCEPT FROM repaired)
UNION ALL SELECT 'added', * FROM (FROM repaired EXCEPT FROM built)
"""


def instrument_id_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge IDs that share a vendor symbol and return all core rows with their former IDs."""
    inputs = Inputs(spark, data_dir)
    core = inputs.core_copy()
    id_merge.merge_ids(inputs.registry(), core)
    merged_df = union_tables(
        list(map(id_merge.with_former_id, schemas.CORE_TABLES)), core.read
    )
    former_id = F.coalesce("former_id", "instrument_id").alias("former_id")
    return merged_df.select(*merged_df.drop("former_id").columns, former_id)


def _remap_to_survivors_sql(table: schemas.Table, order_by: str) -> str:
    return f"""
    FROM (SELECT t.* REPLACE (coalesce(survivor, instrument_id) AS instrument_id),
                 t.instrument_id AS former_id
          FROM {table.name} t LEFT JOIN survivors USING (instrument_id))
    QUALIFY rank() OVER (
        PARTITION BY {", ".join(schemas.MERGE_KEYS[table])} ORDER BY {order_by}) = 1"""


_BY_VENDOR = (
    "list_position(['alphavantage', 'stooq', 'yahoo'], source_primary), former_id"
)
_BY_CURRENCY = "coalesce(currency, '') = '', former_id"

INSTRUMENT_ID_MERGE_SQL = f"""
WITH RECURSIVE {XREF}, links AS (
    SELECT a.instrument_id AS one, b.instrument_id AS other
    FROM xref a JOIN xref b USING (source, vendor_symbol)
), reach(instrument_id, reached) AS (
    FROM links UNION SELECT instrument_id, other FROM reach JOIN links ON one = reached
), survivors AS (SELECT instrument_id, min(reached) AS survivor FROM reach GROUP BY ALL),
prices AS ({_remap_to_survivors_sql(schemas.CORE_PRICES, _BY_VENDOR)}),
instruments AS ({_remap_to_survivors_sql(schemas.CORE_INSTRUMENTS, _BY_CURRENCY)}),
actions AS ({_remap_to_survivors_sql(schemas.CORE_ACTIONS, "former_id")})
FROM {_core_rows_sql("prices", "instruments", "actions")}
"""


def landed_to_golden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline on landed payloads and return the published price fact table."""
    raw_dir = new_scratch_path(spark, "raw")
    setup.shallow_clone_tables(spark, data_dir, raw_dir, schemas.RAW_FEED_TABLES)
    core = Inputs(spark, data_dir).core_copy()
    run_daily(spark, data_dir, raw_dir, str(core.folder))
    return core.read(schemas.CORE_PRICES)


LANDED_TO_GOLDEN_SQL = f"""
WITH {ALL_FEEDS}, winners AS (
    SELECT instrument_id, trade_date, {BAR_VALUES}, source AS source_primary, ingest_seq FROM (
        FROM landed_rows WHERE feed <> 'yahoo_actions'
        UNION ALL BY NAME SELECT * REPLACE ('alphavantage' AS source) FROM raw_av_adjusted
        UNION ALL BY NAME SELECT * REPLACE ('stooq' AS source) FROM raw_stooq_prices
        UNION ALL BY NAME SELECT * REPLACE ('yahoo' AS source) FROM raw_yf_prices)
    QUALIFY row_number() OVER (
        PARTITION BY instrument_id, trade_date
        ORDER BY list_position(['alphavantage', 'stooq', 'yahoo'], source), {LATEST_FIRST_ORDER}) = 1
), {_MERGED_PRICES}
SELECT * FROM merged_prices
"""

_ALL_TABLES = (*schemas.RAW_TABLES, *schemas.CORE_TABLES)
_PREEXISTING = (
    schemas.RAW_STOOQ,
    schemas.RAW_YAHOO,
    schemas.CORE_INSTRUMENTS,
    schemas.CORE_PRICES,
)


def ensure_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that setup is idempotent on a half-populated warehouse, then describe every table."""
    warehouse_dir = new_scratch_path(spark, "warehouse")
    setup.shallow_clone_tables(spark, data_dir, warehouse_dir, _PREEXISTING)
    created = setup.ensure_tables(spark, warehouse_dir, warehouse_dir)
    if recreated := setup.ensure_tables(spark, warehouse_dir, warehouse_dir):
        raise RuntimeError(f"the set-up created {recreated} a second time")

    def describe(table: schemas.Table) -> DataFrame:
        # Infer the schema from the files to report their actual columns, not the declared ones.
        partition_paths = CoreStore(spark, warehouse_dir).locations(table)
        locations = partition_paths.values() or table_locations(
            spark, warehouse_dir, table
        )
        table_df = spark.read.parquet(*locations, recursiveFileLookup=True)
        return table_df.agg(
            F.lit(table.name in created).alias("created"),
            F.count("*").alias("row_count"),
            F.lit(",".join(table_df.columns)).alias("column_names"),
        )

    summary = union_with_tag(
        {table.name: describe(table) for table in _ALL_TABLES}, "table_name"
    )
    return summary.select("table_name", "created", "row_count", "column_names")


ENSURE_TABLES_SQL = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, {table not in _PREEXISTING} AS created,
        (SELECT count(*) FROM {table.name} WHERE {table in _PREEXISTING}) AS row_count,
        string_agg(column_name, ',') AS column_names FROM (DESCRIBE {table.name})"""
    for table in _ALL_TABLES
)


def _database(spark: SparkSession, given: Database | None) -> Database:
    return given or Database.from_session(spark) or Database.in_memory(spark)


def _new_schema(spark: SparkSession, database: Database) -> str:
    schema = unique_name("barsmith").replace("-", "_")
    database.create_schema(spark, schema)
    return schema


def database_roundtrip(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    name: str | None = None,
    split_date: date = date(2023, 1, 1),
) -> DataFrame:
    """Append the core prices to a database table in two batches split by date and read them back.

    ``database`` defaults to the one in the session config, falling back to an in-memory database.
    A unique table name is generated unless ``name`` is given. An existing table must be empty.
    """
    database = _database(spark, database)
    name = name or f"{_new_schema(spark, database)}.{schemas.CORE_PRICES.name}"
    prices = Inputs(spark, data_dir).prices()
    is_before_cutoff = F.col("trade_date") < split_date
    database.ensure_table(spark, name, schemas.CORE_PRICES, schemas.BAR_KEY)
    if not database.read(spark, name, schemas.CORE_PRICES).isEmpty():
        raise ValueError(f"{name} has rows already")
    for batch_df in (prices.filter(is_before_cutoff), prices.filter(~is_before_cutoff)):
        row_count = database.append(batch_df, name)
        logger.info("appended %d rows to %s", row_count, name)
    return database.read(spark, name, schemas.CORE_PRICES, split_by="trade_date")


DATABASE_ROUNDTRIP_SQL = "SELECT * FROM core_fact_prices_eod"


def _read_back(
    spark: SparkSession,
    database: Database,
    schema: str,
    tables: Sequence[schemas.Table],
) -> DataFrame:
    return union_tables(
        tables, lambda table: transfer.read_stored(spark, database, schema, table)
    )


def database_core_upsert(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Seed new core tables in a database, upsert the raw data twice, and read them back."""
    database = _database(spark, database)
    core = CoreStore(spark, data_dir)
    schema = _new_schema(spark, database)
    transfer.ensure_core_tables(spark, database, schema)
    for table in schemas.CORE_TABLES:
        database.append(core.read(table), f"{schema}.{table.name}")
    for _ in range(2):
        transfer.refresh_database(spark, data_dir, database, schema)
    return _read_back(spark, database, schema, schemas.CORE_TABLES)


DATABASE_CORE_UPSERT_SQL = _BUILT_ROWS


def database_raw_ingest(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Backfill new database tables with raw history, ingest landed payloads, and read all rows."""
    database = _database(spark, database)
    registry = Inputs(spark, data_dir).registry()
    schema = _new_schema(spark, database)
    transfer.export_raw(spark, data_dir, database, schema)
    transfer.ingest_into_database(
        data_dir, registry, new_scratch_path(spark, "raw"), database, schema
    )
    return _read_back(spark, database, schema, schemas.RAW_FEED_TABLES).select(
        "table_name",
        "source",
        "instrument_id",
        "vendor_symbol",
        "row_date",
        *schemas.BAR_VALUES,
        "currency",
        "dividend",
        "split_coeff",
        "ingest_seq",
    )


_STORED_AND_LANDED = " UNION ALL BY NAME ".join(
    f"SELECT '{feed.raw.name}' AS table_name, * FROM {relation}"
    for feed in FEEDS
    for relation in (feed.raw.name, feed.name)
)

DATABASE_RAW_INGEST_SQL = f"""
WITH {ALL_FEEDS}
SELECT * EXCLUDE (trade_date, action_date), coalesce(trade_date, action_date) AS row_date
FROM ({_STORED_AND_LANDED})
"""
