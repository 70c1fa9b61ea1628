"""Queries for golden bars, alternative survivorship rules and lineage."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barsmith.jobs.maintenance import compact_raw_prices
from barsmith.jobs.refresh import IncrementalGolden
from barsmith.operators import lineage, survivorship
from barsmith.operators.conform import union_by_name
from barsmith.plans.common_sql import (
    BAR_VALUES,
    LATEST_FIRST_ORDER,
    NON_POSITIVE,
    RAW_BARS,
    WINNERS,
)
from barsmith.plans.inputs import Inputs
from barsmith.schemas import RAW_YAHOO
from barsmith.sources.scratch import new_scratch_path
from barsmith.vendors import ALPHAVANTAGE, DEFAULT_PRIORITY, STOOQ, YAHOO


def golden_prices(
    spark: SparkSession, data_dir: str, priority: Sequence[str] = DEFAULT_PRIORITY
) -> DataFrame:
    """Select the highest-priority vendor's latest bar for each instrument and trade date.

    Survivorship is row-level: values from different rows are never merged.
    """
    return survivorship.golden_bars(Inputs(spark, data_dir).raw_bars(), priority)


GOLDEN_PRICES_SQL = f"WITH {WINNERS} SELECT * EXCLUDE (ingest_seq) FROM winners"


def rank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank raw bars in survivorship order within each instrument and trade date."""
    return lineage.rank_candidates(Inputs(spark, data_dir).raw_bars())


RANK_CANDIDATES_SQL = f"""
WITH {WINNERS}
SELECT instrument_id, trade_date, candidate_rank, source, priority, ingest_seq, {BAR_VALUES}
FROM ranked
"""


def golden_as_of(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 2, 15)
) -> DataFrame:
    """Return point-in-time golden bars using only loads started before the UTC cutoff."""
    inputs = Inputs(spark, data_dir)
    as_of_df = survivorship.filter_loaded_before(
        inputs.raw_bars(), inputs.runs(), cutoff
    )
    return survivorship.select_best_bars(survivorship.filter_dated_bars(as_of_df))


GOLDEN_AS_OF_SQL = f"""
WITH {WINNERS}
SELECT instrument_id, trade_date, {BAR_VALUES}, source AS source_primary, ingest_seq
FROM ranked JOIN ingest_runs USING (ingest_seq)
WHERE started_at < TIMESTAMP '2024-02-15' AND trade_date IS NOT NULL
QUALIFY candidate_rank = min(candidate_rank) OVER (PARTITION BY instrument_id, trade_date)
"""


def golden_valid_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select golden bars, replacing invalid bars with the top-ranked valid candidate, if any."""
    return survivorship.select_best_bars_prefer_valid(
        Inputs(spark, data_dir).raw_bars()
    )


GOLDEN_VALID_FIRST_SQL = f"""
WITH {WINNERS}, judged AS (
    SELECT *, close IS NULL OR {NON_POSITIVE} AS is_bad FROM ranked WHERE trade_date IS NOT NULL
)
SELECT instrument_id, trade_date, {BAR_VALUES}, source AS source_primary,
       CASE WHEN is_bad THEN 'invalid' WHEN candidate_rank = 1 THEN 'clean' ELSE 'repaired' END
           AS status
FROM judged QUALIFY row_number() OVER (
    PARTITION BY instrument_id, trade_date ORDER BY is_bad, candidate_rank) = 1
"""


def golden_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars that the next build would insert or update."""
    inputs = Inputs(spark, data_dir)
    golden_df = survivorship.golden_bars(
        survivorship.filter_dated_bars(inputs.raw_bars())
    )
    return lineage.change_feed(inputs.prices(), golden_df)


_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN w.{name} IS DISTINCT FROM s.{name} THEN '{name}' END"
    for name in (*BAR_VALUES.split(", "), "source_primary")
)
GOLDEN_CHANGE_FEED_SQL = f"""
WITH {WINNERS}
SELECT w.instrument_id, w.trade_date, if(s.trade_date IS NULL, 'insert', 'update') AS change_type,
       if(change_type = 'update', concat_ws(',', {_CHANGED_COLUMNS}), NULL) AS changed_columns,
       s.source_primary AS old_source, w.source_primary AS new_source,
       s.close AS old_close, w.close AS new_close
FROM winners w LEFT JOIN core_fact_prices_eod s USING (instrument_id, trade_date)
WHERE w.trade_date IS NOT NULL AND changed_columns IS DISTINCT FROM ''
"""


def golden_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each golden bar, with validity ranges by ingest sequence."""
    return lineage.version_history(Inputs(spark, data_dir).raw_bars())


GOLDEN_VERSION_HISTORY_SQL = f"""
WITH {WINNERS}, loads AS (
    SELECT DISTINCT instrument_id, trade_date, ingest_seq AS valid_from_seq FROM dated_bars
), states AS (
    SELECT instrument_id, trade_date, valid_from_seq,
           arg_min(struct_pack({BAR_VALUES}, source_primary := source), candidate_rank) AS bar
    FROM loads JOIN ranked USING (instrument_id, trade_date)
    WHERE ingest_seq <= valid_from_seq GROUP BY ALL
), versions AS (
    FROM states QUALIFY bar IS DISTINCT FROM lag(bar) OVER (
        PARTITION BY instrument_id, trade_date ORDER BY valid_from_seq)
)
SELECT instrument_id, trade_date, (row_number() OVER by_load)::INT AS version_no, valid_from_seq,
       lead(valid_from_seq) OVER by_load AS valid_to_seq, bar.*
FROM versions WINDOW by_load AS (PARTITION BY instrument_id, trade_date ORDER BY valid_from_seq)
"""


def incremental_golden_refresh(
    spark: SparkSession, data_dir: str, new_since: datetime = datetime(2024, 3, 25)
) -> DataFrame:
    """Build a golden table from the older loads, then refresh it incrementally with newer ones."""
    inputs = Inputs(spark, data_dir)
    df = inputs.raw_bars()
    golden = IncrementalGolden(spark, new_scratch_path(spark, "golden"))
    initial_refresh = golden.refresh(
        survivorship.without_loads_since(df, inputs.runs(), new_since)
    )
    golden.refresh(df)
    return golden.read(since_refresh=initial_refresh)


INCREMENTAL_GOLDEN_REFRESH_SQL = f"""
WITH {WINNERS}, aged AS (
    SELECT *, coalesce(started_at >= TIMESTAMP '2024-03-25', false) AS is_new
    FROM ranked LEFT JOIN ingest_runs USING (ingest_seq) WHERE trade_date IS NOT NULL
)
SELECT instrument_id, trade_date, {BAR_VALUES}, source AS source_primary,
       CASE WHEN NOT bool_or(is_new) OVER bar THEN 'untouched'
            WHEN bool_and(is_new) OVER bar THEN 'inserted'
            WHEN is_new THEN 'replaced' ELSE 'kept' END AS outcome
FROM aged WINDOW bar AS (PARTITION BY instrument_id, trade_date) QUALIFY candidate_rank = 1
"""


def priority_change_impact(
    spark: SparkSession,
    data_dir: str,
    proposed: Sequence[str] = (YAHOO, ALPHAVANTAGE, STOOQ),
) -> DataFrame:
    """Summarize how a proposed vendor priority would change each instrument's golden bars."""
    return lineage.priority_change_impact(Inputs(spark, data_dir).raw_bars(), proposed)


PRIORITY_CHANGE_IMPACT_SQL = f"""
WITH {WINNERS}, proposed AS (
    FROM dated_bars QUALIFY row_number() OVER (
        PARTITION BY instrument_id, trade_date
        ORDER BY list_position(['yahoo', 'alphavantage', 'stooq'], source), {LATEST_FIRST_ORDER}) = 1
)
SELECT instrument_id, w.source_primary AS old_source, p.source AS new_source, count(*) AS bars,
       count(*) FILTER (w.close IS DISTINCT FROM p.close
                        AND coalesce(abs(w.close - p.close) > 0.001, true)) AS closes_changed,
       count(p.adj_close) FILTER (w.adj_close IS NULL) AS adj_gained,
       count(w.adj_close) FILTER (p.adj_close IS NULL) AS adj_lost
FROM winners w JOIN proposed p USING (instrument_id, trade_date) GROUP BY ALL
"""


def raw_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write copies of the raw price tables, deduplicated across loads, and return their union."""
    compacted_dfs = compact_raw_prices(
        spark, data_dir, new_scratch_path(spark, "compacted")
    )
    data_columns = [name for name in RAW_YAHOO.columns if name != "ingest_seq"]
    return union_by_name(compacted_dfs.values()).select(
        *data_columns, "dividend", "split_coeff", "first_seq", "ingest_seq", "copies"
    )


RAW_COMPACTION_SQL = f"""
WITH {RAW_BARS}
SELECT * EXCLUDE (priority, ingest_seq), min(ingest_seq) AS first_seq,
       max(ingest_seq) AS ingest_seq, count(*) AS copies
FROM raw_bars GROUP BY ALL
"""
