"""Entity resolution queries for the registry, vendor symbols, SEC filers and listing families."""

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators import listings, registry
from barsmith.plans.common_sql import PRICED, RAW_BARS, XREF
from barsmith.plans.inputs import Inputs

_FILERS = """filers AS (
    SELECT replace(upper(trim(symbol, ' ')), '.', '-') AS ticker,
           lpad(trim(cik, ' '), 10, '0') AS cik, title
    FROM raw_sec_ticker_cik WHERE regexp_full_match(cik, ' *[0-9]{1,10} *') AND ticker <> ''
)"""
_OWN_TICKER = "replace(upper(trim(instrument_id, ' ')), '.', '-')"


def symbol_xref(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapping from vendor symbols to canonical instrument IDs used by all feeds."""
    return registry.symbol_xref(Inputs(spark, data_dir).registry())


SYMBOL_XREF_SQL = f"WITH {XREF} SELECT * FROM xref"


def registry_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ambiguous vendor mappings: symbols with multiple IDs and IDs with multiple symbols."""
    return registry.registry_conflicts(Inputs(spark, data_dir).registry())


REGISTRY_CONFLICTS_SQL = f"""
WITH {XREF}, mappings AS (
    SELECT DISTINCT instrument_id, source, upper(trim(vendor_symbol, ' ')) AS symbol
    FROM xref WHERE symbol <> ''
)
SELECT 'shared_symbol' AS conflict, source, symbol AS subject,
       list(instrument_id ORDER BY instrument_id) AS members
FROM mappings GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT 'several_symbols', source, instrument_id, list(symbol ORDER BY symbol)
FROM mappings GROUP BY ALL HAVING count(*) > 1
"""


def raw_symbol_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each instrument's historical vendor symbols against the current registry."""
    inputs = Inputs(spark, data_dir)
    return registry.audit_symbols(inputs.raw_bars(), inputs.registry())


RAW_SYMBOL_AUDIT_SQL = f"""
WITH {RAW_BARS}, {XREF}, owned AS (
    SELECT source, vendor_symbol, list(instrument_id) AS owners FROM xref GROUP BY ALL
)
SELECT source, instrument_id, vendor_symbol, min(ingest_seq) AS first_seq,
       max(ingest_seq) AS last_seq, count(*) AS raw_rows,
       CASE WHEN owners IS NULL THEN 'unregistered'
            WHEN list_contains(owners, instrument_id) THEN 'confirmed' ELSE 'moved' END AS status,
       CASE WHEN status = 'moved' THEN list_min(owners) END AS moved_to
FROM raw_bars LEFT JOIN owned USING (source, vendor_symbol)
GROUP BY source, instrument_id, vendor_symbol, owners
"""


def universe_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which layers contain each instrument ID, along with its reconciliation status."""
    inputs = Inputs(spark, data_dir)
    return registry.reconcile_universe(
        registry=inputs.registry(),
        raw_prices=inputs.raw_bars(),
        raw_actions=inputs.raw_actions(),
        dimension=inputs.instruments(),
        price_fact=inputs.prices(),
        action_fact=inputs.actions(),
    )


UNIVERSE_RECONCILIATION_SQL = f"""
WITH {RAW_BARS}, sightings(instrument_id, layer) AS (
    SELECT instrument_id, 1 FROM instrument_registry
    UNION SELECT instrument_id, 2 FROM raw_bars
    UNION SELECT instrument_id, 3 FROM raw_yf_actions
    UNION SELECT instrument_id, 4 FROM core_dim_instrument
    UNION SELECT instrument_id, 5 FROM core_fact_prices_eod
    UNION SELECT instrument_id, 6 FROM core_fact_corporate_actions
)
SELECT instrument_id, bool_or(layer = 1) AS in_registry, bool_or(layer = 2) AS in_raw_prices,
       bool_or(layer = 3) AS in_raw_actions, bool_or(layer = 4) AS in_dimension,
       bool_or(layer = 5) AS in_price_fact, bool_or(layer = 6) AS in_action_fact,
       CASE WHEN (in_price_fact OR in_action_fact) AND NOT in_dimension THEN 'orphan'
            WHEN NOT in_registry THEN 'unregistered'
            WHEN NOT in_raw_prices AND NOT in_price_fact THEN 'never_loaded'
            WHEN NOT in_price_fact THEN 'awaiting_build' ELSE 'ok' END AS status
FROM sightings WHERE instrument_id IS NOT NULL GROUP BY instrument_id
"""


def issuer_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the instrument dimension with the SEC filer's CIK and name."""
    inputs = Inputs(spark, data_dir)
    return listings.enrich_with_issuer(inputs.instruments(), inputs.filers())


ISSUER_ENRICHMENT_SQL = f"""
WITH {_FILERS}
SELECT instrument_id, currency, min(f.cik) AS cik,
       first(f.title ORDER BY f.cik, f.title NULLS LAST) AS title, count(DISTINCT f.cik) AS filers
FROM core_dim_instrument LEFT JOIN filers f ON ticker = {_OWN_TICKER} GROUP BY ALL
"""


def listing_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings into connected components by home listing, shared vendor symbol or CIK."""
    inputs = Inputs(spark, data_dir)
    return listings.listing_families(inputs.registry(), inputs.filers())


LISTING_FAMILIES_SQL = f"""
WITH RECURSIVE {XREF}, {_FILERS}, traits(id, kind, trait) AS (
    FROM xref
    UNION SELECT instrument_id, 'filer', cik
    FROM instrument_registry JOIN filers ON ticker = {_OWN_TICKER}
    UNION SELECT instrument_id, 'home', instrument_id FROM instrument_registry
    UNION SELECT instrument_id, 'home', home_id FROM instrument_registry
    WHERE home_id IN (SELECT instrument_id FROM instrument_registry)
), links AS (
    SELECT DISTINCT a.id, b.id AS other FROM traits a JOIN traits b USING (kind, trait)
), reachable AS (
    FROM links UNION SELECT r.id, l.other FROM reachable r JOIN links l ON l.id = r.other
)
SELECT id AS instrument_id, min(other) AS family_id, count(*) AS family_size
FROM reachable GROUP BY id
"""


def ultimate_home_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each listing to the root of its home listing hierarchy, flagging cycles."""
    return listings.ultimate_homes(Inputs(spark, data_dir).registry())


ULTIMATE_HOME_LISTING_SQL = """
WITH RECURSIVE parents AS (
    SELECT instrument_id, min(home_id) FILTER (home_id <> instrument_id
               AND home_id IN (SELECT instrument_id FROM instrument_registry)) AS parent
    FROM instrument_registry GROUP BY instrument_id
), descendants AS (
    SELECT instrument_id, instrument_id AS root_id, 0 AS hops FROM parents WHERE parent IS NULL
    UNION ALL SELECT p.instrument_id, root_id, hops + 1
    FROM descendants d JOIN parents p ON p.parent = d.instrument_id
)
SELECT instrument_id, root_id, hops,
       CASE WHEN hops = 0 THEN 'primary' WHEN hops > 0 THEN 'secondary' ELSE 'loop' END AS status
FROM parents LEFT JOIN descendants USING (instrument_id)
"""


def duplicate_series_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find securities stored under two IDs in the golden copy by comparing price histories."""
    return listings.duplicate_series(Inputs(spark, data_dir).prices())


# The approximate search may miss a few of these pairs, so tests assert recall rather than equality.
ALL_DUPLICATE_SERIES_SQL = f"""
WITH {PRICED}, histories AS (
    SELECT instrument_id, trade_date, close, volume,
           count(*) OVER (PARTITION BY instrument_id) AS size
    FROM priced WHERE volume > 0 QUALIFY size >= 20
)
SELECT a.instrument_id, b.instrument_id AS other_id, count(*) AS shared_bars,
       shared_bars / (a.size + b.size - shared_bars) AS similarity
FROM histories a JOIN histories b USING (trade_date, close, volume)
WHERE a.instrument_id < b.instrument_id
GROUP BY a.instrument_id, b.instrument_id, a.size, b.size HAVING similarity >= 0.5
"""


def similar_issuer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match filer names that likely refer to the same issuer."""
    return listings.similar_issuer_names(Inputs(spark, data_dir).filers())


ALL_SIMILAR_NAMES_SQL = r"""
WITH names AS (
    SELECT DISTINCT trim(regexp_replace(lower(title), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS name
    FROM raw_sec_ticker_cik
), grams AS (
    SELECT name, len(pieces) AS size, unnest(pieces) AS gram
    FROM (SELECT name, list_distinct([name[i:i + 2] FOR i IN range(1, len(name) - 1)]) AS pieces
          FROM names)
)
SELECT a.name AS issuer_name, b.name AS other_name,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM grams a JOIN grams b USING (gram) WHERE a.name < b.name
GROUP BY a.name, b.name, a.size, b.size HAVING similarity >= 0.7
"""
