"""Issuer entity resolution: filers, primary listings, listing families and near-duplicates."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.identifiers import (
    normalize_cik,
    normalize_name,
    normalize_ticker,
    trigrams,
)
from barsmith.operators.graphs import connected_components, resolve_roots
from barsmith.operators.keyed import lookup_keys, lookup_table
from barsmith.operators.registry import symbol_xref
from barsmith.operators.similarity import similar_sets
from barsmith.operators.timeline import filter_priced_bars

# Baseline similarity of unrelated names due to common terms such as "holdings inc".
_UNRELATED_NAME_SIMILARITY = 0.15


def filer_tickers(filers: DataFrame) -> DataFrame:
    """Return each valid ``(ticker, cik)`` in the SEC filer list, with its minimum title."""
    return (
        filers.groupBy(
            normalize_ticker("symbol").alias("ticker"),
            normalize_cik("cik").alias("cik"),
        )
        .agg(F.min("title").alias("title"))
        .dropna(subset=["ticker", "cik"])
    )


def enrich_with_issuer(dimension: DataFrame, filers: DataFrame) -> DataFrame:
    """Enrich each instrument with its lowest matching CIK, that filer's name and a match count."""
    issuers = lookup_table(
        filer_tickers(filers),
        ["ticker"],
        F.min(F.struct("cik", "title")).alias("issuer"),
        F.count("*").alias("filers"),
    )
    return (
        dimension.withColumn("ticker", normalize_ticker("instrument_id"))
        .join(issuers, "ticker", "left")
        .select("instrument_id", "currency", "issuer.cik", "issuer.title", "filers")
        .fillna({"filers": 0})
    )


def _home_links(registry: DataFrame) -> DataFrame:
    """Return ``(instrument_id, home_id)`` pairs where the home is a different registered ID."""
    registered_ids = lookup_keys(registry, ["instrument_id"]).toDF("home_id")
    edges = (
        registry.filter("instrument_id <> home_id")
        .select("instrument_id", "home_id")
        .distinct()
    )
    return edges.join(registered_ids, "home_id", "semi").select(*edges.columns)


def listing_families(registry: DataFrame, filers: DataFrame) -> DataFrame:
    """Group instruments connected by home listings, shared vendor symbols or a common filer.

    Instruments that share an identifier are linked to their minimum ID rather than pairwise, so
    a filer with n funds adds only n edges.
    """
    instrument_ids = lookup_keys(registry, ["instrument_id"])
    filer_xref = (
        instrument_ids.withColumn("ticker", normalize_ticker("instrument_id"))
        .join(filer_tickers(filers), "ticker")
        .select("instrument_id", F.lit("filer"), "cik")
    )
    identifiers = (
        symbol_xref(registry).union(filer_xref).toDF("instrument_id", "kind", "trait")
    )
    min_ids = lookup_table(
        identifiers, ["kind", "trait"], F.min("instrument_id").alias("hub")
    )
    identifier_edges = identifiers.join(min_ids, ["kind", "trait"]).select(
        "instrument_id", "hub"
    )

    components = connected_components(identifier_edges.union(_home_links(registry)))
    family_sizes = lookup_table(
        components, ["root"], (F.count("*") + 1).alias("family_size")
    )
    return (
        instrument_ids.join(
            components.toDF("instrument_id", "root"), "instrument_id", "left"
        )
        .withColumn("root", F.coalesce("root", "instrument_id"))
        .join(family_sizes, "root", "left")
        .select("instrument_id", F.col("root").alias("family_id"), "family_size")
        .fillna({"family_size": 1})
    )


def ultimate_homes(registry: DataFrame) -> DataFrame:
    """Resolve each instrument to its primary listing by following ``home_id``, flagging cycles."""
    parents = lookup_table(_home_links(registry), ["instrument_id"], F.min("home_id"))
    roots = resolve_roots(parents.toDF("node", "parent"))
    is_primary = F.isnull("node")
    status = (
        F.when(is_primary, "primary")
        .when(F.isnull("root"), "loop")
        .otherwise("secondary")
    )
    return (
        lookup_keys(registry, ["instrument_id"])
        .join(roots, F.col("instrument_id") == F.col("node"), "left")
        .select(
            "instrument_id",
            F.when(is_primary, F.col("instrument_id"))
            .otherwise(F.col("root"))
            .alias("root_id"),
            F.when(is_primary, 0).otherwise(F.col("hops")).cast("int").alias("hops"),
            status.alias("status"),
        )
    )


def duplicate_series(
    bars: DataFrame, threshold: float = 0.5, min_bars: int = 20
) -> DataFrame:
    """Find instrument pairs with near-duplicate ``(trade_date, close, volume)`` histories."""
    traded_bars = filter_priced_bars(bars).filter(F.col("volume") > 0)
    pairs = similar_sets(
        traded_bars,
        item="instrument_id",
        token=["trade_date", "close", "volume"],
        threshold=threshold,
        min_tokens=min_bars,
        # Unrelated instruments share almost no bars, so one hash per LSH band is enough.
        band_width=1,
    )
    return pairs.toDF("instrument_id", "other_id", "shared_bars", "similarity")


def similar_issuer_names(filers: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Find pairs of filer names whose trigram similarity meets ``threshold``."""
    # Set the partition count explicitly, or Spark would base it on the size before the explode.
    num_partitions = filers.sparkSession.sparkContext.defaultParallelism
    names = (
        filers.select(normalize_name("title").alias("name"))
        .repartition(num_partitions, "name")
        .distinct()
    )
    name_trigrams = names.select("name", F.explode(trigrams("name")).alias("gram"))
    # Scale the LSH band width with the name count to keep false positives per name stable.
    name_count = names.filter(F.length("name") >= 3).count()
    band_width = max(
        3, math.ceil(-math.log(name_count + 1, _UNRELATED_NAME_SIMILARITY))
    )
    pairs = similar_sets(
        name_trigrams,
        item="name",
        token=["gram"],
        threshold=threshold,
        band_width=band_width,
    )
    return pairs.drop("shared").toDF("issuer_name", "other_name", "similarity")
