"""The instrument registry, which maps vendor symbols to canonical instrument ids.

The registry grows with the number of instruments, so these joins use no broadcast hints. Spark
broadcasts it while its measured size allows, and otherwise splits skewed symbols across tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.identifiers import normalize_code
from barsmith.operators.conform import union_with_tag
from barsmith.operators.keyed import lookup_table
from barsmith.vendors import VENDORS


def registry_entries(
    registry: DataFrame, vendors: Sequence[str] = VENDORS
) -> DataFrame:
    """Unpivot the registry to one row per entry and vendor, including unmapped entries."""
    return registry.unpivot("instrument_id", list(vendors), "source", "vendor_symbol")


def mapped_entries(registry: DataFrame, vendors: Sequence[str] = VENDORS) -> DataFrame:
    """Return the unpivoted registry entries that have a non-empty symbol."""
    return registry_entries(registry, vendors).filter(F.col("vendor_symbol") != "")


def symbol_xref(registry: DataFrame, vendors: Sequence[str] = VENDORS) -> DataFrame:
    """Return distinct ``(instrument_id, source, vendor_symbol)`` rows, without normalization."""
    return mapped_entries(registry, vendors).distinct()


def resolve_instruments(df: DataFrame, registry: DataFrame, vendor: str) -> DataFrame:
    """Join each row to every instrument id mapped to its ``vendor_symbol``; drop unmatched rows."""
    return df.join(symbol_xref(registry, [vendor]).drop("source"), "vendor_symbol")


def with_registered(df: DataFrame, registry: DataFrame, vendor: str) -> DataFrame:
    """Add a ``registered`` flag that is true when ``vendor_symbol`` maps to an instrument id."""
    symbols = lookup_table(
        mapped_entries(registry, [vendor]),
        ["vendor_symbol"],
        F.count("*").alias("registered"),
    )
    joined = df.join(symbols, "vendor_symbol", "left")
    return joined.withColumn("registered", F.isnotnull("registered"))


def instrument_attribute(registry: DataFrame, column: str) -> DataFrame:
    """Return the minimum non-null value of an attribute, such as ``venue``, per instrument."""
    return (
        registry.dropna(subset=column)
        .groupBy("instrument_id")
        .agg(F.min(column).alias(column))
    )


def registry_conflicts(registry: DataFrame) -> DataFrame:
    """Find symbols with multiple ids and ids with multiple symbols, ignoring case and padding."""

    def build_mapping(conflict_type: str, subject_col: str, member_col: str) -> Column:
        return F.struct(
            F.lit(conflict_type).alias("conflict"),
            "source",
            F.col(subject_col).alias("subject"),
            F.col(member_col).alias("member"),
        )

    mappings = F.array(
        build_mapping("shared_symbol", "symbol", "instrument_id"),
        build_mapping("several_symbols", "instrument_id", "symbol"),
    )
    return (
        registry_entries(registry)
        .withColumn("symbol", normalize_code("vendor_symbol"))
        .dropna(subset="symbol")
        .select(F.inline(mappings))
        .groupBy("conflict", "source", "subject")
        .agg(F.sort_array(F.collect_set("member")).alias("members"))
        .filter(F.size("members") > 1)
    )


def audit_symbols(bars: DataFrame, registry: DataFrame) -> DataFrame:
    """Report each ingested symbol mapping, its load range and its current registry status."""
    symbol_key = ["source", "vendor_symbol"]
    mapping_key = ["source", "instrument_id", "vendor_symbol"]
    xref = symbol_xref(registry)
    current_ids = lookup_table(xref, symbol_key, F.min("instrument_id").alias("owner"))
    is_unconfirmed = F.isnull("confirmed")
    return (
        bars.groupBy(*mapping_key)
        .agg(
            F.min("ingest_seq").alias("first_seq"),
            F.max("ingest_seq").alias("last_seq"),
            F.count("*").alias("raw_rows"),
        )
        .join(xref.withColumn("confirmed", F.lit(True)), mapping_key, "left")
        .join(current_ids, symbol_key, "left")
        .select(
            *mapping_key,
            "first_seq",
            "last_seq",
            "raw_rows",
            F.when(~is_unconfirmed, "confirmed")
            .when(F.isnotnull("owner"), "moved")
            .otherwise("unregistered")
            .alias("status"),
            F.when(is_unconfirmed, F.col("owner")).alias("moved_to"),
        )
    )


def reconcile_universe(
    *,
    registry: DataFrame,
    raw_prices: DataFrame,
    raw_actions: DataFrame,
    dimension: DataFrame,
    price_fact: DataFrame,
    action_fact: DataFrame,
) -> DataFrame:
    """Report which layers contain each instrument id, and the first inconsistency found."""
    flags = _layer_presence_flags(
        {
            "in_registry": registry,
            "in_raw_prices": raw_prices,
            "in_raw_actions": raw_actions,
            "in_dimension": dimension,
            "in_price_fact": price_fact,
            "in_action_fact": action_fact,
        }
    )
    in_price_fact = F.col("in_price_fact")
    status = (
        F.when(
            (in_price_fact | F.col("in_action_fact")) & ~F.col("in_dimension"), "orphan"
        )
        .when(~F.col("in_registry"), "unregistered")
        .when(~in_price_fact & ~F.col("in_raw_prices"), "never_loaded")
        .when(~in_price_fact, "awaiting_build")
        .otherwise("ok")
    )
    return flags.withColumn("status", status)


def _layer_presence_flags(layers: Mapping[str, DataFrame]) -> DataFrame:
    ids_by_layer = {
        name: df.select("instrument_id").dropna() for name, df in layers.items()
    }
    flags = (F.bool_or(F.col("layer") == name).alias(name) for name in layers)
    return union_with_tag(ids_by_layer, "layer").groupBy("instrument_id").agg(*flags)
