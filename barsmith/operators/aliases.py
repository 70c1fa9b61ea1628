"""Entity resolution: find ids for the same security and resolve conflicts when merging them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.operators.graphs import connected_components
from barsmith.operators.keyed import lookup_table, null_safe_join
from barsmith.operators.registry import symbol_xref


def build_survivor_mapping(registry: DataFrame) -> DataFrame:
    """Map each duplicate id (``former_id``) to the smallest id in its group (``instrument_id``).

    Ids are grouped, transitively, if they have the same symbol at the same vendor.
    """
    symbol_key = ["source", "vendor_symbol"]
    xref = symbol_xref(registry)
    min_ids = lookup_table(xref, symbol_key, F.min("instrument_id").alias("smallest"))
    edges = xref.join(min_ids, symbol_key).select("instrument_id", "smallest")
    return connected_components(edges).toDF("former_id", "instrument_id")


def add_survivor_self_mappings(mapping: DataFrame) -> DataFrame:
    """Extend a ``build_survivor_mapping`` result so that each survivor also maps to itself."""
    survivors = mapping.select(
        F.col("instrument_id").alias("former_id"), "instrument_id"
    )
    return mapping.union(survivors.distinct())


def resolve_merge_conflicts(
    df: DataFrame, mapping: DataFrame, keys: Sequence[str], priority: Column
) -> DataFrame:
    """Remap the rows covered by ``mapping`` to surviving ids, adding ``former_id`` and ``kept``.

    For each key, ``kept`` flags the rows of the former id with the lowest ``priority`` value,
    breaking ties by smallest id. Key comparison is null-safe.
    """
    remapped = df.withColumnRenamed("instrument_id", "former_id").join(
        mapping, "former_id"
    )
    preferred_id = F.min(F.struct(priority, "former_id"))["former_id"].alias("winner")
    joined = null_safe_join(
        remapped, lookup_table(remapped, keys, preferred_id), keys, "inner"
    )
    is_kept = F.col("former_id") == F.col("winner")
    return joined.select(*df.columns, "former_id", is_kept.alias("kept"))
