"""Detect raw bars that have arrived since a job last ran.

Raw tables are append-only, so a job tracks the row count of each load. A load counts as new if it
has not been processed yet, or if it has grown because of late-arriving payloads.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Row counts keyed by "<vendor>/<ingest_seq>": one per vendor and run, regardless of data volume.
LoadSizes = dict[str, int]


def count_rows_per_load(bars: DataFrame) -> LoadSizes:
    """Count the rows in each load, reading only the columns that identify it."""
    counts = bars.groupBy("source", "ingest_seq").count()
    return dict(counts.select(_load_name(), "count").collect())


def find_new_loads(sizes: LoadSizes, applied_sizes: LoadSizes) -> list[str]:
    """Return the loads that are missing from ``applied_sizes`` or whose row count has changed."""
    return [name for name, count in sizes.items() if applied_sizes.get(name) != count]


def exclude_loads(sizes: LoadSizes, ingest_seqs: list[int]) -> LoadSizes:
    """Return ``sizes`` without the loads in ``ingest_seqs``, across all vendors."""
    suffixes = tuple(f"/{seq}" for seq in ingest_seqs)
    return {name: count for name, count in sizes.items() if not name.endswith(suffixes)}


def filter_bars_by_loads(bars: DataFrame, loads: list[str]) -> DataFrame:
    """Return the bars that belong to ``loads``."""
    filtered = bars.filter(_load_name().isin(loads))
    ingest_seqs = [name.partition("/")[2] for name in loads]
    if not ingest_seqs or not all(ingest_seqs):
        return filtered
    # Unlike the load name filter, this predicate is pushed down and skips files from older loads.
    return filtered.filter(F.col("ingest_seq") >= min(map(int, ingest_seqs)))


def _load_name() -> Column:
    return F.concat_ws("/", "source", "ingest_seq")
