"""Sort-based exact deduplication.

Normalised texts are range-partitioned using sampled bounds. Spark's external sort makes equal
texts adjacent within each partition, and runs of duplicates are delimited by comparing the full
text, so equality never depends on a hash. A skewed text that spans several ranges is salted across
them, and its runs are merged by comparing one representative from each.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.columns import ascii_lower, text_or_empty, unwrap, wrap
from barsmith.llm.partitioning import shuffle_partitions, range_partition_index
from barsmith.operators.keyed import first_per_key
from barsmith.sources.scratch import materialize

_PREFIX_BYTES = 16
_SAMPLES_PER_RANGE = 32
_MAX_SAMPLES = 1_000_000


def exact_duplicate_groups(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    num_partitions: int | None = None,
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for each input row.

    Texts are duplicates if they are identical after lowercasing A-Z, with null treated as empty.
    Each group keeps its smallest or largest id. A null id is kept only if the group has no other.
    Repeated rows are all counted and get the same result. Other columns are ignored, and empty
    input yields empty output. ``num_partitions`` defaults to the number of shuffle partitions and
    does not affect the result.
    """
    agg_func = {"smallest": F.min, "largest": F.max}[keep]
    num_partitions = num_partitions or shuffle_partitions(docs.sparkSession)
    range_bounds = _sample_range_bounds(docs, num_partitions)

    first_partition = range_partition_index(F.col("key"), range_bounds)
    span = range_partition_index(F.col("key"), range_bounds, or_equal=True) - F.col(
        "first"
    )
    salt = F.pmod(
        F.xxhash64("doc_id", F.spark_partition_id()), F.greatest("span", F.lit(1))
    )
    partitioned = (
        docs.select("doc_id", _normalized_content().alias("content"))
        .withColumn("key", _range_key(F.col("content")))
        .withColumn("first", first_partition)
        .withColumn("span", span)
        .select(
            "doc_id",
            "content",
            "span",
            (F.col("first") + salt).cast("int").alias("range"),
        )
        .repartitionById(num_partitions, "range")
    )

    run_window = Window.partitionBy("range", "content").orderBy("doc_id")
    full_run_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_representative = (F.col("span") > 1) & (F.row_number().over(run_window) == 1)
    run_stats = materialize(
        partitioned.select(
            "doc_id",
            agg_func("doc_id").over(full_run_window).alias("run_id"),
            F.count("*").over(full_run_window).alias("run_size"),
            F.sha2("content", 256).alias("text_sha256"),
            F.when(is_representative, F.col("content")).alias("dealt_content"),
        ),
        "sorted-runs",
    )

    # Each salted text occupies at least two range bounds, which limits the broadcast size.
    salted_groups = (
        run_stats.filter(F.isnotnull("dealt_content"))
        .groupBy("dealt_content", "text_sha256")
        .agg(
            agg_func("run_id").alias("group_id"), F.sum("run_size").alias("group_size")
        )
        .drop("dealt_content")
    )
    keep_id = F.coalesce("group_id", "run_id")
    return run_stats.join(F.broadcast(salted_groups), "text_sha256", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", "run_size").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    num_partitions: int | None = None,
) -> DataFrame:
    """Return one full row, with its original text, per group of ``exact_duplicate_groups``.

    If the retained id has several rows in its group, the first in text order is kept.
    """
    groups = exact_duplicate_groups(docs, keep, num_partitions)
    retained_keys = groups.filter("kept").select(
        F.struct("doc_id", "text_sha256").alias("row")
    )
    keyed_docs = wrap(
        docs,
        row=F.struct("doc_id", F.sha2(_normalized_content(), 256).alias("text_sha256")),
    )
    deduplicated = first_per_key(keyed_docs, ["row"], [F.col("original.text")])
    return unwrap(deduplicated.join(retained_keys.distinct(), "row", "left_semi"))


def _normalized_content() -> Column:
    return ascii_lower(text_or_empty()).cast("binary")


def _range_key(content: Column) -> Column:
    """Build a compact partition key: a content prefix plus a hash to separate texts sharing it."""
    return F.concat(
        F.hex(F.substring(content, 1, _PREFIX_BYTES)), F.lit(" "), F.xxhash64(content)
    )


def _sample_range_bounds(docs: DataFrame, num_partitions: int) -> list[str]:
    """Return ``num_partitions - 1`` evenly spaced keys from a sample. Skewed keys may repeat."""
    sample_size = min(num_partitions * _SAMPLES_PER_RANGE, _MAX_SAMPLES)
    sample = docs.select("text").sample(
        min(1.0, sample_size / max(docs.count(), 1)), seed=0
    )
    keys = (
        sample.select(_range_key(_normalized_content()))
        .toArrow()
        .column(0)
        .sort()
        .to_pylist()
    )
    return (
        [keys[len(keys) * i // num_partitions] for i in range(1, num_partitions)]
        if keys
        else []
    )
