"""Line-level deduplication across documents, using only Spark built-ins.

Documents are processed in batches. Each batch is sort-merge anti-joined against the sorted runs of
earlier line hashes, and new hashes are stored with the ID of their owner document. Occurrences in
any other document are duplicates, and a line with enough duplicates is kept only in its owner.
Only hashes and line numbers are shuffled until the final step removes the lines from the text.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.columns import ascii_lower, row_key, text_or_empty, unwrap, wrap
from barsmith.llm.line_runs import LineRuns
from barsmith.llm.partitioning import compute_id_range_bounds, range_partition_index
from barsmith.operators.keyed import lookup_table, null_safe_join
from barsmith.sources.scratch import materialize, new_scratch_path

_WHITE_SPACE = " \t\n\x0b\x0c\r"


@dataclass(frozen=True)
class BoilerplateRule:
    """Thresholds for treating a line as boilerplate.

    The normalized line must have at least ``min_chars`` code points and appear in at least
    ``min_documents`` documents. Normalization trims ASCII whitespace and lowercases A to Z.
    """

    min_chars: int = 40
    min_documents: int = 5


def drop_shared_lines(
    docs: DataFrame,
    rule: BoilerplateRule = BoilerplateRule(),
    batches: int = 4,
    counts: bool = False,
) -> DataFrame:
    """Remove each boilerplate line from all documents but the largest ``doc_id`` containing it.

    The corpus is added to a new ``LineRuns`` index in ``batches`` descending ID ranges; the batch
    count does not affect the result. If ``counts`` is true, ``n_lines`` (before deduplication) and
    ``n_dropped`` are also set. All rows and all other columns are preserved, regardless of name.

    Null or empty text counts as one empty line, and text with all lines removed becomes empty.
    Rows with the same ID count as one document, and a null ID sorts lowest. Empty input returns
    an empty DataFrame.
    """
    spark = docs.sparkSession
    bounds = compute_id_range_bounds(docs, batches)[:-1]
    batch_col = range_partition_index(F.col("row.doc_id"), bounds)
    lines = materialize(_hash_lines(docs, rule).withColumn("batch", batch_col), "lines")
    runs = LineRuns(spark, new_scratch_path(spark, "line-runs"))
    for batch_id in range(len(bounds), -1, -1):
        runs.add(
            lines.filter(F.col("batch") == batch_id).select("line_hash", "row.doc_id")
        )
    duplicates = _find_duplicate_lines(lines, runs)
    return _cut(docs, _filter_frequent_lines(duplicates, rule), counts)


def drop_seen_lines(
    batch: DataFrame,
    runs: LineRuns,
    min_chars: int = BoilerplateRule.min_chars,
    counts: bool = False,
) -> DataFrame:
    """Add an incremental batch to ``runs`` and remove lines owned by another document.

    Earlier batches are immutable, so a line is kept only where it was first seen. Reprocessing a
    batch is idempotent. Otherwise behaves like ``drop_shared_lines``.
    """
    lines = materialize(_hash_lines(batch, BoilerplateRule(min_chars)), "lines")
    runs.add(lines.select("line_hash", "row.doc_id"))
    return _cut(batch, _find_duplicate_lines(lines, runs), counts)


def _hash_lines(docs: DataFrame, rule: BoilerplateRule) -> DataFrame:
    """Return ``(row, line_no, line_hash)`` with 128-bit hashes for lines meeting ``min_chars``."""
    trimmed = F.btrim("line", F.lit(_WHITE_SPACE))
    digest = F.unhex(F.substring(F.sha2(ascii_lower(trimmed), 256), 1, 32))
    return (
        docs.select(
            row_key().alias("row"), F.split(text_or_empty(), "\n").alias("lines")
        )
        .select("row", F.posexplode_outer("lines").alias("line_no", "line"))
        .filter(F.length(trimmed) >= rule.min_chars)
        .select("row", "line_no", digest.alias("line_hash"))
    )


def _find_duplicate_lines(lines: DataFrame, runs: LineRuns) -> DataFrame:
    """Return lines owned by another document. The join key includes ``doc_id`` to avoid skew."""
    owners = runs.owners().withColumnRenamed("owner", "doc_id")
    doc_lines = lines.select("*", "row.doc_id")
    return materialize(
        null_safe_join(doc_lines, owners, ["line_hash", "doc_id"], "left_anti"),
        "repeats",
    )


def _filter_frequent_lines(duplicates: DataFrame, rule: BoilerplateRule) -> DataFrame:
    line_doc_pairs = duplicates.select("line_hash", "doc_id").distinct()
    doc_counts = lookup_table(
        line_doc_pairs, ["line_hash"], (F.count("*") + 1).alias("documents")
    )
    frequent_lines = doc_counts.filter(F.col("documents") >= rule.min_documents)
    return duplicates.join(frequent_lines, "line_hash", "left_semi")


def _cut(docs: DataFrame, lines_to_drop: DataFrame, counts: bool) -> DataFrame:
    dropped_by_row = lines_to_drop.groupBy("row").agg(
        F.collect_set("line_no").alias("dropped")
    )
    docs_with_lines = (
        wrap(docs, row=row_key())
        .join(dropped_by_row, "row", "left")
        .withColumn("lines", F.split(text_or_empty("original.text"), "\n"))
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda idx: F.col("lines")[idx]), "\n"
    )
    output_cols = {"text": F.coalesce(deduped_text, text_or_empty("original.text"))}
    if counts:
        output_cols["n_lines"] = F.size("lines").cast("long")
        output_cols["n_dropped"] = F.coalesce(F.array_size("dropped"), F.lit(0)).cast(
            "long"
        )
    return unwrap(docs_with_lines, **output_cols)
