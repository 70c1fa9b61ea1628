"""Tests that line deduplication keeps each shared line in one document, regardless of batching."""

from pyspark.sql import functions as F

from barsmith.llm.line_dedup import drop_seen_lines, drop_shared_lines
from barsmith.llm.line_runs import LineRuns, Run
from tests.llm.corpus import CONFLICTING_COLUMNS, make_documents, get_physical_plan
from tests.support import collect_sorted_tuples

FOOTER = "Éall rights reserved by whoever wrote it"
RARE_LINE = "only four documents have this rather long line"
SHORT_LINE = FOOTER[:39]


def test_frequent_lines_are_kept_only_in_highest_doc_id(spark):
    unique_lines = [
        f"line {i} of a very long document, and long enough" for i in range(20_000)
    ]
    rows = [
        (None, f"{FOOTER}\nno id"),
        (1, f"{RARE_LINE}\n \t{FOOTER.upper()}\r\n{SHORT_LINE}\n"),
        (2, f"{FOOTER}\n{RARE_LINE}\n{FOOTER}\n{SHORT_LINE}"),
        (2, f"{FOOTER}\n{RARE_LINE}\n{FOOTER}\n{SHORT_LINE}"),
        (2, f"same id\n{FOOTER}"),
        (3, FOOTER),
        (4, f"{RARE_LINE}\n{SHORT_LINE}\n{FOOTER.lower()}"),
        (5, "\n".join(f"{line}\n{FOOTER}" for line in unique_lines)),
        (6, f"{FOOTER}\n{FOOTER}\n{RARE_LINE}\n{SHORT_LINE}"),
        (7, None),
        (8, ""),
        (9, SHORT_LINE),
    ]
    result = drop_shared_lines(make_documents(spark, rows), batches=5, counts=True)
    assert result.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "n_lines",
        "n_dropped",
    ]
    assert collect_sorted_tuples(
        result, "doc_id", "n_lines", "n_dropped", "text", "lines"
    ) == [
        (*row, "my lines")
        for row in [
            (None, 2, 1, "no id"),
            (1, 4, 1, f"{RARE_LINE}\n{SHORT_LINE}\n"),
            (2, 2, 1, "same id"),
            (2, 4, 2, f"{RARE_LINE}\n{SHORT_LINE}"),
            (2, 4, 2, f"{RARE_LINE}\n{SHORT_LINE}"),
            (3, 1, 1, ""),
            (4, 3, 0, rows[6][1]),
            (5, 40_000, 20_000, "\n".join(unique_lines)),
            (6, 4, 0, rows[8][1]),
            (7, 1, 0, ""),
            (8, 1, 0, ""),
            (9, 1, 0, SHORT_LINE),
        ]
    ]


def test_handles_empty_input(spark):
    assert drop_shared_lines(make_documents(spark, [])).collect() == []


def test_incremental_dedup_keeps_first_occurrence_and_is_idempotent(spark, tmp_path):
    def process_batch(rows):
        runs = LineRuns(spark, str(tmp_path), buckets=2)
        return collect_sorted_tuples(
            drop_seen_lines(make_documents(spark, rows), runs), "doc_id", "text"
        )

    assert process_batch([(1, FOOTER)]) == [(1, FOOTER)]
    second_batch = [(2, f"{FOOTER}\n{RARE_LINE}")]
    assert (
        process_batch(second_batch) == process_batch(second_batch) == [(2, RARE_LINE)]
    )


def test_runs_are_compacted_level_by_level_and_joined_without_a_shuffle(
    spark, tmp_path
):
    runs = LineRuns(spark, str(tmp_path / "it's here"), fanout=2, buckets=3)
    for batch in range(5):
        hashes_df = spark.range(10 * batch + 10).select(
            F.col("id").cast("string").cast("binary")
        )
        runs.add(hashes_df.toDF("line_hash").withColumn("doc_id", F.lit(batch)))
    assert runs.live() == [Run(0, 4), Run(4, 5)]
    doc_id_by_hash = {
        int(line_hash): doc_id for line_hash, doc_id in runs.owners().collect()
    }
    assert doc_id_by_hash == {n: n // 10 for n in range(50)}
    assert len(list(tmp_path.glob("*/batches-00000000-00000004/*.parquet"))) == 3
    old_df, new_df = map(runs._read, runs.live())
    assert "Exchange" not in get_physical_plan(
        new_df.join(old_df.hint("merge"), "line_hash", "left_anti")
    )
