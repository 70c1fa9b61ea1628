"""Tests for the built-in reports and the pipeline, using the sample corpus and edge-case rows."""

import html
import re

import pytest

import corpus_pipeline
from barsmith.llm import queries
from barsmith.llm.tables import DOCUMENTS, LABELS, PAGES
from barsmith.sources.scratch import materialize
from barsmith.sources.tables import read_table
from tests.llm.corpus import prose, with_conflicting_columns
from tests.llm.test_classifiers import make_toxic_text, junk
from tests.support import assert_matches_sql, collect_sorted_tuples, write_part


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.shared_line_removal, queries.SHARED_LINE_REMOVAL_SQL),
        (queries.near_duplicates, queries.NEAR_DUPLICATES_SQL),
        (queries.exact_duplicates, queries.EXACT_DUPLICATES_SQL),
        (queries.url_verdicts, queries.URL_VERDICTS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_report_matches_reference_sql(spark, sample_dir, query, sql):
    assert_matches_sql(query(spark, sample_dir), sample_dir, sql)


def test_toxicity_precision_and_recall_on_held_out_documents(spark, large_sample_dir):
    scores_df = queries.toxicity_scores(spark, large_sample_dir).filter("held_out")
    pairs = collect_sorted_tuples(
        scores_df.join(read_table(spark, large_sample_dir, LABELS), "doc_id"),
        "toxic",
        "predicted",
    )
    true_pos, false_neg, false_pos = map(pairs.count, [(1, 1), (1, 0), (0, 1)])
    assert true_pos > 0.9 * (true_pos + false_neg) and true_pos > 0.95 * (
        true_pos + false_pos
    )


def test_quality_predictions_agree_with_unseen_labels(spark, sample_dir):
    scores_df = queries.quality_scores(spark, sample_dir)
    pairs = collect_sorted_tuples(
        scores_df.join(read_table(spark, sample_dir, LABELS), "doc_id"),
        "quality",
        "keep",
    )
    assert pairs.count((1, False)) < 0.01 * pairs.count((1, True))
    assert pairs.count((0, True)) < 0.05 * pairs.count((0, False))


def test_page_texts_extracts_article_content(spark, sample_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    pages = collect_sorted_tuples(
        read_table(spark, sample_dir, PAGES), "page_id", "html"
    )
    expected = [
        (page_id, extract_article(page), len(extract_article(page)))
        for page_id, page in pages
    ]
    assert (
        collect_sorted_tuples(
            queries.page_texts(spark, sample_dir), "page_id", "text", "n_chars"
        )
        == expected
    )


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    footer = prose(-1, 12)
    texts = {
        n: make_toxic_text(n) if n < 30 else junk(n) if n < 60 else prose(n, 150)
        for n in range(240)
    }
    texts |= {n: f"{texts[n]}\n{footer}" for n in range(60, 70)}
    texts |= {
        300: texts[100],
        301: f"{texts[101]} more",
        302: None,
        303: "",
        304: prose(0, 5000),
    }
    rows = [*texts.items(), (None, prose(999)), (99, texts[99])]
    write_part(tmp_path, DOCUMENTS, [{"doc_id": n, "text": text} for n, text in rows])
    write_part(
        tmp_path, LABELS, [{"doc_id": n, "toxic": int(n < 30)} for n in range(5, 240)]
    )

    docs = with_conflicting_columns(read_table(spark, tmp_path, DOCUMENTS))
    columns, outputs = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        outputs[name] = {row.doc_id: row for row in docs.collect()}
        assert name == "packing" or docs.columns == columns

    assert {*texts, None} - outputs["toxicity"].keys() == set(range(30))
    assert outputs["toxicity"].keys() - outputs["quality"].keys() == {
        *range(30, 60),
        302,
        303,
    }
    assert outputs["line_dedup"].keys() == outputs["quality"].keys()
    assert [n for n, row in outputs["line_dedup"].items() if footer in row.text] == [69]
    assert all(row.n_chars == len(row.text) for row in outputs["line_dedup"].values())
    assert outputs["line_dedup"].keys() - outputs["near_dedup"].keys() == {300, 301}
    assert {row.score for row in outputs["near_dedup"].values()} == {"my score"}
    assert (
        docs.filter("piece = 0").count()
        == len(outputs["near_dedup"])
        == len(outputs["packing"])
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    write_part(tmp_path, DOCUMENTS, [])
    write_part(tmp_path, LABELS, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
