"""Test main-text extraction and URL filtering on synthetic pages and URLs."""

import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barsmith.llm.bloom import build_cascade, key_digest
from barsmith.llm.html_extraction import (
    INITIAL_WEIGHTS,
    max_sum_region,
    extract_main_text,
    fit_weights,
    extract_page_text,
)
from barsmith.llm.url_filter import apply_url_rules, url_rules
from tests.llm.corpus import get_physical_plan, prose, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_tuples

MENU = "<ul>" + "".join(f'<li><a href="/{n}">item {n}</a>' for n in range(6)) + "</ul>"
ONE = prose(1, 40)
TWO = prose(2, 40)
ASIDE = prose(3, 200)


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("", ""),
        ("just  text, 1 < 2", "just text, 1 < 2"),
        (f"<nav>{MENU}</nav><div class=ad>{ASIDE}</div><article></article>", ""),
        (
            "<ARTICLE><H1>T</H1><p>a<b>b</b>\n\tc &amp;lt; &#233;<br>d<p>e",
            "T\nab c &lt; é\nd\ne",
        ),
        (
            '<p>a<script>"</p>"</script><!-- <p>x --> b c d<img alt="1>2"> e f</p><a href="',
            "a b c d e f",
        ),
        (f"<div>{ONE}</div><article><p>{TWO}</article><footer>{ASIDE}</footer>", TWO),
        (
            f'<body class="sidebar"><header>{ASIDE}</header><div class="has-sidebar"><main>'
            "<article>"
            f'<header><h1>Title</h1></header><p>{ONE}<div class="ad-slot"><div>buy</div> now</div>'
            f'<p class="notice">cookies<p>{TWO}<form><input> sign up</form><p hidden>x</p>'
            "<p>End.</p>"
            f'<section id="userComments"><article>{ASIDE}</article></section></article></main>'
            f"<aside>{ASIDE}</aside></div>",
            f"Title\n{ONE}\n{TWO}\nEnd.",
        ),
        (
            f"<div>{MENU}</div><div><p>{ONE}<p>Hi<p>{TWO}</div><div>(c) us</div>",
            f"{ONE}\nHi\n{TWO}",
        ),
        ("<article>first one</article><article>other one</article>", "first one"),
        (
            "<div>" * 50_000 + "deep &#" + "9" * 5000 + ";" + "<a " * 50_000,
            "deep \ufffd",
        ),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_main_text(page, expected):
    assert extract_page_text(page, INITIAL_WEIGHTS) == expected


@given(st.lists(st.integers(-5, 5)))
def test_max_sum_region_matches_brute_force(scores):
    sums = (
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    )
    assert sum(scores[max_sum_region(scores)]) == max(sums)


@pytest.mark.parametrize(("element", "answers"), [("div", "answer"), ("article", None)])
def test_fitted_weights_exclude_teasers_without_markup_hints(spark, element, answers):
    def make_page(seed: int, tag: str) -> tuple[str, str]:
        body = [prose(seed, 60), prose(-seed, 50)]
        teaser = prose(seed + 500, 12)
        html = (
            f"<div>{MENU}</div><div>{teaser}</div><{tag}><p>{'<p>'.join(body)}</{tag}>"
        )
        return html, "\n".join(body)

    rows = [
        *(make_page(seed, element) for seed in range(1, 60)),
        (None, None),
        (None, ""),
    ]
    weights = fit_weights(
        spark.createDataFrame(rows, "html string, answer string"), answers
    )
    assert all(
        (weight > 0) == kind.endswith("word") for (kind, _), weight in weights.items()
    )
    html, expected = make_page(100, "div")
    assert (
        extract_page_text(html, weights)
        == expected
        != extract_page_text(html, INITIAL_WEIGHTS)
    )


def test_extraction_handles_nulls_duplicates_and_empty_input(spark):
    rows = [(None, None, "mine"), (1, "<p>a", "mine"), (1, "<p>a", "mine")]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string, text string")
    )
    assert collect_sorted_tuples(
        extract_main_text(pages, INITIAL_WEIGHTS), "page_id", "text"
    ) == [
        (None, ""),
        (1, "a"),
        (1, "a"),
    ]
    assert fit_weights(pages.limit(0)) == INITIAL_WEIGHTS
    assert extract_main_text(pages.limit(0), INITIAL_WEIGHTS).collect() == []


def test_multilevel_bloom_cascade_is_exact_within_universe(spark):
    keys = spark.range(6000).select(
        "id", key_digest(F.col("id").cast("string")).alias("key")
    )
    members = keys.filter("id % 9 = 0")
    universe = keys.filter("id < 5000")
    cascade = build_cascade(members.select("key"), universe.select("key"), hashes=3)
    digests = pa.array(
        [hashlib.sha256(str(n).encode()).digest()[:16] for n in range(5000)]
    )
    assert len(cascade.levels) > 3
    assert cascade.contains(digests).tolist() == [n % 9 == 0 for n in range(5000)]


def make_urls(spark, urls):
    return with_conflicting_columns(
        spark.createDataFrame([(url,) for url in urls], "url string")
    )


def test_url_rules_return_expected_verdicts_without_join_or_shuffle(spark):
    rules = [
        ("block", "net", "/"),
        ("allow", "Example.NET", "/en/"),
        ("allow", "tie.org", None),
    ]
    rules += [
        ("block", "tie.org", ""),
        ("block", None, "/"),
        ("maybe", "com", "/"),
        rules[0],
    ]
    long_host = "a." * 9999 + "net"
    long_path = "/b" * 9999
    expected = [
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("example.net/", "", "", None, "allow"),
        ("http://a.net", "a.net", "", None, "allow"),
        ("http://a.net?x=/", "a.net", "", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("http://a.com/?u=x://b.net/", "a.com", "/", None, "allow"),
        (
            "http://É.EXAMPLE.net/en/x#y",
            "É.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://tie.org", "tie.org", "", "tie.org", "block"),
        (f"x://{long_host}{long_path}", long_host, long_path, "net/", "block"),
    ]
    result = apply_url_rules(
        make_urls(spark, [row[0] for row in expected]), url_rules(spark, rules)
    )
    assert "Join" not in get_physical_plan(
        result
    ) and "Exchange" not in get_physical_plan(result)
    columns = "url", "host", "path", "rule", "verdict", "best"
    assert_same_rows(
        collect_sorted_tuples(result, *columns), [(*row, "my best") for row in expected]
    )


def test_rules_split_across_cascades_match_brute_force(spark):
    rng = random.Random(0)

    def random_host_and_path(max_length: int) -> tuple[str, str]:
        host = ".".join(rng.choices("abcd", k=rng.randint(1, max_length)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_length)))

    def get_expected_verdict(host: str, path: str) -> tuple:
        matching_rules = [
            (len(h + p), len(h), action, h + p)
            for action, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return host, path, *max(matching_rules, default=(0, 0, "block", None))[2:]

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path(3)) for _ in range(60)
    ]
    url_parts = [random_host_and_path(4) for _ in range(500)]
    pages = make_urls(spark, [f"http://{host}{path}" for host, path in url_parts])
    result = apply_url_rules(
        pages, url_rules(spark, rules), default="block", rules_per_cascade=30
    )
    assert_same_rows(
        collect_sorted_tuples(result, "host", "path", "verdict", "rule"),
        [get_expected_verdict(*parts) for parts in url_parts],
    )


def test_url_filter_handles_empty_pages_or_rules(spark):
    assert (
        apply_url_rules(
            make_urls(spark, []), url_rules(spark, [("block", "net", "/")])
        ).collect()
        == []
    )
    result = apply_url_rules(make_urls(spark, ["http://a.net/"]), url_rules(spark, []))
    assert collect_sorted_tuples(result, "rule", "verdict") == [(None, "allow")]
