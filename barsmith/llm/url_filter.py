"""Allow or block URLs by host and path, without joining the corpus to the rules.

Each URL yields a few candidate rule keys: a suffix of its host followed by a prefix of its path.
The candidate keys of the whole corpus form the universe of a Bloom filter cascade, which gives an
exact membership test for those keys. A list of millions of rules therefore costs each executor a
few bytes per rule, and a host that dominates the corpus does not become a hot key.
"""

import math
from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.arrays import bind
from barsmith.llm.batches import list_array
from barsmith.llm.bloom import BloomCascade, build_cascade, key_digest
from barsmith.llm.columns import ascii_lower, text_or_empty, unwrap, wrap
from barsmith.schemas import STRING, define_table
from barsmith.sources.scratch import materialize
from barsmith.sources.tables import create_dataframe

ALLOW, BLOCK = "allow", "block"
URL_RULES = define_table("url_rules", verdict=STRING, host=STRING, path=STRING)

# About 60 MB of filters.
RULES_PER_CASCADE = 20_000_000

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def url_rules(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Build a small rules table for ``apply_url_rules`` from ``(verdict, host, path)`` tuples."""
    return create_dataframe(spark, URL_RULES, rules)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    rules_per_cascade: int = RULES_PER_CASCADE,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the matching ``rule`` and its ``verdict``.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The
    longest rule wins, then the one with the longer host, then ``block``. If none matches, ``rule``
    is null and the verdict is ``default``. Hosts are ASCII case-insensitive. A null URL, or one
    without ``://``, has an empty host and path. A rule with a null path matches any path, and one
    without a host or a known verdict is ignored. Duplicate rows and other columns pass through, but
    the four output columns replace any of the same name. Empty input yields empty output.

    More than ``rules_per_cascade`` rules are applied in batches to bound the broadcast size.
    """
    valid_rules = rules.filter(
        F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
    ).select(
        "verdict",
        ascii_lower(F.col("host")).alias("host"),
        text_or_empty("path").alias("path"),
    )
    num_rules, host_label_counts, path_lengths = valid_rules.agg(
        F.count("*"),
        F.collect_set(F.size(F.split("host", r"\."))),
        F.collect_set(F.length("path")),
    ).first()

    url = text_or_empty("url")
    urls_df = wrap(
        pages,
        host=bind(F.regexp_extract(url, _HOST_AND_PATH, 1), ascii_lower),
        path=F.regexp_extract(url, _HOST_AND_PATH, 2),
    )
    # Wrap the candidates in a generator so Spark evaluates them once rather than at every use.
    urls_df = urls_df.withColumn(
        "options", F.explode_outer(F.array(_options(host_label_counts, path_lengths)))
    )
    urls_df = urls_df.withColumn("best", F.get("options", -1))
    keys = F.col("options.key")
    universe = urls_df.select(F.explode(keys).alias("key"))

    num_batches = math.ceil(num_rules / rules_per_cascade)
    # Use enough hash functions that false positives in the universe do not outnumber the rules.
    max_keys = pages.count() * 2 * len(host_label_counts) * len(path_lengths)
    num_hashes = max(
        4, math.ceil(math.log2(1 + max_keys * num_batches / max(num_rules, 1)))
    )
    rule_keys = valid_rules.select(
        _rule_key(F.col("verdict"), F.concat("host", "path"))
    )
    for batch_index in range(num_batches):
        urls_df = materialize(urls_df, "judged-urls") if batch_index else urls_df
        batch_keys = rule_keys.filter(F.pmod(F.hash("key"), num_batches) == batch_index)
        cascade = build_cascade(batch_keys, universe, num_hashes)
        urls_df = urls_df.withColumn("found", _cascade_contains(cascade, keys))
        matches = F.zip_with(
            "options", "found", lambda candidate, is_rule: F.when(is_rule, candidate)
        )
        urls_df = urls_df.withColumn("best", F.greatest("best", F.array_max(matches)))
    return unwrap(
        urls_df,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("best.rule"),
        verdict=F.coalesce("best.verdict", F.lit(default)),
    )


def _rule_key(verdict: Column, rule: Column) -> Column:
    return key_digest(F.concat_ws(" ", verdict, rule)).alias("key")


def _options(host_label_counts: list[int], path_lengths: list[int]) -> Column:
    """Build the URL's candidate rules of the given sizes, as structs that sort by precedence."""

    def build_candidates(host: Column, path: Column) -> Column:
        rule = F.concat(host, path)
        sort_keys = F.length(rule).alias("length"), F.length(host).alias("host_length")
        return F.transform(
            F.lit([ALLOW, BLOCK]),
            lambda verdict: F.struct(
                *sort_keys,
                verdict.alias("verdict"),
                rule.alias("rule"),
                _rule_key(verdict, rule),
            ),
        )

    def filter_sizes(sizes: list[int], max_size: Column) -> Column:
        sorted_sizes = F.lit(np.array(sorted(sizes), np.int32))
        return bind(
            max_size, lambda bound: F.filter(sorted_sizes, lambda size: size <= bound)
        )

    host_suffixes = F.transform(
        filter_sizes(host_label_counts, F.size(F.split("host", r"\."))),
        lambda count: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -count
        ),
    )
    path_prefixes = F.transform(
        filter_sizes(path_lengths, F.length("path")), lambda size: F.left("path", size)
    )
    candidates_per_host = F.transform(
        host_suffixes,
        lambda host: F.flatten(
            F.transform(path_prefixes, partial(build_candidates, host))
        ),
    )
    return F.flatten(candidates_per_host)


def _cascade_contains(cascade: BloomCascade, keys: Column) -> Column:
    @F.arrow_udf("array<boolean>")
    def contains(key_lists: pa.Array) -> pa.Array:
        return list_array(
            key_lists.value_lengths().to_numpy(), cascade.contains(key_lists.flatten())
        )

    return contains(keys)
