"""Main text extraction from HTML by maximum subsequence segmentation (Pasternack and Roth, 2009).

Words have positive scores and tags have negative scores. A linear scan finds the token span with
the largest sum. The weights are learned from labelled pages by an averaged structured perceptron.
"""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.batches import map_texts
from barsmith.llm.columns import text_or_empty
from barsmith.llm.html_tokens import INSIDE, OUTSIDE, TAG_KINDS, Token, tokenize
from barsmith.llm.partitioning import bounded_sample, fit_and_average_shards

SAMPLE_PAGES = 1_000

# Maps each (token kind, zone) feature to its weight.
Weights = Mapping[tuple[str, str], float]
Example = tuple[list[Token], slice]

# Tags inside content elements start with a small penalty, and landmark boundaries with a large one.
INITIAL_WEIGHTS: Weights = {
    **{(kind, OUTSIDE): -1.0 for kind in TAG_KINDS},
    **{(kind, INSIDE): -0.1 for kind in TAG_KINDS},
    ("box", OUTSIDE): -3.0,
    ("landmark", OUTSIDE): -200.0,
    ("landmark", INSIDE): -200.0,
    ("word", OUTSIDE): 1.0,
    ("linked_word", OUTSIDE): 0.2,
    ("word", INSIDE): 4.0,
    ("linked_word", INSIDE): 0.05,
}

_MIN_WEIGHT = 0.01
_MARGIN = 2.0
_MAX_STEP_SIZE = 2.0
_EPOCHS = 4
_TRAINING_SHARDS = 8


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Add a ``text`` column with the highest-scoring region of ``html``, one block per line.

    Character references are decoded and whitespace is collapsed. Null or empty pages, and pages
    with no content, produce an empty string. Ties go to the first region. Duplicate rows and other
    columns are preserved, but an existing ``text`` column is overwritten. Empty input returns an
    empty DataFrame.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page, weights) for page in batch.to_pylist()],
            pa.string(),
        )

    return pages.withColumn(
        "text", map_texts(extract_batch, text_or_empty("html"), "string")
    )


def extract_page_text(page: str, weights: Weights) -> str:
    tokens = list(tokenize(page))
    groups = groupby(
        tokens[_predict_region(tokens, weights)], lambda token: token.text is not None
    )
    blocks = (
        "".join(token.text for token in group).split()
        for has_text, group in groups
        if has_text
    )
    return "\n".join(" ".join(words) for words in blocks if words)


def max_sum_region(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum slice (Kadane's algorithm), empty if no score is positive."""
    best_region = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = end, 0.0
        elif running_sum > best_sum:
            best_region = slice(start, end)
            best_sum = running_sum
    return best_region


def fit_weights(
    pages: DataFrame, label_col: str | None = None, sample_size: int = SAMPLE_PAGES
) -> Weights:
    """Fit weights on up to ``sample_size`` pages by training per shard and averaging the results.

    ``label_col`` names the column with the ground-truth main text. If omitted, pages with exactly
    one ``article`` element use that element as their label. These pages are also added with their
    markup hints removed, to learn weights for pages that have none. Returns the initial weights if
    there are no training examples.
    """

    def fit_shard(shard: pa.Table) -> np.ndarray:
        rows = shard.to_pylist()
        examples = [
            example
            for row in rows
            for example in _build_examples(row["html"], row["answer"])
        ]
        return np.array(list(_fit_averaged_perceptron(examples).values()))

    label = F.col(label_col) if label_col else F.lit(None).cast("string")
    labelled = pages.filter(F.isnotnull(label)) if label_col else pages
    sample = bounded_sample(
        labelled.select(text_or_empty("html").alias("html"), label.alias("answer")),
        sample_size,
    )
    initial_weights = np.array(list(INITIAL_WEIGHTS.values()))
    avg_weights = fit_and_average_shards(
        sample, _TRAINING_SHARDS, fit_shard, default=initial_weights
    )
    return dict(zip(INITIAL_WEIGHTS, avg_weights.tolist()))


def _predict_region(tokens: Sequence[Token], weights: Weights) -> slice:
    return max_sum_region(
        weights[token.kind, token.zone] * token.count for token in tokens
    )


def _build_examples(page: str, target_text: str | None) -> list[Example]:
    tokens = list(tokenize(page))
    if target_text is not None:
        return [(tokens, _matching_region(tokens, target_text))]
    if page.lower().count("<article") != 1:
        return []
    all_tokens = list(tokenize(page, reveal_furniture=True))
    masked_tokens = [
        token._replace(
            kind="box" if token.kind == "landmark" else token.kind, zone=OUTSIDE
        )
        for token in all_tokens
    ]
    return [
        (tokens, _declared_region(tokens)),
        (masked_tokens, _declared_region(all_tokens)),
    ]


def _matching_region(tokens: Sequence[Token], target_text: str) -> slice:
    """Return the region that maximizes words matching ``target_text`` minus all other words."""
    normalized = " ".join(target_text.split())
    return max_sum_region(
        (
            token.count * (1 if " ".join(token.text.split()) in normalized else -1)
            if token.text
            else 0
        )
        for token in tokens
    )


def _declared_region(tokens: Sequence[Token]) -> slice:
    """Return the region with the most ``INSIDE`` words that does not cross a landmark boundary."""
    return max_sum_region(
        -float("inf") if kind == "landmark" else count * bool(text and zone == INSIDE)
        for kind, zone, count, text in tokens
    )


def _fit_averaged_perceptron(examples: Sequence[Example]) -> Weights:
    """Fit averaged weights, applying a minimal, sign-preserving update after each misprediction."""
    weights = dict(INITIAL_WEIGHTS)
    avg_weights = dict(INITIAL_WEIGHTS)
    for iteration, (tokens, target_region) in enumerate(list(examples) * _EPOCHS, 1):
        feature_diff: Counter[tuple[str, str]] = Counter()
        for sign, region in (
            (1, target_region),
            (-1, _predict_region(tokens, weights)),
        ):
            for token in tokens[region]:
                feature_diff[token.kind, token.zone] += sign * token.count
        if any(feature_diff.values()):
            _update_weights(weights, feature_diff)
        for feature, weight in weights.items():
            avg_weights[feature] += (weight - avg_weights[feature]) / iteration
    return avg_weights


def _update_weights(
    weights: dict[tuple[str, str], float], feature_diff: Counter[tuple[str, str]]
) -> None:
    """Apply a passive-aggressive update, keeping ``("word", OUTSIDE)`` fixed to set the scale."""
    loss = _MARGIN - sum(
        weights[feature] * count for feature, count in feature_diff.items()
    )
    del feature_diff["word", OUTSIDE]
    step_size = min(
        _MAX_STEP_SIZE,
        loss / max(1, sum(count * count for count in feature_diff.values())),
    )
    for feature, count in feature_diff.items():
        sign = 1 if weights[feature] > 0 else -1
        weights[feature] = sign * max(
            sign * (weights[feature] + step_size * count), _MIN_WEIGHT
        )
