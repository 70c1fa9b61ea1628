"""A weakly supervised quality classifier that needs no labelled documents.

Heuristic labelling functions vote on every document, and EM estimates their accuracies from the
vote counts. The resulting posteriors are soft labels for a logistic regression on hashed features:
words, word shapes and shape bigrams. Only the logistic regression is used to score documents.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.batches import (
    map_texts,
    matrix_to_list_array,
    mix64,
    sizes_to_offsets,
    slice_texts,
)
from barsmith.llm.columns import text_or_empty
from barsmith.llm.partitioning import bounded_sample, fit_and_average_shards
from barsmith.llm.weak_labels import (
    LABELLING_FUNCTIONS,
    LabelModel,
    apply_labelling_functions,
    fit_label_model,
)
from barsmith.llm.words import WordShapes, Words, hash_strings

SAMPLE_ROWS = 20_000
DIMENSIONS = 1 << 16
THRESHOLD = 0.5

# Added to the word count when normalising feature counts, to dampen evidence from short texts.
_SMOOTHING_WORDS = 2

_SHARD_ROWS = 2_000
_TRAINING_STEPS = 200
_REG_PARAM = 1e-5

# Each feature type sums to less than 1 per text, so the loss curvature is too low to overshoot.
_LEARNING_RATE = 1.0


@dataclass(frozen=True)
class QualityModel:
    label_model: LabelModel
    weights: np.ndarray
    intercept: float

    def accuracies(self) -> dict[str, float]:
        """Return each labelling function's estimated accuracy when it does not abstain."""
        return dict(zip(LABELLING_FUNCTIONS, self.label_model.accuracies.tolist()))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability that each text is high quality.

        Null texts and texts without words score 0, and identical texts get the same score. Other
        columns pass through, but an existing ``score`` is replaced. Empty input gives empty output.
        """
        return docs.withColumn("score", self._score())

    def drop_poor(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score at least ``threshold``, unchanged."""
        return docs.filter(self._score() >= threshold)

    def _score(self) -> Column:
        weights, intercept = self.weights, self.intercept

        def score_batch(texts: pa.Array) -> pa.Array:
            words = Words(texts)
            weight_sums = words.total(
                weights[hashed_features(words, len(weights))].sum(axis=0)
            )
            margins = intercept + weight_sums / (words.counts + _SMOOTHING_WORDS)
            return pa.array(np.where(words.counts > 0, _sigmoid(margins), 0.0))

        return map_texts(score_batch, text_or_empty(), "double")


def fit_quality(
    docs: DataFrame, sample_rows: int = SAMPLE_ROWS, dimensions: int = DIMENSIONS
) -> QualityModel:
    """Fit the label model on all documents, then train on at most ``sample_rows`` distinct texts.

    If there is no text to train on, every text with words scores 0.5.
    """
    texts = docs.select(text_or_empty().alias("text"))
    votes = map_texts(
        lambda batch: matrix_to_list_array(apply_labelling_functions(batch)),
        F.col("text"),
        "array<tinyint>",
    )
    vote_counts = texts.select(votes.alias("votes")).groupBy("votes").count().collect()
    vote_counts.sort()
    vote_patterns = np.array([votes for votes, _ in vote_counts]).reshape(
        -1, len(LABELLING_FUNCTIONS)
    )
    label_model = fit_label_model(
        vote_patterns, np.array([count for _, count in vote_counts])
    )

    def fit_shard(shard: pa.Table) -> np.ndarray:
        return _fit_logistic_regression(
            shard["text"].combine_chunks(), label_model, dimensions
        )

    sample = bounded_sample(texts, sample_rows).filter(F.col("text").rlike(r"\S"))
    num_shards = (
        min(sample_rows, sum(count for _, count in vote_counts)) // _SHARD_ROWS + 1
    )
    params = fit_and_average_shards(
        sample, num_shards, fit_shard, default=np.zeros(dimensions + 1)
    )
    return QualityModel(label_model, params[:-1], params[-1])


def hashed_features(words: Words, dimensions: int) -> np.ndarray:
    """Return a ``(3, n_words)`` array of hashed feature indices: word, shape and shape bigram."""
    shapes = WordShapes(words)
    word_hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
    shape_hashes = hash_strings(shapes.vocabulary, seed=1)[shapes.codes]
    bigram_hashes = np.where(
        words.previous(word_hashes, 0) == word_hashes,
        0,
        mix64(words.previous(shape_hashes, 1)) + shape_hashes,
    )
    return (
        np.stack([word_hashes, shape_hashes, bigram_hashes]).astype(np.uint32)
        % dimensions
    ).astype(np.int32)


def _sparse_features(
    texts: pa.Array, dimensions: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the non-zero feature count per text, the feature indices and the feature values."""
    words = Words(texts)
    entries = (words.owners << 32) + hashed_features(words, dimensions)
    entries, counts = np.unique(entries, return_counts=True)
    doc_indices = entries >> 32
    values = counts / (words.counts + _SMOOTHING_WORDS)[doc_indices]
    return np.bincount(doc_indices), entries & 0xFFFFFFFF, values


def _fit_logistic_regression(
    texts: pa.Array, label_model: LabelModel, dimensions: int
) -> np.ndarray:
    """Fit on soft labels with Nesterov momentum; return the weights followed by the intercept."""
    batches = [texts[batch_slice] for batch_slice in slice_texts(texts)]
    targets = np.concatenate(
        [label_model.posterior(apply_labelling_functions(batch)) for batch in batches]
    )
    sparse_parts = zip(*(_sparse_features(batch, dimensions) for batch in batches))
    sizes, features, values = map(np.concatenate, sparse_parts)
    row_offsets = sizes_to_offsets(sizes)[:-1]
    weights = lookahead = np.zeros(dimensions + 1)
    for step in range(_TRAINING_STEPS):
        margins = (
            np.add.reduceat(lookahead[features] * values, row_offsets) + lookahead[-1]
        )
        errors = (_sigmoid(margins) - targets) / len(targets)
        gradient = np.bincount(
            features, np.repeat(errors, sizes) * values, dimensions + 1
        )
        gradient[-1] = errors.sum()
        prev_weights = weights
        weights = lookahead - _LEARNING_RATE * (gradient + _REG_PARAM * lookahead)
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
