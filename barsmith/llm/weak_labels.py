"""Weak supervision for text quality: labelling functions vote, and EM estimates their accuracies.

A vote is 1 for good, -1 for bad or 0 to abstain. Each labelling function is assumed to have its own
accuracy and to err independently, so accuracies can be inferred from how overlapping votes agree.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barsmith.llm.words import WordShapes, Words

# Added to the word count in the denominator of each ratio to reduce noise in very short texts.
_SMOOTHING_WORDS = 8

_PLAIN_WORD = (
    r"^[\p{Ps}\p{Pi}\"'¡¿]?[aA]+(?:['’\-，、。][aA]+)*[\p{Pe}\p{Pf}\"'.,:;!?…。]{0,3}$"
)
_INITIAL_ACCURACY = 0.8
_PRIOR_VOTES = 10.0
_TOLERANCE = 1e-7


class TextStats:
    """Language-independent statistics for each text in a batch."""

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        shapes = WordShapes(words)
        is_plain = shapes.match(_PLAIN_WORD)
        lengths = words.each(pc.utf8_length(words.vocabulary))

        def smoothed_ratio(mask: np.ndarray) -> np.ndarray:
            return words.total(mask) / (words.counts + _SMOOTHING_WORDS)

        self.words = words.counts
        self.odd_words = smoothed_ratio(~is_plain)
        self.symbol_words = smoothed_ratio(shapes.match(r"[\p{S}#%&*_\\]"))
        self.letterless_words = smoothed_ratio(~shapes.match(r"[aA]"))
        self.punctuation_runs = smoothed_ratio(shapes.match(r"[^aA0]{3}"))
        self.short_words = smoothed_ratio(is_plain & (lengths <= 4))
        self.capitals = smoothed_ratio(shapes.match(r"^[^a]*A[^a]*$") & (lengths > 2))
        self.exclamations = smoothed_ratio(shapes.match(r"!"))
        self.sentence_ends = smoothed_ratio(
            shapes.match(r"[aA0][.!?。][\p{Pe}\p{Pf}\"']?$")
        )
        self.stutter = smoothed_ratio(words.previous(words.codes, -1) == words.codes)
        repeated_trigrams = np.maximum(words.counts - 2 - words.shingle_sets(3)[1], 0)
        self.repeated_phrases = repeated_trigrams / (words.counts + _SMOOTHING_WORDS)


def _vote(
    good: np.ndarray | bool = False, bad: np.ndarray | bool = False
) -> np.ndarray:
    return np.where(bad, -1, np.where(good, 1, 0))


LABELLING_FUNCTIONS: dict[str, Callable[[TextStats], np.ndarray]] = {
    "many_odd_words": lambda stats: _vote(bad=stats.odd_words > 0.25),
    "many_symbols": lambda stats: _vote(bad=stats.symbol_words > 0.15),
    "many_words_without_letters": lambda stats: _vote(bad=stats.letterless_words > 0.2),
    "runs_of_punctuation": lambda stats: _vote(bad=stats.punctuation_runs > 0.15),
    "stutter": lambda stats: _vote(bad=stats.stutter > 0.2),
    "repeated_phrases": lambda stats: _vote(bad=stats.repeated_phrases > 0.4),
    "no_function_words": lambda stats: _vote(
        bad=(stats.words >= 40) & (stats.short_words < 0.05)
    ),
    "shouting": lambda stats: _vote(bad=stats.capitals > 0.4),
    "many_exclamations": lambda stats: _vote(bad=stats.exclamations > 0.2),
    "plain_wording": lambda stats: _vote(
        good=stats.odd_words + stats.stutter + stats.capitals < 0.15,
        bad=stats.odd_words + stats.stutter + stats.capitals > 0.35,
    ),
    "varied_with_function_words": lambda stats: _vote(
        good=(stats.short_words > 0.15) & (stats.repeated_phrases + stats.stutter < 0.2)
    ),
    "calm_sentences": lambda stats: _vote(
        good=(stats.sentence_ends > 0.02)
        & (stats.symbol_words + stats.exclamations + stats.stutter < 0.1)
    ),
}


def apply_labelling_functions(texts: pa.Array) -> np.ndarray:
    """Return the vote matrix: one row per text, one column per ``LABELLING_FUNCTIONS`` entry."""
    stats = TextStats(texts)
    return np.column_stack(
        [label_fn(stats) for label_fn in LABELLING_FUNCTIONS.values()]
    ).astype(np.int8)


@dataclass(frozen=True)
class LabelModel:
    good_share: float
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each text is good, given its row of votes."""
        return 1 / (
            1 + np.exp(-_logit(self.good_share) - votes @ _logit(self.accuracies))
        )


def fit_label_model(
    patterns: np.ndarray, counts: np.ndarray, good_share: float = 0.6
) -> LabelModel:
    """Fit accuracies by expectation-maximisation over distinct vote patterns and their counts.

    ``good_share`` is the prior probability that a text is good. It is fixed: in a mostly good
    corpus a learned prior would outweigh the functions that detect rare defects, and EM would rate
    them as inaccurate. Pseudo-counts keep a function with little overlap near its initial accuracy.
    """
    model = LabelModel(good_share, np.full(patterns.shape[1], _INITIAL_ACCURACY))
    num_votes = counts @ (patterns != 0)
    while True:
        expected_good = counts * model.posterior(patterns)
        expected_correct = expected_good @ (patterns > 0) + (counts - expected_good) @ (
            patterns < 0
        )
        accuracies = (expected_correct + _PRIOR_VOTES * _INITIAL_ACCURACY) / (
            num_votes + _PRIOR_VOTES
        )
        if np.abs(accuracies - model.accuracies).max() < _TOLERANCE:
            return model
        model = LabelModel(good_share, accuracies)


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
