"""Language-independent learning of the words and stems that indicate a document class.

A term is a prefix of a normalized, space-terminated word: ``"rude "`` matches only that word, while
``"rude"`` matches any word starting with it. Terms that are much more frequent in the positive
class become candidates. Greedy set cover selects a small subset that covers the class, excluding
incidental words from a long document or a group of duplicates. Each word matched by a selected stem
is then scored on its own counts, so a word is not flagged just for sharing a prefix with an insult.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.batches import list_array, map_texts
from barsmith.llm.words import Words

_STEM_LENGTHS = range(4, 9)
_EDGE_PUNCTUATION = "!\"#%&'()*+,-./:;<=>?[]^_`{|}~¡¿«»‘’“”…"

# Characters substituted for letters in obfuscated words.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

_MAX_TERM_COUNT_PER_TEXT = 3
_MIN_LIFT = 8.0
_MAX_CANDIDATES = 50_000
_CANDIDATES_PER_TEXT = 64
_MIN_MATCHES_TO_COVER = 2
_MIN_GAIN = 2.0

TermExtractor = Callable[[pa.Array], list[pa.Array]]


@dataclass(frozen=True)
class Lexicon:
    """Terms and their precisions: the smoothed fraction of occurrences in the positive class.

    ``forms`` holds the matching whole words seen in training. Their precisions override the terms'.
    """

    terms: pa.Array
    precisions: np.ndarray
    forms: Self | None = None

    def strengths(self, word_terms: list[pa.Array]) -> np.ndarray:
        """Return each word's precision from ``forms``, falling back to its best term, then 0."""
        max_precisions = np.max(
            [self._look_up(terms, 0.0) for terms in word_terms], axis=0
        )
        return (
            self.forms._look_up(word_terms[0], max_precisions)
            if self.forms
            else max_precisions
        )

    def with_forms(self, words: pa.Array, precisions: np.ndarray) -> Self:
        """Return a lexicon whose ``forms`` are the matching whole-word terms in ``words``.

        Each term's precision becomes the mean over its forms and applies only to unseen words.
        """
        indices = np.stack(
            [self._places(terms) for terms in terms_of(pc.utf8_rtrim(words, " "))]
        )
        term_ids = indices[indices >= 0]
        word_ids = np.nonzero(indices >= 0)[1]
        n_terms = len(self.terms)
        means = np.bincount(term_ids, precisions[word_ids], n_terms) / np.bincount(
            term_ids, None, n_terms
        ).clip(1)
        matched_ids = np.unique(word_ids)
        return Lexicon(
            self.terms, means, Lexicon(words.take(matched_ids), precisions[matched_ids])
        )

    def _places(self, terms: pa.Array) -> np.ndarray:
        return pc.index_in(terms, self.terms).fill_null(-1).to_numpy()

    def _look_up(self, terms: pa.Array, default: np.ndarray | float) -> np.ndarray:
        indices = self._places(terms)
        return np.where(indices >= 0, np.append(self.precisions, 0.0)[indices], default)


def terms_of(words: pa.Array) -> list[pa.Array]:
    """Return the whole-word terms, then one array per stem length (null if a word is too short)."""
    normalized = pc.utf8_trim(pc.utf8_lower(words), _EDGE_PUNCTUATION)
    is_obfuscated = pc.invert(pc.utf8_is_alpha(normalized))
    decoded = normalized.filter(is_obfuscated)
    for leet_char, letter in _LEETSPEAK_MAP.items():
        decoded = pc.replace_substring(decoded, leet_char, letter)
    normalized = pc.replace_with_mask(normalized, is_obfuscated, decoded)
    lengths = pc.utf8_length(normalized).to_numpy()
    stems = (
        pc.if_else(
            lengths >= length, pc.utf8_slice_codeunits(normalized, 0, length), None
        )
        for length in _STEM_LENGTHS
    )
    return [pc.binary_join_element_wise(normalized, " ", ""), *stems]


def learn_lexicons(examples: DataFrame, folds: int) -> list[Lexicon]:
    """Learn one lexicon per held-out fold, followed by one trained on all folds.

    ``examples`` is a size-bounded table of ``(text, label, fold)``. Out-of-fold features show how
    well a lexicon generalizes to unseen text.
    """
    min_odds = _MIN_LIFT * _baseline_odds(examples)
    candidates = _select_candidates(examples, folds, min_odds)
    terms = candidates["term"].combine_chunks()
    pos_counts, neg_counts, eligible = (
        _to_fold_matrix(candidates[name], folds)
        for name in ("inside", "outside", "eligible")
    )
    precisions = pos_counts / (pos_counts + neg_counts + 1) * eligible

    matches = map_texts(
        lambda texts: _top_candidate_indices(texts, terms), F.col("text"), "array<int>"
    )
    postings = (
        examples.filter("label = 1").select("fold", matches.alias("terms")).toArrow()
    )
    term_lists = postings["terms"].combine_chunks()
    text_ids = pc.list_parent_indices(term_lists).to_numpy()
    term_ids = term_lists.flatten().to_numpy()
    fold_ids = postings["fold"].to_numpy()[text_ids]

    def build_lexicon(holdout: int) -> Lexicon:
        selected = _greedy_set_cover(
            text_ids[fold_ids != holdout],
            term_ids[fold_ids != holdout],
            precisions[:, holdout],
        )
        return Lexicon(terms.take(selected), precisions[selected, holdout])

    return _score_word_forms(
        [build_lexicon(holdout) for holdout in range(folds + 1)], examples, min_odds
    )


def _score_word_forms(
    lexicons: list[Lexicon], examples: DataFrame, min_odds: float
) -> list[Lexicon]:
    """Return each lexicon with its scored word forms. Forms below ``min_odds`` get precision 0."""

    def extract_matching_words(vocabulary: pa.Array) -> list[pa.Array]:
        terms = terms_of(vocabulary)
        matches = np.any([lexicon.strengths(terms) for lexicon in lexicons], axis=0)
        return [pc.if_else(matches, terms[0], None)]

    folds = len(lexicons) - 1
    total_count = F.col("inside")[folds] + F.col("outside")[folds]
    counts = _count_term_occurrences(examples, folds, extract_matching_words)
    forms = counts.orderBy(total_count.desc(), "term").limit(_MAX_CANDIDATES).toArrow()
    words = forms["term"].combine_chunks()
    pos_counts, neg_counts = (
        _to_fold_matrix(forms[name], folds).T for name in ("inside", "outside")
    )
    precisions = (
        pos_counts
        / (pos_counts + neg_counts + 1)
        * (pos_counts >= min_odds * neg_counts)
    )
    return [
        lexicon.with_forms(words.filter(seen), form_precisions[seen])
        for lexicon, form_precisions, seen in zip(
            lexicons, precisions, pos_counts + neg_counts > 0
        )
    ]


def _to_fold_matrix(lists: pa.ChunkedArray, folds: int) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy(False).reshape(-1, folds + 1)


def _extract_term_occurrences(
    texts: pa.Array, extractor: TermExtractor = terms_of
) -> pa.ListArray:
    """Return each text's term occurrences, capped at ``_MAX_TERM_COUNT_PER_TEXT`` per term."""
    words = Words(texts)
    term_arrays = extractor(words.vocabulary)
    terms = pa.concat_arrays(term_arrays).dictionary_encode()
    codes = terms.indices.fill_null(-1).to_numpy().reshape(len(term_arrays), -1)
    codes = codes[:, words.codes]
    pairs, counts = np.unique(
        ((words.owners << 32) + codes)[codes >= 0], return_counts=True
    )
    pairs = np.repeat(pairs, np.minimum(counts, _MAX_TERM_COUNT_PER_TEXT))
    sizes = np.bincount(pairs >> 32, minlength=len(texts))
    return list_array(sizes, terms.dictionary.take(pairs & 0xFFFFFFFF))


def _baseline_odds(examples: DataFrame) -> float:
    """Estimate the prior odds that a word occurrence belongs to the positive class."""
    text_length = F.length("text") + 1
    sums = (
        F.zeroifnull(F.sum(F.when(F.col("label") == label, text_length)))
        for label in (1, 0)
    )
    pos_chars, neg_chars = examples.agg(*sums).first()
    return pos_chars / max(neg_chars, 1)


def _count_term_occurrences(
    examples: DataFrame, folds: int, extractor: TermExtractor
) -> DataFrame:
    """Count each term in the positive and negative classes, as ``(term, inside, outside)``.

    Each count array has one entry per held-out fold, followed by the total over all folds.
    """

    def count_per_split(label: int) -> Column:
        has_label = F.col("label") == label
        return F.array(
            *(
                F.count_if(has_label & (F.col("fold") != holdout))
                for holdout in range(folds + 1)
            )
        )

    terms = map_texts(
        lambda texts: _extract_term_occurrences(texts, extractor),
        F.col("text"),
        "array<string>",
    )
    return (
        examples.select("label", "fold", F.explode_outer(terms).alias("term"))
        .groupBy("term")
        .agg(count_per_split(1).alias("inside"), count_per_split(0).alias("outside"))
        .filter(F.isnotnull("term"))
    )


def _select_candidates(examples: DataFrame, folds: int, min_odds: float) -> pa.Table:
    """Return the top terms eligible in any training split, by descending positive-class count."""
    eligible = F.zip_with(
        "inside",
        "outside",
        lambda pos, neg: (pos > _MIN_GAIN) & (pos >= min_odds * (neg + 1)),
    )
    return (
        _count_term_occurrences(examples, folds, terms_of)
        .withColumn("eligible", eligible)
        .filter(F.array_contains("eligible", True))
        .orderBy(F.col("inside")[folds].desc(), F.length("term").desc(), "term")
        .limit(_MAX_CANDIDATES)
        .toArrow()
    )


def _top_candidate_indices(texts: pa.Array, candidates: pa.Array) -> pa.ListArray:
    """Map each text's term occurrences to ``candidates`` indices, keeping only the lowest ones."""
    occurrences = _extract_term_occurrences(texts)
    indices = pc.index_in(occurrences.flatten(), candidates).fill_null(-1).to_numpy()
    pairs = np.sort(
        ((pc.list_parent_indices(occurrences).to_numpy() << 32) + indices)[indices >= 0]
    )
    index_lists = list_array(
        np.bincount(pairs >> 32, minlength=len(texts)), pairs.astype(np.int32)
    )
    return pc.list_slice(index_lists, 0, _CANDIDATES_PER_TEXT)


def _greedy_set_cover(
    text_ids: np.ndarray, term_ids: np.ndarray, precisions: np.ndarray
) -> np.ndarray:
    """Repeatedly select the term with the highest precision-weighted count in uncovered texts."""
    (text_ids, term_ids), counts = np.unique(
        np.stack([text_ids, term_ids]), axis=1, return_counts=True
    )
    matches_needed = np.full(text_ids.max(initial=0) + 1, _MIN_MATCHES_TO_COVER)
    selected = []
    while len(term_ids):
        gains = (
            np.bincount(
                term_ids, np.minimum(counts, matches_needed[text_ids]), len(precisions)
            )
            * precisions
        )
        best_term = gains.argmax()
        if gains[best_term] < _MIN_GAIN:
            break
        selected.append(best_term)
        matches_needed[text_ids[term_ids == best_term]] -= counts[term_ids == best_term]
        remaining = (term_ids != best_term) & (matches_needed[text_ids] > 0)
        text_ids = text_ids[remaining]
        term_ids = term_ids[remaining]
        counts = counts[remaining]
    return np.array(selected, int)
