"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

The lexicon is learned from the labels, so no list of toxic words is hard-coded. ``FEATURES`` are
extracted in a single pass over all words of a text, and scoring requires no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.batches import map_texts, matrix_to_list_array
from barsmith.llm.columns import text_or_empty, unwrap, wrap
from barsmith.llm.lexicon import Lexicon, learn_lexicons, terms_of
from barsmith.llm.partitioning import bounded_sample
from barsmith.llm.words import WordShapes, Words
from barsmith.operators.keyed import first_per_key
from barsmith.session import cached
from barsmith.sources.scratch import materialize

SAMPLE_ROWS = 20_000
THRESHOLD = 0.7

FEATURES = (
    "lexicon_density",
    "lexicon_strength",
    "lexicon_strength_by_root_length",
    "distinct_lexicon_words",
    "second_person_density",
    "lexicon_words_near_second_person",
    "capitals_rate",
    "exclamation_rate",
    "punctuation_run_rate",
    "obfuscation_rate",
    "obfuscated_lexicon_words",
    "strongest_lexicon_word",
)

# Second-person pronouns and possessives in English, German, French and Spanish.
_SECOND_PERSON = """
    you your yours yourself yourselves you're u ur
    du dich dir dein deine ihr euch euer
    tu te toi ton ta tes vous votre vos
    tú ti tus usted ustedes vosotros
""".split()

_PROXIMITY_WINDOW = 4
_FOLDS = 4
_CALIBRATION_FOLD = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. ``stages`` maps features to a score, or is None if training was skipped."""

    lexicon: Lexicon
    stages: PipelineModel | None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that a document is toxic, based only on its text.

        Null text is treated as empty, and identical texts get the same score. Other columns pass
        through, but an existing ``score`` column is replaced. Empty input yields empty output.
        """
        return unwrap(self._scored(docs), score=F.col("score"))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return unwrap(self._scored(docs).filter(F.col("score") < threshold))

    def _scored(self, docs: DataFrame) -> DataFrame:
        if self.stages is None:
            return wrap(docs, score=F.lit(0.0))
        return self.stages.transform(
            wrap(docs, features=_features([self.lexicon], F.lit(0)))
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, trees: int = 12
) -> ToxicityModel:
    """Fit a model on at most ``sample_rows`` documents labelled in ``labels(doc_id, toxic)``.

    Null labels and ids are ignored, and a document is toxic if any of its labels is 1. Duplicate
    texts share a fold. One fold is held out for calibration. If the training folds lack either
    class, every text scores 0.
    """
    valid_labels = labels.dropna(subset=["doc_id", "toxic"])
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic") == 1).cast("double").alias("label")
    )
    labelled_docs = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(bounded_sample(doc_labels, sample_rows)), "doc_id"
    )
    examples = materialize(
        first_per_key(labelled_docs, ["doc_id"], [F.xxhash64("text")]).select(
            "doc_id", "text", "label", F.pmod(F.xxhash64("text"), _FOLDS).alias("fold")
        ),
        "toxicity-examples",
    )
    *out_of_fold_lexicons, lexicon = learn_lexicons(examples, _FOLDS)

    # Twelve features per example fit in one partition, and sorting makes training deterministic.
    features_df = examples.select(
        "doc_id", "label", "fold", _features(out_of_fold_lexicons, F.col("fold"))
    )
    with cached(features_df.repartition(1).sortWithinPartitions("doc_id")) as sorted_df:
        train_df = sorted_df.filter(F.col("fold") != _CALIBRATION_FOLD)
        if train_df.select("label").distinct().count() < 2:
            return ToxicityModel(lexicon, None)
        gbt_model = GBTClassifier(
            maxIter=trees,
            maxDepth=3,
            stepSize=0.3,
            maxBins=128,
            minInstancesPerNode=2,
            seed=0,
        ).fit(train_df)
        held_out_df = gbt_model.transform(
            sorted_df.filter(F.col("fold") == _CALIBRATION_FOLD)
        )
        calibrator = IsotonicRegression(
            featuresCol="probability", featureIndex=1, predictionCol="score"
        ).fit(_add_calibration_endpoints(held_out_df))
    return ToxicityModel(lexicon, PipelineModel([gbt_model, calibrator]))


def _add_calibration_endpoints(held_out_df: DataFrame) -> DataFrame:
    """Add (0, 0) and (1, 1) so the calibration curve spans [0, 1] even for a small fold."""
    label = F.col("id").cast("double")
    endpoints = held_out_df.sparkSession.range(2, numPartitions=1)
    return held_out_df.select("label", "probability").union(
        endpoints.select(label, array_to_vector(F.array(1 - label, label)))
    )


def _features(lexicons: list[Lexicon], lexicon_index: Column) -> Column:
    """Build the text's feature vector using the lexicon at ``lexicon_index``."""
    all_features = map_texts(
        lambda texts: matrix_to_list_array(dense_features(texts, lexicons)),
        text_or_empty(),
        "array<double>",
    )
    start = (lexicon_index * len(FEATURES) + 1).cast("int")
    return array_to_vector(F.slice(all_features, start, len(FEATURES))).alias(
        "features"
    )


def dense_features(texts: pa.Array, lexicons: list[Lexicon]) -> np.ndarray:
    """Return one row per text, concatenating the ``FEATURES`` computed with each lexicon."""
    words = Words(texts)
    shapes = WordShapes(words)
    terms = terms_of(words.vocabulary)
    word_counts = np.maximum(words.counts, 1)

    is_second_person = words.each(
        pc.is_in(terms[0], pa.array([f"{word} " for word in _SECOND_PERSON]))
    )
    near_second_person = is_second_person.copy()
    for distance in range(1, _PROXIMITY_WINDOW + 1):
        same_text = words.owners[distance:] == words.owners[:-distance]
        near_second_person[distance:] |= is_second_person[:-distance] & same_text
        near_second_person[:-distance] |= is_second_person[distance:] & same_text
    is_long = words.each(pc.greater(pc.utf8_length(words.vocabulary), 2))
    is_obfuscated = shapes.match(r"[aA][0@$*!#_]+[aA]")
    second_person_density, *style_rates = (
        words.total(mask) / word_counts
        for mask in (
            is_second_person,
            shapes.match(r"^[^a]*A[^a]*$") & is_long,
            shapes.match(r"[!?]"),
            shapes.match(r"[^aA0]{2}"),
            is_obfuscated,
        )
    )

    columns = []
    for lexicon in lexicons:
        strength = lexicon.strengths(terms)[words.codes]
        in_lexicon = strength > 0
        total_strength = words.total(strength)
        match_text_indices = (
            np.unique((words.owners[in_lexicon] << 32) + words.codes[in_lexicon]) >> 32
        )
        max_strength = np.zeros(len(texts))
        np.maximum.at(max_strength, words.owners[in_lexicon], strength[in_lexicon])
        columns += [
            words.total(in_lexicon) / word_counts,
            total_strength,
            total_strength / np.sqrt(word_counts),
            np.bincount(match_text_indices, minlength=len(texts)),
            second_person_density,
            words.total(in_lexicon & near_second_person),
            *style_rates,
            words.total(in_lexicon & is_obfuscated),
            max_strength,
        ]
    return np.column_stack(columns)
