"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderators label toxic documents, but seldom clean ones. Unlabelled text is a mixture of both, so
the negative risk is estimated as the risk on the mixture minus the toxic contribution. Overfitting
drives that estimate below zero, in which case training takes a gradient ascent step. See Kiryo et
al., "Positive-unlabeled learning with non-negative risk estimator" (2017).

Features are binary indicators for the words and stems (word prefixes) in a document. For each stem
they also encode how many distinct words share it, both as a count and relative to the document's
vocabulary. The latter separates abuse from a long text in which a few harmless words share a stem.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, log, when, xxhash64

from touchledger.llm.adam import Adam
from touchledger.llm.arrays import (
    lengths_to_bounds,
    parent_indices,
    run_start_indices,
    run_start_mask,
)
from touchledger.llm.corpus import repartition_if_small, text_bytes, select_id_and_text
from touchledger.llm.tasks import make_arrow_udf, iter_chunks, map_chunks
from touchledger.llm.words import Texts, to_bytes_list, byte_class, hash_vocabulary
from touchledger.plans.scratch import materialize, scratch_scope

THRESHOLD = 0.5

_WORD_BYTES = byte_class(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
)
_NON_WORD_PATTERN = re.compile(r"\W+")
_STEM_BYTES = (4, 5, 6, 7, 8)
# A stem yields one feature per level it reaches. Each level is the (minimum count, minimum
# fraction) of the text's distinct words that must start with the stem.
_LEVELS = ((1, 0), (2, 0), (3, 0), (1, 1 / 64), (2, 1 / 128))
_LEVEL_BITS = 3
_OVERSAMPLING_FACTOR = 2
_LOW_32_BITS_MASK = 0xFFFFFFFF
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TrainingSettings:
    """Sample size limits and hyperparameters for training.

    At most ``max_toxic`` confirmed and ``max_unlabelled`` unlabelled documents are sampled by id
    hash. Feature selection keeps the top ``max_features`` that are overrepresented in toxic
    documents with a G statistic of at least ``min_evidence``. ``sparsity`` is the L1 penalty.
    """

    max_toxic: int = 20_000
    max_unlabelled: int = 40_000
    max_features: int = 1024
    min_evidence: float = 10.0
    sparsity: float = 2e-4
    steps: int = 400
    learning_rate: float = 0.1


class SparseFeatureMatrix(NamedTuple):
    """A binary matrix in COO format: document ``rows[i]`` has feature ``columns[i]``."""

    count: int
    rows: np.ndarray
    columns: np.ndarray

    def margins(self, weights: np.ndarray, bias: float) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], self.count) + bias


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model on text only. ``features`` holds the sorted feature hashes."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` in [0, 1] and ``predicted`` (1 if score >= 0.5) per row.

        Null or blank text has no features and gets the baseline score. Identical texts get the
        same score regardless of id.
        """
        scored = select_id_and_text(docs).select(
            "doc_id", self._score(docs.sparkSession).alias("score")
        )
        return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Filter out rows predicted toxic, leaving the rest unchanged."""
        return repartition_if_small(docs).where(
            self._score(docs.sparkSession) < THRESHOLD
        )

    def _score(self, spark: SparkSession) -> Column:
        def predict_proba(texts: pa.Array) -> np.ndarray:
            batches = iter_chunks([pa.record_batch({"text": texts})])
            matrices = (
                _build_feature_matrix(batch["text"], self.features) for batch in batches
            )
            margins = [batch.margins(self.weights, self.bias) for batch in matrices]
            return _sigmoid(np.concatenate([np.zeros(0), *margins]))

        return make_arrow_udf(spark, predict_proba, "double")(text_bytes())


def train_toxicity_model(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    settings: TrainingSettings = TrainingSettings(),
) -> ToxicityModel:
    """Train on ``docs``, treating rows whose ``doc_id`` is in ``toxic_ids`` as positives.

    ``prior`` is the toxic fraction of all documents. The unlabelled sample is drawn from all of
    ``docs``. Rows with a null id are excluded, and texts are deduplicated. If there are no
    positives, the model scores every text near 0.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must be from 0 to 1")
    with scratch_scope(docs.sparkSession):
        sample = materialize(_sample_training_docs(docs, toxic_ids, settings))
        num_toxic, num_unlabelled = sample.agg(
            count_if("toxic"), count_if("unlabelled")
        ).first()
        if not num_toxic or not num_unlabelled:
            return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), _log_odds(0))
        features = _select_features(sample, num_toxic, num_unlabelled, settings)

        def encode(chunk: pa.RecordBatch) -> Sequence:
            matrix = _build_feature_matrix(chunk["text"], features)
            bounds = lengths_to_bounds(np.bincount(matrix.rows, minlength=matrix.count))
            feature_lists = pa.LargeListArray.from_arrays(bounds, matrix.columns)
            return chunk["toxic"], chunk["unlabelled"], feature_lists

        schema = "toxic boolean, unlabelled boolean, features array<int>"
        table = map_chunks(sample, encode, schema).toArrow()
    feature_lists = table["features"].combine_chunks()
    rows = parent_indices(lengths_to_bounds(feature_lists.value_lengths().to_numpy()))
    examples = SparseFeatureMatrix(len(table), rows, feature_lists.flatten().to_numpy())
    label_masks = table["toxic"].to_numpy(), table["unlabelled"].to_numpy()
    weights, bias = fit_non_negative_risk(
        examples, *label_masks, len(features), prior, settings
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def fit_non_negative_risk(
    examples: SparseFeatureMatrix,
    is_toxic: np.ndarray,
    is_unlabelled: np.ndarray,
    num_features: int,
    prior: float,
    settings: TrainingSettings,
) -> tuple[np.ndarray, float]:
    """Minimise ``prior * R(toxic as toxic) + max(0, R(unlabelled as clean) - prior * R(toxic as
    clean))`` under the logistic loss.

    Weights are kept non-negative so that no feature can offset a toxic one. The bias is capped so
    that a text with no features scores no higher than the prior.
    """
    positive_weights = prior * is_toxic / is_toxic.sum()
    negative_weights = is_unlabelled / is_unlabelled.sum() - positive_weights
    parameters = np.append(np.zeros(num_features), _log_odds(prior))
    weights = parameters[:-1]
    optimizer = Adam(parameters, settings.learning_rate, floor=1e-3)
    for _ in range(settings.steps):
        margins = examples.margins(weights, parameters[-1])
        probs = _sigmoid(margins)
        if negative_weights @ np.logaddexp(0, margins) >= 0:
            margin_grads = positive_weights * (probs - 1) + negative_weights * probs
        else:
            margin_grads = -negative_weights * probs
        weight_grads = np.bincount(
            examples.columns, margin_grads[examples.rows], num_features
        )
        optimizer.step(
            parameters, np.append(weight_grads + settings.sparsity, margin_grads.sum())
        )
        np.maximum(weights, 0, out=weights)
        parameters[-1] = min(parameters[-1], _log_odds(prior))
    return weights, float(parameters[-1])


def _sample_training_docs(
    docs: DataFrame, toxic_ids: DataFrame, settings: TrainingSettings
) -> DataFrame:
    """Sample distinct texts, each flagged as ``toxic``, ``unlabelled`` or both."""
    ids = docs.select(col("doc_id").cast("long")).dropna().distinct()
    confirmed_ids = ids.join(
        toxic_ids.select("doc_id").distinct(), "doc_id", "left_semi"
    )

    def sample_ids(among: DataFrame, size: int, label: str) -> DataFrame:
        # Take the ids with the lowest hashes. Prefilter much higher ones to avoid sorting them.
        id_hash = xxhash64("doc_id", lit(label))
        is_candidate = (
            id_hash
            < (_OVERSAMPLING_FACTOR * (size + 100) / (among.count() or 1) - 0.5)
            * 2.0**64
        )
        sampled = among.where(is_candidate).orderBy(id_hash, "doc_id").limit(size)
        return broadcast(sampled.withColumn(label, lit(True)))

    return (
        select_id_and_text(docs)
        .join(sample_ids(confirmed_ids, settings.max_toxic, "toxic"), "doc_id", "left")
        .join(sample_ids(ids, settings.max_unlabelled, "unlabelled"), "doc_id", "left")
        .where(col("toxic") | col("unlabelled"))
        .groupBy("text")
        .agg(*((F.count(label) > 0).alias(label) for label in ("toxic", "unlabelled")))
    )


def _select_features(
    sample: DataFrame, num_toxic: int, num_unlabelled: int, settings: TrainingSettings
) -> np.ndarray:
    """Return the sorted hashes of the features most overrepresented in toxic texts, by G-test."""

    def g_test_term(observed: Column, expected: Column) -> Column:
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(0)

    in_toxic = col("in_toxic")
    in_unlabelled = col("in_unlabelled")
    pooled_rate = (in_toxic + in_unlabelled) / (num_toxic + num_unlabelled)
    g_statistic = sum(
        g_test_term(observed, size * pooled_rate)
        + g_test_term(size - observed, size * (1 - pooled_rate))
        for observed, size in ((in_toxic, num_toxic), (in_unlabelled, num_unlabelled))
    )
    top_features = (
        map_chunks(
            sample,
            _count_features,
            "feature bigint, in_toxic bigint, in_unlabelled bigint",
        )
        .groupBy("feature")
        .agg(
            F.sum(in_toxic).alias("in_toxic"),
            F.sum(in_unlabelled).alias("in_unlabelled"),
        )
        .where(
            (in_toxic > num_toxic * pooled_rate)
            & (g_statistic >= settings.min_evidence)
        )
        .orderBy(g_statistic.desc(), "feature")
        .limit(settings.max_features)
    )
    return np.sort(np.array([row.feature for row in top_features.collect()], np.int64))


def _count_features(chunk: pa.RecordBatch) -> Sequence:
    """Return each observed feature with its document frequency in toxic and unlabelled texts."""
    features, matrix = _extract_features(chunk["text"])
    label_masks = (
        chunk[label].to_numpy(zero_copy_only=False) for label in ("toxic", "unlabelled")
    )
    columns_by_label = (matrix.columns[label[matrix.rows]] for label in label_masks)
    in_toxic, in_unlabelled = (
        np.bincount(columns, minlength=len(features)) for columns in columns_by_label
    )
    # Most stems only reach the first level. Drop zero counts to keep the aggregation small.
    is_present = in_toxic + in_unlabelled > 0
    return features[is_present], in_toxic[is_present], in_unlabelled[is_present]


def _extract_features(
    texts: pa.Array, among: np.ndarray | None = None
) -> tuple[np.ndarray, SparseFeatureMatrix]:
    """Return the feature hashes and the document-feature matrix for ``texts``.

    Words with no feature in ``among`` may be skipped. Each text index is packed into one integer
    with a word or term index, so that sorting groups duplicate pairs. A term is a word or a stem.
    """
    words = Texts.of(texts).lower_ascii().words(_WORD_BYTES)
    codes, vocabulary = words.encode()
    terms, terms_by_word = np.unique(
        _hash_words_and_stems(vocabulary), return_inverse=True
    )
    hashes = (terms[:, None] << _LEVEL_BITS) + np.arange(len(_LEVELS))
    is_selected = (
        np.ones(len(terms), bool)
        if among is None
        else np.isin(hashes, among).any(axis=1)
    )

    doc_words = np.sort(parent_indices(words.bounds) << 32 | codes)
    doc_words = doc_words[run_start_mask(doc_words)]
    thresholds = _compute_level_thresholds(
        np.bincount(doc_words >> 32, minlength=len(texts))
    )
    doc_words = doc_words[
        is_selected[terms_by_word].any(axis=1)[doc_words & _LOW_32_BITS_MASK]
    ]
    term_ids = terms_by_word[doc_words & _LOW_32_BITS_MASK]
    # A short word's missing stems fall back to its whole-word hash, which must count only once.
    term_mask = is_selected[term_ids] & (
        (term_ids != term_ids[:, :1]) | (np.arange(term_ids.shape[1]) == 0)
    )
    doc_terms = np.sort(
        ((doc_words & ~_LOW_32_BITS_MASK)[:, None] | term_ids)[term_mask]
    )
    run_starts = np.flatnonzero(run_start_mask(doc_terms))
    doc_terms, distinct_word_counts = doc_terms[run_starts], np.diff(
        run_starts, append=len(doc_terms)
    )
    pair_indices, levels = np.nonzero(
        distinct_word_counts[:, None] >= thresholds[doc_terms >> 32]
    )
    columns = (doc_terms[pair_indices] & _LOW_32_BITS_MASK) * len(_LEVELS) + levels
    return hashes.ravel(), SparseFeatureMatrix(
        len(texts), doc_terms[pair_indices] >> 32, columns
    )


def _compute_level_thresholds(distinct_word_counts: np.ndarray) -> np.ndarray:
    """Return the minimum number of distinct words that must share a stem, per text and level."""
    min_count, min_fraction = np.array(_LEVELS).T
    return np.maximum(
        min_count, np.ceil(distinct_word_counts[:, None] * min_fraction)
    ).astype(np.int32)


def _hash_words_and_stems(vocabulary: pa.Array) -> np.ndarray:
    """Return one row per word: the word's hash followed by its stem hashes."""
    normalized = list(map(_normalize_word, to_bytes_list(vocabulary)))
    column = pa.array(normalized, pa.large_binary())
    words = Texts.of(column)
    word_hashes = hash_vocabulary(column)
    padded = np.append(words.data, np.zeros(8, np.uint8))
    first_bytes = padded[words.bounds[:-1, None] + np.arange(8)].view("<u8")[:, 0]
    lengths = np.diff(words.bounds)
    stems = [
        np.where(
            lengths > n, (first_bytes << 64 - 8 * n) * _HASH_MULTIPLIER, word_hashes
        )
        for n in _STEM_BYTES
    ]
    return np.column_stack([word_hashes, *stems]).view(np.int64) >> _LEVEL_BITS


def _normalize_word(word: bytes) -> bytes:
    if word.isascii():
        return word
    return _NON_WORD_PATTERN.sub("", word.decode(errors="replace").lower()).encode()


def _build_feature_matrix(texts: pa.Array, features: np.ndarray) -> SparseFeatureMatrix:
    """Vectorize ``texts`` with one column per hash in ``features``, which must be sorted."""
    hashes, matrix = _extract_features(texts, among=features)
    entry_hashes = hashes[matrix.columns]
    is_known = np.isin(entry_hashes, features)
    return SparseFeatureMatrix(
        matrix.count,
        matrix.rows[is_known],
        np.searchsorted(features, entry_hashes[is_known]),
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _log_odds(probability: float) -> float:
    probability = min(max(probability, 1e-6), 1 - 1e-6)
    return math.log(probability / (1 - probability))
