"""Score documents with a recurrent language model trained on the corpus itself.

Tokens are words, split on ASCII whitespace with A-Z lowercased, plus one end token per document.
The network predicts the most frequent words individually and all others as one rare-word class.
Within that class, a word's probability is proportional to its smoothed corpus count. The model is
therefore a proper distribution over every word seen, plus one outcome for unseen words, and it
grows with the corpus.

Training runs for a single epoch. Each task trains a replica of the network on its own partition,
and the weights are averaged after each of a few passes (McDonald et al., 2010).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from touchledger.llm.adam import Adam
from touchledger.llm.arrays import lengths_to_bounds, segment_sums
from touchledger.llm.corpus import select_id_and_text
from touchledger.llm.gru import END_TOKEN_ID, Gru
from touchledger.llm.tasks import (
    Batches,
    iter_chunks,
    batch_by_size,
    map_partitions,
    sum_over_partitions,
)
from touchledger.llm.words import Texts
from touchledger.plans.scratch import materialize

# Only words with a relative frequency of at least 1 / N are broadcast, so there are at most N.
MAX_BROADCAST_WORDS = 1 << 21
# Above this word length the threshold scales with length, capping the broadcast words at 32 MB.
_BYTES_PER_SHARE = 16

# Documents are hashed into 16 buckets, and each pass trains on one range of them. Replicas are
# averaged often early in training, while they still diverge, and less often later.
_PASS_BOUNDS = (0, 1, 3, 8, 16)
# Scoring builds a hash table of the broadcast words per chunk, so use large chunks.
_SCORE_CHUNK_BYTES = 9 << 20
_TOKENS_PER_BATCH = 3 << 20


@dataclass(frozen=True)
class Settings:
    """Network and training hyperparameters.

    The top ``network_words`` words are predicted individually, grouped into ``classes`` classes.
    ``width`` is the hidden state size, and backpropagation is truncated to ``window`` tokens.
    """

    network_words: int = 2048
    classes: int = 32
    width: int = 16
    window: int = 16
    learning_rate: float = 0.02


class _TokenizedChunk(NamedTuple):
    """Network token ids and per-document statistics for a chunk of documents."""

    ids: np.ndarray
    doc_id: pa.Array
    n_tokens: np.ndarray
    n_listed: np.ndarray
    listed_logs: np.ndarray
    rare_logs: np.ndarray
    unlisted: pa.Array


@dataclass(frozen=True)
class _Vocabulary:
    """Frequent words by descending count. The first ``in_network`` have token ids from 1."""

    words: pa.Array
    counts: np.ndarray
    in_network: int
    rare_mass: int

    def ids(self, chunk: pa.RecordBatch) -> np.ndarray:
        words, bounds = _split_words(chunk)
        return self._network_ids(
            _lookup_word_ids(words, self.words[: self.in_network]), bounds
        )

    def describe(self, chunk: pa.RecordBatch) -> _TokenizedChunk:
        words, bounds = _split_words(chunk)
        word_ids = _lookup_word_ids(words, self.words)
        log_counts = np.log10(np.append(self.counts, 0) + 1.0)[word_ids]
        rare_log_probs = (log_counts - math.log10(self.rare_mass)) * (
            word_ids >= self.in_network
        )
        missing = np.flatnonzero(word_ids == len(self.words))
        missing_bounds = np.searchsorted(missing, bounds)
        return _TokenizedChunk(
            self._network_ids(word_ids, bounds),
            chunk["doc_id"],
            np.diff(bounds) + 1,
            np.diff(bounds - missing_bounds),
            segment_sums(log_counts, bounds),
            segment_sums(rare_log_probs, bounds),
            pa.LargeListArray.from_arrays(missing_bounds, words.take(missing)),
        )

    def _network_ids(self, word_ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        ids = (np.minimum(word_ids, self.in_network) + 1).astype(np.int16)
        return np.insert(ids, bounds[1:], END_TOKEN_ID)


def _split_words(chunk: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    words = Texts.of(chunk["text"]).lower_ascii().words()
    return words.to_arrow(), words.bounds


def _lookup_word_ids(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    return pc.index_in(words, vocabulary).fill_null(len(vocabulary)).to_numpy()


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``word_counts`` stays a distributed table of ``word`` and ``count``."""

    word_counts: DataFrame
    documents: int
    tokens: int
    distinct_tokens: int
    lexicon: Broadcast
    network: Gru
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` per row.

        ``score`` is the model's log10 probability of the whole text, and ``base_score`` is the same
        under a unigram model with add-one smoothing. ``n_known`` counts the tokens seen in
        training. A null or blank text contains only the end token. Rows are scored independently,
        regardless of their ids.
        """
        partial_scores = map_partitions(
            select_id_and_text(docs),
            partial(_score_partition, self.lexicon, self.network, self.weights),
            "doc_id bigint, n_tokens bigint, n_listed bigint, listed_logs double, "
            "score double, unlisted array<binary>",
        )
        scored = materialize(
            partial_scores.withColumn("row_no", monotonically_increasing_id())
        )
        # Words too rare to broadcast were scored as unseen, so join in their actual counts.
        corrections = (
            scored.select("row_no", explode("unlisted").alias("word"))
            .join(self.word_counts.hint("shuffle_hash"), "word")
            .groupBy("row_no")
            .agg(
                count("*").alias("found"), F.sum(log10(col("count") + 1)).alias("logs")
            )
        )
        smoothed_total = self.tokens + self.distinct_tokens + 1
        log_count_sum = (
            col("listed_logs") + col("logs") + math.log10(self.documents + 1)
        )
        return (
            scored.join(corrections, "row_no", "left")
            .fillna({"found": 0, "logs": 0.0})
            .select(
                "doc_id",
                "n_tokens",
                (col("n_listed") + col("found") + int(self.documents > 0)).alias(
                    "n_known"
                ),
                (log_count_sum - col("n_tokens") * math.log10(smoothed_total)).alias(
                    "base_score"
                ),
                (col("score") + col("logs")).alias("score"),
            )
        )


def train_language_model(
    docs: DataFrame,
    settings: Settings = Settings(),
    broadcast_words: int = MAX_BROADCAST_WORDS,
) -> LanguageModel:
    """Count words and train the network on all rows. Empty input gives an untrained model."""
    if not 0 <= settings.network_words < np.iinfo(np.int16).max:
        raise ValueError("network_words must be from 0 to 32766")
    texts = select_id_and_text(docs)
    partial_counts = map_partitions(texts, _count_words, "word binary, count bigint")
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_distinct, n_words = word_counts.agg(
        count("*"), coalesce(F.sum("count"), lit(0))
    ).first()
    n_docs = docs.count()

    size_factor = greatest(octet_length("word") / _BYTES_PER_SHARE, lit(1))
    frequent = word_counts.where(
        col("count") >= size_factor * (n_words / broadcast_words)
    ).toArrow()
    frequent = frequent.sort_by([("count", "descending"), ("word", "ascending")])
    counts = frequent["count"].to_numpy()
    smoothed = counts[: settings.network_words] + 1
    rare_mass = n_words + n_distinct + 1 - int(smoothed.sum())
    frequent_words = frequent["word"].cast(pa.large_binary()).combine_chunks()
    lexicon = docs.sparkSession.sparkContext.broadcast(
        _Vocabulary(frequent_words, counts, len(smoothed), rare_mass)
    )

    token_counts = np.concatenate([[n_docs + 1], smoothed, [rare_mass]])
    network = Gru(_compute_class_bounds(token_counts, settings.classes), settings.width)
    weights = network.initial_weights(token_counts)
    bucket = pmod(xxhash64("doc_id"), lit(_PASS_BOUNDS[-1]))
    for first, end in pairwise(_PASS_BOUNDS):
        train_fn = partial(_train_partition, lexicon, network, weights, settings)
        pass_texts = texts.where(bucket.between(first, end - 1))
        total = sum_over_partitions(pass_texts, train_fn, weights.size + 1)
        weights = (weights + total[:-1] / max(total[-1], 1)).astype(np.float32)
    n_tokens = n_words + n_docs
    distinct_tokens = n_distinct + (n_docs > 0)
    return LanguageModel(
        word_counts, n_docs, n_tokens, distinct_tokens, lexicon, network, weights
    )


def _compute_class_bounds(counts: np.ndarray, n_classes: int) -> np.ndarray:
    """Split tokens into classes of equal total sqrt(count), so frequent words get small classes."""
    cumulative = np.cumsum(np.sqrt(counts[:-1]))
    splits = (
        np.searchsorted(cumulative, np.linspace(0, cumulative[-1], n_classes)[1:-1]) + 1
    )
    return np.unique([0, *splits, len(counts) - 1, len(counts)])


def _count_words(batches: Batches) -> Iterator[Sequence]:
    for parts in batch_by_size(
        (_split_words(chunk)[0] for chunk in iter_chunks(batches)),
        len,
        _TOKENS_PER_BATCH,
    ):
        yield pc.value_counts(pa.chunked_array(parts)).flatten()


def _train_partition(
    lexicon: Broadcast,
    network: Gru,
    start: np.ndarray,
    settings: Settings,
    batches: Batches,
) -> np.ndarray:
    """Train on a partition; return the weight delta scaled by the token count, then that count."""
    weights, n_tokens = start.copy(), 0
    optimizer = Adam(weights, settings.learning_rate, floor=1e-4)
    encoded = map(lexicon.value.ids, iter_chunks(batches))
    for parts in batch_by_size(encoded, len, _TOKENS_PER_BATCH):
        tokens = np.concatenate(parts)
        network.train(weights, tokens, settings.window, optimizer)
        n_tokens += len(tokens)
    return np.append((weights - start).astype(float), 1) * n_tokens


def _score_partition(
    lexicon: Broadcast, network: Gru, weights: np.ndarray, batches: Batches
) -> Iterator[Sequence]:
    tokenized = map(lexicon.value.describe, iter_chunks(batches, _SCORE_CHUNK_BYTES))
    for parts in batch_by_size(
        tokenized, lambda part: len(part.ids), _TOKENS_PER_BATCH
    ):
        tokens = np.concatenate([part.ids for part in parts])
        bounds = lengths_to_bounds(np.concatenate([part.n_tokens for part in parts]))
        log_probs = network.log_likelihoods(weights, tokens, bounds) / math.log(10)
        for part in parts:
            score = log_probs[: len(part.doc_id)] + part.rare_logs
            log_probs = log_probs[len(part.doc_id) :]
            yield part.doc_id, part.n_tokens, part.n_listed, part.listed_logs, score, part.unlisted
