"""Tests for the state that operators retain in Python workers and the data they send to the JVM."""

from __future__ import annotations

import gc

import pyarrow as pa

from tests.llm.support import documents, random_text
from touchledger.llm import tasks, toxicity
from touchledger.llm.packing import pack_documents
from touchledger.llm.queries import PACKING_TOKENIZER_FILE
from touchledger.llm.vocabularies import vocabulary_path
from touchledger.llm.word_tokens import WordTokenizer


def test_tokenizer_is_released_before_later_steps(spark):
    def count_live_tokenizers(ids: pa.Array) -> list[int]:
        return [sum(type(obj) is WordTokenizer for obj in gc.get_objects())] * len(ids)

    docs = documents(spark, [(1, random_text(1, 20))])
    pack_documents(docs, vocabulary_path(PACKING_TOKENIZER_FILE)).collect()
    # Idle workers are reused round-robin, so 64 tasks are enough to reach all of them.
    probe_df = spark.range(64, numPartitions=64)
    counts_df = probe_df.select(
        tasks.make_arrow_udf(spark, count_live_tokenizers, "int")("id")
    )
    assert {count for (count,) in counts_df.collect()} == {0}


def test_cached_value_is_built_once_per_step(spark):
    def count_uses(batches):
        for _ in range(3):
            tasks.get_or_build_for_step(list).append(None)
        yield ([len(tasks.get_or_build_for_step(list))],)

    for _ in range(2):
        assert (
            tasks.map_partitions(spark.range(1, numPartitions=1), count_uses, "n int")
            .first()
            .n
            == 3
        )


def test_emits_counts_only_for_observed_features():
    columns = {"text": [b"abcde", b"abcde", b"xy"], "toxic": [True, False, False]}
    _, *counts = toxicity._count_features(
        pa.record_batch(columns | {"unlabelled": [True] * 3})
    )
    # Expect two words and the stem "abcd", each at the two levels a single-word document reaches.
    assert sorted(zip(*counts, strict=True)) == [(0, 1)] * 2 + [(1, 2)] * 4
