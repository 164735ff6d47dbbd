"""Tests for the toxicity classifier. All insults are fictional."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import documents, edge_case_documents, random_text
from tests.support import assert_same_rows
from touchledger.llm.queries import toxicity_scores
from touchledger.llm.toxicity import (
    SparseFeatureMatrix,
    TrainingSettings,
    fit_non_negative_risk,
    train_toxicity_model,
)

INSULTS = ("grumbleton", "snarfwit", "blörk")


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def model(spark):
    """Train on a corpus where every fifth document is toxic but only a third of those are labelled."""
    rows = [
        (n, random_text(n, 60) + f" {INSULTS[n // 15 % 3]}" * (n % 5 == 0))
        for n in range(10, 1510)
    ]
    docs = documents(spark, [*rows, (1, None), (None, "no id"), rows[0]])
    return train_toxicity_model(docs, docs.where("doc_id % 15 = 0"), prior=0.2)


def test_detects_insults_regardless_of_position_case_and_punctuation(spark, model):
    texts = [
        random_text(1, 80_000) + " Snarfwit!",
        "“BLÖRK”",
        "you GRUMBLETON, you",
        random_text(1, 80_000),
    ]
    scored_rows = (
        model.score(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [row.predicted for row in scored_rows] == [1, 1, 1, 0]


def test_shared_stem_flags_short_documents_but_not_long_ones(spark):
    def make_row_with_stem(n: int, num_words: int) -> tuple[int, str]:
        return n, f"grumble{n}a {random_text(n, num_words)} grumble{n}b"

    rows = [(n, random_text(n, 60)) for n in range(600)]
    rows += [make_row_with_stem(n, 60 if n < 700 else 1500) for n in range(600, 800)]
    docs = documents(spark, rows)
    model = train_toxicity_model(
        docs, docs.where("doc_id BETWEEN 600 AND 649"), prior=0.125
    )
    scored_df = model.score(
        documents(spark, [make_row_with_stem(900, 50), make_row_with_stem(901, 2000)])
    )
    assert [row.predicted for row in scored_df.orderBy("doc_id").collect()] == [1, 0]


def test_edge_case_documents_are_non_toxic_and_retained(spark, model):
    docs = documents(spark, [*edge_case_documents(), (6, "snarfwit")])
    scored_rows = model.score(docs).collect()
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert [row.predicted for row in scored_rows] == [0] * len(
        edge_case_documents()
    ) + [1]
    assert model.drop_toxic(docs).collect() == docs.collect()[:-1]


def test_predicts_non_toxic_without_positive_labels(spark):
    docs = documents(spark, [(1, "snarfwit"), (2, None)])
    empty_df = documents(spark, [])
    for corpus in (docs, empty_df):
        untrained_model = train_toxicity_model(corpus, empty_df, prior=0.0)
        assert [row.predicted for row in untrained_model.score(docs).collect()] == [
            0,
            0,
        ]
        assert untrained_model.score(empty_df).collect() == []


def test_negative_class_risk_is_clamped_at_zero():
    # Each labelled positive has a unique feature, so the unclamped risk estimate is unbounded below.
    is_toxic = np.arange(100) < 20
    features = SparseFeatureMatrix(100, np.arange(20), np.arange(20))
    weights, bias = fit_non_negative_risk(
        features, is_toxic, ~is_toxic, 20, 0.3, TrainingSettings()
    )
    losses = np.logaddexp(0, features.margins(weights, bias))
    assert losses[~is_toxic].mean() - 0.3 * losses[is_toxic].mean() == pytest.approx(
        0, abs=0.05
    )


@pytest.mark.parametrize(("corpus", "least_recall"), [("sf0.01", 0.6), ("sf0.1", 0.9)])
def test_held_out_recall_and_precision_meet_thresholds(
    spark, test_data, corpus, least_recall
):
    labels = pq.read_table(test_data / corpus / "labels.parquet").to_pylist()
    label_by_id = {row["doc_id"]: row["toxic"] for row in labels}
    scored_rows = toxicity_scores(spark, str(test_data / corpus)).collect()
    assert all(row.held_out == held_out(row.doc_id) for row in scored_rows)
    outcomes = [
        (label_by_id[r.doc_id], r.predicted)
        for r in scored_rows
        if r.held_out and r.doc_id in label_by_id
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives >= least_recall * (true_positives + outcomes.count((1, 0)))
    assert true_positives >= 0.9 * (true_positives + outcomes.count((0, 1)))


def test_held_out_labels_do_not_leak_into_training(spark, test_data, tmp_path):
    corpus_dir = test_data / "sf0.01"
    labels = pq.read_table(corpus_dir / "labels.parquet").to_pylist()
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ held_out(row["doc_id"])} for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(corpus_dir / "documents.parquet")
    results = (
        toxicity_scores(spark, str(data_dir)).collect()
        for data_dir in (corpus_dir, tmp_path)
    )
    assert_same_rows(*results, rel=1e-9)
