"""Corpus pipeline tests. The toxic term used here is made up."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import documents, edge_case_documents, random_text
from touchledger.plans.scratch import materialize

PASSAGE = random_text(-1, 120)
CLEAN = [(n, random_text(n, 150)) for n in range(100, 400)]
TOXIC = [
    (n, f"{random_text(n, 70)} snarfwit {random_text(-n, 70)}") for n in range(400, 460)
]
PLANTED_DUPLICATES = [
    (500, random_text(500, 200)),
    (501, random_text(500, 200).replace("w", "W")),
    (510, random_text(510, 4000)),
    (511, random_text(510, 4000) + " more"),
    (520, f"{random_text(520, 300)} ({PASSAGE}) {random_text(521, 300)}"),
    (522, f"{random_text(522, 300)} [{PASSAGE}] {random_text(523, 300)}"),
]


def write_corpus(data_dir, rows, labels) -> str:
    for table_name, value_col, table_rows in (
        ("documents", "text", rows),
        ("labels", "toxic", labels),
    ):
        value_type = pa.string() if value_col == "text" else pa.int32()
        records = [{"doc_id": doc_id, value_col: value} for doc_id, value in table_rows]
        table = pa.Table.from_pylist(
            records, pa.schema({"doc_id": pa.int64(), value_col: value_type})
        )
        pq.write_table(table, data_dir / f"{table_name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def corpus(tmp_path_factory) -> str:
    labels = [(doc_id, int(doc_id >= 400)) for doc_id, _ in (CLEAN + TOXIC)[::2]] + [
        (None, 1),
        (101, None),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), CLEAN + TOXIC + PLANTED_DUPLICATES, labels
    )


def test_each_stage_affects_only_expected_documents(spark, corpus):
    docs, affected_ids_by_stage = (
        documents(spark, CLEAN + TOXIC + PLANTED_DUPLICATES),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs, corpus))
        assert result_df.dtypes == docs.dtypes
        affected_ids_by_stage[name] = {
            row.doc_id for row in set(docs.collect()) - set(result_df.collect())
        }
        docs = result_df
    assert affected_ids_by_stage == {
        "toxicity": {doc_id for doc_id, _ in TOXIC},
        "exact_dedup": {500},
        "simhash_near_dedup": {511},
        "suffix_array_dedup": {520, 522},
    }
    assert (
        docs.where("doc_id = 520").first().text
        == f"{random_text(520, 300)} () {random_text(521, 300)}"
    )


def test_removes_duplicate_passage_meeting_only_word_threshold(spark, corpus):
    passage = random_text(1, 50)
    short_passage = random_text(2, 49)
    assert len(passage.encode()) < 400
    unchanged_texts = {3: f"e {short_passage} f", 4: f"g {short_passage} h"}
    docs = documents(
        spark,
        [(1, f"a {passage} b"), (2, f"c\n{passage}\nd"), *unchanged_texts.items()],
    )
    result_df = corpus_pipeline.cut_repeats(spark, docs, corpus)
    assert (
        dict(result_df["doc_id", "text"].collect())
        == {1: "a  b", 2: "c\n\nd"} | unchanged_texts
    )


def test_run_packs_exactly_the_retained_documents(spark, corpus):
    pieces = corpus_pipeline.run(spark, corpus).collect()
    assert {piece.doc_id for piece in pieces} == {doc_id for doc_id, _ in CLEAN} | {
        501,
        510,
        520,
        522,
    }
    assert all(len(piece.token_ids) == 4 * piece.length for piece in pieces)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases(spark, corpus, name, stage):
    doc_ids = {
        row.doc_id
        for row in stage(
            spark, documents(spark, edge_case_documents()), corpus
        ).collect()
    }
    assert {None, 7, 8, 9} <= doc_ids


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).collect() == []
