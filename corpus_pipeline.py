"""Clean and deduplicate raw documents, then pack them into training sequences.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. All stages
except the last preserve the input schema. Null text is treated as an empty string, rows with a null
ID are processed like any other document, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from touchledger.llm.corpus import read_table
from touchledger.llm.exact_dedup import drop_exact_duplicates
from touchledger.llm.packing import pack_documents
from touchledger.llm.queries import PACKING_TOKENIZER_FILE, toxicity_model
from touchledger.llm.simhash import drop_near_duplicates
from touchledger.llm.suffix_dedup import strip_repeated_spans
from touchledger.llm.vocabularies import vocabulary_path
from touchledger.plans.scratch import RollingTable
from touchledger.session import session_builder


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows flagged by the corpus's toxicity model. Blank texts and duplicates are kept."""
    return toxicity_model(spark, data_dir).drop_toxic(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest ID."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the row with the smallest ID in each cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove all remaining duplicate spans of at least 400 bytes or 50 words, keeping every row."""
    return strip_repeated_spans(docs, window=400, passage_words=50)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return the pieces with their token IDs."""
    return pack_documents(docs, vocabulary_path(PACKING_TOKENIZER_FILE), capacity=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing to Parquet between stages."""
    docs = read_table(spark, data_dir, "documents")
    staging_table = RollingTable()
    *cleaning_stages, (_, last_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = staging_table.store(stage(spark, docs, data_dir))
    return last_stage(spark, docs, data_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into sequences."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(session_builder().getOrCreate(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
