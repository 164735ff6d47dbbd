"""Queries that run the corpus operators with production settings on a corpus directory.

The directory holds ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``, ``toxic``) and
``pages`` (``page_id``, ``url``, ``html``). Queries return digests instead of texts and token ids,
so that results are small and can be compared between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, sha2, size

from touchledger.llm.byte_bpe import decode_documents, encode_documents
from touchledger.llm.corpus import assign_fold, read_table
from touchledger.llm.exact_dedup import mark_exact_duplicates
from touchledger.llm.language_model import train_language_model
from touchledger.llm.packing import pack_documents
from touchledger.llm.simhash import simhash_components
from touchledger.llm.substring_dedup import remove_repeated_passages
from touchledger.llm.suffix_dedup import remove_repeated_bytes
from touchledger.llm.toxicity import ToxicityModel, train_toxicity_model
from touchledger.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from touchledger.llm.vocabularies import vocabulary_path

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"

# Crawl policy. Each rule has a verdict, a host (including its subdomains) and a path prefix.
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with byte-level BPE, then decode its token ids."""
    ranks_path = vocabulary_path(BYTE_RANKS_FILE, tokenizer_dir)
    encoded = encode_documents(read_table(spark, data_dir, "documents"), ranks_path)
    return decode_documents(encoded, ranks_path).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash_components(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and summarize the result per document."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the crawl policy."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with one of five folds held out."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity_model(spark, data_dir).score(docs)
    return scored.select(
        "doc_id", _is_toxicity_holdout().alias("held_out"), "score", "predicted"
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model. Negative labels are used only to estimate the class prior."""
    docs = read_table(spark, data_dir, "documents").where(~_is_toxicity_holdout())
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").dropna()
    labels = labels.where(~_is_toxicity_holdout())
    is_toxic = col("toxic").cast("int") == 1
    prior = labels.agg(avg(is_toxic.cast("double"))).first()[0] or 0.0
    return train_toxicity_model(docs, labels.where(is_toxic), prior)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability, holding one of seven folds out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold(7).eqNullSafe(2)
    model = train_language_model(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each piece."""
    tokenizer_path = vocabulary_path(PACKING_TOKENIZER_FILE, tokenizer_dir)
    return pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer_path, with_ids=False
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and mark the document to keep in each group."""
    return mark_exact_duplicates(read_table(spark, data_dir, "documents"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 400-byte substrings and summarize the result per document."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _is_toxicity_holdout() -> Column:
    return assign_fold(5).eqNullSafe(0)
