"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes the session, the previous stage's output, and the table directory. All but the last
preserve the ``documents`` schema, including extra columns. Every stage processes full texts, returns
no rows for empty input, and handles null ids, ties and duplicate rows as its operator does.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from neuraltable.llm import bpe
from neuraltable.llm.mixing import assign_cyclic_weights, mix_sources
from neuraltable.llm.near_duplicates import drop_near_duplicates
from neuraltable.llm.queries import (
    SOURCE_WEIGHTS,
    default_vocabulary,
    read_corpus_table,
)
from neuraltable.llm.repeats import remove_duplicate_spans
from neuraltable.llm.toxicity import drop_toxic, fit_toxicity
from neuraltable.sources.scratch import checkpointed, staging


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on ``labels``. Keeps null and empty texts."""
    return drop_toxic(
        docs, fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the first per group. Texts with no words form one group."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50 or more words that occur in an earlier document. No rows are dropped."""
    return _recompute_char_counts(remove_duplicate_spans(docs, with_report=False))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample word blocks with source weights cycling through 5, 2 and 1. Drops empty texts.

    Each row is the part of a document within one sampled block, so ids may repeat.
    """
    return _recompute_char_counts(
        mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).documents()
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids (none for null text) and the SHA-256 of the decoded text."""
    return bpe.encode(docs, default_vocabulary(), with_decoded=True).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("mixing", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging intermediate results as Parquet in shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_steps, final_step = (step for _, step in STAGES)
    with staging(spark, "corpus") as stage:
        for step in cleaning_steps:
            docs = stage(step(spark, docs, sf_dir))
        return checkpointed(final_step(spark, docs, sf_dir))


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))
