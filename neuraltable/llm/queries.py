"""Queries that run each corpus operator with production settings, as ``query(spark, folder)``.

The folder contains these Parquet tables:

- ``documents(doc_id, text, lang, source, n_chars)``, and ``labels(doc_id, quality, toxic)``
- ``pages(page_id, url, html)``
- ``embeddings(vec_id, embedding)``
- ``conversations(conv_id, turn, role, text)``

Where an operator returns text or token ids, its query returns their digests.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)

from neuraltable.llm import bpe
from neuraltable.llm.chat_template import extract_spans, parse_turns
from neuraltable.llm.encoders import Encoder
from neuraltable.llm.filter_audit import audit_filters, standard_filters
from neuraltable.llm.licenses import fit_license_model, scan_licenses
from neuraltable.llm.mixing import assign_cyclic_weights, mix_sources
from neuraltable.llm.near_duplicates import near_duplicate_classes
from neuraltable.llm.neighbours import build_index
from neuraltable.llm.quality import evaluate_quality
from neuraltable.llm.repeats import remove_duplicate_spans
from neuraltable.llm.reply_trees import format_conversations
from neuraltable.llm.token_alignment import align_tokens, score_links
from neuraltable.llm.token_files import (
    TokenFileLayout,
    read_token_documents,
    write_token_files,
)
from neuraltable.llm.toxicity import fit_toxicity
from neuraltable.llm.warc import read_archives, resolve_revisits, write_archives
from neuraltable.llm.words import normalize_whitespace
from neuraltable.sources.files import require_path
from neuraltable.sources.scratch import checkpointed, temporary_folder
from neuraltable.sources.tables import table_path

# Vocabulary file names, relative to ``TOKENIZER_DIR``.
RANK_FILE = "byte_bpe_50k.tiktoken"
BYTE_FILE = "byte_bpe_50k.json"
WORD_FILE = "word_bpe_49k.json"
PIECE_FILE = "piece_bpe_32k.model"

EOS_TOKEN_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)
N_NEIGHBOURS, QUERY_EVERY = 20, 20


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet, including any extra columns."""
    return spark.read.parquet(
        require_path(spark, table_path(folder, name), f"Table {name}")
    )


def tokenizer_file(name: str, tokenizer_folder: str | None = None) -> Path:
    """Return the path to a vocabulary file. The folder defaults to ``TOKENIZER_DIR``."""
    folder = tokenizer_folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder) / name


def default_vocabulary(tokenizer_folder: str | None = None) -> bpe.Vocabulary:
    """Load the 50,000-token byte-level vocabulary."""
    return bpe.Vocabulary.from_rank_file(tokenizer_file(RANK_FILE, tokenizer_folder))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format each conversation, then hash the turns and loss-span text parsed from the result."""
    parsed = format_conversations(turns).select(
        col("tree_id").alias("conv_id"),
        "formatted",
        parse_turns("formatted").alias("turns"),
        array_join(extract_spans("formatted", "loss_spans"), "").alias("trained"),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        _sha256(array_join(lines, "")).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        _sha256("trained").alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster, its link count, and whether it is kept."""
    clusters = near_duplicate_classes(read_corpus_table(spark, folder, "documents"))
    return clusters.selectExpr(
        "doc_id", "class_id", "n_links", "doc_id = class_id AS kept"
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licence families declared in each document."""
    docs = read_corpus_table(spark, folder, "documents")
    return scan_licenses(docs, fit_license_model(docs))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, holding out 20% of the labels from training."""
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(docs, labels.where(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and read their records back."""
    with temporary_folder(spark, "warc") as temp_dir:
        write_archives(
            read_corpus_table(spark, folder, "pages"), f"{temp_dir}/archives"
        )
        return resolve_revisits(read_archives(spark, f"{temp_dir}/archives")).drop(
            "url"
        )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document with BPE, returning its token count and digests."""
    docs = read_corpus_table(spark, folder, "documents")
    return bpe.encode(docs, default_vocabulary(), with_decoded=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("token_ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256("decoded").alias("decoded_sha256"),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each document's quality measures against the limits for its language and source."""
    return evaluate_quality(read_corpus_table(spark, folder, "documents"))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word spans that occur in earlier documents and hash the remaining text."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    text_digest = _sha256(normalize_whitespace("text")).alias("kept_sha256")
    return remove_duplicate_spans(docs).select(
        "doc_id", "n_words", "n_removed", text_digest
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth vector, calibrated to a recall of 0.95."""
    index = build_index(read_corpus_table(spark, folder, "embeddings"))
    queries = index.rows.where(col("vec_id") % QUERY_EVERY == 0)
    return index.search(
        queries, N_NEIGHBOURS, index.least_chance(queries, N_NEIGHBOURS)
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's contribution to a mix with cyclic source weights of 5, 2 and 1."""
    docs = read_corpus_table(spark, folder, "documents")
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).report()


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write and read back token files, returning each document's location and token checksum."""
    docs = read_corpus_table(spark, folder, "documents")
    encoder = Encoder.from_json(tokenizer_file(WORD_FILE), by_words=True)
    with temporary_folder(spark, "tokens") as temp_dir:
        write_token_files(
            docs, f"{temp_dir}/files", encoder, TokenFileLayout(EOS_TOKEN_ID)
        )
        token_docs = read_token_documents(spark, f"{temp_dir}/files", packed=True)
        return checkpointed(
            token_docs.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
        )


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align each document's byte-level tokens with its SentencePiece tokens."""
    byte_encoder = Encoder.from_json(
        tokenizer_file(BYTE_FILE), by_words=True, plain_specials=True
    )
    piece_encoder = Encoder.from_sentencepiece(
        tokenizer_file(PIECE_FILE), by_words=True
    )
    aligned = align_tokens(
        read_corpus_table(spark, folder, "documents"),
        byte_encoder,
        piece_encoder,
        with_text=True,
    )
    digest = when(col("n_groups") > 0, _sha256("groups")).otherwise("")
    scored = score_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return scored.select(*scored.drop("groups_sha256").columns, "groups_sha256")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Report what each of the five filters removes per language, for every filter order."""
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    return audit_filters(docs, labels, standard_filters()).steps()


def _sha256(content: Column | str) -> Column:
    return sha2(content, 256)
