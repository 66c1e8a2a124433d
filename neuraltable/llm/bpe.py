"""Byte-level BPE: encode texts of any length in overlapping chunks, and decode token ids.

Long texts are split into overlapping chunks, which tasks pre-tokenise independently. Adjacent
chunks are stitched at a seam: the first pre-token boundary in their overlap that both agree on. The
segments between seams contain only whole pre-tokens, so they can be encoded in parallel and their
ids concatenated. If a pre-token spans an entire overlap, there is no seam and the two chunks are
merged. A text that fits in one chunk is encoded without a shuffle.
"""

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_min,
    arrow_udf,
    coalesce,
    collect_list,
    count,
    explode,
    first,
    flatten,
    lag,
    lead,
    lit,
    md5,
    octet_length,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
)
from pyspark.sql.types import StructType

from neuraltable.llm.pretokens import (
    CONTEXT_CHARS,
    SPACE,
    character_classes,
    pretoken_starts,
    to_code_points,
)
from neuraltable.llm.words import flatten_to_bytes, text_slices

# Pre-tokens are deduplicated within each slice of this size before BPE merges are applied.
SLICE_BYTES = 2**20

# Delimits pre-tokens encoded in one call. Safe because no pre-token has both a letter and a digit.
_SEPARATOR = "a0"


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by token id (also the merge rank), and the character classes."""

    tokens: pa.Array
    classes: np.ndarray

    @classmethod
    def from_rank_file(cls, path: str | Path) -> "Vocabulary":
        """Load a local file with one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        tokens = pa.array(map(by_rank.get, range(max(by_rank) + 1)), pa.large_binary())
        return cls(tokens, character_classes())


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 32_768,
    overlap: int = 256,
    with_decoded: bool = False,
) -> DataFrame:
    """Encode each row's ``text`` and return its ``doc_id`` and ``token_ids``, matching tiktoken.

    No special tokens are used, and null or empty texts produce no tokens. Duplicate rows and null
    ids are preserved. Other columns are ignored, and empty input produces no rows.
    ``with_decoded`` adds the decoded bytes as a ``decoded`` column, avoiding the extra Python round
    trip of a separate ``decode`` call.
    """
    if not 0 < overlap <= chunk_chars or chunk_chars <= CONTEXT_CHARS:
        raise ValueError(
            f"Chunks must hold their overlap and more than {CONTEXT_CHARS} characters"
        )
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    is_long = octet_length("text") > chunk_chars
    chunks = _split_into_chunks(texts.where(is_long), chunk_chars, overlap)
    segments = _stitch_chunks(chunks, vocabulary.classes, chunk_chars, overlap)
    long_docs = (
        _encode_text_column(
            segments.repartition("doc_id", "digest", "stretch"), vocabulary
        )
        .groupBy("doc_id", "digest", "copies")
        .agg(flatten(_collect_ordered("stretch", "token_ids")).alias("token_ids"))
        .withColumn("copy", explode(sequence(lit(1), "copies")))
    )
    decoded_columns = [decode("token_ids", vocabulary)] if with_decoded else []
    short_docs = _encode_text_column(texts.where(~is_long), vocabulary, with_decoded)
    return short_docs.union(long_docs.select("doc_id", "token_ids", *decoded_columns))


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. A partial token sequence may not decode to valid UTF-8.

    Returns null for a null list. Raises if an id is null or not in the vocabulary.
    """
    tokens = vocabulary.tokens

    @arrow_udf("binary")
    def decode_tokens(id_lists: pa.Array) -> pa.Array:
        return _decode_token_ids(id_lists, tokens)

    return decode_tokens(token_ids)


def _decode_token_ids(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    def decode_row(ids: pa.ListScalar) -> bytes | None:
        if not ids.is_valid:
            return None
        token_bytes = tokens.take(ids.values)
        if token_bytes.null_count:
            raise ValueError("A token id is null or not in the vocabulary")
        return token_bytes.buffers()[-1][: token_bytes.total_values_length].to_pybytes()

    return pa.array(map(decode_row, id_lists), pa.binary(), size=len(id_lists))


def _split_into_chunks(texts: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Split each distinct row into numbered, overlapping chunks distributed across tasks."""

    def chunk_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            chunks = (
                (
                    row_index,
                    start // chunk_chars,
                    text[start : start + chunk_chars + overlap],
                )
                for row_index, text in enumerate(batch["text"].to_pylist())
                for start in range(0, len(text), chunk_chars)
            )
            row_indices, chunk_indices, contents = map(pa.array, zip(*chunks))
            keys = batch.drop_columns("text").take(row_indices)
            yield keys.append_column("text", contents).append_column(
                "chunk", chunk_indices
            )

    keyed = texts.select("doc_id", md5("text").alias("digest"), "text")
    return (
        keyed.mapInArrow(chunk_texts, StructType([*keyed.schema]).add("chunk", "long"))
        .groupBy("doc_id", "digest", "chunk")
        .agg(first("text").alias("text"), count("*").alias("copies"))
    )


def _stitch_chunks(
    chunks: DataFrame, classes: np.ndarray, chunk_chars: int, overlap: int
) -> DataFrame:
    """Reassemble chunks into numbered segments, split at shared pre-token boundaries."""

    @arrow_udf("array<int>")
    def find_overlap_boundaries(texts: pa.Array) -> pa.Array:
        def find_chunk_boundaries(text: pa.StringScalar) -> np.ndarray:
            chars = to_code_points(text.as_buffer().to_pybytes())
            starts = pretoken_starts(chars, np.array([0, len(chars)]), classes)[1:]
            # Trailing whitespace is pre-tokenised differently, so a segment must not end with it.
            is_safe = (starts <= len(chars) - CONTEXT_CHARS) & (
                classes[chars[starts - 1]] != SPACE
            )
            return starts[is_safe & ((starts < overlap) | (starts >= chunk_chars))]

        return pa.array(
            [find_chunk_boundaries(text) for text in texts], pa.list_(pa.int32())
        )

    window = Window.partitionBy("doc_id", "digest").orderBy("chunk")
    prev_boundaries = transform(
        lag("boundaries").over(window), lambda start: start - chunk_chars
    )
    start = coalesce("seam", lit(0))
    end = chunk_chars + coalesce(lead("seam").over(window), lit(0))
    segment_columns = {
        "stretch": count("seam").over(window),
        "text": substring("text", start + 1, end - start),
    }
    return (
        chunks.withColumn("boundaries", find_overlap_boundaries("text"))
        .withColumn("seam", array_min(array_intersect(prev_boundaries, "boundaries")))
        .withColumns(segment_columns)
        .groupBy("doc_id", "digest", "copies", "stretch")
        .agg(array_join(_collect_ordered("chunk", "text"), "").alias("text"))
    )


def _encode_text_column(
    texts: DataFrame, vocabulary: Vocabulary, with_decoded: bool = False
) -> DataFrame:
    """Replace the ``text`` column with its ``token_ids``."""

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in text_slices(batches, SLICE_BYTES):
            encoder = encoder or _build_merge_encoder(vocabulary.tokens)
            pretokens, bounds = _pretokenize(batch["text"], vocabulary.classes)
            dict_array = pretokens.dictionary_encode()
            packed, offsets = flatten_to_bytes(
                _merged(dict_array.dictionary, encoder).take(dict_array.indices)
            )
            ids = pa.ListArray.from_arrays(
                offsets[bounds] // 4, np.frombuffer(packed, np.int32)
            )
            batch = batch.drop_columns("text").append_column("token_ids", ids)
            if with_decoded:
                batch = batch.append_column(
                    "decoded", _decode_token_ids(ids, vocabulary.tokens)
                )
            yield batch

    new_fields = StructType.fromDDL(
        "token_ids array<int>" + ", decoded binary" * with_decoded
    )
    return texts.mapInArrow(
        encode_texts, StructType([*texts.drop("text").schema, *new_fields])
    )


def _pretokenize(texts: pa.Array, classes: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all pre-tokens, and each text's offset into that array."""
    content, _ = flatten_to_bytes(texts)
    text_offsets = np.append(0, pc.utf8_length(texts).to_numpy().cumsum())
    starts = pretoken_starts(to_code_points(content), text_offsets, classes)
    char_byte_offsets = np.flatnonzero(np.frombuffer(content, np.uint8) & 0xC0 != 0x80)
    offsets = pa.py_buffer(np.append(char_byte_offsets[starts], len(content)))
    pretokens = pa.LargeStringArray.from_buffers(
        len(starts), offsets, pa.py_buffer(content)
    )
    return pretokens, np.searchsorted(starts, text_offsets)


def _build_merge_encoder(tokens: pa.Array) -> tiktoken.Encoding:
    """Build an encoder that applies BPE merges between separators, with no further splitting."""
    ranks = {token: rank for rank, token in enumerate(tokens.to_numpy(False)) if token}
    return tiktoken.Encoding(
        "unsplit",
        pat_str="(?s).+",
        mergeable_ranks=ranks,
        special_tokens={_SEPARATOR: len(tokens)},
    )


def _merged(pretokens: pa.Array, encoder: tiktoken.Encoding) -> pa.Array:
    """Return the token ids of each pre-token as packed 32-bit integers."""
    delimited_text = _SEPARATOR.join([*pretokens.to_numpy(False), ""])
    ids = encoder.encode_to_numpy(delimited_text, allowed_special="all")
    ends = np.flatnonzero(ids == encoder.max_token_value)
    offsets = 4 * np.append(0, ends - np.arange(len(ends)))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.delete(ids, ends))]
    return pa.Array.from_buffers(pa.large_binary(), len(ends), buffers)


def _collect_ordered(order_col: str, value_col: str) -> Column:
    return sort_array(collect_list(struct(order_col, value_col)))[value_col]
