"""Align two tokenizers on a corpus, for cross-tokenizer distillation or vocabulary replacement.

``align_tokens`` splits each text's two tokenizations into groups that cover the same byte span.
``count_pairs`` aggregates those into a translation table of id pairs, and ``score_links`` measures
how typical each document's links are according to that table.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, length, monotonically_increasing_id
from pyspark.sql.types import StructType

from neuraltable.llm.binary_files import Batches
from neuraltable.llm.encoders import Encoder, broadcast_with_code
from neuraltable.llm.lockstep import GroupedTokens, links, merge_in_lockstep
from neuraltable.llm.words import (
    as_binary,
    flatten_to_bytes,
    run_starts,
    slice_by_size,
    text_slices,
)
from neuraltable.sources.scratch import checkpointed, staging

# Batch sizes within a task: bytes of text to align, and A tokens to expand into links.
SLICE_BYTES, TOKENS_AT_ONCE = 2**21, 2**18

# Approximate number of pair counts a task buffers before aggregating and flushing them.
PAIRS_HELD = 2**21

# Broadcast at most this many of the most frequent pairs (34 MB). The rest are joined.
SHIPPED_PAIRS = 2_000_000

# Packed alignment columns: each side's token ids, and a bitmap marking each group's last token.
PACKED = ("a_ids", "a_cuts", "b_ids", "b_cuts")

_SIZES = "doc_id long, n_a long, n_b long, n_groups long, n_links long"


def align_tokens(
    docs: DataFrame, a: Encoder, b: Encoder, with_text: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and ``PACKED`` for each row.

    Both tokenizers encode the full ``text`` with a leading space. A text has no tokens if it is
    null or empty, or if either tokenization does not round-trip. Duplicate rows and null ids are
    preserved, other columns are ignored, and empty input returns no rows. ``with_text`` adds a
    ``groups`` column with the ids formatted as ``a1,a2|b1;a3|b2,b3``.
    """
    aligner = broadcast_with_code(docs.sparkSession, _Aligner(a, b, with_text))

    def align_partition(batches: Batches) -> Batches:
        for batch in text_slices(batches, SLICE_BYTES):
            columns = aligner.value.columns(batch["text"])
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    packed_fields = (f"{name} binary" for name in PACKED)
    schema = ", ".join([_SIZES, *packed_fields, *["groups string"] * with_text])
    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        align_partition, schema
    )


def list_groups(aligned_df: DataFrame) -> DataFrame:
    """Return a row per aligned group: ``doc_id``, zero-based ``group``, ``a_ids`` and ``b_ids``."""

    def to_list_array(tokens: GroupedTokens) -> pa.Array:
        offsets = np.append(0, tokens.group_sizes.cumsum())
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), tokens.ids.astype(np.int32)
        )

    def explode_groups(batches: Batches) -> Batches:
        for batch, a, b, row_indices in _unpack_batches(batches):
            group_indices = np.arange(len(row_indices)) - np.searchsorted(
                row_indices, row_indices
            )
            columns = [
                batch["doc_id"].take(row_indices),
                group_indices,
                to_list_array(a),
                to_list_array(b),
            ]
            yield pa.record_batch(columns, ["doc_id", "group", "a_ids", "b_ids"])

    schema = "doc_id long, group long, a_ids array<int>, b_ids array<int>"
    return _select_packed_columns(aligned_df, "doc_id").mapInArrow(
        explode_groups, schema
    )


def count_pairs(aligned_df: DataFrame) -> DataFrame:
    """Count the rows (``n_docs``) that link each pair of ``a_id`` and ``b_id``.

    ``is_best`` flags the pairs with the highest count for their ``a_id``, including ties.
    """

    def count_partition(batches: Batches) -> Batches:
        buffer, n_buffered = [], 0
        for _, a, b, row_indices in _unpack_batches(batches):
            row_indices, pair_keys, _ = links(a, b, row_indices)
            codes, pairs = pd.factorize(pair_keys)
            row_pair_keys = np.sort(row_indices << 32 | codes)
            n_docs = np.bincount(row_pair_keys[run_starts(row_pair_keys)] & 0xFFFFFFFF)
            buffer.append(pa.record_batch({"pair": pairs, "n_docs": n_docs}))
            if (n_buffered := n_buffered + len(pairs)) >= PAIRS_HELD:
                yield from _sum_pair_counts(buffer)
                buffer, n_buffered = [], 0
        yield from _sum_pair_counts(buffer) if buffer else ()

    max_count = F.max("n_docs").over(Window.partitionBy("a_id"))
    return (
        _select_packed_columns(aligned_df)
        .mapInArrow(count_partition, "pair long, n_docs long")
        .groupBy("pair")
        .agg(F.sum("n_docs").alias("n_docs"))
        .selectExpr(
            "int(pair >> 32) AS a_id", "int(pair & 4294967295) AS b_id", "n_docs"
        )
        .withColumn("is_best", col("n_docs") == max_count)
    )


def score_links(
    aligned_df: DataFrame, max_broadcast_pairs: int = SHIPPED_PAIRS
) -> DataFrame:
    """Replace the ``PACKED`` columns of ``align_tokens`` output with two link scores per row.

    ``n_best`` counts the links whose pair is flagged ``is_best`` by ``count_pairs`` over the whole
    input, and ``count_sum`` sums the pair counts of all the row's links. Up to
    ``max_broadcast_pairs`` of the most frequent pairs are broadcast for a map-side lookup. Only
    links with the remaining pairs are joined, which keeps hot keys out of the join.
    """
    spark = aligned_df.sparkSession
    base_schema = aligned_df.drop(*PACKED).schema
    with staging(spark, "token-alignment") as stage:
        aligned_df = stage(aligned_df)
        key_expr = "bigint(a_id) << 32 | b_id AS pair"
        pairs_df = stage(
            count_pairs(aligned_df).selectExpr(key_expr, "n_docs", "is_best")
        )
        broadcast_pairs = spark.sparkContext.broadcast(
            _collect_most_frequent_pairs(pairs_df, max_broadcast_pairs)
        )

        def score_partition(batches: Batches) -> Batches:
            for batch, a, b, row_indices in _unpack_batches(batches):
                scores = _lookup_link_scores(
                    len(batch), *links(a, b, row_indices), broadcast_pairs.value
                )
                yield pa.record_batch(
                    {name: batch[name] for name in base_schema.names} | scores
                )

        score_ddl = (
            "n_best long, count_sum long, rare array<struct<pair: long, weight: long>>"
        )
        partial_df = aligned_df.mapInArrow(
            score_partition, StructType([*base_schema, *StructType.fromDDL(score_ddl)])
        )
        partial_df = stage(partial_df.withColumn("row", monotonically_increasing_id()))
        broadcast_pairs.unpersist()
        rare_scores_df = (
            partial_df.select("row", inline("rare"))
            .join(pairs_df, "pair")
            .groupBy("row")
            .agg(
                expr("sum(if(is_best, weight, 0)) AS best"),
                expr("sum(weight * n_docs) AS n"),
            )
        )
        total_exprs = (
            "n_best + coalesce(best, 0) AS n_best",
            "count_sum + coalesce(n, 0) AS count_sum",
        )
        return checkpointed(
            partial_df.join(rare_scores_df, "row", "left").select(
                *base_schema.names, *map(expr, total_exprs)
            )
        )


class _Aligner:
    """Runs both tokenizers in a Python worker and aligns their output."""

    def __init__(self, a: Encoder, b: Encoder, with_text: bool) -> None:
        self._encoders = (a, b)
        self._n_a_ids = len(a.token_bytes)
        self._numerals = (
            _numerals(len(a.token_bytes), len(b.token_bytes)) if with_text else None
        )

    def columns(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        (a_ids, a_bounds, a_ends), (b_ids, b_bounds, b_ends) = self._tokens(texts)
        a, b = map(
            GroupedTokens, (a_ids, b_ids), merge_in_lockstep(a_ends, b_ends, a_bounds)
        )
        a_group_ends = a.group_sizes.cumsum()
        b_group_ends = b.group_sizes.cumsum()
        group_bounds = np.searchsorted(a_group_ends, a_bounds, side="right")
        link_offsets = np.append(
            0, (a.group_sizes.astype(np.int64) * b.group_sizes).cumsum()
        )
        result = {
            "n_a": np.diff(a_bounds),
            "n_b": np.diff(b_bounds),
            "n_groups": np.diff(group_bounds),
            "n_links": np.diff(link_offsets[group_bounds]),
        }
        result |= zip(
            PACKED,
            (
                *_pack_tokens(a_ids, a_group_ends, a_bounds),
                *_pack_tokens(b_ids, b_group_ends, b_bounds),
            ),
        )
        if self._numerals:
            result["groups"] = self._text(a, b, a_bounds + b_bounds)
        return result

    def _tokens(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each tokenizer's ids, per-text bounds and token end offsets in bytes.

        Only non-empty texts that round-trip through both tokenizers contribute tokens.
        """
        prefixed = pc.utf8_replace_slice(texts.fill_null(""), 0, 0, " ")
        is_valid = pc.binary_length(prefixed).to_numpy() > 1
        encodings = []
        for encoder in self._encoders:
            ids, bounds = encoder.running(prefixed)
            content, offsets = flatten_to_bytes(encoder.token_bytes.take(ids))
            decoded = as_binary(content, offsets[bounds])
            is_valid &= pc.equal(decoded, prefixed.cast(pa.binary())).to_numpy(False)
            encodings.append((ids, np.diff(bounds), np.diff(offsets)))
        for ids, counts, lengths in encodings:
            mask = np.repeat(is_valid, counts)
            yield ids[mask], np.append(0, (counts * is_valid).cumsum()), lengths[
                mask
            ].cumsum()

    def _text(self, a: GroupedTokens, b: GroupedTokens, bounds: np.ndarray) -> pa.Array:
        """Format the groups as strings, with one lookup per token for its id and delimiter."""
        a_codes = 3 * a.ids.astype(np.int32)
        b_codes = 3 * (b.ids.astype(np.int32) + self._n_a_ids)
        a_codes[a.group_sizes.cumsum() - 1] += 1
        b_codes[b.group_sizes.cumsum() - 1] += 1
        run_lengths = np.stack([a.group_sizes, b.group_sizes], axis=1).ravel()
        is_a = np.repeat(np.tile([True, False], len(a.group_sizes)), run_lengths)
        codes = np.empty(len(is_a), np.int32)
        codes[np.flatnonzero(is_a)], codes[np.flatnonzero(~is_a)] = a_codes, b_codes
        codes[bounds[1:][np.diff(bounds) > 0] - 1] += 1
        content, offsets = flatten_to_bytes(self._numerals.take(codes))
        return as_binary(content, offsets[bounds]).view(pa.string())


def _numerals(a_vocab_size: int, b_vocab_size: int) -> pa.Array:
    """Build a lookup table of id strings with trailing delimiters.

    Each id has three entries: within its side of a group, ending that side, and ending a text.
    """
    ids = np.append(np.arange(a_vocab_size), np.arange(b_vocab_size)).repeat(3)
    delimiter_indices = np.append(
        np.tile([0, 1, 1], a_vocab_size), np.tile([0, 2, 3], b_vocab_size)
    )
    delimiters = pa.array([",", "|", ";", ""]).take(delimiter_indices)
    return pc.binary_join_element_wise(pa.array(ids).cast(pa.string()), delimiters, "")


def _pack_tokens(
    ids: np.ndarray, group_ends: np.ndarray, bounds: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    is_group_end = np.zeros(len(ids), bool)
    is_group_end[group_ends - 1] = True
    bitmaps = [
        np.packbits(flags).tobytes() for flags in np.split(is_group_end, bounds[1:-1])
    ]
    return as_binary(ids, ids.itemsize * bounds), pa.array(bitmaps, pa.binary())


def _select_packed_columns(aligned_df: DataFrame, *extra_columns: str) -> DataFrame:
    return aligned_df.select(*extra_columns, "n_a", "n_b", "n_groups", *PACKED)


def _unpack_batches(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, GroupedTokens, GroupedTokens, np.ndarray]]:
    """Yield chunks of rows with their unpacked A and B tokens and the row index of each group."""

    def unpack_tokens(chunk: pa.RecordBatch, side: str) -> GroupedTokens:
        counts = chunk[f"n_{side}"].to_pylist()
        content, _ = flatten_to_bytes(chunk[f"{side}_ids"])
        ids = np.frombuffer(
            content, "<u2" if len(content) == 2 * sum(counts) else "<u4"
        )
        end_flags = [
            np.unpackbits(np.frombuffer(bitmap, np.uint8), count=count).view(bool)
            for bitmap, count in zip(
                chunk[f"{side}_cuts"].to_pylist(), counts, strict=True
            )
        ]
        return GroupedTokens(
            ids, np.diff(np.flatnonzero(np.concatenate(end_flags)), prepend=-1)
        )

    for batch in batches:
        for row_slice in slice_by_size(batch["n_a"].to_numpy(), TOKENS_AT_ONCE):
            chunk = batch[row_slice]
            row_indices = np.repeat(np.arange(len(chunk)), chunk["n_groups"].to_numpy())
            yield chunk, unpack_tokens(chunk, "a"), unpack_tokens(
                chunk, "b"
            ), row_indices


def _sum_pair_counts(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    by_pair = pa.Table.from_batches(counts).group_by("pair", use_threads=False)
    return (
        by_pair.aggregate([("n_docs", "sum")])
        .rename_columns(["pair", "n_docs"])
        .to_batches()
    )


def _collect_most_frequent_pairs(pairs_df: DataFrame, limit: int) -> list[np.ndarray]:
    """Collect at most ``limit`` of the most frequent pairs as column arrays, sorted by key.

    Counts are bucketed by bit length, so there are at most 64 candidate cutoffs.
    """
    bit_length = length(F.bin("n_docs"))
    min_bits, n_pairs = 64, 0
    for n_bits, count in sorted(
        pairs_df.groupBy(bit_length).count().collect(), reverse=True
    ):
        if (n_pairs := n_pairs + count) <= limit:
            min_bits = n_bits
    return [
        column.to_numpy()
        for column in pairs_df.where(bit_length >= min_bits).toArrow().sort_by("pair")
    ]


def _lookup_link_scores(
    n_rows: int,
    row_indices: np.ndarray,
    pair_keys: np.ndarray,
    weights: np.ndarray,
    lookup: list[np.ndarray],
) -> dict[str, pa.Array | np.ndarray]:
    """Sum both scores per row over links found in ``lookup``, and return the rest as ``rare``."""
    lookup_pairs, lookup_counts, lookup_is_best = lookup
    codes, pairs = pd.factorize(pair_keys)
    positions = np.searchsorted(lookup_pairs, pairs)
    is_matched = positions < len(lookup_pairs)
    is_matched[is_matched] = lookup_pairs[positions[is_matched]] == pairs[is_matched]
    bounds = np.searchsorted(row_indices, np.arange(n_rows + 1))

    def sum_by_row(values: np.ndarray) -> np.ndarray:
        pair_values = np.zeros(len(pairs), np.int64)
        pair_values[is_matched] = values[positions[is_matched]]
        return np.diff(np.append(0, (pair_values[codes] * weights).cumsum())[bounds])

    unmatched = np.flatnonzero(~is_matched[codes])
    entries = pa.StructArray.from_arrays(
        [pair_keys[unmatched], weights[unmatched]], ["pair", "weight"]
    )
    offsets = np.searchsorted(unmatched, bounds).astype(np.int32)
    return {
        "n_best": sum_by_row(lookup_is_best),
        "count_sum": sum_by_row(lookup_counts),
        "rare": pa.ListArray.from_arrays(offsets, entries),
    }
