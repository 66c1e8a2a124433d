"""Substring deduplication with fixed-block anchors: remove spans found in an earlier document.

Documents are split into blocks of half a window, so every window contains an aligned block. Only
these blocks are indexed, and the rolling hash at every position probes the index. Each hit is
extended to every window that could contain it. Extensions are compared by fingerprint in an
aggregation rather than pairwise, so a span shared by a third of all documents costs no more than
any other text. Extensions that match an earlier document are merged into maximal repeats.

Documents are shuffled once into *bundles*, and the index is hash-partitioned into *shards*. Only
hashes are shuffled between the two, deduplicated per bundle and packed into one row per bundle and
shard. Both are bounded in size and grow in number with the corpus, and nothing is broadcast.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, struct
from pyspark.sql.types import StructType

from neuraltable.llm.words import (
    GOLDEN,
    Words,
    covered,
    mix64,
    run_starts,
    text_slices,
    window_hashes,
)

BUNDLE_BYTES = 8 * 2**20
BUNDLES_PER_SHARD = 2

_SENTINEL_ID = 2**63 - 1
_REPEAT_TYPE = pa.struct(
    [("start", pa.int64()), ("length", pa.int64()), ("source_id", pa.int64())]
)
_HITS_SCHEMA = "bundle int, shard int, key array<int>"
_MATCHES_SCHEMA = "bundle int, shard int, key array<long>, first array<long>"
_EXTENSIONS_SCHEMA = f"{_MATCHES_SCHEMA}, last array<long>"
_ADDED_COLUMNS_SCHEMA = (
    "text string, n_words long, n_removed long, "
    "repeats array<struct<start: long, length: long, source_id: long>>"
)


def remove_duplicate_spans(
    docs: DataFrame, window: int = 50, with_report: bool = True
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs under a smaller ``doc_id``.

    Windows are matched against the original input, without normalizing words. Every row is returned
    with its remaining ``text``, whitespace preserved. ``with_report`` adds ``n_words``,
    ``n_removed`` and ``repeats``, replacing any columns with those names. Each repeat has a 0-based
    word offset, a length, and the id of the earliest document containing each of its windows.

    Null text stays null. Repeats within a document or between rows with the same id are kept. Rows
    with a null id are treated as the last document. Texts are searched in full regardless of
    length, and empty input returns no rows. Fingerprints are 64 bits within a shard of a few
    million entries, so the false positive rate is about one window in ten trillion.
    """
    if window < 1:
        raise ValueError("A window must have at least one word")
    spark = docs.sparkSession
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_bundles = max(
        math.ceil(total_bytes / BUNDLE_BYTES), spark.sparkContext.defaultParallelism
    )
    search = _DuplicateSpanSearch(window, math.ceil(n_bundles / BUNDLES_PER_SHARD))
    rows = docs.select(
        pmod(F.hash("doc_id", "text"), n_bundles).alias("bundle"),
        coalesce(col("doc_id").cast("long"), lit(_SENTINEL_ID)).alias("doc_id"),
        "text",
        struct("*").withField("text", lit("")).alias("row"),
    )

    def cogroup_by_bundle(shard_results: DataFrame):
        # Re-alias the same plan so that all three passes reuse a single shuffle of the texts.
        return (
            rows.toDF(*rows.columns)
            .groupBy("bundle")
            .cogroup(shard_results.groupBy("bundle"))
        )

    hits = (
        rows.groupBy("bundle")
        .applyInArrow(
            lambda texts: search.blocks_and_probes(texts),
            f"{_HITS_SCHEMA}, is_block boolean",
        )
        .groupBy("shard")
        .applyInArrow(_hits, _HITS_SCHEMA)
    )
    matches = (
        cogroup_by_bundle(hits)
        .applyInArrow(
            lambda texts, bundle_hits: search.extend(texts, bundle_hits),
            _EXTENSIONS_SCHEMA,
        )
        .groupBy("shard")
        .applyInArrow(_find_first_occurrences, _MATCHES_SCHEMA)
    )
    added_schema = StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)
    deduplicated = cogroup_by_bundle(matches).applyInArrow(
        lambda texts, bundle_matches: search.cut(texts, bundle_matches),
        StructType([rows.schema["row"], *added_schema]),
    )
    row = col("row")
    for name in added_schema.names if with_report else ["text"]:
        row = row.withField(name, col(name))
    return deduplicated.select(row.alias("row")).select("row.*")


@dataclass(frozen=True)
class _DuplicateSpanSearch:
    """The three passes over a bundle's texts: hash blocks, extend hits and remove duplicates."""

    window: int
    n_shards: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def blocks_and_probes(self, texts: pa.Table) -> pa.Table:
        """Return the distinct hashes of the aligned blocks and of all other positions (probes).

        32 bits within a shard are enough, since false positives are rejected after extension.
        """
        blocks, probes = [], []
        for _, words in _iter_word_slices(texts):
            anchors = self._anchors(window_hashes(words.hashes(), self.block))
            is_valid = words.starts_window(self.block) & words.per_word(
                words.counts >= self.window
            )
            positions = np.arange(len(anchors)) - words.per_word(words.bounds[:-1])
            is_aligned = positions % self.block == 0
            blocks.append(anchors[is_valid & is_aligned])
            probes.append(anchors[is_valid & ~is_aligned])
        blocks = np.sort(np.concatenate(blocks))
        probes = np.sort(np.concatenate([*probes, blocks[~run_starts(blocks)]]))

        def pack_anchors(anchors: np.ndarray, is_block: bool) -> pa.Table:
            anchors = anchors[run_starts(anchors)]
            rows = _pack_by_shard(texts, anchors >> 32, key=anchors.astype(np.int32))
            return rows.append_column("is_block", pa.repeat(is_block, len(rows)))

        return pa.concat_tables(
            [pack_anchors(blocks, True), pack_anchors(probes, False)]
        )

    def extend(self, texts: pa.Table, hits: pa.Table) -> pa.Table:
        """Return the distinct windows containing a hit, each with its min and max ``doc_id``."""
        shards = np.repeat(
            hits["shard"].to_numpy(), pc.list_value_length(hits["key"]).to_numpy()
        )
        hit_index = pd.Index(
            pd.unique(
                shards.astype(np.uint64) << 32 | _flatten_column(hits, "key").view("u4")
            )
        )
        tables = []
        for batch, words in _iter_word_slices(texts):
            hashes = words.hashes()
            block_hashes = window_hashes(hashes, self.block)
            is_hit = hit_index.get_indexer(self._anchors(block_hashes)) >= 0
            contains_hit = covered(is_hit[::-1], self.block)[::-1]
            starts = np.flatnonzero(contains_hit & words.starts_window(self.window))
            shard_hashes = mix64(
                block_hashes[starts] * GOLDEN
                + block_hashes[starts + self.window - self.block]
            )
            windows = {
                "shard": shard_hashes % self.n_shards,
                "key": window_hashes(hashes, self.window)[starts].view(np.int64),
                "doc": words.per_word(batch["doc_id"].to_numpy())[starts],
            }
            tables.append(pa.table(windows))
        distinct_windows = (
            pa.concat_tables(tables)
            .group_by(["shard", "key"], use_threads=False)
            .aggregate([("doc", "min"), ("doc", "max")])
            .sort_by("shard")
        )
        shards, keys, first_ids, last_ids = (
            column.to_numpy() for column in distinct_windows
        )
        return _pack_by_shard(texts, shards, key=keys, first=first_ids, last=last_ids)

    def cut(self, texts: pa.Table, matches: pa.Table) -> pa.Table:
        """Remove the words of every window that matches an earlier document."""
        keys, indices = np.unique(_flatten_column(matches, "key"), return_index=True)
        match_index = pd.Index(keys)
        first_ids = np.append(_flatten_column(matches, "first")[indices], _SENTINEL_ID)
        tables = []
        for batch, words in _iter_word_slices(texts):
            fingerprints = window_hashes(words.hashes(), self.window).view(np.int64)
            source_ids = first_ids[match_index.get_indexer(fingerprints)]
            doc_ids = words.per_word(batch["doc_id"].to_numpy())
            is_duplicate = (source_ids < doc_ids) & words.starts_window(self.window)
            is_removed = covered(is_duplicate, self.window)
            result = {
                "row": batch["row"],
                "text": pc.if_else(
                    batch["text"].is_valid(), _remove_words(words, is_removed), None
                ),
                "n_words": words.counts,
                "n_removed": words.sum_per_text(is_removed),
                "repeats": self._chained(
                    words, np.flatnonzero(is_duplicate), source_ids[is_duplicate]
                ),
            }
            tables.append(pa.table(result))
        return pa.concat_tables(tables)

    def _anchors(self, hashes: np.ndarray) -> np.ndarray:
        """Replace the high 32 bits of each hash with its shard id, keeping the low 32 bits."""
        return ((hashes >> 32) * self.n_shards >> 32) << 32 | hashes & 0xFFFFFFFF

    def _chained(
        self, words: Words, starts: np.ndarray, source_ids: np.ndarray
    ) -> pa.Array:
        """Merge adjacent windows with the same source document into maximal repeats, per text."""
        text_indices = np.searchsorted(words.bounds, starts, side="right") - 1
        after_gap = run_starts(starts - np.arange(len(starts)))
        run_offsets = np.flatnonzero(
            after_gap | run_starts(source_ids) | run_starts(text_indices)
        )
        fields = (
            (starts - words.bounds[text_indices])[run_offsets],
            np.diff(run_offsets, append=len(starts)) + self.window - 1,
            source_ids[run_offsets],
        )
        repeats = pa.StructArray.from_arrays(fields, fields=list(_REPEAT_TYPE))
        return pa.ListArray.from_arrays(
            np.searchsorted(starts[run_offsets], words.bounds), repeats
        )


def _hits(entries: pa.Table) -> pa.Table:
    """Return a shard's entries for every block that occurs more than once, aligned or not."""
    blocks = np.sort(_flatten_column(entries.filter(pc.field("is_block")), "key"))
    block_index = pd.Index(blocks[run_starts(blocks)])
    # Slot 0 is reserved for probes that match no block.
    slots = block_index.get_indexer(_flatten_column(entries, "key")) + 1
    is_hit = np.bincount(slots) > 1
    is_hit[0] = False
    return _pack_selected_keys(entries, is_hit[slots])


def _find_first_occurrences(entries: pa.Table) -> pa.Table:
    """Return the earliest ``doc_id`` of each window in a shard, for bundles with a later copy."""
    slots, distinct_keys = pd.factorize(_flatten_column(entries, "key"))
    first_ids = np.full(len(distinct_keys), _SENTINEL_ID)
    np.minimum.at(first_ids, slots, _flatten_column(entries, "first"))
    return _pack_selected_keys(
        entries,
        first_ids[slots] < _flatten_column(entries, "last"),
        first=first_ids[slots],
    )


def _remove_words(words: Words, is_removed: np.ndarray) -> pa.Array:
    """Return the texts without the flagged words and their trailing whitespace."""
    text_ends = words.per_word(words.text_offsets[1:])
    ends = np.minimum(np.append(words.starts[1:], len(words.data)), text_ends)
    n_removed_bytes = words.sum_per_text((ends - words.starts) * is_removed)
    boundaries = np.stack([words.starts[is_removed], ends[is_removed]], axis=1).ravel()
    run_lengths = np.diff(boundaries, prepend=0, append=len(words.data))
    kept_bytes = words.data[
        np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    ]
    offsets = (words.text_offsets - np.append(0, n_removed_bytes.cumsum())).astype(
        np.int32
    )
    return pa.StringArray.from_buffers(
        len(n_removed_bytes), pa.py_buffer(offsets), pa.py_buffer(kept_bytes)
    )


def _iter_word_slices(texts: pa.Table) -> Iterator[tuple[pa.RecordBatch, Words]]:
    return (
        (batch, Words.of(batch["text"])) for batch in text_slices(texts.to_batches())
    )


def _flatten_column(entries: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(entries[name]).to_numpy()


def _pack_by_shard(
    texts: pa.Table, shards: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Pack a bundle's entries into one row per shard. The entries must be sorted by shard."""
    shard_starts = np.flatnonzero(run_starts(shards))
    offsets = np.append(shard_starts, len(shards))
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in columns.items()
    }
    bundle = pa.repeat(texts["bundle"][0], len(shard_starts))
    return pa.table(
        {
            "bundle": bundle,
            "shard": shards[shard_starts].astype(np.int32),
            **list_columns,
        }
    )


def _pack_selected_keys(
    entries: pa.Table, mask: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Filter a shard's keys and extra columns by ``mask`` and repack them into their input rows."""
    indices = np.flatnonzero(mask)
    row_ends = pc.list_value_length(entries["key"]).to_numpy().cumsum()
    offsets = np.append(0, np.searchsorted(indices, row_ends))
    rows = entries.select(["bundle", "shard"])
    for name, values in {"key": _flatten_column(entries, "key"), **columns}.items():
        rows = rows.append_column(
            name, pa.ListArray.from_arrays(offsets, values[indices])
        )
    return rows.filter(np.diff(offsets) > 0)
