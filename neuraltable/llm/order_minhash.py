"""Executor-side sketching and pairwise comparison of texts for near-duplicate detection.

The edit similarity of two texts is ``1 - edit_distance / max_length``, measured on their
lower-cased words. Sketches are built from *shingles*, the overlapping n-grams of those words.

The sketch follows Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the
edit distance" (2019).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from neuraltable.llm.words import Words, mix64, run_starts, window_hashes

# Number of permuted values per batch, to limit memory use on long texts.
_RANK_BATCH_SIZE = 2**16

# Sized so that the differing words of two similar texts rarely collide, up to about 1,500 words.
BITMAP_LONGS = 64


@dataclass(frozen=True)
class OrderMinHash:
    """A sketch of the ``picks`` lowest-ranked shingles per permutation, kept in text order.

    If a fifth of a text's words are changed at random, a third of its five-word shingles remain.
    With the defaults, each permutation then matches with probability 0.04, and at least one matches
    with probability 0.92. If a tenth are changed, or the changes are clustered, the false negative
    rate is below 1 in 100,000 pairs.
    """

    shingle_words: int = 5
    picks: int = 2
    permutations: int = 64

    def shingles(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's shingle hashes. Texts that are too short or empty get one shingle."""
        words = Words.of(pc.utf8_lower(texts))
        hashes, width = words.hashes(), self.shingle_words
        windows = window_hashes(hashes, width)
        for start, end in pairwise(words.bounds.tolist()):
            if end - start >= width:
                yield windows[start : end - width + 1]
            else:
                yield window_hashes(np.append(hashes[start:end], np.uint64(0)), width)[
                    :1
                ]

    def buckets(self, sequences: list[np.ndarray]) -> np.ndarray:
        """Return an LSH bucket key per text and permutation. Texts sharing a key are candidates."""
        seeds = (
            mix64(np.arange(1, self.permutations + self.picks + 1, dtype=np.uint64)) | 1
        )
        position_seeds = seeds[: self.picks]
        permutation_seeds = seeds[self.picks :]
        multipliers = permutation_seeds.astype(np.uint32)[:, None]
        signatures = np.stack(
            [
                self._pick(add_occurrence_counts(shingles), multipliers)
                for shingles in sequences
            ]
        )
        return mix64(signatures @ position_seeds + permutation_seeds).view(np.int64)

    def _pick(self, shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
        values = shingles.astype(np.uint32)
        positions = np.empty((self.permutations, self.picks), np.intp)
        batch_size = max(1, _RANK_BATCH_SIZE // len(values))
        for start in range(0, self.permutations, batch_size):
            ranks = multipliers[start : start + batch_size] * values
            rows = np.arange(len(ranks))
            for pick in range(self.picks):
                positions[start : start + batch_size, pick] = min_idx = ranks.argmin(
                    axis=1
                )
                ranks[rows, min_idx] = 2**32 - 1
        positions.sort(axis=1)
        return shingles[positions]


# Unigram sketch. Texts at similarity 0.8 always share two thirds of their words, so it can use more
# picks. Texts that share half their words collide about once in 7,000 permutations.
WORD_MINHASH = OrderMinHash(shingle_words=1, picks=8, permutations=128)


def bitmap(words: np.ndarray) -> np.ndarray:
    """Build a parity bitmap by flipping one bit per word occurrence.

    The Hamming distance between two bitmaps is a lower bound on the number of differing words.
    """
    n_bits = 64 * BITMAP_LONGS
    flips = np.bincount(
        (add_occurrence_counts(words) % n_bits).astype(np.intp), minlength=n_bits
    )
    return np.packbits(flips % 2).view(np.int64)


def add_occurrence_counts(shingles: np.ndarray) -> np.ndarray:
    """Make repeated shingles distinct by adding a hash of each one's occurrence index."""
    sorted_shingles = np.sort(shingles)
    is_first = run_starts(sorted_shingles)
    if is_first.all():
        return shingles
    positions = np.arange(len(shingles), dtype=np.uint64)
    occurrence = positions - np.maximum.accumulate(positions * is_first)
    result = np.empty_like(shingles)
    result[np.argsort(shingles, kind="stable")] = sorted_shingles + mix64(occurrence)
    return result


def are_similar(left: np.ndarray, right: np.ndarray, threshold: float) -> bool:
    """Return whether the edit similarity of two sequences is at least ``threshold``.

    The result is exact. Alignment starts with a narrow band and widens it until the distance is
    within the edit limit or the band covers every alignment that could be.
    """
    short, long = sorted((left, right), key=len)
    max_edits = int((1 - threshold) * len(long) + 1e-9)
    n_common = len(
        np.intersect1d(
            add_occurrence_counts(short),
            add_occurrence_counts(long),
            assume_unique=True,
        )
    )
    if len(long) - n_common > max_edits:
        return False
    max_slack = (max_edits - (len(long) - len(short))) // 2
    slack = 64
    edits = _single_gap_distance(short, long)
    while edits > max_edits:
        edits = banded_distance(short, long, min(slack, max_slack))
        if slack >= max_slack:
            break
        slack *= 8
    return bool(edits <= max_edits)


def banded_distance(short: np.ndarray, long: np.ndarray, slack: int) -> int:
    """Compute the edit distance in a band extending ``slack`` beyond the start and end diagonals.

    Each row of the band is stored as positive and negative delta vectors, with one bit per diagonal
    (Hyyrö, "A bit-vector algorithm for computing Levenshtein and Damerau edit distances", 2003).
    """
    gap = len(long) - len(short)
    width = gap + 2 * slack + 1
    band_mask = (1 << width) - 1
    end_bit = 1 << (slack + gap)
    neg_delta = (1 << slack) - 1
    pos_delta, edits = band_mask ^ neg_delta, gap
    for match_mask in _iter_match_masks(short, np.pad(long, slack), width):
        diag_zero = (
            ((match_mask & pos_delta) + pos_delta) ^ pos_delta | match_mask | neg_delta
        ) & band_mask
        vertical_pos = neg_delta | band_mask ^ (diag_zero | pos_delta)
        next_diag_zero = diag_zero >> 1
        pos_delta = diag_zero & pos_delta | band_mask ^ (next_diag_zero | vertical_pos)
        neg_delta = next_diag_zero & vertical_pos
        if not diag_zero & end_bit:
            edits += 1
    return edits


def _iter_match_masks(
    short: np.ndarray, padded: np.ndarray, width: int
) -> Iterator[int]:
    """Yield a bitmask per shingle in ``short``, marking the diagonals where ``padded`` matches."""
    windows = sliding_window_view(padded, width)
    batch_size = max(1, _RANK_BATCH_SIZE // width)
    for start in range(0, len(short), batch_size):
        matches = (
            windows[start : start + batch_size]
            == short[start : start + batch_size, None]
        )
        packed = np.packbits(matches, axis=1, bitorder="little")
        rows = np.frombuffer(packed[:, ::-1].tobytes(), f"V{packed.shape[1]}")
        yield from map(int.from_bytes, rows.tolist())


def _single_gap_distance(short: np.ndarray, long: np.ndarray) -> int:
    """Compute the edit distance over alignments that use only the start and end diagonals."""
    gap = len(long) - len(short)
    prefix_mismatches = short != long[: len(short)]
    suffix_mismatches = short != long[gap:]
    edits_saved = np.cumsum(suffix_mismatches.astype(np.int64) - prefix_mismatches).max(
        initial=0
    )
    return gap + np.count_nonzero(suffix_mismatches) - edits_saved
