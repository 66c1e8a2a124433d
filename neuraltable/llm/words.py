"""Words, as column expressions and as arrays inside tasks.

A word is a run of anything but space, tab, line feed, vertical tab, form feed and carriage return.
A null text has no words.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count, regexp_replace, trim

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Tasks work on about this much text at once, which bounds their memory and suits the CPU's caches.
SLICE_BYTES = 2**19

# Odd 64-bit multipliers: the golden ratio, and the two of the SplitMix64 finalizer.
GOLDEN = 0x9E3779B97F4A7C15
_MIX_A = 0xBF58476D1CE4E5B9
_MIX_B = 0x94D049BB133111EB


def word_count(text: Column | str) -> Column:
    """The number of words in a text."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def normalize_whitespace(text: Column | str) -> Column:
    """The words of a text, joined by one space."""
    return trim(regexp_replace(coalesce(text, lit("")), r"\s{2,}|[\x09-\x0D]", " "))


def text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that each holds about ``slice_bytes`` of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from (batch[some] for some in slice_by_size(sizes, slice_bytes))


def slice_by_size(sizes: np.ndarray, total: int) -> Iterator[slice]:
    """Runs of items whose sizes add up to about ``total``."""
    firsts = np.flatnonzero(run_starts((sizes.cumsum(dtype=np.int64) - sizes) // total))
    return (slice(*ends) for ends in pairwise([*firsts.tolist(), len(sizes)]))


def flatten_to_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """All texts or byte strings end to end, and their offsets. A null counts as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, content = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return content[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def as_binary(content: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The byte strings between some offsets, which undoes ``flat_bytes``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first or differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def covered(starts: np.ndarray, width: int) -> np.ndarray:
    """Whether each position lies in one of the windows whose starts are flagged."""
    opened = np.cumsum(starts, dtype=np.int32)
    opened[width:] -= opened[:-width].copy()
    return opened > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all others."""
    values = (values ^ (values >> 30)) * _MIX_A
    values = (values ^ (values >> 27)) * _MIX_B
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each position, a hash of the ``width`` values from there on, with zeros past the end."""
    result = np.concatenate([hashes, np.zeros(width - 1, np.uint64)])
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        head = result[:-step] * GOLDEN
        result = (head ^ (head >> 29)) * _MIX_A + result[step:]
        reach += step
    return mix64(result)


@dataclass(frozen=True)
class Words:
    """The words of some texts, as byte ranges. Text ``i`` has ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split an Arrow column of texts."""
        content, offsets = flatten_to_bytes(texts)
        # Trailing spaces let every word be read eight bytes at a time.
        data = np.frombuffer(content + b" " * 8, np.uint8)
        inside = (data != 0x20) & (data - 0x09 > 0x0D - 0x09)
        continues = np.zeros(len(data) + 1, bool)
        continues[1:-1] = inside[1:] & inside[:-1]
        continues[offsets] = False
        starts = np.flatnonzero(inside & ~continues[:-1])
        ends = np.flatnonzero(inside & ~continues[1:]) + 1
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def per_word(self, text_values: np.ndarray) -> np.ndarray:
        """Each text's value, repeated for its words."""
        return np.repeat(text_values, self.counts)

    def sum_per_text(self, word_values: np.ndarray) -> np.ndarray:
        """The sum of the values of each text's words."""
        return np.diff(np.concatenate([[0], np.cumsum(word_values)])[self.bounds])

    def starts_window(self, width: int) -> np.ndarray:
        """Whether each word's text has ``width`` words from it on."""
        return np.arange(len(self.starts)) + width <= self.per_word(self.bounds[1:])

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``max_bytes``."""
        sizes = (self.ends - self.starts).clip(max=max_bytes)
        hashes = self._hash_chunks(self.starts, sizes)
        long = np.flatnonzero(sizes > 8)
        if len(long):
            n_more = (sizes[long] - 1) // 8
            firsts = n_more.cumsum() - n_more
            owner = np.repeat(long, n_more)
            skipped = 8 * (np.arange(len(owner)) - np.repeat(firsts, n_more) + 1)
            more = self._hash_chunks(
                self.starts[owner] + skipped, sizes[owner] - skipped
            )
            hashes[long] += np.add.reduceat(more, firsts)
        return hashes

    def _hash_chunks(self, starts: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        """Hash up to eight bytes at each start, together with the distance to the word's end."""
        loads = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))[starts]
        left = bytes_left.astype(np.uint64)
        return mix64((loads << (64 - 8 * np.minimum(left, 8))) + left * GOLDEN)
