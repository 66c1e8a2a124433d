"""Per-task routines for assigning source blocks to shards.

A data mix has one *draw* per sampled block, and its draws form a sequence ordered by source. A
binary tree over the shards splits the source quotas at each node by multivariate hypergeometric
sampling. This has the distribution of a global shuffle of all blocks and meets every quota exactly.

The sequence is split into sections, each assigned by one task. The shard capacities for a section
come from the same kind of tree, so the distribution doesn't depend on the number of sections.
"""

import numpy as np
from numpy.typing import ArrayLike

from neuraltable.llm.words import GOLDEN, mix64

_FEISTEL_ROUNDS = 6


def assign_section_shards(
    quotas: np.ndarray,
    section: int,
    draws_per_section: int,
    n_draws: int,
    n_shards: int,
    seed: int,
) -> np.ndarray:
    """Return the shard id of each draw in a section, given the section's draw count per source."""
    capacities = n_draws // n_shards + (np.arange(n_shards) < n_draws % n_shards)
    low, high = 0, -(-n_draws // draws_per_section)
    while high - low > 1:
        mid = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        left = sample_hypergeometric(
            capacities,
            np.zeros_like(capacities),
            [(mid - low) * draws_per_section],
            rng,
        )
        capacities, low, high = (
            (left, low, mid) if section < mid else (capacities - left, mid, high)
        )
    shards, counts = split_quotas(
        quotas, capacities, np.random.default_rng([seed, low, high])
    )
    return np.repeat(shards, counts)


def split_quotas(
    quotas: np.ndarray, capacities: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Split quotas across shards with the same total capacity, one tree level at a time.

    Returns the shard id and size of each non-empty allocation, ordered by source and then shard.
    """
    offsets = np.append(0, capacities.cumsum())
    first_shards = np.zeros_like(quotas)
    counts = quotas
    for level in reversed(range((len(capacities) - 1).bit_length())):
        half_width = 2**level
        starts = np.arange(0, len(capacities), 2 * half_width)
        left_capacities = (
            offsets[np.minimum(starts + half_width, len(capacities))] - offsets[starts]
        )
        left_counts = sample_hypergeometric(
            counts, first_shards // (2 * half_width), left_capacities, rng
        )
        first_shards = np.column_stack(
            [first_shards, first_shards + half_width]
        ).ravel()
        counts = np.column_stack([left_counts, counts - left_counts]).ravel()
        first_shards = first_shards[counts > 0]
        counts = counts[counts > 0]
    return first_shards, counts


def sample_hypergeometric(
    counts: np.ndarray,
    group_ids: np.ndarray,
    sample_sizes: ArrayLike,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample ``sample_sizes`` items per group without replacement and return counts per category.

    Each item is selected with its group's target sampling rate. If too few are selected, they are
    kept and the remainder is drawn from the other items; if too many, they become the new pool. All
    items in a group are equally likely, so the distribution is exact, and each iteration reduces
    the size error to about its square root. Unlike NumPy's sampler, this has no group size limit.
    """
    sampled, pool, sample_sizes = (
        np.zeros_like(counts),
        counts.copy(),
        np.array(sample_sizes),
    )
    categories = np.arange(len(counts))

    def sum_by_group(values: np.ndarray) -> np.ndarray:
        sums = np.zeros_like(sample_sizes)
        np.add.at(sums, group_ids[categories], values)
        return sums

    while len(
        categories := categories[
            (pool[categories] > 0) & (sample_sizes[group_ids[categories]] > 0)
        ]
    ):
        active_groups = group_ids[categories]
        available = pool[categories]
        selected = rng.binomial(
            available,
            sample_sizes[active_groups] / sum_by_group(available)[active_groups],
        )
        is_accepted = (sum_by_group(selected) <= sample_sizes)[active_groups]
        sampled[categories] += selected * is_accepted
        sample_sizes -= sum_by_group(selected * is_accepted)
        pool[categories] = np.where(is_accepted, available - selected, selected)
    return sampled


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through a pseudorandom permutation of ``range(size)`` determined by its key.

    Uses a Feistel network with the bit width rounded up to an even number, reapplied until the
    result is back in range (cycle walking). Out-of-range indices are returned unchanged.
    """
    values, sizes, keys = (array.astype(np.uint64) for array in (indices, sizes, keys))
    half_widths = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.flatnonzero(values < sizes)
    while len(pending):
        half_width = half_widths[pending]
        key = keys[pending]
        mask = (1 << half_width) - 1
        high = values[pending] >> half_width
        low = values[pending] & mask
        for _ in range(_FEISTEL_ROUNDS):
            key = mix64(key + GOLDEN)
            high, low = low, high ^ (mix64(low + key) & mask)
        values[pending] = high << half_width | low
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)
