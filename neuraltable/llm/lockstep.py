"""Per-task NumPy routines for aligning two tokenizations, A and B, of a batch of texts.

Tokens are split into groups at shared boundaries, the offsets where both an A and a B token end.
Every A token in a group is *linked* to every B token in it, so the group's A and B token counts
fully describe its links.
"""

from dataclasses import dataclass

import numpy as np

from neuraltable.llm.words import run_starts

# Long texts are split into lanes (independently merged segments) so they don't become stragglers in
# the vectorized loop. Splits are tried at this interval of A tokens, and need a shared boundary.
LANE_TOKENS = 128

# If one side of a group has more tokens than this, its ids are deduplicated and weighted by count.
_LARGE_GROUP_THRESHOLD = 16


@dataclass(frozen=True)
class GroupedTokens:
    """One tokenizer's token ids for a batch, and the number of tokens in each group."""

    ids: np.ndarray
    group_sizes: np.ndarray


def merge_in_lockstep(
    a_ends: np.ndarray, b_ends: np.ndarray, a_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's A and B token counts, in text order, using a two-pointer merge.

    ``a_ends`` and ``b_ends`` hold each token's end offset in the concatenated texts, and
    ``a_bounds`` holds the offsets of each text's A tokens. One state array tracks the pointers of
    all lanes. In each lane, an iteration advances the side whose token ends first, or advances both
    and emits a group if they end at the same offset. Finished lanes are dropped.
    """
    state = _init_lanes(a_ends, b_ends, a_bounds)
    a_sizes, b_sizes = np.zeros((2, len(a_ends)), np.int32)
    while state.size:
        a_idx, b_idx, a_start, b_start, a_stop = state
        end_diff = a_ends[a_idx] - b_ends[b_idx]
        a_idx += end_diff <= 0
        b_idx += end_diff >= 0
        aligned_lanes = np.flatnonzero(end_diff == 0)
        group_start = a_start[aligned_lanes]
        a_next = a_idx[aligned_lanes]
        b_next = b_idx[aligned_lanes]
        a_sizes[group_start], b_sizes[group_start] = (
            a_next - group_start,
            b_next - b_start[aligned_lanes],
        )
        a_start[aligned_lanes], b_start[aligned_lanes] = a_next, b_next
        if not (is_active := a_idx < a_stop).all():
            state = state.compress(is_active, axis=1)
    groups = np.flatnonzero(a_sizes)
    return a_sizes[groups], b_sizes[groups]


def links(
    a: GroupedTokens, b: GroupedTokens, owner_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expand all groups into links, returning each link's group owner id, ``pair_key`` and weight.

    The weights sum to the link count before deduplication. A run of one repeated character can form
    a single group with billions of links but only a few distinct ones.
    """
    (a_ids, a_weights, a_sizes), (b_ids, b_weights, b_sizes) = _compute_token_weights(
        a
    ), _compute_token_weights(b)
    group_ids = np.repeat(np.arange(len(a_sizes)), a_sizes)
    fanout = b_sizes[group_ids]
    offsets = (b_sizes.cumsum() - b_sizes)[group_ids] - (fanout.cumsum() - fanout)
    a_idx = np.repeat(np.arange(len(a_ids)), fanout)
    b_idx = np.arange(len(a_idx)) + offsets[a_idx]
    keys = pair_key(a_ids[a_idx], b_ids[b_idx])
    return owner_ids[group_ids][a_idx], keys, a_weights[a_idx] * b_weights[b_idx]


def pair_key(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    """Pack each pair of ids into one int64, with the A id in the upper 32 bits."""
    return a_ids.astype(np.int64) << 32 | b_ids


def _init_lanes(
    a_ends: np.ndarray, b_ends: np.ndarray, a_bounds: np.ndarray
) -> np.ndarray:
    """Build each lane's initial state: A and B pointers, A and B group starts, and A stop index."""
    split_candidates = np.arange(LANE_TOKENS, len(a_ends), LANE_TOKENS)
    is_aligned = (
        b_ends[np.searchsorted(b_ends, a_ends[split_candidates - 1])]
        == a_ends[split_candidates - 1]
    )
    lane_bounds = np.union1d(a_bounds, split_candidates[is_aligned])
    a_idx = lane_bounds[:-1]
    b_idx = np.searchsorted(b_ends, np.append(0, a_ends)[a_idx], side="right")
    return np.stack([a_idx, b_idx, a_idx, b_idx, lane_bounds[1:]])


def _compute_token_weights(
    tokens: GroupedTokens,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return token ids, weights and group sizes after deduplicating ids within large groups."""
    weights = np.ones(len(tokens.ids), np.int64)
    sizes = tokens.group_sizes
    if sizes.max(initial=0) <= _LARGE_GROUP_THRESHOLD:
        return tokens.ids, weights, sizes
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    large_group_tokens = np.flatnonzero(sizes[group_ids] > _LARGE_GROUP_THRESHOLD)
    keys = pair_key(group_ids[large_group_tokens], tokens.ids[large_group_tokens])
    order = np.argsort(keys)
    run_offsets = np.flatnonzero(run_starts(keys[order]))
    weights[large_group_tokens] = 0
    weights[large_group_tokens[order[run_offsets]]] = np.diff(
        run_offsets, append=len(order)
    )
    keep_mask = weights > 0
    return (
        tokens.ids[keep_mask],
        weights[keep_mask],
        np.bincount(group_ids[keep_mask], minlength=len(sizes)),
    )
