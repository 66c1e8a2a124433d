"""In-memory reference implementations of corpus operators, independent of the library."""

from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pandas as pd

from tests.llm.corpus import words_of


def compute_capped_targets(sizes: dict, weights: dict, max_epochs: int = 3) -> dict:
    """Allocate targets by weight, cap each at ``max_epochs * size`` and redistribute the excess."""
    targets, excess = dict.fromkeys(sizes, Fraction(0)), Fraction(sum(sizes.values()))
    while excess:
        uncapped = [name for name in sizes if targets[name] < max_epochs * sizes[name]]
        shares = {
            name: excess * weights[name] / sum(map(weights.get, uncapped))
            for name in uncapped
        }
        excess = 0
        for name, share in shares.items():
            excess += max(0, targets[name] + share - max_epochs * sizes[name])
            targets[name] = min(targets[name] + share, max_epochs * sizes[name])
    return {name: float(target) for name, target in targets.items()}


def edit_distance(left, right) -> int:
    offsets = np.arange(len(right) + 1)
    row, right = offsets, np.array(right)
    for item in left:
        costs = np.append(
            row[0] + 1, np.minimum(row[:-1] + (right != item), row[1:] + 1)
        )
        row = np.minimum.accumulate(costs - offsets) + offsets
    return int(row[-1])


def find_similar_pairs(
    texts: dict, threshold: Fraction = Fraction(4, 5)
) -> list[tuple]:
    """Return all ID pairs whose lowercased words have edit similarity of at least ``threshold``."""
    words = {doc_id: words_of((text or "").lower()) for doc_id, text in texts.items()}
    bags = {
        doc_id: {
            (word, i)
            for word, count in Counter(doc_words).items()
            for i in range(count)
        }
        for doc_id, doc_words in words.items()
    }
    ids = sorted(words, key=lambda doc_id: -len(words[doc_id]))
    pairs = []
    for pos, long_id in enumerate(ids):
        min_matches = int(-(-threshold * len(words[long_id]) // 1))
        for short_id in ids[pos + 1 :]:
            if len(words[short_id]) < min_matches:
                break
            if len(bags[long_id] & bags[short_id]) >= min_matches:
                left, right = (
                    list(map(hash, words[doc_id])) for doc_id in (long_id, short_id)
                )
                if (
                    left == right
                    or len(left) - edit_distance(left, right) >= min_matches
                ):
                    pairs.append((long_id, short_id))
    return pairs


def smallest_reached(nodes, edges) -> dict:
    components = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(components[node] for node in edge)
        if low != high:
            components = {
                node: low if label == high else label
                for node, label in components.items()
            }
    return components


def compute_quality_thresholds(df: pd.DataFrame, prior_docs: int = 100) -> dict:
    """Compute each rule's (lower, upper) bounds per language and source.

    The bounds are derived from exact weighted quantiles.
    """
    df = df[df["n_words"] > 0].fillna({"lang": "", "source": ""})
    thresholds = defaultdict(dict)
    for lang, source in set(zip(df["lang"], df["source"])):
        weights = np.full(len(df), 1 / len(df))
        for mask in (
            df["lang"] == lang,
            (df["lang"] == lang) & (df["source"] == source),
        ):
            weights = (mask.to_numpy() + prior_docs * weights) / (
                mask.sum() + prior_docs
            )

        def compute_quantiles(counts):
            values = counts / df["n_words"]
            return np.quantile(
                values, [0.1, 0.5, 0.9], weights=weights, method="inverted_cdf"
            )

        steps = {"word_chars": 1, "n_symbols": 1, "n_dup_lines": 1, "n_repeat_words": 3}
        for metric, step in steps.items():
            (low, median, high), resolution = (
                compute_quantiles(df[metric]),
                compute_quantiles(step)[2],
            )
            lower = (
                low - 3 * (median - low + resolution)
                if metric == "word_chars"
                else -np.inf
            )
            thresholds[lang, source][metric] = lower, high + 3 * (
                high - median + resolution
            )
    return thresholds
