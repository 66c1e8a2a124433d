"""Audit filter overlap: what each filter removes in every ordering, and what it alone removes.

A single scan computes a bitmask of failed filters per document, and documents are then counted by
corpus partition and mask. All filter subsets are enumerated in Gray-code order, toggling one filter
at a time, to count the documents that pass each. The number removed at any step of any ordering is
the difference between two of those counts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
)

from neuraltable.functions.arrow import to_lists
from neuraltable.functions.columns import typed_literal
from neuraltable.llm.words import WORD_PATTERN
from neuraltable.operators.skew import join_group_table
from neuraltable.sources.scratch import checkpointed, staging

# Seven filters have 5,040 orderings, which gives 35,280 step rows per corpus partition.
MAX_FILTERS = 7

# Sentinel for the deduplication filter: a row fails if any smaller ``doc_id`` has the same text.
EXACT_DUPLICATE = None

# Reported counts: all documents, documents labelled good, and documents labelled toxic.
MEASURES = ("docs", "good", "toxic")


def standard_filters() -> dict[str, Column | None]:
    """Return failure conditions for short, repetitive, uppercase-heavy, markup or duplicate text."""
    text, words = col("text"), col("words")
    return {
        "A": size(words) < 200,
        "B": 2 * _cast_to_long(size(array_distinct(words))) < size(words),
        "C": 100 * _cast_to_long(regexp_count(text, lit("[A-Z]")))
        > 3 * _cast_to_long(length(text)),
        "D": text.rlike("[#$%&*|]"),
        "E": EXACT_DUPLICATE,
    }


@dataclass(frozen=True)
class FilterAudit:
    """Audit results. ``states`` has one row per ``part``, with an array for each of ``MEASURES``.

    Element ``s`` counts the documents that pass all filters whose bits are set in ``s``.
    """

    names: tuple[str, ...]
    states: DataFrame

    def steps(self) -> DataFrame:
        """Return one row per ``part``, ``filter_order`` (concatenated names) and 1-based ``step``.

        Each row counts the documents ``kept`` after this step, ``removed`` by it, ``redundant``
        (failing this filter but already removed), and failing only this filter (``unique_fails``).
        ``good_lost`` and ``toxic_lost`` count the labelled documents removed by this step.
        ``shapley`` is the number of documents the filter removes, summed over all orderings.
        """
        n_filters = len(self.names)
        full_mask = 2 ** len(self.names) - 1
        steps = [
            {
                "filter_order": "".join(self.names[i] for i in order),
                "step": position + 1,
                "filter": order[position],
                "before": sum(1 << i for i in order[:position]),
            }
            for order in permutations(range(n_filters))
            for position in range(n_filters)
        ]
        steps_schema = (
            "array<struct<filter_order: string, step: int, filter: int, before: int>>"
        )
        shapley_df = self.states.withColumn(
            "shares", array(*map(self._shapley, range(n_filters)))
        )

        def removed_expr(measure: str) -> str:
            return f"{measure}[before] - {measure}[before | bit]"

        return (
            shapley_df.select("*", inline(typed_literal(steps, steps_schema)))
            .withColumn("bit", expr("1 << filter"))
            .selectExpr(
                "part",
                "filter_order",
                "step",
                "docs[before | bit] AS kept",
                f"{removed_expr('docs')} AS removed",
                f"docs[0] - docs[bit] - ({removed_expr('docs')}) AS redundant",
                f"docs[{full_mask} - bit] - docs[{full_mask}] AS unique_fails",
                f"{removed_expr('good')} AS good_lost",
                f"{removed_expr('toxic')} AS toxic_lost",
                "shares[filter] AS shapley",
            )
        )

    def _shapley(self, filter_index: int) -> Column:
        """Return a filter's unnormalized Shapley value: its removals summed over all orderings.

        Each subset of ``k`` other filters is its exact prefix in ``k! (n - 1 - k)!`` orderings.
        """
        n_filters = len(self.names)
        bit = 1 << filter_index
        weights = [
            (
                0
                if subset & bit
                else factorial(k := subset.bit_count()) * factorial(n_filters - 1 - k)
            )
            for subset in range(2**n_filters)
        ]
        doc_counts = col("docs")
        weighted_removals = transform(
            typed_literal(weights, "array<long>"),
            lambda weight, subset: weight
            * (doc_counts[subset] - doc_counts[subset.bitwiseOR(bit)]),
        )
        return aggregate(
            weighted_removals, _cast_to_long(lit(0)), lambda acc, x: acc + x
        )


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, Column | None],
    part: str = "lang",
) -> FilterAudit:
    """Apply named filters to each full ``text`` and count the documents passing each filter subset.

    A filter is either ``EXACT_DUPLICATE`` or a failure condition on ``text`` and its ``words``. A
    row passes if the condition is null. ``labels`` has columns ``doc_id``, ``quality`` and
    ``toxic``. A document is good or toxic if any of its corresponding labels is 1.

    Null text and ``part`` values are treated as empty strings. Repeated rows are each counted but
    are not flagged as duplicates of one another, and rows with a null ID are excluded from
    duplicate detection. Other columns are ignored, and an empty input produces no rows.
    """
    if not 1 <= len(filters) <= MAX_FILTERS:
        raise ValueError(
            f"An audit takes 1 to {MAX_FILTERS} filters, got {len(filters)}"
        )
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("quality") == 1).alias("good"),
        F.max(col("toxic") == 1).alias("toxic"),
    )
    counts = array(count("*"), *map(count_if, MEASURES[1:])).alias("counts")
    with staging(docs.sparkSession, "filter-audit") as stage:
        failure_masks = stage(
            _compute_failure_masks(docs, list(filters.values()), part)
        )
        duplicate_groups = stage(
            failure_masks.groupBy("digest")
            .agg(F.min("doc_id").alias("first"), count("*").alias("n"))
            .where("n > 1")
        )
        dedup_bits = sum(
            1 << i
            for i, condition in enumerate(filters.values())
            if condition is EXACT_DUPLICATE
        )
        mask_counts = (
            join_group_table(
                failure_masks, duplicate_groups, "digest", "doc_id", 80, "left"
            )
            .join(doc_labels, "doc_id", "left")
            .groupBy(
                "part",
                expr(f"mask + if(doc_id > first, {dedup_bits}, 0)").alias("mask"),
            )
            .agg(counts)
        )
        return FilterAudit(
            tuple(filters),
            checkpointed(_compute_subset_counts(mask_counts, len(filters))),
        )


def count_survivors_per_subset(mask_counts: np.ndarray) -> np.ndarray:
    """Convert counts per failure mask (last axis) to counts of documents passing each subset.

    Tracks how many active filters each mask fails. Toggling a filter affects only the masks with
    its bit set, and the passing count changes only when a mask's failure count leaves or reaches 0.
    """
    masks = np.arange(mask_counts.shape[-1])
    failures = np.zeros_like(masks)
    n_passing = mask_counts.sum(axis=-1)
    active = 0
    subset_counts = np.empty_like(mask_counts)
    subset_counts[..., active] = n_passing
    for step in range(1, len(masks)):
        bit = step & -step
        active ^= bit
        delta = 1 if active & bit else -1
        affected = masks[masks & bit > 0]
        failures[affected] += delta
        status_changed = affected[failures[affected] == max(delta, 0)]
        n_passing = n_passing - delta * mask_counts[..., status_changed].sum(axis=-1)
        subset_counts[..., active] = n_passing
    return subset_counts


def _compute_failure_masks(
    docs: DataFrame, conditions: Sequence[Column | None], part: str
) -> DataFrame:
    """Return each row's ``doc_id``, ``part``, text ``digest`` and ``mask`` of failed filters."""
    tokenized_docs = docs.select(
        "doc_id",
        coalesce(col(part).cast("string"), lit("")).alias("part"),
        coalesce("text", lit("")).alias("text"),
    ).withColumn("words", regexp_extract_all("text", lit(WORD_PATTERN), 0))
    bits = (
        when(condition, 1 << i).otherwise(0)
        for i, condition in enumerate(conditions)
        if condition is not EXACT_DUPLICATE
    )
    digest = unhex(sha2("text", 256)).alias("digest")
    return tokenized_docs.select(
        "doc_id", "part", digest, sum(bits, lit(0)).alias("mask")
    )


def _compute_subset_counts(mask_counts: DataFrame, n_filters: int) -> DataFrame:
    @arrow_udf("array<array<long>>")
    def count_passing_docs(masks: pa.Array, counts: pa.Array) -> pa.Array:
        dense = np.zeros((len(masks), len(MEASURES), 2**n_filters), np.int64)
        part_indices = np.repeat(
            np.arange(len(masks)), masks.value_lengths().to_numpy()
        )
        values = counts.flatten(recursive=True).to_numpy().reshape(-1, len(MEASURES))
        dense[part_indices, :, masks.flatten().to_numpy()] = values
        return to_lists(count_survivors_per_subset(dense))

    per_part = mask_counts.groupBy("part").agg(
        collect_list(struct("mask", "counts")).alias("cells")
    )
    states = per_part.withColumn(
        "states", count_passing_docs("cells.mask", "cells.counts")
    )
    return states.select(
        "part", *(states.states[i].alias(name) for i, name in enumerate(MEASURES))
    )


def _cast_to_long(column: Column) -> Column:
    return column.cast("long")
