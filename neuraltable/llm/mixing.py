"""Mix sources according to target weights and partition the mixture into representative shards.

Each source's documents are put in a seeded order and treated as one word stream, split into blocks.
Its target is converted to an exact quota of block draws, which ``splitting_tree`` distributes across
shards. A seeded permutation per source and epoch maps draws to blocks without replacement, so no
two shards get the same block in an epoch. The mixture consists of the document spans (``pieces``)
that fall within the sampled blocks.

Sources, weights and quotas are stored in DataFrames, so the number of sources is not limited.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_repeat,
    arrays_zip,
    arrow_udf,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from neuraltable.functions.columns import add_pushdown_barrier, typed_literal
from neuraltable.functions.numbers import quoted
from neuraltable.llm.splitting_tree import assign_section_shards, permute_indices
from neuraltable.llm.words import Words, text_slices, word_count
from neuraltable.operators.running import with_prefix_sums
from neuraltable.operators.skew import find_hot_keys, join_group_table, salted_join
from neuraltable.sources.scratch import Stage, checkpointed, staging
from neuraltable.sources.tables import create_local_df

# Number of draws that each task assigns to shards.
SECTION_DRAWS = 2**20

type Weights = Mapping[str | None, float] | DataFrame


@dataclass(frozen=True)
class MixturePlan:
    """A sampling plan that records which spans a mixture includes, without extracting their text.

    ``uses`` has one row per input row, with ``row_key``, ``size``, ``source_size``, ``target`` and
    ``pieces``. Each piece has its ``shard``, ``draw``, word offset ``first`` and length ``words``.
    """

    docs: DataFrame
    uses: DataFrame
    n_shards: int
    block_words: int
    seed: int

    def report(self) -> DataFrame:
        """Return each input row's sizes, target, sampled word count (``taken``) and ``shards``."""
        return self.uses.selectExpr(
            "row_key.doc_id",
            "size",
            "source_size",
            "target",
            "aggregate(pieces.words, 0L, (total, more) -> total + more) AS taken",
            "size(pieces) AS n_pieces",
            "sort_array(array_distinct(pieces.shard)) AS shards",
            f"{self.block_words} AS block_words",
        )

    def documents(self) -> DataFrame:
        """Build the mixture: one row per span with the input columns, shuffled within each shard.

        Spans keep trailing whitespace, so those of a whole document concatenate to its text.
        """
        keyed_docs = _with_row_key(self.docs, self.seed)
        hot_keys = None
        duplicates = self.uses.groupBy("row_key").count().where("count > 1")
        if not duplicates.isEmpty():
            keyed_docs = keyed_docs.dropDuplicates(["row_key"])
            hot_keys = find_hot_keys(duplicates, "row_key", "count")
        needs_slicing = array_min("pieces.words") < col("size")
        sliced_texts = _extract_word_ranges(
            when(needs_slicing, col("text")), "pieces.first", "pieces.words"
        )
        texts = coalesce(sliced_texts, array_repeat("text", size("pieces"))).alias(
            "text"
        )
        return (
            salted_join(
                self.uses.where("size(pieces) > 0"),
                keyed_docs,
                ["row_key"],
                hot_keys,
                "number",
            )
            .select("row_key", "pieces", "row", texts)
            .select("row_key", "row", inline(arrays_zip("pieces", "text")))
            .repartitionById(self.n_shards, "pieces.shard")
            .sortWithinPartitions(xxhash64("pieces", "row_key.draw"), "row_key")
            .select("row.*", "text")
            .select(*map(quoted, self.docs.columns))
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    shard_words: int = 4_000_000,
    min_shards: int = 16,
    seed: int = 0,
) -> MixturePlan:
    """Plan a mixture of ``share`` times the total word count of ``docs(doc_id, source, text)``.

    ``weights`` is a mapping or a DataFrame of ``source`` and ``weight``. Each source contributes its
    target rounded to whole words, and no word is repeated until its source has been exhausted.

    Null is treated as a regular source, and sources without a weight contribute nothing. Null and
    empty texts have size 0 and are never sampled, and long texts simply span more blocks. Duplicate
    rows are counted separately. Other columns pass through, and empty input yields an empty
    mixture. The result is deterministic for a given seed, including tie-breaking.
    """
    if (
        min(max_epochs, block_words, shard_words, min_shards) < 1
        or not 0 <= share < math.inf
    ):
        raise ValueError(
            "Epochs, blocks and shards must be positive, and the share not negative"
        )
    source_key = struct("row.source").alias("origin")
    doc_sizes = _with_row_key(docs, seed).select(
        "row_key", source_key, word_count("text").alias("size")
    )
    with staging(docs.sparkSession, "mixing") as stage:
        doc_sizes = stage(doc_sizes.withColumn("number", monotonically_increasing_id()))
        agg_exprs = F.sum("size").alias("source_size"), count("*").alias("n")
        source_sizes = doc_sizes.groupBy("origin").agg(*agg_exprs)
        targets = with_targets(
            stage(_join_weights(source_sizes, weights)), share, max_epochs
        )
        sources = stage(_with_quotas(targets, block_words, stage))
        n_words, n_draws = sources.agg(F.sum("quota"), F.sum("draws")).fillna(0).first()
        n_shards = max(min_shards, math.ceil(n_words / shard_words))
        sampled_blocks = draw_blocks(sources, n_draws, n_shards, block_words, seed)
        sort_cols = ["origin", "row_key", "number"]
        doc_offsets = with_prefix_sums(doc_sizes, sort_cols, {"at": col("size")}, stage)
        docs_with_quotas = join_group_table(
            doc_offsets, sources, "origin", "number", 256
        )
        doc_spans = checkpointed(
            _with_pieces(docs_with_quotas, sampled_blocks, block_words)
        )
    return MixturePlan(docs, doc_spans, n_shards, block_words, seed)


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights by cycling ``pattern`` over the sources, sorted by code point with null last."""
    with staging(docs.sparkSession, "weights") as stage:
        sources = docs.select("source").distinct()
        sort_cols = [asc_nulls_last("source")]
        ranked = with_prefix_sums(sources, sort_cols, {"place": lit(1)}, stage)
        weight = typed_literal(list(pattern), "array<double>")[
            col("place") % len(pattern)
        ]
        return checkpointed(ranked.select("source", weight.alias("weight")))


def with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` word count, based on its ``source_size`` and ``weight``.

    Words are allocated in proportion to weight, with each source capped at ``max_epochs``. The
    excess is redistributed to the other sources by weight (water-filling), increasing the words per
    unit of weight until no further source reaches its cap.
    """
    weight = col("weight")
    capacity = max_epochs * col("source_size")
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= words_per_weight * weight
        total_words, capped_words, uncapped_weight, has_invalid_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, capacity).otherwise(0)),
            F.sum(when(~is_capped, weight)),
            bool_or((weight < 0) | (weight >= math.inf)),
        ).first()
        if has_invalid_weight:
            raise ValueError("Weights must be finite and not negative")
        if (
            not uncapped_weight
            or (updated := (share * total_words - capped_words) / uncapped_weight)
            <= words_per_weight
        ):
            return sources.withColumn(
                "target", least(words_per_weight * weight, capacity.cast("double"))
            )
        words_per_weight = updated


def draw_blocks(
    sources: DataFrame, n_draws: int, n_shards: int, block_words: int, seed: int
) -> DataFrame:
    """Assign each ``draw`` a ``shard``, a ``block``, and the number of words to take (``wanted``).

    A source's full blocks are reshuffled every epoch, and its trailing partial block is drawn last.
    Only the source's final draw may take less than its entire block.
    """
    section_size = SECTION_DRAWS

    def assign_draws(section_sources: pa.Table) -> pa.Table:
        section_sources = section_sources.sort_by("first_draw")
        columns = {
            name: section_sources[name].to_numpy()
            for name in section_sources.column_names
        }
        section = int(columns["section"][0])
        draw_ends = columns["first_draw"] + columns["draws"]
        quotas = np.diff(
            draw_ends.clip(max=(section + 1) * section_size),
            prepend=section * section_size,
        )
        shards = assign_section_shards(
            quotas, section, section_size, n_draws, n_shards, seed
        )
        columns = {name: np.repeat(values, quotas) for name, values in columns.items()}
        draws = section * section_size + np.arange(len(shards))
        epochs, positions = np.divmod(draws - columns["first_draw"], columns["blocks"])
        blocks = permute_indices(
            positions, columns["source_size"] // block_words, columns["key"] + epochs
        )
        remaining_words = (
            columns["quota"] - epochs * columns["source_size"] - positions * block_words
        )
        draw_sizes = remaining_words.clip(max=block_words)
        output_arrays = (
            draws,
            shards.astype(np.int32),
            columns["first_block"] + blocks,
            draw_sizes,
        )
        return pa.table(output_arrays, ["draw", "shard", "block", "wanted"])

    sections_expr = f"sequence(first_draw div {section_size}, (first_draw + draws - 1) div {section_size})"
    return (
        sources.where("draws > 0")
        .withColumn("key", xxhash64(lit(seed), "origin"))
        .withColumn("section", explode(expr(sections_expr)))
        .drop("origin")
        .groupBy("section")
        .applyInArrow(assign_draws, "draw long, shard int, block long, wanted long")
        # Force a sort-merge join: Spark estimates this to be as small as sources and would broadcast it.
        .hint("merge")
    )


def _join_weights(sizes: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weights = create_local_df(
            sizes.sparkSession, weights.items(), "source string, weight double"
        )
    by_source = weights.groupBy(struct("source").alias("origin"))
    source_weights = by_source.agg(F.max("weight").cast("double").alias("weight"))
    return sizes.join(source_weights, "origin", "left").withColumn(
        "weight", expr("coalesce(weight, 0)")
    )


def _with_quotas(sources: DataFrame, block_words: int, stage: Stage) -> DataFrame:
    """Add each source's word ``quota``, its ``blocks`` and ``draws`` counts, and its start offsets."""

    def block_count_expr(words_expr: str) -> str:
        return f"({words_expr} + {block_words - 1}) div {block_words}"

    draws_expr = f"if(quota > 0, quota div source_size * blocks + {block_count_expr('quota % source_size')}, 0)"
    quotas = sources.selectExpr(
        "*",
        "bigint(bround(target)) AS quota",
        f"{block_count_expr('source_size')} AS blocks",
    ).withColumn("draws", expr(draws_expr))
    offset_to_size_col = {
        "first_word": "source_size",
        "first_block": "blocks",
        "first_draw": "draws",
    }
    sum_cols = {name: col(size_col) for name, size_col in offset_to_size_col.items()}
    return with_prefix_sums(quotas, ["origin"], sum_cols, stage)


def _with_pieces(
    df: DataFrame, sampled_blocks: DataFrame, block_words: int
) -> DataFrame:
    """Split each row at block boundaries and collect the sampled spans into ``pieces``."""
    group_cols = ["number", "row_key", "size", "source_size", "target"]
    block_range_expr = f"sequence(at div {block_words}, (at + greatest(size - 1, 0)) div {block_words})"
    span = when(col("words") > 0, struct("shard", "draw", "first", "words"))
    return (
        df.withColumn("at", expr("at - first_word"))
        .withColumn("place", explode(expr(block_range_expr)))
        # Give each row without words a unique, nonexistent block id to avoid skewing the join.
        .selectExpr(
            *group_cols,
            "if(size > 0, first_block + place, -1 - number) AS block",
            f"place * {block_words} - at AS border",
        )
        .join(sampled_blocks, "block", "left")
        .withColumn("first", expr("greatest(border, 0)"))
        .withColumn("words", expr("least(border + coalesce(wanted, 0), size) - first"))
        .groupBy(*group_cols)
        .agg(sort_array(collect_list(span)).alias("pieces"))
    )


def _extract_word_ranges(text: Column, starts: str, counts: str) -> Column:
    """Extract word ranges from ``text``, keeping trailing whitespace. Null text returns null."""

    def slice_text(
        words: Words, row_idx: int, starts: np.ndarray, counts: np.ndarray
    ) -> list[bytes]:
        text_start, text_end = words.text_offsets[row_idx : row_idx + 2]
        offsets = np.r_[
            text_start,
            words.starts[words.bounds[row_idx] + 1 : words.bounds[row_idx + 1]],
            text_end,
        ]
        byte_ranges = map(slice, offsets[starts], offsets[starts + counts])
        return [words.data[byte_range].tobytes() for byte_range in byte_ranges]

    @arrow_udf("array<string>")
    def word_ranges(texts: pa.Array, starts: pa.Array, counts: pa.Array) -> pa.Array:
        results = []
        for batch in text_slices(
            [pa.record_batch({"text": texts, "at": starts, "count": counts})]
        ):
            words = Words.of(batch["text"])
            for row_idx, (text, *ranges) in enumerate(zip(*batch.columns)):
                ranges = (list_scalar.values.to_numpy() for list_scalar in ranges)
                results.append(
                    slice_text(words, row_idx, *ranges) if text.is_valid else None
                )
        return pa.array(results, pa.list_(pa.string()))

    return word_ranges(text, starts, counts)


def _with_row_key(docs: DataFrame, seed: int) -> DataFrame:
    """Return ``text``, a ``row`` struct of the other columns, and a seeded sort key, ``row_key``.

    The key orders rows within a source and distinguishes rows that differ in any column.
    """
    row = struct(*map(quoted, docs.drop("text").columns)).alias("row")
    shuffle_hash = xxhash64(lit(seed), "row.doc_id", isnull("text"), "text").alias(
        "draw"
    )
    row_key = struct(shuffle_hash, "row.doc_id", xxhash64(to_json("row")).alias("rest"))
    # Hide the key's dependency on every column from Catalyst, or each would double planning time.
    return add_pushdown_barrier(docs.select(row, "text"), "row").withColumn(
        "row_key", row_key
    )
