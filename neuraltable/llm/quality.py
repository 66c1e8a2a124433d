"""Quality rules with adaptive limits per language and source.

Typical word lengths and symbol ratios differ between languages and between prose and code. Each
group's measures are therefore summarized in quantile sketches, and a document fails if it lies far
beyond its group's tail quantile. Unlike a percentile cutoff, this drops nothing from a clean group,
and unlike quartiles, tail quantiles also work for measures that are mostly zero.

The sketch is a histogram with logarithmic bins (Masson, Rim and Lee, "DDSketch", 2019). It is
stored as a regular DataFrame, and sketches can be merged in any order by summing their counts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import starmap

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    isnull,
    lit,
    log,
    posexplode,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from neuraltable.llm.words import GOLDEN, Words, covered, text_slices, window_hashes
from neuraltable.operators.skew import broadcast_if_small, join_group_table
from neuraltable.sources.scratch import Stage, checkpointed, staging

MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
REPEAT_WINDOW = 3
SYMBOLS = b"#*$%&|<>"

# Ratio between adjacent bins, which bounds the relative error of a quantile at 0.25%.
BIN_GROWTH = 1.005

# Maximum size of one measure's sketch, given that counts per word lie between 2**-31 and 2**31.
_SKETCH_BYTES = 48 * math.ceil(62 / math.log2(BIN_GROWTH))

_GROUP_COLUMNS = ("lang", "source")


@dataclass(frozen=True)
class Rule:
    """An upper or two-sided limit on a count per word. One occurrence adds ``step`` to the count."""

    name: str
    count: str
    step: int = 1
    two_sided: bool = False

    @property
    def value(self) -> Column:
        return try_divide(self.count, "n_words")


RULES = (
    Rule("word_length", "word_chars", two_sided=True),
    Rule("symbols", "n_symbols"),
    Rule("duplicate_lines", "n_dup_lines"),
    Rule("repeated_words", "n_repeat_words", step=REPEAT_WINDOW),
)


@dataclass(frozen=True)
class OutlierFences:
    """Settings for deriving outlier limits from a group's quantiles.

    A limit lies ``spreads`` times the spread beyond the ``tail`` quantile. The spread is the
    distance from the median to that quantile, plus the effect of one occurrence in a text at the
    group's lower tail quantile of length. Each group is smoothed toward its language, and each
    language toward the whole corpus, with a prior weight of ``prior_docs`` documents, so the weight
    of a group's own data grows smoothly with its size.
    """

    spreads: float = 3.0
    tail: float = 0.9
    prior_docs: float = 100.0
    rules: tuple[Rule, ...] = RULES


def compute_text_measures(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with five count columns, all 0 for null or empty text.

    The columns are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line), and ``n_repeat_words`` (words
    in any trigram that occurs more than once in the text).
    """

    def measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = batch["text"].fill_null("")
            words, raw_texts = (
                Words.of(texts),
                texts.cast(pa.large_binary()).to_pylist(),
            )
            n_whitespace = np.diff(words.text_offsets) - words.sum_per_text(
                words.ends - words.starts
            )
            counts = (
                words.counts,
                pc.utf8_length(texts).to_numpy() - n_whitespace,
                [len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts],
                [_count_duplicate_lines(text) for text in raw_texts],
                _count_repeated_words(words),
            )
            yield pa.record_batch(
                [*batch.drop_columns("text").columns, *counts], column_names
            )

    measure_schema = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    measure_schema = StructType.fromDDL(measure_schema)
    docs = docs.drop(*measure_schema.names)
    schema = StructType([*docs.drop("text").schema, *measure_schema])
    column_names = schema.names
    return docs.mapInArrow(measure_batches, schema)


def build_histogram_sketch(
    measures: DataFrame, rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """Count non-blank documents as ``n`` per ``lang``, ``source``, ``measure`` and ``bin``.

    Measures are indexed in rule order, followed by the inverse word count. A value of 0 maps to a
    null bin. The union of several sketches is the sketch of their combined documents.
    """
    values = (*(rule.value for rule in rules), 1 / col("n_words"))
    bins = array(*(ceil(log(value) / math.log(BIN_GROWTH)) for value in values))
    return (
        measures.where("n_words > 0")
        .select(*_GROUP_COLUMNS, posexplode(bins).alias("measure", "bin"))
        .groupBy(*_GROUP_COLUMNS, "measure", "bin")
        .agg(F.count("*").alias("n"))
    )


def compute_quality_limits(
    sketches: DataFrame, fences: OutlierFences = OutlierFences()
) -> DataFrame:
    """Compute each rule's ``limits`` (``low``, ``high``) per ``group`` (language and source)."""
    cdf = F.sum("share").over(Window.partitionBy("group", "measure").orderBy("bin"))
    bin_midpoint = coalesce(F.pow(lit(BIN_GROWTH), col("bin") - 0.5), lit(0.0))

    def quantile(measure_idx: int, q: float) -> Column:
        reaches_quantile = (col("measure") == measure_idx) & (col("so_far") >= q - 1e-9)
        return F.min(when(reaches_quantile, bin_midpoint))

    def compute_rule_limits(measure_idx: int, rule: Rule) -> Column:
        low, median, high = (
            quantile(measure_idx, q) for q in (1 - fences.tail, 0.5, fences.tail)
        )
        resolution = rule.step * quantile(len(fences.rules), fences.tail)
        low = (
            low - fences.spreads * (median - low + resolution)
            if rule.two_sided
            else lit(0.0)
        )
        high = high + fences.spreads * (high - median + resolution)
        return struct(low.alias("low"), high.alias("high")).alias(rule.name)

    with staging(sketches.sparkSession, "quality") as stage:
        smoothed = _smooth_with_parent(
            stage(sketches), len(_GROUP_COLUMNS), fences, stage
        )
        limits = struct(*starmap(compute_rule_limits, enumerate(fences.rules))).alias(
            "limits"
        )
        return checkpointed(
            smoothed.withColumn("so_far", cdf).groupBy("group").agg(limits)
        )


def evaluate_quality(
    docs: DataFrame, fences: OutlierFences = OutlierFences()
) -> DataFrame:
    """Return ``doc_id``, measures, ``base_failed``, ``kept`` and ``failed_rules`` for each row.

    The base rules reject texts under 50 words, including null and empty ones, and texts with over
    50% repeated words. The rest are checked against the limits for their language and source. Null
    is treated as a regular language or source, duplicate rows are each counted, limits are
    inclusive, and other columns are ignored. Texts are never truncated, and empty input returns no
    rows.
    """
    return _apply_quality_rules(docs.select("doc_id", *_GROUP_COLUMNS, "text"), fences)


def drop_low_quality(
    docs: DataFrame, fences: OutlierFences = OutlierFences()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all input columns."""
    content_hash = xxhash64(isnull("lang"), *_GROUP_COLUMNS, "text")
    row_key = struct("doc_id", content_hash.alias("content")).alias("row_key")
    failed = _apply_quality_rules(
        docs.select(row_key, *_GROUP_COLUMNS, "text"), fences
    ).where("NOT kept")
    rows = docs.select(row_key, struct("*").alias("row"))
    passed = rows.join(
        broadcast_if_small(failed.select("row_key"), 64), "row_key", "anti"
    )
    return passed.select("row.*")


def _apply_quality_rules(docs: DataFrame, fences: OutlierFences) -> DataFrame:
    measures = checkpointed(compute_text_measures(docs))
    limits = compute_quality_limits(
        build_histogram_sketch(measures, fences.rules), fences
    )

    def name_if_failed(rule: Rule) -> Column:
        rule_limits = col("limits")[rule.name]
        return when(~rule.value.between(rule_limits.low, rule_limits.high), rule.name)

    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    failed_rules = array_compact(array(*map(name_if_failed, fences.rules)))
    grouped = measures.withColumn("group", _group_key(len(_GROUP_COLUMNS)))
    return (
        join_group_table(grouped, limits, "group", measures.columns[0], 512, "left")
        .withColumn("base_failed", expr(base_failed))
        .withColumn("kept", ~col("base_failed") & (size(failed_rules) == 0))
        .withColumn("failed_rules", failed_rules)
        .drop("group", "limits", *_GROUP_COLUMNS)
    )


def _group_key(depth: int) -> Column:
    """Build the grouping key for a depth: corpus (0), language (1), or language and source (2)."""
    return array(*(col(name).cast("string") for name in _GROUP_COLUMNS[:depth])).cast(
        "array<string>"
    )


def _smooth_with_parent(
    sketches: DataFrame, depth: int, fences: OutlierFences, stage: Stage
) -> DataFrame:
    """Compute each bin's ``share`` of its group, using the scaled parent histogram as a prior."""
    bin_keys = ["group", "measure", "bin"]
    counts = sketches.withColumn("group", _group_key(depth)).select(*bin_keys, "n")
    if depth:
        scaled_bin = struct("measure", "bin", fences.prior_docs * col("share"))
        bins = collect_list(scaled_bin).alias("bins")
        row_bytes = (len(fences.rules) + 1) * _SKETCH_BYTES
        parents = _smooth_with_parent(sketches, depth - 1, fences, stage)
        parents = stage(parents.groupBy(col("group").alias("parent")).agg(bins))
        groups = counts.select(
            "group", F.slice("group", 1, depth - 1).alias("parent")
        ).distinct()
        priors = join_group_table(groups, parents, "parent", "group", row_bytes)
        counts = counts.union(priors.select("group", inline("bins")))
    total = F.sum("n").over(Window.partitionBy("group", "measure"))
    return (
        counts.groupBy(*bin_keys)
        .agg(F.sum("n").alias("n"))
        .withColumn("share", col("n") / total)
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    text_indices = words.per_word(np.arange(len(words.counts), dtype=np.uint64))
    windows = window_hashes(words.hashes(), REPEAT_WINDOW) + text_indices * GOLDEN
    repeated = words.starts_window(REPEAT_WINDOW)
    repeated[repeated] = pd.Index(windows[repeated]).duplicated(keep=False)
    return words.sum_per_text(covered(repeated, REPEAT_WINDOW))
