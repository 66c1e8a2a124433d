"""Classify toxicity by comparing a text's compressed size under two Zstandard dictionaries.

Toxic text is mostly ordinary words, so dictionaries built from each class's most frequent terms
would differ only by noise. Instead, both share the same common terms, and each adds the
discriminative terms of its class. A *term* is a lowercased word or its stem, encoded as an
eight-byte hash. A dictionary match therefore saves the same few bytes regardless of word length,
and a term that only occurs as a substring of another word saves none.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from neuraltable.llm.words import Words, mix64, text_slices
from neuraltable.sources.scratch import staging
from neuraltable.sources.tables import map_concurrently

WINDOW_WORDS = 64
STEM_BYTES = 6

# Weight the peak window so that it scores the same as an equal saving spread over 16 windows.
PEAK_WEIGHT = 0.25

DICTIONARY_TERMS, COMMON_TERMS = 8192, 128

# Minimum between-class frequency ratio and G statistic for a term to count as discriminative.
MIN_RATIO, MIN_G = 30, 12

CALIBRATION_FOLDS = 4

# Zstandard stores a block raw if compressing saves too little. Zero padding forces compression.
_PADDING = bytes(48)


@dataclass(frozen=True)
class Dictionaries:
    """The contents of the two Zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def evidence(self, text: Column | str) -> Column:
        """Return the bytes the toxic dictionary saves over the ordinary one, normalized for length.

        Savings are summed over all windows and divided by the square root of the window count, so
        chance matches don't accumulate in long texts. The weighted peak saving is a lower bound, so
        a single toxic window is not diluted by the rest.
        """

        @arrow_udf("double")
        def compression_evidence(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compress_toxic = _build_compressor(self.toxic).compress
            compress_ordinary = _build_compressor(self.ordinary).compress

            def score_terms(terms: np.ndarray) -> float:
                starts = range(0, max(len(terms), 1), WINDOW_WORDS)
                windows = (
                    terms[start : start + WINDOW_WORDS].tobytes() + _PADDING
                    for start in starts
                )
                savings = [
                    len(compress_ordinary(window)) - len(compress_toxic(window))
                    for window in windows
                ]
                return max(
                    sum(savings) / len(savings) ** 0.5, PEAK_WEIGHT * max(savings)
                )

            for texts in batches:
                scores = []
                for batch in text_slices([pa.record_batch({"text": texts})]):
                    words, terms = _extract_terms(batch["text"])
                    scores += map(score_terms, np.split(terms, words.bounds[1:-1]))
                yield pa.array(scores, pa.float64())

        return compression_evidence(text)


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier: two dictionaries, a decision threshold and a logistic scale."""

    dictionaries: Dictionaries
    threshold: float
    scale: float

    def score(self, text: Column | str) -> Column:
        """Return a score in [0, 1], with 0.5 at the threshold. Null and empty texts score lower."""
        margin = (self.dictionaries.evidence(text) - self.threshold) / self.scale
        return 1 / (1 + exp(-margin))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_per_class: int = 8000
) -> ToxicityModel:
    """Train on at most ``max_per_class`` documents per class in ``labels(doc_id, toxic)``.

    The threshold is calibrated on a 25% holdout, using dictionaries trained on the rest; the final
    dictionaries use the full sample. Labels other than 0 and 1 and rows with a null id are ignored,
    and an id with conflicting labels is treated as toxic. All document rows with the same id count
    under its label, including duplicates. If either class has no examples, nothing scores as toxic.
    """
    with staging(docs.sparkSession, "toxicity") as stage:
        valid_labels_df = stage(
            labels.where(col("toxic").isin(0, 1))
            .groupBy("doc_id")
            .agg((F.max("toxic") == 1).alias("toxic"))
            .join(docs.select("doc_id").distinct(), "doc_id")
        )
        toxic_df, ordinary_df = (
            valid_labels_df.where(predicate)
            .orderBy(xxhash64("doc_id"), "doc_id")
            .limit(max_per_class)
            for predicate in ("toxic", "NOT toxic")
        )
        # Assign folds by text hash so duplicates can't leak between the training and holdout sets.
        is_holdout = (pmod(xxhash64("text"), CALIBRATION_FOLDS) == 0).alias("held")
        labeled_df = docs.select("doc_id", "text").join(
            broadcast(toxic_df.union(ordinary_df)), "doc_id"
        )
        sample_df = stage(labeled_df.select("text", "toxic", is_holdout))
        counts_df = stage(_aggregate_term_counts(sample_df))
        calibration_dicts = _train_dictionaries(counts_df, "toxic_fit", "ordinary_fit")
        holdout_scores = (
            sample_df.where("held")
            .select(calibration_dicts.evidence("text"), "toxic")
            .toArrow()
        )
        prior = valid_labels_df.agg(avg(col("toxic").cast("int"))).first()[0]
        final_dicts = _train_dictionaries(counts_df, "toxic", "ordinary")
    return ToxicityModel(
        final_dicts,
        *_calibrate(*(column.to_numpy() for column in holdout_scores), prior),
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows whose full ``text`` scores below 0.5, preserving all columns.

    Rows are scored independently, so duplicates get the same result and empty input returns no
    rows. Null and empty texts are kept, and a text exactly at the threshold is dropped.
    """
    return docs.where(model.score("text") < 0.5)


def _extract_terms(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the lowercased words without punctuation, and each word's stem hash and full hash."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN\s]+", " "
    )
    words = Words.of(normalized)
    return words, np.stack(
        [mix64(words.hashes(STEM_BYTES)), words.hashes()], axis=1
    ).view("<i8")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count terms per class and fold. A word counts once per text, for itself and for its stem."""
    for batch in text_slices(batches):
        words, terms = _extract_terms(batch["text"])
        row_indices = words.per_word(np.arange(len(batch)))
        _, unique_indices = np.unique(terms[:, -1] + row_indices, return_index=True)
        labels = batch.select(["toxic", "held"]).take(
            np.repeat(row_indices[unique_indices], terms.shape[1])
        )
        labeled_terms = pa.table(
            labels.append_column("term", pa.array(terms[unique_indices].ravel()))
        )
        yield from labeled_terms.group_by(labeled_terms.column_names).aggregate(
            [([], "count_all")]
        ).to_batches()


def _aggregate_term_counts(sample_df: DataFrame) -> DataFrame:
    """Return per-class counts, with and without the holdout, for terms seen more than once."""
    predicates = {"toxic": "toxic", "ordinary": "NOT toxic"}
    predicates |= {
        f"{name}_fit": f"{predicate} AND NOT held"
        for name, predicate in predicates.items()
    }
    return (
        sample_df.mapInArrow(
            _count_terms, "toxic boolean, held boolean, term long, count_all long"
        )
        .groupBy("term")
        .agg(
            *(
                expr(f"sum(if({predicate}, count_all, 0)) AS {name}")
                for name, predicate in predicates.items()
            )
        )
        .where("toxic + ordinary > 1")
    )


def _train_dictionaries(
    counts_df: DataFrame, toxic_col: str, ordinary_col: str
) -> Dictionaries:
    """Build each class's dictionary from its discriminative terms, followed by the common terms.

    The common terms have the same offset from the end in both dictionaries. Terms are ranked in
    Spark, and only the selected ones are collected to the driver.
    """
    totals = dict(
        zip(
            (toxic_col, ordinary_col),
            counts_df.agg(F.sum(toxic_col), F.sum(ordinary_col)).first(),
        )
    )

    def collect_top_terms(score: Column, limit: int) -> bytes:
        ranked_df = (
            counts_df.where(score.isNotNull())
            .orderBy(score.desc(), "term")
            .limit(limit)
        )
        terms = [row.term for row in ranked_df.select("term").collect()]
        return np.array(terms[::-1], "<i8").tobytes()

    def score_discriminative_terms(target_col: str, other_col: str) -> Column:
        if not all(totals.values()):
            return lit(None)
        rates = {name: col(name) / total for name, total in totals.items()}
        pooled_rate = greatest(col(target_col) + col(other_col), lit(1)) / sum(
            totals.values()
        )
        g_stat = 2 * sum(
            col(name) * coalesce(log(rates[name] / pooled_rate), lit(0))
            for name in rates
        )
        return when(
            (g_stat >= MIN_G) & (rates[target_col] >= MIN_RATIO * rates[other_col]),
            g_stat,
        )

    max_class_terms = DICTIONARY_TERMS - COMMON_TERMS - 1
    ranking_specs = [
        (score_discriminative_terms(*columns), max_class_terms)
        for columns in permutations(totals)
    ]
    ranking_specs.append((least(toxic_col, ordinary_col), COMMON_TERMS))
    *class_terms, common_terms = map_concurrently(
        counts_df.sparkSession, lambda spec: collect_top_terms(*spec), ranking_specs
    )
    # Zstandard doesn't index the last eight bytes, and sizes its hash table by content length.
    contents = (
        (terms + common_terms + bytes(8)).rjust(8 * DICTIONARY_TERMS, b"\0")
        for terms in class_terms
    )
    return Dictionaries(*contents)


def _calibrate(
    evidence: np.ndarray, is_toxic: np.ndarray, prior: float
) -> tuple[float, float]:
    """Return the threshold that minimizes prior-weighted error, and its maximum-likelihood scale.

    The threshold is at least one byte. Ties are broken toward a lower threshold: toxic examples
    are the minority class, so the lower tail of their scores is less certain.
    """
    if is_toxic.all() or not is_toxic.any():
        return 4.0, 1.0
    weights = np.where(
        is_toxic, prior / is_toxic.sum(), (1 - prior) / (~is_toxic).sum()
    )
    thresholds = np.geomspace(1, 32, 101)
    errors = ((evidence >= thresholds[:, None]) != is_toxic) @ weights
    best_thresholds = thresholds[errors <= errors.min() + 1e-12]
    threshold = best_thresholds[len(best_thresholds) // 3]
    margins = np.where(is_toxic, 1, -1) * (evidence - threshold)
    scales = np.geomspace(0.5, 32, 25)
    losses = np.logaddexp(0, -margins / scales[:, None]) @ weights
    return float(threshold), float(scales[losses.argmin()])


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a fast compressor that only matches whole term hashes and leaves other bytes raw."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        min_match=7,
        target_length=1,
        hash_log=17,
        window_log=17,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
