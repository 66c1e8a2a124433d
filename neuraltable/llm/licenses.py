"""Detect license notices with a paragraph classifier, using DataFrame operations only.

A logistic regression over sparse word n-grams scores each paragraph against every license family.
Classification is multi-label: a paragraph may match several families, and is ``unknown`` if it
matches none. Probabilities are calibrated using a model trained with some wordings and entire
families held out.

A prediction is accepted only if the paragraph also matches one of that family's templates: it must
contain the template's distinctive n-grams, and most of the remaining ones, in template order.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    arrays_zip,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    exp,
    explode,
    inline,
    lag,
    lit,
    lower,
    min_by,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from neuraltable.functions.columns import add_pushdown_barrier, typed_literal, name_at
from neuraltable.llm.license_examples import (
    ANY_NUMBER,
    END,
    HOLDOUT_INTERVAL,
    NUMBER,
    START,
    Vocabulary,
    is_held,
    build_template_ngrams,
    build_training_examples,
    vocabulary,
)
from neuraltable.llm.license_notices import FAMILIES, PROPRIETARY, LicenseFamily
from neuraltable.sources.scratch import cached, staging
from neuraltable.sources.tables import create_local_df, map_concurrently

UNKNOWN = "unknown"

# A paragraph ends at a blank line, or at a line break after the end of a sentence.
PARAGRAPH_BREAK = r"\n(?:[ \t\r]*+\n|(?<=[.!?]\n)|(?<=[.!?]\r\n))"

# Minimum probability to predict a family. Kept low because a template match is also required.
MIN_PROBABILITY = 0.1

MIN_SIMILARITY = 0.6

# Weak cues only apply to paragraphs with at most this many words.
SHORT_PARAGRAPH_WORDS = 30

# The gap between two matched n-grams may differ from the template's by up to this many words.
MAX_OFFSET_DRIFT = 6

# "All rights reserved" is treated as a preamble if a grant follows within this many paragraphs.
PREAMBLE_PARAGRAPHS = 2

_PARAGRAPH_KEYS = ["doc_id", "version", "paragraph"]
_TEMPLATE_SCHEMA = (
    "label int, feature int, template int, offset int, weight double, required boolean, "
    "n_required int, is_weak boolean, is_heading boolean"
)


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated classifier parameters and the template rows from ``build_template_ngrams``.

    ``weights`` has one row per n-gram and one column per family.
    """

    families: list[str]
    ngrams: list[str]
    weights: np.ndarray
    biases: np.ndarray
    templates: list[dict]


def fit_license_model(
    docs: DataFrame,
    families: Mapping[str, LicenseFamily] = FAMILIES,
    max_negatives: int = 2000,
) -> LicenseModel:
    """Train on the families' notices plus one paragraph each from up to ``max_negatives`` documents.

    Sampled paragraphs serve as negative (``unknown``) examples, unless they match a template. The
    sample may be empty.
    """
    spark = docs.sparkSession
    family_specs = list(families.values())
    vocab = vocabulary(family_specs)
    labels = range(len(family_specs))
    ngrams = vocab.ngrams
    templates = build_template_ngrams(
        family_specs, {ngram: i for i, ngram in enumerate(ngrams)}
    )
    synthetic = (
        (i, *example) for i, example in enumerate(build_training_examples(family_specs))
    )
    synthetic = create_local_df(
        spark, synthetic, "example long, text string, labels array<int>, held boolean"
    )
    train_labels = [label for label in labels if not is_held(label)]
    with staging(spark, "licenses") as stage:
        texts = stage(
            synthetic.union(_sample_unlabelled_paragraphs(docs, max_negatives))
        )
        hits = stage(_hits(texts, ["example"], ngrams))
        candidates = hits.where("example < 0").withColumn(
            "label", explode(lit(list(labels)))
        )
        sampled_notices = _match_templates(candidates, ["example"], templates).where(
            "follows"
        )
        examples = stage(
            texts.join(sampled_notices, "example", "anti")
            .join(hits, "example", "left")
            .groupBy("labels", "held", coalesce(_features(), array()).alias("features"))
            .count()
            .repartition(1)
            .sortWithinPartitions("labels", "held", "features")
        )
        fit_args = [(examples.where("NOT held"), train_labels), (examples, labels)]
        calibration_coefs, final_coefs = map_concurrently(
            spark, lambda args: _fit_logistic_regression(*args, vocab), fit_args
        )
        holdout_rows = examples.where("held").collect()
    slope, intercept = _calibrate(
        np.array(
            [calibration_coefs[[*row.features, -1]].sum(axis=0) for row in holdout_rows]
        ),
        np.array(
            [[label in row.labels for label in train_labels] for row in holdout_rows]
        ),
        np.array([row["count"] for row in holdout_rows]),
    )
    weights = (slope * final_coefs[:-1]).round(4)
    biases = (slope * final_coefs[-1] + intercept).round(4)
    return LicenseModel(list(families), ngrams, weights, biases, templates)


def classify_paragraphs(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Score every paragraph that contains at least one n-gram from the model's vocabulary.

    Returns ``doc_id``, the text hash ``version``, the zero-based ``paragraph`` index, ``n_words``,
    ``hits``, the per-family ``probabilities``, and ``unknown``, the probability that none applies.
    """
    paragraphs = docs.select(
        "doc_id",
        xxhash64("text").alias("version"),
        split("text", PARAGRAPH_BREAK).alias("paragraphs"),
    ).select("doc_id", "version", posexplode("paragraphs").alias("paragraph", "text"))
    weights = typed_literal(model.weights.tolist(), "array<array<double>>")
    logits = aggregate(
        _features(),
        typed_literal(model.biases.tolist(), "array<double>"),
        lambda acc, feature: zip_with(acc, weights[feature], lambda x, y: x + y),
    )
    probabilities = transform(logits, lambda logit: 1 / (1 + exp(-logit)))
    scored = _hits(paragraphs, _PARAGRAPH_KEYS, model.ngrams).withColumn(
        "probabilities", probabilities
    )
    unknown_probability = aggregate(
        "probabilities", lit(1.0), lambda acc, p: acc * (1 - p)
    )
    return add_pushdown_barrier(scored, "probabilities").withColumn(
        UNKNOWN, unknown_probability
    )


def find_notices(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return one row per paragraph and predicted family that is confirmed by a template match.

    Each row has the classifier's ``probability``, the template similarity ``likeness`` (the total
    weight of the n-grams matched in order), and ``evidence`` (the number of those n-grams).
    """
    predictions = (
        classify_paragraphs(docs, model)
        .select("*", posexplode("probabilities").alias("label", "probability"))
        .where(col("probability") >= MIN_PROBABILITY)
    )
    family = name_at(model.families, "label").alias("family")
    return (
        _match_templates(
            predictions, [*_PARAGRAPH_KEYS, "probability"], model.templates
        )
        .where("follows")
        .groupBy(*_PARAGRAPH_KEYS, "label", "probability")
        .agg(F.max(struct("evidence", "likeness")).alias("best"))
        .select(
            *_PARAGRAPH_KEYS, family, "probability", "best.likeness", "best.evidence"
        )
    )


def scan_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return the confirmed ``licenses``, ``n_notices`` and primary ``license`` for each ``doc_id``.

    The primary license is the family with the most ``evidence`` across its notices, reported with
    their maximum ``probability`` and ``likeness``. Ties are broken by earliest paragraph, then by
    name. "All rights reserved" is not counted as a separate notice if a grant closely follows it.

    Documents without a notice, including null or empty ones, are ``unknown`` with null metrics. Rows
    with the same id, including null, are treated as one document, and its duplicate texts count
    once. Other columns are ignored. Texts are never truncated, and empty input returns no rows.
    """
    paragraph_window = Window.partitionBy("doc_id", "version").orderBy("paragraph")
    is_grant = col("family") != PROPRIETARY
    is_notice = is_grant | ~bool_or(is_grant).over(
        paragraph_window.rangeBetween(0, PREAMBLE_PARAGRAPHS)
    )
    metrics = struct("family", "probability", "likeness", "evidence")
    doc_licenses = (
        find_notices(docs, model)
        .withColumn("counts", is_notice)
        .where("counts")
        .groupBy("doc_id", "family")
        .agg(
            *(F.max(name).alias(name) for name in ("probability", "likeness")),
            F.sum("evidence").alias("evidence"),
            F.min("paragraph").alias("first"),
            count("*").alias("n_notices"),
        )
        .groupBy(col("doc_id").alias("found_in"))
        .agg(
            min_by(metrics, struct(-col("evidence"), "first", "family")).alias("main"),
            sort_array(collect_list("family")).alias("licenses"),
            F.sum("n_notices").alias("n_notices"),
        )
    )
    doc_ids = docs.select("doc_id").distinct()
    return doc_ids.join(
        doc_licenses, col("doc_id").eqNullSafe(col("found_in")), "left"
    ).select(
        "doc_id",
        coalesce("main.family", lit(UNKNOWN)).alias("license"),
        "main.probability",
        "main.likeness",
        "main.evidence",
        coalesce("licenses", array()).alias("licenses"),
        coalesce("n_notices", lit(0)).alias("n_notices"),
    )


def _hits(df: DataFrame, keys: list[str], ngrams: list[str]) -> DataFrame:
    """Collect the position (``place``) and ``feature`` id of every vocabulary n-gram in ``text``.

    Rows without a match are dropped. Words and adjacent word pairs are joined to the vocabulary
    directly, which avoids building n-gram strings for the text.
    """
    fields = ("feature", "word", "next")
    vocab_rows = [
        dict(zip(fields, (i, *ngram.split()))) for i, ngram in enumerate(ngrams)
    ]
    vocab_df = _create_literal_df(
        df.sparkSession, vocab_rows, "feature int, word string, next string"
    )
    unigrams = vocab_df.where("next IS NULL").selectExpr("word", "feature AS single")
    bigrams = vocab_df.where("next IS NOT NULL").withColumnRenamed("feature", "pair")
    normalized = replace(lower("text"), lit("licenc"), lit("licens"))
    normalized = regexp_replace(normalized, NUMBER, f" {ANY_NUMBER} ")
    words = regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0).alias("words")
    group_cols = [*keys, "n_words"]
    word_pairs = arrays_zip(
        concat(lit([START]), "words").alias("word"),
        concat("words", lit([END])).alias("next"),
    )
    return (
        df.select(*keys, words)
        .withColumn("n_words", size("words"))
        .select(*group_cols, posexplode_outer(word_pairs).alias("place", "both"))
        .select(*group_cols, "place", "both.*")
        .join(broadcast(unigrams), "word", "left")
        .join(broadcast(bigrams), ["word", "next"], "left")
        .where("single IS NOT NULL OR pair IS NOT NULL")
        .select(*group_cols, "place", explode(array("single", "pair")).alias("feature"))
        .where("feature IS NOT NULL")
        .groupBy(*group_cols)
        .agg(collect_set(struct("place", "feature")).alias("hits"))
    )


def _features() -> Column:
    return sort_array(array_distinct("hits.feature"))


def _match_templates(
    candidates: DataFrame, keys: list[str], templates: list[dict]
) -> DataFrame:
    """Find runs of ``hits`` that match the order and spacing of a template for their ``label``.

    ``follows`` is true if a run has all required n-grams and ``likeness >= MIN_SIMILARITY``.
    """
    group_cols = [*keys, "label", "template", "n_required"]
    window = Window.partitionBy(*group_cols).orderBy("place", "offset")
    text_gap, template_gap = (
        col(name) - lag(name).over(window) for name in ("place", "offset")
    )
    templates_df = _create_literal_df(
        candidates.sparkSession, templates, _TEMPLATE_SCHEMA
    )
    return (
        candidates.select(*keys, "label", "n_words", inline("hits"))
        .join(broadcast(templates_df), ["label", "feature"])
        .where("place = offset OR NOT is_heading")
        .where(f"n_words <= {SHORT_PARAGRAPH_WORDS} OR NOT is_weak")
        .withColumn(
            "breaks",
            (template_gap <= 0) | (F.abs(text_gap - template_gap) > MAX_OFFSET_DRIFT),
        )
        .withColumn("run", count_if("breaks").over(window))
        .groupBy(*group_cols, "run")
        .agg(
            F.round(F.sum("weight"), 6).alias("likeness"),
            count("*").alias("evidence"),
            (count_if("required") == col("n_required")).alias("is_complete"),
        )
        .withColumn("follows", col("is_complete") & (col("likeness") >= MIN_SIMILARITY))
    )


def _sample_unlabelled_paragraphs(docs: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` paragraphs as unlabelled examples with negative ``example`` ids."""
    sampled_ids = docs.select("doc_id").orderBy(xxhash64("doc_id")).limit(limit)
    paragraphs = split("text", PARAGRAPH_BREAK)
    row_hash = xxhash64("doc_id", "text")
    return (
        docs.select("doc_id", "text")
        .dropna()
        .join(broadcast(sampled_ids), "doc_id", "semi")
        .select(
            row_hash.bitwiseOR(-(2**63)).alias("example"),
            paragraphs[pmod(F.hash(row_hash), size(paragraphs))],
            array(),
            pmod(row_hash, HOLDOUT_INTERVAL) == 0,
        )
        .orderBy("example")
        .limit(limit)
    )


def _fit_logistic_regression(
    examples: DataFrame, labels: Sequence[int], vocab: Vocabulary
) -> np.ndarray:
    """Fit the classifier and return its weights per n-gram and label, with biases in the last row.

    A single binary regression is trained on all (example, family) pairs. Weights shared across
    families learn the notice wording, and family-specific weights learn the license names.
    """
    shared_idx = len(labels)

    def flat_indices(n_features: int, col_idx: Column | int) -> Column:
        active_features = F.filter("features", lambda feature: feature < n_features)
        return transform(
            active_features, lambda feature: feature * (shared_idx + 1) + col_idx
        )

    pairs = examples.select(
        "*", posexplode(lit(list(labels))).alias("column", "family")
    )
    indices = concat(
        flat_indices(vocab.n_own, col("column")),
        flat_indices(vocab.n_shared, shared_idx),
    )
    target = array_contains("labels", col("family")).cast("int")
    regression = LogisticRegression(
        weightCol="count", regParam=1e-6, standardization=False, maxIter=60
    )
    with cached(pairs.select(target, indices.cast("array<string>"), "count")) as pairs:
        pairs = pairs.toDF("label", "cells", "count")
        vectorizer = CountVectorizer(inputCol="cells", outputCol="features").fit(pairs)
        model = regression.fit(vectorizer.transform(pairs))
    weights = np.zeros((len(vocab.ngrams) + 1, shared_idx + 1))
    weights.flat[list(map(int, vectorizer.vocabulary))] = model.coefficients.toArray()
    weights[-1, shared_idx] = model.intercept
    return weights[:, :shared_idx] + weights[:, shared_idx:]


def _calibrate(
    logits: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, float]:
    """Grid-search the logit slope and intercept that minimize log loss on the holdout set."""
    signs = np.where(targets, -1, 1)

    def log_loss(params: tuple[float, float]) -> float:
        return sample_weights @ np.logaddexp(
            0, signs * (params[0] * logits + params[1])
        ).sum(axis=1)

    return min(
        product(np.geomspace(0.125, 2, 17), np.linspace(-3, 3, 13)), key=log_loss
    )


def _create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    values = typed_literal(rows, f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(values))
