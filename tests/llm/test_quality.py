"""Test quality metrics against hand-computed values and thresholds against exact quantiles."""

from itertools import product

import numpy as np
import pandas as pd
import pytest

from neuraltable.llm import quality
from neuraltable.operators import skew
from neuraltable.sources.tables import create_local_df
from tests.building import collect_sorted_rows
from tests.llm.corpus import documents, random_words, with_clashing_columns
from tests.llm.plain_corpus import compute_quality_thresholds

QUALITY_METRICS_SCHEMA = (
    "lang string, source string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long"
)


def make_words_with_symbols(seed: int) -> list[str]:
    return [f"<{word}>" for word in random_words(seed, 80)]


def test_computes_metrics_for_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, " \n \n"),
        (3, "é a b\né a b\n\n\né a b \n#x* <"),
        (4, ["la"] * 10**6),
    ]
    docs = documents(
        spark, [*rows, (None, "a b", None, None), (None, "a b", None, None)]
    )
    quality_df = quality.evaluate_quality(
        with_clashing_columns(docs, "n_words", "kept")
    )
    assert collect_sorted_rows(quality_df.drop("failed_rules")) == [
        (1, 0, 0, 0, 0, 0, True, False),
        (2, 0, 0, 0, 0, 0, True, False),
        (3, 11, 13, 3, 1, 9, True, False),
        (4, 10**6, 2 * 10**6, 0, 0, 10**6, True, False),
        *[(None, 2, 2, 0, 0, 0, True, False)] * 2,
    ]


@pytest.mark.parametrize("max_broadcast", [0, skew.MAX_BROADCAST_BYTES])
def test_same_text_passes_in_one_source_and_fails_in_another(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", max_broadcast)
    rows = [(seed, random_words(seed, 80), "en", None) for seed in range(400)]
    rows += [
        (seed, make_words_with_symbols(seed), "en", "code") for seed in range(400, 430)
    ]
    rows += [
        (900, make_words_with_symbols(0), "en", source)
        for source in (None, "code", "too small")
    ]
    docs = with_clashing_columns(documents(spark, rows))
    filtered_df = quality.drop_low_quality(docs)
    assert filtered_df.columns == docs.columns and filtered_df.count() == 431
    assert [row.source for row in filtered_df.where("doc_id = 900").collect()] == [
        "code"
    ]


def test_thresholds_from_merged_sketches_match_exact_quantiles(spark):
    rng = np.random.default_rng(0)
    sizes = {"few": 600, "many": 600, "a": 3, "b": 99, "c": 101}
    metrics = pd.DataFrame({"source": np.repeat(list(sizes), list(sizes.values()))})
    metrics["lang"] = rng.choice(["de", "en"], len(metrics), p=[0.2, 0.8])
    metrics["n_words"] = rng.integers(50, 900, len(metrics))
    metrics["word_chars"] = (
        metrics["n_words"] * rng.normal(5, 0.4, len(metrics))
    ).astype(int)
    for column in ("n_symbols", "n_dup_lines", "n_repeat_words"):
        upper_bounds = np.where(metrics["source"] == "many", 200, 10)
        metrics[column] = rng.integers(1, upper_bounds) * (
            rng.random(len(metrics)) < 0.2
        )
    sketches = [
        quality.build_histogram_sketch(spark.createDataFrame(metrics[offset::2]))
        for offset in (0, 1)
    ]
    actual = quality.compute_quality_limits(sketches[0].union(sketches[1])).collect()
    actual, expected = {
        tuple(row.group): row.limits for row in actual
    }, compute_quality_thresholds(metrics)
    assert actual.keys() == expected.keys()
    for group, rule in product(actual, quality.RULES):
        exact_limits = np.maximum(expected[group][rule.count], 0)
        assert list(actual[group][rule.name]) == pytest.approx(exact_limits, rel=0.03)
    assert (
        not metrics.groupby("source")["n_symbols"].quantile(0.75)[["few", "many"]].any()
    )
    assert actual["en", "many"].symbols.high > 5 * actual["en", "few"].symbols.high


def test_group_weight_increases_smoothly_with_group_size(spark):
    sizes = {
        "usual": 20_000,
        **{f"{size:04}": size for size in (20, 98, 100, 102, 2000)},
    }
    rows = [
        (
            "en",
            source,
            1000,
            5000,
            0 if source == "usual" else 1000 * (i + 1) // size,
            0,
            0,
        )
        for source, size in sizes.items()
        for i in range(size)
    ]
    sketches = quality.build_histogram_sketch(
        create_local_df(spark, rows, QUALITY_METRICS_SCHEMA)
    )
    limits_df = quality.compute_quality_limits(
        sketches, quality.OutlierFences(spreads=0)
    )
    *limits, baseline = (
        row.limits.symbols.high for row in limits_df.orderBy("group").collect()
    )
    assert baseline < limits[0] < limits[1] < limits[-1] and max(
        limits[1:4]
    ) < 1.02 * min(limits[1:4])


def test_thresholds_are_inclusive(spark):
    rows = [(i, random_words(i, 50)) for i in range(20)] + [
        (20, [*random_words(0, 49), "#"])
    ]
    fences = quality.OutlierFences(spreads=0, rules=quality.RULES[1:])
    rejected_df = quality.evaluate_quality(documents(spark, rows), fences).where(
        "NOT kept"
    )
    assert collect_sorted_rows(rejected_df.select("doc_id", "failed_rules")) == [
        (20, ["symbols"])
    ]
