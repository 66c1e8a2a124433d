"""Tests for the toxicity classifier on held-out texts. The "insults" are synthetic words."""

import math
import random
import re
from collections import Counter
from dataclasses import replace
from functools import cache

import pyarrow as pa
import pytest

from neuraltable.llm import toxicity
from neuraltable.llm.toxicity import drop_toxic, fit_toxicity
from neuraltable.sources.tables import create_local_df
from tests.building import collect_sorted_rows
from tests.llm.corpus import documents, random_words, with_clashing_columns

INSULTS = ["grobnik", "zarflex", "snood", "quibbet", "flumph", "wözzle"]
LABELS_SCHEMA = "doc_id long, toxic int"


def text(seed: int) -> list[str]:
    """Generate random words, inserting a few insults when the seed is a multiple of 5."""
    rng = random.Random(seed)
    words = random_words(seed, rng.randrange(20, 600), vocabulary=1000)
    for _ in range(2 + len(words) // 100 if seed % 5 == 0 else 0):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return words


@cache
def codes(word: str) -> tuple[bytes, bytes]:
    """Return the term codes for the word's stem and for the full word."""
    return tuple(
        code.tobytes() for code in toxicity._extract_terms(pa.array([word]))[1][0]
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, [*((seed, text(seed)) for seed in range(400)), (400, None)])
    labels = [(seed, int(seed % 5 == 0)) for seed in range(402)] + [
        (0, 0),
        (1, None),
        (None, 1),
    ]
    return fit_toxicity(
        with_clashing_columns(docs, "toxic"),
        create_local_df(spark, labels, LABELS_SCHEMA),
    )


def test_classifies_held_out_texts(spark, model):
    docs = documents(spark, ((seed, text(seed)) for seed in range(1000, 1500)))
    retained_ids = {row.doc_id for row in drop_toxic(docs, model).collect()}
    assert (
        sum((seed in retained_ids) == (seed % 5 == 0) for seed in range(1000, 1500))
        <= 2
    )


def test_toxic_dictionary_terms_match_reference_g_test(model):
    pos_counts, neg_counts = (
        Counter(
            code for seed in seeds for word in set(text(seed)) for code in codes(word)
        )
        for seeds in (range(0, 400, 5), [seed for seed in range(400) if seed % 5])
    )
    n_pos = pos_counts.total()
    n_neg = neg_counts.total()
    expected_terms = set()
    for code in pos_counts:
        pooled_rate = (pos_counts[code] + neg_counts[code]) / (n_pos + n_neg)
        observed = [
            (n, total)
            for n, total in ((pos_counts[code], n_pos), (neg_counts[code], n_neg))
            if n
        ]
        g_statistic = 2 * sum(
            n * math.log(n / total / pooled_rate) for n, total in observed
        )
        if (
            g_statistic >= 12
            and pos_counts[code] / n_pos >= 30 * neg_counts[code] / n_neg
        ):
            expected_terms.add(code)
    contents = vars(model.dictionaries).values()
    toxic, non_toxic = (set(re.findall(b"(?s).{8}", content)) for content in contents)
    assert (
        toxic - non_toxic
        == expected_terms
        == {code for word in INSULTS for code in codes(word)}
    )


def test_scores_match_per_window_compression_reference(spark, model):
    toxic, non_toxic = (
        toxicity._build_compressor(dictionary)
        for dictionary in vars(model.dictionaries).values()
    )

    def compute_reference_score(content: str) -> float:
        word_codes = [
            b"".join(codes(word)) for word in re.findall(r"\w+", content.lower())
        ]
        starts = range(0, len(word_codes) or 1, 64)
        windows = [
            b"".join(word_codes[start : start + 64]) + bytes(48) for start in starts
        ]
        bytes_saved = [
            len(non_toxic.compress(window)) - len(toxic.compress(window))
            for window in windows
        ]
        evidence = max(
            sum(bytes_saved) / math.sqrt(len(bytes_saved)), max(bytes_saved) / 4
        )
        return 1 / (1 + math.exp((model.threshold - evidence) / model.scale))

    texts = ["", "Snood, SNOOD!", *(" ".join(text(seed)) for seed in range(1000, 1100))]
    actual = (
        documents(spark, enumerate(texts))
        .select("doc_id", model.score("text"))
        .collect()
    )
    assert [score for _, score in sorted(actual)] == pytest.approx(
        list(map(compute_reference_score, texts))
    )


def test_text_exactly_at_threshold_is_dropped(spark, model):
    docs = documents(spark, [(1, "a snood")])
    (evidence,) = docs.select(model.dictionaries.evidence("text")).first()
    variants = (replace(model, threshold=evidence + delta) for delta in (0, 0.1))
    retained_counts = [drop_toxic(docs, variant).count() for variant in variants]
    assert retained_counts == [0, 1]


def test_learns_rare_insult_among_many_more_frequent_words(spark):
    filler = [f"f{i}" for i in range(120_000)]
    rows = [(i, filler) for i in range(14)] + [(i, "snood") for i in range(14, 26)]
    labels = create_local_df(
        spark, [(i, int(i >= 7)) for i in range(26)], LABELS_SCHEMA
    )
    model = fit_toxicity(documents(spark, rows), labels)
    assert codes("snood")[1] in model.dictionaries.toxic


def test_detects_toxic_passage_at_end_of_long_text(spark, model):
    long_doc = random_words(0, 200_000, 1000)
    passage = [f"{word.upper()}!" for word in INSULTS]
    rows = [
        (1, None),
        (2, ""),
        (3, long_doc),
        (4, long_doc + passage),
        (None, "unsnoodly"),
        (2, ""),
    ]
    docs = with_clashing_columns(documents(spark, rows), "score")
    non_toxic = drop_toxic(docs, model)
    assert non_toxic.columns == docs.columns
    assert collect_sorted_rows(non_toxic.select("doc_id")) == [
        (1,),
        (2,),
        (2,),
        (3,),
        (None,),
    ]
    assert all(
        0 <= score <= 1 for (score,) in docs.select(model.score("text")).collect()
    )


@pytest.mark.parametrize("labels", [[], [(0, 1), (5, 1)]], ids=["none", "one class"])
def test_drops_nothing_unless_trained_on_both_classes(spark, labels):
    docs = documents(spark, ((seed, text(seed)) for seed in range(10)))
    assert (
        drop_toxic(
            docs, fit_toxicity(docs, create_local_df(spark, labels, LABELS_SCHEMA))
        ).count()
        == 10
    )
