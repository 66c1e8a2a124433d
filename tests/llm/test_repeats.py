"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random

import pytest

from neuraltable.llm.repeats import remove_duplicate_spans
from tests.building import fail_first_task_attempt, collect_sorted_rows
from tests.comparing import physical_plan
from tests.llm.corpus import documents, random_words, with_clashing_columns, words_of


def remove_repeated_spans(texts: list[list[str]], window: int) -> list[list[str]]:
    seen, deduped = set(), []
    for words in texts:
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        duplicate_starts = (i for i, ngram in enumerate(ngrams) if ngram in seen)
        removed_positions = {
            i + offset for i in duplicate_starts for offset in range(window)
        }
        deduped.append(
            [word for i, word in enumerate(words) if i not in removed_positions]
        )
        seen.update(ngrams)
    return deduped


@pytest.mark.parametrize(
    ("window", "vocabulary"), [(1, 3000), (7, 4), (12, 2), (50, 5000)]
)
def test_removes_exactly_the_words_in_duplicate_windows(spark, window, vocabulary):
    rng = random.Random(window)
    texts = [random_words(0, 300, vocabulary)]
    for seed in range(1, 120):
        source = rng.choice(texts)
        start = rng.randrange(len(source) + 1)
        copied = source[start : start + window + rng.choice([-1, 0, 0, 1, 40])]
        prefix, suffix = (
            random_words(factor * seed, rng.randrange(60), vocabulary)
            for factor in (1, 999)
        )
        texts.append(prefix + copied + suffix)
    actual = remove_duplicate_spans(
        fail_first_task_attempt(documents(spark, enumerate(texts))), window
    ).orderBy("doc_id")
    assert [
        (words_of(row.text), row.n_words, row.n_removed) for row in actual.collect()
    ] == [
        (deduped, len(words), len(words) - len(deduped))
        for words, deduped in zip(texts, remove_repeated_spans(texts, window))
    ]


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    span_a = " ".join(random_words(1, 70))
    span_b = " ".join(random_words(2, 50))
    rows = [(-4, f"x {span_a} y"), (8, span_b), (9, f" a\n\n{span_a}\tb  c {span_b} ")]
    deduped = remove_duplicate_spans(documents(spark, rows))
    (last_doc,) = (row for row in deduped.collect() if row.doc_id == 9)
    assert (last_doc.text, last_doc.repeats) == (
        " a\n\nb  c ",
        [(1, 70, -4), (73, 50, 8)],
    )
    assert physical_plan(deduped).split("Initial Plan")[0].count("ReusedExchange") == 2


def test_handles_edge_case_rows(spark):
    passage = random_words(3, 60)
    long_doc = ["la"] * 300_000
    rows = [(1, None), (2, ""), (3, passage * 2), (3, passage), (None, passage)]
    docs = with_clashing_columns(
        documents(spark, [*rows, (5, long_doc), (6, long_doc)]), "n_words"
    )
    actual = remove_duplicate_spans(docs)
    assert actual.columns == [*docs.columns, "n_removed", "repeats"]
    assert collect_sorted_rows(
        actual.selectExpr("doc_id", "n_words", "n_removed", "text = ''", "row")
    ) == [
        (1, 0, 0, None, "row"),
        (2, 0, 0, True, "row"),
        (3, 120, 0, False, "row"),
        (3, 60, 0, False, "row"),
        (5, 300_000, 0, False, "row"),
        (6, 300_000, 300_000, True, "row"),
        (None, 60, 60, True, "row"),
    ]
