"""Test targets and sampling against a Python reference, and the splitting tree's distributions."""

import random
from collections import Counter
from itertools import permutations
from math import comb, prod

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64

from neuraltable.llm import mixing
from neuraltable.llm.splitting_tree import (
    assign_section_shards,
    sample_hypergeometric,
    permute_indices,
)
from neuraltable.operators import skew
from neuraltable.sources.scratch import checkpointed
from neuraltable.sources.tables import create_local_df
from tests.building import fail_first_task_attempt, collect_sorted_rows
from tests.llm.corpus import documents, with_clashing_columns, words_of
from tests.llm.plain_corpus import compute_capped_targets

SOURCES = ["b"] * 8 + ["a", "Z", "Z", None]
SMALL_SHARD_OPTIONS = {"block_words": 64, "shard_words": 7000, "min_shards": 1}


@pytest.fixture(scope="module")
def docs(spark):
    """Return documents in which each word encodes its document ID and position."""
    texts = ([f"{doc_id}:{pos}" for pos in range(doc_id % 90)] for doc_id in range(600))
    return documents(
        spark, [(i, text, "en", SOURCES[i % 12]) for i, text in enumerate(texts)]
    )


def test_redistributes_excess_target_of_capped_sources(spark):
    rng = random.Random(0)
    schema = "source string, source_size long, weight double"
    example_rows = [
        ("tiny", 10, 5),
        ("small", 150, 2),
        ("large", 840, 1),
        ("none", 0, 5),
        ("no", 0, 0),
    ]
    targets_df = mixing.with_targets(
        create_local_df(spark, example_rows, schema), 1.0, 3
    )
    assert [row.target for row in targets_df.collect()] == [30, 450, 520, 0, 0]
    rows = [(str(i), int(1.3**i), rng.choice([5, 2, 1])) for i in range(60)]
    sizes, weights = ({row[0]: row[i] for row in rows} for i in (1, 2))
    targets_df = mixing.with_targets(
        create_local_df(spark, rows, schema), 1.0, 3
    ).select("source", "target")
    assert dict(targets_df.collect()) == pytest.approx(
        compute_capped_targets(sizes, weights)
    )
    with pytest.raises(ValueError, match="finite"):
        mixing.with_targets(create_local_df(spark, [("a", 1, np.nan)], schema), 1.0, 3)


def test_samples_are_hypergeometric_for_small_and_large_populations():
    rng = np.random.default_rng(0)
    group_ids = np.arange(60_000) // 3
    samples = sample_hypergeometric(
        np.tile([4, 2, 3], 20_000), group_ids, [4] * 20_000, rng
    )
    for outcome, count in Counter(map(tuple, samples.reshape(-1, 3))).items():
        probability = prod(map(comb, (4, 2, 3), outcome)) / comb(9, 4)
        assert sum(outcome) == 4 and count / 20_000 == pytest.approx(
            probability, abs=0.01
        )
    counts = np.tile([6 * 10**12, 0, 4 * 10**12], 20_000)
    samples = sample_hypergeometric(
        counts, group_ids, [5 * 10**12] * 20_000, rng
    ).reshape(-1, 3)
    assert set(samples.sum(axis=1)) == {5 * 10**12}
    assert samples[:, 0].var() == pytest.approx(5e12 * 0.6 * 0.4 / 2, rel=0.05)


@pytest.mark.parametrize("section_draws", [1000, 400])
def test_shards_are_balanced_and_hypergeometric_for_any_section_count(section_draws):
    sources = np.repeat([0, 1, 2], [600, 399, 1])
    sampled_counts = []
    sections = np.split(sources, range(section_draws, 1000, section_draws))
    for seed in range(600):
        assignments = [
            assign_section_shards(np.bincount(section), i, section_draws, 1000, 3, seed)
            for i, section in enumerate(sections)
        ]
        shards = np.concatenate(assignments)
        assert np.bincount(shards).tolist() == [334, 333, 333]
        sampled_counts.append(np.count_nonzero(shards[:600] == 2))
    assert np.mean(sampled_counts) == pytest.approx(333 * 0.6, rel=0.01)
    assert np.var(sampled_counts) == pytest.approx(
        333 * 0.6 * 0.4 * 667 / 999, rel=0.15
    )


def test_keyed_permutation_is_valid_and_covers_all_orderings():
    for size in (1, 2, 5, 64, 1000):
        permuted = permute_indices(
            np.arange(size + 1), np.full(size + 1, size), np.full(size + 1, -7)
        )
        assert sorted(permuted[:-1]) == list(range(size)) and permuted[-1] == size
    permuted = permute_indices(
        np.arange(9600) % 4, np.full(9600, 4), np.arange(9600) // 4
    ).reshape(-1, 4)
    order_counts = Counter(map(tuple, permuted))
    assert (
        order_counts.keys() == set(permutations(range(4)))
        and max(order_counts.values()) < 150
    )


def test_shards_contain_words_of_assigned_blocks(spark, docs, monkeypatch):
    monkeypatch.setattr(mixing, "SECTION_DRAWS", 100)
    weights = dict(mixing.assign_cyclic_weights(docs, (5, 2, 1)).collect())
    assert weights == {"Z": 5, "a": 2, "b": 1, None: 5}
    mix = mixing.mix_sources(
        fail_first_task_attempt(docs), weights, seed=3, **SMALL_SHARD_OPTIONS
    )

    streams = {source: [] for source in (None, "Z", "a", "b")}
    keys = {}
    keyed_df = docs.withColumn("key", xxhash64(lit(3), "source"))
    for row in keyed_df.orderBy(
        xxhash64(lit(3), "doc_id", lit(False), "text")
    ).collect():
        streams[row.source] += words_of(row.text)
        keys[row.source] = row.key
    targets = compute_capped_targets(
        {name: len(stream) for name, stream in streams.items()}, weights
    )
    sampled_blocks = []
    for source_id, (source, stream) in enumerate(streams.items()):
        remaining = round(targets[source])
        n_full_blocks = len(stream) // 64
        for epoch in range(3):
            indices = np.arange(n_full_blocks + 1)
            for block in permute_indices(
                indices, 0 * indices + n_full_blocks, 0 * indices + keys[source] + epoch
            ):
                if words := stream[64 * block : 64 * block + 64][:remaining]:
                    sampled_blocks.append((source_id, words))
                    remaining -= len(words)
    expected = Counter()
    for start in range(0, len(sampled_blocks), 100):
        source_ids, blocks = zip(*sampled_blocks[start : start + 100])
        shards = assign_section_shards(
            np.bincount(source_ids), start // 100, 100, len(sampled_blocks), 4, 3
        )
        expected.update(
            (shard, word) for shard, words in zip(shards, blocks) for word in words
        )

    rows = mix.documents().withColumn("shard", spark_partition_id()).collect()
    assert (
        Counter((row.shard, word) for row in rows for word in words_of(row.text))
        == expected
    )
    assert len({row.source for row in rows[:30]}) > 2
    doc_shard_counts = Counter(
        (int(word.split(":")[0]), shard) for shard, word in expected.elements()
    )
    for row in mix.report().collect():
        counts = [doc_shard_counts[row.doc_id, shard] for shard in range(4)]
        assert (row.taken, row.shards) == (sum(counts), np.flatnonzero(counts).tolist())
        assert row.target == pytest.approx(targets[SOURCES[row.doc_id % 12]])
        assert row.taken <= 3 * row.size


def test_output_depends_on_seed_but_not_partitioning_or_join_strategy(
    docs, monkeypatch
):
    def mix_documents(df, seed):
        return mixing.mix_sources(
            df, {"a": 1, "b": 1}, 0.5, seed=seed, **SMALL_SHARD_OPTIONS
        ).documents()

    baseline, reseeded = (mix_documents(docs, seed).collect() for seed in (0, 1))
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    assert mix_documents(docs.repartition(5), 0).collect() == baseline and set(
        reseeded
    ) != set(baseline)


def test_supports_one_source_per_document(spark):
    docs = spark.range(120_000).selectExpr(
        "id AS doc_id", "string(id) AS source", "'a b c d' text"
    )
    report = mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, (3, 1)), **SMALL_SHARD_OPTIONS
    ).report()
    assert collect_sorted_rows(report.groupBy("target", "taken").count()) == [
        (2, 2, 60_000),
        (6, 6, 60_000),
    ]


def test_columns_can_be_dropped_after_mixing_wide_table(docs):
    wide_df = docs.withColumns({f"extra.{i}": col("doc_id") + i for i in range(60)})
    chunks = mixing.mix_sources(
        checkpointed(wide_df), {"a": 1}, 0.01, **SMALL_SHARD_OPTIONS
    ).documents()
    assert {
        row["extra.59"] - row.doc_id for row in chunks.drop("extra.0").collect()
    } == {59}


def test_handles_edge_case_rows(spark):
    long_text = "\n " + "  \n".join(map(str, range(200_000))) + "\t"
    rows = [
        (1, None),
        (2, ""),
        (3, "a b"),
        (3, "a b"),
        (3, "a b", "de", "web"),
        (None, long_text),
    ]
    docs = with_clashing_columns(documents(spark, rows), "taken", "pieces", "number")
    mix = mixing.mix_sources(docs, {"web": 1}, share=2)
    expected_counts = [(1, 0), (2, 0), (3, 4), (3, 4), (3, 4), (None, 400_000)]
    assert (
        collect_sorted_rows(mix.report().select("doc_id", "taken")) == expected_counts
    )
    chunks = mix.documents()
    assert chunks.columns == docs.columns
    chunks = chunks.collect()
    assert (
        sorted(row.lang for row in chunks if row.doc_id == 3) == ["de"] * 2 + ["en"] * 4
    )
    long_text_chunks = [row.text for row in chunks if row.doc_id is None]
    long_text_chunks.sort(key=lambda text: int(text.split()[0]))
    assert (
        "".join(long_text_chunks[::2]) == "".join(long_text_chunks[1::2]) == long_text
    )
