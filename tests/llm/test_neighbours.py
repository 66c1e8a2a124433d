"""Test nearest-neighbour search against a brute-force NumPy reference."""

import numpy as np
import pyarrow as pa
import pytest

from neuraltable.functions.arrow import to_lists
from neuraltable.llm import neighbours, router
from neuraltable.sources.tables import create_local_df
from tests.building import fail_first_task_attempt
from tests.llm.corpus import with_clashing_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_vectors(n_rows: int, n_clusters: int, noise: float) -> np.ndarray:
    rng = np.random.default_rng(0)
    points = rng.normal(size=(n_clusters, 16))[rng.integers(n_clusters, size=n_rows)]
    points += noise * rng.normal(size=points.shape)
    return points * rng.uniform(0.5, 2, (n_rows, 1))


def make_embeddings_df(spark, vectors: np.ndarray):
    columns = {"vec_id": np.arange(len(vectors)), "embedding": to_lists(vectors)}
    return spark.createDataFrame(pa.table(columns))


@pytest.fixture(scope="module")
def clustered() -> np.ndarray:
    return make_clustered_vectors(3000, 40, 0.7)


def test_graph_partitions_are_balanced_and_colocate_neighbours(clustered):
    unit_vectors = clustered / np.linalg.norm(clustered, axis=1, keepdims=True)
    graph = router.build_neighbour_graph(unit_vectors)
    partition_ids = router.partition_graph(unit_vectors, graph, 12)
    assert set(np.bincount(partition_ids)) == {250}
    assert (partition_ids[graph] == partition_ids[:, None]).mean() > 0.65


def test_probing_few_partitions_reaches_target_recall_with_exact_scores(
    spark, clustered, monkeypatch
):
    monkeypatch.setattr(neighbours, "MAX_PARTS", 8)
    index = neighbours.build_index(
        fail_first_task_attempt(make_embeddings_df(spark, clustered)),
        94,
        max_sample=1500,
    )
    min_probability = index.least_chance(index.rows.where("vec_id % 5 = 1"), 10)
    queries = index.rows.where("vec_id % 5 = 0")
    results = index.search(queries, 10, min_probability).toPandas()
    scores = clustered @ clustered.T
    np.fill_diagonal(scores, -np.inf)
    recall = (
        results.score >= np.sort(scores, axis=1)[results.query_id, -10] - 1e-9
    ).mean()
    assert (
        index.rows.count() == 3000 and len(index.levels) >= 2 and len(results) == 6000
    )
    assert results.score.to_numpy() == pytest.approx(
        scores[results.query_id, results.vec_id]
    )
    metrics = index.measure(queries, 10, min_probability)
    assert metrics.recall == recall >= 0.9 and metrics.scored_share < 0.2


def test_fraction_of_rows_scored_decreases_with_table_size(spark):
    metrics, n_partitions = [], []
    for n_rows in (4000, 48_000):
        index = neighbours.build_index(
            make_embeddings_df(spark, make_clustered_vectors(n_rows, 40, 0.7)), 100
        )
        min_probability = index.least_chance(index.rows.where("vec_id % 2 = 1"), 10)
        metrics.append(
            index.measure(index.rows.where("vec_id % 2 = 0"), 10, min_probability)
        )
        n_partitions.append(index.rows.select("partition").distinct().count())
    small, large = metrics
    assert (
        min(small.recall, large.recall) >= 0.9
        and large.scored_share < small.scored_share / 2
    )
    assert n_partitions[1] > 10 * n_partitions[0] > 300


def test_queries_skip_partitions_of_low_norm_vectors():
    vectors = (
        make_clustered_vectors(3000, 1, 100) * np.tile([1, 0.1, 0.1], 1000)[:, None]
    )
    trained_router = router.train_router(vectors, 12)
    partition_ids = trained_router.place(vectors)
    is_probed = trained_router.chances(vectors) > 0.01
    assert (
        np.bincount(partition_ids).max() < 400
        and is_probed[:, partition_ids[1::3]].mean() < 0.05
    )


def test_breaks_ties_between_duplicates_by_smallest_id_across_blocks(
    spark, clustered, monkeypatch
):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 20)
    vectors = np.array(
        [100 * clustered[0] if i % 3 == 0 else clustered[i] for i in range(600)]
    )
    index = neighbours.build_index(make_embeddings_df(spark, vectors))
    results_df = index.search(index.rows.where("vec_id % 3 = 0"), 3, 0).orderBy(
        "query_id", "rank"
    )
    ids = [row.vec_id for row in results_df.collect()]
    assert ids == [3, 6, 9, 0, 6, 9, 0, 3, 9] + [0, 3, 6] * 197


def test_skips_invalid_vectors_and_searches_each_dimensionality_separately(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [-np.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 1.0]),
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
    ]
    rows += [
        (2, [-2.0, 1.0]),
        (3, [0.0, 5.0]),
        (4, [1.0, 2.0, 3.0]),
        (5, [1.0, 1.0, 1.0]),
    ]
    embeddings_df = with_clashing_columns(
        create_local_df(spark, rows, EMBEDDINGS_SCHEMA), "vector", "partition"
    )
    index = neighbours.build_index(embeddings_df)
    queries = index.rows.where("vec_id IN (1, 4)")
    results_df = index.search(queries, 20, index.least_chance(queries, 20))
    assert sorted(results_df.collect()) == [
        (1, 1, 3, 0.0),
        (1, 2, 2, -2.0),
        (4, 1, 5, 6.0),
    ]


def test_returns_k_neighbours_at_maximum_probability_threshold(spark, clustered):
    index = neighbours.build_index(make_embeddings_df(spark, clustered[:300]))
    counts_df = index.search(index.rows, 70, 1.0).groupBy("query_id").count()
    assert counts_df.where("count = 70").count() == 300
