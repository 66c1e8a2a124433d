"""Approximate nearest neighbour search by inner product, over a tree of learned partitions.

Each oversized partition is split by its own router, so partition size stays stable while the
partition count grows with the table. Routers are stored in a DataFrame and never collected to the
driver. A partition is identified by its path, such as ``64.7.12``, which starts with the vector
dimension.

A query's routing probability (``chance``) for a partition is the product of the router
probabilities along that path. The query probes all partitions above a probability threshold, and
their rows are scored exactly. The threshold for a target recall depends on the data, so it is
calibrated against a brute-force search.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    exists,
    forall,
    lit,
    pmod,
    regexp_extract,
    row_number,
    size,
    sort_array,
    struct,
    xxhash64,
)

from neuraltable.functions.arrow import to_matrix
from neuraltable.llm.router import Router, train_router
from neuraltable.llm.words import run_starts
from neuraltable.operators.skew import (
    broadcast_if_small,
    find_hot_keys,
    join_group_table,
    salt_tables,
    with_salt_counts,
)
from neuraltable.sources.scratch import Stage, checkpointed, row_count, staging

# Approximate number of rows and queries per block of a partition, and pairs scored per batch.
BLOCK_ROWS, SCORES_AT_ONCE = 4096, 2**20

# Maximum child partitions per router, and minimum sampled vectors per child partition.
MAX_PARTS, MIN_SAMPLE_PER_PART = 64, 16

# Partitions with at least this probability are searched first. The rest only return rows that can
# improve on those results.
LIKELY_CHANCE = 0.05

_FOUND = "query_id long, vec_id long, score double, partition string"


class SearchMetrics(NamedTuple):
    """The recall of a search and the fraction of rows it scored."""

    recall: float
    scored_share: float


@dataclass(frozen=True)
class VectorIndex:
    """An index of valid ``rows`` (``vec_id``, ``vector``, ``partition``) with routers per level."""

    rows: DataFrame
    levels: list[DataFrame]

    def search(self, queries: DataFrame, k: int, least_chance: float) -> DataFrame:
        """Return the top ``k`` neighbours for each ``(vec_id, vector)``, excluding its own id.

        The output has ``query_id``, a 1-based ``rank``, ``vec_id``, and the exact inner product as
        ``score``. Ties go to the smaller id. Regardless of ``least_chance``, a query probes its
        most probable partitions until they contain enough rows; at 0 it probes all partitions.
        Queries are filtered and deduplicated like the vectors in ``build_index``.
        """
        with staging(self.rows.sparkSession, "search") as stage:
            visits = self._descended(
                _select_valid_vectors(queries, "vector"), k + 1, least_chance, stage
            )
            candidates = self._candidates(k + 1, stage)
            is_likely = (col("needed") > 0) | (col("chance") >= LIKELY_CHANCE)
            first_pass = stage(
                _select_top_k(
                    _score_candidates(visits.where(is_likely), *candidates, k), k
                )
            )
            min_scores = first_pass.where(col("rank") == k).selectExpr(
                "query_id vec_id", "score floor"
            )
            remaining = visits.where(~is_likely).join(
                broadcast_if_small(min_scores, 32), "vec_id", "left"
            )
            matches = first_pass.drop("rank").union(
                _score_candidates(remaining, *candidates, k)
            )
            return checkpointed(_select_top_k(matches, k).drop("partition"))

    def least_chance(
        self, queries: DataFrame, k: int, recall: float = 0.95, max_queries: int = 400
    ) -> float:
        """Estimate the probability threshold that achieves ``recall`` on a sample of queries."""
        with staging(self.rows.sparkSession, "tuning") as stage:
            sample = stage(_drawn(queries, max_queries))
            targets = self._exact(sample, k).selectExpr(
                "query_id AS vec_id", "partition AS goal"
            )
            probs = self._descended(sample.join(targets, "vec_id"), 0, 0, stage).select(
                "chance"
            )
            probs = probs.toArrow()["chance"].to_numpy()
        return (
            float(np.quantile(probs, 1 - recall, method="lower")) if len(probs) else 0.0
        )

    def measure(
        self, queries: DataFrame, k: int, least_chance: float, max_queries: int = 1000
    ) -> SearchMetrics:
        """Evaluate the search against brute force on up to ``max_queries`` queries."""
        with staging(self.rows.sparkSession, "recall") as stage:
            sample = stage(_drawn(queries, max_queries))
            join_keys = ["query_id", "vec_id"]
            ground_truth = stage(self._exact(sample, k))
            n_found = ground_truth.join(
                self.search(sample, k, least_chance), join_keys, "semi"
            ).count()
            visits = self._descended(sample, k + 1, least_chance, stage)
            sizes = self.rows.groupBy("partition").count()
            (n_scored,) = visits.join(sizes, "partition").agg(F.sum("count")).first()
            n_true = row_count(ground_truth)
            n_pairs = row_count(sample) * self.rows.count()
        return (
            SearchMetrics(n_found / n_true, n_scored / n_pairs)
            if n_true
            else SearchMetrics(1.0, 0.0)
        )

    def _descended(
        self, queries: DataFrame, needed: int, min_prob: float, stage: Stage
    ) -> DataFrame:
        """Route each query to the partitions to probe, or to ``goal`` if that column exists."""
        initial_columns = {
            "partition": _root_partition(),
            "chance": lit(1.0),
            "needed": lit(needed).cast("long"),
        }
        visits = stage(queries.withColumns(initial_columns))
        for routers in self.levels:
            visits = stage(
                _apply_routers(
                    visits, routers, partial(_route_queries, least_chance=min_prob)
                )
            )
        return visits

    def _candidates(
        self, count: int, stage: Stage
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the rows that can rank in the top ``count``, and the partitions that need salting.

        Routers cannot split duplicate vectors, but ties go to the smaller id, so only the first
        ``count`` duplicates are needed.
        """
        hot_keys = find_hot_keys(self.rows, "partition", rows_per_salt=BLOCK_ROWS)
        if hot_keys is None:
            return self.rows, None
        rows = with_salt_counts(self.rows, "partition", hot_keys)
        duplicate_rank = row_number().over(
            Window.partitionBy("partition", "vector").orderBy("vec_id")
        )
        pruned = (
            rows.where("salts > 1")
            .withColumn("copy", duplicate_rank)
            .where(col("copy") <= count)
        )
        pruned = stage(pruned.select(self.rows.columns))
        candidates = rows.where("salts = 1").select(self.rows.columns).union(pruned)
        return candidates, find_hot_keys(pruned, "partition", rows_per_salt=BLOCK_ROWS)

    def _exact(self, queries: DataFrame, k: int) -> DataFrame:
        """Find the exact neighbours of a bounded set of queries in one full scan."""
        query_table = queries.toArrow()

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            dimensions = pc.list_value_length(pc.field("vector"))
            for batch in batches:
                for dimension in batch["vector"].value_lengths().unique():
                    tables = (
                        table.filter(dimensions == dimension)
                        for table in (query_table, pa.table(batch))
                    )
                    yield from _top_k_in_tile(*tables, k).to_batches()

        return _select_top_k(self.rows.mapInArrow(scan, _FOUND), k)


def build_index(
    vectors: DataFrame, partition_rows: int = 1024, max_sample: int = 8192
) -> VectorIndex:
    """Index all valid ``(vec_id, embedding)`` rows, sampling up to ``max_sample`` rows per router.

    The target partition size is ``partition_rows``, or a sixteenth of the table if that is smaller.
    Each vector dimension has its own tree, which is only searched by queries of that dimension.

    Rows with a null id are dropped, as are vectors that are null, zero or contain a null or
    non-finite value. Rows are deduplicated by id, keeping the greatest vector. Other columns are
    ignored, and an empty index returns no results.
    """
    with staging(vectors.sparkSession, "index") as stage:
        rows, levels = (
            stage(
                _select_valid_vectors(vectors, "embedding").withColumn(
                    "partition", _root_partition()
                )
            ),
            [],
        )
        target_size = max(
            MIN_SAMPLE_PER_PART, min(partition_rows, row_count(rows) // 16)
        )
        is_large = col("size") > 2 * target_size
        sizes = stage(_sizes(rows))
        while not sizes.where(is_large).isEmpty():
            with_sizes = join_group_table(rows, sizes, "partition", "vec_id", 64)
            sample_key = pmod(xxhash64("partition", "vec_id"), col("size")).alias(
                "draw"
            )
            sample = with_sizes.where(is_large & (sample_key < max_sample)).select(
                "*", sample_key
            )
            routers = stage(
                sample.groupBy("partition").applyInArrow(
                    lambda group: _fit_partition_router(group, target_size, max_sample),
                    "partition string, router binary",
                )
            )
            if not row_count(routers):
                break
            assigned = _apply_routers(
                with_sizes.where(is_large).select(rows.columns),
                routers,
                _assign_partitions,
            )
            rows = stage(
                with_sizes.where(~is_large).select(rows.columns).union(assigned)
            )
            sizes = stage(_sizes(rows))
            levels.append(
                checkpointed(
                    routers.join(_collect_child_partitions(sizes), "partition")
                )
            )
        return VectorIndex(checkpointed(rows), levels)


def _select_valid_vectors(rows: DataFrame, column: str) -> DataFrame:
    """Select valid vectors and deduplicate them by id.

    Single-precision input stays single precision for shuffles, since tasks can upcast losslessly.
    """
    is_float32 = rows.select(column).dtypes[0][1] == "array<float>"
    vector = (
        col(column)
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("vector")
    )
    return (
        rows.select(col("vec_id").cast("long"), vector)
        .where("vec_id IS NOT NULL")
        .where(forall("vector", lambda value: F.abs(value) < np.inf))
        .where(exists("vector", lambda value: value != 0))
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )


def _root_partition() -> Column:
    return size("vector").cast("string")


def _drawn(queries: DataFrame, count: int) -> DataFrame:
    return (
        _select_valid_vectors(queries, "vector")
        .orderBy(xxhash64("vec_id"), "vec_id")
        .limit(count)
    )


def _sizes(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("partition")
        .agg(F.count("*").alias("n"))
        .withColumn("size", col("n"))
    )


def _collect_child_partitions(sizes: DataFrame) -> DataFrame:
    """Collect the index and size of each parent's non-empty child partitions into ``parts``."""
    parent, part = (
        regexp_extract("partition", r"(.+)\.(.+)", group) for group in (1, 2)
    )
    entry = struct(part.try_cast("int").alias("part"), "size")
    parts = sort_array(collect_list(entry)).alias("parts")
    return sizes.groupBy(parent.alias("partition")).agg(parts)


def _apply_routers(rows: DataFrame, routers: DataFrame, step: Callable) -> DataFrame:
    """Apply each partition's router to its rows in blocks. Rows without a router are unchanged."""

    def route_block(block: pa.Table, router_table: pa.Table) -> pa.Table:
        block = block.drop_columns("salt")
        if not (len(block) and len(router_table)):
            return block
        vectors, (entry,) = _to_vector_matrix(block), router_table.to_pylist()
        router = Router.from_bytes(entry["router"], vectors.shape[1])
        routed, parts = step(block, vectors, router, entry)
        paths = pa.array(
            f"{entry['partition']}.{part}" for part in range(MAX_PARTS)
        ).take(parts)
        return _replace_columns(routed, partition=paths)

    hot_keys = find_hot_keys(rows, "partition", rows_per_salt=BLOCK_ROWS)
    salted_rows, replicated_routers = salt_tables(
        rows, routers, "partition", hot_keys, "vec_id"
    )
    blocks = salted_rows.groupBy("partition", "salt").cogroup(
        replicated_routers.groupBy("partition", "salt")
    )
    return blocks.applyInArrow(route_block, rows.schema)


def _fit_partition_router(
    sample: pa.Table, target_size: int, max_sample: int
) -> pa.Table:
    """Fit a router. Return no row if the sample has too few distinct vectors or can't be split."""
    sample = sample.sort_by([("draw", "ascending"), ("vec_id", "ascending")])[
        :max_sample
    ]
    distinct = np.unique(_to_vector_matrix(sample), axis=0)
    routers = []
    n_parts = round(
        sample["size"][0].as_py() * len(distinct) / len(sample) / target_size
    )
    if (n_parts := min(n_parts, MAX_PARTS, len(distinct) // MIN_SAMPLE_PER_PART)) > 1:
        router = train_router(distinct, n_parts)
        if np.ptp(router.place(distinct)):
            routers.append(router.to_bytes())
    columns = [sample["partition"][: len(routers)], pa.array(routers, pa.binary())]
    return pa.table(columns, ["partition", "router"])


def _assign_partitions(
    rows: pa.Table, vectors: np.ndarray, router: Router, _: dict
) -> tuple[pa.Table, np.ndarray]:
    return rows, router.place(vectors)


def _route_queries(
    visits: pa.Table,
    vectors: np.ndarray,
    router: Router,
    entry: dict,
    least_chance: float,
) -> tuple[pa.Table, np.ndarray]:
    """Route queries to child partitions, setting ``needed`` to the row count required from each."""
    parts, sizes = (
        np.array([part[name] for part in entry["parts"]]) for name in ("part", "size")
    )
    probs = router.chances(vectors)[:, parts] * visits["chance"].to_numpy()[:, None]
    order = np.argsort(-probs, axis=1, kind="stable")
    rows_before = (
        np.take_along_axis(sizes[order].cumsum(axis=1), order.argsort(axis=1), 1)
        - sizes
    )
    needed = (visits["needed"].to_numpy()[:, None] - rows_before).clip(0)
    if "goal" in visits.column_names:
        depth = entry["partition"].count(".") + 1
        target_parts = [
            int(path.split(".")[depth]) for path in visits["goal"].to_pylist()
        ]
        selected = np.nonzero(np.equal.outer(target_parts, parts))
    else:
        selected = np.nonzero((probs >= least_chance) | (needed > 0))
    routed = _replace_columns(
        visits.take(selected[0]), chance=probs[selected], needed=needed[selected]
    )
    return routed, parts[selected[1]]


def _replace_columns(table: pa.Table, **columns: pa.Array | np.ndarray) -> pa.Table:
    return pa.table(dict(zip(table.column_names, table.columns, strict=True)) | columns)


def _to_vector_matrix(rows: pa.Table) -> np.ndarray:
    return to_matrix(rows["vector"], len(rows["vector"][0])).astype(float)


def _score_candidates(
    visits: DataFrame, rows: DataFrame, hot_row_keys: DataFrame | None, k: int
) -> DataFrame:
    """Return each query's top ``k`` rows per tile, which pairs a query block with a row block."""
    hot_query_keys = find_hot_keys(visits, "partition", rows_per_salt=BLOCK_ROWS)
    salted_dfs = salt_tables(
        rows, visits.drop("chance", "needed"), "partition", hot_row_keys, "vec_id"
    )
    rows, visits = (df.withColumnRenamed("salt", "row_block") for df in salted_dfs)
    visits, rows = salt_tables(visits, rows, "partition", hot_query_keys, "vec_id")
    tile_keys = ["partition", "row_block", "salt"]
    tiles = visits.groupBy(*tile_keys).cogroup(rows.groupBy(*tile_keys))
    return tiles.applyInArrow(
        lambda queries, candidates: _top_k_in_tile(queries, candidates, k), _FOUND
    )


def _select_top_k(found: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = found.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "partition"
    )
    return ranked.where(col("rank") <= k)


def _top_k_in_tile(query_table: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` rows in a block, with ``floor`` as an optional score cutoff."""
    ids = rows["vec_id"].to_numpy()
    query_ids = query_table["vec_id"].to_numpy()
    matches = [(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))]
    if len(ids) and len(query_ids):
        candidates = _to_vector_matrix(rows)
        queries = _to_vector_matrix(query_table)
        min_scores = (
            query_table["floor"].to_numpy()
            if "floor" in query_table.column_names
            else np.nan
        )
        min_scores = np.broadcast_to(min_scores, len(queries))
        batch_size = max(1, SCORES_AT_ONCE // len(ids))
        for start in range(0, len(queries), batch_size):
            batch = slice(start, start + batch_size)
            batch_args = queries[batch], query_ids[batch], min_scores[batch]
            query_idx, row_idx, scores = _rerank(*batch_args, candidates, ids, k)
            matches.append((query_idx + start, row_idx, scores))
    query_idx, row_idx, scores = map(np.concatenate, zip(*matches, strict=True))
    columns = [
        query_ids[query_idx],
        ids[row_idx],
        scores,
        rows["partition"].take(row_idx),
    ]
    return pa.table(columns, ["query_id", "vec_id", "score", "partition"])


def _rerank(
    queries: np.ndarray,
    query_ids: np.ndarray,
    min_scores: np.ndarray,
    candidates: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, row indices and scores of each query's top ``k`` matches.

    Rounding in a matrix product varies by position, which would break ties arbitrarily. The product
    is only used to shortlist candidates, which are then rescored by summing in component order.
    """
    approx_scores = queries @ candidates.T
    is_not_self = query_ids[:, None] != ids
    approx_scores[~is_not_self] = -np.inf
    kth = len(ids) - min(k, len(ids))
    tolerance = 1e-11 * np.abs(queries).sum(axis=1) * np.abs(candidates).max()
    thresholds = (
        np.fmax(np.partition(approx_scores, kth, axis=1)[:, kth], min_scores)
        - tolerance
    )
    query_idx, row_idx = np.nonzero(
        (approx_scores >= thresholds[:, None]) & is_not_self
    )
    scores = np.zeros(len(query_idx))
    for query_component, candidate_component in zip(
        queries.T, candidates.T, strict=True
    ):
        scores += query_component[query_idx] * candidate_component[row_idx]
    order = np.lexsort((ids[row_idx], -scores, query_idx))
    positions = np.arange(len(order))
    top_k = order[
        positions - np.maximum.accumulate(positions * run_starts(query_idx)) < k
    ]
    return query_idx[top_k], row_idx[top_k], scores[top_k]
