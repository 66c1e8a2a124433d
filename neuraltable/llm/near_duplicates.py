"""Near-duplicate detection using Order MinHash, with candidates verified by banded alignment.

Exact duplicates are collapsed first. Texts that share an LSH bucket of five-word shingles are
candidates, but their pairs are never enumerated. Each text is aligned only with the most central
text in its buckets, which resolves a cluster of near duplicates of any size.

Buckets that still contain multiple duplicate classes are mostly caused by shared boilerplate. Their
texts are sketched again using unigrams, which distinguishes boilerplate from edits. In each round,
a few *pivots* per new bucket are compared with all other members and then removed. This repeats
until one class remains, so no links are missed because of a cap on comparisons.
"""

from collections.abc import Callable, Iterator
from hashlib import blake2b
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    bit_count,
    coalesce,
    col,
    collect_set,
    count,
    dense_rank,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    min_by,
    octet_length,
    sort_array,
    struct,
    transform,
    zip_with,
)
from pyspark.sql.types import StructType

from neuraltable.functions.arrow import to_lists
from neuraltable.llm.components import connected_components
from neuraltable.llm.order_minhash import (
    BITMAP_LONGS,
    WORD_MINHASH,
    OrderMinHash,
    are_similar,
    bitmap,
)
from neuraltable.llm.words import text_slices
from neuraltable.operators.skew import (
    broadcast_if_small,
    find_hot_keys,
    join_group_table,
    salted_join,
)
from neuraltable.sources.scratch import (
    Stage,
    checkpointed,
    limit_stage_partitions,
    row_count,
    staging,
)

# Pivots per bucket in each round; the last value applies to all later rounds. For limits up to 1000,
# Spark applies the top-k filter map-side, which avoids shuffling a whole bucket to one task.
PIVOTS = (8, 125, 1000)

# Pivots with more candidate pairs than this are salted to spread their alignments across tasks.
PAIRS_PER_SALT = 500

_BYTES_PER_PIVOT = 8 * BITMAP_LONGS + 128


def near_duplicate_classes(
    docs: DataFrame, similarity: float = 0.8, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Cluster near duplicates, returning ``class_id``, ``n_links`` and ``n_rows`` per ``doc_id``.

    Two texts are linked if their word-level edit similarity is at least ``similarity``; the sketches
    are tuned for 0.8 and above. ``class_id`` is the smallest id in a document's connected component,
    and ``n_links`` counts its verified exact or near matches. Those links already connect the
    class, so its remaining pairs are not compared.

    Case and whitespace are ignored. Texts shorter than a shingle only match exactly, and null and
    empty texts form one class. Rows with the same id are treated as one document, linked through any
    of its texts. Rows with a null id are excluded, and other columns are ignored. Texts are never
    truncated, and empty input returns no rows.
    """
    texts = docs.select(col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    with staging(docs.sparkSession, "near-duplicates") as stage:
        texts_with_size = texts.withColumn("n_bytes", octet_length("text"))
        sketches = stage(
            _compute_sketches(
                texts_with_size, minhash, "content binary", _compute_digests
            )
        )
        n_bytes, n_rows = sketches.agg(F.sum("n_bytes"), count("*")).first()
        stage = limit_stage_partitions(
            stage, (n_bytes or 0) + 24 * minhash.permutations * n_rows
        )
        exact_duplicates = stage(
            _aggregate_duplicate_keys(
                sketches, "content", F.min("doc_id").alias("first")
            )
        )
        flagged = join_group_table(
            sketches, exact_duplicates, "content", "doc_id", 64, "left"
        )
        bucket_entries = _explode_buckets(
            flagged.where("first IS NULL OR doc_id = first"), "doc_id"
        )
        shared_buckets = stage(
            _aggregate_duplicate_keys(
                bucket_entries, "bucket", count("*").alias("crowd")
            )
        )
        members = stage(
            join_group_table(bucket_entries, shared_buckets, "bucket", "doc_id", 32)
        )
        linker = _DuplicateLinker(
            texts, flagged.where("doc_id > first").select("doc_id", "first"), stage
        )
        linker.settle(members, similarity)
        edges = linker.links.select(sort_array(array("*")).alias("ends")).distinct()
        partial_stats = (
            sketches.selectExpr(
                "doc_id", "doc_id AS class_id", "0 AS n_links", "1 AS n_rows"
            )
            .union(linker.roots.selectExpr("node", "root", "0", "0"))
            .union(edges.select(explode("ends"), lit(None), lit(1), lit(0)))
        )
        sums = (F.sum(name).alias(name) for name in ("n_links", "n_rows"))
        return checkpointed(
            partial_stats.groupBy("doc_id").agg(
                F.min("class_id").alias("class_id"), *sums
            )
        )


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each duplicate class, preserving all columns.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are
    always kept.
    """
    classes = near_duplicate_classes(docs, similarity)
    excluded_ids = classes.where("doc_id != class_id OR n_rows > 1").select("doc_id")
    multi_row_ids = classes.where("doc_id = class_id AND n_rows > 1").select("doc_id")
    rows = docs.select("doc_id", struct("*").alias("row"))
    deduplicated = rows.join(broadcast_if_small(excluded_ids, 16), "doc_id", "anti")
    if not multi_row_ids.isEmpty():
        first_row = min_by("row", struct("row.text")).alias("row")
        versions = rows.join(broadcast_if_small(multi_row_ids, 16), "doc_id", "semi")
        deduplicated = deduplicated.union(versions.groupBy("doc_id").agg(first_row))
    return deduplicated.select("row.*")


class _DuplicateLinker:
    """Accumulates ``links`` and their component ``roots``, pruning ``texts`` to the candidates."""

    def __init__(self, texts: DataFrame, links: DataFrame, stage: Stage) -> None:
        self.texts = texts
        self.links = links
        self.stage = stage
        self.roots: DataFrame | None = None

    def settle(self, members: DataFrame, similarity: float) -> None:
        """Find and link near duplicates among documents that share a bucket."""
        matches = self._verified(
            self.stage(self._with_central_partners(members)), similarity
        )
        self.links = self.links.union(matches)
        self.roots = connected_components(self.links, self.stage)
        members = self._sketched_by_words(members)
        for n_pivots in chain(PIVOTS, repeat(PIVOTS[-1])):
            multi_class_buckets = self.stage(_find_multi_class_buckets(members))
            if not row_count(multi_class_buckets):
                return
            members = self.stage(
                join_group_table(members, multi_class_buckets, "bucket", "doc_id", 32)
            )
            pairs, members = self._with_pivots(members, n_pivots, similarity)
            if row_count(pairs) and row_count(
                matches := self._verified(pairs, similarity)
            ):
                members = self._merged(members, matches)

    def _with_central_partners(self, members: DataFrame) -> DataFrame:
        """Pair each document with the most central document in its buckets.

        Centrality is the total size of a document's shared buckets. Among near duplicates this picks
        the original or least edited version, which is the most similar to the others.
        """
        weights = self.stage(
            members.groupBy("doc_id").agg(F.sum("crowd").alias("weight"))
        )
        weights = broadcast_if_small(weights, 32)
        self.texts = self.stage(self.texts.join(weights, "doc_id", "semi").distinct())
        most_central = F.min(struct(-col("weight"), "doc_id")).alias("central")
        bucket_centers = self.stage(
            members.join(weights, "doc_id").groupBy("bucket").agg(most_central)
        )
        return (
            join_group_table(members, bucket_centers, "bucket", "doc_id", 96)
            .groupBy("doc_id")
            .agg(F.min("central")["doc_id"].alias("pivot_id"))
            .where("pivot_id != doc_id")
        )

    def _sketched_by_words(self, members: DataFrame) -> DataFrame:
        """Re-bucket documents that share a bucket with another class, using unigram sketches."""
        roots = broadcast_if_small(self.roots, 32).toDF("doc_id", "root")
        members = members.join(roots, "doc_id", "left")
        members = members.withColumn("class_id", coalesce("root", "doc_id"))
        multi_class_buckets = self.stage(_find_multi_class_buckets(members))
        unresolved = join_group_table(
            members, multi_class_buckets, "bucket", "doc_id", 32
        )
        unresolved = self.stage(unresolved.select("doc_id", "class_id").distinct())
        class_sizes = self.stage(
            unresolved.groupBy("class_id").agg(count("*").alias("class_size"))
        )
        texts = self.texts.join(broadcast_if_small(unresolved, 32), "doc_id")
        sketches = _compute_sketches(
            texts,
            WORD_MINHASH,
            "bag struct<size: long, bits: array<long>>",
            _compute_shingle_bitmaps,
        )
        sketches = self.stage(
            join_group_table(sketches, class_sizes, "class_id", "doc_id", 32)
        )
        return _explode_buckets(sketches, "doc_id", "class_id", "class_size", "bag")

    def _with_pivots(
        self, members: DataFrame, n_pivots: int, similarity: float
    ) -> tuple[DataFrame, DataFrame]:
        """Return cross-class candidate pairs for each bucket's next pivots, and the other members.

        Pivots are taken from the smallest classes, which reduces a bucket to one class fastest. A
        pair is pruned if its bitmaps prove that more words differ than ``similarity`` allows.
        """
        window = Window.partitionBy("bucket").orderBy("class_size", "doc_id")
        pivots = self.stage(
            members.withColumn("place", dense_rank().over(window))
            .where(col("place") <= n_pivots)
            .groupBy("bucket")
            .agg(collect_set(struct("doc_id", "class_id", "bag")).alias("pivots"))
        )
        members_with_pivots = join_group_table(
            members, pivots, "bucket", "doc_id", _BYTES_PER_PIVOT * n_pivots
        )
        is_pivot = array_contains("pivots.doc_id", col("doc_id"))
        doc_bag = col("bag")

        def is_candidate(pivot: Column) -> Column:
            sizes = doc_bag["size"], pivot.bag["size"]
            max_distance = 2 * (1 - similarity + 1e-9) * greatest(*sizes) - F.abs(
                sizes[0] - sizes[1]
            )
            bit_diffs = zip_with(
                doc_bag.bits, pivot.bag.bits, lambda a, b: bit_count(a.bitwiseXOR(b))
            )
            hamming_distance = aggregate(bit_diffs, lit(0), lambda acc, x: acc + x)
            is_canonical_pair = ~col("is_pivot") | (pivot.doc_id < col("doc_id"))
            return (
                (pivot.class_id != col("class_id"))
                & is_canonical_pair
                & (hamming_distance <= max_distance)
            )

        # Near duplicates share most of their buckets, so deduplicate each document's candidates first.
        candidates = transform(
            F.filter("pivots", is_candidate), lambda pivot: pivot.dropFields("bag")
        )
        pairs = (
            members_with_pivots.withColumn("is_pivot", is_pivot)
            # Drop the bitmaps before the aggregation, which sorts and spills whole rows.
            .select("doc_id", "class_id", candidates.alias("partners"))
            .groupBy("doc_id", "class_id")
            .agg(array_distinct(flatten(collect_set("partners"))).alias("partners"))
            .select("doc_id", "class_id", inline("partners").alias("pivot_id", "other"))
        )
        return self.stage(pairs), members_with_pivots.where(~is_pivot).drop("pivots")

    def _verified(self, pairs: DataFrame, similarity: float) -> DataFrame:
        """Keep the pairs whose ``doc_id`` and ``pivot_id`` texts meet the similarity threshold."""
        pivot_counts = self.stage(pairs.groupBy("pivot_id").count())
        pivot_texts = self.texts.toDF("pivot_id", "pivot_text")
        text_pairs = salted_join(
            self.texts.join(broadcast_if_small(pairs, 48), "doc_id"),
            pivot_texts.join(broadcast_if_small(pivot_counts, 32), "pivot_id", "semi"),
            ["pivot_id"],
            find_hot_keys(pivot_counts, "pivot_id", "count", PAIRS_PER_SALT),
            spread_by="doc_id",
        )
        output_cols = pairs.columns

        def filter_similar_pairs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                shingle_pairs = zip(
                    WORD_MINHASH.shingles(batch["text"]),
                    WORD_MINHASH.shingles(batch["pivot_text"]),
                )
                is_match = [
                    are_similar(left, right, similarity)
                    for left, right in shingle_pairs
                ]
                yield batch.select(output_cols).filter(is_match)

        return self.stage(text_pairs.mapInArrow(filter_similar_pairs, pairs.schema))

    def _merged(self, members: DataFrame, found: DataFrame) -> DataFrame:
        """Merge the classes connected by the new links and return the relabelled ``members``.

        Each existing class is treated as a single node, so only the new links are traversed.
        """
        class_mapping = connected_components(
            found.select("class_id", "other"), self.stage
        )
        class_mapping = self.stage(class_mapping.toDF("class_id", "merged"))

        def remap_class_ids(df: DataFrame) -> DataFrame:
            remapped = join_group_table(
                df, class_mapping, "class_id", "doc_id", 32, "left"
            )
            remapped = remapped.withColumn("class_id", coalesce("merged", "class_id"))
            return remapped.select(df.columns)

        self.links = self.links.union(found.select("doc_id", "pivot_id"))
        roots = remap_class_ids(self.roots.toDF("doc_id", "class_id")).union(
            class_mapping
        )
        self.roots = self.stage(roots.toDF("node", "root"))
        return remap_class_ids(members)


def _compute_sketches(
    texts: DataFrame,
    minhash: OrderMinHash,
    summary_ddl: str,
    summarize: Callable[[list], pa.Array],
) -> DataFrame:
    """Replace ``text`` with its LSH ``buckets`` and a summary column computed from its shingles."""
    added_fields = StructType.fromDDL(f"buckets array<long>, {summary_ddl}")
    schema = StructType([*texts.drop("text").schema, *added_fields])
    output_cols = schema.names

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sequences = list(minhash.shingles(batch["text"]))
            added_arrays = to_lists(minhash.buckets(sequences)), summarize(sequences)
            yield pa.record_batch(
                [*batch.drop_columns("text").columns, *added_arrays], output_cols
            )

    return texts.mapInArrow(sketch_batches, schema)


def _compute_digests(sequences: list[np.ndarray]) -> pa.Array:
    return pa.array(
        [blake2b(shingles, digest_size=16).digest() for shingles in sequences]
    )


def _compute_shingle_bitmaps(sequences: list[np.ndarray]) -> pa.Array:
    sizes = pa.array(map(len, sequences))
    bits = to_lists(np.stack(list(map(bitmap, sequences))))
    return pa.StructArray.from_arrays([sizes, bits], ["size", "bits"])


def _explode_buckets(sketches: DataFrame, *passthrough_cols: str) -> DataFrame:
    return sketches.select(explode("buckets").alias("bucket"), *passthrough_cols)


def _aggregate_duplicate_keys(df: DataFrame, key: str, *summaries: Column) -> DataFrame:
    return df.groupBy(key).agg(count("*").alias("n"), *summaries).where("n > 1")


def _find_multi_class_buckets(members: DataFrame) -> DataFrame:
    has_multiple_classes = (F.min("class_id") < F.max("class_id")).alias("mixed")
    return (
        _aggregate_duplicate_keys(members, "bucket", has_multiple_classes)
        .where("mixed")
        .drop("mixed")
    )
