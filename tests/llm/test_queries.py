"""Tests for the corpus queries and pipeline on sample tables, edge-case rows and empty tables."""

import base64
import os
import subprocess
import sys
import zlib
from collections import Counter
from hashlib import sha256
from itertools import cycle
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken

import corpus_pipeline
from neuraltable.llm import queries, queries_sql
from neuraltable.sources.scratch import get_shared_folder, staging
from tests.comparing import assert_same_rows
from tests.llm import plain_corpus, plain_tokens
from tests.llm.corpus import documents, random_words, with_clashing_columns, words_of

TABLES = ("documents", "labels", "pages", "embeddings", "conversations")

# Pre-tokenization regex for the byte-level BPE vocabulary.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# License notices that appear in the test documents.
LICENSE_LINES = {
    "apache": "Licensed under the Apache License, Version 2.0.",
    "cc-by-nc": "Licensed under CC BY-NC 4.0.",
    "gpl": "This work is licensed under the GNU General Public License, version 3.",
    "mit": "Released under the MIT License.",
    "proprietary": "All rights reserved.",
}

PASSAGE = " ".join(random_words(0, 60))
ORIGINAL = " ".join(random_words(1, 300))
# Synthetic rows: edge-case texts, exact and near duplicates, a shared passage, toxic text
# and duplicate pages.
EXTRA_ROWS = {
    "documents": [
        {"doc_id": -1, "text": ORIGINAL},
        {"doc_id": -2, "text": f"{PASSAGE} one"},
        {"doc_id": -3, "text": None},
        {"doc_id": 10**12, "text": ""},
        {"doc_id": 10**12 + 1, "text": ORIGINAL},
        {"doc_id": 10**12 + 2, "text": f"Edited {ORIGINAL}"},
        {"doc_id": 10**12 + 3, "text": f"{' '.join(random_words(2, 80))}\x0b{PASSAGE}"},
        {"doc_id": 10**12 + 4, "text": "You stupid clown, you pathetic idiot."},
    ],
    "pages": [
        {"page_id": -i, "html": "<p>" * 34 if i % 2 else None} for i in range(1, 7)
    ],
}


def write_tables(source_folder: str, folder: Path, transform) -> str:
    for name in TABLES:
        table = pq.read_table(f"{source_folder}/{name}.parquet")
        pq.write_table(transform(name, table), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def corpus(medium_tables, tmp_path_factory) -> str:
    def append_extra_rows(name: str, table: pa.Table) -> pa.Table:
        return pa.concat_tables(
            [table, pa.Table.from_pylist(EXTRA_ROWS.get(name, []), table.schema)]
        )

    return write_tables(
        medium_tables, tmp_path_factory.mktemp("corpus"), append_extra_rows
    )


@pytest.fixture(scope="module")
def large_tables(data_folder) -> str:
    return str(data_folder / "sf0.1")


@pytest.fixture(scope="module")
def empty_corpus(small_tables, tmp_path_factory) -> str:
    return write_tables(
        small_tables, tmp_path_factory.mktemp("none"), lambda _, table: table[:0]
    )


def run_sql(folder: str, statement: str, **extra_tables: pa.Table) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.sql(
                f"CREATE VIEW {name} AS FROM read_parquet('{folder}/{name}.parquet')"
            )
        for name, table in extra_tables.items():
            conn.register(name, table)
        return conn.sql(statement).to_arrow_table()


@pytest.fixture(scope="module")
def docs(corpus) -> pd.DataFrame:
    return (
        pd.read_parquet(f"{corpus}/documents.parquet")
        .sort_values("doc_id")
        .set_index("doc_id")
    )


def to_sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*table.to_pydict().values()))


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def formatted_conversations(spark, folder):
    return queries.conversation_digests(
        queries.read_corpus_table(spark, folder, "conversations")
    )


def make_query_param(query, *values, tables: str = "corpus"):
    mark = pytest.mark.query(run=query, tables=tables)
    return pytest.param(*values, id=query.__name__, marks=mark)


@pytest.mark.parametrize(
    "statement",
    [
        make_query_param(queries.warc_round_trip, queries_sql.WARC_ROUND_TRIP),
        make_query_param(queries.substring_dedup, queries_sql.SUBSTRING_DEDUP),
        make_query_param(queries.quality_rules, queries_sql.QUALITY_MEASURES),
        make_query_param(queries.filter_interactions, queries_sql.FILTER_INTERACTIONS),
    ],
)
def test_query_matches_reference_sql(result, corpus, statement):
    expected = run_sql(corpus, statement)
    assert_same_rows(result.select(expected.column_names), expected)


@pytest.mark.query(run=formatted_conversations, tables="corpus")
def test_conversations_round_trip(result, corpus):
    expected = []
    turns = pd.read_parquet(f"{corpus}/conversations.parquet").sort_values("turn")
    for conv_id, conv_turns in turns.groupby("conv_id"):
        full_text = "".join(conv_turns.role + "\n" + conv_turns.text + "\n")
        loss_text = "".join(conv_turns.text[conv_turns.role == "assistant"])
        expected.append(
            (
                conv_id,
                len(conv_turns),
                digest(full_text),
                len(loss_text),
                digest(loss_text),
            )
        )
    assert [row[:5] for row in to_sorted_rows(result)] == expected


@pytest.mark.query(run=queries.near_duplicates, tables="corpus")
def test_near_duplicates_match_all_pairs_comparison(result, docs):
    clusters = {doc_id: cluster_id for doc_id, cluster_id, *_ in to_sorted_rows(result)}
    pairs = plain_corpus.find_similar_pairs(docs.text.to_dict())
    detected = [
        clusters[a] == clusters[b] for a, b in pairs if docs.text[a] != docs.text[b]
    ]
    assert len(detected) > 50 and np.mean(detected) >= 0.98
    components = plain_corpus.smallest_reached(docs.index, pairs)
    assert all(
        components[doc_id] == components[clusters[doc_id]] for doc_id in docs.index
    )


@pytest.mark.query(run=queries.license_scan, tables="corpus")
def test_license_scan_reports_exactly_the_licenses_present(result, docs):
    expected = [
        [family for family, line in LICENSE_LINES.items() if line in (text or "")]
        for text in docs.text
    ]
    assert result.sort_by("doc_id")["licenses"].to_pylist() == expected and any(
        expected
    )


@pytest.mark.query(run=queries.toxicity_scores, tables="corpus")
def test_toxicity_is_predicted_for_held_out_documents(result, corpus):
    rates_sql = (
        "SELECT avg(predicted) FROM found JOIN labels USING (doc_id) WHERE held_out"
    )
    rates = run_sql(corpus, f"{rates_sql} GROUP BY toxic ORDER BY toxic", found=result)
    false_positive_rate, recall = rates[0].to_pylist()
    accuracy_sql = (
        "SELECT avg((predicted = toxic)::int) FROM found JOIN labels USING (doc_id)"
    )
    assert (
        run_sql(corpus, f"{accuracy_sql} WHERE held_out", found=result)[0][0].as_py()
        > 0.95
    )
    # Recall is limited: the ~45 toxic examples cover only some insults in the rarer languages.
    assert (
        recall >= 0.6
        and false_positive_rate <= 0.01
        and result["score"].null_count == 0
    )


@pytest.mark.query(run=queries.toxicity_scores, tables="large_tables")
def test_toxicity_recall_reaches_90_percent_with_enough_labels(result, large_tables):
    rates_sql = (
        "SELECT avg(predicted) FROM found JOIN labels USING (doc_id) WHERE held_out"
    )
    rates = run_sql(
        large_tables, f"{rates_sql} GROUP BY toxic ORDER BY toxic", found=result
    )
    false_positive_rate, recall = rates[0].to_pylist()
    assert recall >= 0.9 and false_positive_rate <= 0.01


@pytest.mark.query(run=queries.bpe_round_trip, tables="corpus")
def test_token_ids_match_tiktoken(result, docs):
    lines = map(
        bytes.split, queries.tokenizer_file(queries.RANK_FILE).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "plain", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = docs.text.fillna("")
    assert to_sorted_rows(result) == [
        (doc_id, len(ids), digest(" ".join(map(str, ids))), digest(texts[doc_id]))
        for doc_id, ids in texts.map(encoding.encode_ordinary).items()
    ]


@pytest.mark.query(run=queries.quality_rules, tables="corpus")
def test_quality_filter_agrees_with_exact_quantiles_and_labels(result, corpus, docs):
    metrics = result.to_pandas().join(docs[["lang", "source"]].fillna(""), "doc_id")
    thresholds = plain_corpus.compute_quality_thresholds(metrics)
    for row in metrics[~metrics.base_failed].itertuples():
        bounds = thresholds[row.lang, row.source].items()
        in_bounds = (
            low <= getattr(row, name) / row.n_words <= high
            for name, (low, high) in bounds
        )
        assert row.kept == all(in_bounds)
    agreement_sql = (
        "SELECT avg((kept = (quality = 1))::int) FROM found JOIN labels USING (doc_id)"
    )
    assert (
        run_sql(corpus, f"{agreement_sql} WHERE n_words >= 50", found=result)[0][
            0
        ].as_py()
        > 0.98
    )


@pytest.mark.query(run=queries.nearest_neighbours, tables="corpus")
def test_nearest_neighbour_recall_against_brute_force(result, corpus):
    embeddings = pd.read_parquet(f"{corpus}/embeddings.parquet").set_index("vec_id")
    vectors = np.stack(embeddings.embedding).astype(float)
    scores = pd.DataFrame(vectors @ vectors.T, embeddings.index, embeddings.index)
    by_query = result.to_pandas().sort_values("rank").groupby("query_id")
    recalls = []
    for query_id in embeddings.index[embeddings.index % 20 == 0]:
        top_k = by_query.get_group(query_id)
        exact_scores = scores[query_id].drop(query_id)
        assert (
            list(top_k["rank"]) == list(range(1, 21))
            and top_k.score.is_monotonic_decreasing
        )
        assert list(top_k.score) == pytest.approx(
            list(exact_scores[top_k.vec_id]), abs=1e-12
        )
        recalls.append(top_k.vec_id.isin(exact_scores.nlargest(20).index).mean())
    assert np.mean(recalls) >= 0.9 and len(by_query) == len(recalls)


@pytest.mark.query(run=queries.source_mix, tables="corpus")
def test_source_mix_meets_targets_across_shards(result, docs):
    sizes = docs.text.map(words_of).map(len)
    sources = docs.source.fillna("~ last")
    totals = sizes.groupby(sources).sum().to_dict()
    targets = plain_corpus.compute_capped_targets(
        totals, dict(zip(totals, cycle((5, 2, 1))))
    )
    actual = result.to_pandas().set_index("doc_id").sort_index()
    assert actual["size"].equals(sizes) and actual.source_size.equals(
        sources.map(totals)
    )
    assert list(actual.target) == pytest.approx(list(sources.map(targets)))
    assert actual.taken.groupby(sources).sum().to_dict() == pytest.approx(
        targets, abs=0.5
    )
    assert (actual.taken <= 3 * sizes).all()
    assert set(np.concatenate(list(actual.shards))) == set(range(16))


@pytest.mark.query(run=queries.token_file_round_trip, tables="corpus")
def test_token_files_match_full_text_tokenization(result, docs):
    expected, start = [], 0
    for doc_id, text in docs.text.items():
        ids = np.array([*plain_tokens.word_ids(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert to_sorted_rows(result) == expected


@pytest.mark.query(run=queries.tokenizer_alignment, tables="corpus")
def test_alignments_match_per_document_reference(result, docs):
    assert to_sorted_rows(result) == sorted(
        plain_tokens.alignment_rows(list(docs.text.items()))
    )


@pytest.mark.parametrize(
    "key",
    [
        make_query_param(query, key, tables="empty_corpus")
        for query, key in {
            queries.near_duplicates: "doc_id",
            queries.license_scan: "doc_id",
            queries.toxicity_scores: "doc_id",
            queries.warc_round_trip: "page_id",
            queries.bpe_round_trip: "doc_id",
            queries.quality_rules: "doc_id",
            queries.substring_dedup: "doc_id",
            queries.nearest_neighbours: "query_id",
            queries.source_mix: "doc_id",
            queries.token_file_round_trip: "doc_id",
            queries.tokenizer_alignment: "doc_id",
            queries.filter_interactions: "part",
            corpus_pipeline.run: "doc_id",
        }.items()
    ],
)
def test_empty_tables_return_no_rows(result, key):
    assert (result.num_rows, result.column_names[0]) == (0, key)


def test_queries_run_without_package_installed_on_workers(small_tables, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
from neuraltable.llm import queries
from neuraltable.session import build_session
spark = build_session("local[2]", **{{"spark.sql.shuffle.partitions": "2"}})
for query in queries.warc_round_trip, queries.token_file_round_trip, queries.tokenizer_alignment:
    assert query(spark, {os.path.abspath(small_tables)!r}).count()
"""
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, env=environment, check=True
    )


def collect_rows_per_stage(spark, docs, corpus) -> list[list]:
    docs = with_clashing_columns(docs)
    columns, stage_rows = docs.columns, []
    with staging(spark, "stages") as materialize:
        for _, step in corpus_pipeline.STAGES:
            assert docs.columns == columns
            docs = materialize(step(spark, docs, corpus))
            stage_rows.append(docs.collect())
    return stage_rows


def test_each_pipeline_stage_produces_expected_output(spark, corpus):
    docs = queries.read_corpus_table(spark, corpus, "documents")
    stage_rows = collect_rows_per_stage(spark, docs, corpus)
    assert not list(Path(get_shared_folder(spark)).glob("stages-*"))
    non_toxic, deduped, span_deduped = (
        {row.doc_id: row for row in rows} for rows in stage_rows[:3]
    )
    extra_ids = [row["doc_id"] for row in EXTRA_ROWS["documents"]]
    assert [doc_id for doc_id in extra_ids if doc_id in non_toxic] == extra_ids[:-1]
    assert [doc_id for doc_id in extra_ids if doc_id in deduped] == [
        -1,
        -2,
        -3,
        10**12 + 3,
    ]
    assert (
        span_deduped.keys() == deduped.keys()
        and span_deduped[-2].text == f"{PASSAGE} one"
    )
    assert words_of(span_deduped[10**12 + 3].text) == random_words(2, 80)
    mixed, encoded = stage_rows[3:]
    before, after = (
        sum(len(words_of(row.text)) for row in rows) for rows in stage_rows[2:4]
    )
    assert after == pytest.approx(before, abs=20) and len(mixed) > len(
        {r.doc_id for r in mixed}
    )
    assert all(row.n_chars == len(row.text) for row in mixed)
    digests = sorted(
        (row.doc_id, sha256(row.text.encode()).hexdigest()) for row in mixed
    )
    assert sorted((row.doc_id, row.decoded_sha256) for row in encoded) == digests


def test_pipeline_handles_long_texts_duplicate_rows_and_null_ids(spark, corpus):
    long_doc = random_words(5, 200_000)
    rows = [
        (-9, long_doc),
        (-8, [*long_doc, "copy"]),
        (-7, [*random_words(6, 100), *long_doc[-60:]], None, None),
    ]
    rows += [
        (-6, "said twice"),
        (-6, "said twice"),
        (None, "no id"),
        (None, "no id"),
        (None, None),
    ]
    docs = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    non_toxic, deduped, span_deduped, mixed, encoded = collect_rows_per_stage(
        spark, docs, corpus
    )
    assert len(non_toxic) == len(rows)
    assert Counter(row.doc_id for row in deduped) == {-9: 1, -7: 1, -6: 1, None: 3}
    sizes = {(-9, 200_000), (-7, 100), (-6, 2), (None, 2), (None, 0)}
    assert {
        (row.doc_id, len(words_of(row.text))) for row in span_deduped
    } == sizes and len(span_deduped) == 6
    words_per_source = Counter(row.source for row in mixed for _ in words_of(row.text))
    assert words_per_source == {None: 300, "web": 200_106 - 300}
    digests = Counter((row.doc_id, digest(row.text)) for row in mixed)
    assert Counter((row.doc_id, row.decoded_sha256) for row in encoded) == digests
