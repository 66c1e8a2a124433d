"""Tests for token file round trips, zero-copy reads and compatibility with plain PyArrow."""

import shutil
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from neuraltable.errors import MissingInputError
from neuraltable.llm import token_files
from neuraltable.llm.encoders import Encoder
from neuraltable.llm.queries import WORD_FILE, tokenizer_file
from neuraltable.llm.token_files import (
    TokenFileLayout,
    TokenSequences,
    read_token_documents,
    write_token_files,
)
from tests.building import fail_first_task_attempt
from tests.llm.corpus import documents, random_words, with_clashing_columns
from tests.llm.plain_tokens import word_ids

SMALL_LAYOUT = TokenFileLayout(
    end_id=2, pad_id=7, sequence_length=50, batch_sequences=4, file_tokens=1500
)

# "#" encodes to ID 2 unless it ends a word, so the end-of-document ID also appears mid-document.
EDGE_CASE_DOCS = [
    (-3, None),
    (-2, ""),
    (-1, "#\x02 <|endoftext|> É"),
    (500, "twice"),
    (500, "twice"),
]
TEXTS = [
    *EDGE_CASE_DOCS[:3],
    *((i, " ".join(random_words(i, i))) for i in range(120)),
    *EDGE_CASE_DOCS[3:],
]
TEXTS += [(501, " ".join(random_words(0, 40_000))), (None, "no id")]
EXPECTED_TOKEN_IDS = [[*word_ids(text), 2] for _, text in TEXTS]


@pytest.fixture(scope="module")
def encoder():
    return Encoder.from_json(tokenizer_file(WORD_FILE), by_words=True)


@pytest.fixture(scope="module")
def folder(spark, encoder, tmp_path_factory):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    folder = tmp_path_factory.mktemp("tokens") / "a b"
    docs = with_clashing_columns(
        fail_first_task_attempt(documents(session, TEXTS[::-1])), "file", "start"
    )
    write_token_files(docs, str(folder), encoder, SMALL_LAYOUT)
    return folder


def test_documents_round_trip_in_order_with_start_offsets(spark, folder):
    assert 2 in EXPECTED_TOKEN_IDS[2][:-1]
    starts = np.cumsum([0, *map(len, EXPECTED_TOKEN_IDS)])
    expected = [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(TEXTS, starts, EXPECTED_TOKEN_IDS)
    ]
    assert (
        read_token_documents(spark, str(folder)).orderBy("start").collect() == expected
    )
    packed = (
        read_token_documents(spark, str(folder), packed=True).orderBy("start").collect()
    )
    assert [
        np.frombuffer(row.token_ids, "<u4").tolist() for row in packed
    ] == EXPECTED_TOKEN_IDS


def test_files_are_plain_arrow_streams_of_bounded_size(folder):
    paths = sorted(folder.glob("*.arrows"))
    actual_ids = []
    assert {path.name for path in folder.glob("[!.t]*")} == {"_SUCCESS"} and len(
        paths
    ) > 10
    for path in paths:
        assert path.read_bytes().endswith(b"\xff\xff\xff\xff\0\0\0\0")
        table = pa.ipc.open_stream(path).read_all()
        assert table.schema.types[:2] == [
            pa.list_(pa.uint16(), 50),
            pa.list_(pa.bool_(), 50),
        ]
        ids, mask = (
            np.concatenate(table[name].to_pylist()) for name in table.column_names[:2]
        )
        sizes = [
            document["n_tokens"]
            for row in table["documents"].to_pylist()
            for document in row
        ]
        assert (
            sum(sizes[:-1]) < SMALL_LAYOUT.file_tokens
            and (~mask).sum() < 50
            and set(ids[~mask]) <= {7}
        )
        actual_ids += ids[mask].tolist()
    assert actual_ids == sum(EXPECTED_TOKEN_IDS, [])


def test_sequences_support_zero_copy_random_access(folder):
    sequences = TokenSequences(folder)
    baseline_bytes = pa.total_allocated_bytes()
    order = np.random.default_rng(0).permutation(len(sequences))
    rows = [row for _, row in sorted(zip(order, [sequences[i] for i in order]))]
    assert pa.total_allocated_bytes() <= baseline_bytes
    assert not any(
        row.input_ids.flags.owndata or row.input_ids.flags.writeable for row in rows
    )
    unpadded_ids = (row.input_ids[row.attention_mask.to_pylist()] for row in rows)
    assert np.concatenate(list(unpadded_ids)).tolist() == sum(EXPECTED_TOKEN_IDS, [])
    first_ids = [
        row.input_ids[document["offset"]] for row in rows for document in row.documents
    ]
    assert first_ids == [ids[0] for ids in EXPECTED_TOKEN_IDS]
    assert sequences[-1].documents[-1]["doc_id"] is None
    with pytest.raises(IndexError):
        sequences[len(sequences)]


def test_32_bit_token_ids_and_duplicate_doc_ids_are_stable_across_partitionings(
    spark, encoder, tmp_path
):
    docs = documents(spark, [(1, text) for text in "abcdef"])
    results = []
    for n_partitions in (1, 4):
        folder = f"{tmp_path}/{n_partitions}"
        write_token_files(
            docs.repartition(n_partitions),
            folder,
            encoder,
            TokenFileLayout(end_id=70_000),
        )
        results.append(read_token_documents(spark, folder).orderBy("start").collect())
    assert results[0] == results[1] and {row.token_ids[-1] for row in results[0]} == {
        70_000
    }


def test_empty_input_commits_output_that_cannot_be_overwritten(
    spark, encoder, tmp_path
):
    folder = f"{tmp_path}/none"
    with pytest.raises(MissingInputError):
        read_token_documents(spark, folder)
    write_token_files(documents(spark, []), folder, encoder, SMALL_LAYOUT)
    assert (
        read_token_documents(spark, folder).count() == len(TokenSequences(folder)) == 0
    )
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), folder, encoder, SMALL_LAYOUT)


def test_truncated_file_is_rejected(spark, folder, tmp_path):
    # Simulate corruption by truncating a copy of a valid file.
    first_file = min(folder.glob("*.arrows"))
    (tmp_path / first_file.name).write_bytes(first_file.read_bytes()[:-100])
    shutil.copy(folder / "_SUCCESS", tmp_path)
    with pytest.raises(Exception, match="no whole Arrow stream"):
        read_token_documents(spark, str(tmp_path)).collect()


def test_serialization_and_parsing_avoid_extra_copies():
    encoded_docs = [(i, np.full(10_000, 2, np.uint16)) for i in range(420)]
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        content = token_files._serialize_documents(
            encoded_docs, TokenFileLayout(end_id=2)
        )
        _, peak_python_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    ids, doc_entries = token_files._parse_token_file("a file", content)
    assert (len(ids), len(doc_entries)) == (4_200_000, 420)
    assert peak_python_bytes + pa.total_allocated_bytes() - baseline_bytes < 1.2 * len(
        content
    )


def test_small_batches_are_coalesced_to_target_size(monkeypatch):
    monkeypatch.setattr(token_files, "SLICE_BYTES", 1000)
    texts = [f"{i:0100}" for i in range(25)]
    batches = list(
        token_files._rebatch_by_size(
            pa.record_batch({"text": [text]}) for text in texts
        )
    )
    assert [batch["text"].to_pylist() for batch in batches] == [
        texts[:10],
        texts[10:20],
        texts[20:],
    ]
