"""Test that encoding matches tiktoken for any chunk boundaries and decoding restores the bytes."""

import random
from itertools import pairwise

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from neuraltable.llm import bpe
from neuraltable.llm.pretokens import pretoken_starts, to_code_points
from neuraltable.llm.queries import default_vocabulary
from neuraltable.sources.tables import create_local_df
from tests.building import collect_sorted_rows
from tests.llm.corpus import documents, random_words, with_clashing_columns

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_FRAGMENTS = [
    *"'''   \n\n\t\xa0\x1cslldrevtmS1²!é漢😀",
    "'ll",
    "'re",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return default_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    encoding = tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        max_size=4,
    )
)
def test_pretokens_match_reference_regex(vocabulary, texts):
    joined = "".join(texts)
    offsets = np.cumsum([0, *map(len, texts)])
    starts = pretoken_starts(
        to_code_points(joined.encode()), offsets, vocabulary.classes
    )
    actual = [joined[start:end] for start, end in pairwise([*starts, len(joined)])]
    assert actual == [
        piece for text in texts for piece in regex.findall(PRETOKENIZER_PATTERN, text)
    ]


@pytest.mark.parametrize(("chunk_chars", "overlap"), [(5, 5), (13, 9), (50, 20)])
def test_chunk_boundaries_do_not_change_token_ids(
    spark, vocabulary, expected_ids, chunk_chars, overlap
):
    rng = random.Random(chunk_chars)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(200)))
        for _ in range(300)
    ]
    texts += [
        "a" * 300 + " b c d e f",
        "x" + " " * 300 + "y",
        "'" * 99 + "s",
        "՘a" * 40,
    ]
    encoded_df = bpe.encode(
        documents(spark, enumerate(texts)), vocabulary, chunk_chars, overlap
    )
    assert dict(encoded_df.collect()) == dict(enumerate(map(expected_ids, texts)))


def test_edge_case_rows_round_trip(spark, vocabulary, expected_ids):
    long_text = " ".join(random_words(0, 30_000))
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (3, long_text),
        (3, long_text[9:]),
        (None, long_text),
        (4, "é" * 10**5),
    ]
    docs_df = with_clashing_columns(documents(spark, rows), "token_ids", "chunk")
    encoded_df = bpe.encode(docs_df, vocabulary, with_decoded=True)
    expected = [
        (doc_id, expected_ids(text), (text or "").encode()) for doc_id, text in rows
    ]
    assert collect_sorted_rows(encoded_df) == sorted(expected, key=repr)


def test_decode_returns_raw_bytes_and_rejects_unknown_ids(
    spark, vocabulary, expected_ids
):
    def decode_ids(*id_lists) -> list:
        df = create_local_df(spark, [(ids,) for ids in id_lists], "ids array<int>")
        return [row[0] for row in df.select(bpe.decode("ids", vocabulary)).collect()]

    assert decode_ids(expected_ids("😀")[:1], None) == ["😀".encode()[:3], None]
    with pytest.raises(Exception, match="out of bounds"):
        decode_ids([10**6])
