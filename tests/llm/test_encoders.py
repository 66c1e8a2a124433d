"""Test that per-word encoding matches full-text encoding. All texts are synthetic."""

import json
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from neuraltable.llm import encoders
from neuraltable.llm.encoders import Encoder, RunningEncoder
from neuraltable.llm.queries import BYTE_FILE, PIECE_FILE, WORD_FILE, tokenizer_file
from tests.llm import plain_tokens
from tests.llm.corpus import random_words

TEXT_FRAGMENTS = [
    *" " * 6,
    *"\n\t\r\x00\x01\x1c\x85\xa0 　́▁ΣéЖ中«😀7.'s",
    "The",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join), max_size=6
)


def split(encode: RunningEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.fixture(scope="module", params=[True, False], ids=["by words", "whole"])
def running(request):
    return [
        RunningEncoder(Encoder.from_json(tokenizer_file(WORD_FILE), request.param)),
        RunningEncoder(
            Encoder.from_json(tokenizer_file(BYTE_FILE), request.param, True)
        ),
        RunningEncoder(
            Encoder.from_sentencepiece(tokenizer_file(PIECE_FILE), request.param)
        ),
    ]


@settings(deadline=None, max_examples=400)
@given(TEXTS)
def test_token_ids_match_reference_tokenizers(running, texts):
    word_encoder, byte_encoder, piece_encoder = running
    prefixed_texts = [f" {text}" for text in texts]
    assert split(word_encoder, texts) == list(map(plain_tokens.word_ids, texts))
    assert split(byte_encoder, prefixed_texts) == list(
        map(plain_tokens.byte_ids, texts)
    )
    assert split(piece_encoder, prefixed_texts) == list(
        map(plain_tokens.piece_ids, texts)
    )


def test_cache_eviction_does_not_change_token_ids(running, monkeypatch):
    monkeypatch.setattr(encoders, "REMEMBERED_BYTES", 100)
    for seed in range(3):
        text = " ".join([*random_words(seed, 3000), "long" * 50])
        assert split(running[0], [text, None]) == [plain_tokens.word_ids(text), []]


def test_word_is_encoded_once_regardless_of_case_and_punctuation():
    encoder = Encoder.from_json(tokenizer_file(WORD_FILE), by_words=True)
    encoded_texts = []
    encode = encoder.load()

    def record_and_encode(texts: list[str]) -> list[list[int]]:
        encoded_texts.extend(texts)
        return encode(texts)

    spy_encoder = RunningEncoder(replace(encoder, load=lambda: record_and_encode))
    for text in (
        "Harbour harbour, HARBOUR!!",
        "(harbour) a.\nHarbour\tharbour's 7harbour12",
    ):
        assert split(spy_encoder, [text]) == [plain_tokens.word_ids(text)]
    assert "".join(encoded_texts).lower().count("harbour") == 1


def test_word_splitting_preserves_contractions_accents_and_special_tokens(running):
    fragments = [*" \x0b\x0c\x1f\x01'.<7JIsÉİ²̸̌̇क़K", "", "LL", "'Re"]
    fragments += ["<|endoftext|>", "<|EndOfText|>", "<|", "endoftext|>", "<|other|>"]
    texts = list(map("".join, product(fragments, repeat=3)))
    assert split(running[0], texts) == list(map(plain_tokens.word_ids, texts))


@pytest.mark.parametrize(
    "change",
    [
        lambda config: config["normalizer"]["normalizers"].pop(),
        lambda config: config["pre_tokenizer"]["pretokenizers"][0].update(
            pattern={"Regex": r"\S+"}
        ),
        lambda config: config["added_tokens"][0].update(content="[MASK]"),
        lambda config: config["added_tokens"][1].update(normalized=True),
        lambda config: config["added_tokens"][1].update(single_word=True),
    ],
    ids=[
        "cased",
        "other split",
        "other special",
        "normalized special",
        "single-word special",
    ],
)
def test_custom_tokenizer_configs_match_reference_ids(change, tmp_path):
    config = json.loads(tokenizer_file(WORD_FILE).read_bytes())
    change(config)
    (path := tmp_path / "tokenizer.json").write_text(json.dumps(config))
    text = "The end, [MASK] <|EndOfText|> a<|endoftext|>b"
    expected = (
        tokenizers.Tokenizer.from_file(str(path))
        .encode(text, add_special_tokens=False)
        .ids
    )
    assert split(Encoder.from_json(path, by_words=True).running, [text]) == [expected]


def test_hash_collisions_do_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(
        encoders, "_hashes", lambda words: np.zeros(len(words), np.uint64)
    )
    encode = Encoder.from_json(tokenizer_file(WORD_FILE), by_words=True).running
    for seed in (0, 1, 0):
        text = " ".join(random_words(seed, 200))
        assert split(encode, [text]) == [plain_tokens.word_ids(text)]
