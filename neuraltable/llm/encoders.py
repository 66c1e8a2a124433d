"""Serializable wrappers for trained tokenizers, used to encode Arrow columns in Spark tasks."""

import json
import pickle
import re
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

from neuraltable.llm.words import Words, as_binary, flatten_to_bytes

# Approximate size limit of each worker's token ID cache, measured in bytes of cached words.
REMEMBERED_BYTES = 2**23

# Uncached words are encoded in batches of this size, with a separator word after each one.
_WORDS_PER_TEXT, _END_MARK = 1000, " \x01"

# Bytes that cannot start a UTF-8 whitespace character. Excludes 0 to 0x20 and the lead bytes of
# U+0085, U+00A0, U+1680, U+2000 to U+205F and U+3000.
_VISIBLE = (np.arange(256) > 0x20) & ~np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])

# SentencePiece treats U+2581 as a space.
_SPACES = " ▁"
_ENDS_SPACE = np.isin(np.arange(256), [space.encode()[-1] for space in _SPACES])

# Matches a word that has a split boundary on both sides regardless of context.
_INNER_WORD = rf"(?s)\A [^\x00-\x20\x85\pZ{_SPACES}](.*[^{_SPACES}])?\z"

# Pipeline of a tokenizer that ignores case and spacing and splits letters, digits and punctuation.
_UNCASED_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_UNCASED_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_UNCASED_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _UNCASED_SPLIT},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_SPECIAL_TOKEN = re.compile(rb"<\|[a-z]+\|>")

# Character class of each ASCII byte for an uncased tokenizer. All other bytes map to class 0.
_BLANK, _LETTER, _DIGIT, _SIGN = range(1, 5)
_MEMBERS = (string.whitespace, string.ascii_letters, string.digits, string.punctuation)
_KINDS = bytes(
    sum(
        char_class
        for char_class, chars in enumerate(_MEMBERS, start=1)
        if chr(byte) in chars
    )
    for byte in range(256)
)

EncodeTexts = Callable[[list[str]], list[list[int]]]


@dataclass(frozen=True)
class Encoder:
    """A serializable tokenizer. ``load`` builds it in a task; ``token_bytes`` maps IDs to bytes.

    Set ``by_words`` only if splitting a text before a single space leaves its token IDs unchanged,
    which holds for any vocabulary whose tokens don't span words. Each distinct word is then
    encoded only once, which is several times faster. With ``uncased``, which ``from_json`` infers
    from the tokenizer's pipeline, that encoding is reused regardless of case or adjacent
    punctuation.
    """

    load: Callable[[], EncodeTexts]
    token_bytes: pa.Array
    by_words: bool
    uncased: bool = False

    @classmethod
    def from_json(
        cls, path: str | Path, by_words: bool = False, plain_specials: bool = False
    ) -> "Encoder":
        """Load a local ``tokenizers`` JSON file. Encoding never adds special tokens.

        With ``plain_specials``, special token strings in the input are encoded as ordinary text.
        """
        tokenizer_json = Path(path).read_text(encoding="utf-8")

        def load() -> EncodeTexts:
            tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
            tokenizer.encode_special_tokens = plain_specials
            # Single-item batches stay on the task's core, and the fast variant skips offsets.
            return lambda texts: [
                tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
                for text in texts
            ]

        driver_tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        vocab = map(
            driver_tokenizer.id_to_token,
            range(max(driver_tokenizer.get_vocab().values()) + 1),
        )
        alphabet = _byte_level_alphabet()
        decoded = (
            b"".join(alphabet.get(c) or c.encode() for c in token or "")
            for token in vocab
        )
        uncased = _is_uncased(json.loads(tokenizer_json))
        return cls(load, pa.array(decoded, pa.large_binary()), by_words, uncased)

    @classmethod
    def from_sentencepiece(cls, path: str | Path, by_words: bool = False) -> "Encoder":
        """Load a local SentencePiece model. Its dummy prefix replaces a text's leading space."""
        model = Path(path).read_bytes()

        def load() -> EncodeTexts:
            encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode
            return lambda texts: encode(
                [text.removeprefix(" ") for text in texts], num_threads=1
            )

        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        decoded = (
            (
                bytes.fromhex(piece[3:5])
                if sp.is_byte(i)
                else piece.replace("▁", " ").encode()
            )
            for i, piece in enumerate(sp.id_to_piece(list(range(len(sp)))))
        )
        return cls(load, pa.array(decoded, pa.large_binary()), by_words)

    @cached_property
    def running(self) -> "RunningEncoder":
        """The loaded tokenizer, built once and reused across tasks with ``broadcast_with_code``."""
        return RunningEncoder(self)

    @property
    def id_type(self) -> np.dtype:
        """The smallest unsigned dtype, 16 or 32 bits, that fits every token ID."""
        return np.dtype("<u2" if len(self.token_bytes) <= 2**16 else "<u4")


class RunningEncoder:
    """A loaded tokenizer and its word cache, local to one Python worker."""

    def __init__(self, encoder: Encoder) -> None:
        self._encode = encoder.load()
        self._by_words = encoder.by_words
        self._id_type = encoder.id_type
        self._cut = (
            _split_into_normalized_words if encoder.uncased else _split_into_words
        )
        self._memory = _WordCache()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and per-text offsets. Nulls are treated as empty."""
        if self._by_words:
            words, text_offsets = self._cut(texts)
            dict_array = words.dictionary_encode()
            packed = self._memory.ids(dict_array.dictionary, self._of_words).take(
                dict_array.indices
            )
        else:
            packed = self._one_by_one(texts.fill_null(""))
            text_offsets = np.arange(len(texts) + 1)
        content, offsets = flatten_to_bytes(packed)
        return (
            np.frombuffer(content, self._id_type),
            offsets[text_offsets] // self._id_type.itemsize,
        )

    def _of_words(self, words: pa.Array) -> pa.Array:
        is_batchable = pc.match_substring_regex(words, _INNER_WORD)
        batchable = words.filter(is_batchable)
        encoded = [self._one_by_one(words.filter(pc.invert(is_batchable)))]
        for start in range(0, len(batchable), _WORDS_PER_TEXT):
            encoded.append(self._together(batchable[start : start + _WORDS_PER_TEXT]))
        inverse_order = np.argsort(
            np.argsort(is_batchable.to_numpy(False), kind="stable")
        )
        return pa.concat_arrays(encoded).take(inverse_order)

    def _one_by_one(self, texts: pa.Array) -> pa.Array:
        encoded = self._encode(texts.to_pylist())
        return pa.array(
            [np.array(ids, self._id_type).tobytes() for ids in encoded], pa.binary()
        )

    def _together(self, words: pa.Array) -> pa.Array:
        """Encode many words as one text to amortize the tokenizer's per-call overhead."""
        sep_ids, ids = self._encode(
            [_END_MARK, _END_MARK.join([*words.to_numpy(False), ""])]
        )
        ids = np.array(ids, self._id_type)
        sep_ends = np.flatnonzero(np.isin(ids, sep_ids[-1:]))
        if len(sep_ends) != len(words):
            return self._one_by_one(words)
        word_ends = sep_ends + 1 - len(sep_ids) * np.arange(1, len(words) + 1)
        word_token_ids = np.delete(ids, sep_ends[:, None] - np.arange(len(sep_ids)))
        return as_binary(word_token_ids, ids.itemsize * np.append(0, word_ends))


class _WordCache:
    """A cache of token IDs per word, indexed by sorted hashes to avoid rehashing cached entries.

    Hits are verified by comparing bytes, so a hash collision at worst causes re-encoding.
    """

    def __init__(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        self._hashes = np.empty(0, np.uint64)
        self._places = np.empty(0, np.int32)

    def ids(self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]) -> pa.Array:
        """Return the token IDs of distinct ``words``, passing only cache misses to ``encode``."""
        self._forget()
        hashes = _hashes(words)
        order = np.argsort(hashes)
        words, hashes = words.take(order), hashes[order]
        slots = np.searchsorted(self._hashes, hashes)
        indices = np.empty(len(words), np.int32)
        is_miss = np.ones(len(words), bool)
        if len(self._words):
            indices = self._places.take(slots, mode="clip")
            is_miss = pc.not_equal(self._words.take(indices), words).to_numpy(False)
        new_words = words.filter(is_miss)
        indices[is_miss] = len(self._words) + np.arange(len(new_words))
        self._ids, self._words, self._hashes, self._places = (
            pa.concat_arrays([self._ids, encode(new_words)]),
            pa.concat_arrays([self._words, new_words]),
            np.insert(self._hashes, slots[is_miss], hashes[is_miss]),
            np.insert(self._places, slots[is_miss], indices[is_miss]),
        )
        return self._ids.take(indices[np.argsort(order)])

    def _forget(self) -> None:
        while self._words.nbytes > REMEMBERED_BYTES:
            # Evict the newest entries, since the words seen first are the most frequent.
            self._words, self._ids = (
                arr[: len(arr) * 3 // 4] for arr in (self._words, self._ids)
            )
            is_retained = self._places < len(self._words)
            self._hashes, self._places = (
                self._hashes[is_retained],
                self._places[is_retained],
            )


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object and its code via cloudpickle. Python workers reuse it across tasks."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space that follows a non-space and precedes a visible character."""
    content, offsets = flatten_to_bytes(texts)
    data = np.frombuffer(content, np.uint8)
    spaces = np.flatnonzero(data[1:-1] == 0x20) + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = ~_ENDS_SPACE[data[spaces - 1]] & _VISIBLE[data[spaces + 1]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return as_binary(content, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


def _split_into_normalized_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at the uncased tokenizer boundaries that can be detected from ASCII bytes.

    Each word gets one leading space, no trailing whitespace and lowercase ASCII letters.
    """
    content, offsets = flatten_to_bytes(texts)
    data, classes = (
        np.frombuffer(buf, np.uint8) for buf in (content, content.translate(_KINDS))
    )
    prev_class, next_class = classes[:-1], classes[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (prev_class == _BLANK) | (prev_class == _DIGIT) | (next_class == _DIGIT)
    )
    is_boundary[1:-1] &= next_class != _BLANK
    is_boundary[1:-1] |= (prev_class == _LETTER) & (next_class == _SIGN)
    # Don't split after an apostrophe, which may start a contraction.
    is_boundary[1:-1] |= (
        (prev_class == _SIGN) & (next_class == _LETTER) & (data[:-1] != ord("'"))
    )
    for special_token in _SPECIAL_TOKEN.finditer(content):
        is_boundary[special_token.start() + 1 : special_token.end()] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    # Preserve case before possible combining marks (bytes >= 0xCC): some compose with one case only.
    lowered = np.frombuffer(bytearray(content).lower(), np.uint8)
    np.copyto(lowered[:-1], data[:-1], where=data[1:] >= 0xCC)
    words = pc.ascii_rtrim_whitespace(as_binary(lowered, boundaries).view(pa.string()))
    return pc.binary_replace_slice(words, 0, 0, " "), np.searchsorted(
        boundaries, offsets
    )


def _is_uncased(config: dict) -> bool:
    """Return whether a tokenizer's pipeline and special tokens allow pre-normalizing words."""
    return (
        (config.get("normalizer") or {}).get("normalizers") == _UNCASED_NORMALIZERS
        and (config.get("pre_tokenizer") or {}).get("pretokenizers")
        == _UNCASED_SPLITTERS
        and all(
            _SPECIAL_TOKEN.fullmatch(token["content"].encode())
            and not (token["normalized"] or token["single_word"])
            for token in config.get("added_tokens", [])
        )
    )


def _hashes(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, including its spaces."""
    content, offsets = flatten_to_bytes(words)
    data = np.frombuffer(content + bytes(8), np.uint8)
    return Words(
        data, offsets, offsets[:-1], offsets[1:], np.arange(len(offsets))
    ).hashes()


def _byte_level_alphabet() -> dict[str, bytes]:
    """Return the byte-level BPE mapping from characters to bytes.

    Visible Latin-1 characters map to their own byte. The other bytes use code points from U+0100.
    """
    visible = [byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20]
    remapped = enumerate(
        (byte for byte in range(256) if byte not in visible), start=0x100
    )
    return {
        chr(code): bytes([byte])
        for code, byte in chain(zip(visible, visible), remapped)
    }
