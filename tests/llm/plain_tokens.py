"""Reference tokenization and alignment of unchunked texts, using only the tokenizer libraries."""

import base64
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import accumulate, product

import sentencepiece
import tokenizers

from neuraltable.llm.queries import (
    BYTE_FILE,
    PIECE_FILE,
    RANK_FILE,
    WORD_FILE,
    tokenizer_file,
)


@cache
def _load_tokenizer(name: str) -> tokenizers.Tokenizer:
    tokenizer = tokenizers.Tokenizer.from_file(str(tokenizer_file(name)))
    tokenizer.encode_special_tokens = name == BYTE_FILE
    return tokenizer


@cache
def _load_sentencepiece() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        model_file=str(tokenizer_file(PIECE_FILE))
    )


@cache
def _load_token_bytes_by_rank() -> dict[int, bytes]:
    lines = map(bytes.split, tokenizer_file(RANK_FILE).read_bytes().splitlines())
    return {int(rank): base64.b64decode(token) for token, rank in lines}


@cache
def _piece_to_bytes(piece_id: int) -> bytes:
    piece = _load_sentencepiece().id_to_piece(piece_id)
    return (
        bytes([int(piece[1:-1], 16)])
        if piece[:3] == "<0x"
        else piece.replace("▁", " ").encode()
    )


def word_ids(text: str | None) -> list[int]:
    return _load_tokenizer(WORD_FILE).encode(text or "", add_special_tokens=False).ids


def byte_ids(text: str) -> list[int]:
    return _load_tokenizer(BYTE_FILE).encode(f" {text}", add_special_tokens=False).ids


def piece_ids(text: str) -> list[int]:
    return _load_sentencepiece().encode(text)


def align_token_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    if not text:
        return []
    ids = byte_ids(text), piece_ids(text)
    token_bytes = [_load_token_bytes_by_rank()[rank] for rank in ids[0]], list(
        map(_piece_to_bytes, ids[1])
    )
    if any(b"".join(side) != f" {text}".encode() for side in token_bytes):
        return []
    end_offsets = [list(accumulate(map(len, side))) for side in token_bytes]
    shared_boundaries = set(end_offsets[0]) & set(end_offsets[1])
    groups_by_side = ([[]], [[]])
    for groups, side_ids, side_ends in zip(groups_by_side, ids, end_offsets):
        for token, end in zip(side_ids, side_ends):
            groups[-1].append(token)
            if end in shared_boundaries:
                groups.append([])
    return list(zip(groups_by_side[0][:-1], groups_by_side[1][:-1], strict=True))


def alignment_rows(docs: list[tuple]) -> list[tuple]:
    """Return one row of alignment statistics per ``(doc_id, text)`` pair.

    A row holds the ID, the token, group and link counts, the number of links that are the most
    frequent for their byte token, the sum of the links' corpus counts, and a digest of the groups.
    """
    groups = [align_token_groups(text) for _, text in docs]
    links = [
        Counter(link for a, b in doc_groups for link in product(a, b))
        for doc_groups in groups
    ]
    counts = Counter(pair for doc_links in links for pair in doc_links)
    max_counts = defaultdict(int)
    rows = []
    for (a, _), count in counts.items():
        max_counts[a] = max(max_counts[a], count)
    for (doc_id, _), doc_groups, doc_links in zip(docs, groups, links):
        text = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in doc_groups
        )
        sizes = (
            *(sum(len(group[side]) for group in doc_groups) for side in (0, 1)),
            len(doc_groups),
        )
        n_best = sum(
            n for pair, n in doc_links.items() if counts[pair] == max_counts[pair[0]]
        )
        count_sum = sum(n * counts[pair] for pair, n in doc_links.items())
        digest = text and sha256(text.encode()).hexdigest()
        rows.append((doc_id, *sizes, doc_links.total(), n_best, count_sum, digest))
    return sorted(rows, key=repr)
