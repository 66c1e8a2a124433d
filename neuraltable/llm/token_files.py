"""Read and write tokenized training data as Arrow stream files of fixed-length sequences.

Documents are encoded in id order, concatenated, and split into sequences. Each row is one
sequence, with ``input_ids`` and ``attention_mask`` as fixed-size lists, and the ``documents`` that
start in it. Files are uncompressed, so they can be memory-mapped for zero-copy reads.

Documents never span files, and only the last sequence of a file is padded. Files are named
``tokens-<sequence offset>-<token offset>.arrows``, so a directory listing serves as the index.
"""

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from neuraltable.errors import MissingInputError, UnusableDataError
from neuraltable.llm.binary_files import (
    SUCCESS_MARKER,
    Batches,
    read_files,
    write_files,
)
from neuraltable.llm.encoders import Encoder, broadcast_with_code
from neuraltable.llm.words import as_binary, slice_by_size, text_slices
from neuraltable.session import small_batches
from neuraltable.sources.files import require_path

SUFFIX = ".arrows"

# Batch sizes within a task: bytes of text to encode, and token ids to emit when reading.
SLICE_BYTES, IDS_AT_ONCE = 2**22, 2**20

# Maximum number of memory-mapped files a reader caches.
OPEN_FILES = 256

_NAME = re.compile(rf"tokens-(\d+)-(\d+)\{SUFFIX}\Z")
_DOCUMENT = pa.struct(
    {"doc_id": pa.int64(), "offset": pa.int32(), "n_tokens": pa.int64()}
)


@dataclass(frozen=True)
class TokenFileLayout:
    """Token file settings. A file rolls over after the document that reaches ``file_tokens``."""

    end_id: int
    pad_id: int = 0
    sequence_length: int = 2048
    batch_sequences: int = 256
    file_tokens: int = 2**23

    def __post_init__(self) -> None:
        if min(self.sequence_length, self.batch_sequences, self.file_tokens) < 1:
            raise ValueError(
                f"Sequences, batches and files need a positive size, got {self}"
            )
        if (
            not 0
            <= min(self.end_id, self.pad_id)
            <= max(self.end_id, self.pad_id)
            < 2**31
        ):
            raise ValueError(f"Ids must lie between 0 and 2**31, got {self}")


class TrainingSequence(NamedTuple):
    """One row of a token file. The ids and mask are read-only views of the memory-mapped file."""

    input_ids: np.ndarray
    attention_mask: pa.BooleanArray
    documents: list[dict]


def write_token_files(
    docs: DataFrame, folder: str, encoder: Encoder, layout: TokenFileLayout
) -> None:
    """Encode each full ``text``, append ``end_id``, and write to a new folder in ``doc_id`` order.

    A null or empty text produces only ``end_id``. Duplicate rows are preserved, ties on ``doc_id``
    are broken by text hash, and null ids sort last. Other columns are ignored, and empty input
    produces no files. The token ids and their order are independent of partitioning, but file
    boundaries are not.
    """
    id_type = np.promote_types(
        encoder.id_type, np.min_scalar_type(layout.end_id | layout.pad_id)
    )
    broadcast_encoder = broadcast_with_code(docs.sparkSession, encoder)

    def encode_documents(batches: Batches) -> Iterator[tuple[int | None, np.ndarray]]:
        for batch in _rebatch_by_size(batches):
            ids, bounds = broadcast_encoder.value.running(batch["text"])
            terminated_ids = np.insert(ids.astype(id_type), bounds[1:], layout.end_id)
            split_indices = bounds[1:-1] + np.arange(1, len(batch))
            yield from zip(
                batch["doc_id"].to_pylist(),
                np.split(terminated_ids, split_indices),
                strict=True,
            )

    def build_files(batches: Batches) -> Iterator[tuple[str, pa.Buffer]]:
        buffer, n_tokens = [], 0
        for document in encode_documents(batches):
            buffer.append(document)
            n_tokens += len(document[1])
            if n_tokens >= layout.file_tokens:
                yield str(n_tokens), _serialize_documents(buffer, layout)
                buffer, n_tokens = [], 0
        if buffer:
            yield str(n_tokens), _serialize_documents(buffer, layout)

    def generate_file_names(token_counts: list[str]) -> Iterator[str]:
        sequence_offset = token_offset = 0
        for n_tokens in map(int, token_counts):
            yield f"tokens-{sequence_offset:013d}-{token_offset:016d}{SUFFIX}"
            sequence_offset += -(-n_tokens // layout.sequence_length)
            token_offset += n_tokens

    texts_df = docs.select(col("doc_id").cast("long"), "text")
    sorted_df = texts_df.orderBy(asc_nulls_last("doc_id"), xxhash64("text"))
    with small_batches(docs.sparkSession):
        write_files(sorted_df, folder, build_files, generate_file_names)


def read_token_documents(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read one row per document, with ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    The folder must have a success marker. ``start`` is the document's global token offset, and
    ``end_id`` is included. With ``packed``, the ids are returned as binary little-endian int32
    values. An internally inconsistent file fails the job.
    """

    def parse_file(path: str, content: pa.Buffer) -> Iterable[pa.RecordBatch]:
        ids, documents = _parse_token_file(path, content)
        sizes = documents.field("n_tokens").to_numpy()
        bounds = np.append(0, sizes.cumsum())
        for doc_slice in slice_by_size(sizes, IDS_AT_ONCE):
            offsets = (
                bounds[doc_slice.start : doc_slice.stop + 1] - bounds[doc_slice.start]
            )
            values = (
                ids[bounds[doc_slice.start] : bounds[doc_slice.stop]]
                .to_numpy()
                .astype("<i4")
            )
            if packed:
                token_ids = as_binary(values, 4 * offsets)
            else:
                token_ids = pa.ListArray.from_arrays(offsets, values)
            yield pa.record_batch(
                {
                    "doc_id": documents.field("doc_id")[doc_slice],
                    "start": bounds[doc_slice] + _get_file_offsets(path)[1],
                    "n_tokens": sizes[doc_slice],
                    "token_ids": token_ids,
                }
            )

    require_path(
        spark, f"{folder}/{SUCCESS_MARKER}", "The mark of finished token files"
    )
    ids_type = "binary" if packed else "array<int>"
    schema = f"doc_id long, start long, n_tokens long, token_ids {ids_type}"
    return read_files(spark, folder, SUFFIX, parse_file, schema)


class TokenSequences(Sequence):
    """Zero-copy random access to the training sequences in a locally mounted folder."""

    def __init__(self, folder: str | Path) -> None:
        if not Path(folder, SUCCESS_MARKER).exists():
            raise MissingInputError(f"{folder} holds no finished token files")
        self._paths = sorted(map(str, Path(folder).glob(f"*{SUFFIX}")))
        self._firsts = [_get_file_offsets(path)[0] for path in self._paths]
        self._batches = lru_cache(OPEN_FILES)(self._mapped)

    def __len__(self) -> int:
        return self._firsts[-1] + sum(map(len, self._batches(-1))) if self._paths else 0

    def __getitem__(self, number: int) -> TrainingSequence:
        number = range(len(self))[number]
        file_index = bisect_right(self._firsts, number) - 1
        batches = self._batches(file_index)
        batch_index, row_index = divmod(
            number - self._firsts[file_index], len(batches[0])
        )
        ids, mask, documents = (
            column[row_index].values for column in batches[batch_index].columns
        )
        return TrainingSequence(ids.to_numpy(), mask, documents.to_pylist())

    def _mapped(self, file: int) -> list[pa.RecordBatch]:
        with pa.memory_map(self._paths[file]) as mapped_file:
            return list(pa.ipc.open_stream(mapped_file.read_buffer()))


def _rebatch_by_size(batches: Batches) -> Batches:
    """Yield batches of about ``SLICE_BYTES`` of text, regardless of the input batch sizes."""
    buffer, n_bytes = [], 0
    for batch in text_slices(batches):
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= SLICE_BYTES:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer, n_bytes = [], 0
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def _serialize_documents(
    documents: list[tuple[int | None, np.ndarray]], layout: TokenFileLayout
) -> pa.Buffer:
    """Serialize one file's documents as an Arrow stream in an exactly sized buffer."""
    # Arrow's pool retains memory freed after encoding. Release it first to reduce peak usage.
    pa.default_memory_pool().release_unused()
    doc_ids, token_arrays = zip(*documents, strict=True)
    sizes = np.array([len(tokens) for tokens in token_arrays])
    seq_length = layout.sequence_length
    n_tokens = int(sizes.sum())
    id_type = token_arrays[0].dtype
    padding = np.full(-n_tokens % seq_length, layout.pad_id, id_type)
    ids = np.frombuffer(
        pa.allocate_buffer((n_tokens + len(padding)) * id_type.itemsize), id_type
    )
    np.concatenate([*token_arrays, padding], out=ids)
    mask = pa.concat_arrays([pa.repeat(True, n_tokens), pa.repeat(False, len(padding))])
    seq_indices, offsets = np.divmod(sizes.cumsum() - sizes, seq_length)
    fields = (pa.array(doc_ids, pa.int64()), offsets.astype(np.int32), sizes)
    table = pa.table(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(pa.array(ids), seq_length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(mask, seq_length),
            "documents": pa.ListArray.from_arrays(
                np.searchsorted(
                    seq_indices, np.arange(len(ids) // seq_length + 1)
                ).astype(np.int32),
                pa.StructArray.from_arrays(fields, fields=list(_DOCUMENT)),
            ),
        },
        metadata={"end_id": str(layout.end_id), "pad_id": str(layout.pad_id)},
    )

    def write_stream(sink: pa.NativeFile) -> None:
        with pa.ipc.new_stream(sink, table.schema) as writer:
            writer.write_table(table, max_chunksize=layout.batch_sequences)

    write_stream(mock_sink := pa.MockOutputStream())
    write_stream(
        pa.FixedSizeBufferWriter(content := pa.allocate_buffer(mock_sink.size()))
    )
    return content


def _parse_token_file(
    path: str, content: pa.Buffer
) -> tuple[pa.ChunkedArray, pa.StructArray]:
    """Return a file's unpadded token ids and document metadata, validating that they match.

    Only batches with padding are copied.
    """
    try:
        table = pa.ipc.open_stream(content).read_all()
    except (OSError, pa.ArrowInvalid) as error:
        raise UnusableDataError(f"{path} is no whole Arrow stream: {error}") from error
    documents = table["documents"].combine_chunks().flatten()
    end_positions = documents.field("n_tokens").to_numpy().cumsum() - 1
    end_id = int(table.schema.metadata[b"end_id"])
    chunks = []
    n_ids = 0
    n_end_ids = 0
    for batch in table.to_batches():
        ids = batch["input_ids"].flatten()
        mask = batch["attention_mask"].flatten()
        chunks.append(ids := ids if mask.true_count == len(ids) else ids.filter(mask))
        ends_in_batch = (
            end_positions[(end_positions >= n_ids) & (end_positions < n_ids + len(ids))]
            - n_ids
        )
        n_ids = n_ids + len(ids)
        n_end_ids = n_end_ids + np.count_nonzero(
            ids.to_numpy()[ends_in_batch] == end_id
        )
    if end_positions[-1:].tolist() != [n_ids - 1] or n_end_ids != len(end_positions):
        raise UnusableDataError(f"The ids of {path} don't match its list of documents")
    return pa.chunked_array(chunks), documents


def _get_file_offsets(path: str) -> tuple[int, int]:
    """Parse the global sequence offset and token offset from a file name."""
    if not (match := _NAME.search(path)):
        raise UnusableDataError(f"{path} is not named as a token file is")
    return int(match[1]), int(match[2])
