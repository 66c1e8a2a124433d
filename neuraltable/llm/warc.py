"""Write web pages to Zstandard-compressed WARC archives, and read them back with validation."""

import hashlib
import io
import re
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from neuraltable.llm.binary_files import Batches, read_files, write_files
from neuraltable.llm.warc_format import (
    DICTIONARY_FRAME_MAGIC,
    SKIPPABLE_FRAME_MAGICS,
    CorruptArchiveError,
    build_record,
    parse_record,
    read_frames,
    build_skippable_frame,
)
from neuraltable.llm.words import text_slices
from neuraltable.operators.skew import join_group_table
from neuraltable.sources.files import require_path
from neuraltable.sources.scratch import checkpointed, staging

SUFFIX = ".warc.zst"

# Smaller payloads aren't deduplicated, as they take less space than the revisit headers would.
MIN_REVISIT_BYTES = 100

# Each task trains its compression dictionary on its first batch of records.
DICTIONARY_BYTES, BATCH_BYTES = 2**15, 2**21

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = (
    "archive string, offset long, compressed_bytes long, error string, record_type string, "
    "record_id string, refers_to_id string, page_id long, url string, date string, "
    "declared_digest string, payload_digest string, payload binary"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    archive_bytes: int = 2**25,
) -> None:
    """Write one record per ``(page_id, url, html)`` row to a new folder of numbered archives.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least
    100 bytes are deduplicated: pages with the smallest id become response records and the rest
    become revisit records. Duplicate rows produce duplicate records, rows with a null id are always
    responses, and other columns are ignored. A null URL becomes ``about:blank``; whitespace and
    control characters in URLs are percent-encoded.

    An archive rolls over after the record that reaches ``archive_bytes``. Records can be up to
    1 GB, and empty input produces no archives.
    """
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payloads_df = pages.select(
        "page_id", "url", coalesce("html", lit("")).alias("text")
    )
    payloads_df = payloads_df.withColumn("digest", sha2("text", 256))

    def build_files(batches: Batches) -> Iterator[tuple[str, bytes]]:
        page_rows = (
            page for batch in text_slices(batches) for page in batch.to_pylist()
        )
        records = (_build_page_record(page, date) for page in page_rows)
        return (("", archive) for archive in _build_archives(records, archive_bytes))

    def generate_file_names(file_metadata: list[str]) -> Iterator[str]:
        return (f"pages-{index:08d}{SUFFIX}" for index in range(len(file_metadata)))

    with staging(pages.sparkSession, "payloads") as stage:
        duplicates_df = stage(
            payloads_df.where(octet_length("text") >= MIN_REVISIT_BYTES)
            .groupBy("digest")
            .agg(F.min("page_id").alias("first_id"), count("*").alias("n"))
            .where("n > 1")
        )
        joined_df = join_group_table(
            payloads_df, duplicates_df, "digest", "page_id", 160, "left"
        )
        write_files(joined_df, folder, build_files, generate_file_names)


def read_archives(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read the ``.warc.zst`` files at ``path`` into one ``RECORD_SCHEMA`` row per record.

    Validates frame checksums, the version, required headers, lengths and digests. Corruption fails
    the job with the file name and offset; if ``strict`` is false, it yields a row with ``error``
    set. ``payload_digest`` is the SHA-256 of the record's own payload. Empty files yield no rows.

    Each task holds one compressed archive in memory at a time, and Spark rejects files over 2 GB.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_file(archive_path: str, content: pa.Buffer) -> Iterator[pa.RecordBatch]:
        records = _parse_archive(
            archive_path, io.BufferedReader(pa.BufferReader(content)), strict
        )
        for rows in _batch_by_size(
            records, lambda row: 500 + len(row.get("payload", b""))
        ):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return read_files(
        spark, require_path(spark, path, "Archives"), SUFFIX, parse_file, schema
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return each response and revisit with the size and digest of its resolved payload.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` (the referenced response's page id) and ``url``. If a revisit's response is
    missing, the columns taken from that response are null.
    """
    index_df = checkpointed(
        records.where("record_type IN ('response', 'revisit')")
        .withColumn("payload_bytes", octet_length("payload").cast("long"))
        .withColumn("own", struct("page_id", "payload_bytes", "payload_digest"))
        .select("record_type", "record_id", "refers_to_id", "url", "own")
    )
    responses_df, revisits_df = (
        index_df.where(col("record_type") == x) for x in ("response", "revisit")
    )
    referenced_df = checkpointed(
        responses_df.groupBy(col("record_id").alias("refers_to_id"))
        .agg(F.min("own").alias("full"))
        .join(
            revisits_df.groupBy("refers_to_id").agg(count("*").alias("n")),
            "refers_to_id",
        )
    )
    resolved_df = join_group_table(
        revisits_df, referenced_df, "refers_to_id", "record_id", 256, "left"
    )
    return resolved_df.unionByName(responses_df.withColumn("full", col("own"))).select(
        "own.page_id",
        "full.payload_bytes",
        "full.payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("full.page_id")).alias("refers_to"),
        "url",
    )


def _build_page_record(page: dict, date: str) -> bytes:
    def build_record_id(page_id: int | None) -> str:
        name = f"{page_id}:{page['digest']}"
        return f"<{uuid5(NAMESPACE_URL, name).urn}>"

    payload = page["text"].encode()
    page_ids = (page["first_id"], page["page_id"])
    is_revisit = None not in page_ids and page_ids[0] < page_ids[1]
    url = re.sub(
        r"[\s\x00-\x1f\x7f]",
        lambda match: quote(match[0]),
        page["url"] or "about:blank",
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": build_record_id(page["first_id"]) if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    )
    return build_record(
        headers, http_headers.encode() + (b"" if is_revisit else payload)
    )


def _build_archives(records: Iterator[bytes], archive_bytes: int) -> Iterator[bytes]:
    """Yield complete archives, using a compression dictionary if there is enough training data."""
    if not (first_batch := next(_batch_by_size(records, len), [])):
        return
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, first_batch, k=512, d=8
        )
        header = build_skippable_frame(
            DICTIONARY_FRAME_MAGIC, zstandard.compress(dictionary.as_bytes())
        )
    except zstandard.ZstdError:
        dictionary, header = None, b""
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, write_checksum=True
    ).compress
    # The file must end with a zero byte, so append an empty frame that readers skip.
    trailer = build_skippable_frame(SKIPPABLE_FRAME_MAGICS[0])
    for frames in _batch_by_size(
        map(compress, chain(first_batch, records)), len, archive_bytes
    ):
        yield b"".join([header, *frames, trailer])


def _parse_archive(archive_path: str, stream: BinaryIO, strict: bool) -> Iterator[dict]:
    for offset, length, content in read_frames(stream):
        location = {
            "archive": archive_path,
            "offset": offset,
            "compressed_bytes": length,
        }
        try:
            if isinstance(content, CorruptArchiveError):
                raise content
            headers, payload = parse_record(content)
        except CorruptArchiveError as error:
            if strict:
                raise CorruptArchiveError(
                    f"{archive_path} at byte {offset}: {error}"
                ) from error
            yield location | {"error": str(error)}
            continue
        page_id_match = re.fullmatch(r"-?[0-9]{1,19}", headers.get("warc-page-id", ""))
        yield location | {
            "record_type": headers["warc-type"],
            "record_id": headers["warc-record-id"],
            "refers_to_id": headers.get("warc-refers-to"),
            "page_id": page_id_match and int(page_id_match[0]),
            "url": headers.get("warc-target-uri"),
            "date": headers["warc-date"],
            "declared_digest": headers.get("warc-payload-digest"),
            "payload_digest": hashlib.sha256(payload).hexdigest(),
            "payload": payload,
        }


def _batch_by_size(
    items: Iterable, size_fn: Callable, target_size: int = BATCH_BYTES
) -> Iterator[list]:
    """Yield batches of items, flushing each once its total size reaches ``target_size``."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_fn(item)
        if size >= target_size:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
