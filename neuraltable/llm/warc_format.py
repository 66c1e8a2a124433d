"""Single WARC records, and the Zstandard frames that hold them, as tasks write and read them.

An archive may start with a skippable frame that holds a dictionary, plain or compressed. Each
record is then one frame, so that it can be read from its offset alone. Other skippable frames are
ignored. See ISO 28500 and the IIPC's "Zstandard Compression for WARC Files".
"""

import base64
import hashlib
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import zstandard

# The magic numbers of a data frame, of all skippable frames, and of that with the dictionary.
DATA_FRAME_MAGIC = 0xFD2FB528
SKIPPABLE_FRAME_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_FRAME_MAGIC = 0x184D2A5D

VERSIONS = ("WARC/1.0", "WARC/1.1")
REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
BLANK_LINE = b"\r\n\r\n"

MAX_RECORD_BYTES = 2**30


class CorruptArchiveError(ValueError):
    """An archive or one of its records breaks the format."""


def build_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """A record with the headers that aren't None, and its length."""
    fields = {**headers, "Content-Length": len(block)}
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return (
        "\r\n".join([VERSIONS[-1], *lines]).encode() + BLANK_LINE + block + BLANK_LINE
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """A record's headers, by lower-case name, and its payload, once both have been checked."""
    head, _, rest = record.partition(BLANK_LINE)
    unfolded = head.replace(b"\r\n ", b" ").replace(b"\r\n\t", b" ")
    version, *lines = unfolded.decode(errors="replace").split("\r\n")
    _expect(version in VERSIONS, "not a WARC record")
    _expect(all(":" in line for line in lines), "a header line has no name")
    headers = {
        name.lower(): value.strip() for name, value in (x.split(":", 1) for x in lines)
    }
    for name in REQUIRED_HEADERS:
        _expect(name in headers, f"{name} is missing")
    _expect(rest.endswith(BLANK_LINE), "the record doesn't end with a blank line")
    payload = block = rest[: -len(BLANK_LINE)]
    declared = headers["content-length"]
    _expect(
        declared.isdecimal() and int(declared) == len(block), "content-length is wrong"
    )
    if headers.get("content-type", "").startswith("application/http"):
        payload = block.partition(BLANK_LINE)[2]
    if headers["warc-type"] != "revisit":
        _check_digest(headers.get("warc-payload-digest", ""), payload, "payload")
    _check_digest(headers.get("warc-block-digest", ""), block, "block")
    return headers, payload


def build_skippable_frame(magic: int, content: bytes = b"") -> bytes:
    """A frame that Zstandard decoders pass over."""
    return struct.pack("<II", magic, len(content)) + content


def read_frames(
    stream: BinaryIO,
) -> Iterator[tuple[int, int, bytes | CorruptArchiveError]]:
    """The offset, compressed length and content of each data frame, or what is wrong with it.

    Reading goes on after a frame that can't be decoded, but not after one whose end is unknown.
    """
    decoder = zstandard.ZstdDecompressor()
    while start := stream.read(4):
        offset = stream.tell() - len(start)
        try:
            magic = int.from_bytes(start, "little")
            if magic in SKIPPABLE_FRAME_MAGICS:
                content = _read_exact(
                    stream, int.from_bytes(_read_exact(stream, 4), "little")
                )
                if magic == DICTIONARY_FRAME_MAGIC:
                    _expect(offset == 0, "a dictionary follows other frames")
                    decoder = _build_decompressor(content)
                continue
            _expect(magic == DATA_FRAME_MAGIC, "not a Zstandard frame")
            frame = _read_frame_remainder(stream, start)
        except CorruptArchiveError as error:
            yield offset, stream.tell() - offset, error
            return
        try:
            yield offset, len(frame), _decompress_frame(decoder, frame)
        except CorruptArchiveError as error:
            yield offset, len(frame), error


def _read_frame_remainder(stream: BinaryIO, magic: bytes) -> bytearray:
    """Find a frame's end by walking its block headers (RFC 8878), without decoding it."""
    frame = bytearray(magic + _read_exact(stream, 1))
    has_checksum = frame[4] & 0b100
    frame += _read_exact(stream, zstandard.frame_header_size(frame) - len(frame))
    is_last = False
    while not is_last:
        header = _read_exact(stream, 3)
        fields = int.from_bytes(header, "little")
        is_last = fields & 1
        is_run = (fields >> 1) & 3 == 1
        size = fields >> 3
        frame += header + _read_exact(stream, 1 if is_run else size)
        _expect(len(frame) <= MAX_RECORD_BYTES, "the frame is too large")
    return frame + _read_exact(stream, 4 if has_checksum else 0)


def _build_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    if int.from_bytes(dictionary[:4], "little") == DATA_FRAME_MAGIC:
        dictionary = _decompress_frame(zstandard.ZstdDecompressor(), dictionary)
    try:
        return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    except zstandard.ZstdError as error:
        raise CorruptArchiveError(f"the dictionary is unusable: {error}") from error


def _decompress_frame(decoder: zstandard.ZstdDecompressor, frame: bytes) -> bytes:
    try:
        _expect(
            zstandard.frame_content_size(frame) <= MAX_RECORD_BYTES,
            "the frame is too large",
        )
        return decoder.decompress(frame, max_output_size=MAX_RECORD_BYTES)
    except zstandard.ZstdError as error:
        raise CorruptArchiveError(f"the frame can't be decoded: {error}") from error


def _read_exact(stream: BinaryIO, size: int) -> bytes:
    _expect(size <= MAX_RECORD_BYTES, "the frame is too large")
    content = stream.read(size)
    _expect(len(content) == size, "the archive is cut short")
    return content


def _check_digest(declared: str, content: bytes, what: str) -> None:
    """Compare with a header such as ``sha256:...``, in hex or Base32, if its hash is known."""
    algorithm, _, value = declared.lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        matches = value == digest.hex() or (
            value.rstrip("=") == base64.b32encode(digest).decode().lower().rstrip("=")
        )
        _expect(matches, f"the {what} digest is wrong")


def _expect(holds: bool, problem: str) -> None:
    if not holds:
        raise CorruptArchiveError(problem)
