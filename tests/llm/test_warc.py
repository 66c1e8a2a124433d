"""Tests for WARC round trips and corruption detection. All pages and corruption are synthetic."""

import io
import random
from hashlib import sha256

import pytest
import zstandard

from neuraltable.llm import warc
from neuraltable.llm.warc_format import (
    DICTIONARY_FRAME_MAGIC,
    CorruptArchiveError,
    build_record,
    parse_record,
    read_frames,
    build_skippable_frame,
)
from neuraltable.operators import skew
from neuraltable.sources.tables import create_local_df
from tests.building import fail_first_task_attempt, collect_sorted_rows
from tests.llm.corpus import random_words, with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x>",
    "WARC-Date": "2025-01-01",
}
RECORD = build_record(HEADERS, b"hello")


@pytest.mark.parametrize("max_broadcast", [0, skew.MAX_BROADCAST_BYTES])
def test_edge_case_pages_round_trip(spark, tmp_path, monkeypatch, max_broadcast):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", max_broadcast)
    shared_html = "é" * 50
    long_html = "WARC/1.1\r\n\r\n" * 500_000
    rows = [
        (5, "http://a/x y\r\nEvil: 1", shared_html),
        (3, None, shared_html),
        (None, "b", shared_html),
    ]
    rows += [
        (7, "c", "x" * 99),
        (8, "c", "x" * 99),
        (9, "", None),
        (4, "d", long_html),
        (4, "d", long_html),
    ]
    pages = with_clashing_columns(
        create_local_df(spark, rows, PAGES_SCHEMA), "text", "first_id"
    )
    warc.write_archives(fail_first_task_attempt(pages), f"{tmp_path}/a")
    records = warc.read_archives(spark, f"{tmp_path}/a")
    expected = [
        (page_id, len(html), sha256(html).hexdigest(), "response", None)
        for page_id, html in (
            (page_id, (html or "").encode()) for page_id, _, html in rows
        )
    ]
    expected[0] = (*expected[0][:3], "revisit", 3)
    assert collect_sorted_rows(warc.resolve_revisits(records).drop("url")) == sorted(
        expected, key=repr
    )
    revisit = records.where("page_id = 5").first()
    assert (revisit.url, revisit.payload) == ("http://a/x%20y%0D%0AEvil:%201", b"")


def test_archive_contains_dictionary_and_one_frame_per_record(spark, tmp_path):
    rows = [
        (i, f"http://a/{i}", f"<p>{' '.join(random_words(i, 200))}</p>")
        for i in range(300)
    ]
    warc.write_archives(
        create_local_df(spark, rows, PAGES_SCHEMA).coalesce(1), f"{tmp_path}/a b"
    )
    (content,) = (path.read_bytes() for path in tmp_path.glob("a b/*.warc.zst"))
    assert content[:4] == b"\x5d\x2a\x4d\x18"
    dictionary = zstandard.decompress(
        content[8 : 8 + int.from_bytes(content[4:8], "little")]
    )
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    decompressed = decompressor.stream_reader(content, read_across_frames=True).read()
    assert (
        decompressed.startswith(b"WARC/1.1\r\n")
        and decompressed.count(b"WARC/1.1\r\n") == 300
    )
    records = warc.read_archives(spark, f"{tmp_path}/a b").collect()
    assert (
        sorted((row.page_id, row.url, row.payload.decode()) for row in records) == rows
    )
    last_record = records[-1]
    frame = content[
        last_record.offset : last_record.offset + last_record.compressed_bytes
    ]
    assert parse_record(decompressor.decompress(frame))[1] == last_record.payload


def test_reads_rolled_and_large_archives_from_hadoop_only_filesystem(spark, tmp_path):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.crawls.link./all", tmp_path.as_uri()
    )
    rows = [(i, f"http://a/{i}", " ".join(random_words(i, 200))) for i in range(300)]
    folder = "viewfs://crawls/all/a"
    pages = create_local_df(spark, rows, PAGES_SCHEMA).coalesce(1)
    warc.write_archives(pages, folder, archive_bytes=20_000)
    incompressible_record = build_record(HEADERS, random.Random(0).randbytes(2**20))
    (tmp_path / "a" / "large.warc.zst").write_bytes(
        zstandard.compress(incompressible_record) * 70
    )
    records = warc.read_archives(spark, folder)
    actual = records.where("page_id IS NOT NULL").selectExpr(
        "page_id", "url", "string(payload)"
    )
    assert sorted(actual.collect()) == rows
    large, *rolled = sorted(
        records.groupBy("archive").sum("compressed_bytes").collect()
    )
    assert (
        large[1] > 70 * 2**20
        and len(rolled) > 5
        and max(row[1] for row in rolled) < 21_000
    )


def test_reads_uncompressed_dictionary_and_frames_without_content_size():
    dictionary = zstandard.ZstdCompressionDict(RECORD * 3)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    frame = compressor.compress(RECORD)
    archive = (
        build_skippable_frame(DICTIONARY_FRAME_MAGIC, dictionary.as_bytes()) + frame * 2
    )
    assert [content for _, _, content in read_frames(io.BytesIO(archive))] == [
        RECORD
    ] * 2


@pytest.mark.parametrize(
    ("record", "problem"),
    [
        (RECORD.replace(b"WARC/1.1", b"HTTP/1.1"), "not a WARC"),
        (RECORD.replace(b"WARC-Date", b"Date"), "warc-date is missing"),
        (RECORD.replace(b"Length: 5", b"Length: 4"), "content-length"),
        (RECORD * 2, "content-length"),
        (RECORD[:-2], "blank line"),
        (
            build_record(HEADERS | {"WARC-Block-Digest": "sha1:AAAA"}, b""),
            "block digest",
        ),
    ],
    ids=["version", "header", "length", "two records", "ending", "digest"],
)
def test_malformed_records_are_rejected(record, problem):
    with pytest.raises(CorruptArchiveError, match=problem):
        parse_record(record)


def test_corruption_raises_in_strict_mode_and_is_reported_otherwise(spark, tmp_path):
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)
    (tmp_path / "bad.warc.zst").write_bytes(frame[:-4] + bytes(4) + frame + frame[:-9])
    (tmp_path / "empty.warc.zst").touch()
    records = (
        warc.read_archives(spark, str(tmp_path), strict=False)
        .orderBy("offset")
        .collect()
    )
    assert "checksum" in records[0].error and records[1].payload == b"hello"
    assert (records[2].offset, records[2].error) == (
        2 * len(frame),
        "the archive is cut short",
    )
    with pytest.raises(Exception, match="bad.warc.zst at byte 0"):
        warc.read_archives(spark, str(tmp_path)).collect()
