"""Test whole-file and block-wise CSV reads against Python's csv module. All data is synthetic."""

import csv
import gzip
import io
import random
import re
from pathlib import Path

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat_ws, spark_partition_id

from neuraltable.jobs.split import split_dataset
from neuraltable.operators.prepare import typed_samples
from neuraltable.schema import SAMPLE_COLUMNS
from neuraltable.sources import csv_files
from neuraltable.sources.csv_files import IDS_PER_FILE, parse_lines, read_csv
from neuraltable.sources.sample_files import (
    read_raw_samples,
    read_split,
    read_splits,
    write_splits,
)
from neuraltable.sources.scratch import get_shared_folder
from neuraltable.sources.tables import create_local_df
from tests.building import collect_sorted_rows, sample_lines, write_lines
from tests.comparing import physical_plan

COLUMN_NAMES = ("a", "b", "c", "d")
SINGLE_LINE_FRAGMENTS = [
    "x",
    "1,5",
    '"',
    '""',
    '5"',
    "\\",
    " ",
    "\t",
    "#",
    "é😀",
    "\0",
    "long" * 40,
]
LINE_BREAKS = ["\n", "\n\n", "\r\n", "\r"]


def make_random_csv(rng: random.Random, fragments: list[str]) -> str:
    """Generate CSV text with varying field counts, random optional quoting and mixed LF/CRLF."""

    def make_field() -> str:
        text = "".join(rng.choices(fragments, k=rng.randrange(4)))
        is_quoted = re.search(r'^"|[,\r\n]', text) or rng.random() < 0.2
        return '"{}"'.format(text.replace('"', '""')) if is_quoted else text

    def make_record() -> str:
        text = ",".join(
            make_field() for _ in range(rng.choice([0, 1, 2, 3, 4, 4, 4, 5, 6]))
        )
        return text if text.strip(" \t\0") else ""

    lines = (
        make_record() + rng.choice(["\n", "\r\n"]) for _ in range(rng.randrange(150))
    )
    return "".join(lines) + make_record()


def parse_with_python_csv(content: str) -> list[tuple]:
    records = filter(None, csv.reader(io.StringIO(content, newline="")))
    padded = (
        (len(fields), [*fields * (len(fields) <= 4), *[""] * 4][:4])
        for fields in records
    )
    return [
        (n_fields, *(field or None for field in fields)) for n_fields, fields in padded
    ]


def session_with_block_size(spark, block_bytes: int):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    return session


@pytest.fixture
def small_blocks(spark, monkeypatch):
    monkeypatch.setattr(csv_files, "WHOLE_FILE_BYTES", 1500)
    return session_with_block_size(spark, 1500)


@settings(
    deadline=None,
    max_examples=6,
    phases=["generate"],
    suppress_health_check=[*HealthCheck],
)
@given(
    st.integers(0, 2**32), st.integers(2000, 20_000), st.sampled_from([0, 5000, 10**9])
)
def test_read_csv_matches_python_csv_on_random_files(
    spark, tmp_path_factory, monkeypatch, seed, block_bytes, whole_file_bytes
):
    monkeypatch.setattr(csv_files, "WHOLE_FILE_BYTES", whole_file_bytes)
    rng = random.Random(seed)
    input_dir = tmp_path_factory.mktemp("csv")
    expected = []
    for file_index in range(12):
        content = make_random_csv(
            rng, SINGLE_LINE_FRAGMENTS + LINE_BREAKS * (file_index % 2)
        )
        (input_dir / f"é {file_index:02}.csv").write_bytes(content.encode())
        numbered_records = enumerate(
            parse_with_python_csv(content), file_index * IDS_PER_FILE + 1
        )
        expected += [
            (line_id % IDS_PER_FILE, *record) for line_id, record in numbered_records
        ]
    actual_df = read_csv(
        session_with_block_size(spark, block_bytes), str(input_dir), COLUMN_NAMES
    ).drop("file_name")
    assert [
        (row[0] % IDS_PER_FILE, *row[1:]) for row in sorted(actual_df.collect())
    ] == expected


def test_parse_lines_matches_python_csv(spark):
    content = "".join(
        make_random_csv(random.Random(seed), SINGLE_LINE_FRAGMENTS) + "\n"
        for seed in range(5)
    )
    numbered_lines = enumerate(re.findall("[^\r\n]+", content))
    lines_df = create_local_df(spark, numbered_lines, "n int, line_text string")
    actual_df = parse_lines(lines_df, COLUMN_NAMES).orderBy("n").drop("n", "line_text")
    assert actual_df.collect() == parse_with_python_csv(content)


def test_line_ids_follow_file_order_regardless_of_partitioning(
    spark, small_blocks, tmp_path
):
    lines = sample_lines(20, 10) * 2
    write_lines(tmp_path / "a.csv", lines[:10])
    write_lines(tmp_path / "b.csv", lines[10:])
    existing_files = set(Path(get_shared_folder(spark)).rglob("part-*"))
    for session, min_partitions in ((spark, 2), (small_blocks, 8)):
        records_df = read_raw_samples(session, str(tmp_path))
        actual = records_df.select("line_id", concat_ws(",", *SAMPLE_COLUMNS)).collect()
        expected = [*enumerate(lines[:10], 1), *enumerate(lines[10:], IDS_PER_FILE + 1)]
        assert sorted(actual) == expected
        assert (
            records_df.select(spark_partition_id()).distinct().count() >= min_partitions
        )
    new_files = set(Path(get_shared_folder(spark)).rglob("part-*")) - existing_files
    assert sum(path.stat().st_size for path in new_files) < sum(map(len, lines)) / 4


def test_reads_unescaped_quotes_and_long_multiline_fields(small_blocks, tmp_path):
    long_field = '\n7,"M",1' * 30_000
    labels = [
        '5" wide',
        "B",
        "two\nlines",
        'mass 5"',
        long_field,
        "M",
        "\n\n",
        "never closed\n8,M\n",
    ]
    lines = ['0,5" wide', "1,B", '2,"two', 'lines"', '3,mass 5"', "", " "]
    lines += [
        '4,"{}"'.format(long_field.replace('"', '""')),
        "5,M",
        '6,"\n\n"',
        '7,"never closed',
        "8,M",
    ]
    path = write_lines(tmp_path / "train_data.csv", lines)
    for actual_df in read_raw_samples(small_blocks, path), read_split(
        small_blocks, tmp_path, "train"
    ):
        assert [row.diagnosis for row in actual_df.orderBy("id").collect()] == labels


def test_reads_quoted_fields_with_bom_and_crlf(spark, tmp_path):
    content = ('﻿"7","M",""' + ",1.5" * 28 + ',"2"\r\n\r\n').encode()
    (tmp_path / "exported.csv").write_bytes(content)
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(content))
    rows = typed_samples(read_raw_samples(spark, str(tmp_path))).collect()
    actual = [(row.id, row.diagnosis, row.radius_mean, row[-1]) for row in rows]
    assert actual == [(7, "M", None, 2)] * 2


def test_export_round_trips_arbitrary_text_and_limits_records_per_file(
    small_blocks, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "RECORDS_PER_PART", 50)
    rng = random.Random(0)
    fragments = SINGLE_LINE_FRAGMENTS + LINE_BREAKS
    records = [
        [
            "".join(rng.choices(fragments, k=rng.randrange(4))) or None
            for _ in SAMPLE_COLUMNS
        ]
        for _ in range(100)
    ] * 2 + [list(SAMPLE_COLUMNS), [None] * 32, ["\r"] * 32]
    with open(tmp_path / "raw.csv", "w", newline="") as file:
        csv.writer(file).writerows(records)
    raw_df = read_raw_samples(small_blocks, f"{tmp_path}/raw.csv")
    assert (
        list(map(list, raw_df.orderBy("line_id").select(*SAMPLE_COLUMNS).collect()))
        == records
    )
    exported_df = read_splits(
        small_blocks, write_splits(raw_df, raw_df.limit(0), f"{tmp_path}/out")
    )
    assert collect_sorted_rows(exported_df.select(*SAMPLE_COLUMNS)) == sorted(
        map(tuple, records), key=repr
    )
    assert exported_df.select("row_id").distinct().count() == len(records)
    assert len(list(tmp_path.glob("out/*/train_data.csv/part-*"))) == 5


@pytest.mark.parametrize(
    "header", [[], [",".join(SAMPLE_COLUMNS)]], ids=["bare", "with header"]
)
def test_reads_all_rows_from_external_split_file(spark, tmp_path, header):
    write_lines(tmp_path / "val_data.csv", [*header, *sample_lines(2, 1)])
    actual_df = read_split(spark, str(tmp_path), "val", in_order=True)
    assert collect_sorted_rows(actual_df.select("row_id", "id")) == [
        (1, "100"),
        (2, "101"),
        (3, "102"),
    ]


def test_split_job_scans_output_once(spark, tmp_path):
    input_path = write_lines(tmp_path / "data.csv", sample_lines(20, 10))
    split_result = split_dataset(spark, input_path, f"{tmp_path}/out")
    sc = spark.sparkContext
    assert physical_plan(split_result.summary).count("FileScan") == 2
    sc.setJobGroup("opening", "Opening the split files")
    read_splits(spark, split_result.path)
    assert not sc.statusTracker().getJobIdsForGroup("opening")
