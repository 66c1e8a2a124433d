"""Streaming jobs end with the batch result, however rows arrive and whenever the job stops."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from neuraltable.operators import history
from neuraltable.plans import streams_sql
from neuraltable.schema import SAMPLE_COLUMNS
from neuraltable.sources.model_store import ModelStore
from neuraltable.sources.tables import create_local_df, table_path
from neuraltable.sources.versions import Versions
from neuraltable.streaming import early_stopping, ingest, runs, samples, upserts
from neuraltable.streaming.runner import stream_table
from tests.building import HISTORY_SCHEMA, collect_sorted_rows, sample_lines
from tests.comparing import assert_same_rows, run_sql

JOBS = {
    ingest.ingest_samples: ("sample_lines", streams_sql.STREAM_INGEST_SAMPLES),
    samples.score_samples: ("samples", streams_sql.STREAM_SCORE_SAMPLES),
    samples.evaluate_daily: ("samples", streams_sql.STREAM_DAILY_EVALUATION),
    samples.fit_scaler: ("samples", streams_sql.STREAM_FIT_SCALER),
    runs.monitor_training: ("run_history", streams_sql.STREAM_TRAINING_MONITOR),
    early_stopping.signal_early_stops: (
        "run_history",
        streams_sql.STREAM_EARLY_STOPPING,
    ),
    runs.catalog_models: ("model_files", streams_sql.STREAM_MODEL_CATALOG),
}


@pytest.fixture(scope="module")
def spark(spark):
    """A session with two state partitions, since each of them writes files in every batch."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


def delete_first_commit(folder: Path) -> None:
    """Leave the checkpoint as a stop between a batch's output and its commit does."""
    for name in ("0", ".0.crc"):
        (folder / "checkpoint" / "commits" / name).unlink()


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_a_replayed_batch_and_late_files_end_in_the_batch_result(
    spark, odd_tables, tmp_path, job
):
    table, statement = JOBS[job]
    needs_model = job in (samples.score_samples, samples.evaluate_daily)
    model = [ModelStore(spark, odd_tables).model()] if needs_model else []
    shuffled = pq.read_table(table_path(odd_tables, table))
    inbox = tmp_path / f"{table}.parquet"
    inbox.mkdir()

    def catch_up():
        stream = stream_table(spark, str(tmp_path), table)
        return job(stream, *model, f"{tmp_path}/job").final_result()

    pq.write_table(shuffled[: len(shuffled) // 2], inbox / "early.parquet")
    catch_up()
    delete_first_commit(tmp_path / "job")
    pq.write_table(shuffled[len(shuffled) // 2 :], inbox / "late.parquet")
    assert_same_rows(catch_up().drop("pos"), run_sql(odd_tables, statement))


def test_late_epochs_withdraw_and_revise_a_stop_signal(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(history, "STRETCH_EPOCHS", 3)

    def signals_after(accuracies: dict[int, float]) -> list[tuple]:
        rows = [
            ("run", epoch, 0.5, 0.5, 0.5, accuracy)
            for epoch, accuracy in accuracies.items()
        ]
        arrivals = create_local_df(spark, rows, HISTORY_SCHEMA).coalesce(1)
        arrivals.write.parquet(table_path(str(tmp_path), "run_history"), mode="append")
        stream = stream_table(spark, str(tmp_path), "run_history")
        return collect_sorted_rows(
            early_stopping.signal_early_stops(stream, f"{tmp_path}/job").final_result()
        )

    assert signals_after({1: 0.5} | dict.fromkeys([2, 3, 5, 6, 7, 8], 0.1)) == [
        ("run", 7, 1, 0.5)
    ]
    assert signals_after({4: 0.9}) == []
    assert signals_after({12: 0.9}) == [("run", 12, 4, 0.9)]
    last_batch = Versions(spark, f"{tmp_path}/job/table").read(
        "rows", "stretch int", [3]
    )
    assert [row.stretch for row in last_batch.collect()] == [4]
    assert signals_after({20: 1.0, 10: 0.2}) == [("run", 10, 4, 0.9)]


def test_ingested_lines_are_typed_or_kept_as_they_came(spark, tmp_path):
    good = sample_lines(0, 1)[0]
    lines = [(1, "a.csv", good), (1, "a.csv", good), (2, "a.csv", "5,M")]
    table = create_local_df(
        spark, lines, "line_id bigint, file_name string, line_text string"
    )
    table.write.parquet(table_path(str(tmp_path), "sample_lines"))
    folder = f"{tmp_path}/job"
    ingest.ingest_samples(
        stream_table(spark, str(tmp_path), "sample_lines"), folder
    ).final_result()
    (sample,) = (
        ingest.read_ingested_samples(spark, folder).select(*SAMPLE_COLUMNS).collect()
    )
    assert sample == (100, "M", *map(float, good.split(",")[2:]))
    assert ingest.read_quarantined_lines(spark, folder).collect() == [
        (2, "a.csv", "5,M", "malformed")
    ]


def test_ingested_batches_are_merged_as_they_pile_up(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "MERGED_BATCHES", 2)
    lines = [
        (at, "a.csv", text) for at, text in enumerate(["bad", *sample_lines(2, 2)])
    ]
    table = create_local_df(
        spark, lines, "line_id bigint, file_name string, line_text string"
    )
    table.write.option("maxRecordsPerFile", 1).parquet(
        table_path(str(tmp_path), "sample_lines")
    )
    stream = stream_table(spark, str(tmp_path), "sample_lines", 1)
    folder = f"{tmp_path}/job"
    counts = ingest.ingest_samples(stream, folder).final_result()
    assert collect_sorted_rows(counts) == [
        ("a.csv", "accepted", 4),
        ("a.csv", "malformed", 1),
    ]
    read = {Path(file).parts[-3][:11] for file in counts.inputFiles()}
    assert read == {"v0000000004", "v0000000005"}


def test_an_upsert_table_is_rewritten_as_batches_pile_up(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upserts, "MAX_PENDING_BATCHES", 1)
    table = upserts.UpsertTable(spark, str(tmp_path), ["key"], "key int, value int")
    for number, rows in enumerate(
        [[(1, 1), (2, 1), (3, 1)], [(2, 2)], [(3, None)], [(4, 4)]], 1
    ):
        table.upsert(create_local_df(spark, rows, table.schema), number)
    assert collect_sorted_rows(table.read()) == [(1, 1), (2, 2), (3, None), (4, 4)]
    assert len(table.versions.current()) == 2
