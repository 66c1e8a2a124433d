"""End-to-end job tests: outputs, input validation, idempotent reruns and failure recovery."""

import logging
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from neuraltable.cli import main
from neuraltable.errors import MissingInputError, UnusableDataError
from neuraltable.jobs import bundles, predict, predict_batches, train
from neuraltable.jobs.compare import compare_models
from neuraltable.jobs.diagnose import diagnose_runs
from neuraltable.jobs.explore import explore
from neuraltable.jobs.split import split_dataset
from neuraltable.jobs.train_batches import train_per_batch
from neuraltable.operators.evaluation import evaluate
from neuraltable.operators.prepare import labelled_rows
from neuraltable.operators.ranking import leaderboard
from neuraltable.operators.scoring import REPORT_COLUMNS, score
from neuraltable.plans import prediction_sql, run_store_sql
from neuraltable.schema import FEATURES, SAMPLE_COLUMNS
from neuraltable.settings import DEFAULT_MODEL, NESTEROV, Settings
from neuraltable.sources import versions
from neuraltable.sources.model_store import STORE_TABLES, ModelStore
from neuraltable.sources.reports import read_report
from neuraltable.sources.sample_files import read_raw_samples
from neuraltable.sources.scratch import new_scratch_path, get_shared_folder
from neuraltable.sources.tables import read_table, write_tables
from neuraltable.sources.versions import Versions
from tests.building import collect_sorted_rows, sample_lines, write_lines
from tests.comparing import assert_same_rows, run_sql

HEADER = ",".join(SAMPLE_COLUMNS)
# Synthetic malformed rows: a short line, a padded invalid value, a lowercase label, an extra field.
KEPT_LINES = [*sample_lines(38, 20), "#1,B", "2,B, n/a " + ",1" * 29]
LINES = [HEADER, *KEPT_LINES, "", "3,m" + ",1" * 30, "4,M" + ",1" * 31]
FAST_SETTINGS = Settings((4,), learning_rate=1.0, epochs=6, optimizer=NESTEROV)


@pytest.fixture(scope="module")
def data_path(tmp_path_factory):
    return write_lines(tmp_path_factory.mktemp("data") / "data.csv", LINES)


@pytest.fixture(scope="module")
def splits(tmp_path_factory):
    folder = tmp_path_factory.mktemp("splits")
    write_lines(folder / "train_data.csv", LINES)
    write_lines(folder / "val_data.csv", [HEADER, *sample_lines(10, 10, seed=1)])
    return str(folder)


@pytest.fixture
def store(spark, tmp_path):
    return ModelStore(spark, f"{tmp_path}/models")


@pytest.fixture
def stop_at_publication(monkeypatch):
    """Fail the n-th upcoming commit after its files are written but before its marker is."""

    def inject_failure(fail_on_call: int) -> None:
        original_touch = versions.touch
        call_counter = iter(range(1, 1000))

        def failing_touch(*args) -> None:
            if next(call_counter) == fail_on_call:
                raise InterruptedError
            original_touch(*args)

        monkeypatch.setattr(versions, "touch", failing_touch)

    return inject_failure


def read_output_lines(spark, folder, name):
    part_files = sorted(
        Path(Versions(spark, str(folder)).current()[-1], name).glob("part-*")
    )
    contents = [part_file.read_text().splitlines() for part_file in part_files]
    (header,) = {lines[0] for lines in contents}
    return header, [line for lines in contents for line in lines[1:]]


def test_explore_returns_all_report_tables(spark, data_path, tmp_path):
    result = explore(spark, data_path, str(tmp_path))
    assert [row.id for row in result["preview"].collect()] == [None, 100, 101, 102, 103]
    assert result["classes"].collect() == [("Benign", 40, 1), ("Malignant", 20, 2)]
    assert result["correlations"].toPandas()["correlation"].is_monotonic_increasing
    assert result["summary"].collect() == [(62, 40, 20, 2, 10)]


def test_line_with_extra_field_is_kept_by_reader_but_skipped_by_jobs(
    spark, small_tables, tmp_path
):
    path = write_lines(tmp_path / "data.csv", ["4,M" + ",1" * 31, *sample_lines(1, 1)])
    assert collect_sorted_rows(read_raw_samples(spark, path).select("n_fields")) == [
        (32,),
        (32,),
        (33,),
    ]
    exploration = explore(spark, path, f"{tmp_path}/explored")
    assert exploration["summary"].collect() == [(2, 1, 1, 0, 10)]
    store = ModelStore(spark, small_tables)
    output = f"{tmp_path}/predicted"
    prediction = predict.predict_dataset(store, DEFAULT_MODEL, path, output)
    for df in (exploration["preview"], prediction["preview"], prediction["report"]):
        assert collect_sorted_rows(df.select("line_id", "id")) == [(2, 100), (3, 101)]
    written_df = predict.read_predictions(spark, f"{prediction.path}/predictions.csv")
    assert collect_sorted_rows(written_df.select("ID")) == [(100,), (101,)]
    assert prediction["counts"].first().n_unscored == 0


def test_split_preserves_values_and_rerun_replaces_output(spark, data_path, tmp_path):
    split_dataset(spark, data_path, str(tmp_path), train_size=1.0)
    assert read_output_lines(spark, tmp_path, "val_data.csv") == (HEADER, [])
    split = split_dataset(spark, data_path, str(tmp_path))
    assert Path(split.path, "train_data.csv").is_dir()
    assert collect_sorted_rows(split.summary)[1:] == [
        ("train", 48, 80, 32, 16),
        ("val", 12, 20, 8, 4),
    ]
    train_lines, val_lines = (
        read_output_lines(spark, tmp_path, f"{s}_data.csv")[1] for s in ("train", "val")
    )
    assert sorted(
        line.replace('"', "").rstrip(",") for line in train_lines + val_lines
    ) == sorted(KEPT_LINES)
    labels = [line.split(",")[1] for line in train_lines]
    assert labels != sorted(labels)
    with pytest.raises(ValueError, match="sum to 1"):
        split_dataset(spark, data_path, str(tmp_path), 0.8, 0.3)


def test_training_logs_every_epoch_and_saves_usable_model(
    store, splits, data_path, caplog
):
    with caplog.at_level(logging.INFO, "neuraltable"):
        run = train.train_on_top_features(store, splits, 5, FAST_SETTINGS, "small")
    assert (
        sum("val_acc" in message for message in caplog.messages) == FAST_SETTINGS.epochs
    )
    assert "final validation accuracy" in caplog.messages[-1]
    assert store.scaler("small").features == run.model.scaler.features
    output = f"{store.folder}-predictions"
    for scaling in predict.SCALINGS:
        prediction = predict.predict_dataset(
            store, "small", data_path, output, scaling=scaling
        )
        assert (
            prediction.scaling == scaling
            and prediction["metrics"].first().accuracy > 0.9
        )


def test_prediction_uses_model_feature_order(spark, store, small_tables, tmp_path):
    source_store = ModelStore(spark, small_tables)
    samples = read_table(spark, small_tables, "samples")
    reversed_src = expr("if(layer = 1 AND src >= 0, 29 - src, src)")
    store.save_tables(
        {
            "weights": source_store.table("weights").withColumn("src", reversed_src),
            "scalers": source_store.table("scalers").withColumn("pos", 29 - col("pos")),
        }
    )
    assert store.scaler().features == FEATURES[::-1]
    path = write_lines(tmp_path / "data.csv", sample_lines(5, 5))
    for job in (
        lambda models, output: predict.predict_dataset(
            models, DEFAULT_MODEL, path, output, scaling="own"
        ),
        lambda models, output: predict_batches.predict_batches(
            models, DEFAULT_MODEL, samples, output
        ),
    ):
        actual, expected = (
            job(s, new_scratch_path(spark, "order"))["report"]
            for s in (store, source_store)
        )
        assert_same_rows(actual, expected.toArrow())


def test_training_rejects_split_without_valid_rows(store, tmp_path):
    write_lines(tmp_path / "train_data.csv", LINES)
    write_lines(tmp_path / "val_data.csv", [HEADER])
    with pytest.raises(UnusableDataError, match="validation"):
        train.train_model(store, str(tmp_path), FAST_SETTINGS)


def test_sweep_saves_all_models_and_select_model_saves_best(store, splits):
    candidates = {
        "slow": replace(FAST_SETTINGS, learning_rate=1e-6, epochs=2),
        "quick": FAST_SETTINGS,
    }
    train.sweep(store, splits, candidates, "rates")
    ranking = train.select_model(store, splits, candidates, "chosen").collect()
    assert [row.run_id for row in ranking] == ["quick", "slow"]
    saved_runs = store.table("runs").select("run_id", "sweep", "epochs")
    assert collect_sorted_rows(saved_runs) == [
        ("chosen", None, 6),
        ("quick", "rates", 6),
        ("slow", "rates", 2),
    ]


def test_training_resumes_from_last_committed_checkpoint(
    store, splits, tmp_path, stop_at_publication
):
    split_dfs = train.read_training_splits(store.spark, splits)
    job_args = (store, f"{tmp_path}/state", *split_dfs)
    seen_epochs = []
    stop_at_publication(2)
    with pytest.raises(InterruptedError):
        train.train_resumably(*job_args, FAST_SETTINGS, save_every=2)
    with pytest.raises(ValueError, match="other settings"):
        train.train_resumably(*job_args, replace(FAST_SETTINGS, learning_rate=0.5))
    resumed = train.train_resumably(
        *job_args, FAST_SETTINGS, watcher=lambda run: seen_epochs.append(run.epoch)
    )
    uninterrupted = train.fit(*split_dfs, FAST_SETTINGS)
    assert seen_epochs == [3, 4, 5, 6]
    assert_allclose(
        list(resumed.history().values()), list(uninterrupted.history().values())
    )
    assert_allclose(
        store.network().parameters, uninterrupted.model.network.parameters, atol=1e-12
    )


def test_continue_training_does_not_modify_original_model(spark, store, small_tables):
    source_store = ModelStore(spark, small_tables)
    samples = read_table(spark, small_tables, "samples")
    store.save_tables(
        {name: source_store.table(name, [DEFAULT_MODEL]) for name in STORE_TABLES}
    )
    with pytest.raises(ValueError, match="another name"):
        train.continue_training(store, DEFAULT_MODEL, samples, store, DEFAULT_MODEL)
    train.continue_training(
        store, DEFAULT_MODEL, samples, store, "more", Settings(epochs=2)
    )
    models = store.models()
    original = source_store.model()
    assert (
        models[DEFAULT_MODEL].network.parameters == original.network.parameters
    ).all()
    assert (models["more"].network.parameters != original.network.parameters).any()
    assert (models["more"].scaler.mean == original.scaler.mean).all()


def test_saved_batch_model_reproduces_reported_loss(spark, store, small_tables):
    samples = read_table(spark, small_tables, "samples")
    largest_batch = max(
        train_per_batch(store, samples, FAST_SETTINGS).collect(),
        key=lambda row: row.n_rows,
    )
    batch_df = labelled_rows(samples.where(samples.batch_id == largest_batch.batch_id))
    metrics = evaluate(
        score(batch_df, store.model(f"batch_{largest_batch.batch_id}"))
    ).first()
    assert metrics.categorical_loss == pytest.approx(largest_batch.final_loss)


def test_prediction_writes_report_and_matching_summaries(
    spark, small_tables, data_path, tmp_path
):
    store = ModelStore(spark, small_tables)
    result = predict.predict_dataset(
        store, DEFAULT_MODEL, data_path, str(tmp_path), scaling="own"
    )
    header, lines = read_output_lines(spark, tmp_path, "predictions.csv")
    report = pd.DataFrame(
        [line.split(",") for line in lines], columns=header.split(",")
    )
    assert tuple(report) == REPORT_COLUMNS and list(report["ID"][1:4]) == [
        "100",
        "101",
        "102",
    ]
    assert [row.line_id for row in result["preview"].collect()] == list(range(1, 11))
    class_counts = [
        (report["Predicted"] == name).sum() for name in ("Benign", "Malignant", "")
    ]
    assert list(result["counts"].first()) == class_counts and class_counts[2] == 3
    assert result["metrics"].first()[:3] == (
        59,
        58,
        (report["Result"] == "Correct").sum() / 59,
    )
    assert sum(row.n_rows for row in result["confusion"].collect()) == 58


def test_prediction_rejects_invalid_arguments_before_writing(
    spark, small_tables, data_path, tmp_path
):
    store = ModelStore(spark, small_tables)
    output = str(tmp_path)
    for size in (0, 63):
        with pytest.raises(ValueError, match="between 1 and 62"):
            predict.predict_dataset(store, DEFAULT_MODEL, data_path, output, size)
    for name, path in (("absent", data_path), (DEFAULT_MODEL, f"{data_path}.absent")):
        with pytest.raises(MissingInputError, match="absent"):
            predict.predict_dataset(store, name, path, output)
    assert not list(tmp_path.iterdir())


def test_batch_prediction_resumes_from_last_commit(
    spark, odd_tables, tmp_path, stop_at_publication
):
    samples = read_table(spark, odd_tables, "samples")
    job_args = (ModelStore(spark, odd_tables), DEFAULT_MODEL, samples, str(tmp_path))
    stop_at_publication(2)
    with pytest.raises(InterruptedError):
        predict_batches.predict_batches(*job_args, rows_per_commit=300)
    predict_batches.predict_batches(*job_args)
    result = predict_batches.predict_batches(*job_args)
    expected = run_sql(odd_tables, prediction_sql.PREDICT_BATCHES)
    assert_same_rows(result["batches"], expected)
    row_ids = [row.row_id for row in result["report"].collect()]
    assert len(row_ids) == len(set(row_ids)) == sum(expected["n_scored"].to_pylist())
    assert len(Versions(spark, str(tmp_path)).current()) == 2
    assert not list(Path(get_shared_folder(spark)).glob("pending-*"))


def test_late_arriving_rows_rescore_batch_once_and_require_same_model(
    spark, odd_tables, tmp_path
):
    store = ModelStore(spark, odd_tables)
    samples = read_table(spark, odd_tables, "samples")
    initial_df = samples.where("batch_id != -4 OR row_id % 2 = 0")
    for input_df in (initial_df, samples, samples):
        result = predict_batches.predict_batches(
            store, DEFAULT_MODEL, input_df, str(tmp_path)
        )
    assert_same_rows(
        result["batches"], run_sql(odd_tables, prediction_sql.PREDICT_BATCHES)
    )
    _, rescored_path = Versions(spark, str(tmp_path)).current()
    rescored_df = spark.read.parquet(f"{rescored_path}/report.parquet")
    assert rescored_df.count() == 7 and collect_sorted_rows(
        rescored_df
    ) == collect_sorted_rows(result["report"].where("batch_id = -4"))
    with pytest.raises(ValueError, match="another model"):
        predict_batches.predict_batches(store, NESTEROV, samples, str(tmp_path))


def test_corrected_value_triggers_batch_rescoring(spark, odd_tables, tmp_path):
    store = ModelStore(spark, odd_tables)
    samples = read_table(spark, odd_tables, "samples")
    incorrect_area = expr("if(batch_id = -4 AND row_id % 2 = 0, 10, 1) * area_mean")
    for input_df in (samples.withColumn("area_mean", incorrect_area), samples):
        result = predict_batches.predict_batches(
            store, DEFAULT_MODEL, input_df, str(tmp_path)
        )
    assert_same_rows(
        result["batches"], run_sql(odd_tables, prediction_sql.PREDICT_BATCHES)
    )
    _, rescored_path = Versions(spark, str(tmp_path)).current()
    assert spark.read.parquet(f"{rescored_path}/report.parquet").count() == 7


def test_commits_are_sized_by_row_count_despite_batch_skew(spark):
    size_expr = "if(id < 100, 30000000, 1 + id % 20000) AS n_rows"
    pending_df = spark.range(200_000).selectExpr("id AS batch_id", size_expr)
    limit = 200_000_000
    range_filters = predict_batches._build_batch_range_filters(pending_df, limit)
    row_counts = pending_df.agg(
        *(F.sum(when(in_range, col("n_rows"))) for in_range in range_filters)
    ).first()
    assert sum(row_counts) == pending_df.agg(F.sum("n_rows")).first()[0]
    assert (
        max(row_counts) < 1.5 * limit
        and len(row_counts) < 1.3 * sum(row_counts) / limit
    )


def test_backfill_reports_batches_without_model_version(spark, odd_tables, tmp_path):
    files, samples = (
        read_table(spark, odd_tables, name) for name in ("model_files", "samples")
    )
    result = predict_batches.backfill_predictions(
        "marathon", files, samples, str(tmp_path)
    )
    save_id_by_batch = dict(
        result["predictions"].select("batch_id", "save_id").distinct().collect()
    )
    unmatched_batches = {
        row.batch_id for row in result["batches_without_version"].collect()
    }
    assert (
        unmatched_batches
        == {batch for batch, save_id in save_id_by_batch.items() if save_id is None}
        != set()
    )
    assert save_id_by_batch[-4] == 10_001 and set(save_id_by_batch.values()) == {
        None,
        10_001,
    }


def test_missing_run_does_not_fail_other_runs(spark, odd_tables, tmp_path):
    store = ModelStore(spark, odd_tables)
    diagnostics = diagnose_runs(store, str(tmp_path), ["zeros", "broken", "absent"])
    assert collect_sorted_rows(diagnostics["problems"]) == [
        ("absent", "not_saved"),
        ("broken", "no_history"),
    ]
    assert {row.run_id for row in diagnostics["recommendations"].collect()} == {"zeros"}
    comparison = compare_models(store, ("zeros", "absent"), str(tmp_path))
    assert [row.status for row in comparison["results"].collect()] == ["missing"]
    assert [row.epochs_completed for row in comparison["summaries"].collect()] == [11]
    assert collect_sorted_rows(comparison["problems"]) == [("absent", "not_saved")]


def test_bundles_without_history_are_reported(spark, odd_tables, tmp_path):
    result = bundles.load_histories(
        read_table(spark, odd_tables, "model_files"), str(tmp_path)
    )
    assert {"sparse", "unsaved 9"} <= {
        row.run_id for row in result["without_history"].collect()
    }


def test_merge_is_idempotent_and_atomic(store, odd_tables, stop_at_publication):
    def snapshot_store():
        return repr([collect_sorted_rows(store.table(name)) for name in STORE_TABLES])

    files = read_table(store.spark, odd_tables, "model_files")
    merge = bundles.merge_bundles(files, ModelStore(store.spark, odd_tables), store)
    snapshot = snapshot_store()
    assert merge["rejected"].where("run_id = 'Marathon'").count() == 14
    assert store.network("marathon").sizes == (30, 3, 2)
    stop_at_publication(1)
    with pytest.raises(InterruptedError):
        bundles.merge_bundles(files.replace("new", "newer"), store)
    assert snapshot_store() == snapshot
    rerun = bundles.merge_bundles(files, store)
    assert (
        snapshot_store() == snapshot
        and store.spark.read.parquet(f"{rerun.path}/runs.parquet").isEmpty()
    )
    assert not list(Path(get_shared_folder(store.spark)).glob("merge-*"))


def test_in_place_merge_writes_only_upserted_runs_and_supports_prediction(
    store, odd_tables, data_path
):
    spark = store.spark
    output = f"{store.folder}-predictions"
    write_tables(
        {name: read_table(spark, odd_tables, name) for name in STORE_TABLES},
        store.folder,
    )
    merge = bundles.merge_bundles(read_table(spark, odd_tables, "model_files"), store)
    expected = run_sql(odd_tables, run_store_sql.SAVE_MODELS)
    assert_same_rows(merge["runs"], expected)
    upserted_ids = {
        row["run_id"] for row in expected.to_pylist() if row["outcome"] != "kept"
    }
    written_df = (
        spark.read.parquet(f"{merge.path}/weights.parquet").select("run_id").distinct()
    )
    assert {row.run_id for row in written_df.collect()} == upserted_ids

    assert predict.predict_dataset(store, "new", data_path, output).scaling == "own"
    with pytest.raises(MissingInputError, match="no scalers"):
        predict.predict_dataset(store, "new", data_path, output, scaling="saved")
    samples = read_table(spark, odd_tables, "samples")
    usable_models = store.models()
    assert (
        set(usable_models)
        == set(ModelStore(spark, odd_tables).models()) - upserted_ids
        != set()
    )
    assert leaderboard(labelled_rows(samples), usable_models).count() == len(
        usable_models
    )
    result = predict.predict_with_runs(
        store, ["new", "zeros", "absent"], samples, output
    )
    (quality,) = result["quality"].collect()
    assert (
        quality[:2] == ("new", "own")
        and sum(quality[-4:]) == labelled_rows(samples).count()
    )
    assert {"zeros", "absent"} <= {row.run_id for row in result["problems"].collect()}


def test_cli_runs_workflow_and_reports_errors(spark, data_path, tmp_path, capsys):
    models_path = f"{tmp_path}/models"
    fast_args = ["--layers", "3", "--epochs", "2"]
    assert (
        main(
            ["workflow", data_path, str(tmp_path), "--model", "one", *fast_args], spark
        )
        == 0
    )
    assert "overfitting_grade" in capsys.readouterr().out
    probe_args = ["--model", "two", "--probe", "--output", f"{tmp_path}/kept"]
    assert (
        main(
            ["train", f"{tmp_path}/splits", models_path, *probe_args, *fast_args], spark
        )
        == 0
    )
    assert read_report(spark, f"{tmp_path}/kept", "activations").count() == 6
    assert main(["predict", models_path, data_path, "--model", "two"], spark) == 0
    assert "best_val_acc" in capsys.readouterr().out
    assert main(["compare", models_path, "one", "two"], spark) == 0
    stdout = capsys.readouterr().out
    assert (
        "tie" in stdout
        and read_report(spark, stdout.split()[-1], "curves").count() == 2
    )
    assert main(["predict", models_path, data_path, "--model", "three"], spark) == 1
    assert "'three' has no weights" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("explore {tables}/sample_lines.parquet --output {output}", "correlations"),
        ("predict-runs {tables} {tables} {output} nesterov", "quality"),
        (
            "explain {tables} {tables}/sample_lines.parquet --output {output}",
            "explanations",
        ),
        ("retrain {tables} {output}/models {output} --layers 3 --epochs 2", "metrics"),
        ("backfill {tables} {output}", "predictions"),
        ("diagnose {tables} --output {output}", "recommendations"),
    ],
    ids=lambda value: value.split()[0],
)
def test_cli_command_saves_printed_tables(
    spark, small_tables, tmp_path, capsys, command, table
):
    argv = [arg.format(tables=small_tables, output=tmp_path) for arg in command.split()]
    assert main(argv, spark) == 0
    assert (
        table in capsys.readouterr().out
        and read_report(spark, str(tmp_path), table).count() > 0
    )
