"""Tests for missing inputs, versioned folders, the model store and training state persistence."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from neuraltable.errors import MissingInputError, UnusableDataError
from neuraltable.model import Scaler
from neuraltable.operators.running import with_prefix_sums
from neuraltable.run import VAL, Metrics, Run
from neuraltable.settings import NESTEROV, Settings
from neuraltable.sources.model_store import STORE_TABLES, ModelStore
from neuraltable.sources.sample_files import read_raw_samples, read_splits
from neuraltable.sources.scratch import (
    BYTES_PER_TASK,
    limit_stage_partitions,
    new_scratch_path,
    row_count,
    staging,
)
from neuraltable.sources.tables import write_tables
from neuraltable.sources.training_state import load_state, save_state
from neuraltable.sources.versions import Versions
from tests.building import fail_first_task_attempt, sample_lines, write_lines


def make_fake_run(name: str, layers: tuple[int, ...], epochs: int) -> Run:
    scaler = Scaler(("a", "b"), np.array([0.1, 1 / 3]), np.array([2.0, 1e-7]))
    run = Run.begin(
        name, Settings(layers, 0.3, epochs, NESTEROV), scaler, val_parts=(VAL,)
    )
    run.record(Metrics(1.0, 0.0, 1.0, 0.0))
    for epoch in range(epochs):
        run.step(np.sin(run.model.network.parameters))
        run.record(Metrics(1 / (epoch + 3), 0.5, 0.7, epoch / 7))
    return run


def assert_same_model(actual, expected):
    assert actual.network.sizes == expected.network.sizes
    assert actual.scaler.features == expected.scaler.features
    assert np.array_equal(actual.network.parameters, expected.network.parameters)
    assert np.array_equal(actual.scaler.mean, expected.scaler.mean)
    assert np.array_equal(actual.scaler.std, expected.scaler.std)


def test_missing_input_error_names_the_input(spark, tmp_path):
    with pytest.raises(MissingInputError, match="nothing.csv"):
        read_raw_samples(spark, f"{tmp_path}/nothing.csv")
    write_lines(tmp_path / "train_data.csv", sample_lines(1, 1))
    with pytest.raises(MissingInputError, match="val_data"):
        read_splits(spark, str(tmp_path))
    with pytest.raises(MissingInputError, match="'absent' has no weights"):
        ModelStore(spark, str(tmp_path)).model("absent")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=cluster_context), "work")
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=cluster_context
    )
    assert new_scratch_path(session, "work").startswith("hdfs:///shared/work-")


def test_staged_table_is_partitioned_by_size_and_row_count_is_cached(
    spark, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    with staging(spark, "test") as stage:
        df = spark.range(1000, numPartitions=3 * cores)
        staged_dfs = [
            limit_stage_partitions(stage, n_tasks * BYTES_PER_TASK)(df)
            for n_tasks in (0, 2 * cores)
        ]
        assert [len(staged_df.inputFiles()) for staged_df in staged_dfs] == [
            cores,
            2 * cores,
        ]
        assert row_count(staged_dfs[0]) == 1000
        monkeypatch.delattr(type(df), "count")
        assert row_count(staged_dfs[0]) == 1000


def test_prefix_sums_accumulate_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sum_exprs = {"rank": lit(1), "total": col("id")}
    with staging(session, "test") as stage:
        actual = with_prefix_sums(
            fail_first_task_attempt(session.range(500).repartition(3)),
            ["id"],
            sum_exprs,
            stage,
        )
        assert sorted(actual.collect()) == [
            (i, i, i * (i - 1) // 2) for i in range(500)
        ]


def test_only_committed_versions_are_visible(spark, tmp_path):
    versions = Versions(spark, str(tmp_path))
    with versions.publish():
        pass
    with versions.publish() as snapshot:
        pass
    with pytest.raises(InterruptedError), versions.publish():
        raise InterruptedError
    with versions.publish(full=False) as delta:
        pass
    assert versions.current() == [snapshot, delta]


def test_saving_existing_run_id_overwrites_only_that_run(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    special_name = "a/b=50% ü " + "x" * 300
    unchanged = make_fake_run("Model", (3,), 4)
    replacement = make_fake_run("model", (), 1)
    store.save(
        [
            unchanged,
            make_fake_run("model", (4, 4), 5),
            make_fake_run(special_name, (1,), 1),
        ]
    )
    store.save([replacement])
    for maybe_compact in (store.compact, lambda: None):
        models = store.models()
        assert set(models) == {"Model", "model", special_name}
        assert_same_model(models["Model"], unchanged.model)
        assert_same_model(store.model("model"), replacement.model)
        epoch_counts = store.table("run_history").groupBy("run_id").count()
        assert dict(epoch_counts.collect()) == {"Model": 4, "model": 1, special_name: 1}
        maybe_compact()


def test_store_treats_unversioned_tables_as_initial_version(
    spark, small_tables, tmp_path
):
    source_store = ModelStore(spark, small_tables)
    store = ModelStore(spark, str(tmp_path))
    write_tables(
        {name: source_store.table(name) for name in STORE_TABLES}, store.folder
    )
    replacement = make_fake_run("gradient_descent", (2,), 1)
    store.save([replacement])
    assert_same_model(store.model(), replacement.model)
    assert set(store.models()) == set(source_store.models())


def test_store_rejects_model_with_missing_weights_or_scaler(
    spark, small_tables, tmp_path
):
    weights = ModelStore(spark, small_tables).table("weights")
    incomplete_weights = weights.where(
        "run_id = 'gradient_descent' OR layer > 1 OR dst > 0 OR src <> 3"
    )
    write_tables({"weights": incomplete_weights}, str(tmp_path))
    store = ModelStore(spark, str(tmp_path))
    with pytest.raises(UnusableDataError, match="missing or non-finite"):
        store.network("nesterov")
    with pytest.raises(MissingInputError, match="no scalers"):
        store.model()


def test_training_state_round_trips_exactly(spark, tmp_path):
    run = make_fake_run("halfway", (3,), 4)
    assert load_state(spark, str(tmp_path)) is None
    save_state(spark, str(tmp_path), run)
    loaded = load_state(spark, str(tmp_path))
    assert_same_model(loaded.model, run.model)
    for name in vars(run).keys() - {"model"}:
        np.testing.assert_equal(getattr(loaded, name), getattr(run, name))
