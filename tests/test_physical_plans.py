"""Tests for the physical plan properties that the queries rely on at scale."""

import re

import pytest

from neuraltable.plans import (
    diagnostics,
    exploration,
    inspection,
    prediction,
    preparation,
    run_store,
    splitting,
)
from tests.comparing import physical_plan


def by_name(query):
    return query.__name__


@pytest.mark.parametrize(
    "query",
    [
        preparation.clean_splits,
        preparation.standardize_self,
        splitting.stratified_split,
        prediction.score_samples,
    ],
    ids=by_name,
)
def test_rows_are_not_shuffled(spark, small_tables, query):
    assert "Exchange" not in physical_plan(query(spark, small_tables))


@pytest.mark.parametrize(
    "query",
    [
        prediction.evaluate_model,
        prediction.confusion_counts,
        prediction.worst_predictions,
        prediction.threshold_confusion,
        prediction.model_leaderboard,
        prediction.scaling_mode_gap,
    ],
    ids=by_name,
)
def test_plan_has_single_python_udf_evaluation(spark, small_tables, query):
    assert physical_plan(query(spark, small_tables)).count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "query", [prediction.worst_predictions, run_store.best_runs_per_sweep], ids=by_name
)
def test_top_n_limit_is_applied_before_shuffle(spark, small_tables, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", physical_plan(query(spark, small_tables))
    )


@pytest.mark.parametrize(
    "query",
    [diagnostics.training_report, diagnostics.replay_early_stopping],
    ids=by_name,
)
def test_long_run_epochs_are_sorted_within_buckets(spark, odd_tables, query):
    sorts = re.findall(r"Sort \[(.*)\]", physical_plan(query(spark, odd_tables)))
    epoch_sorts = [keys for keys in sorts if "epoch" in keys]
    assert epoch_sorts and all("stretch" in keys for keys in epoch_sorts)


@pytest.mark.parametrize(
    ("query", "most"),
    [
        (diagnostics.overfitting_grade, 3),
        (diagnostics.training_report, 4),
        (run_store.compare_curves, 6),
    ],
    ids=["grades", "report", "curves"],
)
def test_shuffle_count_is_bounded_for_long_runs(spark, odd_tables, query, most):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    plan = physical_plan(query(session, odd_tables))
    assert len(re.findall(r"- Exchange ", plan)) <= most


def test_neuron_activity_does_not_explode_samples(spark, small_tables):
    assert "Generate" not in physical_plan(
        inspection.neuron_activity_by_class(spark, small_tables)
    )


@pytest.mark.parametrize(
    "query",
    [
        preparation.read_samples,
        preparation.clean_splits,
        preparation.standardize_splits,
        preparation.standardize_self,
        prediction.predict_proba,
    ],
    ids=by_name,
)
def test_wide_projections_stay_under_jit_method_size_limit(
    spark, small_tables, query, capsys
):
    df = query(spark, small_tables)
    df.collect()
    df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_filtering_does_not_duplicate_file_parsing(spark, small_tables):
    plan = physical_plan(preparation.clean_splits(spark, small_tables))
    assert plan.count("concat_ws") == plan.count("FileScan") == 2


def test_class_distribution_prunes_unused_columns(spark, small_tables):
    plan = physical_plan(exploration.class_distribution(spark, small_tables))
    assert "ReadSchema: struct<diagnosis:string>" in plan


def test_load_histories_does_not_read_weights(spark, small_tables):
    assert "layers" not in physical_plan(run_store.load_histories(spark, small_tables))


def test_preview_pushes_down_row_filter_without_shuffle(spark, small_tables):
    plan = physical_plan(prediction.first_predictions(spark, small_tables))
    assert "LessThanOrEqual(row_id," in plan and "Exchange" not in plan
