"""Test run diagnostics against independently computed metrics for one training history."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from neuraltable.operators import comparison, history, skew
from neuraltable.operators.diagnostics import all_metrics
from neuraltable.plans import diagnostics, diagnostics_sql, run_store, run_store_sql
from neuraltable.sources.tables import create_local_df
from tests.building import HISTORY_SCHEMA, collect_sorted_rows
from tests.comparing import assert_same_rows, physical_plan, run_sql

SERIES = (
    [0.9, 0.7, 0.55, 0.45, 0.38, 0.32, 0.27, 0.23, 0.2, 0.17, 0.15, 0.13],
    [0.5, 0.62, 0.72, 0.8, 0.86, 0.88, 0.9, 0.92, 0.94, 0.95, 0.96, 0.97],
    [0.95, 0.75, 0.6, 0.5, 0.45, 0.4495, 0.449, 0.46, 0.48, 0.5, 0.52, 0.55],
    [0.5, 0.6, 0.7, 0.78, 0.84, 0.86, 0.86, 0.85, 0.84, 0.83, 0.82, 0.8],
)
LENGTHS = (1, 2, 3, 6, 10, 12)
EXPECTED = {
    "final_loss_variance": (0, 0.01, 0.020556, 0.033083, 0.025002, 0.002238),
    "loss_plateau_epochs": (0, 0, 0, 1, 2, 2),
    "accuracy_stability": (1, 0.95, 0.918350, 0.870557, 0.880568, 0.953783),
    "early_learning_rate": (0, 0.05, 0.066667, 0.06, 0.033, 0.033),
    "overfitting_onset_epoch": (-1, -1, -1, -1, 8, 8),
    "val_acc_degradation": (0, 0, 0, 0, 0, 0.06),
    "overfitting_grade": ("good", "good", "good", "good", "significant", "severe"),
    "initial_phase_improvement": (None, None, 0, 0, 0.1, 0.2),
    "middle_phase_improvement": (None, None, 0, 0, 0.24, 0.16),
    "final_phase_improvement": (None, None, 0, 0.36, -0.01, -0.06),
    "learning_acceleration": (None, 0, 0, -0.02, -0.01375, -0.012),
    "recent_accuracy_consistency": (
        None,
        0.909091,
        0.863917,
        0.873237,
        0.986248,
        0.979221,
    ),
    "improvement_ratio": (None, 1, 1, 1, 0.555556, 0.454545),
    "progress": (None, None, None, None, 0.164, 0.144),
    "best_val_acc_epoch": (1, 2, 3, 6, 6, 6),
}


@pytest.fixture(scope="module")
def prefixes(spark):
    entries = list(enumerate(zip(*SERIES), start=1))
    rows = [
        (f"first {n}", epoch, *metrics)
        for n in LENGTHS
        for epoch, metrics in entries[:n]
    ]
    return create_local_df(spark, rows, HISTORY_SCHEMA)


def test_metrics_and_recommendations_by_run_length(prefixes):
    actual = all_metrics(prefixes).orderBy("n_epochs").collect()
    for metric, expected in EXPECTED.items():
        assert [row[metric] for row in actual] == pytest.approx(
            expected, abs=1e-6
        ), metric
    assert [row.recommendations for row in actual] == [
        ["more_epochs", "tune_optimizer"],
        *[["more_epochs"]] * 2,
        ["well_optimized"],
        *[["reduce_complexity", "use_early_stopping", "more_epochs"]] * 2,
    ]


def test_early_stopping_replay_restores_first_best_epoch(prefixes):
    stops_df = history.early_stops(prefixes.where("run_id = 'first 12'"), [0, 1, 3, 7])
    assert collect_sorted_rows(stops_df.drop("run_id")) == [
        (0, None, 12, 12, 0.8),
        (1, 7, 6, 6, 0.86),
        (3, 9, 8, 6, 0.86),
        (7, None, 12, 12, 0.8),
    ]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (diagnostics.training_report, diagnostics_sql.TRAINING_REPORT),
        (diagnostics.replay_early_stopping, diagnostics_sql.REPLAY_EARLY_STOPPING),
        (run_store.compare_curves, run_store_sql.COMPARE_CURVES),
        (run_store.compare_models, run_store_sql.COMPARE_MODELS),
    ],
    ids=["report", "stops", "curves", "finals"],
)
def test_epoch_chunking_and_salting_preserve_results(
    spark, medium_tables, monkeypatch, query, statement
):
    monkeypatch.setattr(history, "STRETCH_EPOCHS", 3)
    monkeypatch.setattr(comparison, "CURVE_PAIRS_PER_SALT", 2)
    monkeypatch.setattr(comparison, "ROWS_PER_SALT", 2)
    assert_same_rows(query(spark, medium_tables), run_sql(medium_tables, statement))


def test_salted_join_scales_salt_count_with_hot_key_size(spark):
    key_expr = "CASE WHEN id < 600 THEN 7 WHEN id < 720 THEN 8 ELSE nullif(id % 50, 3) END AS key"
    facts_df = spark.range(1000).selectExpr("id", key_expr)
    lookup_df = spark.range(40).selectExpr("id AS key", "-id AS name")
    hot_keys_df = skew.find_hot_keys(facts_df, "key", rows_per_salt=100)
    assert collect_sorted_rows(hot_keys_df.select("salts")) == [(2,), (7,)]
    for how in ("inner", "left"):
        salted_df = skew.salted_join(
            facts_df, lookup_df.hint("merge"), ["key"], hot_keys_df, "id", how
        )
        assert "salt" in physical_plan(salted_df)
        assert collect_sorted_rows(salted_df) == collect_sorted_rows(
            facts_df.join(lookup_df, "key", how)
        )


def test_group_table_is_broadcast_only_when_small(spark):
    facts_df = spark.range(20).selectExpr("id", "id % 4 AS key")
    groups_df = facts_df.groupBy("key").agg(
        lit(10**6).alias("n"), F.max("id").alias("last")
    )
    broadcast_df, salted_df = (
        skew.join_group_table(facts_df, groups_df, "key", "id", size)
        for size in (8, 2**30)
    )
    assert "salt" in physical_plan(salted_df) and "salt" not in physical_plan(
        broadcast_df
    )
    assert collect_sorted_rows(broadcast_df) == collect_sorted_rows(salted_df)
