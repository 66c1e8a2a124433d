"""Tests for monthly retraining: parity with an in-memory reference and incremental reruns."""

import logging
from dataclasses import replace

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import expr

from neuraltable import model
from neuraltable.jobs.retrain import retrain_monthly
from neuraltable.plans import training
from neuraltable.schema import FEATURES
from neuraltable.settings import Settings
from neuraltable.sources.model_store import ModelStore
from neuraltable.sources.tables import read_table
from tests import brute_force as plain
from tests.building import collect_sorted_rows

FAST_SETTINGS = Settings((3,), learning_rate=1.0, epochs=2)


@pytest.fixture
def samples(spark, small_tables):
    return read_table(spark, small_tables, "samples").where("month(received_at) <= 4")


@pytest.mark.query(run=training.retrain_monthly)
def test_each_month_is_scored_by_model_trained_on_prior_months(result, odd_tables):
    pdf = plain.table(odd_tables, "samples").sort_values("row_id")
    pdf = pdf[np.isfinite(pdf[list(FEATURES)]).all(axis=1)]
    pdf["month"] = [timestamp.date().replace(day=1) for timestamp in pdf["received_at"]]
    actual = result.to_pandas().sort_values("row_id")
    assert list(zip(actual["row_id"], actual["month_start"])) == list(
        zip(pdf.row_id, pdf.month)
    )
    for month, month_predictions in actual.groupby("month_start"):
        train = plain.filter_valid_rows(pdf[pdf["month"] < month])
        assert set(month_predictions["n_train"]) == {len(train.y)}
        if not len(train.y):
            assert (
                month_predictions[["malignant_probability", "predicted_class"]]
                .isna()
                .all(axis=None)
            )
            continue
        initial_weights = plain.start(odd_tables, "30-24-24-2")
        weights = plain.run_gradient_descent(
            initial_weights, train.scaled_by(train), momentum=0.9
        )[-1]
        month_samples = pdf[pdf["month"] == month]
        x = (
            plain.Rows(month_samples, month_samples[list(FEATURES)].to_numpy(), None)
            .scaled_by(train)
            .x
        )
        expected = plain.activations(weights, x)[-1][:, 1]
        assert_allclose(
            month_predictions["malignant_probability"], expected, atol=1e-10
        )
        assert list(month_predictions["predicted_class"]) == list(
            np.where(expected > 0.5, "Malignant", "Benign")
        )


@pytest.mark.query(run=training.retrain_monthly, tables="empty_tables")
def test_empty_input_returns_no_predictions(result):
    assert result.num_rows == 0


def test_rerun_retrains_only_months_with_changed_inputs(
    spark, samples, tmp_path, monkeypatch, caplog
):
    store = ModelStore(spark, f"{tmp_path}/models")

    def run_job(df, settings=FAST_SETTINGS):
        report = retrain_monthly(store, df, f"{tmp_path}/out", settings)
        return report, [
            row.status for row in report["months"].orderBy("month_start").collect()
        ]

    with caplog.at_level(logging.WARNING, "neuraltable"):
        first_run, statuses = run_job(samples)
    assert statuses == ["no_training_rows", "trained", "trained", "trained"]
    assert caplog.messages == ["There are no training rows for monthly-2025-01"]
    assert set(store.models()) == {f"monthly-2025-0{month}" for month in (2, 3, 4)}

    monkeypatch.setattr(model, "MAX_MODELS", 2)
    rerun, statuses = run_job(samples.repartition(3))
    assert statuses[1:] == ["unchanged"] * 3
    predictions = [
        collect_sorted_rows(x["predictions"].select("row_id", "predicted_class"))
        for x in (first_run, rerun)
    ]
    assert predictions[0] == predictions[1]

    flipped_labels = expr(
        "if(month(received_at) = 3, translate(diagnosis, 'BM', 'MB'), diagnosis)"
    )
    corrected_df = samples.withColumn("diagnosis", flipped_labels)
    assert run_job(corrected_df)[1][1:] == ["unchanged", "unchanged", "trained"]
    assert (
        run_job(corrected_df, replace(FAST_SETTINGS, epochs=1))[1][1:]
        == ["trained"] * 3
    )


def test_metrics_match_written_predictions(spark, samples, tmp_path):
    report = retrain_monthly(
        ModelStore(spark, f"{tmp_path}/models"), samples, str(tmp_path), FAST_SETTINGS
    )
    predictions = report["predictions"].toPandas()
    assert report["metrics"].count() == 3
    for row in report["metrics"].collect():
        month_pdf = predictions[predictions["month_start"] == row.month_start]
        label_pairs = month_pdf["diagnosis"] + month_pdf["predicted_class"].str[0]
        counts = [(label_pairs == pair).sum() for pair in ("BB", "BM", "MM", "MB")]
        p = month_pdf["malignant_probability"]
        true_class_probs = np.append(
            p[month_pdf["diagnosis"] == "M"], 1 - p[month_pdf["diagnosis"] == "B"]
        )
        expected = [
            -np.log(true_class_probs).mean(),
            (counts[0] + counts[2]) / len(month_pdf),
            *counts,
        ]
        assert list(row[2:]) == pytest.approx(expected)
