"""Test integrated gradients against closed-form results and finite differences on a dense grid."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from neuraltable.errors import MissingInputError
from neuraltable.model import Model
from neuraltable.operators.attribution import contributions, explain
from neuraltable.plans.prediction import explain_predictions
from neuraltable.schema import FEATURES
from neuraltable.sources.model_store import ModelStore
from neuraltable.sources.tables import write_tables
from tests import brute_force as plain
from tests.building import make_labelled_df, network
from tests.comparing import physical_plan


def finite_difference_attributions(
    matrices: plain.Matrices, x: np.ndarray
) -> np.ndarray:
    """Approximate integrated gradients by summing per-feature central differences from 0 to x."""
    edges = np.append(0, np.geomspace(1e-4 / max(1, abs(x).max()), 1, 4000))
    midpoints = np.outer((edges[1:] + edges[:-1]) / 2, x)
    steps = np.outer(np.diff(edges), x)

    def sum_malignant_probs(points: np.ndarray) -> float:
        return plain.activations(matrices, points)[-1][:, 1].sum()

    half_steps = (steps * one_hot / 2 for one_hot in np.eye(len(x)))
    return np.array(
        [
            sum_malignant_probs(midpoints + h) - sum_malignant_probs(midpoints - h)
            for h in half_steps
        ]
    )


@pytest.mark.parametrize("scale", [1e-3, 1, 1e4, 1e299])
@pytest.mark.parametrize("bias", [0, -2, -900])
def test_single_neuron_attributions_are_proportional_to_weighted_inputs(scale, bias):
    steep_network = network(([[3, -1, 2]], [bias]), ([[0], [9]], [4, 0]))
    x = scale * np.array([[1.0], [1.0], [0.0]])
    base_prob, sample_prob = steep_network.forward(np.hstack([0 * x, x]))[1][-1][1]
    expected = (sample_prob - base_prob) * np.array([[1.5], [-0.5], [0]])
    assert_allclose(contributions(steep_network, x, 1), expected, atol=1e-6)


@pytest.mark.query(run=explain_predictions)
def test_every_scorable_sample_is_explained(result, odd_tables):
    weights, scaler = (
        plain.table(odd_tables, name).query("run_id == 'gradient_descent'")
        for name in ("weights", "scalers")
    )
    matrices = plain.to_weight_matrices(weights)
    scaler = scaler.sort_values("pos")
    samples = (
        plain.table(odd_tables, "samples")
        .set_index("row_id")
        .sort_index()[list(FEATURES)]
    )
    samples = samples[np.isfinite(samples).all(axis=1)]
    x = (samples.to_numpy() - scaler["mean"].to_numpy()) / scaler["std"].to_numpy()
    actual = result.to_pandas().sort_values("row_id")
    attributions = np.stack(actual["contributions"])
    assert list(actual["row_id"]) == list(samples.index)
    for name, points in (("malignant_probability", x), ("base_probability", 0 * x)):
        assert_allclose(
            actual[name], plain.activations(matrices, points)[-1][:, 1], atol=1e-12
        )
    prob_delta = actual["malignant_probability"] - actual["base_probability"]
    assert_allclose(attributions.sum(axis=1), prob_delta, atol=1e-5)
    assert list(actual["top_feature"]) == [
        FEATURES[i] for i in abs(attributions).argmax(axis=1)
    ]
    for row in [*range(5), *np.argsort(abs(x).max(axis=1))[-5:]]:
        assert_allclose(
            attributions[row],
            finite_difference_attributions(matrices, x[row]),
            atol=2e-4,
        )


def test_explain_handles_ties_and_nulls_with_one_udf_and_no_shuffle(spark):
    model = Model.unscaled(network(([[0, 0], [1, -1]], [0, 0])))
    input_df = make_labelled_df(
        spark, [(0, [2.0, 2.0]), (0, [0.0, 0.0]), (0, [None, 1.0]), (0, None)]
    )
    explained_df = explain(input_df, model)
    tied_row, baseline_row, *null_rows = (
        row[3:] for row in explained_df.orderBy("row_id").collect()
    )
    assert tied_row == (0.5, 0.5, pytest.approx([0.5, -0.5]), "x0")
    assert (
        baseline_row == (0.5, 0.5, [0, 0], "x0")
        and null_rows == [(None, 0.5, None, None)] * 2
    )
    plan = physical_plan(explained_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_missing_scalers_table_raises_descriptive_error(spark, small_tables, tmp_path):
    write_tables(
        {"weights": ModelStore(spark, small_tables).table("weights")}, str(tmp_path)
    )
    with pytest.raises(MissingInputError, match="has no scalers"):
        explain_predictions(spark, str(tmp_path))
