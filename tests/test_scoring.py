"""Edge case tests for scoring, evaluation and inspection: ties, boundaries and missing values."""

import math
from itertools import combinations
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence

from neuraltable.model import Model
from neuraltable.operators import evaluation, inspection, ranking
from neuraltable.operators.prepare import labelled_rows
from neuraltable.operators.sampling import stratified_sample
from neuraltable.operators.scoring import score, with_prediction
from neuraltable.plans import prediction, prediction_sql
from neuraltable.sources.model_store import ModelStore
from neuraltable.sources.tables import create_local_df, read_table
from tests import brute_force as plain
from tests.building import make_labelled_df, network, collect_sorted_rows
from tests.comparing import assert_same_rows, run_sql

SIGN_MODEL = Model.unscaled(network(([[0], [1]], [0, 0])))
FAN_IN_MODEL = Model.unscaled(network(([[1, 2, 4], [3, -1, 2]], [0, 20])))


def make_scored_df(spark, label_prob_pairs):
    rows = [(label, [1 - p, p]) for label, p in label_prob_pairs]
    df = create_local_df(spark, rows, "label int, probabilities array<double>")
    return with_prediction(df, col("probabilities"))


def test_invalid_feature_vector_does_not_affect_other_rows(spark):
    vectors = [
        [2.0],
        None,
        [None],
        [math.nan],
        [math.inf],
        [],
        [1.0, 1.0],
        [0.0],
        [-2.0],
    ]
    scored_df = score(
        make_labelled_df(spark, [(0, vector) for vector in vectors]).coalesce(1),
        SIGN_MODEL,
    )
    assert [row.predicted_label for row in scored_df.collect()] == [
        1,
        *[None] * 6,
        0,
        0,
    ]


def test_tied_probabilities_predict_first_class(spark):
    scored_df = make_scored_df(
        spark, [(1, 0.9), (0, 0.2), (1, 0.4), (0, 0.7), (1, 0.5)]
    )
    assert evaluation.evaluate(scored_df).first() == pytest.approx(
        (5, 5, 0.4, 0.628383, 0.628383)
    )
    counts = collect_sorted_rows(evaluation.confusion_counts(scored_df))
    assert counts == [("B", "B", 1), ("B", "M", 1), ("M", "B", 2), ("M", "M", 1)]


def test_losses_are_clipped_and_skip_unknown_labels(spark):
    actual = evaluation.evaluate(make_scored_df(spark, [(0, 1.0), (None, 0.3)])).first()
    assert actual == pytest.approx((2, 1, 0, 34.538776, 34.539576))


def test_probability_equal_to_cutoff_is_classified_negative(spark):
    cutoffs = [cutoff / 100 for cutoff in range(101)]
    boundary_probs = [
        math.nextafter(p, towards) for p in cutoffs for towards in (0, p, 1)
    ]
    actual = evaluation.threshold_confusion(
        make_scored_df(spark, [(1, p) for p in boundary_probs])
    ).collect()
    expected = {
        cutoff: sum(p > cutoff / 100 for p in boundary_probs)
        for cutoff in range(1, 100)
    }
    assert {row.cutoff_pct: row.true_malignant for row in actual} == expected


def test_estimated_accuracy_is_weighted_by_class_size(spark):
    df = make_labelled_df(spark, [(0, [-1.0])] * 90 + [(1, [-1.0])] * 10)
    actual = ranking.estimated_accuracy(
        stratified_sample(df, "row_id", 20), {"sign": SIGN_MODEL}
    )
    assert actual.collect() == [("sign", 100, 30, pytest.approx(0.9))]


def test_estimated_accuracy_is_exact_for_small_table(spark, odd_tables):
    columns = "run_id, n_rows, n_rows AS n_sampled, accuracy"
    expected = run_sql(
        odd_tables, f"SELECT {columns} FROM ({prediction_sql.MODEL_LEADERBOARD})"
    )
    assert_same_rows(prediction.approx_model_accuracy(spark, odd_tables), expected)


def test_leaderboard_rejects_models_with_different_features(spark):
    with pytest.raises(ValueError, match="same features"):
        ranking.leaderboard(
            make_labelled_df(spark, []), {"one": SIGN_MODEL, "three": FAN_IN_MODEL}
        )


def test_leaderboard_ranks_1000_stored_models(spark, small_tables, tmp_path):
    source_store = ModelStore(spark, small_tables)
    store = ModelStore(spark, str(tmp_path))
    run_ids = explode(sequence(F.lit(1), F.lit(1000)).cast("array<string>"))
    tables = {
        name: source_store.table(name, ["gradient_descent"])
        for name in ("weights", "scalers")
    }
    store.save_tables(
        {name: df.withColumn("run_id", run_ids) for name, df in tables.items()}
    )
    df = labelled_rows(read_table(spark, small_tables, "samples")).where(
        "row_id % 20 = 0"
    )
    actual = ranking.leaderboard(df, store.each_model()).toPandas()
    assert (
        sorted(actual["place"])
        == sorted(map(int, actual["run_id"]))
        == list(range(1, 1001))
    )
    assert set(actual["accuracy"]) == {
        evaluation.evaluate(score(df, source_store.model())).first()[2]
    }


def test_disagreement_covers_all_model_pairs_across_passes(spark):
    models = {
        f"{i:02d}": Model.unscaled(network(([[0], [1]], [i, 0]))) for i in range(70)
    }
    df = make_labelled_df(spark, [(0, [i + 0.5]) for i in range(70)])
    actual = ranking.disagreement(df, models).select("run_1", "run_2", "n_disagree")
    assert collect_sorted_rows(actual) == [
        (a, b, int(b) - int(a)) for a, b in combinations(models, 2)
    ]


def test_roc_auc_counts_ties_as_half(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(0, [x]) for x in (-1.0, 0.0, 0.0, 2.0)] + [
        (1, [x]) for x in (0.0, 1.0, 3.0)
    ]
    actual = ranking.roc_auc(make_labelled_df(session, rows * 2), {"sign": SIGN_MODEL})
    assert actual.collect() == [("sign", 8, 6, (2 + 3 + 4) / 12)]


def test_feature_importance_matches_zero_ablation(spark, odd_tables):
    weights, scaler = (
        plain.table(odd_tables, name).query("run_id == 'gradient_descent'")
        for name in ("weights", "scalers")
    )
    rows = plain.filter_valid_rows(plain.table(odd_tables, "samples"))
    layers = plain.to_weight_matrices(weights)
    scaler = scaler.sort_values("pos")
    rows.x = (rows.x - scaler["mean"].to_numpy()) / scaler["std"].to_numpy()
    actual = {
        row[0]: row[1:]
        for row in prediction.feature_importance(spark, odd_tables).collect()
    }
    loss, accuracy = plain.loss_and_accuracy(layers, rows)
    for feature in scaler["feature"]:
        ablated = plain.Rows(
            rows.table, rows.x * (scaler["feature"] != feature).to_numpy(), rows.y
        )
        preds, ablated_preds = (
            plain.activations(layers, x)[-1].argmax(axis=1) for x in (rows.x, ablated.x)
        )
        ablated_metrics = plain.loss_and_accuracy(layers, ablated)
        expected = (
            len(preds),
            (preds != ablated_preds).sum(),
            ablated_metrics[0] - loss,
            accuracy - ablated_metrics[1],
        )
        assert actual[feature] == pytest.approx(expected, abs=1e-12)


def test_disagreement_is_empty_for_single_model(spark):
    assert (
        ranking.disagreement(
            make_labelled_df(spark, [(0, [1.0])]), {"one": SIGN_MODEL}
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    ("threshold", "lit"),
    [
        (0.5, {(1, "negative"): 0.125, (2, "positive"): 0.5}),
        (0.55, {(2, "positive"): 0.5}),
    ],
)
def test_edge_is_active_only_when_both_neurons_are_active(spark, threshold, lit):
    edges = inspection.edge_strength(
        make_labelled_df(spark, [(0, [0.0, 1.0, 2.0])]), FAN_IN_MODEL, threshold
    )
    actual = {(e.src, e.polarity): e.mean_strength for e in edges.collect() if e.n_lit}
    assert actual == pytest.approx(lit)


def test_constant_layer_is_inactive_and_ties_use_lowest_neuron_index(spark):
    df = make_labelled_df(spark, [(0, [3.0, 3.0, 3.0]), (0, [0.0, 1.0, 1.0])])
    zero_weight_model = Model.unscaled(
        network(([[0, 0, 0], [0, 0, 0], [0, 0, 0]], [0, 1, 1]))
    )
    active_df = inspection.active_neurons(df, zero_weight_model, ["row_id"]).where(
        "layer = 0"
    )
    assert collect_sorted_rows(active_df) == [(0, 0, [], 0), (1, 0, [1, 2], 2)]
    strongest_df = inspection.strongest_edges(df, zero_weight_model, ["row_id"])
    assert collect_sorted_rows(strongest_df) == [(1, 1, 1, 1, 0.0, "positive")]


def test_probe_active_edges_match_hand_computed_values(spark):
    df = make_labelled_df(spark, [(0, [0.0, 1.5, 2.0])])
    probe = inspection.EpochProbe(df, "row_id", 1, keep_weights=True)
    probe(SimpleNamespace(epoch=1, model=FAN_IN_MODEL))
    assert collect_sorted_rows(probe.lit_edges().drop("epoch", "layer", "row_id")) == [
        (0, 0, 1, "positive", False, False, None),
        (0, 1, 2, "positive", True, False, None),
        (0, 2, 4, "positive", True, False, None),
        (1, 0, 3, "positive", False, True, None),
        (1, 1, -1, "negative", True, True, pytest.approx(0.25 * 0.75)),
        (1, 2, 2, "positive", True, True, pytest.approx(0.5)),
    ]
