"""Test that each query that runs a job writes all of the job's tables to its output directory."""

from functools import partial

import pytest

from neuraltable.plans import diagnostics, exploration, prediction, run_store, training
from neuraltable.sources.reports import read_report
from neuraltable.sources.scratch import new_scratch_path
from neuraltable.sources.tables import create_local_df

EXPECTED_OUTPUTS = {
    exploration.explore_dataset: [
        "preview",
        "classes",
        "correlations",
        "family_means",
        "summary",
    ],
    prediction.predict_dataset: ["preview", "counts", "metrics", "confusion"],
    diagnostics.diagnose_runs: ["report", "recommendations", "problems"],
    run_store.compare_models: ["summaries", "curves", "problems"],
    run_store.load_histories: ["without_history"],
    run_store.load_models: ["rejected"],
    training.cross_validate: ["folds"],
    training.select_and_test_model: ["candidates"],
}


def table_sizes(query, spark, folder):
    output_dir = new_scratch_path(spark, "delivered")
    query(spark, folder, output_dir)
    row_counts = [
        (read_report(spark, output_dir, name).count(),)
        for name in EXPECTED_OUTPUTS[query]
    ]
    return create_local_df(spark, row_counts, "n_rows long")


def make_query_param(query):
    mark = pytest.mark.query(run=partial(table_sizes, query))
    return pytest.param(EXPECTED_OUTPUTS[query], id=query.__name__, marks=mark)


@pytest.mark.parametrize(
    "names", [make_query_param(query) for query in EXPECTED_OUTPUTS]
)
def test_output_tables_are_readable_and_non_empty(result, names):
    assert [
        name for name, n_rows in zip(names, result["n_rows"].to_pylist()) if n_rows
    ] == names
