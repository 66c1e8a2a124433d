"""Tests for the Arrow batch size override applied while jobs run. All data is synthetic."""

import pyarrow as pa

from neuraltable.operators.training_set import training_set
from neuraltable.schema import FEATURES
from neuraltable.session import BATCH_BYTES_SETTING, SMALL_BATCH_BYTES, small_batches


def test_training_blocks_are_sent_to_python_in_small_batches(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"n_bytes": [batch.nbytes]}) for batch in batches)

    df = spark.range(15_000 * spark.sparkContext.defaultParallelism).selectExpr(
        "id % 3 AS part", "id % 2 AS label", "array_repeat(double(id), 30) AS features"
    )
    with training_set(df, FEATURES) as data:
        batch_sizes = data.blocks.mapInArrow(get_batch_sizes, "n_bytes long").collect()
    assert max(batch_sizes).n_bytes < 2 * SMALL_BATCH_BYTES


def test_batch_size_is_restored_when_last_context_exits(spark):
    session = spark.newSession()
    with small_batches(session):
        with small_batches(session):
            pass
        assert session.conf.get(BATCH_BYTES_SETTING) == str(SMALL_BATCH_BYTES)
    assert session.conf.get(BATCH_BYTES_SETTING, None) is None


def test_explicit_session_batch_size_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "5m")
    with small_batches(session):
        assert session.conf.get(BATCH_BYTES_SETTING) == "5m"
    assert session.conf.get(BATCH_BYTES_SETTING) == "5m"
