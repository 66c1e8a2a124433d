"""Read tables as streams and start streaming jobs."""

import threading
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from neuraltable.schema import TABLES
from neuraltable.sources.files import require_path
from neuraltable.sources.tables import table_path
from neuraltable.sources.versions import Versions

# Maximum bytes of input files per micro-batch when processing a backlog.
BYTES_PER_BATCH = 64 * 2**30

_LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamingJob:
    """A started streaming query and a function that reads its current result."""

    query: StreamingQuery
    result: Callable[[], DataFrame]

    def final_result(self) -> DataFrame:
        """Wait for the query to terminate, then read its result."""
        self.query.awaitTermination()
        return self.result()


def stream_table(
    spark: SparkSession, folder: str, name: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Read one of the tables in ``schema.TABLES`` as a Parquet file stream."""
    require_path(spark, table_path(folder, name), f"Table {name}")
    reader = spark.readStream.schema(TABLES[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # Use a glob so that the path can be either a single file or a folder.
    return reader.parquet(table_path(folder, f"{{{name}}}"))


def deduplicate_stream(stream_df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive.

    Streaming deduplication shuffles every duplicate to the task that holds the state for its key,
    so duplicates within an Arrow batch are dropped map-side first.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                ~batch.select(key_cols).to_pandas().duplicated().to_numpy()
            )

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        key_cols
    )


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    every: str | None,
    large_state: bool = False,
) -> StreamingQuery:
    """Start a streaming query with its checkpoint in ``folder``.

    If ``every`` is a trigger interval such as ``"1 minute"``, the query keeps running; otherwise
    it stops after processing the available data. Unless the session overrides these defaults,
    state has one partition per core, and ``large_state`` (for state that grows with the data)
    stores it in RocksDB instead of on the heap.
    """
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint")
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    defaults = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    if large_state:
        defaults.update(_LARGE_STATE_CONF)
    # A query copies the session config on start, so the defaults can be unset right afterwards.
    with _QUERY_START_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def make_idempotent_writer(
    output: Versions, write_batch: Callable[[DataFrame, int], None]
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` function that publishes one version per batch via ``write_batch``.

    Spark replays the last batch after a restart. If that batch is already published, it is still
    run against the no-op sink, because stateful operators have to commit their state again.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if output.has(batch_id + 1):
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch_id + 1)

    return process_batch
