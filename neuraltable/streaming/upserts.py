"""Result tables with one current row per key, updated by micro-batch upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from neuraltable.sources.tables import table_path
from neuraltable.sources.versions import Versions
from neuraltable.streaming.runner import StreamingJob, make_idempotent_writer, start

# Batches write only their changed rows. The table is compacted once it exceeds this many versions.
MAX_PENDING_BATCHES = 16


class UpsertTable:
    """A merge-on-read Parquet table that resolves each key to its most recently written row."""

    def __init__(
        self, spark: SparkSession, folder: str, key: Sequence[str], schema: str
    ) -> None:
        self.versions = Versions(spark, folder)
        self.key = list(key)
        self.schema = schema

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        df = self.versions.read("rows", self.schema)
        return (
            self._newest(df) if len(self.versions.current()) > 1 else df.drop("version")
        )

    def upsert(self, changes_df: DataFrame, number: int) -> None:
        """Publish one batch's changes, which must contain at most one row per key."""
        should_compact = len(self.versions.current()) > MAX_PENDING_BATCHES
        if should_compact:
            existing_df = self.read().withColumn("version", lit(0))
            changes_df = self._newest(
                changes_df.withColumn("version", lit(1)).unionByName(existing_df)
            )
        with self.versions.publish(full=should_compact, number=number) as folder:
            changes_df.write.parquet(table_path(folder, "rows"))

    def _newest(self, df: DataFrame) -> DataFrame:
        row = struct(*(name for name in df.columns if name != "version"))
        return (
            df.groupBy(*self.key)
            .agg(max_by(row, "version").alias("row"))
            .select("row.*")
        )


def start_upsert_stream(
    aggregated_df: DataFrame,
    key: str,
    folder: str,
    every: str | None,
    large_state: bool = False,
) -> StreamingJob:
    """Run a streaming aggregation and upsert its changed groups into a table."""
    spark = aggregated_df.sparkSession
    table = UpsertTable(
        spark, f"{folder}/table", [key], aggregated_df.schema.toNullable().toDDL()
    )
    process_batch = make_idempotent_writer(table.versions, table.upsert)
    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return StreamingJob(start(spark, writer, folder, every, large_state), table.read)
