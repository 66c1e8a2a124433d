"""Ingest a stream of CSV lines into a typed sample table and a quarantine table.

Small batches are compacted in tiers: every 16th batch is written together with the 15 before it,
every 256th with the 255 before it, and so on. A reader opens only a few folders per tier, and a
row is rewritten once per tier.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from neuraltable.functions.numbers import is_finite_vector
from neuraltable.operators.prepare import (
    coerce_numeric,
    encode_labels,
    expand_features,
    is_header,
    with_integer_id,
)
from neuraltable.schema import FEATURES, SAMPLE_COLUMNS
from neuraltable.sources.sample_files import is_blank, split_fields
from neuraltable.sources.scratch import cached
from neuraltable.sources.tables import table_path
from neuraltable.sources.versions import Versions
from neuraltable.streaming.runner import (
    StreamingJob,
    deduplicate_stream,
    make_idempotent_writer,
    start,
)

ACCEPTED = "accepted"

MERGED_BATCHES = 16

_SCHEMAS = {
    "samples": "line_id bigint, file_name string, id bigint, diagnosis string, "
    + ", ".join(f"{name} double" for name in FEATURES),
    "quarantine": "line_id bigint, file_name string, line_text string, outcome string",
}


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse lines and add ``outcome``: the first failed validation check, or ``accepted``."""
    outcome = (
        when(is_blank(), "blank")
        .when(col("n_fields") != len(SAMPLE_COLUMNS), "malformed")
        .when(is_header(), "header")
        .when(col("label").isNull(), "bad_label")
        .when(col("id").isNull() | ~is_finite_vector("features"), "incomplete")
        .otherwise(ACCEPTED)
    )
    parsed_df = coerce_numeric(encode_labels(with_integer_id(split_fields(lines))))
    return parsed_df.withColumn("outcome", outcome)


def ingest_samples(
    lines: DataFrame, folder: str, every: str | None = None
) -> StreamingJob:
    """Deduplicate lines by ``line_id`` and append each to the sample or quarantine table.

    Each batch is published to both tables together. The job's result is the line count across
    both tables, per file and outcome.
    """
    spark = lines.sparkSession
    output = _get_versioned_output(spark, folder)

    def write_batch(batch_df: DataFrame, number: int) -> None:
        is_accepted = col("outcome") == ACCEPTED
        versions_to_compact = _get_covering_versions(
            number - 1, after=number - _count_batches_in_version(number)
        )
        with cached(batch_df), output.publish(
            full=False, number=number
        ) as version_folder:
            tables = {
                "samples": expand_features(
                    batch_df.where(is_accepted).drop("line_text", "outcome")
                ),
                "quarantine": batch_df.where(~is_accepted).drop(
                    "id", "diagnosis", "features"
                ),
            }
            for name, new_df in tables.items():
                existing_df = output.read(
                    name, _SCHEMAS[name], versions_to_compact
                ).drop("version")
                existing_df.unionByName(new_df).write.parquet(
                    table_path(version_folder, name)
                )

    deduplicated_df = deduplicate_stream(
        lines.select("line_id", "file_name", "line_text"), ["line_id"]
    )
    classified_df = classify_lines(deduplicated_df).select(
        "line_id", "file_name", "line_text", "outcome", "id", "diagnosis", "features"
    )
    writer = classified_df.writeStream.foreachBatch(
        make_idempotent_writer(output, write_batch)
    )
    query = start(spark, writer, folder, every, large_state=True)
    return StreamingJob(query, lambda: ingest_counts(spark, folder))


def read_ingested_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Read the samples accepted so far, with their source file, line ID and 32 typed columns."""
    return _read_output_table(_get_versioned_output(spark, folder), "samples")


def read_quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines rejected so far, with their text and outcome."""
    return _read_output_table(_get_versioned_output(spark, folder), "quarantine")


def ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the lines in the sample and quarantine tables, per file and outcome."""
    return (
        read_ingested_samples(spark, folder)
        .select("file_name", lit(ACCEPTED).alias("outcome"))
        .union(read_quarantined_lines(spark, folder).select("file_name", "outcome"))
        .groupBy("file_name", "outcome")
        .agg(count("*").alias("n_lines"))
    )


def _get_versioned_output(spark: SparkSession, folder: str) -> Versions:
    return Versions(spark, f"{folder}/tables")


def _read_output_table(output: Versions, table_name: str) -> DataFrame:
    return output.read(
        table_name, _SCHEMAS[table_name], _get_covering_versions(output.newest_number())
    ).drop("version")


def _get_covering_versions(last: int, after: int = 0) -> list[int]:
    """Return the versions that together contain batches ``after + 1`` through ``last``."""
    return (
        [last, *_get_covering_versions(last - _count_batches_in_version(last), after)]
        if last > after
        else []
    )


def _count_batches_in_version(number: int) -> int:
    return (
        1
        if number % MERGED_BATCHES
        else MERGED_BATCHES * _count_batches_in_version(number // MERGED_BATCHES)
    )
