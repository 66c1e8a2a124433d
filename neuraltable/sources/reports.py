"""Publish and read reports: a job's output tables, committed together to its output folder."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from neuraltable.errors import MissingInputError
from neuraltable.sources.files import require_path
from neuraltable.sources.tables import table_path, write_tables
from neuraltable.sources.versions import Versions

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Report:
    """The output path of a set of Parquet tables, and DataFrames that read them back."""

    path: str
    tables: Mapping[str, DataFrame]

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]


def publish_report(tables: Mapping[str, DataFrame], folder: str) -> Report:
    """Write tables concurrently and atomically replace the folder's previous report."""
    with Versions(
        next(iter(tables.values())).sparkSession, folder
    ).publish() as version_path:
        written_tables = write_tables(tables, version_path)
    log.info("Wrote %s to %s", ", ".join(tables), version_path)
    return Report(version_path, written_tables)


def read_report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from the latest report in an output folder."""
    versions = Versions(spark, folder).current()
    if not versions:
        raise MissingInputError(f"{folder} holds no report")
    return spark.read.parquet(
        require_path(spark, table_path(versions[-1], name), f"Table {name}")
    )
