"""Versioned output folders with atomic commits.

A job writes to a new subfolder and then creates a commit marker. Readers only see committed
versions, so an interrupted job exposes no partial output and a rerun needs no cleanup::

    root/_published/v0000000001-full-3fa85f64
    root/v0000000001-full-3fa85f64/...
"""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from neuraltable.sources.files import exists, list_dir, touch
from neuraltable.sources.tables import create_local_df, table_path

_NAME_IN_PATH = r".*/(v\d{10}-(?:full|part)-[0-9a-f]{8})/"


class Versions:
    """Manages the published versions of an output folder.

    A full version is a snapshot that supersedes all earlier ones. A partial version is incremental.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def has(self, number: int) -> bool:
        """Return whether a version with this number has been published."""
        return exists(self.spark, f"{self.root}/_published/v{number:010d}-*")

    def has_full(self) -> bool:
        """Return whether a full version has been published."""
        return any(map(_is_full_version, self._names()))

    def newest_number(self) -> int:
        """Return the latest published version number, or 0 if there is none."""
        return max(map(_parse_version_number, self._names()), default=0)

    def current(self) -> list[str]:
        """Return the paths of the active versions, starting from the latest full version."""
        names = self._names()
        start = max(
            (i for i, name in enumerate(names) if _is_full_version(name)), default=0
        )
        return [f"{self.root}/{name}" for name in names[start:]]

    @contextmanager
    def publish(self, full: bool = True, number: int | None = None) -> Iterator[str]:
        """Yield a new version path to write to, and commit it if the block exits without error."""
        number = number or self.newest_number() + 1
        name = f"v{number:010d}-{'full' if full else 'part'}-{uuid4().hex[:8]}"
        yield f"{self.root}/{name}"
        touch(self.spark, f"{self.root}/_published/{name}")

    def read(
        self, table: str, schema: str, numbers: Collection[int] | None = None
    ) -> DataFrame:
        """Read a table from the active versions, optionally filtered by version number.

        Adds a ``version`` column whose values sort from oldest to newest.
        """
        paths = [
            table_path(folder, table)
            for folder in self.current()
            if numbers is None
            or _parse_version_number(folder.rpartition("/")[2]) in numbers
        ]
        if not paths:
            return create_local_df(self.spark, [], f"{schema}, version string")
        df = self.spark.read.schema(schema).parquet(*paths)
        return df.withColumn(
            "version", regexp_extract("_metadata.file_path", _NAME_IN_PATH, 1)
        )

    def _names(self) -> list[str]:
        return list_dir(self.spark, f"{self.root}/_published")


def _is_full_version(name: str) -> bool:
    return "-full-" in name


def _parse_version_number(name: str) -> int:
    return int(name[1:11])
