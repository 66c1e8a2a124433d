"""Read and write Parquet tables with explicit schemas, and build small local DataFrames."""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from neuraltable.schema import TABLES
from neuraltable.sources.files import require_path


def table_path(folder: str, name: str) -> str:
    """Return the path of a Parquet table in ``folder``."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table using its schema from ``schema.TABLES``."""
    path = require_path(spark, table_path(folder, name), f"Table {name}")
    return spark.read.schema(TABLES[name]).parquet(path)


def map_concurrently(spark: SparkSession, action: Callable, items: Collection) -> list:
    """Run a Spark action concurrently on a few independent items, using one thread per item."""
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write new Parquet tables to a folder and return DataFrames that read them back."""
    spark = next(iter(tables.values())).sparkSession

    def write_table(name: str) -> DataFrame:
        tables[name].write.parquet(table_path(folder, name))
        return spark.read.schema(tables[name].schema).parquet(table_path(folder, name))

    return dict(zip(tables, map_concurrently(spark, write_table, tables), strict=True))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so the JVM reads it without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def materialize_locally(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Materialize a small DataFrame on the driver so it can be reused without recomputation."""
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        raise ValueError(
            f"A report of more than {max_rows:,} rows is too large to keep locally"
        )
    return df.sparkSession.createDataFrame(arrow_table, df.schema)
