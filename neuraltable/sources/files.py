"""Basic file operations for any file system that Spark can read."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from neuraltable.errors import MissingInputError


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path or glob matches at least one file or folder."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return bool(file_system.globStatus(hadoop_path))


def require_path(spark: SparkSession, path: str, description: str) -> str:
    """Return the path if it exists, otherwise raise ``MissingInputError`` with the description."""
    if not exists(spark, path):
        raise MissingInputError(f"{description} not found: {path}")
    return path


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def move(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file within the same file system."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.rename(hadoop_path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not move {path} to {target}")


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
