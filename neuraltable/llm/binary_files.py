"""Read and write whole binary files using Spark's built-in file sources.

This works on any storage Spark can access, using Spark's credentials, and task retries leave no
partial or duplicate files. Tasks hold each file in memory, so writers must limit file sizes.
"""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from neuraltable.llm.words import as_binary
from neuraltable.sources.files import exists, move, list_dir, touch
from neuraltable.sources.scratch import temporary_folder

SUCCESS_MARKER = "_SUCCESS"

_MAX_CONCURRENT_MOVES = 16

# Task functions are pickled with their annotations; a ``type`` alias would be pickled by reference.
Batches = Iterator[pa.RecordBatch]


def write_files(
    rows: DataFrame,
    folder: str,
    build_files: Callable[[Batches], Iterable[tuple[str, bytes | pa.Buffer]]],
    make_names: Callable[[list[str]], Iterable[str]],
) -> None:
    """Write each partition as files in a new folder, then add a success marker.

    ``build_files`` yields a tag (letters, digits and dashes) and the content for each file.
    ``make_names`` maps all tags, in row order, to file names. The text writer copies bytes verbatim
    but appends a separator to each row, so each file's content must end with a zero byte.
    """
    spark = rows.sparkSession
    if exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")

    def to_file_rows(batches: Batches) -> Batches:
        for file_index, (tag, content) in enumerate(build_files(batches)):
            if content[-1]:
                raise ValueError("A file must end with a zero byte")
            key = f"{TaskContext.get().partitionId():09d}{file_index:09d}_{tag}"
            body = as_binary(content, np.array([0, len(content) - 1]))
            yield pa.record_batch({"file": [key], "content": body})

    files = rows.mapInArrow(
        _with_arrow_memory_release(to_file_rows), "file string, content binary"
    )
    with temporary_folder(spark, "_unnamed", folder) as temp_folder:
        writer = files.selectExpr("file", "string(content)").write.partitionBy("file")
        writer.text(f"{temp_folder}/files", compression="none", lineSep="\0")
        keys = [
            key
            for key in list_dir(spark, f"{temp_folder}/files")
            if key.startswith("file=")
        ]

        def rename_part_file(key: str, final_name: str) -> None:
            (part_file,) = list_dir(spark, f"{temp_folder}/files/{key}")
            move(
                spark,
                f"{temp_folder}/files/{key}/{part_file}",
                f"{folder}/{final_name}",
            )

        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            list(
                pool.map(
                    rename_part_file,
                    keys,
                    make_names([key.partition("_")[2] for key in keys]),
                )
            )
    touch(spark, f"{folder}/{SUCCESS_MARKER}")


def read_files(
    spark: SparkSession,
    path: str,
    suffix: str,
    parse: Callable[[str, pa.Buffer], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Read the files ending in ``suffix``, calling ``parse`` on each file's path and content."""

    def parse_files(batches: Batches) -> Batches:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"], strict=True):
                yield from parse(file_path.as_py(), content.as_buffer())

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{suffix}")
        .load(path)
    )
    return files.select("path", "content").mapInArrow(
        _with_arrow_memory_release(parse_files), schema
    )


def _with_arrow_memory_release(
    task: Callable[[Batches], Batches],
) -> Callable[[Batches], Batches]:
    """Wrap ``task`` to release unused Arrow memory when it finishes.

    Workers are reused across tasks, and Arrow retains freed memory until explicitly released.
    """

    def wrapper(batches: Batches) -> Batches:
        yield from task(batches)
        pa.default_memory_pool().release_unused()

    return wrapper
