"""Read and write CSV files as string columns using Spark's CSV source.

A field that starts with a quote may contain commas, doubled quotes and any number of line breaks.
Any other quote is literal, backslash is not an escape character, and lines end in LF or CRLF.

Spark parses a file either whole in one task, or in splits whose boundaries must not fall inside a
record. Files no larger than one split gain nothing from splitting, and the writer keeps its part
files that small. Larger files are read in splits if a scan finds no multiline records.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    dense_rank,
    expr,
    from_csv,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    split,
    transform,
    translate,
    when,
)

from neuraltable.functions.columns import add_pushdown_barrier
from neuraltable.operators.skew import broadcast_if_small
from neuraltable.sources.files import exists, touch
from neuraltable.sources.scratch import checkpointed

# Record id = 1-based position in its file + IDS_PER_FILE * 0-based index of the file in name order.
IDS_PER_FILE = 2**36

WHOLE_FILE_BYTES = 128 * 2**20

# About 60 MB of samples.
RECORDS_PER_PART = 250_000

# Marks a folder written by ``write_csv``, where every part file has a header and a bounded size.
_WRITTEN_MARKER = "_HEADERS"

# Without charToEscapeQuoteEscaping, the parser defaults to U+0000 and drops that character.
_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "maxColumns": str(2**20),
}

_QUOTED = r'(?<![^,])"(?:[^"]++|"")*+'


def read_csv(
    spark: SparkSession,
    path: str,
    names: Sequence[str],
    header: bool = False,
    in_order: bool = True,
) -> DataFrame:
    """Read non-blank records as ``line_id``, ``file_name``, ``n_fields`` and the named columns.

    Empty and missing fields are null. A record with too many fields cannot be mapped to columns,
    so all its fields are null. A field with text after its closing quote keeps its quotes, and an
    unclosed quote consumes the rest of the file. With ``header``, the first record is skipped in
    part files from ``write_csv``; in other files, every record matching ``names`` is dropped.

    Ids increase in file order regardless of how files are split, which requires a counting pass.
    With ``in_order=False`` that pass is skipped and ids are only guaranteed to be unique.
    """
    _pin_file_split_size(spark)
    if header and exists(spark, f"{path}/{_WRITTEN_MARKER}"):
        records = _read_records(spark, path, names, multiLine=True, header=True)
    else:
        records = _read_records(spark, path, names, multiLine=True)
        if splittable_files := _find_large_splittable_files(spark, path):
            is_splittable = col("file_name").isin(splittable_files)
            split_df = _read_records(spark, path, names)
            records = records.where(~is_splittable).union(split_df.where(is_splittable))
        if header:
            records = records.where(
                ~translate("_text", '"', "").eqNullSafe(",".join(names))
            )
    records = records.select(monotonically_increasing_id().alias("line_id"), "*").drop(
        "_text"
    )
    return (_renumber_in_file_order(records) if in_order else records).drop("block")


def parse_lines(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse ``line_text`` as ``read_csv`` would, adding ``n_fields`` and the named columns."""
    text = col("line_text")
    parsed = from_csv(text, _build_string_schema(names), _DIALECT)
    unquoted = transform(
        array(parsed), lambda row: array(*(row[name] for name in names))
    )[0]
    fields = when(text.contains('"'), unquoted).otherwise(split(text, ","))
    counted_df = lines.withColumn("n_fields", _count_fields(text))
    fields_df = counted_df.withColumn(
        "fields", when(col("n_fields") <= len(names), fields)
    )
    columns = (
        f"nullif(get(fields, {i}), '') AS {name}" for i, name in enumerate(names)
    )
    return (
        add_pushdown_barrier(fields_df, "fields")
        .selectExpr("*", *columns)
        .drop("fields")
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write size-limited part files with headers to a new folder, without trimming whitespace."""
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    writer = df.write.options(
        maxRecordsPerFile=RECORDS_PER_PART, **_DIALECT, **whitespace_options
    )
    writer.csv(path, header=True)
    touch(df.sparkSession, f"{path}/{_WRITTEN_MARKER}")


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read ``write_csv`` output with a schema, keeping empty strings distinct from nulls."""
    # Using a Unicode noncharacter as nullValue stops quoted empty fields from being read as null.
    reader = spark.read.options(header=True, multiLine=True, nullValue="￿", **_DIALECT)
    return reader.csv(path, schema)


def _read_records(
    spark: SparkSession, path: str, names: Sequence[str], **mode: bool
) -> DataFrame:
    """Read all records, including their raw ``_text`` and their file split offset as ``block``.

    Spark exposes the raw text of a record only if it doesn't match the schema exactly. That text
    gives the field count and shows whether a trailing carriage return was quoted or part of the
    line ending. An extra schema column makes Spark expose it for well-formed records too.
    """
    reader = spark.read.options(
        columnNameOfCorruptRecord="_text", columnPruning=False, **_DIALECT
    )
    parsed_df = reader.csv(
        path, _build_string_schema([*names, "_spare", "_text"]), **mode
    )
    text = col("_text")
    metadata = col("_metadata")
    is_blank = text.isNotNull() & concat_ws("", names[0], text).rlike(
        r"\A[\x00-\x20]*+\z"
    )
    counted_df = parsed_df.where(~is_blank).select(
        metadata.file_path.alias("file_name"),
        metadata.file_block_start.alias("block"),
        coalesce(_count_fields(text), lit(len(names) + 1)).alias("n_fields"),
        text.endswith('\r"').alias("_is_quoted"),
        text,
        *names,
    )
    field_exprs = (
        f"CASE WHEN n_fields > {len(names)} THEN NULL "
        f"WHEN n_fields = {position} AND NOT _is_quoted AND endswith({name}, '\\r') "
        f"THEN nullif(left({name}, length({name}) - 1), '') ELSE {name} END AS {name}"
        for position, name in enumerate(names, start=1)
    )
    return counted_df.selectExpr(
        "file_name", "block", "n_fields", *field_exprs, "_text"
    )


def _count_fields(text: Column) -> Column:
    stripped = when(
        text.contains('"'), regexp_replace(text, f'{_QUOTED}"?', "")
    ).otherwise(text)
    return regexp_count(stripped, lit(",")) + 1


def _find_large_splittable_files(spark: SparkSession, path: str) -> list[str]:
    """Return the files larger than ``WHOLE_FILE_BYTES`` in which no line has an unclosed quote."""
    line = col("value")
    metadata = col("_metadata")
    has_open_quote = line.contains('"') & regexp_replace(line, f'{_QUOTED}"', "").rlike(
        _QUOTED
    )
    lines = spark.read.text(path, lineSep="\n").where(
        metadata.file_size > WHOLE_FILE_BYTES
    )
    files_df = lines.groupBy(metadata.file_path).agg(
        bool_or(has_open_quote).alias("spans_lines")
    )
    return [name for name, _ in files_df.where("NOT spans_lines").collect()]


def _renumber_in_file_order(records: DataFrame) -> DataFrame:
    """Offset the ids, which are consecutive within each file split, to follow file order."""
    file_index = dense_rank().over(Window.orderBy("file_name")) - 1
    running_count = F.sum("n").over(Window.partitionBy("file_name").orderBy("block"))
    offsets_df = (
        records.groupBy("file_name", "block")
        .agg(count("*").alias("n"), F.max("line_id").alias("last"))
        .withColumn("shift", file_index * IDS_PER_FILE + running_count - col("last"))
        .drop("n", "last")
    )
    joined_df = records.join(
        broadcast_if_small(checkpointed(offsets_df), 160), ["file_name", "block"]
    )
    return joined_df.withColumn("line_id", expr("line_id + shift")).select(
        records.columns
    )


def _pin_file_split_size(spark: SparkSession) -> None:
    """Pin file splits so ids are stable across actions; the default varies with the core count."""
    config_key = "spark.sql.files.minPartitionNum"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, spark.sparkContext.defaultParallelism)


def _build_string_schema(names: Sequence[str]) -> str:
    return ", ".join(f"{name} string" for name in names)
