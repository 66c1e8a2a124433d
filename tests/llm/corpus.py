"""Builders for small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from neuraltable.sources.tables import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "bucket bundle class_id content count digest first group key n rank row row_key salt shard "
    "size words"
).split()


def random_words(seed: int, n_words: int, vocabulary: int = 5000) -> list[str]:
    """Generate random words, deterministically for a given seed."""
    return [
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocabulary), k=n_words)
    ]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a three-partition DataFrame from ``(doc_id, text or words[, lang, source])`` rows."""
    normalized_rows = [
        (
            doc_id,
            " ".join(text) if isinstance(text, list) else text,
            *(rest or ("en", "web")),
        )
        for doc_id, text, *rest in rows
    ]
    return create_local_df(spark, normalized_rows, DOCUMENTS_SCHEMA).repartition(3)


def with_clashing_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in (*CLASHING_COLUMNS, *extra_cols)}
    )
