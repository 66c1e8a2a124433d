"""Job that runs exploratory data analysis on a sample file."""

from pyspark.sql import SparkSession

from neuraltable.operators.counts import class_distribution, dataset_summary
from neuraltable.operators.prepare import (
    coerce_numeric,
    encode_labels,
    expand_features,
    head,
    with_integer_id,
)
from neuraltable.operators.profiling import (
    family_means,
    feature_profile,
    label_correlation,
)
from neuraltable.sources.reports import Report, publish_report
from neuraltable.sources.sample_files import read_sample_rows
from neuraltable.sources.scratch import cached
from neuraltable.sources.tables import materialize_locally


def explore(spark: SparkSession, data_path: str, output_folder: str) -> Report:
    """Parse a headerless sample file once and write the tables for the exploration charts.

    Writes ``preview`` (five rows), ``classes`` (ordered by size), ``profile`` (per-feature
    statistics), ``correlations`` (with the diagnosis, ascending), ``family_means`` (for both
    classes) and ``summary``. Lines with too many fields are skipped.
    """
    df = coerce_numeric(
        encode_labels(with_integer_id(read_sample_rows(spark, data_path)))
    )
    with cached(df.drop("file_name", "n_fields")) as df:
        profile_df = materialize_locally(feature_profile(df))
        tables = {
            "preview": expand_features(head(df, "line_id").drop("label")),
            "classes": class_distribution(df).orderBy("place"),
            "profile": profile_df.coalesce(1),
            "correlations": label_correlation(profile_df).orderBy("place"),
            "family_means": family_means(profile_df.coalesce(1).orderBy("pos")),
            "summary": dataset_summary(df),
        }
        return publish_report(tables, output_folder)
