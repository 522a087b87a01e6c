"""End-to-end load job, from delivered CSV files to a CSV export of the star schema."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import DEFAULT_DATE_FORMATS
from starmart.operators.reshape import union_with_label
from starmart.plans.cleaning.rules import compare_null_counts
from starmart.plans.exchange.deliveries import ingest
from starmart.plans.model.build import build_star_schema
from starmart.runtime.output import write_and_reload
from starmart.runtime.scratch import Workspace
from starmart.sources.csv_records import read_records
from starmart.sources.star_files import export_star, load_exported_star
from starmart.sources.tables import require_paths

log = logging.getLogger(__name__)


def ingest_deliveries(
    spark: SparkSession, input_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Run `ingest` on the CSV files in a directory, matching columns by header name rather than position."""
    require_paths(spark, {input_dir: input_dir})
    with Workspace(spark, "deliveries") as workspace:
        return ingest(
            read_records(spark, input_dir, workspace), output_dir, by_header=True
        )


def load_deliveries(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    date_formats: Sequence[str] = DEFAULT_DATE_FORMATS,
) -> DataFrame:
    """Load, profile, clean, model and export CSV files, and return the row count of each exported table.

    Under `output_dir`, this overwrites the `ingest` tables, `missing_values` (null counts before and after
    filling) and `star` (the eight CSV tables). The export fails if a rating still contains a running time.
    """
    return _profile_and_export(
        ingest_deliveries(spark, input_dir, output_dir)["accepted"],
        output_dir,
        date_formats,
    )


def load_records(records: DataFrame, output_dir: str) -> DataFrame:
    """Run the same job as `load_deliveries` on a DataFrame of CSV records with fields in catalog order."""
    return _profile_and_export(
        ingest(records, output_dir)["accepted"], output_dir, DEFAULT_DATE_FORMATS
    )


def _profile_and_export(
    raw: DataFrame, output_dir: str, date_formats: Sequence[str]
) -> DataFrame:
    null_counts = write_and_reload(
        compare_null_counts(raw), output_dir, "missing_values"
    )
    for column, nulls_before, nulls_after in null_counts.collect():
        log.info(
            "%s: %d values missing, %d after filling", column, nulls_before, nulls_after
        )

    export_star(build_star_schema(raw, date_formats=date_formats), f"{output_dir}/star")
    exported = load_exported_star(raw.sparkSession, f"{output_dir}/star").tables()
    row_counts = {
        name: table.agg(F.count("*").alias("n_rows"))
        for name, table in exported.items()
    }
    return union_with_label(row_counts, "table_name")
