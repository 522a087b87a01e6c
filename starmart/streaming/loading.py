"""Append-only streaming jobs: CSV ingestion and foreign key validation of incoming fact rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starmart import schemas
from starmart.functions.dates import DEFAULT_DATE_FORMATS
from starmart.operators.reshape import count_rows_by_key
from starmart.plans.audit.checks import ORPHAN_FLAGS, flag_orphans
from starmart.plans.cleaning.rules import clean_titles
from starmart.plans.exchange.deliveries import (
    get_accepted_rows,
    detect_catalog_layouts,
    validate_records,
    get_rejected_records,
)
from starmart.plans.model.build import build_bridge
from starmart.runtime import files
from starmart.runtime.scratch import Workspace
from starmart.sources.csv_records import read_records
from starmart.star import Star
from starmart.streaming.sinks import append_batch, read_appended, start_foreach_batch

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
QUARANTINED_FACTS_SCHEMA = StructType(
    [
        *schemas.STAR_SCHEMAS["fact_title"],
        *schemas.build_schema(**dict.fromkeys(ORPHAN_FLAGS, schemas.FLAG)),
    ]
)


def _load_records(
    records: DataFrame,
    target: str,
    batch_id: int,
    layouts: DataFrame | None = None,
    date_formats: Sequence[str] = DEFAULT_DATE_FORMATS,
) -> None:
    validated_df = validate_records(records, layouts).persist()
    try:
        tables = {
            "titles": clean_titles(get_accepted_rows(validated_df), date_formats),
            "rejected": get_rejected_records(validated_df),
            "files": (
                records.select("file_name").distinct() if layouts is None else layouts
            ),
        }
        titles = append_batch(tables, target, batch_id)["titles"]
    finally:
        validated_df.unpersist()
    bridges = {
        f"bridge_{name}": build_bridge(titles, name, ["file_name"])
        for name in schemas.BRIDGES
    }
    append_batch(bridges, target, batch_id)


def start_csv_load(
    records: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Load streamed CSV records into `titles`, the four bridges and `rejected`, tracking source files in `files`."""
    # Repartition because a batch is often a single file, which would otherwise be parsed by a single task.
    repartitioned_df = records.repartition("record_id")
    return start_foreach_batch(
        repartitioned_df,
        lambda df, batch_id: _load_records(df, target, batch_id),
        target,
        every,
    )


def start_folder_load(
    spark: SparkSession,
    input_dir: str,
    target: str,
    every: str | None = None,
    files_per_batch: int = 1000,
    date_formats: Sequence[str] = DEFAULT_DATE_FORMATS,
) -> StreamingQuery:
    """Like `start_csv_load`, but ingest CSV files as they arrive in a directory, mapping columns by header.

    Only the file paths are streamed, so each file can still be read by multiple tasks in parallel.
    """
    reader = spark.readStream.format("binaryFile").option(
        "maxFilesPerTrigger", files_per_batch
    )
    paths_df = (
        reader.schema(BINARY_FILE_SCHEMA)
        .load(input_dir, pathGlobFilter="*.csv")
        .select("path")
    )

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        if paths := [files.escape_glob(row.path) for row in batch_df.collect()]:
            with Workspace(spark, "deliveries") as workspace:
                records = read_records(spark, paths, workspace)
                _load_records(
                    records,
                    target,
                    batch_id,
                    workspace.save(detect_catalog_layouts(records)),
                    date_formats,
                )

    return start_foreach_batch(paths_df, load_batch, target, every)


def count_loaded_per_file(spark: SparkSession, target: str) -> DataFrame:
    """Count the rows written by `start_csv_load` for each source file."""

    def read_output(name: str, **extra_columns) -> DataFrame:
        return read_appended(
            spark,
            target,
            name,
            schemas.build_schema(file_name=schemas.TEXT, **extra_columns),
        )

    tables = {
        "batches": read_output("files"),
        "loaded": read_output("titles"),
        "undated": read_output("titles", date_added=schemas.DATE).filter(
            "date_added IS NULL"
        ),
        "rejected": read_output("rejected"),
        **{
            plural: read_output(f"bridge_{name}")
            for name, plural in schemas.PLURALS.items()
        },
    }
    return count_rows_by_key(tables, ["file_name"]).drop("n_batches")


def start_key_check(
    facts: DataFrame, star: Star, target: str, every: str | None = None
) -> StreamingQuery:
    """Route streamed fact rows to `fact_title`, or to `quarantine` if a foreign key has no matching dimension row."""

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_orphan = F.greatest(*ORPHAN_FLAGS)
        tables = {
            "fact_title": batch_df.filter(~is_orphan).drop(*ORPHAN_FLAGS),
            "quarantine": batch_df.filter(is_orphan),
        }
        append_batch(tables, target, batch_id)

    return start_foreach_batch(flag_orphans(facts, star), route_batch, target, every)


def read_quarantined_facts(spark: SparkSession, target: str) -> DataFrame:
    """Read the rows quarantined by `start_key_check`, including their orphan flags."""
    return read_appended(spark, target, "quarantine", QUARANTINED_FACTS_SCHEMA)
