"""Streaming queries: each runs its job on all available input in a data directory and returns the result."""

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.audit.checks import ORPHAN_FLAGS
from starmart.runtime.scratch import new_scratch_path
from starmart.sources.tables import read_mart, read_table, stream_table
from starmart.streaming import cards, loading, monitors
from starmart.streaming.sinks import read_upserted


def stream_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the records of `catalog_csv` exactly once and return row counts per source file."""
    target = new_scratch_path(spark, "csv-load")
    loading.start_csv_load(
        stream_table(spark, data_dir, "catalog_csv"), target
    ).awaitTermination()
    return loading.count_loaded_per_file(spark, target)


def stream_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the foreign keys of `mart_fact` and return the keys and orphan flags of quarantined rows."""
    target = new_scratch_path(spark, "key-check")
    facts = stream_table(spark, data_dir, "mart_fact")
    loading.start_key_check(
        facts, read_mart(spark, data_dir), target
    ).awaitTermination()
    quarantined_df = loading.read_quarantined_facts(spark, target)
    return quarantined_df.select(
        "show_id", "type_key", "rating_key", "date_key", *ORPHAN_FLAGS
    )


def stream_catalog_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of every title edited in `catalog_changes`."""
    target = new_scratch_path(spark, "catalog-state")
    monitors.start_catalog_state(
        stream_table(spark, data_dir, "catalog_changes"), target
    ).awaitTermination()
    return read_upserted(spark, target, monitors.CATALOG_STATE_SPEC)


def stream_genre_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the titles added to `catalog_raw` per month and genre."""
    target = new_scratch_path(spark, "genre-trend")
    monitors.start_genre_trend(
        stream_table(spark, data_dir, "catalog_raw"), target
    ).awaitTermination()
    return read_upserted(spark, target, monitors.GENRE_TREND_SPEC)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of defects and late arrivals in `catalog_changes`."""
    target = new_scratch_path(spark, "feed-quality")
    monitors.start_quality_monitor(
        stream_table(spark, data_dir, "catalog_changes"), target
    ).awaitTermination()
    return read_upserted(spark, target, monitors.FEED_QUALITY_SPEC)


def stream_kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPI cards for `catalog_raw` after applying all of `catalog_changes`."""
    target = new_scratch_path(spark, "kpi-cards")
    raw = read_table(spark, data_dir, "catalog_raw")
    changes = stream_table(spark, data_dir, "catalog_changes")
    cards.start_kpi_cards(changes, raw, target).awaitTermination()
    return cards.read_kpi_cards(spark, target)
