"""Maintenance queries over the `catalog_raw` and `catalog_changes` tables of a data folder."""

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.maintenance import changes
from starmart.plans.maintenance.stored_catalog import StoredCatalog
from starmart.plans.maintenance.stored_star import (
    StoredStar,
    extend_published_dimensions,
    build_title_overview,
)
from starmart.runtime.output import write_and_reload
from starmart.runtime.scratch import new_scratch_path
from starmart.sources.tables import read_catalog, read_mart, read_table


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into a stored copy of the catalogue and return the result."""
    catalog = StoredCatalog(spark, new_scratch_path(spark, "catalog"))
    catalog.seed(read_table(spark, data_dir, "catalog_raw"))
    catalog.merge(read_table(spark, data_dir, "catalog_changes"))
    return catalog.rows()


def star_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema, merge the change feed in monthly batches, and return an overview of each title."""
    stored_star = StoredStar(spark, new_scratch_path(spark, "star"))
    stored_star.seed(read_catalog(spark, data_dir))
    stored_star.merge_monthly(read_table(spark, data_dir, "catalog_changes"))
    return build_title_overview(stored_star.star())


def extend_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the catalogue's types and ratings to the mart's dimensions, preserving existing surrogate keys."""
    raw = read_table(spark, data_dir, "catalog_raw")
    return extend_published_dimensions(
        read_mart(spark, data_dir), raw, new_scratch_path(spark, "dimensions")
    )


def title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each title's type and rating."""
    history = changes.title_history(read_table(spark, data_dir, "catalog_changes"))
    return write_and_reload(
        history, new_scratch_path(spark, "history"), "title_history"
    )


def titles_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time counts of the change feed's titles by type and rating, for days when a count changed."""
    return changes.daily_title_counts(
        changes.title_history(read_table(spark, data_dir, "catalog_changes"))
    )


def catalog_snapshot_diff(
    spark: SparkSession, data_dir: str, cutoff: str = "2026-03-01 00:00"
) -> DataFrame:
    """Return the titles added, removed or changed between the catalogue snapshot and `cutoff`."""
    raw, change_feed = (
        read_table(spark, data_dir, name) for name in ("catalog_raw", "catalog_changes")
    )
    return changes.snapshot_diff(raw, change_feed, cutoff)
