"""Modelling queries that build a star schema from a data folder's `catalog_raw` and denormalize its mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.dates import LONG_DATE_FORMAT
from starmart.operators import modeling
from starmart.plans.cleaning.rules import clean_titles
from starmart.plans.model.build import (
    lookup_published_keys,
    rebuild_star,
    build_star_schema,
    count_rows_and_keys,
)
from starmart.plans.model.serving import build_wide_titles
from starmart.runtime.output import write_and_reload
from starmart.runtime.scratch import new_scratch_path
from starmart.sources.tables import read_catalog, read_mart, read_table, get_table_path
from starmart.star import Star

MIXED_DATE_FORMATS = (LONG_DATE_FORMAT, "MMM d, yyyy", "yyyy-MM-dd", "d/M/yyyy")


def _build_star_from_raw(spark: SparkSession, data_dir: str) -> Star:
    return build_star_schema(read_table(spark, data_dir, "catalog_raw"))


def build_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write all eight tables, and return the row and distinct key counts of each."""
    return count_rows_and_keys(
        rebuild_star(
            spark,
            get_table_path(data_dir, "catalog_raw"),
            new_scratch_path(spark, "star"),
        )
    )


def mixed_date_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the star schema, accepting four date formats, and return each fact row's calendar date."""
    star = rebuild_star(
        spark,
        get_table_path(data_dir, "catalog_raw"),
        new_scratch_path(spark, "star"),
        MIXED_DATE_FORMATS,
    )
    return star.denormalized("date").select("show_id", "title", "date_key", "cal_date")


def fact_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per listing, with foreign keys in place of type, rating and date."""
    return build_star_schema(read_catalog(spark, data_dir)).fact


def dim_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the content type dimension with dense surrogate keys in label order."""
    return _build_star_from_raw(spark, data_dir).dimension("type")


def dim_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age rating dimension with dense surrogate keys in label order, excluding misplaced durations."""
    return _build_star_from_raw(spark, data_dir).dimension("rating")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension, spanning the earliest to the latest `date_added`."""
    return _build_star_from_raw(spark, data_dir).dimension("date")


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consecutive dates without calendar attributes, for filling gaps in a daily time series."""
    return modeling.build_date_spine(
        clean_titles(read_table(spark, data_dir, "catalog_raw")), "date_added"
    )


def bridge_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per listing and genre."""
    return _build_star_from_raw(spark, data_dir).bridge("genre")


def bridge_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per listing and country."""
    return _build_star_from_raw(spark, data_dir).bridge("country")


def bridge_director(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per listing and director."""
    return _build_star_from_raw(spark, data_dir).bridge("director")


def bridge_actor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per listing and actor."""
    return _build_star_from_raw(spark, data_dir).bridge("actor")


def lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each cleaned listing's surrogate keys in the published dimensions. Unmatched labels get null."""
    return lookup_published_keys(
        read_table(spark, data_dir, "catalog_raw"), read_mart(spark, data_dir)
    )


def lookup_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each `mart_source` listing's key in the published date dimension. Undated listings get null."""
    titles = clean_titles(read_table(spark, data_dir, "mart_source"))
    date_dimension = read_mart(spark, data_dir).dimension("date")
    min_date_keys = date_dimension.groupBy(F.col("cal_date").alias("date_added")).agg(
        F.min("date_key").alias("date_key")
    )
    return modeling.lookup_surrogate_key(
        titles, min_date_keys, "date_added", "date_key"
    ).select("show_id", "date_key")


def denormalize_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the mart's fact table to its type, rating and date dimensions."""
    return read_mart(spark, data_dir).denormalized(*schemas.DIMENSIONS)


def title_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart as a single serving table with an array column per bridge, and return it."""
    return write_and_reload(
        build_wide_titles(read_mart(spark, data_dir)),
        new_scratch_path(spark, "serving"),
        "titles",
    )
