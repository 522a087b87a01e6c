"""Machine learning queries over the `catalog_raw` table in a data directory. Accuracy is stored and logged."""

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.learning import suggestions
from starmart.runtime.scratch import new_scratch_path
from starmart.sources.tables import read_catalog


def predict_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """An age rating for every listing, including those that cleaning can only call not specified."""
    return suggestions.suggest_ratings(
        read_catalog(spark, data_dir), new_scratch_path(spark, "ratings")
    ).rows


def predict_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre for every listing, including those with no genre."""
    return suggestions.suggest_genres(
        read_catalog(spark, data_dir), new_scratch_path(spark, "genres")
    ).rows


def predict_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a country for every listing, including those whose country is unknown."""
    return suggestions.suggest_countries(
        read_catalog(spark, data_dir), new_scratch_path(spark, "countries")
    ).rows
