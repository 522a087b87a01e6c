"""Analytical queries over the mart and the `catalog_raw` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.insights import growth, leaders, lengths, markets
from starmart.sources.tables import read_catalog, read_mart, read_table


def catalog_growth_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily catalog size per content type, including days with no additions."""
    return growth.daily_growth(read_mart(spark, data_dir))


def additions_calendar_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seasonality of title additions by month and weekday."""
    return growth.calendar_pattern(read_mart(spark, data_dir))


def genre_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's yearly additions, share and year-over-year growth."""
    return growth.genre_growth(read_mart(spark, data_dir))


def release_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics on the lag between a title's release and its addition to the catalog."""
    return growth.release_lag_stats(read_mart(spark, data_dir))


def forecast_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each country's additions for the next twelve months."""
    return growth.forecast_monthly_additions(read_mart(spark, data_dir))


def genre_country_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return title counts by genre and country, with subtotals."""
    return markets.genre_country_matrix(read_mart(spark, data_dir))


def allocated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fractional title counts per genre and per country, so titles with several are not double counted."""
    return markets.allocated_titles(read_mart(spark, data_dir))


def top_people_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top five directors and top five actors by title count."""
    return leaders.top_people(read_mart(spark, data_dir))


def coproduction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country pairs that co-produce titles, with their Jaccard similarity."""
    return markets.find_coproductions(read_mart(spark, data_dir))


def genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confidence and lift for co-occurring genres."""
    return markets.genre_association_rules(read_mart(spark, data_dir))


def approx_actor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct actor counts by country and release year, with subtotals."""
    return markets.actor_rollup(read_catalog(spark, data_dir))


def duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running time and season count statistics by release year."""
    return lengths.compute_duration_stats(read_table(spark, data_dir, "catalog_raw"))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate running time percentiles per genre."""
    return lengths.running_time_quantiles(read_catalog(spark, data_dir))
