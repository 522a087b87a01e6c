"""Dashboard queries over the mart in a data directory. Queries that take a selection default to a typical one."""

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.dashboard import visuals
from starmart.plans.dashboard.drillthrough import refresh_drillthrough
from starmart.plans.dashboard.refresh import refresh_dashboard
from starmart.plans.dashboard.selection import Selection, filter_star
from starmart.runtime.scratch import new_scratch_path
from starmart.sources.tables import read_mart

SLICER_SELECTION = {"cal_year": [2012, 2013], "show_type": ["movie"]}
GENRE_COUNTRY_SELECTION = {
    "genre": ["drama films", "comedy films"],
    "country": ["veldmark"],
}
SLICER_AND_MAP_SELECTION = {
    "cal_year": [2012, 2013, 2014],
    "show_type": ["movie"],
    "country": ["veldmark", "torvessia"],
}


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the card and chart metrics for every slicer combination."""
    return refresh_dashboard(
        read_mart(spark, data_dir), new_scratch_path(spark, "dashboard")
    )


def member_drillthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the drill-through metrics for every genre, country, director and actor."""
    return refresh_drillthrough(
        read_mart(spark, data_dir), new_scratch_path(spark, "dashboard")
    )


def slice_star(
    spark: SparkSession, data_dir: str, selection: Selection = SLICER_SELECTION
) -> DataFrame:
    """Return the fact rows that match the year and type slicers."""
    return filter_star(read_mart(spark, data_dir), selection).fact


def cross_filter(
    spark: SparkSession, data_dir: str, selection: Selection = GENRE_COUNTRY_SELECTION
) -> DataFrame:
    """Return the actor bridge rows for titles that match the selected genres and countries."""
    return filter_star(read_mart(spark, data_dir), selection).bridge("actor")


def filtered_breakdowns(
    spark: SparkSession, data_dir: str, selection: Selection = SLICER_AND_MAP_SELECTION
) -> DataFrame:
    """Return the top genres and ratings, filtered by the slicers and the countries selected on the map."""
    return visuals.compute_breakdowns(
        filter_star(read_mart(spark, data_dir), selection)
    )


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four headline cards with nothing selected."""
    return visuals.kpi_cards(read_mart(spark, data_dir))


def additions_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the titles added per year, quarter, month and week."""
    return visuals.additions_trend(read_mart(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all countries by title count, for the map and the top countries list."""
    return visuals.rank_members(read_mart(spark, data_dir), "country")
