"""Queries about directors and actors over the `catalog_raw` table of a data folder."""

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.people import credits, network
from starmart.sources.tables import read_catalog


def dim_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all directors and actors with dense surrogate keys in name order."""
    return credits.build_person_dimension(read_catalog(spark, data_dir))


def director_actor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the director-actor pairs that share multiple titles."""
    return credits.find_frequent_collaborators(read_catalog(spark, data_dir))


def person_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a career summary for each person."""
    return credits.summarize_careers(read_catalog(spark, data_dir))


def approx_frequent_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people with at least 0.05% of the director or actor credits, estimated with a frequent-items sketch."""
    return credits.find_frequent_people(read_catalog(spark, data_dir))


def related_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five titles by cast overlap for each title."""
    return network.find_related_titles(read_catalog(spark, data_dir))


def costar_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the co-star graph, which reveal isolated groups of actors."""
    return network.costar_components(read_catalog(spark, data_dir))


def costar_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's degrees of separation from the actor with the most titles."""
    return network.costar_distances(read_catalog(spark, data_dir))


def actor_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the communities in the co-star graph: groups of actors who mostly work with one another."""
    return network.detect_actor_communities(read_catalog(spark, data_dir))


def person_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's PageRank score in the director-actor graph."""
    return network.compute_person_pagerank(read_catalog(spark, data_dir))
