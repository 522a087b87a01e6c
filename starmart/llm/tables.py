"""Schemas and a reader for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starmart.runtime.parallel import rebalance_scan
from starmart.sources.tables import get_table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<double>",
    "pages": "page_id long, url string, html string",
}
TEXT_HEAVY_TABLES = ("documents", "pages")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, rebalancing text-heavy tables to use all cores."""
    df = spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))
    return rebalance_scan(df) if name in TEXT_HEAVY_TABLES else df
