"""Build the eight star schema tables from a cleaned catalogue."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.dates import DEFAULT_DATE_FORMATS, date_key
from starmart.operators.cleaning import nullify_missing_tokens
from starmart.operators.modeling import (
    ListSplitRule,
    build_date_dimension,
    explode_bridge,
    build_dimension,
    lookup_surrogate_key,
)
from starmart.operators.reshape import union_with_label
from starmart.plans.cleaning.rules import clean_titles
from starmart.plans.exchange.inputs import read_catalog
from starmart.runtime.parallel import run_concurrently
from starmart.sources.star_files import read_star, write_star
from starmart.star import Star

# Split rules for each bridge's list column. Genre and country keep empty items so every title has a bridge row.
BRIDGE_RULES = {
    "genre": ListSplitRule(
        "listed_in", separator=", ", strip_items=False, keep_empty=True
    ),
    "country": ListSplitRule("country", keep_empty=True),
    "director": ListSplitRule("director"),
    "actor": ListSplitRule("cast_list"),
}


def build_bridge(
    titles: DataFrame, name: str, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Build the named bridge table from cleaned titles, keeping `passthrough_cols` on each row."""
    return explode_bridge(
        titles, [*passthrough_cols, "show_id"], BRIDGE_RULES[name], name
    )


def build_fact(
    titles: DataFrame,
    dimensions: Mapping[str, DataFrame],
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Build the fact table from cleaned titles and the `type` and `rating` dimensions.

    The date key is derived from the date itself, so no join to the date dimension is needed.
    """
    fact = titles.withColumn("date_key", date_key("date_added"))
    for name, label_col in schemas.DIMENSION_LABEL_COLUMNS.items():
        fact = lookup_surrogate_key(fact, dimensions[name], label_col, f"{name}_key")
    return fact.select(*passthrough_cols, *schemas.STAR_SCHEMAS["fact_title"].names)


def lookup_published_keys(raw: DataFrame, published_star: Star) -> DataFrame:
    """Return each listing's `show_id` and surrogate keys in a published star schema, null for unmatched labels.

    Labels are normalized to match an export round trip, so a missing label matches the row with a null label.
    """
    titles = nullify_missing_tokens(clean_titles(raw))
    for name, label_col in schemas.DIMENSION_LABEL_COLUMNS.items():
        key_col = f"{name}_key"
        titles = lookup_surrogate_key(
            titles,
            published_star.dimension(name)
            .groupBy(label_col)
            .agg(F.min(key_col).alias(key_col)),
            label_col,
            key_col,
        )
    return titles.select("show_id", "type_key", "rating_key")


def build_star_schema(
    raw: DataFrame,
    passthrough_cols: Sequence[str] = (),
    date_formats: Sequence[str] = DEFAULT_DATE_FORMATS,
) -> Star:
    """Clean a raw catalogue and build its star schema, keeping `passthrough_cols` on fact and bridge rows.

    Each table reads only the source columns it needs, which is cheaper than caching the cleaned
    catalogue for all eight tables.
    """
    titles = clean_titles(raw, date_formats)

    def build_table(table_name: str) -> DataFrame:
        table_type, name = table_name.split("_")
        if table_type == "fact":
            dimensions = run_concurrently(
                raw.sparkSession, schemas.DIMENSION_LABEL_COLUMNS, star.dimension
            )
            return build_fact(titles, dimensions, passthrough_cols)
        if table_type == "bridge":
            return build_bridge(titles, name, passthrough_cols)
        if name == "date":
            return build_date_dimension(titles, "date_added")
        return build_dimension(
            titles, schemas.DIMENSION_LABEL_COLUMNS[name], f"{name}_key"
        )

    star = Star(build_table)
    return star


def rebuild_star(
    spark: SparkSession,
    source: str,
    target: str,
    date_formats: Sequence[str] = DEFAULT_DATE_FORMATS,
) -> Star:
    """Rebuild the star schema from the raw catalogue at `source`, overwriting the one in `target`.

    The output depends only on the source, so an interrupted run can be recovered by rerunning it.
    """
    write_star(
        build_star_schema(read_catalog(spark, source), date_formats=date_formats),
        target,
    )
    return read_star(spark, target)


def count_rows_and_keys(star: Star) -> DataFrame:
    """Count the rows and distinct keys in each table: surrogate keys for dimensions, `show_id` otherwise."""

    def count_table(name: str) -> DataFrame:
        key_col = (
            f"{name.removeprefix('dim_')}_key" if name.startswith("dim_") else "show_id"
        )
        return star.table(name).agg(
            F.count("*").alias("n_rows"), F.count_distinct(key_col).alias("n_keys")
        )

    return union_with_label(
        {name: count_table(name) for name in schemas.STAR_SCHEMAS}, "table_name"
    )
