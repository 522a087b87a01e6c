"""The four headline cards, kept live under corrections and withdrawals.

A streaming aggregate can only add. Here each batch takes back what its titles counted for so far and
adds what they count for now. Each director has a count of listings, and leaves the card when it falls
to zero. The state is stored by hash bucket, and a batch reads only the buckets of its titles and directors.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from starmart.functions.text import distinct_items, equals_ignore_case, tidy
from starmart.operators.joins import join_skewed, semi_join_skewed
from starmart.operators.reshape import total, union_all
from starmart.plans.maintenance.changes import (
    VERSIONS,
    filter_unapplied_changes,
    get_upsert_rows,
)
from starmart.runtime.scratch import Workspace
from starmart.schemas import INTEGER, MOVIE, SERIES_TYPE, TEXT, UNKNOWN, build_schema
from starmart.sources.layered import LayeredTableStore, TableSpec
from starmart.streaming.sinks import start_foreach_batch

CARDS_SCHEMA = build_schema(
    n_titles=INTEGER, n_movies=INTEGER, n_series=INTEGER, n_directors=INTEGER
)
LISTINGS_SCHEMA = build_schema(show_id=TEXT, show_type=TEXT, directors=ArrayType(TEXT))
TABLE_SPECS = {
    "versions": replace(VERSIONS, bucketed=True),
    "listings": TableSpec(LISTINGS_SCHEMA, ("show_id",), "versions", bucketed=True),
    "directors": TableSpec(
        build_schema(director=TEXT, n_listings=INTEGER), ("director",), bucketed=True
    ),
    "cards": TableSpec(CARDS_SCHEMA),
}


def start_kpi_cards(
    changes: DataFrame, raw: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Initialize the KPI cards from the raw catalog, then update them after each micro-batch of changes."""
    store = LayeredTableStore(raw.sparkSession, target, TABLE_SPECS)
    if store.is_empty():
        with Workspace(store.spark, "cards") as workspace:
            listings = _build_listings(raw)
            store.commit(
                {
                    "listings": listings,
                    **_apply_listing_deltas(store, listings, workspace),
                }
            )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with Workspace(store.spark, "cards") as workspace:
            new_changes = workspace.save(
                filter_unapplied_changes(
                    batch_df, store.read_near("versions", batch_df)
                )
            )
            added = _build_listings(get_upsert_rows(new_changes))
            retracted = join_skewed(
                store.read_near("listings", new_changes),
                new_changes,
                "show_id",
                "left_semi",
            )
            deltas = workspace.save(
                union_all([added, retracted.withColumn("sign", F.lit(-1))])
            )
            store.commit(
                {
                    "versions": new_changes,
                    "listings": added,
                    **_apply_listing_deltas(store, deltas, workspace),
                }
            )

    return start_foreach_batch(changes, process_batch, target, every)


def read_kpi_cards(spark: SparkSession, target: str) -> DataFrame:
    """Read the most recently committed KPI cards."""
    return LayeredTableStore(spark, target, TABLE_SPECS).read("cards")


def _build_listings(raw: DataFrame) -> DataFrame:
    """Select the KPI inputs from each catalog row, with `sign` set to 1 to mark an addition."""
    directors = distinct_items(F.coalesce("director", F.lit(UNKNOWN)))
    return raw.select(
        "show_id",
        tidy("show_type").alias("show_type"),
        directors.alias("directors"),
        F.lit(1).alias("sign"),
    )


def _apply_listing_deltas(
    store: LayeredTableStore, deltas: DataFrame, workspace: Workspace
) -> dict[str, DataFrame]:
    """Apply signed listing deltas and return the affected directors' new counts and the updated KPI cards."""
    director_deltas = deltas.select(F.explode("directors").alias("director"), "sign")
    previous_counts = semi_join_skewed(
        store.read_near("directors", director_deltas), director_deltas, "director"
    )
    director_counts = workspace.save(
        union_all([director_deltas, previous_counts])
        .groupBy("director")
        .agg(
            total("n_listings").alias("n_before"),
            (total("n_listings") + total("sign")).alias("n_listings"),
        )
    )
    sign = F.col("sign")
    kpi_deltas = [
        deltas.agg(
            F.sum(sign).alias("n_titles"),
            F.sum(F.when(equals_ignore_case("show_type", MOVIE), sign)).alias(
                "n_movies"
            ),
            F.sum(F.when(equals_ignore_case("show_type", SERIES_TYPE), sign)).alias(
                "n_series"
            ),
        ),
        director_counts.agg(
            F.expr("count_if(n_listings > 0) - count_if(n_before > 0)").alias(
                "n_directors"
            )
        ),
    ]
    cards = union_all([store.read("cards"), *kpi_deltas]).agg(
        *(total(c).alias(c) for c in CARDS_SCHEMA.names)
    )
    return {"directors": director_counts, "cards": cards}
