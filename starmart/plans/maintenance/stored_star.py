"""A persisted star schema that is updated incrementally, without full rebuilds or changes to surrogate keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart import schemas
from starmart.functions.dates import DEFAULT_DATE_FORMATS
from starmart.operators.cleaning import nullify_missing_tokens
from starmart.operators.joins import join_skewed
from starmart.operators.modeling import build_date_dimension, get_new_dimension_rows
from starmart.operators.reshape import count_rows_by_key, union_with_label
from starmart.plans.cleaning.rules import clean_titles
from starmart.plans.maintenance.changes import (
    VERSIONS,
    filter_unapplied_changes,
    get_upsert_rows,
)
from starmart.plans.model.build import build_bridge, build_fact, build_star_schema
from starmart.runtime.output import write_tables
from starmart.runtime.parallel import run_concurrently
from starmart.runtime.scratch import Workspace
from starmart.sources.layered import LayeredTableStore, TableSpec
from starmart.star import Star

# Changes are keyed by raw id, and cleaning can map several raw ids to the same `show_id`.
# Stored rows therefore keep their raw id as the merge key.
SOURCE_ID = "source_id"


def _keyed_by_source_id(schema: StructType) -> TableSpec:
    return TableSpec(
        StructType([*schemas.build_schema(source_id=schemas.TEXT), *schema]),
        (SOURCE_ID,),
        "versions",
    )


TABLES = {
    "versions": _keyed_by_source_id(VERSIONS.schema),
    "fact_title": _keyed_by_source_id(schemas.STAR_SCHEMAS["fact_title"]),
    **{
        f"bridge_{name}": _keyed_by_source_id(schemas.STAR_SCHEMAS[f"bridge_{name}"])
        for name in schemas.BRIDGES
    },
    **{
        f"dim_{name}": TableSpec(schemas.STAR_SCHEMAS[f"dim_{name}"])
        for name in schemas.DIMENSIONS
    },
}


def _with_source_id(df: DataFrame) -> DataFrame:
    return df.withColumn(SOURCE_ID, F.col("show_id"))


class StoredStar:
    """A star schema persisted in a folder. Each batch is idempotent and commits atomically across all tables."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        date_formats: Sequence[str] = DEFAULT_DATE_FORMATS,
    ):
        self._tables = LayeredTableStore(spark, folder, TABLES)
        self._date_formats = date_formats

    def is_seeded(self) -> bool:
        """Return whether the folder already contains a star schema."""
        return not self._tables.is_empty()

    def seed(self, raw: DataFrame) -> None:
        """Build and write the star schema from the initial catalogue if the store is empty."""
        if not self.is_seeded():
            self._tables.commit(
                build_star_schema(
                    _with_source_id(raw), [SOURCE_ID], self._date_formats
                ).tables()
            )

    def merge(self, changes: DataFrame) -> None:
        """Upsert or delete the fact and bridge rows of changed titles, and add any new dimension members."""
        with Workspace(self._tables.spark, "merge") as workspace:
            pending_changes = workspace.save(
                filter_unapplied_changes(changes, self._tables.read("versions"))
            )
            if pending_changes.isEmpty():
                return
            star = self.star()
            titles = clean_titles(
                _with_source_id(get_upsert_rows(pending_changes)), self._date_formats
            )
            dimensions = extend_dimensions(star, titles)
            dates = (
                star.dimension("date")
                .select("cal_date")
                .union(titles.select("date_added"))
            )
            self._tables.commit(
                {
                    "versions": _with_source_id(pending_changes),
                    "fact_title": build_fact(titles, dimensions, [SOURCE_ID]),
                    "dim_date": build_date_dimension(dates, "cal_date"),
                    **{f"dim_{name}": df for name, df in dimensions.items()},
                    **{
                        f"bridge_{name}": build_bridge(titles, name, [SOURCE_ID])
                        for name in schemas.BRIDGES
                    },
                }
            )

    def merge_monthly(self, changes: DataFrame) -> None:
        """Merge a backlog in monthly batches by `received_at`. On retry, completed months write nothing."""
        received_at = F.col("received_at")
        months = changes.select(F.trunc(received_at.cast("date"), "month")).distinct()
        for (first_day,) in sorted(months.collect()):
            month_start = F.lit(first_day)
            self.merge(
                changes.filter(
                    (received_at >= month_start)
                    & (received_at < F.add_months(month_start, 1))
                )
            )

    def compact(self) -> None:
        """Compact all merged batches into the base tables. After large merges this avoids a join on every read."""
        self._tables.compact()

    def star(self) -> Star:
        """Return the current star schema."""
        return Star(lambda name: self._tables.read(name).drop(SOURCE_ID))


def extend_dimensions(star: Star, titles: DataFrame) -> dict[str, DataFrame]:
    """Return the type and rating dimensions with new labels from `titles` appended and flagged `is_new`."""

    def extend_dimension(name: str) -> DataFrame:
        existing_rows = star.dimension(name)
        new_rows = get_new_dimension_rows(
            existing_rows, titles, schemas.DIMENSION_LABEL_COLUMNS[name], f"{name}_key"
        )
        return existing_rows.withColumn("is_new", F.lit(False)).unionByName(
            new_rows.withColumn("is_new", F.lit(True))
        )

    return run_concurrently(
        titles.sparkSession, schemas.DIMENSION_LABEL_COLUMNS, extend_dimension
    )


def extend_published_dimensions(
    published_star: Star, raw: DataFrame, target: str
) -> DataFrame:
    """Extend the published type and rating dimensions with labels from `raw`, write them, and return their union."""
    dimensions = extend_dimensions(
        published_star, nullify_missing_tokens(clean_titles(raw))
    )
    write_tables(
        {f"dim_{name}": df.drop("is_new") for name, df in dimensions.items()}, target
    )
    renamed_dimensions = {
        name: df.toDF("dim_key", "label", "is_new") for name, df in dimensions.items()
    }
    return union_with_label(renamed_dimensions, "dimension")


def build_title_overview(star: Star) -> DataFrame:
    """Return each fact row with its dimension labels and the row count for its `show_id` in each bridge table."""
    bridges = {schemas.PLURALS[name]: df for name, df in star.bridges().items()}
    bridge_counts = count_rows_by_key(bridges, ["show_id"])
    titles = star.denormalized(*schemas.DIMENSIONS).select(
        "show_id", "title", "show_type", "rating", "cal_date"
    )
    return join_skewed(titles, bridge_counts, "show_id", "left").fillna(0)
