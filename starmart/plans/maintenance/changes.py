"""Change feed transformations. Each title's changes are applied in event-time order, not arrival order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart import schemas
from starmart.operators.history import collapse_runs
from starmart.operators.joins import join_skewed, semi_join_skewed
from starmart.operators.ordering import top_k_per_group
from starmart.sources.layered import TableSpec

# The last change applied to each title. Deletes are kept as tombstones so a late-arriving update cannot undo them.
VERSIONS = TableSpec(
    schemas.build_schema(
        show_id=schemas.TEXT, changed_at=schemas.TIME, change_id=schemas.INTEGER
    ),
    ("show_id",),
)


def is_delete() -> Column:
    """Return whether a change is a delete. All other change kinds contain the title's full new row."""
    return F.col("change_kind") == "delete"


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each title, breaking ties by highest `change_id`."""
    latest_first = [F.desc("changed_at"), F.desc("change_id")]
    return top_k_per_group(
        changes.dropna(subset="show_id"), ["show_id"], latest_first, 1
    ).drop("place")


def filter_unapplied_changes(changes: DataFrame, versions: DataFrame) -> DataFrame:
    """Return each title's latest change if newer than its applied version, dropping stale and duplicate changes."""
    version = F.struct("changed_at", "change_id")
    applied_versions = semi_join_skewed(versions, changes, "show_id").select(
        "show_id", version.alias("applied")
    )
    joined = get_latest_changes(changes).join(applied_versions, "show_id", "left")
    return joined.filter(F.col("applied").isNull() | (version > F.col("applied"))).drop(
        "applied"
    )


def get_upsert_rows(changes: DataFrame) -> DataFrame:
    """Return the non-delete changes as catalogue rows."""
    return changes.filter(~is_delete()).select(schemas.CATALOG_SCHEMA.names)


def title_history(changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each title's type and rating. No row covers a period when it was deleted."""
    state = F.when(~is_delete(), F.struct("show_type", "rating"))
    change_log = (
        changes.dropna(subset="show_id")
        .groupBy("show_id", "changed_at")
        .agg(F.max_by(state, "change_id").alias("state"))
    )
    periods = collapse_runs(change_log, "show_id", "changed_at", "state")
    return periods.filter(F.col("state").isNotNull()).select(
        "show_id", "valid_from", "valid_to", "state.*"
    )


def daily_title_counts(history: DataFrame) -> DataFrame:
    """Return end-of-day title counts by type and rating from `title_history`, for days when the count changed.

    Uses a running sum of +1 at `valid_from` and -1 at `valid_to` to avoid exploding periods into daily rows.
    """
    boundaries = F.array(
        F.struct(F.col("valid_from").cast("date").alias("day"), F.lit(1).alias("step")),
        F.struct(F.col("valid_to").cast("date").alias("day"), F.lit(-1).alias("step")),
    )
    deltas = history.select("show_type", "rating", F.inline(boundaries)).dropna(
        subset="day"
    )
    daily_deltas = deltas.groupBy("day", "show_type", "rating").agg(
        F.sum("step").alias("net_change")
    )
    cumulative_window = Window.partitionBy("show_type", "rating").orderBy("day")
    return daily_deltas.filter("net_change != 0").withColumn(
        "n_titles", F.sum("net_change").over(cumulative_window)
    )


def snapshot_diff(raw: DataFrame, changes: DataFrame, cutoff: str) -> DataFrame:
    """Return the titles added, removed or updated by changes made before `cutoff`, e.g. "2026-03-01 00:00"."""
    value_cols = [name for name in schemas.CATALOG_SCHEMA.names if name != "show_id"]
    latest_changes = get_latest_changes(
        changes.filter(F.col("changed_at") < F.lit(cutoff).cast(schemas.TIME))
    ).select(
        "show_id",
        "change_id",
        is_delete().alias("deleted"),
        F.struct(*value_cols).alias("new"),
    )
    listings_by_id = join_skewed(raw, latest_changes, "show_id").groupBy("show_id")
    diff_exprs = [
        F.when(F.bool_or(~F.col(name).eqNullSafe(F.col("new")[name])), name)
        for name in value_cols
    ]
    column_diffs = listings_by_id.agg(F.concat_ws(",", *diff_exprs).alias("columns"))

    in_snapshot = F.col("columns").isNotNull()
    status = (
        F.when(F.col("deleted"), F.when(in_snapshot, "removed"))
        .when(~in_snapshot, "added")
        .when(F.col("columns") != "", "changed")
    )
    classified = (
        latest_changes.join(column_diffs, "show_id", "left")
        .withColumn("status", status)
        .dropna(subset="status")
    )
    changed_columns = F.when(F.col("status") == "changed", F.col("columns"))
    return classified.select(
        "show_id", "status", "change_id", changed_columns.alias("changed_columns")
    )
