"""Streaming aggregations, each upserted into a table that can be read with `sinks.read_upserted`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.dates import parse_long_date
from starmart.plans.cleaning.rules import clean_titles, rating_is_duration
from starmart.plans.maintenance.changes import is_delete
from starmart.plans.model.build import build_bridge
from starmart.schemas import DATE, FLAG, INTEGER, TEXT, TIME, build_schema
from starmart.sources.layered import TableSpec
from starmart.streaming.sinks import start_upserts

LATE_ARRIVAL_THRESHOLD = "INTERVAL 24 HOURS"

CATALOG_STATE_SPEC = TableSpec(
    build_schema(
        show_id=TEXT,
        change_id=INTEGER,
        changed_at=TIME,
        is_deleted=FLAG,
        title=TEXT,
        show_type=TEXT,
        rating=TEXT,
        n_changes=INTEGER,
    ),
    key=("show_id",),
)
GENRE_TREND_SPEC = TableSpec(
    build_schema(month_start=DATE, genre=TEXT, n_titles=INTEGER),
    key=("month_start", "genre"),
)
FEED_QUALITY_SPEC = TableSpec(
    build_schema(
        change_day=DATE,
        n_changes=INTEGER,
        n_deletes=INTEGER,
        n_late=INTEGER,
        n_missing_id=INTEGER,
        n_missing_director=INTEGER,
        n_misplaced=INTEGER,
        n_undated=INTEGER,
    ),
    key=("change_day",),
)


def start_catalog_state(
    changes: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the `CATALOG_STATE_SPEC` table: the latest change and distinct change count per edited title.

    Changes are deduplicated by `change_id` and partially aggregated before the shuffle, so a frequently
    edited title needs only one row of aggregation state and one shuffled row per task.
    """
    change = F.struct(
        "changed_at",
        "change_id",
        is_delete().alias("is_deleted"),
        "title",
        "show_type",
        "rating",
    )
    state_df = (
        changes.dropna(subset="show_id")
        .select("show_id", "change_id", change.alias("change"))
        .dropDuplicates(["change_id"])
        .groupBy("show_id")
        .agg(F.max("change").alias("winner"), F.count("*").alias("n_changes"))
    )
    return start_upserts(
        state_df.select("show_id", "winner.*", "n_changes"),
        CATALOG_STATE_SPEC,
        target,
        every,
    )


def start_genre_trend(
    raw: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the `GENRE_TREND_SPEC` table: listing counts by genre and month added (null if undated)."""
    genre_bridge = build_bridge(clean_titles(raw), "genre", ["date_added"])
    grouped = genre_bridge.groupBy(
        F.trunc("date_added", "month").alias("month_start"), "genre"
    )
    return start_upserts(
        grouped.agg(F.count("*").alias("n_titles")), GENRE_TREND_SPEC, target, every
    )


def start_quality_monitor(
    changes: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the `FEED_QUALITY_SPEC` table: daily counts of distinct changes, late arrivals and known defects."""
    metric_conditions = {
        "n_changes": F.lit(True),
        "n_deletes": is_delete(),
        "n_late": F.col("received_at")
        > F.col("changed_at") + F.expr(LATE_ARRIVAL_THRESHOLD),
        "n_missing_id": F.col("show_id").isNull(),
        "n_missing_director": ~is_delete() & F.col("director").isNull(),
        "n_misplaced": ~is_delete() & rating_is_duration(),
        "n_undated": ~is_delete() & parse_long_date("date_added").isNull(),
    }
    daily_metrics = (
        changes.withColumns(
            {"change_day": F.col("changed_at").cast("date"), **metric_conditions}
        )
        .select("change_id", "change_day", *metric_conditions)
        .dropDuplicates(["change_id"])
        .groupBy("change_day")
        .agg(*(F.count_if(name).alias(name) for name in metric_conditions))
    )
    return start_upserts(daily_metrics, FEED_QUALITY_SPEC, target, every)
