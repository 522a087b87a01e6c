"""Control totals for reconciling the dashboard. Unlike the dashboard, they are case-sensitive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.operators.ordering import add_row_numbers, top_k
from starmart.operators.reshape import union_with_label, total, union_all
from starmart.operators.spelling import case_variant_counts, count_spellings
from starmart.plans.audit.spellings import Spellings, count_bridge_spellings
from starmart.plans.dashboard.visuals import kpi_cards
from starmart.star import Star


def count_titles_by_attribute(star: Star, dimension: str, attribute: str) -> DataFrame:
    """Count fact rows with a non-null ID by a dimension attribute. Unmatched rows fall into the null group."""
    return (
        star.counted()
        .denormalized(dimension)
        .groupBy(attribute)
        .agg(F.sum("n_titles").alias("n_titles"))
    )


def titles_by_year(star: Star) -> DataFrame:
    """Count titles by year added, sorted by year with undated titles last."""
    return count_titles_by_attribute(star, "date", "cal_year").orderBy(
        F.asc_nulls_last("cal_year")
    )


def titles_by_rating(star: Star) -> DataFrame:
    """Count titles by rating, including unrated titles, and rank the ratings by descending count."""
    counts_df = count_titles_by_attribute(star, "rating", "rating")
    return add_row_numbers(
        counts_df, [F.desc("n_titles"), F.asc_nulls_last("rating")], "place"
    )


def count_titles_by_type(star: Star) -> DataFrame:
    """Count fact rows by non-null content type, including rows with a null ID."""
    titles_df = star.denormalized("type").dropna(subset="show_type")
    return titles_df.groupBy("show_type").agg(F.count("*").alias("n_titles"))


def top_members(star: Star, bridge: str, k: int = 10) -> DataFrame:
    """Return the `k` bridge members with the most links. Ties go to the member that sorts first."""
    members_df = star.bridge(bridge).dropna(subset=bridge)
    counts_df = members_df.groupBy(bridge).agg(F.count("show_id").alias("n_titles"))
    return top_k(counts_df, [F.desc("n_titles"), bridge], k)


def bridge_stats(star: Star) -> DataFrame:
    """Count each bridge table's rows, distinct titles, and case-sensitive and case-insensitive distinct members."""

    def compute_stats(name: str) -> DataFrame:
        title_count_df = star.bridge(name).agg(
            F.count_distinct("show_id").alias("n_titles")
        )
        stats_df = union_all(
            [
                title_count_df,
                case_variant_counts(count_spellings(star.bridge(name), name)),
            ]
        )
        return stats_df.agg(
            *(
                F.max(metric).alias(metric)
                for metric in ("n_rows", "n_titles", "n_sensitive", "n_insensitive")
            )
        )

    return union_with_label(
        {name: compute_stats(name) for name in schemas.BRIDGES}, "bridge"
    )


def reconciliation_summary(star: Star, spelling_counts: Spellings) -> DataFrame:
    """Return (`metric`, `n`) control totals for the fact table and each given bridge (14 rows with all four)."""
    n_rows = F.col("n_rows")
    metric_dfs = [
        star.counted()
        .denormalized("type")
        .agg(
            total(n_rows).alias("titles"),
            total(F.when(F.col("show_type") == schemas.MOVIE, n_rows)).alias("movies"),
            total(F.when(F.col("show_type") == schemas.SERIES_TYPE, n_rows)).alias(
                "series"
            ),
            total(F.when(F.col("date_key").isNull(), n_rows)).alias("undated"),
        )
    ]
    for name in spelling_counts:
        plural = schemas.PLURALS[name]
        metric_names = {"n_rows": f"{name}_rows", "n_sensitive": plural}
        if name in schemas.ROLE_COLUMNS:
            metric_names["n_insensitive"] = f"{plural}_folded"
        metric_dfs.append(
            case_variant_counts(spelling_counts[name])
            .select(*metric_names)
            .toDF(*metric_names.values())
        )
    return union_all(df.unpivot([], None, "metric", "n") for df in metric_dfs)


def reconcile_kpi_cards(star: Star) -> DataFrame:
    """Compare each KPI card with its control total. The `difference` comes from the dashboard ignoring case."""
    audit_df = reconciliation_summary(
        star, count_bridge_spellings(star, ["director"])
    ).toDF("card", "n_audit")
    cards_df = kpi_cards(star)
    dashboard_df = cards_df.toDF(
        *(name.removeprefix("n_") for name in cards_df.columns)
    )
    comparison_df = audit_df.join(
        dashboard_df.unpivot([], None, "card", "n_dashboard"), "card"
    )
    return comparison_df.withColumn(
        "difference", F.col("n_dashboard") - F.col("n_audit")
    )
