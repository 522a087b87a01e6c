"""Statistics on running times and season counts, parsed from the catalog's duration text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.durations import minutes, seasons
from starmart.functions.text import distinct_items
from starmart.operators.ordering import cumulative_histogram, histogram_median
from starmart.plans.cleaning.rules import raw_duration_text

# At this accuracy, the quantile sketch's rank error is at most 0.1% of the rows.
QUANTILE_ACCURACY = 1000


def compute_duration_stats(raw: DataFrame) -> DataFrame:
    """Compute exact duration statistics per unit and release year."""
    durations = raw.select("release_year", raw_duration_text().alias("text")).select(
        "release_year",
        minutes("text").alias("minutes"),
        seasons("text").alias("seasons"),
    )
    unit = F.when(F.isnotnull("minutes"), "minutes").when(
        F.isnotnull("seasons"), "seasons"
    )
    durations = durations.withColumns(
        {
            "unit": unit.otherwise("unreadable"),
            "length": F.coalesce("minutes", "seasons"),
        }
    )
    group_cols = ["unit", "release_year"]
    histogram = cumulative_histogram(durations, group_cols, "length")
    return histogram.groupBy(group_cols).agg(
        F.sum("n").alias("n_titles"),
        F.min("length").alias("shortest"),
        F.max("length").alias("longest"),
        (F.sum(F.col("length") * F.col("n")) / F.sum("n")).alias("mean_length"),
        histogram_median("length").alias("median_length"),
    )


def running_time_quantiles(
    raw: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Compute approximate running time percentiles per genre."""
    running_times = raw.select(
        "listed_in", minutes(raw_duration_text()).alias("minutes")
    ).dropna()
    probabilities = [percentile / 100 for percentile in percentiles]
    genre_stats = (
        running_times.select(
            F.explode(distinct_items("listed_in")).alias("genre"), "minutes"
        )
        .groupBy("genre")
        .agg(
            F.count("*").alias("n_titles"),
            F.percentile_approx("minutes", probabilities, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    percentile_map = F.map_from_arrays(
        F.lit(list(percentiles)).cast("array<long>"), "quantiles"
    )
    exploded = genre_stats.select(
        "genre", "n_titles", F.explode(percentile_map).alias("pct", "approx_minutes")
    )
    return exploded.select("genre", "pct", "n_titles", "approx_minutes")
