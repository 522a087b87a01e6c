"""Catalog growth metrics and forecasts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_index, month_start
from starmart.operators.joins import join_skewed
from starmart.operators.ordering import cumulative_histogram, histogram_quantile
from starmart.operators.reshape import total, union_all
from starmart.plans.insights.titles import explode_with_total, collect_title_members
from starmart.runtime.scratch import materialize
from starmart.star import Star

ROLLING_WINDOW_DAYS = 28


def daily_growth(star: Star) -> DataFrame:
    """Compute daily, rolling and cumulative counts of added titles per calendar day and content type."""
    calendar = star.dimension("date")
    dated_titles = star.denormalized("type", "date").dropna(
        subset=["show_id", "cal_date"]
    )
    additions = materialize(
        dated_titles.groupBy(
            "cal_date", F.lower("show_type").alias("show_type")
        ).count()
    )

    # From here on there is one row per day and type, so the size is bounded by the dimensions, not the fact table.
    types = additions.agg(F.collect_set(F.struct("show_type"))).scalar()
    date_spine = calendar.select("cal_date", types.alias("types")).select(
        "cal_date", F.inline("types")
    )
    daily = (
        union_all([additions, date_spine])
        .groupBy("cal_date", "show_type")
        .agg(total("count").alias("n_added"))
    )
    window = Window.partitionBy("show_type").orderBy(F.unix_date("cal_date"))
    return daily.withColumns(
        {
            f"n_last_{ROLLING_WINDOW_DAYS}_days": F.sum("n_added").over(
                window.rangeBetween(1 - ROLLING_WINDOW_DAYS, 0)
            ),
            "n_total": F.sum("n_added").over(window),
        }
    )


def calendar_pattern(star: Star) -> DataFrame:
    """Compute the day count and the total, mean and peak daily additions per month and weekday, across all years."""
    daily_counts = star.fact.groupBy("date_key").agg(F.count("show_id").alias("n"))
    days = (
        star.dimension("date").join(daily_counts, "date_key", "left").fillna({"n": 0})
    )
    return days.groupBy("cal_month", "day_of_week").agg(
        F.count("*").alias("n_days"),
        F.sum("n").alias("n_titles"),
        (F.sum("n") / F.count("*")).alias("titles_per_day"),
        F.max("n").alias("busiest_day_titles"),
    )


def genre_growth(star: Star) -> DataFrame:
    """Compute each genre's title count, share of titles and year-over-year growth per year added."""
    titles = collect_title_members(star, "genre", cal_year=F.col("cal_year"))
    counts = materialize(
        titles.withColumn("cal_year", F.explode("cal_year"))
        .withColumn("genre", explode_with_total("genre"))
        .groupBy("genre", "cal_year")
        .agg(F.count("*").alias("n_titles"))
    )
    year_totals = counts.filter("genre IS NULL").select(
        "cal_year", F.col("n_titles").alias("n_year")
    )
    prev_year_window = (
        Window.partitionBy("genre").orderBy("cal_year").rangeBetween(-1, -1)
    )
    genre_stats = join_skewed(
        counts.filter("genre IS NOT NULL"), year_totals, "cal_year"
    ).select(
        "genre",
        "cal_year",
        "n_titles",
        (F.col("n_titles") / F.col("n_year")).alias("year_share"),
        F.coalesce(F.sum("n_titles").over(prev_year_window), F.lit(0)).alias(
            "n_previous"
        ),
    )
    return genre_stats.withColumn(
        "growth", F.try_divide(F.col("n_titles") - F.col("n_previous"), "n_previous")
    )


def release_lag_stats(star: Star) -> DataFrame:
    """Summarize the lag in years between a title's release and its addition, per year added and content type."""
    lags = star.denormalized("type", "date").select(
        "cal_year",
        F.lower("show_type").alias("show_type"),
        (F.col("cal_year") - F.col("release_year")).alias("lag"),
    )
    group_cols = ["cal_year", "show_type"]
    histogram = cumulative_histogram(lags.filter("lag IS NOT NULL"), group_cols, "lag")
    return histogram.groupBy(group_cols).agg(
        F.sum("n").alias("n_titles"),
        total(F.when(F.col("lag") == 0, F.col("n"))).alias("n_same_year"),
        total(F.when(F.col("lag") < 0, F.col("n"))).alias("n_negative"),
        histogram_quantile("lag", 50).alias("median_lag"),
        histogram_quantile("lag", 90).alias("p90_lag"),
    )


def forecast_monthly_additions(star: Star, horizon: int = 12) -> DataFrame:
    """Forecast each country's additions for the `horizon` months after the date dimension ends.

    Fits a least-squares linear trend over the full date range. Centering the month index on the midpoint of
    that range reduces the fit to two sums per country, and months without additions need no zero-filled rows.
    """
    month = month_index("cal_date")
    first_month, last_month = (
        star.dimension("date").agg(F.min(month), F.max(month)).fillna(0).first()
    )
    n_months = last_month - first_month + 1
    midpoint = (first_month + last_month) / 2
    sum_of_squares = n_months * (n_months**2 - 1) / 12

    additions = collect_title_members(star, "country", month=month).withColumn(
        "month", F.explode("month")
    )
    slope = (
        F.sum(F.col("month") - midpoint) / sum_of_squares
        if sum_of_squares
        else F.lit(0.0)
    )
    trends = (
        additions.withColumn("country", F.explode("country"))
        .groupBy("country")
        .agg((F.count("*") / n_months).alias("mean"), slope.alias("slope"))
    )
    future = trends.withColumn(
        "month",
        F.explode(F.sequence(F.lit(last_month + 1), F.lit(last_month + horizon))),
    )
    forecast = F.greatest(
        F.col("mean") + F.col("slope") * (F.col("month") - midpoint), F.lit(0.0)
    )
    return future.select(
        "country",
        month_start(F.col("month")).alias("month_start"),
        "slope",
        forecast.alias("forecast"),
    )
