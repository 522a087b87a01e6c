"""Predict a listing's rating, genre or country using models trained on labelled listings.

Listings released in or after `TEST_FROM_YEAR` form the test set, so the reported hit rate is measured on titles
newer than any in the training set. Each job writes `suggestions` and `scores` to its target folder.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import distinct_items, null_if_missing, strip, tidy, words
from starmart.operators import voting
from starmart.plans.cleaning.rules import rating_is_duration
from starmart.runtime.output import write_and_reload
from starmart.runtime.scratch import Workspace

log = logging.getLogger(__name__)

TEST_FROM_YEAR = 2024

# Most words are uninformative, so text features need higher thresholds than people, who mostly have 1-2 credits.
TEXT_MODEL_PARAMS = {"smoothing": 10.0, "min_evidence": 3.0}
PEOPLE_MODEL_PARAMS = {"smoothing": 1.0, "min_evidence": 0.25}


@dataclass(frozen=True)
class SuggestionResult:
    """Predictions for all listings, with test-set hit rates for the model and a most-frequent-label baseline."""

    rows: DataFrame
    n_test: int
    hit_rate: float | None
    baseline_hit_rate: float | None


def suggest_ratings(raw: DataFrame, target: str) -> SuggestionResult:
    """Predict age ratings from type, title, genres and description."""
    known_rating = F.when(~rating_is_duration(), null_if_missing(strip("rating")))
    examples = raw.withColumn("known_rating", known_rating).select(
        "show_id",
        "release_year",
        "known_rating",
        _content_type().alias("stratum"),
        F.concat(_text_tokens(), _prefixed_items("listed_in")).alias("features"),
        F.array_compact(F.array("known_rating")).alias("labels"),
    )
    return _predict_and_evaluate(
        examples, "known_rating", "predicted_rating", TEXT_MODEL_PARAMS, target
    )


def suggest_genres(raw: DataFrame, target: str) -> SuggestionResult:
    """Predict genres from type, title and description."""
    examples = raw.select(
        "show_id",
        "release_year",
        "listed_in",
        _content_type().alias("stratum"),
        _text_tokens().alias("features"),
        _items_or_empty("listed_in").alias("labels"),
    )
    return _predict_and_evaluate(
        examples, "listed_in", "predicted_genre", TEXT_MODEL_PARAMS, target
    )


def suggest_countries(raw: DataFrame, target: str) -> SuggestionResult:
    """Predict countries from directors and cast."""
    examples = raw.select(
        "show_id",
        "release_year",
        "country",
        F.lit("all").alias("stratum"),
        _items_or_empty(F.concat_ws(",", "director", "cast_list")).alias("features"),
        _items_or_empty("country").alias("labels"),
    )
    return _predict_and_evaluate(
        examples, "country", "predicted_country", PEOPLE_MODEL_PARAMS, target
    )


def _content_type() -> Column:
    return F.coalesce(F.lower(tidy("show_type")), F.lit(""))


def _text_tokens() -> Column:
    return words(F.concat_ws(" ", "title", "description"))


def _items_or_empty(column: Column | str) -> Column:
    return F.coalesce(distinct_items(column), F.array())


def _prefixed_items(column: str) -> Column:
    return F.transform(
        _items_or_empty(column), lambda item: F.concat(F.lit(f"{column}:"), item)
    )


def _predict_and_evaluate(
    examples: DataFrame,
    label_col: str,
    prediction_col: str,
    model_params: dict[str, float],
    target: str,
) -> SuggestionResult:
    split_name = (
        F.when(F.size("labels") == 0, "unlabelled")
        .when(F.col("release_year") >= TEST_FROM_YEAR, "test")
        .otherwise("train")
    )
    with Workspace(examples.sparkSession, "learning") as workspace:
        dataset = workspace.save(
            examples.withColumns(
                {"split_name": split_name, "row_id": F.monotonically_increasing_id()}
            )
        )
        model = voting.train(dataset.filter("split_name = 'train'"), **model_params)
        predictions = model.predict(dataset, "row_id").select(
            "show_id",
            "split_name",
            label_col,
            F.col("prediction").alias(prediction_col),
            F.array_contains("labels", F.col("prediction")).alias("is_hit"),
            F.array_contains("labels", F.col("baseline")).alias("is_baseline_hit"),
        )
        saved_predictions = write_and_reload(predictions, target, "suggestions")

    test_metrics = saved_predictions.filter("split_name = 'test'").agg(
        F.count("*").alias("n_test"),
        F.avg(F.col("is_hit").cast("double")).alias("hit_rate"),
        F.avg(F.col("is_baseline_hit").cast("double")).alias("baseline_hit_rate"),
    )
    scores = write_and_reload(test_metrics, target, "scores").first()
    log.info(
        "%s on %d held-out listings: hit rate %s, baseline %s", prediction_col, *scores
    )
    return SuggestionResult(
        saved_predictions.drop("is_hit", "is_baseline_hit"), *scores
    )
