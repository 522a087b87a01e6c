"""Tests for the prediction models: accuracy on held-out titles and expected labels on synthetic data."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.plans.learning import queries
from starmart.plans.learning.suggestions import (
    suggest_countries,
    suggest_genres,
    suggest_ratings,
)
from starmart.schemas import CATALOG_SCHEMA
from starmart.sources.tables import read_catalog
from tests.compare import collect_sorted_rows
from tests.made_up import make_df

# (model, label column, minimum hit rate improvement over the baseline)
MODELS = [
    (suggest_ratings, "rating", 0.2),
    (suggest_genres, "listed_in", 0.3),
    (suggest_countries, "country", 0.2),
]


def parse_labels(column: str, text: str | None) -> set[str]:
    if column == "rating":
        return {text} - {None}
    return {
        re.sub(r"[\r\n]+", " ", item).strip().lower()
        for item in (text or "").split(",")
    } - {""}


@pytest.mark.parametrize(("suggest", "column", "lead"), MODELS)
def test_model_beats_baseline_without_label_leakage(
    spark, sample_dir, tmp_path, suggest, column, lead
):
    raw_df = read_catalog(spark, sample_dir)
    result = suggest(raw_df, str(tmp_path))
    hits = [
        predicted in parse_labels(column, actual)
        for _, split, actual, predicted in result.rows.collect()
        if split == "test"
    ]
    assert (result.n_test, result.hit_rate) == (
        len(hits),
        pytest.approx(sum(hits) / len(hits)),
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/scores")) == [
        (len(hits), result.hit_rate, result.baseline_hit_rate)
    ]
    assert result.hit_rate >= result.baseline_hit_rate + lead

    masked_df = raw_df.withColumn(
        column, F.when(F.col("release_year") >= 2024, "hidden").otherwise(F.col(column))
    )
    prediction_cols = [result.rows.columns[0], result.rows.columns[3]]
    masked_result = suggest(masked_df.repartition(3), f"{tmp_path}/blind")
    assert collect_sorted_rows(
        masked_result.rows.select(prediction_cols)
    ) == collect_sorted_rows(result.rows.select(prediction_cols))


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (queries.predict_rating, "rating"),
        (queries.predict_genre, "listed_in"),
        (queries.predict_country, "country"),
    ],
)
def test_every_edge_case_title_gets_label_seen_in_training(
    spark, awkward_dir, awkward_tables, query, column
):
    rows = query(spark, awkward_dir).collect()
    assert Counter(row.show_id for row in rows) == Counter(
        row[0] for row in awkward_tables["catalog_raw"]
    )
    train_labels = set().union(
        *(
            parse_labels(column, actual)
            for _, split, actual, _ in rows
            if split == "train"
        )
    )
    for _, split, actual, predicted in rows:
        assert predicted in train_labels
        assert (split == "unlabelled") == (not parse_labels(column, actual))


def test_unseen_type_falls_back_to_most_frequent_rating_or_null_if_untrained(
    spark, tmp_path
):
    titles = [
        {"show_id": "s1", "show_type": "Movie", "rating": " PG"},
        {"show_id": "s2", "show_type": "Podcast", "rating": "R", "release_year": 2024},
        {"show_id": "s3", "rating": "74 min"},
    ]
    assert collect_sorted_rows(
        suggest_ratings(make_df(spark, titles, CATALOG_SCHEMA), str(tmp_path)).rows
    ) == [
        ("s1", "train", "PG", "PG"),
        ("s2", "test", "R", "PG"),
        ("s3", "unlabelled", None, "PG"),
    ]
    untrained_result = suggest_ratings(
        make_df(spark, titles[1:], CATALOG_SCHEMA), str(tmp_path)
    )
    assert [row.predicted_rating for row in untrained_result.rows.collect()] == [
        None,
        None,
    ]
