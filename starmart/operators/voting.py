"""A voting classifier for rows with a set of features, such as words or names, and one or more labels.

A label's score is its base rate plus, for each feature of the row, the amount by which that feature
raised the label's rate in training. Unlike an MLlib model, this one is stored as a DataFrame, so it
scales to one feature per person in the catalogue without feature hashing and its collisions.

Training examples have a `stratum`, within which all rates are computed, and arrays of distinct,
non-empty `features` and `labels`.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import join_skewed
from starmart.runtime.parallel import estimate_num_partitions
from starmart.runtime.scratch import Workspace, materialize

# Wildcard for "any feature" and "any label" in the counts.
ANY = ""

# Scores are fixed-point integers (millionths), so predictions do not depend on summation order.
UNIT = 1_000_000

# Limits partition size, since a task holds a count or a score for every feature and label of its examples.
EXAMPLES_PER_TASK = 50_000


@dataclass(frozen=True)
class VotingModel:
    """A fitted model: `votes` per stratum, feature and label, and each stratum's most frequent label in `defaults`."""

    votes: DataFrame
    defaults: DataFrame

    def predict(self, rows: DataFrame, row_id: str) -> DataFrame:
        """Add the top-scoring label as `prediction` and the stratum's most frequent label as `baseline`."""
        features_df = rows.select(
            row_id, "stratum", F.explode("features").alias("feature")
        )
        feature_votes_df = join_skewed(
            features_df, self.votes, ["stratum", "feature"]
        ).select(row_id, "label", "base", "vote")
        # The default label is a candidate for every row. As a key in the join above, it would skew all rows into one task.
        default_labels_df = self.defaults.select(
            "stratum",
            "label",
            _to_fixed_point("rate").alias("base"),
            F.lit(0).alias("vote"),
        )
        default_votes_df = join_skewed(
            rows.select(row_id, "stratum"), default_labels_df, "stratum"
        ).select(feature_votes_df.columns)
        scores_df = (
            feature_votes_df.union(default_votes_df)
            .repartition(estimate_num_partitions(rows, EXAMPLES_PER_TASK), row_id)
            .groupBy(row_id, "label")
            .agg((F.max("base") + F.sum("vote")).alias("score"))
        )
        predictions_df = scores_df.groupBy(row_id).agg(
            _argmax_label("score").alias("prediction")
        )
        baselines_df = self.defaults.select("stratum", F.col("label").alias("baseline"))
        unseen_stratum_label = self.defaults.agg(_argmax_label("n")).scalar()
        return join_skewed(
            rows.join(predictions_df, row_id, "left"), baselines_df, "stratum", "left"
        ).withColumns(
            {
                name: F.coalesce(name, unseen_stratum_label)
                for name in ("prediction", "baseline")
            }
        )


def train(
    examples_df: DataFrame,
    smoothing: float,
    min_evidence: float,
    min_gain: float = 0.01,
) -> VotingModel:
    """Fit the model from feature-label co-occurrence counts, computed in a single pass.

    A feature's effect is shrunk as if it had been seen on `smoothing` more rows without any effect, and
    is kept only if it exceeds chance by `min_evidence` standard deviations. It must also raise its label's
    probability by `min_gain`, which limits the number of labels that a very common feature votes for.
    """
    counts_df = (
        examples_df.repartition(
            estimate_num_partitions(examples_df, EXAMPLES_PER_TASK),
            F.monotonically_increasing_id(),
        )
        .select(
            "stratum", "labels", _explode_with_wildcard("features").alias("feature")
        )
        .withColumn("label", _explode_with_wildcard("labels"))
        .groupBy("stratum", "feature", "label")
        .agg(F.count("*").alias("n"))
    )
    with Workspace(examples_df.sparkSession, "training") as workspace:
        return _fit(workspace.save(counts_df), smoothing, min_evidence, min_gain)


def _fit(
    counts_df: DataFrame, smoothing: float, min_evidence: float, min_gain: float
) -> VotingModel:
    totals_df = counts_df.filter(F.col("label") == ANY).select(
        "stratum", "feature", F.col("n").alias("n_rows")
    )
    observed_df = join_skewed(
        counts_df.filter(F.col("label") != ANY), totals_df, ["stratum", "feature"]
    )

    base_rate = F.col("n") / (F.col("n_rows") + 1)
    base_rates_df = materialize(
        observed_df.filter(F.col("feature") == ANY).select(
            "stratum", "label", "n", base_rate.alias("rate")
        )
    )
    defaults_df = base_rates_df.groupBy("stratum").agg(
        _argmax_label("n").alias("label"),
        F.max("n").alias("n"),
        F.max("rate").alias("rate"),
    )

    expected_count = F.col("n_rows") * F.col("rate")
    residual = F.col("n") - expected_count
    effects_df = (
        join_skewed(
            observed_df.filter(F.col("feature") != ANY),
            base_rates_df.drop("n"),
            ["stratum", "label"],
        )
        .filter(
            residual > min_evidence * F.sqrt(expected_count * (1 - F.col("rate")) + 1)
        )
        .withColumn("gain", residual / (F.col("n_rows") + smoothing))
        .filter(F.col("gain") >= min_gain)
        .select("stratum", "feature", "label", "rate", "gain")
    )
    votes_df = effects_df.select(
        "stratum",
        "feature",
        "label",
        _to_fixed_point("rate").alias("base"),
        _to_fixed_point("gain").alias("vote"),
    )
    return VotingModel(materialize(votes_df), defaults_df)


def _to_fixed_point(column: str) -> Column:
    return (UNIT * F.col(column)).cast("long")


def _explode_with_wildcard(array_column: str) -> Column:
    return F.explode(F.array_append(array_column, ANY))


def _argmax_label(score: str) -> Column:
    """Return the label with the highest score. Ties go to the label that sorts first."""
    return F.min(F.struct(-F.col(score), "label"))["label"]
