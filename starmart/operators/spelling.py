"""Finding values that are spelt in several ways."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import join_skewed
from starmart.operators.ordering import top_k
from starmart.operators.reshape import total


def count_spellings(table: DataFrame, column: str) -> DataFrame:
    """Each distinct `spelling`, null included, with its `n_rows` and its lower-case form `folded`."""
    counted = table.groupBy(F.col(column).alias("spelling")).agg(
        F.count("*").alias("n_rows")
    )
    return counted.withColumn("folded", F.lower("spelling"))


def case_variant_counts(spelt: DataFrame) -> DataFrame:
    """One row from `spellings`: all rows, and the distinct values with and without regard to case."""
    return spelt.agg(
        total("n_rows").alias("n_rows"),
        F.count("spelling").alias("n_sensitive"),
        F.count_distinct("folded").alias("n_insensitive"),
    )


def find_case_variants(spelt: DataFrame, limit: int) -> DataFrame:
    """The first `spellings`, by folded form and then spelling, that collide once case is ignored."""
    variants = spelt.withColumn("n", F.count("*").over(Window.partitionBy("folded")))
    return top_k(
        variants.filter("n > 1").select("folded", "spelling"),
        ["folded", "spelling"],
        limit,
    )


def build_spelling_corrections(spelt: DataFrame) -> DataFrame:
    """The `spellings` that have a more frequent case variant, with that `canonical` one.

    Of equally frequent variants the smallest is canonical.
    """
    by_frequency = Window.partitionBy("folded").orderBy(F.desc("n_rows"), "spelling")
    ranked = spelt.withColumn("canonical", F.first("spelling").over(by_frequency))
    return ranked.filter(F.col("spelling") != F.col("canonical")).select(
        "spelling", "canonical", "n_rows"
    )


def correct_spellings(
    table: DataFrame, column: str, corrections: DataFrame
) -> DataFrame:
    """Apply `spelling_corrections` to the column. Every row stays."""
    mapping = corrections.select(F.col("spelling").alias(column), "canonical")
    joined = join_skewed(table, mapping, column, "left")
    return joined.withColumn(column, F.coalesce("canonical", column)).select(
        table.columns
    )


def find_one_edit_pairs(values: DataFrame, column: str) -> DataFrame:
    """All pairs of rows whose distinct texts differ by one inserted, deleted or replaced code point.

    The result has the input's columns twice, suffixed `_a` for the smaller text and `_b` for the larger.

    Two texts that are one edit apart become equal when each loses at most one character. Texts meet on a
    hash of what remains, so a text meets only near neighbours, however common its first name or surname.
    """
    values = values.withColumn("_id", F.xxhash64(column))
    text, place = F.col(column), F.col("place")
    places = values.select(
        "_id",
        column,
        F.explode(F.sequence(F.lit(1), F.length(text) + 1)).alias("place"),
    )
    # The place after the end stands for the whole text. In a run of equal characters, one place will do.
    ends_run = (place > F.length(text)) | (
        F.substring(text, place, 1) != F.substring(text, place + 1, 1)
    )
    remainders = places.filter(ends_run).select(
        F.xxhash64(F.overlay(text, F.lit(""), place, 1)), "_id"
    )

    # The size of an exploded table is underestimated, so a broadcast has to be ruled out.
    met = remainders.toDF("rest", "_id_a").join(
        remainders.toDF("rest", "_id_b").hint("merge"), "rest"
    )
    pairs = met.filter("_id_a != _id_b").select("_id_a", "_id_b").distinct()
    for suffix in ("_a", "_b"):
        pairs = pairs.join(
            values.toDF(*(name + suffix for name in values.columns)), f"_id{suffix}"
        )
    text_a = F.col(f"{column}_a")
    text_b = F.col(f"{column}_b")
    return pairs.filter(
        (text_a < text_b) & (F.levenshtein(text_a, text_b, 1) == 1)
    ).drop("_id_a", "_id_b")
