"""Mix sources to target weights using systematic sampling.

Within each source, every document gets an interval of the cumulative sum of expected copies. The intervals are
shifted by a single random offset, and a document is sampled once for every integer in its interval. Its copy
count is therefore its expected count rounded up or down. Because documents are sorted by size, a source deviates
from its target by no more than its largest document.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.core.rows import (
    deduplicate_by_key,
    serialize_non_text_columns,
    stepwise,
    temp_column_name,
)
from starmart.operators.joins import join_skewed
from starmart.operators.ordering import add_row_numbers
from starmart.runtime.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixtureConfig:
    """Target composition of a data mixture.

    `weight` computes a source's weight from its name and its zero-based index in code-point order, nulls last;
    a null or negative weight is treated as 0. A total of `budget` times the corpus word count is allocated to
    the sources by weight. Each target is capped at `max_copies` times the source size, and the excess is
    redistributed to the other sources, again by weight.
    """

    weight: Callable[[Column, Column], Column]
    budget: float = 1.0
    max_copies: int = 3
    seed: int = 0


def plan_mix(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return each row's `doc_id`, `source`, `size` and `copies`, with its source's `source_size` and `target`.

    Sizes are word counts, split on ASCII whitespace. A null source is treated like any other. Texts without words
    are sampled at their source's rate; a source without words has a target of 0 and contributes no rows. The plan
    depends only on the rows and the seed, not on row order or partitioning. `key` identifies the whole row.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    by_source = F.col("source").asc_nulls_last()
    with stepwise(docs.sparkSession, "mix") as workspace:
        sizes = workspace.save(
            docs.select(
                "doc_id",
                "source",
                size.alias("size"),
                _whole_row_key(docs).alias("key"),
            )
        )
        # Range partitioning spreads even the largest source across many tasks.
        numbered = add_row_numbers(
            sizes,
            [by_source, "size", F.xxhash64("key", F.lit(mixture.seed))],
            "row",
            first=0,
        )
        totals = numbered.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.min("row").alias("first_row")
        )
        sources = materialize(
            _with_sampling_rates(
                add_row_numbers(totals, [by_source], "place", first=0), mixture
            )
        )

    # All documents in a source have the same rate, so the prefix sum reduces to a product. The integer part of the
    # rate does not depend on position; excluding it from the sum prevents rounding errors from adding a copy.
    base_copies = F.floor("rate")
    offset = F.shiftrightunsigned(F.xxhash64(F.lit(mixture.seed), "source"), 11) / 2**53

    def count_extra_copies(n_documents: Column) -> Column:
        return F.floor(offset + n_documents * (F.col("rate") - base_copies))

    row_index = F.col("row") - F.col("first_row")
    copies = base_copies + F.least(
        count_extra_copies(row_index + 1) - count_extra_copies(row_index), F.lit(1)
    )
    plan = join_skewed(numbered, sources, "source", match_nulls=True)
    return plan.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        "key",
    )


def mix_sources(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Repeat each row by its copy count from `plan_mix`. The counts of duplicate rows are summed."""
    key_col = temp_column_name()
    copies_col = temp_column_name()
    plan = plan_mix(docs, mixture).filter("copies > 0")
    copy_counts = plan.groupBy(F.col("key").alias(key_col)).agg(
        F.sum("copies").alias(copies_col)
    )
    sampled = deduplicate_by_key(
        docs.withColumn(key_col, _whole_row_key(docs)), key_col
    ).join(copy_counts, key_col)
    return sampled.withColumn(
        copies_col, F.explode(F.sequence(F.lit(1), copies_col))
    ).drop(key_col, copies_col)


def _whole_row_key(docs: DataFrame) -> Column:
    return F.struct(
        F.col("doc_id"),
        F.xxhash64("text", serialize_non_text_columns(docs)).alias("digest"),
    )


def _with_sampling_rates(sources: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Add each source's `target` size and sampling `rate`.

    Uses water-filling: the words per unit of weight are increased until no further source reaches its cap. Only
    aggregates are collected to the driver.
    """
    weight = F.greatest(
        mixture.weight(F.col("source"), F.col("place")).cast("double"), F.lit(0.0)
    )
    cap = (F.col("source_size") * mixture.max_copies).cast("double")
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        at_cap = cap <= weight * words_per_weight
        aggs = (
            F.sum("source_size"),
            F.sum(F.when(at_cap, cap)),
            F.sum(F.when(~at_cap, weight)),
            F.count_if(at_cap),
        )
        total_words, capped_words, uncapped_weight, n_capped = (
            value or 0 for value in sources.agg(*aggs).first()
        )
        if n_capped <= prev_n_capped or not uncapped_weight:
            break
        words_per_weight = (
            total_words * mixture.budget - capped_words
        ) / uncapped_weight
        prev_n_capped = n_capped
    target = F.least(weight * words_per_weight, cap)
    return sources.withColumns(
        {
            "target": target,
            "rate": F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0)),
        }
    )
