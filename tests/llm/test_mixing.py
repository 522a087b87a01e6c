import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.llm import queries
from starmart.llm.mixing import MixtureConfig, mix_sources, plan_mix
from starmart.llm.presets import MIXTURE
from tests.llm.corpus import (
    make_edge_case_rows,
    read_sample_table,
    canonicalize_rows,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, source string"


def count_tokens(text):
    return len((text or "").encode().split())


def compute_target_sizes(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    uncapped_weights, targets = {name: i % 3 + 1 for i, name in enumerate(names)}, {}
    while True:
        remaining = sum(sizes.values()) - sum(targets.values())
        shares = {
            name: remaining * weight / sum(uncapped_weights.values())
            for name, weight in uncapped_weights.items()
        }
        capped = {
            name: 3 * sizes[name]
            for name, share in shares.items()
            if share > 3 * sizes[name]
        }
        if not capped:
            return targets | shares
        targets |= capped
        uncapped_weights = {
            name: weight
            for name, weight in uncapped_weights.items()
            if name not in capped
        }


def assert_valid_plan(plan, rows):
    assert canonicalize_rows(
        (row.doc_id, row.size, row.source) for row in plan
    ) == canonicalize_rows(
        (doc_id, count_tokens(text), source) for doc_id, text, source in rows
    )
    sizes = Counter()
    for row in plan:
        sizes[row.source] += row.size
    for source, target in compute_target_sizes(sizes).items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert all(
            abs(row.copies - target / max(sizes[source], 1)) < 1 for row in source_rows
        )
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max(row.size for row in source_rows) + 1e-6
        )


@pytest.fixture(scope="module")
def skewed_rows():
    rng = random.Random(1)
    sources = (
        ["hot"] * 600 + ["Z"] * 150 + ["a"] * 60 + ["é"] * 25 + [None] * 5 + ["🙂"]
    )
    rows = [
        (100 + i, "w " * rng.randrange(400), source) for i, source in enumerate(sources)
    ]
    return (
        rows + [(*row, "odd") for row in make_edge_case_rows()] + [(99, None, "blank")]
    )


def test_redistributes_excess_budget_and_meets_targets(
    spark, many_partitions, skewed_rows
):
    docs = with_conflicting_columns(spark.createDataFrame(skewed_rows, SCHEMA))
    plan = plan_mix(docs, MIXTURE).collect()
    assert_valid_plan(plan, skewed_rows)

    mixed_df = mix_sources(docs.repartition(5), MIXTURE)
    assert mixed_df.columns == docs.columns
    sampled = [(row.doc_id, count_tokens(row.text)) for row in mixed_df.collect()]
    assert canonicalize_rows(sampled) == canonicalize_rows(
        (row.doc_id, row.size) for row in plan for _ in range(row.copies)
    )


def test_respects_source_weights_budget_and_seed(spark):
    docs = spark.createDataFrame(
        [(i, "one two", "ab"[i % 2]) for i in range(200)], SCHEMA
    )
    configs = [
        MixtureConfig(lambda name, _: F.when(name == "a", 1), budget=0.2, seed=seed)
        for seed in (1, 2)
    ]
    results = [mix_sources(docs, config).collect() for config in configs]
    assert all(Counter(row.source for row in rows) == {"a": 40} for rows in results)
    assert set(results[0]) != set(results[1])


def test_empty_table(spark):
    assert plan_mix(spark.createDataFrame([], SCHEMA), MIXTURE).collect() == []


def test_query_returns_valid_plan(spark, sample_dir):
    plan = queries.source_mix(spark, sample_dir).collect()
    assert_valid_plan(
        plan,
        [
            (row["doc_id"], row["text"], row["source"])
            for row in read_sample_table(sample_dir, "documents")
        ],
    )
    assert all(row.taken == row.size * row.copies <= 3 * row.size for row in plan)
