import math
import random
import re
from collections import Counter

import pytest

from starmart.llm import queries
from starmart.llm.decontamination import (
    MatchConfig,
    build_block_index,
    drop_contaminated,
    find_benchmark_matches,
    flag_contaminated,
    join_within_radius,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_table,
    canonicalize_rows,
    with_conflicting_columns,
)


def make_benchmark_df(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def tokenize_words(text):
    return re.findall(r"[^\W_]+", text.lower())


def shingles_of(text):
    words = tokenize_words(text)
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def brute_force_max_similarities(texts, items):
    """Yield the maximum similarity over all sliding windows for each (document, benchmark item) pair."""
    item_freq = Counter(shingle for item in items for shingle in set(shingles_of(item)))
    for item_id, item in enumerate(map(shingles_of, items)):
        weights = {shingle: 1 / (1 + math.log(item_freq[shingle])) for shingle in item}
        for doc_id, shingles in enumerate(map(shingles_of, texts)):
            max_sim = 0
            for start in range(len(shingles)):
                shared = [
                    shingle
                    for shingle in shingles[start : start + len(item)]
                    if shingle in weights
                ]
                max_sim = max(
                    max_sim,
                    sum(map(weights.get, set(shared)))
                    / (sum(weights.values()) + len(item) - len(shared)),
                )
            yield (doc_id, item_id), max_sim


def test_fuzzy_matches_agree_with_brute_force(spark):
    rng = random.Random(1)
    template = "Choose the best answer to the following question:"
    items = [
        f"{template * (seed % 2)} {generate_text(seed, 20 + 13 * seed)}"
        for seed in range(10)
    ]
    texts = [template]
    for seed in range(100, 180):
        words = rng.choice(items).split()
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = ["edit"] * rng.randrange(2)
        texts.append(
            " ".join(
                [
                    generate_text(seed, rng.randrange(30)),
                    *words,
                    generate_text(-seed, rng.randrange(3) * 20),
                ]
            )
        )
    expected = {
        pair: max_sim
        for pair, max_sim in brute_force_max_similarities(texts, items)
        if max_sim >= 0.8
    }

    def collect_similarities(config):
        matches = find_benchmark_matches(
            documents(spark, texts), make_benchmark_df(spark, items), config
        ).collect()
        return {(row.key.doc_id, row.item_id): row.similarity for row in matches}

    assert 40 < len(expected) < 80
    assert collect_similarities(MatchConfig(radius=64)) == pytest.approx(expected)
    within_default_radius = collect_similarities(MatchConfig())
    assert set(within_default_radius) <= set(expected) and len(
        within_default_radius
    ) >= 0.95 * len(expected)


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(radius=3, n_blocks=4)])
def test_index_returns_each_fingerprint_within_hamming_radius_once(spark, matching):
    rng = random.Random(2)
    fingerprints = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(20)))
        for _ in range(2000)
    ]
    windows = spark.createDataFrame(
        [(1, bits - (bits >> 63 << 64)) for bits in fingerprints],
        "size int, fingerprint long",
    )
    index = build_block_index(
        spark.createDataFrame([(1, 0), (2, 0)], windows.schema), matching
    )
    actual = [
        row.fingerprint % 2**64
        for row in join_within_radius(windows, index, matching).collect()
    ]
    assert sorted(actual) == sorted(
        bits for bits in fingerprints if bits.bit_count() <= matching.radius
    )


def test_handles_edge_case_documents_and_benchmark_items(spark, many_partitions):
    item = generate_text("item", 30)
    null_id_item = generate_text("nameless", 5)
    benchmark = make_benchmark_df(
        spark,
        [
            (2, item),
            (2, item),
            (3, item),
            (None, null_id_item),
            (4, None),
            (5, ""),
            (6, "one"),
        ],
    )
    contaminated = [
        (21, f"{generate_text('long', 20_000)} {item.upper()}"),
        (30, item.replace(" ", " |\n")),
        (None, null_id_item),
    ]
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows() + contaminated + contaminated[1:2])
    )

    flags = flag_contaminated(docs, with_conflicting_columns(benchmark)).collect()
    expected = [
        (21, True, 2, 1.0, 2),
        (30, True, 2, 1.0, 2),
        (30, True, 2, 1.0, 2),
        (None, True, 1, 1.0, None),
    ]
    assert canonicalize_rows(flags) == canonicalize_rows(
        expected
        + [(doc_id, False, 0, 0.0, None) for doc_id, _ in make_edge_case_rows()]
    )
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert canonicalize_rows(
        clean_df.select("doc_id", "text").collect()
    ) == canonicalize_rows(make_edge_case_rows())


def test_empty_tables(spark):
    assert (
        flag_contaminated(
            documents(spark, []), make_benchmark_df(spark, [generate_text(1, 20)])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, [generate_text(1, 20)]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )


def test_query_flags_exactly_the_documents_containing_a_benchmark_item(
    spark, sample_dir
):
    items = [
        " ".join(tokenize_words(row["text"]))
        for row in read_sample_table(sample_dir, "benchmark")
    ]
    texts = {
        row["doc_id"]: " ".join(tokenize_words(row["text"]))
        for row in read_sample_table(sample_dir, "documents")
    }
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged = (
        queries.benchmark_contamination(spark, sample_dir)
        .filter("contaminated")
        .collect()
    )
    assert expected_ids and {row.doc_id for row in flagged} == expected_ids
