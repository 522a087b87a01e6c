import random

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from starmart.llm import queries
from starmart.llm.near_duplicates import (
    build_covering_masks,
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from starmart.runtime.scratch import Workspace
from tests.llm import corpus


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def within_hamming_radius(fingerprints, radius):
    values = np.array(fingerprints, np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= radius


def brute_force_duplicates(rows):
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_simhash(text) for _, text in rows]
    return list(
        zip(
            ids,
            fingerprints,
            corpus.compute_component_ids(ids, within_hamming_radius(fingerprints, 2)),
        )
    )


@given(st.lists(st.integers(0, 63), max_size=4))
def test_some_covering_mask_excludes_differing_bits_at_every_depth(positions):
    diff_bits, mask = sum({1 << position for position in positions}), 0
    for _ in range(3):
        mask = next(
            candidate
            for candidate in build_covering_masks(mask, len(positions))
            if not candidate & diff_bits
        )


@pytest.mark.parametrize("radius", [0, 2])
def test_splitting_oversized_buckets_preserves_connected_components(spark, radius):
    rng = random.Random(1)
    values = sorted(
        {
            sum(1 << bit for bit in rng.sample(range(0, 63, 3), rng.randrange(9)))
            for _ in range(400)
        }
    )
    with Workspace(spark, "test") as workspace:
        fingerprints_df = spark.createDataFrame(
            [(value,) for value in values], "fingerprint long"
        )
        edges = link_fingerprints(
            fingerprints_df, radius, workspace, bucket_rows=4
        ).collect()
    adjacency = np.zeros((len(values), len(values)), bool)
    for source, target in edges:
        adjacency[values.index(source), values.index(target)] = True
    assert corpus.compute_component_ids(
        values, adjacency
    ) == corpus.compute_component_ids(values, within_hamming_radius(values, radius))


def test_deduplicates_edge_case_rows_and_near_duplicates(spark, many_partitions):
    original = corpus.generate_text("copied", 3000)
    rows = corpus.make_edge_case_rows() + [
        (50, original),
        (51, original.upper()),
        (52, original + " and more"),
    ]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    expected = brute_force_duplicates(rows)
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in group_near_duplicates(docs).collect()
    ]
    assert corpus.canonicalize_rows(actual) == corpus.canonicalize_rows(expected)

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(str(row.doc_id) for row in deduplicated_df.collect()) == sorted(
        "1 4 5 6 7 8 -9 None None 20 21 21 50".split()
    )


def test_empty_table(spark):
    assert group_near_duplicates(corpus.documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in corpus.read_sample_table(sample_dir, "documents")
    ]
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in brute_force_duplicates(rows)
    ]
    assert corpus.canonicalize_rows(
        queries.simhash_duplicates(spark, sample_dir).collect()
    ) == corpus.canonicalize_rows(expected)
