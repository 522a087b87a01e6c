import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starmart.llm import queries
from starmart.llm.repeats.removal import remove_repeats
from starmart.llm.repeats.sampling import SamplingConfig, sampled_offsets
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_table,
    canonicalize_rows,
    with_conflicting_columns,
)


def brute_force_remove_repeats(rows, min_length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        hash(text[i : i + min_length])
        for _, text in texts
        for i in range(len(text) - min_length + 1)
    )
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - min_length + 1):
            if window_counts[hash(text[i : i + min_length])] > 1:
                removal_mask[i : i + min_length] = b"\1" * min_length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def assert_matches_brute_force(spark, rows, min_length):
    actual = remove_repeats(
        with_conflicting_columns(documents(spark, rows)), min_length
    ).collect()
    actual = [
        (
            row.doc_id,
            row.n_bytes,
            [tuple(span) for span in row.removed],
            bytes(row.kept),
        )
        for row in actual
    ]
    assert canonicalize_rows(actual) == canonicalize_rows(
        brute_force_remove_repeats(rows, min_length)
    )


def test_edge_case_rows_and_repeats_at_length_threshold(spark, many_partitions):
    passage = generate_text("passage", 400)
    periodic_text = "é日 " * 150
    injected_texts = [
        f"<{passage[:399]}>",
        f"[{passage[:399]}]",
        f"<{passage[500:900]}>",
        f"[{passage[500:900]}]",
        f"a{passage[1000:1700]}b{passage[1000:1700]}c",
        periodic_text,
        "z" * 400,
        "y" * 401,
        generate_text("halves", 200)[:300],
        generate_text("halves", 200)[300:600],
        generate_text("halves", 200),
    ]
    assert_matches_brute_force(
        spark, make_edge_case_rows() + list(enumerate(injected_texts, start=100)), 400
    )


@pytest.mark.parametrize("length", [5, 40])
def test_overlapping_substrings_match_brute_force(spark, length):
    rng = random.Random(length)
    alphabet = "ab" if length > 8 else "abcdefghijklmnop"
    source = "".join(rng.choices(alphabet, k=30_000))

    def sample_substring():
        start = rng.randrange(len(source))
        return source[start : start + rng.randrange(4 * length)]

    texts = [
        "".join(sample_substring() for _ in range(rng.randrange(4))) for _ in range(600)
    ]
    texts += [text[: rng.randrange(len(text) + 1)] for text in texts[:300]]
    assert_matches_brute_force(spark, list(enumerate(texts)), length)


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


@given(
    st.text("abc", min_size=40, max_size=40),
    st.binary(max_size=30),
    st.binary(max_size=30),
)
def test_first_sampled_offset_in_window_is_independent_of_context(
    window, prefix, suffix
):
    config = SamplingConfig(40)
    standalone_offset = sampled_offsets(window.encode(), config)[0]
    embedded_offsets = sampled_offsets(prefix + window.encode() + suffix, config) - len(
        prefix
    )
    assert embedded_offsets[np.argmax(embedded_offsets >= 0)] == standalone_offset
    assert standalone_offset + config.head <= config.window


def test_query_matches_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_table(sample_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in brute_force_remove_repeats(rows, 400)
    ]
    assert canonicalize_rows(
        queries.repeated_passages(spark, sample_dir).collect()
    ) == canonicalize_rows(expected)
