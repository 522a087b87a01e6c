"""All names, addresses, numbers and secrets in this file are synthetic test data."""

import hashlib
import itertools
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import queries
from starmart.llm.pii.crf import BeliefPropagation, FactorGraph, Tagger
from starmart.llm.pii.detection import (
    default_tagger,
    find_spans,
    detect_pii,
    redact,
    train_tagger,
)
from starmart.llm.pii.examples import generate_synthetic_examples
from starmart.llm.pii.patterns import find_pattern_matches
from starmart.llm.pii.tokens import Tokens, feature_cardinalities
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_table,
    canonicalize_rows,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"a@.-+ (0",
    "a@b.c",
    "1.2.3",
    "255",
    "256",
    "0004",
    "4111111111111111",
    "+1555123456",
]


def find_reference_matches(text):
    def extract_digits(match):
        return [int(char) for char in match if char in "0123456789"]

    def is_luhn_valid(match):
        doubled = [
            digit * 2 if i % 2 else digit
            for i, digit in enumerate(extract_digits(match)[::-1])
        ]
        return sum(value - 9 if value > 9 else value for value in doubled) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 14 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(match),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    }
    candidates = (
        (kind, is_valid, match)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span())
        for kind, is_valid, match in candidates
        if is_valid(match[0])
    ]


def extract_tagged_spans(text, tagger=None):
    (spans,) = find_spans(tagger or default_tagger(), [text.encode()])
    return [(kind, text.encode()[start:end].decode()) for kind, start, end, _ in spans]


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS)))
def test_patterns_match_reference_regexes(fragments):
    assert find_pattern_matches("".join(fragments).encode()) == find_reference_matches(
        "".join(fragments)
    )


def test_patterns_handle_long_repetitive_input():
    assert (
        find_pattern_matches(
            b"1" * 300_000 + b".2.3.4 " + b"a" * 300_000 + b"@" + b" @a.b" * 50_000
        )
        == []
    )


@pytest.mark.parametrize(
    ("text", "error"), [(b"a b c d e", 0.01), (b"Abc b c Abc e ABC", 0.05)]
)
def test_belief_propagation_approximates_exact_inference(text, error):
    rng = np.random.default_rng(1)
    vocabulary = np.zeros(0, np.uint64)
    feature_weights = [
        rng.normal(scale=0.3, size=(3, size))
        for size in feature_cardinalities(vocabulary)
    ]
    tagger = Tagger(
        ["x", "y"], vocabulary, feature_weights, *rng.normal(size=(2, 3, 3))
    )
    graph = FactorGraph(Tokens([text]), vocabulary)
    scores = sum(
        weights[:, values] for weights, values in zip(feature_weights, graph.features)
    )
    exact = np.zeros_like(scores)
    positions = np.arange(scores.shape[1])
    for labels in map(np.array, itertools.product(range(3), repeat=len(positions))):
        chain_score = tagger.chain_weights[labels[:-1], labels[1:]].sum()
        skip_score = tagger.skip_weights[
            labels[graph.firsts], labels[graph.laters]
        ].sum()
        exact[labels, positions] += np.exp(
            scores[labels, positions].sum() + chain_score + skip_score
        )
    beliefs = BeliefPropagation(tagger, graph)
    assert beliefs.nodes == pytest.approx(exact / exact.sum(axis=0), abs=error)
    assert beliefs.expectations()[0] == pytest.approx(
        np.log(exact[:, 0].sum()), abs=error
    )


def test_context_cue_propagates_to_distant_mentions_only_within_document():
    text_without_cue = f"{generate_text(1, 200)} but Quorvane said no."
    assert extract_tagged_spans(text_without_cue) == []
    assert (
        extract_tagged_spans(f"We met Dr. Quorvane there. {text_without_cue}")
        == [("name", "Quorvane")] * 2
    )
    assert (
        find_spans(
            default_tagger(), [b"We met Dr. Quorvane there.", text_without_cue.encode()]
        )[1]
        == []
    )


def test_detects_entity_types_not_covered_by_patterns():
    text = 'my name is Zoë Ümlauter and token = "0123456789abcdef0123456789abcdef" so call 555-010-9999 in 2024'
    expected = [
        ("name", "Zoë Ümlauter"),
        ("secret", "0123456789abcdef" * 2),
        ("local_phone", "555-010-9999"),
    ]
    assert extract_tagged_spans(text) == expected
    assert (
        extract_tagged_spans(
            "Licensed under the Apache License, Version 2.0. See page 12 of the Annual Report 2019."
        )
        == []
    )


def test_precision_and_recall_on_unseen_examples():
    examples = generate_synthetic_examples(400, seed=99)
    predicted_spans = find_spans(default_tagger(), [text for text, _ in examples])

    def covered_offsets(spans_per_text):
        return {
            (i, offset)
            for i, spans in enumerate(spans_per_text)
            for span in spans
            for offset in range(span[1], span[2])
        }

    true_offsets = covered_offsets(spans for _, spans in examples)
    tagger_offsets = covered_offsets(
        [span for span in spans if not span[3]] for spans in predicted_spans
    )
    assert len(true_offsets & covered_offsets(predicted_spans)) > 0.93 * len(
        true_offsets
    ) and len(true_offsets & tagger_offsets) > 0.93 * len(tagger_offsets)


def test_redact_preserves_edge_case_rows_and_merges_overlapping_spans(spark):
    pii_row = (30, "🙂é a.b@1.2.3.4 or +1 (555) 010-9999.")
    docs = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), pii_row]).selectExpr(
            "*", "-1L AS n_chars"
        )
    )
    spans = (
        docs.select("doc_id", detect_pii().alias("found"))
        .filter("size(found) > 0")
        .collect()
    )
    assert spans == [
        (30, [("email", 3, 14, True), ("ip", 7, 14, True), ("phone", 18, 35, True)])
    ]

    redacted_df = redact(docs, length_column="n_chars")
    expected = [(*row, -1) for row in make_edge_case_rows()] + [
        (30, "🙂é [EMAIL] or [PHONE].", 22)
    ]
    assert redacted_df.dtypes == docs.dtypes
    assert canonicalize_rows(
        redacted_df.select("doc_id", "text", "n_chars").collect()
    ) == canonicalize_rows(expected)
    assert redact(documents(spark, [])).collect() == []
    assert redact(documents(spark, [None])).collect() == [(0, None)]


def test_tagger_learns_new_entity_type_from_annotations(spark):
    rows = [
        (f"é badge B{seed}x {generate_text(seed, 20)}", [("badge", 8, 13)])
        for seed in range(100, 160)
    ] + [(None, None)]
    schema = "text string, spans array<struct<kind string, start int, end int>>"
    tagger = train_tagger(spark.createDataFrame(rows, schema))
    assert extract_tagged_spans("her badge B777x was lost", tagger) == [
        ("badge", "B777x")
    ]


def test_query_keeps_all_pattern_matches_and_ignores_plain_words(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_table(sample_dir, "documents")
    }
    rows = queries.personal_data_spans(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    tagger_entities = []
    for row in rows:
        matches = sorted(
            find_reference_matches(texts[row.doc_id]), key=lambda match: match[1]
        )
        pattern_spans = [":".join(map(str, match)) for match in matches]
        kinds = [kind for kind, _, _ in matches]
        assert row[1:5] == tuple(map(kinds.count, ("email", "ip", "card", "phone")))
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
        )
        spans = row.spans.split(",") if row.spans else []
        assert [span for span in spans if span in pattern_spans] == pattern_spans
        tagger_entities += [
            texts[row.doc_id][slice(*map(int, span.split(":")[1:]))]
            for span in spans
            if span not in pattern_spans
        ]
    assert tagger_entities and all(
        re.search("[0-9]", entity) for entity in tagger_entities
    )
