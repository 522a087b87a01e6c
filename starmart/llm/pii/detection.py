"""Detect and redact PII in documents. Each text is tagged independently, so no shuffle is needed."""

from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.core.rows import per_text, temp_column_name
from starmart.llm.pii.crf import Tagger, fit_tagger
from starmart.llm.pii.examples import generate_synthetic_examples
from starmart.llm.pii.patterns import find_pattern_matches
from starmart.llm.pii.tokens import Tokens

# (kind, start, exclusive end, whether it was matched by a regex pattern)
Span = tuple[str, int, int, bool]

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
ARROW_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_pattern": pa.bool_(),
    }
)
N_DEFAULT_EXAMPLES = 1500


@cache
def default_tagger() -> Tagger:
    """Return a tagger for names, secrets, account numbers and local phone numbers, trained on synthetic data."""
    return fit_tagger(generate_synthetic_examples(N_DEFAULT_EXAMPLES))


def train_tagger(annotated_df: DataFrame, max_examples: int = 2000) -> Tagger:
    """Train a tagger for custom PII kinds on at most `max_examples` texts, sampled by hash.

    Each row has a `text` and its `spans` (`kind`, `start`, `end`, in code points). Null `spans` means no PII.
    """
    sample_df = (
        annotated_df.filter("text IS NOT NULL")
        .orderBy(F.xxhash64("text"))
        .limit(max_examples)
    )
    examples = []
    for text, spans in sample_df.select("text", "spans").collect():
        byte_spans = [
            (span.kind, *(len(text[:pos].encode()) for pos in (span.start, span.end)))
            for span in spans or []
        ]
        examples.append((text.encode(), byte_spans))
    return fit_tagger(examples)


def detect_pii(tagger: Tagger | None = None) -> Column:
    """Return the PII spans in `text` with code point offsets, sorted by start and then in `patterns.KINDS` order.

    All pattern matches are kept, and matches of different kinds may overlap. The tagger only adds spans that
    do not overlap a pattern match. Null or empty texts have no spans.
    """
    return per_text(
        partial(_find_code_point_spans, tagger or default_tagger()), SPANS_SCHEMA
    )


def redact(
    docs: DataFrame, tagger: Tagger | None = None, length_column: str | None = None
) -> DataFrame:
    """Replace PII in `text` with a placeholder for its kind, such as `[EMAIL]`. Overlapping spans are merged.

    Rows without PII, including null texts, are unchanged. For redacted rows, `length_column` is updated
    to the new character count.
    """
    redacted_col = temp_column_name()
    updates = {"text": F.coalesce(redacted_col, "text")}
    if length_column:
        updates[length_column] = F.coalesce(F.length(redacted_col), length_column)
    redacted_df = docs.withColumn(
        redacted_col,
        per_text(partial(_redact_texts, tagger or default_tagger()), "binary").cast(
            "string"
        ),
    )
    return redacted_df.withColumns(updates).drop(redacted_col)


def find_spans(tagger: Tagger, texts: list[bytes]) -> list[list[Span]]:
    """Return the PII spans of each text, with byte offsets."""
    tokens = Tokens(texts)
    labels = tagger.label(tokens)
    spans_by_text = [
        [(*match, True) for match in find_pattern_matches(text)] for text in texts
    ]
    for text_idx, spans in enumerate(spans_by_text):
        for _, start, end, _ in spans:
            labels[tokens.overlapping(text_idx, start, end)] = 0

    tagged = np.flatnonzero(labels)
    starts = tokens.starts[tagged]
    ends = tokens.ends[tagged]
    one_space_apart = (starts[1:] == ends[:-1] + 1) & (
        np.frombuffer(tokens.data, np.uint8)[ends[:-1]] == ord(" ")
    )
    is_continuation = np.append(
        False, one_space_apart & (np.diff(labels[tagged]) == 0)
    )[: len(tagged)]
    for run_start, run_end in pairwise(
        [*np.flatnonzero(~is_continuation), len(tagged)]
    ):
        text_idx = tokens.text[tagged[run_start]]
        start = starts[run_start] - tokens.offsets[text_idx]
        end = ends[run_end - 1] - tokens.offsets[text_idx]
        spans_by_text[text_idx].append(
            (tagger.kinds[labels[tagged[run_start]] - 1], int(start), int(end), False)
        )
    return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_text]


def _find_code_point_spans(tagger: Tagger, texts: list[bytes]) -> pa.Array:
    spans_by_text = find_spans(tagger, texts)
    for text, spans in zip(texts, spans_by_text):
        if spans and not text.isascii():
            char_offsets = np.append(
                0, np.cumsum(np.frombuffer(text, np.uint8) >> 6 != 0b10)
            )
            spans[:] = [
                (kind, char_offsets[start], char_offsets[end], by_pattern)
                for kind, start, end, by_pattern in spans
            ]
    return pa.array(spans_by_text, pa.list_(ARROW_SPAN_TYPE))


def _redact_texts(tagger: Tagger, texts: list[bytes]) -> pa.Array:
    redacted = []
    for text, spans in zip(texts, find_spans(tagger, texts)):
        parts, cursor = [], 0
        for kind, start, end, _ in spans:
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]".encode()]
            cursor = max(cursor, end)
        redacted.append(b"".join([*parts, text[cursor:]]) if spans else None)
    return pa.array(redacted, pa.binary())
