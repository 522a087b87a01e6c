"""Small synthetic corpora and helpers for the tests."""

import random

import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = [
    "key",
    "score",
    "size",
    "start",
    "position",
    "fingerprint",
    "spans",
    "copies",
    "_key_hash",
    "a.b",
]


def generate_text(seed, n_words, vocabulary=3000):
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfglmnprtv" for vowel in "aeiou"]
    words = []
    for i in range(n_words):
        rank = int(vocabulary ** rng.random())
        word = "".join(
            random.Random(rank).choices(syllables, k=1 + len(str(rank)) * 2 // 3)
        )
        words.append(word.capitalize() if i % 11 == 0 else word + "." * (i % 11 == 10))
    return " ".join(words)


def documents(spark, texts):
    """Create a documents DataFrame from (id, text) pairs, or from plain texts with IDs assigned by position."""
    rows = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def make_edge_case_rows():
    """Return (id, text) pairs covering nulls, empty and very long texts, duplicate rows and duplicate IDs."""
    duplicate_row = (20, generate_text("repeated", 120))
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "one"),
        (5, "Two WORDS"),
        (6, "ÉCOLE école İ   no break \x1c \x00 日本語 🙂"),
        (7, generate_text("long", 20_000)),
        (8, "x" * 5000),
        (-9, generate_text("negative", 90)),
        (None, generate_text("no id", 100)),
        (None, generate_text("no id either", 100)),
        (None, None),
        duplicate_row,
        duplicate_row,
        (21, generate_text("first of an id", 100)),
        (21, generate_text("second of an id", 100)),
    ]


def with_conflicting_columns(df):
    """Add columns whose names collide with those used by the operators."""
    return df.selectExpr(
        "*",
        *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS),
        "map('k', 1) AS extras",
    )


def read_sample_table(sample_dir, name):
    """Read a sample table as a list of dictionaries."""
    return pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()


def canonicalize_rows(rows):
    """Convert rows to sorted tuples for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)


def compute_component_ids(ids, adjacency):
    """Return the minimum ID in each row's connected component, or None if all IDs in the component are null."""
    labels = list(range(len(ids)))
    for src, dst in zip(*adjacency.nonzero()):
        if (old_label := labels[dst]) != (new_label := labels[src]):
            labels = [new_label if label == old_label else label for label in labels]
    min_id_by_label = {}
    for row_id, label in sorted(
        (row_id, label) for row_id, label in zip(ids, labels) if row_id is not None
    ):
        min_id_by_label.setdefault(label, row_id)
    return [min_id_by_label.get(label) for label in labels]
