"""The toxic text and the email address in this file are synthetic test data."""

from collections import Counter

import pytest

import corpus_pipeline
from starmart.llm.__main__ import main
from starmart.llm.tables import SCHEMAS
from starmart.runtime.scratch import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text("item", 40)
INJECTED_DOCUMENTS = {
    500: f"{generate_text(500, 100)} you worthless idiot",
    501: generate_text(101, 100).upper(),
    502: f"{generate_text(502, 100)} {BENCHMARK_ITEM}",
    503: f"{generate_text(503, 100)} someone@example.com",
}


def make_documents_df(spark, rows):
    sources = ["a", "b", None]
    full_rows = [
        (doc_id, text, None, sources[i % 3], len(text or ""))
        for i, (doc_id, text) in enumerate(rows)
    ]
    return spark.createDataFrame(full_rows, DOCUMENTS_SCHEMA)


@pytest.fixture(scope="module")
def rows():
    base_rows = [
        (seed, generate_text(seed, 100) + " you stupid idiot" * (seed % 10 == 0))
        for seed in range(100, 300)
    ]
    return [*base_rows, *INJECTED_DOCUMENTS.items(), *make_edge_case_rows()]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory, rows):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(seed, 1, int(seed % 10 == 0)) for seed in range(100, 200)]
    for name, table_rows in (("labels", labels), ("benchmark", [(1, BENCHMARK_ITEM)])):
        spark.createDataFrame(table_rows, SCHEMAS[name]).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    make_documents_df(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    return str(corpus_dir)


def test_each_stage_preserves_schema_and_changes_only_expected_rows(
    spark, data_dir, rows
):
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    expected_dtypes, before, removed_ids, added_rows = (
        docs.dtypes,
        Counter(rows),
        {},
        {},
    )
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == expected_dtypes
        after = Counter(map(tuple, docs.select("doc_id", "text").collect()))
        removed_ids[name], added_rows[name], before = (
            {doc_id for doc_id, _ in before - after},
            set(after) - set(before),
            after,
        )

    assert removed_ids["toxicity"] == {500, *range(100, 300, 10)}
    assert removed_ids["simhash_near_dedup"] == {501, 2, 3, None, 20}
    assert removed_ids["decontamination"] == {502}
    assert removed_ids["pii"] == {503} and added_rows.pop("pii") == {
        (503, f"{generate_text(503, 100)} [EMAIL]")
    }
    assert removed_ids["mixing"] and 1 < max(before.values()) <= 3
    assert not any(added_rows.values())


def test_run_applies_all_stages(spark, data_dir):
    result = corpus_pipeline.run(spark, data_dir).collect()
    assert result and not {500, 501, 502} & {row.doc_id for row in result}
    assert all(
        "@" not in row.text and row.n_chars == len(row.text)
        for row in result
        if row.text
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_table(spark, data_dir, name, stage):
    assert stage(spark, make_documents_df(spark, []), data_dir).collect() == []


def test_cli_writes_query_result(spark, data_dir, rows, tmp_path):
    main(["personal_data_spans", data_dir, str(tmp_path)])
    assert spark.read.parquet(str(tmp_path / "personal_data_spans")).count() == len(
        rows
    )
