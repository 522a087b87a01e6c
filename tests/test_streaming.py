"""Tests for the streaming jobs, using synthetic data split across files and a simulated mid-stream crash."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from starmart import schemas
from starmart.sources.tables import TABLE_SCHEMAS, read_mart, read_table, stream_table
from starmart.streaming import cards, loading, monitors, sql
from starmart.streaming.sinks import read_appended, read_upserted
from tests.compare import assert_matches_sql, sort_rows, collect_sorted_rows
from tests.made_up import write_parquet_file


@pytest.fixture
def run_with_crash(spark, awkward_tables, tmp_path, monkeypatch):
    """Stream a table in three micro-batches. The second is written but crashes before Spark commits it, forcing a replay."""

    def run(table_name: str, start_query) -> str:
        target_dir = str(tmp_path / "target")
        original_foreach_batch = DataStreamWriter.foreachBatch

        def write_input_file(file_index: int) -> None:
            path = tmp_path / f"{table_name}.parquet" / f"{file_index}.parquet"
            write_parquet_file(
                path,
                awkward_tables[table_name][file_index::3],
                TABLE_SCHEMAS[table_name],
            )

        def process_available_files() -> None:
            start_query(
                stream_table(spark, str(tmp_path), table_name, files_per_batch=1),
                target_dir,
            ).awaitTermination()

        def foreach_batch_with_crash(writer, process_batch):
            def process_and_crash(batch_df, batch_id):
                process_batch(batch_df, batch_id)
                if batch_id == 1:
                    raise InterruptedError("made-up crash")

            return original_foreach_batch(writer, process_and_crash)

        write_input_file(0)
        write_input_file(1)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_crash)
            process_available_files()
        write_input_file(2)
        process_available_files()
        return target_dir

    return run


def test_csv_load_writes_each_record_exactly_once(spark, run_with_crash, awkward_dir):
    target_dir = run_with_crash("catalog_csv", loading.start_csv_load)
    assert_matches_sql(
        loading.count_loaded_per_file(spark, target_dir),
        sql.STREAM_CSV_LOAD,
        awkward_dir,
    )


def test_folder_load_ingests_each_new_file_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    target_dir = str(tmp_path / "target")
    input_dir.mkdir()
    header = ",".join(
        schemas.CATALOG_HEADERS.get(name, name) for name in schemas.CATALOG_SCHEMA.names
    )
    for name, content in {
        "a [1].csv": 's1,Movie,"Two\nlines"\ns2,"x"y\n',
        "b.csv": "",
    }.items():
        (input_dir / name).write_text(f"{header}\n{content}")
        loading.start_folder_load(spark, str(input_dir), target_dir).awaitTermination()
    assert collect_sorted_rows(loading.count_loaded_per_file(spark, target_dir)) == [
        (f"file:{input_dir}/a [1].csv", 1, 1, 1, 1, 1, 1, 1),
        (f"file:{input_dir}/b.csv", 0, 0, 0, 0, 0, 0, 0),
    ]


def test_key_check_accepts_or_quarantines_each_row_exactly_once(
    spark, run_with_crash, awkward_dir, awkward_tables
):
    mart = read_mart(spark, awkward_dir)
    target_dir = run_with_crash(
        "mart_fact",
        lambda facts_df, output_dir: loading.start_key_check(
            facts_df, mart, output_dir
        ),
    )
    quarantined_df = loading.read_quarantined_facts(spark, target_dir)
    assert_matches_sql(
        quarantined_df.drop("title", "release_year", "duration", "description"),
        sql.STREAM_KEY_CHECK,
        awkward_dir,
    )
    valid_df = read_appended(
        spark, target_dir, "fact_title", schemas.STAR_SCHEMAS["fact_title"]
    )
    assert collect_sorted_rows(
        valid_df.union(quarantined_df.select(valid_df.columns))
    ) == sort_rows(awkward_tables["mart_fact"])


@pytest.mark.parametrize(
    ("source", "start", "table", "statement"),
    [
        (
            "catalog_changes",
            monitors.start_catalog_state,
            monitors.CATALOG_STATE_SPEC,
            sql.STREAM_CATALOG_STATE,
        ),
        (
            "catalog_raw",
            monitors.start_genre_trend,
            monitors.GENRE_TREND_SPEC,
            sql.STREAM_GENRE_TREND,
        ),
        (
            "catalog_changes",
            monitors.start_quality_monitor,
            monitors.FEED_QUALITY_SPEC,
            sql.STREAM_QUALITY_MONITOR,
        ),
    ],
    ids=["catalog_state", "genre_trend", "quality_monitor"],
)
def test_streaming_aggregate_matches_batch_result(
    spark, run_with_crash, awkward_dir, source, start, table, statement
):
    assert_matches_sql(
        read_upserted(spark, run_with_crash(source, start), table),
        statement,
        awkward_dir,
    )


def test_kpi_cards_retract_updated_and_deleted_rows(spark, run_with_crash, awkward_dir):
    raw_df = read_table(spark, awkward_dir, "catalog_raw")
    target_dir = run_with_crash(
        "catalog_changes",
        lambda changes_df, output_dir: cards.start_kpi_cards(
            changes_df, raw_df, output_dir
        ),
    )
    assert_matches_sql(
        cards.read_kpi_cards(spark, target_dir), sql.STREAM_KPI_CARDS, awkward_dir
    )
