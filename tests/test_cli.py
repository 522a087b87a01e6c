"""End-to-end CLI tests, from a synthetic CSV catalog through to the audit and dashboard."""

import pandas as pd
import pytest

from starmart import schemas
from starmart.cli import AUDIT_FAILED, INPUT_MISSING, main
from starmart.plans.dashboard.sql import KPI_CARDS
from starmart.plans.model.build import build_star_schema
from starmart.sources.csv_tables import write_csv
from starmart.sources.tables import get_table_path
from starmart.streaming import monitors
from starmart.streaming.sinks import read_upserted
from starmart.streaming.sql import STREAM_GENRE_TREND
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.made_up import write_parquet_file

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def source(edge_catalog, tmp_path):
    write_csv(edge_catalog, f"{tmp_path}/titles.csv", schemas.CATALOG_HEADERS)
    return f"{tmp_path}/titles.csv"


def test_ingest_build_export_and_audit(source, tmp_path, capsys):
    assert main(["ingest", source, str(tmp_path)]) == 0
    assert main(["build", f"{tmp_path}/accepted", f"{tmp_path}/star"]) == 0
    assert main(["export", f"{tmp_path}/star", f"{tmp_path}/export"]) == 0
    assert main(["audit", source, f"{tmp_path}/export", f"{tmp_path}/report"]) == 0
    assert "Mei Lin-Wu" in capsys.readouterr().out


def test_custom_date_formats_populate_date_dimension(spark, tmp_path):
    texts = [
        "March 7, 2021",
        " MAR 8, 2021",
        "2021-03-09",
        "10/3/2021",
        "2021-3-11",
        "30/2/2021",
        "March 2021",
    ]
    write_parquet_file(
        tmp_path / "raw.parquet",
        [{"date_added": text} for text in texts],
        schemas.CATALOG_SCHEMA,
    )
    format_args = [
        "--date-formats",
        "MMMM d, yyyy",
        "MMM d, yyyy",
        "yyyy-MM-dd",
        "d/M/yyyy",
    ]
    assert (
        main(["build", f"{tmp_path}/raw.parquet", f"{tmp_path}/star", *format_args])
        == 0
    )
    date_keys = [(20210307,), (20210308,), (20210309,), (20210310,)]
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/star/dim_date").select("date_key")
        )
        == date_keys
    )
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/star/fact_title").select("date_key")
        )
        == date_keys + [(None,)] * 3
    )


def test_audits_external_csv_files_once_all_tables_exist(
    source, edge_catalog, tmp_path, capsys
):
    def export_with_pandas(names):
        for name in names:
            pdf = pd.DataFrame(
                star.table(name).collect(), columns=star.table(name).columns
            )
            pdf.rename(columns=schemas.STAR_HEADERS).iloc[:, ::-1].to_csv(
                tmp_path / f"{name}.csv", index=False
            )

    star = build_star_schema(edge_catalog)
    late_tables = ["dim_date", "bridge_actor"]
    export_with_pandas(set(schemas.STAR_SCHEMAS) - set(late_tables))
    assert (
        main(["audit", f"{tmp_path}/absent.csv", str(tmp_path), f"{tmp_path}/report"])
        == INPUT_MISSING
    )
    assert "absent.csv, dim_date, bridge_actor" in capsys.readouterr().err
    assert main(["handover", str(tmp_path), f"{tmp_path}/report"]) == INPUT_MISSING
    export_with_pandas(late_tables)
    assert main(["audit", source, str(tmp_path), f"{tmp_path}/report"]) == 0


def test_builds_dashboard_from_refreshed_star(spark, source, empty_dir, tmp_path):
    assert (
        main(
            [
                "refresh",
                source,
                get_table_path(empty_dir, "catalog_changes"),
                f"{tmp_path}/star",
            ]
        )
        == 0
    )
    assert main(["dashboard", f"{tmp_path}/star", str(tmp_path)]) == 0
    totals_df = spark.read.parquet(f"{tmp_path}/figures").where(
        "slice_year IS NULL AND slice_type IS NULL"
    )
    cards = dict(totals_df.where("visual = 'cards'").select("label", "n").collect())
    assert cards == {"titles": 6, "movies": 4, "series": 2, "directors": 4}


def test_exit_code_distinguishes_failed_audit_from_missing_input(
    awkward_dir, tmp_path, capsys
):
    assert (
        main(["publish", get_table_path(awkward_dir, "catalog_raw"), f"{tmp_path}/out"])
        == AUDIT_FAILED
    )
    assert main(["verify", str(tmp_path), f"{tmp_path}/report"]) == INPUT_MISSING
    assert "Missing tables: mart_source, mart_fact" in capsys.readouterr().err


def test_lists_and_runs_named_queries(spark, awkward_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "The four headline cards" in capsys.readouterr().out
    assert (
        main(["query", "kpi_cards", awkward_dir, "--output", f"{tmp_path}/cards"]) == 0
    )
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/cards"), KPI_CARDS, awkward_dir)


def test_stream_stops_after_processing_available_data(spark, awkward_dir, tmp_path):
    assert main(["stream", "genre-trend", awkward_dir, str(tmp_path)]) == 0
    assert_matches_sql(
        read_upserted(spark, str(tmp_path), monitors.GENRE_TREND_SPEC),
        STREAM_GENRE_TREND,
        awkward_dir,
    )
