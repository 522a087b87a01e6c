"""Tests for the physical plan properties that determine scalability: shuffles, broadcasts and skew handling."""

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from starmart.operators.joins import join_skewed
from starmart.operators.ordering import top_k_per_group
from starmart.plans.audit.queries import verify_star
from starmart.plans.cleaning.queries import repair_misplaced_durations
from starmart.plans.cleaning.rules import clean_titles
from starmart.plans.exchange.queries import csv_ingest
from starmart.plans.model.build import build_star_schema
from starmart.runtime.parallel import rebalance_scan
from starmart.runtime.scratch import materialize
from starmart.schemas import CHANGES_SCHEMA
from starmart.sources.tables import read_table, stream_table
from starmart.streaming.cards import read_kpi_cards, start_kpi_cards
from tests.made_up import write_parquet_file
from tests.work import counting_rows, recording_plans


def get_query_plan(df, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@pytest.fixture
def raw(spark, sample_dir):
    return read_table(spark, sample_dir, "catalog_raw")


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    return spark.range(0, 90_000, 1, 8).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS key", "md5(string(id)) AS text"
    )


def test_cleaning_and_bridges_use_no_shuffle_or_python_udf(raw):
    for df in (clean_titles(raw), *build_star_schema(raw).bridges().values()):
        assert "Exchange" not in get_query_plan(df) and "Python" not in get_query_plan(
            df
        )


def test_bridge_scan_is_pruned_to_two_columns(raw):
    assert "ReadSchema: struct<show_id:string,cast_list:string>" in get_query_plan(
        build_star_schema(raw).bridge("actor"), "formatted"
    )


def test_filters_are_pushed_down_to_scan(spark, sample_dir):
    assert "StringContains(rating,min)" in get_query_plan(
        repair_misplaced_durations(spark, sample_dir), "formatted"
    )


def test_audit_scans_fact_table_three_times(spark, sample_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    with recording_plans(spark) as plans:
        verify_star(spark, sample_dir).collect()
    assert "".join(plans).count("mart_fact.parquet") == 3


def test_csv_ingest_parses_each_record_once(spark, sample_dir):
    with recording_plans(spark) as plans:
        csv_ingest(spark, sample_dir).collect()
    assert "".join(plans).count("regexp_extract_all") == 1


def test_single_change_reads_small_fraction_of_kpi_state(spark, tmp_path):
    raw_df = spark.range(100_000).selectExpr(
        "string(id) AS show_id", "'Movie' AS show_type", "string(id) AS director"
    )
    timestamp = dt.datetime(2026, 1, 1)
    change = {
        "change_id": 1,
        "change_kind": "delete",
        "changed_at": timestamp,
        "received_at": timestamp,
        "show_id": "7",
    }
    for file_index, changes in enumerate([[], [change]]):
        write_parquet_file(
            tmp_path / "catalog_changes.parquet" / f"{file_index}.parquet",
            changes,
            CHANGES_SCHEMA,
        )
        with counting_rows(spark) as row_counts:
            changes_df = stream_table(spark, str(tmp_path), "catalog_changes")
            start_kpi_cards(changes_df, raw_df, f"{tmp_path}/cards").awaitTermination()
    assert read_kpi_cards(spark, f"{tmp_path}/cards").collect() == [
        (99_999, 99_999, 0, 99_999)
    ]
    assert row_counts["read"] < 3000


def test_dimensions_are_broadcast_only_below_size_threshold(raw, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    plan = get_query_plan(build_star_schema(raw).fact)
    assert (
        plan.count("BroadcastHashJoin") == 2 and "Exchange hashpartitioning" not in plan
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "10"})
    assert "Broadcast" not in get_query_plan(build_star_schema(raw).fact)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_skew_join_splits_hot_key_between_two_aggregations(
    hot_rows, settings, how, match_nulls
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "30",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        }
    )
    key_counts_df = hot_rows.filter("key < '5'").groupBy("key").count()
    joined_df = join_skewed(hot_rows, key_counts_df, "key", how, match_nulls)
    result_df = (
        joined_df.groupBy("key")
        .agg(F.max(F.hash(*joined_df.columns)).alias("digest"))
        .agg(F.max("digest"))
    )
    result_df.collect()
    assert "skew=true" in get_query_plan(result_df)


def test_mismatched_join_key_types_are_rejected(spark):
    with pytest.raises(TypeError, match="cast"):
        join_skewed(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), "id")


def test_top_k_per_group_applies_partial_limit_before_shuffle(hot_rows):
    plan = get_query_plan(top_k_per_group(hot_rows, ["key"], ["text"], 5))
    assert "row_number(), 5, Partial" in plan.partition("Exchange")[2]


def test_rebalance_scan_repartitions_only_when_most_cores_would_be_idle(spark):
    n_cores = spark.sparkContext.defaultParallelism
    assert "Exchange" not in get_query_plan(
        rebalance_scan(materialize(spark.range(0, 1000, 1, n_cores)))
    )
    assert (
        "Exchange"
        in get_query_plan(rebalance_scan(materialize(spark.range(0, 1000, 1, 1))))
    ) == (n_cores >= 4)
