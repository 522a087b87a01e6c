"""Tests for merging a synthetic change feed with out-of-order batches, replays and interrupted writes."""

import pytest
from pyspark.sql import functions as F

from starmart import schemas
from starmart.plans.maintenance import changes, sql
from starmart.plans.maintenance.stored_catalog import StoredCatalog
from starmart.plans.maintenance.stored_star import (
    StoredStar,
    extend_published_dimensions,
    build_title_overview,
)
from starmart.plans.sql_terms import bridge
from starmart.runtime import files
from starmart.sources.layered import LayeredTableStore, TableSpec
from starmart.sources.tables import read_mart, read_table
from starmart.star import Star
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.made_up import EDGE_CASE_CATALOG, make_df, write_data_dir


@pytest.fixture
def raw(spark, awkward_dir):
    return read_table(spark, awkward_dir, "catalog_raw")


@pytest.fixture
def feed(spark, awkward_dir):
    return read_table(spark, awkward_dir, "catalog_changes")


def make_out_of_order_batches(changes_df):
    """Return batches in worst-case arrival order: newer changes, older changes, then a full replay."""
    is_new = F.col("changed_at") >= "2026-02-28"
    return [changes_df.filter(is_new), changes_df.filter(~is_new), changes_df]


def stop(*_):
    raise InterruptedError("made-up stop")


def test_catalog_merge_is_atomic_idempotent_and_order_independent(
    spark, raw, feed, awkward_dir, tmp_path, monkeypatch
):
    catalog = StoredCatalog(spark, str(tmp_path))
    catalog.seed(raw)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "publish_text", stop)
        catalog.merge(feed)
    assert collect_sorted_rows(catalog.rows()) == collect_sorted_rows(raw)

    for batch_df in make_out_of_order_batches(feed):
        catalog = StoredCatalog(spark, str(tmp_path))
        catalog.seed(raw)
        catalog.merge(batch_df)
    assert_matches_sql(catalog.rows(), sql.CATALOG_UPSERT, awkward_dir)
    catalog.compact()
    assert_matches_sql(catalog.rows(), sql.CATALOG_UPSERT, awkward_dir)
    assert (
        collect_sorted_rows(catalog.unidentified_changes())
        == collect_sorted_rows(feed.filter("show_id IS NULL").distinct())
        != []
    )


def test_star_merge_applies_changes_and_preserves_surrogate_keys(
    spark, edge_catalog, feed, awkward_tables, tmp_path
):
    stored_star = StoredStar(spark, str(tmp_path / "star"))
    stored_star.seed(edge_catalog)
    initial_dimensions = {
        name: collect_sorted_rows(stored_star.star().dimension(name))
        for name in schemas.DIMENSIONS
    }
    for batch_df in make_out_of_order_batches(feed):
        StoredStar(spark, str(tmp_path / "star")).merge(batch_df)

    star = stored_star.star()
    data_dir = write_data_dir(
        tmp_path,
        catalog_raw=EDGE_CASE_CATALOG,
        catalog_changes=awkward_tables["catalog_changes"],
    )
    assert_matches_sql(
        build_title_overview(star), sql.STAR_INCREMENTAL_REFRESH, data_dir
    )
    assert len(list((tmp_path / "star" / "fact_title").iterdir())) == 3

    stored_star.compact()
    star = stored_star.star()
    for name, bridge_df in star.bridges().items():
        assert_matches_sql(bridge_df, bridge(name, f"({sql.CATALOG_UPSERT})"), data_dir)
    for name, rows in initial_dimensions.items():
        assert set(rows) < set(collect_sorted_rows(star.dimension(name)))
    dates = [row[0] for row in collect_sorted_rows(star.dimension("date"))]
    assert len(set(dates)) == len(dates) == (dates[-1] - dates[0]).days + 1


def test_extending_dimensions_is_idempotent(spark, raw, awkward_dir, tmp_path):
    first_df = extend_published_dimensions(
        read_mart(spark, awkward_dir), raw, f"{tmp_path}/first"
    )
    extended_star = Star(lambda name: spark.read.parquet(f"{tmp_path}/first/{name}"))
    second_df = extend_published_dimensions(extended_star, raw, f"{tmp_path}/second")
    assert collect_sorted_rows(second_df) == collect_sorted_rows(
        first_df.withColumn("is_new", F.lit(False))
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("blocks", ["7", "40", "150"])
def test_title_history_is_independent_of_partition_count(
    feed, awkward_dir, settings, blocks
):
    settings({"spark.sql.shuffle.partitions": blocks})
    assert_matches_sql(changes.title_history(feed), sql.TITLE_HISTORY, awkward_dir)


def test_layer_compaction_preserves_rows(spark, tmp_path):
    schema = schemas.build_schema(key=schemas.TEXT, n=schemas.INTEGER)
    table_specs = {
        "seen": TableSpec(schema, ("key",)),
        "rows": TableSpec(schema, ("key",), "seen"),
        "last": TableSpec(schema),
    }
    store = LayeredTableStore(spark, str(tmp_path), table_specs, max_layers=2)
    assert store.is_empty() and store.read("rows").isEmpty()

    expected = {}
    for n, (key, n_copies) in enumerate(
        [("a", 2), (None, 1), ("a", 0), ("b", 1), (None, 2), ("b", 0)]
    ):
        row_df = make_df(spark, [(key, n)], schema)
        store.commit(
            {
                "seen": row_df,
                "last": row_df,
                "rows": make_df(spark, [(key, n)] * n_copies, schema),
            }
        )
        expected[key] = [(key, n)] * n_copies
        assert sorted(collect_sorted_rows(store.read("rows")), key=str) == sorted(
            sum(expected.values(), []), key=str
        )
        assert collect_sorted_rows(store.read("last")) == [(key, n)]
    assert (
        len(
            {
                path.split("layer=")[1].split("/")[0]
                for path in store.read("rows").inputFiles()
            }
        )
        <= 2
    )
    store.compact()
    assert (
        len({path.rpartition("/")[0] for path in store.read("rows").inputFiles()}) == 1
    )
    assert collect_sorted_rows(store.read("rows")) == [(None, 4)] * 2
