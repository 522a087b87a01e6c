"""The end-to-end audit job."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.dates import DEFAULT_DATE_FORMATS
from starmart.operators import integrity
from starmart.plans.audit import checks, figures, spellings
from starmart.plans.model.build import build_star_schema
from starmart.runtime.output import write_and_reload, write_tables
from starmart.runtime.parallel import run_concurrently
from starmart.runtime.scratch import Workspace
from starmart.sources.star_files import export_star, load_exported_star
from starmart.sources.tables import MART_TABLES, read_mart, read_table, require_tables
from starmart.star import DIMENSION_KEYS, Star

log = logging.getLogger(__name__)


def _write_report(
    sections: dict[str, DataFrame], report_dir: str
) -> dict[str, DataFrame]:
    """Write the report sections, then write and log the `verdict` derived from the check results."""
    report = write_tables(sections, report_dir)
    report["verdict"] = write_and_reload(
        integrity.verdict(report["checks"]), report_dir, "verdict"
    )
    n_errors, n_warnings, passed = report["verdict"].first()
    log.info(
        "Audit %s: %d errors, %d warnings",
        "passed" if passed else "failed",
        n_errors,
        n_warnings,
    )
    return report


def audit_star(
    source_df: DataFrame, star: Star, report_dir: str
) -> dict[str, DataFrame]:
    """Write the `checks`, the `verdict` and the informational sections as tables, and return them.

    The fact table is scanned three times: for its row count, its IDs and its dimension keys.
    """
    spark = source_df.sparkSession
    summaries = {**spellings.count_bridge_spellings(star), "keys": star.key_counts()}
    with Workspace(spark, "audit") as workspace:
        saved_counts = run_concurrently(
            spark, summaries, lambda name: workspace.save(summaries[name])
        )
        aggregated_star = star.with_tables(fact_title=saved_counts.pop("keys"))
        orphans_df = workspace.save(checks.find_orphan_dimension_keys(aggregated_star))
        sections = {
            "checks": checks.run_all_checks(
                source_df, star, aggregated_star, orphans_df
            ),
            "orphan_keys": orphans_df,
            "case_variant_counts": spellings.case_variant_counts(saved_counts),
            "case_variant_examples": spellings.case_variant_examples(saved_counts),
            "titles_by_year": figures.titles_by_year(aggregated_star),
            "top_genres": figures.top_members(star, "genre"),
            "titles_by_rating": figures.titles_by_rating(aggregated_star),
            "reconciliation": figures.reconciliation_summary(
                aggregated_star, saved_counts
            ),
        }
        return _write_report(sections, report_dir)


def audit_mart(
    spark: SparkSession, data_dir: str, report_dir: str
) -> dict[str, DataFrame]:
    """Audit the mart in `data_dir` against `mart_source`, failing fast if any of the nine tables is missing."""
    require_tables(spark, data_dir, ["mart_source", *MART_TABLES.values()])
    return audit_star(
        read_table(spark, data_dir, "mart_source"),
        read_mart(spark, data_dir),
        report_dir,
    )


def export_and_validate(
    raw_df: DataFrame,
    output_dir: str,
    date_formats: Sequence[str] = DEFAULT_DATE_FORMATS,
) -> dict[str, DataFrame]:
    """Build a catalogue's star schema, export it to `<output_dir>/star`, and validate the written files."""
    export_star(
        build_star_schema(raw_df, date_formats=date_formats), f"{output_dir}/star"
    )
    reloaded_star = load_exported_star(raw_df.sparkSession, f"{output_dir}/star")
    with Workspace(raw_df.sparkSession, "audit") as workspace:
        # CSV scans cannot skip columns, so parse the fact table once and reuse its keys for all checks.
        keys_df = workspace.save(reloaded_star.fact.select("show_id", *DIMENSION_KEYS))
        results_df = checks.validate_star(
            raw_df, reloaded_star.with_tables(fact_title=keys_df)
        )
        return _write_report({"checks": results_df}, output_dir)
