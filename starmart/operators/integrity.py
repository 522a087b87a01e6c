"""Data integrity checks. Each check returns rows of `check_name`, `severity`, `violations` and `passed`."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import join_skewed
from starmart.operators.reshape import count_rows_by_key, total
from starmart.runtime.scratch import materialize

ERROR = "error"
WARNING = "warning"


def _aggregate_checks(
    df: DataFrame, violation_exprs: Mapping[str, Column], severity: str = ERROR
) -> DataFrame:
    """Compute all violation counts in one aggregation and return one result row per named check."""
    counts = df.agg(*(expr.alias(name) for name, expr in violation_exprs.items()))
    return counts.unpivot([], list(violation_exprs), "check_name", "violations").select(
        "check_name",
        F.lit(severity).alias("severity"),
        "violations",
        (F.col("violations") == 0).alias("passed"),
    )


def check_row_count(
    source: DataFrame, target: DataFrame, name: str = "row_count"
) -> DataFrame:
    """Check that both tables have the same row count, reporting the absolute difference as violations."""
    row_counts = count_rows_by_key({"source": source, "target": target}, [])
    return _aggregate_checks(
        row_counts, {name: F.max(F.abs(F.col("n_source") - F.col("n_target")))}
    )


def check_primary_key(df: DataFrame, key: str, name: str = "primary_key") -> DataFrame:
    """Check that the key is unique and non-null, counting duplicates and nulls as violations."""
    return _aggregate_checks(df, {name: F.count("*") - F.count_distinct(key)})


def check_not_null(
    df: DataFrame,
    column: str,
    name: str,
    severity: str = WARNING,
    n_rows: str | None = None,
) -> DataFrame:
    """Count the column's nulls as violations. For pre-aggregated input, `n_rows` names the row count column."""
    weight = F.col(n_rows) if n_rows else F.lit(1)
    return _aggregate_checks(
        df, {name: total(F.when(F.col(column).isNull(), weight))}, severity
    )


def check_key_and_references(
    children: Mapping[str, DataFrame], parent: DataFrame, key: str
) -> DataFrame:
    """Run `check_primary_key` on the parent and `check_foreign_key` with `ignore_null=False` in one shuffle."""
    parent_count = F.col("n__parent")
    pk_violations = total(parent_count) - F.count_if(
        (parent_count > 0) & F.col(key).isNotNull()
    )
    fk_violations = {
        name: F.count_if((parent_count == 0) & (F.col(f"n_{name}") > 0))
        for name in children
    }
    return _aggregate_checks(
        count_rows_by_key({**children, "_parent": parent}, [key]),
        {"primary_key": pk_violations, **fk_violations},
    )


def orphan_keys(
    children: Mapping[str, DataFrame],
    parent: DataFrame,
    key: str,
    ignore_null: bool = True,
) -> DataFrame:
    """Return the child keys that are missing from the parent, as `child`, the key and `n_rows`.

    If `ignore_null` is false, null is treated as a regular key. The parent is read once for all children.
    """
    orphans = count_rows_by_key({**children, "_parent": parent}, [key]).filter(
        F.col("n__parent") == 0
    )
    if ignore_null:
        orphans = orphans.filter(F.col(key).isNotNull())
    child_counts = [F.col(f"n_{name}").alias(name) for name in children]
    return (
        orphans.unpivot(key, child_counts, "child", "n_rows")
        .filter("n_rows > 0")
        .select("child", key, "n_rows")
    )


def check_foreign_key(
    children: Mapping[str, DataFrame],
    parent: DataFrame,
    key: str,
    ignore_null: bool = True,
) -> DataFrame:
    """Return one check named after each child table, counting its distinct orphan keys as violations."""
    return check_violations_by_name(
        orphan_keys(children, parent, key, ignore_null), "child", children
    )


def check_violations_by_name(
    violations: DataFrame, column: str, names: Iterable[str]
) -> DataFrame:
    """Return one check per name, counting the rows where `column` equals that name as violations."""
    return _aggregate_checks(
        violations, {name: F.count_if(F.col(column) == name) for name in names}
    )


def find_invalid_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys that are null or duplicated."""
    key_counts = df.groupBy(key).agg(F.count("*").alias("_rows"))
    return key_counts.filter((F.col("_rows") > 1) | F.col(key).isNull()).select(key)


def get_row_versions(df: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose key is in `keys_df` (null-safe), each with its row count `n_copies`."""
    matched = join_skewed(df, keys_df, key, "left_semi", match_nulls=True)
    return matched.groupBy(*df.columns).agg(F.count("*").alias("n_copies"))


def find_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return each null or duplicated key with its row count `n_rows` and distinct row count `n_versions`.

    `find_invalid_keys` scans only the key column, so only the few affected rows are compared on all columns.
    """
    versions = get_row_versions(df, key, materialize(find_invalid_keys(df, key)))
    return versions.groupBy(key).agg(
        F.sum("n_copies").alias("n_rows"), F.count("*").alias("n_versions")
    )


def _is_failed(severity: str) -> Column:
    return (F.col("severity") == severity) & ~F.col("passed")


def verdict(checks: DataFrame) -> DataFrame:
    """Summarize failed checks in one row: `n_errors`, `n_warnings` and `passed`, which is true if there are no errors."""
    failure_counts = checks.agg(
        F.count_if(_is_failed(ERROR)).alias("n_errors"),
        F.count_if(_is_failed(WARNING)).alias("n_warnings"),
    )
    return failure_counts.withColumn("passed", F.col("n_errors") == 0)


def with_verdict_row(checks: DataFrame) -> DataFrame:
    """Append a `verdict` row to materialized check results, counting failed error-level checks as violations."""
    return checks.unionByName(
        _aggregate_checks(checks, {"verdict": F.count_if(_is_failed(ERROR))})
    )
