"""Writers for job output tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameWriter

from starmart.runtime import files
from starmart.runtime.parallel import run_concurrently

# Matches any name except Spark's part files, marker files and checksum files.
_NON_TABLE_FILES_GLOB = "{[^p_.]*,p[^a]*,pa[^r]*,par[^t]*,part[^-]*}"


def safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer. Raise `FileExistsError` if the path contains anything but Spark output."""
    spark = df.sparkSession
    if files.is_file(spark, path) or files.find_last_glob_match(
        spark, f"{files.escape_glob(path)}/{_NON_TABLE_FILES_GLOB}"
    ):
        raise FileExistsError(
            f"{path} holds something other than a table written by Spark."
        )
    return df.write.mode("overwrite")


def write_and_reload(
    df: DataFrame, output_dir: str, name: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write a DataFrame as Parquet to `output_dir/name` and read it back."""
    path = f"{output_dir}/{name}"
    safe_overwrite_writer(df, path).options(**options or {}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(
    tables: Mapping[str, DataFrame],
    output_dir: str,
    options: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Run `write_and_reload` on multiple tables concurrently."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark,
        tables,
        lambda name: write_and_reload(tables[name], output_dir, name, options),
    )
