"""Container for the star schema: one fact table, three dimension tables and four bridge tables."""

import functools
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schemas

DIMENSION_KEYS = [f"{name}_key" for name in schemas.DIMENSIONS]


class Star:
    """The eight tables of `schemas.STAR_SCHEMAS`, each loaded lazily on first access.

    Every report takes a `Star`, so it works the same whether the tables were just built, read from Parquet,
    reloaded from CSV or filtered by a selection.
    """

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self.table = functools.cache(load_table)

    @property
    def fact(self) -> DataFrame:
        """The fact table, with one row per listed title."""
        return self.table("fact_title")

    def dimension(self, name: str) -> DataFrame:
        """Return the type, rating or date dimension, keyed by `<name>_key`."""
        return self.table(f"dim_{name}")

    def bridge(self, name: str) -> DataFrame:
        """Return the genre, country, director or actor bridge table, with columns `show_id` and `<name>`."""
        return self.table(f"bridge_{name}")

    def bridges(self, names: Iterable[str] = schemas.BRIDGES) -> dict[str, DataFrame]:
        """Return the requested bridge tables, keyed by name."""
        return {name: self.bridge(name) for name in names}

    def tables(self) -> dict[str, DataFrame]:
        """Return all eight tables, keyed by name."""
        return {name: self.table(name) for name in schemas.STAR_SCHEMAS}

    def with_tables(self, **overrides: DataFrame) -> "Star":
        """Return a new `Star` with the given tables replaced."""
        return Star(
            lambda name: overrides[name] if name in overrides else self.table(name)
        )

    def key_counts(self) -> DataFrame:
        """Count fact rows (`n_rows`) and non-null IDs (`n_titles`) per combination of the three dimension keys."""
        grouped = self.fact.groupBy(*DIMENSION_KEYS)
        return grouped.agg(
            F.count("*").alias("n_rows"), F.count("show_id").alias("n_titles")
        )

    def counted(self) -> "Star":
        """Return a `Star` whose fact table has the same columns as `key_counts`.

        If a job replaces the fact table with materialized counts, all reports on this view share one scan.
        """
        if "n_rows" in self.fact.columns:
            return self
        counts_df = self.fact.selectExpr(
            *DIMENSION_KEYS, "1L AS n_rows", "bigint(show_id IS NOT NULL) AS n_titles"
        )
        return self.with_tables(fact_title=counts_df)

    def denormalized(self, *dimensions: str) -> DataFrame:
        """Left join the fact table to the named dimensions. Attributes are null for unmatched keys."""
        joined_df = self.fact
        for name in dimensions:
            joined_df = joined_df.join(self.dimension(name), f"{name}_key", "left")
        fact_columns = self.fact.columns
        return joined_df.select(
            *fact_columns,
            *(name for name in joined_df.columns if name not in fact_columns),
        )
