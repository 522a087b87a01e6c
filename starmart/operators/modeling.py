"""Star schema building blocks: bridge tables, dimensions with surrogate keys and a date dimension."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import calendar_columns
from starmart.functions.text import strip
from starmart.operators.joins import join_skewed
from starmart.operators.ordering import add_row_numbers


@dataclass(frozen=True)
class ListSplitRule:
    """Options for splitting a delimited string column into items."""

    column: str
    separator: str = ","
    strip_items: bool = True
    keep_empty: bool = False


def explode_bridge(
    df: DataFrame, keys: Sequence[str], rule: ListSplitRule, item_col: str
) -> DataFrame:
    """Explode a delimited column into a bridge table of the key columns and one item per row.

    Duplicates are preserved, and a null list produces a null item.
    """
    items = F.split(rule.column, re.escape(rule.separator))
    bridge = df.select(*keys, F.explode_outer(items).alias(item_col))
    if rule.strip_items:
        bridge = bridge.withColumn(item_col, strip(item_col))
    return bridge if rule.keep_empty else bridge.filter(~F.col(item_col).eqNullSafe(""))


def build_dimension(df: DataFrame, column: str, key: str) -> DataFrame:
    """Assign surrogate keys to a column's distinct values, starting at 1 in code-point order with null last."""
    return add_row_numbers(
        df.select(column).distinct(), [F.asc_nulls_last(column)], key
    )


def get_new_dimension_rows(
    dimension: DataFrame, df: DataFrame, column: str, key: str
) -> DataFrame:
    """Return values missing from the dimension, numbered after its maximum key so that existing keys stay stable."""
    max_key = dimension.agg(F.max(key)).first()[0] or 0
    new_values = df.select(column).distinct().subtract(dimension.select(column))
    return add_row_numbers(
        new_values, [F.asc_nulls_last(column)], key, first=max_key + 1
    )


def lookup_surrogate_key(
    df: DataFrame, dimension: DataFrame, column: str, key: str
) -> DataFrame:
    """Replace a column with its surrogate key using a null-safe join. Unmatched values get a null key."""
    return join_skewed(
        df, dimension.select(column, key), column, "left", match_nulls=True
    ).drop(column)


def build_date_spine(df: DataFrame, column: str) -> DataFrame:
    """Return one `cal_date` per day from the column's minimum to its maximum, or no rows if it has no dates."""
    date_range = df.agg(
        F.min(column).alias("first_day"), F.max(column).alias("last_day")
    )
    return date_range.select(
        F.explode(F.sequence("first_day", "last_day")).alias("cal_date")
    )


def build_date_dimension(df: DataFrame, column: str) -> DataFrame:
    """Add the date key and calendar attributes to the output of `build_date_spine`."""
    return build_date_spine(df, column).withColumns(calendar_columns("cal_date"))
