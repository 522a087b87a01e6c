"""Apply slicer and cross-filter selections to a star schema."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.operators.joins import semi_join_skewed
from starmart.star import Star

Selection = Mapping[str, Sequence[object]]


def filter_star(star: Star, selection: Selection) -> Star:
    """Filter a star schema by a selection such as `{"cal_year": [2012, 2013], "genre": ["drama films"]}`.

    Any column in the schema can be filtered. A title must match one of the values for every selected column;
    text matching is case-insensitive, and an empty list matches nothing. A filter on a bridge propagates to
    the fact table and from there to the other bridges. All joins are semi joins, so rows are never duplicated.
    """
    if not selection:
        return star
    conditions: dict[str, Column] = {}
    for column, values in selection.items():
        table, condition = _build_filter_condition(column, values)
        conditions[table] = conditions.get(table, F.lit(True)) & condition

    def apply_filters(table: str) -> DataFrame:
        return star.table(table).filter(conditions.get(table, F.lit(True)))

    fact = apply_filters("fact_title")
    for name in schemas.DIMENSIONS:
        if f"dim_{name}" in conditions:
            fact = fact.join(
                apply_filters(f"dim_{name}"), f"{name}_key", "left_semi"
            ).select(fact.columns)
    for name in schemas.BRIDGES:
        if f"bridge_{name}" in conditions:
            fact = semi_join_skewed(fact, apply_filters(f"bridge_{name}"), "show_id")

    def get_cross_filtered_table(table: str) -> DataFrame:
        if table.startswith("bridge_"):
            return semi_join_skewed(apply_filters(table), fact, "show_id")
        return fact if table == "fact_title" else apply_filters(table)

    return Star(get_cross_filtered_table)


def _build_filter_condition(
    column: str, values: Sequence[object]
) -> tuple[str, Column]:
    """Return the name of the first table containing `column` and a predicate that matches `values`."""
    table = next(
        (
            name
            for name, schema in schemas.STAR_SCHEMAS.items()
            if column in schema.names
        ),
        None,
    )
    if table is None:
        raise ValueError(f"The star has no column {column!r}.")
    if isinstance(values, str):
        raise TypeError(f"Select {column!r} by a list of values, not by one text.")
    if schemas.STAR_SCHEMAS[table][column].dataType == schemas.TEXT:
        return table, F.lower(column).isin([F.lower(F.lit(value)) for value in values])
    return table, F.col(column).isin(list(values))
