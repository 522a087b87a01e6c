"""Denormalize the star schema into a single wide table for consumers that cannot join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.operators.joins import join_skewed
from starmart.operators.reshape import union_all
from starmart.star import Star


def build_wide_titles(star: Star) -> DataFrame:
    """Return each fact row with its dimension labels and a sorted array of distinct members per bridge.

    All four bridges are aggregated in a single shuffle, with duplicates removed map-side.
    """
    bridge_rows = union_all(bridge.dropna() for bridge in star.bridges().values())
    member_arrays = bridge_rows.groupBy("show_id").agg(
        *(
            F.sort_array(F.collect_set(member_col)).alias(array_col)
            for member_col, array_col in schemas.PLURALS.items()
        )
    )
    title_cols = ["show_id", "title", "release_year", "show_type", "rating", "cal_date"]
    titles = star.denormalized(*schemas.DIMENSIONS).select(title_cols)
    return join_skewed(titles, member_arrays, "show_id", "left").select(
        *title_cols,
        *(
            F.coalesce(array_col, F.array()).alias(array_col)
            for array_col in schemas.PLURALS.values()
        )
    )
