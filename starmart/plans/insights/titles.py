"""Aggregate attributes into one row per title, so that reports do not double count titles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.reshape import union_all
from starmart.star import Star


def collect_title_members(star: Star, *bridges: str, **periods: Column) -> DataFrame:
    """Return one row per fact table `show_id`, with an array of its distinct lowercased members per bridge.

    Each entry in `periods` adds an array of the distinct values of an expression over the date dimension.
    Bridges are combined with one shuffle and no join. Use this for low-cardinality attributes such as genres,
    countries and periods, whose arrays stay small even for a hot key on a third of all rows, but not for people.
    """
    facts = star.denormalized("date") if periods else star.fact
    dfs = [
        facts.select(
            "show_id",
            F.lit(True).alias("listed"),
            *(expr.alias(name) for name, expr in periods.items())
        ),
        *(
            star.bridge(name).select("show_id", F.lower(name).alias(name))
            for name in bridges
        ),
    ]
    set_aggs = [F.collect_set(name).alias(name) for name in (*bridges, *periods)]
    grouped = union_all(dfs).dropna(subset="show_id").groupBy("show_id")
    return (
        grouped.agg(F.max("listed").alias("listed"), *set_aggs)
        .filter("listed")
        .drop("listed")
    )


def explode_with_total(array_col: str) -> Column:
    """Explode an array into one row per element, plus a null row that serves as the subtotal key."""
    return F.explode(F.array_append(array_col, F.lit(None)))
