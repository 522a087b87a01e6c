"""DuckDB SQL versions of the profiling queries."""

from starmart.plans.cleaning.sql import FILL_MISSING
from starmart.plans.sql_terms import CATALOG_COLUMNS, union

CATALOG_PROFILE = union(
    f"""SELECT '{name}' AS column_name, {position}::BIGINT AS column_no,
            if('{name}' = 'release_year', 'bigint', 'string') AS data_type, count(*) AS n_rows,
            count({name}) AS n_filled, count(*) - count({name}) AS n_null, count(DISTINCT {name}) AS n_distinct,
            (SELECT count(*) - count({name}) FROM ({FILL_MISSING})) AS n_null_after
        FROM catalog_raw""" for position, name in enumerate(CATALOG_COLUMNS, start=1)
)

PROFILE_SCHEMA = f"SELECT column_name, column_no, data_type, n_rows, n_filled FROM ({CATALOG_PROFILE})"

NULL_COUNTS = f"SELECT column_name, n_null FROM ({CATALOG_PROFILE})"

DISTINCT_VALUES = union(
    f"""SELECT '{name}' AS column_name, {name}::VARCHAR AS value_text, count(*) AS n_rows
        FROM ({FILL_MISSING}) GROUP BY {name}"""
    for name in CATALOG_COLUMNS
)

VALUE_PATTERNS = union(
    rf"""SELECT '{name}' AS column_name,
            regexp_replace(regexp_replace({name}, '[0-9]+', '9', 'g'), '[\pL\pM]+', 'a', 'g') AS pattern,
            count(*) AS n_rows, min({name}) AS example
        FROM catalog_raw GROUP BY 2"""
    for name in ("show_id", "show_type", "date_added", "rating", "duration")
)
