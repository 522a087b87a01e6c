"""The cleaning queries in DuckDB SQL."""

from starmart.plans.sql_terms import (
    CATALOG_COLUMNS,
    CATALOG_SELECT_LIST,
    clean_catalog_sql,
    parse_long_date,
    nullify_missing,
    strip,
    normalize_whitespace,
    union,
)

CLEAN_CATALOG = clean_catalog_sql("catalog_raw")

FILL_MISSING = """
    SELECT * REPLACE (
        coalesce(director, 'Unknown') AS director, coalesce(cast_list, 'Not specified') AS cast_list,
        coalesce(country, 'Unknown') AS country, coalesce(date_added, 'Not specified') AS date_added,
        coalesce(rating, 'Not specified') AS rating, coalesce(duration, 'Not specified') AS duration)
    FROM catalog_raw"""

_NORMALIZED_COLUMNS = ", ".join(
    f"{normalize_whitespace(name)} AS {name}"
    for name in CATALOG_COLUMNS
    if name != "release_year"
)
NORMALIZE_TEXT = f"SELECT * REPLACE ({_NORMALIZED_COLUMNS}) FROM catalog_raw"

REPAIR_MISPLACED = """
    SELECT * REPLACE (
        if(contains(raw.rating, 'min'), 'Not specified', raw.rating) AS rating,
        if(contains(raw.rating, 'min'), raw.rating, raw.duration) AS duration)
    FROM catalog_raw raw"""

FILTER_CONTAINS = "SELECT * FROM catalog_raw WHERE contains(rating, 'min')"

PARSE_DATES = f"""
    SELECT date_text, {parse_long_date("date_text")} AS parsed_date,
        CASE WHEN date_text IS NULL THEN 'missing' WHEN parsed_date IS NULL THEN 'failed'
            WHEN date_text = {strip("date_text")} THEN 'parsed' ELSE 'rescued' END AS outcome,
        n_rows
    FROM (SELECT date_added AS date_text, count(*) AS n_rows FROM catalog_raw GROUP BY ALL)"""

REPAIR_MISPLACED_DURATIONS = f"""
    SELECT show_id, raw.rating AS old_rating, raw.duration AS old_duration, 'Not specified' AS rating,
        {normalize_whitespace("raw.rating")} AS duration, raw.duration IS NOT NULL AS overwritten
    FROM catalog_raw raw WHERE contains(raw.rating, 'min')"""

CATALOG_KEY_QUARANTINE = f"""
    WITH versions AS (SELECT *, count(*) AS n_copies FROM catalog_raw GROUP BY ALL)
    SELECT {CATALOG_SELECT_LIST}, n_copies, if(id IS NULL, 'missing_id', 'conflicting_id') AS reason
    FROM (SELECT *, {nullify_missing(normalize_whitespace("show_id"))} AS id FROM versions)
    QUALIFY id IS NULL OR count(*) OVER (PARTITION BY id) > 1"""

RELISTED_TITLE_GROUPS = f"""
    WITH RECURSIVE listings AS (
        SELECT show_id, release_year, lower({nullify_missing(normalize_whitespace("title"))}) AS title,
            lower({nullify_missing(normalize_whitespace("description"))}) AS description
        FROM catalog_raw WHERE show_id IS NOT NULL),
    links AS (
        SELECT a.show_id AS src, b.show_id AS dst FROM listings a JOIN listings b USING (release_year, title)
        UNION
        SELECT a.show_id, b.show_id FROM listings a JOIN listings b USING (release_year, description)),
    reach(src, dst) AS (
        FROM links UNION SELECT reach.src, links.dst FROM reach JOIN links ON reach.dst = links.src)
    SELECT src AS show_id, min(dst) AS work_id, count(*) AS n_ids FROM reach GROUP BY src HAVING n_ids > 1"""

_VIOLATION_CONDITIONS = {
    "implausible_year": "release_year < 1888 OR release_year > 2100",
    "added_before_release": "release_year BETWEEN 1888 AND 2100 AND year(date_added) < release_year",
    "film_in_seasons": "lower(show_type) = 'movie' AND regexp_full_match(duration, '[0-9]{1,6} Seasons?')",
    "series_in_minutes": "lower(show_type) = 'tv show' AND regexp_full_match(duration, '[0-9]{1,6} min')",
    "unreadable_duration": "NOT regexp_full_match(duration, '[0-9]{1,6} (min|Seasons?)|Not specified')",
}
IMPLAUSIBLE_LISTINGS = union(
    f"""SELECT show_id, '{rule}' AS rule, show_type, date_added, release_year, duration
        FROM ({CLEAN_CATALOG}) WHERE {condition}"""
    for rule, condition in _VIOLATION_CONDITIONS.items()
)
