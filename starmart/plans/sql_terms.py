"""DuckDB SQL fragments shared by the `sql` modules.

They implement the rules independently of the Spark code, so that tests catch a bug in either implementation.
"""

from collections.abc import Iterable

WHITESPACE_PATTERN = r"[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
NULL_TOKENS = """('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
    'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"""

CATALOG_COLUMNS = (
    "show_id",
    "show_type",
    "title",
    "director",
    "cast_list",
    "country",
    "date_added",
    "release_year",
    "rating",
    "duration",
    "listed_in",
    "description",
)
CATALOG_SELECT_LIST = ", ".join(CATALOG_COLUMNS)
BRIDGES = ("genre", "country", "director", "actor")

MART_JOIN = """mart_fact
    LEFT JOIN mart_type USING (type_key)
    LEFT JOIN mart_rating USING (rating_key)
    LEFT JOIN mart_date USING (date_key)"""


def union(queries: Iterable[str]) -> str:
    """Combine the queries with UNION ALL."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def strip(expr: str) -> str:
    """Return SQL that trims leading and trailing whitespace."""
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_whitespace(expr: str) -> str:
    """Return SQL that replaces each run of line breaks with a space and trims the result."""
    return strip(rf"regexp_replace({expr}, '[\r\n]+', ' ', 'g')")


def nullify_missing(expr: str) -> str:
    """Return SQL that replaces missing-value tokens with null."""
    return f"CASE WHEN {expr} NOT IN {NULL_TOKENS} THEN {expr} END"


def parse_long_date(expr: str) -> str:
    """Return SQL that parses a date like "March 7, 2021", yielding null for invalid input."""
    parsed_date = f"try_strptime({strip(expr)}, '%B %d, %Y')::DATE"
    valid_prefixes = f"[lower(strftime({parsed_date}, '%B %d, ')), lower(strftime({parsed_date}, '%B %-d, '))]"
    return f"""CASE WHEN regexp_matches({strip(expr)}, ', [0-9]{{4}}$') AND year({parsed_date}) > 0
        AND list_contains({valid_prefixes}, lower({strip(expr)})[:-5]) THEN {parsed_date} END"""


def names(expr: str) -> str:
    """Return SQL that splits a comma-separated list into normalized, lowercase, non-empty items."""
    return f"[name FOR name IN [lower({normalize_whitespace('item')}) FOR item IN string_split({expr}, ',')] IF name <> '']"


def clean_catalog_sql(table: str) -> str:
    """Return a query that cleans a raw catalog table."""

    def fill_and_normalize(column: str, default: str = "nan") -> str:
        return normalize_whitespace(f"coalesce({column}, '{default}')")

    return f"""
        SELECT {fill_and_normalize("show_id")} AS show_id, {fill_and_normalize("show_type")} AS show_type, {fill_and_normalize("title")} AS title,
            {fill_and_normalize("director", "Unknown")} AS director, {fill_and_normalize("cast_list", "Not specified")} AS cast_list,
            {fill_and_normalize("country", "Unknown")} AS country, {parse_long_date("date_added")} AS date_added, release_year,
            if(contains(raw.rating, 'min'), 'Not specified', {fill_and_normalize("raw.rating", "Not specified")}) AS rating,
            {fill_and_normalize("if(contains(raw.rating, 'min'), raw.rating, raw.duration)", "Not specified")} AS duration,
            {fill_and_normalize("listed_in")} AS listed_in, {fill_and_normalize("description")} AS description
        FROM {table} raw"""


def bridge(name: str, table: str) -> str:
    """Return a query that builds the named bridge table from a raw catalog table."""
    if name == "genre":
        return f"SELECT show_id, unnest(string_split(listed_in, ', ')) AS genre FROM ({clean_catalog_sql(table)})"
    column = "cast_list" if name == "actor" else name
    exploded_sql = f"SELECT show_id, unnest(string_split({column}, ',')) AS item FROM ({clean_catalog_sql(table)})"
    trimmed_sql = f"SELECT show_id, {strip('item')} AS {name} FROM ({exploded_sql})"
    return (
        trimmed_sql if name == "country" else f"FROM ({trimmed_sql}) WHERE {name} <> ''"
    )


def title_members_sql(name: str) -> str:
    """Return a query for the distinct lowercase members of a mart bridge table, per title in the fact table."""
    return f"""
        SELECT DISTINCT show_id, lower({name}) AS {name} FROM mart_{name}
        WHERE {name} IS NOT NULL AND show_id IN (SELECT show_id FROM mart_fact)"""
