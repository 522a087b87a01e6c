"""The audit queries in DuckDB SQL."""

from starmart.plans.dashboard.sql import KPI_CARDS
from starmart.plans.sql_terms import (
    BRIDGES,
    MART_JOIN,
    bridge,
    clean_catalog_sql,
    parse_long_date,
    nullify_missing,
    normalize_whitespace,
    union,
)

_DIMENSIONS = ("type", "rating", "date")
_MEMBERS = union(
    f"SELECT '{name}' AS bridge, show_id, {name} AS member FROM mart_{name}"
    for name in BRIDGES
)


def _build_checks_sql(violations: dict[str, str]) -> str:
    counts = union(
        f"SELECT '{name}' AS check_name, ({count_sql})::BIGINT AS violations"
        for name, count_sql in violations.items()
    )
    return f"""
        SELECT check_name, if(check_name = 'missing_date', 'warning', 'error') AS severity, violations,
            violations = 0 AS passed
        FROM ({counts})"""


def _append_verdict(checks_sql: str) -> str:
    return f"""
        WITH checks AS MATERIALIZED ({checks_sql})
        FROM checks UNION ALL
        SELECT 'verdict', 'error', count(*), count(*) = 0 FROM checks WHERE severity = 'error' AND NOT passed"""


ORPHAN_FOREIGN_KEYS = union(
    f"""SELECT '{name}_key' AS key_name, {name}_key AS key_value, count(*) AS n_rows
        FROM mart_fact ANTI JOIN mart_{name} USING ({name}_key) WHERE {name}_key IS NOT NULL GROUP BY ALL"""
    for name in _DIMENSIONS
)

BRIDGE_ORPHANS = f"""
    SELECT bridge, link.show_id, count(*) AS n_rows
    FROM ({_MEMBERS}) link ANTI JOIN mart_fact ON link.show_id IS NOT DISTINCT FROM mart_fact.show_id
    GROUP BY ALL"""

CHECK_ROW_COUNT = _build_checks_sql(
    {
        "row_count": "abs((SELECT count(*) FROM mart_source) - (SELECT count(*) FROM mart_fact))"
    }
)
CHECK_PRIMARY_KEY = _build_checks_sql(
    {"primary_key": "SELECT count(*) - count(DISTINCT show_id) FROM mart_fact"}
)
CHECK_FOREIGN_KEYS = _build_checks_sql(
    {
        f"{name}_key": f"SELECT count(*) FROM ({ORPHAN_FOREIGN_KEYS}) WHERE key_name = '{name}_key'"
        for name in _DIMENSIONS
    }
)
CHECK_NULL_KEYS = _build_checks_sql(
    {"missing_date": "SELECT count(*) - count(date_key) FROM mart_fact"}
)
CHECK_BRIDGE_ORPHANS = _build_checks_sql(
    {
        name: f"SELECT count(*) FROM ({BRIDGE_ORPHANS}) WHERE bridge = '{name}'"
        for name in BRIDGES
    }
)
_ALL_CHECKS = union(
    [
        CHECK_ROW_COUNT,
        CHECK_PRIMARY_KEY,
        CHECK_FOREIGN_KEYS,
        CHECK_NULL_KEYS,
        CHECK_BRIDGE_ORPHANS,
    ]
)

VERIFY_STAR = _append_verdict(_ALL_CHECKS)

VALIDATION_VERDICT = f"""
    SELECT count(*) FILTER (severity = 'error') AS n_errors, count(*) FILTER (severity = 'warning') AS n_warnings,
        n_errors = 0 AS passed
    FROM ({_ALL_CHECKS}) WHERE violations > 0"""

BUILD_AND_VERIFY_STAR = _append_verdict(
    _build_checks_sql(
        {
            "primary_key": f"SELECT count(*) - count(DISTINCT {nullify_missing(normalize_whitespace('show_id'))}) FROM catalog_raw",
            "missing_date": f"SELECT count(*) - count({parse_long_date('date_added')}) FROM catalog_raw",
            **dict.fromkeys(
                ["row_count", "type_key", "rating_key", "date_key", *BRIDGES], "0"
            ),
        }
    )
)

PRIMARY_KEY_VIOLATIONS = """
    SELECT show_id, count(*) AS n_rows, count(DISTINCT mart_fact) AS n_versions
    FROM mart_fact GROUP BY show_id HAVING n_rows > 1 OR show_id IS NULL"""

STAR_COVERAGE_GAPS = union(
    [
        *(
            f"""SELECT 'mart_{name}' AS table_name, 'unused_rows' AS issue, count(*) AS n
                FROM mart_{name} ANTI JOIN mart_fact USING ({name}_key)"""
            for name in _DIMENSIONS
        ),
        *(
            f"""SELECT 'mart_{name}', 'titles_without_rows', count(DISTINCT show_id)
                FROM mart_fact ANTI JOIN mart_{name} USING (show_id)
                UNION ALL SELECT 'mart_{name}', 'repeated_rows', count(*) - count(DISTINCT (show_id, {name}))
                FROM mart_{name}
                UNION ALL SELECT 'mart_{name}', 'null_members', count(*) - count({name}) FROM mart_{name}"""
            for name in BRIDGES
        ),
    ]
)

UNDATED_TITLES = f"""
    WITH source AS (SELECT {normalize_whitespace("show_id")} AS id, date_added, {parse_long_date("date_added")} AS day FROM mart_source)
    SELECT show_id, title,
        CASE WHEN NOT EXISTS (FROM source WHERE id = show_id) THEN 'no_source'
            WHEN EXISTS (FROM source WHERE id = show_id AND day IS NOT NULL) THEN 'lost'
            WHEN EXISTS (FROM source WHERE id = show_id AND date_added IS NOT NULL) THEN 'unreadable'
            ELSE 'missing' END AS cause
    FROM mart_fact WHERE date_key IS NULL"""

_TEXT_COLUMNS = ("show_id", "title", "duration", "description", "show_type", "rating")
SOURCE_FACT_RECONCILIATION = f"""
    WITH expected AS (
        SELECT {", ".join(f"{nullify_missing(name)} AS {name}" for name in _TEXT_COLUMNS)}, release_year, date_added
        FROM ({clean_catalog_sql("mart_source")})),
    actual AS (SELECT {", ".join(_TEXT_COLUMNS)}, release_year, cal_date FROM {MART_JOIN}),
    marked AS (
        SELECT show_id, 'source' AS side FROM expected
        UNION ALL SELECT show_id, 'fact' FROM actual
        UNION ALL SELECT show_id, 'source only' FROM (FROM expected EXCEPT ALL FROM actual)
        UNION ALL SELECT show_id, 'fact only' FROM (FROM actual EXCEPT ALL FROM expected))
    SELECT show_id, count(*) FILTER (side = 'source') AS n_source, count(*) FILTER (side = 'fact') AS n_fact,
        count(*) FILTER (side = 'source only') AS n_source_only,
        count(*) FILTER (side = 'fact only') AS n_fact_only
    FROM marked GROUP BY show_id HAVING n_source_only + n_fact_only > 0"""

_EXPECTED_LINKS = union(
    f"""SELECT '{name}' AS bridge, {nullify_missing("show_id")} AS show_id, {nullify_missing(name)} AS member
        FROM ({bridge(name, "mart_source")})"""
    for name in BRIDGES
)
SOURCE_BRIDGE_RECONCILIATION = f"""
    SELECT bridge, show_id, member, count(*) FILTER (expected) AS n_expected,
        count(*) FILTER (NOT expected) AS n_actual
    FROM (SELECT *, true AS expected FROM ({_EXPECTED_LINKS}) UNION ALL SELECT *, false FROM ({_MEMBERS}))
    GROUP BY ALL HAVING n_expected <> n_actual"""

BRIDGE_STATS = union(
    f"""SELECT '{name}' AS bridge, count(*) AS n_rows, count(DISTINCT show_id) AS n_titles,
            count(DISTINCT {name}) AS n_sensitive, count(DISTINCT lower({name})) AS n_insensitive
        FROM mart_{name}"""
    for name in BRIDGES
)

CASE_VARIANT_COUNTS = f"""
    SELECT bridge, n_sensitive, n_insensitive, n_sensitive - n_insensitive AS n_surplus
    FROM ({BRIDGE_STATS}) WHERE bridge <> 'genre'"""

_SPELLINGS = f"""
    SELECT bridge, lower(member) AS folded, member AS spelling, count(*) AS n_rows
    FROM ({_MEMBERS}) WHERE member IS NOT NULL GROUP BY ALL"""

CASE_VARIANT_EXAMPLES = f"""
    SELECT bridge, row_number() OVER (PARTITION BY bridge ORDER BY folded, spelling) AS place, folded, spelling
    FROM (FROM ({_SPELLINGS}) WHERE bridge <> 'genre' QUALIFY count(*) OVER (PARTITION BY bridge, folded) > 1)
    QUALIFY place <= 4"""

CANONICAL_SPELLINGS = f"""
    SELECT bridge, spelling,
        first(spelling) OVER (PARTITION BY bridge, folded ORDER BY n_rows DESC, spelling) AS canonical, n_rows
    FROM ({_SPELLINGS}) QUALIFY spelling <> canonical"""

# DuckDB's `levenshtein` counts bytes, so edit distance 1 is matched as a common prefix and suffix around one character.
SIMILAR_PERSON_NAMES = f"""
    WITH people AS (
        SELECT folded AS name, sum(n_rows)::BIGINT AS n_rows FROM ({_SPELLINGS})
        WHERE bridge IN ('director', 'actor') GROUP BY ALL),
    cuts AS (SELECT *, unnest(range(length(name) + 1)) AS cut FROM people),
    frames AS (
        SELECT name, n_rows, left(name, cut) AS head,
            unnest([substr(name, cut + 1), substr(name, cut + 2)]) AS tail
        FROM cuts)
    SELECT DISTINCT a.name AS name_a, b.name AS name_b, a.n_rows AS n_rows_a, b.n_rows AS n_rows_b
    FROM frames a JOIN frames b USING (head, tail) WHERE a.name < b.name"""

TITLES_BY_YEAR = (
    f"SELECT cal_year, count(show_id) AS n_titles FROM {MART_JOIN} GROUP BY ALL"
)

TITLES_BY_RATING = f"""
    SELECT row_number() OVER (ORDER BY count(show_id) DESC, rating NULLS LAST) AS place, rating,
        count(show_id) AS n_titles
    FROM {MART_JOIN} GROUP BY rating"""

TITLES_BY_TYPE = f"""
    SELECT show_type, count(*) AS n_titles FROM {MART_JOIN} WHERE show_type IS NOT NULL GROUP BY ALL"""

TOP_GENRES = """
    SELECT row_number() OVER (ORDER BY count(show_id) DESC, genre) AS place, genre, count(show_id) AS n_titles
    FROM mart_genre WHERE genre IS NOT NULL GROUP BY genre QUALIFY place <= 10"""

RECONCILIATION_SUMMARY = f"""
    SELECT 'titles' AS metric, count(*) AS n FROM mart_fact
    UNION ALL SELECT 'movies', count(*) FROM {MART_JOIN} WHERE show_type = 'Movie'
    UNION ALL SELECT 'series', count(*) FROM {MART_JOIN} WHERE show_type = 'TV Show'
    UNION ALL SELECT 'undated', count(*) FROM mart_fact WHERE date_key IS NULL
    UNION ALL SELECT bridge || '_rows', n_rows FROM ({BRIDGE_STATS})
    UNION ALL SELECT replace(bridge || 's', 'ys', 'ies'), n_sensitive FROM ({BRIDGE_STATS})
    UNION ALL SELECT bridge || 's_folded', n_insensitive FROM ({BRIDGE_STATS})
        WHERE bridge IN ('director', 'actor')"""

DASHBOARD_RECONCILIATION = union(
    f"""SELECT metric AS card, n AS n_audit, (SELECT n_{card} FROM ({KPI_CARDS})) AS n_dashboard,
            (SELECT n_{card} FROM ({KPI_CARDS})) - n AS difference
        FROM ({RECONCILIATION_SUMMARY}) WHERE metric = '{card}' """
    for card in ("titles", "movies", "series", "directors")
)

REPAIR_STAR = f"""
    WITH kept AS (
        SELECT show_id FROM (SELECT DISTINCT *, {nullify_missing(normalize_whitespace("show_id"))} AS id FROM mart_fact)
        WHERE id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY id) = 1)
    SELECT 'fact_title' AS table_name, count(*) AS n_before, (SELECT count(*) FROM kept) AS n_after FROM mart_fact
    UNION ALL """ + union(
    f"""SELECT 'bridge_{name}', (SELECT count(*) FROM mart_{name}), count(DISTINCT (show_id, {name}))
        FROM mart_{name} SEMI JOIN kept USING (show_id) WHERE {name} IS NOT NULL"""
    for name in BRIDGES
)
