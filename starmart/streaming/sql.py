"""DuckDB reference SQL for the results of the streaming queries after all input has been processed."""

from starmart.plans.exchange.sql import ACCEPTED_ROWS, CSV_REJECTED_RECORDS
from starmart.plans.maintenance.sql import CATALOG_UPSERT, IS_LATEST
from starmart.plans.sql_terms import (
    BRIDGES,
    bridge,
    clean_catalog_sql,
    parse_long_date,
    names,
    normalize_whitespace,
)

# Replace `show_id` with a hash of the file name so that cleaned rows and bridge rows can be counted per file.
_ACCEPTED_ROWS_BY_FILE = (
    f"(SELECT * REPLACE (md5(file_name) AS show_id) FROM ({ACCEPTED_ROWS}))"
)
_LINK_COUNTS = ", ".join(
    f"(SELECT count(*) FROM ({bridge(name, 'accepted')}) WHERE show_id = md5(files.file_name)) AS n_{plural}"
    for name, plural in zip(BRIDGES, ("genres", "countries", "directors", "actors"))
)
STREAM_CSV_LOAD = f"""
    WITH accepted AS MATERIALIZED {_ACCEPTED_ROWS_BY_FILE}, titles AS ({clean_catalog_sql("accepted")})
    SELECT file_name,
        (SELECT count(*) FROM titles WHERE show_id = md5(file_name)) AS n_loaded,
        (SELECT count(*) FROM titles WHERE show_id = md5(file_name) AND date_added IS NULL) AS n_undated,
        (SELECT count(*) FROM ({CSV_REJECTED_RECORDS}) WHERE file_name = files.file_name) AS n_rejected,
        {_LINK_COUNTS}
    FROM (SELECT DISTINCT file_name FROM catalog_csv) files"""

_ORPHAN_FLAGS = ", ".join(
    f"{name}_key IS NOT NULL AND {name}_key NOT IN (SELECT {name}_key FROM mart_{name}) AS orphan_{name}"
    for name in ("type", "rating", "date")
)
STREAM_KEY_CHECK = f"""
    SELECT * FROM (SELECT show_id, type_key, rating_key, date_key, {_ORPHAN_FLAGS} FROM mart_fact)
    WHERE orphan_type OR orphan_rating OR orphan_date"""

STREAM_CATALOG_STATE = f"""
    SELECT show_id, change_id, changed_at, change_kind = 'delete' AS is_deleted, title, show_type, rating,
        count(DISTINCT change_id) OVER (PARTITION BY show_id) AS n_changes
    FROM catalog_changes WHERE show_id IS NOT NULL QUALIFY {IS_LATEST}"""

STREAM_GENRE_TREND = f"""
    SELECT date_trunc('month', date_added)::DATE AS month_start, genre, count(*) AS n_titles
    FROM (SELECT date_added, unnest(string_split(listed_in, ', ')) AS genre FROM ({clean_catalog_sql("catalog_raw")}))
    GROUP BY ALL"""

STREAM_QUALITY_MONITOR = f"""
    SELECT changed_at::DATE AS change_day, count(*) AS n_changes, count(*) FILTER (deleted) AS n_deletes,
        count(*) FILTER (received_at > changed_at + INTERVAL 24 HOURS) AS n_late,
        count(*) - count(show_id) AS n_missing_id,
        count(*) FILTER (NOT deleted AND director IS NULL) AS n_missing_director,
        count(*) FILTER (NOT deleted AND contains(rating, 'min')) AS n_misplaced,
        count(*) FILTER (NOT deleted AND ({parse_long_date("date_added")}) IS NULL) AS n_undated
    FROM (SELECT DISTINCT *, change_kind = 'delete' AS deleted FROM catalog_changes) GROUP BY change_day"""

STREAM_KPI_CARDS = f"""
    WITH merged AS (
        SELECT lower({normalize_whitespace("show_type")}) AS show_type, {names("coalesce(director, 'unknown')")} AS directors
        FROM ({CATALOG_UPSERT}))
    SELECT count(*) AS n_titles, count(*) FILTER (show_type = 'movie') AS n_movies,
        count(*) FILTER (show_type = 'tv show') AS n_series,
        (SELECT count(*) FROM (SELECT DISTINCT unnest(directors) FROM merged)) AS n_directors
    FROM merged"""
