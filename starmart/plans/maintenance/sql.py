"""The maintenance queries in DuckDB SQL."""

from starmart.plans.sql_terms import (
    BRIDGES,
    CATALOG_COLUMNS,
    CATALOG_SELECT_LIST,
    bridge,
    clean_catalog_sql,
    nullify_missing,
    union,
)

IS_LATEST = "row_number() OVER (PARTITION BY show_id ORDER BY changed_at DESC, change_id DESC) = 1"

CATALOG_UPSERT = f"""
    FROM catalog_raw ANTI JOIN catalog_changes USING (show_id)
    UNION ALL
    SELECT {CATALOG_SELECT_LIST} FROM catalog_changes WHERE show_id IS NOT NULL
    QUALIFY {IS_LATEST} AND change_kind <> 'delete'"""

_LINK_COUNTS = ", ".join(
    f"(SELECT count(*) FROM ({bridge(name, 'merged')}) link WHERE link.show_id = titles.show_id) AS n_{plural}"
    for name, plural in zip(BRIDGES, ("genres", "countries", "directors", "actors"))
)
STAR_INCREMENTAL_REFRESH = f"""
    WITH merged AS MATERIALIZED ({CATALOG_UPSERT})
    SELECT show_id, title, show_type, rating, date_added AS cal_date, {_LINK_COUNTS}
    FROM ({clean_catalog_sql("merged")}) titles"""

EXTEND_DIMENSION_KEYS = union(
    f"""SELECT '{name}' AS dimension, {name}_key AS dim_key, {label} AS label, false AS is_new FROM mart_{name}
        UNION ALL
        SELECT '{name}',
            (SELECT coalesce(max({name}_key), 0) FROM mart_{name}) + row_number() OVER (ORDER BY label NULLS LAST),
            label, true
        FROM (SELECT {nullify_missing(label)} AS label FROM ({clean_catalog_sql("catalog_raw")})
            EXCEPT SELECT {label} FROM mart_{name})"""
    for name, label in (("type", "show_type"), ("rating", "rating"))
)

TITLE_HISTORY = """
    WITH counted AS (
        SELECT *, change_kind = 'delete' AS deleted FROM catalog_changes WHERE show_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY show_id, changed_at ORDER BY change_id DESC) = 1),
    turns AS (
        FROM counted WINDOW in_time AS (PARTITION BY show_id ORDER BY changed_at)
        QUALIFY deleted OR lag(deleted, 1, true) OVER in_time
            OR lag(show_type) OVER in_time IS DISTINCT FROM show_type
            OR lag(rating) OVER in_time IS DISTINCT FROM rating)
    SELECT show_id, changed_at AS valid_from,
        lead(changed_at) OVER (PARTITION BY show_id ORDER BY changed_at) AS valid_to, show_type, rating
    FROM turns QUALIFY NOT deleted"""

TITLES_AS_OF = f"""
    WITH periods AS MATERIALIZED ({TITLE_HISTORY}),
    turns AS (SELECT DISTINCT unnest([valid_from, valid_to])::DATE AS day, show_type, rating FROM periods)
    SELECT day, turns.show_type, turns.rating,
        count(*) FILTER (valid_from::DATE = day) - count(*) FILTER (valid_to::DATE = day) AS net_change,
        count(*) FILTER (valid_from::DATE <= day AND coalesce(valid_to::DATE > day, true)) AS n_titles
    FROM turns JOIN periods
        ON turns.show_type IS NOT DISTINCT FROM periods.show_type AND turns.rating IS NOT DISTINCT FROM periods.rating
    GROUP BY 1, 2, 3 HAVING net_change <> 0"""

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN bool_or(raw.{name} IS DISTINCT FROM change.{name}) THEN '{name}' END"
    for name in CATALOG_COLUMNS[1:]
)
CATALOG_SNAPSHOT_DIFF = f"""
    WITH change AS (
        FROM catalog_changes WHERE show_id IS NOT NULL AND changed_at < TIMESTAMP '2026-03-01'
        QUALIFY {IS_LATEST}),
    compared AS (
        SELECT change.show_id, change_id, change_kind = 'delete' AS deleted, count(raw.show_id) > 0 AS listed,
            concat_ws(',', {_CHANGED_COLUMNS}) AS differing
        FROM change LEFT JOIN catalog_raw raw ON change.show_id = raw.show_id GROUP BY 1, 2, 3)
    SELECT show_id, CASE WHEN deleted THEN 'removed' WHEN listed THEN 'changed' ELSE 'added' END AS status,
        change_id, CASE WHEN status = 'changed' THEN differing END AS changed_columns
    FROM compared WHERE if(deleted, listed, NOT listed OR differing <> '')"""
