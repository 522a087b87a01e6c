"""The dashboard queries in DuckDB SQL."""

from starmart.plans.sql_terms import BRIDGES, MART_JOIN, title_members_sql, union

_FACTS = f"SELECT show_id, cal_year, lower(show_type) AS show_type, lower(rating) AS rating FROM {MART_JOIN}"

_SLICED_LINKS = union(
    f"""SELECT slice_year, slice_type, '{name}' AS visual, lower({name}) AS label, count(*) AS n
        FROM mart_{name} JOIN (SELECT DISTINCT slice_year, slice_type, show_id FROM sliced) USING (show_id)
        WHERE {name} IS NOT NULL GROUP BY ALL"""
    for name in ("genre", "country", "director")
)
DASHBOARD_REFRESH = f"""
    WITH facts AS ({_FACTS}),
    sliced AS (
        SELECT cal_year AS slice_year, show_type AS slice_type, * FROM facts
            WHERE cal_year IS NOT NULL AND show_type IS NOT NULL
        UNION ALL SELECT cal_year, NULL, * FROM facts WHERE cal_year IS NOT NULL
        UNION ALL SELECT NULL, show_type, * FROM facts WHERE show_type IS NOT NULL
        UNION ALL SELECT NULL, NULL, * FROM facts),
    links AS ({_SLICED_LINKS})
    SELECT slice_year, slice_type, 'cards' AS visual, unnest(['titles', 'movies', 'series']) AS label,
        unnest([count(*), count(*) FILTER (show_type = 'movie'), count(*) FILTER (show_type = 'tv show')]) AS n
    FROM sliced GROUP BY slice_year, slice_type
    UNION ALL SELECT slice_year, slice_type, 'cards', 'directors', count(label)
        FROM (FROM sliced UNION ALL BY NAME FROM links WHERE visual = 'director') GROUP BY ALL
    UNION ALL SELECT slice_year, slice_type, 'trend', cal_year::VARCHAR, count(*)
        FROM sliced WHERE show_id IS NOT NULL AND cal_year IS NOT NULL GROUP BY ALL
    UNION ALL SELECT slice_year, slice_type, 'rating', rating, count(*)
        FROM sliced WHERE show_id IS NOT NULL GROUP BY ALL
    UNION ALL FROM links WHERE visual = 'country'
    UNION ALL FROM links WHERE visual = 'genre'
        QUALIFY row_number() OVER (PARTITION BY slice_year, slice_type ORDER BY n DESC, label) <= 10"""

SLICE_STAR = f"SELECT mart_fact.* FROM {MART_JOIN} WHERE cal_year IN (2012, 2013) AND lower(show_type) = 'movie'"

CROSS_FILTER = """
    SELECT * FROM mart_actor
    WHERE show_id IN (SELECT show_id FROM mart_fact)
        AND show_id IN (SELECT show_id FROM mart_genre WHERE lower(genre) IN ('drama films', 'comedy films'))
        AND show_id IN (SELECT show_id FROM mart_country WHERE lower(country) = 'veldmark')"""

FILTERED_BREAKDOWNS = f"""
    WITH selected AS (
        FROM ({_FACTS}) WHERE cal_year BETWEEN 2012 AND 2014 AND show_type = 'movie'
            AND show_id IN (SELECT show_id FROM mart_country WHERE lower(country) IN ('veldmark', 'torvessia')))
    SELECT 'rating' AS visual, rating AS label, count(*) AS n_titles FROM selected GROUP BY ALL
    UNION ALL (
        SELECT 'genre', lower(genre) AS label, count(*) AS n FROM mart_genre SEMI JOIN selected USING (show_id)
        WHERE genre IS NOT NULL GROUP BY ALL ORDER BY n DESC, label LIMIT 10)"""

KPI_CARDS = f"""
    SELECT count(*) AS n_titles, count(*) FILTER (show_type = 'movie') AS n_movies,
        count(*) FILTER (show_type = 'tv show') AS n_series,
        (SELECT count(DISTINCT lower(director)) FROM mart_director) AS n_directors
    FROM ({_FACTS})"""

ADDITIONS_TREND = union(
    f"""SELECT '{grain}' AS grain, date_trunc('{grain}', cal_date)::DATE AS period_start, count(*) AS n_titles
        FROM mart_fact JOIN mart_date USING (date_key) WHERE show_id IS NOT NULL GROUP BY ALL"""
    for grain in ("year", "quarter", "month", "week")
)

TOP_COUNTRIES = """
    SELECT row_number() OVER (ORDER BY n_titles DESC, folded) AS place, *
    FROM (SELECT lower(country) AS folded, min(country) AS country, count(*) AS n_titles
        FROM mart_country link WHERE link.country IS NOT NULL AND show_id IS NOT NULL GROUP BY folded)"""

_LINKS = union(
    f"SELECT '{name}' AS bridge, show_id, {name} AS member FROM ({title_members_sql(name)})"
    for name in BRIDGES
)
_RELATED_MEMBER_COUNTS = ", ".join(
    f"if(clicked.bridge = '{name}', 1, count(DISTINCT seen.member) FILTER (seen.bridge = '{name}')) AS n_{plural}"
    for name, plural in zip(BRIDGES, ("genres", "countries", "directors", "actors"))
)
MEMBER_DRILLTHROUGH = f"""
    WITH links AS MATERIALIZED ({_LINKS}),
    facts AS (
        SELECT bridge, member, count(*) AS n_titles, count(*) FILTER (lower(show_type) = 'movie') AS n_movies,
            count(*) FILTER (lower(show_type) = 'tv show') AS n_series
        FROM links JOIN mart_fact USING (show_id) LEFT JOIN mart_type USING (type_key) GROUP BY ALL),
    members AS (
        SELECT clicked.bridge, clicked.member, {_RELATED_MEMBER_COUNTS}
        FROM links clicked JOIN links seen USING (show_id) GROUP BY 1, 2)
    FROM facts JOIN members USING (bridge, member)"""
