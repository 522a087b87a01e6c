"""DuckDB SQL equivalents of the analytical queries. For approximate queries, the SQL returns exact values."""

from starmart.plans.sql_terms import MART_JOIN, names, strip, title_members_sql, union

CATALOG_GROWTH_DAILY = f"""
    WITH added AS (
        SELECT cal_date, lower(show_type) AS show_type, count(*) AS n FROM {MART_JOIN}
        WHERE show_id IS NOT NULL AND cal_date IS NOT NULL GROUP BY ALL),
    grid AS (SELECT DISTINCT cal_date, unnest((SELECT list(DISTINCT show_type) FROM added)) AS show_type
        FROM mart_date)
    SELECT grid.cal_date, grid.show_type, coalesce(n, 0) AS n_added,
        (sum(n_added) OVER (by_day RANGE INTERVAL 27 DAYS PRECEDING))::BIGINT AS n_last_28_days,
        (sum(n_added) OVER by_day)::BIGINT AS n_total
    FROM grid LEFT JOIN added
        ON grid.cal_date = added.cal_date AND grid.show_type IS NOT DISTINCT FROM added.show_type
    WINDOW by_day AS (PARTITION BY grid.show_type ORDER BY grid.cal_date)"""

ADDITIONS_CALENDAR_PATTERN = """
    SELECT cal_month, day_of_week, count(*) AS n_days, sum(n)::BIGINT AS n_titles, avg(n) AS titles_per_day,
        max(n) AS busiest_day_titles
    FROM (SELECT date_key, cal_month, day_of_week, count(show_id) AS n
        FROM mart_date LEFT JOIN mart_fact USING (date_key) GROUP BY ALL)
    GROUP BY ALL"""

GENRE_YEAR_OVER_YEAR = f"""
    WITH years AS (
        SELECT DISTINCT show_id, cal_year FROM mart_fact JOIN mart_date USING (date_key)
        WHERE show_id IS NOT NULL),
    counts AS (
        SELECT genre, cal_year, count(*) AS n FROM years JOIN ({title_members_sql("genre")}) USING (show_id)
        GROUP BY ALL)
    SELECT this.genre, this.cal_year, this.n AS n_titles,
        this.n / (SELECT count(*) FROM years WHERE cal_year = this.cal_year) AS year_share,
        coalesce(previous.n, 0) AS n_previous, (this.n - previous.n) / previous.n AS growth
    FROM counts this
    LEFT JOIN counts previous ON this.genre = previous.genre AND this.cal_year = previous.cal_year + 1"""

RELEASE_LAG = f"""
    SELECT cal_year, show_type, count(*) AS n_titles, count(*) FILTER (lag = 0) AS n_same_year,
        count(*) FILTER (lag < 0) AS n_negative,
        list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_lag,
        list(lag ORDER BY lag)[(9 * count(*) + 9) // 10] AS p90_lag
    FROM (SELECT cal_year, lower(show_type) AS show_type, cal_year - release_year AS lag FROM {MART_JOIN})
    WHERE lag IS NOT NULL GROUP BY cal_year, show_type"""

FORECAST_ADDITIONS = f"""
    WITH calendar AS (SELECT date_key, 12 * year(cal_date) + month(cal_date) - 1 AS x FROM mart_date),
    counts AS (
        SELECT country, x, count(DISTINCT show_id) AS y
        FROM mart_fact JOIN calendar USING (date_key) JOIN ({title_members_sql("country")}) USING (show_id)
        GROUP BY ALL),
    history AS (
        SELECT country, unnest((SELECT range(min(x), max(x) + 1) FROM calendar)) AS x
        FROM (SELECT DISTINCT country FROM counts)),
    lines AS (
        SELECT country, if(count(*) = 1, 0, regr_slope(coalesce(y, 0), x)) AS slope, avg(x) AS mean_x,
            avg(coalesce(y, 0)) AS mean_y, unnest(range(max(x) + 1, max(x) + 13)) AS ahead
        FROM history LEFT JOIN counts USING (country, x) GROUP BY country)
    SELECT country, make_date(ahead // 12, ahead % 12 + 1, 1) AS month_start, slope,
        greatest(mean_y + slope * (ahead - mean_x), 0) AS forecast
    FROM lines"""

GENRE_COUNTRY_MATRIX = f"""
    SELECT genre, country, count(DISTINCT show_id) AS n_titles
    FROM ({title_members_sql("genre")}) JOIN ({title_members_sql("country")}) USING (show_id)
    GROUP BY CUBE (genre, country)"""

ALLOCATED_TITLES = union(
    f"""SELECT '{name}' AS bridge, {name} AS member, count(*) AS n_titles, sum(1 / n) AS allocated
        FROM (SELECT *, count(*) OVER (PARTITION BY show_id) AS n FROM ({title_members_sql(name)})) GROUP BY {name}"""
    for name in ("genre", "country")
)

TOP_PEOPLE_PER_COUNTRY = f"""
    WITH people AS (
        SELECT show_id, 'director' AS credit, director AS person FROM ({title_members_sql("director")})
        UNION ALL SELECT show_id, 'actor', actor FROM ({title_members_sql("actor")}))
    SELECT country, credit,
        row_number() OVER (PARTITION BY country, credit ORDER BY count(*) DESC, person) AS place,
        person, count(*) AS n_titles
    FROM people JOIN ({title_members_sql("country")}) USING (show_id)
    WHERE country NOT IN ('unknown', 'not specified') AND person NOT IN ('unknown', 'not specified')
    GROUP BY country, credit, person QUALIFY place <= 5"""

COPRODUCTION_PAIRS = f"""
    WITH links AS (
        SELECT *, count(*) OVER (PARTITION BY country) AS n FROM ({title_members_sql("country")})
        WHERE country <> 'unknown')
    SELECT a.country AS country_a, b.country AS country_b, count(*) AS n_titles,
        count(*) / (a.n + b.n - count(*)) AS overlap
    FROM links a JOIN links b USING (show_id) WHERE a.country < b.country
    GROUP BY a.country, b.country, a.n, b.n"""

GENRE_AFFINITY = f"""
    WITH links AS (SELECT *, count(*) OVER (PARTITION BY genre) AS n FROM ({title_members_sql("genre")}))
    SELECT a.genre, b.genre AS other_genre, count(*) AS n_titles, count(*) / a.n AS confidence,
        count(*) / a.n / (b.n / (SELECT count(DISTINCT show_id) FROM links)) AS lift
    FROM links a JOIN links b USING (show_id) WHERE a.genre <> b.genre
    GROUP BY a.genre, b.genre, a.n, b.n"""

_DURATION_TEXTS = f"""SELECT *, {strip("if(contains(rating, 'min'), rating, duration)")} AS text FROM catalog_raw"""

DURATION_STATS = f"""
    WITH measured AS (
        SELECT release_year,
            CASE WHEN regexp_full_match(text, '[0-9]{{1,6}} min') THEN 'minutes'
                WHEN regexp_full_match(text, '[0-9]{{1,6}} Seasons?') THEN 'seasons'
                ELSE 'unreadable' END AS unit,
            CASE WHEN unit <> 'unreadable' THEN split_part(text, ' ', 1)::BIGINT END AS n
        FROM ({_DURATION_TEXTS}))
    SELECT unit, release_year, count(*) AS n_titles, min(n) AS shortest, max(n) AS longest,
        avg(n) AS mean_length, median(n) AS median_length
    FROM measured GROUP BY ALL"""

EXACT_ACTOR_ROLLUP = f"""
    WITH lists AS (
        SELECT release_year, {names("country")} AS countries, unnest({names("cast_list")}) AS actor
        FROM catalog_raw),
    credits AS (SELECT *, unnest(if(len(countries) > 0, countries, ['unknown'])) AS country FROM lists)
    SELECT ['country_year', 'country', 'year', 'all'][grouping(country, release_year) + 1] AS grain,
        country, release_year, count(DISTINCT actor) AS n_actors
    FROM credits GROUP BY CUBE (country, release_year) HAVING n_actors > 0"""

RUNNING_TIMES_BY_GENRE = f"""
    SELECT genre, list(minutes) AS minutes
    FROM (SELECT unnest(list_distinct({names("listed_in")})) AS genre, split_part(text, ' ', 1)::BIGINT AS minutes
        FROM ({_DURATION_TEXTS}) WHERE regexp_full_match(text, '[0-9]{{1,6}} min'))
    GROUP BY genre"""
