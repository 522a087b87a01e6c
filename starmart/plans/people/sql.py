"""DuckDB SQL versions of the people queries. Approximate queries are represented by their exact results."""

from starmart.plans.sql_terms import names

_CREDITS = f"""
    SELECT show_id, release_year, 'director' AS credit, unnest({names("director")}) AS person FROM catalog_raw
    UNION ALL SELECT show_id, release_year, 'actor', unnest({names("cast_list")}) FROM catalog_raw"""

# Edge list of the co-star graph: all pairs of actors in the same cast list, including self-loops.
COSTAR_LINKS = f"""
    SELECT DISTINCT src, unnest(actors) AS dst
    FROM (SELECT actors, unnest(actors) AS src FROM (SELECT {names("cast_list")} AS actors FROM catalog_raw))"""

COLLABORATIONS = f"""
    FROM (SELECT show_id, release_year, director, unnest({names("cast_list")}) AS actor
        FROM (SELECT * REPLACE (unnest({names("director")}) AS director) FROM catalog_raw))
    WHERE director <> actor"""

EXACT_CREDIT_COUNTS = (
    f"SELECT credit, person, count(*) AS n_credits FROM ({_CREDITS}) GROUP BY ALL"
)

DIM_PERSON = f"""
    SELECT row_number() OVER (ORDER BY person) AS person_key, person,
        count(*) FILTER (credit = 'director') AS n_director_credits,
        count(*) FILTER (credit = 'actor') AS n_actor_credits
    FROM ({_CREDITS}) GROUP BY person"""

DIRECTOR_ACTOR_PAIRS = f"""
    SELECT director, actor, count(DISTINCT show_id) AS n_titles, min(release_year) AS first_year,
        max(release_year) AS last_year
    FROM ({COLLABORATIONS}) WHERE show_id IS NOT NULL GROUP BY ALL HAVING n_titles > 1"""

PERSON_CAREERS = f"""
    WITH careers AS (
        SELECT person, count(DISTINCT show_id) FILTER (credit = 'director') AS n_directed,
            count(DISTINCT show_id) FILTER (credit = 'actor') AS n_acted, count(DISTINCT show_id) AS n_titles,
            list_sort(list_distinct(list(release_year))) AS years
        FROM ({_CREDITS}) WHERE show_id IS NOT NULL GROUP BY person)
    SELECT * EXCLUDE (years), len(years) AS n_years, years[1] AS first_year, years[-1] AS last_year,
        list_max([years[i + 1] - years[i] FOR i IN range(1, len(years))]) AS longest_gap
    FROM careers"""

RELATED_TITLES = f"""
    WITH casts AS (SELECT DISTINCT show_id, person FROM ({_CREDITS}) WHERE credit = 'actor')
    SELECT a.show_id, row_number() OVER (PARTITION BY a.show_id ORDER BY count(*) DESC, b.show_id) AS place,
        b.show_id AS related_id, count(*) AS n_shared
    FROM casts a JOIN casts b USING (person) WHERE a.show_id <> b.show_id
    GROUP BY a.show_id, b.show_id HAVING n_shared > 1 QUALIFY place <= 5"""

COSTAR_COMPONENTS = f"""
    WITH RECURSIVE links AS MATERIALIZED ({COSTAR_LINKS}),
    smallest(actor, component) USING KEY (actor) AS (
        SELECT src, min(dst) FROM links GROUP BY src
        UNION ALL
        SELECT known.actor, min(news.component)
        FROM smallest news JOIN links ON news.actor = src JOIN recurring.smallest known ON dst = known.actor
        WHERE news.component < known.component GROUP BY known.actor)
    SELECT *, count(*) OVER (PARTITION BY component) AS n_actors FROM smallest"""

COSTAR_DISTANCE = f"""
    WITH RECURSIVE links AS MATERIALIZED ({COSTAR_LINKS}),
    reached(actor, hops) USING KEY (actor) AS (
        (SELECT person, 0::BIGINT FROM ({_CREDITS}) WHERE credit = 'actor'
            GROUP BY person ORDER BY count(DISTINCT show_id) DESC, person LIMIT 1)
        UNION ALL
        SELECT DISTINCT dst, hops + 1 FROM reached JOIN links ON actor = src
        WHERE dst NOT IN (SELECT actor FROM recurring.reached))
    SELECT actor, hops FROM (SELECT DISTINCT src AS actor FROM links) LEFT JOIN reached USING (actor)"""
