"""The modelling queries in DuckDB SQL."""

from starmart.plans.sql_terms import (
    BRIDGES,
    MART_JOIN,
    bridge,
    clean_catalog_sql,
    parse_long_date,
    nullify_missing,
    strip,
    normalize_whitespace,
    union,
)


def build_star_sql(raw_table: str) -> dict[str, str]:
    """Return the SQL for each of the eight star schema tables of a raw catalogue, keyed by table name."""
    titles = clean_catalog_sql(raw_table)

    def build_dimension_sql(key_col: str, label_col: str) -> str:
        return f"SELECT DISTINCT dense_rank() OVER (ORDER BY {label_col}) AS {key_col}, {label_col} FROM ({titles})"

    return {
        "fact_title": f"""
            SELECT show_id, title, release_year, duration, description,
                dense_rank() OVER (ORDER BY show_type) AS type_key,
                dense_rank() OVER (ORDER BY rating) AS rating_key,
                strftime(date_added, '%Y%m%d')::BIGINT AS date_key
            FROM ({titles})""",
        "dim_type": build_dimension_sql("type_key", "show_type"),
        "dim_rating": build_dimension_sql("rating_key", "rating"),
        "dim_date": f"""
            SELECT d AS cal_date, strftime(d, '%Y%m%d')::BIGINT AS date_key, year(d) AS cal_year,
                'Q' || quarter(d) AS cal_quarter, month(d) AS cal_month, monthname(d) AS month_name,
                week(d) AS iso_week, day(d) AS cal_day, dayname(d) AS day_name, isodow(d) AS day_of_week,
                isodow(d) > 5 AS is_weekend
            FROM (SELECT unnest(generate_series(min(date_added), max(date_added), INTERVAL 1 DAY))::DATE AS d
                FROM ({titles}))""",
        **{f"bridge_{name}": bridge(name, raw_table) for name in BRIDGES},
    }


_STAR = build_star_sql("catalog_raw")
FACT_TITLE = _STAR["fact_title"]
DIM_TYPE = _STAR["dim_type"]
DIM_RATING = _STAR["dim_rating"]
DIM_DATE = _STAR["dim_date"]
BRIDGE_GENRE = _STAR["bridge_genre"]
BRIDGE_COUNTRY = _STAR["bridge_country"]
BRIDGE_DIRECTOR = _STAR["bridge_director"]
BRIDGE_ACTOR = _STAR["bridge_actor"]

_DIMENSION_KEYS = {
    "dim_type": "type_key",
    "dim_rating": "rating_key",
    "dim_date": "date_key",
}
BUILD_STAR = union(
    f"""SELECT '{name}' AS table_name, count(*) AS n_rows, count(DISTINCT {_DIMENSION_KEYS.get(name, "show_id")}) AS n_keys
        FROM ({table_sql})"""
    for name, table_sql in _STAR.items()
)

DATE_SPINE = f"SELECT cal_date FROM ({DIM_DATE})"

MIXED_DATE_LOAD = f"""
    WITH texts AS (SELECT *, {strip("date_added")} AS text FROM catalog_raw),
    days AS (
        SELECT *, CASE
            WHEN regexp_full_match(text, '[A-Za-z]{{3}} [0-9][0-9]?, [0-9]{{4}}') THEN try_strptime(text, '%b %d, %Y')
            WHEN regexp_full_match(text, '[0-9]{{4}}-[0-9][0-9]-[0-9][0-9]') THEN try_strptime(text, '%Y-%m-%d')
            WHEN regexp_full_match(text, '[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}}') THEN try_strptime(text, '%d/%m/%Y')
            ELSE {parse_long_date("text")} END::DATE AS day
        FROM texts)
    SELECT {normalize_whitespace("coalesce(show_id, 'nan')")} AS show_id, {normalize_whitespace("coalesce(title, 'nan')")} AS title,
        strftime(cal_date, '%Y%m%d')::BIGINT AS date_key, cal_date
    FROM (SELECT *, CASE WHEN year(day) > 0 THEN day END AS cal_date FROM days)"""

LOOKUP_KEYS = f"""
    SELECT {nullify_missing("show_id")} AS show_id,
        (SELECT min(type_key) FROM mart_type
            WHERE show_type IS NOT DISTINCT FROM {nullify_missing("titles.show_type")}) AS type_key,
        (SELECT min(rating_key) FROM mart_rating
            WHERE rating IS NOT DISTINCT FROM {nullify_missing("titles.rating")}) AS rating_key
    FROM ({clean_catalog_sql("catalog_raw")}) titles"""

LOOKUP_DATE_KEY = f"""
    SELECT show_id, (SELECT min(date_key) FROM mart_date WHERE cal_date = date_added) AS date_key
    FROM ({clean_catalog_sql("mart_source")})"""

DENORMALIZE_STAR = f"""
    SELECT mart_fact.*, show_type, rating, cal_date, cal_year, cal_quarter, cal_month, month_name, iso_week,
        cal_day, day_name, day_of_week, is_weekend
    FROM {MART_JOIN}"""

_MEMBER_LIST_COLUMNS = ", ".join(
    f"""(SELECT coalesce(list(DISTINCT {name} ORDER BY {name}), []) FROM mart_{name} link
        WHERE link.show_id = mart_fact.show_id AND {name} IS NOT NULL) AS {plural}"""
    for name, plural in zip(BRIDGES, ("genres", "countries", "directors", "actors"))
)
TITLE_WIDE_TABLE = f"SELECT show_id, title, release_year, show_type, rating, cal_date, {_MEMBER_LIST_COLUMNS} FROM {MART_JOIN}"
