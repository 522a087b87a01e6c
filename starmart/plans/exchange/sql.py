"""DuckDB SQL equivalents of the CSV queries."""

from starmart.plans.model.sql import build_star_sql
from starmart.plans.sql_terms import CATALOG_COLUMNS, nullify_missing, union
from starmart.schemas import STAR_SCHEMAS, TEXT
from starmart.sources.tables import MART_TABLES

_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|(?:[^",][^,]*)?),'
_INTEGER_PATTERN = "-?[0-9]{1,18}"
_UNQUOTED_FIELD = """if(field[1] = '"', replace(field[2:-3], '""', '"'), field[:-2])"""

# All records with their parsed `cells` and, for invalid records, a rejection `reason`.
VALIDATED_RECORDS = f"""
    SELECT *, record_no <> 0 AND csv_text <> '' AS is_data,
        [{nullify_missing(_UNQUOTED_FIELD)} FOR field IN regexp_extract_all(csv_text || ',', '{_FIELD_PATTERN}')] AS cells,
        CASE WHEN NOT regexp_full_match(csv_text || ',', '(?:{_FIELD_PATTERN})*') THEN 'bad_quoting'
            WHEN len(cells) > 12 THEN 'too_many_fields'
            WHEN NOT regexp_full_match(cells[8], '{_INTEGER_PATTERN}') THEN 'bad_year' END AS reason
    FROM catalog_csv"""

_CELL_COLUMNS = ", ".join(
    f"cells[{position}] AS {name}"
    for position, name in enumerate(CATALOG_COLUMNS, start=1)
)
ACCEPTED_ROWS = f"""
    SELECT * REPLACE (try_cast(release_year AS BIGINT) AS release_year)
    FROM (SELECT file_name, {_CELL_COLUMNS} FROM ({VALIDATED_RECORDS}) WHERE is_data AND reason IS NULL)"""

CSV_INGEST = f"SELECT * EXCLUDE (file_name) FROM ({ACCEPTED_ROWS})"

CSV_REJECTED_RECORDS = f"""
    SELECT record_id, file_name, record_no, csv_text, reason FROM ({VALIDATED_RECORDS})
    WHERE is_data AND reason IS NOT NULL"""

CSV_INFER_SCHEMA = f"""
    WITH places AS (SELECT *, unnest(range(1, 13)) AS column_no FROM ({VALIDATED_RECORDS})),
    cells AS (
        SELECT file_name, column_no,
            CASE WHEN is_data AND coalesce(reason, 'bad_year') = 'bad_year' THEN cells[column_no] END AS cell
        FROM places)
    SELECT file_name, column_no, count(cell) AS n_values,
        count(*) FILTER (regexp_full_match(cell, '{_INTEGER_PATTERN}')) AS n_integers,
        if(n_values > 0 AND n_values = n_integers, 'bigint', 'string') AS inferred_type
    FROM cells GROUP BY file_name, column_no"""

CATALOG_CSV_TO_STAR = f"WITH accepted AS MATERIALIZED ({CSV_INGEST})" + union(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM ({table_sql})"
    for name, table_sql in build_star_sql("accepted").items()
)

_RELOADED_COLUMNS = ", ".join(
    f"{nullify_missing(name)} AS {name}"
    for name in CATALOG_COLUMNS
    if name != "release_year"
)
CSV_EXPORT_ROUNDTRIP = f"SELECT * REPLACE ({_RELOADED_COLUMNS}) FROM catalog_raw"

STAR_EXPORT_RELOAD = union(
    f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name,
            '{field.dataType.simpleString()}' AS data_type,
            count(*) AS n_rows, count(cell) AS n_filled, count(DISTINCT cell) AS n_distinct
        FROM (SELECT {nullify_missing(field.name) if field.dataType == TEXT else field.name} AS cell FROM {table})"""
    for name, table in MART_TABLES.items()
    for field in STAR_SCHEMAS[name]
)
