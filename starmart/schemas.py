"""Schemas and constants for the title catalog and its star schema."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = LongType()
DATE = DateType()
FLAG = BooleanType()
TIME = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CATALOG_SCHEMA = build_schema(
    show_id=TEXT,
    show_type=TEXT,
    title=TEXT,
    director=TEXT,
    cast_list=TEXT,
    country=TEXT,
    date_added=TEXT,
    release_year=INTEGER,
    rating=TEXT,
    duration=TEXT,
    listed_in=TEXT,
    description=TEXT,
)
CHANGES_SCHEMA = StructType(
    [
        *build_schema(
            change_id=INTEGER, change_kind=TEXT, changed_at=TIME, received_at=TIME
        ),
        *CATALOG_SCHEMA,
    ]
)
CSV_RECORDS_SCHEMA = build_schema(
    record_id=INTEGER, file_name=TEXT, record_no=INTEGER, csv_text=TEXT
)

DIMENSIONS = ("type", "rating", "date")
BRIDGES = ("genre", "country", "director", "actor")
PLURALS = {
    "genre": "genres",
    "country": "countries",
    "director": "directors",
    "actor": "actors",
}

# Maps each credit role to the catalog column that lists the names.
ROLE_COLUMNS = {"director": "director", "actor": "cast_list"}

# Maps each lookup dimension to the catalog column whose distinct values are assigned surrogate keys.
DIMENSION_LABEL_COLUMNS = {"type": "show_type", "rating": "rating"}

STAR_SCHEMAS = {
    "fact_title": build_schema(
        show_id=TEXT,
        title=TEXT,
        release_year=INTEGER,
        duration=TEXT,
        description=TEXT,
        type_key=INTEGER,
        rating_key=INTEGER,
        date_key=INTEGER,
    ),
    "dim_type": build_schema(type_key=INTEGER, show_type=TEXT),
    "dim_rating": build_schema(rating_key=INTEGER, rating=TEXT),
    "dim_date": build_schema(
        cal_date=DATE,
        date_key=INTEGER,
        cal_year=INTEGER,
        cal_quarter=TEXT,
        cal_month=INTEGER,
        month_name=TEXT,
        iso_week=INTEGER,
        cal_day=INTEGER,
        day_name=TEXT,
        day_of_week=INTEGER,
        is_weekend=FLAG,
    ),
    "bridge_genre": build_schema(show_id=TEXT, genre=TEXT),
    "bridge_country": build_schema(show_id=TEXT, country=TEXT),
    "bridge_director": build_schema(show_id=TEXT, director=TEXT),
    "bridge_actor": build_schema(show_id=TEXT, actor=TEXT),
}

# The two content types.
MOVIE = "Movie"
SERIES_TYPE = "TV Show"

# Placeholders used to fill nulls during cleaning.
UNKNOWN = "Unknown"
NOT_SPECIFIED = "Not specified"

# Maps column names to CSV header names where they differ. Existing BI models depend on these headers.
CATALOG_HEADERS = {"show_type": "type", "cast_list": "cast"}
STAR_HEADERS = {
    "show_type": "type",
    "type_key": "TypeKey",
    "rating_key": "RatingKey",
    "date_key": "DateKey",
    "cal_date": "Date",
    "cal_year": "Year",
    "cal_quarter": "Quarter",
    "cal_month": "Month",
    "month_name": "Month_Name",
    "iso_week": "Week",
    "cal_day": "Day",
    "day_name": "Day_Name",
    "day_of_week": "Day_of_Week",
    "is_weekend": "Is_Weekend",
    "genre": "Genre",
    "country": "Country",
    "director": "Director",
    "actor": "Actor",
}
