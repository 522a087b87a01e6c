"""Synthetic test data. All titles and names are fictional, and the data quality issues are intentional."""

import datetime as dt
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.sources.tables import TABLE_SCHEMAS

# Six catalog rows that together exercise every cleaning rule.
EDGE_CASE_CATALOG = [
    (
        "s1",
        "Movie",
        "Alpha",
        "Mei Lin-wu",
        "Ana Roy, Bo Park",
        "France, India",
        "December 31, 2020",
        2019,
        "PG",
        "90 min",
        "Dramas, Comedies",
        "Plain",
    ),
    (
        "s2",
        "TV Show",
        "Beta\r\nTwo",
        None,
        None,
        None,
        " January 3, 2021",
        2020,
        "TV-MA",
        "2 Seasons",
        "TV Dramas",
        'Says "hi",\nthen leaves',
    ),
    (
        "s3",
        "Movie",
        "Gamma",
        "Mei Lin-Wu",
        "Ana Roy, Ana Roy",
        ", France",
        "January 1, 2021",
        2017,
        "74 min",
        None,
        "Comedies",
        "\tPadded\xa0",
    ),
    (
        "s4",
        "Movie",
        "Delta",
        "Ed Oak,, Flo Ray,",
        "ÉVA SOL, Éva Sol",
        "India,",
        None,
        2018,
        None,
        "101 min",
        "Dramas,Comedies",
        None,
    ),
    (
        "s5",
        "TV Show",
        "Epsilon",
        " ",
        "Bo Park,",
        "india",
        "February 30, 2021",
        2021,
        "NR",
        None,
        None,
        "Bad date",
    ),
    (
        "s6",
        "Movie",
        "Zeta",
        "Ed Oak",
        "Bo Park",
        "France",
        "January 4, 2021",
        2021,
        "PG",
        "88 min",
        "Dramas,  Comedies",
        "Two spaces",
    ),
]

NULL_LIKE_VALUES = [None, None, "", " ", "N/A", "nan", " NULL", "\r\n"]
IDS = (
    ["s1"] * 40
    + [f"s{n}" for n in range(2, 70)]
    + [" s2", "s3\n", "S4", "s\r\n5", "s 5", "🎬", "ｚ"]
)
PEOPLE = (
    ["Ana Roy"] * 25
    + [f"Extra {n}" for n in range(60)]
    + [
        "ANA ROY",
        "Ana  Roy",
        "Ana\r\nRoy",
        "Anna Roy",
        "Naa Roy",
        "Éva Sol",
        "ÉVA SOL",
        "Eva Sol",
        "a",
        "ab",
        "b",
        "🎬",
        "🎬a",
        "ｚ",
        "Unknown",
        "Not specified",
        "not specified",
        "N/A",
        'Bo "B" Park',
    ]
)
COUNTRIES = ["Veldmark"] * 6 + [
    "VELDMARK",
    "Torvessia",
    "torvessia",
    "Émbrala",
    "Unknown",
    "not specified",
]
GENRES = ["Drama Films"] * 6 + [
    "drama films",
    "Comedy Films",
    " Comedy Films",
    *(f"G{n}" for n in range(12)),
]
TEXTS = [f"Story {n}" for n in range(150)] + [
    "STORY 1",
    " story 2\xa0",
    "Story\n3",
    'a "b", c',
    '"',
    '""',
    "back\\slash\\",
    "x\ry",
    "#tag",
    "'",
    "\0",
]
DATES = [
    "March 7, 2021",
    "March 07, 2021",
    " MARCH 8, 2021\xa0",
    "may 31, 2019",
    "January 3, 2021",
    "February 29, 2020",
    "February 29, 2021",
    "Mar 7, 2021",
    "March  7, 2021",
    "March 7,2021",
    "March 7, 21",
    "March 007, 2021",
    "March 0, 2021",
    "March 7, 0000",
    "March\n7, 2021",
    "March 7, 2021 x",
    "2021-03-07",
]
YEARS = [None, 0, -5, 19, 2005, 2012, 2012, 2013, 2020, 2024, 2025, 9999]
RATINGS = [
    "ALL",
    "all",
    "NR",
    " NR",
    "F-12",
    "Not specified",
    "74 min",
    " 8 min\n",
    "9\nmin",
    "MIN",
    "admin",
]
DURATIONS = [
    "95 min",
    "007 min",
    "0 min",
    " 120 min\t",
    "61 min",
    "999999 min",
    "1234567 min",
    "95  min",
    "95 MIN",
    "٣ min",
    "1 Season",
    "2 Season",
    "3 Seasons",
    "3 seasons",
    "1h 35m",
]
MALFORMED_RECORDS = [
    "",
    " ",
    ",",
    '"',
    '""',
    '"""',
    'a,"b',
    'a,"b"c',
    'a,"b" ,c',
    'a, "b,c"',
    'a"b,c"',
    '"a""",b',
    'a,"b\\",c',
    "," * 11,
    "," * 12,
    "," * 13 + '"',
    '"a"\n',
    *(
        "a,b,c,d,e,f,g," + year
        for year in (
            "x",
            "+1",
            "-7",
            '"2020"',
            " 2020",
            "2020\n",
            "NA",
            '"NA"',
            "1.0",
            "٣",
            "9" * 18,
            "9" * 19,
            "-",
        )
    ),
]


def make_df(spark: SparkSession, rows, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns omitted from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow(rows, schema), schema)


def write_parquet_file(path: Path, rows, schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow(rows, schema), path)


def write_data_dir(folder: Path, **tables) -> str:
    """Write the given tables to a data directory and return its path. All other tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet_file(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def _to_arrow(rows, schema: StructType) -> pa.Table:
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every table in a data directory, with many nulls, duplicates, ties and hot keys."""
    generator = _RandomDataGenerator(seed)
    source_rows = generator.with_copies([generator.listing() for _ in range(150)])
    return {
        "catalog_raw": generator.with_copies(
            [*EDGE_CASE_CATALOG, *(generator.listing() for _ in range(200))]
        ),
        "catalog_csv": generator.records(),
        "catalog_changes": generator.with_copies(
            [generator.change(change_id) for change_id in range(150)]
        ),
        "mart_source": [
            *source_rows,
            (
                "s900",
                "Movie",
                "Kept",
                *[None] * 3,
                "January 2, 2012",
                1,
                "NR",
                "1",
                None,
                "",
            ),
        ],
        "mart_fact": [
            ("s900", "Kept", 1, "1", None, 1, 2, 20120102),
            *generator.with_copies(generator.facts()),
        ],
        "mart_type": [
            (1, "Movie"),
            (2, "TV Show"),
            (3, "movie"),
            (4, None),
            (6, "Movie"),
            (9, "Unused"),
        ],
        "mart_rating": [
            (1, "ALL"),
            (2, "NR"),
            (3, None),
            (4, "all"),
            (6, "NR"),
            (-3, "Unused"),
        ],
        "mart_date": _generate_date_rows(),
        "mart_genre": generator.links(GENRES),
        "mart_country": generator.links(COUNTRIES),
        "mart_director": generator.links(PEOPLE),
        "mart_actor": generator.links(PEOPLE),
    }


def _generate_date_rows() -> list[tuple]:
    """Generate about four years of date dimension rows, with a multi-month gap and one date under two keys."""
    days = [
        dt.date(2011, 1, 1) + dt.timedelta(n) for n in range(1400) if not 500 < n < 600
    ]
    rows = [
        (
            day,
            int(f"{day:%Y%m%d}"),
            day.year,
            f"Q{(day.month + 2) // 3}",
            day.month,
            f"{day:%B}",
            day.isocalendar().week,
            day.day,
            f"{day:%A}",
            day.isoweekday(),
            day.isoweekday() > 5,
        )
        for day in days
    ]
    return [*rows, (rows[0][0], 7, *rows[0][2:])]


class _RandomDataGenerator(random.Random):
    def value(self, pool: list):
        return self.choice(NULL_LIKE_VALUES if self.random() < 0.15 else pool)

    def items(self, pool: list, max_items: int):
        separators = [", "] * 6 + [",", " ,\xa0", ",,", ", , ", ",\n", ",  "]
        prefix = "".join(
            self.choice(pool) + self.choice(separators)
            for _ in range(self.randrange(max_items))
        )
        return self.value([prefix + self.choice(pool)] * 5 + [prefix])

    def with_copies(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))

    def listing(self) -> tuple:
        return (
            self.value(IDS),
            self.value(["Movie", "Movie", "movie ", "TV Show", "TV\nSHOW"]),
            self.value(TEXTS),
            self.items(PEOPLE, 2),
            self.items(PEOPLE, 5),
            self.items(COUNTRIES, 3),
            self.value(DATES),
            self.choice(YEARS),
            self.value(RATINGS),
            self.value(DURATIONS),
            self.items(GENRES, 3),
            self.value(TEXTS),
        )

    def change(self, change_id: int) -> tuple:
        changed_at = dt.datetime(2026, 2, 25) + dt.timedelta(
            hours=6 * self.randrange(24)
        )
        delay = dt.timedelta(seconds=self.choice([0, 60, 86_400, 86_401, 3_000_000]))
        operation = self.choice(["upsert", "upsert", "upsert", "delete", "DELETE"])
        row = list(
            self.choice(
                [self.listing(), self.listing(), self.choice(EDGE_CASE_CATALOG)]
            )
        )
        if row[0] == "s1":
            row[1], row[8] = self.choice(
                [("Movie", None), (None, None), ("Movie", "NR")]
            )
        return (change_id, operation, changed_at, changed_at + delay, *row)

    def records(self) -> list[tuple]:
        def format_field(value) -> str:
            text = "" if value is None else str(value)
            needs_quotes = any(char in text for char in ',"\r\n') or self.random() < 0.2
            return '"' + text.replace('"', '""') + '"' if needs_quotes else text

        texts = self.with_copies(
            [",".join(map(format_field, self.listing())) for _ in range(80)]
            + MALFORMED_RECORDS
        )
        rows = [(name, 0, '"header') for name in ("a.csv", "b.csv", "header only.csv")]
        rows += [
            (self.choice(["a.csv", "b.csv"]), record_no, text)
            for record_no, text in enumerate(texts, start=1)
        ]
        rows += [
            ("numbers.csv", 1, "1,2,,x"),
            ("numbers.csv", 2, '"3",NA,,4'),
            ("all bad.csv", 1, '"'),
        ]
        return [(record_id, *row) for record_id, row in enumerate(rows)]

    def facts(self) -> list[tuple]:
        dim_keys = [1, 1, 1, 2, 3, 4, 5, 6, 99, None]
        date_keys = [
            None,
            None,
            19000101,
            7,
            *(row[1] for row in self.sample(_generate_date_rows(), 25)),
        ]
        return [
            (
                self.value(IDS),
                self.value(TEXTS),
                self.choice(YEARS),
                self.value(DURATIONS),
                self.value(TEXTS),
                self.choice(dim_keys),
                self.choice(dim_keys),
                self.choice(date_keys),
            )
            for _ in range(200)
        ]

    def links(self, members: list) -> list[tuple]:
        return self.with_copies(
            [(self.value(IDS), self.value(members)) for _ in range(250)]
        )
