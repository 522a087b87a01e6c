"""Tests for CSV reading and writing. All records are synthetic, and the malformed ones are intentional."""

import csv
import io
import random
from collections import Counter

import pytest
from pyspark.sql.types import StructType

from starmart import schemas
from starmart.functions.text import MISSING_TOKENS
from starmart.plans.exchange.deliveries import get_accepted_rows, validate_records
from starmart.plans.exchange.inputs import UnreadableCsvError, load_csv, read_catalog
from starmart.plans.exchange.load import ingest_deliveries, load_deliveries
from starmart.plans.model.build import build_star_schema
from starmart.sources.csv_records import read_records
from starmart.sources.csv_tables import read_csv, write_csv
from starmart.sources.star_files import (
    simulate_csv_round_trip,
    export_star,
    load_exported_star,
)
from starmart.sources.tables import MissingTablesError
from tests.compare import sort_rows, collect_sorted_rows
from tests.made_up import EDGE_CASE_CATALOG, make_df
from tests.work import counting_rows, recording_plans, recording_shuffle_reads

HEADER = [
    schemas.CATALOG_HEADERS.get(name, name) for name in schemas.CATALOG_SCHEMA.names
]
SPECIAL_CHARS = [
    '"',
    '"',
    ",",
    "\\",
    "\r",
    "\n",
    "\n",
    " ",
    "a",
    "#",
    "\0",
    "\t",
    "\N{ZERO WIDTH NO-BREAK SPACE}",
    "é",
]


def generate_special_char_rows(count: int) -> list[tuple]:
    rng = random.Random(1)
    return [
        tuple(
            "".join(rng.choices(SPECIAL_CHARS, k=rng.randint(1, 6))) for _ in range(3)
        )
        for _ in range(count)
    ]


def as_record(row) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(row)
    return buffer.getvalue().removesuffix("\r\n")


def make_records_df(spark, texts):
    return make_df(
        spark,
        [(n, "a.csv", n, text) for n, text in enumerate(texts, start=1)],
        schemas.CSV_RECORDS_SCHEMA,
    )


def test_round_trip_preserves_arbitrary_text(spark, tmp_path):
    schema = StructType.fromDDL("a string, b string, c string")
    rows = [
        *generate_special_char_rows(3000),
        ("a", "b", "c"),
        ('"' * 100_000, None, None),
        (None, None, None),
    ]
    write_csv(make_df(spark, rows, schema), str(tmp_path))
    assert collect_sorted_rows(read_csv(spark, str(tmp_path), schema)) == sort_rows(
        rows
    )
    assert collect_sorted_rows(load_csv(spark, str(tmp_path), schema, {})) == sort_rows(
        rows
    )


def test_field_splitting_matches_strict_csv_parser(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices('"",,a \\', k=rng.randint(1, 7))) for _ in range(3000)]
    for record in validate_records(make_records_df(spark, texts)).collect():
        try:
            fields = next(csv.reader([record.csv_text], strict=True))
        except csv.Error:
            assert record.reason == "bad_quoting"
        else:
            assert record.reason is None
            assert [record[name] or "" for name in schemas.CATALOG_SCHEMA.names] == (
                fields + [""] * 12
            )[:12]


def test_null_tokens_ignore_quoting_and_long_fields_are_not_truncated(spark):
    long_text = 'say "so",\n' * 50_000
    texts = [f'{token},"{token}", {token}' for token in MISSING_TOKENS] + [
        as_record([None, None, long_text])
    ]
    accepted_df = get_accepted_rows(
        validate_records(make_records_df(spark, texts))
    ).select("show_id", "show_type", "title")
    assert collect_sorted_rows(accepted_df) == sort_rows(
        (None, None, text) for text in [*(f" {t}" for t in MISSING_TOKENS), long_text]
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_are_preserved_across_many_input_splits(
    spark, settings, tmp_path, line_end
):
    settings({"spark.sql.files.maxPartitionBytes": "512"})
    texts = [
        *map(as_record, generate_special_char_rows(400)),
        "",
        'a 12" disc,b',
        as_record(["x\n" * 2000]),
        '"a"b,c',
        "z",
    ]
    contents = {"big one.csv": texts, "small.csv": texts[:3]}
    for name, records in contents.items():
        (tmp_path / name).write_text(
            line_end.join(["a,b,c", *records, ""]), "utf-8-sig", newline=""
        )

    actual = read_records(spark, str(tmp_path)).collect()
    assert len({record.record_id for record in actual}) == len(actual)
    assert sorted(
        (r.file_name.rpartition("/")[2], r.record_no, r.csv_text) for r in actual
    ) == [
        (name, record_no, text)
        for name, records in contents.items()
        for record_no, text in enumerate(["a,b,c", *records])
    ]


@pytest.mark.parametrize("block_bytes", ["128m", "2k"])
def test_unclosed_quote_rejects_only_its_own_line(
    spark, settings, tmp_path, block_bytes
):
    settings({"spark.sql.files.maxPartitionBytes": block_bytes})
    bad_record = 'x,Movie,"never closed,a'
    templates = {
        "plain": "s{},Movie,Title",
        "all quoted": '"s{}","Movie","Title"',
        "leading comma": 's{},Movie,", Title"',
        "empty quoted": 's{},"",Title',
        "line breaks": 's{},Movie,"Two\nlines"',
    }
    contents = {
        name: [bad_record, *map(template.format, range(300))]
        for name, template in templates.items()
    }
    contents |= {"bad alone": [bad_record], "sound alone": contents["plain"][1:]}
    (tmp_path / "in").mkdir()
    for name, records in contents.items():
        (tmp_path / "in" / name).write_text(
            "\n".join([as_record(HEADER), *records, ""])
        )

    outputs = ingest_deliveries(spark, str(tmp_path / "in"), str(tmp_path))
    accepted_counts = Counter(
        row.file_name.rpartition("/")[2] for row in outputs["accepted"].collect()
    )
    assert accepted_counts == dict.fromkeys([*templates, "sound alone"], 300)
    assert (
        collect_sorted_rows(
            outputs["rejected"].select("record_no", "csv_text", "reason")
        )
        == [(1, bad_record, "bad_quoting")] * 6
    )


@pytest.mark.parametrize("block_bytes", ["128m", "16", "5"])
def test_empty_duplicate_and_unclosed_records_are_independent_of_split_size(
    spark, settings, tmp_path, block_bytes
):
    settings({"spark.sql.files.maxPartitionBytes": block_bytes})
    contents = {
        "empty": [],
        "header alone": ["a,b"],
        "blank+repeated": ["", "1,2", "1,2", "", ",", '"\n\n"', '"\n\n"'],
        "long header": ['"a\nvery\nlong\nname",b', '"x\ny","z\nw"', "1,2"],
        "unclosed": [
            '"a,b',
            "1,2",
            '3,"x',
            "5,6",
            "7,8",
            '"9",0',
            '1,"y',
            "",
            "2,3",
            "4,5",
            "6,7",
            "8,9",
        ],
    }
    for name, records in contents.items():
        (tmp_path / name).write_text("".join(f"{record}\n" for record in records))

    actual = read_records(spark, str(tmp_path)).collect()
    assert sorted(
        (r.file_name.rpartition("/")[2], r.record_no, r.csv_text) for r in actual
    ) == sorted(
        (name, record_no, text)
        for name, records in contents.items()
        for record_no, text in enumerate(records)
    )


def test_empty_directory_loads_as_empty_tables(spark, tmp_path):
    (tmp_path / "in").mkdir()
    outputs = ingest_deliveries(spark, str(tmp_path / "in"), str(tmp_path))
    assert {name: df.count() for name, df in outputs.items()} == {
        "accepted": 0,
        "rejected": 0,
        "files": 0,
    }


def test_ingest_reads_each_line_three_times_and_shuffles_it_once(spark, tmp_path):
    n_records = 3000
    rows = [
        HEADER,
        *(
            [f"s{n}", "Movie", "One, line" if n % 100 else "Two\nlines"]
            for n in range(n_records)
        ),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("\n".join(map(as_record, rows)))
    with counting_rows(spark) as row_counts, recording_shuffle_reads(
        spark
    ) as shuffle_reads:
        outputs = ingest_deliveries(spark, str(tmp_path / "in"), str(tmp_path))
    assert outputs["accepted"].count() == n_records
    assert row_counts["read"] < 3.5 * n_records
    assert sum(shuffle_reads) < 1.5 * n_records


def test_maps_fields_by_header_and_rejects_files_with_missing_columns(spark, tmp_path):
    contents = {
        "reversed": [
            ["note", *HEADER[::-1]],
            *(["x", *row[::-1]] for row in EDGE_CASE_CATALOG),
        ],
        "short": [HEADER, ["s7", "Movie"]],
        "foreign": [["a", *HEADER[1:]], ["1", "2"]],
    }
    (tmp_path / "in").mkdir()
    for name, rows in contents.items():
        (tmp_path / "in" / name).write_text(
            "\r\n".join(map(as_record, rows)), "utf-8-sig", newline=""
        )

    outputs = ingest_deliveries(spark, str(tmp_path / "in"), str(tmp_path))
    assert collect_sorted_rows(outputs["accepted"].drop("file_name")) == [
        *EDGE_CASE_CATALOG,
        ("s7", "Movie", *[None] * 10),
    ]
    assert collect_sorted_rows(outputs["rejected"].select("csv_text", "reason")) == [
        ("1,2", "missing_columns")
    ]
    report = collect_sorted_rows(
        outputs["files"].select("unknown_columns", "missing_columns")
    )
    assert report == [([], []), (["a"], ["show_id"]), (["note"], [])]


def test_large_catalog_file_is_parsed_once_in_parallel(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "8k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rows = [
        [HEADER[1], HEADER[0], *HEADER[2:]],
        *(["Movie", f"s{n}", "Two\nlines"] for n in range(3000)),
    ]
    (tmp_path / "a.csv").write_text("\n".join(map(as_record, rows)))
    with recording_plans(spark) as plans:
        raw_df = read_catalog(spark, str(tmp_path / "a.csv"))
        assert (
            raw_df.filter("show_type = 'Movie' AND title = 'Two\\nlines'")
            .select("show_id")
            .distinct()
            .count()
            == 3000
        )
        assert build_star_schema(raw_df).bridge("actor").count() == 3000
    assert "".join(plans).count("FileScan text") == 1
    assert len(raw_df.inputFiles()) > 4


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [
        ([HEADER[1:], ["x"]], "record 1: missing_columns show_id"),
        ([HEADER, ["a"], "abcdefgh"], "2: bad release_year"),
    ],
)
def test_read_catalog_raises_on_invalid_records(spark, tmp_path, rows, complaint):
    (tmp_path / "a.csv").write_text("\n".join(map(as_record, rows)))
    with pytest.raises(UnreadableCsvError, match=complaint):
        read_catalog(spark, str(tmp_path / "a.csv"))


def test_infers_schema_from_all_values(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "n,x.y,flag,text,none\r\n1,1,True,1,\r\nNA,2.5,false,x,null\r\n", "utf-8-sig"
    )
    df = read_csv(spark, str(tmp_path))
    assert (
        df.schema.simpleString()
        == "struct<n:bigint,x.y:double,flag:boolean,text:string,none:string>"
    )
    assert collect_sorted_rows(df) == [
        (1, 1.0, True, "1", None),
        (None, 2.5, False, "x", None),
    ]


@pytest.mark.parametrize(
    ("content", "complaint"), [("a,b\n1,2,3\n", "MALFORMED"), ("b,a\n1,2\n", "header")]
)
def test_read_csv_raises_on_schema_mismatch(spark, tmp_path, content, complaint):
    (tmp_path / "a.csv").write_text(content)
    with pytest.raises(Exception, match=complaint):
        read_csv(
            spark, str(tmp_path), StructType.fromDDL("a string, b string")
        ).collect()


def test_export_is_spreadsheet_compatible_and_matches_simulated_round_trip(
    spark, edge_catalog, tmp_path
):
    star = build_star_schema(edge_catalog)
    export_star(star, str(tmp_path))
    assert all(
        path.read_bytes().startswith(b"\xef\xbb\xbf")
        for path in tmp_path.glob("*/*.csv")
    )
    (dim_date_path,) = tmp_path.glob("dim_date/*.csv")
    assert dim_date_path.read_text("utf-8-sig").splitlines()[:2] == [
        "Date,DateKey,Year,Quarter,Month,Month_Name,Week,Day,Day_Name,Day_of_Week,Is_Weekend",
        "2020-12-31,20201231,2020,Q4,12,December,53,31,Thursday,4,False",
    ]
    assert "s4,Delta,2018,101 min,nan,1,2,\n" in "".join(
        p.read_text() for p in tmp_path.glob("fact_title/*.csv")
    )
    for name, df in load_exported_star(spark, str(tmp_path)).tables().items():
        assert collect_sorted_rows(df) == collect_sorted_rows(
            simulate_csv_round_trip(star).table(name)
        )


def test_load_exported_star_lists_all_missing_tables(spark, tmp_path):
    for name in set(schemas.STAR_SCHEMAS) - {"dim_type", "bridge_actor"}:
        (tmp_path / name).mkdir()
    with pytest.raises(MissingTablesError, match="dim_type, bridge_actor"):
        load_exported_star(spark, str(tmp_path))


def test_load_job_rejects_bad_records_and_overwrites_output(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        "\n".join(map(as_record, [HEADER, *EDGE_CASE_CATALOG[:4], ["x"] * 13])),
        newline="",
    )
    (input_dir / "b.csv").write_text(
        "\n".join(map(as_record, [HEADER, *EDGE_CASE_CATALOG[4:]])),
        "utf-8-sig",
        newline="",
    )
    for _ in range(2):
        assert dict(load_deliveries(spark, str(input_dir), output_dir).collect()) == {
            "fact_title": 6,
            "dim_type": 2,
            "dim_rating": 4,
            "dim_date": 5,
            "bridge_genre": 8,
            "bridge_country": 9,
            "bridge_director": 6,
            "bridge_actor": 9,
        }
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{output_dir}/accepted").drop("file_name")
        )
        == EDGE_CASE_CATALOG
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/rejected").select("record_no", "reason")
    ) == [(5, "too_many_fields")]
    missing_counts = collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/missing_values")
    )
    assert {("duration", 2, 0), ("description", 1, 1)} <= set(missing_counts)
