"""The pages and corrupt archives in this file are synthetic test data."""

import gzip
import hashlib
import io
import os
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import datasource

from starmart.llm import queries
from starmart.llm.warc.format import (
    CorruptArchiveError,
    RecordReader,
    encode_record,
    encode_gzip_member,
    split_http_message,
)
from starmart.llm.warc.pages import archive_pages, restore_pages
from starmart.llm.warc.source import WarcReader, read_warc, write_warc
from starmart.llm.warc.splits import list_byte_ranges, index_warc
from tests.llm.corpus import (
    generate_text,
    read_sample_table,
    canonicalize_rows,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"
BLOCKS = [
    b"",
    b"short",
    encode_record([("WARC-Type", "nested")], b"inner"),
    generate_text(1, 9000).encode(),
    b"\r\n\r\n",
]
RECORDS = [
    encode_record([("WARC-Type", f"type{i}")], block) for i, block in enumerate(BLOCKS)
]
LAYOUTS = {
    "plain": b"".join(RECORDS),
    "sized members": b"".join(encode_gzip_member(record, 1) for record in RECORDS),
    "plain members": b"".join(map(gzip.compress, RECORDS)),
    "one member": gzip.compress(b"".join(RECORDS)),
    "members across records": b"".join(
        map(gzip.compress, [RECORDS[0][:9], b"".join(RECORDS[:3])[9:], *RECORDS[3:]])
    ),
}


def read_blocks(data, indices):
    reader = RecordReader(io.BytesIO(data), 0, len(data))
    return [reader.block() for i, _ in enumerate(reader) if i in indices]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_reads_any_subset_of_records(layout):
    for bitmask in range(2 ** len(BLOCKS)):
        indices = [i for i in range(len(BLOCKS)) if bitmask >> i & 1]
        assert read_blocks(LAYOUTS[layout], indices) == [BLOCKS[i] for i in indices]


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("wanted", [(), range(5)])
def test_truncated_file_raises(layout, wanted):
    with pytest.raises(CorruptArchiveError):
        read_blocks(LAYOUTS[layout][:-500], wanted)


@pytest.mark.parametrize(
    ("layout", "n_starts"), list(zip(LAYOUTS, [5, 5, 5, 1, 2], strict=True))
)
def test_reads_from_every_reported_start_offset(layout, n_starts):
    data = LAYOUTS[layout]
    start_offsets = list(RecordReader(io.BytesIO(data), 0, len(data)).starts())
    splits = [
        data[start:end] for start, end in pairwise([0, *start_offsets, len(data)])
    ]
    assert len(start_offsets) == n_starts
    assert [
        block for split in splits for block in read_blocks(split, range(5))
    ] == BLOCKS


def test_sized_members_are_valid_gzip():
    assert gzip.decompress(LAYOUTS["sized members"]) == LAYOUTS["plain"]


def test_decodes_chunked_http_bodies():
    header = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked"
    assert split_http_message(
        header + b"\r\n\r\n3\r\nabc\r\n2;x\r\nde\r\n0\r\n\r\n"
    ) == (header, b"abcde")
    assert split_http_message(header + b"\r\n\r\n<html>") == (header, b"<html>")


def test_filter_pushdown_skips_decompressing_excluded_payloads(spark, tmp_path):
    members = [encode_gzip_member(record, 1) for record in RECORDS]
    members[3] = members[3][:5000] + bytes(100) + members[3][5100:]
    (tmp_path / "damaged.warc.gz").write_bytes(b"".join(members))

    def read_payloads(condition):
        return [
            row.payload for row in read_warc(spark, str(tmp_path), condition).collect()
        ]

    assert read_payloads(
        "record_type IN ('type1', 'type4') AND length(payload) = 5"
    ) == [b"short"]
    small_records_filter = (
        "content_length < 100 AND record_type NOT LIKE '%0' AND target_uri IS NULL"
    )
    assert read_payloads(small_records_filter) == [*BLOCKS[1:3], BLOCKS[4]]
    assert read_payloads("NOT target_uri = 'x'") == []
    with pytest.raises(Exception, match="damaged.warc.gz"):
        read_payloads("record_type = 'type3'")


def test_filters_do_not_leak_between_queries_on_same_dataframe(spark, tmp_path):
    (tmp_path / "all.warc").write_bytes(LAYOUTS["plain"])
    records_df = read_warc(spark, str(tmp_path), "record_type LIKE 'type%'")
    type1_df = records_df.filter("record_type = 'type1'")
    type2_df = records_df.filter("record_type = 'type2'")
    assert sorted(row.record_type for row in type1_df.union(type2_df).collect()) == [
        "type1",
        "type2",
    ]
    assert type1_df.count() == 1
    assert records_df.count() == len(RECORDS)


def test_payload_filters_are_not_pushed_down():
    payload_filter = datasource.IsNotNull(("payload",))
    reader = WarcReader("", None, 1, takes_filters=True)
    assert reader.pushFilters(
        [datasource.EqualTo(("record_type",), "x"), payload_filter]
    ) == [payload_filter]


@pytest.mark.parametrize("level", [0, 6])
def test_large_file_is_split_on_record_boundaries(spark, tmp_path, level):
    rows = [(f"<urn:{i}>", BLOCKS[2] * i) for i in range(60)]
    input_df = spark.createDataFrame(rows, "record_id string, payload binary").coalesce(
        1
    )
    write_warc(
        input_df, os.path.relpath(tmp_path), compressionLevel=level, splitBytes=1000
    )
    records_df = (
        spark.read.format("warc")
        .option("partitionBytes", 1000 if level else 20_000)
        .load(str(tmp_path))
    )
    assert records_df.rdd.getNumPartitions() > 4
    assert canonicalize_rows(
        records_df.select("record_id", "payload").collect()
    ) == canonicalize_rows(rows)


def test_third_party_files_are_splittable_after_indexing(spark, tmp_path):
    layouts = {
        "a.warc": "plain",
        "b.warc.gz": "plain members",
        "c.warc.gz": "one member",
    }
    for name, layout in layouts.items():
        (tmp_path / name).write_bytes(LAYOUTS[layout])

    def get_split_offsets(name):
        return [start for _, start, _ in list_byte_ranges((tmp_path / name).as_uri())]

    assert [get_split_offsets(name) for name in layouts] == [[0]] * 3
    index_warc(spark, str(tmp_path), split_bytes=1)
    index_warc(spark, str(tmp_path), split_bytes=1000)
    assert [len(get_split_offsets(name)) for name in layouts] == [5, 5, 1]
    assert get_split_offsets("a.warc") == [0, *accumulate(map(len, RECORDS[:-1]))]
    assert sorted(
        row.payload for row in read_warc(spark, str(tmp_path)).collect()
    ) == sorted(BLOCKS * 3)


def test_edge_case_pages_round_trip(spark, many_partitions, tmp_path):
    shared_html, small_html = "é" * 50, "x" * 99
    rows = [
        (9, "a", shared_html),
        (3, None, shared_html),
        (None, "b", shared_html),
        (9, "a", shared_html),
        (4, "c", small_html),
    ]
    rows += [
        (5, "d", small_html),
        (6, "e", None),
        (7, "f", ""),
        (8, "g", BLOCKS[2].decode() + generate_text(1, 30_000)),
    ]
    archive_pages(
        with_conflicting_columns(
            spark.createDataFrame([*rows, (10, "h\r\nX: y", "")], PAGES_SCHEMA)
        ),
        str(tmp_path),
    )
    expected = [(10, "h%0D%0AX: y", "response", None, "")]
    for page_id, url, html in rows:
        record_fields = (
            ("revisit", 3)
            if html == shared_html and page_id != 3
            else ("response", None)
        )
        expected.append((page_id, url, *record_fields, html or ""))
    assert canonicalize_rows(
        restore_pages(spark, str(tmp_path)).collect()
    ) == canonicalize_rows(expected)
    assert (
        sum(
            gzip.decompress(path.read_bytes()).count(shared_html.encode())
            for path in tmp_path.iterdir()
        )
        == 1
    )


def test_empty_table(spark, tmp_path):
    archive_pages(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "new"))
    assert restore_pages(spark, str(tmp_path / "new")).collect() == []


def test_query_round_trips_sample_pages(spark, sample_dir):
    expected, first_id_by_payload = [], {}
    for page in sorted(
        read_sample_table(sample_dir, "pages"), key=lambda page: page["page_id"]
    ):
        payload = page["html"].encode()
        original_id = first_id_by_payload.setdefault(payload, page["page_id"])
        record_fields = (
            ("revisit", original_id)
            if len(payload) >= 100 and original_id != page["page_id"]
            else ("response", None)
        )
        expected.append(
            (
                page["page_id"],
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *record_fields,
            )
        )
    assert canonicalize_rows(
        queries.warc_round_trip(spark, sample_dir).collect()
    ) == canonicalize_rows(expected)
