"""The `warc` data source.

    records = read_warc(spark, "crawl/", where="record_type = 'response'")
    write_warc(records, "copy/")

The read path is a single file, or a directory searched recursively for `.warc` and `.warc.gz` files. If the schema
omits `http_header` and `payload`, record content is skipped. A corrupt file fails the job with an error naming it.

Read options are `partitionBytes` and `pushFilters`. Write options are `splitBytes` and `compressionLevel` (0 writes
uncompressed files). After `register`, the format can also be used directly, with absolute paths or URIs.
"""

import operator
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.llm.core.shared_files import qualify_uri
from starmart.llm.warc.format import (
    END_OF_HEADER,
    encode_record,
    encode_gzip_member,
    split_http_message,
)
from starmart.llm.warc.splits import (
    DEFAULT_SPLIT_BYTES,
    SPLITS_SUFFIX,
    list_byte_ranges,
    open_records,
    write_offsets,
)

# Header fields with a dedicated column. All others go in the `headers` map, keyed by lowercase name.
COLUMN_TO_FIELD = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
FIELDS_SCHEMA = ", ".join(f"{name} string" for name in COLUMN_TO_FIELD)
HEADER_SCHEMA = f"{FIELDS_SCHEMA}, content_length long, headers map<string, string>"
SCHEMA = f"{HEADER_SCHEMA}, http_header binary, payload binary"

BATCH_BYTES, BATCH_ROWS = 8 << 20, 2000

FILTER_OPERATORS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, choices: value in choices
    or (None if None in choices else False),
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


def register(spark: SparkSession) -> None:
    """Register the `warc` format with a session and enable filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def read_warc(
    spark: SparkSession, path: str, where: Column | str = "true", schema: str = SCHEMA
) -> DataFrame:
    """Read the records matching `where`. Predicates on header fields are evaluated before any content is read.

    Spark 4.1 keeps one set of pushed filters per loaded Python source, so filters would leak between two
    queries on the same DataFrame. Filter pushdown is therefore opt-in. This function enables it on a freshly
    loaded DataFrame, then adds a nondeterministic predicate as a barrier that keeps later filters from being pushed.
    """
    register(spark)
    records = (
        spark.read.format("warc")
        .schema(schema)
        .option("pushFilters", True)
        .load(qualify_uri(spark, path))
    )
    return records.where(where).where(F.spark_partition_id() >= 0)


def write_warc(records: DataFrame, folder: str, **options: int) -> None:
    """Append rows with any subset of the `SCHEMA` columns to the archives in `folder`. Null fields are omitted."""
    register(records.sparkSession)
    records.write.format("warc").options(**options).mode("append").save(
        qualify_uri(records.sparkSession, folder)
    )


class WarcSource(datasource.DataSource):
    """A Spark data source with one row per WARC record."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        partition_bytes = int(self.options.get("partitionBytes", DEFAULT_SPLIT_BYTES))
        return WarcReader(
            self.options["path"],
            schema,
            partition_bytes,
            self.options.get("pushFilters") == "true",
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("Archives are only added to; use the mode 'append'.")
        split_bytes = int(self.options.get("splitBytes", DEFAULT_SPLIT_BYTES))
        return WarcWriter(
            self.options["path"],
            int(self.options.get("compressionLevel", 1)),
            split_bytes,
        )


class WarcReader(datasource.DataSourceReader):
    """Read WARC files. Each partition is a list of byte ranges: several small files, or part of a large one."""

    def __init__(
        self, uri: str, schema: StructType, partition_bytes: int, takes_filters: bool
    ):
        self._uri = uri
        self._schema = schema
        self._partition_bytes = partition_bytes
        self._takes_filters = takes_filters
        self._filters: list[datasource.Filter] = []

    def pushFilters(self, filters: list[datasource.Filter]) -> list[datasource.Filter]:
        self._filters = [
            predicate
            for predicate in filters
            if self._takes_filters and _is_header_filter(predicate)
        ]
        return [predicate for predicate in filters if predicate not in self._filters]

    def partitions(self) -> list[datasource.InputPartition]:
        groups, group_bytes = [[]], 0
        for path, start, end in list_byte_ranges(self._uri):
            if groups[-1] and group_bytes + end - start > self._partition_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append((path, start, end))
            group_bytes += end - start
        return [datasource.InputPartition(group) for group in groups]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        rows = []
        buffered_bytes = 0
        for row in chain.from_iterable(
            self._rows(*byte_range) for byte_range in partition.value
        ):
            rows.append(row)
            buffered_bytes += len(row.get("payload", b""))
            if buffered_bytes >= BATCH_BYTES or len(rows) >= BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows(self, path: str, start: int, end: int) -> Iterator[dict]:
        needs_content = not {"http_header", "payload"}.isdisjoint(self._schema.names)
        with open_records(
            fs.FileSystem.from_uri(self._uri)[0], path, start, end
        ) as records:
            for fields in records:
                row = {
                    column: fields.pop(name.lower(), None)
                    for column, name in COLUMN_TO_FIELD.items()
                }
                row |= {
                    "content_length": int(fields.pop("content-length")),
                    "headers": fields,
                }
                if not all(
                    _evaluate_filter(predicate, row) for predicate in self._filters
                ):
                    continue
                if needs_content:
                    row["payload"] = records.block()
                    if row["payload"] and (row["content_type"] or "").startswith(
                        "application/http"
                    ):
                        row["http_header"], row["payload"] = split_http_message(
                            row["payload"]
                        )
                yield row


@dataclass
class StagedFiles(datasource.WriterCommitMessage):
    """The final paths of the files staged by one task, applied when the job commits."""

    paths: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Write one staged archive per task. Only files from committed task attempts are renamed to their final paths."""

    def __init__(self, uri: str, level: int, split_bytes: int):
        self._uri = uri
        self._level = level
        self._split_bytes = split_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> StagedFiles:
        store, folder = fs.FileSystem.from_uri(self._uri)
        store.create_dir(folder)
        slices = (
            batch.slice(start, 100)
            for batch in iterator
            for start in range(0, len(batch), 100)
        )
        records = (self._encode(row) for rows in slices for row in rows.to_pylist())
        if (first_record := next(records, None)) is None:
            return StagedFiles([])

        path = f"{folder}/part-{uuid.uuid4().hex}.warc{'.gz' if self._level else ''}"
        offsets = [0]
        with store.open_output_stream(f"{path}.draft", buffer_size=1 << 20) as file:
            for record in chain([first_record], records):
                if file.tell() - offsets[-1] >= self._split_bytes:
                    offsets.append(file.tell())
                file.write(record)
        if len(offsets) == 1:
            return StagedFiles([path])
        write_offsets(store, f"{path}{SPLITS_SUFFIX}.draft", offsets[1:])
        return StagedFiles([path + SPLITS_SUFFIX, path])

    def commit(self, messages: list[StagedFiles | None]) -> None:
        store, folder = fs.FileSystem.from_uri(self._uri)
        store.create_dir(folder)
        for path in chain.from_iterable(message.paths for message in messages):
            store.move(f"{path}.draft", path)

    def abort(self, messages: list[StagedFiles | None]) -> None:
        store, _ = fs.FileSystem.from_uri(self._uri)
        for path in chain.from_iterable(
            message.paths for message in messages if message
        ):
            store.delete_file(f"{path}.draft")

    def _encode(self, row: dict) -> bytes:
        fields = [
            (name, row.get(column)) for column, name in COLUMN_TO_FIELD.items()
        ] + (row.get("headers") or [])
        block = row.get("payload") or b""
        if row.get("http_header") is not None:
            block = row["http_header"] + END_OF_HEADER + block
        record = encode_record(
            [(name, value) for name, value in fields if value is not None], block
        )
        return encode_gzip_member(record, self._level) if self._level else record


def _is_header_filter(predicate: datasource.Filter) -> bool:
    if isinstance(predicate, datasource.Not):
        return _is_header_filter(predicate.child)
    is_supported = isinstance(
        predicate, (*FILTER_OPERATORS, datasource.IsNull, datasource.IsNotNull)
    )
    return is_supported and predicate.attribute[0] in (
        *COLUMN_TO_FIELD,
        "content_length",
    )


def _evaluate_filter(predicate: datasource.Filter, row: dict) -> bool | None:
    """Evaluate a filter with SQL three-valued logic: a comparison with a missing field returns None."""
    if isinstance(predicate, datasource.Not):
        child_result = _evaluate_filter(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, (datasource.IsNull, datasource.IsNotNull)):
        return (value is None) == isinstance(predicate, datasource.IsNull)
    return (
        None
        if value is None
        else FILTER_OPERATORS[type(predicate)](value, predicate.value)
    )
