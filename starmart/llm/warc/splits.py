"""Split indexes for reading WARC archives in parallel.

A record's content can itself look like WARC records, so readers never guess record boundaries. A file is split
only at the offsets in its sidecar index, which is created by the writer or by `index_warc`.
"""

import io
import uuid
import zlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import pairwise

from pyarrow import fs
from pyspark.sql import Row, SparkSession

from starmart.llm.core.shared_files import qualify_uri
from starmart.llm.warc.format import CorruptArchiveError, RecordReader

SPLITS_SUFFIX = ".splits"
DEFAULT_SPLIT_BYTES = 32 << 20


def index_warc(
    spark: SparkSession, path: str, split_bytes: int = DEFAULT_SPLIT_BYTES
) -> None:
    """Write a sidecar index for each unindexed archive larger than `split_bytes`, so later reads run in parallel.

    One task per file scans the record headers. Archives and existing indexes are not modified. A gzipped file can
    be split only where a record starts a gzip member, which holds for every record written by common crawlers.
    """
    uri = qualify_uri(spark, path)
    unindexed = [
        (file, size)
        for file, size, has_index in _list_archives(uri)
        if size > split_bytes and not has_index
    ]
    if unindexed:
        rows = [
            (partition_id, *archive) for partition_id, archive in enumerate(unindexed)
        ]
        archives = spark.createDataFrame(rows, "number int, path string, size long")
        archives.repartitionById(len(rows), "number").foreach(
            partial(_index_archive, uri, split_bytes)
        )


def list_byte_ranges(uri: str) -> Iterator[tuple[str, int, int]]:
    """Yield (path, start, end) for each split of an archive, or of all archives under a directory."""
    store, _ = fs.FileSystem.from_uri(uri)
    for path, size, has_index in _list_archives(uri):
        offsets = []
        if has_index:
            with store.open_input_file(path + SPLITS_SUFFIX) as index_file:
                offsets = list(map(int, index_file.read().split()))
        yield from ((path, start, end) for start, end in pairwise([0, *offsets, size]))


@contextmanager
def open_records(
    store: fs.FileSystem, path: str, start: int, end: int
) -> Iterator[RecordReader]:
    """Open a record reader for one split. Corruption errors are re-raised with the file path."""
    with io.BufferedReader(store.open_input_file(path), 1 << 18) as file:
        try:
            yield RecordReader(file, start, end)
        except (CorruptArchiveError, zlib.error) as error:
            raise CorruptArchiveError(f"{path}: {error}") from error


def write_offsets(store: fs.FileSystem, path: str, offsets: Sequence[int]) -> None:
    """Write offsets to a file, one per line."""
    with store.open_output_stream(path) as file:
        file.write("\n".join(map(str, offsets)).encode())


def _list_archives(uri: str) -> list[tuple[str, int, bool]]:
    """Return each archive's path, its size, and whether it has a sidecar index."""
    store, root = fs.FileSystem.from_uri(uri)
    if (root_info := store.get_file_info(root)).is_file:
        return [
            (root, root_info.size, store.get_file_info(root + SPLITS_SUFFIX).is_file)
        ]
    listing = store.get_file_info(fs.FileSelector(root, recursive=True))
    sizes = {entry.path: entry.size for entry in listing if entry.is_file}
    paths = sorted(path for path in sizes if path.endswith((".warc", ".warc.gz")))
    return [(path, sizes[path], path + SPLITS_SUFFIX in sizes) for path in paths]


def _index_archive(uri: str, split_bytes: int, archive: Row) -> None:
    store = fs.FileSystem.from_uri(uri)[0]
    offsets = [0]
    with open_records(store, archive.path, 0, archive.size) as records:
        for offset in records.starts():
            if offset - offsets[-1] >= split_bytes:
                offsets.append(offset)
    staging_path = f"{archive.path}.{uuid.uuid4().hex}.draft"
    write_offsets(store, staging_path, offsets[1:])
    store.move(staging_path, archive.path + SPLITS_SUFFIX)
