"""Merge-on-read Parquet tables with atomic multi-table commits whose cost scales with batch size, not table size.

A commit writes only its new rows to a numbered layer, then publishes a manifest that lists each
table's layers. Readers never see a partial commit, and an interrupted commit is overwritten by the
next one. Only one writer at a time is supported.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from starmart.operators.joins import join_skewed
from starmart.operators.reshape import create_empty_df
from starmart.runtime import files
from starmart.runtime.output import write_tables

# Maps each table name to its layer numbers, oldest first.
Manifest = dict[str, list[int]]

N_BUCKETS = 4096
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "500"}


@dataclass(frozen=True)
class TableSpec:
    """Schema and write semantics of a table.

    Without a `key`, a commit overwrites the table. With one, it upserts by replacing all rows for the incoming keys.
    If `replaced_by` is set, the keys committed to that other table are replaced instead, which also supports deletes.
    A `bucketed` table is sorted by a hash of its key, so that key lookups benefit from Parquet data skipping.
    """

    schema: StructType
    key: tuple[str, ...] = ()
    replaced_by: str | None = None
    bucketed: bool = False

    def bucket(self) -> Column:
        """Return the expression that hashes a row's key to a bucket number."""
        return F.pmod(F.xxhash64(*self.key), N_BUCKETS).cast("int").alias("bucket")


class LayeredTableStore:
    """A directory of layered tables. Above `max_layers`, all layers but the large base layer are compacted into one."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        specs: Mapping[str, TableSpec],
        max_layers: int = 16,
    ):
        self.spark = spark
        self._folder = folder
        self._tables = specs
        self._max_layers = max_layers

    def is_empty(self) -> bool:
        """Return whether the store has no commits yet."""
        return not self._manifest()

    def read(self, name: str) -> DataFrame:
        """Read a snapshot of the table as of the latest commit. Later commits do not affect the result."""
        return self._resolve(name, self._manifest())

    def read_near(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Read only the buckets of a bucketed table that cover `keys_df`. The result may include other keys."""
        buckets = keys_df.select(self._tables[name].bucket()).distinct().collect()
        return self._resolve(name, self._manifest(), [bucket for (bucket,) in buckets])

    def commit(self, changes: Mapping[str, DataFrame]) -> None:
        """Atomically commit new rows to one or more tables."""
        manifest = self._add_layer(changes, self._manifest())
        if max(map(len, manifest.values())) > self._max_layers:
            self._fold(after=min(layers[0] for layers in manifest.values()))

    def compact(self) -> None:
        """Compact all tables into a single layer. Older layers can be archived once active readers finish."""
        self._fold(after=-1)

    def _resolve(
        self, name: str, manifest: Manifest, buckets: list[int] | None = None
    ) -> DataFrame:
        """Merge the table's layers listed in the manifest, dropping rows superseded by a later layer."""
        spec = self._tables[name]
        if not manifest.get(name) or buckets == []:
            return create_empty_df(self.spark, spec.schema)
        df = self._layers(name, manifest[name], buckets)
        key_table = spec.replaced_by or name
        if newer_layers := [
            layer for layer in manifest.get(key_table, []) if layer > manifest[name][0]
        ]:
            latest_df = (
                self._layers(key_table, newer_layers, buckets)
                .groupBy(*spec.key)
                .agg(F.max("layer").alias("_latest"))
            )
            df = join_skewed(df, latest_df, spec.key, "left", match_nulls=True)
            df = df.filter("_latest IS NULL OR layer >= _latest")
        return df.select(spec.schema.names)

    def _fold(self, after: int) -> None:
        manifest = self._manifest()
        retained = {
            name: [layer for layer in layers if layer <= after]
            for name, layers in manifest.items()
        }
        to_compact = {
            name: [layer for layer in layers if layer > after]
            for name, layers in manifest.items()
        }
        self._add_layer(
            {
                name: self._resolve(name, to_compact)
                for name in to_compact
                if to_compact[name]
            },
            retained,
        )

    def _add_layer(
        self, tables: Mapping[str, DataFrame], base_manifest: Manifest
    ) -> Manifest:
        layer = 1 + max(
            (layers[-1] for layers in self._manifest().values()), default=-1
        )
        outputs = {
            f"{name}/layer={layer}": self._arrange(name, df)
            for name, df in tables.items()
        }
        write_tables(
            outputs,
            self._folder,
            (
                SMALL_PAGE_OPTIONS
                if any(self._tables[name].bucketed for name in tables)
                else None
            ),
        )
        manifest = dict(base_manifest)
        for name in tables:
            manifest[name] = (
                [*base_manifest.get(name, []), layer]
                if self._tables[name].key
                else [layer]
            )
        files.publish_text(
            self.spark,
            f"{self._folder}/manifests/{layer:010}.json",
            json.dumps(manifest),
        )
        return manifest

    def _arrange(self, name: str, df: DataFrame) -> DataFrame:
        spec = self._tables[name]
        if not spec.bucketed:
            return df.select(spec.schema.names)
        bucketed_df = df.select(*spec.schema.names, spec.bucket())
        return bucketed_df.hint("rebalance", "bucket").sortWithinPartitions("bucket")

    def _manifest(self) -> Manifest:
        latest_path = files.find_last_glob_match(
            self.spark, f"{self._folder}/manifests/*.json"
        )
        return (
            json.loads(files.read_text(self.spark, latest_path)) if latest_path else {}
        )

    def _layers(
        self, name: str, layers: list[int], buckets: list[int] | None
    ) -> DataFrame:
        table_dir = f"{self._folder}/{name}"
        metadata_fields = [
            StructField("bucket", IntegerType()),
            StructField("layer", LongType()),
        ]
        reader = self.spark.read.schema(
            StructType([*self._tables[name].schema, *metadata_fields])
        ).option("basePath", table_dir)
        df = reader.parquet(*(f"{table_dir}/layer={layer}" for layer in layers))
        return (
            df
            if buckets is None
            else df.filter(f"bucket IN ({', '.join(map(str, buckets))})")
        )
