"""Helpers for applying UDFs to documents and joining results back to their source rows."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.core.words import CHUNK_BYTES, iter_chunks
from starmart.runtime.scratch import Workspace

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
PREFILTER_SLOTS = 1 << 23


def to_utf8_bytes(column: str = "text") -> Column:
    """Cast a string column to binary, mapping null to empty bytes."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def per_text(
    chunk_fn: Callable[[list[bytes]], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `chunk_fn` to chunks of the `text` column in an Arrow UDF, producing one value per row."""

    @F.arrow_udf(result_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [chunk_fn(chunk) for chunk in iter_chunks(texts, chunk_bytes)]
        )

    return process_batch(to_utf8_bytes())


def to_struct_array(**fields) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def row_key() -> Column:
    """Return a join key that distinguishes documents even with null or duplicate IDs. The struct is never null."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("digest"))


def serialize_non_text_columns(docs: DataFrame) -> Column:
    """Serialize all columns except `text` to a JSON string for hashing and sorting."""
    return F.to_json(
        F.struct(
            *(
                F.col(f"`{name.replace('`', '``')}`")
                for name in docs.columns
                if name != "text"
            )
        )
    )


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def deduplicate_by_key(docs: DataFrame, key: str) -> DataFrame:
    """Deterministically keep one row per key. Each task drops its own duplicates before the shuffle."""
    row_num_col = temp_column_name()
    ranked_df = docs.withColumn(
        row_num_col,
        F.row_number().over(
            Window.partitionBy(key).orderBy(serialize_non_text_columns(docs))
        ),
    )
    return ranked_df.filter(F.col(row_num_col) == 1).drop(row_num_col)


def prefilter_by_key(
    df: DataFrame, key: Column, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches for the single-column `keys_df`, without shuffling `df`.

    Only the hash slots occupied by the keys are broadcast, so at most `PREFILTER_SLOTS` integers. The first
    result may contain false positives and must be followed by an exact join; it is small as long as there
    are few keys.
    """
    slot_col = temp_column_name()
    slots_df = F.broadcast(
        keys_df.select(
            F.pmod(F.hash(keys_df[0]), PREFILTER_SLOTS).alias(slot_col)
        ).distinct()
    )
    join_condition = F.pmod(F.hash(key), PREFILTER_SLOTS) == F.col(slot_col)
    return df.join(slots_df, join_condition, "left_semi"), df.join(
        slots_df, join_condition, "left_anti"
    )


@contextmanager
def stepwise(spark: SparkSession, label: str) -> Iterator[Workspace]:
    """Yield a workspace in which each step's shuffle files are cleaned up as soon as its result is saved."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        with Workspace(spark, label) as workspace:
            yield workspace
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)
