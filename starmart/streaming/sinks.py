"""Idempotent streaming sinks: replaying a micro-batch produces the same output tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starmart.operators.reshape import create_empty_df
from starmart.runtime import files
from starmart.runtime.output import write_tables
from starmart.sources.layered import LayeredTableStore, TableSpec


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    target: str,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls `process_batch` on each micro-batch.

    `every` is the trigger interval, such as "1 minute". If None, the query processes all available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{target}/checkpoint"
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()


def append_batch(
    tables: Mapping[str, DataFrame], target: str, batch_id: int
) -> dict[str, DataFrame]:
    """Append a batch to each table as its own partition, so a replay overwrites only that batch's rows."""
    written_tables = write_tables(
        {f"{name}/batch={batch_id}": df for name, df in tables.items()}, target
    )
    return dict(zip(tables, written_tables.values()))


def read_appended(
    spark: SparkSession, target: str, name: str, schema: StructType
) -> DataFrame:
    """Read the `schema` columns of a table written by `append_batch`. The result is empty before the first batch."""
    if not files.exists(spark, f"{target}/{name}"):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(f"{target}/{name}").select(schema.names)


def start_upserts(
    agg_df: DataFrame, spec: TableSpec, target: str, every: str | None
) -> StreamingQuery:
    """Upsert a streaming aggregation into a table, writing only the rows changed by each batch."""
    store = LayeredTableStore(agg_df.sparkSession, target, {"rows": spec})
    return start_foreach_batch(
        agg_df,
        lambda batch_df, _: store.commit({"rows": batch_df}),
        target,
        every,
        "update",
    )


def read_upserted(spark: SparkSession, target: str, spec: TableSpec) -> DataFrame:
    """Read the table maintained by `start_upserts`."""
    return LayeredTableStore(spark, target, {"rows": spec}).read("rows")
