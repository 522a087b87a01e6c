"""Read multiline CSV files into a DataFrame of raw records, splitting large files across tasks.

Spark's built-in reader assigns each file with quoted line breaks to a single task, because a task that starts
mid-file cannot know whether it is inside quotes. This reader scans each line once and evaluates it for both
entry states, in columns suffixed `_if_closed` and `_if_open`. The last line of each block (input split) carries
a block summary, and these few rows are then used to resolve each block's actual entry state.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from starmart.functions.csv_fields import completes_record, ends_inside_quotes
from starmart.runtime.scratch import Workspace

BLOCK_KEYS = ["task", "file_name", "block"]


def read_records(
    spark: SparkSession, path: str | list[str], workspace: Workspace | None = None
) -> DataFrame:
    """Return one row per record, with the columns of `schemas.CSV_RECORDS_SCHEMA`. Record 0 is the file's header.

    Records end at LF or CRLF outside quotes. A quoted field spans lines only if it is later closed correctly.
    Otherwise its line becomes a single malformed record, and parsing resumes on the next line.

    The result is backed by tables in `workspace`. If omitted, a scratch directory is used and not cleaned up.
    """
    workspace = workspace or Workspace(spark, "records")
    lines_df = workspace.save_split(
        _compute_quote_states(_scan_lines(spark, path)), "is_plain"
    )
    blocks_df = workspace.save(_compute_block_entry_states(lines_df))
    return _assemble_records(lines_df.join(blocks_df, "block_id"), workspace)


def _assemble_records(lines_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Assign record numbers and concatenate multiline records. Single-line data records skip the aggregation."""
    is_unclosed = _count_unclosed_lines() > 0
    ends_record = ~_select_by_entry_state("open") | is_unclosed
    starts_record = ~_select_by_entry_state("was_open") | is_unclosed
    record_no = (
        F.col("records_before") + _count_ended_records() - ends_record.cast("long")
    )
    numbered_df = lines_df.withColumns(
        {"record_no": record_no, "is_whole": starts_record & ends_record}
    )
    columns = [
        F.col("line").alias("record_id"),
        "file_name",
        "record_no",
        _strip_carriage_return(F.col("text")).alias("csv_text"),
    ]

    # Store headers with the multiline records, so that header lookups do not scan the other lines.
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "line", "text")))
    grouped = numbered_df.filter(
        "NOT is_plain AND (NOT is_whole OR record_no = 0)"
    ).groupBy("file_name", "record_no")
    multiline_df = grouped.agg(
        F.min("line").alias("line"),
        F.array_join(sorted_lines["text"], "\n").alias("text"),
    )
    single_line_df = (
        numbered_df.filter("is_whole").select(columns).filter("record_no != 0")
    )
    return workspace.save(multiline_df.select(columns)).union(single_line_df)


def _select_by_entry_state(prefix: str) -> Column:
    """Select the `_if_open` or `_if_closed` variant of a column based on the block's actual entry state."""
    return F.when(F.col("entered_open"), F.col(f"{prefix}_if_open")).otherwise(
        F.col(f"{prefix}_if_closed")
    )


def _count_unclosed_lines() -> Column:
    """Return the block's running count of lines in a quote that no later block closes. Each is its own record."""
    return F.when(F.col("closed_beyond"), 0).otherwise(
        _select_by_entry_state("waiting")
    )


def _count_ended_records() -> Column:
    return _select_by_entry_state("ends") + _count_unclosed_lines()


def _next_close_flag(partition_cols: list[str], order_col: str) -> Column:
    return F.expr(
        f"lead(closes) IGNORE NULLS OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {order_col})"
    )


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _cumulative_window(
    partition_cols: list[str], order_col: Column | str
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _chain(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose per-row quote state transitions into cumulative transitions over the window (a prefix scan).

    `open_if_closed` and `open_if_open` indicate whether a quote is open after the row, given the state
    before it. Each transition preserves, flips or resets the state, so the result is the value of the last
    reset, inverted once for each subsequent flip.
    """
    is_flip = F.col("open_if_closed") & ~F.col("open_if_open")
    is_reset = F.col("open_if_closed") == F.col("open_if_open")
    transitions_df = transitions_df.withColumn(
        "flipped", F.count_if(is_flip).over(window) % 2 == 1
    )
    last_reset = F.last(
        F.when(is_reset, F.col("open_if_open") != F.col("flipped")), True
    ).over(window)

    def compute_end_state(open_at_start: bool) -> Column:
        return F.coalesce(last_reset, F.lit(open_at_start)) != F.col("flipped")

    end_states = {
        "open_if_closed": compute_end_state(False),
        "open_if_open": compute_end_state(True),
    }
    return transitions_df.withColumns(end_states).drop("flipped")


def _scan_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read lines and flag whether each `opens` a quote or validly `closes` an open one (null if it stays open)."""
    line = _strip_carriage_return(F.col("value"))
    has_quote = F.col("value").contains('"')
    ends_open_quote = has_quote & ~ends_inside_quotes(F.concat(F.lit('"'), line))
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        F.col("value").alias("text"),
        (has_quote & ends_inside_quotes(line)).alias("opens"),
        F.when(ends_open_quote, completes_record(line)).alias("closes"),
    )


def _compute_quote_states(lines_df: DataFrame) -> DataFrame:
    """Compute each line's quote state within its block, for both possible block entry states.

    `was_open` and `open` hold the state before and after the line. `ends` is the running count of completed
    records, and `waiting` that of lines inside a quote that only a later block could close. A block's last line
    carries its `summary`. Any other line has `is_plain` set if it is a complete record in both entry states.
    """
    # Map scan partitions one-to-one to shuffle partitions. Hash partitioning would distribute the blocks unevenly.
    n_partitions = max(1, lines_df.rdd.getNumPartitions())
    lines_df = lines_df.withColumn("task", F.spark_partition_id()).repartitionById(
        n_partitions, "task"
    )
    block_window = Window.partitionBy(*BLOCK_KEYS).orderBy("line")
    running_window = _cumulative_window(BLOCK_KEYS, "line")

    may_close = F.coalesce("next_closes", F.lit(True))
    transitions = {
        "open_if_closed": F.col("opens") & may_close,
        "open_if_open": F.isnull("closes"),
    }
    lines_df = _chain(
        lines_df.withColumn(
            "next_closes", _next_close_flag(BLOCK_KEYS, "line")
        ).withColumns(transitions),
        running_window,
    )

    first_closes = (
        F.first("closes", ignorenulls=True).over(running_window).alias("closes")
    )
    columns = {
        "block_id": F.first("line").over(running_window),
        "summary": F.when(
            F.lead("line").over(block_window).isNull(),
            F.struct("file_name", "block", first_closes),
        ),
    }
    for entry_state in ("closed", "open"):
        is_open = F.col(f"open_if_{entry_state}")
        columns[f"was_open_if_{entry_state}"] = F.lag(
            is_open, 1, entry_state == "open"
        ).over(block_window)
        columns[f"ends_if_{entry_state}"] = F.count_if(~is_open).over(running_window)
        columns[f"waiting_if_{entry_state}"] = F.count_if(
            is_open & F.isnull("next_closes")
        ).over(running_window)
    lines_df = lines_df.withColumns(columns).drop(
        *BLOCK_KEYS, "opens", "closes", "next_closes"
    )
    may_be_multiline = F.greatest(
        "was_open_if_closed", "was_open_if_open", "open_if_closed", "open_if_open"
    )
    return lines_df.withColumn("is_plain", ~may_be_multiline & F.isnull("summary"))


def _compute_block_entry_states(lines_df: DataFrame) -> DataFrame:
    """Determine whether each block starts inside quotes, and how many records of its file end before it.

    `closed_beyond` indicates whether a quote left open at the end of the block is validly closed by a later block.
    """
    blocks_df = lines_df.filter("NOT is_plain AND summary IS NOT NULL").select(
        "*", "summary.*"
    )
    blocks_df = blocks_df.withColumn(
        "closed_beyond",
        F.coalesce(_next_close_flag(["file_name"], "block"), F.lit(False)),
    )
    transitions = {
        name: F.col(name) & F.col("closed_beyond")
        for name in ("open_if_closed", "open_if_open")
    }
    running_window = _cumulative_window(["file_name"], "block")
    entered_open = F.lag("open_if_closed", 1, False).over(
        Window.partitionBy("file_name").orderBy("block")
    )
    blocks_df = _chain(blocks_df.withColumns(transitions), running_window).withColumn(
        "entered_open", entered_open
    )
    return blocks_df.select(
        "block_id",
        F.url_decode(F.replace("file_name", F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        "block",
        "entered_open",
        "closed_beyond",
        (
            F.sum(_count_ended_records()).over(running_window) - _count_ended_records()
        ).alias("records_before"),
    )
