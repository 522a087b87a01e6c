"""Exact substring deduplication: remove every passage that occurs more than once in a corpus.

A *window* is a substring of `min_length` bytes, assigned to the first sampled suffix inside it. If that
suffix has a unique rank, the window is unique. If prefix doubling finds a common prefix that contains the
window, it is a duplicate. The remaining windows, at the two boundaries of a repeat, need an exact check.
Substrings are compared by their 64-bit hashes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.core.rows import row_key, stepwise, to_utf8_bytes
from starmart.llm.repeats.doubling import double_prefixes, rerank
from starmart.llm.repeats.sampling import SamplingConfig, sample_suffixes
from starmart.operators.joins import join_skewed, semi_join_skewed
from starmart.runtime.scratch import materialize


def remove_repeats(docs: DataFrame, min_length: int = 400) -> DataFrame:
    """Return each `doc_id` with its UTF-8 length `n_bytes`, the `removed` spans and the `kept` bytes.

    A byte is removed if it lies in a substring of `min_length` bytes that also occurs elsewhere in the input,
    in the same text or another. All occurrences are removed, including overlapping ones, so duplicate rows lose
    their entire text. Nothing is removed from null or empty texts, or those shorter than `min_length`. Spans are
    maximal and sorted, with a `start` and an exclusive `end`; they can begin or end inside a multi-byte character.
    """
    if min_length < 4:
        raise ValueError("Repeats must be at least 4 bytes long.")
    texts = docs.select(row_key().alias("key"), to_utf8_bytes().alias("text"))
    spans = _find_repeated_spans(
        texts.filter(F.length("text") >= min_length), SamplingConfig(min_length)
    )
    with_spans = join_skewed(texts, spans, "key", "left").withColumn(
        "removed", F.coalesce("removed", F.array())
    )
    return with_spans.select(
        "key.doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        "removed",
        _remaining_bytes().alias("kept"),
    )


def _find_repeated_spans(texts: DataFrame, sampling: SamplingConfig) -> DataFrame:
    spark = texts.sparkSession
    window_size = sampling.window
    with stepwise(spark, "repeats") as workspace:
        with stepwise(spark, "suffixes") as rank_workspace:
            suffixes = rank_workspace.save(sample_suffixes(texts, sampling))
            # Deduplicate by key: later steps process one representative of each set of identical rows.
            by_key = suffixes.filter("position = origin").groupBy("key")
            origins = workspace.save(by_key.agg(F.min("origin").alias("origin")))
            ranked = rank_workspace.save(rerank(suffixes.drop("key"), ["head"]))
            candidates = workspace.save(
                _mark_covered_suffixes(
                    ranked,
                    double_prefixes(ranked, sampling.head, rank_workspace),
                    origins,
                    window_size,
                )
            )
        segments = workspace.save(
            _extract_candidate_segments(candidates, origins, texts, window_size)
        )
        unique_windows = workspace.save(_find_unique_windows(segments, window_size))
        return materialize(
            _merge_spans(candidates, unique_windows, window_size)
            .join(origins, "origin")
            .drop("origin")
        )


def _mark_covered_suffixes(
    ranked: DataFrame, common_prefixes: DataFrame, origins: DataFrame, window_size: int
) -> DataFrame:
    """Flag suffixes as `settled` if a common prefix covers their windows, and `copied` if it is a later occurrence."""
    preceding_rows = (
        Window.partitionBy("origin")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_end = F.col("start") + F.col("length")

    def is_covered_by(end: Column) -> Column:
        return F.coalesce(
            F.max(end).over(preceding_rows) >= F.col("start") + window_size,
            F.lit(False),
        )

    joined = (
        ranked.drop("is_copy")
        .join(common_prefixes, "position", "left")
        .join(origins, "origin", "left_semi")
    )
    flags = {
        "settled": is_covered_by(prefix_end),
        "copied": is_covered_by(F.when(F.col("is_copy"), prefix_end)),
    }
    return (
        joined.withColumns(flags)
        .filter("first <= last")
        .select("origin", "position", "rank", "first", "last", *flags)
    )


def _extract_candidate_segments(
    candidates: DataFrame, origins: DataFrame, texts: DataFrame, window_size: int
) -> DataFrame:
    """Extract the `bytes` spanned by the windows of each unsettled `position` and by their potential matches.

    Matching windows belong to suffixes of the same rank. For settled suffixes, only the first occurrence is needed.
    """
    to_compare = semi_join_skewed(
        candidates.filter("NOT copied"), candidates.filter("NOT settled"), "rank"
    )
    position = F.when(~F.col("settled"), F.col("position")).alias("position")
    segment = F.struct(position, "origin", "rank", "first", "last")
    segments_by_text = (
        to_compare.groupBy("origin")
        .agg(F.collect_list(segment).alias("stretches"))
        .join(origins, "origin")
    )

    def with_bytes(segment: Column) -> Column:
        size = segment["last"] - segment["first"] + window_size
        return segment.withField(
            "bytes", F.substring("text", segment["first"] + 1, size)
        )

    return join_skewed(texts, segments_by_text, "key").select(
        F.inline(F.transform("stretches", with_bytes))
    )


def _find_unique_windows(segments: DataFrame, window_size: int) -> DataFrame:
    """Return the start offsets of the `unique` windows of each `position`.

    Range partitioning by rank lets most duplicate windows be aggregated within one task, while still
    spreading a skewed rank across partitions.
    """
    n_partitions = int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = segments.repartitionByRange(
        n_partitions, "rank", "position", "origin"
    )
    windows = partitioned.withColumn("start", F.explode(F.sequence("first", "last")))
    window_hash = F.xxhash64(
        F.substring("bytes", F.col("start") - F.col("first") + 1, window_size)
    )
    window_counts = windows.groupBy("rank", window_hash).agg(
        F.count("*").alias("n"),
        F.min("position").alias("position"),
        F.min("start").alias("start"),
    )
    unique_windows = window_counts.filter("n = 1 AND position IS NOT NULL")
    return unique_windows.groupBy("position").agg(
        F.collect_list("start").alias("unique")
    )


def _merge_spans(
    candidates: DataFrame, unique_windows: DataFrame, window_size: int
) -> DataFrame:
    """Merge repeated windows into the `removed` spans of each `origin`. Nearby windows overlap and form one interval."""
    repeated_starts = F.array_except(
        F.sequence("first", "last"), F.coalesce("unique", F.array())
    )
    verified = (
        candidates.filter("NOT settled")
        .join(unique_windows, "position", "left")
        .withColumn("starts", repeated_starts)
    )
    verified = verified.select(
        "origin",
        F.array_min("starts").alias("first"),
        F.array_max("starts").alias("last"),
    )
    repeated = candidates.filter("settled").select(verified.columns).union(verified)
    by_bucket = repeated.groupBy("origin", F.floor(F.col("first") / window_size))
    intervals = by_bucket.agg(
        F.min("first").alias("start"), (F.max("last") + window_size).alias("end")
    ).filter("start IS NOT NULL")
    ordered_by_start = Window.partitionBy("origin").orderBy("start")
    intervals = intervals.withColumn(
        "after_gap", F.col("start") > F.lag("end").over(ordered_by_start)
    )
    intervals = intervals.withColumn(
        "span", F.count_if("after_gap").over(ordered_by_start)
    )
    spans = intervals.groupBy("origin", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy("origin").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed")
    )


def _remaining_bytes() -> Column:
    """Concatenate the bytes outside the removed spans. The casts are lossless and allow a linear-time `array_join`."""
    starts = F.concat(F.array(F.lit(0)), F.col("removed.end"))
    ends = F.concat(F.col("removed.start"), F.array(F.length("text")))
    segments = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring("text", start + 1, end - start).cast("string"),
    )
    return F.array_join(segments, "").cast("binary")
