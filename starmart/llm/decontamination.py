"""Benchmark contamination detection using only built-in DataFrame functions.

Sliding windows of the same length as a benchmark item are fingerprinted with SimHash. Multi-index hashing
over bit blocks (Norouzi, Punjani and Fleet, CVPR 2012) finds every item within a Hamming radius, and these
candidates are then verified with the exact weighted similarity of their shingles.

A window that shares too few shingles with the benchmark cannot pass verification. Such windows are pruned
before fingerprinting, which causes no false negatives and limits a clean document to one lookup per word.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.core.rows import row_key, prefilter_by_key, stepwise, temp_column_name
from starmart.operators.joins import join_skewed
from starmart.runtime.scratch import materialize

WORD_PATTERN = r"[\p{L}\p{N}]+"

# About 100 MB as a hash table. Larger benchmarks fall back to a shuffle join.
MAX_BROADCAST_SHINGLES = 2_000_000


@dataclass(frozen=True)
class MatchConfig:
    """Parameters for matching a window to an item. Texts with similarity 0.8 differ in about 10 of the 64 bits."""

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 15
    n_blocks: int = 8

    def __post_init__(self):
        if not 0 < self.min_similarity <= 1 or self.n_blocks not in (2, 4, 8, 16, 32):
            raise ValueError(
                "The similarity must be in (0, 1], and the blocks must divide 64 bits."
            )


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the most similar window for each document and each benchmark item (`item_id`, `text`) it contains.

    The output has the document's `key` (including its `doc_id`), `item_id`, `similarity`, the Hamming `distance`
    between the fingerprints and the window's `start` offset in words. Words are lowercased runs of letters and
    digits. Items that are null or shorter than one shingle are too short to indicate contamination and never
    match. Duplicate items count once.

    Similarity is the weight of the item's shingles found in the window, divided by the total weight of the
    item's shingles plus 1 for each unmatched position in the window. A shingle has weight 1 if it is unique to
    one item and less otherwise, which down-weights templates shared by many items.
    """
    texts_df = docs.select(row_key().alias("key"), "text")
    with stepwise(docs.sparkSession, "decontamination") as workspace:
        items_df = workspace.save(_build_weighted_items(benchmark, config))
        item_shingles_df = workspace.save(
            items_df.select(
                "size", F.explode("weights.shingle").alias("shingle")
            ).distinct()
        )
        candidate_windows_df = workspace.save(
            _find_candidate_windows(texts_df, item_shingles_df, config)
        )
        candidate_texts_df = join_skewed(
            prefilter_by_key(
                texts_df, F.col("key"), candidate_windows_df.select("key")
            )[0],
            candidate_windows_df,
            "key",
        )
        windows_df = workspace.save(_fingerprint_windows(candidate_texts_df, config))
        neighbors_df = join_within_radius(
            windows_df, workspace.save(build_block_index(items_df, config)), config
        )
        pairs_df = join_skewed(
            neighbors_df,
            items_df.withColumnRenamed("fingerprint", "indexed"),
            ["size", "indexed"],
        )
        scored_df = pairs_df.withColumn("similarity", _weighted_jaccard())
        verified_df = scored_df.filter(F.col("similarity") >= config.min_similarity)
        best_window = F.min(
            F.struct(-F.col("similarity"), "start", "similarity", "distance")
        ).alias("best")
        matches_df = verified_df.groupBy("key", "item_id").agg(best_window)
        return materialize(
            matches_df.select(
                "key", "item_id", "best.similarity", "best.distance", "best.start"
            )
        )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return a `contaminated` flag, the number of matched items and the most similar item for each `doc_id`.

    Ties are broken by the smallest `item_id`. Clean documents have a null `item_id` and a `similarity` of 0.
    """
    best_match = F.min(F.struct(-F.col("similarity"), "item_id", "similarity")).alias(
        "closest"
    )
    match_stats_df = (
        find_benchmark_matches(docs, benchmark, config)
        .groupBy("key")
        .agg(F.count("*").alias("n_items"), best_match)
    )
    return join_skewed(
        docs.select(row_key().alias("key")), match_stats_df, "key", "left"
    ).select(
        "key.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("closest.similarity", F.lit(0.0)).alias("similarity"),
        "closest.item_id",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows whose text contains a benchmark item."""
    key_col = temp_column_name()
    contaminated_keys_df = materialize(
        find_benchmark_matches(docs, benchmark, config)
        .select(F.col("key").alias(key_col))
        .distinct()
    )
    candidates_df, clean_df = prefilter_by_key(docs, row_key(), contaminated_keys_df)
    return clean_df.union(
        candidates_df.join(
            contaminated_keys_df, row_key() == F.col(key_col), "left_anti"
        )
    )


def build_block_index(items_df: DataFrame, config: MatchConfig) -> DataFrame:
    """Index each distinct `size` and `fingerprint` (as `indexed`) by the Hamming neighbors of each of its blocks.

    Fingerprints within the radius differ by at most `radius // n_blocks` bits in at least one block.
    """
    bits = [1 << position for position in range(64 // config.n_blocks)]
    flip_masks = [
        sum(subset)
        for n in range(config.radius // config.n_blocks + 1)
        for subset in combinations(bits, n)
    ]
    fingerprints_df = items_df.select(
        "size", F.col("fingerprint").alias("indexed")
    ).distinct()
    blocks_df = fingerprints_df.select(
        "*",
        F.posexplode(_split_fingerprint(F.col("indexed"), config)).alias(
            "block", "value"
        ),
    )
    neighbor_values = F.transform(
        F.lit(flip_masks), lambda mask: mask.bitwiseXOR(F.col("value"))
    )
    return blocks_df.withColumn("value", F.explode(neighbor_values))


def join_within_radius(
    windows_df: DataFrame, index_df: DataFrame, config: MatchConfig
) -> DataFrame:
    """Join each window once to every `indexed` fingerprint of the same `size` within the radius, adding `distance`."""
    probes_df = windows_df.select(
        "*",
        F.posexplode(_split_fingerprint(F.col("fingerprint"), config)).alias(
            "block", "value"
        ),
    )
    diff_bits = F.col("fingerprint").bitwiseXOR(F.col("indexed"))
    block_radius = config.radius // config.n_blocks
    block_matches = F.transform(
        _split_fingerprint(diff_bits, config),
        lambda block: F.bit_count(block) <= block_radius,
    )
    is_first_matching_block = (
        F.array_position(block_matches, True) == F.col("block") + 1
    )
    joined_df = probes_df.join(index_df, ["size", "block", "value"]).withColumn(
        "distance", F.bit_count(diff_bits)
    )
    return joined_df.filter(
        (F.col("distance") <= config.radius) & is_first_matching_block
    ).drop("block", "value")


def _split_fingerprint(bits: Column, config: MatchConfig) -> Column:
    width = 64 // config.n_blocks
    return F.array(
        *(
            F.shiftrightunsigned(bits, shift).bitwiseAND((1 << width) - 1)
            for shift in range(0, 64, width)
        )
    )


def _evaluate_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Bind `value` to a lambda variable so that optimizer rewrites cannot re-evaluate it for each array element."""
    return F.transform(F.array(value), fn)[0]


def _shingle_hashes(width: int) -> Column:
    """Return the hashes of all `width`-word shingles in `text`, in order."""

    def hash_shingles(words: Column) -> Column:
        start_words = F.slice(words, 1, F.greatest(F.size(words) - width + 1, F.lit(0)))
        return F.transform(
            start_words,
            lambda word, i: F.xxhash64(word, *(words[i + n] for n in range(1, width))),
        )

    return _evaluate_once(
        F.regexp_extract_all(
            F.lower(F.coalesce("text", F.lit(""))), F.lit(WORD_PATTERN), 0
        ),
        hash_shingles,
    )


def _simhash(shingles_col: str) -> Column:
    def append_majority_bit(fingerprint: Column, position: Column) -> Column:
        n_ones = F.aggregate(
            shingles_col,
            F.lit(0),
            lambda acc, shingle: acc + F.getbit(shingle, position),
        )
        return F.shiftleft(fingerprint, 1).bitwiseOR(
            (2 * n_ones > F.size(shingles_col)).cast("long")
        )

    return F.aggregate(
        F.sequence(F.lit(63), F.lit(0)), F.lit(0).cast("long"), append_majority_bit
    )


def _build_weighted_items(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Compute each item's `size` in shingles, its `fingerprint`, and the `weights` of its distinct shingles."""
    items_df = benchmark.select(
        "item_id", _shingle_hashes(config.shingle_words).alias("shingles")
    ).distinct()
    item_columns = {
        "content": F.xxhash64("shingles"),
        "size": F.size("shingles"),
        "fingerprint": _simhash("shingles"),
    }
    exploded_df = (
        items_df.withColumns(item_columns)
        .withColumn("shingle", F.explode(F.array_distinct("shingles")))
        .drop("shingles")
    )
    shingle_weights_df = exploded_df.groupBy("shingle").agg(
        (1 / (1 + F.log(F.count_distinct("content")))).alias("weight")
    )
    weights = F.sort_array(F.collect_list(F.struct("shingle", "weight"))).alias(
        "weights"
    )
    return (
        join_skewed(exploded_df, shingle_weights_df, "shingle")
        .groupBy("item_id", *item_columns)
        .agg(weights)
        .drop("content")
    )


def _find_candidate_windows(
    texts_df: DataFrame, item_shingles_df: DataFrame, config: MatchConfig
) -> DataFrame:
    """For each `key`, find the `windows` that share enough shingles with benchmark items of the same size."""
    if item_shingles_df.count() <= MAX_BROADCAST_SHINGLES:
        item_shingles_df = F.broadcast(item_shingles_df)
    shingles_df = texts_df.select(
        "key",
        F.posexplode(_shingle_hashes(config.shingle_words)).alias("place", "shingle"),
    )
    hits = shingles_df.join(item_shingles_df, "shingle").groupBy("key", "size")
    hits = hits.agg(F.sort_array(F.collect_set("place")).alias("places"))
    min_hits = F.greatest(
        F.floor(F.col("size") * config.min_similarity).cast("int"), F.lit(1)
    )

    def get_window_starts(first_hit: Column, i: Column) -> Column:
        last_required_hit = F.get("places", i + min_hits - 1)
        min_start = F.greatest(
            last_required_hit - F.col("size") + 1, F.get("places", i - 1) + 1, F.lit(0)
        )
        return F.when(
            last_required_hit - first_hit < F.col("size"),
            F.sequence(min_start, first_hit),
        ).otherwise(F.array())

    starts_df = hits.withColumn(
        "start", F.explode(F.flatten(F.transform("places", get_window_starts)))
    )
    return starts_df.groupBy("key").agg(
        F.collect_list(F.struct("size", "start")).alias("windows")
    )


def _fingerprint_windows(candidates_df: DataFrame, config: MatchConfig) -> DataFrame:
    def slice_windows(shingles: Column) -> Column:
        return F.transform(
            "windows",
            lambda w: w.withField("shingles", F.slice(shingles, w.start + 1, w.size)),
        )

    windows_df = candidates_df.select(
        "key",
        F.inline(_evaluate_once(_shingle_hashes(config.shingle_words), slice_windows)),
    )
    return windows_df.withColumn("fingerprint", _simhash("shingles"))


def _weighted_jaccard() -> Column:
    def sum_weights(entries: Column) -> Column:
        return F.aggregate(
            entries, F.lit(0.0), lambda acc, entry: acc + entry["weight"]
        )

    shared_weights = F.filter(
        "weights", lambda entry: F.array_contains("shingles", entry["shingle"])
    )
    matched_shingles = _evaluate_once(
        F.col("weights.shingle"),
        lambda item_shingles: F.filter(
            "shingles", lambda x: F.array_contains(item_shingles, x)
        ),
    )
    return sum_weights(shared_weights) / (
        sum_weights(F.col("weights")) + (F.col("size") - F.size(matched_shingles))
    )
