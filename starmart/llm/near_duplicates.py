"""Near-duplicate document detection using SimHash and covering locality-sensitive hashing (Pagh, SODA 2016).

For a Hamming radius r, each bit position is assigned a non-zero vector of r + 1 bits. There is one hash table per
non-zero vector v, whose mask selects the positions whose vector has an odd dot product with v. Any r vectors have
some v orthogonal to them, so two fingerprints within the radius collide under some mask: there are no false negatives.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.core.groups import union_groups
from starmart.llm.core.rows import (
    deduplicate_by_key,
    per_text,
    row_key,
    stepwise,
    temp_column_name,
)
from starmart.operators.graph.components import connected_components
from starmart.operators.graph.edges import remap_values
from starmart.operators.joins import join_skewed
from starmart.runtime.scratch import Workspace, materialize

SEED = 42
SHINGLE_BATCH_SIZE = 50_000


def simhash(shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of `text`: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than `shingle_words`
    words forms a single shingle, and a text without words has a fingerprint of zero.
    """
    return per_text(
        lambda texts: pa.array(
            [_compute_fingerprint(text, shingle_words) for text in texts], pa.int64()
        ),
        "long",
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return each `doc_id` with its `fingerprint` and the smallest id and size of its near-duplicate group.

    Documents are linked if the Hamming distance between their fingerprints is at most `radius`, and groups are
    the connected components. Null, empty and blank texts therefore form one group. `component_id` is null if all
    ids in the group are null.
    """
    members, groups = _assign_groups(docs, shingle_words, radius)
    return join_skewed(members, groups, "group").select(
        "key.doc_id",
        "fingerprint",
        F.col("kept.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep exactly one row per group, the one with the smallest id, even if the input has duplicate rows."""
    key_col = temp_column_name()
    kept_keys = _assign_groups(docs, shingle_words, radius)[1].select(
        F.col("kept").alias(key_col)
    )
    return (
        deduplicate_by_key(docs.withColumn(key_col, row_key()), key_col)
        .join(kept_keys, key_col, "left_semi")
        .drop(key_col)
    )


def build_covering_masks(base_mask: int, radius: int) -> list[int]:
    """Return masks extending `base_mask` such that any `radius` other positions are all unset in at least one."""
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [position for position in range(64) if not base_mask >> position & 1]
    bit_vectors = {
        position: vectors[i % len(vectors)] for i, position in enumerate(free_bits)
    }
    extensions = {
        sum(1 << bit for bit in free_bits if (bit_vectors[bit] & v).bit_count() % 2)
        for v in vectors
    }
    return sorted(base_mask | bits for bits in extensions)


def link_fingerprints(
    fingerprints: DataFrame, radius: int, workspace: Workspace, bucket_rows: int = 512
) -> DataFrame:
    """Return `src`-`dst` edges with the same components as linking all distinct `fingerprint` values within `radius`.

    A bucket larger than `bucket_rows` is neither collected nor truncated. Its members agree on the masked bits, so
    it is split with covering masks over the remaining bits, repeatedly, until every bucket is small enough.
    """
    bucket_rows = max(bucket_rows, 2**radius)
    pending, masks, small_buckets = (
        fingerprints.withColumn("mask", F.lit(0).cast("long")),
        [0],
        [],
    )
    while masks:
        mask_pairs = [
            (mask, _to_signed_int64(child))
            for mask in masks
            for child in build_covering_masks(mask % 2**64, radius)
        ]
        masks_df = pending.sparkSession.createDataFrame(
            pa.table(list(zip(*mask_pairs)), names=["mask", "finer"])
        )
        expanded = pending.join(masks_df, "mask")
        bucketed = expanded.selectExpr(
            "fingerprint", "finer AS mask", "fingerprint & finer AS bucket"
        )
        if len(masks) > 1:
            # Deduplicate, since different parent masks can produce the same child mask.
            bucketed = bucketed.distinct()
        bucket_sizes = workspace.save(
            bucketed.groupBy("mask", "bucket").count().filter("count > 1")
        )
        candidates = workspace.save(
            join_skewed(bucketed, bucket_sizes, ["mask", "bucket"])
        )
        small_buckets.append(candidates.filter(F.col("count") <= bucket_rows))
        pending = candidates.filter(F.col("count") > bucket_rows)
        masks = [mask for (mask,) in pending.select("mask").distinct().collect()]
    by_bucket = reduce(DataFrame.union, small_buckets).groupBy("mask", "bucket")
    buckets = by_bucket.agg(
        F.sort_array(F.collect_list("fingerprint")).alias("members")
    )
    return workspace.save(
        buckets.mapInArrow(
            partial(_link_buckets, radius), "src long, dst long"
        ).distinct()
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, radius: int
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: each row's `key`, `fingerprint` and `group`, and each group's size and `kept` key."""
    with stepwise(docs.sparkSession, "near-duplicates") as workspace:
        rows = workspace.save(
            docs.select(
                row_key().alias("key"), simhash(shingle_words).alias("fingerprint")
            )
        )
        components = connected_components(
            link_fingerprints(rows.select("fingerprint").distinct(), radius, workspace)
        )
        initial_groups = rows.withColumn("group", F.col("fingerprint"))
        members = materialize(
            remap_values(
                initial_groups, "group", components.select("node", "component")
            )
        )
    min_key = F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"]
    return members, members.groupBy("group").agg(
        min_key.alias("kept"), F.count("*").alias("component_size")
    )


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _link_buckets(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Link each bucket member to the smallest in its local component, so edges never outnumber members."""
    for batch in batches:
        sources, targets = [], []
        for bucket in batch["members"]:
            members = bucket.values.to_numpy()
            distances = np.bitwise_count((members[:, None] ^ members).view(np.uint64))
            roots = np.arange(len(members))
            union_groups(roots, *np.nonzero(distances <= radius))
            non_roots = np.flatnonzero(roots != np.arange(len(members)))
            sources.append(members[non_roots])
            targets.append(members[roots[non_roots]])
        yield pa.record_batch(
            {"src": np.concatenate(sources), "dst": np.concatenate(targets)}
        )
