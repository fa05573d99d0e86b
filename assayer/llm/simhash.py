"""Near-duplicate groups by SimHash (Charikar, 2002) and multi-index hashing (Norouzi et al., 2012).

Fingerprints are deduplicated first, so a group of exact duplicates costs one row. Each distinct
fingerprint is then indexed in one table per bit segment, and probes the buckets within a small
Hamming ball of that segment. Any two fingerprints within the maximum distance share at least one
bucket, where their full Hamming distance is verified. Oversized buckets are re-indexed on segments
of the remaining bits, which bounds task size without losing any edges.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    md5,
    monotonically_increasing_id,
    struct,
    unhex,
)

from assayer.execution import broadcast_if_small_with_metrics
from assayer.functions.sql import ColumnOrName, as_column
from assayer.llm.frames import salted_join, materialize_parquet
from assayer.llm.texts import to_bytes_list, apply_batch_udf, shingle_hashes, utf8
from assayer.operators.components import connected_components, label_components

BUCKET_ROWS = 2048
_SAMPLES_PER_BUCKET = 32
_BUCKET_COLUMNS = ["mask", "key"]


def fingerprint(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text by bitwise majority vote over its shingle hashes.

    Repeated shingles count each time. Tied bits are 0, and text that is null or has no words
    hashes to 0.
    """

    def hash_text(data: bytes) -> int:
        hashes = shingle_hashes(data, shingle_words).astype(">u8")
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return int.from_bytes(
            np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
        )

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(hash_text, to_bytes_list(texts)), pa.int64())

    return apply_batch_udf(utf8(text), "BIGINT", lambda: hash_batch)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's key, ``fingerprint`` and ``component_id`` (the minimum key in its group).

    A group is a connected component of documents, with edges between fingerprints that differ in at
    most ``max_distance`` bits. Texts that are null or have no words get fingerprint 0 and are
    matched like any other. Duplicate rows each produce an output row. ``component_id`` is null only
    if every key in the group is null. Other columns are ignored.
    """
    fingerprints = _compute_fingerprints(docs, as_column(key), text, shingle_words)
    grouped_df = salted_join(
        fingerprints,
        _find_group_representatives(fingerprints, max_distance),
        "fingerprint",
        "row",
    )
    return grouped_df.select(
        col("rank").alias(key), "fingerprint", col("leader").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all columns, per group from :func:`find_near_duplicate_groups`.

    The row with the minimum key is kept, with nulls ordered last. Ties are broken by a digest of
    the key and text; among rows with the same key and text, an arbitrary one is kept.

    If the digests of the rows to drop are small enough to broadcast, only the texts of those exact
    duplicates are shuffled. Otherwise, all texts are shuffled once.
    """
    key_and_text = concat(utf8(as_column(key).cast("string")), lit(b"\0"), utf8(text))
    digest = unhex(md5(key_and_text))
    sort_key = struct(
        as_column(key).isNull(), as_column(key).alias("key"), digest.alias("digest")
    )
    fingerprints = _compute_fingerprints(docs, sort_key, text, shingle_words)
    representatives = _find_group_representatives(fingerprints, max_distance)
    retained_digests = representatives.filter("leader = first").selectExpr(
        "leader.digest", "true AS wins"
    )
    digest_counts = (
        fingerprints.groupBy("rank.digest")
        .count()
        .join(retained_digests, "digest", "left")
    )
    duplicate_digests = digest_counts.filter("wins IS NULL OR count > 1").drop("count")
    duplicate_digests, metrics = broadcast_if_small_with_metrics(
        duplicate_digests, repeated_winners="count(wins)"
    )

    rows = docs.select(struct("*").alias("row"), digest.alias("digest"))
    if not metrics["is_broadcast"]:
        dropped_digests = duplicate_digests.filter("wins IS NULL")
        return (
            rows.dropDuplicates(["digest"])
            .join(dropped_digests, "digest", "left_anti")
            .select("row.*")
        )
    deduplicated_df = rows.join(duplicate_digests, "digest", "left_anti")
    if metrics["repeated_winners"]:
        exact_duplicates = rows.join(
            duplicate_digests.filter("wins"), "digest", "left_semi"
        )
        deduplicated_df = deduplicated_df.unionByName(
            exact_duplicates.dropDuplicates(["digest"])
        )
    return deduplicated_df.select("row.*")


def find_hamming_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connectivity as all pairs within ``max_distance``.

    Input ``fingerprint`` values must be distinct. Each bucket emits only a spanning forest of its
    verified pairs, so a dense cluster of near-duplicates does not produce quadratically many edges.
    """
    if not 0 <= max_distance < 8:
        raise ValueError("The maximum distance must be between 0 and 7 bits")
    rows = fingerprints.selectExpr("0L AS mask", "0L AS key", "fingerprint")
    masks, small_bucket_dfs = [0], []
    while True:
        rows = _generate_probes(rows, masks, max_distance)
        oversized_buckets, metrics = broadcast_if_small_with_metrics(
            _find_oversized_buckets(rows), masks="collect_set(mask)"
        )
        if not (masks := metrics["masks"]):
            break
        small_bucket_dfs.append(
            rows.join(oversized_buckets, _BUCKET_COLUMNS, "left_anti")
        )
        rows = materialize_parquet(
            rows.join(oversized_buckets, _BUCKET_COLUMNS, "left_semi")
        )
    rows = reduce(DataFrame.unionByName, small_bucket_dfs, rows)
    buckets = rows.repartition(*_BUCKET_COLUMNS).sortWithinPartitions("key", "mask")
    find_edges = partial(_find_bucket_edges, max_distance=max_distance)
    return buckets.mapInArrow(find_edges, "a BIGINT, b BIGINT").distinct()


def _compute_fingerprints(
    docs: DataFrame, sort_key: Column, text: str, shingle_words: int
) -> DataFrame:
    fingerprints = docs.select(
        sort_key.alias("rank"), fingerprint(text, shingle_words).alias("fingerprint")
    )
    return materialize_parquet(
        fingerprints.withColumn("row", monotonically_increasing_id())
    )


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return each fingerprint's minimum rank (``first``) and its group's minimum (``leader``)."""
    distinct_df = materialize_parquet(
        fingerprints.groupBy("fingerprint").agg(F.min("rank").alias("first"))
    )
    edges = materialize_parquet(
        find_hamming_edges(distinct_df, max_distance).withColumn("graph", lit(0))
    )
    nodes = edges.selectExpr("graph", "explode(array(a, b)) AS node").distinct()
    components = connected_components(nodes, edges).selectExpr(
        "node AS fingerprint", "component"
    )
    ranked_df = components.join(distinct_df, "fingerprint")
    min_ranks = ranked_df.groupBy("component").agg(F.min("first").alias("least"))
    representatives = salted_join(components, min_ranks, "component", "fingerprint")
    return distinct_df.join(representatives, "fingerprint", "left").select(
        "fingerprint", "first", coalesce("least", "first").alias("leader")
    )


def _hamming_balls(mask: int, max_distance: int) -> list[tuple[int, int, int]]:
    """Segment the bits outside ``mask`` and list (segment mask, flip mask, required distance).

    By the pigeonhole principle, if two values differ in at most d of these bits, some segment j of
    m differs in at most (d - j) / m bits. m is chosen so that no ball has a radius above 1.
    """
    free_bits = [
        bit for bit in (*(1 << i for i in range(63)), -(1 << 63)) if not mask & bit
    ]
    num_segments = min(len(free_bits), max(2, max_distance // 2 + 1))
    balls = []
    for j in range(num_segments):
        bits = free_bits[
            len(free_bits)
            * j
            // num_segments : len(free_bits)
            * (j + 1)
            // num_segments
        ]
        for radius in range((max_distance - j) // num_segments + 1):
            balls += [
                (sum(bits), sum(flips), radius * num_segments + j)
                for flips in combinations(bits, radius)
            ]
    return balls


def _generate_probes(rows: DataFrame, masks: list[int], max_distance: int) -> DataFrame:
    """Extend each row's bucket key with every value in the Hamming ball of every segment.

    A row whose key equals its masked fingerprint is an index entry; all other rows are only probes.
    """

    def balls_to_sql(mask: int) -> str:
        balls = _hamming_balls(mask, max_distance)
        return ", ".join(
            f"({segment}L, {flip}L, {required_distance})"
            for segment, flip, required_distance in balls
        )

    map_entries_sql = ", ".join(
        f"{mask}L, array({balls_to_sql(mask)})" for mask in masks
    )
    probes = rows.selectExpr(
        "*",
        "bit_count((fingerprint & mask) ^ key) AS spent",
        f"inline(map({map_entries_sql})[mask]) AS (segment, flip, needed)",
    )
    # Matches between index entries are symmetric, so probe only from the greater segment value.
    should_probe = (
        "spent > 0 OR ((fingerprint ^ flip) & segment) <= (fingerprint & segment)"
    )
    return probes.filter(
        f"spent + needed <= {max_distance} AND ({should_probe})"
    ).selectExpr(
        "mask | segment AS mask",
        "key | ((fingerprint ^ flip) & segment) AS key",
        "fingerprint",
    )


def _find_oversized_buckets(rows: DataFrame) -> DataFrame:
    """Return buckets whose estimated row count and entry capacity both exceed ``BUCKET_ROWS``.

    Counts are estimated from a sample, which affects only the query plan, not the edges found.
    """
    sample_step = max(1, BUCKET_ROWS // _SAMPLES_PER_BUCKET)
    sample_counts = (
        rows.filter(f"pmod(xxhash64(fingerprint), {sample_step}) = 0")
        .groupBy(*_BUCKET_COLUMNS)
        .count()
    )
    is_oversized = (
        f"least(count * {sample_step}, pow(2, bit_count(~mask))) > {BUCKET_ROWS}"
    )
    return sample_counts.filter(is_oversized).select(*_BUCKET_COLUMNS)


def _find_bucket_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from sorted batches, buffering each batch's last bucket until it is complete."""
    buffered_rows = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [
                buffered_rows,
                [batch[name].to_numpy() for name in (*_BUCKET_COLUMNS, "fingerprint")],
            ]
        )
        in_last_bucket = (rows[:2] == rows[:2, -1:]).all(axis=0)
        buffered_rows = rows[:, in_last_bucket]
        yield _find_spanning_edges(*rows[:, ~in_last_bucket], max_distance)
    yield _find_spanning_edges(*buffered_rows, max_distance)


def _find_spanning_edges(
    masks: np.ndarray, keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Build a spanning forest by comparing each row with its bucket's index entries in turn."""
    bucket_ids = ((masks != np.roll(masks, 1)) | (keys != np.roll(keys, 1))).cumsum()
    entries = np.flatnonzero(fingerprints & masks == keys)
    cursor, end = (
        np.searchsorted(bucket_ids[entries], bucket_ids, side)
        for side in ("left", "right")
    )
    labels = np.arange(len(fingerprints))
    active = np.flatnonzero(cursor < end)
    while len(active):
        candidates = entries[cursor[active]]
        distances = np.bitwise_count(
            (fingerprints[active] ^ fingerprints[candidates]).view(np.uint64)
        )
        is_new_edge = (distances <= max_distance) & (
            labels[active] != labels[candidates]
        )
        if is_new_edge.any():
            endpoints = labels[active[is_new_edge]], labels[candidates[is_new_edge]]
            labels = label_components(len(labels), *endpoints)[labels]
        cursor[active] += 1
        active = active[cursor[active] < end[active]]
    is_non_root = labels != np.arange(len(labels))
    return pa.record_batch(
        {"a": fingerprints[is_non_root], "b": fingerprints[labels[is_non_root]]}
    )
