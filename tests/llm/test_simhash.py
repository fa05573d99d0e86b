import random

import pytest
import xxhash

from assayer import execution
from assayer.llm import simhash
from tests.llm.corpus import EDGE_CASE_ROWS, lowercase_words, generate_prose
from tests.support import assert_same_rows, collect_sorted_rows

NEAR_DUPLICATES = [
    (200 + i, f"{generate_prose(9, 1500)} {generate_prose(i, 3 * i)}")
    for i in range(12)
]


def reference_fingerprint(text):
    words = lowercase_words(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bits = sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(bits)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return components


def reference_clusters(fingerprints, max_distance):
    return connected_components(
        fingerprints,
        (
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if hamming_distance(a, b) <= max_distance
        ),
    )


def expected_rows(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    clusters = reference_clusters({value for _, value in fingerprints}, 3)
    for doc_id, value in fingerprints:
        member_ids = [
            k for k, other in fingerprints if other in clusters[value] and k is not None
        ]
        yield doc_id, value, min(member_ids, default=None)


def test_groups_match_brute_force_on_edge_cases(documents):
    expected = list(expected_rows(EDGE_CASE_ROWS + NEAR_DUPLICATES))
    assert (
        len({value for _, value, canonical_id in expected if canonical_id == 200}) > 2
    )
    result = simhash.find_near_duplicate_groups(
        documents(EDGE_CASE_ROWS + NEAR_DUPLICATES)
    )
    assert_same_rows(collect_sorted_rows(result), expected)


@pytest.mark.parametrize(("limit", "bucket_rows"), [(3, 2048), (3, 16), (5, 2048)])
def test_hamming_edge_components_match_brute_force(
    table, monkeypatch, limit, bucket_rows
):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", bucket_rows)
    rng = random.Random(limit)
    centers = [rng.getrandbits(64) for _ in range(60)]
    perturbations = [(center, range(64), 4) for center in centers for _ in range(4)]
    perturbations += [(centers[0], range(64), 5)] * 200 + [
        (centers[1], range(42, 64), 12)
    ] * 200
    fingerprints = {
        to_signed_int64(
            center
            ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, max_flips)))
        )
        for center, bits, max_flips in perturbations
    }
    df = table("fingerprint BIGINT", [(value,) for value in fingerprints])
    edges = collect_sorted_rows(simhash.find_hamming_edges(df, limit))
    assert connected_components(fingerprints, edges) == reference_clusters(
        fingerprints, limit
    )


@pytest.mark.parametrize("broadcast_bytes", [execution.BROADCAST_BYTES, 0])
def test_deduplication_keeps_one_row_per_group(documents, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(execution, "BROADCAST_BYTES", broadcast_bytes)
    rows = (
        EDGE_CASE_ROWS
        + NEAR_DUPLICATES
        + [(300 + i, generate_prose(10, 60)) for i in [0, 0, 1, *range(50)]]
    )
    docs = documents(rows)
    deduplicated_df = simhash.drop_near_duplicates(docs)
    expected = {
        (doc_id, value)
        for doc_id, value, canonical_id in expected_rows(rows)
        if doc_id == canonical_id
    }
    assert deduplicated_df.columns == docs.columns
    actual = [
        (doc_id, reference_fingerprint(text))
        for doc_id, text in collect_sorted_rows(deduplicated_df, "doc_id", "text")
    ]
    assert_same_rows(actual, expected)


def test_handles_empty_input(documents):
    assert simhash.find_near_duplicate_groups(documents([])).count() == 0
