import struct

import pytest
from pyspark.sql.functions import col, xxhash64

from assayer.llm import sketches
from assayer.llm.texts import utf8
from tests.llm.corpus import EDGE_CASE_ROWS, lowercase_words, generate_prose
from tests.support import assert_same_rows, collect_sorted_rows


def brute_hash(shingle, mix=0x9E3779B97F4A7C15):
    value = mix
    for chunk in struct.unpack("<3Q", shingle):
        value = (value ^ chunk) * mix % 2**64
        value ^= value >> 32
    return value * mix % 2**64


def reference_sketch(text):
    normalized = " ".join(lowercase_words(text)).encode()
    shingles = {
        normalized[i : i + 24].ljust(24)
        for i in range(max(len(normalized) - 23, 1))
        if normalized
    }
    return sorted(value for value in map(brute_hash, shingles) if value < 2**60)


def test_sketches_match_brute_force_on_edge_cases(odd_documents, documents):
    actual = collect_sorted_rows(
        sketches.with_sketches(odd_documents), "doc_id", "sketch"
    )
    assert_same_rows(
        actual, [(doc_id, reference_sketch(text)) for doc_id, text in EDGE_CASE_ROWS]
    )
    assert sketches.with_sketches(documents([])).count() == 0


def test_containment_between_texts_of_very_different_lengths(table):
    passage = generate_prose(1, 400)
    unrelated = generate_prose(2, 400)
    long_text = f"{generate_prose(3, 20_000)} {passage} {generate_prose(4, 20_000)}"
    rows = [
        (0, passage, long_text),
        (1, f"{passage} {unrelated}", long_text),
        (2, unrelated, long_text),
        (3, None, ""),
    ]
    pairs_df = sketches.with_sketches(
        table("id INT, a STRING, b STRING", rows), {"a": "a", "b": "b"}
    )
    actual = collect_sorted_rows(
        pairs_df,
        "id",
        sketches.containment("a", "b"),
        sketches.estimate_jaccard("a", "b"),
    )
    assert [row[1] for row in actual[:3]] == pytest.approx([1, 0.5, 0], abs=0.08)
    assert actual[0][2] == pytest.approx(0.01, abs=0.003)
    assert actual[3] == (3, None, None)


def test_similarity_reflects_overlap_for_short_and_unspaced_texts(table):
    first, second = (
        generate_prose(seed, 600).replace(" ", "").replace("\n", "") for seed in (1, 2)
    )
    pairs = [
        ("hi", "hi"),
        (None, ""),
        (first, first),
        (first, first + second),
        (first, second),
    ]
    pairs += [(f"word{i}", f"other{i}") for i in range(100)]
    pairs_df = table(
        "id INT, a STRING, b STRING", [(i, *pair) for i, pair in enumerate(pairs)]
    )
    a, b = (sketches.Fingerprint(col(f"of_{x}"), xxhash64(utf8(x))) for x in "ab")
    sketched_df = sketches.with_sketches(pairs_df, {"of_a": "a", "of_b": "b"})
    actual = collect_sorted_rows(sketched_df, "id", a.likeness(b), a.text() == b.text())
    assert [row[1] for row in actual] == pytest.approx(
        [1, 1, 1, 0.5] + [0] * 101, abs=0.08
    )
    assert [row[2] for row in actual] == [True] * 3 + [False] * 102


def test_sketches_merge_by_union(documents, table):
    texts = [
        generate_prose(1, 200),
        generate_prose(1, 100),
        generate_prose(2, 100),
        None,
    ]
    union = sorted({value for text in texts for value in reference_sketch(text)})
    sketched_df = sketches.with_sketches(documents([(7, text) for text in texts]))
    assert collect_sorted_rows(sketches.merge_sketches_by(sketched_df, "doc_id")) == [
        (7, value) for value in union
    ]
    pair_df = table("a ARRAY<BIGINT>, b ARRAY<BIGINT>", [([1, 171], [1, 2])])
    assert collect_sorted_rows(
        pair_df, sketches.sketch_to_hex(sketches.merge_sketches("a", "b"))
    ) == [(f"{1:016x}{2:016x}{171:016x}",)]


def test_containment_in_merged_sketch_matches_brute_force(documents):
    corpus = [
        (1, generate_prose(1, 300)),
        (2, generate_prose(1, 300)),
        (2, generate_prose(2, 5000)),
        (None, None),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (50, generate_prose(1, 300)),
        (51, f"{generate_prose(1, 300)} {generate_prose(9, 300)}"),
    ]
    corpus_hashes = {value for _, text in corpus for value in reference_sketch(text)}
    expected = [
        (
            doc_id,
            (
                len(corpus_hashes.intersection(sketch)) / len(sketch)
                if (sketch := reference_sketch(text))
                else None
            ),
        )
        for doc_id, text in rows
    ]
    merged_df = sketches.merge_sketches_by(
        sketches.with_sketches(documents(corpus)), "doc_id"
    )
    sketched_df = sketches.with_sketches(documents(rows))
    assert_same_rows(
        collect_sorted_rows(sketches.containment_in_merged(sketched_df, merged_df)),
        expected,
    )
    assert sketches.containment_in_merged(sketched_df.limit(0), merged_df).count() == 0
