"""Test substring deduplication against a brute-force count of all sliding windows."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from assayer.llm import substrings
from assayer.llm.substrings import remove_duplicate_spans
from tests.llm.corpus import EDGE_CASE_ROWS, WORD_PATTERN, generate_prose
from tests.support import assert_same_rows, collect_sorted_rows


def reference_substring_removal(texts, width):
    """Yield the words, removed spans and retained words for each text."""
    tokenized = [WORD_PATTERN.findall(text or "") for text in texts]
    windows = [
        [tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)]
        for tokens in tokenized
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for words, doc_windows in zip(tokenized, windows, strict=True):
        removed = {
            i + j
            for i, window in enumerate(doc_windows)
            if counts[window] > 1
            for j in range(width)
        }
        segments = groupby(range(len(words)), removed.__contains__)
        runs = [list(run) for is_removed, run in segments if is_removed]
        retained = [word for i, word in enumerate(words) if i not in removed]
        yield words, [(run[0], run[-1] + 1) for run in runs], retained


def assert_matches_reference_removal(docs, rows, width):
    doc_ids, texts = zip(*rows, strict=True)
    expected = [
        (doc_id, len(words), len(words) - len(retained), spans, retained)
        for doc_id, (words, spans, retained) in zip(
            doc_ids, reference_substring_removal(texts, width), strict=True
        )
    ]
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            row.repeats,
            WORD_PATTERN.findall(row.kept_text),
        )
        for row in remove_duplicate_spans(docs, width).collect()
    ]
    assert_same_rows(actual, expected)


def test_edge_cases_match_reference(odd_documents):
    assert_matches_reference_removal(odd_documents, EDGE_CASE_ROWS, 35)


def test_enforces_minimum_duplicate_length_at_every_alignment(documents):
    rows = []
    for shift in range(19):
        for length in (34, 35, 36):
            passage = " ".join(f"p{shift}-{length}-{i}" for i in range(length))
            for padding in (shift, 7 * shift % 19):
                prefix, suffix = (
                    " ".join(f"{x}{len(rows)}-{i}" for i in range(padding))
                    for x in "ab"
                )
                rows.append((len(rows), f"{prefix} {passage}\n{suffix}"))
    assert_matches_reference_removal(documents(rows), rows, 35)


@pytest.mark.parametrize("width", [1, 2, 11, 12])
def test_random_texts_with_two_word_vocabulary_match_reference(
    documents, no_broadcasts, width
):
    rng = random.Random(width)
    rows = [(i, " ".join(rng.choices("ab", k=rng.randint(0, 60)))) for i in range(60)]
    rows += [(i, rows[3][1]) for i in range(60, 90)]
    assert_matches_reference_removal(documents(rows).repartition(5), rows, width)


def test_boilerplate_does_not_mask_span_shared_by_two_documents(documents):
    boilerplate = generate_prose(1, 30)
    shared = generate_prose(2, 6)
    rows = [
        (
            i,
            f"{generate_prose(10 + i, i % 23)} {boilerplate} {generate_prose(500 + i, 20)}",
        )
        for i in range(200)
    ]
    rows += [
        (200, f"{boilerplate} {shared} one"),
        (201, f"and so on {boilerplate}\t{shared}"),
    ]
    assert_matches_reference_removal(documents(rows), rows, 35)


def test_handles_more_partitions_than_tasks(documents, monkeypatch):
    monkeypatch.setattr(substrings, "PART_BYTES", 500)
    rows = [
        (
            i,
            f"{generate_prose(i, 30)} {generate_prose(1000 + i % 40, 50)} {generate_prose(-i, 9)}",
        )
        for i in range(70)
    ]
    assert_matches_reference_removal(documents(rows), rows, 35)


def test_preserves_whitespace_and_extra_columns(documents):
    docs = documents([(1, " a\tb  x y\nz c\n"), (2, "x  y z"), (3, None)])
    result = remove_duplicate_spans(docs, 3)
    assert collect_sorted_rows(result, "doc_id", "kept_text") == [
        (1, " a\tb  c\n"),
        (2, ""),
        (3, ""),
    ]
    assert set(collect_sorted_rows(result, "row", "id", "high", "`a.b`")) == {
        ("extra",) * 4
    }
    assert remove_duplicate_spans(documents([]), 3).collect() == []


def test_anchor_hash_collisions_do_not_affect_results(documents, monkeypatch):
    monkeypatch.setattr(
        substrings, "hashes_of", lambda words: np.ones(len(words), np.uint64)
    )
    rows = [
        (i, f"{generate_prose(i, 40)} {generate_prose(1000 + i % 25, 30 + i % 25)}")
        for i in range(40)
    ]
    assert_matches_reference_removal(documents(rows), rows, 35)


def test_passage_shared_by_all_documents_does_not_skew_partitions():
    passage = generate_prose(1, 35)
    num_docs = 4000
    num_partitions = 16
    batch = pa.record_batch(
        {
            "high": np.random.default_rng(0).integers(-(2**63), 2**63, num_docs),
            "low": range(num_docs),
            "text": [f"{passage} end{i}".encode() for i in range(num_docs)],
            "places": [[0]] * num_docs,
        }
    )
    anchors = substrings._build_anchors_and_probes(18, num_partitions, batch)
    for messages in (
        anchors,
        substrings._extend_anchors(18, 35, num_partitions, batch),
    ):
        partition_sizes = [
            len(row["entries"]) + len(row["probes"]) for row in messages.to_pylist()
        ]
        assert max(partition_sizes) < 1.3 * sum(partition_sizes) / num_partitions
