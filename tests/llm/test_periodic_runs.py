"""Test periodic run detection against a brute-force search over all periods and positions."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assayer.llm import periodic_runs
from assayer.llm.periodic_runs import PeriodicRunDetector, find_periodic_runs
from tests.llm.corpus import EDGE_CASE_ROWS, WORD_PATTERN, generate_prose
from tests.support import assert_same_rows, collect_sorted_rows

PIECES_STRATEGY = st.tuples(
    st.lists(st.integers(0, 2), min_size=1, max_size=9), st.integers(1, 7)
)
STEP_SIZE_STRATEGY = st.sampled_from([1, 7, 999])


def reference_runs(words, min_length=6, min_exponent=4):
    """Return (start, length, period) for each run, sorted by start and period."""
    codes = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // min_exponent + 1):
        edges = np.flatnonzero(
            np.diff(codes[period:] == codes[:-period], prepend=0, append=0)
        )
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2] + period
        is_long = lengths >= max(min_length, min_exponent * period)
        for span in zip(
            starts[is_long].tolist(), lengths[is_long].tolist(), strict=True
        ):
            period_by_span.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def collapse_runs(words, runs):
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped]


def detect_runs_incrementally(words, step, min_length, min_exponent):
    """Return the detected runs, asserting that each is emitted in the step where it ends."""
    stream, runs = np.array([*words, -1]), []
    detector = PeriodicRunDetector(
        len(stream), len(words) // min_exponent, min_length, min_exponent
    )
    for offset in range(0, len(stream), step):
        for start, end, period in detector.append(
            stream[offset : offset + step]
        ).T.tolist():
            assert offset <= end < offset + step
            runs.append((start, end - start, period))
    return sorted(runs, key=lambda run: run[::2])


@settings(max_examples=150, deadline=None)
@given(
    st.lists(PIECES_STRATEGY, max_size=5),
    st.integers(1, 4),
    STEP_SIZE_STRATEGY,
    st.integers(2, 4),
)
def test_detects_nested_repeats_for_any_step_size(pieces, repeats, step, exponent):
    words = [word for piece, count in pieces for word in piece * count] * repeats
    assert detect_runs_incrementally(words, step, 2, exponent) == reference_runs(
        words, 2, exponent
    )


@pytest.mark.parametrize("base", [periodic_runs._BASE, 1])
def test_adversarial_sequences_match_reference_despite_hash_collisions(
    monkeypatch, base
):
    monkeypatch.setattr(periodic_runs, "_BASE", base)
    thue_morse = [i.bit_count() % 2 for i in range(2**13)]
    fibonacci = [
        int((i + 2) * 0.6180339887) - int((i + 1) * 0.6180339887) for i in range(3000)
    ]
    interrupted_runs = ([0] * 300 + [1]) * 5
    for words in (
        thue_morse,
        fibonacci,
        interrupted_runs,
        random.Random(0).choices([0, 1], k=2000),
    ):
        assert detect_runs_incrementally(words, 700, 2, 2) == reference_runs(
            words, 2, 2
        )


def test_edge_cases_and_repeated_phrases_match_reference(documents):
    repetitive_texts = [
        f"{generate_prose(i, i)} {(generate_prose(99 + i, 3**i) + ' ') * 5}end"
        for i in range(7)
    ]
    short_texts = ["a a a", "a a a", "a b a b a b a", "x\nx  x\tx x x"]
    rows = [*EDGE_CASE_ROWS, *enumerate(repetitive_texts + short_texts, 200)]
    actual = collect_sorted_rows(
        find_periodic_runs(documents(rows)), "doc_id", "runs", "collapsed_text"
    )
    expected = []
    for doc_id, text in rows:
        runs = reference_runs(words := WORD_PATTERN.findall(text or ""))
        expected.append((doc_id, runs, collapse_runs(words, runs)))
    assert_same_rows(
        [(doc_id, runs, WORD_PATTERN.findall(text)) for doc_id, runs, text in actual],
        expected,
    )


def test_preserves_whitespace_and_handles_empty_input(documents):
    result = find_periodic_runs(
        documents([(1, "Go\n\nha  ho ha ho ha ho ha ho ha\tstop ")])
    )
    assert collect_sorted_rows(result, "runs", "collapsed_text") == [
        ([(1, 9, 2)], "Go\n\nha  ho stop ")
    ]
    assert find_periodic_runs(documents([])).collect() == []
