"""Find periodic runs of words, such as text generation loops, using online square detection.

The algorithm follows Leung, Peng and Ting (2006) and Kosolobov (2015). Each completed block of 2^k
words gets a "catcher" (Kosolobov's term), which compares the block with the text's current suffix
over a limited range. A match at distance p starts a comparison of each new word with the word p
positions earlier. Once the match spans a square (a word sequence repeated twice), every further
matching word completes another square, and together these squares form a run.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from assayer.llm.frames import with_struct_fields
from assayer.llm.texts import (
    apply_batch_udf,
    covered,
    split_words,
    utf8,
    drop_words,
    find_word_starts,
)

# Number of words appended to the detector per step. Does not affect the results.
WORDS_PER_STEP = 1 << 17

_RESULT_SCHEMA = """STRUCT<
    runs: ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>, collapsed_text: STRING>"""
_BASE = 0x9E3779B97F4A7C15


def find_periodic_runs(
    docs: DataFrame,
    min_length: int = 6,
    min_exponent: int = 4,
    text_column: str = "text",
) -> DataFrame:
    """Add each text's periodic ``runs``, and ``collapsed_text`` with each run cut to its first period.

    A run is a maximal span of words that repeats with a smallest ``period``. It is reported if its
    ``length`` is at least ``min_length`` words and at least ``min_exponent`` periods. Runs are
    sorted by zero-based ``start`` and then by period, and may overlap or nest. Words are compared
    exactly, and the remaining words keep their original spacing.

    Rows are processed independently, so IDs, ties and duplicate rows do not affect the result. A
    null text is treated as empty and has no runs. There is no limit on text length or period.
    """
    if min_exponent < 2:
        raise ValueError("A run repeats its period at least twice")
    find_runs = partial(_find_and_collapse_runs, min_length, min_exponent)
    return with_struct_fields(
        docs, apply_batch_udf(utf8(text_column), _RESULT_SCHEMA, lambda: find_runs)
    )


class PeriodicRunDetector:
    """Detects runs in a stream of up to ``capacity`` word IDs and reports each run when it ends.

    Blocks of s words detect periods from 2s - 1 to 4s - 2, because the first half of such a square
    always contains a whole block. Only two catchers per block size are therefore active at any
    position. Spans are compared by rolling hash, which can produce false positives but no false
    negatives, so each run is then verified word by word.
    """

    def __init__(
        self, capacity: int, max_period: int, min_length: int, min_exponent: int
    ):
        self._min_length = min_length
        self._min_exponent = min_exponent
        self._size = 0
        self._words = np.zeros(capacity, np.int32)
        self._sums = np.zeros(capacity + 1, np.uint64)
        self._powers = np.cumulative_prod(
            np.full(capacity, _BASE, np.uint64), include_initial=True
        )
        # For each block size, the candidates (start, end, period) still matching at the last word.
        block_sizes = (1 << level for level in range((max_period + 1).bit_length() - 1))
        self._running = {size: np.empty((3, 0), int) for size in block_sizes}

    def append(self, words: np.ndarray) -> np.ndarray:
        """Append words and return the starts, ends and periods of the runs they terminate."""
        batch_start, self._size = self._size, self._size + len(words)
        self._words[batch_start : self._size] = words
        hash_terms = words.astype(np.uint64) * self._powers[batch_start : self._size]
        self._sums[batch_start + 1 : self._size + 1] = (
            self._sums[batch_start] + hash_terms.cumsum()
        )

        runs = np.empty((3, 0), int)
        for block_size, active in self._running.items():
            ends, periods = self._caught(block_size, batch_start)
            is_new = ~_is_within_runs(
                runs[:, runs[2] <= block_size], ends - periods - block_size, ends
            )
            ends, periods = ends[is_new], periods[is_new]
            starts = ends - periods - self._agreement(ends, periods, ends - periods, -1)
            starts, ends, periods = candidates = np.hstack(
                [active, [starts, ends, periods]]
            )
            _, ends, periods = candidates = candidates[
                :, _argmin_by_key(-ends, starts, periods)
            ]
            ends += self._agreement(ends, periods, self._size - ends, 1)
            self._running[block_size] = candidates[:, ends == self._size]
            runs = np.hstack(
                [runs, *map(self._confirmed, self._long_enough(candidates).T)]
            )
        starts, ends, periods = completed = runs[
            :, (batch_start <= runs[1]) & (runs[1] < self._size)
        ]
        return completed[:, _argmin_by_key(periods, starts, ends)]

    def _caught(self, block: int, first: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ends of new suffixes that match an active block, and their distances from it."""
        candidates = []
        for min_period in (2 * block - 1, 3 * block - 1):
            start = max(first, min_period + block - 1)
            block_ends = (
                np.arange(start + 1 - min_period, self._size + 1 - min_period) & -block
            )
            matches = np.flatnonzero(
                self._words[start : self._size] == self._words[block_ends - 1]
            )
            candidates.append(
                [start + 1 + matches, start + 1 + matches - block_ends[matches]]
            )
        ends, periods = np.hstack(candidates)
        is_match = self._repeats(ends - block, ends, periods)
        return ends[is_match], periods[is_match]

    def _agreement(
        self,
        positions: np.ndarray,
        periods: np.ndarray,
        limits: np.ndarray,
        direction: int,
    ) -> np.ndarray:
        """Count the consecutive words, up to ``limits``, that match the word one period earlier.

        Uses galloping search from ``positions``, forwards or backwards according to ``direction``.
        """
        matched = np.zeros_like(positions)
        strides = np.ones_like(positions)
        active = np.flatnonzero(limits)
        while len(active):
            stride = np.minimum(strides[active], limits[active] - matched[active])
            low = (
                positions[active]
                + direction * matched[active]
                - (direction < 0) * stride
            )
            is_match = self._repeats(low, low + stride, periods[active])
            matched[active] += stride * is_match
            strides[active] = np.where(is_match, 2 * stride, stride // 2)
            active = active[(strides[active] > 0) & (matched[active] < limits[active])]
        return matched

    def _repeats(
        self, low: np.ndarray, high: np.ndarray, periods: np.ndarray
    ) -> np.ndarray:
        previous_hash = self._sums[high - periods] - self._sums[low - periods]
        return (
            self._sums[high] - self._sums[low] == previous_hash * self._powers[periods]
        )

    def _long_enough(self, spans: np.ndarray) -> np.ndarray:
        starts, ends, periods = spans
        required_length = np.maximum(self._min_length, self._min_exponent * periods)
        return spans[:, ends - starts >= required_length]

    def _confirmed(self, stretch: np.ndarray) -> np.ndarray:
        """Verify a span word by word and return it, or its periodic sub-spans on a hash collision."""
        start, end, period = stretch
        is_mismatch = (
            self._words[start : end - period] != self._words[start + period : end]
        )
        if not is_mismatch.any():
            return stretch[:, None]
        mismatches = start + np.flatnonzero(is_mismatch)
        starts = np.append(start, mismatches + 1)
        ends = np.append(mismatches + period, end)
        return self._long_enough(np.array([starts, ends, np.full_like(ends, period)]))


def _is_within_runs(
    runs: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a mask of the spans inside a run, where a match is redundant with the run's period."""
    order = runs[0].argsort()
    max_ends = np.maximum.accumulate(np.append(0, runs[1, order]))
    return max_ends[np.searchsorted(runs[0, order], starts, "right")] >= ends


def _argmin_by_key(values: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Return the index of the minimum value in each group of equal keys."""
    order = np.lexsort([values, *keys])
    return order[np.diff(np.array(keys)[:, order], prepend=-1).any(axis=0)]


def _find_and_collapse_runs(
    min_length: int, min_exponent: int, texts: pa.Array
) -> pa.Array:
    """Find and collapse runs in all texts with one detector, ending each with a unique sentinel."""
    words, (word_starts, text_offsets) = split_words(texts), find_word_starts(texts)
    text_indices = np.arange(len(texts) + 1)
    stream = np.insert(words.indices, text_offsets[1:], -text_indices[1:])
    max_period = int(words.per_text.max()) // min_exponent
    detector = PeriodicRunDetector(len(stream), max_period, min_length, min_exponent)
    chunks = np.split(stream, range(WORDS_PER_STEP, len(stream), WORDS_PER_STEP))
    runs = np.hstack([detector.append(chunk) for chunk in chunks])

    starts, ends, periods = runs[:, np.lexsort(runs[[2, 0]])]
    run_text_ids = np.searchsorted(text_offsets + text_indices, starts, "right") - 1
    fields = [
        starts - run_text_ids - text_offsets[run_text_ids],
        ends - starts,
        periods.copy(),
    ]
    runs_per_text = pa.ListArray.from_arrays(
        np.searchsorted(run_text_ids, text_indices).astype(np.int32),
        pa.StructArray.from_arrays(fields, ["start", "length", "period"]),
    )
    is_dropped = covered(
        len(word_starts), starts + periods - run_text_ids, ends - run_text_ids
    )
    collapsed = drop_words(texts, word_starts, is_dropped)
    return pa.StructArray.from_arrays(
        [runs_per_text, collapsed], ["runs", "collapsed_text"]
    )
