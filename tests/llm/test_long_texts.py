"""Test that the operators process a document of tens of megabytes without truncating it."""

import numpy as np
import pytest

from assayer.llm.frames import materialize_parquet
from assayer.llm.lexical_search import search_documents
from assayer.llm.periodic_runs import find_periodic_runs
from assayer.llm.sketches import containment_in_merged, merge_sketches_by, with_sketches
from assayer.llm.substrings import remove_duplicate_spans
from assayer.sources.literals import from_rows
from tests.llm.corpus import generate_prose
from tests.support import collect_sorted_rows

NUM_WORDS = 2_500_000
SUFFIX_TEXT = generate_prose(1, 200)


@pytest.fixture(scope="module")
def docs(spark):
    """Return a long document, a document containing only its suffix, and one with null text.

    The long document consists of random words, a periodic run and ``SUFFIX_TEXT``, in that order.
    """
    body = " ".join(
        map("w{:07}".format, np.random.default_rng(0).integers(10**6, size=NUM_WORDS))
    )
    rows = [
        (1, f"{body} {'tick tock ' * 500}{SUFFIX_TEXT}"),
        (2, SUFFIX_TEXT),
        (3, None),
    ]
    return materialize_parquet(from_rows(spark, rows, "doc_id BIGINT, text STRING"))


def test_remove_duplicate_spans(docs):
    assert collect_sorted_rows(
        remove_duplicate_spans(docs), "doc_id", "n_words", "repeats"
    ) == [
        (1, NUM_WORDS + 1200, [(NUM_WORDS, NUM_WORDS + 1200)]),
        (2, 200, [(0, 200)]),
        (3, 0, []),
    ]


def test_find_periodic_runs(docs):
    runs = collect_sorted_rows(find_periodic_runs(docs), "doc_id", "runs")
    assert runs == [(1, [(NUM_WORDS, 1000, 2)]), (2, []), (3, [])]


def test_search_documents(docs, table):
    result_df = search_documents(
        docs, table("item_id INT, text STRING", [(7, "TOCK"), (8, SUFFIX_TEXT)])
    )
    assert collect_sorted_rows(result_df, "item_id", "rank", "doc_id") == [
        (7, 1, 1),
        (8, 1, 2),
        (8, 2, 1),
    ]


def test_sketch_containment(docs):
    sketches_df = materialize_parquet(with_sketches(docs).drop("text"))
    long_doc_sketch = merge_sketches_by(sketches_df.filter("doc_id = 1"), "doc_id")
    assert collect_sorted_rows(
        containment_in_merged(sketches_df.filter("doc_id = 2"), long_doc_sketch)
    ) == [(2, 1)]
