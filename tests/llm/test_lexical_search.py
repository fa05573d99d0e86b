"""Test BM25 search against a brute-force reference that scores every query-document pair."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from assayer.llm import lexical_search
from assayer.llm.lexical_search import (
    Bm25Params,
    Bucket,
    Query,
    best_of_ordered,
    search_documents,
)
from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, generate_prose
from tests.support import assert_same_rows, collect_sorted_rows

TERM_PATTERN = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def reference_search(docs, queries, k, k1=8, b=75):
    def count_terms(text):
        return Counter(TERM_PATTERN.findall((text or "").encode().lower()))

    doc_terms = [(doc_id, tf) for doc_id, text in docs if (tf := count_terms(text))]
    num_docs = len(doc_terms)
    total_terms = sum(tf.total() for _, tf in doc_terms)
    doc_freqs = Counter(term for _, tf in doc_terms for term in tf)
    idf = {
        t: int(1000 * math.log((2 * num_docs + 2) / (2 * df + 1)))
        for t, df in doc_freqs.items()
    }
    length_norms = [
        100 - b + b * tf.total() * num_docs // total_terms for _, tf in doc_terms
    ]
    for item_id, text in queries:
        query_tf, scores = count_terms(text), []
        for (doc_id, tf), norm in zip(doc_terms, length_norms, strict=True):
            impacts = {
                t: 10**9 * tf[t] // (1000 * tf[t] + k1 * norm)
                for t in query_tf
                if t in tf
            }
            scores.append(
                (
                    doc_id,
                    sum(query_tf[t] * idf[t] * impact for t, impact in impacts.items()),
                )
            )
        scores.sort(key=lambda row: (-row[1], row[0] is not None, row[0] or 0))
        yield from (
            (item_id, rank, *row) for rank, row in enumerate(scores[:k], 1) if row[1]
        )


def test_edge_case_documents_and_queries(odd_documents, documents):
    queries = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "word"),
        (None, "two"),
        (50, "?!"),
        (51, "unheard"),
    ]
    queries_df = documents(queries).withColumnRenamed("doc_id", "item_id")
    result_df = search_documents(odd_documents, queries_df, 3)
    assert_same_rows(
        collect_sorted_rows(result_df), reference_search(EDGE_CASE_ROWS, queries, 3)
    )


def test_small_buckets_and_query_blocks_with_tied_duplicates(documents, monkeypatch):
    monkeypatch.setattr(lexical_search, "BUCKET_VECTORS", 16)
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK_BYTES", 4000)
    docs = [
        (i, generate_prose(i if i % 3 else 0, 1 + i % 3 * i % 190))
        for i in range(900, 0, -1)
    ]
    queries = [(i, generate_prose(i, 1 + i % 25)) for i in range(40)]
    queries_df = documents(queries).withColumnRenamed("doc_id", "item_id")
    result_df = search_documents(documents(docs), queries_df, 10, Bm25Params(12, 40))
    assert_same_rows(
        collect_sorted_rows(result_df), reference_search(docs, queries, 10, 12, 40)
    )


def test_empty_tables(documents):
    non_empty_df = documents([(1, "a b"), (2, None)])
    empty_df = documents([])
    for docs_df, queries_df in (
        (non_empty_df, empty_df),
        (empty_df, non_empty_df),
        (non_empty_df, documents([(1, "")])),
    ):
        result_df = search_documents(
            docs_df, queries_df.withColumnRenamed("doc_id", "item_id")
        )
        assert (result_df.columns, result_df.collect()) == (
            ["item_id", "rank", "doc_id", "score"],
            [],
        )


def test_prunes_low_norm_buckets_and_rescores_few_vectors(monkeypatch):
    rng = random.Random(0)
    rescored_rows = []
    scanned_buckets = set()
    vectors = [
        {term: rng.randint(1, 10**5 // scale) for term in rng.sample(range(30), 8)}
        for scale in range(1, 1000)
    ]
    vectors.sort(key=lambda vector: -math.hypot(*vector.values()))
    batch = pa.record_batch(
        {
            "doc_id": range(len(vectors)),
            "terms": [list(vector) for vector in vectors],
            "impacts": [list(vector.values()) for vector in vectors],
            "norm": [math.hypot(*vector.values()) for vector in vectors],
        }
    )

    class SpyBucket(Bucket):
        def survivors(self, query, threshold, k):
            scanned_buckets.add(self)
            rescored_rows.extend(rows := super().survivors(query, threshold, k))
            return rows

    monkeypatch.setattr(lexical_search, "Bucket", SpyBucket)
    monkeypatch.setattr(lexical_search, "BUCKET_VECTORS", 20)
    (top_k,) = best_of_ordered(
        [Query(0, np.arange(4), np.arange(1, 5))], 30, 5, [batch]
    )
    scores = sorted(
        sum((t + 1) * vector.get(t, 0) for t in range(4)) for vector in vectors
    )
    assert top_k["score"].to_pylist() == scores[::-1][:5]
    assert len(scanned_buckets) < 10 and len(rescored_rows) < 15
