"""Top-k BM25 search using norm buckets, based on LEMP (Teflioudi, Gemulla and Mykytiuk, 2015).

Each document is a vector of integer impacts, one per query term it contains, and its score is the
inner product with a query's term counts. Each task processes its vectors in buckets, in descending
norm order, and maintains a running top k per query. If a bucket's largest norm cannot reach a
query's k-th score, that bucket and all later ones are skipped. Within a bucket, only the posting
lists of the query's highest-impact terms are scanned, and an upper bound is used for the other
terms. The remaining candidates are scored exactly with integer arithmetic.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, expr

from assayer.execution import checkpoint_with_metrics, run_concurrently
from assayer.functions.sql import as_column
from assayer.llm.frames import materialize_parquet
from assayer.llm.texts import (
    TokenizedTexts,
    unflatten_binary,
    flatten_binary,
    sizes_to_offsets,
    positions_in_runs,
    slice_by_bytes,
    split_words,
    utf8,
)
from assayer.operators.columns import union_by_name
from assayer.operators.ranking import top_k, with_running_totals
from assayer.sources.literals import from_rows

# Queries are sent to tasks in blocks of this many bytes. Each block requires a full corpus scan.
QUERY_BLOCK_BYTES = 1 << 20
BUCKET_VECTORS = 2048

_COUNTS_SCHEMA = "doc_id BIGINT, n BIGINT, terms ARRAY<INT>, counts ARRAY<INT>"
_SCORES_SCHEMA = "query BIGINT, doc_id BIGINT, score BIGINT"
# Byte translation table that lowercases A-Z and maps non-alphanumeric ASCII to spaces.
_TERM_BYTE_MAP = np.frombuffer(
    bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower(),
    np.uint8,
)
# Skipped terms may together contribute at most this fraction of the score threshold.
_PRUNING_FRACTION = 0.5
# Bounds are computed as doubles, so widen them by a margin well above their rounding error.
_BOUND_TOLERANCE = 1 + 1e-9


class Bm25Params(NamedTuple):
    """BM25 parameters as integers: ``k1`` in tenths and ``b`` in hundredths."""

    k1_tenths: int = 8
    b_percent: int = 75


class Query(NamedTuple):
    """A query's internal id, distinct terms and term frequencies."""

    number: int
    terms: np.ndarray
    counts: np.ndarray


def search_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    bm25: Bm25Params = Bm25Params(),
    id_column: str = "doc_id",
    query_id_column: str = "item_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the top ``k`` documents per query: query id, 1-based ``rank``, ``doc_id``, ``score``.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Let N be the
    number of documents with at least one term, L their total term count, df a term's document
    frequency, n a document's length in terms, and tf the term's frequency in that document.
    The term's impact is ``w * (10^9 * tf div (1000 * tf + k1_tenths * m))``, where
    ``w = floor(1000 * ln((2N + 2) / (2df + 1)))`` and ``m = 100 - b + b * n * N div L``. A score
    is the sum of the impacts of a query's terms, including repeats. Only positive scores are
    returned.

    Ties are broken by ascending integer id, nulls first. A null or empty text has no terms, so it
    never matches, whether it is a document or a query. Duplicate documents are counted and ranked
    separately, and each duplicate query gets its own ranking. Texts are never truncated.
    """
    texts = docs.select(
        as_column(id_column).cast("long").alias("doc_id"),
        utf8(text_column).alias("text"),
    )
    query_texts = queries.select(
        as_column(query_id_column).alias("id"), utf8(text_column).alias("text")
    )
    indexed_queries = with_running_totals(
        query_texts, ["id", "text"], query="octet_length(text) + 64L"
    )
    indexed_queries, metrics = checkpoint_with_metrics(
        indexed_queries.withColumn("block", expr(f"query DIV {QUERY_BLOCK_BYTES}")),
        blocks="sort_array(collect_set(block))",
    )
    candidates = union_by_name(
        from_rows(docs.sparkSession, [], _SCORES_SCHEMA),
        *(
            _search_block(
                texts,
                indexed_queries.filter(f"block = {block}").drop("id").toArrow(),
                k,
                bm25,
            )
            for block in metrics["blocks"]
        ),
    )
    top_hits = top_k(candidates, "score", k, ties=["doc_id"], by=["query"])
    return top_hits.join(indexed_queries.select("query", "id"), "query").select(
        col("id").alias(query_id_column), col("place").alias("rank"), "doc_id", "score"
    )


class Bucket:
    """An inverted index over impact vectors of similar norm, with one posting list per term."""

    def __init__(self, vectors: pa.RecordBatch, dimensions: int):
        self._squares = vectors["norm"].to_numpy() ** 2
        rows = np.arange(len(vectors)).repeat(
            vectors["terms"].value_lengths().to_numpy()
        )
        terms, impacts = (
            vectors[name].flatten().to_numpy() for name in ("terms", "impacts")
        )
        flat_indices = terms.astype(np.int64) * len(vectors) + rows
        order = flat_indices.argsort()
        self._cells = flat_indices[order]
        self._rows = rows[order]
        self._impacts = impacts[order]
        self._list_starts = sizes_to_offsets(np.bincount(terms, minlength=dimensions))
        self._maxima = np.zeros(dimensions, np.int64)
        np.maximum.at(self._maxima, terms, impacts)

    def survivors(self, query: Query, threshold: int, k: int) -> np.ndarray:
        """Return the candidate rows that could reach ``threshold`` and the bucket's top ``k``."""
        term_bounds = query.counts * self._maxima[query.terms]
        order = term_bounds.argsort()
        is_skipped = term_bounds[order].cumsum() < _PRUNING_FRACTION * threshold
        skipped = order[is_skipped]
        scanned = order[~is_skipped]
        starts = self._list_starts[query.terms[scanned]]
        sizes = self._list_starts[query.terms[scanned] + 1] - starts
        postings = starts.repeat(sizes) + positions_in_runs(sizes)
        rows = self._rows[postings]
        impacts = self._impacts[postings].astype(float)

        partial_scores = np.bincount(
            rows, impacts * query.counts[scanned].repeat(sizes), len(self._squares)
        )
        residual_norms = np.sqrt(
            self._squares * _BOUND_TOLERANCE
            - np.bincount(rows, impacts**2, len(partial_scores))
        )
        upper_bounds = partial_scores + np.minimum(
            residual_norms * np.linalg.norm(query.counts[skipped]),
            term_bounds[skipped].sum(),
        )
        if len(partial_scores) > k:
            threshold = max(threshold, np.partition(partial_scores, -k)[-k])
        return np.flatnonzero(upper_bounds * _BOUND_TOLERANCE >= threshold)

    def scores(self, query: Query, rows: np.ndarray) -> np.ndarray:
        """Compute exact scores for the given rows."""
        flat_indices = query.terms[:, None] * len(self._squares) + rows
        positions = np.minimum(
            np.searchsorted(self._cells, flat_indices), len(self._cells) - 1
        )
        return query.counts @ (
            self._impacts[positions] * (self._cells[positions] == flat_indices)
        )


def best_of_ordered(
    queries: list[Query], dimensions: int, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` vectors for each query. Input must be sorted by descending ``norm``."""
    query_norms = np.array([np.linalg.norm(query.counts) for query in queries])
    thresholds = np.ones(len(queries), np.int64)
    # Running top k for each query, as (negated score, has id, id) rows sorted best first.
    top_hits = [np.empty((0, 3), np.int64)] * len(queries)
    for batch in batches:
        for start in range(0, len(batch), BUCKET_VECTORS):
            vectors = batch.slice(start, BUCKET_VECTORS)
            active_queries = np.flatnonzero(
                query_norms * vectors["norm"][0].as_py() * _BOUND_TOLERANCE
                >= thresholds
            )
            if not len(active_queries):
                break
            bucket = Bucket(vectors, dimensions)
            ids = vectors["doc_id"]
            tiebreakers = np.column_stack([ids.is_valid(), ids.fill_null(0)])
            for i in active_queries:
                if len(rows := bucket.survivors(queries[i], thresholds[i], k)):
                    candidates = np.column_stack(
                        [-bucket.scores(queries[i], rows), tiebreakers[rows]]
                    )
                    merged = np.concatenate([top_hits[i], candidates])
                    top_hits[i] = merged[np.lexsort(merged.T[::-1])[:k]]
                    thresholds[i] = -top_hits[i][-1, 0] if len(top_hits[i]) == k else 1
    query_ids = np.repeat(
        [query.number for query in queries], [len(hits) for hits in top_hits]
    )
    negated_scores, has_id, ids = np.concatenate(top_hits).T.copy()
    yield pa.record_batch(
        {
            "query": query_ids,
            "doc_id": pa.array(ids, mask=has_id == 0),
            "score": -negated_scores,
        }
    )


def _search_block(
    texts: DataFrame, block: pa.Table, k: int, bm25: Bm25Params
) -> DataFrame:
    """Return each partition's top ``k`` documents for every query in a block."""
    query_tokens = _tokenise(block["text"].combine_chunks())
    vocabulary = query_tokens.distinct
    offsets, terms, counts = _count_terms(query_tokens, vocabulary)
    queries = [
        Query(query_id, terms[start:end], counts[start:end])
        for query_id, start, end in zip(
            block["query"].to_pylist(), offsets, offsets[1:], strict=False
        )
    ]
    term_counts = materialize_parquet(
        texts.mapInArrow(partial(_count_document_terms, vocabulary), _COUNTS_SCHEMA)
    )
    sorted_vectors = _impact_vectors(
        term_counts, len(vocabulary), bm25
    ).sortWithinPartitions(desc("norm"))
    return sorted_vectors.mapInArrow(
        partial(best_of_ordered, queries, len(vocabulary), k), _SCORES_SCHEMA
    )


def _impact_vectors(
    term_counts: DataFrame, dimensions: int, bm25: Bm25Params
) -> DataFrame:
    """Compute ``impacts`` and ``norm`` for the documents that contain at least one query term."""
    (num_docs, total_terms), doc_freqs = run_concurrently(
        term_counts.sparkSession,
        term_counts.selectExpr("count_if(n > 0)", "greatest(sum(n), 1)").first,
        term_counts.select(explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .collect,
    )
    idf_weights = [0] * dimensions
    for term, doc_freq in doc_freqs:
        idf_weights[term] = math.floor(
            1000 * math.log((2 * num_docs + 2) / (2 * doc_freq + 1))
        )
    k1, b = bm25
    length_norm = f"{100 - b} + (DECIMAL(n) * {b * num_docs}BD) DIV {total_terms}BD"
    idf = f"from_json('{idf_weights}', 'ARRAY<BIGINT>')[term]"
    impact = f"{idf} * (1000000000L * tf DIV (1000L * tf + {k1} * m))"
    # Wrapping a value in explode(array(...)) stops the optimiser from re-evaluating it at each use.
    return (
        term_counts.filter("size(terms) > 0")
        .selectExpr("*", f"explode(array({length_norm})) AS m")
        .selectExpr(
            "*",
            f"explode(array(zip_with(terms, counts, (term, tf) -> {impact}))) impacts",
        )
        .selectExpr(
            "doc_id",
            "terms",
            "impacts",
            "sqrt(aggregate(impacts, 0D, (sum, impact) -> sum + DOUBLE(impact) * impact)) AS norm",
        )
    )


def _count_document_terms(
    vocabulary: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            tokens = _tokenise(batch["text"][row_slice])
            offsets, *flat_arrays = (
                array.astype(np.int32) for array in _count_terms(tokens, vocabulary)
            )
            list_arrays = (
                pa.ListArray.from_arrays(offsets, values) for values in flat_arrays
            )
            columns = [batch["doc_id"][row_slice], tokens.per_text, *list_arrays]
            yield pa.record_batch(columns, ["doc_id", "n", "terms", "counts"])


def _tokenise(texts: pa.Array) -> TokenizedTexts:
    offsets, data = flatten_binary(texts)
    return split_words(unflatten_binary(offsets, _TERM_BYTE_MAP[data]))


def _count_terms(
    found: TokenizedTexts, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count vocabulary terms per text, returning CSR-style offsets, term indices and counts."""
    terms = (
        pc.index_in(found.distinct, vocabulary).fill_null(-1).to_numpy()[found.indices]
    )
    text_indices = np.arange(len(found.per_text) + 1)
    packed_keys = text_indices[:-1].repeat(found.per_text) << 32 | terms
    packed_keys, counts = np.unique(packed_keys[terms >= 0], return_counts=True)
    return (
        np.searchsorted(packed_keys >> 32, text_indices),
        packed_keys & 0xFFFFFFFF,
        counts,
    )
