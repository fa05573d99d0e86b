"""Test the built-in corpus jobs on the sample documents plus edge-case texts."""

import zlib
from collections import Counter
from hashlib import sha256
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from assayer.llm import jobs
from assayer.llm.chunks import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, lowercase_words
from tests.llm.test_lexical_search import reference_search
from tests.llm.test_line_rules import compute_text_metrics
from tests.llm.test_packing import validate_sequences
from tests.llm.test_pii import reference_spans
from tests.llm.test_simhash import expected_rows
from tests.llm.test_substrings import reference_substring_removal
from tests.support import assert_same_rows, assert_same_table, collect_sorted_rows


@pytest.fixture(scope="module")
def corpus(small_tables, tmp_path_factory):
    """Return the corpus directory and a doc_id-to-text mapping, with nulls as empty strings."""
    sample_docs = pq.read_table(f"{small_tables}/documents.parquet").to_pydict()
    doc_ids = [*sample_docs["doc_id"], *range(-len(EDGE_CASE_TEXTS), 0)]
    texts = sample_docs["text"] + EDGE_CASE_TEXTS
    corpus_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        pa.table({"doc_id": doc_ids, "text": texts}), corpus_dir / "documents.parquet"
    )
    pq.write_table(
        pq.read_table(f"{small_tables}/benchmark.parquet"),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir), {
        doc_id: text or "" for doc_id, text in zip(doc_ids, texts, strict=True)
    }


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_near_duplicates(spark, corpus):
    corpus_dir, texts = corpus
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", min_id)
        for doc_id, fingerprint, min_id in expected_rows(texts.items())
    ]
    assert_same_rows(
        collect_sorted_rows(jobs.near_duplicates(spark, corpus_dir)), expected
    )


def test_packed_sequences(spark, corpus):
    corpus_dir, texts = corpus
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    token_ids = {
        doc_id: np.array([*tokenizer.encode(text).ids, 2], "<u4")
        for doc_id, text in texts.items()
    }
    rows = jobs.packed_sequences(spark, corpus_dir).collect()
    total_tokens = sum(map(len, token_ids.values()))
    for row in rows:
        assert row.ids_crc32 == zlib.crc32(
            token_ids[row.doc_id][row.start :][: row.length]
        )
    assert sum(row.length for row in rows) == total_tokens
    assert len(validate_sequences(rows, 1024)) < 1.02 * total_tokens / 1024


def test_document_shards(spark, corpus):
    corpus_dir, texts = corpus
    rows = jobs.document_shards(spark, corpus_dir).collect()
    payloads = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "key")
        for doc_id, data in payloads.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {8}


def test_language_model_outperforms_baseline_on_holdout(spark, corpus):
    corpus_dir, texts = corpus
    tokens = {doc_id: [*lowercase_words(text), None] for doc_id, text in texts.items()}
    is_holdout = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    train_counts = Counter(
        token for doc_id in texts if not is_holdout[doc_id] for token in tokens[doc_id]
    )
    expected = []
    for doc_id, doc_tokens in tokens.items():
        frequencies = np.array([train_counts[token] for token in doc_tokens])
        base_score = np.log10(
            (frequencies + 1) / (train_counts.total() + len(train_counts) + 1)
        ).sum()
        expected.append(
            (
                doc_id,
                is_holdout[doc_id],
                len(doc_tokens),
                (frequencies > 0).sum(),
                train_counts.total(),
                base_score,
            )
        )
    rows = jobs.language_model_scores(spark, corpus_dir).collect()
    assert_same_rows([row[:6] for row in rows], expected)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_token_round_trip(spark, corpus):
    corpus_dir, texts = corpus
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    expected = []
    for doc_id, text in texts.items():
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(token_ids, skip_special_tokens=False)
        expected.append(
            (
                doc_id,
                len(token_ids),
                digest(" ".join(map(str, token_ids))),
                digest(decoded),
            )
        )
    assert_same_rows(
        collect_sorted_rows(jobs.token_round_trip(spark, corpus_dir)), expected
    )


def test_personal_data_report(spark, corpus):
    corpus_dir, texts = corpus
    rows = jobs.personal_data_report(spark, corpus_dir).collect()
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        pii_types = [span[0] for span in spans]
        assert row[1:5] == tuple(map(pii_types.count, ("email", "ip", "card", "phone")))
        assert row.base_sha256 == digest(",".join(formatted_spans))
        assert set(formatted_spans) <= set(row.spans.split(","))
    assert (
        len(rows) == len(texts)
        and 0 < sum(bool(row.spans) for row in rows) < len(rows) / 4
    )


def test_quality_rule_verdicts_match_labels(spark, corpus, small_tables):
    corpus_dir, texts = corpus
    rows_by_id = {
        row.doc_id: row
        for row in jobs.quality_rule_verdicts(spark, corpus_dir).collect()
    }
    assert {doc_id: row[1:6] for doc_id, row in rows_by_id.items()} == {
        doc_id: compute_text_metrics(texts[doc_id]) for doc_id in texts
    }
    for label in pq.read_table(f"{small_tables}/labels.parquet").to_pylist():
        row = rows_by_id[label["doc_id"]]
        assert row.kept == (label["quality"] == 1 and not row.base_failed)


def test_repeated_passages(spark, corpus):
    corpus_dir, texts = corpus
    expected = [
        (
            doc_id,
            len(words),
            len(words) - len(retained_words),
            digest(" ".join(retained_words)),
            len(spans),
        )
        for doc_id, (words, spans, retained_words) in zip(
            texts, reference_substring_removal(texts.values(), 35), strict=True
        )
    ]
    assert_same_rows(
        collect_sorted_rows(jobs.repeated_passages(spark, corpus_dir)), expected
    )


def test_benchmark_matches(spark, corpus):
    corpus_dir, texts = corpus
    queries = collect_sorted_rows(
        jobs.read_corpus_table(spark, corpus_dir, "benchmark")
    )
    expected = reference_search(texts.items(), queries, 10)
    assert_same_rows(
        collect_sorted_rows(jobs.benchmark_matches(spark, corpus_dir)), expected
    )


@pytest.mark.parametrize("job", [jobs.repeated_passages, jobs.benchmark_matches])
def test_job_matches_reference_sql_on_medium_corpus(spark, medium_tables, job):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{medium_tables}/{name}.parquet").to_view(name)
    statement = Path(jobs.__file__).with_name(f"{job.__name__}.sql").read_text("utf-8")
    assert_same_table(
        job(spark, medium_tables).toArrow(), connection.sql(statement).to_arrow_table()
    )


def test_periodic_run_summary_reports_first_top_ranked_run(documents):
    docs_df = documents(
        [(1, "x " + "a b " * 6 + "c " * 6 + "d e f " * 4), (2, "a b"), (3, None)]
    )
    assert collect_sorted_rows(jobs.summarise_periodic_runs(docs_df)) == [
        (
            1,
            3,
            1,
            12,
            2,
            6000,
            digest("1,12,2\n13,6,1\n19,12,3\n"),
            digest("x a b c d e f"),
        ),
        (2, 0, None, None, None, None, digest(""), digest("a b")),
        (3, 0, None, None, None, None, digest(""), digest("")),
    ]


@pytest.mark.parametrize(
    "job",
    [
        jobs.quality_scores,
        jobs.near_duplicates,
        jobs.archived_pages,
        jobs.packed_sequences,
        jobs.document_shards,
        jobs.language_model_scores,
        jobs.token_round_trip,
        jobs.personal_data_report,
        jobs.quality_rule_verdicts,
        jobs.repeated_passages,
        jobs.benchmark_matches,
    ],
)
def test_empty_corpus_returns_no_rows(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []
