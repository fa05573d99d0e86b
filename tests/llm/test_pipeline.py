import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from assayer.llm.chunks import resolve_tokenizer_path
from assayer.llm.frames import materialize_parquet
from assayer.llm.jobs import SCHEMAS
from tests.llm.corpus import generate_prose
from tests.support import collect_sorted_rows

CLEAN_DOCS = {doc_id: generate_prose(doc_id, 150) for doc_id in range(1000, 1040)}
# The junk documents and the email address below are synthetic.
JUNK_DOCS = {
    doc_id: generate_prose(doc_id, 150).replace(" ", "$$$ ")
    for doc_id in range(2000, 2020)
}
DEFECTIVE_DOCS = {
    3000: generate_prose(3000, 20),
    3001: f"{generate_prose(3001, 150)}\nAll rights reserved.",
    3002: CLEAN_DOCS[1000],
    3003: generate_prose(3003, 4000),
    3004: f"{generate_prose(3003, 4000)} Ba.",
    3005: f"{generate_prose(3005, 150)} Ko ann@example.com ri.",
}


@pytest.fixture
def tables_dir(table, tmp_path):
    texts = CLEAN_DOCS | JUNK_DOCS | DEFECTIVE_DOCS
    rows = [(doc_id, text, "en", None, len(text)) for doc_id, text in texts.items()]
    table(SCHEMAS["documents"], rows).coalesce(2).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS), 0) for doc_id in CLEAN_DOCS | JUNK_DOCS
    ]
    table(SCHEMAS["labels"], labels).coalesce(1).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, tables_dir, tmp_path):
    packed_df = corpus_pipeline.run(spark, tables_dir, f"{tmp_path}/out")
    input_ids = set(CLEAN_DOCS | JUNK_DOCS | DEFECTIVE_DOCS)
    dropped_by_stage = []
    for name, _ in corpus_pipeline.STAGES[:-1]:
        docs = spark.read.parquet(f"{tmp_path}/out/{name}")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        output_ids = {
            doc_id
            for doc_id, text, _, _, n_chars in docs.collect()
            if len(text) == n_chars
        }
        dropped_by_stage.append(input_ids - output_ids)
        input_ids = output_ids
    assert dropped_by_stage == [set(JUNK_DOCS), {3000}, {3002, 3004}, set()]

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokens_by_doc = {}
    for doc_id, _, token_bytes in collect_sorted_rows(
        packed_df, "doc_id", "piece", "token_ids"
    ):
        tokens_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(token_bytes, "<u4").tolist()
        )
    assert {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    } == CLEAN_DOCS | {
        3001: generate_prose(3001, 150),
        3003: DEFECTIVE_DOCS[3003],
        3005: f"{generate_prose(3005, 150)} Ko [EMAIL] ri.",
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_and_empty_input(
    spark, documents, odd_documents, tables_dir, name, stage
):
    docs = odd_documents.union(documents((CLEAN_DOCS | JUNK_DOCS).items())).coalesce(2)
    docs = docs.withColumn("n_chars", lit(None).cast("long"))
    result = materialize_parquet(stage(spark, docs, tables_dir))
    assert CLEAN_DOCS.keys() <= {
        doc_id for (doc_id,) in collect_sorted_rows(result, "doc_id")
    }
    if name != "best_fit_packing":
        assert result.dtypes == docs.dtypes
        assert set(
            collect_sorted_rows(result, "score", "Kept", "row", "pii_spans")
        ) == {("extra",) * 4}
    assert stage(spark, docs.limit(0), tables_dir).count() == 0


def test_pipeline_handles_empty_corpus(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []


def test_quality_filter_keeps_all_documents_without_labels(
    spark, documents, empty_corpus
):
    docs = documents((CLEAN_DOCS | JUNK_DOCS).items())
    assert collect_sorted_rows(
        corpus_pipeline.keep_good_quality(spark, docs, empty_corpus)
    ) == collect_sorted_rows(docs)
