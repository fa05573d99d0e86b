import numpy as np
import pyarrow as pa
import pytest

from assayer.llm.attention import AttentionNetwork, build_bags, iter_shuffled_batches
from assayer.llm.classifier import fit_quality_classifier
from assayer.llm.jobs import is_held_out, quality_scores, read_corpus_table
from tests.llm.corpus import EDGE_CASE_ROWS, generate_prose
from tests.support import assert_same_rows, collect_sorted_rows

LABELS_SCHEMA = "doc_id BIGINT, quality INT"
# Synthetic spam text.
JUNK_TEXT = " ".join(f"WIN{i}$$$" for i in range(40))


def generate_noisy_text(seed, words_before, words_after):
    return f"{generate_prose(seed, words_before)} {JUNK_TEXT} {generate_prose(-seed, words_after)}"


TRAINING_DOCS = [
    (i, generate_prose(i, 340) if i % 2 else generate_noisy_text(i, 3 * i, 300 - 3 * i))
    for i in range(100)
]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = AttentionNetwork.untrained(4, rng)
    network.embeddings = rng.normal(size=network.embeddings.shape)
    bags = build_bags(
        pa.array([generate_prose(1, 30).encode(), b"", JUNK_TEXT.encode()]),
        passage_words=8,
    )
    labels = np.array([1, 1, 0])

    def compute_loss():
        return -np.log(np.abs(1 - labels - network.forward(bags).scores)).mean()

    for name, (rows, gradient) in network.gradients(bags, labels).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_before = compute_loss()
        getattr(network, name)[rows] += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-2
        ), name


def test_scores_match_reference_forward_pass():
    rng = np.random.default_rng(0)
    network = AttentionNetwork.untrained(4, rng)
    network.embeddings = rng.normal(size=network.embeddings.shape)
    bags = build_bags(
        pa.array([generate_prose(1, 30).encode(), b"", JUNK_TEXT.encode()]),
        passage_words=8,
    )
    for bag, score in zip(bags.documents(), network.forward(bags).scores, strict=True):
        word_vectors = network.embeddings[bag.features].sum(axis=0)
        segments = np.split(word_vectors, bag.passage_words.cumsum()[:-1])
        passage_vectors = [np.tanh(segment.mean(axis=0)) for segment in segments]
        gated = [
            np.tanh(h @ network.content) / (1 + np.exp(-h @ network.gate))
            for h in passage_vectors
        ]
        pooled = np.average(
            passage_vectors, axis=0, weights=np.exp(gated @ network.focus)
        )
        assert score == pytest.approx(1 / (1 + np.exp(-pooled @ network.output)))


@pytest.mark.parametrize(("count", "epochs"), [(5, 300), (5000, 2), (20_000, 1)])
def test_batches_include_every_sampled_document_equally_often(count, epochs):
    indices = np.concatenate(
        list(iter_shuffled_batches(count, 300, np.random.default_rng(0)))
    )
    assert np.bincount(indices).tolist() == [epochs] * count


def test_attention_detects_junk_passage_at_end_of_long_text(documents, table):
    labels_df = table(
        LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id, _ in TRAINING_DOCS]
    )
    model = fit_quality_classifier(documents(TRAINING_DOCS), labels_df)
    test_docs = [(0, generate_noisy_text(500, 1500, 0)), (1, generate_prose(500, 1540))]
    noisy_row, clean_row = (
        model.transform(documents(test_docs)).sort("doc_id").collect()
    )
    assert (noisy_row.predicted, clean_row.predicted) == (0, 1)
    assert (
        sum(noisy_row.attention) == pytest.approx(1) and noisy_row.attention[-1] > 0.5
    )


def test_training_on_edge_cases_is_independent_of_row_order(documents, table):
    labels = [(doc_id, i % 2) for i, (doc_id, _) in enumerate(EDGE_CASE_ROWS)] + [
        (3, None),
        (4, 7),
        (999, 1),
    ]
    models = [
        fit_quality_classifier(
            documents(EDGE_CASE_ROWS[::direction]),
            table(LABELS_SCHEMA, labels[::direction]),
            steps=5,
        )
        for direction in (1, -1)
    ]
    assert (models[0].network.embeddings == models[1].network.embeddings).all()
    scored_rows = models[0].transform(documents(EDGE_CASE_ROWS)).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    distinct_texts = {row.text or "" for row in scored_rows}
    assert len({(row.text or "", round(row.score, 9)) for row in scored_rows}) == len(
        distinct_texts
    )


def test_empty_training_sample_yields_neutral_scores(documents, table):
    labels_df = table(LABELS_SCHEMA, [(1, 1)])
    assert not fit_quality_classifier(
        documents(TRAINING_DOCS), labels_df, sample_bytes=100
    ).is_trained
    model = fit_quality_classifier(documents([]), labels_df)
    assert collect_sorted_rows(
        model.transform(documents(TRAINING_DOCS[:1])), "score"
    ) == [(0.5,)]
    assert model.transform(documents([])).count() == 0


def test_predicts_holdout_labels_without_leakage(spark, medium_tables, tmp_path):
    labels_df = read_corpus_table(spark, medium_tables, "labels")
    scores_df = quality_scores(spark, medium_tables)
    holdout_rows = collect_sorted_rows(
        scores_df.filter("held_out").join(labels_df, "doc_id"), "predicted", "quality"
    )
    assert np.mean([predicted == actual for predicted, actual in holdout_rows]) > 0.95

    flipped_df = labels_df.withColumn(
        "quality", (labels_df.quality + is_held_out(4).cast("int")) % 2
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_tables}/documents.parquet")
    rescored_df = quality_scores(spark, str(tmp_path))
    assert_same_rows(
        collect_sorted_rows(rescored_df, "doc_id", "score"),
        collect_sorted_rows(scores_df, "doc_id", "score"),
    )
