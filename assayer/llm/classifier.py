"""Document quality classifier using attention-based multiple-instance learning.

Labels apply to whole documents, but low quality is often caused by a few passages. The model
encodes each passage and learns attention weights from the document-level labels. It is trained on
a bounded sample, has a fixed size of a few megabytes, and scores a corpus in a single scan.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, lit, octet_length, xxhash64

from assayer.functions.sql import as_column
from assayer.llm.attention import AttentionNetwork, build_bags, train_network
from assayer.llm.frames import with_struct_fields, materialize_parquet
from assayer.llm.texts import apply_batch_udf, sizes_to_offsets, slice_by_bytes, utf8
from assayer.sources.literals import from_rows


@dataclass(frozen=True)
class QualityClassifier:
    """A trained attention network and the passage size used to train it."""

    network: AttentionNetwork
    passage_words: int

    @property
    def is_trained(self) -> bool:
        """Whether the model was trained on at least one labelled document."""
        return bool(self.network.embeddings.any())

    def transform(
        self, docs: DataFrame, threshold: float = 0.5, text: str = "text"
    ) -> DataFrame:
        """Add ``score``, ``predicted`` and ``attention`` columns, replacing any existing ones.

        ``score`` is the probability of label 1 and depends only on the full text, so duplicate
        rows get identical results. ``predicted`` is 1 when the score is at least ``threshold``,
        and ``attention`` holds the weight of each passage. A null or empty text is scored as a
        single empty passage.
        """
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(vars(self.network))
        passage_words = self.passage_words

        def make_scorer() -> Callable[[pa.Array], pa.Array]:
            network = AttentionNetwork(**broadcast_weights.value)

            def score_batch(texts: pa.Array) -> pa.Array:
                bags = build_bags(texts, passage_words)
                output = network.forward(bags)
                offsets = sizes_to_offsets(bags.passages).astype(np.int32)
                attention = pa.ListArray.from_arrays(
                    offsets, output.attention.astype(np.float32)
                )
                predicted = (output.scores >= threshold).astype(np.int32)
                columns = {
                    "score": output.scores,
                    "predicted": predicted,
                    "attention": attention,
                }
                return pa.record_batch(columns).to_struct_array()

            return score_batch

        return_type = "STRUCT<score: DOUBLE, predicted: INT, attention: ARRAY<FLOAT>>"
        return with_struct_fields(
            docs, apply_batch_udf(utf8(text), return_type, make_scorer)
        )


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
    sample_rows: int = 5000,
    sample_bytes: int = 24 << 20,
    passage_words: int = 48,
    width: int = 8,
    steps: int = 300,
    seed: int = 0,
) -> QualityClassifier:
    """Fit a classifier on a labelled sample capped at ``sample_rows`` and ``sample_bytes``.

    Documents are sampled by key hash, so the model does not depend on row order, and are never
    truncated. Null keys and labels other than 0 and 1 are ignored. Duplicate keys resolve to the
    mean label and the minimum text. With no labelled documents, the model scores everything 0.5.

    Training runs full epochs until it has completed at least ``steps`` steps.
    """
    texts_df = docs.select(as_column(key).alias("key"), utf8(text).alias("text"))
    labels_df = labels.select(
        as_column(key).alias("key"), as_column(label).cast("double").alias("y")
    )
    sample = _sample_documents(
        texts_df, labels_df.filter("y IN (0, 1)"), sample_rows, sample_bytes, seed
    )
    texts, bags = sample["text"].combine_chunks(), []
    for row_slice in slice_by_bytes(texts):
        bags += build_bags(texts[row_slice], passage_words).documents()
    network = train_network(bags, sample["label"].to_numpy(), width, steps, seed)
    return QualityClassifier(network, passage_words)


def _sample_documents(
    texts: DataFrame, labels: DataFrame, max_rows: int, byte_budget: int, seed: int
) -> pa.Table:
    """Sample labelled documents, selecting keys first so that only sampled texts are shuffled."""
    mean_labels = labels.groupBy("key").agg(avg("y").alias("label"))
    labelled_keys = mean_labels.join(texts.select("key").distinct(), "key")
    sampled_keys = (
        labelled_keys.withColumn("draw", xxhash64("key", lit(seed)))
        .orderBy("draw")
        .limit(max_rows)
    )
    joined = texts.join(broadcast(sampled_keys), "key")
    sample = materialize_parquet(
        joined.groupBy("draw", "label").agg(F.min("text").alias("text"))
    )

    selected_hashes = []
    for key_hash, size in sorted(sample.select("draw", octet_length("text")).collect()):
        if size <= byte_budget:
            selected_hashes.append((key_hash,))
            byte_budget -= size
    selected_df = broadcast(
        from_rows(texts.sparkSession, selected_hashes, "draw BIGINT")
    )
    return sample.join(selected_df, "draw", "left_semi").toArrow().sort_by("draw")
