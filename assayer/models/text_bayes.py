"""Bernoulli naive Bayes over a vocabulary, in which absent terms also count as evidence.

Each class has a constant baseline score for a document with no terms. Each term present adds a
delta to it, so scoring joins only the terms a document contains and the document-term matrix
stays sparse.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from assayer.execution import (
    collect_bounded,
    run_concurrently,
    broadcast_if_small_with_metrics,
)
from assayer.functions.sql import quoted, quote_identifiers, sql_literal, stack_sql
from assayer.models.bayes import ZERO_PROBABILITY_FLOOR, predict_from_scores
from assayer.operators.joins import salted_join
from assayer.operators.terms import MIN_TERM_LENGTH, frequent_terms, term_counts
from assayer.sources.literals import from_rows

# Limits scoring cost, as every term of every document is summed once per class.
MAX_CLASSES = 1000


@dataclass(frozen=True)
class TermScorer:
    """Document scorer whose arrays are ordered by smoothing strength, then by class.

    If the vocabulary is too large to broadcast, a salted join handles skew from common terms.
    """

    shifts: DataFrame
    is_broadcast: bool
    all_absent: list[float]
    classes: list[str]
    strengths: Sequence[float]

    def transform(self, df: DataFrame, key: Sequence[str], text_col: str) -> DataFrame:
        """Return ``key``, ``predicted`` and ``probability`` per document and ``laplace`` value."""
        key_cols = quote_identifiers(key)
        n_classes = len(self.classes)
        terms_sql = (
            f"regexp_extract_all({quoted(text_col)}, '[^ ]{{{MIN_TERM_LENGTH},}}', 0)"
        )
        terms_df = df.selectExpr(
            *key_cols, f"explode_outer(array_distinct({terms_sql})) AS term"
        )
        sums_sql = ", ".join(
            f"{sql_literal(baseline)} + coalesce(sum(shift[{i}]), 0D)"
            for i, baseline in enumerate(self.all_absent)
        )
        if self.is_broadcast:
            joined_df = terms_df.join(self.shifts, "term", "left")
        else:
            joined_df = salted_join(terms_df, self.shifts, ["term"], *key)
        totals_df = joined_df.groupBy(*key_cols).agg(
            expr(f"CAST(array({sums_sql}) AS ARRAY<DOUBLE>) AS _all")
        )
        score_slices = [
            (sql_literal(laplace), f"slice(_all, {i * n_classes + 1}, {n_classes})")
            for i, laplace in enumerate(self.strengths)
        ]
        scored_df = totals_df.selectExpr(
            *key_cols, stack_sql(score_slices, "laplace", "_scores")
        )
        return predict_from_scores(scored_df, self.classes, "STRING", [*key, "laplace"])


@dataclass(frozen=True)
class TextBayes:
    """Document counts per class, and each vocabulary term's document frequency per class."""

    vocabulary: DataFrame
    class_rows: dict[str, int]

    def scorer(self, strengths: Sequence[float]) -> TermScorer:
        """Build a scorer with p = (document frequency + laplace) / (class size + 2 * laplace)."""
        present_exprs = []
        absent_exprs = []
        log_priors = []
        for laplace in strengths:
            for i, n_docs in enumerate(self.class_rows.values()):
                prob_template = f"(({{}}) + {sql_literal(laplace)}) / {float(n_docs + 2 * laplace)}D"
                log_prob_template = (
                    f"coalesce(ln({prob_template}), ln({ZERO_PROBABILITY_FLOOR}D))"
                )
                present_exprs.append(log_prob_template.format(f"documents[{i}]"))
                absent_exprs.append(
                    log_prob_template.format(f"{n_docs}L - documents[{i}]")
                )
                log_priors.append(math.log(n_docs / sum(self.class_rows.values())))
        deltas_sql = ", ".join(
            f"{p} - {a}" for p, a in zip(present_exprs, absent_exprs, strict=True)
        )
        lookup_df, metrics = broadcast_if_small_with_metrics(
            self.vocabulary.selectExpr(
                "term",
                f"CAST(array({deltas_sql}) AS ARRAY<DOUBLE>) AS shift",
                f"CAST(array({', '.join(absent_exprs)}) AS ARRAY<DOUBLE>) AS absent",
            ),
            **{
                f"absent{i}": f"coalesce(sum(absent[{i}]), 0D)"
                for i in range(len(log_priors))
            },
        )
        baselines = [
            log_prior + metrics[f"absent{i}"] for i, log_prior in enumerate(log_priors)
        ]
        return TermScorer(
            lookup_df.drop("absent"),
            metrics["is_broadcast"],
            baselines,
            list(self.class_rows),
            strengths,
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory as Parquet."""
        spark = self.vocabulary.sparkSession
        classes_df = from_rows(
            spark, self.class_rows.items(), "label STRING, documents BIGINT"
        )
        run_concurrently(
            spark,
            lambda: self.vocabulary.write.parquet(f"{path}/vocabulary"),
            lambda: classes_df.write.parquet(f"{path}/classes"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextBayes":
        """Load a model written by :meth:`save`."""
        class_counts = collect_bounded(
            spark.read.parquet(f"{path}/classes"), MAX_CLASSES, "classes"
        )
        return cls(spark.read.parquet(f"{path}/vocabulary"), dict(sorted(class_counts)))


def fit_text_naive_bayes(
    df: DataFrame, key: str, label: str, text_col: str, min_count: int
) -> TextBayes:
    """Fit on cleaned, labelled texts, using the terms that occur at least ``min_count`` times."""
    labelled_df = df.selectExpr(
        quoted(key), f"STRING({quoted(label)}) AS _label", quoted(text_col)
    )
    labelled_df = labelled_df.filter("_label IS NOT NULL")
    class_counts = dict(
        sorted(
            collect_bounded(
                labelled_df.groupBy("_label").count(), MAX_CLASSES, "classes"
            )
        )
    )
    doc_freqs_sql = ", ".join(
        f"count_if(_label = {sql_literal(name)})" for name in class_counts
    )
    vocabulary_df = frequent_terms(
        term_counts(labelled_df, [key, "_label"], text_col),
        min_count,
        documents=f"CAST(array({doc_freqs_sql}) AS ARRAY<BIGINT>)",
    )
    return TextBayes(vocabulary_df, class_counts)
