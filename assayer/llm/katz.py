"""N-gram language model with Good-Turing discounting and backoff (Katz, 1987).

    P(w | h) = discounted count(h, w) / total(h)                 if (h, w) was seen in training
             = backoff(h) * P(w | h without its first token)     otherwise

The backoff weight redistributes the discounted probability mass to unseen tokens, so that the
probabilities for each context sum to exactly 1. All training n-grams are stored in Parquet tables,
one per order. Nothing is pruned, and no table is collected or broadcast in full.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, least, lit

from assayer.execution import make_unique_path
from assayer.functions.sql import as_column, literal_column
from assayer.llm import ngrams
from assayer.llm.frames import scratch, materialize_parquet
from assayer.llm.lookups import (
    decode_responses,
    lookup_block_keys,
    cogroup_by_block,
    unpack_integers,
)
from assayer.llm.ngrams import START, Spelling
from assayer.sources.literals import from_rows

# An n-gram is a hot key if its count exceeds this fraction of all tokens, so there are always
# fewer than 1 / fraction hot keys.
_HOT_KEY_FRACTION = 1 / 200_000
_SMOOTHING_SCHEMA = """discounts ARRAY<ARRAY<DOUBLE>>, tokens BIGINT, vocabulary BIGINT, total BIGINT,
                unseen_words BIGINT, unseen_probability DOUBLE"""


@dataclass(frozen=True)
class SmoothingParams:
    """Model parameters stored separately from the n-gram tables.

    ``discounts[n - 1][c]`` is the fraction of its count retained by an n-gram seen c times. The
    last entry is 1 and applies to all higher counts. Unigram counts are normalised by ``total``.
    The remaining probability mass is spread evenly over ``unseen_words`` out-of-vocabulary words,
    each with probability ``unseen_probability``.
    """

    discounts: Sequence[Sequence[float]]
    tokens: int
    vocabulary: int
    total: int
    unseen_words: int
    unseen_probability: float


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz backoff model. Tokens are a text's ASCII-lowercased words plus an end token.

    ``words`` maps each word to its ``code``, ``counts[n]`` holds (``key``, ``count``) for each
    n-gram, and ``contexts[n]`` holds (``key``, ``total``, ``backoff``) for each n-gram that is
    followed by at least one token.
    """

    words: DataFrame
    counts: dict[int, DataFrame]
    contexts: dict[int, DataFrame]
    smoothing: SmoothingParams

    def score(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return each row's key, ``n_tokens``, ``n_known``, ``unigram_score`` and ``score``.

        ``score`` is the log10 probability of the full text and is always finite.
        ``unigram_score`` is the same measure for an add-one unigram baseline, and ``n_known``
        counts the in-vocabulary tokens. A null or empty text consists of just the end token.
        Duplicate rows and rows with null keys each produce an output row; other columns are
        ignored. Long texts are never truncated: the block grows to fit them.
        """
        with scratch(
            ngrams.tokenise_into_blocks(docs, as_column(key), text, lit(False))
        ) as tokenised:
            blocks = materialize_parquet(ngrams.encode_blocks(tokenised, self.words))
        return self.score_blocks(blocks, key)

    def score_blocks(self, blocks: DataFrame, key: str) -> DataFrame:
        """Like :meth:`score`, but for blocks already encoded with this model's vocabulary."""
        spelling = Spelling.of(self.smoothing.vocabulary, len(self.counts))
        key_type = blocks.schema["keys"].dataType.elementType.simpleString()
        (num_tokens,) = blocks.selectExpr("coalesce(sum(size), 0)").first()

        responses = []
        for name, tables in {"counts": self.counts, "contexts": self.contexts}.items():
            for order in sorted(tables, reverse=True):
                response_df = lookup_block_keys(
                    blocks,
                    tables[order],
                    partial(_block_keys, spelling, order),
                    num_tokens,
                )
                responses.append(
                    materialize_parquet(response_df).withColumn(
                        "table", lit(f"{name}{order}")
                    )
                )
        scores = cogroup_by_block(
            blocks, reduce(DataFrame.union, responses)
        ).applyInArrow(
            partial(_score_block, self.smoothing, spelling),
            f"key {key_type}, n_tokens BIGINT, n_known BIGINT, unigram_score DOUBLE, score DOUBLE",
        )
        return scores.withColumnRenamed("key", key)


def fit_katz(
    docs: DataFrame,
    order: int = 2,
    max_discounted: int = 5,
    folder: str | None = None,
    text: str = "text",
) -> KatzModel:
    """Fit a model on all n-grams up to ``order`` tokens and write its tables to a new ``folder``.

    Counts above ``max_discounted`` are not discounted. If discounting reserves no mass for a
    context, its total is incremented by one so that no token has zero probability. Null texts are
    treated as empty, and rows are not deduplicated. A model fitted on no rows scores every text 0.
    """
    tokenised = ngrams.tokenise_into_blocks(docs, lit(0), text, lit(True))
    return _fit(tokenised, order, max_discounted, folder)[0]


def fit_and_score(
    docs: DataFrame,
    is_training: Column,
    order: int = 2,
    max_discounted: int = 5,
    folder: str | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> tuple[KatzModel, DataFrame]:
    """Fit on the rows where ``is_training`` is true and return the model and scores for all rows.

    Equivalent to :func:`fit_katz` followed by :meth:`KatzModel.score`, but reads and encodes each
    text only once.
    """
    tokenised = ngrams.tokenise_into_blocks(docs, as_column(key), text, is_training)
    model, blocks = _fit(tokenised, order, max_discounted, folder)
    return model, model.score_blocks(blocks, key)


def load_katz(spark: SparkSession, folder: str) -> KatzModel:
    """Load a model that :func:`fit_katz` wrote to ``folder``."""

    def read_table(name: str) -> DataFrame:
        return spark.read.parquet(f"{folder}/{name}")

    smoothing = SmoothingParams(*read_table("smoothing").first())
    orders = range(1, len(smoothing.discounts) + 1)
    counts = {n: read_table(f"counts/order={n}") for n in orders}
    contexts = {n: read_table(f"contexts/order={n}") for n in orders[:-1]}
    return KatzModel(read_table("words"), counts, contexts, smoothing)


def good_turing_discounts(count_freqs: Sequence[int]) -> list[float]:
    """Compute the discount ratio for each count from 0 to k + 1, given its number of n-grams.

    Counts up to k are discounted so that the total mass removed equals the Good-Turing estimate
    for unseen events. Duplicate documents can distort the count frequencies enough to push a
    ratio outside the range 0 to 1, in which case that count is not discounted.
    """
    cutoff = len(count_freqs) - 1
    discounts = [1.0] * len(count_freqs)
    correction = cutoff * count_freqs[cutoff] / count_freqs[1] if count_freqs[1] else 1
    for count in range(1, cutoff):
        if count_freqs[count]:
            estimate = (
                (count + 1) * count_freqs[count + 1] / (count * count_freqs[count])
            )
            if correction < estimate < 1:
                discounts[count] = (estimate - correction) / (1 - correction)
    return discounts


def _fit(
    tokenised: DataFrame, order: int, max_discounted: int, folder: str | None
) -> tuple[KatzModel, DataFrame]:
    """Fit on the training texts in ``tokenised`` and return the model and all encoded blocks."""
    if order < 1 or max_discounted < 1:
        raise ValueError(
            "The order and the greatest discounted count must be at least 1"
        )
    spark = tokenised.sparkSession
    folder = folder or make_unique_path(spark, "katz")
    with scratch(tokenised) as staged:
        words = materialize_parquet(ngrams.build_vocabulary(staged), f"{folder}/words")
        blocks = materialize_parquet(ngrams.encode_blocks(staged, words))

    count_freqs, num_tokens = _count_of_counts(words, max_discounted)
    spelling = Spelling.of(sum(count_freqs), order)
    key = col("key")
    unigrams = words.select(spelling.word_key(col("code")).alias("key"), "count")
    counts = {1: materialize_parquet(unigrams, f"{folder}/counts/order=1")}
    contexts = {}
    discounts = [good_turing_discounts(count_freqs[:-1])]
    hot_threshold = num_tokens * _HOT_KEY_FRACTION
    reserved_mass = sum(
        c * count_freqs[c] * (1 - ratio) for c, ratio in enumerate(discounts[0])
    )
    total = num_tokens + (reserved_mass == 0)
    lower_order = counts[1].withColumn("lower", _discounted_count(discounts[0]) / total)
    for n in range(2, order + 1):
        ngrams_df = ngrams.count_ngrams(blocks, n, spelling, num_tokens)
        counts[n] = materialize_parquet(ngrams_df, f"{folder}/counts/order={n}")
        discounts.append(
            good_turing_discounts(_count_of_counts(counts[n], max_discounted)[0][:-1])
        )
        join_keys = {
            "prefix": spelling.prefix(key, n),
            "suffix": spelling.suffix(key, n),
        }
        ngrams_df = counts[n].withColumns(
            join_keys | {"kept": _discounted_count(discounts[-1])}
        )
        weights = _backoff_weights(ngrams_df, lower_order, hot_threshold)
        contexts[n - 1] = materialize_parquet(
            weights, f"{folder}/contexts/order={n - 1}"
        )
        totals = contexts[n - 1].selectExpr("key AS prefix", "total")
        lower_order = _skew_join(
            ngrams_df, totals, "prefix", col("total") > hot_threshold + 1
        )
        lower_order = lower_order.selectExpr("key", "count", "kept / total AS lower")

    # Estimate the number of unseen words with the Chao1 estimator.
    num_unseen = max(
        1, count_freqs[1] * (count_freqs[1] - 1) // (2 * (count_freqs[2] + 1))
    )
    unseen_prob = (reserved_mass or 1) / total / num_unseen
    smoothing = SmoothingParams(
        discounts, num_tokens, sum(count_freqs), total, num_unseen, unseen_prob
    )
    from_rows(spark, [astuple(smoothing)], _SMOOTHING_SCHEMA).write.parquet(
        f"{folder}/smoothing"
    )
    return KatzModel(words, counts, contexts, smoothing), blocks


def _count_of_counts(counts: DataFrame, max_discounted: int) -> tuple[list[int], int]:
    """Return a histogram of counts (0 to k + 1, plus an overflow bin) and the sum of all counts."""
    grouped = counts.groupBy(least("count", lit(max_discounted + 2)))
    rows = grouped.agg(F.count("*"), F.sum("count")).collect()
    histogram = {count: freq for count, freq, _ in rows}
    return [histogram.get(c, 0) for c in range(max_discounted + 3)], sum(
        row[2] for row in rows
    )


def _discounted_count(discounts: Sequence[float]) -> Column:
    return (
        col("count")
        * literal_column(discounts)[least("count", lit(len(discounts) - 1)).cast("int")]
    )


def _backoff_weights(
    ngrams_df: DataFrame, lower_order: DataFrame, hot_threshold: float
) -> DataFrame:
    """Compute each context's reserved mass divided by the lower-order mass of its unseen tokens."""
    suffixes = lower_order.selectExpr("key AS suffix", "count AS suffix_count", "lower")
    joined = _skew_join(
        ngrams_df, suffixes, "suffix", col("suffix_count") > hot_threshold
    )
    sums = joined.groupBy(col("prefix").alias("key")).agg(
        F.sum("count").alias("seen"),
        F.sum(col("count") - col("kept")).alias("freed"),
        F.sum("lower").alias("covered"),
    )
    return sums.selectExpr(
        "key",
        "seen + INT(freed = 0) AS total",
        "if(freed = 0, 1, freed) / total / greatest(1 - covered, 1e-15) AS backoff",
    )


def _skew_join(
    df: DataFrame, lookup_df: DataFrame, key: str, is_hot: Column
) -> DataFrame:
    """Inner join, using a broadcast join for the few hot keys and a shuffle join for the rest."""
    hot_df = lookup_df.filter(is_hot)
    cold_joined = df.join(broadcast(hot_df.select(key)), key, "left_anti").join(
        lookup_df, key
    )
    return cold_joined.unionByName(df.join(broadcast(hot_df), key))


def _block_keys(spelling: Spelling, order: int, data: bytes) -> np.ndarray:
    return spelling.keys(unpack_integers(data), order)


def _score_block(
    smoothing: SmoothingParams, spelling: Spelling, block: pa.Table, replies: pa.Table
) -> pa.Table:
    """Evaluate the backoff recursion for every token in a block, starting from unigrams."""
    codes = unpack_integers(block["data"][0].as_py())

    @cache
    def unique_keys(order: int) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(spelling.keys(codes, order), return_inverse=True)

    def look_up(table: str, order: int, width: int) -> np.ndarray:
        keys, inverse = unique_keys(order)
        responses = replies.filter(pc.equal(replies["table"], f"{table}{order}"))
        return decode_responses(keys, responses, width).take(inverse, axis=1)

    def apply_discount(counts: np.ndarray, order: int) -> np.ndarray:
        return counts * np.take(smoothing.discounts[order - 1], counts, mode="clip")

    (unigrams,) = look_up("counts", 1, 1)
    unigram_probs = apply_discount(unigrams, 1) / smoothing.total
    probs = np.where(unigrams > 0, unigram_probs, smoothing.unseen_probability)
    for order in range(2, len(smoothing.discounts) + 1):
        (counts,) = look_up("counts", order, 1)
        # A token's context is the (n - 1)-gram ending at the previous position.
        totals, weights = np.roll(look_up("contexts", order - 1, 2), 1, axis=1)
        backoff_probs = np.where(totals > 0, weights.view(np.float64), 1) * probs
        probs = np.where(
            counts > 0,
            apply_discount(counts, order) / np.maximum(totals, 1),
            backoff_probs,
        )

    is_token = codes != START
    per_token = {
        "n_tokens": 1,
        "n_known": (unigrams > 0).astype(np.int64),
        "unigram_score": np.log10(
            (unigrams + 1) / (smoothing.tokens + smoothing.vocabulary + 1)
        ),
        "score": np.log10(probs),
    }
    starts = np.flatnonzero(~is_token)
    sums = {
        name: np.add.reduceat(is_token * values, starts)
        for name, values in per_token.items()
    }
    return pa.table({"key": block["keys"].combine_chunks().flatten(), **sums})
